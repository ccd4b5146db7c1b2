"""Streams equal their batch counterparts, whatever lands when."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillflow.config import new_run_dir
from tillflow.operators import rewards as W
from tillflow.plans import jobs
from tillflow.sources import purchase_json as J
from tillflow.sources.topics import read_topic_stream
from tillflow.streaming import aggregates as A
from tillflow.streaming import jobs as streams
from tillflow.streaming.batches import BatchFolders, MergedTable, merged_ranges, new_records, remember_positions
from tillflow.streaming.customers import first_purchases, run_first_purchases
from tillflow.streaming.rewards import balances, read_rewards, run_running_rewards
from tillflow.streaming.topics import read_outputs, run_record_outputs, scored_stream, write_record_batch
from tests.compare import rows_of_spark

OUTPUTS = ("storage", "masked", "bigspenders", "north", "south", "alerts", "quarantine")


def same(a, b):
    assert a.columns == b.columns
    assert rows_of_spark(a) == rows_of_spark(b)


@pytest.fixture(scope="module")
def tables(small_tables):
    return small_tables


@pytest.fixture(scope="module")
def topic(spark, tables):
    """The purchases topic dealt over three partitions."""
    log = spark.read.parquet(f"{tables}/purchase_log.parquet")
    return log.withColumn("partition", (F.col("offset") % 3).cast("int")).persist()


def landings(spark, topic, parts):
    """Lands each part of the topic as several files and yields the folder."""
    run = new_run_dir(spark, "stream-test")
    for part in parts:
        topic.where(part).repartition(3).write.mode("append").parquet(f"{run}/landed")
        yield run


def test_streams_over_the_archive_equal_batch(spark, tables):
    same(streams.running_rewards_stream(spark, tables), jobs.running_rewards(spark, tables))
    want = jobs.reward_balances(spark, tables)
    same(streams.reward_balances_stream(spark, tables), want)
    same(streams.reward_balances_upsert(spark, tables), want)


def test_balances_follow_partitions_and_offsets_across_batches(spark, topic):
    middle = topic.agg(F.percentile_approx("offset", 0.5)).first()[0]
    parts = ["partition = 0", f"partition = 1 AND offset <= {middle}", f"partition = 1 AND offset > {middle}", "partition = 2"]
    for run in landings(spark, topic, parts):
        streams._drain(run_running_rewards(scored_stream(read_topic_stream(spark, f"{run}/landed")), f"{run}/out", f"{run}/ck",
                                           block_span=64))
    want = W.running_rewards(W.reward_points(J.decode_purchases(topic, "quarantine")), dedupe=False)
    same(read_rewards(spark, f"{run}/out"), want)
    same(balances(f"{run}/out").read(spark), W.reward_balances(want))


def test_records_landing_out_of_order_and_twice_count_once(spark, topic):
    middle = topic.agg(F.percentile_approx("offset", 0.5)).first()[0]
    late_first = [f"offset > {middle}", f"offset <= {middle}", "partition = 1"]
    for run in landings(spark, topic, late_first):
        stream = read_topic_stream(spark, f"{run}/landed")
        streams._drain(run_record_outputs(stream, f"{run}/out", f"{run}/ck", OUTPUTS))
    got = read_outputs(spark, f"{run}/out", OUTPUTS)
    positions = topic.select("partition", "offset").distinct().count()
    assert got["storage"].count() + got["quarantine"].count() == positions
    valid = J.decode_purchases(topic, "quarantine")
    same(got["storage"], valid)
    assert got["alerts"].count() == valid.where("upper(key.customerId) = 'JOE'").count() > 0
    # A batch written again after a failure leaves everything as it was.
    before = {name: rows_of_spark(rows) for name, rows in got.items()}
    folders = BatchFolders(f"{run}/out")
    write_record_batch(folders, OUTPUTS)(topic.where(f"offset <= {middle}"), 1)
    after = read_outputs(spark, f"{run}/out", OUTPUTS)
    assert {name: rows_of_spark(rows) for name, rows in after.items()} == before


def test_topic_streams_equal_batch(spark, tables):
    records = jobs.read_topic(spark, f"{tables}/purchase_log.parquet")
    want = W.running_rewards(W.reward_points(J.decode_purchases(records, "quarantine")), dedupe=False)
    same(streams.rewards_topic_stream(spark, tables), want)
    same(streams.running_rewards_resume(spark, tables), want)
    same(streams.purchase_fanout_stream(spark, tables), jobs.purchase_fanout(spark, tables))


def test_alerts_equal_batch_alerts_over_decoded_records(spark, tables):
    from tillflow.operators.purchases import mask_cards, security_alerts, watchlist_purchases
    valid = jobs.decode_purchases(spark, tables)
    want = security_alerts(watchlist_purchases(mask_cards(valid))).select(*streams.ALERT_COLUMNS)
    same(streams.security_alert_stream(spark, tables), want)
    same(streams.alert_sink(spark, tables), want)


def test_published_records_of_all_six_topics(spark, tables):
    sent = {(r.topic, r.src_partition, r.src_offset): r for r in streams.publish_topics_stream(spark, tables).collect()}
    listed = jobs.purchase_fanout(spark, tables).where("output <> 'alerts'")
    assert set(sent) == {(r.output, r.src_partition, r.src_offset) for r in listed.collect()}
    valid = jobs.decode_purchases(spark, tables)
    plain = {(r.src_partition, r.src_offset): r for r in J.encode_purchases(valid).collect()}
    masked = {(r.src_partition, r.src_offset): r for r in J.encode_purchases(jobs.P.mask_cards(valid)).collect()}
    rewards = W.running_rewards(W.reward_points(valid), dedupe=False)
    scores = {(r.src_partition, r.src_offset): r for r in J.encode_rewards(rewards).collect()}
    big = jobs.P.rekey_by_time(jobs.P.big_spenders(jobs.P.mask_cards(valid)))
    keys = {(r.src_partition, r.src_offset): r.key_hex for r in J.encode_big_spenders(big).collect()}
    for (topic, *at), r in sent.items():
        at = tuple(at)
        if topic == "rewards":
            assert (r.key_json, r.key_hex, r.value_json) == (None, scores[at].key_hex, scores[at].value_json)
        elif topic == "bigspenders":
            assert (r.key_json, r.key_hex, r.value_json) == (None, keys[at], masked[at].value_json)
        else:
            want = plain[at] if topic == "storage" else masked[at]
            assert (r.key_json, r.key_hex, r.value_json) == (want.key_json, None, want.value_json)


def test_stream_aggregates_equal_batch_aggregates(spark, tables):
    valid = J.classify(jobs.read_topic(spark, f"{tables}/purchase_log.parquet")).valid
    valid = valid.dropDuplicates(["src_partition", "src_offset"])
    same(streams.hourly_region_points_stream(spark, tables), A.region_hour_partials()(valid))
    same(streams.alert_counts_stream(spark, tables), A.alert_partials()(valid))
    same(streams.store_hourly_load_stream(spark, tables), A.store_load_partials()(valid))
    exact = {r.hour: r.n for r in valid.groupBy(
        F.timestamp_millis(F.floor(F.unix_millis("timestamp") / 3600000) * 3600000).alias("hour")).agg(
        F.count_distinct("customerId").alias("n")).collect()}
    got = {r.hour: r.customers_est for r in streams.approx_customers_hourly_stream(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_merged_table_reads_the_same_after_compaction_and_replay(spark):
    table = MergedTable(f"{new_run_dir(spark, 'merged-test')}/t", lambda df: df.groupBy("k").agg(F.sum("n").alias("n")), compact_every=3)
    assert table.read(spark) is None
    for batch in (0, 1, 2, 3, 3, 4, 5, 6):
        table.write(spark.createDataFrame([("a", batch), ("b", 1)], "k string, n bigint"), batch)
    assert table.folders.batches(spark, "merged") == [2, 5]
    assert {r.k: r.n for r in table.read(spark).collect()} == {"a": 21, "b": 7}
    assert {r.k: r.n for r in table.read(spark, before=4).collect()} == {"a": 6, "b": 4}


def test_new_customers_are_reported_once(spark, topic):
    """Over three batches with a restart each; the last one brings the oldest purchases."""
    valid = J.decode_purchases(topic, "quarantine")
    middle = valid.agg(F.percentile_approx("src_offset", 0.5)).first()[0]
    reported = []
    for run in landings(spark, topic, [f"offset > {middle}", f"offset > {middle} AND partition = 1", f"offset <= {middle}"]):
        stream = read_topic_stream(spark, f"{run}/landed")
        streams._drain(run_first_purchases(stream, f"{run}/out", f"{run}/ck", report=lambda new, batch: reported.append({r.customerId for r in new.collect()})))
    later = {r.customerId for r in valid.where(f"src_offset > {middle}").select("customerId").distinct().collect()}
    everyone = {r.customerId for r in valid.select("customerId").distinct().collect()}
    assert reported == [later, set(), everyone - later] and everyone > later
    same(first_purchases(f"{run}/out").read(spark), valid.groupBy("customerId").agg(F.min("transactionDate").alias("first_purchase")))


def test_alert_delays(spark, tables):
    first = {}
    for r in spark.read.parquet(f"{tables}/alert_receipts.parquet").collect():
        at = r.src_partition, r.src_offset
        first[at] = min(first.get(at, r.received_at), r.received_at)
    got = streams.alert_delay_stream(spark, tables).collect()
    want = {(r.src_partition, r.src_offset): r.transactionDate for r in streams.security_alert_stream(spark, tables).collect()}
    assert {(r.src_partition, r.src_offset): r.transactionDate for r in got} == want and len(got) == len(want) > 0
    for r in got:
        alert = first.get((r.src_partition, r.src_offset))
        assert r.alerted_at == alert
        assert r.delay_ms == (None if alert is None else (alert - r.transactionDate) // dt.timedelta(milliseconds=1))


def test_written_positions_stay_few(spark):
    folders = BatchFolders(f"{new_run_dir(spark, 'positions-test')}/out")
    offsets = spark.range(0, 30_000).where("id % 7000 <> 5").select(F.lit(0).alias("src_partition"), F.col("id").alias("src_offset"))
    for batch in range(3):
        part = offsets.where(F.col("src_offset") % 3 == batch)
        assert new_records(part.unionByName(part), folders, batch).count() == part.count()
        remember_positions(part, folders, batch)
    assert new_records(offsets, folders, 3).count() == 0
    assert new_records(spark.createDataFrame([(0, 5), (0, 6), (1, 6)], offsets.schema), folders, 3).count() == 2
    from tillflow.streaming.batches import written_positions
    held = written_positions(folders.root).read(spark)
    assert held.count() == 8 + 5  # blocks of offsets, and one range more behind each gap
    same(merged_ranges(held), held)


@pytest.mark.parametrize("records", ["none", "invalid"])
def test_topics_without_valid_records(spark, tables, records):
    folder = new_run_dir(spark, "empty-topic")
    for name in ("purchase_log", "purchase_archive", "alert_receipts"):
        rows = spark.read.parquet(f"{tables}/{name}.parquet").limit(0)
        if records == "invalid" and name == "purchase_log":
            rows = spark.read.parquet(f"{tables}/{name}.parquet").limit(3).withColumn("value", F.lit(None).cast("binary"))
        rows.write.parquet(f"{folder}/{name}.parquet")
    every = [getattr(streams, n) for n in dir(streams) if n.endswith("_stream") and not n.startswith("read")]
    for job in (*every, streams.running_rewards_resume, jobs.purchase_fanout, jobs.decode_purchases, jobs.customer_spend_segments, jobs.purchase_facts):
        if job.__module__ in (streams.__name__, jobs.__name__):
            assert job(spark, folder).count() == 0, job.__name__
