"""Streaming jobs over a folder of input tables.

Each job reads its input table as a stream, where it lies, takes everything
there is and returns what its sinks hold. The sinks, checkpoints and balances
lie in a new run folder that only its owner can open. On a live topic the same
query builders keep running (``available_now=False``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillflow.config import new_run_dir
from tillflow.operators.rewards import reward_points
from tillflow.plans.fanout import fanout_summary
from tillflow.schemas import PURCHASE_COLUMNS, REWARD_COLUMNS
from tillflow.sources.topics import read_topic_stream
from tillflow.streaming import aggregates as A
from tillflow.streaming.alerts import read_alert_delays, run_alert_times
from tillflow.streaming.batches import BatchFolders, MergedTable
from tillflow.streaming.customers import first_purchases, run_first_purchases
from tillflow.streaming.rewards import balances, read_rewards, run_running_rewards
from tillflow.streaming.topics import read_outputs, run_record_outputs, scored_stream, topic_records

ALERT_COLUMNS = ("src_partition", "src_offset", "transactionDate", "customerId", "item", "message")


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_topic_stream(spark, f"{base.rstrip('/')}/purchase_log.parquet")


def _archive(spark: SparkSession, base: str) -> DataFrame:
    return read_topic_stream(spark, f"{base.rstrip('/')}/purchase_archive.parquet")


def _drain(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _record_outputs(spark: SparkSession, base: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    run = new_run_dir(spark, "topic-stream")
    _drain(run_record_outputs(_log(spark, base), f"{run}/out", f"{run}/ck", names))
    return read_outputs(spark, f"{run}/out", names)


def storage_archive_stream(spark: SparkSession, base: str) -> DataFrame:
    """Valid purchases copied to the storage topic, cards clear."""
    return _record_outputs(spark, base, ("storage",))["storage"].select(*PURCHASE_COLUMNS)


def card_masking_stream(spark: SparkSession, base: str) -> DataFrame:
    """Valid purchases with masked cards, published to the masked topic."""
    return _record_outputs(spark, base, ("masked",))["masked"].select(*PURCHASE_COLUMNS)


def bigspenders_topic_stream(spark: SparkSession, base: str) -> DataFrame:
    """Masked purchases above the price threshold keyed by nested-date millis."""
    big = _record_outputs(spark, base, ("bigspenders",))["bigspenders"]
    return big.select("key", *(c for c in PURCHASE_COLUMNS if c != "key"))


def region_topics_stream(spark: SparkSession, base: str) -> DataFrame:
    """Masked purchases split into the north and south topics."""
    outs = _record_outputs(spark, base, ("north", "south"))
    return reduce(DataFrame.unionByName, [
        outs[r].select(F.lit(r).alias("region"), *PURCHASE_COLUMNS) for r in ("north", "south")])


def security_alert_stream(spark: SparkSession, base: str) -> DataFrame:
    """Alerts for purchases under a watch-listed key, appended idempotently."""
    return _record_outputs(spark, base, ("alerts",))["alerts"].select(*ALERT_COLUMNS)


def alert_delay_stream(spark: SparkSession, base: str) -> DataFrame:
    """Time between each watch-listed purchase and its first alert at the
    security desk, null where none arrived."""
    run = new_run_dir(spark, "alert-delays")
    receipts = read_topic_stream(spark, f"{base.rstrip('/')}/alert_receipts.parquet")
    _drain(run_alert_times(_log(spark, base), receipts, f"{run}/out", f"{run}/ck"))
    return read_alert_delays(spark, f"{run}/out")


def alert_sink(spark: SparkSession, base: str) -> DataFrame:
    """Security alerts saved by a stream to an alerts table, to which retries
    and replays of a batch add nothing."""
    return security_alert_stream(spark, base)


def _rewards(spark: SparkSession, scored: DataFrame, run: str) -> DataFrame:
    _drain(run_running_rewards(scored, f"{run}/out", f"{run}/ck"))
    return read_rewards(spark, f"{run}/out").select(*REWARD_COLUMNS)


def rewards_topic_stream(spark: SparkSession, base: str) -> DataFrame:
    """Rewards with running balances over the purchases topic."""
    return _rewards(spark, scored_stream(_log(spark, base)), new_run_dir(spark, "rewards-stream"))


def running_rewards_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running balances over the purchase archive read as a stream."""
    return _rewards(spark, reward_points(_archive(spark, base)), new_run_dir(spark, "archive-rewards"))


def _up_to_share(records: DataFrame, share: float) -> Column:
    """Whether a record belongs to the first ``share`` in (partition, offset) order."""
    counts = records.groupBy("partition").count().orderBy("partition").collect()
    left = share * sum(r["count"] for r in counts)
    for r in counts:
        if left <= r["count"]:
            inside = records.where(F.col("partition") == r.partition)
            last = inside.agg(F.percentile_approx("offset", left / r["count"], 10_000)).first()[0]
            return (F.col("partition") < r.partition) | ((F.col("partition") == r.partition) & (F.col("offset") <= last))
        left -= r["count"]
    return F.lit(True)


def running_rewards_resume(spark: SparkSession, base: str, share: float = 0.5) -> DataFrame:
    """Rewards stream stopped after the first ``share`` of the topic has
    landed and restarted from its checkpoint for the rest; the output is
    everything both runs emitted."""
    run = new_run_dir(spark, "rewards-resume")
    log = spark.read.parquet(f"{base.rstrip('/')}/purchase_log.parquet")
    early = _up_to_share(log, share)
    for landed in (log.where(early), log.where(~early)):
        landed.write.mode("append").parquet(f"{run}/landed")
        rewards = _rewards(spark, scored_stream(read_topic_stream(spark, f"{run}/landed")), run)
    return rewards


def _balances(spark: SparkSession, base: str, keep_rewards: bool) -> DataFrame:
    run = new_run_dir(spark, "archive-balances")
    _drain(run_running_rewards(reward_points(_archive(spark, base)), f"{run}/out", f"{run}/ck", keep_rewards=keep_rewards))
    return balances(f"{run}/out").read(spark)


def reward_balances_stream(spark: SparkSession, base: str) -> DataFrame:
    """The balances that the running-rewards stream keeps after the archive."""
    return _balances(spark, base, keep_rewards=True)


def reward_balances_upsert(spark: SparkSession, base: str) -> DataFrame:
    """A balances table brought up to date by each micro-batch of the archive
    stream, without writing the single rewards."""
    return _balances(spark, base, keep_rewards=False)


def _aggregate(spark: SparkSession, base: str, partial_of, merge) -> DataFrame:
    run = new_run_dir(spark, "stream-aggregate")
    table = MergedTable(f"{run}/out", merge)
    _drain(A.run_partials(_log(spark, base), table, f"{run}/ck", partial_of))
    return table.read(spark)


def hourly_region_points_stream(spark: SparkSession, base: str) -> DataFrame:
    """Purchases and points per region and UTC hour of purchase time."""
    return _aggregate(spark, base, A.region_hour_partials(), A.merge_region_hours)


def store_hourly_load_stream(spark: SparkSession, base: str) -> DataFrame:
    """Valid purchases and units per case-folded store and UTC hour of broker
    time, to watch store load as it happens next to the demand forecast."""
    return _aggregate(spark, base, A.store_load_partials(), A.merge_store_load)


def alert_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Alerts and latest alerted purchase time per watch-listed key spelling."""
    return _aggregate(spark, base, A.alert_partials(), A.merge_alerts)


def customer_first_purchase_stream(spark: SparkSession, base: str) -> DataFrame:
    """Earliest purchase time per customer, moved back by late records. New
    customers are reported in the batch that first has them."""
    run = new_run_dir(spark, "first-purchases")
    _drain(run_first_purchases(_log(spark, base), f"{run}/out", f"{run}/ck"))
    return first_purchases(f"{run}/out").read(spark)


def approx_customers_hourly_stream(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct customers per UTC hour of broker time."""
    return A.hourly_customer_estimates(_aggregate(spark, base, A.hourly_customer_sketches(), A.merge_hourly_customers))


def purchase_fanout_stream(spark: SparkSession, base: str) -> DataFrame:
    """The whole dataflow over the topic as two streaming queries, one for the
    balances and one for the rest; all outputs listed."""
    run = new_run_dir(spark, "fanout-stream")
    _drain(run_record_outputs(_log(spark, base), f"{run}/records", f"{run}/ck-records"),
           run_running_rewards(scored_stream(_log(spark, base)), f"{run}/rewards", f"{run}/ck-rewards"))
    outs = read_outputs(spark, f"{run}/records", ("storage", "masked", "bigspenders", "north", "south", "alerts"))
    return fanout_summary(outs | {"rewards": read_rewards(spark, f"{run}/rewards")})


def publish_topics_stream(spark: SparkSession, base: str) -> DataFrame:
    """The dataflow's six topics published as key and value bytes, here to
    folders (``kafka_publisher`` sends the same records to a broker): one row
    per record, JSON keys and values as text, other keys in hexadecimal."""
    run = new_run_dir(spark, "published-topics")
    sink = BatchFolders(f"{run}/topics")

    def publish(records: DataFrame, batch_id: int) -> None:
        sink.write(records, "records", batch_id, ("topic",))

    def publish_rewards(rewards: DataFrame, batch_id: int) -> None:
        sink.write(topic_records(rewards, "rewards"), "rewards", batch_id, ("topic",))
    _drain(run_record_outputs(_log(spark, base), f"{run}/records", f"{run}/ck-records", publish=publish),
           run_running_rewards(scored_stream(_log(spark, base)), f"{run}/rewards", f"{run}/ck-rewards", publish=publish_rewards))
    record = "key binary, value binary, src_partition int, src_offset bigint, topic string"
    sent = sink.read(spark, "records", schema=record).unionByName(sink.read(spark, "rewards", schema=record))
    plain = F.col("topic").isin("rewards", "bigspenders")
    return sent.select("topic", "src_partition", "src_offset",
                       F.when(~plain, F.col("key").cast("string")).alias("key_json"),
                       F.when(plain, F.hex("key")).alias("key_hex"), F.col("value").cast("string").alias("value_json"))
