"""Jobs whose result SQL cannot state exactly, checked on the small and odd
tables by round trips, exact counterparts and brute force."""

from __future__ import annotations

import json
import math
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from tillflow.plans import jobs
from tillflow.schemas import PURCHASE_COLUMNS
from tillflow.sources import purchase_json as J

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_encoded_rewards_parse_back_to_the_rewards(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rewards = {(r.src_partition, r.src_offset): r for r in jobs.running_rewards(spark, tables).collect()}
    encoded = jobs.encode_rewards(spark, tables).collect()
    assert len(encoded) == len(rewards)
    for e in encoded:
        r = rewards[(e.src_partition, e.src_offset)]
        assert bytes.fromhex(e.key_hex).decode("utf-8") == r.customerId
        v = json.loads(e.value_json)
        assert v == {"customerId": r.customerId, "points": r.points, "spend": r.spend,
                     "totalPoints": r.totalPoints, "timeSinceLastPurchase": None}


@pytest.mark.parametrize("folder", FOLDERS)
def test_encoded_big_spenders_keys_and_values(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rekeyed = {(r.src_partition, r.src_offset): r for r in jobs.rekey_by_time(spark, tables).collect()}
    for e in jobs.encode_big_spenders(spark, tables).collect():
        r = rekeyed[(e.src_partition, e.src_offset)]
        assert len(e.key_hex) == 16 and int(e.key_hex, 16) - (1 << 64 if e.key_hex[0] in "89ABCDEF" else 0) == r.key
        v = json.loads(e.value_json)
        assert v["creditCardNumber"] == r.creditCardNumber and v["price"] == r.price


@pytest.mark.parametrize("folder", FOLDERS)
def test_published_shop_records_decode_to_the_ingested_rows(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    published = jobs.shop_producer(spark, tables)
    records = published.select(
        F.col("key_json").cast("binary").alias("key"), F.col("value_json").cast("binary").alias("value"),
        F.lit("purchases").alias("topic"), F.lit(0).alias("partition"), F.col("request_id").alias("offset"),
        F.current_timestamp().alias("timestamp"))
    back = J.decode_purchases(records, on_error="fail").withColumnRenamed("src_offset", "request_id")
    cols = ["request_id"] + PURCHASE_COLUMNS[2:]
    ingested = jobs.ingest_purchases(spark, tables).select(*cols)
    assert sorted(back.select(*cols).collect()) == sorted(ingested.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_encoded_purchases_decode_back(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    enc = jobs.encode_purchases(spark, tables)
    for r in enc.limit(50).collect():
        v = json.loads(r.value_json)
        assert set(v) == {"customerId", "item", "quantity", "price", "creditCardNumber", "store",
                          "transactionDate", "purchaseKey"}
    archive = jobs.mask_cards(spark, tables).filter(F.col("price").isNull() | ~F.isnan("price"))
    assert enc.count() == archive.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_sketches_within_their_bounds_on_tables(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    archive = jobs._archive(spark, tables)
    exact_cards = {r.customerId: r.n for r in archive.filter(
        F.col("customerId").isNotNull() & F.col("creditCardNumber").isNotNull()).groupBy("customerId").agg(
        F.count_distinct("creditCardNumber").alias("n")).collect()}
    est_cards = {r.customerId: r.cards_est for r in jobs.approx_cards_per_customer(spark, tables).collect()}
    assert set(est_cards) == set(exact_cards)
    assert all(abs(est_cards[c] - n) <= 0.05 * n for c, n in exact_cards.items())

    spends = defaultdict(list)
    region = F.coalesce(F.when(F.upper("store").isin("SYD", "BNE"), "north")
                        .when(F.upper("store").isin("MLB", "ADE", "PTH"), "south"), F.lit("none"))
    scored = jobs._scored(spark, tables, keep=("store",))
    for r in scored.select(region.alias("region"), "spend").collect():
        spends[r.region].append(r.spend)
    for r in jobs.approx_spend_quantiles(spark, tables).collect():
        values = sorted(spends[r.region])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_watchlist_links_on_tables_match_breadth_first_search(spark, small_tables):
    edges = [(r.customerId, r.creditCardNumber) for r in jobs._archive(spark, small_tables).collect()
             if r.customerId is not None and r.creditCardNumber and "x" not in r.creditCardNumber]
    cards_of, users_of = defaultdict(set), defaultdict(set)
    for c, k in edges:
        cards_of[c].add(k)
        users_of[k].add(c)
    dist = {c: 0 for c in cards_of if c.upper() == "JOE"}
    q = deque(dist)
    while q:
        c = q.popleft()
        for k in cards_of[c]:
            for n in users_of[k]:
                if n not in dist:
                    dist[n] = dist[c] + 1
                    q.append(n)
    got = {r.customerId: r.hops for r in jobs.watchlist_card_links(spark, small_tables).collect()}
    assert got == dist


@pytest.mark.parametrize("folder", FOLDERS)
def test_generated_purchases_follow_the_archive(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    archive = jobs._archive(spark, tables)
    gen = jobs.generate_purchases(spark, tables)
    assert gen.count() == archive.count()
    for field in ("customerId", "item", "creditCardNumber", "store"):
        seen = {r[0] for r in archive.select(field).distinct().collect()}
        drawn = {r[0] for r in gen.select(field).distinct().collect()}
        assert drawn <= seen, field
    assert gen.filter(~F.col("quantity").between(1, 9) | ~F.col("price").between(1.0, 10.0)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_forecast_covers_every_store_for_a_week(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    fc = jobs.store_demand_forecast(spark, tables)
    stores = {r[0] for r in jobs._archive(spark, tables).filter(
        F.col("store").isNotNull() & F.col("transactionDate").isNotNull()).select(F.upper("store")).distinct().collect()}
    per_store = {r.store: r.n for r in fc.groupBy("store").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert stores <= set(per_store) and set(per_store.values()) == {168}
    assert fc.filter((F.col("purchases_forecast") < 0) | F.col("purchases_forecast").isNull()).count() == 0


def test_segments_cover_every_customer_once(spark, small_tables):
    seg = jobs.customer_spend_segments(spark, small_tables)
    members = jobs._archive(spark, small_tables).filter(
        (F.col("customerId") != "guest") & F.col("quantity").isNotNull()
        & F.col("price").isNotNull() & ~F.isnan("price")).select("customerId").distinct().count()
    assert seg.count() == members == seg.select("customerId").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} == {0, 1, 2, 3}


@pytest.mark.parametrize("folder", FOLDERS)
def test_only_storage_holds_clear_cards(spark, data_root, folder):
    summary = jobs.purchase_fanout(spark, f"{data_root}/{folder}")
    masked_form = F.col("creditCardNumber").rlike(r"^xxxx(-xxxx-xxxx-.*)?$")
    by_output = {r.output: (r.n, r.masked, r.cards) for r in summary.groupBy("output").agg(
        F.count(F.lit(1)).alias("n"), F.sum(masked_form.cast("int")).alias("masked"),
        F.count("creditCardNumber").alias("cards")).collect()}
    for name in ("masked", "bigspenders", "north", "south"):
        n, masked, cards = by_output[name]
        assert masked == cards == n, name
    for name in ("rewards", "alerts"):
        assert by_output[name][2] == 0, name
    n, masked, cards = by_output["storage"]
    assert cards == n and masked < n
