"""What customers get to see: their data, and recommended items."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillflow.config import new_run_dir
from tillflow.operators.ranking import numbered
from tillflow.operators.recommendations import item_recommendations
from tillflow.plans import jobs


def _named(value) -> set:
    nested = value.get("purchaseKey")
    return {c for c in (value.get("customerId"), nested.get("customerId") if isinstance(nested, dict) else None) if isinstance(c, str)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_holds_every_record_of_the_customers(spark, data_root, folder):
    tables, ids = f"{data_root}/{folder}", ("joe", "joe ", "guest", "nobody")
    want = {}
    for r in jobs._archive(spark, tables).collect():
        for c in {r.customerId, r.purchaseKey and r.purchaseKey.customerId}:
            want[c, "purchase_archive", f"{r.src_partition}:{r.src_offset}"] = r.item
    for r in jobs._log(spark, tables).collect():
        try:
            value = json.loads(bytes(r.value or b"").decode())
        except ValueError:
            continue
        for c in _named(value) if isinstance(value, dict) else ():
            want[c, "purchase_log", f"{r.partition}:{r.offset}"] = value.get("item")
    for r in jobs._table(spark, tables, "buy_requests").collect():
        want[r.customerId, "buy_requests", str(r.request_id)] = r.item
    for r in jobs._table(spark, tables, "points_changelog").collect():
        want[bytes(r.key).decode(), "points_changelog", f"{r.partition}:{r.offset}"] = r.value and int.from_bytes(r.value, "big", signed=True)
    want = {k: v for k, v in want.items() if k[0] in ids}
    rows = jobs.customer_data_export(spark, tables, ids).collect()
    assert len(rows) == len(want)
    for r in rows:
        content = json.loads(r.content)
        if r.source == "purchase_log":
            content = json.loads(content["purchase"])
        assert content.get("points_balance" if r.source == "points_changelog" else "item") == want[tuple(r[:3])]


def test_recommendations_are_new_and_beat_nothing_less_than_popular_items(spark, data_root):
    tables = f"{data_root}/sf0.01"
    bought, wanted = defaultdict(set), defaultdict(set)
    for r in jobs._archive(spark, tables).select("customerId", "item").collect():
        if r.customerId is not None and r.item is not None:
            bought[r.customerId].add(r.item.lower().strip(" "))
    for r in jobs.decode_purchases(spark, tables).collect():
        if r.item is not None:
            wanted[r.customerId].add(r.item.lower().strip(" "))
    popular = [i for i, _ in sorted(Counter(i for b in bought.values() for i in b).items(), key=lambda x: (-x[1], x[0]))]
    given = defaultdict(dict)
    for r in jobs.item_recommendations(spark, tables).collect():
        given[r.customerId][r.rank] = r.item
    assert set(given) == set(bought)
    hits = usual = 0
    for c, ranks in given.items():
        assert sorted(ranks) == [1, 2, 3, 4, 5] and len(set(ranks.values())) == 5
        assert not set(ranks.values()) & bought[c] and set(ranks.values()) <= set(popular)
        hits += len(set(ranks.values()) & wanted[c])
        usual += len(set([i for i in popular if i not in bought[c]][:5]) & wanted[c])
    assert hits >= 0.9 * usual > 0


def test_taste_decides_and_few_items_give_few_rows(spark):
    # Made-up purchases: tea drinkers buy scones, coffee drinkers buy muffins.
    rows = [(f"t{i}", item, 1) for i in range(300) for item in (" Tea", "tea", "scone")[:2 + i % 2]]
    rows += [(f"c{i}", item, 1) for i in range(400) for item in ("coffee", "coffee", "muffin")[:2 + i % 2]] + [(None, "tea", 1), ("n", None, 1)]
    df = spark.createDataFrame(rows, "customerId string, item string, day int").withColumn("transactionDate", F.timestamp_seconds(F.lit(0)))
    got = {(r.customerId, r.rank): r.item for r in item_recommendations(df, new_run_dir(spark, "test")).collect()}
    assert got["t0", 1] == "scone" and got["c0", 1] == "muffin"
    assert ("t0", 3) in got and ("t0", 4) not in got and ("t1", 2) in got and ("t1", 3) not in got and ("n", 1) not in got
    assert item_recommendations(df.limit(0), new_run_dir(spark, "test")).count() == 0


def test_places_in_groups(spark):
    df = spark.range(5000).select((F.col("id") % 3 * (F.col("id") % 7 > 0).cast("int")).alias("g"), F.xxhash64("id").alias("v"))
    groups = defaultdict(list)
    for r in df.collect():
        groups[r.g].append(r.v)
    want = {(g, v): i for g, vs in groups.items() for i, v in enumerate(sorted(vs, reverse=True), 1)}
    assert {(r.g, r.v): r.place for r in numbered(df.repartition(9), "g", [F.desc("v")]).collect()} == want
