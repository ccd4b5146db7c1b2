"""Running balances, gaps, change-log restore and top-k against brute force."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from tillflow.operators import reports as R
from tillflow.operators import rewards as W
from tillflow.operators.ranking import top_k_with_ties
from tillflow.sources.changelog import opening_balances, restore_points_balances


def scored_rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot customer holds about a third of the rows, as a shared walk-in id can.
        cust = "guest" if rnd.random() < 0.35 else rnd.choice(["joe", "JOE", "m000000001", "joe ", None])
        part = rnd.choice([0, 1, 2])
        rows.append((part, i * 3 + rnd.randint(0, 2), cust, rnd.randint(-50, 900), rnd.random() * 90))
    rows += rows[:25]  # rows repeated in full count once
    return rows


SCHEMA = "src_partition int, src_offset bigint, customerId string, points bigint, spend double"


def brute_running(rows, opening=None):
    pdf = pd.DataFrame(rows, columns=["src_partition", "src_offset", "customerId", "points", "spend"])
    pdf = pdf.drop_duplicates(["src_partition", "src_offset"]).dropna(subset=["customerId"])
    pdf = pdf.sort_values(["src_partition", "src_offset"])
    pdf["totalPoints"] = pdf.groupby("customerId")["points"].cumsum()
    if opening:
        pdf["totalPoints"] += pdf["customerId"].map(opening).fillna(0).astype("int64")
    return {(r.src_partition, r.src_offset): r.totalPoints for r in pdf.itertuples()}


def test_running_totals_match_brute_force_for_any_block_size(spark):
    rows = scored_rows()
    want = brute_running(rows)
    df = spark.createDataFrame(rows, SCHEMA).filter(F.col("customerId").isNotNull())
    for span in (1, 4, 37, 1 << 20):
        got = {(r.src_partition, r.src_offset): r.totalPoints
               for r in W.running_rewards(df, block_span=span).collect()}
        assert got == want, span


def test_running_totals_continue_from_opening_balances(spark):
    rows = scored_rows(seed=3)
    opening = {"guest": 1000, "JOE": -20}
    want = brute_running(rows, opening)
    df = spark.createDataFrame(rows, SCHEMA).filter(F.col("customerId").isNotNull())
    op = spark.createDataFrame(list(opening.items()), "customerId string, totalPoints bigint")
    got = {(r.src_partition, r.src_offset): r.totalPoints
           for r in W.running_rewards(df, block_span=5, opening=op).collect()}
    assert got == want


def test_last_running_total_equals_balance(spark):
    rows = scored_rows(seed=11)
    df = spark.createDataFrame(rows, SCHEMA).filter(F.col("customerId").isNotNull())
    once = df.dropDuplicates(["src_partition", "src_offset"])
    bal = {r.customerId: r.totalPoints for r in W.reward_balances(once).collect()}
    run = W.running_rewards(df, block_span=8).toPandas().sort_values(["src_partition", "src_offset"])
    last = run.groupby("customerId")["totalPoints"].last().to_dict()
    assert last == bal


def test_purchase_gaps_match_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([0, 1]), i, rnd.choice(["a", "b", "guest", "guest"]),
             1_700_000_000_000 + rnd.randint(-10_000, 10_000_000)) for i in range(300)]
    df = spark.createDataFrame(rows, "src_partition int, src_offset bigint, customerId string, ms bigint")
    df = df.withColumn("transactionDate", F.timestamp_millis("ms"))
    pdf = pd.DataFrame(rows, columns=["p", "o", "c", "ms"]).sort_values(["p", "o"])
    pdf["gap"] = pdf.groupby("c")["ms"].diff()
    want = {(r.p, r.o): (None if pd.isna(r.gap) else int(r.gap)) for r in pdf.itertuples()}
    for span in (3, 1000):
        got = {(r.src_partition, r.src_offset): r.gap_ms for r in R.purchase_gaps(df, span).collect()}
        assert got == want


def test_restore_takes_latest_per_partition_and_drops_deletions(spark):
    def enc(v):
        return None if v is None else bytearray(int(v).to_bytes(4, "big", signed=True))
    # Made-up change-log records for the test: (partition, key, value, offset).
    log = [(0, "joe", 10, 0), (0, "joe", 30, 5), (1, "joe", 7, 1), (0, "JOE", 2147483000, 2),
           (0, "ann", 50, 3), (0, "ann", None, 9), (1, "neg", -1000, 4), (1, "neg", -1000, 8)]
    rows = [(p, bytearray(k.encode()), enc(v), "points-changelog", o, None) for p, k, v, o in log]
    df = spark.createDataFrame(rows, "partition int, key binary, value binary, topic string, "
                                     "offset bigint, timestamp timestamp")
    got = sorted(tuple(r) for r in restore_points_balances(df).collect())
    assert got == [(0, "JOE", 2147483000), (0, "joe", 30), (1, "joe", 7), (1, "neg", -1000)]
    opening = {r.customerId: r.totalPoints for r in opening_balances(restore_points_balances(df)).collect()}
    assert opening == {"JOE": 2147483000, "joe": 37, "neg": -1000}


def test_top_k_keeps_boundary_ties(spark):
    vals = [("a", 10), ("b", 9), ("c", 9), ("d", 8), ("e", 8), ("f", 7), ("g", None)]
    df = spark.createDataFrame(vals, "name string, v bigint")
    got = sorted((r["rank"], r.name) for r in top_k_with_ties(df, "v", 4).collect())
    assert got == [(1, "a"), (2, "b"), (2, "c"), (4, "d"), (4, "e")]
