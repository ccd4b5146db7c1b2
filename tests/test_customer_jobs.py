"""Facts, erasure, corrections, travel alerts, churn and baskets against plain
Python over the decoded tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillflow.operators.churn import churn_risk
from tillflow.config import new_run_dir
from tillflow.operators.facts import load_facts, purchase_facts
from tillflow.plans import jobs
from tillflow.streaming import jobs as streams

CITIES = ("SYD", "BNE", "MLB", "ADE", "PTH")


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_corrections_and_first_purchases(spark, tables):
    valid = jobs.decode_purchases(spark, tables)
    points = {(r.src_partition, r.src_offset): r.points for r in jobs.W.reward_points(valid).collect()}
    credited, due, first = Counter(), Counter(), {}
    once = {(r.src_partition, r.src_offset) for r in jobs.deduplicated_purchases(spark, tables).collect()}
    for r in valid.collect():
        at = (r.src_partition, r.src_offset)
        credited[r.customerId] += points[at]
        due[r.customerId] += points[at] * (at in once)
        first[r.customerId] = min(first.get(r.customerId, r.transactionDate), r.transactionDate)
    got = {r.customerId: (r.credited, r.due, r.correction) for r in jobs.points_corrections(spark, tables).collect()}
    assert got == {c: (credited[c], due[c], due[c] - credited[c]) for c in credited if due[c] != credited[c]}
    assert {r.customerId: r.first_purchase for r in streams.customer_first_purchase_stream(spark, tables).collect()} == first


def test_travel_alerts(spark, tables):
    by_card = defaultdict(list)
    for r in jobs.deduplicated_purchases(spark, tables).collect():
        if r.store.upper() in CITIES and r.creditCardNumber and "x" not in r.creditCardNumber:
            by_card[r.creditCardNumber].append((r.transactionDate, r.src_partition, r.src_offset, r.store.upper()))
    for limit in (3_600_000, 40 * 86_400_000):
        want = set()
        for rows in by_card.values():
            rows.sort()
            for a, b in zip(rows, rows[1:]):
                if a[3] != b[3] and b[0] - a[0] < timedelta(milliseconds=limit):
                    want.add((b[1], b[2], b[3], a[1], a[2], a[3], (b[0] - a[0]) // timedelta(milliseconds=1)))
        got = jobs.card_travel_alerts(spark, tables, limit).collect()
        assert {(r.src_partition, r.src_offset, r.store, r.previous_partition, r.previous_offset, r.previous_store, r.gap_ms) for r in got} == want
        assert len(got) == len(want) and all(r.creditCardNumber.startswith("xxxx") for r in got)
    assert want


def test_baskets(spark, tables):
    baskets = defaultdict(set)
    for r in jobs._archive(spark, tables).select("item", "transactionDate", "creditCardNumber").collect():
        if r.item is not None and r.transactionDate is not None and r.creditCardNumber and "x" not in r.creditCardNumber:
            baskets[r.creditCardNumber, r.transactionDate.date()].add(r.item)
    single = Counter(i for b in baskets.values() for i in b)
    pairs = Counter(p for b in baskets.values() for p in combinations(sorted(b, key=str.encode), 2))
    got = {(r.item_a, r.item_b): (r.baskets, r.lift) for r in jobs.items_bought_together(spark, tables).collect()}
    assert set(got) == set(pairs)
    for (a, b), n in pairs.items():
        assert got[a, b] == (n, pytest.approx(n * len(baskets) / (single[a] * single[b])))


def test_erasure(spark, tables):
    ids = ("joe", "guest")
    before = {(r.src_partition, r.src_offset): r for r in jobs._archive(spark, tables).collect()}
    after = jobs.customer_erasure(spark, tables, ids)
    assert after.columns == jobs._archive(spark, tables).columns
    rows = after.collect()
    assert len(rows) == len(before)
    for r in rows:
        old = before[r.src_partition, r.src_offset]
        own = old.customerId in ids or (old.purchaseKey is not None and old.purchaseKey.customerId in ids)
        assert r.customerId == (None if old.customerId in ids else old.customerId)
        assert r.creditCardNumber == (None if own else old.creditCardNumber)
        for new, was in ((r.key, old.key), (r.purchaseKey, old.purchaseKey)):
            assert (new is None) == (was is None)
            if was is not None:
                assert new.transactionDate == was.transactionDate
                assert new.customerId == (None if was.customerId in ids else was.customerId)
        assert (r.item, r.quantity, r.store, r.transactionDate) == (old.item, old.quantity, old.store, old.transactionDate)


def test_facts_load_twice_and_tokens_join(spark, tables):
    valid = jobs._with_digests(spark, tables)
    facts, folder = purchase_facts(valid, b"made up for the test"), f"{new_run_dir(spark, 'facts-test')}/t"
    load_facts(facts.where("src_offset % 2 = 0"), folder)
    load_facts(facts, folder)
    load_facts(facts, folder)
    rows = spark.read.parquet(folder).collect()
    purchases = {(r.src_partition, r.src_offset): r for r in jobs.deduplicated_purchases(spark, tables).collect()}
    assert len(rows) == len(purchases)
    cards = defaultdict(set)
    for r in rows:
        p = purchases[r.src_partition, r.src_offset]
        cards[p.creditCardNumber].add(r.card_token)
        assert r.day == p.transactionDate.date() and r.item == p.item
    assert all(len(t) == 1 for t in cards.values()) and len(set.union(*cards.values())) == len(cards)
    other = purchase_facts(valid, b"another secret").select("card_token")
    assert other.join(spark.read.parquet(folder), "card_token").count() == 0
    assert "creditCardNumber" not in jobs.purchase_facts(spark, tables).columns


def test_churn_ranks_lost_customers_above_kept_ones(spark, data_root):
    tables = f"{data_root}/sf0.01"
    risks = {r.customerId: r.risk for r in jobs.customer_churn_risk(spark, tables).collect()}
    assert set(risks) == {r[0] for r in jobs._archive(spark, tables).where("customerId is not null").select("customerId").distinct().collect()}
    assert all(0 <= r <= 1 for r in risks.values())
    kept = {r[0] for r in jobs.decode_purchases(spark, tables).select("customerId").distinct().collect()}
    ranked = sorted((r, c in kept) for c, r in risks.items())
    lost = [r for r, k in ranked if not k]
    stay = [r for r, k in ranked if k]
    right = sum((a > b) + (a == b) / 2 for a in lost for b in stay) / (len(lost) * len(stay))
    print("churn", right)
    assert right >= 0.8


def test_churn_without_anything_to_learn(spark):
    empty = spark.createDataFrame([], "customerId string, transactionDate timestamp")
    assert churn_risk(empty, "unused").count() == 0
    undated = spark.createDataFrame([("a", None)], empty.schema)
    assert [tuple(r) for r in churn_risk(undated, "unused").select("customerId", F.col("risk") >= 0).collect()] == [("a", True)]
