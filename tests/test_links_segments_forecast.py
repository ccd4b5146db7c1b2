"""Card links against union-find and breadth-first search in Python,
segments for stability, and the demand forecast on held-out weeks."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque

from pyspark.sql import functions as F

from tillflow.operators.forecast import store_demand_forecast
from tillflow.operators.links import card_edges, shared_card_groups, watchlist_card_links
from tillflow.plans import jobs


def brute_groups(edges):
    by_card = defaultdict(set)
    for c, k in edges:
        by_card[k].add(c)
    parent = {c: c for c, _ in edges}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for members in by_card.values():
        first, *rest = sorted(members)
        for m in rest:
            a, b = find(first), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for c in parent:
        comp[find(c)].append(c)
    out = {}
    for members in comp.values():
        gid = min(members, key=lambda s: s.encode())
        for m in members:
            out[m] = (gid, len(members))
    return out


def brute_hops(edges, sources):
    cards_of, users_of = defaultdict(set), defaultdict(set)
    for c, k in edges:
        cards_of[c].add(k)
        users_of[k].add(c)
    dist = {s: 0 for s in sources}
    q = deque(sources)
    while q:
        c = q.popleft()
        for k in cards_of[c]:
            for n in users_of[k]:
                if n not in dist:
                    dist[n] = dist[c] + 1
                    q.append(n)
    return dist


def test_groups_and_hops_match_python(spark):
    rnd = random.Random(3)
    # A chain joe - a - b - c through cards, a star around 'guest', and loners.
    rows = [("joe", "1"), ("a", "1"), ("a", "2"), ("b", "2"), ("b", "3"), ("c", "3"), ("JOE", "9")]
    rows += [("guest", f"g{i}") for i in range(20)] + [(f"m{i}", f"g{i}") for i in range(20)]
    rows += [(f"solo{i}", f"s{i}") for i in range(10)] + [("x1", "xxxx-xxxx-xxxx-1"), ("x2", "")]
    rows += [(f"r{rnd.randint(0, 30)}", f"c{rnd.randint(0, 40)}") for _ in range(80)]
    df = spark.createDataFrame(rows, "customerId string, creditCardNumber string")
    edges = card_edges(df)
    kept = [(r.customerId, r.card) for r in edges.collect()]
    want = brute_groups(kept)
    got = {r.customerId: (r.group_id, r.group_size) for r in shared_card_groups(edges).collect()}
    assert got == want
    hops = {r.customerId: r.hops for r in watchlist_card_links(edges).collect()}
    assert hops == brute_hops(kept, [c for c in {c for c, _ in kept} if c.upper() == "JOE"])
    assert hops["c"] == 3


def test_groups_on_small_tables_match_python(spark, small_tables):
    archive = jobs._archive(spark, small_tables)
    edges = card_edges(archive)
    kept = [(r.customerId, r.card) for r in edges.collect()]
    got = {r.customerId: (r.group_id, r.group_size) for r in jobs.shared_card_groups(spark, small_tables).collect()}
    assert got == brute_groups(kept)


def test_forecast_beats_a_flat_rate_on_a_held_out_week(spark):
    rnd = random.Random(9)
    start = dt.datetime(2026, 1, 5)
    rows = []
    for h in range(24 * 7 * 6):
        t = start + dt.timedelta(hours=h)
        busy = 12 if 7 <= t.hour <= 10 else (4 if 11 <= t.hour <= 17 else 0.3)
        busy *= 0.5 if t.weekday() >= 5 else 1.0
        for _ in range(int(rnd.expovariate(1 / busy)) if busy > 0 else 0):
            rows.append(("SYD", t + dt.timedelta(minutes=rnd.randint(0, 59)), 5.0))
    df = spark.createDataFrame(rows, "store string, transactionDate timestamp, spend double")
    cut = start + dt.timedelta(days=35)
    train, test = df.filter(F.col("transactionDate") < cut), df.filter(F.col("transactionDate") >= cut)
    # Wrong dates of another store leave this one's forecast as it is.
    wrong = spark.createDataFrame([("ADE", dt.datetime(2036, 1, 1), 5.0), ("ADE", dt.datetime(1970, 1, 2), 5.0)], df.schema)
    fc = store_demand_forecast(train, cut).toPandas()
    with_wrong = store_demand_forecast(train.unionByName(wrong), cut).where("store = 'SYD'").toPandas()
    numbers = [f.set_index("hour")[["purchases_forecast", "spend_forecast"]] for f in (fc, with_wrong)]
    assert (numbers[0] - numbers[1]).abs().max().max() < 0.01
    actual = test.groupBy(F.date_trunc("hour", "transactionDate").alias("hour")).count().toPandas()
    fc["hour"] = fc["hour"].dt.tz_localize(None) if fc["hour"].dt.tz is not None else fc["hour"]
    merged = fc.merge(actual, on="hour", how="left").fillna({"count": 0})
    assert len(fc) == 168
    flat = merged["count"].mean()
    mae_model = (merged["purchases_forecast"] - merged["count"]).abs().mean()
    mae_flat = (flat - merged["count"]).abs().mean()
    assert mae_model < 0.7 * mae_flat


def test_long_chain_of_shared_cards_is_one_group(spark):
    # A chain c0 - c1 - ... - c199 where neighbours share one card.
    rows = [(f"c{i:03d}", f"k{i}") for i in range(200)] + [(f"c{i + 1:03d}", f"k{i}") for i in range(199)]
    df = spark.createDataFrame(rows, "customerId string, creditCardNumber string")
    got = {(r.group_id, r.group_size) for r in shared_card_groups(card_edges(df)).collect()}
    assert got == {("c000", 200)}
