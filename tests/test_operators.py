"""Routing, watch list, thresholds and sketches on built rows with odd values."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tillflow.operators import purchases as P
from tillflow.schemas import PURCHASE

T = dt.datetime(2026, 1, 1, 12, 0, 0)


def purchase(i, customer="m000000001", store="SYD", price=6.0, key_customer=None, card="1-2-3-4",
             item="mocha", quantity=1):
    key = (key_customer if key_customer is not None else customer, T)
    return (0, i, customer, item, quantity, price, card, store, T, (customer, T), key)


def test_regions_are_first_match_disjoint_and_case_folded(spark):
    stores = ["SYD", "syd", "ſyd", "Bne", " SYD", "SYD ", "MLB", "ade", "pth", "", None, "HBA", "CBR"]
    df = spark.createDataFrame([purchase(i, store=s) for i, s in enumerate(stores)], PURCHASE)
    routed = {r.store: r.region for r in P.route_regions(df).collect()}
    assert routed == {"SYD": "north", "syd": "north", "ſyd": "north", "Bne": "north",
                      "MLB": "south", "ade": "south", "pth": "south"}
    north = {r.store for r in P.region_north(df).collect()}
    south = {r.store for r in P.region_south(df).collect()}
    assert north & south == set() and north | south == set(routed)


def test_watchlist_reads_the_record_key_only(spark):
    # Look-alike ids below are made up for the test: a Cyrillic o and a zero-width space.
    keys = ["joe", "JOE", "Joe", "joe ", "joey", "jоe", "jo​e", None]
    rows = [purchase(i, customer="m000000009", key_customer=k) for i, k in enumerate(keys)]
    rows.append(purchase(99, customer="joe", key_customer="ann"))
    df = spark.createDataFrame(rows, PURCHASE)
    hits = sorted(r.src_offset for r in P.watchlist_purchases(df).collect())
    assert hits == [0, 1, 2]
    alerts = P.security_alerts(P.watchlist_purchases(df)).collect()
    assert all(r.customerId == "m000000009" and "m000000009" in r.message and "mocha" in r.message
               for r in alerts)


def test_big_spender_threshold_excludes_equal_nan_and_null(spark):
    prices = [5.0, 5.01, float("nan"), None, 500.0, -6.0]
    df = spark.createDataFrame([purchase(i, price=p) for i, p in enumerate(prices)], PURCHASE)
    assert sorted(r.src_offset for r in P.big_spenders(df).collect()) == [1, 4]


def test_rekey_by_time_uses_nested_date(spark):
    row = list(purchase(0, price=6.0))
    row[9] = ("x", dt.datetime(2024, 1, 1, 0, 0, 0, 123000))
    df = spark.createDataFrame([tuple(row), purchase(1, price=6.0)[:9] + (None, None)], PURCHASE)
    got = P.rekey_by_time(P.big_spenders(df)).collect()
    assert [(r.src_offset, r.key) for r in got] == [(0, 1704067200123)]


def test_item_upper_is_unicode_and_idempotent(spark):
    items = ["café au lait", "抹茶 latte", " flat white ", "straße", None]
    df = spark.createDataFrame([purchase(i, item=x) for i, x in enumerate(items)], PURCHASE)
    once = P.item_names_upper(df)
    assert [r.item for r in once.orderBy("src_offset").collect()] == \
        ["CAFÉ AU LAIT", "抹茶 LATTE", " FLAT WHITE ", "STRASSE", None]
    twice = once.select("src_partition", "src_offset", "key", F.upper("item").alias("item"))
    assert sorted(once.collect()) == sorted(twice.collect())
