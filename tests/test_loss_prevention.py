"""Unbacked refunds and card breach points against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from tillflow.operators.refunds import unbacked_refunds
from tillflow.plans import jobs
from tillflow.schemas import PURCHASE

CITIES = ("SYD", "BNE", "MLB", "ADE", "PTH")


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _missing_units(archive, topic) -> dict:
    """Plays every purchase and refund in order, one card, item and price at a time."""
    moves, seen = defaultdict(list), set()
    for from_topic, rows in ((False, archive), (True, topic)):
        for r in rows:
            if not from_topic:
                content = repr((r.src_partition, *r[2:]))
                if content in seen:
                    continue
                seen.add(content)
            if r.item is None or r.transactionDate is None or not r.creditCardNumber or "x" in r.creditCardNumber:
                continue
            if not r.price or not r.quantity or math.isnan(r.price) or (r.price < 0 and r.quantity < 0):
                continue
            bought = r.price > 0 and r.quantity > 0
            turn = 0 if bought else 1 + from_topic
            moves[r.creditCardNumber, r.item, abs(r.price)].append((r.transactionDate, turn, r.src_partition, r.src_offset, abs(r.quantity)))
    missing = {}
    for rows in moves.values():
        left = 0
        for _, turn, partition, offset, units in sorted(rows):
            if turn == 0:
                left += units
                continue
            if turn == 2 and units > left:
                missing[partition, offset] = units - left
            left = max(left - units, 0)
    return missing


def test_unbacked_refunds(spark, tables):
    columns = PURCHASE.names
    topic = jobs.deduplicated_purchases(spark, tables).select(columns).collect()
    want = _missing_units(jobs._archive(spark, tables).select(columns).collect(), topic)
    got = jobs.unbacked_refunds(spark, tables).collect()
    assert {(r.src_partition, r.src_offset): r.missing_units for r in got} == want and len(got) == len(want)
    source = {(r.src_partition, r.src_offset): r for r in topic}
    assert all(tuple(r[2:8]) == tuple(source[r[0], r[1]][c] for c in r.__fields__[2:8]) for r in got)


def test_refunds_take_units_over_several_days(spark):
    def row(offset, day, quantity, price=4.0):
        return (0, offset, "c", "tea", quantity, price, "1-2-3-4", "SYD", dt.datetime(2026, 3, day), None, None)

    # The copy at offset 2 counts once: three units are bought, two come back in time.
    archive = spark.createDataFrame([row(1, 1, 3), row(2, 1, 3)], PURCHASE)
    topic = spark.createDataFrame([row(1, 2, -2), row(2, 3, -2), row(3, 3, 1), row(4, 4, 5, -4.0), row(5, 4, 1), row(6, 5, -1, 5.0)], PURCHASE)
    got = {r.src_offset: r.missing_units for r in unbacked_refunds(archive, topic).collect()}
    # On day 3 the purchase comes first; on day 4 only the same day's unit is left.
    assert got == {4: 4, 6: 1}


def test_breach_points(spark, tables):
    by_card = defaultdict(list)
    for r in jobs.deduplicated_purchases(spark, tables).collect():
        if r.store.upper() in CITIES and r.creditCardNumber and "x" not in r.creditCardNumber:
            by_card[r.creditCardNumber].append((r.transactionDate, r.src_partition, r.src_offset, r.store.upper()))
    used, copied, alerted = defaultdict(set), defaultdict(set), 0
    for card, rows in by_card.items():
        rows.sort()
        alerts = [b for a, b in zip(rows, rows[1:]) if a[3] != b[3] and b[0] - a[0] < dt.timedelta(hours=1)]
        alerted += bool(alerts)
        for r in rows:
            used[r[3], r[0].date()].add(card)
            if alerts and r < alerts[0]:
                copied[r[3], r[0].date()].add(card)
    got = {(r.store, r.day): (r.copied_cards, r.cards, r.lift) for r in jobs.card_breach_points(spark, tables).collect()}
    assert set(got) == set(copied)
    for at, cards in copied.items():
        share = len(cards) / len(used[at])
        assert got[at] == (len(cards), len(used[at]), pytest.approx(share / (alerted / len(by_card))))
