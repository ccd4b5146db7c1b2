"""Scalar rules: card masking and the two half-up roundings."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tillflow.functions import card_parts, mask_card, reward_points_of, spend_cents

MASK_CASES = [
    ("5105-1051-0510-5100", "xxxx-xxxx-xxxx-5100", 4),
    ("4111111111111111", "xxxx", 1),
    ("1-2-3", "xxxx", 3),
    ("1-2-3-", "xxxx", 3),
    ("1-2-3-4-5", "xxxx-xxxx-xxxx-4", 5),
    ("1-2-3--5", "xxxx-xxxx-xxxx-", 5),
    ("---4", "xxxx-xxxx-xxxx-4", 4),
    ("1-2-3-456789", "xxxx-xxxx-xxxx-456789", 4),
    ("---", "xxxx", 0),
    ("", "xxxx", 0),
    ("4111 1111 1111 1111", "xxxx", 1),
    ("xxxx-xxxx-xxxx-1111", "xxxx-xxxx-xxxx-1111", 4),
    (None, None, None),
]


def test_masking_cases(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in MASK_CASES], "card string")
    got = df.select(mask_card(F.col("card")).alias("m"), card_parts(F.col("card")).alias("n")).collect()
    assert [(r.m, r.n) for r in got] == [(m, n) for _, m, n in MASK_CASES]


def test_masking_twice_changes_nothing_when_the_fourth_group_is_kept(spark):
    # An empty fourth group ('1-2-3--5') masks to 'xxxx-xxxx-xxxx-', whose
    # trailing dash is then dropped by a second masking; every other card
    # is unchanged by masking again.
    df = spark.createDataFrame([(c,) for c, _, _ in MASK_CASES], "card string")
    once = df.select(mask_card(F.col("card")).alias("card"))
    twice = once.select(mask_card(F.col("card")).alias("card"))
    pairs = list(zip(once.collect(), twice.collect()))
    for a, b in pairs:
        if a.card != "xxxx-xxxx-xxxx-":
            assert a == b
    assert ("xxxx-xxxx-xxxx-", "xxxx") in [(a.card, b.card) for a, b in pairs]


SCORE_CASES = [
    (3.50, 2, 7.00, 70), (2.49, 1, 2.49, 20), (2.50, 1, 2.50, 30), (1.10, 3, 3.30, 30),
    (0.49, 1, 0.49, 0), (10.00, 9, 90.00, 900), (-2.50, 1, -2.50, -30), (1.125, 1, 1.13, 10),
    (1.495, 1, 1.50, 20), (1.005, 1, 1.00, 10), (2.675, 1, 2.67, 30), (8.495, 1, 8.49, 80),
]


def test_scoring_cases(spark):
    df = spark.createDataFrame([(p, q) for p, q, _, _ in SCORE_CASES], "price double, quantity int")
    s = spend_cents(F.col("price"), F.col("quantity"))
    got = df.select(s.alias("spend"), reward_points_of(s).alias("points")).collect()
    assert [(r.spend, r.points) for r in got] == [(s, p) for _, _, s, p in SCORE_CASES]


def exact_spend(price: float, quantity: int) -> float:
    product = price * quantity
    return float(Decimal(product).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def exact_points(spend: float) -> int:
    return int(Decimal(spend).quantize(Decimal("1"), rounding=ROUND_HALF_UP)) * 10


prices = st.one_of(
    st.integers(-100_000, 100_000).map(lambda c: c / 1000),
    st.integers(-10_000_000, 10_000_000).map(lambda c: c / 200),
    st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(prices, st.integers(-3, 40)), min_size=1, max_size=200))
def test_scoring_matches_exact_decimal_rounding(spark, rows):
    df = spark.createDataFrame(rows, "price double, quantity int")
    s = spend_cents(F.col("price"), F.col("quantity"))
    got = df.select(s.alias("spend"), reward_points_of(s).alias("points")).collect()
    for (price, qty), r in zip(rows, got):
        want = exact_spend(price, qty)
        assert r.spend == want or (r.spend == 0 and want == 0), (price, qty, r.spend, want)
        assert r.points == exact_points(want), (price, qty, r.points)
