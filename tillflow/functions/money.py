"""Spend and loyalty points.

Spend is the double product ``price * quantity`` rounded half away from
zero to whole cents, judged on the product's exact binary value (so 8.495,
stored a little below the tie, rounds down to 8.49). Points are the spend
rounded half away from zero to a whole unit, times the multiplier.

Spark's ``round`` works on the shortest decimal form of a double and would
turn 8.495 into 8.50, so the cent rounding is done with plain double
arithmetic whose steps are exact near a tie:

    a = |x|, n = floor(100 a)
    d = ((64 a - (n + 0.5)) + 32 a) + 4 a      # 100 a - (n + 1/2), exactly
    spend = sign(x) * (n + [d >= 0]) / 100

64 a, 32 a and 4 a are exact (powers of two) and the additions in this
order lose nothing when ``100 a`` lies within a cent of ``n + 1/2``.
"""

from pyspark.sql import Column, functions as F


def spend_cents(price: Column, quantity: Column) -> Column:
    """``price * quantity`` rounded half-up (away from zero) to cents."""
    x = price * quantity.cast("double")
    a = F.abs(x)
    n = F.floor(a * F.lit(100.0)).cast("double")
    d = ((a * F.lit(64.0) - (n + F.lit(0.5))) + a * F.lit(32.0)) + a * F.lit(4.0)
    up = F.when(d >= 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return F.signum(x) * (n + up) / F.lit(100.0)


def reward_points_of(spend: Column, points_per_unit: int = 10) -> Column:
    """Spend rounded half-up to a whole unit, times the multiplier (bigint)."""
    return F.round(spend, 0).cast("long") * F.lit(points_per_unit).cast("long")
