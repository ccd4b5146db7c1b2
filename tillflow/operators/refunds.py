"""Refunds of goods that the card never paid for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tillflow.operators.reports import utc_day

GOODS = ["creditCardNumber", "item", "unit_price"]
_BOUGHT, _RETURNED_BEFORE, _RETURNED = 0, 1, 2


def _movements(purchases: DataFrame, refund_turn: int, *copied: str) -> DataFrame:
    """Purchases and refunds as units that leave (below 0) or enter a card's claims."""
    card, price, quantity = F.col("creditCardNumber"), F.col("price"), F.col("quantity")
    known = purchases.where(F.col("item").isNotNull() & F.col("transactionDate").isNotNull() & (card != "") & ~card.contains("x")
                            & ~F.isnan("price") & (price != 0) & (quantity != 0) & ((price > 0) | (quantity > 0)))
    bought = (price > 0) & (quantity > 0)
    units = F.abs(quantity.cast("long"))
    return known.select(
        "creditCardNumber", "item", F.abs("price").alias("unit_price"), "transactionDate", utc_day(F.col("transactionDate")).alias("day"),
        F.when(bought, _BOUGHT).otherwise(refund_turn).alias("turn"), F.when(bought, -units).otherwise(units).alias("claim"), *copied)


def unbacked_refunds(archive: DataFrame, purchases: DataFrame) -> DataFrame:
    """Refunds among ``purchases`` that return more units than their card has
    paid for and not yet returned, with the units missing.

    ``archive`` holds earlier purchases and refunds; its redelivered copies
    count once. Cards, items and absolute prices are compared as written. At
    equal times purchases come first.

    Refunded less purchased units are summed in order of time. Wherever the sum
    rises above its highest value so far (0 at first), that rise was never paid
    for. Sums run within days, and each day starts from the total and the
    highest sum of earlier days, so goods that a card buys very often are split.
    """
    copied = ["src_partition", "src_offset", "customerId", "quantity", "price", "store"]
    earlier = _movements(archive.drop("src_offset").distinct(), _RETURNED_BEFORE)
    rows = _movements(purchases, _RETURNED, *copied).unionByName(earlier, allowMissingColumns=True)
    order = Window.partitionBy(*GOODS, "day").orderBy("transactionDate", "turn", "src_partition", "src_offset")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_day = rows.withColumn("claims", F.sum("claim").over(so_far)).withColumn("peak", F.max("claims").over(so_far)) \
        .withColumn("peak_before", F.lag("peak").over(order))
    days = in_day.groupBy(*GOODS, "day").agg(F.sum("claim").alias("total"), F.max("peak").alias("top"))
    past = Window.partitionBy(*GOODS).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("start", F.coalesce(F.sum("total").over(past), F.lit(0))) \
        .withColumn("highest", F.greatest(F.lit(0), F.max(F.col("start") + F.col("top")).over(past)))
    found = in_day.where(F.col("turn") == _RETURNED).join(carried.select(*GOODS, "day", "start", "highest"), [*GOODS, "day"])
    # greatest() passes over the null of a day's first movement.
    missing = F.greatest("highest", F.col("start") + F.col("peak")) - F.greatest("highest", F.col("start") + F.col("peak_before"))
    return found.withColumn("missing_units", missing).where(F.col("missing_units") > 0).select(
        "src_partition", "src_offset", "customerId", "item", "quantity", "price", "store", "transactionDate", "missing_units")
