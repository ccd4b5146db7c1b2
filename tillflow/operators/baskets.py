"""Items bought together: on one card on one day."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillflow.config import written
from tillflow.operators.reports import utc_day


def items_bought_together(purchases: DataFrame) -> DataFrame:
    """(item_a, item_b, baskets, lift) for all pairs of items that share a basket.

    A basket is the set of items bought with one card on one UTC day. Lift is
    how many times more often the pair shares a basket than if the two items
    were bought independently. Purchases without item, date or full card
    number are left out.
    """
    card = F.col("creditCardNumber")
    known = purchases.where(F.col("item").isNotNull() & F.col("transactionDate").isNotNull() & (card != "") & ~card.contains("x"))
    # A digest stands for card and day, so no card number is written.
    basket = F.sha2(F.concat_ws("|", utc_day(F.col("transactionDate")).cast("string"), card), 256)
    rows = written(known.select(basket.alias("basket"), "item").distinct(), "baskets")
    total = rows.agg(F.count_distinct("basket")).first()[0]
    sizes = rows.groupBy("item").count()
    pairs = (rows.withColumnRenamed("item", "item_a").join(rows.withColumnRenamed("item", "item_b"), "basket")
             .where(F.col("item_a") < F.col("item_b")).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets")))
    of_a = sizes.select(F.col("item").alias("item_a"), F.col("count").alias("a"))
    of_b = sizes.select(F.col("item").alias("item_b"), F.col("count").alias("b"))
    lift = F.col("baskets") * F.lit(float(total)) / (F.col("a").cast("double") * F.col("b"))
    return pairs.join(of_a, "item_a").join(of_b, "item_b").select("item_a", "item_b", "baskets", lift.alias("lift"))
