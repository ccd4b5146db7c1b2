"""Loyalty rewards: per-purchase scoring, running balances and balances.

The running balance is a per-customer cumulative sum in arrival order
(partition, then offset). A plain window partitioned by customer would put
every purchase of one customer into one task, and the shared walk-in id
can hold a large share of all purchases. So the sum runs in two levels:

1. purchases are cut into blocks of ``block_span`` offsets; a window over
   (customer, partition, block) gives the running sum inside each block;
2. block totals (one row per customer and block, far fewer than
   purchases) get their own running sum per customer, the balance carried
   into each block;
3. the two are joined back on (customer, partition, block).

No task ever sorts more than ``block_span`` rows of one customer, and the
only full shuffle is the one on (customer, partition, block).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tillflow.config import DEFAULT_BLOCK_SPAN, DEFAULT_RULES, Rules
from tillflow.functions import reward_points_of, spend_cents

_BLOCK = ["customerId", "src_partition", "_block"]


def scorable(purchases: DataFrame) -> DataFrame:
    """Purchases that can be scored: customer, quantity and a real price."""
    return purchases.filter(F.col("customerId").isNotNull() & F.col("quantity").isNotNull()
                            & F.col("price").isNotNull() & ~F.isnan("price"))


def reward_points(purchases: DataFrame, rules: Rules = DEFAULT_RULES,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Spend in cents and points earned for each scorable purchase.

    ``keep`` names extra purchase columns to carry along (store, item, ...).
    """
    spend = spend_cents(F.col("price"), F.col("quantity"))
    return scorable(purchases).select(
        "src_partition", "src_offset", "customerId", *keep,
        spend.alias("spend"),
        reward_points_of(spend, rules.points_per_unit).alias("points"))


def running_rewards(scored: DataFrame, block_span: int = DEFAULT_BLOCK_SPAN,
                    opening: DataFrame | None = None, dedupe: bool = True) -> DataFrame:
    """One reward per scored purchase with the customer's running balance.

    ``scored`` has src_partition, src_offset, customerId, points, spend.
    ``opening`` (customerId, totalPoints) gives balances to start from.
    With ``dedupe``, rows repeated at the same position count once; the
    de-duplication shares the shuffle of the block window.
    """
    rows = scored.select("src_partition", "src_offset", "customerId", "points", "spend")
    rows = rows.withColumn("_block", F.floor(F.col("src_offset") / F.lit(block_span)).cast("long"))
    rows = rows.repartition(*_BLOCK)
    if dedupe:
        rows = rows.dropDuplicates(_BLOCK + ["src_offset"])
    in_block = (Window.partitionBy(*_BLOCK).orderBy("src_offset")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = rows.withColumn("_within", F.sum("points").over(in_block))

    # The block totals carry spend too, so both branches read the same
    # columns and the block shuffle above is computed once and reused.
    blocks = local.groupBy(*_BLOCK).agg(F.sum("points").alias("_block_points"),
                                        F.sum("spend").alias("_block_spend"))
    earlier = (Window.partitionBy("customerId").orderBy("src_partition", "_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = blocks.withColumn("_carried", F.coalesce(F.sum("_block_points").over(earlier),
                                                       F.lit(0).cast("long")))
    if opening is not None:
        start = opening.select("customerId", F.col("totalPoints").alias("_opening"))
        carried = carried.join(start, "customerId", "left").withColumn(
            "_carried", F.col("_carried") + F.coalesce(F.col("_opening"), F.lit(0).cast("long")))
    carried = carried.select(*_BLOCK, "_carried")

    out = local.join(carried, _BLOCK, "inner")
    return out.select(
        "src_partition", "src_offset", "customerId", "points", "spend",
        (F.col("_carried") + F.col("_within")).alias("totalPoints"),
        F.lit(None).cast("int").alias("timeSinceLastPurchase"))


def reward_balances(scored: DataFrame) -> DataFrame:
    """Each customer's balance: the sum of their points (partial aggregation
    on the map side keeps a hot customer cheap)."""
    return scored.groupBy("customerId").agg(F.sum("points").cast("long").alias("totalPoints"))


def simple_rewards(purchases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A reward per purchase whose total is its own points; keeps the key."""
    scored = reward_points(purchases, rules, keep=("key",))
    return scored.select("src_partition", "src_offset", "key", "customerId", "points", "spend",
                         F.col("points").alias("totalPoints"),
                         F.lit(None).cast("int").alias("timeSinceLastPurchase"))
