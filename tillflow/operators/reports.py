"""Aggregate reports over scored purchases.

All of them are group-bys whose partial aggregation runs before the
shuffle, so a hot store or customer costs one partial row per task.
Calendar days and hours are taken in UTC from epoch arithmetic, whatever
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillflow.config import DEFAULT_BLOCK_SPAN, DEFAULT_RULES, Rules, written
from tillflow.functions import fold_case, region_of
from tillflow.operators.ranking import top_k_with_ties

_DAY_MS = 86_400_000
_HOUR_MS = 3_600_000


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / F.lit(_DAY_MS)).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.timestamp_millis(F.floor(F.unix_millis(ts) / F.lit(_HOUR_MS)) * F.lit(_HOUR_MS))


def _totals(grouped) -> DataFrame:
    return grouped.agg(F.count(F.lit(1)).alias("purchases"),
                       F.sum("spend").alias("spend"),
                       F.sum("points").cast("long").alias("points"))


def region_points_totals(scored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Purchases, spend and points per region; unrouted stores form 'none'."""
    region = F.coalesce(region_of(F.col("store"), rules), F.lit("none"))
    return _totals(scored.groupBy(region.alias("region")))


def store_sales_summary(scored: DataFrame) -> DataFrame:
    """Purchases, units, spend and points per case-folded store code."""
    g = scored.groupBy(fold_case(F.col("store")).alias("store"))
    return g.agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum("quantity").cast("long").alias("units"),
                 F.sum("spend").alias("spend"),
                 F.sum("points").cast("long").alias("points"))


def customer_reward_statement(scored: DataFrame) -> DataFrame:
    """Per customer: purchases, spend, balance, first and last purchase time."""
    return scored.groupBy("customerId").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("spend").alias("spend"),
        F.sum("points").cast("long").alias("totalPoints"),
        F.min("transactionDate").alias("first_purchase"),
        F.max("transactionDate").alias("last_purchase"))


def daily_store_points(scored: DataFrame) -> DataFrame:
    """Purchases, spend and points per UTC day and case-folded store."""
    dated = scored.filter(F.col("transactionDate").isNotNull())
    return _totals(dated.groupBy(utc_day(F.col("transactionDate")).alias("day"),
                                 fold_case(F.col("store")).alias("store")))


def bigspender_share_by_store(purchases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Share of purchases above the price threshold per case-folded store."""
    priced = purchases.filter(F.col("price").isNotNull() & ~F.isnan("price"))
    big = F.when(F.col("price") > F.lit(rules.big_spender_price), 1).otherwise(0)
    g = priced.groupBy(fold_case(F.col("store")).alias("store")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(big).cast("long").alias("big_spenders"))
    return g.withColumn("share", F.col("big_spenders") / F.col("purchases"))


def top_items_by_spend(scored: DataFrame, k: int = 10) -> DataFrame:
    """The k items with the highest total spend, ties at the boundary kept.

    Spend is summed in whole cents, so equal totals are equal whatever the
    order in which purchases are added.
    """
    cents = F.round(F.col("spend") * 100).cast("bigint")
    items = scored.filter(F.col("item").isNotNull()).groupBy("item").agg(
        F.sum(cents).alias("cents"), F.count(F.lit(1)).alias("purchases"))
    top = top_k_with_ties(written(items, "item-totals"), "cents", k)
    return top.select("rank", "item", (F.col("cents") / 100).alias("spend"), "purchases")


def top_customers_by_points(balances: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the largest balances, ties at the boundary kept."""
    return top_k_with_ties(written(balances, "balances"), "totalPoints", k).select("rank", "customerId", "totalPoints")


def purchase_gaps(purchases: DataFrame, block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Milliseconds since the customer's previous purchase in arrival order.

    Like the running balance, the look-back runs inside blocks of offsets
    (so one customer never lands in one task) and the first row of a block
    looks at the last row of the customer's closest earlier block.
    Rows repeated at the same position count once.
    """
    blk = ["customerId", "src_partition", "_block"]
    rows = purchases.filter(F.col("customerId").isNotNull() & F.col("transactionDate").isNotNull())
    rows = rows.select("src_partition", "src_offset", "customerId",
                       F.unix_millis("transactionDate").alias("_ms"))
    rows = rows.withColumn("_block", F.floor(F.col("src_offset") / F.lit(block_span)).cast("long"))
    rows = rows.repartition(*blk).dropDuplicates(blk + ["src_offset"])
    w = Window.partitionBy(*blk).orderBy("src_offset")
    local = rows.withColumn("_prev", F.lag("_ms").over(w))
    last = local.groupBy(*blk).agg(F.max_by("_ms", "src_offset").alias("_last"))
    before = Window.partitionBy("customerId").orderBy("src_partition", "_block")
    carried = last.select(*blk, F.lag("_last").over(before).alias("_carried"))
    out = local.join(carried, blk)
    return out.select("src_partition", "src_offset", "customerId",
                      (F.col("_ms") - F.coalesce("_prev", "_carried")).alias("gap_ms"))
