"""Ranks without funnelling the table, or a large group, through one task.

For the top k, a global window would sort every row in a single task. Instead the k-th
largest value is found with a distributed ``ORDER BY ... LIMIT k`` (each
task keeps its own k best, then k x tasks rows are merged), rows at or
above it are kept, and ranks are computed over the distinct kept values,
of which there are at most k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillflow.config import written


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + number of rows with a larger value) is at most k.

    Rows with a null value are not ranked.
    """
    ranked = df.filter(F.col(value).isNotNull())
    kth = ranked.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value))
    kept = ranked.filter(F.col(value) >= kth.scalar())
    levels = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    above = (Window.orderBy(F.col(value).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    levels = levels.select(value, (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0)))
                           .cast("int").alias(rank_col))
    # levels holds at most k rows (one per distinct value at or above the k-th).
    return kept.join(F.broadcast(levels), value).filter(F.col(rank_col) <= k)


def numbered(df: DataFrame, group: str, order: list[Column], name: str = "place") -> DataFrame:
    """``df`` with each row's place in its group, from 1, in the given order.

    Rows are sorted by range over all tasks, however large a group is, and
    written. Each task's row count then tells where the next one goes on, and a
    group's first row where its places begin.
    """
    ordered = written(df.orderBy(group, *order).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    # The id holds the task's number above 33 bits for the row's number in it.
    task = F.shiftright("_at", 33)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task.
    tasks = ordered.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n")) \
        .select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    rows = ordered.withColumn("_task", task).join(tasks, "_task") \
        .withColumn("_row", F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
    firsts = rows.groupBy(group).agg(F.min("_row").alias("_first"))
    return rows.join(firsts, group).select(*df.columns, (F.col("_row") - F.col("_first") + 1).alias(name))
