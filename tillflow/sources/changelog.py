"""The reward-points store's change log.

Each record sets a customer's balance (a 4-byte big-endian signed integer)
or, with a null value, deletes it. The latest record per (partition, key)
wins; comparing structs (offset first) picks it in one aggregation whose
partial step runs on the map side, so a key rewritten often stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def int32_big_endian(value: Column) -> Column:
    """A 4-byte big-endian two's-complement integer as a bigint."""
    unsigned = F.conv(F.hex(value), 16, 10).cast("long")
    return F.when(unsigned >= F.lit(1 << 31), unsigned - F.lit(1 << 32)).otherwise(unsigned)


def restore_points_balances(changelog: DataFrame) -> DataFrame:
    """Each surviving key's latest balance per partition; deletions removed."""
    latest = changelog.groupBy("partition", "key").agg(
        F.max(F.struct("offset", "value")).alias("_last"))
    alive = latest.filter(F.col("_last.value").isNotNull())
    return alive.select(
        "partition",
        F.decode("key", "UTF-8").alias("customerId"),
        int32_big_endian(F.col("_last.value")).alias("totalPoints"))


def opening_balances(restored: DataFrame) -> DataFrame:
    """Per customer, the sum over partitions of the restored balances."""
    return restored.groupBy("customerId").agg(F.sum("totalPoints").cast("long").alias("totalPoints"))
