"""Synthetic purchases for load tests, drawn from observed domains.

Each generated purchase takes its customer, item, card and store uniformly
and independently from the distinct values seen in a purchase table, a
quantity from 1 to 9 and a unit price from 1.00 to 10.00 in cents. Draws
come from ``xxhash64(row id, seed, field)``, so the output is the same for
the same seed whatever the partitioning. The purchases are keyed and
stamped like shop requests (one millisecond apart from ``start``).

Domains are sorted with a distributed range sort and indexed densely:
each partition's rows are numbered by ``monotonically_increasing_id`` and
shifted by the row count of earlier partitions (a table of one row per
partition, broadcast back, bounded by the number of partitions). Indexed domains
are written once, so Spark knows their size: small ones are broadcast, and the
purchases are shuffled for large ones only, while their rows are still narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillflow.config import written

FIELDS = ("customerId", "item", "creditCardNumber", "store")
_LOW_BITS = (1 << 33) - 1


def dense_index(df: DataFrame, name: str = "_idx") -> DataFrame:
    """Adds a dense 0-based row index, partition by partition."""
    # Written first: a second run of ``df`` could split its rows otherwise.
    tagged = written(df.select("*", F.spark_partition_id().alias("_pid"),
                               F.monotonically_increasing_id().alias("_mid")), "numbered")
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    out = tagged.join(F.broadcast(starts), "_pid")
    return out.select(*df.columns, (F.col("_start") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
                      .alias(name))


def _draw(seed: int, field: str, n: Column) -> Column:
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(field)), n)


def generate_purchases(spark: SparkSession, source: DataFrame, rows: int | None = None, seed: int = 7,
                       start: str = "2026-04-01T00:00:00Z") -> DataFrame:
    """``rows`` synthetic purchases (default: as many as ``source`` has rows)."""
    if rows is None:
        rows = source.count()
    domains = []
    for field in FIELDS:
        # Sorting (a range-partitioned, distributed sort) makes each value's
        # index its rank, so draws do not depend on how the source is split.
        values = source.select(field).filter(F.col(field).isNotNull()).distinct().orderBy(field)
        domain = written(dense_index(values, f"_{field}"), "domain")
        domains.append((domain.count(), field, domain))
    gen = spark.range(rows)
    for size, field, domain in sorted(domains, key=lambda d: -d[0]):
        gen = gen.withColumn(f"_{field}", _draw(seed, field, F.lit(max(size, 1))))
        gen = gen.join(domain, f"_{field}", "left").drop(f"_{field}")
    base_ms = F.unix_millis(F.lit(start).cast("timestamp"))
    when = F.timestamp_millis(base_ms + F.col("id"))
    key = F.struct(F.col("customerId"), when.alias("transactionDate"))
    return gen.select(
        F.col("id").alias("request_id"), "customerId", "item",
        (F.lit(1) + _draw(seed, "quantity", F.lit(9))).cast("int").alias("quantity"),
        ((F.lit(100) + _draw(seed, "price", F.lit(901))) / F.lit(100.0)).alias("price"),
        "creditCardNumber", "store", when.alias("transactionDate"),
        key.alias("purchaseKey"), key.alias("key"))
