"""Data-quality findings: copies, disagreements, late and unroutable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillflow.config import DEFAULT_RULES, Rules
from tillflow.functions import card_parts, fold_case, region_of
from tillflow.schemas import PURCHASE_COLUMNS

HOUR_MS = 3_600_000


def _all_equal(a, b, c):
    return a.eqNullSafe(b) & b.eqNullSafe(c)


def key_copy_mismatches(purchases: DataFrame) -> DataFrame:
    """Rows whose record key, nested key and value disagree on customer or date."""
    cust = ~_all_equal(F.col("key.customerId"), F.col("purchaseKey.customerId"), F.col("customerId"))
    date = ~_all_equal(F.col("key.transactionDate"), F.col("purchaseKey.transactionDate"),
                       F.col("transactionDate"))
    flagged = purchases.select("src_partition", "src_offset", cust.alias("customer_differs"),
                               date.alias("date_differs"))
    return flagged.filter(F.col("customer_differs") | F.col("date_differs"))


def _digest(c: str):
    # SHA-256 of the payload bytes stands in for the bytes in the shuffle;
    # a null payload keeps a null digest, and nulls group together.
    return F.sha2(F.col(c), 256)


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Identical key and value bytes delivered at several offsets of a partition."""
    rows = records.filter(F.col("value").isNotNull()).select(
        "partition", "offset", _digest("key").alias("_k"), _digest("value").alias("_v"))
    groups = rows.groupBy("partition", "_k", "_v").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("copies"))
    return groups.filter(F.col("copies") >= 2).select(
        F.col("partition").alias("src_partition"), "first_offset", "last_offset", "copies")


def first_deliveries(valid: DataFrame, columns: list[str] = PURCHASE_COLUMNS) -> DataFrame:
    """``columns`` of valid purchases with redelivered copies removed (first
    offset kept).

    ``valid`` carries digests of the key and value bytes (``_k``, ``_v``);
    records are copies when partition and both digests are equal.
    """
    row = F.struct(*columns)
    first = valid.groupBy(F.col("src_partition").alias("_p"), "_k", "_v").agg(F.min_by(row, "src_offset").alias("row"))
    return first.select("row.*")


def points_corrections(scored: DataFrame) -> DataFrame:
    """Customers credited for redelivered purchases, and what puts them right.

    ``scored`` has the points of every valid record and digests of its bytes
    (``_k``, ``_v``). Identical records earn the same points, so each group of
    copies counts once for what is due and once per offset for what was credited.
    """
    copies = scored.groupBy("src_partition", "_k", "_v").agg(
        F.max("customerId").alias("customerId"), F.max("points").alias("points"), F.count_distinct("src_offset").alias("copies"))
    sums = copies.groupBy("customerId").agg(
        F.sum(F.col("points") * F.col("copies")).cast("bigint").alias("credited"), F.sum("points").cast("bigint").alias("due"))
    return sums.withColumn("correction", F.col("due") - F.col("credited")).where(F.col("correction") != 0)


def late_arrivals(valid_with_time: DataFrame, allowed_ms: int = HOUR_MS) -> DataFrame:
    """Valid purchases whose broker time trails their date by more than allowed."""
    delay = F.unix_millis("timestamp") - F.unix_millis("transactionDate")
    return valid_with_time.select("src_partition", "src_offset", "transactionDate", "timestamp",
                                  delay.alias("delay_ms")).filter(F.col("delay_ms") > allowed_ms)


def customer_case_collisions(purchases: DataFrame) -> DataFrame:
    """Customer ids that differ only in case, each holding its own balance."""
    named = purchases.filter(F.col("customerId").isNotNull())
    g = named.groupBy(fold_case(F.col("customerId")).alias("customer_upper")).agg(
        F.count_distinct("customerId").alias("spellings"),
        F.count(F.lit(1)).alias("purchases"))
    return g.filter(F.col("spellings") >= 2)


def unrouted_stores(purchases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Purchases per exact store code that neither region takes."""
    dropped = purchases.filter(region_of(F.col("store"), rules).isNull())
    return dropped.groupBy("store").agg(F.count(F.lit(1)).alias("purchases"))


def invalid_card_formats(purchases: DataFrame) -> DataFrame:
    """Rows whose card has fewer than four groups and masks to a bare 'xxxx'."""
    parts = card_parts(F.col("creditCardNumber"))
    rows = purchases.filter(F.col("creditCardNumber").isNotNull()).select(
        "src_partition", "src_offset", "customerId", parts.alias("parts"))
    return rows.filter(F.col("parts") < 4)


def key_collisions(rekeyed: DataFrame) -> DataFrame:
    """Keys carried by several records, which a compacted topic would collapse."""
    counts = rekeyed.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    return counts.filter(F.col("records") >= 2)


def reason_counts(rejected: DataFrame) -> DataFrame:
    """Quarantined records per rejection reason."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("records"))

