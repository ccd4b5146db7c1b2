"""Typed purchase archives and shop purchase requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillflow.schemas import PURCHASE_COLUMNS


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """A typed purchase table (decoded purchases with their topic position)."""
    return spark.read.parquet(path).select(*PURCHASE_COLUMNS)


_REQUIRED = ("customerId", "creditCardNumber", "store", "quantity", "price")


def ingest_purchases(requests: DataFrame) -> DataFrame:
    """Keyed purchase rows from shop requests, stamped with the request time.

    Requests missing a required field are rejected (an item may be absent).
    A retried request (same request_id) becomes one purchase. The purchase
    key and the record key are both (customerId, transactionDate).
    """
    ok = F.lit(True)
    for c in _REQUIRED:
        ok = ok & F.col(c).isNotNull()
    when = F.date_trunc("millisecond", F.col("requested_at"))
    key = F.struct(F.col("customerId"), when.alias("transactionDate"))
    rows = requests.filter(ok).select(
        "request_id", "customerId", "item", "quantity", "price", "creditCardNumber", "store",
        when.alias("transactionDate"), key.alias("purchaseKey"), key.alias("key"))
    return rows.dropDuplicates(["request_id"])


def duplicate_requests(requests: DataFrame) -> DataFrame:
    """Request ids received more than once, with their number of rows."""
    counts = requests.groupBy("request_id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") > 1)

