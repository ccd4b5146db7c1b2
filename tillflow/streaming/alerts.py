"""Time between a watch-listed purchase and its alert at the security desk.

Purchases and alert receipts arrive as two streams, either of them first and any
time apart. Both feed one keyed state, which holds for each topic position the
purchase's time and the earliest receipt, so no alert comes too late to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillflow.config import DEFAULT_RULES, Rules
from tillflow.functions import is_watchlisted
from tillflow.sources.purchase_json import classify
from tillflow.streaming.batches import MergedTable, run_batches

POSITION = ["src_partition", "src_offset"]


def _met(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*POSITION).agg(F.max("transactionDate").alias("transactionDate"), F.min("alerted_at").alias("alerted_at"))


def alert_times(records: DataFrame, receipts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(src_partition, src_offset, transactionDate, alerted_at) for positions
    that a batch of either stream touches, to be run in update mode."""
    watched = classify(records).rows.where(F.col("reason").isNull() & is_watchlisted(F.col("key.customerId"), rules))
    purchases = watched.select(*POSITION, "transactionDate", F.lit(None).cast("timestamp").alias("alerted_at"))
    return _met(purchases.unionByName(receipts.select(*POSITION, F.lit(None).cast("timestamp").alias("transactionDate"), F.col("received_at").alias("alerted_at"))))


def run_alert_times(records: DataFrame, receipts: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Starts a query that keeps the table of alert times up to date."""
    return run_batches(alert_times(records, receipts), MergedTable(out_dir, _met).write, checkpoint, available_now, mode="update")


def alert_delays(times: DataFrame) -> DataFrame:
    """Every watch-listed purchase with its first alert and the delay; both are
    null where none came. Receipts of other purchases are left out."""
    delay = F.unix_millis("alerted_at") - F.unix_millis("transactionDate")
    return times.where(F.col("transactionDate").isNotNull()).withColumn("delay_ms", delay)


def read_alert_delays(spark, out_dir: str) -> DataFrame:
    return alert_delays(MergedTable(out_dir, _met).read(spark))
