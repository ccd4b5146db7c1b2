"""First purchases, kept in the keyed state of a streaming aggregation.

The state holds each customer's earliest purchase and the time of the batch that
first had the customer. Every batch hands on the customers it changes, so a new
customer is known by that time being the batch's own. Spark aggregates within each
task before it shuffles, so one id may have any number of purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillflow.sources.purchase_json import classify
from tillflow.streaming.batches import MergedTable, run_batches

NEW_CUSTOMERS = "new_customers"


def customer_changes(records: DataFrame) -> DataFrame:
    """(customerId, first_purchase, is_new) for customers of a streaming topic
    whose purchases a batch holds, to be run in update mode."""
    valid = classify(records).rows.where(F.col("reason").isNull()).withColumn("batch_time", F.current_timestamp())
    state = valid.groupBy("customerId").agg(F.min("transactionDate").alias("first_purchase"), F.min("batch_time").alias("first_seen"))
    return state.select("customerId", "first_purchase", (F.col("first_seen") == F.current_timestamp()).alias("is_new"))


def _earliest(changes: DataFrame) -> DataFrame:
    return changes.groupBy("customerId").agg(F.min("first_purchase").alias("first_purchase"))


def first_purchases(out_dir: str) -> MergedTable:
    """The table of first purchases that the stream keeps."""
    return MergedTable(out_dir, _earliest)


def run_first_purchases(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, report=None):
    """Starts a query that keeps every customer's first purchase.

    Each batch adds its new customers to the output ``new_customers``, once each,
    also across restarts; ``report``, if given, is called with them and the
    batch's id. A late purchase moves a date back without a new report.
    """
    table = first_purchases(out_dir)

    def write(changes: DataFrame, batch_id: int) -> None:
        # Written once: reading the changes twice would run the batch twice.
        table.folders.write(changes, "changes", batch_id)
        changed = table.folders.read(changes.sparkSession, "changes", [batch_id])
        new = changed.where("is_new").select("customerId", "first_purchase")
        table.folders.write(new, NEW_CUSTOMERS, batch_id)
        if report:
            report(new, batch_id)
        table.write(changed.select("customerId", "first_purchase"), batch_id)
    return run_batches(customer_changes(records), write, checkpoint, available_now, mode="update")
