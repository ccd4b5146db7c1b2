"""Streaming aggregates kept as per-batch partial results.

Each micro-batch writes the partial aggregate of its own new records into
its batch folder (overwritten on replay); reading the table merges the
partials. Additive measures are summed, maxima maximised and distinct
counts merged as HyperLogLog sketches. No streaming state grows with the
number of groups, and records arriving late still land in their own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillflow.config import DEFAULT_RULES, Rules
from tillflow.functions import fold_case, is_watchlisted, region_of
from tillflow.operators.reports import utc_hour
from tillflow.operators.rewards import reward_points
from tillflow.sources.purchase_json import classify
from tillflow.streaming.batches import MergedTable, new_records, remember_positions, run_batches

SKETCH_LG_K = 14


def write_partial_batch(table: MergedTable, partial_of):
    """A function that adds the partial aggregate of one batch's new valid
    records to a table."""
    def write(records: DataFrame, batch_id: int) -> None:
        rows = new_records(classify(records).rows, table.folders, batch_id).persist()
        try:
            table.write(partial_of(rows.filter(F.col("reason").isNull())), batch_id)
            remember_positions(rows, table.folders, batch_id)
        finally:
            rows.unpersist()
    return write


def region_hour_partials(rules: Rules = DEFAULT_RULES):
    def partial(valid: DataFrame) -> DataFrame:
        scored = reward_points(valid, rules, keep=("store", "transactionDate"))
        routed = scored.withColumn("region", region_of(F.col("store"), rules)).filter(
            F.col("region").isNotNull())
        return routed.groupBy("region", utc_hour(F.col("transactionDate")).alias("hour")).agg(
            F.count(F.lit(1)).alias("purchases"), F.sum("points").cast("long").alias("points"))
    return partial


def merge_region_hours(partials: DataFrame) -> DataFrame:
    return partials.groupBy("region", "hour").agg(
        F.sum("purchases").cast("long").alias("purchases"), F.sum("points").cast("long").alias("points"))


def store_load_partials():
    def partial(valid: DataFrame) -> DataFrame:
        return valid.groupBy(fold_case(F.col("store")).alias("store"),
                             utc_hour(F.col("timestamp")).alias("hour")).agg(
            F.count(F.lit(1)).alias("purchases"), F.sum("quantity").cast("long").alias("units"))
    return partial


def merge_store_load(partials: DataFrame) -> DataFrame:
    return partials.groupBy("store", "hour").agg(
        F.sum("purchases").cast("long").alias("purchases"), F.sum("units").cast("long").alias("units"))


def alert_partials(rules: Rules = DEFAULT_RULES):
    def partial(valid: DataFrame) -> DataFrame:
        watched = valid.filter(is_watchlisted(F.col("key.customerId"), rules))
        return watched.groupBy(F.col("key.customerId").alias("key_customer")).agg(
            F.count(F.lit(1)).alias("alerts"), F.max("transactionDate").alias("last_alert"))
    return partial


def merge_alerts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("key_customer").agg(
        F.sum("alerts").cast("long").alias("alerts"), F.max("last_alert").alias("last_alert"))


def hourly_customer_sketches(lg_k: int = SKETCH_LG_K):
    def partial(valid: DataFrame) -> DataFrame:
        return valid.groupBy(utc_hour(F.col("timestamp")).alias("hour")).agg(
            F.hll_sketch_agg("customerId", lg_k).alias("sketch"))
    return partial


def merge_hourly_customers(partials: DataFrame) -> DataFrame:
    return partials.groupBy("hour").agg(F.hll_union_agg("sketch", True).alias("sketch"))


def hourly_customer_estimates(merged: DataFrame) -> DataFrame:
    return merged.select("hour", F.hll_sketch_estimate("sketch").cast("double").alias("customers_est"))


def run_partials(records: DataFrame, table: MergedTable, checkpoint: str, partial_of, available_now: bool = True):
    """Starts a query that keeps an aggregate table up to date."""
    return run_batches(records, write_partial_batch(table, partial_of), checkpoint, available_now)
