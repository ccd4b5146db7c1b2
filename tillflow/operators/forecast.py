"""Hourly demand forecast per store.

A seasonal profile: for every store, the share of its purchases that falls on
each weekday and hour of day (hours without sales count as zero), scaled by the
store's level in the last weeks. The forecast covers the hours after a given time.
Everything is a group-by over purchases; the future hours are generated per store
with ``sequence``, so nothing passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from tillflow.functions import fold_case

_HOUR_MS = 3_600_000
_WEEK_MS = 7 * 24 * _HOUR_MS


def _slot(ts):
    # Weekday (0 is Thursday, as 1970-01-01 was) and hour of day, in UTC
    # whatever the session time zone.
    hours = F.floor(F.unix_millis(ts) / F.lit(_HOUR_MS))
    return [F.pmod(F.floor(hours / 24), F.lit(7)).alias("dow"), F.pmod(hours, F.lit(24)).alias("hod")]


def store_demand_forecast(history: DataFrame, as_of: dt.datetime, horizon_hours: int = 168,
                          recent_weeks: int = 4, history_weeks: int = 52) -> DataFrame:
    """``history`` has store, transactionDate and spend, one row per purchase.

    The forecast begins with the hour after ``as_of`` (UTC) and rests on the
    ``history_weeks`` before it: earlier and later dates are ignored. No store's
    purchases change another store's forecast.
    """
    last = int(as_of.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    h = history.filter(F.col("store").isNotNull()).select(
        fold_case(F.col("store")).alias("store"), "spend", F.unix_millis("transactionDate").alias("_ms"))
    h = h.filter((F.col("_ms") <= last) & (F.col("_ms") > last - history_weeks * _WEEK_MS))
    hourly = h.withColumn("hour", F.timestamp_millis(F.floor(F.col("_ms") / _HOUR_MS) * _HOUR_MS))
    profile = hourly.groupBy("store", *_slot(F.col("hour"))).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("spend").alias("_s"))
    # Each slot's share of the store's purchases, times its recent ones a week.
    weeks = F.greatest((F.lit(last) - F.min("_ms")) / F.lit(_WEEK_MS), F.lit(1.0 / 168))
    recent = F.count_if(F.col("_ms") > last - recent_weeks * _WEEK_MS)
    level = h.groupBy("store").agg((recent / F.least(F.lit(float(recent_weeks)), weeks) / F.count(F.lit(1))).alias("_level"))

    start = F.timestamp_millis((F.floor(F.lit(last) / _HOUR_MS) + 1) * _HOUR_MS)
    future = level.select("store", "_level", F.explode(F.sequence(
        start, start + F.make_interval(hours=F.lit(horizon_hours - 1)),
        F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    future = future.select("*", *_slot(F.col("hour")))
    out = future.join(profile, ["store", "dow", "hod"], "left")
    return out.select(
        "store", "hour",
        (F.coalesce(F.col("_n"), F.lit(0)) * F.col("_level")).alias("purchases_forecast"),
        (F.coalesce(F.col("_s"), F.lit(0.0)) * F.col("_level")).alias("spend_forecast"))
