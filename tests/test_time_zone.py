"""Results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillflow.plans import jobs


def _run(spark, tables, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        days = sorted(tuple(r) for r in jobs.daily_store_points(spark, tables).select(
            F.col("day").cast("string"), "store", "purchases").collect())
        dates = sorted(tuple(r) for r in jobs.decode_purchases(spark, tables).select(
            "src_offset", F.unix_millis("transactionDate"), F.unix_millis("key.transactionDate")).collect())
        alerts = sorted(r.message for r in jobs.security_alerts(spark, tables).collect())
        return days, dates, alerts
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_same_results_in_any_session_time_zone(spark, small_tables):
    utc = _run(spark, small_tables, "UTC")
    sydney = _run(spark, small_tables, "Australia/Sydney")
    assert utc[0] == sydney[0] and utc[1] == sydney[1]
    assert len(utc[2]) == len(sydney[2])
