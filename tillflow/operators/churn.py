"""The risk that a customer does not come back within a month.

Customers are described by when and how often they bought, seen from a given
day. The model learns from the archive up to a month before its end, where it
is known who came back, and then scores everyone as of the end.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from tillflow.config import written

DAY_MS = 86_400_000
MONTH_MS = 30 * DAY_MS
MEASURES = ["since_last", "in_week", "in_month", "active_days", "usual_gap", "overdue"]


def customer_habits(visits: DataFrame, as_of_ms: int) -> DataFrame:
    """Per customer: days since the last purchase, purchases in the last week
    and month, days with purchases, the usual gap between these, and how long
    the customer is overdue by that gap. Counts cover the month before ``as_of_ms``."""
    ago = (as_of_ms - F.col("ms")) / DAY_MS
    seen = visits.where(F.col("ms") <= as_of_ms)
    month = ago < 30
    per = seen.groupBy("customerId").agg(
        F.min(F.least(ago, F.lit(60.0))).alias("last"), F.sum((ago < 7).cast("int")).alias("week"), F.sum(month.cast("int")).alias("month"),
        F.count_distinct(F.when(month, F.floor(ago))).alias("days"))
    gap = 30 / (F.col("days") + 1)
    return per.select("customerId", F.log1p("last").alias("since_last"), F.log1p("week").alias("in_week"),
                      F.log1p("month").alias("in_month"), F.log1p("days").alias("active_days"),
                      F.log(gap).alias("usual_gap"), F.log1p(F.col("last") / gap).alias("overdue"))


def last_busy_day(visits: DataFrame) -> int:
    """End of the last day (UTC milliseconds) with at least a hundredth of the
    busiest day's purchases: a few wrong dates lie behind it."""
    days = visits.where("ms IS NOT NULL").groupBy(F.floor(F.col("ms") / DAY_MS).alias("day")).count()
    busiest = days.agg(F.max("count")).first()[0] or 0
    return ((days.where(F.col("count") >= busiest / 100).agg(F.max("day")).first()[0] or 0) + 1) * DAY_MS - 1


def _known_outcomes(visits: DataFrame, as_of_ms: int) -> DataFrame:
    """Habits of a day, and who bought nothing in the month after it."""
    back = visits.where((F.col("ms") > as_of_ms) & (F.col("ms") <= as_of_ms + MONTH_MS)).select("customerId").distinct().withColumn("lost", F.lit(0.0))
    return written(customer_habits(visits, as_of_ms).join(back, "customerId", "left").fillna(1.0, ["lost"]), "churn-outcomes")


def churn_risk(purchases: DataFrame, model_folder: str, as_of_ms: int | None = None) -> DataFrame:
    """(customerId, risk) for every customer with an id.

    Risks are seen from ``as_of_ms``, by default the end of the last busy day;
    later dates are ignored. ``model_folder`` receives the trained ``model`` and
    its ``validation``: how well a model of two weeks earlier ranks the customers
    of the last known month (area under the ROC curve). Where everyone or nobody
    came back there is nothing to learn, and all risks are the share of lost
    customers.
    """
    visits = written(purchases.where(F.col("customerId").isNotNull()).select("customerId", F.unix_millis("transactionDate").alias("ms")), "visits")
    everyone = visits.select("customerId").distinct()
    end = last_busy_day(visits) if as_of_ms is None else as_of_ms
    known = _known_outcomes(visits, end - MONTH_MS)
    share = known.agg(F.avg("lost")).first()[0]
    if share in (None, 0.0, 1.0):
        return everyone.withColumn("risk", F.lit(share or 0.0))
    steps = [VectorAssembler(inputCols=MEASURES, outputCol="measures"), StandardScaler(inputCol="measures", outputCol="features", withMean=True),
             LogisticRegression(labelCol="lost", regParam=0.001)]
    earlier = _known_outcomes(visits, end - MONTH_MS - 14 * DAY_MS)
    if earlier.select("lost").distinct().count() == 2:
        ranked = BinaryClassificationEvaluator(labelCol="lost").evaluate(Pipeline(stages=steps).fit(earlier).transform(known))
        spark = purchases.sparkSession
        spark.range(1).select(F.lit(ranked).alias("area_under_roc")).write.parquet(f"{model_folder}/validation")
    Pipeline(stages=steps).fit(known).write().save(f"{model_folder}/model")
    scored = PipelineModel.load(f"{model_folder}/model").transform(customer_habits(visits, end))
    risks = scored.select("customerId", vector_to_array("probability")[1].alias("risk"))
    # Customers whose purchases have no usable date keep the average risk.
    return everyone.join(risks, "customerId", "left").fillna(share, ["risk"])
