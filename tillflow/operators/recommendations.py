"""Items that customers haven't bought yet and will probably like.

A customer's taste is read from the item they bought most often, their
favourite. What other customers with that favourite bought is weighed against
what everybody buys, so a rare favourite leads to popular items and a common one
to its own. Both are kept as ranked lists; a customer who has bought b items
finds the best five others among the first b + 5 of each list, so the work grows
with the number of purchases and no pairs of items or customers are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tillflow.config import written
from tillflow.operators.churn import DAY_MS, last_busy_day
from tillflow.operators.ranking import numbered

# How many customers' worth of general taste is mixed into that of a favourite's buyers.
GENERAL_WEIGHT = 50.0


def _bought(visits: DataFrame) -> DataFrame:
    """(customerId, item, times), each pair once."""
    return written(visits.groupBy("customerId", "item").agg(F.count(F.lit(1)).alias("times")), "bought-items")


def _customers(bought: DataFrame) -> DataFrame:
    """Each customer's favourite and number of different items."""
    return bought.groupBy("customerId").agg(F.max_by("item", F.struct("times", "item")).alias("favourite"), F.count(F.lit(1)).alias("items"))


def learn_tastes(bought: DataFrame, folder: str) -> None:
    """Writes the model: ``popular`` (item, share of all customers, place) and
    ``tastes`` (favourite, item, score, place), with the favourites' ``buyers``."""
    customers = _customers(bought)
    everyone = customers.count()
    popular = bought.groupBy("item").agg((F.count(F.lit(1)) / F.lit(float(max(everyone, 1)))).alias("share"))
    numbered(popular.withColumn("all", F.lit(0)), "all", [F.desc("share"), F.col("item")]).drop("all").write.parquet(f"{folder}/popular")
    popular = bought.sparkSession.read.parquet(f"{folder}/popular")
    customers.groupBy("favourite").agg(F.count(F.lit(1)).alias("buyers")).write.parquet(f"{folder}/buyers")
    buyers = bought.sparkSession.read.parquet(f"{folder}/buyers")
    together = bought.join(customers, "customerId").groupBy("favourite", "item").agg(F.count(F.lit(1)).alias("both"))
    score = (F.col("both") + GENERAL_WEIGHT * F.col("share")) / (F.col("buyers") + GENERAL_WEIGHT)
    tastes = together.join(buyers, "favourite").join(popular, "item").select("favourite", "item", score.alias("score"))
    numbered(tastes, "favourite", [F.desc("score"), F.col("item")]).write.parquet(f"{folder}/tastes")


def recommend(bought: DataFrame, folder: str, count: int = 5, personal: bool = True) -> DataFrame:
    """(customerId, rank, item): the ``count`` best items that each customer
    hasn't bought, by the model in ``folder``; without ``personal``, the most
    popular ones. Fewer only where no more items exist."""
    read = bought.sparkSession.read
    wanted = _customers(bought).join(read.parquet(f"{folder}/buyers"), "favourite", "left").fillna(0, ["buyers"]).select(
        "customerId", "favourite", "buyers", F.explode(F.sequence(F.lit(1).cast("long"), F.col("items") + count)).alias("place"))
    # The score of an item that no buyer of the favourite has bought, and the least score of all others.
    general = GENERAL_WEIGHT * F.col("share") / (F.col("buyers") + GENERAL_WEIGHT)
    found = wanted.join(read.parquet(f"{folder}/popular"), "place").select("customerId", "item", general.alias("score"))
    if personal:
        found = found.unionByName(wanted.join(read.parquet(f"{folder}/tastes"), ["favourite", "place"]).select("customerId", "item", "score"))
    new = found.groupBy("customerId", "item").agg(F.max("score").alias("score")).join(bought, ["customerId", "item"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customerId").orderBy(F.desc("score"), "item"))
    return new.withColumn("rank", rank).where(F.col("rank") <= count).select("customerId", "rank", "item")


def item_recommendations(purchases: DataFrame, folder: str, held_out_days: int = 14) -> DataFrame:
    """Five new items for every customer, best first.

    Items are compared in lower case without outer spaces; purchases without
    customer or item are left out. ``folder`` receives the ``model``, and its
    ``validation``: how many recommended items customers really bought in the
    last ``held_out_days``, by a model of the time before, next to the hits of
    recommending the most popular items.
    """
    visits = written(purchases.where(F.col("customerId").isNotNull() & F.col("item").isNotNull()).select(
        "customerId", F.trim(F.lower("item")).alias("item"), F.unix_millis("transactionDate").alias("ms")), "item-visits")
    end = last_busy_day(visits)
    cut = end - held_out_days * DAY_MS
    earlier = _bought(visits.where(F.col("ms") <= cut))
    later = visits.where((F.col("ms") > cut) & (F.col("ms") <= end)).select("customerId", "item").distinct()
    learn_tastes(earlier, f"{folder}/earlier-model")
    hits = [recommend(earlier, f"{folder}/earlier-model", personal=p).join(later, ["customerId", "item"]).count() for p in (True, False)]
    visits.sparkSession.createDataFrame([tuple(hits)], "hits long, hits_of_popular_items long").write.parquet(f"{folder}/validation")
    bought = _bought(visits)
    learn_tastes(bought, f"{folder}/model")
    return recommend(bought, f"{folder}/model")
