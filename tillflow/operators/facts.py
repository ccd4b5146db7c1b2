"""A table of scored purchases by day, for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillflow.config import DEFAULT_RULES, Rules
from tillflow.functions import region_of
from tillflow.operators.privacy import card_token
from tillflow.operators.quality import first_deliveries
from tillflow.operators.reports import utc_day
from tillflow.operators.rewards import reward_points


def purchase_facts(valid: DataFrame, secret: bytes, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per purchase with its day, region, spend, points and card token,
    and a token of its bytes (``record``), by which later loads know copies.

    ``valid`` are decoded purchases with digests of their bytes (``_k`` and
    ``_v``). Cards are replaced before rows are shuffled or written.
    """
    kept = ("item", "quantity", "price", "store", "transactionDate", "creditCardNumber", "_k", "_v")
    scored = reward_points(valid, rules, kept)
    facts = scored.select(
        utc_day(F.col("transactionDate")).alias("day"), "src_partition", "src_offset", "customerId", "item", "quantity",
        "price", "store", F.coalesce(region_of(F.col("store"), rules), F.lit("none")).alias("region"), "transactionDate",
        "spend", "points", card_token(F.col("creditCardNumber"), secret).alias("card_token"),
        card_token(F.concat_ws("|", "src_partition", "_k", "_v"), secret).alias("record"), "_k", "_v")
    return first_deliveries(facts, [c for c in facts.columns if c not in ("_k", "_v")])


def load_facts(facts: DataFrame, table: str) -> None:
    """Adds facts to a table partitioned by day, in few files a day.

    Positions and records that the table already holds on these days are left
    out, so neither a repeated load nor a copy in a later one adds a row. Copies
    at other positions are known by their token, so loads need the same secret."""
    spark = facts.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        held = spark.read.schema(facts.schema).parquet(table).select("day", "src_partition", "src_offset", "record")
        for same in (["day", "src_partition", "src_offset"], ["day", "record"]):
            facts = facts.join(held, same, "left_anti").select(facts.columns)
    # Spark joins small days and splits large ones.
    facts.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(table)
