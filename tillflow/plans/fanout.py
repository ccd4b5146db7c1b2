"""The whole purchase dataflow as one batch job.

purchases ─┬─ unchanged ─────────────────────────────► storage (clear cards)
           └─ mask card ─► masked ─┬─ running points ─► rewards
                                   ├─ price > 5.00 ───► bigspenders
                                   ├─ by store ───────► north / south (partitions of masked)
                                   └─ watch list ─────► alerts

The topic is decoded and de-duplicated once and written as the storage
output; every other output is derived from that written table, so JSON is
parsed once and a lost executor never re-runs the parse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tillflow.config import DEFAULT_BLOCK_SPAN, DEFAULT_RULES, Rules
from tillflow.functions import region_of
from tillflow.operators.purchases import (big_spenders, mask_cards, rekey_by_time,
                                          security_alerts, watchlist_purchases)
from tillflow.operators.rewards import reward_points, running_rewards
from tillflow.sources.purchase_json import classify, fail_on_invalid
from tillflow.sources.topics import once_per_record
from tillflow.schemas import PURCHASE, PURCHASE_COLUMNS

OUTPUTS = ("storage", "masked", "rewards", "bigspenders", "north", "south", "alerts")
UNROUTED = "none"
# Tables written in partitions leave no file to tell their columns when empty.
_MASKED = StructType([*PURCHASE.fields, StructField("region", StringType())])
_RECORDS = StructType([*PURCHASE.fields, StructField("timestamp", TimestampType()), StructField("reason", StringType()),
                       StructField("kind", StringType())])


def derived_outputs(storage: DataFrame, rules: Rules = DEFAULT_RULES,
                    block_span: int = DEFAULT_BLOCK_SPAN) -> dict[str, DataFrame]:
    """The outputs that follow from the decoded purchases, by name.

    ``masked`` carries a ``region`` column ('north', 'south' or 'none'):
    written partitioned by it, the north and south outputs are its pruned
    partitions rather than second copies of most masked rows.
    """
    masked = mask_cards(storage)
    return {
        "masked": masked.withColumn("region", F.coalesce(region_of(F.col("store"), rules),
                                                         F.lit(UNROUTED))),
        "rewards": running_rewards(reward_points(masked, rules), block_span, dedupe=False),
        "bigspenders": rekey_by_time(big_spenders(masked, rules)),
        "alerts": security_alerts(watchlist_purchases(masked, rules)),
    }


def run_fanout(spark: SparkSession, records: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES,
               on_error: str = "quarantine",
               block_span: int = DEFAULT_BLOCK_SPAN) -> dict[str, DataFrame]:
    """Run the dataflow over a topic and write every output under ``out_dir``,
    which must not hold outputs yet (nothing is overwritten) and must be open
    to its owner only, as ``new_run_dir`` makes it: storage holds clear cards.

    Returns each output read back from its folder. Invalid records stop the
    job (``on_error="fail"``) or are quarantined. Storage and quarantine
    share the ``records`` folder, partitioned by kind (storage
    holds clear card numbers; quarantine rows hold no payload). The masked
    folder is partitioned by region; north and south read its partitions.
    """
    rows = classify(records).rows
    if on_error == "fail":
        rows = fail_on_invalid(rows)
    # Parse and de-duplicate once and write valid and invalid records in one
    # pass, as one table split by kind: 'storage' rows carry the purchase,
    # 'quarantine' rows only their position, broker time and reason.
    kind = F.when(F.col("reason").isNull(), F.lit("storage")).otherwise(F.lit("quarantine"))
    once_per_record(rows).withColumn("kind", kind) \
        .write.mode("errorifexists").partitionBy("kind").parquet(f"{out_dir}/records")
    storage = read_fanout_records(spark, out_dir, "storage")
    for name, df in derived_outputs(storage, rules, block_span).items():
        writer = df.write.mode("errorifexists")
        if name == "masked":
            writer = writer.partitionBy("region")
        writer.parquet(f"{out_dir}/{name}")
    return read_fanout(spark, out_dir)


def read_fanout_records(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """The storage output (valid purchases, cards clear) or the quarantine."""
    records = spark.read.schema(_RECORDS).parquet(f"{out_dir}/records").filter(F.col("kind") == kind)
    if kind == "storage":
        return records.select(*PURCHASE_COLUMNS)
    return records.select("src_partition", "src_offset", "timestamp", "reason")


def read_fanout(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The outputs of a finished fan-out run, by name."""
    outputs = {name: spark.read.parquet(f"{out_dir}/{name}")
               for name in ("rewards", "bigspenders", "alerts")}
    outputs["storage"] = read_fanout_records(spark, out_dir, "storage")
    outputs["quarantine"] = read_fanout_records(spark, out_dir, "quarantine")
    masked = spark.read.schema(_MASKED).parquet(f"{out_dir}/masked")
    outputs["masked"] = masked.select(*PURCHASE_COLUMNS)
    for region in ("north", "south"):
        outputs[region] = masked.filter(F.col("region") == region).select(*PURCHASE_COLUMNS)
    return outputs


def fanout_summary(outputs: dict[str, DataFrame]) -> DataFrame:
    """All outputs in one long table: output, position, card and balance."""
    def part(name: str) -> DataFrame:
        df = outputs[name]
        card = (F.col("creditCardNumber") if name not in ("rewards", "alerts")
                else F.lit(None).cast("string"))
        total = F.col("totalPoints") if name == "rewards" else F.lit(None).cast("long")
        return df.select(F.lit(name).alias("output"), "src_partition", "src_offset",
                         card.alias("creditCardNumber"), total.alias("totalPoints"))
    return reduce(DataFrame.unionByName, [part(n) for n in OUTPUTS])
