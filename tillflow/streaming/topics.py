"""The purchase dataflow over a streaming topic.

``run_record_outputs`` runs the part without balances (storage, masked,
bigspenders, north, south, alerts and the quarantine) as one query, which
decodes each micro-batch once. ``topic_records`` gives every output its record
form, key and value bytes, which folders and a Kafka broker take alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillflow.config import DEFAULT_RULES, Rules
from tillflow.functions import long_key_bytes, region_of
from tillflow.operators.purchases import (big_spenders, mask_cards, rekey_by_time,
                                          security_alerts, watchlist_purchases)
from tillflow.operators.rewards import reward_points
from tillflow.schemas import PURCHASE, PURCHASE_COLUMNS
from tillflow.sources.purchase_json import (classify, purchase_key_json, purchase_value_json,
                                           reward_key, reward_value_json)
from tillflow.streaming.batches import BatchFolders, new_records, remember_positions, run_batches

RECORD_OUTPUTS = ("storage", "masked", "bigspenders", "north", "south", "alerts", "quarantine")
REGIONS = ("north", "south")
UNROUTED = "none"


def record_outputs(classified: DataFrame, rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """The per-record outputs of one de-duplicated batch of classified rows.

    ``masked`` carries ``region`` ('north', 'south' or 'none') and is
    written partitioned by it: the north and south topics are its pruned
    partitions, not second copies of the same rows.
    """
    valid = classified.filter(F.col("reason").isNull()).select(*PURCHASE_COLUMNS)
    masked = mask_cards(valid)
    return {
        "storage": valid,
        "masked": masked.withColumn("region", F.coalesce(region_of(F.col("store"), rules), F.lit(UNROUTED))),
        "bigspenders": rekey_by_time(big_spenders(masked, rules)),
        "alerts": security_alerts(watchlist_purchases(masked, rules)),
        "quarantine": classified.filter(F.col("reason").isNotNull()).select(
            "src_partition", "src_offset", "timestamp", "reason"),
    }


def topic_records(output: DataFrame, topic: str) -> DataFrame:
    """Rows of an output as records of its topic: (topic, key, value) with the
    source position. Keys are the purchase key as JSON, the customer id as
    plain text for rewards, and 8-byte epoch milliseconds for bigspenders."""
    if topic == "rewards":
        key, value = reward_key(output), reward_value_json(output)
    else:
        key = long_key_bytes(F.col("key")) if topic == "bigspenders" else purchase_key_json(output).cast("binary")
        value = purchase_value_json(output)
    return output.select(F.lit(topic).alias("topic"), key.alias("key"), value.cast("binary").alias("value"),
                         "src_partition", "src_offset")


def write_record_batch(folders: BatchFolders, outputs=RECORD_OUTPUTS, rules: Rules = DEFAULT_RULES, publish=None):
    """A function that writes the chosen outputs of one batch.

    ``publish``, if given, is called with the batch's topic records and its id.
    """
    names = list(dict.fromkeys("masked" if n in REGIONS else n for n in outputs))

    def write(records: DataFrame, batch_id: int) -> None:
        rows = new_records(classify(records).rows, folders, batch_id).persist()
        try:
            produced = record_outputs(rows, rules)
            for name in names:
                folders.write(produced[name], name, batch_id, ("region",) if name == "masked" else ())
            if publish:
                regions = {r: produced["masked"].filter(F.col("region") == r) for r in REGIONS}
                topics = [topic_records((produced | regions)[n], n) for n in outputs if n not in ("alerts", "quarantine")]
                publish(reduce(DataFrame.unionByName, topics), batch_id)
            remember_positions(rows, folders, batch_id)
        finally:
            rows.unpersist()
    return write


def run_record_outputs(records: DataFrame, out_dir: str, checkpoint: str, outputs=RECORD_OUTPUTS,
                       rules: Rules = DEFAULT_RULES, available_now: bool = True, publish=None):
    """Starts the part of the dataflow without balances over a streaming topic.
    ``out_dir`` receives clear card numbers, so it must be open to its owner only."""
    return run_batches(records, write_record_batch(BatchFolders(out_dir), outputs, rules, publish), checkpoint, available_now)


def scored_stream(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Scored valid purchases of a streaming topic."""
    valid = classify(records).rows.filter(F.col("reason").isNull())
    return reward_points(valid, rules)


def read_outputs(spark: SparkSession, out_dir: str, names) -> dict[str, DataFrame]:
    """What the record outputs hold: every batch of each, north and south
    as partitions of masked."""
    folders = BatchFolders(out_dir)
    routed = StructType([*PURCHASE.fields, StructField("region", StringType())])
    regions = {n: folders.read(spark, "masked", schema=routed).filter(F.col("region") == n).drop("region") for n in names if n in REGIONS}
    return regions | {n: folders.read(spark, n, schema=routed if n == "masked" else None).drop("region") for n in names if n not in REGIONS}
