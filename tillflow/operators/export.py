"""Everything held about the customers who ask for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillflow.sources.changelog import int32_big_endian
from tillflow.sources.purchase_json import json_objects

_READABLE = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx", "timeZone": "UTC"}


def _records(rows: DataFrame, source: str, customers: Column, record_id: Column, content: Column) -> DataFrame:
    """One row for each different customer that a record names."""
    return rows.select(F.explode(F.array_distinct(customers)).alias("customerId"), F.lit(source).alias("source"),
                       record_id.alias("record_id"), content.alias("content"))


def _position(partition: str, offset: str) -> Column:
    return F.concat_ws(":", partition, offset)


def customer_data_export(ids: DataFrame, archive: DataFrame, topic: DataFrame, requests: DataFrame, changelog: DataFrame) -> DataFrame:
    """(customerId, source, record_id, content) for all records about the
    customers in ``ids`` (column ``customerId``), compared as written.

    A purchase is about the customer that it names itself or in its nested key;
    one who stands in the record key alone is left out, as the purchase is
    another customer's. Topic records count even if they are no valid purchases,
    as long as their value is one JSON object. ``content`` is JSON with all
    fields of a record, card numbers clear. Rows repeated in full count once.
    """
    in_archive = _records(archive, "purchase_archive", F.array("customerId", "purchaseKey.customerId"), _position("src_partition", "src_offset"),
                          F.to_json(F.struct(*[c for c in archive.columns if c not in ("src_partition", "src_offset")]), _READABLE))
    text = {"key_read": F.col("key").cast("string"), "value_read": F.col("value").cast("string")}
    named = [F.when(F.schema_of_variant(v) == "STRING", v.cast("string")) for v in
             (F.try_variant_get("v", path, "variant") for path in ("$.customerId", "$.purchaseKey.customerId"))]
    in_topic = _records(json_objects(topic, text).where(F.col("v").isNotNull()), "purchase_log", F.array(*named), _position("src_partition", "src_offset"),
                        F.to_json(F.struct(F.col("timestamp").alias("received"), F.col("key_read").alias("key"), F.col("value_read").alias("purchase")), _READABLE))
    in_requests = _records(requests, "buy_requests", F.array("customerId"), F.col("request_id").cast("string"), F.to_json(F.struct(*requests.columns), _READABLE))
    balance = F.struct(F.col("timestamp").alias("written"), int32_big_endian(F.col("value")).alias("points_balance"), F.col("value").isNull().alias("deleted"))
    in_changelog = _records(changelog, "points_changelog", F.array(F.col("key").cast("string")), _position("partition", "offset"), F.to_json(balance, _READABLE))
    found = [part.join(ids.distinct(), "customerId") for part in (in_archive, in_topic, in_requests, in_changelog)]
    return found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3]).dropDuplicates(["customerId", "source", "record_id"])


def write_exports(records: DataFrame, folder: str) -> None:
    """Writes each customer's records to a folder of their own, named by the
    SHA-256 of the id, as ids may hold signs that folder names can't."""
    apart = records.withColumn("customer", F.sha2("customerId", 256))
    apart.hint("rebalance", "customer").write.partitionBy("customer").json(folder)
