"""Reading landed topics.

A topic is read either from Kafka (``format("kafka")``, earliest offsets)
or from a folder of Parquet files with the same envelope columns, as a
sink connector lands it. Records are identified by (partition, offset);
a batch landed twice repeats rows in full, and ``once_per_record`` keeps
one of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_topic(spark: SparkSession, source: str, *, kafka: dict | None = None) -> DataFrame:
    """The records of a topic from its earliest offset.

    ``source`` is a Parquet path of a landed topic, or, with ``kafka`` given
    (at least ``kafka.bootstrap.servers``), the topic name to subscribe to.
    """
    if kafka is not None:
        reader = spark.read.format("kafka").option("subscribe", source)
        reader = reader.option("startingOffsets", "earliest").option("includeHeaders", "true")
        for k, v in kafka.items():
            reader = reader.option(k, v)
        return reader.load()
    return spark.read.parquet(source)


def read_topic_stream(spark: SparkSession, source: str, *, kafka: dict | None = None,
                      max_files_per_trigger: int | None = None,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic as a streaming DataFrame, from the earliest offset.

    A landed topic is a folder (or file) of Parquet. All files there are form
    one micro-batch, unless ``max_files_per_trigger`` says otherwise; running
    balances then need files that landed in offset order.
    """
    if kafka is not None:
        reader = spark.readStream.format("kafka").option("subscribe", source)
        reader = reader.option("startingOffsets", "earliest").option("includeHeaders", "true")
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        for k, v in kafka.items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark streams a single file only through a pattern; this one fits the
    # source itself and nothing else.
    source = source.rstrip("/")
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")


def once_per_record(df: DataFrame, partition: str = "src_partition",
                    offset: str = "src_offset") -> DataFrame:
    """Keep one row per topic position: copies of a re-landed batch count once.

    Apply it after filters and projections so that the shuffle it needs
    carries as few rows and columns as possible.
    """
    return df.dropDuplicates([partition, offset])


def topic_scan(records: DataFrame) -> DataFrame:
    """Each record's position, broker time, key and value as UTF-8 text."""
    out = records.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        "timestamp",
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
        F.coalesce(F.size("headers"), F.lit(0)).cast("int").alias("header_count"),
    )
    # size(null) is -1 when legacy sizeOfNull is on; clamp to zero either way.
    out = out.withColumn("header_count", F.greatest(F.col("header_count"), F.lit(0)))
    return once_per_record(out)



def kafka_publisher(kafka: dict[str, str]):
    """A function that appends a batch of records (``topic``, ``key`` and
    ``value``) to their Kafka topics, for the ``publish`` option of streams.

    Kafka delivery from Spark is at-least-once: a batch replayed after a
    failure sends the same records again.
    """
    def publish(records: DataFrame, batch_id: int) -> None:
        records.select("topic", "key", "value").write.format("kafka").options(**kafka).save()
    return publish
