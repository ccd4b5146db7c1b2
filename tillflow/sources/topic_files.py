"""Topics landed as folders of Parquet files.

``append_records`` appends records in one write; ``read_back_in_order`` reads a
landed topic sorted by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_records(records: DataFrame, folder: str) -> None:
    """Append topic records (envelope columns) to a landed topic folder."""
    records.write.mode("append").parquet(folder)


def read_back_in_order(spark: SparkSession, folder: str, partition: str = "partition",
                       offset: str = "offset") -> DataFrame:
    """A landed topic sorted by partition, then offset (a range-partitioned sort)."""
    return spark.read.parquet(folder).orderBy(partition, offset)
