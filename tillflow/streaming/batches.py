"""Tables that a stream fills batch by batch, safely under replays.

Every micro-batch writes a folder of its own and overwrites it when it is
replayed after a failure, so replays change nothing. ``new_records`` drops
copies of records that earlier batches have written, by their exact position:
records may land in any order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

# Ranges of written offsets end at multiples of this, so that records find
# theirs by an equal block number.
BLOCK = 1 << 12


class BatchFolders:
    """A folder of outputs, one sub-folder per output name and batch id."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.path(name)}/batch_id={batch_id}")

    def batches(self, spark: SparkSession, name: str) -> list[int]:
        """Ids of the batches written completely, in order."""
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        done = hadoop.Path(f"{self.path(name)}/batch_id=*/_SUCCESS")
        files = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
        return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in files or [])

    def read(self, spark: SparkSession, name: str, batch_ids: list[int] | None = None, schema: StructType | str | None = None) -> DataFrame:
        """The rows of all batches, or of the given ones. Outputs written in
        partitions need a ``schema``: without rows they leave no file to tell it."""
        root = self.path(name)
        reader = spark.read.schema(schema) if schema else spark.read
        if batch_ids is None:
            return reader.parquet(root).drop("batch_id")
        return reader.option("basePath", root).parquet(*(f"{root}/batch_id={i}" for i in batch_ids)).drop("batch_id")


class MergedTable:
    """A table kept as one partial result per batch, merged when read.

    ``merge`` turns any number of partial results into one with the same
    columns. Every ``compact_every`` batches what has been merged so far is
    written as well, so a read takes that and the few batches behind it.
    """

    def __init__(self, root: str, merge: Callable[[DataFrame], DataFrame], compact_every: int = 20):
        self.folders = BatchFolders(root)
        self.merge = merge
        self.compact_every = compact_every

    def write(self, partial: DataFrame, batch_id: int) -> None:
        self.folders.write(partial, "partials", batch_id)
        if batch_id % self.compact_every == self.compact_every - 1:
            self.folders.write(self.read(partial.sparkSession, batch_id + 1), "merged", batch_id)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The table after all batches, or after those before the given one;
        nothing where there are none."""
        def ids(name: str) -> list[int]:
            return [i for i in self.folders.batches(spark, name) if before is None or i < before]
        merged = ids("merged")[-1:]
        later = [i for i in ids("partials") if not merged or i > merged[0]]
        parts = [self.folders.read(spark, name, chosen) for name, chosen in (("merged", merged), ("partials", later)) if chosen]
        if not parts:
            return None
        return self.merge(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """(src_partition, block, first, last) ranges of offsets, with those that
    overlap or follow each other joined."""
    place = Window.partitionBy("src_partition", "block").orderBy("first", "last")
    reached = F.max("last").over(place.rowsBetween(Window.unboundedPreceding, -1))
    begins = ranges.withColumn("begins", F.when(F.col("first") <= reached + 1, 0).otherwise(1))
    numbered = begins.withColumn("range", F.sum("begins").over(place.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("src_partition", "block", "range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("range")


def written_positions(root: str) -> MergedTable:
    """The offsets that a stream has written to ``root``, as ranges."""
    return MergedTable(f"{root}/_positions", merged_ranges)


def _block() -> Column:
    return F.floor(F.col("src_offset") / BLOCK).cast("bigint").alias("block")


def new_records(batch: DataFrame, folders: BatchFolders, batch_id: int) -> DataFrame:
    """One row per position (src_partition, src_offset) that no earlier batch
    has written."""
    rows = batch.dropDuplicates(["src_partition", "src_offset"])
    known = written_positions(folders.root).read(batch.sparkSession, before=batch_id)
    if known is None:
        return rows
    placed = rows.withColumn("_block", _block())
    same = (F.col("rows.src_partition") == F.col("known.src_partition")) & (F.col("_block") == F.col("known.block"))
    inside = F.col("src_offset").between(F.col("known.first"), F.col("known.last"))
    return placed.alias("rows").join(known.alias("known"), same & inside, "left_anti").drop("_block")


def remember_positions(rows: DataFrame, folders: BatchFolders, batch_id: int) -> None:
    """Records the positions that a batch has written; done last, so that a
    batch that failed half way is written again in full."""
    single = rows.select("src_partition", _block(), F.col("src_offset").alias("first"), F.col("src_offset").alias("last"))
    written_positions(folders.root).write(merged_ranges(single), batch_id)


def run_batches(records: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True,
                mode: str = "append"):
    """Starts a query that hands every micro-batch of ``records`` to ``write``."""
    def batch(rows: DataFrame, batch_id: int) -> None:
        # A stream's session has adaptive execution off, which only streaming
        # state needs; these are ordinary batch jobs.
        rows.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        write(rows, batch_id)
    query = records.writeStream.outputMode(mode).foreachBatch(batch).option("checkpointLocation", checkpoint)
    return (query.trigger(availableNow=True) if available_now else query).start()
