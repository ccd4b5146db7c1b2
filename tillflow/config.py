"""Business rules and session helpers shared by every operator."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Rules:
    """The fixed parameters of the purchase dataflow.

    ``big_spender_price`` is the unit price a purchase must exceed to count
    as a big spender; ``north`` and ``south`` are the upper-case store codes
    of the two sales regions, tried in that order; ``watchlist`` holds the
    customer ids whose purchases raise a security alert (compared
    case-insensitively); ``points_per_unit`` is the number of loyalty points
    earned per whole currency unit of spend.
    """

    big_spender_price: float = 5.0
    north: tuple[str, ...] = ("SYD", "BNE")
    south: tuple[str, ...] = ("MLB", "ADE", "PTH")
    watchlist: tuple[str, ...] = ("joe",)
    points_per_unit: int = 10

    @property
    def watchlist_upper(self) -> tuple[str, ...]:
        return tuple(name.upper() for name in self.watchlist)


DEFAULT_RULES = Rules()

# Offsets per block in the running-balance prefix sum. One block of one
# customer is the largest group a single task ever sorts, whatever the skew.
DEFAULT_BLOCK_SPAN = 1 << 20


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and staged outputs.

    It is the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). A local-mode session without one gets a fresh folder of its
    own, since there every task runs on this machine; on a cluster a
    missing setting is an error, as a machine-local folder would not be
    seen by the executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "the driver and all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared work folder for one run.

    It exists and is open to its owner only before anything is written to
    it, as runs may hold clear card numbers. Object stores ignore file
    permissions and rely on their bucket policies.
    """
    folder = f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    hadoop.FileSystem.mkdirs(files, path, hadoop.permission.FsPermission("700"))
    return folder


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a run folder and read back: what several steps
    read is then computed once, and a lost executor does not lose it."""
    folder = f"{new_run_dir(df.sparkSession, label)}/table"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
