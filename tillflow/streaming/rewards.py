"""Running reward balances over a stream.

Every micro-batch is scored like a batch job: a prefix sum over blocks of
offsets, which splits even the busiest customer over many tasks, starting from
the balances that earlier batches left. These are kept as the points each batch
added per customer, beside the rewards, and never expire.

Balances follow arrival order, (partition, offset), within a batch and from
batch to batch. They equal those of one run over everything if batches arrive
in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillflow.config import DEFAULT_BLOCK_SPAN
from tillflow.operators.rewards import reward_balances, running_rewards
from tillflow.streaming.batches import BatchFolders, MergedTable, new_records, remember_positions, run_batches


def _merged(points: DataFrame) -> DataFrame:
    return points.groupBy("customerId").agg(F.sum("totalPoints").cast("bigint").alias("totalPoints"))


def balances(out_dir: str) -> MergedTable:
    """The balances table of a rewards stream."""
    return MergedTable(f"{out_dir}/balances", _merged)


def write_reward_batch(out_dir: str, publish=None, block_span: int = DEFAULT_BLOCK_SPAN, keep_rewards: bool = True):
    """A function that scores one batch and adds it to rewards and balances.

    ``publish``, if given, is called with the batch's rewards and its id.
    """
    folders, table = BatchFolders(out_dir), balances(out_dir)

    def write(scored: DataFrame, batch_id: int) -> None:
        rows = new_records(scored, folders, batch_id).persist()
        try:
            if keep_rewards:
                opening = table.read(scored.sparkSession, before=batch_id)
                folders.write(running_rewards(rows, block_span, opening, dedupe=False), "rewards", batch_id)
                if publish:
                    publish(folders.read(scored.sparkSession, "rewards", [batch_id]), batch_id)
            table.write(reward_balances(rows), batch_id)
            remember_positions(rows, folders, batch_id)
        finally:
            rows.unpersist()
    return write


def run_running_rewards(scored: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, **options):
    """Starts the rewards query over a stream of scored purchases."""
    return run_batches(scored, write_reward_batch(out_dir, **options), checkpoint, available_now)


def read_rewards(spark: SparkSession, out_dir: str) -> DataFrame:
    return BatchFolders(out_dir).read(spark, "rewards")
