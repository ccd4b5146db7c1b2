"""Running totals over groups of any size.

Rows are sorted by range, so even a group that holds most rows spreads over many
tasks. Each task sums up its own rows; a small table of the sums per task and
group then tells every task where to begin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tillflow.config import written


def _task_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the task and the sum of the earlier rows of the group in this task.
    The last two columns are the group and the value."""
    task, last, carried = TaskContext.get().partitionId(), None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        runs = pc.run_end_encode(batch.column(batch.num_columns - 2))
        ends = runs.run_ends.to_numpy()
        begins = np.concatenate(([0], ends[:-1]))
        total = np.concatenate(([0], np.cumsum(batch.column(batch.num_columns - 1).to_numpy())))
        base = total[begins]
        if runs.values[0].as_py() == last:
            base[0] -= carried
        last, carried = runs.values[-1].as_py(), total[-1] - base[-1]
        before = total[:-1] - np.repeat(base, ends - begins)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(before), task, np.int32)), pa.array(before)],
                                         [*batch.schema.names, "task", "before"])


def running_totals(rows: DataFrame, group: str, order: list[str], value: str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over the rows of the same
    ``group`` that come earlier in ``order``.

    ``group`` must not be null and ``value`` is a whole number. With a value of 1
    this numbers the rows of each group from 0.
    """
    columns = rows.columns
    ordered = rows.select("*", F.col(group).alias("_group"), F.col(value).cast("bigint").alias("_value"))
    ordered = ordered.repartitionByRange("_group", *order).sortWithinPartitions("_group", *order)
    kind = StructType([*ordered.schema.fields, StructField("task", IntegerType()), StructField("before", LongType())])
    summed = written(ordered.mapInArrow(_task_totals, kind), "running-totals")
    tasks = summed.groupBy("_group", "task").agg(F.sum("_value").alias("sum"))
    earlier = Window.partitionBy("_group").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = tasks.select("_group", "task", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"))
    return summed.join(starts, ["_group", "task"]).select(*columns, (F.col("before") + F.col("start")).alias("before"))
