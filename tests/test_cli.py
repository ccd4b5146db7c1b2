"""The command-line runner lists every job and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from tillflow.__main__ import available, main


def test_lists_batch_and_stream_jobs():
    names = available()
    for job in ("running_rewards", "purchase_fanout", "decode_purchases", "purchase_fanout_stream",
                "reward_balances_stream", "generate_purchases"):
        assert job in names


def test_writes_a_result(spark, small_tables):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "balances")
    assert main(["reward_balances", small_tables, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("customerId").distinct().count() > 0
