"""Plan shape: stateless operators never shuffle, and batch jobs run no
Python on executors."""

from __future__ import annotations

import inspect

import pytest

from tillflow.operators import purchases as P
from tillflow.operators import rewards as W
from tillflow.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow",
                "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas", "AggregateInPandas")
# Jobs that write or iterate (their returned DataFrame reads written output).
SKIP = {"purchase_fanout", "topic_roundtrip", "shared_card_groups", "watchlist_card_links",
        "customer_spend_segments", "store_demand_forecast", "generate_purchases"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stateless_operators_do_not_shuffle(spark, small_tables):
    archive = spark.read.parquet(f"{small_tables}/purchase_archive.parquet")
    for op in (P.mask_cards, P.rekey_by_customer, P.big_spenders, P.rekey_by_time, P.route_regions,
               P.region_north, P.region_south, P.watchlist_purchases, P.item_names, P.item_names_upper,
               P.watchlist_big_spenders, W.reward_points, W.simple_rewards,
               lambda df: P.security_alerts(P.watchlist_purchases(df))):
        plan = plan_of(op(archive))
        assert "Exchange" not in plan, plan
        assert not any(node in plan for node in PYTHON_NODES), plan


BATCH_JOBS = sorted(n for n, f in vars(jobs).items()
                    if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
                    and n not in SKIP and "spark" in inspect.signature(f).parameters)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_stay_in_the_jvm(spark, small_tables, name):
    plan = plan_of(getattr(jobs, name)(spark, small_tables))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_big_spender_filter_reaches_the_scan(spark, small_tables):
    plan = plan_of(jobs.big_spenders(spark, small_tables))
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,5.0)" in plan
