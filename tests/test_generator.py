"""Synthetic purchases: domains, ranges, repeatability and dense indexes."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillflow.sources.generator import dense_index, generate_purchases


def test_dense_index_is_a_permutation_of_row_numbers(spark):
    df = spark.range(0, 1000, 3).repartition(7)
    idx = [r._idx for r in dense_index(df).collect()]
    assert sorted(idx) == list(range(len(idx)))


def test_generated_values_come_from_the_source_domains(spark):
    # Made-up source rows for the test, with a null and a repeated value.
    src = spark.createDataFrame(
        [("a", "mocha", "1-2-3-4", "SYD"), ("b", "latte", "5-6-7-8", "mlb"), ("a", None, "1-2-3-4", "PTH")],
        "customerId string, item string, creditCardNumber string, store string")
    gen = generate_purchases(spark, src, rows=500, seed=3)
    rows = gen.collect()
    assert len(rows) == 500 and sorted({r.request_id for r in rows}) == list(range(500))
    assert {r.customerId for r in rows} <= {"a", "b"} and {r.item for r in rows} <= {"mocha", "latte"}
    assert {r.store for r in rows} == {"SYD", "mlb", "PTH"}
    assert all(1 <= r.quantity <= 9 and 1.0 <= r.price <= 10.0 for r in rows)
    assert all(r.key.customerId == r.customerId and r.key == r.purchaseKey for r in rows)
    again = generate_purchases(spark, src.repartition(3), rows=500, seed=3)
    assert sorted(rows) == sorted(again.collect())
    assert gen.agg(F.countDistinct("price")).first()[0] > 300


def test_small_domains_of_large_tables_do_not_shuffle_the_purchases(spark, capsys):
    # Made-up purchases: many rows, few values.
    of = lambda name, n: F.concat(F.lit(name), F.col("id") % n)
    src = spark.range(20_000).select(of("c", 9).alias("customerId"), of("i", 5).alias("item"),
                                     of("1-2-3-", 9).alias("creditCardNumber"), of("s", 3).alias("store"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        generate_purchases(spark, src).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in plan
