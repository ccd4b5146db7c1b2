"""Every stage of the corpus pipeline on small rows and whole small tables."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

from tillflow.config import written


def test_stages_take_effect_and_keep_columns(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    extra = spark.createDataFrame(
        [(-1, None, None, None, 0), (-2, "", "en", "s", 0), (-3, "a b " * 30, "xx", None, None)], docs.schema)
    docs = docs.unionByName(extra).withColumn("bits", F.lit("clashing name"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_tables)
        assert kept.columns == columns, name
        kept = written(kept, "test-stage")
        assert 0 < kept.count() < docs.count(), name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0, name
        docs = kept
    last = corpus_pipeline.STAGES[-1][1](spark, docs, small_tables)
    assert last.count() == docs.count() and last.where("size(ids) != n_tokens").count() == 0
    assert not {-1, -2, -3} & {r.doc_id for r in docs.select("doc_id").collect()}


def test_run_and_empty_documents(spark, small_tables):
    result = corpus_pipeline.run(spark, small_tables)
    assert 0 < result.count() < spark.read.parquet(f"{small_tables}/documents.parquet").count()
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_tables).count() == 0, name


def test_first_stage_drops_texts_in_no_order(spark):
    # Made-up text in which six words may follow each word, and some of it shuffled.
    rnd = random.Random(9)
    words = ["".join(rnd.choice("lmnrst") + rnd.choice("aeiou") for _ in range(3)) for _ in range(120)]
    follow = {w: rnd.sample(words, 6) for w in words}
    texts = []
    for _ in range(204):
        text = [rnd.choice(words)]
        while len(text) < 150:
            text.append(rnd.choice(follow[text[-1]]))
        texts.append(text)
    rows = [(i, " ".join(t if i < 200 else rnd.sample(t, len(t))), "en") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.good_documents(spark, docs, "").collect()} == set(range(200))
