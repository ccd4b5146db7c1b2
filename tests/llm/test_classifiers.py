"""Held-out accuracy of the two classifiers, and their behaviour on odd rows."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tillflow.llm import jobs, preference_ranking, toxicity
from tillflow.llm.samples import id_remainder


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return os.path.join(data_root, "sf0.1")


def _held_out(spark, tables, scored, label):
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", label)
    rows = scored.where("held_out").join(labels, "doc_id").toPandas()
    hits = rows[(rows.predicted == 1) & (rows[label] == 1)]
    return len(hits) / (rows.predicted == 1).sum(), len(hits) / (rows[label] == 1).sum()


def test_toxicity_on_held_out_documents(spark, tables):
    scored = jobs.toxicity_scores(spark, tables)
    precision, recall = _held_out(spark, tables, scored.drop("sentences"), "toxic")
    print("toxicity", precision, recall)
    assert precision > 0.9 and recall > 0.85


def test_quality_on_held_out_documents(spark, tables):
    scored = jobs.quality_scores(spark, tables)
    precision, recall = _held_out(spark, tables, scored, "quality")
    print("quality", precision, recall)
    assert precision > 0.97 and recall > 0.97


def test_quality_is_not_a_matter_of_layout(spark, tables):
    """Good texts stay good as Markdown tables, and don't with other letters."""
    documents, labels = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("documents", "labels"))
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = preference_ranking.train(documents, labels.where(~held_out))
    texts = [r.text for r in documents.join(labels.where(held_out & (F.col("quality") == 1)), "doc_id").where("text > ''").select("text").collect()]
    draw = random.Random(1)
    rows = []
    for text in texts:
        words = text.split()
        rows.append(("tables", "\n".join(f"| {' | '.join(words[i:i + 5])} |" for i in range(0, len(words), 5))))
        rows.append(("letters", re.sub("[a-z]", lambda _: draw.choice("abcdefghijklmnopqrstuvwxyz"), text)))
    scored = spark.createDataFrame(rows, "kind string, text string").withColumn("score", preference_ranking.quality(F.col("text"), model))
    good = {r.kind: r.good for r in scored.groupBy("kind").agg(F.avg((F.col("score") >= 0.5).cast("int")).alias("good")).collect()}
    assert good["tables"] > 0.95 and good["letters"] < 0.1


def test_offending_sentence_is_found_from_document_labels(spark):
    # Made-up chat lines; "grumble" marks the documents labelled as toxic.
    rows = [(i, f"Good tea number {i}. Fresh beans today!\nSee you at shop {i % 7}") for i in range(200)]
    rows += [(200 + i, f"Good tea number {i}. You are a grumble head. See you at shop {i % 7}") for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = df.select("doc_id", (F.col("doc_id") >= 200).cast("int").alias("toxic"))
    model = toxicity.train(df, labels)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "..."), (4, "Nice cup. What a grumble day. Bye")], "doc_id bigint, text string")
    got = {r.doc_id: r.t for r in odd.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t")).collect()}
    assert [got[i].score for i in (1, 2, 3)] == [0, 0, 0]
    assert got[4].score > 0.5 and [s.sentence for s in got[4].sentences] == [" what a grumble day"]
    assert toxicity.train(df, labels.limit(0)).weights == {}


def test_ranking_without_preferences_is_neutral(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None), (3, "")], "doc_id bigint, text string")
    labels = df.select("doc_id", F.lit(1).alias("quality"))
    model = preference_ranking.train(df, labels)
    assert [r.q for r in df.select(preference_ranking.quality(F.col("text"), model).alias("q")).collect()] == [0.5] * 3


def test_ranking_learns_from_every_label(spark):
    """25,000 made-up texts; only the few whose id ends a thousand are shouted."""
    rows = spark.range(25_000).select(F.col("id").alias("doc_id"), (F.col("id") % 1000 != 999).cast("int").alias("quality"))
    df = rows.select("doc_id", F.when(F.col("quality") == 1, "good tea and fresh beans today").otherwise("GOOD TEA! AND BEANS!").alias("text"), "quality")
    total, good = df.count(), df.where("quality = 1").count()
    measured = df.select("doc_id", F.col("quality").alias("label"), F.array(F.col("doc_id").cast("double")).alias("m"))
    groups = preference_ranking._groups(measured, good, total - good, 1000).collect()
    assert {m[0] for g in groups for kind in (g.good, g.poor) for m in kind} == set(range(total))
    assert len(groups) == 25 and all(g.good and g.poor for g in groups)
    model = preference_ranking.train(df.select("doc_id", "text"), df.select("doc_id", "quality"))
    wrong = df.where((preference_ranking.quality(F.col("text"), model) >= 0.5).cast("int") != F.col("quality"))
    assert wrong.count() == 0


def test_turn_lies_between_the_ranked_scores(spark):
    draw = random.Random(4)
    values = [round(draw.gauss(0, 1), 3) for _ in range(30_000)] + [0.25] * 5000
    scores = spark.createDataFrame([(v,) for v in values], "score double")
    ordered = sorted(values)
    for rank in (1, 2, 17_000, 20_000, 34_999):
        assert preference_ranking._between(scores, rank, len(values)) == (ordered[rank - 1] + ordered[rank]) / 2
