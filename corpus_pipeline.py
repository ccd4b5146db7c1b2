"""From raw documents to token ids for training.

Each stage works on all that the one before it kept. ``STAGES`` lists them in
order; ``run`` applies them to the documents of a folder of tables, writing each
stage's result to the shared work folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillflow.config import written
from tillflow.llm import contamination, near_duplicates, quality_rules, token_codec, toxicity
from tillflow.llm.jobs import tokenizer_file
from tillflow.llm.samples import id_remainder


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Without documents that break a quality rule or whose perplexity lies
    outside the band of their language."""
    # Executors also hold the Python workers of other stages, so less text is taken at a time.
    return quality_rules.passing(docs, chunk_bytes=8 << 20)


def harmless_documents(spark: SparkSession, docs: DataFrame, tables: str, threshold: float = 0.3) -> DataFrame:
    """Without documents whose toxicity is ``threshold`` or more. A quarter of
    the labels is left out of training, to measure the model on."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = toxicity.train(docs, labels.where(id_remainder(F.col("doc_id"), 4) != 2))
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < threshold)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs, shingle_words=3, max_bits=3)


def unseen_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Without documents that contain a benchmark item."""
    return contamination.without_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encoded_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, with digests of ids and decoded text."""
    # Workers still hold what earlier stages needed, so they remember fewer words here.
    encoded = token_codec.round_trip(F.col("text"), tokenizer_file(None, "word_bpe_49k.json"), with_ids=True, remembered=50_000)
    return docs.select("doc_id", "lang", "source", encoded.alias("e")).select("doc_id", "lang", "source", "e.*")


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", harmless_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("token encoding", encoded_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The last stage's result over all documents of ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
