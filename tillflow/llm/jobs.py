"""The text operators applied to a folder of tables.

Every job is a function ``(spark, tables_folder) -> DataFrame`` over whole
tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillflow.config import new_run_dir
from tillflow.llm import (alignment, contamination, licenses, mixing, near_duplicates, preference_ranking, quality_rules, token_codec,
                          token_counts as counting, toxicity, url_filter, warc)
from tillflow.llm.samples import id_remainder

# Host and path rules for pages, by verdict.
PAGE_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
              ("com/fr/", "allow"), ("com/de/", "block"))


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_bytes(folder: str | None, name: str) -> bytes:
    """Content of a public tokenizer file, by default from TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_file(folder: str | None, name: str) -> str:
    """The same of a text file."""
    return tokenizer_bytes(folder, name).decode()


def token_counts(spark: SparkSession, base: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it is
    longer than ``limit`` tokens."""
    counted = _table(spark, base, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text").cast("bigint"), F.lit(0).cast("bigint")).alias("n_bytes"),
        counting.token_count(F.col("text"), tokenizer_file(tokenizer_dir, "byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Word statistics and verdict of the quality rules for every document."""
    return quality_rules.judged(_table(spark, base, "documents"))


def toxicity_scores(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document and its offending sentences. One document in
    four, by the checksum of its id, is held out from training."""
    documents, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = toxicity.train(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("t"))
    return scored.select("doc_id", "held_out", F.col("t.score").alias("score"),
                         (F.col("t.score") >= threshold).cast("int").alias("predicted"), F.col("t.sentences").alias("sentences"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document by pairwise ranking. One document in three,
    by the checksum of its id, is held out from training."""
    documents, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = preference_ranking.train(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), preference_ranking.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def leaked_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items that documents contain, with the share of each found."""
    return contamination.leaked_items(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def token_round_trip(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document and digests of its ids and decoded text."""
    digests = token_codec.round_trip(F.col("text"), tokenizer_file(tokenizer_dir, "word_bpe_49k.json"))
    return _table(spark, base, "documents").select("doc_id", digests.alias("d")).select("doc_id", "d.*")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, base, "documents"), shingle_words=3, max_bits=3)


def url_verdicts(spark: SparkSession, base: str, rules: tuple[tuple[str, str], ...] = PAGE_RULES) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL. Pages that no
    host and path rule fits are blocked where the host names an unwanted trade."""
    unwanted = [url_filter.host_word_rule(word, "block") for word in url_filter.UNWANTED_HOST_WORDS]
    return url_filter.judged(_table(spark, base, "pages"), [url_filter.path_rule(*r) for r in rules], unwanted)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """All pages written to WARC files and read back: size and digest of each
    payload, and the page that a revisit refers to."""
    path = f"{new_run_dir(spark, 'warc')}/pages"
    warc.write_pages(_table(spark, base, "pages"), path)
    return warc.page_records(warc.read_records(spark, path))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices that documents contain, with the share of each found."""
    return licenses.license_notices(_table(spark, base, "documents"), licenses.notices(spark))


def aligned_tokens(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer fit together in
    every document."""
    return alignment.aligned(_table(spark, base, "documents"), tokenizer_bytes(tokenizer_dir, "byte_bpe_50k.tiktoken"),
                             tokenizer_bytes(tokenizer_dir, "piece_bpe_32k.model"))


def source_mix(spark: SparkSession, base: str, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Words that a mix of all sources, by weight, takes of every document."""
    return mixing.mixed(_table(spark, base, "documents"), weights)[1].drop("row")
