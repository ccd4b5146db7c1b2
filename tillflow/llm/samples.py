"""Bounded samples of labelled documents, from which classifiers learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillflow.config import written



def id_remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``modulus``: a stable way to
    hold documents out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """(text, label) of about ``size`` labelled documents, or of all where
    there are no more; written once, as classifiers read it several times.

    The sample is drawn by a hash of doc_id, so it does not depend on how rows
    are ordered or partitioned. Rows without a label or an id are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    share = min(1.0, size / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    # At most about ``size`` small rows travel to the documents.
    return written(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label"), "labelled-sample")
