"""Document quality by Bradley-Terry ranking of preference pairs.

Every pair of a good and a poor document says that the first one is preferred.
The model gives each document a score, linear in measures of its text, and the
chance of a preference is the logistic function of the difference of scores.
Every labelled document is compared: hashes of their ids deal them into groups,
and in each group every good document meets every poor one. Spark adds up what
the groups say about the weights, so no step holds all documents.
Among the measures is the share of words that many texts have: real prose has
its common words everywhere. Bars lay out tables and are read as white space, so
a text and the same text as a table score alike.
The score that separates good from poor is then a quantile: the share of poor
documents among those with labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tillflow.config import written
from tillflow.llm.arrays import LOWER, PUNCTUATED, SPACE, row_sums, span_hashes, text_runs, word_spans
from tillflow.llm.quality_rules import word_statistics

_CAPITALS = np.zeros(256, bool)
_CAPITALS[65:91] = True
_DIGITS = np.zeros(256, bool)
_DIGITS[48:58] = True
_LINE = np.arange(256) == 10
_UNBARRED = np.arange(256, dtype=np.uint8)
_UNBARRED[ord("|")] = ord(" ")


def _is(marks: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(marks))


_MARKS = {name: _is(m) for name, m in {"exclamations": b"!", "signs": b"#*$%&<>@^~=", "stops": b".", "commas": b",", "others": b"()[]{}/\\_+;:\"'"}.items()}


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case and without punctuation, and the index
    of each row's first one."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, PUNCTUATED)
    return span_hashes(data, starts, ends), first


def _common_share(data: np.ndarray, offsets: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Share of each row's words that are ``common``. Words that repeat the one
    before them are not."""
    hashes, first = _words(data, offsets)
    if not len(common) or not len(hashes):
        return np.zeros(len(offsets) - 1)
    known = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes
    known[1:] &= hashes[1:] != hashes[:-1]
    return row_sums(known, first) / np.maximum(np.diff(first), 1)


def _measures(texts: pa.Array, common: np.ndarray) -> np.ndarray:
    """One row of measures per text, all shares or logarithms."""
    out = []
    for _, data, offsets in text_runs(texts):
        data = _UNBARRED[data]
        counts = word_statistics(data, offsets)
        starts, ends, first = word_spans(data, offsets)
        words = np.maximum(counts["n_words"], 1)
        size = np.maximum(row_sums(~SPACE[data], offsets), 1)
        hashes = span_hashes(data, starts, ends)
        again = np.zeros(len(starts), bool)
        again[1:] = hashes[1:] == hashes[:-1]
        again[first[:-1][first[:-1] < len(starts)]] = False
        shares = [row_sums(t[data], offsets) / size for t in (_CAPITALS, _DIGITS, *_MARKS.values())]
        shares += [row_sums(again, first) / words, counts["n_repeat_words"] / words, counts["n_dup_lines"] / words,
                   row_sums(_LINE[data], offsets) / words, _common_share(data, offsets, common)]
        # A share matters most where it leaves zero.
        shares += [np.minimum(1.0, 20 * s) for s in shares[:-1]] + [np.minimum(1.0, 5 * shares[-1])]
        out.append(np.stack([*shares, np.log1p(counts["n_words"]) / 10, counts["word_chars"] / words / 20], 1))
    return np.concatenate(out) if out else np.zeros((0, 2 * (len(_MARKS) + 7) + 2))


@dataclass(frozen=True)
class RankingModel:
    """Hashes of common words, in order, weights of the measures, and the score at
    which quality turns."""

    common: np.ndarray
    weights: np.ndarray
    turn: float


def _groups(rows: DataFrame, good: int, poor: int, size: int) -> DataFrame:
    """(good, poor) measures of groups of about ``size`` documents. Where one
    kind is so rare that groups would lack it, its documents join several."""
    groups = -(-(good + poor) // size)
    joined = [min(groups, -(-20 * groups // n)) for n in (poor, good)]
    turns = F.sequence(F.lit(0), F.when(F.col("label") == 1, joined[1] - 1).otherwise(joined[0] - 1))
    dealt = rows.select("label", "m", F.explode(F.transform(turns, lambda k: F.pmod(F.xxhash64("doc_id") + k, F.lit(groups)))).alias("group"))
    return dealt.groupBy("group").agg(*(F.collect_list(F.when(F.col("label") == kind, F.col("m"))).alias(name)
                                        for kind, name in ((1, "good"), (0, "poor")))).drop("group")


def _comparisons(groups: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the mean logistic loss at ``weights``, over all
    pairs of a good and a poor document of one group."""
    width = len(weights)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, slope, bend = 0, np.zeros(width), np.zeros((width, width))
        for batch in batches:
            for group in zip(*batch.columns):
                good, poor = (kind.values.flatten().to_numpy().reshape(-1, width) for kind in group)
                lost = 1 / (1 + np.exp(np.clip((good @ weights)[:, None] - poor @ weights, -30, 30)))
                slope += lost.sum(1) @ good - lost.sum(0) @ poor
                lost *= 1 - lost
                across = good.T @ lost @ poor
                bend += (good.T * lost.sum(1)) @ good + (poor.T * lost.sum(0)) @ poor - across - across.T
                pairs += lost.size
        yield pa.RecordBatch.from_pydict({"pairs": [pairs], "slope": [slope], "bend": [bend.ravel()]})

    # One row per task.
    sums = groups.select("good", "poor").mapInArrow(summed, "pairs bigint, slope array<double>, bend array<double>").toArrow()
    pairs = sum(sums["pairs"].to_pylist())
    slope, bend = (np.sum(sums[c].to_pylist(), axis=0) / pairs for c in ("slope", "bend"))
    return slope, bend.reshape(width, width)


def _rank(groups: DataFrame, width: int, decay: float = 1e-3) -> np.ndarray:
    """Weights by logistic loss on the differences of preferred and other
    documents (Newton steps with a small penalty)."""
    weights = np.zeros(width)
    for _ in range(25):
        slope, bend = _comparisons(groups, weights)
        step = np.linalg.solve(bend + decay * np.eye(width), slope - decay * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _between(scores: DataFrame, rank: int, total: int) -> float:
    """The middle between the ``rank`` lowest of ``total`` scores and the others.
    Estimated quantiles enclose the place; only scores between them are ordered."""
    margin = 0.0005
    around = [max(0.0, (rank - 1) / total - margin), min(1.0, (rank + 1) / total + margin)]
    low, high = scores.agg(F.percentile_approx("score", around, 10_000)).first()[0]
    below = scores.where(F.col("score") < low).count()
    near = scores.where(F.col("score").between(low, high)).groupBy("score").count().orderBy("score").toArrow()
    ends = below + np.cumsum(near["count"].to_numpy())
    return float(near["score"].to_numpy()[np.searchsorted(ends, [rank - 1, rank], "right")].mean())


def common_words(texts: DataFrame, share: float) -> np.ndarray:
    """Hashes of the words that at least ``share`` of the texts have, in order:
    no more than the words of a usual text, divided by ``share``."""
    @F.arrow_udf("array<bigint>")
    def hashes(column: pa.Array) -> pa.Array:
        found = [(np.split(h, first[1:-1])) for _, data, offsets in text_runs(column) for h, first in [_words(data, offsets)]]
        return pa.array([np.unique(own).view(np.int64) for run in found for own in run], pa.list_(pa.int64()))

    least = share * texts.count()
    counts = texts.select(F.explode(hashes("text")).alias("word")).groupBy("word").count().where(F.col("count") >= least)
    return np.sort(counts.select("word").toArrow()["word"].to_numpy().view(np.uint64))


def train(documents: DataFrame, labels: DataFrame, group_size: int = 1000, common_share: float = 0.02) -> RankingModel:
    """Learns from all (doc_id, quality) labels, 1 for good and 0 for poor.

    Documents are compared in groups of about ``group_size``; common words are
    those in at least ``common_share`` of all documents. Repeated rows each count.
    Without both kinds of labels there is no preference, and every document
    scores 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    common = common_words(documents, common_share)
    # Measured before the join, so that no texts are shuffled.
    rows = written(documents.select("doc_id", measures(F.col("text"), common).alias("m")).join(known, "doc_id"), "labelled-measures")
    total, good = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < good < total:
        return RankingModel(common, np.zeros(0), 0.0)
    weights = _rank(written(_groups(rows, good, total - good, group_size), "preference-groups"), len(rows.first().m))

    @F.arrow_udf("double")
    def score(measured: pa.Array) -> pa.Array:
        return pa.array(measured.flatten().to_numpy().reshape(-1, len(weights)) @ weights)

    scores = written(rows.select(score("m").alias("score")), "labelled-scores")
    return RankingModel(common, weights, _between(scores, total - good, total))


def measures(text: Column, common: np.ndarray) -> Column:
    """The measures that the ranking weighs, as array<double>."""
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(_measures(texts, common)), pa.list_(pa.float64()))

    return measured(text)


def quality(text: Column, model: RankingModel) -> Column:
    """The text's quality between 0 and 1; from 0.5 on it ranks among the good
    ones. Null texts score as empty ones."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not len(model.weights):
            return pa.array(np.full(len(texts), 0.5))
        odds = _measures(texts, model.common) @ model.weights - model.turn
        return pa.array(1 / (1 + np.exp(np.clip(-odds, -500, 500))))

    return score(text)
