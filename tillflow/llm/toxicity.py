"""Toxic documents and sentences, learned from document labels alone.

Multiple-instance learning: a document is a bag of sentences, each with a
probability of its own, and noisy-or makes the document's: it is toxic unless
none of its sentences is. Training fits the sentence weights to the document
labels through that rule, so the model can then point at the sentences.

Sentences are described by their words and by the words' first letters, which
carry over to inflected forms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tillflow.llm.samples import labelled_sample

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
STEMS = (5, 7)
# Words or features that a Python worker holds at a time.
REMEMBERED = 100_000


def _features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and toxic documents with each feature, in parts of bounded size."""
    seen, toxic = Counter(), Counter()

    def part() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "feature": pa.array(list(seen), pa.string()), "documents": pa.array(list(seen.values()), pa.int64()),
            "toxic": pa.array([toxic[f] for f in seen], pa.int64())})
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            own = {f for w in set(WORD.findall((text.as_py() or "").lower())) for f in _features(w)}
            seen.update(own)
            if label:
                toxic.update(own)
            if len(seen) > REMEMBERED:
                yield part()
                seen, toxic = Counter(), Counter()
    yield part()


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each feature in a sentence's log odds, and their base."""

    weights: dict[str, float]
    base: float


class _WordWeights(dict):
    """Sum of the weights of a word's features, remembered by word."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = value = sum(self.model.weights.get(f, 0.0) for f in _features(word))
        return value


def _bags(text: Column, features: list[str]) -> Column:
    """struct<plain, marked>: how many sentences have no known feature, and
    for each of the others the numbers of its words' known features."""
    number = {f: i for i, f in enumerate(features)}
    kind = pa.struct([("plain", pa.int64()), ("marked", pa.list_(pa.list_(pa.int64())))])

    @F.arrow_udf("struct<plain:bigint,marked:array<array<bigint>>>")
    def bags(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            bag = [[number[f] for w in WORD.findall(s) for f in _features(w) if f in number]
                   for s in SENTENCE.findall((text.as_py() or "").lower())]
            marked = [s for s in bag if s]
            out.append({"plain": len(bag) - len(marked), "marked": marked})
        return pa.array(out, kind)

    return bags(text)


def _fit(bags: pa.StructArray, labels: np.ndarray, features: int, steps: int = 400, decay: float = 2e-3) -> tuple[np.ndarray, float]:
    """Sentence weights and base that make the noisy-or of each bag fit its
    label, by gradient steps with a running scale per weight (Adam)."""
    plain, marked = bags.field("plain").to_numpy(), bags.field("marked")
    sentences = marked.flatten()
    document = np.repeat(np.arange(len(labels)), marked.value_lengths().to_numpy())
    sentence = np.repeat(np.arange(len(sentences)), sentences.value_lengths().to_numpy())
    feature = sentences.flatten().to_numpy()
    values = np.zeros(features + 1)
    values[-1] = -5.0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        base = values[-1]
        odds = base + np.bincount(sentence, values[feature], len(sentences))
        # Log chance that no sentence is toxic, and how it changes the loss.
        clean = -np.bincount(document, np.logaddexp(0, odds), len(labels)) - plain * np.logaddexp(0, base)
        pull = np.where(labels == 1, -np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9), 1.0)
        each = pull[document] / (1 + np.exp(-odds))
        slope = np.append(np.bincount(feature, each[sentence], features) + decay * values[:-1],
                          each.sum() + (pull * plain).sum() / (1 + np.exp(-base))) / len(labels)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return values[:-1], float(values[-1])


def train(documents: DataFrame, labels: DataFrame, sample: int = 20_000, features: int = 500) -> ToxicityModel:
    """Learns from (doc_id, toxic) labels.

    ``sample`` bounds the labelled documents that training reads; ``features``
    the words and stems it weighs, those whose share of toxic documents is
    furthest from the average, given how often they occur. Without labelled
    documents every score is near 0.
    """
    drawn = labelled_sample(documents, labels, "toxic", sample)
    total, toxic = drawn.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not toxic:
        return ToxicityModel({}, -20.0)
    expected = F.col("documents") * (toxic / total)
    chosen = (drawn.mapInArrow(_feature_counts, "feature string, documents bigint, toxic bigint")
              .groupBy("feature").agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic"))
              .where(F.col("documents") >= 3)
              .orderBy(F.desc(F.abs(F.col("toxic") - expected) / F.sqrt(expected)), "feature").limit(features))
    names = [r.feature for r in chosen.collect()]
    bags = drawn.select(_bags(F.col("text"), names).alias("bags"), "label").toArrow()
    weights, base = _fit(pa.concat_arrays(bags["bags"].chunks), bags["label"].to_numpy(), len(names))
    return ToxicityModel(dict(zip(names, weights.tolist())), base)


def toxicity(text: Column, model: ToxicityModel, offending: float = 0.3) -> Column:
    """struct<score, sentences>: the document's probability of being toxic and
    the sentences whose own probability is at least ``offending``, in order,
    in lower case. A text without a sentence scores 0."""
    kind = pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())])))])

    @F.arrow_udf("struct<score:double,sentences:array<struct<sentence:string,score:double>>>")
    def scores(texts: pa.Array) -> pa.Array:
        weights, out = _WordWeights(model), []
        limit = np.log(offending / (1 - offending))
        for text in texts:
            sentences = SENTENCE.findall((text.as_py() or "").lower())
            odds = np.array([sum(map(weights.__getitem__, WORD.findall(s))) for s in sentences]) + model.base
            found = [{"sentence": sentences[i], "score": float(1 / (1 + np.exp(-odds[i])))} for i in np.flatnonzero(odds >= limit)]
            out.append({"score": float(-np.expm1(-np.logaddexp(0, odds).sum())), "sentences": found})
        return pa.array(out, kind)

    return scores(text)
