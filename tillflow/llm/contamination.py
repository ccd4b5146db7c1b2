"""Benchmark items hidden in documents, by size-partitioned MinHash search.

A short item inside a long document has almost no Jaccard similarity with the
whole of it. So items are partitioned by size: for the class of items with
S/2 to S word shingles, every document is read in overlapping windows of 2S
shingles, one of which holds the whole passage. Such a window is similar
enough to the item that, with enough MinHash functions, one of them takes the
same minimum on both (up to a stated chance). Candidates are then verified by
exact shingle containment in the document.

Words are runs of letters and digits, A-Z as a-z, so case and punctuation do
not matter. Windows of a class are joined from those of the class below, and
nothing is shuffled: items travel to the documents in blocks of bounded size.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tillflow.config import written
from tillflow.llm.arrays import LOWER, PUNCTUATED, mix, shingle_hashes, shingle_starts, span_hashes, text_runs, word_spans

# Chance that all MinHash functions miss a contained item.
MISS = 1e-4
# Text of the items that one pass over the documents looks for.
BLOCK_BYTES = 64 << 20
_SIEVE_BITS = 20


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles and the index of each row's first one."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, PUNCTUATED)
    begins = shingle_starts(first, size)
    return shingle_hashes(span_hashes(data, starts, ends), begins, size), np.searchsorted(begins, first)


def _functions(threshold: float) -> np.ndarray:
    """Odd factors; the minimum of ``factor * hash`` is one MinHash function.

    The least similar pair that must be found is an item of S/2 shingles, of
    which the share ``threshold`` lies in a window of 2S.
    """
    similarity = threshold / (5 - threshold)
    count = math.ceil(math.log(MISS) / math.log(1 - similarity))
    return mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class _SizeClass:
    minima: np.ndarray  # sorted
    items: np.ndarray  # the item of each minimum
    sieve: np.ndarray  # by the low bits of a minimum


@dataclass(frozen=True)
class ItemIndex:
    """Items by size class, with their shingles for the exact check."""

    ids: pa.Array
    shingles: list[np.ndarray]
    classes: dict[int, _SizeClass]
    # Items shorter than a shingle, by their number of words: hashes in order, and their items.
    short: dict[int, tuple[np.ndarray, np.ndarray]]
    size: int
    threshold: float

    @staticmethod
    def build(ids: pa.Array, texts: pa.Array, size: int, threshold: float) -> ItemIndex:
        """An item with fewer words than a shingle is one shorter shingle."""
        shingles: list[np.ndarray] = []
        brief: dict[int, list[tuple[int, int]]] = {}
        for row, data, offsets in text_runs(texts):
            for words in range(1, size):
                hashes, first = _shingles(data, offsets, words)
                only = np.flatnonzero(np.diff(first) == 1)
                brief.setdefault(words, []).extend(zip(hashes[first[only]].tolist(), (row + only).tolist()))
            hashes, first = _shingles(data, offsets, size)
            shingles += [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
        factors = _functions(threshold)
        found: dict[int, list[tuple[np.ndarray, int]]] = {}
        for item, own in enumerate(shingles):
            if len(own):
                minima = (own[None, :] * factors[:, None]).min(axis=1)
                found.setdefault(1 << (len(own) - 1).bit_length(), []).append((minima, item))
        classes = {}
        for span, entries in found.items():
            minima = np.concatenate([m for m, _ in entries])
            order = np.argsort(minima, kind="stable")
            sieve = np.zeros(1 << _SIEVE_BITS, bool)
            sieve[minima & np.uint64(len(sieve) - 1)] = True
            classes[span] = _SizeClass(minima[order], np.repeat([i for _, i in entries], len(factors))[order], sieve)
        short = {}
        for words, entries in brief.items():
            if entries:
                hashes, items = (np.array(x, t) for x, t in zip(zip(*sorted(entries)), (np.uint64, np.int64)))
                short[words] = hashes, items
        return ItemIndex(ids, shingles, classes, short, size, threshold)


def _groups_of(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of groups of ``size`` successive entries of one row, and the
    index of each row's first group."""
    groups = -(-np.diff(first) // size)
    begins = np.concatenate(([0], np.cumsum(groups)))
    rows = np.repeat(np.arange(len(groups)), groups)
    return first[rows] + size * (np.arange(begins[-1]) - begins[rows]), begins


def _candidates(hashes: np.ndarray, first: np.ndarray, index: ItemIndex) -> np.ndarray:
    """Distinct (row, item) pairs that share a MinHash minimum."""
    steps, span, now = [], min(index.classes), first
    size = span
    while span <= max(index.classes):
        starts, now = _groups_of(now, size)
        last = np.repeat(now[1:] - 1, np.diff(now))
        steps.append((starts, np.minimum(np.arange(len(last)) + 1, last), now, index.classes.get(span)))
        span, size = 2 * span, 2
    pairs = [np.zeros((0, 2), np.int64)]
    for factor in _functions(index.threshold):
        minima = hashes * factor
        for starts, following, rows, known in steps:
            minima = np.minimum.reduceat(minima, starts)
            if known is None:
                continue
            windows = np.minimum(minima, minima[following])
            at = np.flatnonzero(known.sieve[windows & np.uint64(len(known.sieve) - 1)])
            low = np.searchsorted(known.minima, windows[at], "left")
            count = np.searchsorted(known.minima, windows[at], "right") - low
            if count.any():
                entry = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
                row = np.searchsorted(rows, np.repeat(at, count), "right") - 1
                pairs.append(np.unique(np.stack([row, known.items[entry]], 1), axis=0))
    return np.unique(np.concatenate(pairs), axis=0)


def _short_items(data: np.ndarray, offsets: np.ndarray, index: ItemIndex) -> set[tuple[int, int]]:
    """(row, item) of the items shorter than a shingle whose words stand in a row."""
    pairs = set()
    for words, (wanted, items) in index.short.items():
        hashes, first = _shingles(data, offsets, words)
        low = np.searchsorted(wanted, hashes, "left")
        count = np.searchsorted(wanted, hashes, "right") - low
        at = np.flatnonzero(count)
        rows = np.searchsorted(first, at, "right") - 1
        pairs.update((r, int(items[i])) for r, a, n in zip(rows.tolist(), low[at].tolist(), count[at].tolist()) for i in range(a, a + n))
    return pairs


def contained_items(text: Column, index: ItemIndex) -> Column:
    """The items of which at least the threshold share of the shingles occurs
    in the text, as array<struct<item_id, containment>>; empty for a null text."""
    item_type = pa.struct([("item_id", index.ids.type), ("containment", pa.float64())])

    def search(texts: pa.Array) -> pa.Array:
        rows, items, shares = [], [], []
        for row, data, offsets in text_runs(texts):
            found = [(r, item, 1.0) for r, item in _short_items(data, offsets, index)]
            hashes, first = _shingles(data, offsets, index.size)
            at, own = -1, hashes[:0]
            for r, item in _candidates(hashes, first, index).tolist() if len(hashes) and index.classes else []:
                if r != at:
                    at, own = r, np.unique(hashes[first[r]:first[r + 1]])
                wanted = index.shingles[item]
                near = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                share = float((own[near] == wanted).mean())
                if share >= index.threshold:
                    found.append((r, item, share))
            for r, item, share in sorted(found):
                rows.append(row + r)
                items.append(item)
                shares.append(share)
        found = pa.StructArray.from_arrays(
            [index.ids.take(pa.array(items, pa.int64())), pa.array(shares, pa.float64())], fields=list(item_type))
        ends = np.searchsorted(np.array(rows, np.int64), np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)

    from pyspark.sql.pandas.types import from_arrow_type
    return F.arrow_udf(search, f"array<{from_arrow_type(item_type).simpleString()}>")(text)


def _blocks(items: DataFrame) -> tuple[DataFrame, int]:
    """The distinct (item_id, text) rows without null texts, and the number of
    blocks of about ``BLOCK_BYTES`` of text that they make."""
    known = items.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    return known, (known.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0) // BLOCK_BYTES + 1


def _searched(items: DataFrame, shingle_words: int, threshold: float, search: Callable[[ItemIndex], DataFrame]) -> list[DataFrame]:
    """What ``search`` finds with the index of each block of items, written
    before the next index is built: the driver holds one block at a time."""
    known, blocks = _blocks(items)

    def one(block: int) -> DataFrame:
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in rows.columns]
        found = search(ItemIndex.build(*columns, shingle_words, threshold))
        return found if blocks == 1 else written(found, "found-items")

    found = []
    for block in range(blocks):
        found.append(one(block))
        # Functions sent to Spark may refer to themselves, which keeps their index.
        gc.collect()
    return found


def leaked_items(documents: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment) for every item found in a document.

    An item is found where at least ``threshold`` of its distinct shingles
    occur, or all words in a row of an item shorter than a shingle. Items without
    a word are never found. Repeated item rows
    count once; repeated documents each give their own rows. Without items or
    documents the result is empty.
    """
    found = _searched(items, shingle_words, threshold,
                      lambda index: documents.select("doc_id", F.inline(contained_items(F.col("text"), index))))
    return reduce(DataFrame.unionByName, found)


def without_leaks(documents: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``documents`` without those that contain an item."""
    leaks = lambda index: F.size(contained_items(F.col("text"), index)) > 0
    if _blocks(items)[1] == 1:
        return _searched(items, shingle_words, threshold, lambda index: documents.where(~leaks(index)))[0]
    key = F.xxhash64(F.coalesce(documents["text"], F.lit("")))
    kept = documents
    for leaking in _searched(items, shingle_words, threshold, lambda index: documents.where(leaks(index)).select(key.alias("key")).distinct()):
        kept = kept.join(leaking, key == leaking["key"], "left_anti")
    return kept
