"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles. Two documents are linked when their fingerprints differ in at most
``max_bits`` bits. To find the links without comparing all pairs, a 64-bit
fingerprint is cut into segments: if two fingerprints are that close, at least
one segment differs in at most ``max_bits // segments`` bits. So each distinct
fingerprint is filed under the value of each of its segments and visits every
value in the small Hamming ball around them; whole fingerprints that meet are
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tillflow.config import written
from tillflow.llm.arrays import LOWER, SPACE, text_runs, word_spans
from tillflow.llm.components import connected_components

SEED = 42
_LANES = np.uint64(0x0101010101010101)


def _shingle_spans(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word of every shingle, and each row's first shingle.
    A row with fewer than ``size`` words has its whole word sequence as one."""
    words = np.diff(first)
    shingles = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    begins = np.concatenate(([0], np.cumsum(shingles)))
    rows = np.repeat(np.arange(len(words)), shingles)
    heads = np.arange(begins[-1]) - begins[rows] + first[rows]
    return heads, np.minimum(heads + size, first[rows + 1]) - 1, begins


def _majority_bits(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Per row, the bits set in over half of its hashes; 0 without hashes."""
    out = np.zeros(len(begins) - 1, np.uint64)
    total = np.diff(begins)
    rows = np.flatnonzero(total)
    if not len(rows):
        return out
    # Eight one-byte counters share a 64-bit word, so at most 255 hashes are
    # added at a time; the sums of such blocks then add up per row.
    blocks = -(-total[rows] // 255)
    block_first = np.concatenate(([0], np.cumsum(blocks)[:-1]))
    within = np.arange(blocks.sum()) - np.repeat(block_first, blocks)
    block_starts = np.repeat(begins[:-1][rows], blocks) + 255 * within
    for k in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & _LANES, block_starts)
        counts = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
        most = 2 * np.add.reduceat(counts, block_first, axis=0) > total[rows, None]
        for byte in range(8):
            out[rows] |= most[:, byte].astype(np.uint64) << np.uint64(8 * byte + k)
    return out


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    out = np.zeros(len(texts), np.uint64)
    digest = xxhash.xxh64_intdigest
    for row, data, offsets in text_runs(texts):
        starts, ends, first = word_spans(data, offsets)
        if not len(starts):
            continue
        # All words in a row, one space behind each: shingles are slices of it.
        lengths = ends - starts
        at = np.concatenate(([0], np.cumsum(lengths + 1)))
        gaps = np.zeros(int(at[-1]), bool)
        gaps[at[1:] - 1] = True
        spaced = np.full(int(at[-1]), 32, np.uint8)
        spaced[~gaps] = LOWER[data[~SPACE[data]]]
        joined = spaced.tobytes()
        head, last, begins = _shingle_spans(first, shingle_words)
        spans = zip(at[head].tolist(), (at[last] + lengths[last]).tolist())
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(head))
        out[row:row + len(first) - 1] = _majority_bits(hashes, begins)
    return out


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The text's 64-bit fingerprint, as a signed bigint.

    A-Z count as a-z; shingles are ``shingle_words`` successive words joined
    by one space, repeats included, hashed by XXH64 with seed 42. A shorter
    text is hashed as one shingle; a null text or one without words gives 0.
    """
    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(_fingerprints(texts, shingle_words).view(np.int64))

    return fingerprint(text)


def _spanning_links(members: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links of at most ``max_bits`` bits that join whatever is joined by such
    links, without listing all pairs."""
    left, right = [], []
    rest = members[1:]
    queue = [members[0]]
    while len(rest):
        if not queue:
            queue.append(rest[0])
            rest = rest[1:]
            continue
        at = queue.pop()
        near = np.bitwise_count(rest ^ at) <= max_bits
        if near.any():
            found = rest[near]
            left += [int(at)] * len(found)
            right += found.tolist()
            queue += list(found)
            rest = rest[~near]
    return left, right


def _links_in_buckets(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links inside each bucket of rows (bucket, fingerprint, filed), which
    arrive sorted by bucket; a bucket may go on over several batches."""
    def links(keys, values, filed):
        begins = np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1))
        sizes = np.diff(np.append(begins, len(keys)))
        met = begins[(sizes > 1) & np.logical_or.reduceat(filed, begins)] if len(keys) else begins[:0]
        left, right = [], []
        for a in met.tolist():
            b = a + int(sizes[np.searchsorted(begins, a)])
            one, other = _spanning_links(values[a:b], max_bits)
            left += one
            right += other
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (left, right)], ["one", "other"])

    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        columns = (keys, batch.column(1).to_numpy().view(np.uint64),
                   batch.column(2).to_numpy(zero_copy_only=False))
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut or (held and held[0][0][0] != keys[0]):
            whole = [*held, tuple(c[:cut] for c in columns)]
            yield links(*(np.concatenate(parts) for parts in zip(*whole)))
            held = []
        held.append(tuple(c[cut:] for c in columns))
    if held:
        yield links(*(np.concatenate(parts) for parts in zip(*held)))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """Links (one, other) between distinct fingerprints of at most ``max_bits``
    differing bits, enough of them to join all that such links join.

    ``fingerprints`` has one bigint column of distinct values. With more
    ``segments`` (2, 4 or 8) each value visits fewer buckets, which hold more
    values each.
    """
    width = 64 // segments
    ball = [sum(1 << b for b in bits) for radius in range(max_bits // segments + 1)
            for bits in combinations(range(width), radius)]
    value = F.col(fingerprints.columns[0])
    parts = F.array(*(F.shiftrightunsigned(value, s * width).bitwiseAND(F.lit((1 << width) - 1)) for s in range(segments)))
    filed = fingerprints.select(value.alias("fingerprint"), F.posexplode(parts).alias("segment", "part"))
    visits = filed.select(
        "fingerprint", "segment", "part", F.explode(F.array(*map(F.lit, ball))).alias("flip"))
    buckets = visits.select(
        (F.col("segment").cast("bigint") * (1 << width) + F.col("part").bitwiseXOR(F.col("flip").cast("bigint"))).alias("bucket"),
        "fingerprint", (F.col("flip") == 0).alias("filed"))
    return (buckets.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(lambda batches: _links_in_buckets(batches, max_bits), "one bigint, other bigint")
            .distinct())


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents``.

    ``fingerprint`` is 16 lower-case hex digits. ``component_id`` is the
    smallest doc_id reachable over links of at most ``max_bits`` differing
    bits, the row's own included; it is null where no row of the group has a
    doc_id. Equal fingerprints always share a group, also those of null and
    empty texts. Rows that repeat a doc_id each keep a row of their own. Only
    ``doc_id`` and ``text`` are read; other columns do not matter.
    """
    prints = written(documents.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")),
                    "fingerprints")
    classes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    roots = connected_components(fingerprint_links(classes.select("fingerprint"), max_bits))
    linked = (classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``documents`` with one document of each near-duplicate group, the one
    with the smallest doc_id. Rows without a doc_id cannot be told apart and
    all stay; of rows that repeat a doc_id, one stays."""
    # By doc_id: whether it comes first in a group, and whether it is repeated.
    ids = near_duplicate_groups(documents, shingle_words, max_bits).where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"), (F.count(F.lit(1)) > 1).alias("repeated"))
    # Texts are only shuffled if these lists are too long to send to all executors.
    special = written(ids.where(~F.col("first") | F.col("repeated")), "duplicate-ids")
    others = documents.join(special.select("doc_id"), "doc_id", "left_anti")
    repeated = documents.join(special.where("first").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return others.select(documents.columns).unionByName(repeated.select(documents.columns))
