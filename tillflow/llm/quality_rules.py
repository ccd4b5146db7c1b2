"""Quality rules: word statistics and word n-gram perplexity bands.

A document is rejected when its word statistics break a rule, or when its
perplexity lies outside the band of its language: text unlike all other text
lies above, monotonous text below. The perplexity is that of an interpolated
word bigram model with modified Kneser-Ney discounts, counted over all texts.
Every text is judged by what the others say: its own counts are taken off first.
As copies make each other's word pairs likely, the lower bound is held against
the model's lower order, which has words alone.

The model grows with the corpus, so no task holds all of it. Texts are read once
and kept as chunks of word numbers. Each chunk sends the distinct word pairs it
has, as sorted arrays of hashes, to tasks that each sum up one range of hashes,
and gets back how often all other chunks have them. Then it asks the same way
what stands before and after each word, and scores its texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from tillflow.config import written
from tillflow.llm.arrays import PUNCTUATED, SPACE, mix, row_sums, shingle_hashes, shingle_starts, span_hashes, text_runs, word_spans

# Documents without a language share a band.
UNNAMED = "(unnamed)"
WINDOW = 5
CHUNK_BYTES = 28 << 20
# Letters read at a time.
RUN_LETTERS = 1 << 18
# Words scored at a time.
RUN_WORDS = 1 << 18
# Of a billion n-grams, one in 1,100 shares its hash with another.
HASH_BITS = 40
# Time spent here saves room in every shuffle.
PACKER = pa.Codec("zstd", compression_level=6)
# Stands before the first word of every text.
START = np.uint64(0)

SIGNS = np.zeros(256, bool)
SIGNS[list(b"#*$%&|<>")] = True


def discounts(frequencies: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more,
    given how many n-grams occur 0, 1, 2, 3, 4 and more times."""
    n = np.maximum(frequencies[1:5], 1).astype(float)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)])


@dataclass(frozen=True)
class PerplexityModel:
    """The constants of a word bigram model; counts come with each question.

    ``pairs`` and ``words`` say how many distinct pairs occur 0, 1, 2, 3, 4 and
    more times, and how many distinct words have so many different ones before.
    """

    pairs: np.ndarray
    words: np.ndarray

    def taken(self, counts: np.ndarray) -> np.ndarray:
        """The discount of each pair count."""
        return discounts(self.pairs)[np.minimum(counts, 3).astype(np.int64)]

    def alone(self, before: np.ndarray) -> np.ndarray:
        """Probability of a word with so many different ones before it. Words
        never seen share what is left to them evenly."""
        cut = discounts(self.words)
        distinct = max(self.pairs[1:].sum(), 1)
        unseen = (cut[1:] * [*self.words[1:3], self.words[3:].sum()]).sum() / distinct
        return (before - cut[np.minimum(before, 3).astype(np.int64)]) / distinct + unseen / max(self.words[1:].sum(), 1)

    def after(self, pair: np.ndarray, follow: np.ndarray, left: np.ndarray, alone: np.ndarray) -> np.ndarray:
        """Probability of a word after another one. ``pair`` counts both
        together, ``follow`` all words after the first, and ``left`` sums the
        discounts of those; ``alone`` is the second word's own probability."""
        return np.where(follow > 0, (pair - self.taken(pair) + left * alone) / np.maximum(follow, 1), alone)


def _runs(rows: Iterable[tuple]) -> Iterator[pa.Table]:
    """The documents of a partition in tables of about ``RUN_LETTERS``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[2] or "")
        if size >= RUN_LETTERS:
            yield _table(held)
            held, size = [], 0
    if held:
        yield _table(held)


def _table(rows: list[tuple]) -> pa.Table:
    ids, langs, texts = zip(*rows)
    return pa.table({"doc_id": pa.array(ids), "lang": pa.array(langs, pa.string()), "text": pa.array(texts, pa.large_string())})


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, where each stands first, and for each entry
    the index of its key."""
    size, bits = len(keys), len(keys).bit_length()
    if size and int(keys.max()).bit_length() + bits <= 64:
        # Plain values sort many times faster than their indexes.
        ordered = keys << np.uint64(bits)
        del keys
        ordered |= np.arange(size, dtype=np.uint32 if bits <= 32 else np.uint64)
        ordered.sort()
        order = np.empty(size, np.int32 if bits < 32 else np.int64)
        np.bitwise_and(ordered, np.uint64((1 << bits) - 1), out=order, casting="unsafe")
        ordered >>= np.uint64(bits)
    else:
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
    new = np.ones(size, bool)
    new[1:] = ordered[1:] != ordered[:-1]
    distinct = ordered[new]
    del ordered
    number = np.cumsum(new, dtype=np.int32)
    number -= 1
    at = np.empty(size, np.int32)
    at[order] = number
    del number
    return distinct, order[new], at


def _coded(at: np.ndarray, size: int) -> list[tuple]:
    """Word numbers packed by how common the words are: the 255 most common
    take a byte."""
    counts = np.bincount(at, minlength=size)
    ranks = np.empty(size, np.int32)
    ranks[_by_count(counts)] = np.arange(size, dtype=np.int32)
    ranks = ranks[at]
    return [_packed(counts), _packed(np.minimum(ranks, 255).astype(np.uint8)), _packed(ranks[ranks >= 255] - np.int32(255))]


def _decoded(coded: list[tuple]) -> np.ndarray:
    counts, common, rare = map(_unpacked, coded)
    ranks = common.astype(np.int32)
    ranks[common == 255] += rare
    return _by_count(counts).astype(np.int32)[ranks]


def _by_count(counts: np.ndarray) -> np.ndarray:
    return np.argsort(-counts, kind="stable")


def _before(at: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The number of the word before each word; ``START`` has number 0."""
    before = np.zeros_like(at)
    before[1:] = at[:-1]
    before[first[:-1][first[:-1] < first[1:]]] = 0
    return before


def _word_pairs(keys: np.ndarray, at: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes of two words in a row, as ``_numbered`` gives them."""
    return _numbered(_pair_hashes(keys, at, before))


def _pair_hashes(keys: np.ndarray, at: np.ndarray, before: np.ndarray) -> np.ndarray:
    hashes, mixed = np.empty(len(at), np.uint64), mix(keys + np.uint64(1))
    for start in range(0, len(at), RUN_WORDS):
        run = slice(start, start + RUN_WORDS)
        hashes[run] = mix(mixed[before[run]] + keys[at[run]]) >> np.uint64(64 - HASH_BITS)
    return hashes


def _packed(values: np.ndarray) -> tuple[int, str, list[bytes]]:
    """Values compressed byte by byte: first the lowest of all, and so on.
    Bytes that are 0 in all values take no room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values), values.dtype.str, [PACKER.compress(p.tobytes(), asbytes=True) if p.any() else b"" for p in planes]


def _unpacked(packed: tuple[int, str, list[bytes]]) -> np.ndarray:
    size, kind, planes = packed
    values = np.zeros((size, len(planes)), np.uint8)
    for k, plane in enumerate(planes):
        if plane:
            values[:, k] = np.frombuffer(pa.decompress(plane, size, codec="zstd"), np.uint8)
    return values.view(kind).ravel()


def _asked(kind: str, chunk: int, keys: np.ndarray, columns: list[np.ndarray], ranges: int) -> Iterator[tuple]:
    """(range, (kind, chunk, columns)): a chunk's ascending hashes, as steps
    from one to the next, and what it counted of each."""
    bounds = np.array([(k << HASH_BITS) // ranges for k in range(ranges + 1)], np.uint64)
    cuts = np.searchsorted(keys, bounds)
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if b > a:
            yield k, (kind, chunk, [_packed(np.diff(keys[a:b], prepend=START)), *(_packed(c[a:b]) for c in columns)])


def _totals(kind: str, asked: Iterable[tuple]) -> tuple[list[tuple], np.ndarray, np.ndarray, list[np.ndarray]]:
    """The questions of a range in a fixed order, where each distinct hash
    stands first in them, the index of each hash, and all hashes' columns."""
    rows = sorted((row[1], k, row[2]) for k, row in asked if row[0] == kind)
    if not rows:
        return [], np.zeros(0, np.int64), np.zeros(0, np.int32), [np.zeros(0, np.int64)]
    _, first, at = _numbered(np.concatenate([np.cumsum(_unpacked(columns[0]), dtype=np.uint64) for _, _, columns in rows]))
    return rows, first, at, [np.concatenate([_unpacked(columns[k]) for _, _, columns in rows]) for k in range(1, len(rows[0][2]))]


def _answers(kind: str, rows: list[tuple], columns: list[np.ndarray]) -> Iterator[tuple]:
    """(chunk, (kind, chunk, range, columns)): what was asked for, in order."""
    start = 0
    for chunk, span, asked in rows:
        end = start + asked[0][0]
        yield chunk, (kind, chunk, span, [_packed(c[start:end]) for c in columns])
        start = end


def _answer_pairs(asked: Iterable[tuple]) -> Iterator[tuple]:
    """Twice the times that other chunks have each pair, plus 1 where another one
    counts it among the distinct pairs."""
    rows, first, at, columns = _totals("pairs", asked)
    answer = 2 * _others(at, columns[0]) + 1
    answer[first] -= 1
    yield from _answers("pair answers", rows, [answer])


def _answer_words(asked: Iterable[tuple]) -> Iterator[tuple]:
    """What other chunks counted of each word."""
    rows, _, at, columns = _totals("words", asked)
    yield from _answers("word answers", rows, [_others(at, c) for c in columns])


def _others(at: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(at, counts).astype(np.int64)[at] - counts


def _frequencies(asked: Iterable[tuple]) -> Iterator[np.ndarray]:
    """How many distinct pairs occur 0, 1, 2, 3, 4 and more times, and how many
    words have so many different ones before."""
    asked = list(asked)
    _, _, at, columns = _totals("words", asked)
    words = np.bincount(at, columns[0]).astype(np.int64)
    yield np.array([sum((row[1] for _, row in asked if row[0] == "frequencies"), np.zeros(6, np.int64)), _up_to_five(words)])


def _up_to_five(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)


def _gathered(rows: Iterable[tuple]) -> Iterator[tuple]:
    """(chunk, its texts, answers on pairs, answers on words), the answers of
    all ranges joined to a column each."""
    texts, answers = {}, {"pair answers": {}, "word answers": {}}
    for _, row in rows:
        if row[0] == "texts":
            texts[row[1]] = row[2]
        elif row[0] in answers:
            answers[row[0]].setdefault(row[1], []).append(row[2:])
    for chunk in sorted(texts):
        found = [sorted(a.pop(chunk, []), key=lambda row: row[0]) for a in answers.values()]
        yield chunk, texts.pop(chunk), *([np.concatenate([_unpacked(c) for c in column]) for column in zip(*(c for _, c in f))] for f in found)


def _same(number: int) -> int:
    return number


def _read_texts(ranges: int, chunk_bytes: int, parts: int, part: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    """Each chunk's word numbers and statistics, and its questions on pairs. Of
    texts already read, only these are held."""
    chunk, tables, words, size = part, [], [], 0
    for run in _runs(rows):
        size += run["text"].nbytes
        table, hashes = _read_run(run)
        tables.append(table)
        words.append(hashes)
        if size >= chunk_bytes:
            yield from _ask_pairs(ranges, chunk, tables, words)
            chunk, tables, words, size = chunk + parts, [], [], 0
    if tables:
        yield from _ask_pairs(ranges, chunk, tables, words)


def _read_run(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The statistics of a table of texts, and the hashes of their words. Signs
    that stand alone count towards the words around them, so that a table has no
    fewer bits a word than its text."""
    words, counts = [], []
    for _, data, offsets in text_runs(table["text"], RUN_LETTERS):
        starts, ends, first, hashes = hashed = _hashed_words(data, offsets)
        words.append(hashes >> np.uint64(64 - HASH_BITS))
        letters = np.concatenate([[0], np.cumsum(~PUNCTUATED[data])])
        counts.append(word_statistics(data, offsets, hashed) | {
            "lettered": row_sums(letters[ends] > letters[starts], first)})
    table = table.drop_columns("text")
    for name in counts[0]:
        table = table.append_column(name, pa.array(np.concatenate([c[name] for c in counts])))
    return table, np.concatenate(words)


def _ask_pairs(ranges: int, chunk: int, tables: list[pa.Table], words: list[np.ndarray]) -> Iterator[tuple]:
    """A chunk's word numbers and statistics, and its questions on pairs. Empties
    both lists, as their memory is needed."""
    table = pa.concat_tables(tables).combine_chunks()
    words.insert(0, np.array([START]))
    joined = [np.concatenate(words)]
    tables.clear()
    words.clear()
    keys, _, at = _numbered(joined.pop())
    at = at[1:]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    yield chunk, ("texts", chunk, (sink.getvalue().to_pybytes(), _packed(np.diff(keys, prepend=START)), _coded(at, len(keys))))
    pairs, _, of = _word_pairs(keys, at, _before(at, _first_words(table)))
    counts = np.bincount(of, minlength=len(pairs))
    del keys, at, of
    yield from _asked("pairs", chunk, pairs, [counts], ranges)


def _first_words(table: pa.Table) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(table["n_words"].to_numpy())])


def _opened(texts: tuple) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """The statistics of a chunk, its distinct words, and the number of each
    word and of the one before it."""
    table = pa.ipc.open_stream(texts[0]).read_all()
    at = _decoded(texts[2])
    return table, np.cumsum(_unpacked(texts[1]), dtype=np.uint64), at, _before(at, _first_words(table))


def _counted(keys: np.ndarray, at: np.ndarray, before: np.ndarray, answer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """The pair of each word, how often all texts have each pair, whether this
    chunk counts it, and what the chunk counts of every word: how many different
    ones stand before it, how many words follow, and how many different ones
    follow once, twice and more often."""
    _, places, of = _word_pairs(keys, at, before)
    seen, owned = (answer >> 1) + np.bincount(of), answer & 1 == 0
    count = lambda words: np.bincount(words, minlength=len(keys))
    return of, seen, owned, [count(at[places[owned]]), count(before),
                             *(count(before[places[owned & (np.minimum(seen, 3) == k)]]) for k in (1, 2, 3))]


def _ask_words(ranges: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    for chunk, texts, answer, _ in _gathered(rows):
        _, keys, at, before = _opened(texts)
        if len(at):
            _, seen, owned, columns = _counted(keys, at, before, *answer)
            yield chunk, ("frequencies", _up_to_five(seen[owned]))
            yield from _asked("words", chunk, keys, columns, ranges)


def _repeated(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: how often its hash occurs in its row, and whether it
    stands there for the first time."""
    keys = mix(rows.astype(np.uint64)) + hashes
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    times, first = np.ones(len(keys), np.int64), np.ones(len(keys), bool)
    if len(twice):
        # Only the few that repeat are looked at one by one.
        among = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys)
        _, places, at = _numbered(keys[among])
        times[among] = np.bincount(at)[at]
        first[among] = False
        first[among[places]] = True
    return times, first


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """What ``word_spans`` finds, and a hash of every word."""
    starts, ends, first = word_spans(data, offsets)
    return starts, ends, first, span_hashes(data, starts, ends)


def word_statistics(data: np.ndarray, offsets: np.ndarray, words: tuple[np.ndarray, ...] | None = None) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each row of a run of texts. ``words``
    are its hashed words, if they are known already."""
    starts, ends, first, hashes = words or _hashed_words(data, offsets)
    word_count = np.diff(first)
    begins = shingle_starts(first, WINDOW)
    word_rows = np.repeat(np.arange(len(word_count)), word_count)
    times, _ = _repeated(shingle_hashes(hashes, begins, WINDOW), word_rows[begins])
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, begins[times > 1], 1)
    np.add.at(covered, begins[times > 1] + WINDOW, -1)
    # Lines run from a row's start or a line break to the next one.
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), len(data))
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_starts) else line_ends[:0]
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_first = np.searchsorted(line_starts, offsets)
    _, new = _repeated(span_hashes(data, line_starts, line_ends), np.repeat(np.arange(len(word_count)), np.diff(line_first)))
    return {
        "n_words": word_count,
        "word_chars": row_sums(~SPACE[data] & (data & 0xC0 != 0x80), offsets),
        "n_symbols": row_sums(SIGNS[data], offsets),
        "n_dup_lines": row_sums(~new, line_first),
        "n_repeat_words": row_sums(np.cumsum(covered)[:-1] > 0, first),
    }


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _bits(model: PerplexityModel, rows: np.ndarray, pairs: np.ndarray, seen: np.ndarray, at: np.ndarray, before: np.ndarray,
          known: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Bits of each word after the one before it, and alone, as the other texts
    have them. ``seen`` counts its pair in all texts; ``at`` and ``before`` are
    the indexes of the word and the one before it in ``known``."""
    different, follow, left = known
    in_row = lambda values: _numbered((rows << 32 | values).astype(np.uint64))[1:]
    places, same_pair = in_row(pairs)
    new = np.zeros(len(pairs), bool)
    new[places] = True
    others = seen - np.bincount(same_pair)[same_pair]
    same_word, same_before = in_row(at)[1], in_row(before)[1]
    own_left = np.bincount(same_before, new * (model.taken(seen) - model.taken(others)))[same_before]
    own_different = np.bincount(same_word, new & (others == 0))[same_word]
    alone = model.alone(np.maximum(different[at] - own_different, 0))
    paired = model.after(others, follow[before] - np.bincount(same_before)[same_before], np.maximum(left[before] - own_left, 0), alone)
    return -np.log2(paired), -np.log2(alone)


def _scored(model: PerplexityModel, rows: Iterable[tuple]) -> Iterator[tuple]:
    """(doc_id, lang, word statistics, mean bits, mean bits of words alone) of
    every document."""
    for _, texts, pair_answer, word_answer in _gathered(rows):
        table, keys, at, before = _opened(texts)
        first = _first_words(table)
        if len(at):
            of, seen, _, own = _counted(keys, at, before, *pair_answer)
            different, follow, *times = map(np.add, own, word_answer)
            known = [different, follow, np.tensordot(discounts(model.pairs)[1:], times, 1)]
            del own, times, pair_answer, word_answer
        row = 0
        while row < len(table):
            end = max(row + 1, int(np.searchsorted(first, first[row] + RUN_WORDS, "right")) - 1)
            own, starts = slice(first[row], first[end]), first[row:end + 1] - first[row]
            run = table.slice(row, end - row)
            lettered = run["lettered"].to_numpy()
            bits = [np.zeros(0)] * 2
            if own.stop > own.start:
                bits = _bits(model, np.repeat(np.arange(end - row), np.diff(starts)), of[own], seen[of[own]], at[own], before[own], known)
            means = [np.where(lettered > 0, row_sums(b, starts) / np.maximum(lettered, 1), np.nan) for b in bits]
            yield from zip(*(run[c].to_pylist() for c in ("doc_id", "lang", *COUNTS)), *(pa.array(m, from_pandas=True).to_pylist() for m in means))
            row = end


def text_statistics(documents: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """doc_id, lang, the word statistics and the mean bits per word of every
    document: ``bits`` after the word before, ``alone_bits`` without it. Both are
    null without words. Smaller chunks than ``chunk_bytes`` of text take less
    memory and more room in shuffles; results are the same."""
    spark = documents.sparkSession
    texts = documents.select("doc_id", "lang", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // CHUNK_BYTES + 1)
    dealt = lambda rows: rows.partitionBy(ranges, _same)
    # All are dealt alike, so that a chunk meets its answers without moving again.
    together = spark.sparkContext.union
    rows = texts.rdd
    asked = dealt(rows.mapPartitionsWithIndex(partial(_read_texts, ranges, chunk_bytes, rows.getNumPartitions())))
    pairs = dealt(asked.mapPartitions(_answer_pairs))
    asked_words = dealt(together([asked, pairs]).mapPartitions(partial(_ask_words, ranges)))
    model = PerplexityModel(*asked_words.mapPartitions(_frequencies).fold(np.zeros((2, 6), np.int64), np.add))
    words = dealt(asked_words.mapPartitions(_answer_words))
    scored = together([asked, pairs, words]).mapPartitions(partial(_scored, model))
    fields = [T.StructField("doc_id", documents.schema["doc_id"].dataType), T.StructField("lang", T.StringType()),
              *(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("bits", T.DoubleType()), T.StructField("alone_bits", T.DoubleType())]
    return spark.createDataFrame(scored, T.StructType(fields), verifySchema=False)


def judged(documents: DataFrame, min_words: int = 10, max_repeat_percent: int = 20,
           lowest: float = 0.7, highest: float = 1.6, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per document: word statistics, ``base_failed``, ``kept``, the
    mean ``bits`` per word and its upper bound (``high``), and those of the words
    alone (``alone_bits``) with their lower bound (``low``).

    A base rule fails below ``min_words`` words, or where more than
    ``max_repeat_percent`` of the words lie in repeated five-word windows. Of
    the others, those are kept whose bits (the logarithm of the perplexity) are
    at most ``highest`` times the median of their language, and at least
    ``lowest`` times for words alone. The medians are taken over all documents
    that pass the base rules. Null texts count as empty;
    every language has its own band, and documents without one share another.
    ``chunk_bytes`` is as in ``text_statistics``.
    """
    stats = written(text_statistics(documents, chunk_bytes)
                    .withColumn("band", F.coalesce("lang", F.lit(UNNAMED)))
                    .withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))),
                    "text-statistics")
    # One row per language.
    median = lambda column: F.percentile_approx(column, 0.5, 10_000)
    bands = stats.where(~F.col("base_failed")).groupBy("band").agg(
        (median("alone_bits") * lowest).alias("low"), (median("bits") * highest).alias("high"))
    inside = F.coalesce((F.col("alone_bits") >= F.col("low")) & (F.col("bits") <= F.col("high")), F.lit(False))
    return (stats.join(F.broadcast(bands), "band", "left")
            .select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & inside).alias("kept"), "bits", "low", "high", "alone_bits"))


def passing(documents: DataFrame, **limits: float) -> DataFrame:
    """``documents`` without those that the rules reject. Where rows repeat a
    doc_id, one rejected row takes all of them; rows without a doc_id stay."""
    # Written first, so that Spark knows how few ids there are to send.
    rejected = written(judged(documents, **limits).where(~F.col("kept")).select("doc_id"), "rejected-documents")
    return documents.join(rejected, "doc_id", "left_anti").select(documents.columns)
