"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut a text into bytes' ranges. Where a token of each ends at the
same byte, a group ends: the smallest stretches that both cut alike. Most groups
are one token against one. The search compares the two arrays of ends at the
current index shift, in ever longer stretches, and so jumps over runs of such
pairs; where the ends differ it walks to the next common one, which sets a new
shift.

Both tokenizers begin a new token at a space behind other text, so texts are cut
there into words, and each distinct word is encoded and aligned once.

How often two token ids are linked is counted over all documents. The most
frequent pairs travel to the documents in a table of bounded size; links of all
other pairs are joined to their counts.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tillflow.config import written

# How the byte-level tokenizer splits a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_MARK = "▁"
# A space behind other white space begins no word of its own.
WIDE = re.compile(r"\s ")
WORD_BREAK = re.compile(r"(?<=\S)(?= )")
# Words that a Python worker remembers, and pairs that travel to it.
REMEMBERED = 500_000
TRAVELLING = 1_000_000


def common_ends(one: list[int], other: list[int]) -> tuple[list[int], list[int]]:
    """For two rising lists with the same last entry: the index behind each
    common entry, in both lists."""
    ends, other_ends = [], []
    i = j = 0
    while i < len(one):
        step = 1
        while one[i:i + step] == other[j:j + step] and i + step <= len(one):
            ends += range(i + 1, i + step + 1)
            other_ends += range(j + 1, j + step + 1)
            i, j, step = i + step, j + step, 2 * step
        if step > 1:
            continue  # shorter stretches again, up to the first difference
        a, b = one[i], other[j]
        while a != b:
            if a < b:
                i += 1
                a = one[i]
            else:
                j += 1
                b = other[j]
        i, j = i + 1, j + 1
        ends.append(i)
        other_ends.append(j)
    return ends, other_ends


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts)))


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = _starts(values)
    return total[starts[1:]] - total[starts[:-1]]


class WordAligner:
    """Encodes and aligns words with two tokenizers, and remembers them.

    ``ranks`` is the content of the byte-level tokenizer's rank file, ``pieces``
    that of the piece tokenizer's model. Groups are written as text if ``shown``.
    """

    shown = True

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken
        table = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bytes_a = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.bytes_a[rank] = token
        self.coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(names)]
        self.space = self.model.piece_to_id(SPACE_MARK)
        self.sizes_a, self.sizes_b = (np.array([len(b) for b in t]) for t in (self.bytes_a, self.bytes_b))
        # Each id as text, with the sign that follows inside a group and at its end.
        self.signs = [f"{i}{sign}" for size, signs in ((len(self.sizes_a), ",|"), (len(self.sizes_b), ",;")) for sign in signs for i in range(size)]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        # Per word: tokens of both, groups, and whether the tokens spell it.
        self.counts = np.zeros((0, 4), np.int64)
        self.pairs = np.zeros(0, np.int64)  # a << 32 | b, of all words' links
        self.first_pair = np.zeros(1, np.int64)

    def numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word of the texts, and where each text begins."""
        words = [([] if not t else [w[1:] for w in WORD_BREAK.split(" " + t)] if WIDE.search(" " + t) else t.split(" ")) for t in texts]
        fresh = [w for w in dict.fromkeys(chain.from_iterable(words)) if w not in self.known]
        if fresh:
            self._learn(fresh)
        return np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64), _starts(np.array([len(w) for w in words], np.int64))

    def _encoded(self, words: list[str], plain: int) -> tuple[list[int], list[int], np.ndarray]:
        """Token ids of all words by both tokenizers, and the number of tokens
        that the second one makes of each. The first ``plain`` words have no
        white space at their ends, so they can be encoded as one text."""
        ids_a = self.coder.encode_ordinary(" " + " ".join(words[:plain])) if plain else []
        ids_a += chain.from_iterable(self.coder.encode_ordinary(" " + w) for w in words[plain:])
        ids_b = [ids or [self.space] for ids in self.model.encode(words, num_threads=1)]
        return ids_a, list(chain.from_iterable(ids_b)), np.array([len(x) for x in ids_b])

    def _learn(self, fresh: list[str]) -> None:
        plain = [w for w in fresh if w and not w[0].isspace() and not w[-1].isspace()]
        kept = {*plain}
        words = plain + [w for w in fresh if w not in kept]
        ids_a, ids_b, counts_b = self._encoded(words, len(plain))
        spelled = np.ones(len(words), bool)
        if b"".join(map(self.bytes_b.__getitem__, ids_b)) != "".join([" " + w for w in words]).encode():
            starts_b = _starts(counts_b).tolist()
            spelled = np.array([b"".join(map(self.bytes_b.__getitem__, ids_b[i:k])) == (" " + w).encode() for w, i, k in zip(words, starts_b, starts_b[1:])])
            bad = [w for w, good in zip(words, spelled) if not good]
            # They have no tokens, and come last.
            words, plain = [w for w, good in zip(words, spelled) if good], sum(spelled[:len(plain)].tolist())
            ids_a, ids_b, counts_b = self._encoded(words, plain)
            words, spelled = words + bad, np.arange(len(words) + len(bad)) < len(words)
            counts_b = np.append(counts_b, np.zeros(len(bad), np.int64)).astype(np.int64)
        a, b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        group_a, group_b = (np.array(x, np.int64) for x in common_ends(ends_a.tolist(), ends_b.tolist()))
        # Between two neighbouring ends of either kind lies one link.
        cuts = np.union1d(ends_a, ends_b)
        link_a, link_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        starts_b = _starts(counts_b)
        first = np.searchsorted(group_b, starts_b, "right")
        starts_a = np.append(0, group_a)[first]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        if self.shown:
            self.groups += self._written(a, b, group_a, group_b, (starts_a + starts_b).tolist())
        self.counts = np.concatenate([self.counts, np.stack([np.diff(starts_a), counts_b, np.diff(first), spelled], 1)])
        self.first_pair = np.concatenate([self.first_pair, np.searchsorted(link_b, starts_b[1:]) + len(self.pairs)])
        self.pairs = np.concatenate([self.pairs, a[link_a] << 32 | b[link_b]])

    def _written(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, bounds: list[int]) -> list[str]:
        """The groups of each word: every token with the sign behind it, group by group."""
        signs_a, signs_b = a.copy(), b + 2 * len(self.sizes_a)
        signs_a[group_a - 1] += len(self.sizes_a)
        signs_b[group_b - 1] += len(self.sizes_b)
        order = np.argsort(np.concatenate([2 * np.searchsorted(group_a, np.arange(len(a)), "right"),
                                           2 * np.searchsorted(group_b, np.arange(len(b)), "right") + 1]), kind="stable")
        shown = list(map(self.signs.__getitem__, np.concatenate([signs_a, signs_b])[order].tolist()))
        return ["".join(shown[i:k]) for i, k in zip(bounds, bounds[1:])]

    def pair_totals(self, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs and their number of links, for words that occur so
        many times each."""
        pairs, at = np.unique(self.pairs[:self.first_pair[len(times)]], return_inverse=True)
        links = np.bincount(at, np.repeat(times, np.diff(self.first_pair[:len(times) + 1])), len(pairs)).astype(np.int64)
        return pairs[links > 0], links[links > 0]


@lru_cache(maxsize=1)
def _loaded(ranks: bytes, pieces: bytes) -> WordAligner:
    return WordAligner(ranks, pieces)


def _aligner(ranks: bytes, pieces: bytes, shown: bool) -> WordAligner:
    """The worker's aligner, which remembers words with their groups or without."""
    aligner = _loaded(ranks, pieces)
    if aligner.shown != shown:
        aligner.shown = shown
        aligner.forget()
    return aligner


def _runs(texts: pa.Array, letters: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) of runs of about a megabyte, nulls as empty texts."""
    run, held, first = [], 0, 0
    for text in texts:
        run.append(text.as_py() or "")
        held += len(run[-1])
        if held >= letters:
            yield first, run
            first, run, held = first + len(run), [], 0
    if run:
        yield first, run


def _whole(aligner: WordAligner, numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each text is spelled by its tokens, in all its words."""
    return _sums(aligner.counts[numbers, 3] == 0, starts) == 0


def _pair_counter(ranks: bytes, pieces: bytes) -> Callable:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks, pieces, False)
        times = np.zeros(0, np.int64)

        def part() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in aligner.pair_totals(times)], ["pair", "links"])
        for batch in batches:
            for _, run in _runs(batch.column(0)):
                if len(aligner.known) > REMEMBERED:
                    yield part()
                    aligner.forget()
                    times = times[:0]
                numbers, starts = aligner.numbers(run)
                kept = np.repeat(_whole(aligner, numbers, starts), np.diff(starts))
                seen = np.bincount(numbers[kept], minlength=len(aligner.known))
                seen[:len(times)] += times
                times = seen
        yield part()
    return counted


def link_counts(documents: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """(pair, a, b, links, best) for every pair of token ids that is linked in
    some document: the number of its links in all of them, and whether no other
    pair with the same ``b`` has more."""
    counts = documents.select("text").mapInArrow(_pair_counter(ranks, pieces), "pair bigint, links bigint").groupBy("pair").agg(F.sum("links").alias("links"))
    a, b = F.shiftright("pair", 32).cast("int"), F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
    most = F.max("links").over(Window.partitionBy("b"))
    return counts.select("pair", a.alias("a"), b.alias("b"), "links").withColumn("best", F.col("links") == most)


def _travelling(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs in order, their links and whether they are best, of the pairs with
    at least as many links as leaves no more than ``most``."""
    level = F.floor(F.log2("links"))
    sizes = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # at most 63 rows
    fitting = np.cumsum([r["count"] for r in sizes]) <= most
    lowest = min([r.level for r, fits in zip(sizes, fitting) if fits], default=64)
    rows = counts.where(level >= lowest).select("pair", "links", "best").toArrow()
    order = np.argsort(rows["pair"].to_numpy())
    return tuple(rows[c].to_numpy()[order] for c in ("pair", "links", "best"))


_REST = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))


def aligned(documents: DataFrame, ranks: bytes, pieces: bytes, with_groups: bool = False, travelling: int = TRAVELLING) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document.

    One row per document: ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links`` (pairs of tokens whose bytes overlap), ``n_best`` (links whose
    pair of ids is the most frequent one of its second id in all documents),
    ``count_sum`` (the links' frequencies, summed up), ``groups_sha256`` and, on
    request, the ``groups`` themselves: the ids of both as ``a1,a2|b1;a3|b2,b3``.

    A space is put before each text. A null or empty text has no tokens, nor has
    one that either tokenizer does not spell exactly. Repeated rows each count.
    ``travelling`` bounds the pairs sent to all workers.
    """
    counts = written(link_counts(documents, ranks, pieces), "link-counts")
    pairs, links, best = _travelling(counts, travelling)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    kind = ",".join(f"{n}:bigint" for n in names) + ",groups_sha256:string,rest:array<struct<pair:bigint,times:bigint>>" + ",groups:string" * with_groups

    def judged(texts: pa.Array) -> pa.Array:
        aligner = _aligner(ranks, pieces, True)
        out = np.zeros((len(names), len(texts)), np.int64)
        digests, rests, shown = [], [], []
        # Values of the words known so far, extended when there are new ones.
        values, rare = np.zeros((0, 2), np.int64), np.zeros(0, bool)
        for row, run in _runs(texts):
            if len(aligner.known) > REMEMBERED:
                aligner.forget()
                values, rare = values[:0], rare[:0]
            numbers, starts = aligner.numbers(run)
            if len(values) < len(aligner.known):
                first = aligner.first_pair[len(values):]
                own = aligner.pairs[first[0]:]
                at = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
                found = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
                sums = [_sums(np.where(found, c[at], 0) if len(pairs) else np.zeros(len(own), np.int64), first - first[0]) for c in (best, links)]
                values = np.concatenate([values, np.stack(sums, 1)])
                rare = np.concatenate([rare, _sums(~found, first - first[0]) > 0])
            whole = _whole(aligner, numbers, starts)
            for k, column in enumerate([*aligner.counts[:, :3].T, np.diff(aligner.first_pair), *values.T]):
                out[k, row:row + len(run)] = np.where(whole, _sums(column[numbers], starts), 0)
            unknown = _sums(rare[numbers], starts) > 0
            listed, bounds = numbers.tolist(), starts.tolist()
            for i, text in enumerate(run):
                groups = "".join(map(aligner.groups.__getitem__, listed[bounds[i]:bounds[i + 1]]))[:-1] if text and whole[i] else ""
                digests.append(sha256(groups.encode()).hexdigest() if groups else "")
                shown += [groups] * with_groups
                rest = []
                if unknown[i] and whole[i]:
                    words, times = np.unique(numbers[starts[i]:starts[i + 1]], return_counts=True)
                    words, times = words[rare[words]], times[rare[words]]
                    own = np.concatenate([aligner.pairs[aligner.first_pair[w]:aligner.first_pair[w + 1]] for w in words])
                    times = np.repeat(times, np.diff(aligner.first_pair)[words])
                    missing = ~np.isin(own, pairs)
                    rest = [{"pair": p, "times": t} for p, t in zip(own[missing].tolist(), times[missing].tolist())]
                rests.append(rest)
        columns = [*map(pa.array, out), pa.array(digests, pa.string()), pa.array(rests, _REST), *[pa.array(shown, pa.string())] * with_groups]
        return pa.StructArray.from_arrays(columns, [*names, "groups_sha256", "rest", *["groups"] * with_groups])

    judge = F.arrow_udf(judged, f"struct<{kind}>")
    rows = written(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", judge("text").alias("d")).select("row", "doc_id", "d.*"), "aligned")
    rest = (rows.select("row", F.inline("rest")).join(counts.select("pair", "links", "best"), "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("links")).alias("more_sum")))
    added = {"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0))}
    return rows.join(rest, "row", "left").withColumns(added).select("doc_id", *names, "groups_sha256", *["groups"] * with_groups)
