"""Token ids of whole texts and back, by speculation and verification.

For a tokenizer with word ends (lower-cased, white space dropped). New words
of a run of texts are encoded together: greedy longest match proposes tokens,
one vectorised check tests all adjacent pairs, and only words that fail it are
merged exactly.

No token spans a space, so texts are cut at spaces, and each distinct part is
split into words, encoded and decoded once.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, functions as F

from tillflow.llm.merges import MergeTable, byte_letters, merge_table

WORD_END = "</w>"
# Tokenizers know the letters and numbers of Unicode 16. These are newer.
NEWER = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7
10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2
1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
# Capitals that Python may not know yet, with their small letters.
NEWER_CAPITALS = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B,
                  **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}}
CAPITALS = re.compile(f"[{''.join(map(chr, NEWER_CAPITALS))}]")
# Parts of texts that a Python worker remembers.
REMEMBERED = 300_000
# Bytes of a word beyond which tokens are not proposed but merged at once.
LONGEST = 2_000
SPACE = ord(" ")
# No text holds this character; it stands for an added token, one further on for the next.
ADDED = 0xD800


def _word_pattern() -> regex.Pattern:
    ranges = [f"\\U{int(a, 16):08X}-\\U{int(b or a, 16):08X}" for a, _, b in (part.partition("-") for part in NEWER.split())]
    letter, number = (rf"[\p{{{kind}}}--[{''.join(ranges)}]]" for kind in "LN")
    # A space ends a part of a text.
    return regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| |\p{{Cs}}|{letter}+|{number}|[^\s\p{{Cs}}{letter}{number}]+", regex.V1)


WORDS = _word_pattern()


class TextEncoder:
    """Encodes and decodes the parts of texts between spaces with one table,
    and remembers them."""

    def __init__(self, table: MergeTable):
        self.table = table
        self.remembered = REMEMBERED
        self.added = dict(zip(table.added, range(ADDED, ADDED + len(table.added))))
        # By token: its id and its spelling, with a space behind.
        self.signs = [f"{i} " for i in range(len(table.texts))], [f"{t} " for t in table.texts]
        letters = byte_letters()
        self.symbols = np.array([[table.ids[letters[b]], table.ids[letters[b] + WORD_END]] for b in range(256)])
        # Tokens as a tree of bytes. Words hold no space, which marks their end.
        byte_of = {letter: b for b, letter in letters.items() if b != SPACE}
        tree: dict[int, int] = {}
        leaves = {0: -1}
        for token, number in table.ids.items():
            spelled = token.removesuffix(WORD_END)
            if all(c in byte_of for c in spelled):
                node = 0
                for byte in [*map(byte_of.__getitem__, spelled), *[SPACE] * (spelled != token)]:
                    node = tree.setdefault(node << 8 | byte, len(tree) + 1)
                leaves[node] = number
        keys = np.fromiter(tree, np.int64, len(tree))
        order = np.argsort(keys)
        self.keys, self.nodes = keys[order], order + 1
        self.tokens = np.array([leaves.get(n, -1) for n in range(len(tree) + 1)])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {"": 0}
        # By number of the part: both its forms, each token with a space behind,
        # and the runs of texts that it was met in.
        self.forms: tuple[list[str], list[str]] = ([""], [""])
        self.used = np.zeros(1, np.int64)

    def forget_rare(self) -> None:
        """Keeps the parts that were met in several runs of texts."""
        known, forms, used = self.known, self.forms, self.used
        self.forget()
        kept = np.flatnonzero(used > 1)
        kept = kept[kept > 0].tolist()
        if len(kept) > self.remembered // 2:
            return
        parts = list(known)
        self.known.update(zip([parts[i] for i in kept], range(1, len(kept) + 1)))
        self.used = np.zeros(len(kept) + 1, np.int64)
        for form, old in zip(self.forms, forms):
            form += [old[i] for i in kept]

    def _proposed(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest token at each place of the words that begin at ``at``, and
        the number of its word. The last token takes in the word's end."""
        word, found = np.arange(len(at)), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        while len(at):
            token, end = np.full(len(at), -1), at.copy()
            live, node, place = np.arange(len(at)), np.zeros(len(at), np.int64), at
            while len(live):
                key = node << 8 | data[place]
                near = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                on = self.keys[near] == key
                live, node, place = live[on], self.nodes[near[on]], place[on] + 1
                closed = data[place - 1] == SPACE
                fits = (self.tokens[node] >= 0) & (closed | (data[np.minimum(place, len(data) - 1)] != SPACE))
                token[live[fits]], end[live[fits]] = self.tokens[node[fits]], place[fits]
                live, node, place = live[~closed], node[~closed], place[~closed]
            found.append((word, token))
            on = data[end - 1] != SPACE
            word, at = word[on], end[on]
        words, tokens = map(np.concatenate, zip(*found))
        order = np.argsort(words, kind="stable")
        return tokens[order], words[order]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, and where each word begins among them."""
        data = np.frombuffer((" ".join(words) + " ").encode(), np.uint8).astype(np.int64)
        ends = np.flatnonzero(data == SPACE)[:len(words)]
        begins = np.append(0, ends[:-1] + 1)[:len(words)]
        proposed = np.flatnonzero(ends - begins <= LONGEST)
        tokens, word = self._proposed(data, begins[proposed])
        pairs = np.flatnonzero(word[1:] == word[:-1])
        bad = np.ones(len(words), bool)
        bad[proposed] = np.bincount(word[~self.table.stable[tokens]], minlength=len(proposed)) > 0
        bad[proposed[word[pairs[~self.table.compatible(tokens[pairs], tokens[pairs + 1])]]]] = True
        failed = np.flatnonzero(bad)
        spelled = [[*self.symbols[data[i:k - 1], 0].tolist(), int(self.symbols[data[k - 1], 1])] for i, k in zip(begins[failed].tolist(), ends[failed].tolist())]
        merged = self.table.merged_all(spelled)
        good = ~bad[proposed[word]]
        owner = np.concatenate([proposed[word[good]], np.repeat(failed, [len(m) for m in merged])])
        order = np.argsort(owner, kind="stable")
        tokens = np.concatenate([tokens[good], np.fromiter(chain.from_iterable(merged), np.int64)])[order]
        return tokens, np.searchsorted(owner[order], np.arange(len(words) + 1))

    def _learn(self, parts: list[str]) -> None:
        text = " ".join(parts)
        for token, mark in self.added.items():
            text = text.replace(token, chr(mark))
        text = unicodedata.normalize("NFC", text)
        if CAPITALS.search(text):
            text = text.translate(NEWER_CAPITALS)
        # Lower case letter by letter: a final sigma is an ordinary one.
        words = WORDS.findall(text.replace("Σ", "σ").lower())
        marks = {chr(mark): self.table.added[token] for token, mark in self.added.items()}
        distinct = [w for w in dict.fromkeys(words) if w != " " and w not in marks]
        tokens, starts = self.encode_words(distinct)
        listed, bounds = tokens.tolist(), starts.tolist()
        for form, signs in zip(self.forms, self.signs):
            shown = list(map(signs.__getitem__, listed))
            of = {w: "".join(shown[i:k]) for w, i, k in zip(distinct, bounds, bounds[1:])} | {m: signs[i] for m, i in marks.items()} | {" ": "\n"}
            form += "".join(map(of.__getitem__, words)).split("\n")
        self.used = np.append(self.used, np.zeros(len(parts), np.int64))
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))

    def numbers(self, texts: list[str]) -> list[list[int]]:
        """The number of each part of each text."""
        if len(self.known) > self.remembered:
            self.forget_rare()
        parts = [t.split(" ") for t in texts]
        fresh = [p for p in dict.fromkeys(chain.from_iterable(parts)) if p not in self.known]
        if fresh:
            self._learn(fresh)
        numbers = [list(map(self.known.__getitem__, own)) for own in parts]
        self.used[np.unique(np.fromiter(chain.from_iterable(numbers), np.int64))] += 1
        return numbers

    def joined(self, numbers: list[int]) -> list[str]:
        """Both forms of a text: its ids and its tokens' spellings."""
        return ["".join(map(form.__getitem__, numbers))[:-1] for form in self.forms]


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> TextEncoder:
    return TextEncoder(merge_table(tokenizer))


def encode_texts(texts: list[str], tokenizer: str) -> list[list[int]]:
    """Token ids of each text, without begin or end tokens."""
    encoder = _encoder(tokenizer)
    return [list(map(int, encoder.joined(numbers)[0].split())) for numbers in encoder.numbers(texts)]


def decode_ids(ids: Iterable[int], table: MergeTable) -> str:
    """The tokens' own spellings joined by one space, as this kind of
    tokenizer file, which names no decoder, asks for."""
    return " ".join([table.texts[i] for i in ids])


def _runs(texts: pa.Array, letters: int = 1 << 20):
    run, held = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        held += len(run[-1])
        if held >= letters:
            yield run
            run, held = [], 0
    if run:
        yield run


def encode(text: Column, tokenizer: str) -> Column:
    """array<int> of token ids; empty for null and empty texts. ``tokenizer``
    is the content of the tokenizer's JSON file."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        out = [pa.array(encode_texts(run, tokenizer), pa.list_(pa.int32())) for run in _runs(texts)]
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    return ids(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The text that token ids stand for; null ids give an empty text."""
    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        table = merge_table(tokenizer)
        return pa.array([decode_ids(x.as_py() or [], table) for x in lists], pa.string())

    return text(ids)


def round_trip(text: Column, tokenizer: str, with_ids: bool = False, remembered: int = REMEMBERED) -> Column:
    """struct<n_tokens, ids_sha256, decoded_sha256>: the number of tokens, and
    SHA-256 digests of the ids (decimal, joined by one space) and of the text
    decoded from them; on request also the ``ids`` themselves. Each worker remembers about
    ``remembered`` parts of texts, some 400 bytes each."""
    kind = "n_tokens:bigint,ids_sha256:string,decoded_sha256:string" + ",ids:array<int>" * with_ids

    @F.arrow_udf(f"struct<{kind}>")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer)
        encoder.remembered = remembered
        counts, digests, ids = [], ([], []), [np.zeros(0, np.int32)]
        # A run's new parts come on top of those remembered.
        for run in _runs(texts, min(4 * remembered, 1 << 20)):
            for numbers in encoder.numbers(run):
                joined = encoder.joined(numbers)
                for text, out in zip(joined, digests):
                    out.append(sha256(text.encode()).hexdigest())
                counts.append(joined[0].count(" ") + (joined[0] != ""))
                if with_ids:
                    ids.append(np.array(joined[0].split(), np.int32))
        columns = {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(digests[0], pa.string()),
                   "decoded_sha256": pa.array(digests[1], pa.string())}
        if with_ids:
            ends = np.concatenate(([0], np.cumsum(counts)))
            columns["ids"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return encoded(text)
