"""Byte-pair merges read from a public tokenizer file (tokenizers JSON).

A word is a sequence of basic symbols; merges join neighbouring tokens in the
order of their rank, leftmost first. Besides exact merging, this module tells
whether two tokens can stand next to each other in a result: they can unless
some merge across their boundary would have come first. A sequence of tokens
is the exact result if, and only if, every adjacent pair can stand together
and every token is what merging makes of its own text.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import numpy as np

NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level files:
    printable Latin-1 characters for themselves, the others from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class MergeTable:
    """Vocabulary, merges and added tokens of one tokenizer file."""

    SHORT = 64  # symbols up to which scanning all pairs beats a queue

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.added: dict[str, int] = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*self.ids.values(), *self.added.values()]) + 1
        self.texts = [""] * size
        for token, i in (self.ids | self.added).items():
            self.texts[i] = token
        self.made = np.full(size, -1, np.int64)  # rank of the merge that makes a token
        self.left = np.arange(size)
        self.right = np.arange(size)
        self.merge: dict[tuple[int, int], tuple[int, int]] = {}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        for rank, (a, b) in enumerate(pairs):
            one, other, both = self.ids[a], self.ids[b], self.ids[a + b]
            self.merge[one, other] = rank, both
            self.made[both], self.left[both], self.right[both] = rank, one, other
        self.joined = np.array([both for _, both in self.merge.values()], np.int64)  # by rank
        keys = np.array([a * size + b for a, b in self.merge], np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order.astype(np.int64)
        # A token whose parts would merge otherwise first never comes out.
        whole = np.flatnonzero(self.made >= 0)
        self.stable = np.ones(size, bool)
        self.stable[whole] = self._stand(self.left[whole], self.right[whole], self.made[whole])
        for token in whole[np.argsort(self.made[whole])]:
            self.stable[token] &= self.stable[self.left[token]] & self.stable[self.right[token]]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * len(self.texts) + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], NEVER)

    def _stand(self, left: np.ndarray, right: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Whether no merge joins the boundary of each pair before rank ``until``.

        Walks back in time from the whole tokens: the one made last is taken
        apart, and the pieces at the boundary are looked up as a pair that
        existed until either of them was used up.
        """
        a, b = left.copy(), right.copy()
        a_until, b_until = until.copy(), until - 1
        stands = np.ones(len(a), bool)
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            rank = self._rank(x, y)
            crossed = (rank < a_until[live]) & (rank <= b_until[live])
            stands[live[crossed]] = False
            made_x, made_y = self.made[x], self.made[y]
            live_on = ~crossed & ((made_x >= 0) | (made_y >= 0))
            undo_x = live_on & (made_x > made_y)
            undo_y = live_on & ~undo_x
            a_until[live[undo_x]], a[live[undo_x]] = made_x[undo_x], self.right[x[undo_x]]
            b_until[live[undo_y]], b[live[undo_y]] = made_y[undo_y], self.left[y[undo_y]]
            live = live[live_on]
        return stands

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of tokens can stand next to each other."""
        return self._stand(left, right, np.full(len(left), NEVER))

    def merged(self, symbols: list[int]) -> list[int]:
        """The exact result of merging a sequence of basic symbols."""
        if len(symbols) > self.SHORT:
            return self._merged_long(symbols)
        tokens, find, last = list(symbols), self.merge.get, (NEVER, 0)
        found = [find(pair, last) for pair in zip(tokens, tokens[1:])]
        while found and (best := min(found)) is not last:
            i = found.index(best)
            tokens[i:i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = find((tokens[i - 1], tokens[i]), last)
            if i < len(found):
                found[i] = find((tokens[i], tokens[i + 1]), last)
        return tokens

    def merged_all(self, words: list[list[int]]) -> list[list[int]]:
        """``merged`` for many sequences. The short ones take one step each at a time."""
        out = [self._merged_long(w) if len(w) > self.SHORT else [] for w in words]
        short = [i for i, w in enumerate(words) if len(w) <= self.SHORT]
        tokens = np.array([t for i in short for t in words[i]], np.int64)
        word = np.repeat(np.array(short, np.int64), np.array([len(words[i]) for i in short], np.int64))
        ranks = np.full(len(tokens), NEVER)

        def look_up(at: np.ndarray) -> None:
            """Ranks of the pairs that begin at the given places."""
            ranks[at] = NEVER
            at = at[at + 1 < len(tokens)]
            at = at[word[at] == word[at + 1]]
            ranks[at] = self._rank(tokens[at], tokens[at + 1])
        look_up(np.arange(len(tokens)))
        while len(tokens):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(np.append(starts, len(word)))
            least = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            done = least == NEVER
            if done.any():
                whole, ends = tokens[done].tolist(), np.cumsum(lengths[done[starts]]).tolist()
                for w, i, k in zip(word[starts[done[starts]]].tolist(), [0, *ends], ends):
                    out[w] = whole[i:k]
                tokens, word, ranks, least = (x[~done] for x in (tokens, word, ranks, least))
            at = np.flatnonzero(ranks == least)
            at = at[np.diff(word[at], prepend=-1) != 0]  # the leftmost of each word
            tokens[at] = self.joined[ranks[at]]
            kept = np.ones(len(tokens), bool)
            kept[at + 1] = False
            at = (np.cumsum(kept) - 1)[at]
            tokens, word, ranks = tokens[kept], word[kept], ranks[kept]
            look_up(np.concatenate([at, at[at > 0] - 1]))
        return out

    def _merged_long(self, symbols: list[int]) -> list[int]:
        """The same with a queue of pairs, for sequences of any length."""
        tokens, end = list(symbols), len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(found[0], i) for i in range(end - 1) if (found := self.merge.get((tokens[i], tokens[i + 1])))]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i] if tokens[i] >= 0 else end
            found = self.merge.get((tokens[i], tokens[j])) if j < end else None
            if not found or found[0] != rank:
                continue
            tokens[i], tokens[j] = found[1], -1
            after[i] = after[j]
            if after[j] < end:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < end and (found := self.merge.get((tokens[k], tokens[after[k]]))):
                    heapq.heappush(queue, (found[0], k))
        return [t for t in tokens if t >= 0]


@lru_cache(maxsize=4)
def merge_table(text: str) -> MergeTable:
    """The table of a tokenizer file's text, built once per process."""
    return MergeTable(text)
