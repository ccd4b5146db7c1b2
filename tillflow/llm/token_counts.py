"""Token counts of whole texts by finite-state transducers.

Two deterministic transducers replace the tokenizer. The first one reads
characters and emits 1 where the tokenizer's split pattern begins a word. A run
of texts is cut into chunks; for each chunk its state map (the state it ends
in, for every state it could begin in) is computed for all chunks at once, and
the maps are composed by a parallel prefix scan, which gives every chunk its
true first state. The second one reads the bytes of a word; each transition
carries the number of tokens it adds to the merged result of what was read so
far. Its states are compiled when first reached.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, functions as F

from tillflow.llm.merges import MergeTable, byte_letters, merge_table

CHUNK = 256
# A code point that no text can hold; it stands between texts.
EDGE = "\ud800"

# Kinds of characters, then the symbols the word splitter reads: white space
# and apostrophes also tell what follows them.
LETTER, NUMBER, OTHER, SPACE, BLANK, QUOTE, BETWEEN = range(7)
ONE_MORE, TWO_MORE, SPACE_TEXT, BLANK_TEXT, BLANK_ON, CUT = range(3, 9)
# States: after a finished word, in letters, in numbers, in other characters,
# after a space that the next word takes in, in white space, and with one or
# two letters of a contraction to come.
FRESH, LETTERS, NUMBERS, OTHERS, TAKEN, WHITE, ONE_LEFT, TWO_LEFT = range(8)


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and begun words for each (symbol, state), flattened."""
    after = np.empty((9, 8), np.uint8)
    begun = np.ones((9, 8), np.uint8)
    for symbol, run in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS), (ONE_MORE, ONE_LEFT), (TWO_MORE, TWO_LEFT)):
        after[symbol] = run
        if symbol >= OTHER:  # an apostrophe inside such a run belongs to it
            run = OTHERS
        for state in (run, TAKEN):
            after[symbol, state], begun[symbol, state] = run, 0
    for state, then in ((ONE_LEFT, FRESH), (TWO_LEFT, ONE_LEFT)):
        after[LETTER, state], begun[LETTER, state] = then, 0
    after[SPACE_TEXT], after[BLANK_TEXT], after[BLANK_ON], after[CUT] = TAKEN, FRESH, WHITE, FRESH
    begun[BLANK_ON, WHITE] = 0
    return after.ravel(), begun.ravel()


AFTER, BEGUN = _splitter()


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", BLANK)):
        for found in regex.finditer(pattern, everything):
            kinds[ord(found[0][0]):ord(found[0][-1]) + 1] = kind
    kinds[0xD800:0xE000] = BETWEEN
    kinds[ord(" ")], kinds[ord("'")] = SPACE, QUOTE
    return kinds


def _symbols(points: np.ndarray) -> np.ndarray:
    kinds = _kinds()[points]
    following = np.append(kinds[1:], BETWEEN)
    text_next = (following != SPACE) & (following != BLANK) & (following != BETWEEN)
    symbols = kinds.copy()
    symbols[kinds == BETWEEN] = CUT
    white = (kinds == SPACE) | (kinds == BLANK)
    symbols[white] = np.where(text_next, np.where(kinds == SPACE, SPACE_TEXT, BLANK_TEXT), BLANK_ON)[white]
    for i in np.flatnonzero(kinds == QUOTE).tolist():
        behind = "".join(map(chr, points[i + 1:i + 3].tolist()))
        symbols[i] = ONE_MORE if behind[:1] in ("s", "t", "m", "d") else TWO_MORE if behind in ("re", "ve", "ll") else OTHER
    return symbols


def word_begins(points: np.ndarray) -> np.ndarray:
    """Indexes of the code points at which a word or a text edge begins."""
    chunks = -(-len(points) // CHUNK)
    symbols = np.full(chunks * CHUNK, CUT, np.intp)
    symbols[:len(points)] = _symbols(points)
    steps = np.ascontiguousarray(symbols.reshape(chunks, CHUNK).T) * 8
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], chunks, axis=1)
    for symbol in steps:
        maps = AFTER[symbol + maps]
    width = 1
    while width < chunks:  # compose each map with the one ``width`` before it
        maps[:, width:] = np.take_along_axis(maps[:, width:], maps[:, :-width].astype(np.intp), axis=0)
        width *= 2
    state = np.concatenate(([FRESH], maps[FRESH, :-1])).astype(np.uint8)
    begun = np.empty((CHUNK, chunks), np.uint8)
    for t, symbol in enumerate(steps):
        at = symbol + state
        begun[t], state = BEGUN[at], AFTER[at]
    return np.flatnonzero(begun.T.ravel()[:len(points)])


class WordTransducer(dict):
    """Token counts by word. A word that is not remembered is read by the
    transducer; short ones are remembered.

    After some bytes, all that matters for the tokens to come are the places
    from which what was read could begin a longer token: for each, how far
    into such a token it is, the token before it, and the number of tokens up
    to there. These, counted from the present, make up a state.
    """

    REMEMBERED, LETTERS, COMPILED = 300_000, 64, 600_000

    def __init__(self, table: MergeTable):
        self.table = table
        letters = byte_letters()
        self.symbols = [table.ids[letters[b]] for b in range(256)]
        byte_of = {letter: b for b, letter in letters.items()}
        self.spelled = [[byte_of[c] for c in t] if all(c in byte_of for c in t) else [] for t in table.texts]
        self.tree: dict[int, int] = {}  # node << 8 | byte -> node
        self.token: list[int] = [-1]
        for token in table.ids.values():
            if table.stable[token]:
                node = 0
                for byte in self.spelled[token]:
                    node = self.tree.setdefault(node << 8 | byte, len(self.token))
                    if node == len(self.token):
                        self.token.append(-1)
                self.token[node] = token
        self.pairs: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.states = [(-1, ())]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def _follows(self, before: int, token: int) -> bool:
        if before < 0:
            return True
        key = before, token
        if key not in self.pairs:
            if len(self.pairs) > self.COMPILED:
                self.pairs.clear()
            spelled = self.spelled[before] + self.spelled[token]
            self.pairs[key] = self.table.merged([self.symbols[b] for b in spelled]) == [before, token]
        return self.pairs[key]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        last, places = self.states[state]
        going, final, added = [], None, 0
        for node, before, count in (*places, (0, last, 0)):
            node = self.tree.get(node << 8 | byte)
            if node is None:
                continue
            going.append((node, before, count))
            if final is None and self.token[node] >= 0 and self._follows(before, self.token[node]):
                final, added = self.token[node], count + 1
        reached = final, tuple((node, before, count - added) for node, before, count in going)
        number = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
        self.moves[state << 8 | byte] = number, added
        return number, added

    def __missing__(self, word: str) -> int:
        if word == EDGE:
            return 0
        if len(self.moves) > self.COMPILED:
            self._forget()
        state = count = 0
        moves = self.moves
        for byte in word.encode():
            move = moves.get(state << 8 | byte) or self._compile(state, byte)
            state = move[0]
            count += move[1]
        if len(word) <= self.LETTERS:
            if len(self) > self.REMEMBERED:
                self.clear()
            self[word] = count
        return count


@lru_cache(maxsize=2)
def _transducer(tokenizer: str) -> WordTransducer:
    return WordTransducer(merge_table(tokenizer))


def count_tokens(texts: list[str], tokenizer: str) -> np.ndarray:
    """Tokens of each text. Added tokens that stand in a text count as one
    and end the word before them."""
    counts = _transducer(tokenizer)
    special = regex.compile("|".join(map(regex.escape, counts.table.added)) or r"(?!)")
    parts = [special.split(t) if "<" in t else [t] for t in texts]
    joined = EDGE.join([p for own in parts for p in own]) + EDGE
    begins = word_begins(np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32))
    cuts = begins.tolist()
    words = [joined[a:b] for a, b in zip(cuts, cuts[1:] + [len(joined)])]
    tokens = np.fromiter(map(counts.__getitem__, words), np.int64, len(words))
    total = np.concatenate(([0], np.cumsum(tokens)))
    lengths = np.array([sum(map(len, own)) + len(own) for own in parts])
    ends = np.searchsorted(begins, np.cumsum(lengths))
    return np.diff(total[np.concatenate(([0], ends))]) + np.array([len(own) - 1 for own in parts])


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens (bigint) of the whole text, without begin or end
    tokens; 0 for null and empty texts. ``tokenizer`` is the content of a
    byte-level tokenizer's JSON file."""
    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        out, run, held = [np.zeros(0, np.int64)], [], 0
        for text in texts:
            run.append(text.as_py() or "")
            held += len(run[-1])
            if held >= 1 << 20:
                out.append(count_tokens(run, tokenizer))
                run, held = [], 0
        if run:
            out.append(count_tokens(run, tokenizer))
        return pa.array(np.concatenate(out))

    return count(text)
