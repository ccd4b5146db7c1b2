"""Words, spans and hashes of Arrow text columns, vectorised with numpy.

An Arrow string column keeps all its texts in one UTF-8 buffer. These helpers
work on runs of that buffer of about a megabyte, so temporary arrays stay
small however long the batch is. Words are maximal runs of bytes other than
ASCII white space (0x20, 0x09-0x0D).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Everything in ASCII but letters and digits, for words without punctuation.
PUNCTUATED = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15 | 1


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of successive runs of rows.

    A run holds about ``run_bytes`` bytes, or a single longer text. Nulls
    read as empty texts. The offsets have one entry more than the run has
    rows and start at 0.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    filled = pc.fill_null(column, "") if column.null_count else column
    if not len(filled):
        return
    blob = filled.cast(pa.large_binary())
    offsets = np.frombuffer(blob.buffers()[1], np.int64)[blob.offset:blob.offset + len(blob) + 1]
    held = blob.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(blob):
        end = int(np.searchsorted(offsets, offsets[row] + run_bytes, "right")) - 1
        end = min(max(end, row + 1), len(blob))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each row's first word
    (with the number of words as last entry). ``breaks`` marks the bytes
    between words."""
    if not data.size:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    space = breaks[data]
    edge = np.zeros(data.size + 1, bool)
    edge[offsets] = True
    edge[0] = edge[-1] = True
    starts = edge[:-1].copy()
    starts[1:] |= space[:-1]
    ends = edge[1:].copy()
    ends[:-1] |= space[1:]
    starts = np.flatnonzero(starts & ~space)
    ends = np.flatnonzero(ends & ~space) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal bytes."""
    size = 1 << (max(RUN_BYTES, int(data.size)) - 1).bit_length()
    powers, inverse = _power_tables(size)
    total = np.zeros(data.size + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[:data.size], out=total[1:])
    value = (total[ends] - total[starts]) * inverse[starts]
    return mix(value + (ends - starts).astype(np.uint64))


def shingle_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Indexes of the words that begin a run of ``size`` words of one row."""
    inside = np.ones(int(first[-1]), bool)
    for back in range(1, size):
        at = first[1:] - back
        inside[at[at >= first[:-1]]] = False
    return np.flatnonzero(inside)


def shingle_hashes(words: np.ndarray, begins: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` word hashes."""
    value = np.zeros(len(begins), np.uint64)
    for k in range(size):
        value = value * np.uint64(_BASE) + words[begins + k]
    return mix(value)


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the values of each row; ``first`` has each row's first value
    and the number of values as last entry."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[first[1:]] - total[first[:-1]]
