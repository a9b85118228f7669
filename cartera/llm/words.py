"""Words of whole texts as hashed arrays, for tasks that work on Arrow batches.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).  Texts stay in the Arrow buffer they
arrive in: word limits come from byte masks, and word codes from one running
polynomial sum, so no Python object is made per word.  Codes are 64-bit and
equal in every process; two different words share one with a chance near 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that a task expands into arrays at once; one longer text is a slice of its own.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240501)).integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit codes over all output bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(SLICE_BYTES, 1 << (n - 1).bit_length())
    return _powers(size, _BASE), _powers(size, pow(_BASE, -1, 2**64))


@dataclass
class Words:
    """Words of the texts of one slice, in order."""

    data: np.ndarray  #: bytes of all texts, one after the other
    offsets: np.ndarray  #: where each text starts in ``data``, and the end
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    codes: np.ndarray  #: 64-bit code of each word
    counts: np.ndarray  #: words of each text

    @property
    def texts(self) -> np.ndarray:
        """Index of the text that each word stands in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all runs of ``width`` words inside a text, and the position of their first word."""
        n = len(self.codes) - width + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        codes, texts = mix(self.codes), self.texts
        at = np.flatnonzero(texts[:n] == texts[width - 1 :])
        total = np.zeros(n, np.uint64)
        for k in range(width):
            total = total * np.uint64(_BASE) + codes[k : n + k]
        return mix(total[at]), at


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; NULL counts as empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def find_words(column: pa.Array, lower: bool = False, between: np.ndarray = SPACE) -> Words:
    """Split every text of a string column at the bytes ``between`` words; ``lower`` lower-cases A-Z first."""
    data, offsets = text_buffer(column)
    if lower:
        data = LOWER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = between[data]
    inside = ~gap[1:-1]
    starts = np.flatnonzero(inside & (gap[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (gap[2:] | edge[1:])) + 1
    up, down = _power_tables(max(1, len(data)))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=total[1:])
    codes = (total[ends] - total[starts]) * down[starts]
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(data, offsets, starts, ends, codes, counts)


def _cuts(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts take about :data:`SLICE_BYTES`; together they are the whole column."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    ends = [*(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    return ((a, b) for a, b in zip([0, *ends], ends) if b > a)


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice take about :data:`SLICE_BYTES`; every row stays."""
    for batch in batches:
        for a, b in _cuts(batch.column(column)):
            yield batch.slice(a, b - a)


def map_texts(make: Callable[[pa.Array], pa.Array], column: pa.Array, kind: pa.DataType) -> pa.Array:
    """``make`` over slices of a string column, joined again; for Arrow functions on whole texts."""
    return pa.concat_arrays([pa.array([], kind), *(make(column.slice(a, b - a)).cast(kind) for a, b in _cuts(column))])
