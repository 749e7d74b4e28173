"""Words of UTF-8 text as NumPy arrays, without a Python object per word.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return.  Words are identified by 64-bit hashes that do
not depend on the process, so they can be joined across executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z only

SLICE_BYTES = 1 << 18  # keeps the working arrays of one slice within the CPU caches

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE = _BASE - (_BASE % 8) + 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 64, 256, dtype=np.uint64)
_LOWER_CODES = _CODES[LOWER]
_powers = {0: np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, 0 to n."""
    if len(_powers.get("up", ())) <= n:
        size = max(n, SLICE_BYTES) + 1
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if n > 4 * SLICE_BYTES:
            return tables[0], tables[1]  # a rare, very long text: not kept
        _powers["up"], _powers["down"] = tables
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_sums(data: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(sums, down), such that (sums[b] - sums[a]) * down[a] is a hash of data[a:b] wherever it stands."""
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * up[: len(data)], out=sums[1:])
    return sums, down


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) for runs of whole texts.

    A run holds at most ``limit`` bytes, or a single longer text.  Nulls are
    empty texts.
    """
    column = pc.fill_null(column, "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text index, start, end, hash) of every word; ``lower`` hashes A-Z as a-z."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    solid = ~SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:n]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | edge[1:n]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    sums, down = byte_sums(data, lower)
    return np.searchsorted(offsets, start, "right") - 1, start, end, mix((sums[end] - sums[start]) * down[start])


def shingles(doc: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of ``size`` words; repeats are kept.

    ``doc`` is sorted.  A text with fewer words, but at least one, gives one
    hash of its whole word sequence.
    """
    n = len(words)
    if not n:
        return doc, words
    factors = [np.uint64(0xD6E8FEB86659FD93 * 5**k % (1 << 64)) for k in range(size)]
    whole = np.zeros(n, np.uint64)
    full = max(0, n - size + 1)
    for k in range(size):
        whole[:full] += words[k : k + full] * factors[k]
    inside = np.zeros(n, bool)
    inside[:full] = doc[:full] == doc[size - 1 :]
    counts = np.bincount(doc)
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    few = np.flatnonzero((counts > 0) & (counts < size))
    for k in range(size - 1):
        some = few[counts[few] > k]
        whole[first[some]] = (whole[first[some]] if k else np.uint64(0)) + words[first[some] + k] * factors[k]
    whole[first[few]] += counts[few].astype(np.uint64)
    inside[first[few]] = True
    return doc[inside], mix(whole[inside])
