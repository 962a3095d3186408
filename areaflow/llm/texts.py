"""Words and their 64-bit names, computed for many texts at once with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  Its name is a hash of its bytes, so a word has one name in every task.
Hash arithmetic wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GAP = np.zeros(256, bool)
GAP[[9, 10, 11, 12, 13, 32]] = True
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_CODES[GAP] = 0
STEP = 0x9E3779B97F4A7C15
STEP_BACK = pow(STEP, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that each output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``size`` bytes in each.

    Keeps a task's memory even when its rows are long; a longer text forms a slice alone.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_names(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Names of all words of a binary column, in order, and the row that each belongs to.

    ``lower`` reads A-Z as a-z.  Null and empty texts have no words.
    """
    column = pa.array([], pa.binary()) if len(column) == 0 else column
    if column.null_count:
        column = pc.fill_null(column, b"")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int32)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    edges = (offsets - offsets[0]).astype(np.int64)
    solid = ~GAP[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    first = edges[:-1][edges[:-1] < edges[1:]]
    begins[first] = solid[first]
    starts = np.flatnonzero(begins)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = BYTE_CODES
    if lower:
        codes = codes.copy()
        codes[65:91] = codes[97:123]
    terms = codes[data] * powers(STEP, len(data))
    names = mix(np.add.reduceat(terms, starts) * powers(STEP_BACK, len(data))[starts])
    return names, np.searchsorted(edges, starts, side="right") - 1


def runs(rows: np.ndarray, n: int) -> np.ndarray:
    """Offsets of each of ``n`` rows in an array sorted by row."""
    return np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))]).astype(np.int64)


def shingles(names: np.ndarray, rows: np.ndarray, n: int, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``width`` words of each row, sorted by row and name.

    A row with fewer words has its whole sequence as its only one; a row without words has none.
    """
    offsets = runs(rows, n)
    counts = np.diff(offsets)
    padded = np.concatenate([names, np.zeros(width, np.uint64)])
    total = np.zeros(len(names), np.uint64)
    left = offsets[1:][rows] - np.arange(len(names))  # words from here to the end of the row
    for k, factor in enumerate(powers(STEP, width + 1)[1:]):
        total += np.where(left > k, padded[k:k + len(names)], np.uint64(0)) * factor
    total = mix(total)
    keep = (left >= width) | ((counts[rows] < width) & (left == counts[rows]))
    total, rows = total[keep], rows[keep]
    bounds = runs(rows, n).tolist()
    for start, end in zip(bounds, bounds[1:]):
        total[start:end].sort()
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (rows[1:] != rows[:-1])
    return total[new], rows[new]


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column of 64-bit integers from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))
