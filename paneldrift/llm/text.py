"""Words, shingles and lines of many texts at once, as NumPy arrays over their UTF-8 bytes.

Arrow hands a task the texts of a batch as one byte buffer with offsets. The functions here work on
that buffer directly, so no Python object is made per word. Byte classes are exact for the word
patterns used: both patterns treat every character above U+007F as part of a word, and every byte
of such a character is above 0x7F.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; the arrays made from them take about 60 times as much memory.
SLICE_BYTES = 1_000_000
SHINGLE_WORDS = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _word_bytes(separators: Iterable[int]) -> np.ndarray:
    table = _LOWER.copy()
    table[list(separators)] = 0
    return table


#: Lower-cased bytes of words separated by white space; 0 for a separator.
SPACED = _word_bytes([0x20, *range(0x09, 0x0E)])
#: Lower-cased bytes of words made of letters and digits; 0 for a separator.
ALNUM = _word_bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, first = np.cumsum(sizes, dtype=np.int64), 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(first, last - first)
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins (with a last entry for the end).

    A null text has no bytes.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or starts[0] == starts[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def word_starts(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions at which words begin; ``codes`` is 0 between words, and no word spans two texts."""
    inside = codes > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = starts[:-1][starts[:-1] < len(codes)]
    begins[heads] = inside[heads]
    return np.flatnonzero(begins)


def word_hashes(data: np.ndarray, starts: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash per word, where each text's words begin, and each word's first byte."""
    codes = table[data]
    at = word_starts(codes, starts)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64), at
    sums = np.add.reduceat(codes * _power(_BASE, len(codes)), at)
    return mix(sums * _power(_INVERSE, len(codes))[at]), np.searchsorted(at, starts), at


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes laid end to end: each member's group and its place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def sequence_hashes(words: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each run of words from ``left`` up to ``right``, at least one word long; runs don't overlap."""
    if not len(left):
        return np.zeros(0, np.uint64)
    edges = np.stack([left, right], 1).ravel()
    weighted = np.append(words * _power(_BASE, len(words)), np.uint64(0))
    return mix(np.add.reduceat(weighted, edges)[::2] * _power(_INVERSE, len(words))[left])


def shingles(words: np.ndarray, starts: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of each text, and where each text's begin.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    n = np.diff(starts)
    counts = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    group, place = spread(counts)
    at, end = starts[:-1][group] + place, starts[1:][group]
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for j in range(width):
        total *= _BASE
        total += np.where(at + j < end, padded[at + j], np.uint64(0))
    return mix(total), np.concatenate([[0], np.cumsum(counts)])


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed numbers that Spark's ``bigint`` holds."""
    return values.astype(np.uint64).view(np.int64)


def per_text(function, values: np.ndarray, starts: np.ndarray, empty=0) -> np.ndarray:
    """``function`` (a NumPy reduction such as ``np.add``) over each text's values."""
    out = np.full(len(starts) - 1, empty, values.dtype)
    full = starts[1:] > starts[:-1]
    if full.any():
        out[full] = function.reduceat(values, starts[:-1][full])
    return out
