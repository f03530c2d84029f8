"""Vectorised text handling on Arrow string columns.

Texts are read as UTF-8 bytes straight from Arrow's buffers and handled with
numpy, a few megabytes at a time, so a task's memory does not depend on how
many rows Spark puts into a batch.  No Python string is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text and rows handled at once; a longer single text is handled alone.
SLICE_BYTES, SLICE_ROWS = 1 << 20, 1 << 10

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WEIGHTS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds about ``max_bytes`` of ``column``, and at most ``max_rows``."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else ends[0] * 0
            stop = int(np.searchsorted(ends, before + max_bytes, side="right"))
            stop = min(max(stop, start + 1), start + max_rows)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, end to end, and each row's offsets in them.

    Null counts as the empty text.
    """
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words up to each row.

    ``between`` tells for each of the 256 bytes whether it separates words.  By
    default that is space, tab, line feed, vertical tab, form feed and carriage
    return.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(between[data], out=inside[:-1])
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[edges] = inside[edges]
    last = inside[:-1] & ~inside[1:]
    ends_of_rows = edges[1:] - 1
    last[ends_of_rows] |= inside[ends_of_rows]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start of every piece: a row's first byte, white space that follows a word,
    and a full stop or comma that follows a letter of A-Z or a-z.

    So a piece is mostly some white space and the word after it.  Tokenizers
    that split texts at least there give a piece the same tokens by itself as
    within its text.  White space beyond ASCII stays within a piece.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    space = _SPACE[data]
    first = space.copy()
    first[0] = False
    first[1:] &= ~space[:-1]
    # White space beyond ASCII ends in these bytes; after it no piece begins.
    wide = np.zeros(len(data) + 3, dtype=bool)
    wide[1:-2] = np.isin(data, (0x80, 0x85, 0x8A, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF)) | ((data > 0x80) & (data < 0x8A))
    lead = np.zeros(len(data) + 3, dtype=bool)
    lead[3:] = (data >= 0xE1) & (data <= 0xE3)
    lead[2:-1] |= data == 0xC2
    first &= ~(wide[:-3] & lead[:-3])
    first[1:] |= ((data[1:] == 44) | (data[1:] == 46)) & _LETTER[data[:-1]]
    first[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(first)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; ``lower`` ignores the case of A-Z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    powers = np.full(int(lengths.max()) + 1, _MULTIPLIER, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    base = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum()), dtype=np.int64) - np.repeat(base, lengths)
    chosen = data[place + np.repeat(starts, lengths)]
    weights = _WEIGHTS[_LOWER] if lower else _WEIGHTS
    return mix(np.add.reduceat(weights[chosen] * powers[place], base))


def row_of(counts_before: np.ndarray) -> np.ndarray:
    """For items counted by row as in :func:`word_spans`, the row of each item."""
    return np.repeat(np.arange(len(counts_before) - 1), np.diff(counts_before))
