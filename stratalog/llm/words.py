"""Words and their hashes for whole Arrow columns of text, without a loop over words.

A word is a run of characters other than space and ``\\t \\n \\v \\f \\r``. These are
all single bytes in UTF-8, so words are found on the bytes of the column itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; it bounds the memory of a task, not a text's length.
BLOCK_BYTES = 512 << 10

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i < n."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = 1 << max(10, int(n - 1).bit_length())
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known[:n]


def segment_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each segment; it depends on the codes alone."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers_of(_BASE, len(codes)), out=sums[1:])
    inverse = _powers_of(_BASE_INVERSE, len(codes) + 1)
    length = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + length)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts (one more: the end)."""
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batch: pa.RecordBatch, text: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each, and one row at least."""
    _, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


class Words(NamedTuple):
    """The words of a text column in order."""

    hashes: np.ndarray
    #: Index of each text's first word; one more entry holds the number of words.
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def hashed_words(column: pa.Array) -> Words:
    """64-bit hashes of every word of every text (null: no words)."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    # A word also ends with its text, even if the next text starts with a word.
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    starts[borders] |= inside[borders + 1]
    ends[borders - 1] |= inside[borders]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(segment_hashes(_BYTE_CODES[data], starts, ends), np.searchsorted(starts, offsets))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within one text, and each run's first word."""
    last = np.repeat(words.first[1:], np.diff(words.first)) - size
    starts = np.flatnonzero(np.arange(len(words.hashes)) <= last)
    return segment_hashes(words.hashes, starts, starts + size), starts
