"""Whole Arrow columns of text as byte arrays, so that operators work on batches, not on rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tokens are runs of bytes other than these: space, tab, line feed, vertical tab, form feed, return.
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_slices(column: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 1 << 30
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into slices of whole rows: (first row, bytes, row offsets).

    A slice ends before it exceeds ``max_bytes`` or ``max_rows``; a single longer
    text is a slice of its own. Missing texts are empty. Every row is in one slice.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), row + max_rows, len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, white: np.ndarray = _WHITE
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; a word never runs from one row into the next."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    solid = ~white[data]
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    first = solid.copy()
    first[1:] &= ~solid[:-1] | opens[1:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:] | opens[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process and on every machine."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    powers = np.full(int(lengths.max()), _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    begins = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    letters = _BYTE_VALUES[data[within + np.repeat(starts, lengths)]]
    return mix(np.add.reduceat(letters * powers[within], begins))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each row are marked."""
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[offsets[1:]] - total[offsets[:-1]]


def byte_set(characters: str) -> np.ndarray:
    """A lookup table that marks the given ASCII characters."""
    marks = np.zeros(256, bool)
    marks[list(characters.encode("ascii"))] = True
    return marks


UPPER = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
# ASCII letters and every byte of a character beyond ASCII.
LETTER = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
LETTER[128:] = True
