"""Numpy views of Arrow text columns: bytes, words and hashes of runs of them.

Words are runs of characters other than ASCII white space.  All work is on whole
batches at once; no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
_SHIFT = np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> _SHIFT)) * _C
    x ^= x >> _SHIFT
    x *= _A
    x ^= x >> _SHIFT
    return x


def pair(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """A hash of two hashes, in order."""
    z = x * _A
    z += y
    z ^= z >> _SHIFT
    z *= _B
    z ^= z >> _SHIFT
    return z


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, with eight zeros after them, and the rows' offsets; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.zeros(int(offsets[-1] - offsets[0]) + 8 if len(column) else 8, np.uint8)
    if len(data) > 8:
        data[:-8] = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0] if len(column) else np.zeros(1, np.int64)


def portions(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``most`` bytes of text, or a single row."""
    for batch in batches:
        offsets = text_bytes(batch[column])[1]
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word in ``data``, and the rows' offsets into the words."""
    inside = np.zeros(len(data) - 6, bool)
    inside[1:-1] = ~SPACE[data[:-8]]
    change = inside[1:] != inside[:-1]
    begins, ends = change & inside[1:], change & inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a row that ends in a word, before one that begins with a word
    begins[cuts] = ends[cuts] = True
    begins = np.flatnonzero(begins)
    return begins, np.flatnonzero(ends), np.searchsorted(begins, offsets)


def hash_words(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words' bytes, read eight at a time."""
    loads = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    left = ends - begins
    out = mix(left.astype(np.uint64) + _A)
    rest, at = np.arange(len(begins)), begins
    while len(rest):
        size = np.minimum(left, 8).astype(np.uint64)
        value = loads[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> ((np.uint64(8) - size) * np.uint64(8)))
        out[rest] = pair(out[rest], value)
        more = left > 8
        rest, at, left = rest[more], at[more] + 8, left[more] - 8
    return out


def runs_of(symbols: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """For each length, hashes of the strings of so many symbols that start at each position.

    Strings double in length: the identifier of a longer one is made of the
    identifiers of a shorter one here and at a later offset.
    """
    out, now, n = {}, symbols, 1
    for length in sorted(lengths):
        while n * 2 <= length:
            now, n = pair(now[: len(now) - n], now[n:]), n * 2
        rest = length - n
        out[length] = pair(now[: len(now) - rest], now[rest:]) if rest else now
    return out


def least_in(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each ``width`` consecutive ones."""
    n = 1
    while n * 2 <= width:
        values, n = np.minimum(values[: len(values) - n], values[n:]), n * 2
    rest = width - n
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as a Spark bigint column."""
    return pa.array(values.view(np.int64))
