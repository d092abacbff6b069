"""Whole Arrow columns of text as numpy arrays of bytes, words and n-grams.

Words are maximal runs of characters other than space, tab, newline, vertical
tab, form feed and carriage return.  All of these are single bytes in UTF-8, so
words are found on the bytes.  Hashes are 64-bit polynomial hashes of the bytes,
mixed at the end; they are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; a longer text makes a larger chunk of its own.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class Chunk(NamedTuple):
    """Rows ``first`` to ``first + len(starts) - 1`` of a column: row i is ``data[starts[i]:starts[i + 1]]``."""

    first: int
    data: np.ndarray
    starts: np.ndarray


class Words(NamedTuple):
    """Words in text order: byte positions in the chunk, hashes, and the first word of each row (and the end)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    rows: np.ndarray


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The rows of a text or binary column in order, in chunks of whole rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(binary):
        return
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(binary):
        last = max(int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1, first + 1)
        starts = offsets[first:last + 1]
        yield Chunk(first, data[starts[0]:starts[-1]], starts - starts[0])
        first = last


def _powers(base: int, size: int) -> np.ndarray:
    """The first powers of an odd number modulo 2**64."""
    powers = np.full(size, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    out = hashes ^ (hashes >> np.uint64(32))
    out *= _MULTIPLIER
    out ^= out >> np.uint64(29)
    out *= _MULTIPLIER
    out ^= out >> np.uint64(32)
    return out


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def byte_set(characters: bytes) -> np.ndarray:
    """A table that is true at the given byte values."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SPACE = byte_set(b" \t\n\x0b\x0c\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def find_words(chunk: Chunk, separators: np.ndarray = SPACE, lower: bool = False) -> Words:
    """The words of every row of a chunk; ``lower`` hashes A-Z as a-z."""
    data, starts = chunk.data, chunk.starts
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(starts), np.int64))
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(starts))
    begins[starts[filled]] = inside[starts[filled]]
    ends[starts[filled + 1] - 1] = inside[starts[filled + 1] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = span_hashes(LOWER[data] if lower else data, start, end)
    return Words(start, end, hashes, np.searchsorted(start, starts))


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes, whatever row they are in."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    count = len(words) - size + 1
    out = words[:count].copy()
    for i in range(1, size):
        out *= _MULTIPLIER
        out += words[i:i + count]
    return mixed(out)


def list_array(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list per row from one numpy array per row."""
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))
