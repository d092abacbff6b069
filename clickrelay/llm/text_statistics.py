"""Counts over each document's whole text: words, characters, repeated lines and passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickrelay.llm.text_arrays import SPACE, Chunk, byte_set, find_words, mixed, ngram_hashes, span_hashes, text_chunks

#: Words in a window; a window found twice or more marks its words as repeated.
WINDOW = 5

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")

_SYMBOLS = byte_set(b"#*$%&|<>")
_CAPITALS = byte_set(bytes(range(65, 91)))
_MARKS = byte_set(bytes([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))
_LINE_END = byte_set(b"\n")


def _per_row(marks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The number of true marks in each row."""
    sums = np.concatenate([[0], np.cumsum(marks)])
    return np.diff(sums[starts])


def _repeats(keys: np.ndarray) -> np.ndarray:
    """True at each key that occurs more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def chunk_statistics(chunk: Chunk) -> np.ndarray:
    """``STATISTICS`` of each row of a chunk, one line per statistic."""
    data, starts, rows = chunk.data, chunk.starts, len(chunk.starts) - 1
    words = find_words(chunk)
    n_words = np.diff(words.rows)
    salt = mixed(np.arange(1, rows + 1, dtype=np.uint64))

    # A line counts as repeated if an earlier line of its row has the same bytes.
    breaks = np.zeros(len(data) + 1, bool)
    breaks[starts] = True
    breaks[1:] |= _LINE_END[data]
    begin = np.flatnonzero(breaks[:-1])
    end = np.append(begin[1:], len(data)) if len(begin) else begin
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, begin)
    begin, end = begin[filled], end[filled]
    row = np.searchsorted(starts, begin, "right") - 1
    end = end - _LINE_END[data[end - 1]]
    firsts = np.unique(span_hashes(data, begin, end) ^ salt[row], return_index=True)[1]
    dup_lines = np.bincount(row, minlength=rows) - np.bincount(row[firsts], minlength=rows)

    windows = ngram_hashes(words.hash, WINDOW)
    row = np.repeat(np.arange(rows), n_words)
    whole = np.flatnonzero(row[:len(windows)] == row[WINDOW - 1:]) if len(windows) else np.zeros(0, np.int64)
    found = whole[_repeats(windows[whole] ^ salt[row[whole]])]
    cover = np.zeros(len(words.hash) + 1, np.int64)
    cover[found] += 1
    cover[found + WINDOW] -= 1
    repeated = _per_row(np.cumsum(cover[:-1]) > 0, words.rows)

    characters = ((data & 0xC0) != 0x80) & ~SPACE[data]
    return np.stack([n_words, _per_row(characters, starts), _per_row(_SYMBOLS[data], starts), dup_lines, repeated,
                     _per_row(_CAPITALS[data], starts), _per_row(_MARKS[data], starts)])


@F.arrow_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def text_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``STATISTICS`` of each text; null counts as empty.

    ``word_chars`` are code points in words, ``n_dup_lines`` lines with a word
    that equal an earlier line, ``n_repeat_words`` words within windows of five
    words that the text holds more than once (the first time included).
    """
    for texts in batches:
        parts = [chunk_statistics(chunk) for chunk in text_chunks(texts)]
        table = np.concatenate([np.zeros((len(STATISTICS), 0), np.int64), *parts], axis=1)
        yield pa.StructArray.from_arrays([pa.array(line, pa.int64()) for line in table], list(STATISTICS))
