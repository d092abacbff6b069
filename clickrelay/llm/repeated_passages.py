"""Passages that an earlier document holds already, found by suffix arrays.

Every string of ``LENGTH`` bytes contains one 16-byte anchor that its content
alone selects (the one of least hash), so equal strings have equal anchors.
Anchors found in one document only are dropped.  Around the others the text is cut
out and dealt to tasks by anchor.  Each task sorts the suffixes of its cuttings;
strings that are equal stand next to each other, and their common prefix shows it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrelay.llm.suffix_array import suffix_array
from clickrelay.llm.tables import written
from clickrelay.llm.text_arrays import Chunk, mixed, span_hashes, text_chunks

#: Bytes of the shortest passage.
LENGTH = 50
ANCHOR = 16
#: An anchor with more different cuttings than this is compared string by string, by all tasks.
COMMON = 60_000
#: Text whose suffixes are sorted together; an anchor's cuttings are never parted.
SORTED_BYTES = 1 << 21


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, also for the eight positions after the end; bytes there count as 0."""
    padded = np.concatenate([data, np.zeros(24, np.uint8)])
    out = np.empty(len(data) + 8, np.uint64)
    for i in range(8):
        slots = out[i::8]
        slots[:] = padded[i:i + 8 * len(slots)].view(np.uint64)
    return out


def chunk_anchors(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same anchor: its hash, the row, and the first and last string's start in the row."""
    size = len(chunk.data)
    words = _eight_bytes(chunk.data)
    hashes = mixed(words[:size] * np.uint64(0x9E3779B97F4A7C15) + words[8:])
    places = np.arange(size, dtype=np.uint64)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | places
    window, reach = LENGTH - ANCHOR + 1, 1
    while 2 * reach <= window:
        least = np.minimum(least[:len(least) - reach], least[reach:]) if len(least) > reach else least[:0]
        reach *= 2
    rest = window - reach
    least = np.minimum(least[:len(least) - rest], least[rest:]) if len(least) > rest else least[:0]
    ends = np.repeat(chunk.starts[1:], np.diff(chunk.starts))[:len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + LENGTH <= ends)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none, none
    row = np.searchsorted(chunk.starts, starts, "right") - 1
    anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])))
    last = np.append(first[1:], len(starts)) - 1
    begin = chunk.starts[row[first]]
    return hashes[anchor[first]].view(np.int64), row[first], starts[first] - begin, starts[last] - begin


def _anchors(docs: DataFrame) -> DataFrame:
    """``anchor``, ``doc_id`` and ``start`` of every run of strings."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for chunk in text_chunks(batch["text"]):
                anchor, row, start, _ = chunk_anchors(chunk)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(ids[chunk.first + row]), pa.array(start, pa.int32())],
                                                 ["anchor", "doc_id", "start"])

    return docs.mapInArrow(find, "anchor bigint, doc_id bigint, start int")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run that begins at one of a document's ``starts``, with the text that its strings cover."""
    for batch in batches:
        ids, wanted = batch["doc_id"].to_numpy(), batch["starts"].flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(batch["starts"].value_lengths().to_numpy())])
        for chunk in text_chunks(batch["text"]):
            rows = ends[chunk.first:chunk.first + len(chunk.starts)]
            own = wanted[rows[0]:rows[-1]] + np.repeat(chunk.starts[:-1], np.diff(rows))
            anchors, row, starts, stops = chunk_anchors(chunk)         # cheaper to find again than to carry along
            shared = np.isin(chunk.starts[row] + starts, own)
            anchors, row, starts = anchors[shared], row[shared], starts[shared]
            sizes = stops[shared] - starts + LENGTH
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            cuttings = chunk.data[np.repeat(chunk.starts[row] + starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors), pa.array(ids[chunk.first + row]), pa.array(starts, pa.int32()), pa.Array.from_buffers(
                    pa.binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(cuttings)])],
                ["anchor", "doc_id", "start", "cutting"])


def first_holders(cuttings: np.ndarray, starts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each byte of ``cuttings`` the smallest document with the ``LENGTH`` bytes from there on, by suffix array.

    Cutting i is ``cuttings[starts[i]:starts[i + 1]]`` and comes from ``docs[i]``;
    positions with fewer bytes left in their cutting have the largest number.
    """
    sizes = np.diff(starts)
    gaps = np.arange(len(sizes))
    text = np.zeros(len(cuttings) + len(sizes), np.int16)             # 0 ends each cutting
    place = np.arange(len(cuttings)) + np.repeat(gaps, sizes)
    text[place] = cuttings.astype(np.int16) + 1
    order = suffix_array(text, LENGTH)
    source = np.full(len(text), -1)
    left = np.repeat(starts[1:], sizes) - np.arange(len(cuttings))
    source[place[left >= LENGTH]] = np.flatnonzero(left >= LENGTH)
    order = source[order]
    order = order[order >= 0]
    # The common prefix of neighbours is LENGTH or more if all its bytes, read eight at a time, are equal.
    words = _eight_bytes(cuttings)
    same = np.ones(max(len(order) - 1, 0), bool)
    for shift in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        same &= words[order[1:] + shift] == words[order[:-1] + shift]
    out = np.full(len(cuttings), np.iinfo(np.int64).max)
    if len(order):
        firsts = np.flatnonzero(np.append(True, ~same))
        least = np.minimum.reduceat(np.repeat(docs, sizes)[order], firsts)
        out[order] = np.repeat(least, np.diff(np.append(firsts, len(order))))
    return out


def _spans(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(starts, pa.int32()), pa.array(stops, pa.int32()), pa.nulls(len(docs), pa.binary())],
                                      ["doc_id", "start", "stop", "string"])


def _without_copies(table: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
    """Spans of the cuttings that a smaller document holds as a whole, and the other cuttings (rows in order of document)."""
    docs, starts = table["doc_id"].to_numpy(), table["start"].to_numpy()
    chunk = next(text_chunks(table["cutting"], 1 << 62))
    keys = span_hashes(chunk.data, chunk.starts[:-1], chunk.starts[1:]) ^ table["anchor"].to_numpy().view(np.uint64)
    _, firsts, kind = np.unique(keys, return_index=True, return_inverse=True)
    copy = docs > docs[firsts[kind]]
    return _spans(docs[copy], starts[copy], (starts + np.diff(chunk.starts))[copy]), table.filter(pa.array(~copy))


def _earlier(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Byte ranges of the cuttings (in order of anchor and document) that a smaller document holds, too."""
    spans, table = _without_copies(table)
    yield spans
    anchors = table["anchor"].to_numpy()
    same = anchors[1:] == anchors[:-1]
    table = table.filter(pa.array(np.append(same, False) | np.append(False, same)))       # a lone cutting has no equal
    if not len(table):
        return
    docs, begins = table["doc_id"].to_numpy(), table["start"].to_numpy()
    chunk = next(text_chunks(table["cutting"], 1 << 62))
    sizes = np.diff(chunk.starts)
    removed = np.flatnonzero(first_holders(chunk.data, chunk.starts, docs) < np.repeat(docs, sizes))
    row = np.searchsorted(chunk.starts, removed, "right") - 1
    new = np.append(True, (removed[1:] != removed[:-1] + 1) | (row[1:] != row[:-1]))[:len(removed)]
    first, last = removed[new], removed[np.append(new[1:], True)[:len(removed)]]
    row = row[new]
    yield _spans(docs[row], begins[row] + first - chunk.starts[row], begins[row] + last - chunk.starts[row] + LENGTH)


def _strings(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Each string of each cutting by itself."""
    for batch in table.to_batches(max_chunksize=1000):
        found = [(doc, start + i, cutting[i:i + LENGTH]) for doc, start, cutting in
                 zip(*(batch[c].to_pylist() for c in ("doc_id", "start", "cutting")), strict=True) for i in range(len(cutting) - LENGTH + 1)]
        docs, starts, strings = zip(*found, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(starts, pa.int32()),
                                          pa.nulls(len(docs), pa.int32()), pa.array(strings, pa.binary())], ["doc_id", "start", "stop", "string"])


def _sort_suffixes(common: int) -> Callable:
    """``_earlier`` over rows in order of anchor and document, some whole anchors at a time.

    Of an anchor with over ``common`` different cuttings the single strings are returned instead.
    """

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, parted = None, 0, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if parted is not None:                            # the rest of an anchor that is compared by strings
                count = int(np.searchsorted(table["anchor"].to_numpy(), parted, "right"))
                yield from _strings(table.slice(0, count))
                table = table.slice(count)
                if not len(table):
                    continue
                parted = None
            held = pa.concat_tables([held, table]) if held else table
            size += table.nbytes
            if size < SORTED_BYTES:
                continue
            anchors = held["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))
            if whole:
                yield from _earlier(held.slice(0, whole))
                held = held.slice(whole)
            else:
                spans, held = _without_copies(held)
                yield spans
                if len(held) > common:
                    yield from _strings(held)
                    held, parted = None, anchors[-1]
            size = 0
        if held:
            yield from _earlier(held)

    return sort


def repeated_spans(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """Byte ranges (``doc_id``, ``start``, ``stop``) covered by strings that a smaller document holds; they may overlap."""
    anchor, string = Window.partitionBy("anchor"), Window.partitionBy("string")
    shared = (_anchors(docs).withColumns({"least": F.min("doc_id").over(anchor), "most": F.max("doc_id").over(anchor)})
              .filter("least < most").groupBy(F.col("doc_id").alias("id")).agg(F.sort_array(F.collect_list("start")).alias("starts")))
    cuttings = (docs.join(written(shared, "shared-anchors", release=True), F.col("doc_id") == F.col("id")).select("doc_id", "text", "starts")
                .mapInArrow(_cut, "anchor bigint, doc_id bigint, start int, cutting binary"))
    found = written(cuttings.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
                    .mapInArrow(_sort_suffixes(common), "doc_id bigint, start int, stop int, string binary"), "repeated-spans", release=True)
    strings = found.filter("string is not null").withColumn("first", F.min("doc_id").over(string)).filter("first < doc_id")
    return found.filter("string is null").select("doc_id", "start", "stop").union(strings.select("doc_id", "start", F.col("start") + LENGTH))


def _merged(starts: np.ndarray, stops: np.ndarray) -> tuple[list[int], list[int]]:
    """Ranges in order of start, with those that overlap or touch joined."""
    if not len(starts):
        return [], []
    reach = np.maximum.accumulate(stops)
    new = np.flatnonzero(starts[1:] > reach[:-1])
    return starts[np.append(0, new + 1)].tolist(), reach[np.append(new, len(reach) - 1)].tolist()


def remove_repeated(docs: DataFrame, common: int = COMMON, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the passages that a document of smaller id holds, too.

    A byte goes if a string of 50 bytes that covers it also starts in the text of
    a smaller id.  Returns ``doc_id``, ``n_bytes`` (before), ``kept`` (the
    remaining bytes) and ``spans`` (the removed ranges, disjoint and in order).
    A null text counts as empty.  A row without an id keeps all its text and
    removes nothing elsewhere; rows that share an id do not remove each other's.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    spans = (repeated_spans(docs.filter("doc_id is not null"), common).groupBy(F.col("doc_id").alias("id"))
             .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("found")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept, spans = [], [], []
            found = batch["found"].flatten()
            starts, stops = found.field("start").to_numpy(), found.field("stop").to_numpy()
            ends = np.cumsum(batch["found"].value_lengths().fill_null(0).to_numpy())
            for text, first, last in zip(batch["text"], np.append(0, ends[:-1]), ends, strict=True):
                text = text.as_py()
                start, stop = _merged(starts[first:last], stops[first:last])
                kept.append(b"".join(text[a:b] for a, b in zip([0, *stop], [*start, len(text)], strict=True)))
                sizes.append(len(text))
                spans.append([{"start": a, "stop": b} for a, b in zip(start, stop, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))], ["doc_id", "n_bytes", "kept", "spans"])

    return (docs.join(written(spans, "repeated-spans", release=True), F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc_id", "text", "found")
            .mapInArrow(remove, "doc_id bigint, n_bytes bigint, kept binary, spans array<struct<start:int,stop:int>>"))
