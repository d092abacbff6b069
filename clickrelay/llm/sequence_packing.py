"""Packing tokenised documents into training sequences of a fixed length.

Packing is hierarchical.  Each task packs its own pieces by best fit and sets
aside the sequences that are nearly full.  The others become items themselves:
neighbouring tasks' leftovers are merged and packed again, in ever fewer tasks.
Sequences hold their pieces' token ids from the first round on, so ids are written
where they are made, and only leftovers move on.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from clickrelay.llm.tables import small_batches, written
from clickrelay.llm.text_arrays import list_array

SEQUENCE_TOKENS = 2048
#: Splits texts exactly as ``byte_bpe.SPLIT_PATTERN`` does, with less going back.
FAST_SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Token ids that a task holds before it passes them on.
CHUNK_TOKENS = 1 << 20
#: A sequence with fewer free tokens than this counts as nearly full.
NEARLY_FULL = 4
#: Items and tokens that one task packs at once.
TASK_ITEMS = 20_000
TASK_TOKENS = 1 << 22
#: Bins passed on at once.
BATCH_BINS = 512
#: Tasks whose leftovers one task of the next round takes.
MERGED_TASKS = 8


def _byte_characters() -> dict[str, int]:
    """The printable character by which byte-level vocabulary files write each byte."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_tokenizer(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks and special tokens of a local byte-level ``tokenizer.json`` file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte = _byte_characters()
    return {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}, special


def _cutter(tokenizer_path: str, end_id: int, length: int, digest: Callable[[np.ndarray], int] | None = None) -> Callable:
    """The function behind ``token_pieces``, from batches of texts to batches of pieces."""
    ranks, special = read_tokenizer(tokenizer_path)
    last, kind = ("digest", pa.int64()) if digest else ("ids", pa.list_(pa.int32()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tiktoken.Encoding("documents", pat_str=FAST_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        for batch in batches:
            rows, held = [], 0
            for row, text in enumerate(batch["text"]):
                ids = np.append(tokens.encode_to_numpy(text.as_py() or "", allowed_special="all"), np.uint32(end_id))
                ends = range((len(ids) - 1) % length + 1, len(ids) + 1, length)
                for piece, end in enumerate(ends):
                    start = max(0, end - length) if piece else 0
                    own = ids[start:end]
                    rows.append((row, piece, start, end - start, digest(own) if digest else own))
                held += len(ids)
                if held > CHUNK_TOKENS:
                    yield table(batch["doc_id"], rows)
                    rows, held = [], 0
            if rows:
                yield table(batch["doc_id"], rows)

    def table(doc_ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
        row, piece, start, size, values = zip(*rows, strict=True)
        ids = pa.array(values, kind) if digest else list_array(list(values), pa.int32())
        return pa.RecordBatch.from_arrays(
            [doc_ids.take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(size, pa.int64()), ids],
            ["doc_id", "piece", "start", "length", last])

    return cut


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 0, length: int = SEQUENCE_TOKENS,
                 digest: Callable[[np.ndarray], int] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids and ``end_id``, in pieces of at most ``length``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before the piece),
    ``length`` and ``ids``, or instead of these ``digest``, a number made from them
    where they are: the ids then never leave the task.  Only documents of more than
    ``length`` ids are cut; their first piece may be shorter.  A null or empty text
    is ``end_id`` alone.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(_cutter(tokenizer_path, end_id, length, digest),
                           f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, length bigint, "
                           f"{'digest bigint' if digest else 'ids array<int>'}")


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest items first, each into the fullest bin that has room for it."""
    bins = np.zeros(len(sizes), np.int64)
    with_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask, count = 0, 0                                     # bit f of mask: a bin has f tokens free
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        fitting = mask >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            found = with_free[free].pop()
            if not with_free[free]:
                mask &= ~(1 << free)
        else:
            free, found, count = capacity, count, count + 1
        bins[item] = found
        with_free[free - size].append(found)
        mask |= 1 << (free - size)
    return bins


def _as_items(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Every piece as a bin of its own."""
    offset = pa.array(np.zeros(len(pieces), np.int64))
    members = pa.StructArray.from_arrays([*pieces.columns, offset], [*pieces.schema.names, "offset"])
    return pa.RecordBatch.from_arrays(
        [pieces["length"].cast(pa.int64()), pa.ListArray.from_arrays(pa.array(np.arange(len(pieces) + 1), pa.int32()), members)], ["size", "members"])


def _placed(pieces: pa.StructArray, firsts: np.ndarray) -> pa.StructArray:
    """``pieces`` with the ``offset`` of each in its bin; bins begin at ``firsts``."""
    lengths = pieces.field("length").to_numpy().astype(np.int64)
    before = np.cumsum(lengths) - lengths
    offset = before - np.repeat(before[firsts], np.diff(np.append(firsts, len(pieces))))
    return pa.StructArray.from_arrays([*pieces.flatten()[:-1], pa.array(offset)], [field.name for field in pieces.type])


def _packed(items: pa.Table, capacity: int) -> Iterator[pa.RecordBatch]:
    """One row per bin from rows of (``size``, ``members``): members of a bin are joined in one list."""
    sizes, members = items["size"].to_numpy(), items["members"].combine_chunks()
    bins = best_fit(sizes, capacity)
    order = np.argsort(bins, kind="stable")
    firsts = np.flatnonzero(np.append(True, np.diff(bins[order]) > 0))
    full = np.add.reduceat(sizes[order], firsts)
    lengths = members.value_lengths().to_numpy()[order]
    for begin in range(0, len(firsts), BATCH_BINS):
        end = min(begin + BATCH_BINS, len(firsts))
        places = slice(firsts[begin], firsts[end] if end < len(firsts) else len(order))
        own = members.take(pa.array(order[places]))
        ends = np.append(0, np.cumsum(lengths[places]))
        offsets = ends[np.append(firsts[begin:end] - firsts[begin], len(own))]
        members_of = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), _placed(own.flatten(), offsets[:-1]))
        yield pa.RecordBatch.from_arrays([pa.array(full[begin:end], pa.int64()), members_of], ["size", "members"])


def _pack(capacity: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the items of a task, some at a time."""
    held, items, tokens = [], 0, 0
    for batch in batches:
        held.append(batch)
        items, tokens = items + len(batch), tokens + batch["size"].to_numpy().sum()
        if items >= TASK_ITEMS or tokens >= TASK_TOKENS:
            yield from _packed(pa.Table.from_batches(held), capacity)
            held, items, tokens = [], 0, 0
    if items:
        yield from _packed(pa.Table.from_batches(held), capacity)


def _bin_schema(pieces: StructType) -> StructType:
    return StructType().add("size", LongType()).add("members", ArrayType(StructType([*pieces, StructField("offset", LongType())])))


def _digested(name: str, function: Callable[[pa.Array], pa.Array], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of pieces with a digest in place of their ``ids``."""
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        columns[name] = function(columns.pop("ids"))
        yield pa.RecordBatch.from_pydict(columns)


def _merged(packed: DataFrame, capacity: int, digest: tuple[str, Callable[[pa.Array], pa.Array]] | None = None) -> DataFrame:
    """Merge underfull bins until one task has seen all of them, or until several tasks can no longer merge any."""
    with small_batches(packed.sparkSession):
        packed = written(packed, "packed")
        done, tasks = [], packed.rdd.getNumPartitions()
        while True:
            left = packed.filter(F.col("size") <= capacity - NEARLY_FULL)
            count = left.count()
            if count < 2 or tasks == 0:
                done.append(packed)
                break
            done.append(packed.filter(F.col("size") > capacity - NEARLY_FULL))
            fewer = max(-(-tasks // MERGED_TASKS), -(-count // TASK_ITEMS))
            packed = written(left.coalesce(fewer).mapInArrow(partial(_pack, capacity), left.schema), "packed")
            tasks = 0 if fewer == 1 or fewer >= tasks and packed.count() > 0.99 * count else fewer
    # Sequences are numbered and taken apart without Python, so that their token ids are not copied to its workers.
    bins = reduce(DataFrame.union, done).select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    placed = bins.select("sequence_id", F.inline("members"))
    columns = [c for c in placed.columns if c not in ("sequence_id", "offset")]
    if digest:
        columns = [c for c in columns if c != "ids"] + [digest[0]]
        kept = [field for field in placed.schema if field.name != "ids"]
        placed = placed.mapInArrow(partial(_digested, *digest), StructType([*kept, StructField(digest[0], LongType())]))
    return placed.select(*columns, "sequence_id", "offset")


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, in few sequences of at most ``capacity`` tokens.

    ``pieces`` needs a column ``length`` (1 to ``capacity``); all other columns
    are kept.  A sequence's pieces follow each other without gaps from offset 0.
    """
    pieces = pieces.drop(*({"sequence_id", "offset"} & {c.lower() for c in pieces.columns}))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack(capacity, map(_as_items, batches))

    return _merged(pieces.mapInArrow(pack, _bin_schema(pieces.schema)), capacity)


def pack_texts(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS,
               digest: tuple[str, Callable[[pa.Array], pa.Array]] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of ``token_pieces`` packed as by ``pack_sequences``, in one go.

    ``digest`` names a column and a function that makes it from the token ids; the
    result has it in place of ``ids``.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    cut = _cutter(tokenizer_path, end_id, capacity)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack(capacity, map(_as_items, cut(batches)))

    return _merged(docs.mapInArrow(pack, _bin_schema(token_pieces(docs, tokenizer_path, end_id, capacity).schema)), capacity, digest)
