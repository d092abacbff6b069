"""Byte-level BPE: encoding and decoding text by a table of merge ranks.

A text is split by a pattern, and each piece is encoded on its own: of all
neighbouring tokens whose bytes together are a token, the pair with the lowest
rank is merged first, and of equal ranks the leftmost.  A segment tree over the
piece's byte positions holds each token's rank with its right neighbour, so its
root names the next merge, and a merge updates the merged token and the one
before it on their way to the root.  Short pieces of similar length are merged
together, one tree per piece and one merge in every piece at a time; a long piece
has a tree to itself.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrelay.llm.text_arrays import list_array

#: How texts are split before merging; the pattern that the public 50k byte-level vocabularies use.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: About how much memory a task spends on remembering encoded pieces.
CACHED_BYTES = 160 << 20
#: Pieces of more bytes are merged one by one.
LONG_PIECE = 1 << 10

_NONE = np.iinfo(np.int64).max
#: Bits of a tree's entries that hold the position; ranks stand above them.
_PLACE = 32


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a local rank file (base64 token and rank per line) in order of rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranks[i] for i in range(len(ranks))]


class PairTable:
    """The token that two neighbouring tokens make, for arrays of pairs."""

    def __init__(self, tokens: list[bytes]) -> None:
        ids = {token: i for i, token in enumerate(tokens)}
        pairs = {(ids[t[:cut]] << 32) | ids[t[cut:]]: i for i, t in enumerate(tokens)
                 for cut in range(1, len(t)) if t[:cut] in ids and t[cut:] in ids}
        self.keys = np.array(sorted(pairs), np.int64)
        self.made = np.array([pairs[k] for k in self.keys.tolist()], np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, or a huge number where there is none (or a side is negative)."""
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.made[at], _NONE)


def merge_pieces(pieces: np.ndarray, lengths: np.ndarray, pair: PairTable) -> np.ndarray:
    """Merge each row of ``pieces`` (single-byte tokens, -1 after the row's length); -1 stands where a token was merged away."""
    rows, width = pieces.shape
    tokens = pieces.copy()
    every = np.arange(rows)
    after = np.tile(np.arange(1, width + 1), (rows, 1))   # the live neighbour on each side
    before = after - 2
    leaves = np.full((rows, width), _NONE)
    made = pair(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(rows, width - 1)
    place = np.arange(width - 1)
    leaves[:, :-1] = np.where(made == _NONE, _NONE, (made << _PLACE) | place)
    tree = np.full((rows, 2 * width), _NONE)               # node n has the children 2n and 2n + 1
    tree[:, width:] = leaves
    level = width
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level //= 2

    def update(row: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
        node = at + width
        tree[row, node] = value
        for _ in range(width.bit_length() - 1):
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    def rank(row: np.ndarray, at: np.ndarray) -> np.ndarray:
        right = after[row, at]
        inside = right < lengths[row]
        made = pair(tokens[row, at], np.where(inside, tokens[row, np.minimum(right, width - 1)], -1))
        return np.where(made == _NONE, _NONE, (made << _PLACE) | at)

    live = every[tree[:, 1] != _NONE]
    while len(live):
        best = tree[live, 1]
        left = best & ((1 << _PLACE) - 1)
        gone = after[live, left]
        tokens[live, left] = best >> _PLACE
        tokens[live, gone] = -1
        beyond = after[live, gone]
        after[live, left] = beyond
        has = beyond < lengths[live]
        before[live[has], beyond[has]] = left[has]
        update(live, gone, np.full(len(live), _NONE))
        update(live, left, rank(live, left))
        previous = before[live, left]
        has = previous >= 0
        update(live[has], previous[has], rank(live[has], previous[has]))
        live = live[tree[live, 1] != _NONE]
    return tokens


def merge_long_piece(raw: bytes, tokens: list[bytes], ids: dict[bytes, int]) -> list[int]:
    """The token ids of one piece of any length, by one segment tree of whole numbers."""
    size = len(raw)
    width = 1 << (size - 1).bit_length()
    token, after, before = [ids[raw[i:i + 1]] for i in range(size)], array("q", range(1, size + 1)), array("q", range(-1, size - 1))
    tree = array("q", [_NONE]) * (2 * width)
    for i in range(size - 1):
        made = ids.get(raw[i:i + 2])
        if made is not None:
            tree[width + i] = made << _PLACE | i
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(at: int, value: int) -> None:
        node = at + width
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            node >>= 1
            if other < value:
                value = other
            if tree[node] == value:
                return
            tree[node] = value

    def rank(at: int) -> int:
        right = after[at]
        made = ids.get(tokens[token[at]] + tokens[token[right]]) if right < size else None
        return _NONE if made is None else made << _PLACE | at

    while tree[1] != _NONE:
        at = tree[1] & ((1 << _PLACE) - 1)
        gone = after[at]
        token[at], token[gone] = tree[1] >> _PLACE, -1
        after[at] = beyond = after[gone]
        if beyond < size:
            before[beyond] = at
        update(gone, _NONE)
        update(at, rank(at))
        if before[at] >= 0:
            update(before[at], rank(before[at]))
    return [t for t in token if t >= 0]


class Encoder(dict):
    """Token ids of pieces, encoded on demand and remembered."""

    def __init__(self, tokens: list[bytes]) -> None:
        super().__init__()
        self.tokens = tokens
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.single = np.array([self.ids[bytes([b])] for b in range(256)])
        self.pair = PairTable(tokens)
        self.held = 0

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are not known yet."""
        if self.held > CACHED_BYTES:
            self.clear()
            self.held = 0
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces.difference(self):
            raw = piece.encode()
            self.held += 200 + 10 * len(raw)                # about what the entry takes
            whole = self.ids.get(raw)
            if whole is not None:
                self[piece] = (whole,)
            elif len(raw) > LONG_PIECE:
                self[piece] = merge_long_piece(raw, self.tokens, self.ids)
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append((piece, raw))
        for width, group in by_width.items():
            step = max(1, (1 << 18) // width)
            for first in range(0, len(group), step):
                part = group[first:first + step]
                lengths = np.array([len(raw) for _, raw in part])
                inside = np.arange(width) < lengths[:, None]
                rows = np.full((len(part), width), -1)
                rows[inside] = self.single[np.frombuffer(b"".join(raw for _, raw in part), np.uint8)]
                merged = merge_pieces(rows, lengths, self.pair)
                flat, ends = merged[merged >= 0].tolist(), np.cumsum((merged >= 0).sum(1)).tolist()
                begin = 0
                for (piece, _), end in zip(part, ends, strict=True):
                    self[piece] = tuple(flat[begin:end])
                    begin = end


class Decoder:
    """The bytes that token ids stand for."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.joined = np.frombuffer(b"".join(tokens), np.uint8)

    def __call__(self, ids: np.ndarray) -> bytes:
        size = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(size) - size)
        return self.joined[np.repeat(shift, size) + np.arange(size.sum())].tobytes()


def _text_parts(batch: pa.RecordBatch, characters: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """The texts of a batch, some at a time, and the row of the first; null counts as empty."""
    part, size, first = [], 0, 0
    for row, text in enumerate(batch["text"], 1):
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size > characters or row == len(batch):
            yield first, part
            part, size, first = [], 0, row


def tokenized(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Each document's token ids and the bytes they decode to: ``doc_id``, ``ids``, ``decoded``.

    A null or empty text has no ids and decodes to no bytes.
    """
    tokens = read_ranks(ranks_path)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known, decode = regex.compile(pattern).findall, Encoder(tokens), Decoder(tokens)
        for batch in batches:
            for first, texts in _text_parts(batch):
                pieces = [split(text) for text in texts]
                known.learn(set(chain.from_iterable(pieces)))
                ids = [np.fromiter(chain.from_iterable(map(known.__getitem__, row)), np.int32) for row in pieces]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)), list_array(ids, pa.int32()), pa.array(map(decode, ids), pa.binary())],
                    ["doc_id", "ids", "decoded"])

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(code, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")
