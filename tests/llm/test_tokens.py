"""Byte-level BPE of very long pieces, and packing with many leftovers, on texts made up for the tests."""

from __future__ import annotations

import os
from time import monotonic

import numpy as np
import pytest
import tiktoken

from clickrelay.llm.byte_bpe import SPLIT_PATTERN, Encoder, merge_long_piece, read_ranks, tokenized
from clickrelay.llm.sequence_packing import best_fit, pack_sequences


@pytest.fixture(scope="module")
def tokens():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_long_pieces_are_encoded_alike(tokens):
    known = Encoder(tokens)
    exact = tiktoken.Encoding("exact", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rng = np.random.default_rng(2)
    for piece in ("a" * 3000, "".join(rng.choice(list("etaoinshr"), 5000)), "é" * 1500, "".join(rng.choice(list("ab"), 2000))):
        assert merge_long_piece(piece.encode(), tokens, known.ids) == exact.encode_ordinary(piece)


def test_a_million_letters_take_seconds(tokens):
    letters = "".join(np.random.default_rng(3).choice(list("etaoinshrdlu"), 1_000_000)).encode()
    began = monotonic()
    ids = merge_long_piece(letters, tokens, {t: i for i, t in enumerate(tokens)})
    assert b"".join(tokens[i] for i in ids) == letters and monotonic() - began < 60


def test_nothing_to_encode(spark, tokens):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).count() == 0


def test_leftovers_of_many_tasks_are_merged(spark, monkeypatch):
    monkeypatch.setattr("clickrelay.llm.sequence_packing.TASK_ITEMS", 500)
    monkeypatch.setattr("clickrelay.llm.sequence_packing.NEARLY_FULL", 1)
    lengths = np.random.default_rng(4).integers(1, 100, 2000).tolist()
    pieces = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "key long, length long, offset string").repartition(8)
    rows = pack_sequences(pieces, 100).collect()
    assert sorted((r.key, r.length) for r in rows) == list(enumerate(lengths))
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == np.cumsum([0, *[n for _, n in places[:-1]]]).tolist() and sum(places[-1]) <= 100
    assert len(sequences) <= 1.05 * len(set(best_fit(np.array(lengths), 100).tolist()))
