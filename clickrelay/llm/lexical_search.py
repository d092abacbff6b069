"""Ranked lexical search: the documents that answer each of many queries best.

A document's impact for a term is its part of the score.  The impacts of all
queried terms are folded into a short sketch: each term has a slot, and a slot
holds the largest impact of its terms.  Summing a query's slots therefore never
gives less than the document's score, and one matrix product gives these bounds
for a block of documents and all queries.  Documents are then scored exactly from
the highest bound down, until no bound reaches the worst of the best so far.

Scores are whole numbers (see ``term_weights`` and ``impacts``), so they do not
depend on the order of summing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrelay.llm.text_arrays import Chunk, byte_set, find_words, text_chunks

#: ASCII bytes that are neither digits nor letters separate terms.
TERM_SEPARATORS = byte_set(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
#: Slots of a document's sketch.
SLOTS = 1024
#: Queries that one pass over the documents answers.
PASS_QUERIES = 1_000
#: Documents scored exactly between two looks at the bounds.
SCORED_AT_ONCE = 32
#: Bounds are summed in single precision; this much more covers the rounding.
ROUNDING = 1.0001

_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Queries:
    """Distinct terms of some queries, and the terms of each: ``terms[term[i]]`` stands ``times[i]`` times in query ``query[i]``."""

    terms: np.ndarray
    query: np.ndarray
    term: np.ndarray
    times: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: pa.Array) -> Queries:
        rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for chunk in text_chunks(texts):
            words = find_words(chunk, TERM_SEPARATORS, lower=True)
            rows.append(chunk.first + np.repeat(np.arange(len(chunk.starts) - 1), np.diff(words.rows)))
            hashes.append(words.hash)
        terms, places = np.unique(np.concatenate(hashes), return_inverse=True)
        pairs, times = np.unique(np.concatenate(rows) * max(len(terms), 1) + places, return_counts=True)
        return cls(terms, pairs // max(len(terms), 1), pairs % max(len(terms), 1), times, len(texts))


def term_counts(chunk: Chunk, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each row holds each of ``terms``: keys ``row * len(terms) + term`` in order, their counts, and all terms per row."""
    words = find_words(chunk, TERM_SEPARATORS, lower=True)
    sizes = np.diff(words.rows)
    at = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
    known = terms[at] == words.hash
    keys, counts = np.unique(np.repeat(np.arange(len(sizes)), sizes)[known] * len(terms) + at[known], return_counts=True)
    return keys, counts, sizes


def _corpus_counts(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each of ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = total = 0
        holding = np.zeros(len(terms), np.int64)
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                keys, _, sizes = term_counts(chunk, terms)
                holding += np.bincount(keys % len(terms), minlength=len(terms))
                filled += int((sizes > 0).sum())
                total += int(sizes.sum())
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *found]), pa.array([filled, total, *holding[found]])], ["term", "n"])

    counts = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    by_term = dict(zip(counts["term"].to_pylist(), counts["n"].to_pylist(), strict=True))
    return by_term.get(-2, 0), by_term.get(-1, 0), np.array([by_term.get(i, 0) for i in range(len(terms))], np.int64)


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """1000 times the logarithm by which rare terms count more, rounded down."""
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)


def impacts(weight: np.ndarray, count: np.ndarray, size: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What ``count`` occurrences of a term of ``weight`` add to the score of a document of ``size`` terms."""
    length = 100 - 75 + (75 * size * documents) // max(total, 1)
    return weight * ((1_000_000_000 * count) // (1000 * count + 8 * length))


class Best:
    """The best documents of each query so far: the highest scores, of equal ones the smallest ids."""

    def __init__(self, queries: int, top: int) -> None:
        self.scores = np.zeros((queries, top), np.int64)
        self.ids = np.full((queries, top), _NO_ID)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[query], scores), np.append(self.ids[query], ids)
        order = np.lexsort((ids, -scores))[:self.scores.shape[1]]
        self.scores[query], self.ids[query] = scores[order], ids[order]


def search(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The best documents that each task found for each query: ``query`` (its number), ``doc_id``, ``score``."""
    documents, total, holding = _corpus_counts(docs, queries.terms)
    weights = term_weights(documents, holding)
    slots = (queries.terms % np.uint64(SLOTS)).astype(np.int64)
    begins = np.searchsorted(queries.query, np.arange(queries.size + 1))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries.size, top)
        lookup = np.zeros((SLOTS, queries.size), np.float32)
        np.add.at(lookup, (slots[queries.term], queries.query), queries.times.astype(np.float32))
        width = len(queries.terms)
        for batch in batches:
            ids = batch["doc_id"].cast(pa.int64()).fill_null(_NO_ID).to_numpy()
            for chunk in text_chunks(batch["text"], 4 << 20):
                keys, counts, sizes = term_counts(chunk, queries.terms)
                row, term = keys // width, keys % width
                values = impacts(weights[term], counts, sizes[row], documents, total)
                sketch = np.zeros((len(sizes), SLOTS), np.float32)
                np.maximum.at(sketch, (row, slots[term]), values.astype(np.float32))
                bounds = (sketch @ lookup) * np.float32(ROUNDING)
                keys, values = np.append(keys, _NO_ID), np.append(values, 0)
                for query in np.flatnonzero((bounds >= np.maximum(best.scores[:, -1], 1)).any(0)):
                    own = slice(begins[query], begins[query + 1])
                    left = np.flatnonzero(bounds[:, query] >= max(best.scores[query, -1], 1))
                    left = left[np.argsort(-bounds[left, query])]
                    while len(left) and bounds[left[0], query] >= best.scores[query, -1]:
                        now, left = left[:SCORED_AT_ONCE], left[SCORED_AT_ONCE:]
                        wanted = now[:, None] * width + queries.term[own]
                        at = np.searchsorted(keys, wanted)
                        scores = (np.where(keys[at] == wanted, values[at], 0) * queries.times[own]).sum(1)
                        best.add(query, scores, ids[chunk.first + now])
        query, place = np.nonzero(best.scores)
        found = best.ids[query, place]
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(found, mask=found == _NO_ID), pa.array(best.scores[query, place])], ["query", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(find, "query bigint, doc_id bigint, score bigint")


def _leading(found: DataFrame, top: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for the text of each item.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` (a whole number) and
    ``score``; equal scores stand in order of ``doc_id``, a null id last.  Every row
    of ``docs`` is a document of its own and every row of ``items`` a query of its
    own, whatever their ids.  Texts without terms, null ones too, are never found
    and find nothing.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item_id"), F.col(query_col).alias("text"))
    passes = max(1, -(-items.count() // PASS_QUERIES))
    answers = []
    for part in range(passes):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).toArrow()
        queries = Queries.of(block["text"])
        if len(queries.terms):
            names = docs.sparkSession.createDataFrame(
                pa.table({"query": pa.array(range(len(block)), pa.int64()), "item_id": block["item_id"]}))
            # Leaders of groups of tasks first, so that no task sorts what all tasks found.
            found = search(docs, queries, top).withColumn("tasks", F.spark_partition_id() % 64)
            found = _leading(_leading(found, top, "query", "tasks"), top, "query")
            answers.append(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not answers:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).filter(F.lit(False))
    return reduce(DataFrame.unionAll, answers)
