"""Ranked search against a plain score of every document, on rows made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from clickrelay.llm.lexical_search import ranked_documents
from clickrelay.llm.queries import benchmark_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {i: i + 32 for i in range(65, 91)}


def every_score(docs, items, top=10):
    """The expected rows, scoring all documents for all items."""
    counts = [(i, Counter(TERM.findall((t or "").translate(SMALL)))) for i, t in docs]
    filled = [c for _, c in counts if c]
    n, total = len(filled), sum(sum(c.values()) for c in filled)
    holding = Counter(t for c in filled for t in c)
    rows = []
    for item, text in items:
        terms = TERM.findall((text or "").translate(SMALL))
        scores = []
        for i, c in counts:
            if c:
                m = 100 - 75 + (75 * sum(c.values()) * n) // total
                scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m))
                                    for t in terms), i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:top], 1)]
    return sorted(rows)


def rows_of(df):
    return sorted(map(tuple, df.select("item_id", "rank", "doc_id", "score").collect()))


def test_equals_scoring_every_document(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)] + ["été", "日本", "Name", "NAME", "x1"]
    chances = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, rng.integers(1, 60), p=chances / chances.sum())) for _ in range(600)]
    docs = list(enumerate([*texts, texts[0], texts[0], None, "", "?! -", "w1," * 30_000]))
    items = list(enumerate([*texts[:12], "name name été", None, "", "unknown", "w0"]))
    got = ranked_documents(spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, rank int, query int").repartition(5),
                           spark.createDataFrame(items, "item_id long, text string"))
    assert rows_of(got) == every_score(docs, items)


def test_more_queries_than_one_pass_takes(spark, monkeypatch):
    monkeypatch.setattr("clickrelay.llm.lexical_search.PASS_QUERIES", 2)
    docs, items = [(1, "a b"), (2, "b c"), (3, "d")], [(i, t) for i, t in enumerate(["a", "b", "c d", "a a b", "e"])]
    got = ranked_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert rows_of(got) == every_score(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_documents(docs, items.limit(0)).count() == 0


def test_benchmark_items(spark, sf0001):
    docs, items = (sorted(map(tuple, spark.read.parquet(f"{sf0001}/{name}.parquet").select(key, "text").collect()))
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert rows_of(benchmark_documents(spark, sf0001)) == every_score(docs, items)
