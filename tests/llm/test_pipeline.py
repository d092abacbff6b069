"""The corpus pipeline stage by stage, and columns whose names clash with those that operators use.  All texts are made up."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clickrelay.llm.exact_dedup import drop_exact_duplicates
from clickrelay.llm.page_text import main_text
from clickrelay.llm.quality_classifier import fit_quality
from clickrelay.llm.secret_scan import redact_secrets
from clickrelay.llm.similar_sets import drop_similar_documents
from clickrelay.llm.tables import small_batches, written
from clickrelay.llm.toxicity import fit_toxicity, toxicity_score

CLASHES = ("label", "labelled_id", "masked_text", "masked_id", "dropped_id", "kept_id", "id", "n", "slots", "spans", "hash")


def prose(seed):
    return " ".join(np.random.default_rng(seed).choice([f"word{i}" for i in range(200)], 60))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1)
    texts = [base, base, base + " more", prose(2), f"{prose(3)} password = abcdef123456 {prose(4)}", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    return rows.select("*", *[F.lit("own").alias(name) for name in CLASHES])


def test_columns_of_any_name_stay(spark, docs):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(7)], "doc_id long, quality int, toxic int")
    fit_quality(docs, labels)
    assert docs.select(toxicity_score(fit_toxicity(docs, labels))(F.col("text")).alias("s")).where("s IS NULL").count() == 0
    for operator, ids in ((drop_exact_duplicates, {0, 2, 3, 4, 5}), (redact_secrets, set(range(7))), (drop_similar_documents, {0, 3, 4, 5, 6})):
        kept = operator(docs)
        assert kept.columns == docs.columns
        rows = {r.doc_id: r for r in kept.collect()}
        assert set(rows) == ids and all(r[name] == "own" for r in rows.values() for name in CLASHES)
        if operator is redact_secrets:
            assert "abcdef123456" not in rows[4].text and rows[4].n_chars == len(rows[4].text) and rows[0].text == prose(1)


def test_dropping_similar_documents_leaves_texts_in_place(docs):
    """A few dropped ids go to the texts, so no text is shuffled."""
    plan = drop_similar_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("html, text", [
    ("<html><head><title>T</title><style>p {}</style><body><p>One</p><p>Two</p>", "One\nTwo"),
    ("<p>a <a href=x title=it's>link</a> b</p><p>It's all here</p>", "a link b\nIt's all here"),
    ("<p title=5\">text</p>", "text"), ("<p title='a > b' class=\"x>y\">text</p>", "text"), ("<p data-a=\"unclosed>text</p>", "text"),
    ("<div>" * 8000 + "<p>deep</p>" + "</div>" * 8000 + "<p>after</p>", "deep\nafter")])
def test_ordinary_html(html, text):
    assert main_text(html, frozenset()) == text


def test_packed_tokens_are_not_copied_to_python_again(spark, docs):
    """The last step holds every sequence's token ids, so it stays out of Python workers."""
    packed = corpus_pipeline.pack(spark, docs, "")
    assert "MapInArrow" not in packed._jdf.queryExecution().executedPlan().toString()


def test_long_texts_reach_python_in_small_batches(spark):
    """Batches are bounded by their bytes, so a task's memory does not depend on the length of its texts."""
    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("word "), F.lit(20_000) + F.col("id").cast("int")).alias("text"))
    sizes = texts.mapInArrow(lambda batches: (pa.record_batch({"size": [batch.nbytes]}) for batch in batches), "size bigint")
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with small_batches(spark):
        found = [r["size"] for r in written(sizes, "sizes").collect()]
    assert sum(found) > 300 * 100_000 and max(found) < 5_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_pipeline_result(spark, sf0001):
    """Every kept document's tokens are those of its text with masked secrets, and no two kept documents are equal."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept, sizes = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf0001)
        kept = spark.createDataFrame(kept.toArrow(), docs.schema)
        sizes.append(kept.count())
        assert kept.columns == docs.columns, name
    assert docs.count() > sizes[0] > sizes[1] >= sizes[2] == sizes[3] > 0
    pieces = {}
    for r in corpus_pipeline.run(spark, sf0001).collect():
        pieces.setdefault(r.doc_id, []).append((r.piece, r.ids))
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    want = {r.doc_id: [*known.encode(r.text or "", add_special_tokens=False).ids, 0] for r in kept.collect()}
    assert {i: sum((ids for _, ids in sorted(own)), []) for i, own in pieces.items()} == want
