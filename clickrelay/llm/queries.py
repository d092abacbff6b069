"""The operators applied to a folder of tables.  Each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os
from collections.abc import Callable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrelay.llm.byte_bpe import tokenized
from clickrelay.llm.exact_dedup import exact_duplicates
from clickrelay.llm.lexical_search import ranked_documents
from clickrelay.llm.outliers import quality_outliers
from clickrelay.llm.page_text import extract_text
from clickrelay.llm.quality_classifier import fit_quality, quality_score
from clickrelay.llm.repeated_passages import remove_repeated
from clickrelay.llm.secret_scan import find_secrets
from clickrelay.llm.sequence_packing import pack_texts
from clickrelay.llm.similar_sets import similar_documents
from clickrelay.llm.toxicity import fit_toxicity, toxicity_score


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays of every group of equal texts."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document: counts of the basic kinds, and all spans as ``kind:start:end``."""
    found = find_secrets(_table(spark, tables_dir, "documents"))
    basic = ("assign", "access", "hex")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in basic],
        F.sha2(listed(of_kinds(*basic)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return tokenized(_table(spark, tables_dir, "documents"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def _crc32_of_ids(ids: pa.Array) -> pa.Array:
    """CRC-32 of each row's token ids as little-endian unsigned 32-bit numbers."""
    data = memoryview(ids.flatten().to_numpy().astype("<u4").tobytes())
    ends = np.cumsum(ids.value_lengths().to_numpy(), dtype=np.int64) * 4
    return pa.array([crc32(data[start:end]) for start, end in zip([0, *ends[:-1]], ends, strict=True)] if len(ids) else [], pa.int64())


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None, **options) -> DataFrame:
    """The token ids of every piece of every document and its place in training sequences of 2048 tokens."""
    return pack_texts(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), **options)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences, with a digest of each piece's ids."""
    return packed_documents(_table(spark, tables_dir, "documents"), digest=("ids_crc32", _crc32_of_ids)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents to keep by the base rule and by their distance from their language and source."""
    return quality_outliers(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def _share(doc_id: str, parts: int) -> Column:
    """A number from 0 to ``parts - 1`` that depends on the document's id alone."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def fitted_quality_score(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """The quality score learned from the labels of three quarters of the ids."""
    return quality_score(*fit_quality(docs, labels.filter(_share("doc_id", 4) != 2)))


#: Documents that score less are rejected.
LEAST_QUALITY = 0.7


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; the labels of a quarter of the ids are held out."""
    docs = _table(spark, tables_dir, "documents")
    score = fitted_quality_score(docs, _table(spark, tables_dir, "labels"))
    return docs.select("doc_id", (_share("doc_id", 4) == 2).alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document; the labels of a fifth of the ids are held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _share("doc_id", 5) == 0
    score = toxicity_score(fit_toxicity(docs, _table(spark, tables_dir, "labels").filter(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return extract_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 or more over three-word shingles."""
    return similar_documents(_table(spark, tables_dir, "documents"), words=3, percent=90)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document an earlier one holds already, and the digest of what remains."""
    return remove_repeated(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
