"""From raw documents to packed training sequences, one stage after another.

Every stage takes ``(spark, docs, sf_dir)``: ``docs`` is what the stage before
kept, ``sf_dir`` the folder of tables.  All stages but the last return the columns
of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrelay.llm.exact_dedup import drop_exact_duplicates
from clickrelay.llm.queries import LEAST_QUALITY, fitted_quality_score, packed_documents
from clickrelay.llm.secret_scan import redact_secrets
from clickrelay.llm.similar_sets import drop_similar_documents
from clickrelay.llm.tables import written


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = fitted_quality_score(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(score(F.col("text")) >= LEAST_QUALITY)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group linked by a similarity of 0.8 or more over five-word shingles."""
    return drop_similar_documents(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece of every document and its place in sequences of 2048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact duplicates", keep_one_of_equal),
    ("similar documents", keep_one_of_similar),
    ("secrets", mask_secrets),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written, and its shuffle files are released, before the next one starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}", release=True)
    return docs
