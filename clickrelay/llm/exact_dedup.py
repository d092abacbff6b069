"""Exact duplicates: grouping by a 128-bit content hash, with a comparison of the bytes."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that do not count when texts are compared.
IGNORED = r"[\x20\x09-\x0D]+"


def content_hash(content: Column) -> Column:
    """The 16 bytes of a text's MD5 digest."""
    return F.unhex(F.md5(content))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """The group of equal texts of every document, and the document that stays.

    Texts are equal when they are the same bytes without white space; null counts
    as empty.  Of equal texts the longest original stays, then the smallest id.
    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (of the text without white space).  A row without
    an id always stays, and rows that repeat an id stay or go together.

    Contents are grouped by hash and by their bytes, so texts whose hashes
    collide fall into two groups.  Each task sums up its copies before the
    shuffle, so a group of any size reaches its reducer as one row per task.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    content = F.regexp_replace("text", IGNORED, "")
    # Longest text first, then smallest id, as one number: ids span less than 2 * 10^19.
    order = F.length("text") * F.lit(Decimal(2 * 10**19)) - F.col("doc_id")
    groups = (rows.select("doc_id", order.alias("order"), content.alias("content"))
              .groupBy(hash_of(F.col("content")).alias("hash"), "content")
              .agg(F.count(F.lit(1)).alias("group_size"), F.max_by("doc_id", "order").alias("keep_id"))
              .select("hash", F.sha2("content", 256).alias("text_sha256"), "group_size", "keep_id"))
    members = (rows.select("doc_id", content.alias("content"))
               .select("doc_id", hash_of(F.col("content")).alias("hash"), F.sha2("content", 256).alias("text_sha256")))
    return members.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = exact_duplicates(docs, id_col, text_col).filter("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs[id_col].eqNullSafe(kept["kept_id"]), "left_semi")
