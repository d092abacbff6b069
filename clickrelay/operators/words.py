"""Word counts over text messages: tokens, all-time counts and sliding windows.

Words compare exactly (case, accents and other Unicode as given) and the empty
token is a word.  The commonest word is far more frequent than the rest, so
all counts rely on Spark's map-side partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrelay.functions.text import split_tokens
from clickrelay.operators.clicks import sliding_sums


def tokenize(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")
             ) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``token``."""
    return messages.select(*keep, F.posexplode(split_tokens(F.col("value")))
                           .alias("pos", "token")).withColumn("pos", F.col("pos").cast("int"))


def word_counts(tokens: DataFrame) -> DataFrame:
    """All-time occurrences per word."""
    return (tokens.groupBy(F.col("token").alias("word"))
            .agg(F.count(F.lit(1)).alias("count")))


def sliding_word_counts(tokens: DataFrame, length_s: int = 150, slide_s: int = 10,
                        time_col: str = "timestamp") -> DataFrame:
    """Occurrences per word over windows of ``length_s`` sliding every ``slide_s``."""
    words = tokens.select(F.col("token").alias("word"), time_col)
    return sliding_sums(words, ["word"], time_col, None, length_s, slide_s, "count")


def windowed_word_counts(tokens: DataFrame, length_s: int = 150, slide_s: int = 10,
                         time_col: str = "timestamp") -> DataFrame:
    """Streaming form: Spark's sliding window aggregate, usable in update mode."""
    w = F.window(time_col, f"{length_s} seconds", f"{slide_s} seconds")
    return (tokens.groupBy(F.col("token").alias("word"), w.alias("w"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select("word", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "count"))
