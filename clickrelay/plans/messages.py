"""Envelope and text-message jobs over a folder of envelope tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from clickrelay.operators import envelopes as env_ops
from clickrelay.operators import words as word_ops
from clickrelay.sources import envelopes as env

TEXT_TABLE = "text_messages"
PROGRESS_TABLES = ("click_messages", "text_messages", "log_messages")
ENVELOPE_TABLES = (*PROGRESS_TABLES, "session_clicks", "device_records", "profile_updates", "avro_messages")


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost messages: every range of missing offsets of a partition, with the times of the messages around it."""
    tables = [env.read_table(spark, tables_dir, t).select("topic", "partition", "offset", "timestamp") for t in ENVELOPE_TABLES]
    return env_ops.offset_gaps(reduce(DataFrame.unionByName, tables))


def dedup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text-message table as one batch, each (topic, partition, offset) once."""
    messages = env.read_table(spark, tables_dir, TEXT_TABLE).select(*env.ENVELOPE_COLUMNS)
    return env.distinct_envelopes(messages)


def message_columns(spark: SparkSession, tables_dir: str, key_name: str = "key",
                    value_name: str = "value") -> DataFrame:
    """Text messages reduced to key and value text, every row kept."""
    return env.message_columns(env.read_table(spark, tables_dir, TEXT_TABLE),
                               key_name, value_name)


def preview(spark: SparkSession, tables_dir: str, n: int = 10,
            show_schema: bool = False) -> DataFrame:
    """First ``n`` distinct click envelopes by (timestamp, topic, partition, offset)."""
    return env_ops.preview(env.read_table(spark, tables_dir, "click_messages"), n, show_schema)


def topic_progress(spark: SparkSession, tables_dir: str, period_s: int = 60) -> DataFrame:
    """Deliveries per topic and 60-second period with a never-resetting running total."""
    deliveries = None
    for name in PROGRESS_TABLES:
        part = env.read_table(spark, tables_dir, name).select("topic", "timestamp")
        deliveries = part if deliveries is None else deliveries.unionByName(part)
    return env_ops.topic_progress(deliveries, period_s)


def distinct_text_messages(spark: SparkSession, tables_dir: str,
                           columns: tuple[str, ...]) -> DataFrame:
    messages = env.read_table(spark, tables_dir, TEXT_TABLE)
    return env.distinct_envelopes(messages.select("topic", *columns))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of each distinct text message: partition, offset, pos, token."""
    messages = distinct_text_messages(spark, tables_dir, ("partition", "offset", "value"))
    return word_ops.tokenize(messages)


def word_count_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time count per word over the text-message table as one batch."""
    return word_ops.word_counts(tokenize(spark, tables_dir))


def sliding_word_count_table(spark: SparkSession, tables_dir: str, length_s: int = 150,
                             slide_s: int = 10) -> DataFrame:
    """Counts per word over sliding windows of the broker timestamp, as one batch."""
    messages = distinct_text_messages(spark, tables_dir,
                                      ("partition", "offset", "timestamp", "value"))
    tokens = word_ops.tokenize(messages, keep=("timestamp",))
    return word_ops.sliding_word_counts(tokens, length_s, slide_s)


__all__ = ["dedup_batch", "message_columns", "preview", "topic_progress", "tokenize",
           "word_count_table", "sliding_word_count_table"]


# DuckDB statements over views named after the tables; times are epoch ms.
DEDUP_BATCH_SQL = """
SELECT DISTINCT topic, "partition", "offset", epoch_ms("timestamp") AS "timestamp", key, value
FROM text_messages
"""

MESSAGE_COLUMNS_SQL = "SELECT key, value FROM text_messages"

PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp", topic, "partition", "offset") AS INTEGER)
         AS rank, topic, "partition", "offset", epoch_ms("timestamp") AS "timestamp", key, value
FROM (SELECT DISTINCT * FROM click_messages)
ORDER BY "timestamp", topic, "partition", "offset" LIMIT 10
"""

TOPIC_PROGRESS_SQL = """
WITH d AS (
  SELECT topic, "timestamp" FROM click_messages
  UNION ALL SELECT topic, "timestamp" FROM text_messages
  UNION ALL SELECT topic, "timestamp" FROM log_messages
), p AS (
  SELECT topic, epoch_ms("timestamp") // 60000 AS period, count(*) AS records FROM d GROUP BY 1, 2
)
SELECT topic, period * 60000 AS period_start, CAST(records AS BIGINT) AS records,
       CAST(sum(records) OVER (PARTITION BY topic ORDER BY period) AS BIGINT) AS cumulative
FROM p
"""

# Tokens split at single spaces with trailing empty tokens dropped.
TOKENS_SQL = """
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM text_messages
  WHERE value IS NOT NULL
), t AS (
  SELECT *, CASE WHEN value = '' THEN ['']
                 WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM m
)
SELECT "partition", "offset", "timestamp", CAST(unnest(range(len(toks))) AS INTEGER) AS pos,
       unnest(toks) AS token
FROM t
"""

TOKENIZE_SQL = f'SELECT "partition", "offset", pos, token FROM ({TOKENS_SQL})'

WORD_COUNT_SQL = f"""
SELECT token AS word, CAST(count(*) AS BIGINT) AS count FROM ({TOKENS_SQL}) GROUP BY token
"""

SLIDING_WORD_COUNT_SQL = f"""
SELECT token AS word, (epoch_ms("timestamp") // 10000 - i) * 10000 AS window_start,
       (epoch_ms("timestamp") // 10000 - i) * 10000 + 150000 AS window_end,
       CAST(count(*) AS BIGINT) AS count
FROM ({TOKENS_SQL}) CROSS JOIN range(15) AS r(i)
GROUP BY token, epoch_ms("timestamp") // 10000 - i
"""

OFFSET_GAPS_SQL = f"""
WITH m AS ({" UNION ".join(f'SELECT topic, "partition", "offset", "timestamp" FROM {t}' for t in ENVELOPE_TABLES)}),
s AS (SELECT *, lag("offset") OVER w AS previous, lag("timestamp") OVER w AS before FROM m WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
SELECT topic, "partition", previous + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - previous - 1 AS missing,
       epoch_ms(before) AS before, epoch_ms("timestamp") AS after
FROM s WHERE "offset" - previous > 1
"""
