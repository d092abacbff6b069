"""Click jobs over a folder of envelope tables (``click_messages``).

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  Messages
are parsed before deduplication: copies of an envelope are exact, so their
parsed rows are equal too, and the dedup shuffle then carries a few narrow
columns instead of the raw JSON text (which may hold multi-KB extra fields).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrelay.operators import clicks as ops
from clickrelay.operators import visits
from clickrelay.functions.times import floor_time, utc_date
from clickrelay.session import new_run_dir
from clickrelay.sinks.tables import CellStore, Quarantine
from clickrelay.sinks.topics import publish_to_files
from clickrelay.sources.envelopes import distinct_envelopes, read_table

CLICK_TABLE = "click_messages"


def click_messages(spark: SparkSession, tables_dir: str, topic: str = ops.CLICK_TOPIC
                   ) -> DataFrame:
    return read_table(spark, tables_dir, CLICK_TABLE).where(F.col("topic") == topic)


def valid_clicks(spark: SparkSession, tables_dir: str,
                 keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Distinct valid click events of topic user_events."""
    valid = ops.parse_clicks(click_messages(spark, tables_dir), keep=keep, on_error="drop")
    return distinct_envelopes(valid, keys=("partition", "offset"))


def parse_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed click events, one per distinct valid envelope of topic user_events."""
    return valid_clicks(spark, tables_dir)


def click_parse_rejects(spark: SparkSession, tables_dir: str, quarantine: Quarantine | None = None) -> DataFrame:
    """Click messages that do not parse, quarantined with the first reason they fail; returns the quarantine."""
    classified = ops.classify_clicks(click_messages(spark, tables_dir), keep=("topic", "partition", "offset"))
    quarantine = quarantine or Quarantine(spark, new_run_dir(spark, "click_parse_rejects") + "/rejects")
    quarantine.write(classified.where(F.col("reason").isNotNull()))
    return quarantine.rejects().drop("topic")


def parsed_clicks(spark: SparkSession, tables_dir: str,
                  keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Valid click events of topic user_events, copies not yet removed."""
    return ops.parse_clicks(click_messages(spark, tables_dir), keep=keep, on_error="drop")


def clicks_per_user(spark: SparkSession, tables_dir: str, seconds: int = 5) -> DataFrame:
    """Clicks per uid in tumbling event-time windows of ``seconds`` (default 5 s)."""
    return ops.distinct_window_totals(parsed_clicks(spark, tables_dir), seconds)


def sliding_clicks(spark: SparkSession, tables_dir: str, length_s: int = 150,
                   slide_s: int = 10) -> DataFrame:
    """Clicks per uid over event-time windows of 150 s sliding every 10 s."""
    return ops.sliding_clicks(parsed_clicks(spark, tables_dir), length_s, slide_s)


def click_stat_upsert(spark: SparkSession, tables_dir: str, seconds: int = 5, store: CellStore | None = None) -> DataFrame:
    """Per uid, its total in the latest arrival batch, as a ``Stat:ClickStat`` cell.

    Arrival batches are the epoch-aligned intervals of ``seconds`` of the broker
    timestamp, which stands for processing time.  A later batch replaces the
    cell rather than adding to it.
    """
    valid = parsed_clicks(spark, tables_dir, keep=("partition", "offset", "timestamp"))
    batches = ops.distinct_window_totals(valid, seconds, time_col="timestamp")
    latest = ops.latest_window_totals(batches)
    written = F.struct(F.col("window_start").alias("timestamp"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"))
    store = store or CellStore(spark, new_run_dir(spark, "click_stat_upsert"))
    store.write(ops.click_stat_cells(latest, table="click_stats").withColumn("seq", written))
    return store.read(keep_seq=True).select("row_key", "family", "qualifier", "value", F.decode("row_key", "UTF-8").alias("uid"),
                                            F.col("seq.timestamp").alias("batch_start"))


def click_visits(spark: SparkSession, tables_dir: str, pause_s: int = 30 * 60) -> DataFrame:
    """Each user's visits, parted by pauses of more than 30 minutes, with their length and clicks."""
    return visits.click_visits(valid_clicks(spark, tables_dir), pause_s)


def click_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users that come back, by the day of their first click and the days since."""
    return visits.click_retention(parsed_clicks(spark, tables_dir, keep=()))


#: Watermark delays to compare, in seconds.
DELAYS_S = (0, 60, 600, 3600, 10800)


def watermark_delay_report(spark: SparkSession, tables_dir: str, delays_s: Sequence[int] = DELAYS_S) -> DataFrame:
    """Clicks and users that a stream would lose at each watermark delay."""
    return visits.watermark_delays(valid_clicks(spark, tables_dir, ("partition", "offset", "timestamp")), delays_s)


def topic_publish(spark: SparkSession, tables_dir: str, topic: str = ops.CLICK_TOPIC
                  ) -> DataFrame:
    """Valid click events serialised back as keyless click messages and published as envelope files.

    Returns the messages with the coordinates of their events.
    """
    events = valid_clicks(spark, tables_dir)
    messages = events.select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
        F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"),
        ops.click_message_json(events).alias("value"))
    return publish_to_files(messages, new_run_dir(spark, "topic_publish") + "/topics")


def clicks_by_os_type(spark: SparkSession, tables_dir: str, seconds: int = 3600) -> DataFrame:
    """Events, clicks and distinct users per os_type (as sent) and hour of event time.

    The keys are few, so every step relies on map-side partial aggregation;
    distinct users are counted by Spark's two-phase distinct aggregate, whose
    first shuffle is keyed by user as well and so stays balanced.
    """
    valid = valid_clicks(spark, tables_dir, keep=("partition", "offset"))
    start = floor_time("event_time", seconds)
    return (valid.groupBy("os_type", start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(F.col("click_count").cast("long")).alias("clicks"),
                 F.count_distinct("uid").alias("users"))
            .select("os_type", "window_start",
                    F.timestamp_micros(F.unix_micros("window_start") +
                                       F.lit(seconds * 1_000_000)).alias("window_end"),
                    "events", "clicks", "users"))


def click_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected click messages per UTC day of arrival and reason."""
    classified = ops.classify_clicks(click_messages(spark, tables_dir),
                                     keep=("partition", "offset", "timestamp"), with_value=False)
    rejects = classified.where(F.col("reason").isNotNull()).select(
        "partition", "offset", utc_date("timestamp").alias("day"), "reason")
    return (distinct_envelopes(rejects, keys=("partition", "offset"))
            .groupBy("day", "reason").agg(F.count(F.lit(1)).alias("rejects")))


# DuckDB statement of the parsing rules, over a view ``click_messages``: the
# distinct click messages of topic user_events with their parsed fields and
# first reject reason.  Times are epoch milliseconds.
CLASSIFIED_CLICKS_SQL = """
WITH msgs AS (
  SELECT DISTINCT "partition", "offset", value FROM click_messages WHERE topic = 'user_events'
), j AS (
  SELECT *, TRY_CAST(value AS JSON) AS doc FROM msgs
), f AS (
  SELECT *,
    json_type(doc) AS doc_type,
    json_type(doc, '$.uid') AS uid_type,
    json_extract_string(doc, '$.uid') AS uid,
    CASE WHEN json_type(doc, '$.event_time') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(doc, '$.event_time'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(doc, '$.event_time') AS BIGINT)
         WHEN json_type(doc, '$.event_time') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(doc, '$.event_time') AS BIGINT) END AS et,
    CASE WHEN json_type(doc, '$.click_count') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
           THEN TRY_CAST(json_extract_string(doc, '$.click_count') AS DOUBLE) END AS ccd,
    json_extract_string(doc, '$.os_type') AS os_type
  FROM j
), c AS (
  SELECT *,
    CASE WHEN ccd IS NOT NULL AND NOT isnan(ccd) AND NOT isinf(ccd)
              AND trunc(ccd) BETWEEN -2147483648 AND 2147483647
         THEN CAST(trunc(ccd) AS INTEGER) END AS click_count
  FROM f
)
SELECT "partition", "offset", value, uid, et, os_type, click_count,
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN doc IS NULL THEN 'bad_json'
       WHEN doc_type <> 'OBJECT' THEN 'not_object'
       WHEN uid_type IS DISTINCT FROM 'VARCHAR' OR uid = '' THEN 'missing_uid'
       WHEN et IS NULL THEN 'bad_event_time'
       WHEN click_count IS NULL THEN 'bad_click_count' END AS reason
FROM c
"""

PARSED_CLICKS_SQL = f"""
SELECT "partition", "offset", uid, et AS event_time, os_type, click_count
FROM ({CLASSIFIED_CLICKS_SQL}) WHERE reason IS NULL
"""

CLICK_REJECTS_SQL = f"""
SELECT "partition", "offset", reason, value FROM ({CLASSIFIED_CLICKS_SQL})
WHERE reason IS NOT NULL
"""

CLICKS_PER_USER_SQL = f"""
SELECT uid, (et // 5000) * 5000 AS window_start, (et // 5000) * 5000 + 5000 AS window_end,
       CAST(sum(click_count) AS BIGINT) AS clicks
FROM ({CLASSIFIED_CLICKS_SQL}) WHERE reason IS NULL
GROUP BY uid, et // 5000
"""

SLIDING_CLICKS_SQL = f"""
SELECT uid, (et // 10000 - i) * 10000 AS window_start,
       (et // 10000 - i) * 10000 + 150000 AS window_end,
       CAST(sum(click_count) AS BIGINT) AS clicks
FROM ({CLASSIFIED_CLICKS_SQL}) CROSS JOIN range(15) AS t(i)
WHERE reason IS NULL
GROUP BY uid, et // 10000 - i
"""

CLICK_STAT_UPSERT_SQL = """
WITH v AS (
  SELECT DISTINCT m."partition", m."offset", epoch_ms(m."timestamp") AS ts, p.uid, p.click_count
  FROM click_messages m JOIN ({parsed}) p USING ("partition", "offset")
  WHERE m.topic = 'user_events'
), b AS (
  SELECT uid, ts // 5000 AS batch, sum(click_count) AS total FROM v GROUP BY uid, ts // 5000
), latest AS (
  SELECT uid, batch, total,
         row_number() OVER (PARTITION BY uid ORDER BY batch DESC) AS rn FROM b
)
SELECT hex(encode(uid)) AS row_key, 'Stat' AS family, 'ClickStat' AS qualifier,
       printf('%08X', CAST(total AS BIGINT) & 4294967295) AS value, uid,
       batch * 5000 AS batch_start
FROM latest WHERE rn = 1
""".replace("{parsed}", PARSED_CLICKS_SQL)

CLICKS_BY_OS_TYPE_SQL = f"""
SELECT os_type, (et // 3600000) * 3600000 AS window_start,
       (et // 3600000) * 3600000 + 3600000 AS window_end,
       CAST(count(*) AS BIGINT) AS events, CAST(sum(click_count) AS BIGINT) AS clicks,
       CAST(count(DISTINCT uid) AS BIGINT) AS users
FROM ({CLASSIFIED_CLICKS_SQL}) WHERE reason IS NULL
GROUP BY os_type, et // 3600000
"""

CLICK_REJECT_SUMMARY_SQL = f"""
SELECT CAST(timezone('UTC', m."timestamp") AS DATE) AS day, c.reason,
       CAST(count(DISTINCT (c."partition", c."offset")) AS BIGINT) AS rejects
FROM ({CLASSIFIED_CLICKS_SQL}) c
JOIN (SELECT DISTINCT "partition", "offset", "timestamp" FROM click_messages
      WHERE topic = 'user_events') m USING ("partition", "offset")
WHERE c.reason IS NOT NULL
GROUP BY 1, 2
"""

CLICK_VISITS_SQL = f"""
WITH v AS (SELECT uid, et, click_count FROM ({CLASSIFIED_CLICKS_SQL}) WHERE reason IS NULL),
b AS (SELECT *, coalesce(et - lag(et) OVER (PARTITION BY uid ORDER BY et) > 1800000, true) AS begins FROM v),
n AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY uid ORDER BY et) AS visit FROM b)
SELECT uid, min(et) AS visit_start, max(et) AS visit_end, count(*) AS events, CAST(sum(click_count) AS BIGINT) AS clicks
FROM n GROUP BY uid, visit
"""

CLICK_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT uid, et // 86400000 AS day FROM ({CLASSIFIED_CLICKS_SQL}) WHERE reason IS NULL),
c AS (SELECT *, min(day) OVER (PARTITION BY uid) AS first FROM d)
SELECT DATE '1970-01-01' + CAST(first AS INTEGER) AS cohort_day, CAST(day - first AS INTEGER) AS day_number, count(*) AS users
FROM c GROUP BY first, day
"""

WATERMARK_DELAY_REPORT_SQL = f"""
WITH v AS (SELECT c.*, m."timestamp" FROM ({CLASSIFIED_CLICKS_SQL}) c
           JOIN (SELECT DISTINCT "partition", "offset", "timestamp" FROM click_messages WHERE topic = 'user_events') m USING ("partition", "offset")
           WHERE reason IS NULL),
o AS (SELECT *, max(et) OVER (ORDER BY "timestamp", "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - et AS behind FROM v)
SELECT delay, (SELECT count(*) FROM v) AS events, count(behind) AS late_events, CAST(coalesce(sum(click_count) FILTER (WHERE behind IS NOT NULL), 0) AS BIGINT) AS late_clicks,
       count(DISTINCT uid) FILTER (WHERE behind IS NOT NULL) AS late_users
FROM (SELECT unnest([0, 60, 600, 3600, 10800]) AS delay) LEFT JOIN o ON behind > delay * 1000 GROUP BY delay
"""
