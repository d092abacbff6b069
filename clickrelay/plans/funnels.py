"""Session and goal-funnel jobs over ``page_views`` and ``goals``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrelay.functions.json_text import parse_json
from clickrelay.operators import funnels as ops
from clickrelay.operators.clicks import parse_clicks
from clickrelay.plans.clicks import CLASSIFIED_CLICKS_SQL
from clickrelay.sources.envelopes import distinct_envelopes, read_table
from clickrelay.sources.field_spec import PAGE_VIEW_SPEC, FieldSpec, apply_field_spec
from clickrelay.sources.goals import goal_catalog as build_catalog
from clickrelay.sources.goals import load_goals

# Flow used when no goal is named: browse a product, then cart, checkout, confirm.
DEFAULT_FLOW = ("/product", "/cart", "/checkout", "/checkout/confirm")
VIEW_COLUMNS = ("sessionid", "view_id", "timestamp", "pageurl")


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_views")


def goal_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The goal catalog: one ordered list of URL prefixes per goal id."""
    return build_catalog(read_table(spark, tables_dir, "goals"))


def sessionize_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: ordered pages, distinct views, first and last time."""
    views = page_views(spark, tables_dir).select(*VIEW_COLUMNS)
    return ops.sessionize(views)


def funnel_status(spark: SparkSession, tables_dir: str,
                  flow: Sequence[str] = DEFAULT_FLOW) -> DataFrame:
    """Status 0, 1 or 2 of every session for one ordered flow of URL prefixes."""
    views = page_views(spark, tables_dir).select(*VIEW_COLUMNS)
    return ops.session_statuses(views, list(flow))


def funnel_by_goal(spark: SparkSession, tables_dir: str, goal_id: str = "buy") -> DataFrame:
    """Status of every session for the catalog goal ``goal_id`` (unknown id: all 0)."""
    goals = dict(load_goals(goal_catalog(spark, tables_dir)))
    flow = goals.get(goal_id, [])
    views = page_views(spark, tables_dir).select(*VIEW_COLUMNS)
    statuses = ops.session_statuses(views, flow)
    return statuses.select("sessionid", F.lit(goal_id).alias("goal_id"),
                           F.col("status").cast("int").alias("status"))


def funnel_all_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status per session and catalog goal, zeros included."""
    goals = load_goals(goal_catalog(spark, tables_dir))
    views = page_views(spark, tables_dir).select(*VIEW_COLUMNS)
    return ops.all_goal_statuses(views, goals)


def funnel_conversion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per goal: sessions not entered, entered and completed."""
    return ops.conversion_summary(funnel_all_goals(spark, tables_dir))


def funnel_completion_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every session that completed a catalog goal: entering and completing time."""
    goals = load_goals(goal_catalog(spark, tables_dir))
    views = page_views(spark, tables_dir).select(*VIEW_COLUMNS)
    return ops.completion_times(views, goals)


def funnel_drop_off(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog goal and step: sessions reaching the step and leaving after it."""
    goals = load_goals(goal_catalog(spark, tables_dir))
    views = page_views(spark, tables_dir).select(*VIEW_COLUMNS)
    return ops.drop_off(views, goals)


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often visitors go from one page to the next within a session."""
    return ops.page_transitions(page_views(spark, tables_dir).select(*VIEW_COLUMNS))


def conversion_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which referrers bring the visitors who complete each goal, also from their earlier sessions."""
    goals = load_goals(goal_catalog(spark, tables_dir))
    return ops.conversion_sources(page_views(spark, tables_dir).select(*VIEW_COLUMNS, "userid", "referrer"), goals)


SESSION_CLICK_TOPIC = "user_events_web"


def session_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid clicks that name their session (``_session``, null if it is no text), copies included."""
    messages = read_table(spark, tables_dir, "session_clicks").where(F.col("topic") == SESSION_CLICK_TOPIC)
    named = F.variant_get(parse_json(F.col("value")), "$.sessionid", "variant")
    messages = messages.select(F.when(F.schema_of_variant(named) == "STRING", F.try_variant_get(named, "$", "string")).alias("_session"),
                               "partition", "offset", "value")
    return parse_clicks(messages, keep=("_session", "partition", "offset"), on_error="drop")


def page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each page serves visitors: views, entries, exits, bounces and the clicks made while it was shown."""
    clicks = distinct_envelopes(session_clicks(spark, tables_dir), keys=("partition", "offset")).withColumnRenamed("_session", "sessionid")
    return ops.page_report(page_views(spark, tables_dir).select(*VIEW_COLUMNS), clicks)


def session_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page-view session with each platform (``group``) that its valid clicks name, or null if none does."""
    platforms = (session_clicks(spark, tables_dir).where("_session IS NOT NULL AND os_type IS NOT NULL")
                 .select("_session", F.col("os_type").alias("group")).distinct())
    sessions = page_views(spark, tables_dir).select("sessionid").distinct()
    return sessions.join(platforms, F.col("sessionid") == F.col("_session"), "left").select("sessionid", "group")


def os_type_funnels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions not entered, entered and completed for every goal, by the platforms of the session's clicks."""
    goals = load_goals(goal_catalog(spark, tables_dir))
    walk = ops.goal_progress(page_views(spark, tables_dir).select(*VIEW_COLUMNS), goals)
    counts = ops.funnels_by_group(walk, session_platforms(spark, tables_dir), goals)
    return counts.select("goal_id", F.col("group").alias("os_type"), "not_entered", "entered", "completed")


# The page-view spec plus a derived number of seconds on the page.
VISIT_SECONDS = FieldSpec("visit_seconds", "visittime", "Long")


def apply_page_view_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw page views mapped onto the page-view spec, with visit_seconds as a long."""
    return apply_field_spec(page_views(spark, tables_dir), [*PAGE_VIEW_SPEC, VISIT_SECONDS])


# DuckDB statements over views ``page_views`` and ``goals``.
GOAL_CATALOG_SQL = """
SELECT goal_id,
       CASE WHEN flow IS NULL OR flow = '' THEN []::VARCHAR[] ELSE string_split(flow, ',') END
         AS flow
FROM (SELECT goal_id, flow,
             row_number() OVER (PARTITION BY goal_id ORDER BY line_no DESC) AS rn FROM goals)
WHERE rn = 1
"""

# Positions of usable pages (distinct views, url and time set) within sessions.
SESSION_PAGES_SQL = """
SELECT sessionid, pageurl,
       row_number() OVER (PARTITION BY sessionid ORDER BY "timestamp", view_id) AS pos
FROM (SELECT DISTINCT view_id, sessionid, "timestamp", pageurl FROM page_views)
WHERE pageurl IS NOT NULL AND "timestamp" IS NOT NULL
"""

# Greedy funnel walk: step k+1 is the first page after step k's page starting with it.
ALL_GOAL_STATUSES_SQL = f"""
WITH RECURSIVE g AS ({GOAL_CATALOG_SQL}),
pages AS ({SESSION_PAGES_SQL}),
sessions AS (SELECT DISTINCT sessionid FROM page_views),
walk(sessionid, goal_id, k, pos) AS (
  SELECT s.sessionid, g.goal_id, 0, 0 FROM sessions s CROSS JOIN g
  UNION ALL
  SELECT w.sessionid, w.goal_id, w.k + 1,
         (SELECT min(p.pos) FROM pages p
          WHERE p.sessionid = w.sessionid AND p.pos > w.pos
            AND starts_with(p.pageurl, g.flow[w.k + 1]))
  FROM walk w JOIN g ON g.goal_id = w.goal_id
  WHERE w.pos IS NOT NULL AND w.k < len(g.flow)
),
reached AS (
  SELECT sessionid, goal_id, max(k) FILTER (WHERE pos IS NOT NULL) AS k
  FROM walk GROUP BY sessionid, goal_id
)
SELECT r.sessionid, r.goal_id,
       CAST(CASE WHEN r.k = 0 THEN 0 WHEN r.k = len(g.flow) THEN 2 ELSE 1 END AS INTEGER)
         AS status
FROM reached r JOIN g ON g.goal_id = r.goal_id
"""

FUNNEL_BY_GOAL_SQL = f"""
SELECT sessionid, goal_id, status FROM ({ALL_GOAL_STATUSES_SQL}) WHERE goal_id = 'buy'
"""

FUNNEL_CONVERSION_SUMMARY_SQL = f"""
SELECT goal_id,
       CAST(count(*) FILTER (WHERE status = 0) AS BIGINT) AS not_entered,
       CAST(count(*) FILTER (WHERE status = 1) AS BIGINT) AS entered,
       CAST(count(*) FILTER (WHERE status = 2) AS BIGINT) AS completed
FROM ({ALL_GOAL_STATUSES_SQL}) GROUP BY goal_id
"""

# The default flow written as a one-goal catalog.
FUNNEL_STATUS_SQL = ALL_GOAL_STATUSES_SQL.replace(
    f"g AS ({GOAL_CATALOG_SQL})",
    "g AS (SELECT 'flow' AS goal_id, ['/product', '/cart', '/checkout', '/checkout/confirm'] "
    "AS flow)").replace("SELECT r.sessionid, r.goal_id,", "SELECT r.sessionid,")

SESSIONIZE_SQL = """
SELECT sessionid,
       coalesce(list(pageurl ORDER BY "timestamp", view_id)
                FILTER (WHERE pageurl IS NOT NULL AND "timestamp" IS NOT NULL),
                []::VARCHAR[]) AS pages,
       CAST(count(DISTINCT view_id) AS BIGINT) AS views,
       min("timestamp") AS first_ms, max("timestamp") AS last_ms
FROM (SELECT DISTINCT * FROM page_views) GROUP BY sessionid
"""

APPLY_PAGE_VIEW_SPEC_SQL = """
SELECT sessionid, "timestamp", userid, pageurl, visittime, referrer,
       CASE WHEN regexp_full_match(visittime, '[+-]?[0-9]+') THEN TRY_CAST(visittime AS BIGINT) END
         AS visit_seconds
FROM page_views
"""

PAGE_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT view_id, sessionid, "timestamp", pageurl FROM page_views WHERE pageurl IS NOT NULL AND "timestamp" IS NOT NULL),
p AS (SELECT sessionid, split_part(pageurl, '?', 1) AS to_page,
             lag(split_part(pageurl, '?', 1)) OVER (PARTITION BY sessionid ORDER BY "timestamp", view_id) AS from_page FROM v)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT sessionid) AS sessions
FROM p WHERE from_page IS NOT NULL GROUP BY from_page, to_page
"""

_SESSION_CLICKS = CLASSIFIED_CLICKS_SQL.replace("click_messages WHERE topic = 'user_events'", f"session_clicks WHERE topic = '{SESSION_CLICK_TOPIC}'")
OS_TYPE_FUNNELS_SQL = f"""
WITH c AS (SELECT DISTINCT json_extract_string(TRY_CAST(value AS JSON), '$.sessionid') AS sessionid, os_type FROM ({_SESSION_CLICKS})
           WHERE reason IS NULL AND os_type IS NOT NULL AND json_type(TRY_CAST(value AS JSON), '$.sessionid') = 'VARCHAR')
SELECT goal_id, os_type, count(*) FILTER (WHERE status = 0) AS not_entered, count(*) FILTER (WHERE status = 1) AS entered,
       count(*) FILTER (WHERE status = 2) AS completed
FROM ({ALL_GOAL_STATUSES_SQL}) LEFT JOIN c USING (sessionid) GROUP BY goal_id, os_type
"""

CONVERSION_SOURCES_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM page_views WHERE pageurl IS NOT NULL AND "timestamp" IS NOT NULL),
s AS (SELECT sessionid, first(userid ORDER BY "timestamp", view_id) AS userid, min("timestamp") AS start,
             first(referrer ORDER BY "timestamp", view_id) FILTER (WHERE referrer <> '') AS own FROM v GROUP BY sessionid),
c AS (SELECT *, CASE WHEN userid IS NULL THEN own ELSE last_value(own IGNORE NULLS) OVER (PARTITION BY userid ORDER BY start, sessionid) END AS source FROM s)
SELECT goal_id, source, count(*) AS conversions, count(*) FILTER (WHERE own IS NULL AND source IS NOT NULL) AS from_earlier
FROM ({ALL_GOAL_STATUSES_SQL}) JOIN c USING (sessionid) WHERE status = 2 GROUP BY goal_id, source
"""

PAGE_REPORT_SQL = f"""
WITH v AS (SELECT DISTINCT view_id, sessionid, "timestamp" AS shown, split_part(pageurl, '?', 1) AS page FROM page_views
           WHERE pageurl IS NOT NULL AND "timestamp" IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY sessionid ORDER BY shown, view_id) AS place, count(*) OVER (PARTITION BY sessionid) AS n FROM v),
k AS (SELECT et, click_count, CASE WHEN json_type(TRY_CAST(value AS JSON), '$.sessionid') = 'VARCHAR'
                                   THEN json_extract_string(TRY_CAST(value AS JSON), '$.sessionid') END AS sessionid
      FROM ({_SESSION_CLICKS}) WHERE reason IS NULL),
a AS (SELECT click_count, (SELECT max(place) FROM p WHERE p.sessionid = k.sessionid AND p.shown <= k.et) AS place, sessionid FROM k),
c AS (SELECT p.page, count(DISTINCT p.view_id) AS clicked_views, sum(click_count) AS clicks
      FROM a LEFT JOIN p ON p.sessionid = a.sessionid AND p.place = a.place GROUP BY p.page),
r AS (SELECT page, count(*) AS views, count(DISTINCT sessionid) AS sessions, count(*) FILTER (WHERE place = 1) AS entries,
             count(*) FILTER (WHERE place = n) AS exits, count(*) FILTER (WHERE n = 1) AS bounces FROM p GROUP BY page)
SELECT page, coalesce(views, 0) AS views, coalesce(sessions, 0) AS sessions, coalesce(entries, 0) AS entries, coalesce(exits, 0) AS exits,
       coalesce(bounces, 0) AS bounces, coalesce(clicked_views, 0) AS clicked_views, CAST(coalesce(clicks, 0) AS BIGINT) AS clicks
FROM r FULL JOIN c USING (page)
"""
