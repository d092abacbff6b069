"""JSON log jobs over ``log_messages`` and index management over ``routes``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrelay.functions.index_names import index_name, parse_suffix
from clickrelay.functions.json_text import parse_json
from clickrelay.operators import json_logs as ops
from clickrelay.operators.documents import coordinate_id
from clickrelay.operators.routing import load_routes
from clickrelay.session import new_run_dir
from clickrelay.sinks.documents import DocumentStore
from clickrelay.sources.envelopes import COORDINATES, distinct_envelopes, read_table

LOG_TABLE = "log_messages"


def log_messages(spark: SparkSession, tables_dir: str, columns=("partition", "offset", "value")
                 ) -> DataFrame:
    """Distinct log envelopes, projected to ``columns`` plus the topic."""
    df = read_table(spark, tables_dir, LOG_TABLE)
    return distinct_envelopes(df.select("topic", *[c for c in columns if c != "topic"]))


def json_to_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct log message's top-level fields as a text map ({} for non-objects)."""
    return ops.json_to_map(log_messages(spark, tables_dir))


def json_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type, set count and null count of every top-level log field."""
    return ops.json_field_types(log_messages(spark, tables_dir).select("value"))


def inferred_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logs as a typed table with a column per field, written to a new folder and returned value by value."""
    path = new_run_dir(spark, "inferred_log_table") + "/logs"
    ops.typed_table(log_messages(spark, tables_dir), COORDINATES).write.parquet(path)
    return ops.field_values(spark.read.parquet(path), COORDINATES)


def dated_index(spark: SparkSession, tables_dir: str, target: str = "logs",
                suffix: str | None = "_{yyyy-MM-dd}") -> DataFrame:
    """Log messages written to dated indexes: each distinct envelope with the index that holds it."""
    parse_suffix(suffix)
    messages = read_table(spark, tables_dir, LOG_TABLE)
    store = DocumentStore(spark, new_run_dir(spark, "dated_index") + "/store",
                          columns="id string, topic string, partition int, offset bigint, value string")
    store.write(messages.select(index_name(target, suffix, F.col("timestamp")).alias("index"), coordinate_id().alias("id"), *COORDINATES, "value"))
    return store.read().select(*COORDINATES, "index")


def index_autocreate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the start-up indexes of flagged document routes in a fresh store.

    Returns one row per created index with its document count, which is 0.
    """
    routes = load_routes(read_table(spark, tables_dir, "routes"), sink="documents")
    store = DocumentStore(spark, new_run_dir(spark, "index_autocreate") + "/store", create_on_write=False)
    made = store.create_at_startup(routes)
    rows = [(r.route_id, r.target, name, r.document_type(), store.count(name))
            for r, name in made]
    return spark.createDataFrame(
        rows, "route_id int, target string, index string, doc_type string, docs bigint")


# DuckDB statements over ``log_messages``.
DATED_INDEX_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       'logs_' || strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS "index"
FROM log_messages
"""

# Per top-level field of JSON-object messages: merged JSON type and counts.
JSON_FIELD_TYPES_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", value FROM log_messages),
j AS (SELECT TRY_CAST(value AS JSON) AS doc FROM m),
o AS (SELECT doc FROM j WHERE json_type(doc) = 'OBJECT'),
kv AS (SELECT k, json_type(doc, '$."' || k || '"') AS t
       FROM (SELECT doc, unnest(json_keys(doc)) AS k FROM o)),
c AS (SELECT k, CASE WHEN t IN ('BIGINT', 'UBIGINT') THEN 'int' WHEN t = 'DOUBLE' THEN 'frac'
                     WHEN t = 'VARCHAR' THEN 'string' WHEN t = 'BOOLEAN' THEN 'boolean'
                     WHEN t = 'ARRAY' THEN 'array' WHEN t = 'OBJECT' THEN 'object'
                     ELSE 'null' END AS kind FROM kv),
g AS (SELECT k,
             list_sort(list(DISTINCT kind) FILTER (WHERE kind <> 'null')) AS kinds,
             count(*) FILTER (WHERE kind <> 'null') AS present,
             count(*) FILTER (WHERE kind = 'null') AS nulls
      FROM c GROUP BY k)
SELECT k AS field,
       CASE WHEN len(kinds) = 0 THEN 'string'
            WHEN kinds = ['int'] THEN 'bigint'
            WHEN kinds = ['frac'] OR kinds = ['frac', 'int'] THEN 'double'
            WHEN kinds = ['string'] THEN 'string'
            WHEN kinds = ['boolean'] THEN 'boolean'
            WHEN kinds = ['array'] THEN 'array'
            WHEN kinds = ['object'] THEN 'struct'
            ELSE 'string' END AS type,
       CAST(present AS BIGINT) AS present, CAST(nulls AS BIGINT) AS nulls
FROM g
"""


# A whole text that is a number by the rules of JSON.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?\z"


def service_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines, errors and exact latency percentiles (nearest rank) per service and UTC hour.

    Lines that are no JSON objects do not count.  A percentile holds one number for
    each different latency of a service's hour, however many lines there are.
    """
    lines = read_table(spark, tables_dir, "log_messages").select(
        "topic", "partition", "offset", "timestamp", parse_json(F.col("value")).alias("line"))

    def field(name: str) -> Column:
        return F.variant_get("line", f"$.{name}", "variant")

    def text(name: str) -> Column:
        return F.when(F.schema_of_variant(field(name)) == "STRING", F.try_variant_get(field(name), "$", "string"))

    number = F.schema_of_variant(field("latency_ms")).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    latency = (F.when(number, F.try_variant_get(field("latency_ms"), "$", "double"))
               .when(text("latency_ms").rlike(JSON_NUMBER), text("latency_ms").try_cast("double")))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    lines = (lines.where(F.schema_of_variant("line").startswith("OBJECT"))
             .select("topic", "partition", "offset", text("service").alias("service"), hour.alias("hour"),
                     F.coalesce(F.lower(text("level")) == "error", F.lit(False)).alias("error"), latency.alias("latency")).distinct())
    percentiles = [F.expr(f"percentile_disc(0.{p}) WITHIN GROUP (ORDER BY latency)").alias(f"p{p}_ms") for p in (50, 95, 99)]
    return lines.groupBy("service", "hour").agg(F.count(F.lit(1)).alias("log_lines"), F.count_if("error").alias("errors"), F.count("latency").alias("timed"), *percentiles)


SERVICE_HEALTH_SQL = r"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS t, TRY_CAST(value AS JSON) AS j FROM log_messages),
l AS (SELECT CASE WHEN json_type(j, '$.service') = 'VARCHAR' THEN json_extract_string(j, '$.service') END AS service,
             epoch_ms(t) // 3600000 * 3600000 AS hour, json_type(j, '$.level') = 'VARCHAR' AND lower(json_extract_string(j, '$.level')) = 'error' AS error,
             CASE WHEN json_type(j, '$.latency_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(j, '$.latency_ms') = 'VARCHAR'
                       AND regexp_full_match(json_extract_string(j, '$.latency_ms'), '-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(json_extract_string(j, '$.latency_ms') AS DOUBLE) END AS latency
      FROM m WHERE json_type(j) = 'OBJECT')
SELECT service, hour, count(*) AS log_lines, count(*) FILTER (WHERE error) AS errors, count(latency) AS timed,
       quantile_disc(latency, 0.5) AS p50_ms, quantile_disc(latency, 0.95) AS p95_ms, quantile_disc(latency, 0.99) AS p99_ms
FROM l GROUP BY service, hour
"""
