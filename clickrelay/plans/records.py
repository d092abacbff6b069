"""Sink-record jobs: shaping, validating, keying and encoding typed records.

Inputs are ``device_records`` (topics devices, devices_v2, devices_debug) and
``profile_updates`` (topic profiles): envelopes whose ``value`` is a struct
payload, delivered at least once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrelay.functions import cells as enc
from clickrelay.operators import cells as cell_ops
from clickrelay.operators import documents as doc_ops
from clickrelay.operators import routing as rt
from clickrelay.session import new_run_dir
from clickrelay.sinks.documents import DocumentStore
from clickrelay.sinks.tables import CellStore, Quarantine
from clickrelay.sources.envelopes import ENVELOPE_COLUMNS, distinct_envelopes, read_table

DEVICE_TABLE = "device_records"
PROFILE_TABLE = "profile_updates"
ROUTE_TABLE = "routes"


def records(spark: SparkSession, tables_dir: str, table: str,
            topics: tuple[str, ...] | None = None, non_null_payload: bool = True,
            dedup: bool = True) -> DataFrame:
    """Sink records of ``table``, optionally of some topics and with a payload.

    ``dedup=False`` keeps repeated deliveries.  Jobs where the latest value
    wins pass it, as copies carry the same order and values and cannot change
    a latest value; jobs whose output rows carry the coordinates pass it and
    deduplicate their narrower output instead, since copies give equal rows.
    """
    df = read_table(spark, tables_dir, table)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    if non_null_payload:
        df = df.where(F.col("value").isNotNull())
    df = df.select(*ENVELOPE_COLUMNS)
    return distinct_envelopes(df) if dedup else df


def routes(spark: SparkSession, tables_dir: str, sink: str | None = None) -> list[rt.Route]:
    return rt.load_routes(read_table(spark, tables_dir, ROUTE_TABLE), sink)


# Field selection used by the selection job: fields of topic devices_v2, two renamed.
V2_FIELDS = ("device_id", "os_type", "battery_pct", "signal_dbm", "credit", "seen_date",
             "updated_at")
V2_ALIASES = {"battery_pct": "battery", "signal_dbm": "signal"}


def select_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """devices_v2 payload fields, in schema order, two of them renamed."""
    recs = records(spark, tables_dir, DEVICE_TABLE, ("devices_v2",), dedup=False)
    return rt.select_fields(recs, V2_FIELDS, V2_ALIASES).distinct()


def ignore_fields(spark: SparkSession, tables_dir: str, ignored: tuple[str, ...] = ("blob",)
                  ) -> DataFrame:
    """devices payloads without the ignored fields."""
    recs = records(spark, tables_dir, DEVICE_TABLE, ("devices",), dedup=False)
    return rt.ignore_fields(recs, ignored).distinct()


def drop_empty_records(spark: SparkSession, tables_dir: str,
                       fields: tuple[str, ...] = ("owner_uid", "active", "firmware")
                       ) -> DataFrame:
    """devices_v2 records with at least one selected field set."""
    recs = records(spark, tables_dir, DEVICE_TABLE, ("devices_v2",), dedup=False)
    return rt.drop_empty_records(recs, fields).select("partition", "offset").distinct()


def _quarantine(spark: SparkSession, job: str, quarantine: Quarantine | None, rejects: DataFrame) -> None:
    """Write rejected messages with their reason, and the record as JSON text."""
    quarantine = quarantine or Quarantine(spark, new_run_dir(spark, job) + "/rejects")
    quarantine.write(rejects.select("topic", "partition", "offset", "reason", F.to_json(F.struct("key", "value")).alias("value")))


def validate_records(spark: SparkSession, tables_dir: str, strict: bool = False, quarantine: Quarantine | None = None) -> DataFrame:
    """Every distinct device envelope with its reject reason (null when valid); rejected ones are quarantined."""
    recs = records(spark, tables_dir, DEVICE_TABLE, non_null_payload=False, dedup=False)
    checked = rt.validate_records(recs, ("device_id",), ("device_id",), strict=strict).distinct()
    if not strict:
        reason = rt.validation_reason(recs, ("device_id",), ("device_id",))
        _quarantine(spark, "validate_records", quarantine, recs.withColumn("reason", reason).where("reason IS NOT NULL"))
    return checked


def route_topics(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """One row per (route, distinct device envelope) of the route's topic.

    Records of topics without a route give no row; ``strict`` makes their
    presence an error (see ``unrouted_topics`` for the report).
    """
    recs = records(spark, tables_dir, DEVICE_TABLE, non_null_payload=False, dedup=False)
    if strict:
        rt.require_unrouted_empty(rt.unrouted_topics(recs.select("topic"), routes(spark, tables_dir)))
    table = read_table(spark, tables_dir, ROUTE_TABLE).select("route_id", "sink", "target", "source_topic")
    messages = recs.select("topic", "partition", "offset").distinct()
    return messages.join(table, F.col("topic") == F.col("source_topic")).select("route_id", "sink", "target", "topic", "partition", "offset")


UNROUTED_SOURCES = ("device_records", "profile_updates", "log_messages", "avro_messages")


def unrouted_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics with records but no route, counting distinct envelopes."""
    rts = routes(spark, tables_dir)
    routed = sorted({r.source_topic for r in rts})
    coords = None
    for name in UNROUTED_SOURCES:
        part = read_table(spark, tables_dir, name).select("topic", "partition", "offset")
        if routed:
            part = part.where(~F.col("topic").isin(routed))
        coords = part if coords is None else coords.unionByName(part)
    return rt.unrouted_topics(distinct_envelopes(coords), rts)


def row_key_coordinates(spark: SparkSession, tables_dir: str, delimiter: str = "|"
                        ) -> DataFrame:
    """devices_v2 records keyed by ``topic|partition|offset``."""
    recs = records(spark, tables_dir, DEVICE_TABLE, ("devices_v2",), dedup=False)
    key = enc.row_key_coordinates(F.col("topic"), F.col("partition"), F.col("offset"), delimiter)
    return recs.select("partition", "offset", key.alias("row_key")).distinct()


def row_key_message(spark: SparkSession, tables_dir: str, quarantine: Quarantine | None = None) -> DataFrame:
    """Profile records keyed by their encoded message key; those with a null key are quarantined."""
    recs = records(spark, tables_dir, PROFILE_TABLE, non_null_payload=False, dedup=False)
    key_field = recs.schema["key"]
    enc.check_key_types(recs.select("key").schema, ["key"])
    _quarantine(spark, "row_key_message", quarantine, recs.where(F.col("key").isNull()).withColumn("reason", F.lit("null_key")))
    keyed = recs.select("partition", "offset",
                        enc.encode_value(F.col("key"), key_field).alias("row_key"))
    return keyed.where(F.col("row_key").isNotNull()).distinct()


KEY_FIELDS = ("os_type", "device_id")


def row_key_fields(spark: SparkSession, tables_dir: str, delimiter: str = "\n", quarantine: Quarantine | None = None) -> DataFrame:
    """devices and devices_v2 records keyed by os_type and device_id; those with a null part are quarantined."""
    recs = records(spark, tables_dir, DEVICE_TABLE, ("devices", "devices_v2"), dedup=False)
    schema = rt.payload_schema(recs)
    enc.check_key_types(schema, KEY_FIELDS)
    parts = [(F.col(f"value.{k}"), schema[k]) for k in KEY_FIELDS]
    key = enc.row_key_from_parts(parts, delimiter)
    _quarantine(spark, "row_key_fields", quarantine, recs.where(key.isNull()).withColumn("reason", F.lit("null_key")))
    keyed = recs.select("topic", "partition", "offset", key.alias("row_key"))
    return keyed.where(F.col("row_key").isNotNull()).distinct()


def encode_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One byte-encoded cell per non-null payload field of devices records."""
    recs = records(spark, tables_dir, DEVICE_TABLE, ("devices",), dedup=False)
    return cell_ops.encode_cells(recs).distinct()


def device_cells(recs: DataFrame, table: str, family: str) -> DataFrame:
    """Cells of valid device records keyed by device_id, each with its order ``seq``."""
    valid = recs.where(F.col("value.device_id").isNotNull())
    schema = rt.payload_schema(valid)
    row_key = enc.encode_value(F.col("value.device_id"), schema["device_id"])
    triples = [(F.col(f"value.{f.name}"), f, f.name) for f in schema.fields]
    enc.check_encodable(schema)
    return valid.select(F.lit(table).alias("table"), row_key.alias("row_key"),
                        F.lit(family).alias("family"), cell_ops.default_seq().alias("seq"),
                        F.inline(cell_ops.cell_array(triples)))


def cell_sink(spark: SparkSession, tables_dir: str, family: str = "d",
              table: str = "device_state", store: CellStore | None = None) -> DataFrame:
    """devices records written as cells; returns the latest value per cell, which a later null never removes."""
    recs = records(spark, tables_dir, DEVICE_TABLE, ("devices",), dedup=False)
    store = store or CellStore(spark, new_run_dir(spark, "cell_sink"))
    store.write(device_cells(recs, table, family))
    return store.read()


def _payload_columns(recs: DataFrame) -> list:
    schema = rt.payload_schema(recs)
    return [F.col(f"value.{f.name}").alias(f.name) for f in schema.fields]


def _stored(spark: SparkSession, job: str, docs: DataFrame) -> DataFrame:
    """Documents after a round trip through a new document store."""
    store = DocumentStore(spark, new_run_dir(spark, job) + "/store")
    store.write(docs)
    return store.read()


def index_append(spark: SparkSession, tables_dir: str, index: str = "devices") -> DataFrame:
    """devices records appended to an index, with coordinate ids; returns what the index holds."""
    recs = records(spark, tables_dir, DEVICE_TABLE, ("devices",), dedup=False)
    return _stored(spark, "index_append", doc_ops.append_documents(recs, index, index, _payload_columns(recs)))


def index_upsert(spark: SparkSession, tables_dir: str, key_fields: tuple[str, ...] = ("user_id",),
                 index: str = "profiles", doc_type: str = "profile") -> DataFrame:
    """Profile updates merged into one document per user_id, field by field."""
    key = doc_ops.check_upsert_keys(key_fields)
    recs = records(spark, tables_dir, PROFILE_TABLE, dedup=False)
    schema = rt.payload_schema(recs)
    if key not in schema.names:
        raise rt.SchemaError(f"key field {key!r} is not in the payload")
    valid = recs.where(F.col(f"value.{key}").isNotNull())
    fields = [(F.col(f"value.{f.name}"), f.name) for f in schema.fields]
    return doc_ops.upsert_documents(valid, index, doc_type, F.col(f"value.{key}"), fields,
                                    cell_ops.default_seq())


def map_documents(spark: SparkSession, tables_dir: str, index: str = "demo",
                  doc_type: str = "docs") -> DataFrame:
    """Device and profile payloads, which share no field, in one index; returns what the index holds."""
    parts = []
    for table in (DEVICE_TABLE, PROFILE_TABLE):
        recs = records(spark, tables_dir, table, dedup=False)
        parts.append(doc_ops.append_documents(recs, index, doc_type, _payload_columns(recs)))
    return _stored(spark, "map_documents", parts[0].unionByName(parts[1]))


# DuckDB statements over views named after the tables.  Binary values are
# upper-case hex and times epoch milliseconds.
SELECT_FIELDS_SQL = """
SELECT DISTINCT "partition", "offset", value.device_id AS device_id, value.os_type AS os_type,
       value.battery_pct AS battery, value.signal_dbm AS signal, value.credit AS credit,
       value.seen_date AS seen_date, epoch_ms(value.updated_at) AS updated_at
FROM device_records WHERE topic = 'devices_v2' AND value IS NOT NULL
"""

IGNORE_FIELDS_SQL = """
SELECT DISTINCT "partition", "offset", value.device_id AS device_id,
       value.owner_uid AS owner_uid, value.os_type AS os_type, value.active AS active,
       value.level AS level, value.battery_pct AS battery_pct, value.signal_dbm AS signal_dbm,
       value.temp_c AS temp_c, value.firmware AS firmware, value.credit AS credit,
       value.seen_date AS seen_date, value.seen_time_ms AS seen_time_ms,
       epoch_ms(value.updated_at) AS updated_at
FROM device_records WHERE topic = 'devices' AND value IS NOT NULL
"""

DROP_EMPTY_RECORDS_SQL = """
SELECT DISTINCT "partition", "offset" FROM device_records
WHERE topic = 'devices_v2' AND value IS NOT NULL
  AND (value.owner_uid IS NOT NULL OR value.active IS NOT NULL OR value.firmware IS NOT NULL)
"""

VALIDATE_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_payload'
            WHEN value.device_id IS NULL THEN 'null_key' END AS reason
FROM device_records
"""

ROUTE_TOPICS_SQL = """
SELECT r.route_id, r.sink, r.target, d.topic, d."partition", d."offset"
FROM (SELECT DISTINCT topic, "partition", "offset" FROM device_records) d
JOIN routes r ON r.source_topic = d.topic
"""

UNROUTED_TOPICS_SQL = """
WITH c AS (
  SELECT topic, "partition", "offset" FROM device_records
  UNION SELECT topic, "partition", "offset" FROM profile_updates
  UNION SELECT topic, "partition", "offset" FROM log_messages
  UNION SELECT topic, "partition", "offset" FROM avro_messages
)
SELECT topic, CAST(count(*) AS BIGINT) AS records FROM c
WHERE topic NOT IN (SELECT source_topic FROM routes) GROUP BY topic
"""

ROW_KEY_COORDINATES_SQL = """
SELECT DISTINCT "partition", "offset",
       hex(encode(topic || '|' || "partition" || '|' || "offset")) AS row_key
FROM device_records WHERE topic = 'devices_v2' AND value IS NOT NULL
"""

ROW_KEY_MESSAGE_SQL = """
SELECT DISTINCT "partition", "offset", printf('%016X', key) AS row_key
FROM profile_updates WHERE key IS NOT NULL
"""

ROW_KEY_FIELDS_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       hex(encode(value.os_type)) || '0A' || printf('%016X', value.device_id) AS row_key
FROM device_records
WHERE topic IN ('devices', 'devices_v2') AND value IS NOT NULL
  AND value.os_type IS NOT NULL AND value.device_id IS NOT NULL
"""

# Cell bytes of every non-null field of a device payload, as hex.
DEVICE_FIELD_CELLS_SQL = """
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM device_records
  WHERE topic = 'devices' AND value IS NOT NULL
), u AS (
  SELECT "partition", "offset", "timestamp", value.device_id AS device_id,
         CAST(round(value.credit * 100) AS BIGINT) AS credit_unscaled,
         unnest([
    {'q': 'device_id', 'v': printf('%016X', value.device_id)},
    {'q': 'owner_uid', 'v': hex(encode(value.owner_uid))},
    {'q': 'os_type', 'v': hex(encode(value.os_type))},
    {'q': 'active', 'v': CASE WHEN value.active THEN 'FF' WHEN NOT value.active THEN '00' END},
    {'q': 'level', 'v': printf('%02X', CAST(value.level AS INTEGER) & 255)},
    {'q': 'battery_pct', 'v': printf('%04X', CAST(value.battery_pct AS INTEGER) & 65535)},
    {'q': 'signal_dbm', 'v': hex(value.signal_dbm::BIT::BLOB)},
    {'q': 'temp_c', 'v': hex(value.temp_c::BIT::BLOB)},
    {'q': 'firmware', 'v': hex(encode(value.firmware))},
    {'q': 'credit', 'v': CASE WHEN value.credit IS NOT NULL THEN 'CREDIT' END},
    {'q': 'seen_date', 'v': printf('%08X', (value.seen_date - DATE '1970-01-01') & 4294967295)},
    {'q': 'seen_time_ms', 'v': printf('%08X', CAST(value.seen_time_ms AS BIGINT) & 4294967295)},
    {'q': 'updated_at', 'v': hex(encode(strftime(timezone('UTC', value.updated_at),
                                                 '%Y-%m-%dT%H:%M:%S.%gZ')))},
    {'q': 'blob', 'v': hex(value.blob)}
  ]) AS cell
  FROM r
), n AS (
  SELECT *, CASE
      WHEN credit_unscaled BETWEEN -128 AND 127 THEN 1
      WHEN credit_unscaled BETWEEN -32768 AND 32767 THEN 2
      WHEN credit_unscaled BETWEEN -8388608 AND 8388607 THEN 3
      WHEN credit_unscaled BETWEEN -2147483648 AND 2147483647 THEN 4
      WHEN credit_unscaled BETWEEN -549755813888 AND 549755813887 THEN 5
      WHEN credit_unscaled BETWEEN -140737488355328 AND 140737488355327 THEN 6
      WHEN credit_unscaled BETWEEN -36028797018963968 AND 36028797018963967 THEN 7
      ELSE 8 END AS credit_width
  FROM u
)
SELECT "partition", "offset", "timestamp", device_id, cell.q AS qualifier,
       CASE WHEN cell.v = 'CREDIT'
            THEN '00000002' || right(printf('%016X', credit_unscaled), 2 * credit_width)
            ELSE cell.v END AS value
FROM n WHERE cell.v IS NOT NULL
"""

ENCODE_CELLS_SQL = f'SELECT "partition", "offset", qualifier, value FROM ({DEVICE_FIELD_CELLS_SQL})'

CELL_SINK_SQL = f"""
SELECT 'device_state' AS "table", printf('%016X', device_id) AS row_key, 'd' AS family,
       qualifier, arg_max(value, ("timestamp", "partition", "offset")) AS value
FROM ({DEVICE_FIELD_CELLS_SQL}) WHERE device_id IS NOT NULL
GROUP BY device_id, qualifier
"""


def device_state_rows(spark: SparkSession, tables_dir: str, family: str = "d",
                      table: str = "device_state") -> DataFrame:
    """The latest device cells read back as one typed row per device.

    Cells are gathered per row key into a qualifier-to-bytes map (a hash
    aggregate of small lists) and each field decoded by its payload type.
    A field never written is null.
    """
    schema = rt.payload_schema(records(spark, tables_dir, DEVICE_TABLE, ("devices",)))
    cells = cell_sink(spark, tables_dir, family, table)
    per_row = cells.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("_cells"))
    return per_row.select(*[enc.decode_value(F.col("_cells")[f.name], f).alias(f.name)
                            for f in schema.fields])
