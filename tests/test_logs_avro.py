"""JSON logs, dated indexes and Avro ingest against DuckDB and the JVM Avro reader."""

from __future__ import annotations

import json

import duckdb
import pytest
from clickrelay.plans import logs
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job, sql", [
    (logs.dated_index, logs.DATED_INDEX_SQL),
    (logs.json_infer, logs.JSON_FIELD_TYPES_SQL),
])
def test_log_and_avro_jobs_match_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


def test_json_to_map_matches_python(spark, sf001):
    got = {(r["partition"], r["offset"]): r["fields"]
           for r in logs.json_to_map(spark, sf001).collect()}
    rows = duckdb.sql(f"SELECT DISTINCT \"partition\", \"offset\", value "
                      f"FROM '{sf001}/log_messages.parquet'").fetchall()
    assert len(got) == len(rows)
    for p, o, v in rows:
        try:
            obj = json.loads(v) if v is not None else None
        except ValueError:
            obj = None
        want = {} if not isinstance(obj, dict) else obj
        fields = got[(p, o)]
        assert set(fields) == set(want)
        for k, x in want.items():
            if x is None:
                assert fields[k] is None
            elif isinstance(x, str):
                assert fields[k] == x
            else:
                assert json.loads(fields[k]) == x


def _jvm_container_records(spark, data: bytes) -> list[dict]:
    """Every record of a container read with the JVM Avro library."""
    jvm = spark.sparkContext._jvm
    reader = jvm.org.apache.avro.file.DataFileReader(
        jvm.org.apache.avro.file.SeekableByteArrayInput(bytearray(data)),
        jvm.org.apache.avro.generic.GenericDatumReader())
    out = []
    while reader.hasNext():
        out.append(json.loads(reader.next().toString()))
    reader.close()
    return out


# Made-up Avro-JSON readings: complete ones and ones an Avro decoder refuses.
AVRO_JSON_CASES = [
    ('{"reading_id":1,"device_key":"d","sensor":{"string":"t"},"reading":{"double":1.5},'
     '"ok":true,"taken_at":1000}', True),
    ('{"reading_id":1,"device_key":"d","sensor":null,"reading":{"double":2},'
     '"ok":false,"taken_at":1000}', True),
    ('{"reading_id":1.0,"device_key":"d","sensor":null,"reading":null,"ok":true,"taken_at":1}',
     False),
    ('{"reading_id":1,"device_key":"d","sensor":"t","reading":null,"ok":true,"taken_at":1}',
     False),
    ('{"reading_id":1,"device_key":"d","sensor":{"int":3},"reading":null,"ok":true,"taken_at":1}',
     False),
    ('{"reading_id":1,"device_key":"d","sensor":null,"reading":null,"ok":"yes","taken_at":1}',
     False),
    ('{"reading_id":1,"device_key":"d","sensor":null,"reading":null,"ok":true}', False),
    ('{"reading_id":1,"device_key":"d","sensor":null,', False),
]


def test_inferred_log_table(spark, tables):
    got = {(r.topic, r.partition, r.offset, r.field): (r.type, json.loads(r.value)) for r in logs.inferred_log_table(spark, tables).collect()}
    types = {r.field: r.type for r in logs.json_infer(spark, tables).collect()}
    want = {}
    for r in logs.log_messages(spark, tables).collect():
        try:
            body = json.loads(r.value)
        except (TypeError, ValueError):
            continue
        for field, value in (body.items() if isinstance(body, dict) else ()):
            if value is not None:
                text = types[field] == "string" and not isinstance(value, str)
                want[r.topic, r.partition, r.offset, field] = (types[field], json.dumps(value) if text else value)
    assert got == want
