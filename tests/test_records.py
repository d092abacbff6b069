"""Sink-record jobs against DuckDB statements, plus the hand-derived byte layouts."""

from __future__ import annotations

import decimal
import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrelay.functions import cells as enc
from clickrelay.plans import records
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job, sql", [
    (records.select_fields, records.SELECT_FIELDS_SQL),
    (records.ignore_fields, records.IGNORE_FIELDS_SQL),
    (records.drop_empty_records, records.DROP_EMPTY_RECORDS_SQL),
    (records.validate_records, records.VALIDATE_RECORDS_SQL),
    (records.route_topics, records.ROUTE_TOPICS_SQL),
    (records.unrouted_topics, records.UNROUTED_TOPICS_SQL),
    (records.row_key_coordinates, records.ROW_KEY_COORDINATES_SQL),
    (records.row_key_message, records.ROW_KEY_MESSAGE_SQL),
    (records.row_key_fields, records.ROW_KEY_FIELDS_SQL),
    (records.encode_cells, records.ENCODE_CELLS_SQL),
    (records.cell_sink, records.CELL_SINK_SQL),
])
def test_record_jobs_match_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


# Hand-derived cell bytes: value, Spark type, expected hex (or text for times).
BYTE_CASES = [
    (True, T.BooleanType(), "FF"),
    (False, T.BooleanType(), "00"),
    (7, T.IntegerType(), "00000007"),
    (-1, T.IntegerType(), "FFFFFFFF"),
    (258, T.ShortType(), "0102"),
    (1, T.LongType(), "0000000000000001"),
    (-75, T.ByteType(), "B5"),
    (1.5, T.DoubleType(), "3FF8000000000000"),
    (-2.25, T.FloatType(), "C0100000"),
    (decimal.Decimal("12.34"), T.DecimalType(12, 2), "0000000204D2"),
    (decimal.Decimal("1.28"), T.DecimalType(12, 2), "000000020080"),
    (decimal.Decimal("-1.29"), T.DecimalType(12, 2), "00000002FF7F"),
    (decimal.Decimal("0.00"), T.DecimalType(12, 2), "0000000200"),
    (dt.date(1970, 1, 2), T.DateType(), "00000001"),
    ("u1", T.StringType(), "7531"),
    (bytes([1, 2]), T.BinaryType(), "0102"),
]


@pytest.mark.parametrize("value, dtype, want", BYTE_CASES)
def test_cell_byte_layouts(spark, value, dtype, want):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("v", dtype)]))
    got = df.select(F.hex(enc.encode_value(F.col("v"), df.schema["v"])).alias("h")).first()["h"]
    assert got == want


def test_time_and_timestamp_text(spark):
    tagged = T.StructField("t", T.IntegerType(), metadata={"logical": "time"})
    df = spark.createDataFrame([(3723004, dt.datetime(2024, 12, 30, 1, 2, 3, 456789))],
                               T.StructType([tagged, T.StructField("ts", T.TimestampType())]))
    row = df.select(enc.encode_value(F.col("t"), tagged).cast("string").alias("t"),
                    enc.encode_value(F.col("ts"), T.TimestampType()).cast("string").alias("ts")
                    ).first()
    assert row["t"] == "01:02:03.004+0000"
    assert row["ts"] == "2024-12-30T01:02:03.456Z"


def test_row_keys(spark):
    df = spark.createDataFrame([("t", 1, 42, "u1", 7)],
                               "topic string, p int, o long, s string, i int")
    coords = enc.row_key_coordinates(F.col("topic"), F.col("p"), F.col("o"))
    fields = enc.row_key_from_parts([(F.col("s"), T.StringType()), (F.col("i"), T.IntegerType())])
    row = df.select(coords.cast("string").alias("c"), F.hex(fields).alias("f")).first()
    assert row["c"] == "t|1|42"
    assert row["f"] == "75310A00000007"


def test_nested_fields_are_rejected_before_running():
    schema = T.StructType([T.StructField("a", T.ArrayType(T.IntegerType()))])
    with pytest.raises(enc.UnsupportedTypeError):
        enc.check_encodable(schema)
    with pytest.raises(enc.UnsupportedTypeError):
        enc.check_key_types(schema, ["a"])
