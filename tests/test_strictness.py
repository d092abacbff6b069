"""Malformed input and late deliveries; all rows here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickrelay.functions.json_text import parse_json
from clickrelay.operators.clicks import classify_clicks
from clickrelay.sinks import batch_log
from clickrelay.sources.field_spec import FieldSpec, apply_field_spec

GOOD = '{"uid":"u","event_time":"5","click_count":3.0}'


@pytest.mark.parametrize("text, whole", [
    ('{"a":1}', True), (' {"a":1} \n', True), ("[1,2]", True), ('"x"', True), ("3", True),
    ('{"a":1}{"b":2}', False), ('{"a":1} junk', False), ('{"a":1},{"b":2}', False), ('{"a":', False), ("", False), (None, False)])
def test_only_one_whole_json_value_parses(spark, text, whole):
    row = spark.createDataFrame([(text,)], "t string").select(parse_json(F.col("t")).isNotNull().alias("ok")).first()
    assert row.ok == whole


@pytest.mark.parametrize("text, reason", [
    (GOOD, None), (GOOD + GOOD, "bad_json"), (GOOD + " x", "bad_json"),
    (GOOD.replace("3.0", '"3"'), None), (GOOD.replace("3.0", '"3d"'), "bad_click_count"),
    (GOOD.replace("3.0", '"0x1p3"'), "bad_click_count"), (GOOD.replace('"5"', '"5\\n"'), "bad_event_time")])
def test_click_messages_are_read_strictly(spark, text, reason):
    rows = spark.createDataFrame([(0, 0, text)], "partition int, offset long, value string")
    assert classify_clicks(rows).first().reason == reason


def test_a_number_with_a_newline_is_no_number(spark):
    rows = spark.createDataFrame([("12",), ("12\n",)], "n string")
    assert [r.n for r in apply_field_spec(rows, [FieldSpec("n", "n", "Long")]).collect()] == [12, None]


def test_copies_count_once_in_any_later_batch(spark, tmp_path):
    def batch(*offsets):
        return spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")

    def first(df, n):
        return sorted(r.offset for r in batch_log.first_deliveries(df, f"{tmp_path}/seen", n).collect())

    far = 5_000_000
    assert first(batch(1, 1, 2, far), 0) == [1, 2, far]
    assert first(batch(2, 3), 1) == [3]
    assert first(batch(2, 3), 1) == [3]                       # the same batch again
    assert first(batch(1, far, far + 1), 2) == [far + 1]


def test_a_half_written_roll_up_is_passed_over(spark, tmp_path):
    log, root = f"{tmp_path}/log", tmp_path / "rollups"
    batch_log.write_batch(spark.createDataFrame([("a", 1)], "k string, n long"), log, 0)
    (root / "upto=0.interrupted").mkdir(parents=True)
    args = (log, str(root), ["k"], ["n"], "k string, n long")
    assert batch_log.roll_up(spark, *args) == 0
    assert [tuple(r) for r in batch_log.summed(spark, *args).collect()] == [("a", 1)]
