"""Hand-made cases for parsing, tokens, windows, upserts, policies and streams."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from clickrelay.functions.cells import encode_int
from clickrelay.functions.text import split_tokens
from clickrelay.operators import clicks as ops
from clickrelay.operators import routing as rt
from clickrelay.streaming import funnels as stream_funnels
from clickrelay.streaming.runner import RunFolders
from clickrelay.sources.envelopes import stream_table

T0 = 1_700_000_000_000  # an epoch-ms instant on a 150-second boundary


def click(uid, second, count):
    return '{"uid": "%s", "event_time": "%d", "os_type": "Android", "click_count": %s}' % (
        uid, T0 + second * 1000, count)


# Made-up click messages in the shapes producers send, good and bad.
PARSE_CASES = [
    ('{"uid":"a","event_time":"1","click_count":3}', None, 3),
    ('{"uid":"a","event_time":"1","click_count":3.0}', None, 3),
    ('{"uid":"a","event_time":"1","click_count":"3"}', None, 3),
    ('{"uid":"a","event_time":1,"click_count":3.9}', None, 3),
    ('{"uid":"a","event_time":"1","click_count":-3.9}', None, -3),
    ('{"uid":"a","event_time":"1","click_count":"x"}', "bad_click_count", None),
    ('{"uid":"a","event_time":"1","click_count":null}', "bad_click_count", None),
    ('{"uid":"a","event_time":"1"}', "bad_click_count", None),
    ('{"uid":"a","event_time":"1","click_count":true}', "bad_click_count", None),
    ('{"uid":"a","event_time":"1","click_count":3e10}', "bad_click_count", None),
    ('{"uid":"a","event_time":"1.5","click_count":1}', "bad_event_time", None),
    ('{"uid":"a","event_time":1.5,"click_count":1}', "bad_event_time", None),
    ('{"uid":"a","event_time":5.0,"click_count":1}', "bad_event_time", None),
    ('{"uid":"a","event_time":-5,"click_count":1}', None, 1),
    ('{"uid":"a","event_time":99999999999999999999,"click_count":1}', "bad_event_time", None),
    ('{"uid":"a","event_time":"-5","click_count":1}', "bad_event_time", None),
    ('{"uid":"a","click_count":1}', "bad_event_time", None),
    ('{"uid":"","event_time":"1","click_count":1}', "missing_uid", None),
    ('{"uid":7,"event_time":"1","click_count":1}', "missing_uid", None),
    ('{"event_time":"1","click_count":1}', "missing_uid", None),
    ("[1, 2]", "not_object", None),
    ("null", "not_object", None),
    ('"text"', "not_object", None),
    ('{"uid":"a",', "bad_json", None),
    ("", "bad_json", None),
    (None, "null_value", None),
]


@pytest.mark.parametrize("value, reason, count", PARSE_CASES)
def test_click_parse_cases(spark, value, reason, count):
    df = spark.createDataFrame([(0, 1, value)], "partition int, offset long, value string")
    row = ops.classify_clicks(df).first()
    assert row["reason"] == reason
    if reason is None:
        assert row["click_count"] == count


def test_parse_fails_by_default_on_a_bad_message(spark):
    df = spark.createDataFrame([(0, 1, "{")], "partition int, offset long, value string")
    with pytest.raises(Exception, match="bad click message"):
        ops.parse_clicks(df).collect()
    valid, rejects = ops.parse_clicks(df, on_error="split")
    assert valid.count() == 0 and rejects.first()["reason"] == "bad_json"


def _clicks(spark, rows):
    msgs = spark.createDataFrame([(0, i, click(u, s, c)) for i, (u, s, c) in enumerate(rows)],
                                 "partition int, offset long, value string")
    return ops.parse_clicks(msgs, on_error="drop")


# Made-up clicks: (uid, second, count).
HAND_CLICKS = [("a", 0, 3), ("a", 4, 7), ("b", 4, 0), ("a", 5, 2), ("a", 150, 1)]


def test_tumbling_and_latest_window(spark):
    totals = {(r["uid"], int(r["window_start"].timestamp()) * 1000 - T0): r["clicks"]
              for r in ops.windowed_clicks(_clicks(spark, HAND_CLICKS)).collect()}
    assert totals == {("a", 0): 10, ("a", 5000): 2, ("a", 150000): 1, ("b", 0): 0}
    cells = ops.click_stat_cells(ops.latest_window_totals(
        ops.windowed_clicks(_clicks(spark, HAND_CLICKS))))
    got = {r["uid"]: r["value"].hex().upper() for r in cells.collect()}
    assert got == {"a": "00000001", "b": "00000000"}


def test_sliding_windows_each_click_in_fifteen(spark):
    rows = ops.sliding_clicks(_clicks(spark, HAND_CLICKS)).collect()
    a = {int(r["window_start"].timestamp() * 1000) - T0: r["clicks"] for r in rows
         if r["uid"] == "a"}
    assert all(a[s * 1000] == 12 for s in range(-140, 1, 10))
    assert all(a[s * 1000] == 1 for s in range(10, 151, 10))
    assert len(a) == 30
    assert sum(1 for r in rows if r["uid"] == "b") == 15


def test_total_out_of_int_range_fails(spark):
    latest = spark.createDataFrame([("u", dt.datetime(2024, 1, 1), 2 ** 31)],
                                   "uid string, window_start timestamp, total long")
    with pytest.raises(Exception, match="out of int range"):
        ops.click_stat_cells(latest).collect()
    assert spark.range(1).select(F.hex(encode_int(F.lit(-1)))).first()[0] == "FFFFFFFF"


@pytest.mark.parametrize("text, tokens", [
    ("a  b  ", ["a", "", "b"]), (" a", ["", "a"]), ("", [""]), ("  ", []),
    ("a\nb", ["a\nb"]), ("a\tb c", ["a\tb", "c"]), ("a \n", ["a", "\n"]), (None, None),
])
def test_tokens(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "value string")
    assert df.select(split_tokens(F.col("value")).alias("t")).first()["t"] == tokens


def test_selection_is_in_schema_order_and_strict(spark):
    df = spark.createDataFrame([(0, 1, (1, "a", 2))],
                               "partition int, offset long, value struct<a:int,b:string,c:int>")
    out = rt.select_fields(df, ["c", "a"], {"c": "z"})
    assert out.columns == ["partition", "offset", "a", "z"]
    with pytest.raises(rt.SchemaError):
        rt.select_fields(df, ["a", "missing"])
    assert rt.select_fields(df, ["a", "missing"], strict=False).columns[-1] == "a"
    assert rt.ignore_fields(df, ["b", "absent"]).columns == ["partition", "offset", "a", "c"]


def test_late_view_changes_status_in_a_later_batch(spark):
    # Made-up page views in three arrival files; the last holds a late, earlier view.
    folder = tempfile.mkdtemp(prefix="views-")
    batches = [
        [(1, "s1", 100, "/cart")],
        [(2, "s1", 300, "/checkout/confirm"), (3, "s2", 50, "/cart")],
        [(4, "s1", 200, "/checkout")],
    ]
    schema = "view_id long, sessionid string, timestamp long, pageurl string"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/in/{i}")
    stream = stream_table(spark, f"{folder}/in/*", spark.createDataFrame([], schema).schema,
                          max_files_per_trigger=1)
    goals = [("buy", ["/cart", "/checkout", "/checkout/confirm"])]
    got = {r["sessionid"]: r["status"] for r in stream_funnels.run_funnel_stream(
        spark, stream, goals, RunFolders(f"{folder}/run")).collect()}
    assert got == {"s1": 2, "s2": 1}


def test_published_messages_parse_back(spark, sf0001, tmp_path):
    from clickrelay.plans import clicks as click_jobs
    from clickrelay.sinks.topics import publish_to_files
    published = click_jobs.topic_publish(spark, sf0001)
    publish_to_files(published, str(tmp_path / "topic"), partitions=3)
    landed = spark.read.parquet(str(tmp_path / "topic"))
    assert landed.count() == published.count()
    assert landed.select("partition", "offset").distinct().count() == landed.count()
    back = ops.parse_clicks(landed.select("partition", "offset", "value"), on_error="split")
    assert back[1].count() == 0
    events = click_jobs.parse_clicks(spark, sf0001).drop("partition", "offset")
    assert back[0].drop("partition", "offset").exceptAll(events).count() == 0


def test_offsets_of_a_topic_partition_run_on_over_many_parts(spark, tmp_path):
    from clickrelay.sinks.topics import publish_to_files
    # Made-up messages of one topic partition, too many for one part.
    messages = spark.range(4000).select(F.lit(0).alias("src_partition"), F.col("id").alias("src_offset"), F.lit("t").alias("topic"),
                                        F.lit(None).cast("string").alias("key"), F.col("id").cast("string").alias("value")).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        published = publish_to_files(messages, str(tmp_path / "topic"), partitions=1)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert published.exceptAll(messages).count() == 0 and published.count() == 4000
    landed = spark.read.parquet(str(tmp_path / "topic"))
    assert len(landed.inputFiles()) > 1
    assert landed.where("partition != 0 or offset != cast(value as bigint)").count() == 0


def test_hot_keys_and_many_copies_keep_exact_totals(spark):
    # Made-up skewed input: one envelope delivered 300 times, and one user whose
    # clicks fill a single window with a third of all rows.
    rows = [(0, 0, click("hot", 1, 2))] * 300
    rows += [(1, i, click("busy", 2, 1)) for i in range(400)]
    rows += [(2, i, click(f"u{i % 50}", i % 600, 3)) for i in range(500)]
    msgs = spark.createDataFrame(rows, "partition int, offset long, value string").repartition(8)
    parsed = ops.parse_clicks(msgs, on_error="drop")
    got = {(r["uid"], int(r["window_start"].timestamp() * 1000) - T0): r["clicks"]
           for r in ops.distinct_window_totals(parsed).collect()}
    want: dict = {}
    for p, o, v in set(rows):
        m = json.loads(v)
        key = (m["uid"], (int(m["event_time"]) - T0) // 5000 * 5000)
        want[key] = want.get(key, 0) + int(float(m["click_count"]))
    assert got == want
    assert got[("hot", 0)] == 2 and got[("busy", 0)] == 400


def test_latest_rollups_keep_the_last_write(spark, tmp_path):
    from clickrelay.sinks import batch_log
    log, root = str(tmp_path / "log"), str(tmp_path / "rollups")
    schema = "k string, v int"
    batch_log.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), log, 0)
    batch_log.write_batch(spark.createDataFrame([("a", 2)], schema), log, 1)
    assert batch_log.roll_up_latest(spark, log, root, ["k"], schema) == 1
    batch_log.write_batch(spark.createDataFrame([("b", 3)], schema), log, 2)
    batch_log.write_batch(spark.createDataFrame([("b", 4)], schema), log, 2)  # a replay
    got = {r["k"]: r["v"] for r in batch_log.latest_rolled(spark, log, root, ["k"], schema)
           .collect()}
    assert got == {"a": 2, "b": 4}
    assert batch_log.roll_up(spark, log, str(tmp_path / "sums"), ["k"], ["v"], schema) == 2
    sums = {r["k"]: r["v"] for r in batch_log.summed(spark, log, str(tmp_path / "sums"), ["k"],
                                                      ["v"], schema).collect()}
    assert sums == {"a": 3, "b": 5}


def test_strict_validation_and_missing_spec_sources(spark, sf001):
    from clickrelay.plans import records
    from clickrelay.sources.field_spec import FieldSpec, apply_field_spec
    with pytest.raises(Exception, match="invalid record"):
        records.validate_records(spark, sf001, strict=True).collect()
    views = spark.createDataFrame([("s", 1)], "sessionid string, timestamp long")
    with pytest.raises(ValueError, match="missing"):
        apply_field_spec(views, [FieldSpec("pageurl", "pageurl", "String")])
    recs = spark.createDataFrame([(0, 1, (None,))], "partition int, offset long, "
                                                    "value struct<other:long>")
    with pytest.raises(rt.SchemaError):
        rt.validate_records(recs, ("device_id",), ("device_id",))


def read_rows(spark, tables_dir):
    from clickrelay.sources.envelopes import read_table
    return read_table(spark, tables_dir, "text_messages").count()
