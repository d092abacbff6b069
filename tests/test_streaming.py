"""Streaming jobs: the drained result equals the batch job over the same table."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from clickrelay.plans import funnels
from clickrelay.sources.envelopes import ENVELOPE_COLUMNS, read_table
from clickrelay.streaming import funnels as stream_funnels
from clickrelay.streaming import indexers, replay
from tests.compare import as_bag, spark_rows


def same(a, b) -> bool:
    return as_bag(spark_rows(a)) == as_bag(spark_rows(b))


def test_replay_yields_one_batch_per_day_in_order(spark, sf001):
    out = replay.replay_source(spark, sf001)
    table = read_table(spark, sf001, "click_messages")
    assert out.count() == table.count()
    days = table.select(replay.day_index(F.col("timestamp"), "2025-06-02").alias("d"))
    want = {r["d"]: r["count"] for r in days.groupBy("d").count().collect()}
    got = {r["batch_id"]: r["count"] for r in out.groupBy("batch_id").count().collect()}
    assert got == want


def test_indexers(spark, sf001):
    docs = indexers.topic_to_index(spark, sf001)
    logs_tbl = read_table(spark, sf001, "log_messages").where(F.col("topic") == "app_logs")
    assert docs.count() == logs_tbl.select("partition", "offset").distinct().count()
    keyed = indexers.transform_and_index(spark, sf001)
    want = logs_tbl.where(F.col("key").isNotNull()).select(
        F.concat_ws("|", "topic", "partition", "offset").alias("id"),
        F.col("key").alias("key_col"), F.trim("value").alias("value_col")).distinct()
    assert same(keyed.select("id", "key_col", "value_col"), want)
    indexed = indexers.json_log_indexer(spark, sf001)
    for r in indexed.limit(50).collect():
        body = json.loads(r["source"])
        assert isinstance(body, dict) and body.get("level") == r["level"]


@pytest.mark.parametrize("files", [None, 1])
def test_streaming_funnel_equals_batch(spark, sf001, files):
    got = stream_funnels.streaming_funnel_status(spark, sf001, max_files_per_trigger=files)
    assert same(got, funnels.funnel_all_goals(spark, sf001))


def test_strict_routing_fails_on_unrouted_topics(spark, sf001):
    from clickrelay.plans import records
    with pytest.raises(ValueError, match="devices_debug"):
        records.route_topics(spark, sf001, strict=True)
