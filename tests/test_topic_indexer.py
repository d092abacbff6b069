"""The topic indexer as a service: settings, messages that come later, stop and resume, stores of other formats."""

from __future__ import annotations

import json

import pytest

from clickrelay.sources.envelopes import ENVELOPE_SCHEMA
from clickrelay.streaming.topic_indexer import IndexerSettings, message_stream, read_settings, start_indexer, topic_indexer_service
from clickrelay.sources.envelopes import read_table


def envelopes(spark, rows):
    """Made-up messages ``(topic, offset, key, value)``."""
    return spark.createDataFrame([(t, 0, o, None, k, v) for t, o, k, v in rows], ENVELOPE_SCHEMA).selectExpr(
        "topic", "partition", "offset", "current_timestamp() AS timestamp", "key", "value")


def test_every_message_of_three_topics(spark, tables):
    got = {r.id: (r["index"], r.doc_type, r.key_col, r.value_col) for r in topic_indexer_service(spark, tables).collect()}
    want = {}
    for table, topic in (("click_messages", "user_events"), ("text_messages", "words"), ("log_messages", "app_logs")):
        for r in read_table(spark, tables, table).where(f"topic = '{topic}'").select("topic", "partition", "offset", "key", "value").collect():
            want[f"{r.topic}|{r.partition}|{r.offset}"] = ("apps0814", "blog", r.key, r.value)
    assert got == want


@pytest.mark.parametrize("store_format", ["json", "orc"])
def test_runs_on_stops_and_resumes(spark, tmp_path, store_format):
    source = str(tmp_path / "source")
    settings = IndexerSettings(str(tmp_path / "work"), ("a", "b"), "idx", "kind", "1 second", "earliest", sources=(source,),
                               store_path=str(tmp_path / "store"), store_format=store_format)

    def held():
        return sorted((r.id, r.key_col, r.value_col) for r in settings.store(spark).read().collect())

    envelopes(spark, [("a", 1, None, "one"), ("b", 1, "k", ""), ("c", 1, None, "other topic"), ("a", 1, None, "one")]).write.parquet(source)
    query = start_indexer(message_stream(spark, settings), settings)
    query.processAllAvailable()
    assert held() == [("a|0|1", None, "one"), ("b|0|1", "k", "")]
    envelopes(spark, [("a", 2, None, None)]).write.mode("append").parquet(source)
    query.processAllAvailable()
    assert len(held()) == 3
    query.stop()
    envelopes(spark, [("b", 2, None, "{bad json"), ("a", 1, None, "one")]).write.mode("append").parquet(source)
    query = start_indexer(message_stream(spark, settings), settings)
    query.processAllAvailable()
    query.stop()
    assert held() == [("a|0|1", None, "one"), ("a|0|2", None, None), ("b|0|1", "k", ""), ("b|0|2", None, "{bad json")]


def test_latest_starts_with_new_messages(spark, tmp_path):
    source = str(tmp_path / "source")
    settings = IndexerSettings(str(tmp_path / "work"), ("a",), sources=(source,), store_path=str(tmp_path / "store"))
    envelopes(spark, [("a", 1, None, "old")]).write.parquet(source)
    for offset in (2, 3):
        query = start_indexer(message_stream(spark, settings), settings, {"availableNow": True})
        query.awaitTermination()
        envelopes(spark, [("a", offset, None, "new")]).write.mode("append").parquet(source)
    start_indexer(message_stream(spark, settings), settings, {"availableNow": True}).awaitTermination()
    assert sorted(r.id for r in settings.store(spark).read().collect()) == ["a|0|2", "a|0|3"]


def test_settings_from_file_and_arguments(spark, tmp_path):
    file = tmp_path / "indexer.json"
    file.write_text(json.dumps({"topics": ["x"], "work": "/w", "store_options": {"id": "id"}, "interval": "10 seconds"}))
    got = read_settings(spark, ["--settings", str(file), "--topics", "a, b", "--timeout-s", "5"])
    assert got == IndexerSettings("/w", ("a", "b"), interval="10 seconds", store_options={"id": "id"}, timeout_s=5.0)
    assert (got.index, got.doc_type, got.starting_offsets) == ("apps0814", "blog", "latest")
    with pytest.raises(ValueError, match="unknown settings"):
        IndexerSettings.from_json('{"topic": "a"}')
    with pytest.raises(ValueError, match="work folder"):
        read_settings(spark, [])
