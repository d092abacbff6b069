"""The topic indexer as a lasting service: messages of several topics become search documents.

Each message is one document with its key and value as text.  The service reads a
broker cluster, or folders of envelope files, and writes to any document store until
it is stopped; started again on the same work folder, it goes on where it was.

Settings come from a JSON file, from arguments, or both (arguments win)::

    python -m clickrelay.streaming.topic_indexer --settings indexer.json --topics user_events,words \
        --brokers host:9092 --work /shared/indexer --store-path /data/documents --store-format parquet

A search cluster is named by its connector's format and options instead of a path::

    {"brokers": "host:9092", "work": "/shared/indexer", "store_format": "<connector>",
     "store_options": {"<address option>": "host", "<id option>": "id"}}
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from dataclasses import dataclass, field, fields, replace
from functools import reduce
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickrelay.session import build_session, new_run_dir
from clickrelay.sinks.batch_log import is_complete
from clickrelay.sinks.documents import DocumentStore
from clickrelay.sources.envelopes import ENVELOPE_SCHEMA, as_text_envelopes, kafka_stream, stream_table, topic_messages
from clickrelay.streaming.indexers import message_documents
from clickrelay.streaming.messages import table_stream
from clickrelay.streaming.runner import RunFolders, query_name, start_foreach_batch, stop_between_batches

MESSAGE_COLUMNS = "doc_type string, id string, key_col string, value_col string"
MESSAGE_TABLES = ("click_messages", "text_messages", "log_messages")


@dataclass(frozen=True)
class IndexerSettings:
    """What to index, where to, and how often.

    ``starting_offsets`` counts on the first start only: ``earliest``, or ``latest``
    for messages that arrive from then on.  Messages come from ``brokers``, or from
    the Parquet folders ``sources`` of envelopes.
    """

    work: str = ""
    topics: tuple[str, ...] = ("user_events",)
    index: str = "apps0814"
    doc_type: str = "blog"
    interval: str = "5 seconds"
    starting_offsets: str = "latest"
    brokers: str | None = None
    sources: tuple[str, ...] = ()
    store_path: str | None = None
    store_format: str = "parquet"
    store_options: dict[str, str] = field(default_factory=dict)
    timeout_s: float | None = None

    def __post_init__(self) -> None:
        if self.starting_offsets not in ("earliest", "latest"):
            raise ValueError(f"starting_offsets must be earliest or latest, not {self.starting_offsets!r}")
        if not self.topics:
            raise ValueError("no topics to index")

    @classmethod
    def from_json(cls, text: str) -> IndexerSettings:
        """Settings from the text of a JSON object; unknown names are errors."""
        values = json.loads(text)
        unknown = set(values) - {f.name for f in fields(cls)}
        if unknown:
            raise ValueError(f"unknown settings: {sorted(unknown)}")
        return cls(**{name: tuple(value) if isinstance(value, list) else value for name, value in values.items()})

    def store(self, spark: SparkSession) -> DocumentStore:
        return DocumentStore(spark, self.store_path, file_format=self.store_format, options=self.store_options, columns=MESSAGE_COLUMNS)


def message_stream(spark: SparkSession, settings: IndexerSettings) -> DataFrame:
    """The settings' messages as a stream of envelopes."""
    if settings.brokers:
        return kafka_stream(spark, settings.brokers, settings.topics, settings.starting_offsets)
    if not settings.sources:
        raise ValueError("name the brokers or the source folders")
    return joined_streams([stream_table(spark, path, ENVELOPE_SCHEMA) for path in settings.sources])


def joined_streams(streams: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, map(as_text_envelopes, streams))


def _from_first_start(stream: DataFrame, settings: IndexerSettings, folders: RunFolders) -> DataFrame:
    """Of envelope files, the messages appended after the service's first start, which is noted in the work folder."""
    if settings.brokers or settings.starting_offsets == "earliest":
        return stream
    spark, note = stream.sparkSession, folders.table("first_start")
    if not is_complete(spark, note):
        spark.range(1).select(F.current_timestamp().alias("at")).write.mode("append").parquet(note)
    return stream.where(F.col("timestamp") >= F.lit(spark.read.parquet(note).agg(F.min("at")).first()[0]))


def start_indexer(stream: DataFrame, settings: IndexerSettings, trigger: dict | None = None) -> StreamingQuery:
    """Start indexing ``stream``, every ``interval`` unless ``trigger`` says otherwise."""
    folders = RunFolders(settings.work)
    store = settings.store(stream.sparkSession)
    messages = topic_messages(_from_first_start(stream, settings, folders), settings.topics)
    docs = message_documents(messages, settings.index, settings.doc_type)
    checkpoint = folders.checkpoint("indexer")
    writer = query_name("indexer", checkpoint)
    return start_foreach_batch(docs, "topic_indexer", checkpoint, lambda batch, batch_id: store.write(batch, batch_id, writer),
                               trigger or {"processingTime": settings.interval})


def topic_indexer_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three topics indexed from their earliest messages; returns what the document store holds."""
    work = new_run_dir(spark, "topic_indexer_service")
    settings = IndexerSettings(work, ("user_events", "words", "app_logs"), starting_offsets="earliest", store_path=f"{work}/store")
    stream = joined_streams([table_stream(spark, tables_dir, table) for table in MESSAGE_TABLES])
    start_indexer(stream, settings, {"availableNow": True}).awaitTermination()
    return settings.store(spark).read()


def read_settings(spark: SparkSession, argv: Sequence[str] | None = None) -> IndexerSettings:
    """Settings from the command line and the file it names, which Spark reads, so it may be on shared storage."""
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--settings", help="JSON file of settings")
    for name in ("work", "index", "doc_type", "interval", "starting_offsets", "brokers", "store_path", "store_format"):
        parser.add_argument("--" + name.replace("_", "-"))
    parser.add_argument("--topics", help="names, separated by commas")
    parser.add_argument("--sources", help="folders of envelope files, separated by commas")
    parser.add_argument("--timeout-s", type=float, help="stop after so many seconds")
    given = {name: value for name, value in vars(parser.parse_args(argv)).items() if value is not None}
    path = given.pop("settings", None)
    settings = IndexerSettings.from_json(spark.read.text(path, wholetext=True).first()[0]) if path else IndexerSettings()
    lists = {name: tuple(part.strip() for part in given.pop(name).split(",") if part.strip()) for name in ("topics", "sources") if name in given}
    settings = replace(settings, **given, **lists)
    if not settings.work:
        raise ValueError("name a work folder for checkpoints")
    return settings


def main(argv: Sequence[str] | None = None) -> None:
    """Index until stopped, or until the timeout."""
    spark = build_session("topic-indexer")
    settings = read_settings(spark, argv)
    query = start_indexer(message_stream(spark, settings), settings)
    if settings.timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(settings.timeout_s):
        stop_between_batches(query, monotonic() + settings.timeout_s)


if __name__ == "__main__":
    main()
