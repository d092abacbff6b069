"""Streaming indexers: topic messages and free-form JSON logs to search documents.

The topic indexer appends each message as a document holding its key and
value, after an optional user transform; ids are the envelope coordinates, so
a replayed batch rewrites the same documents.  The JSON log indexer infers
each micro-batch's schema, indexes JSON objects and sends everything else to
a reject output, without failing on drifting field types.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrelay.functions.json_text import parse_json
from clickrelay.operators.documents import JSON_OPTIONS, coordinate_id
from clickrelay.session import new_run_dir
from clickrelay.sinks import batch_log
from clickrelay.streaming.messages import table_stream
from clickrelay.streaming.runner import RunFolders, run_until_drained, start_foreach_batch

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]


def identity(df: DataFrame) -> DataFrame:
    return df


def trimmed_keyed_messages(df: DataFrame) -> DataFrame:
    """Keep messages with a key, with leading and trailing spaces cut from the value."""
    return df.where(F.col("key").isNotNull()).withColumn("value", F.trim(F.col("value")))


def message_documents(messages: DataFrame, index: str = "aaa", doc_type: str = "blog",
                      key_col: str = "key_col", value_col: str = "value_col") -> DataFrame:
    """One document per message: key and value text and their JSON body."""
    key = F.col("key").cast("string").alias(key_col)
    value = F.col("value").cast("string").alias(value_col)
    return messages.select(
        F.lit(index).alias("index"), F.lit(doc_type).alias("doc_type"),
        coordinate_id().alias("id"), key, value,
        F.to_json(F.struct(key, value), JSON_OPTIONS).alias("source"))


def index_topic(spark: SparkSession, stream: DataFrame, folders: RunFolders,
                transform: Transform = identity, **names) -> DataFrame:
    """Run the indexer over ``stream`` and return the indexed documents.

    Every delivery is written; copies have the same id and body and are one document on read.
    """
    docs = message_documents(transform(stream), **names)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_log.write_batch(batch, folders.table("documents"), batch_id)

    run_until_drained(docs, "topic_to_index", folders.checkpoint("index"), handle)
    return batch_log.read_log(spark, folders.table("documents"), docs.schema).drop("batch_id").distinct()


def topic_to_index(spark: SparkSession, tables_dir: str, transform: Transform = identity,
                   topic: str = "app_logs") -> DataFrame:
    """Messages of the log topic appended as documents with key and value columns."""
    folders = RunFolders(new_run_dir(spark, "topic_to_index"))
    stream = table_stream(spark, tables_dir, "log_messages").where(F.col("topic") == topic)
    return index_topic(spark, stream, folders, transform)


def transform_and_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic indexer with a transform that keeps keyed messages, values trimmed."""
    docs = topic_to_index(spark, tables_dir, trimmed_keyed_messages)
    return docs.select("index", "doc_type", "id", "key_col", "value_col")


def json_log_handler(folders: RunFolders, index: str = "logs", doc_type: str = "logs"):
    """foreachBatch handler: infer the batch schema, index objects, reject the rest.

    Each message is parsed once; the parsed form passes through a one-row
    ``inline`` so the object filters below cannot pull the parse into
    themselves (see ``clickrelay.operators.clicks.classify_clicks``).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        j = parse_json(F.col("value"))
        parsed = batch.select("topic", "partition", "offset", F.inline(F.array(F.struct(
            F.col("value"), j.alias("_j"),
            F.coalesce(F.col("value").rlike(r"^[ \t\r\n]*\{") & j.isNotNull(),
                       F.lit(False)).alias("_object")))))
        parsed.persist()
        try:
            objects = parsed.where(F.col("_object"))
            schema = objects.select(F.schema_of_variant_agg("_j")).first()[0] or "OBJECT<>"
            log.info("batch %d inferred schema %s", batch_id, schema)
            schemas = batch.sparkSession.createDataFrame([(schema,)], "schema string")
            batch_log.write_batch(schemas, folders.table("schemas"), batch_id)
            docs = objects.select(
                F.lit(index).alias("index"), F.lit(doc_type).alias("doc_type"),
                coordinate_id().alias("id"),
                F.try_variant_get("_j", "$.level", "string").alias("level"),
                F.try_variant_get("_j", "$.service", "string").alias("service"),
                F.col("value").alias("source"))
            batch_log.write_batch(docs, folders.table("documents"), batch_id)
            rejects = parsed.where(~F.col("_object"))
            batch_log.write_batch(rejects.select("topic", "partition", "offset", "value"),
                                  folders.table("rejects"), batch_id)
        finally:
            parsed.unpersist()
    return handle


def start_json_log_indexer(stream: DataFrame, folders: RunFolders, interval: str = "10 seconds"):
    """Start the indexer as a continuous query on a fixed trigger interval."""
    return start_foreach_batch(stream, "json_log_indexer",
                               folders.checkpoint("index"), json_log_handler(folders),
                               {"processingTime": interval})


def indexed_documents(spark: SparkSession, folders: RunFolders) -> DataFrame:
    fields = ("index", "doc_type", "id", "level", "service", "source")
    log = batch_log.read_log(spark, folders.table("documents"), ", ".join(f"{f} string" for f in fields))
    return log.select(*fields).distinct()          # copies of a message are one document


def json_log_indexer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-form JSON logs indexed with per-batch inferred schemas.

    The table is drained with ``availableNow``; ``start_json_log_indexer`` runs
    the same query continuously on a 10-second trigger.  Returns the documents.
    """
    folders = RunFolders(new_run_dir(spark, "json_log_indexer"))
    stream = table_stream(spark, tables_dir, "log_messages")
    run_until_drained(stream, "json_log_indexer", folders.checkpoint("index"),
                      json_log_handler(folders))
    return indexed_documents(spark, folders)
