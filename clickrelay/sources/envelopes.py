"""Message envelopes: reading tables and topic streams, and deduplication.

An envelope is a message with its coordinates: ``topic, partition, offset,
timestamp`` (broker append time), then ``key`` and ``value``.  Delivery is
at-least-once, so one envelope can arrive several times as exact copies with the
same ``(topic, partition, offset)``.  Jobs count each coordinate once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COORDINATES = ("topic", "partition", "offset")
ENVELOPE_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")
ENVELOPE_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, "
                   "key string, value string")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = 64 << 30) -> DataFrame:
    """Read a Parquet file or folder of envelope files as a stream, some files per micro-batch.

    Without either limit a micro-batch takes all files that are there.

    A single file is addressed through a one-character glob, because the file
    stream source wants folders for plain paths.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if path.endswith(".parquet"):
        path = path[:-1] + "[t]"
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, brokers: str, topics: Sequence[str],
                 starting_offsets: str = "latest", group_id_prefix: str | None = None,
                 min_partitions: int | None = None) -> DataFrame:
    """Subscribe to topics on a broker cluster and return envelopes with text key and value.

    Needs the Kafka connector on the classpath.  ``starting_offsets`` is
    ``latest`` by default, as for a consumer group without committed offsets.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return as_text_envelopes(reader.load())


def as_text_envelopes(df: DataFrame) -> DataFrame:
    """Envelope columns with key and value as text, whatever their stored type."""
    return df.select("topic", "partition", "offset", "timestamp",
                     F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"))


def distinct_envelopes(df: DataFrame, keys: Sequence[str] = COORDINATES) -> DataFrame:
    """Each envelope once.

    Copies are equal in every column, so grouping on all columns of the
    projected frame is exact and lets Spark use a hash aggregate with a
    map-side partial step.  Project to the needed columns first so that the
    shuffle carries only them.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"envelope columns missing: {missing}")
    return df.distinct()


def topic_messages(df: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Envelopes whose topic is in ``topics`` (exact match)."""
    return df.where(F.col("topic").isin(list(topics)))


def message_columns(df: DataFrame, key_name: str = "key", value_name: str | None = "value",
                    value_only: bool = False) -> DataFrame:
    """Only a message's key and value, as text columns with caller-chosen names."""
    value_name = value_name or "value"
    value = F.col("value").cast("string").alias(value_name)
    if value_only:
        return df.select(value)
    return df.select(F.col("key").cast("string").alias(key_name), value)
