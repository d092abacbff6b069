"""Publishing messages: to a broker topic, or to envelope files.

A message frame has ``topic, key, value`` text columns.  On a broker cluster
the Kafka writer assigns partitions and offsets (it needs the connector on the
classpath).  Without one, messages are written as envelope files: the offset
is the message's position within its partition in a stable order, so a
rewrite of the same input gives the same envelopes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrelay.session import new_run_dir


def publish_to_topic(messages: DataFrame, brokers: str) -> None:
    """Write ``topic, key, value`` rows to a broker cluster."""
    (messages.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", brokers).save())


def publish_to_files(messages: DataFrame, path: str, partitions: int = 8,
                     order: tuple[str, ...] = ("src_partition", "src_offset"),
                     mode: str = "errorifexists") -> DataFrame:
    """Write messages as envelope files partitioned by topic; returns the messages.

    Messages are dealt into ``partitions`` topic partitions by hash (of the key, or
    of ``order`` for keyless messages); the offset is the row's position in its
    partition by ``order``.  The sorted messages are written to the shared work folder
    in parts, so that a topic partition of any size spreads over tasks: a row's offset
    is its place in its part plus the rows of the parts before.
    An existing folder is an error unless the caller passes another ``mode``.
    """
    spark, work = messages.sparkSession, new_run_dir(messages.sparkSession, "published")
    spread = F.coalesce(F.col("key"), F.concat_ws("|", *[F.col(c).cast("string") for c in order]))
    placed = messages.withColumn("_to", F.pmod(F.hash(spread), F.lit(partitions)))
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    (placed.repartitionByRange("_to", *order).sortWithinPartitions("_to", *order)
     .withColumn("_part", F.spark_partition_id()).withColumn("_row", row_in_task).write.parquet(work))
    placed = spark.read.parquet(work)

    parts = placed.groupBy("_to", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("_to").orderBy("_part")) - F.col("_rows")
    shifts = parts.select("_to", "_part", (before - F.col("_first")).alias("_shift"))
    envelopes = placed.join(F.broadcast(shifts), ["_to", "_part"]).select(
        "topic", F.col("_to").alias("partition"), (F.col("_row") + F.col("_shift")).alias("offset"),
        F.current_timestamp().alias("timestamp"), "key", "value")
    envelopes.write.mode(mode).partitionBy("topic").parquet(path)
    return placed.select(*messages.columns)
