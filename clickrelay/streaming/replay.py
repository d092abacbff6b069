"""Replay a queue of static datasets as a stream, one micro-batch per dataset.

Each queued dataset is written to its own folder under the queue, then the
stream is run with ``availableNow``, which turns exactly the new files into
one micro-batch.  Datasets are never merged or split, batches follow queue
order, and the checkpoint carries over between datasets, so the consumer is
an ordinary resumable streaming query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrelay.functions.times import utc_date
from clickrelay.session import new_run_dir
from clickrelay.sinks import batch_log
from clickrelay.sources.envelopes import ENVELOPE_COLUMNS, read_table, stream_table
from clickrelay.streaming.runner import RunFolders, run_until_drained

LABEL = "batch_id"


class ReplayQueue:
    """Queue folder plus the checkpointed stream that drains it."""

    def __init__(self, spark: SparkSession, folders: RunFolders, schema) -> None:
        self.spark = spark
        self.folders = folders
        self.schema = schema
        self.pushed = 0

    @property
    def queue_dir(self) -> str:
        return self.folders.table("queue")

    def push(self, dataset: DataFrame) -> None:
        """Add one dataset at the end of the queue."""
        dataset.write.mode("errorifexists").parquet(f"{self.queue_dir}/entry={self.pushed:09d}")
        self.pushed += 1

    def drain(self, handler: Callable[[DataFrame, int], None], name: str = "replay") -> None:
        """Run the stream over everything queued so far (one batch per new dataset)."""
        stream = stream_table(self.spark, self.queue_dir, self.schema, max_bytes_per_trigger=None).drop("entry")
        run_until_drained(stream, name, self.folders.checkpoint(name), handler)

    def replay(self, datasets: Iterable[DataFrame],
               handler: Callable[[DataFrame, int], None], name: str = "replay") -> int:
        """Push and drain the datasets one at a time; returns how many were replayed."""
        n = 0
        for ds in datasets:
            self.push(ds)
            self.drain(handler, name)
            n += 1
        return n


def day_index(ts, origin: str) -> F.Column:
    """Whole UTC days from ``origin`` (a date text) to instant ``ts``."""
    return F.datediff(utc_date(ts), F.lit(origin).cast("date")).cast("long")


def replay_source(spark: SparkSession, tables_dir: str, origin: str = "2025-06-02") -> DataFrame:
    """Click envelopes replayed as one micro-batch per UTC day, in day order.

    Rows are kept as they occur (copies included).  ``batch_id`` is the day
    number counted from ``origin``.  The table is staged once by day, so each
    queued day reads only its own files.
    """
    folders = RunFolders(new_run_dir(spark, "replay_source"))
    source = read_table(spark, tables_dir, "click_messages").select(*ENVELOPE_COLUMNS)
    staged_dir = folders.table("staged")
    source.withColumn(LABEL, day_index(F.col("timestamp"), origin)).write \
        .partitionBy(LABEL).parquet(staged_dir)
    staged = spark.read.parquet(staged_dir)
    days = [r[LABEL] for r in staged.select(LABEL).distinct().orderBy(LABEL).collect()]
    queue = ReplayQueue(spark, folders, staged.schema)
    out = folders.table("batches")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_log.write_batch(batch.withColumnRenamed(LABEL, "day"), out, batch_id)

    queue.replay((staged.where(F.col(LABEL) == d).select(*ENVELOPE_COLUMNS, LABEL)
                  for d in days), handle, "replay_source")
    return spark.read.parquet(out).select(
        F.col("day").cast("long").alias("batch_id"), *ENVELOPE_COLUMNS)


def stream_batches(spark: SparkSession, out: str) -> DataFrame:
    """Day label and stream batch id of each replayed row, to check the batch mapping."""
    return spark.read.parquet(out).select("day", "batch_id")
