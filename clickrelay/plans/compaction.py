"""Compaction of batch logs into latest-value tables.

Cell and document writes are logged one batch per UTC day, each value with its
record's order ``(timestamp, partition, offset)``.  A replayed day overwrites
its own batch.  Compaction keeps the value with the greatest order per cell
(or per document field) and writes it to a new folder; the compacted table
keeps the order, so compacting it again changes nothing and it can be merged
with later batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrelay.functions.times import utc_date
from clickrelay.operators import cells as cell_ops
from clickrelay.operators import documents as doc_ops
from clickrelay.operators import routing as rt
from clickrelay.plans.records import DEVICE_TABLE, PROFILE_TABLE, device_cells, records
from clickrelay.session import new_run_dir
from clickrelay.sinks import batch_log
from clickrelay.streaming.runner import RunFolders

DAY = "batch_id"


def _day_batches(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, F.unix_date(utc_date("timestamp")).cast("long"))


def write_day_log(df: DataFrame, path: str) -> None:
    """Write rows (with ``timestamp``) as one batch per UTC day, in one pass."""
    (_day_batches(df).drop("timestamp").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path))


def replay_first_day(df: DataFrame, path: str) -> None:
    """Write the earliest day's batch again, as a replay after a failure would."""
    days = _day_batches(df)
    first = days.agg(F.min(DAY)).first()[0]
    if first is not None:
        batch_log.write_batch(days.where(F.col(DAY) == first).drop(DAY, "timestamp"),
                              path, first)


def compact_cells(spark: SparkSession, log_path: str, out_path: str) -> DataFrame:
    """Latest cell values of a cell log, written to ``out_path`` with their order kept."""
    log = spark.read.parquet(log_path).drop(DAY)
    batch_log.compact(cell_ops.latest_cells(log, keep_seq=True), out_path)
    return spark.read.parquet(out_path)


def cell_log_compaction(spark: SparkSession, tables_dir: str, family: str = "d",
                        table: str = "device_state") -> DataFrame:
    """Cell log of the device records by day (one day replayed), compacted twice."""
    folders = RunFolders(new_run_dir(spark, "cell_log_compaction"))
    recs = records(spark, tables_dir, DEVICE_TABLE, ("devices",), dedup=False)
    cells = device_cells(recs, table, family).withColumn("timestamp", F.col("seq.timestamp"))
    write_day_log(cells, folders.table("cell_log"))
    replay_first_day(cells, folders.table("cell_log"))
    compact_cells(spark, folders.table("cell_log"), folders.table("compacted_1"))
    twice = compact_cells(spark, folders.table("compacted_1"), folders.table("compacted_2"))
    return twice.select(*cell_ops.CELL_COLUMNS)


def document_compaction(spark: SparkSession, tables_dir: str, key: str = "user_id",
                        index: str = "profiles", doc_type: str = "profile") -> DataFrame:
    """Profile update log by day, compacted into one merged document per user."""
    folders = RunFolders(new_run_dir(spark, "document_compaction"))
    recs = records(spark, tables_dir, PROFILE_TABLE, dedup=False)
    schema = rt.payload_schema(recs)
    valid = recs.where(F.col(f"value.{key}").isNotNull())
    fields = [(F.col(f"value.{f.name}"), f.name) for f in schema.fields]
    log = doc_ops.field_update_log(valid, index, doc_type, F.col(f"value.{key}"), fields,
                                   cell_ops.default_seq(), carry=("timestamp",))
    write_day_log(log, folders.table("update_log"))
    first = doc_ops.compact_field_log(spark.read.parquet(folders.table("update_log")))
    batch_log.compact(first, folders.table("compacted_1"))
    second = doc_ops.compact_field_log(spark.read.parquet(folders.table("compacted_1")))
    batch_log.compact(second, folders.table("compacted_2"))
    return doc_ops.field_log_documents(spark.read.parquet(folders.table("compacted_2")))
