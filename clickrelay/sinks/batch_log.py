"""Batch logs: append-only tables keyed by batch id, and their compaction.

Plain Parquet has no upsert, so every micro-batch (or replayed day) is written
to its own ``batch_id=<n>`` partition with dynamic partition overwrite.  A
replay of batch ``n`` replaces exactly that partition, which makes writes
idempotent.  Readers resolve the latest value per key on read, and compaction
writes that resolution to a new folder, never the one being read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrelay.sources.envelopes import distinct_envelopes

BATCH_COLUMN = "batch_id"


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (driver-side metadata call)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one batch under ``batch_id``, replacing an earlier write of the same id."""
    (df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN, *partition_by).parquet(path))


def read_log(spark: SparkSession, path: str, schema: T.StructType | str | None = None
             ) -> DataFrame:
    """All batches of a log (``batch_id`` included); an absent log is empty."""
    if not hadoop_path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        empty = spark.createDataFrame([], schema)
        return empty.withColumn(BATCH_COLUMN, F.lit(None).cast("long"))
    if schema is None:
        return spark.read.parquet(path)
    # A log whose batches were all empty has no file to infer a schema from.
    fields = spark.createDataFrame([], schema).schema
    return spark.read.schema(T.StructType([*fields, T.StructField(BATCH_COLUMN, T.LongType())])).parquet(path)


#: Batches after which the log of deliveries is folded into one table.
FOLDED_BATCHES = 50
_DELIVERED = "topic string, partition int, bucket bigint, bits binary"
_BUCKET = ("topic", "partition", "bucket")


def _delivered_before(spark: SparkSession, seen_path: str, batch_id: int) -> DataFrame | None:
    """The coordinates of all batches before ``batch_id``: the newest folded table and the few batches after it."""
    folded = {last: path for last, path in _rollup_versions(spark, f"{seen_path}_rollups").items() if last < batch_id}
    horizon = max(folded, default=-1)
    paths = [path for n in range(horizon + 1, batch_id) if hadoop_path_exists(spark, path := f"{seen_path}/{BATCH_COLUMN}={n}")]
    paths += [folded[horizon]] if folded else []
    return spark.read.schema(_DELIVERED).parquet(*paths) if paths else None


def first_deliveries(batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """The rows of ``batch`` that no earlier batch delivered, each once, however late a copy comes.

    The coordinates of every batch are logged at ``seen_path`` as bitmaps, one bit an
    offset, and folded into one table from time to time, so a long run reads no more
    folders than a short one.  Only earlier batches count, so a replayed batch gives
    the same rows.  ``batch`` is read twice; persist it if it is costly.
    """
    spark = batch.sparkSession
    rows = distinct_envelopes(batch)
    place = F.bitmap_bit_position("offset")
    seen = (rows.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("bucket"))
            .agg(F.bitmap_construct_agg(place).alias("bits")))
    write_batch(seen, seen_path, batch_id)
    earlier = _delivered_before(spark, seen_path, batch_id)
    if earlier is None:
        return rows
    merged = earlier.groupBy(*_BUCKET).agg(F.bitmap_or_agg("bits").alias("bits"))
    if batch_id % FOLDED_BATCHES == 0:
        compact(merged.orderBy(*_BUCKET), _new_rollup(f"{seen_path}_rollups", batch_id - 1))
    own = f"{seen_path}/{BATCH_COLUMN}={batch_id}"
    if not hadoop_path_exists(spark, own):                   # an empty batch leaves no folder
        return rows
    low, high = spark.read.schema(_DELIVERED).parquet(own).agg(F.min("bucket"), F.max("bucket")).first()
    known = merged.where(F.col("bucket").between(low, high)).select(*[F.col(c).alias(f"_{c}") for c in (*_BUCKET, "bits")])
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    delivered = ((F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition")) & (F.bitmap_bucket_number("offset") == F.col("_bucket"))
                 & (F.getbit(byte, (place % 8).cast("int")) == 1))
    return rows.join(known, delivered, "left_anti")


def latest_by_key(log: DataFrame, keys: list[str], order: str = BATCH_COLUMN,
                  keep_order: bool = False) -> DataFrame:
    """Per key, the row with the greatest ``order`` (the last write wins)."""
    others = [c for c in log.columns if c not in keys and (keep_order or c != order)]
    latest = F.max_by(F.struct(*others), F.col(order))
    return log.groupBy(*keys).agg(latest.alias("_l")).select(*keys, "_l.*")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a finished write (its ``_SUCCESS`` marker exists)."""
    return hadoop_path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def compact(df: DataFrame, path: str) -> None:
    """Write a resolved table to a new folder; never replaces an existing one.

    A folder that is already complete was written from the same inputs (the
    names carry the batch horizon), so it is left as it is; anything else at
    the path is an error rather than something to delete.
    """
    if is_complete(df.sparkSession, path):
        return
    df.write.mode("errorifexists").parquet(path)


def _rollup_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Paths of the complete roll-ups under ``root`` by the last batch they hold, in order of batch.

    Every attempt has a folder of its own (``upto=<id>.<attempt>``), so what a
    crash left half-written is neither read nor in the way.
    """
    if not hadoop_path_exists(spark, root):
        return {}
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = {}
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("upto=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions[int(name[len("upto="):].split(".")[0])] = f"{root}/{name}"
    return dict(sorted(versions.items()))


def _new_rollup(root: str, last: int) -> str:
    return f"{root}/upto={last}.{uuid.uuid4().hex[:12]}"


def summed(spark: SparkSession, log_path: str, rollup_root: str, keys: list[str],
           sums: list[str], schema: T.StructType | str, upto: int | None = None) -> DataFrame:
    """Per key, the sums over every batch: the latest roll-up plus newer batches.

    Only batches after the roll-up's horizon (and at most ``upto``) are read,
    by partition pruning on ``batch_id``, so the cost follows the data since
    the last roll-up, not the whole history.
    """
    versions = {v: p for v, p in _rollup_versions(spark, rollup_root).items() if upto is None or v <= upto}
    log = read_log(spark, log_path, schema)
    if upto is not None:
        log = log.where(F.col(BATCH_COLUMN) <= upto)
    parts = []
    if versions:
        horizon = max(versions)
        parts.append(spark.read.parquet(versions[horizon]).select(*keys, *sums))
        log = log.where(F.col(BATCH_COLUMN) > horizon)
    parts.append(log.select(*keys, *sums))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def roll_up(spark: SparkSession, log_path: str, rollup_root: str, keys: list[str],
            sums: list[str], schema: T.StructType | str) -> int | None:
    """Write the sums of all batches logged so far to a new ``upto=<last>`` folder.

    Batches written while the roll-up runs are beyond ``last`` and wait for
    the next one.  Earlier roll-ups and the log stay as they are; readers take
    the newest complete roll-up.  Returns the horizon, or None for an empty log.
    """
    if not hadoop_path_exists(spark, log_path):
        return None
    last = spark.read.parquet(log_path).agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return None
    versions = _rollup_versions(spark, rollup_root)
    if versions and max(versions) >= last:
        return max(versions)
    compact(summed(spark, log_path, rollup_root, keys, sums, schema, upto=last),
            _new_rollup(rollup_root, last))
    return int(last)


def latest_rolled(spark: SparkSession, log_path: str, rollup_root: str, keys: list[str],
                  schema: T.StructType | str, upto: int | None = None) -> DataFrame:
    """Per key, the last written row: the newest roll-up plus the batches after it.

    The result keeps ``batch_id``, the order that decides which write is last.
    """
    versions = {v: p for v, p in _rollup_versions(spark, rollup_root).items() if upto is None or v <= upto}
    log = read_log(spark, log_path, schema)
    if upto is not None:
        log = log.where(F.col(BATCH_COLUMN) <= upto)
    union = log
    if versions:
        horizon = max(versions)
        rolled = spark.read.parquet(versions[horizon])
        union = rolled.unionByName(log.where(F.col(BATCH_COLUMN) > horizon))
    return latest_by_key(union, keys, keep_order=True)


def roll_up_latest(spark: SparkSession, log_path: str, rollup_root: str, keys: list[str],
                   schema: T.StructType | str) -> int | None:
    """Write each key's last row over the batches logged so far to ``upto=<last>``."""
    if not hadoop_path_exists(spark, log_path):
        return None
    last = spark.read.parquet(log_path).agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return None
    versions = _rollup_versions(spark, rollup_root)
    if versions and max(versions) >= last:
        return max(versions)
    compact(latest_rolled(spark, log_path, rollup_root, keys, schema, upto=last),
            _new_rollup(rollup_root, last))
    return int(last)
