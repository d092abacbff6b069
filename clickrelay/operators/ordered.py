"""Values carried along an order of rows, however many rows share a key.

A window over a key sorts all rows of that key in one task, which fails for a user,
device or session with a large part of all rows.  Here the rows are range-partitioned
in their order, so a key may span many parts.  Within a part a window does the work;
what a part hands on to the next ones is one row, and there are only as many of these
as parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrelay.session import new_run_dir


def carried(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], largest: bool = False,
            current: bool = True) -> DataFrame:
    """``rows`` with ``values`` replaced by their last non-null value so far within ``keys``, in ``order``.

    With ``largest`` it is the greatest value so far.  Without ``current`` only earlier
    rows count.  Without ``keys`` the values run over all rows.  Rows that are equal
    in ``keys`` and ``order`` have no defined order among them.  ``rows`` are written
    once to the shared work folder, so that every step sees the same parts.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, "ordered")
    rows.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    parts = spark.read.parquet(path)

    def so_far(value: str) -> Column:
        return F.max(value) if largest else F.last(value, ignorenulls=True)

    # Per part: its first and last key, and what its last key's rows leave behind.
    key = F.struct(*keys, F.lit(0).alias("_any"))
    ends = parts.groupBy("_part").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    place = F.struct(*order)
    left = [(F.max(v) if largest else F.max_by(v, F.when(F.col(v).isNotNull(), place))).alias(v) for v in values]
    tails = (parts.join(F.broadcast(ends.select("_part", "_last")), "_part").where(key == F.col("_last"))
             .groupBy("_part", F.col("_last").alias("_key")).agg(*left))
    starts = ends.select("_part", F.col("_first").alias("_key"), *[F.lit(None).cast(parts.schema[v].dataType).alias(v) for v in values])
    before = Window.partitionBy("_key").orderBy("_part", "_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    handed = (starts.withColumn("_start", F.lit(0)).unionByName(tails.withColumn("_start", F.lit(1)))
              .select("_part", "_key", "_start", *[so_far(v).over(before).alias(f"_before_{v}") for v in values]).where("_start = 0").drop("_start"))

    within = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow if current else -1)
    own = parts.select("*", *[so_far(v).over(within).alias(f"_own_{v}") for v in values])
    joined = own.join(F.broadcast(handed.withColumnRenamed("_part", "_to")), (F.col("_part") == F.col("_to")) & (key == F.col("_key")), "left")
    pick = F.greatest if largest else F.coalesce
    return joined.select(*[c for c in rows.columns if c not in values], *[pick(F.col(f"_own_{v}"), F.col(f"_before_{v}")).alias(v) for v in values])
