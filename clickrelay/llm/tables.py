"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from time import sleep

from pyspark.sql import DataFrame, SparkSession

from clickrelay.session import new_run_dir

#: Bytes of rows that a Python worker gets at once inside ``small_batches``.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside hand their rows to Python workers in small batches.

    Spark's own limit is 64 MB.  Rows of whole texts or token ids fill such batches,
    and the executor and the worker of every task each hold more than one of them.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished queries now.

    It does so once the driver's JVM has collected a query's plan, which may take
    until long after the job; a job of many large steps would fill the disks.  The
    plan of the last query is only collected the second time.
    """
    for _ in range(2):
        spark.sparkContext._jvm.System.gc()
        sleep(0.3)


def written(df: DataFrame, name: str, release: bool = False) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read again.

    This cuts the lineage: a lost executor costs only its running tasks.  It also
    gives the optimiser the table's true size, so a later join broadcasts it only
    while it is below ``spark.sql.autoBroadcastJoinThreshold``.  ``release`` is for
    steps with large shuffles that the rest of the job does not need.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    if release:
        release_shuffles(spark)
    return spark.read.schema(df.schema).parquet(path)
