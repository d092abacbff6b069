"""Tables written batch by batch, in the format of the caller's choice.

Any Spark data source can hold such a table.  File formats keep each batch in a
folder of its own, so a batch that a job writes again replaces itself and nothing
else.  A connector (no path) gets every batch appended; its store keeps one row per
key, as search clusters and wide-column stores do.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrelay.operators.cells import CELL_COLUMNS, latest_cells
from clickrelay.sinks.batch_log import hadoop_path_exists

BATCH = "batch"


class BatchTable:
    """A table of ``columns`` (DDL text) below ``path``, partitioned by ``folders``, which are text columns, and by batch."""

    def __init__(self, spark: SparkSession, path: str | None, columns: str, folders: tuple[str, ...] = (),
                 file_format: str = "parquet", options: Mapping[str, str] | None = None) -> None:
        self.spark = spark
        self.path = path and path.rstrip("/")
        self.schema = spark.createDataFrame([], columns).schema
        self.folders = folders
        self.format = file_format
        self.options = dict(options or {})

    def write(self, rows: DataFrame, batch_id: int = 0, writer: str | None = None) -> None:
        """Write one batch.  ``writer`` names the job whose batches are numbered; without it the rows are appended."""
        rows = rows.select(*self.folders, *self.schema.names)
        if self.path is None:
            rows.write.format(self.format).options(**self.options).mode("append").save()
            return
        (rows.withColumn(BATCH, F.lit(f"{batch_id:019d}-{writer or uuid.uuid4().hex}"))
         .write.format(self.format).options(**self.options).option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy(*self.folders, BATCH).save(self.path))

    def read(self) -> DataFrame:
        """All rows with their ``batch``; a table that was never written is empty."""
        schema = T.StructType([*self.schema, *[T.StructField(name, T.StringType()) for name in (*self.folders, BATCH)]])
        if not hadoop_path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(self.format).options(**self.options).schema(schema).load(self.path)


class CellStore:
    """Cells of wide-column tables; of each cell the value written last by ``seq`` counts, whatever the order of batches."""

    COLUMNS = ("table string, row_key binary, family string, qualifier string, value binary, "
               "seq struct<timestamp: timestamp, partition: int, offset: bigint, record_index: int>")

    def __init__(self, spark: SparkSession, path: str | None = None, file_format: str = "parquet", options: Mapping[str, str] | None = None) -> None:
        self.cells = BatchTable(spark, path, self.COLUMNS, (), file_format, options)

    def write(self, cells: DataFrame, batch_id: int = 0, writer: str | None = None) -> None:
        """Write the latest value of each cell of one batch; ``seq`` may lack the index within a message."""
        seq = F.col("seq")
        index = seq["record_index"] if "record_index" in cells.schema["seq"].dataType.names else F.lit(0)
        seq = F.struct(seq["timestamp"].alias("timestamp"), seq["partition"].alias("partition"), seq["offset"].alias("offset"), index.alias("record_index"))
        self.cells.write(latest_cells(cells.withColumn("seq", seq), keep_seq=True), batch_id, writer)

    def read(self, keep_seq: bool = False) -> DataFrame:
        """The latest cells, with their ``seq`` if asked."""
        return latest_cells(self.cells.read(), keep_seq=keep_seq).select(*CELL_COLUMNS, *["seq"][:keep_seq])


class Quarantine(BatchTable):
    """Records that a job rejects, each with the job's reason."""

    def __init__(self, spark: SparkSession, path: str | None, file_format: str = "parquet", options: Mapping[str, str] | None = None) -> None:
        super().__init__(spark, path, "topic string, partition int, offset bigint, reason string, value string", (), file_format, options)

    def rejects(self) -> DataFrame:
        """Every rejected message once."""
        return self.read().drop(BATCH).distinct()
