"""Session helpers: building a session and finding the shared work folder.

Jobs that keep state between runs (stream checkpoints, batch logs, compacted
tables) write below the folder named by ``spark.checkpoint.dir``.  On a cluster
that setting must name shared storage; it is read from the session and never
replaced.  Only a local-mode session without the setting gets a fresh private
folder, which is what tests and one-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "clickrelay", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC, AQE on, UI off.

    Stream state (dedup keys, word counts, open windows) lives in RocksDB, so
    it can grow past executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and logs, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; on a cluster it must name shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickrelay-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    return f"{work_root(spark)}/clickrelay/{job}/{uuid.uuid4().hex}"
