"""Running streaming queries: checkpoints, stop and resume, draining a source.

Every query gets a checkpoint folder below the run folder, so a restart on the
same folder resumes from the last committed batch: no batch is lost, and a
batch that was running when the query stopped is replayed with the same id.
Sinks written through ``foreachBatch`` are keyed by that id (see
``clickrelay.sinks.batch_log``), so a replay overwrites rather than repeats.
"""

from __future__ import annotations

import logging
import time
import zlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class RunFolders:
    """Folder layout of one streaming job run."""
    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def query_name(name: str, checkpoint: str) -> str:
    """A query name tied to its checkpoint: restarts share it, separate runs do not."""
    return f"{name}_{zlib.crc32(checkpoint.encode('utf-8')):08x}"


def stop_active(spark: SparkSession, name: str, timeout_s: float = 60.0) -> bool:
    """Stop a running query of this name, so that a new run can take its checkpoint."""
    for q in spark.streams.active:
        if q.name == name:
            log.info("stopping the active run of %s", name)
            q.stop()
            q.awaitTermination(timeout_s)
            return True
    return False


def start_foreach_batch(stream: DataFrame, name: str, checkpoint: str, handler: BatchHandler,
                        trigger: dict | None = None, output_mode: str = "append"
                        ) -> StreamingQuery:
    """Start ``stream`` into ``handler(batch_df, batch_id)`` with a checkpoint."""
    name = query_name(name, checkpoint)
    stop_active(stream.sparkSession, name)
    writer = (stream.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_until_drained(stream: DataFrame, name: str, checkpoint: str, handler: BatchHandler,
                      output_mode: str = "append") -> StreamingQuery:
    """Process everything available now, in as many batches as the source yields."""
    q = start_foreach_batch(stream, name, checkpoint, handler, {"availableNow": True},
                            output_mode)
    q.awaitTermination()
    return q


def run_for_batches(stream: DataFrame, name: str, checkpoint: str, handler: BatchHandler,
                    interval: str = "1 second", batches: int = 2, timeout_s: float = 120.0,
                    output_mode: str = "append", grace_s: float = 3.0) -> StreamingQuery:
    """Run on a fixed interval until ``batches`` batches completed or the timeout, then stop.

    The stop waits up to ``grace_s`` for a moment between triggers.
    """
    q = start_foreach_batch(stream, name, checkpoint, handler,
                            {"processingTime": interval}, output_mode)
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline and q.isActive:
        progress = q.recentProgress
        done = len([p for p in progress if p.get("numInputRows", 0) > 0])
        if done >= batches:
            break
        q.awaitTermination(0.5)
    stop_between_batches(q, min(deadline, time.monotonic() + grace_s))
    q.awaitTermination(timeout_s)
    return q


def stop_between_batches(q: StreamingQuery, deadline: float) -> None:
    """Stop ``q`` while no trigger runs, so no batch is cut off mid-way.

    A batch interrupted by a stop is replayed on restart anyway; waiting for
    an idle moment just avoids the cancelled job.  After the deadline the
    query is stopped regardless.
    """
    while q.isActive and time.monotonic() < deadline:
        if not q.status.get("isTriggerActive", False):
            break
        time.sleep(0.05)
    q.stop()


def console_preview(stream: DataFrame, n: int = 10, show_schema: bool = False,
                    interval: str | None = None, name: str = "preview") -> StreamingQuery:
    """Print the first ``n`` rows of each micro-batch (and the schema once, if asked)."""
    if show_schema:
        stream.printSchema()
    writer = (stream.writeStream.queryName(name).format("console")
              .option("numRows", n).option("truncate", "false"))
    if interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()
