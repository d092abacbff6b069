"""Goal-funnel statuses kept up to date as page views stream in.

Views arrive in file order, some late.  Each micro-batch appends its views to
a stored view table, finds the sessions it touched, recomputes those sessions'
statuses for every goal from their full stored history (never from arrival
order), and upserts the statuses through a log keyed by batch id.  A late view
that changes a session's status therefore shows up in the next resolution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrelay.operators import funnels as ops
from clickrelay.plans.funnels import VIEW_COLUMNS, goal_catalog
from clickrelay.session import new_run_dir
from clickrelay.sinks import batch_log
from clickrelay.sources.goals import load_goals
from clickrelay.streaming.messages import table_stream
from clickrelay.streaming.runner import RunFolders, run_until_drained


STATUS_SCHEMA = "sessionid string, goal_id string, status int"


def status_handler(folders: RunFolders, goals):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        views = batch.select(*VIEW_COLUMNS)
        batch_log.write_batch(views, folders.table("views"), batch_id)
        touched = views.select("sessionid").distinct()
        stored = spark.read.parquet(folders.table("views")).select(*VIEW_COLUMNS)
        history = stored.join(touched, "sessionid", "left_semi")
        statuses = ops.all_goal_statuses(history, goals)
        batch_log.write_batch(statuses, folders.table("status_updates"), batch_id)
    return handle


def run_funnel_stream(spark: SparkSession, views: DataFrame, goals, folders: RunFolders,
                      name: str = "streaming_funnel_status") -> DataFrame:
    """Drain a page-view stream and return the resolved statuses."""
    run_until_drained(views, name, folders.checkpoint("views"), status_handler(folders, goals))
    latest = batch_log.latest_rolled(spark, folders.table("status_updates"),
                                     folders.table("status_updates_rollups"),
                                     ["sessionid", "goal_id"], STATUS_SCHEMA)
    return latest.select("sessionid", "goal_id", F.col("status").cast("int"))


def roll_up_statuses(spark: SparkSession, folders: RunFolders) -> int | None:
    """Fold the status updates logged so far into a new roll-up."""
    return batch_log.roll_up_latest(spark, folders.table("status_updates"),
                                    folders.table("status_updates_rollups"),
                                    ["sessionid", "goal_id"], STATUS_SCHEMA)


def streaming_funnel_status(spark: SparkSession, tables_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Statuses of every session for every goal after the page-view stream is drained."""
    folders = RunFolders(new_run_dir(spark, "streaming_funnel_status"))
    goals = load_goals(goal_catalog(spark, tables_dir))
    stream = table_stream(spark, tables_dir, "page_views", max_files_per_trigger)
    return run_funnel_stream(spark, stream, goals, folders)
