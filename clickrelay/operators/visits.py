"""What clicks tell about users over time: visits, returning users, and how late clicks arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrelay.functions.times import utc_date
from clickrelay.operators.ordered import carried


def click_visits(clicks: DataFrame, pause_s: int = 30 * 60) -> DataFrame:
    """Visits of each ``uid``: clicks of which none comes more than ``pause_s`` after the one before.

    Clicks within one slot as long as the pause always belong together.  They are
    summed first, so that what is sorted per user is a row per slot, however many
    clicks a user sends.
    """
    at, pause = F.unix_micros("event_time"), pause_s * 1_000_000
    slots = (clicks.select("uid", at.alias("at"), F.col("click_count").cast("long").alias("n"))
             .groupBy("uid", F.floor(F.col("at") / pause).alias("slot"))
             .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("events"), F.sum("n").alias("clicks")))
    order = Window.partitionBy("uid").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > pause, F.lit(True))
    visits = slots.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(order))
    return visits.groupBy("uid", "visit").agg(
        F.timestamp_micros(F.min("first")).alias("visit_start"), F.timestamp_micros(F.max("last")).alias("visit_end"),
        F.sum("events").alias("events"), F.sum("clicks").alias("clicks")).drop("visit")


def click_retention(clicks: DataFrame) -> DataFrame:
    """Per UTC day of a user's first click, how many of these users click so many days later.

    A user is reduced to the set of active days; repeated clicks change nothing.
    """
    days = clicks.groupBy("uid", utc_date("event_time").alias("day")).agg(F.lit(1).alias("active")).groupBy("uid").agg(F.collect_set("day").alias("days"))
    first = F.array_min("days")
    active = days.select(first.alias("cohort_day"), F.explode("days").alias("day"))
    return active.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number")).agg(F.count(F.lit(1)).alias("users"))


def watermark_delays(clicks: DataFrame, delays_s: Sequence[int]) -> DataFrame:
    """Clicks that a stream would drop as late at each watermark delay.

    ``clicks`` arrive in order of ``timestamp``, ``partition``, ``offset``.  A click is
    late if its time is earlier than the latest time before it, less the delay.
    """
    rows = clicks.select("uid", "timestamp", "partition", "offset", F.unix_micros("event_time").alias("at"),
                         F.unix_micros("event_time").alias("latest"), F.col("click_count").cast("long").alias("n"))
    behind = F.col("latest") - F.col("at")
    arrived = carried(rows, (), ("timestamp", "partition", "offset"), ("latest",), largest=True, current=False)
    delays = list(enumerate(delays_s))

    def late(delay: int):
        return behind > delay * 1_000_000

    users = arrived.groupBy("uid").agg(F.count(F.lit(1)).alias("events"), *[
        column for i, d in delays for column in (F.count_if(late(d)).alias(f"late{i}"), F.sum(F.when(late(d), F.col("n"))).alias(f"clicks{i}"))])
    zero = F.lit(0).cast("long")
    totals = users.agg(F.coalesce(F.sum("events"), zero).alias("events"), *[
        F.struct(F.lit(d).cast("long").alias("delay_seconds"), F.coalesce(F.sum(f"late{i}"), zero).alias("late_events"),
                 F.coalesce(F.sum(f"clicks{i}"), zero).alias("late_clicks"), F.count_if(F.col(f"late{i}") > 0).alias("late_users")).alias(f"delay{i}")
        for i, d in delays])
    return (totals.select("events", F.inline(F.array(*[f"delay{i}" for i, _ in delays])))
            .select("delay_seconds", "events", "late_events", "late_clicks", "late_users"))
