"""Periods in which the state of a device, user or other key stays the same."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrelay.operators.ordered import carried


def state_periods(records: DataFrame, key: str, order: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """The longest runs of records of each ``key`` after which its state is the same.

    The state is the last value so far of each field; a null never removes one.
    ``order`` begins with ``timestamp`` and tells all records of a key apart.  Values
    are carried along it (see ``carried``) and periods are numbered day by day, so a
    key may have any number of records and periods.
    """
    state = F.struct(*fields)
    known = carried(records.select(key, *order, *fields), (key,), order, fields)
    compared = carried(known.withColumn("before", state), (key,), order, ("before",), current=False)
    begins = F.when(~state.eqNullSafe(F.col("before")), F.struct(*order))
    runs = (carried(compared.withColumn("start", begins).drop("before"), (key,), order, ("start",))
            .groupBy(key, "start", *fields).agg(F.count(F.lit(1)).alias("records"))
            .withColumn("valid_from", F.col("start.timestamp"))
            .withColumn("day", F.floor(F.unix_seconds("valid_from") / 86_400)))
    within, along = Window.partitionBy(key, "day").orderBy("start"), Window.partitionBy(key).orderBy("day")
    days = (runs.groupBy(key, "day").agg(F.count(F.lit(1)).alias("n"), F.min("valid_from").alias("first"))
            .select(key, "day", (F.sum("n").over(along) - F.col("n")).alias("earlier"), F.lead("first").over(along).alias("next_day")))
    placed = runs.withColumn("place", F.row_number().over(within)).withColumn("next", F.lead("valid_from").over(within))
    return placed.join(days, [key, "day"]).select(
        key, (F.col("earlier") + F.col("place")).alias("period"), "valid_from", F.coalesce("next", "next_day").alias("valid_to"), *fields, "records")
