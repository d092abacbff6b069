"""Goal catalog: goal ids mapped to ordered lists of URL prefixes.

The catalog is a table ``goal_id, line_no, flow`` where ``flow`` is the
comma-separated prefixes.  Steps are split on every comma and never trimmed,
so ``/home, /product`` has a second step `` /product``.  When an id appears on
several lines, the largest ``line_no`` wins.  An empty or null flow is an empty
list, which no session can enter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A catalog is configuration; jobs inline its flows as literals, so bound it.
MAX_GOALS = 10_000


def goal_catalog(goals: DataFrame) -> DataFrame:
    """One row per goal id: ``goal_id string, flow array<string>``."""
    latest = goals.groupBy("goal_id").agg(F.max_by("flow", "line_no").alias("flow"))
    flow = F.col("flow")
    steps = (F.when(flow.isNull() | (flow == ""), F.array().cast("array<string>"))
             .otherwise(F.split(flow, ",", -1)))
    return latest.select("goal_id", steps.alias("flow"))


def load_goals(catalog: DataFrame) -> list[tuple[str, list[str]]]:
    """The catalog as ``(goal_id, steps)`` pairs, sorted by id, size-checked."""
    bounded = catalog.limit(MAX_GOALS + 1).collect()
    if len(bounded) > MAX_GOALS:
        raise ValueError(f"goal catalog holds more than {MAX_GOALS} goals")
    return sorted((r["goal_id"], list(r["flow"] or [])) for r in bounded)


def read_goal_xml(spark, path: str) -> DataFrame:
    """Goals from an XML file of ``<goal id="...">/a,/b</goal>`` elements.

    Returns ``goal_id, line_no, flow`` like the goals table; ``line_no`` follows
    the element order in the file, so a later element with the same id wins.
    Text is kept exactly (no trimming), as steps may start with a space.
    """
    raw = (spark.read.format("xml").option("rowTag", "goal")
           .option("ignoreSurroundingSpaces", "false").option("valueTag", "_text")
           .schema("_id string, _text string").load(path))
    return raw.select(F.col("_id").alias("goal_id"),
                      F.monotonically_increasing_id().alias("line_no"),
                      F.col("_text").alias("flow"))
