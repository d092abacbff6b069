"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrelay.llm.tables import written


def _starred(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to the smallest of them, or to ``a`` if it is smaller.

    ``both_ways`` takes all neighbours and moves the larger ones; otherwise each
    edge counts for its larger end alone.
    """
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("a").alias("b"), F.col("b").alias("a")))
    centre = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    centre = centre.select("node", F.least("node", "least").alias("centre"))
    moved = edges.join(centre, F.col("a") == F.col("node"))
    if both_ways:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("centre").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("centre").alias("b")).union(centre.select("node", "centre"))
    return moved.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (columns ``a`` and ``b``) is linked with: ``node``, ``component``.

    Each round links every node's larger neighbours, then its smaller ones, to the
    smallest of them, until only stars are left.  Nodes that are the smallest of
    their component have no row.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "component-edges")
    state = None
    while True:
        edges = written(_starred(_starred(edges, True), False), "component-edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
