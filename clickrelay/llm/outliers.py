"""Robust multivariate outliers: minimum-covariance-determinant estimates per group.

The estimate of a group is the mean and covariance of the share of its rows that
lie closest together.  It starts from medians and quartile ranges; each step then
keeps the closest rows by the current Mahalanobis distance and estimates anew, so
outliers, even in masses, have no part in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrelay.llm.tables import written
from clickrelay.llm.text_statistics import text_statistics

#: Share of a group's rows that its estimate rests on.
SUPPORT = 0.75
STEPS = 3
#: Rows of the pooled estimate that count towards each group's own, which steadies small groups.
POOLED_ROWS = 50.0
#: Smallest standard deviation of a feature; without it a feature that is constant in clean texts would reject any change.
LEAST_SPREAD = 0.06


def _estimates(moments: DataFrame, size: int, spread: float) -> DataFrame:
    """Mean and inverse covariance per group from sums of rows, with the pooled estimate mixed in."""
    sums = [c for c in moments.columns if c != "cell"]
    pooled = moments.agg(*[F.sum(c).alias(f"all_{c}") for c in sums])
    upper = list(combinations_with_replacement(range(size), 2))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, every = batch[sums].to_numpy(float), batch[[f"all_{c}" for c in sums]].to_numpy(float)
            total = own + every * (POOLED_ROWS / np.maximum(every[:, :1], 1))
            mean = total[:, 1:size + 1] / total[:, :1]
            covariance = np.zeros((len(batch), size, size))
            for k, (i, j) in enumerate(upper):
                covariance[:, i, j] = covariance[:, j, i] = total[:, size + 1 + k] / total[:, 0] - mean[:, i] * mean[:, j]
            covariance += np.eye(size) * spread ** 2
            inverse = np.linalg.inv(covariance).reshape(len(batch), -1)
            yield pd.DataFrame({"cell": batch["cell"], "mean": list(mean), "inverse": list(inverse)})

    return moments.crossJoin(F.broadcast(pooled)).mapInPandas(solve, "cell string, mean array<double>, inverse array<double>")


def _distance(features: list[str]) -> Column:
    """The squared Mahalanobis distance of a row from its group's ``mean`` under ``inverse``."""
    size = len(features)
    off = [F.col(f) - F.col("mean")[i] for i, f in enumerate(features)]
    return sum((F.col("inverse")[i * size + j] * off[i] * off[j] * (1 if i == j else 2)
                for i, j in combinations_with_replacement(range(size), 2)), F.lit(0.0))


def robust_distances(rows: DataFrame, features: list[str], groups: list[str], support: float = SUPPORT,
                     steps: int = STEPS, spread: float = LEAST_SPREAD) -> DataFrame:
    """``rows`` with ``distance``, the robust Mahalanobis distance of each from its group.

    Distances are scaled so that their median over all rows is that of normal
    data.  A null group column counts as empty text; a null feature gives a null
    distance.  Only sums and quantile sketches per group cross the network, so a
    group may hold any share of the rows.
    """
    cell = F.concat_ws("\x1f", *[F.coalesce(F.col(g).cast("string"), F.lit("")) for g in groups])
    rows = rows.withColumn("cell", cell)
    quartiles = rows.groupBy("cell").agg(*[F.percentile_approx(f, [0.25, 0.5, 0.75]).alias(f) for f in features])
    size = len(features)
    wide = [F.greatest((F.col(f)[2] - F.col(f)[0]) / 1.349, F.lit(spread)) for f in features]
    estimates = written(quartiles.select(
        "cell", F.array(*[F.col(f)[1] for f in features]).alias("mean"),
        F.array(*[1 / (wide[i] * wide[i]) if i == j else F.lit(0.0) for i in range(size) for j in range(size)]).alias("inverse")),
        "outlier-estimates")
    for _ in range(steps):
        placed = rows.join(estimates, "cell").select("cell", *features, _distance(features).alias("distance"))
        closest = written(placed.groupBy("cell").agg(F.percentile_approx("distance", support).alias("most")), "outlier-cuts")
        near = placed.join(closest, "cell").filter("distance <= most")
        moments = near.groupBy("cell").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f"sum_{f}") for f in features],
            *[F.sum(F.col(f) * F.col(g)).alias(f"sum_{f}_{g}") for f, g in combinations_with_replacement(features, 2)])
        estimates = written(_estimates(moments, size, spread), "outlier-estimates")
    placed = rows.join(estimates, "cell").withColumn("distance", _distance(features)).drop("cell", "mean", "inverse")
    middle = placed.agg(F.percentile_approx("distance", 0.5).alias("middle"))
    expected = size * (1 - 2 / (9 * size)) ** 3
    return (placed.crossJoin(F.broadcast(middle))
            .withColumn("distance", F.sqrt(F.col("distance") * expected / F.greatest("middle", F.lit(1e-9)))).drop("middle"))


#: Documents farther than this from their language and source are outliers.
FARTHEST = 13.0
#: Words of average text that are added to each document, so that a few words prove little.
_ADDED_WORDS = 40


def quality_outliers(docs: DataFrame, farthest: float = FARTHEST, id_col: str = "doc_id", text_col: str = "text",
                     groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Documents whose text statistics are far from those of their language and source.

    Returns one row per document: ``doc_id``, the columns of ``text_statistics``,
    ``base_failed`` (under ten words, or over a fifth of them repeated),
    ``distance`` and ``kept``.  Only documents that pass the base rule take part
    in the estimates.  A null text counts as empty and fails the base rule.
    """
    named = [F.col(g).alias(f"group_{n}") for n, g in enumerate(groups)]
    rows = docs.select(F.col(id_col).alias("doc_id"), *named, text_statistics(F.col(text_col)).alias("s")).select(
        "doc_id", *[f"group_{n}" for n in range(len(groups))], "s.*")
    rows = rows.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    words = F.col("n_words") + _ADDED_WORDS

    def share(count: str, usual: float) -> Column:
        return F.sqrt((F.col(count) + usual * _ADDED_WORDS) / words)

    features = {"word_length": F.log((F.col("word_chars") + 5 * _ADDED_WORDS) / words), "symbols": share("n_symbols", 0),
                "capitals": share("n_capitals", 0.1), "marks": share("n_marks", 0.15), "lines": share("n_dup_lines", 0)}
    rows = written(rows.withColumns(features), "text-statistics")
    near = robust_distances(rows.filter("not base_failed"), list(features), [f"group_{n}" for n in range(len(groups))])
    return (near.withColumn("kept", F.col("distance") <= farthest)
            .unionByName(rows.filter("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)}))
            .drop(*features, *[f"group_{n}" for n in range(len(groups))]))
