"""Toxicity by two Kneser-Ney language models, one per class.

Both models give the probability of each byte after the five before it.  They
count their own class's n-grams and back off to one shared model, whose counts
are the distinct contexts that an n-gram follows in either class.  A form that
is new to both classes therefore tells nothing, while a rare form of a toxic
stem is recognised by its parts.

A document's raw value is the difference of its two log-likelihoods over its
length.  Each different n-gram counts once, so a repeated word does not decide.
Only n-grams with enough evidence have a weight.  How much is enough depends on
the number of labels, so labelled documents that were not counted decide it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from clickrelay.llm.calibration import logistic_fit, probability
from clickrelay.llm.tables import written
from clickrelay.llm.text_arrays import LOWER, Chunk, text_chunks

#: Bytes in the longest n-gram; an n-gram is kept as one number.
ORDER = 6
DISCOUNT = 0.75
#: Log-likelihood ratio statistics by which an n-gram's two counts may have to differ from chance to have a weight.
EVIDENCE_CHOICES = (45.0, 30.0, 20.0, 15.0, 10.0, 7.0, 5.0, 3.0)
#: Least difference of an n-gram's two log-probabilities; smaller ones tell topics and languages apart, not tone.
LEAST_WEIGHT = 1.0
#: At most so many labelled documents are learned from, which bounds the model; a fixed choice by id.
SAMPLE = 40_000
#: One in so many of these, and at most ``CALIBRATION_SAMPLE``, choose the evidence and turn values into probabilities; they are not counted.
CALIBRATION_PART = 6
CALIBRATION_SAMPLE = 4_000

# Letters and bytes of non-ASCII characters stay, all else separates words.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = LOWER[97:123]
_LETTERS[65:91] = LOWER[65:91]
_LETTERS[128:] = LOWER[128:]


def chunk_ngrams(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of each row and their rows; an n-gram ends at each letter or first separator, and rows start after a space."""
    signs = _LETTERS[chunk.data]
    row = np.repeat(np.arange(len(chunk.starts) - 1), np.diff(chunk.starts))
    keep = np.append(True, (signs[1:] != 32) | (signs[:-1] != 32))[:len(signs)]
    signs, row = signs[keep], row[keep]
    begins = np.searchsorted(row, np.arange(len(chunk.starts)))
    place = np.arange(len(row)) - begins[row]
    grams = np.zeros(len(signs), np.int64)
    for back in range(ORDER - 1, -1, -1):
        before = np.full(len(signs), 32, np.int64)
        inside = place >= back
        before[inside] = signs[np.flatnonzero(inside) - back]
        grams = (grams << 8) | before
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    first = np.append(True, (grams[1:] != grams[:-1]) | (row[1:] != row[:-1]))[:len(grams)]
    return grams[first], row[first]


def ngram_counts(docs: DataFrame) -> DataFrame:
    """Texts of label 1 (``toxic``) and 0 (``ordinary``) that hold each n-gram, from columns ``text`` and ``label``.

    An n-gram counts once per text, so one text that repeats a word does not make it typical.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for chunk in text_chunks(batch["text"], 8 << 20):
                grams, row = chunk_ngrams(chunk)
                keys, places = np.unique(grams, return_inverse=True)
                toxic = np.bincount(places, labels[chunk.first + row], len(keys)).astype(np.int64)
                every = np.bincount(places, minlength=len(keys))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(toxic), pa.array(every - toxic)], ["gram", "toxic", "ordinary"])

    return (docs.mapInArrow(count, "gram bigint, toxic bigint, ordinary bigint")
            .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def _smoothed(count: str) -> Column:
    """The Kneser-Ney probability of an n-gram's last byte from ``count``, its context's sums and ``backed``."""
    return (F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(f"{count}_kinds") * F.col("backed")) / F.col(f"{count}_all")


def shared_model(grams: DataFrame) -> DataFrame:
    """Probability ``backed`` of the last byte of every n-gram one shorter than those in ``grams``, from distinct contexts."""
    model = None
    for length in range(1, ORDER):
        kept = F.lit((1 << (8 * length)) - 1)
        # How many different bytes stand before the n-gram: its continuation count.
        longer = grams.select(F.col("gram").bitwiseAND(F.lit((1 << (8 * (length + 1))) - 1)).alias("longer")).distinct()
        counted = longer.groupBy(F.col("longer").bitwiseAND(kept).alias("gram")).agg(F.count(F.lit(1)).alias("seen"))
        context = F.shiftright("gram", 8).alias("context")
        sums = counted.groupBy(context).agg(F.sum("seen").alias("seen_all"), F.count(F.lit(1)).alias("seen_kinds"))
        table = counted.withColumn("context", context).join(sums, "context")
        if model is None:
            table = table.withColumn("backed", F.lit(1 / 256))
        else:
            table = table.join(model.withColumnRenamed("gram", "suffix"),
                               F.col("gram").bitwiseAND(F.lit((1 << (8 * (length - 1))) - 1)) == F.col("suffix"))
        model = written(table.select("gram", _smoothed("seen").alias("backed")), "shared-model")
    return model


def class_ratios(counts: DataFrame) -> DataFrame:
    """Each n-gram's ``weight``: the log-probability of its last byte in toxic texts less that in ordinary ones."""
    suffix = F.col("gram").bitwiseAND(F.lit((1 << (8 * (ORDER - 1))) - 1))
    context = F.shiftright("gram", 8)
    sums = counts.groupBy(context.alias("context")).agg(*[x for c in ("toxic", "ordinary") for x in (
        F.sum(c).alias(f"{c}_all"), F.count(F.when(F.col(c) > 0, 1)).alias(f"{c}_kinds"))])
    table = (counts.withColumn("context", context).join(sums, "context")
             .join(shared_model(counts).withColumnRenamed("gram", "suffix"), suffix == F.col("suffix")))
    # A context that a class never had says nothing about it: the class backs off to the shared model.
    toxic, ordinary = (F.when(F.col(f"{c}_all") > 0, _smoothed(c)).otherwise(F.col("backed")) for c in ("toxic", "ordinary"))
    total = counts.agg(F.sum("toxic").alias("total_toxic"), F.sum("ordinary").alias("total_ordinary"))
    share = F.col("total_toxic") / (F.col("total_toxic") + F.col("total_ordinary"))
    count = F.col("toxic") + F.col("ordinary")
    evidence = sum(2 * F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (count * part))).otherwise(0.0)
                   for c, part in (("toxic", share), ("ordinary", 1 - share)))
    return table.crossJoin(F.broadcast(total)).select("gram", F.log(toxic / ordinary).alias("weight"), evidence.alias("evidence"))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of n-grams (in order of n-gram), and the fit from values to probabilities."""

    grams: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float


def raw_values(grams: np.ndarray, weights: np.ndarray) -> Callable[[Column], Column]:
    """A column function from text to the length-normalised differences of its log-likelihoods; 0 for texts without letters.

    There is one value for each row of ``weights``, which has a column per n-gram.
    """

    @F.arrow_udf(ArrayType(DoubleType()))
    def value(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = [np.zeros((0, len(weights)))]
            for chunk in text_chunks(texts):
                found, row = chunk_ngrams(chunk)
                size = len(chunk.starts) - 1
                if len(grams):
                    at = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
                    known = grams[at] == found
                    sums = [np.bincount(row[known], own[at[known]], size) for own in weights]
                    out.append(np.stack(sums, 1) / np.maximum(np.bincount(row, minlength=size), 1)[:, None])
                else:
                    out.append(np.zeros((size, len(weights))))
            values = np.concatenate(out)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * len(weights), pa.int32()), pa.array(values.ravel(), pa.float64()))

    return value


def _surprise(chances: np.ndarray, labels: np.ndarray) -> float:
    """The negative log-likelihood of labels of 0 and 1 under the probabilities of a 1."""
    return -float(np.log(np.maximum(np.where(labels == 1, chances, 1 - chances), 1e-12)).sum())


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Fit both language models on at most ``sample`` labelled documents, some of which choose the evidence instead.

    Rows with a null label are left out.  Without labels of both classes every
    text gets the share of toxic ones.
    """
    order = F.xxhash64("labelled_id")
    known = written(labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("label"))
                    .orderBy(order, "labelled_id").limit(sample), "toxicity-labels")
    # Another hash than the one that orders the sample.
    chooses = F.pmod(F.xxhash64("labelled_id", F.lit("calibration")), F.lit(CALIBRATION_PART)) == 0
    chosen = known.filter(chooses).orderBy(order, "labelled_id").limit(CALIBRATION_SAMPLE)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = written(ngram_counts(texts.join(F.broadcast(known.filter(~chooses)), F.col("id") == F.col("labelled_id")).select("text", "label")),
                     "toxicity-counts")
    model = (class_ratios(counts).filter((F.col("evidence") >= min(EVIDENCE_CHOICES)) & (F.abs("weight") >= LEAST_WEIGHT))
             .select("gram", F.col("weight").cast("float"), "evidence").toArrow().sort_by("gram"))
    grams, weights, evidence = (model[c].to_numpy() for c in ("gram", "weight", "evidence"))
    choices = np.stack([np.where(evidence >= least, weights, 0) for least in EVIDENCE_CHOICES])
    held = (texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled_id"))
            .select("label", raw_values(grams, choices)("text").alias("values")).toPandas())
    labels, values = held["label"].to_numpy(int), np.array(held["values"].tolist(), float).reshape(len(held), len(choices))
    fits = [logistic_fit(own, labels) for own in values.T]
    best = int(np.argmin([_surprise(probability(own, *fit), labels) for own, fit in zip(values.T, fits, strict=True)]))
    kept = evidence >= EVIDENCE_CHOICES[best]
    return ToxicityModel(grams[kept], weights[kept], *fits[best])


def toxicity_score(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function from text to the probability that it is toxic; null counts as empty."""
    values, slope, intercept = raw_values(model.grams, model.weights[None]), model.slope, model.intercept

    def score(text: Column) -> Column:
        return 1 / (1 + F.exp(-(values(text)[0] * slope + intercept)))

    return score
