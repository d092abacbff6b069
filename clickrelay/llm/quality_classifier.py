"""A quality classifier: naive Bayes support vectors over n-gram indicators.

Each n-gram that a text contains is an indicator, scaled by the logarithm of how
much more often good texts contain it than poor ones.  A linear model with hinge
loss is fitted to the scaled indicators by dual coordinate descent.

N-grams are taken over words and over word shapes.  The shape of a word keeps its
marks and turns runs of letters into one sign (``THE!!`` into ``A!``), so texts
are also told apart by their form where their words are new.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from clickrelay.llm.calibration import logistic_fit, probability
from clickrelay.llm.text_arrays import Chunk, find_words, list_array, mixed, ngram_hashes, text_chunks

#: N-grams are counted in this many slots by hash.
SLOTS = 1 << 18
#: The model is fitted on at most this many labelled documents, chosen by a hash of their ids.
SAMPLE = 12_000
#: Share of the sample that only serves to turn margins into probabilities.
CALIBRATION_SHARE = 0.25

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[65:91] = ord("A")
_SHAPE[97:123] = ord("a")
_SHAPE[128:] = ord("a")
_SHAPE[48:58] = ord("0")


def chunk_slots(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram slots of each row: slots in order of row, and each slot's row."""
    words = find_words(chunk, lower=True)
    signs = _SHAPE[chunk.data]
    keep = np.append(True, signs[1:] != signs[:-1])[:len(signs)]
    keep[chunk.starts[:-1][np.diff(chunk.starts) > 0]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    shapes = find_words(Chunk(chunk.first, signs[keep], kept[chunk.starts]))
    rows = np.arange(len(chunk.starts) - 1)
    found = []
    for salt, (found_words, sizes) in enumerate(((words, (1, 2)), (shapes, (1, 2, 3)))):
        row = np.repeat(rows, np.diff(found_words.rows))
        for size in sizes:
            grams = ngram_hashes(found_words.hash, size)
            inside = row[:len(grams)] == row[size - 1:] if len(grams) else np.zeros(0, bool)
            found.append(((mixed(grams ^ np.uint64(31 * salt + size)) % np.uint64(SLOTS)).astype(np.int64) + row[:len(grams)] * SLOTS)[inside])
    twice = np.flatnonzero((words.hash[1:] == words.hash[:-1]))
    row = np.searchsorted(words.rows, twice, "right") - 1
    found.append(row[twice + 1 < words.rows[row + 1]] * SLOTS)          # slot 0: a word follows itself
    keys = np.unique(np.concatenate(found))
    return keys % SLOTS, keys // SLOTS


@F.arrow_udf(ArrayType(IntegerType()))
def _slots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        out = []
        for chunk in text_chunks(texts):
            slots, row = chunk_slots(chunk)
            out += np.split(slots.astype(np.int32), np.searchsorted(row, np.arange(1, len(chunk.starts) - 1)))
        yield list_array(out, pa.int32())


@dataclass(frozen=True)
class QualityModel:
    """A weight per n-gram slot, and the fit from margins to probabilities."""

    weights: np.ndarray
    bias: float
    slope: float
    intercept: float


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """How much more often rows of label 1 hold each slot than rows of label 0, as a logarithm."""
    counts = np.full((2, SLOTS), smoothing)
    for row, label in zip(rows, labels, strict=True):
        counts[label, row] += 1
    shares = counts / counts.sum(1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float = 1.0,
              epochs: int = 12, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias of the least ``|w|^2 / 2 + cost * hinge loss``, one dual coordinate (row) at a time."""
    weights, bias = np.zeros(SLOTS), 0.0
    signs = np.where(labels == 1, 1.0, -1.0)
    # Each class has the same total weight, however rare it is.
    most = cost * np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    values = [scale[row] / max(np.sqrt((scale[row] ** 2).sum()), 1e-9) for row in rows]
    alphas = np.zeros(len(rows))
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            row, value = rows[i], values[i]
            gradient = signs[i] * (weights[row] @ value + bias) - 1
            alpha = min(max(alphas[i] - gradient / 2, 0.0), most[i])     # the row and the bias have length 1 each
            if alpha != alphas[i]:
                change = (alpha - alphas[i]) * signs[i]
                weights[row] += change * value
                bias += change
                alphas[i] = alpha
    return weights, bias


def _margin(row: np.ndarray, scale: np.ndarray, weights: np.ndarray, bias: float) -> float:
    return float(weights[row] @ scale[row] / max(np.sqrt((scale[row] ** 2).sum()), 1e-9) + bias)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> tuple[np.ndarray, QualityModel]:
    """Fit the classifier on at most ``sample`` of the labelled documents; returns the slots' scales and the model.

    Rows with a null label are left out.  Without any labels every text scores one half.
    """
    chosen = (labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("labelled_id"), F.col(label_col).alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = (texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled_id"))
            .select("labelled_id", "label", _slots("text").alias("slots")).toArrow().sort_by("labelled_id"))
    marks = rows["label"].to_numpy().astype(int)
    slots = [s.values.to_numpy() for s in rows["slots"]]
    fitted = int(len(slots) * (1 - CALIBRATION_SHARE))
    if not len(slots):
        return np.ones(SLOTS), QualityModel(np.zeros(SLOTS), 0.0, 0.0, 0.0)
    order = np.random.default_rng(11).permutation(len(slots))
    slots, marks = [slots[i] for i in order], marks[order]
    scale = log_count_ratios(slots[:fitted], marks[:fitted])
    weights, bias = fit_hinge(slots[:fitted], marks[:fitted], scale)
    margins = np.array([_margin(row, scale, weights, bias) for row in slots[fitted:]])
    return scale, QualityModel(weights, bias, *logistic_fit(margins, marks[fitted:]))


def quality_score(scale: np.ndarray, model: QualityModel) -> Callable[[Column], Column]:
    """A column function from text to the probability that its label is 1; null counts as empty."""
    product, square = (model.weights * scale).astype(np.float32), (scale ** 2).astype(np.float32)
    bias, slope, intercept = model.bias, model.slope, model.intercept

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = [np.zeros(0)]
            for chunk in text_chunks(texts):
                slots, row = chunk_slots(chunk)
                size = len(chunk.starts) - 1
                length = np.sqrt(np.bincount(row, square[slots], size))
                margins = np.bincount(row, product[slots], size) / np.maximum(length, 1e-9) + bias
                out.append(probability(margins, slope, intercept))
            yield pa.array(np.concatenate(out), pa.float64())

    return score
