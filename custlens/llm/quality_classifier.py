"""Score texts for quality with a support vector machine on naive Bayes features.

A text's features are which n-grams it has: of words, and of word shapes (case,
digits, punctuation, repetition), which also speak for words never seen before.
Each n-gram is scaled by the logarithm of how much more often good texts have it,
and a linear hinge-loss model weighs these.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.common import read
from custlens.llm.linear import (balanced_cost, fit_calibration, fit_hinge, fold, probability, training_sample)

BITS = 18
_RUN = re.compile(r"(.)\1+")
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordCodes(dict):
    """Per word a hash of it (upper 40 bits) and one of its shape (lower 24)."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        text = word.decode("utf-8", "replace")
        classes = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in text)
        shape = xxhash.xxh3_64_intdigest(_RUN.sub(r"\1", classes).encode("utf-8", "replace"))
        self[word] = code = (xxhash.xxh3_64_intdigest(word.lower()) >> 24 << 24) | (shape >> 40)
        return code


_codes = _WordCodes()


def features(text: str | None) -> np.ndarray:
    """Places of the n-grams that a whole text has; none for an empty one."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return np.array([], np.int64)
    codes = np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))
    word, shape = codes >> np.uint64(24), codes & np.uint64(0xFFFFFF)
    shape[1:][word[1:] == word[:-1]] = 0  # the same word again
    a, b, c, d, e, f, g, h = _FACTORS
    grams = np.concatenate([word * a, word[:-1] * b + word[1:] * c, shape * d, shape[:-1] * e + shape[1:] * f,
                            shape[:-2] * g + shape[1:-1] * h + shape[2:] * a])
    return np.unique(grams >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class QualityModel:
    """Weight times ratio, and squared ratio, per n-gram; bias; calibration."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, places: np.ndarray) -> float:
        return float(self.weights[places].sum() / np.sqrt(self.squares[places].sum() + 1e-9)) + self.bias

    def scores(self, found: list[np.ndarray]) -> np.ndarray:
        return probability(np.array([self.margin(f) for f in found]), self.slope, self.shift)


def train(sample: DataFrame) -> QualityModel:
    """Fit on ``doc_id``, ``text`` and ``label`` of a bounded sample; a fifth of it sets the calibration.

    Only the texts' features reach the driver, at most 2**18 places for each.  With one
    class alone all scores lean to it.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), batch.column("label").cast(pa.int32()), pa.array(
                [features(t.as_py()) for t in batch.column("text")], pa.list_(pa.int64()))], ["doc_id", "label", "places"])

    rows = sorted(sample.select("doc_id", "label", "text")
                  .mapInArrow(extract, "doc_id long, label int, places array<long>").collect())
    found = [np.array(r["places"], np.int64) for r in rows]
    labels = np.array([1 if r["label"] else -1 for r in rows])
    later = np.arange(len(rows)) % 5 == 0
    counts = {}
    for sign in (1, -1):
        mine = [f for f, y, kept in zip(found, labels, later) if y == sign and not kept]
        total = np.bincount(np.concatenate([*mine, np.array([], np.int64)]), minlength=1 << BITS) + 1.0
        counts[sign] = total / (len(mine) + 2)
    ratio = np.log(counts[1] / counts[-1])
    scaled = []
    for f, kept in zip(found, later):
        if not kept:
            values = ratio[f] / np.sqrt((ratio[f] ** 2).sum() + 1e-9)
            scaled.append((np.append(f, 1 << BITS), np.append(values, 1.0)))  # the last one is the bias
    fitted = fit_hinge(scaled, labels[~later], (1 << BITS) + 1, balanced_cost(labels[~later]))
    model = QualityModel((fitted[:-1] * ratio).astype(np.float32), (ratio ** 2).astype(np.float32), float(fitted[-1]), 1, 0)
    margins = np.array([model.margin(f) for f, kept in zip(found, later) if kept])
    positive = labels[later] > 0
    model.slope, model.shift = fit_calibration(margins, positive, balanced_cost(np.where(positive, 1, -1)))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row's whole text."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores([features(t.as_py()) for t in batch.column("text")])
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(scores, pa.float64())], ["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def run_quality_scores(spark: SparkSession, tables_dir: str, sample_rows: int = 4000, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learnt from up to ``sample_rows`` labelled ones of each class outside the held-out fold."""
    docs = read(spark, tables_dir, "documents")
    model = train(training_sample(docs, read(spark, tables_dir, "labels"), "quality", fold("doc_id", 5) != 0, sample_rows))
    return score_quality(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
