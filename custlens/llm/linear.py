"""Linear classifiers on bounded samples: hinge loss by dual coordinate descent, and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its id as text, modulo ``folds``; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, wanted: Column, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of up to ``rows`` labelled documents of each class.

    The draw is random but repeatable.  ``wanted`` is a condition on ``doc_id``; an id
    that is labelled twice counts once.
    """
    usable = (labels.where(wanted & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label")))
    drawn = [usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id")).limit(rows) for value in (0, 1)]
    return docs.select("doc_id", "text").join(drawn[0].unionByName(drawn[1]), "doc_id").dropDuplicates(["doc_id"])


def fit_hinge(rows: list[tuple[np.ndarray | slice, np.ndarray]], labels: np.ndarray, size: int,
              cost: np.ndarray, epochs: int = 12, seed: int = 0) -> np.ndarray:
    """Weights of a linear support vector machine.

    ``rows`` are (places, values) of the non-zero features, ``labels`` are 1 or -1, and
    ``cost`` bounds each row's influence.  Each step solves the dual problem for one
    row exactly, in a new random order each epoch.
    """
    weights, alpha = np.zeros(size), np.zeros(len(rows))
    squares = np.array([max(float(v @ v), 1e-12) for _, v in rows])
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            places, values = rows[i]
            margin = labels[i] * float(weights[places] @ values)
            new = min(max(alpha[i] + (1 - margin) / squares[i], 0.0), cost[i])
            if new != alpha[i]:
                weights[places] += (new - alpha[i]) * labels[i] * values
                alpha[i] = new
    return weights


def balanced_cost(labels: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Costs that give both classes the same total."""
    share = np.where(labels > 0, (labels > 0).mean(), (labels <= 0).mean())
    return cost / (2 * np.maximum(share, 1e-9))


def share_weights(positive: np.ndarray, share: float) -> np.ndarray:
    """Row weights under which the positive rows make up ``share`` of the whole."""
    n = max(1, int(positive.sum())), max(1, int((~positive).sum()))
    return np.where(positive, share / n[0], (1 - share) / n[1]) * len(positive)


def fit_calibration(margins: np.ndarray, positive: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities by a logistic curve.

    Newton steps on the weighted likelihood, with a small penalty on the slope's
    distance from 1 so that separable margins keep a finite slope.
    """
    x = np.column_stack([margins, np.ones(len(margins))])
    beta, prior = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (positive - p)) - 0.01 * (beta - prior)
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def probability(margins: np.ndarray, slope: float, shift: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
