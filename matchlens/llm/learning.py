"""Linear models for sparse text features, and the labelled samples they learn from."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label_col: str, id_col: str, per_class: int, seed: int = 5) -> tuple[DataFrame, dict]:
    """About ``per_class`` rows of each label, chosen by a hash of the id, and the share taken of each label.

    A label with fewer rows is taken whole.  Rows without a label or an id are left out.
    """
    known = rows.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label_col).count().collect()}
    shares = {label: min(1.0, per_class / n) for label, n in counts.items()}
    if all(s == 1.0 for s in shares.values()):
        return known, shares
    place = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 30)) / float(1 << 30)
    chosen = reduce(lambda a, b: a | b, ((F.col(label_col) == F.lit(k)) & (place < s) for k, s in shares.items()))
    return known.where(chosen), shares


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, size: int, alpha: float = 0.3,
             beta: float = 1.0, l1: float = 0.1, l2: float = 0.1, epochs: int = 4, seed: int = 3) -> np.ndarray:
    """Multinomial logistic regression by follow-the-regularised-leader with an elastic-net penalty.

    Each row is (feature numbers, values); the result has a weight per feature
    and class, exactly zero where the evidence stays under ``l1``.
    """
    used, places = np.unique(np.concatenate([index for index, _ in rows]), return_inverse=True)
    rows = list(zip(np.split(places, np.cumsum([len(index) for index, _ in rows])[:-1]), (value for _, value in rows)))
    z, n = np.zeros((len(used), classes)), np.zeros((len(used), classes))
    target = np.eye(classes)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    for epoch in range(epochs):
        for i in np.random.default_rng(seed + epoch).permutation(len(rows)):
            index, value = rows[i]
            zi, ni = z[index], n[index]
            w = weights(zi, ni)
            g = value[:, None] * (softmax(value @ w) - target[labels[i]])
            grown = ni + g * g
            z[index] = zi + g - (np.sqrt(grown) - np.sqrt(ni)) / alpha * w
            n[index] = grown
    fitted = np.zeros((size, classes), np.float32)
    fitted[used] = weights(z, n)
    return fitted


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of class scores that makes their softmax fit held-back labels best."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.02, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])
