"""A small logistic regression for bounded samples of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrid.llm.tables import unit_hash


def bounded_sample(rows: DataFrame, label: str, per_class: int, key: str = "doc_id") -> tuple[DataFrame, dict[int, float]]:
    """About ``per_class`` rows of each label 0 and 1, chosen by key, and the share of each label that was taken."""
    counts = {int(k): n for k, n in rows.filter(F.col(label).isin(0, 1)).groupBy(label).count().collect()}
    taken = {k: min(1.0, per_class / n) for k, n in counts.items()}
    wanted = F.lit(False)
    for k, share in taken.items():
        wanted = wanted | ((F.col(label) == k) & (unit_hash(F.lit(3), key) < share))
    return rows.filter(wanted), taken


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> tuple[float, np.ndarray]:
    """Intercept and coefficients by Newton's method with an L2 penalty on standardised inputs.

    With one label only, the coefficients are 0 and the intercept is the
    smoothed log odds of that label.
    """
    total = weight.sum()
    if total == 0 or len(set(y)) < 2:
        ones = (weight * y).sum()
        return float(np.log((ones + 0.5) / (total - ones + 0.5))), np.zeros(x.shape[1])
    mean, spread = x.mean(axis=0), x.std(axis=0)
    spread[spread < 1e-12] = 1.0
    z = np.column_stack([np.ones(len(x)), (x - mean) / spread])
    ridge = np.diag([1e-6, *[penalty] * x.shape[1]])
    w = np.zeros(z.shape[1])

    def loss(w: np.ndarray) -> float:
        score = z @ w
        return (weight * (np.logaddexp(0, score) - y * score)).sum() + w @ ridge @ w / 2

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -35, 35)))
        slope = z.T @ (weight * (p - y)) + ridge @ w
        curve = (z * (weight * p * (1 - p))[:, None]).T @ z + ridge
        step, size = np.linalg.solve(curve, slope), 1.0
        while loss(w - size * step) > loss(w) and size > 1e-6:
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    slopes = w[1:] / spread
    return float(w[0] - slopes @ mean), slopes


def probability(intercept: float, slopes: np.ndarray, inputs: list[Column]) -> Column:
    """The fitted model's probability of label 1 as a column expression."""
    score = F.lit(float(intercept))
    for slope, value in zip(slopes, inputs):
        score = score + F.lit(float(slope)) * value
    return 1 / (1 + F.exp(-score))
