"""Predict groups of rows with classifiers that never saw them, for several penalties at once.

All classifiers, one per penalty and group left out, minimize the objective of
:mod:`heatgrid.operators.model` by Newton's method. They share every pass over the
data: tasks add up each one's gradient and curvature over their rows, these sums are
added per classifier, and only the new coefficients come back. So the number of jobs
doesn't grow with the number of groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 60
# A Newton step that promises less than this much of the loss per row ends the search.
TOLERANCE = 1e-12
SUMS = "model int, sums array<double>"


@dataclass
class Task:
    """One classifier: its penalty, the group it doesn't see, and statistics of the rows it does."""

    penalty: float
    group: str
    weights: np.ndarray  # per class; 0 for a class that is absent
    scale: np.ndarray  # deviation of each feature
    coefficients: np.ndarray  # classes x (features, intercept)

    def ridge(self) -> np.ndarray:
        """Factor of each squared coefficient in the penalty; the classifier's features are divided by ``scale``."""
        return np.tile(np.append(self.scale ** 2 / self.penalty, 0.0), (len(self.weights), 1))

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = np.where(self.weights > 0, x @ self.coefficients.T, -np.inf)
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def _tasks(rows: DataFrame, penalties: Sequence[float], classes: int, features: int) -> list[Task]:
    """The classifiers to fit, from sums per group and class."""
    value = lambda i: F.get("x", F.lit(i))
    sums = rows.groupBy("group", "y").agg(F.count("*").alias("n"), F.array(*[F.sum(value(i)) for i in range(features)]).alias(
        "s"), F.array(*[F.sum(value(i) * value(i)) for i in range(features)]).alias("q")).collect()
    tasks = []
    for group in sorted({r.group for r in sums}):
        seen = [r for r in sums if r.group != group]
        counts = np.bincount([r.y for r in seen], [r.n for r in seen], classes) if seen else np.zeros(classes)
        present, n = (counts > 0).sum(), counts.sum()
        if present < 2:
            raise ValueError(f"The rows outside group {group!r} hold {present} classes; a classifier needs two.")
        mean = np.sum([r.s for r in seen], axis=0) / n
        variance = np.sum([r.q for r in seen], axis=0) / n - mean ** 2
        # A feature that is constant outside the group keeps its scale.
        scale = np.where(variance > 1e-12, np.sqrt(np.maximum(variance, 1e-300)), 1.0)
        weights = np.where(counts > 0, n / (present * np.maximum(counts, 1)), 0.0)
        tasks += [Task(float(c), group, weights, scale, np.zeros((classes, features + 1))) for c in penalties]
    return tasks


def _arrays(batch: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.stack(batch["x"].to_numpy()), np.ones(len(batch))])


def _sums(rows: DataFrame, tasks: dict[int, Task]) -> dict[int, np.ndarray]:
    """Loss, gradient and curvature of classifiers over their rows."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            x, y, groups = _arrays(batch), batch["y"].to_numpy(), batch["group"].to_numpy()
            for number, task in tasks.items():
                w = task.weights[y] * (groups != task.group)
                p = task.probabilities(x)
                true = np.eye(len(task.weights))[y]
                loss = -(w * np.log(np.maximum(p[np.arange(len(y)), y], 1e-300))).sum()
                gradient = ((p - true) * w[:, None]).T @ x
                k, d = gradient.shape
                curve = np.zeros((k, d, k, d))
                for i in range(k):
                    for j in range(i, k):
                        part = (x * (w * p[:, i] * ((i == j) - p[:, j]))[:, None]).T @ x
                        curve[i, :, j], curve[j, :, i] = part, part
                sums = np.concatenate([[loss], gradient.ravel(), curve.ravel()])
                total[number] = total.get(number, 0.0) + sums
        yield pd.DataFrame({"model": list(total), "sums": list(total.values())}).astype({"model": "int32"})

    width = 1 + next(iter(tasks.values())).coefficients.size * (next(iter(tasks.values())).coefficients.size + 1)
    found = rows.mapInPandas(add, SUMS).groupBy("model").agg(
        F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums"))
    return {r.model: np.array(r.sums) for r in found.collect()}


def fit_without_groups(rows: DataFrame, penalties: Sequence[float], classes: int, features: int) -> list[Task]:
    """A classifier for every penalty and every group, fitted on the rows outside the group.

    ``rows`` is a stored table of ``group``, class number ``y`` and features
    ``x``, best about standardized. A step that makes the objective larger is
    halved.
    """
    tasks = _tasks(rows, penalties, classes, features)
    open_tasks, best = dict(enumerate(tasks)), {}
    for _ in range(MAX_STEPS):
        sums = _sums(rows, open_tasks)
        for number, task in list(open_tasks.items()):
            size, ridge, at = task.coefficients.size, task.ridge().ravel(), task.coefficients.ravel()
            loss, gradient = sums[number][0] + (ridge * at ** 2).sum() / 2, sums[number][1:size + 1] + ridge * at
            if number in best and loss > best[number][0] + 1e-9 * abs(loss):
                value, start, step = best[number]
                best[number] = value, start, step / 2
                task.coefficients = (start - step / 2).reshape(task.coefficients.shape)
                continue
            curve = sums[number][size + 1:].reshape(size, size) + np.diag(ridge)
            # The intercepts may all move by one amount; the smallest step is taken.
            step = np.linalg.lstsq(curve, gradient, rcond=1e-12)[0]
            best[number] = loss, at, step
            task.coefficients = (at - step).reshape(task.coefficients.shape)
            if gradient @ step <= TOLERANCE * abs(loss):
                del open_tasks[number]
        if not open_tasks:
            return tasks
    raise RuntimeError(f"{len(open_tasks)} classifiers did not settle in {MAX_STEPS} steps.")


def predict_groups(rows: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """(penalty, y, predicted, n): how often rows of class ``y`` were given each class by those that never saw them."""
    of_group: dict[str, list[Task]] = {}
    for task in tasks:
        of_group.setdefault(task.group, []).append(task)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, part in batch.groupby("group"):
                for task in of_group[group]:
                    found = pd.DataFrame({"y": part["y"], "predicted": task.probabilities(_arrays(part)).argmax(axis=1)})
                    yield found.value_counts().rename("n").reset_index().assign(penalty=task.penalty)[
                        ["penalty", "y", "predicted", "n"]]

    found = rows.mapInPandas(predict, "penalty double, y int, predicted int, n long")
    return found.groupBy("penalty", "y", "predicted").agg(F.sum("n").alias("n"))
