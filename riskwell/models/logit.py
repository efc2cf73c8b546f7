"""Unpenalised logistic regression with standard errors, for a few measures over any number of rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_logit(rows: DataFrame, features: list[str], label: str, steps: int = 50) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients of `features` that maximise the likelihood, and their standard errors.

    Newton's method; Spark adds up the gradient and the information matrix in one
    aggregate a step. None when there is no unique finite maximum: no rows, one
    label only, separable labels or dependent features.
    """
    x = [F.lit(1.0), *[F.col(f) for f in features]]
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    weights = np.zeros(len(x))
    for _ in range(steps):
        odds = F.exp(-sum((F.lit(float(w)) * v for w, v in zip(weights, x)), F.lit(0.0)))
        scored = rows.withColumn("_p", 1 / (1 + odds))
        spread = F.col("_p") * (1 - F.col("_p"))
        sums = scored.agg(
            *[F.sum((F.col(label) - F.col("_p")) * v) for v in x], *[F.sum(spread * x[i] * x[j]) for i, j in pairs]
        ).first()
        if sums[0] is None or not np.all(np.isfinite(sums)):
            return None
        information = np.zeros((len(x), len(x)))
        for (i, j), value in zip(pairs, sums[len(x):]):
            information[i, j] = information[j, i] = value
        if not information.any() or np.linalg.cond(information) > 1e12:
            return None
        step = np.linalg.solve(information, np.array(sums[: len(x)]))
        weights += step
        if np.abs(step).max() < 1e-9:
            return weights[1:], np.sqrt(np.diag(np.linalg.inv(information)))[1:]
    return None
