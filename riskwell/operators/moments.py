"""Pairwise-complete co-moments of many columns in one pass.

Correlating k measures pairwise over rows where both are present needs, per
pair, the row count and the sums of a, b, a^2, b^2 and ab over those rows.
Written as k(k-1)/2 separate Spark aggregates this becomes thousands of
aggregate buffers in one generated method; instead each Arrow batch is reduced
with a few k-by-k matrix products (numpy, inside the task) and the per-batch
matrices are summed with an ordinary Spark group-by. Values are shifted by a
constant before squaring, which leaves covariances unchanged and limits
cancellation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STATS = ["n", "sa", "sb", "saa", "sbb", "sab", "ones"]
_RANGE = ["min_a", "max_a", "min_b", "max_b"]


def _schema() -> T.StructType:
    fields = [T.StructField("measure_a", T.StringType()), T.StructField("measure_b", T.StringType())]
    fields += [T.StructField(s, T.LongType() if s in ("n", "ones") else T.DoubleType()) for s in _STATS]
    fields += [T.StructField(s, T.DoubleType()) for s in _RANGE]
    return T.StructType(fields)


def pairwise_moments(
    df: DataFrame,
    measures: list[str],
    shift: float = 0.5,
    decimals: dict[str, str] | None = None,
) -> DataFrame:
    """Per unordered pair (in list order): n, shifted sums and, with `decimals`,
    the count of rows whose two DECIMAL(28,9) values add up to exactly 1."""
    pairs = list(combinations(range(len(measures)), 2))
    ia = np.array([a for a, _ in pairs], dtype=int)
    ib = np.array([b for _, b in pairs], dtype=int)
    names_a = [measures[a] for a, _ in pairs]
    names_b = [measures[b] for _, b in pairs]
    dec_cols = [decimals[m] for m in measures] if decimals else []
    cols = [F.col(m).cast("double").alias(f"_x{i}") for i, m in enumerate(measures)]
    # Decimals are carried as exact integers of nano-units for the sum-to-one test.
    cols += [
        (F.col(c) * F.lit(1_000_000_000)).try_cast("long").alias(f"_d{i}") for i, c in enumerate(dec_cols)
    ]
    k = len(measures)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((k, k), dtype=np.int64)
        s1 = np.zeros((k, k))
        s2 = np.zeros((k, k))
        sxy = np.zeros((k, k))
        ones = np.zeros(len(pairs), dtype=np.int64)
        low = np.full((k, k), np.inf)  # [a, b]: least a over rows where b is present
        high = np.full((k, k), -np.inf)
        seen = False
        for pdf in batches:
            seen = True
            x = pdf[[f"_x{i}" for i in range(k)]].to_numpy(dtype=float, na_value=np.nan)
            present = ~np.isnan(x)
            m = present.astype(np.float64)
            x0 = np.where(present, x - shift, 0.0)
            n += (m.T @ m).astype(np.int64)
            s1 += x0.T @ m  # [a, b]: sum of a over rows where b is present
            s2 += (x0 * x0).T @ m
            sxy += x0.T @ x0
            for b in range(k):
                both_in = present & present[:, b : b + 1]
                low[:, b] = np.minimum(low[:, b], np.where(both_in, x, np.inf).min(axis=0, initial=np.inf))
                high[:, b] = np.maximum(high[:, b], np.where(both_in, x, -np.inf).max(axis=0, initial=-np.inf))
            if dec_cols:
                d = pdf[[f"_d{i}" for i in range(k)]]
                dv = d.to_numpy(dtype=float, na_value=np.nan)
                both = present[:, ia] & present[:, ib]
                ones += (both & (dv[:, ia] + dv[:, ib] == 1_000_000_000)).sum(axis=0)
        if not seen:
            return
        yield pd.DataFrame(
            {
                "measure_a": names_a,
                "measure_b": names_b,
                "n": n[ia, ib],
                "sa": s1[ia, ib],
                "sb": s1[ib, ia],
                "saa": s2[ia, ib],
                "sbb": s2[ib, ia],
                "sab": sxy[ia, ib],
                "ones": ones,
                "min_a": low[ia, ib],
                "max_a": high[ia, ib],
                "min_b": low[ib, ia],
                "max_b": high[ib, ia],
            }
        )

    partial = df.select(*cols).mapInPandas(reduce, _schema())
    return partial.groupBy("measure_a", "measure_b").agg(
        *[F.sum(s).alias(s) for s in _STATS],
        *[(F.min if s.startswith("min") else F.max)(s).alias(s) for s in _RANGE],
    )


def pearson_from_moments(moments: DataFrame) -> DataFrame:
    """Add correlation: sample covariance over the product of sample deviations,
    NULL when n < 2 or either measure is constant over the shared rows."""
    n = F.col("n").cast("double")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    varies = (F.col("min_a") < F.col("max_a")) & (F.col("min_b") < F.col("max_b"))
    ok = (F.col("n") >= 2) & varies & (va > 0) & (vb > 0)
    return moments.withColumn("correlation", F.when(ok, cov / F.sqrt(va * vb)))
