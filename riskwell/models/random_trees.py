"""Extremely randomised trees, published as a table of rules.

MLlib places every cut where it separates best. Here each node draws a few measures
and one cut for each at random, and keeps the best of these. Trees grow together,
a level at a time: each task reduces its companies to sums per node (numpy), Spark
adds these up, and the driver draws cuts. What it holds is bounded by the number
and depth of the trees, whatever the number of companies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES_SCHEMA = "tree int, node bigint, measure string, threshold double, fill_value double, companies bigint, bankrupt bigint"


def nodes_at(x: np.ndarray, measure: np.ndarray, threshold: np.ndarray, level: int) -> np.ndarray:
    """The node of each row in each tree at `level`; 0 for rows that a leaf above holds."""
    tree, row = np.arange(len(measure))[:, None], np.arange(len(x))
    node = np.ones((len(measure), len(x)), np.int64)
    for _ in range(level):
        m = measure[tree, node]
        node = np.where(m < 0, 0, 2 * node + (x[row, m] >= threshold[tree, node]))
    return node


def grow_trees(
    train: DataFrame, measures: list[str], label: str, trees: int = 40, depth: int = 10, tried: int = 8, seed: int = 42
) -> DataFrame:
    """Rules of `trees` trees grown on all rows of `train`, one row per node.

    Node 1 is the root, and n has children 2n and 2n + 1. A row goes to 2n when its
    measure, or `fill_value` where it has none, is below `threshold`. Leaves have
    no measure. A node is a leaf at `depth`, when its rows have one label, or when none
    of its `tried` cuts parts them. Equal rows give equal trees on any partitioning.
    """
    # Means of decimals do not depend on the order of the rows.
    means = [F.avg(F.col(m).cast("decimal(28,15)")).cast("double").alias(m) for m in measures]
    stats = train.agg(F.count("*").alias("n"), F.sum(label).alias("ones"), *means).first()
    used = [m for m in measures if stats[m] is not None]
    filled = train.select(F.col(label).cast("double").alias("label"), *[F.coalesce(F.col(m), F.lit(stats[m])).alias(m) for m in used])
    filled = filled.persist()
    draw = np.random.default_rng(seed)
    measure = np.full((trees, 2 << depth), -1)
    threshold = np.zeros(measure.shape)
    companies, bankrupt = np.zeros(measure.shape, np.int64), np.zeros(measure.shape, np.int64)
    companies[:, 1], bankrupt[:, 1] = stats.n, stats.ones or 0

    def reduced(level: int, chosen: np.ndarray, start: float, add: Callable, merge: Callable) -> np.ndarray:
        """Two numbers for each node of the level and measure tried there, over all rows."""
        per_node = chosen.shape[1]

        def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.full((2, chosen.size), start)
            for rows in batches:
                x = rows[used].to_numpy(float)
                node = nodes_at(x, measure, threshold, level)
                tree, row = np.nonzero(node)
                slot = (tree << level) + node[tree, row] - (1 << level)
                place = slot[:, None] * per_node + np.arange(per_node)
                add(sums, place, x[row[:, None], chosen[slot]], rows["label"].to_numpy()[row])
            found = np.flatnonzero((sums != start).any(axis=0))
            yield pd.DataFrame({"place": found, "a": sums[0, found], "b": sums[1, found]})

        total = filled.mapInPandas(task, "place long, a double, b double").groupBy("place").agg(merge("a"), merge("b")).toPandas()
        out = np.full((2, chosen.size), start)
        out[:, total.iloc[:, 0].to_numpy(np.int64)] = total.iloc[:, 1:].to_numpy(float).T
        return out.reshape(2, *chosen.shape)

    def ranges(sums, place, value, _):
        # The range as two minima: of the values and of the values turned negative.
        np.minimum.at(sums[0], place.ravel(), value.ravel())
        np.minimum.at(sums[1], place.ravel(), -value.ravel())

    for level in range(depth if used else 0):
        here = slice(1 << level, 2 << level)
        n, ones = companies[:, here].ravel(), bankrupt[:, here].ravel()
        mixed = (ones > 0) & (ones < n)
        if not mixed.any():
            break
        chosen = draw.random((len(n), len(used))).argsort(axis=1)[:, :tried]
        low, high = reduced(level, chosen, np.inf, ranges, F.min)
        spread = np.where(np.isfinite(low), -high - low, 0.0)
        cut = np.where(np.isfinite(low), low, 0.0) + draw.random(chosen.shape) * spread

        def below(sums, place, value, labels):
            left = value < cut.ravel()[place]
            sums[0] += np.bincount(place[left], minlength=cut.size)
            sums[1] += np.bincount(place[left], np.broadcast_to(labels[:, None], left.shape)[left], cut.size)

        left, left_ones = reduced(level, chosen, 0.0, below, F.sum)
        right, right_ones = n[:, None] - left, ones[:, None] - left_ones
        # The greatest sum has the least Gini impurity on both sides.
        parts = (left > 0) & (right > 0) & mixed[:, None]
        purity = np.where(parts, left_ones**2 / np.maximum(left, 1) + right_ones**2 / np.maximum(right, 1), -1.0)
        best = purity.argmax(axis=1)
        slot = np.flatnonzero(parts.any(axis=1))
        best, tree, node = best[slot], slot >> level, (slot & ((1 << level) - 1)) + (1 << level)
        measure[tree, node], threshold[tree, node] = chosen[slot, best], cut[slot, best]
        companies[tree, 2 * node], bankrupt[tree, 2 * node] = left[slot, best], left_ones[slot, best]
        companies[tree, 2 * node + 1], bankrupt[tree, 2 * node + 1] = right[slot, best], right_ones[slot, best]
    filled.unpersist()

    exists = companies > 0
    exists[:, 1] = True
    rows = []
    for tree, node in np.argwhere(exists).tolist():
        name = used[measure[tree, node]] if measure[tree, node] >= 0 else None
        rule = (name, float(threshold[tree, node]), stats[name]) if name else (None, None, None)
        rows.append((tree, node, *rule, int(companies[tree, node]), int(bankrupt[tree, node])))
    return train.sparkSession.createDataFrame(rows, RULES_SCHEMA)


def rule_scores(rules: DataFrame, companies: DataFrame, measures: list[str], keep: list[str]) -> DataFrame:
    """keep... and `probability`: the mean share of bankrupt companies in the leaves that each company reaches.

    Companies walk down all trees at once, by one join with the rules per level.
    `keep` must tell companies apart.
    """
    size = rules.agg(F.max("tree").alias("last"), F.max("node").alias("deepest")).first()
    values = F.create_map(*[c for m in measures for c in (F.lit(m), F.col(m).cast("double"))])
    at = companies.select(*keep, values.alias("values"), F.explode(F.sequence(F.lit(0), F.lit(size["last"]))).alias("tree"))
    at = at.withColumn("node", F.lit(1).cast("bigint"))
    steps = rules.select("tree", "node", "measure", "threshold", "fill_value")
    for _ in range(size.deepest.bit_length() - 1):
        value = F.coalesce(F.element_at("values", F.col("measure")), F.col("fill_value"))
        below = 2 * F.col("node") + F.when(value < F.col("threshold"), 0).otherwise(1)
        node = F.when(F.col("measure").isNull(), F.col("node")).otherwise(below)
        at = at.join(steps, ["tree", "node"]).select(*keep, "values", "tree", node.alias("node"))
    leaves = rules.select("tree", "node", F.try_divide("bankrupt", "companies").alias("share"))
    return at.join(leaves, ["tree", "node"]).groupBy(*keep).agg(F.avg("share").alias("probability"))
