"""Connected components of links between ids, in a table and in a small matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwell.llm.texts import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(`node`, `component`) for the ends of the links `a`-`b`; the component is its smallest id.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. All links end as
    stars around each component's smallest id. Minima are combined before they
    are shuffled, and the joins can be split where a node has many links.
    """
    links = saved(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links"
    )
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = saved(large.distinct(), "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(small.union(lowest.select("a", "low")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = now


def matrix_components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row that it reaches."""
    label = np.full(len(linked), -1)
    for seed in range(len(linked)):
        if label[seed] < 0:
            front = np.zeros(len(linked), bool)
            front[seed] = True
            while front.any():
                label[front] = seed
                front = linked[front].any(axis=0) & (label < 0)
    return label
