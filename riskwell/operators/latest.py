"""Latest row per key.

A row_number window filtered to the first row plans as a partial
WindowGroupLimit before the shuffle, so every map task keeps only its best row
per key and a hot key never moves more than one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key under `order`."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_delivery(df: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Each non-NULL key's latest delivered row.

    Latest means greatest received_at, then greatest src_file, then the row
    whose measure texts, compared in column order with NULL first, are smallest.
    """
    order = [F.col("received_at").desc(), F.col("src_file").desc()]
    order += [F.col(m).asc_nulls_first() for m in measures]
    return first_per_key(df.where(F.col(key).isNotNull()), [key], order)
