"""Joins of the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def raw_full_outer(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Full outer equi-join on differently named keys; NULL keys never match and
    repeated keys multiply.

    Rows without a key join on a hash of their content that no key equals, so
    they spread over all partitions and each source is read once.
    """
    def keyed(df: DataFrame, key: str, side: str) -> DataFrame:
        alone = F.concat(F.lit(f"\0{side}"), F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("string"))
        return df.withColumn(f"_{side}_key", F.coalesce(F.col(key), alone))

    joined = keyed(left, left_key, "left").join(keyed(right, right_key, "right"), F.col("_left_key") == F.col("_right_key"), "full_outer")
    return joined.select(*[left[c] for c in left.columns], *[right[c] for c in right.columns if c not in left.columns])


def key_counts(df: DataFrame, key: str, alias: str = "company_id") -> DataFrame:
    """Rows and latest received_at per key (NULL keys form one group)."""
    return df.groupBy(F.col(key).alias(alias)).agg(
        F.count(F.lit(1)).alias("rows"), F.max("received_at").alias("last_received")
    )
