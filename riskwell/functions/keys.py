"""Deterministic hash buckets of company keys.

Random splits that depend on partitioning cannot be reproduced; a bucket that
is a pure function of a seed and the key is the same on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(key: Column | str, prefix: str, modulo: int) -> Column:
    """(first eight hex digits of md5(prefix || key), unsigned) mod `modulo`."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(prefix), k))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % modulo).cast("int")


def split_of(key: Column | str, seed: int = 42, validation_pct: int = 20) -> Column:
    """'validation' for buckets at or above 100 - validation_pct, else 'training'."""
    bucket = hash_bucket(key, f"{seed}:", 100)
    return F.when(bucket >= 100 - validation_pct, F.lit("validation")).otherwise(F.lit("training"))
