"""Bankruptcy filings reduced to labels, and checks of their coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_labels(bankruptcies: DataFrame) -> DataFrame:
    """One row per company with at least one known outcome.

    bankrupt is the largest non-NULL outcome, so a later 0 never undoes a 1.
    records counts all its rows, pending (NULL) outcomes included.
    """
    b = F.col("bankrupt")
    return (
        bankruptcies.groupBy("company_id")
        .agg(
            F.max(b).alias("bankrupt"),
            F.count(F.lit(1)).alias("records"),
            (F.count_if(b == 0) > 0).alias("_any0"),
            (F.count_if(b == 1) > 0).alias("_any1"),
            F.min("recorded_at").alias("first_recorded"),
            F.max("recorded_at").alias("last_recorded"),
        )
        .where(F.col("bankrupt").isNotNull())
        .select(
            "company_id",
            F.col("bankrupt").cast("int").alias("bankrupt"),
            "records",
            (F.col("_any0") & F.col("_any1")).alias("conflicting"),
            "first_recorded",
            "last_recorded",
        )
    )


def conflicting_filings(bankruptcies: DataFrame) -> DataFrame:
    """Companies with both a 0 and a 1 outcome, their counts and the latest outcome.

    On equal latest times the outcome 1 wins.
    """
    b = F.col("bankrupt")
    known = bankruptcies.where(b.isNotNull())
    last = F.max_by(F.struct("recorded_at", "bankrupt"), F.struct("recorded_at", "bankrupt"))
    return (
        known.groupBy("company_id")
        .agg(
            F.count_if(b == 0).alias("zeros"),
            F.count_if(b == 1).alias("ones"),
            last.alias("_last"),
        )
        .where((F.col("zeros") > 0) & (F.col("ones") > 0))
        .select(
            "company_id",
            "zeros",
            "ones",
            F.col("_last.bankrupt").cast("int").alias("last_outcome"),
            F.col("_last.recorded_at").alias("last_recorded"),
        )
    )


def attach_labels(companies: DataFrame, bankruptcies: DataFrame, absent_label: int | None = None) -> DataFrame:
    """companies LEFT JOIN labels; with absent_label set, unlabelled companies get it."""
    labels = resolve_labels(bankruptcies).select("company_id", "bankrupt")
    joined = companies.join(labels, "company_id", "left")
    labelled = F.col("bankrupt").isNotNull()
    out = joined.withColumn("labelled", labelled)
    if absent_label is not None:
        out = out.withColumn("bankrupt", F.coalesce(F.col("bankrupt"), F.lit(absent_label)).cast("int"))
    return out
