"""Audits of the raw sources: keys, matches between sources and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwell.operators.joins import key_counts


def row_digest(df: DataFrame):
    """SHA-256 of a row's JSON encoding; equal rows, and in practice only they, share it."""
    cols = [
        F.unix_micros(F.col(f"`{f.name}`")).alias(f.name) if f.dataType.typeName() == "timestamp" else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def key_audit(df: DataFrame, source: str, key: str) -> DataFrame:
    """One row: rows, NULL keys, distinct and repeated keys, duplicate rows, heaviest key.

    Exact duplicate rows share their key, so one chain of aggregations does it
    all: distinct rows with their counts, then per key (rows and distinct rows,
    combined map-side, so a hot key is cheap), then one global row. Rows are
    compared through the SHA-256 digest of their JSON encoding (timestamps as
    microseconds), so the shuffle carries a key and 64 characters per row
    instead of the whole row.
    """
    per_row = df.groupBy(F.col(key), row_digest(df).alias("_row")).agg(F.count(F.lit(1)).alias("_c"))
    per_key = per_row.groupBy(F.col(key).alias("k")).agg(
        F.sum("_c").alias("c"), F.count(F.lit(1)).alias("d")
    )
    heaviest = F.min(F.when(F.col("k").isNotNull(), F.struct((-F.col("c")).alias("neg"), F.col("k").alias("k"))))
    return per_key.agg(
        F.sum("c").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("c"))), F.lit(0)).alias("null_keys"),
        F.count("k").alias("distinct_keys"),
        F.count_if(F.col("k").isNotNull() & (F.col("c") >= 2)).alias("repeated_keys"),
        (F.sum("c") - F.sum("d")).alias("duplicate_rows"),
        heaviest.alias("_top"),
    ).select(
        F.lit(source).alias("source"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.col("null_keys").cast("long").alias("null_keys"),
        "distinct_keys",
        "repeated_keys",
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.col("_top.k").alias("top_key"),
        (-F.col("_top.neg")).cast("long").alias("top_key_rows"),
    )


def key_match(fin: DataFrame, rat: DataFrame, fin_key: str, rat_key: str) -> DataFrame:
    """How keys match between two sources, and the size of their raw full outer join.

    Works on per-key row counts, so no pair of rows is ever formed.
    """
    f = key_counts(fin, fin_key).select("company_id", F.col("rows").alias("fr"))
    r = key_counts(rat, rat_key).select("company_id", F.col("rows").alias("rr"))
    both = f.join(r, f["company_id"] == r["company_id"], "full_outer").select(
        f["company_id"].alias("fk"), r["company_id"].alias("rk"), "fr", "rr"
    )
    matched = F.col("fk").isNotNull() & F.col("rk").isNotNull()
    f_only = F.col("fr").isNotNull() & F.col("rr").isNull()
    r_only = F.col("rr").isNotNull() & F.col("fr").isNull()
    raw = F.when(matched, F.col("fr") * F.col("rr")).when(f_only, F.col("fr")).when(r_only, F.col("rr"))
    return both.agg(
        F.count_if(matched).alias("matched_keys"),
        F.count_if(f_only & F.col("fk").isNotNull()).alias("financials_only_keys"),
        F.count_if(r_only & F.col("rk").isNotNull()).alias("ratios_only_keys"),
        F.coalesce(F.sum(F.when(F.col("fr").isNotNull() & F.col("fk").isNull(), F.col("fr"))), F.lit(0))
        .cast("long")
        .alias("financials_null_rows"),
        F.coalesce(F.sum(F.when(F.col("rr").isNotNull() & F.col("rk").isNull(), F.col("rr"))), F.lit(0))
        .cast("long")
        .alias("ratios_null_rows"),
        F.coalesce(F.sum(raw), F.lit(0)).cast("long").alias("raw_join_rows"),
    )


def unmatched_keys(fin: DataFrame, rat: DataFrame, fin_key: str, rat_key: str) -> DataFrame:
    """Keys found in exactly one source, with their rows and latest arrival there."""
    f = key_counts(fin.where(F.col(fin_key).isNotNull()), fin_key)
    r = key_counts(rat.where(F.col(rat_key).isNotNull()), rat_key)
    f_only = f.join(r, "company_id", "left_anti").withColumn("side", F.lit("financials_only"))
    r_only = r.join(f, "company_id", "left_anti").withColumn("side", F.lit("ratios_only"))
    return f_only.unionByName(r_only).select("company_id", "side", "rows", "last_received")


def restatements(df: DataFrame, source: str, key: str, measures: list[str]) -> DataFrame:
    """Keys whose measure texts changed between deliveries.

    A version is a distinct tuple of measure texts (NULL equal to NULL). The
    first group-by folds identical re-deliveries map-side; the second works on
    distinct versions only.
    """
    versions = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, *measures)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min("received_at").alias("_first"),
            F.max("received_at").alias("_last"),
        )
    )
    changed = []
    for m in measures:
        c = F.col(m)
        differs = (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
        changed.append(F.when(F.coalesce(differs, F.lit(False)), F.lit(m)))
    return (
        versions.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_rows").cast("long").alias("rows"),
            F.min("_first").alias("first_received"),
            F.max("_last").alias("last_received"),
            F.array_compact(F.array(*changed)).alias("changed_measures"),
        )
        .where(F.col("versions") >= 2)
        .select(
            F.lit(source).alias("source"),
            F.col(key).alias("company_id"),
            "versions",
            "rows",
            "first_received",
            "last_received",
            "changed_measures",
        )
    )
