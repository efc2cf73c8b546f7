"""The profiles feed: requests, retries, current profiles and arrival statistics."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskwell.functions import measures as mx
from riskwell.functions.timeparts import utc_date, utc_month
from riskwell.operators.latest import first_per_key

_DAY_US = 86_400_000_000


def first_deliveries(profiles: DataFrame) -> DataFrame:
    """One row per request_id: its first delivery (earliest received_at, then smallest src_file).

    Rows equal in request_id and src_file are copies, so the choice is unique.
    """
    return first_per_key(profiles, ["request_id"], [F.col("received_at").asc(), F.col("src_file").asc()])


def request_deliveries(profiles: DataFrame) -> DataFrame:
    """Per request_id: deliveries (all rows) and files (distinct src_file)."""
    return profiles.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("src_file").alias("files")
    )


def late(received: Column, submitted: Column) -> Column:
    """Received more than one day after submission."""
    return (F.unix_micros(received) - F.unix_micros(submitted)) > F.lit(_DAY_US)


def current_profiles(profiles: DataFrame) -> DataFrame:
    """Per company the current request: greatest submitted_at, then greatest request_id,
    then earliest received_at and smallest src_file."""
    rows = profiles.where(F.col("company_id").isNotNull())
    order = [
        F.col("submitted_at").desc(),
        F.col("request_id").desc(),
        F.col("received_at").asc(),
        F.col("src_file").asc(),
    ]
    return first_per_key(rows, ["company_id"], order)


def name_variants(profiles: DataFrame) -> DataFrame:
    """Per company: rows, exact spellings, normalised forms and the most frequent spelling.

    Spellings are counted per (company, name) first, so the Python normaliser
    only sees distinct spellings.
    """

    def name_form(names: pd.Series) -> pd.Series:
        # NFC-normalised, trimmed, white space collapsed to single spaces, lower-cased.
        def one(s: str | None) -> str | None:
            if s is None:
                return None
            return re.sub(r"\s+", " ", unicodedata.normalize("NFC", s).strip()).lower()

        return names.map(one)

    form = F.pandas_udf(name_form, "string")
    per_name = (
        profiles.where(F.col("company_id").isNotNull() & F.col("company").isNotNull())
        .groupBy("company_id", "company")
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("form", form(F.col("company")))
    )
    best = F.min(F.struct((-F.col("c")).alias("neg"), F.col("company").alias("name")))
    return per_name.groupBy("company_id").agg(
        F.sum("c").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("spellings"),
        F.count_distinct("form").alias("forms"),
        best["name"].alias("canonical_name"),
    )


def validate_requests(requests: DataFrame, measures: list[str], max_missing: int = 5) -> DataFrame:
    """Per request: missing and out-of-range measure counts, accepted flag and reason."""
    missing = sum((F.when(~mx.is_number_text(m), 1).otherwise(0) for m in measures), F.lit(0))
    out = sum(
        (F.when(mx.is_number_text(m) & mx.in_unit_range(mx.to_double(m)).isNull(), 1).otherwise(0) for m in measures),
        F.lit(0),
    )
    no_key = F.col("company_id").isNull() | (mx.trimmed("company_id") == "")
    v = requests.select("request_id", "company_id", missing.cast("int").alias("missing_measures"), out.cast("int").alias("out_of_range"), no_key.alias("_nokey"))
    reason = (
        F.when(F.col("_nokey"), F.lit("missing_company_id"))
        .when(F.col("missing_measures") + F.col("out_of_range") > max_missing, F.lit("too_few_measures"))
    )
    return v.select(
        "request_id", "company_id", "missing_measures", "out_of_range", reason.isNull().alias("accepted"), reason.alias("reason")
    )


def monthly_distinct(profiles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC month of submission: rows, exact requests and an estimate of distinct companies."""
    by_month = profiles.withColumn("month", utc_month(F.col("submitted_at"))).groupBy("month")
    # Apart from the exact count, the sketches stay one per month and task.
    companies = by_month.agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("company_id", rsd).alias("approx_companies")
    )
    requests = by_month.agg(F.count_distinct("request_id").alias("requests"))
    return companies.join(requests, companies.month.eqNullSafe(requests.month)).select(
        companies.month, "rows", "requests", "approx_companies"
    )


def top_companies(profiles: DataFrame, k: int = 20) -> DataFrame:
    """The k companies with the most distinct requests (ties by company_id).

    The top k are taken with a bounded sort-and-limit (each task keeps k rows).
    """
    rows = profiles.where(F.col("company_id").isNotNull())
    per = rows.groupBy("company_id").agg(
        F.count_distinct("request_id").alias("requests"), F.count(F.lit(1)).alias("rows")
    )
    # One number: distinct requests with a company key, the denominator of share.
    total = rows.agg(F.count_distinct("request_id")).first()[0]
    top = per.orderBy(F.col("requests").desc(), F.col("company_id")).limit(k)
    # At most k rows remain, so ranking them needs no partitioning.
    w = Window.orderBy(F.col("requests").desc(), F.col("company_id"))
    return top.withColumn("_total", F.lit(total)).select(
        F.row_number().over(w).cast("int").alias("rank"),
        "company_id",
        "requests",
        "rows",
        (F.col("requests") / F.col("_total")).cast("double").alias("share"),
    )


def daily_volume(profiles: DataFrame) -> DataFrame:
    """Per UTC day of arrival: files, rows, requests, repeats, late rows and missing identifiers."""
    day = utc_date(F.col("received_at"))
    per_day = profiles.groupBy(day.alias("day")).agg(
        F.count_distinct("src_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("request_id").alias("requests"),
        F.count_if(late(F.col("received_at"), F.col("submitted_at"))).alias("late_rows"),
        F.count_if(F.col("company_id").isNull()).alias("missing_company_id"),
        F.count_if(F.col("company").isNull()).alias("missing_company"),
    )
    firsts = (
        profiles.groupBy("request_id")
        .agg(F.min("received_at").alias("_first"))
        .groupBy(utc_date(F.col("_first")).alias("day"))
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    return per_day.join(firsts, "day", "left").select(
        "day",
        "files",
        "rows",
        "requests",
        (F.col("rows") - F.coalesce(F.col("_new"), F.lit(0))).alias("repeat_rows"),
        "late_rows",
        "missing_company_id",
        "missing_company",
    )
