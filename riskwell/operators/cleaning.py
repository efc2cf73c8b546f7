"""Cleaning of delivered measure text: typed values, invalid cells, quarantine."""

from __future__ import annotations

from pyspark.ml.feature import Imputer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwell.functions import measures as mx


def cast_decimal(df: DataFrame, cols: list[str], precision: int = 28, scale: int = 9, strict: bool = False) -> DataFrame:
    """Convert text columns to DECIMAL(precision, scale), rounding half away from zero.

    Lenient (default): trimmed text that is a plain or scientific number is
    converted, anything else becomes NULL. Strict: a plain cast, which fails the
    job on the first value that is not a number (ANSI mode).
    """
    dtype = f"decimal({precision},{scale})"

    def conv(c: str):
        if strict:
            return F.col(c).cast(dtype)
        return F.when(mx.is_number_text(c), mx.trimmed(c).try_cast(dtype))

    return df.select(*[conv(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def invalid_columns(measures: list[str]):
    """Names of the measures whose text is present but not a number, in column order."""
    return F.array_compact(F.array(*[F.when(mx.is_invalid_text(m), F.lit(m)) for m in measures]))


def clean_values(df: DataFrame, measures: list[str], keep: list[str]) -> DataFrame:
    """keep..., each measure as DECIMAL(28,9) (missing or invalid -> NULL), invalid_columns."""
    return df.select(
        *keep,
        *[mx.to_decimal(m).alias(m) for m in measures],
        invalid_columns(measures).alias("invalid_columns"),
    )


def unparsable_cells(df: DataFrame, source: str, key: str, measures: list[str]) -> DataFrame:
    """One row per measure cell that is present but not a number."""
    long = df.select(key, "src_file", "received_at", *measures).unpivot(
        [key, "src_file", "received_at"], measures, "measure", "raw_text"
    )
    return long.where(mx.is_invalid_text("raw_text")).select(
        F.lit(source).alias("source"),
        F.col(key).alias("company_id"),
        "src_file",
        "received_at",
        "measure",
        "raw_text",
    )


def quarantine_reasons(key: str, measures: list[str]):
    """'missing_key' when the key is NULL or blank, then the names of invalid measures."""
    missing_key = F.col(key).isNull() | (mx.trimmed(key) == "")
    return F.array_compact(
        F.array(F.when(missing_key, F.lit("missing_key")), *[F.when(mx.is_invalid_text(m), F.lit(m)) for m in measures])
    )


def split_quarantine(df: DataFrame, key: str, measures: list[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with a reasons array); together exactly the input rows."""
    tagged = df.withColumn("reasons", quarantine_reasons(key, measures))
    bad = F.size("reasons") > 0
    return tagged.where(~bad).drop("reasons"), tagged.where(bad)


def mean_fill(df: DataFrame, cols: list[str], fit_rows: DataFrame) -> DataFrame:
    """Replace NULLs with the column means of `fit_rows` (one bounded aggregate row)."""
    means = fit_rows.agg(*[F.avg(c).alias(c) for c in cols]).first().asDict()
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(means[c]).cast("double")).alias(c) if c in means else F.col(c)
            for c in df.columns
        ]
    )


def impute_missing(
    df: DataFrame,
    cols: list[str],
    strategy: str = "mean",
    fit_rows: DataFrame | None = None,
    value: float | None = None,
) -> DataFrame:
    """Fill or drop missing values of numeric columns.

    strategy 'mean' or 'median' fills from statistics of `fit_rows` (default: the
    rows themselves; the median is MLlib's, an actual element of the column),
    'constant' fills with `value`, and 'drop' removes rows missing any column.
    """
    if strategy == "drop":
        return df.na.drop(subset=cols)
    if strategy == "constant":
        return df.na.fill({c: value for c in cols})
    if strategy == "mean":
        return mean_fill(df, cols, fit_rows if fit_rows is not None else df)
    if strategy == "median":
        model = Imputer(strategy="median", inputCols=cols, outputCols=cols).fit(
            (fit_rows if fit_rows is not None else df).select(*[F.col(c).cast("double").alias(c) for c in cols])
        )
        return model.transform(df.select(*[F.col(c).cast("double").alias(c) if c in cols else F.col(c) for c in df.columns]))
    raise ValueError(f"unknown imputation strategy {strategy!r}")
