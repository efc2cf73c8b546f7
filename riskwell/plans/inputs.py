"""Inputs shared by the jobs: the raw tables, the unified and the training table.

The derived tables are written as Parquet to the session's shared folder the
first time a job needs them and reused by later jobs of the same session, as
long as the input files are unchanged (their paths, sizes and times are part of
the key). Multi-pass jobs thus read a short lineage instead of
re-deriving the table from the raw deliveries on every pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskwell.functions.keys import split_of
from riskwell.operators.unify import training_table, unified_companies
from riskwell.session import input_version, run_dir
from riskwell.sources.tables import read_table


_materialized: dict[tuple, DataFrame] = {}


def materialized(spark: SparkSession, tables_dir: str, kind: str, build, names: tuple[str, ...]) -> DataFrame:
    """`build()` written as Parquet once per session, version of the input files and kind.

    Readers get a short lineage and read only the columns that they use.
    """
    key = (spark.sparkContext.applicationId, kind, input_version(spark, tables_dir, names))
    if key not in _materialized:
        path = run_dir(spark, "derived")
        df = build()
        df.write.parquet(path)
        _materialized[key] = spark.read.schema(df.schema).parquet(path)
    return _materialized[key]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def unified(spark: SparkSession, tables_dir: str, parse: str = "decimal", flags: bool = False) -> DataFrame:
    def build() -> DataFrame:
        return unified_companies(
            table(spark, tables_dir, "financials"), table(spark, tables_dir, "ratios"), parse=parse, flags=flags
        )

    return materialized(spark, tables_dir, f"unified:{parse}:{flags}", build, ("financials", "ratios"))


def training(spark: SparkSession, tables_dir: str, parse: str = "unit_double") -> DataFrame:
    def build() -> DataFrame:
        return training_table(
            table(spark, tables_dir, "financials"),
            table(spark, tables_dir, "ratios"),
            table(spark, tables_dir, "bankruptcies"),
            parse=parse,
        )

    return materialized(spark, tables_dir, f"training:{parse}", build, ("financials", "ratios", "bankruptcies"))


def training_with_split(spark: SparkSession, tables_dir: str, seed: int = 42, validation_pct: int = 20) -> DataFrame:
    """The training table (unit-range doubles) with its seeded hold-out split."""
    t = training(spark, tables_dir)
    return t.withColumn("split", split_of("company_id", seed, validation_pct))
