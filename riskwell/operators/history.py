"""What was known of each company at any time, from all deliveries of both sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskwell.functions.measures import with_numbers
from riskwell.operators.latest import first_per_key
from riskwell.schema import FINANCIALS_KEY, FINANCIALS_MEASURES, MEASURES, RATIOS_KEY, RATIOS_MEASURES


def delivered_states(financials: DataFrame, ratios: DataFrame, parse: str = "decimal") -> DataFrame:
    """Each company's figures after every delivery that held it.

    One row per company and distinct `received_at` of its rows in either source:
    `company_id`, `received_at`, `first_rows` (whether the delivery brought the
    company's first row in a source) and the 22 measures, parsed by `parse`, from the
    latest row of each source up to then. A source that has not delivered yet gives
    NULLs; rows without a key are dropped. Both sources are shuffled once, by company.
    """

    def delivered(df: DataFrame, key: str, measures: list[str], source: str) -> DataFrame:
        rows = df.where(F.col(key).isNotNull()).select(F.col(key).alias("company_id"), "received_at", "src_file", *measures)
        order = [F.col("src_file").desc(), *(F.col(m).asc_nulls_first() for m in measures)]
        rows = first_per_key(rows, ["company_id", "received_at"], order)
        rows = with_numbers(rows, {m.lower(): F.col(m) for m in measures}, parse, ["company_id", "received_at"])
        return rows.select("company_id", "received_at", F.struct(*[m.lower() for m in measures]).alias(source))

    fin = delivered(financials, FINANCIALS_KEY, FINANCIALS_MEASURES, "fin")
    rat = delivered(ratios, RATIOS_KEY, RATIOS_MEASURES, "rat")
    both = fin.unionByName(rat, allowMissingColumns=True).groupBy("company_id", "received_at")
    both = both.agg(*[F.first(source, ignorenulls=True).alias(source) for source in ("fin", "rat")])
    so_far = Window.partitionBy("company_id").orderBy("received_at")
    first = [F.col(s).isNotNull() & (F.count(s).over(so_far) == 1) for s in ("fin", "rat")]
    known = both.select(
        "company_id", "received_at", (first[0] | first[1]).alias("first_rows"),
        *[F.last(source, ignorenulls=True).over(so_far).alias(source) for source in ("fin", "rat")],
    )
    return known.select("company_id", "received_at", "first_rows", "fin.*", "rat.*")


def company_periods(states: DataFrame) -> DataFrame:
    """`company_id`, `valid_from`, `valid_to` and the measures: the longest periods in which none of them changed.

    A company's periods follow one another without gaps; the last one is open (`valid_to` NULL).
    """
    by_time = Window.partitionBy("company_id").orderBy("received_at")
    figures = F.struct(*MEASURES)
    changed = states.withColumn("_same", F.lag(figures).over(by_time).eqNullSafe(figures)).where(~F.col("_same"))
    return changed.select(
        "company_id", F.col("received_at").alias("valid_from"), F.lead("received_at").over(by_time).alias("valid_to"), *MEASURES
    )


def known_at(periods: DataFrame, moment) -> DataFrame:
    """The figures known just before `moment`: one row per company that had any."""
    return periods.where((F.col("valid_from") < moment) & (F.col("valid_to").isNull() | (F.col("valid_to") >= moment)))
