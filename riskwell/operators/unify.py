"""The unified company table and the labelled training table.

Both sources are reduced to one row per key before they meet, so the join
never multiplies rows and each input is shuffled exactly once, on its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwell.functions.measures import with_numbers
from riskwell.operators.labels import resolve_labels
from riskwell.operators.latest import latest_delivery
from riskwell.schema import (
    FINANCIALS_KEY,
    FINANCIALS_MEASURES,
    MEASURES,
    RATIOS_KEY,
    RATIOS_MEASURES,
)


def latest_sources(financials: DataFrame, ratios: DataFrame) -> tuple[DataFrame, DataFrame]:
    fin = latest_delivery(
        financials.select(FINANCIALS_KEY, *FINANCIALS_MEASURES, "received_at", "src_file"),
        FINANCIALS_KEY,
        FINANCIALS_MEASURES,
    ).select(FINANCIALS_KEY, *FINANCIALS_MEASURES)
    rat = latest_delivery(
        ratios.select(RATIOS_KEY, *RATIOS_MEASURES, "received_at", "src_file"),
        RATIOS_KEY,
        RATIOS_MEASURES,
    ).select(RATIOS_KEY, *RATIOS_MEASURES)
    return fin, rat


def _texts(fin: DataFrame, rat: DataFrame) -> dict[str, Column]:
    return {m: fin[m] for m in FINANCIALS_MEASURES} | {m.lower(): rat[m] for m in RATIOS_MEASURES}


def unified_companies(
    financials: DataFrame,
    ratios: DataFrame,
    parse: str = "decimal",
    flags: bool = False,
    coalesce_key: bool = True,
) -> DataFrame:
    """One row per company key found in either source, latest figures per source.

    Columns: company_id, [in_financials, in_ratios,] the 22 measures parsed by
    `parse` under lower-case names in unified order. With coalesce_key=False the
    key is taken from financials only, so companies found only in ratios get a
    NULL company_id (the raw load's behaviour).
    """
    fin, rat = latest_sources(financials, ratios)
    joined = fin.join(rat, fin[FINANCIALS_KEY] == rat[RATIOS_KEY], "full_outer")
    key = F.coalesce(fin[FINANCIALS_KEY], rat[RATIOS_KEY]) if coalesce_key else fin[FINANCIALS_KEY]
    cols = [key.alias("company_id")]
    if flags:
        cols += [
            fin[FINANCIALS_KEY].isNotNull().alias("in_financials"),
            rat[RATIOS_KEY].isNotNull().alias("in_ratios"),
        ]
    return with_numbers(joined, _texts(fin, rat), parse, cols)


def training_table(
    financials: DataFrame,
    ratios: DataFrame,
    bankruptcies: DataFrame,
    parse: str = "unit_double",
) -> DataFrame:
    """Labelled companies with their unified measures.

    The label is the largest non-NULL outcome of the company's filings. The
    labels drive the joins (labels LEFT JOIN financials LEFT JOIN ratios), so
    all three inputs are hash-partitioned on the company key once and the joins
    reuse that partitioning; companies found in neither source are dropped.
    """
    fin, rat = latest_sources(financials, ratios)
    labels = resolve_labels(bankruptcies).select("company_id", "bankrupt")
    joined = labels.join(fin, labels["company_id"] == fin[FINANCIALS_KEY], "left").join(
        rat, labels["company_id"] == rat[RATIOS_KEY], "left"
    )
    joined = joined.where(fin[FINANCIALS_KEY].isNotNull() | rat[RATIOS_KEY].isNotNull())
    numbers = with_numbers(joined, _texts(fin, rat), parse, [labels["company_id"], labels["bankrupt"]])
    return numbers.select("company_id", *MEASURES, "bankrupt")


def company_keys(financials: DataFrame, ratios: DataFrame) -> DataFrame:
    """Distinct non-NULL company keys of either source."""
    f = financials.select(F.col(FINANCIALS_KEY).alias("company_id"))
    r = ratios.select(F.col(RATIOS_KEY).alias("company_id"))
    return f.union(r).where(F.col("company_id").isNotNull()).distinct()


__all__ = ["MEASURES", "company_keys", "latest_sources", "training_table", "unified_companies"]
