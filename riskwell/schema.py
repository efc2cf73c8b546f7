"""Column names and schemas of the company datasets."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 measures delivered by the financial-statement vendor, in table order.
FINANCIALS_MEASURES = [
    "net_worth_to_assets",
    "retained_earnings_to_total_assets",
    "working_capital_to_total_assets",
    "working_capital_to_equity",
    "equity_to_longterm_liability",
    "current_liabilities_to_equity",
    "liability_to_equity",
    "current_liability_to_current_assets",
    "borrowing_dependency",
    "debt_ratio_percentage",
    "persistent_eps",
    "per_share_net_profit_pre_tax",
    "operating_profit_per_share",
    "tax_rate",
    "operating_gross_margin",
]

# The 7 accounting ratios delivered by the analyst desk, under their delivered names.
RATIOS_MEASURES = [
    "Net_Income_to_Total_Assets",
    "ROA_before_interest_percent_after_tax",
    "Net_profit_before_tax_to_Paid_in_capital",
    "Net_Income_to_Stockholders_Equity",
    "Operating_profit_Paid_in_capital",
    "Total_Asset_Turnover",
    "Total_expense_to_Assets",
]

FINANCIALS_KEY = "company_id"
RATIOS_KEY = "ID"

# Canonical (lower-case) names of all 22 measures in unified order.
MEASURES = FINANCIALS_MEASURES + [m.lower() for m in RATIOS_MEASURES]
RATIO_CANONICAL = {m: m.lower() for m in RATIOS_MEASURES}

LIQUIDITY = "working_capital_to_total_assets"
PROFITABILITY = "net_income_to_total_assets"
DEBT_LOAD = "debt_ratio_percentage"

DECIMAL = T.DecimalType(28, 9)
LABEL = "bankrupt"


def text_schema(names: list[str]) -> T.StructType:
    """An all-text schema: deliveries are always read as strings, never inferred."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


FINANCIALS_TEXT_SCHEMA = text_schema([FINANCIALS_KEY] + FINANCIALS_MEASURES)
RATIOS_TEXT_SCHEMA = text_schema([RATIOS_KEY] + RATIOS_MEASURES)

# Unified company table: key, then the 22 measures as decimals.
UNIFIED_SCHEMA = T.StructType(
    [T.StructField("company_id", T.StringType(), True)]
    + [T.StructField(m, DECIMAL, True) for m in MEASURES]
)

# Profiles sent for scoring, as delivered (alphabetical measure and name columns).
PROFILE_TEXT_COLUMNS = sorted(MEASURES + ["company", "company_id"])
PROFILES_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType(), True)]
    + [T.StructField(n, T.StringType(), True) for n in PROFILE_TEXT_COLUMNS]
    + [
        T.StructField("submitted_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("src_file", T.StringType(), True),
    ]
)
