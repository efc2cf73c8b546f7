"""SQL fragments (DuckDB dialect) that state the shared inputs of the jobs.

They are the written-out definitions the jobs are tested against: latest row
per key, measure parsing, the unified table, labels and the training table.
"""

from __future__ import annotations

from riskwell.functions.measures import JUNK_TOKENS, MISSING_TOKENS, NUMBER_PATTERN
from riskwell.schema import FINANCIALS_MEASURES, MEASURES, RATIOS_MEASURES

TRIM = "trim({c}, ' ' || chr(9))"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def is_number(c: str) -> str:
    return f"coalesce(regexp_matches({TRIM.format(c=c)}, {_q(NUMBER_PATTERN)}), false)"


def is_missing(c: str) -> str:
    toks = ", ".join(_q(t) for t in MISSING_TOKENS)
    return f"({c} IS NULL OR lower({TRIM.format(c=c)}) IN ({toks}))"


def is_invalid(c: str) -> str:
    return f"(NOT {is_missing(c)} AND NOT {is_number(c)})"


def to_decimal(c: str) -> str:
    return f"CASE WHEN {is_number(c)} THEN TRY_CAST({TRIM.format(c=c)} AS DECIMAL(28,9)) END"


def to_double(c: str) -> str:
    return f"CASE WHEN {is_number(c)} THEN TRY_CAST({TRIM.format(c=c)} AS DOUBLE) END"


def to_unit_double(c: str) -> str:
    d = to_double(c)
    return f"CASE WHEN ({d}) BETWEEN 0 AND 1 THEN ({d}) END"


PARSE = {
    "decimal": to_decimal,
    "double": to_double,
    "unit_double": to_unit_double,
    "stored_double": lambda c: f"CAST(({to_decimal(c)}) AS DOUBLE)",
    "text": lambda c: c,
}


def _latest(table: str, key: str, measures: list[str]) -> str:
    order = ", ".join(["received_at DESC", "src_file DESC"] + [f'"{m}" ASC NULLS FIRST' for m in measures])
    cols = ", ".join([f'"{key}"'] + [f'"{m}"' for m in measures])
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY \"{key}\" ORDER BY {order}) AS rn "
        f"FROM {table} WHERE \"{key}\" IS NOT NULL) WHERE rn = 1"
    )


LATEST_FINANCIALS = _latest("financials", "company_id", FINANCIALS_MEASURES)
LATEST_RATIOS = _latest("ratios", "ID", RATIOS_MEASURES)

LABELS = (
    "SELECT company_id, CAST(max(bankrupt) AS INTEGER) AS bankrupt FROM bankruptcies "
    "WHERE bankrupt IS NOT NULL GROUP BY company_id"
)


def unified_cte(parse: str = "decimal", name: str = "uni") -> str:
    """CTEs fin, rat and `name`: one row per key, measures parsed by `parse`."""
    p = PARSE[parse]
    cols = [f'{p("f." + chr(34) + m + chr(34))} AS {m}' for m in FINANCIALS_MEASURES]
    cols += [f'{p("r." + chr(34) + m + chr(34))} AS {m.lower()}' for m in RATIOS_MEASURES]
    return (
        f"fin AS ({LATEST_FINANCIALS}),\nrat AS ({LATEST_RATIOS}),\n"
        f"{name} AS (SELECT coalesce(f.company_id, r.\"ID\") AS company_id, "
        f"f.company_id IS NOT NULL AS in_financials, r.\"ID\" IS NOT NULL AS in_ratios, "
        + ", ".join(cols)
        + ' FROM fin f FULL OUTER JOIN rat r ON f.company_id = r."ID")'
    )


def training_cte(parse: str = "unit_double") -> str:
    """CTEs up to `train`: labelled unified companies with their label."""
    return (
        unified_cte(parse)
        + f",\nlab AS ({LABELS}),\n"
        + "train AS (SELECT uni.company_id, "
        + ", ".join(f"uni.{m}" for m in MEASURES)
        + ", lab.bankrupt FROM uni JOIN lab ON uni.company_id = lab.company_id)"
    )


def bucket(key: str, prefix: str, modulo: int) -> str:
    return f"CAST((('0x' || substr(md5({_q(prefix)} || {key}), 1, 8))::UBIGINT % {modulo}) AS INTEGER)"


def split_expr(key: str = "company_id", seed: int = 42) -> str:
    return f"CASE WHEN {bucket(key, f'{seed}:', 100)} >= 80 THEN 'validation' ELSE 'training' END"


__all__ = ["JUNK_TOKENS", "MEASURES", "PARSE", "bucket", "split_expr", "training_cte", "unified_cte"]
