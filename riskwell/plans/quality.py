"""Data-quality jobs: cleaning, quarantine, audits of keys and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwell.functions.keys import hash_bucket, split_of
from riskwell.operators import audit, cleaning, labels
from riskwell.operators.conform import conform_schema
from riskwell.operators.joins import raw_full_outer
from riskwell.operators.mapping import apply_mapping, read_mapping
from riskwell.operators.unify import company_keys
from riskwell.plans import sqltext as sq
from riskwell.plans.inputs import table, training, unified
from riskwell.schema import (
    FINANCIALS_KEY,
    FINANCIALS_MEASURES,
    MEASURES,
    RATIOS_KEY,
    RATIOS_MEASURES,
    UNIFIED_SCHEMA,
)
from riskwell.session import run_dir
from riskwell.sources.warehouse import zone_write


def measure_value_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Financials measures as decimals, naming the fields whose text was not a number."""
    fin = table(spark, tables_dir, "financials")
    return cleaning.clean_values(fin, FINANCIALS_MEASURES, ["company_id", "src_file", "received_at"])


def unparsable_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every present-but-unparsable measure cell of both sources, for the data owners."""
    fin = cleaning.unparsable_cells(table(spark, tables_dir, "financials"), "financials", FINANCIALS_KEY, FINANCIALS_MEASURES)
    rat = cleaning.unparsable_cells(table(spark, tables_dir, "ratios"), "ratios", RATIOS_KEY, RATIOS_MEASURES)
    return fin.unionByName(rat)


def bad_row_quarantine(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Split financials into accepted rows (cleaned zone) and quarantined rows with reasons.

    Both sets are written; the quarantined rows are returned as read back.
    """
    root = out_root or run_dir(spark, "quarantine")
    fin = table(spark, tables_dir, "financials").select(
        "company_id", "src_file", "received_at", *FINANCIALS_MEASURES
    )
    accepted, quarantined = cleaning.split_quarantine(fin, FINANCIALS_KEY, FINANCIALS_MEASURES)
    zone_write(accepted, root, "cleaned", "financials")
    path = zone_write(quarantined, root, "quarantine", "financials")
    return spark.read.parquet(path)


def raw_joined_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every financials row joined to every ratios row on company_id = ID, unmatched rows kept."""
    fin = table(spark, tables_dir, "financials").select(FINANCIALS_KEY, *FINANCIALS_MEASURES)
    rat = table(spark, tables_dir, "ratios").select(RATIOS_KEY, *RATIOS_MEASURES)
    return raw_full_outer(fin, rat, FINANCIALS_KEY, RATIOS_KEY)


def apply_field_mapping(spark: SparkSession, tables_dir: str, mapping: str = "typed") -> DataFrame:
    """Raw joined rows projected through a mapping read from field_mappings."""
    fields = read_mapping(table(spark, tables_dir, "field_mappings"), mapping)
    return apply_mapping(raw_joined_sources(spark, tables_dir), fields)


def apply_reference_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same projection through the 'reference' mapping (15 texts, 7 decimals)."""
    return apply_field_mapping(spark, tables_dir, "reference")


def missing_value_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training table with missing measures filled by training-split means."""
    t = training(spark, tables_dir, parse="double").withColumn("split", split_of("company_id"))
    filled = cleaning.mean_fill(t, MEASURES, t.where(F.col("split") == "training"))
    return filled.select("company_id", "split", "bankrupt", *MEASURES)


def source_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key profile of each raw table: rows, NULL, distinct and repeated keys, duplicates, heaviest key."""
    parts = [
        audit.key_audit(table(spark, tables_dir, "financials"), "financials", "company_id"),
        audit.key_audit(table(spark, tables_dir, "ratios"), "ratios", "ID"),
        audit.key_audit(table(spark, tables_dir, "bankruptcies"), "bankruptcies", "company_id"),
        audit.key_audit(table(spark, tables_dir, "profiles"), "profiles", "company_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def restatement_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose figures changed between deliveries, per source."""
    fin = audit.restatements(table(spark, tables_dir, "financials"), "financials", FINANCIALS_KEY, FINANCIALS_MEASURES)
    rat = audit.restatements(table(spark, tables_dir, "ratios"), "ratios", RATIOS_KEY, RATIOS_MEASURES)
    return fin.unionByName(rat)


def key_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the two sources' keys match and how many rows their raw join yields."""
    return audit.key_match(
        table(spark, tables_dir, "financials"), table(spark, tables_dir, "ratios"), FINANCIALS_KEY, RATIOS_KEY
    )


def unmatched_source_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys present in only one source, for follow-up with the data owners."""
    return audit.unmatched_keys(
        table(spark, tables_dir, "financials"), table(spark, tables_dir, "ratios"), FINANCIALS_KEY, RATIOS_KEY
    )


def resolved_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label per company; any 1 wins; disagreeing records flagged."""
    return labels.resolve_labels(table(spark, tables_dir, "bankruptcies"))


def label_attachment_absent_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unified company with a label, 0 when no filing exists."""
    keys = company_keys(table(spark, tables_dir, "financials"), table(spark, tables_dir, "ratios"))
    out = labels.attach_labels(keys, table(spark, tables_dir, "bankruptcies"), absent_label=0)
    return out.select("company_id", "bankrupt", "labelled")


def conflicting_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies with both outcomes recorded, their counts and the latest outcome."""
    return labels.conflicting_filings(table(spark, tables_dir, "bankruptcies"))


def orphan_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings for companies found in neither source."""
    keys = company_keys(table(spark, tables_dir, "financials"), table(spark, tables_dir, "ratios"))
    per = table(spark, tables_dir, "bankruptcies").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("records"), F.max("bankrupt").cast("int").alias("bankrupt")
    )
    return per.join(keys, "company_id", "left_anti").select("company_id", "records", "bankrupt")


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far labels cover the unified companies, and how many records are unusable."""
    keys = company_keys(table(spark, tables_dir, "financials"), table(spark, tables_dir, "ratios"))
    b = F.col("bankrupt")
    per = table(spark, tables_dir, "bankruptcies").groupBy("company_id").agg(
        F.max(b).alias("label"),
        (F.count_if(b == 0) > 0).alias("any0"),
        (F.count_if(b == 1) > 0).alias("any1"),
        F.count_if(b.isNull()).alias("pending"),
    )
    k = keys.withColumn("in_unified", F.lit(True))
    both = k.join(per, "company_id", "full_outer")
    inu = F.coalesce(F.col("in_unified"), F.lit(False))
    labelled = inu & F.col("label").isNotNull()
    return both.agg(
        F.count_if(inu).alias("unified_companies"),
        F.count_if(labelled).alias("labelled"),
        F.count_if(inu & F.col("label").isNull()).alias("unlabelled"),
        F.count_if(labelled & (F.col("label") == 1)).alias("bankrupt_companies"),
        F.count_if(labelled & F.col("any0") & F.col("any1")).alias("conflicting"),
        F.count_if(~inu).alias("orphan_companies"),
        F.coalesce(F.sum("pending"), F.lit(0)).cast("long").alias("pending_records"),
    )


def analyst_company_view(spark: SparkSession, tables_dir: str, view: str = "analyst_company_view") -> DataFrame:
    """One analyst-facing row per company: typed measures and the bankruptcy outcome.

    Registered as a temporary view so analysts can query it with SQL.
    """
    uni = unified(spark, tables_dir, parse="decimal", flags=True)
    per = table(spark, tables_dir, "bankruptcies").groupBy("company_id").agg(
        F.max("bankrupt").cast("int").alias("bankrupt"), F.count(F.lit(1)).alias("filings")
    )
    out = uni.join(per, "company_id", "left").select(
        "company_id",
        "in_financials",
        "in_ratios",
        *MEASURES,
        "bankrupt",
        F.coalesce(F.col("filings"), F.lit(0)).cast("long").alias("filings"),
    )
    out.createOrReplaceTempView(view)
    return spark.table(view)


def train_validation_split(spark: SparkSession, tables_dir: str, seed: int = 42, validation_pct: int = 20) -> DataFrame:
    """Labelled companies assigned to training or validation by a seeded hash of the key."""
    keys = company_keys(table(spark, tables_dir, "financials"), table(spark, tables_dir, "ratios"))
    lab = labels.resolve_labels(table(spark, tables_dir, "bankruptcies")).select("company_id", "bankrupt")
    return lab.join(keys, "company_id", "left_semi").select(
        "company_id",
        hash_bucket("company_id", f"{seed}:", 100).alias("bucket"),
        split_of("company_id", seed, validation_pct).alias("split"),
        "bankrupt",
    )


def profile_schema_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles aligned to the unified schema by name, whatever the case and order."""
    target = T.StructType(
        [UNIFIED_SCHEMA["company_id"], T.StructField("company", T.StringType(), True)]
        + [f for f in UNIFIED_SCHEMA.fields if f.name != "company_id"]
    )
    return conform_schema(
        table(spark, tables_dir, "profiles"), target, keep=["request_id", "submitted_at", "received_at", "src_file"]
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_FIN_COLS = ", ".join(f'"{m}"' for m in FINANCIALS_MEASURES)

MEASURE_VALUE_CLEANING_SQL = (
    "SELECT company_id, src_file, received_at, "
    + ", ".join(f"{sq.to_decimal(m)} AS {m}" for m in FINANCIALS_MEASURES)
    + ", list_filter(["
    + ", ".join(f"CASE WHEN {sq.is_invalid(m)} THEN '{m}' END" for m in FINANCIALS_MEASURES)
    + "], lambda x: x IS NOT NULL) AS invalid_columns FROM financials"
)


def _cells_sql(source: str, tbl: str, key: str, measures: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{source}' AS source, \"{key}\" AS company_id, src_file, received_at, '{m}' AS measure, "
        f'"{m}" AS raw_text FROM {tbl} WHERE {sq.is_invalid(chr(34) + m + chr(34))}'
        for m in measures
    )


UNPARSABLE_VALUE_REPORT_SQL = (
    _cells_sql("financials", "financials", "company_id", FINANCIALS_MEASURES)
    + "\nUNION ALL\n"
    + _cells_sql("ratios", "ratios", "ID", RATIOS_MEASURES)
)

BAD_ROW_QUARANTINE_SQL = (
    "SELECT * FROM (SELECT company_id, src_file, received_at, "
    + _FIN_COLS
    + ", list_filter([CASE WHEN company_id IS NULL OR trim(company_id, ' ' || chr(9)) = '' THEN 'missing_key' END, "
    + ", ".join(f"CASE WHEN {sq.is_invalid(m)} THEN '{m}' END" for m in FINANCIALS_MEASURES)
    + "], lambda x: x IS NOT NULL) AS reasons FROM financials) WHERE len(reasons) > 0"
)


def _mapping_sql(mapping: str) -> str:
    # The two mappings as stored in field_mappings, written out.
    typed = mapping == "typed"
    cols = ["f.company_id AS company_id"]
    for m in FINANCIALS_MEASURES:
        cols.append(f"{sq.to_decimal('f.' + m)} AS {m}" if typed else f"f.{m} AS {m}")
    for m in RATIOS_MEASURES:
        dst = m.lower() if typed else m
        cols.append(f'{sq.to_decimal("r." + chr(34) + m + chr(34))} AS "{dst}"')
    return "SELECT " + ", ".join(cols) + ' FROM financials f FULL OUTER JOIN ratios r ON f.company_id = r."ID"'


APPLY_FIELD_MAPPING_SQL = _mapping_sql("typed")
APPLY_REFERENCE_MAPPING_SQL = _mapping_sql("reference")

MISSING_VALUE_IMPUTATION_SQL = (
    "WITH "
    + sq.training_cte("double")
    + f",\ns AS (SELECT *, {sq.split_expr()} AS split FROM train),\n"
    + "m AS (SELECT "
    + ", ".join(f"avg({c}) AS {c}" for c in MEASURES)
    + " FROM s WHERE split = 'training')\n"
    + "SELECT s.company_id, s.split, s.bankrupt, "
    + ", ".join(f"coalesce(s.{c}, m.{c}) AS {c}" for c in MEASURES)
    + " FROM s, m"
)


def _audit_sql(source: str, key: str) -> str:
    return f"""SELECT '{source}' AS source, (SELECT count(*) FROM {source}) AS rows,
  (SELECT count(*) FROM {source} WHERE "{key}" IS NULL) AS null_keys,
  (SELECT count(DISTINCT "{key}") FROM {source}) AS distinct_keys,
  (SELECT count(*) FROM (SELECT "{key}" FROM {source} WHERE "{key}" IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS repeated_keys,
  (SELECT count(*) FROM {source}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {source})) AS duplicate_rows,
  (SELECT "{key}" FROM {source} WHERE "{key}" IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_key,
  (SELECT count(*) FROM {source} WHERE "{key}" IS NOT NULL GROUP BY "{key}" ORDER BY count(*) DESC, "{key}" LIMIT 1) AS top_key_rows"""


SOURCE_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    _audit_sql(s, k)
    for s, k in [("financials", "company_id"), ("ratios", "ID"), ("bankruptcies", "company_id"), ("profiles", "company_id")]
)


def _restatement_sql(source: str, key: str, measures: list[str]) -> str:
    cols = ", ".join(f'"{m}"' for m in measures)
    changed = ", ".join(
        f"CASE WHEN count(DISTINCT \"{m}\") + max(CASE WHEN \"{m}\" IS NULL THEN 1 ELSE 0 END) > 1 THEN '{m}' END"
        for m in measures
    )
    return f"""SELECT '{source}' AS source, k AS company_id, versions, rows, first_received, last_received, changed_measures FROM (
  SELECT "{key}" AS k,
    (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {source} s2 WHERE s2."{key}" = s."{key}")) AS versions,
    count(*) AS rows, min(received_at) AS first_received, max(received_at) AS last_received,
    list_filter([{changed}], lambda x: x IS NOT NULL) AS changed_measures
  FROM {source} s WHERE "{key}" IS NOT NULL GROUP BY "{key}") WHERE versions >= 2"""


RESTATEMENT_LOG_SQL = (
    _restatement_sql("financials", "company_id", FINANCIALS_MEASURES)
    + "\nUNION ALL\n"
    + _restatement_sql("ratios", "ID", RATIOS_MEASURES)
)

KEY_MATCH_SUMMARY_SQL = """
WITH f AS (SELECT company_id AS k, count(*) AS c FROM financials WHERE company_id IS NOT NULL GROUP BY 1),
r AS (SELECT "ID" AS k, count(*) AS c FROM ratios WHERE "ID" IS NOT NULL GROUP BY 1)
SELECT (SELECT count(*) FROM f JOIN r USING (k)) AS matched_keys,
  (SELECT count(*) FROM f ANTI JOIN r USING (k)) AS financials_only_keys,
  (SELECT count(*) FROM r ANTI JOIN f USING (k)) AS ratios_only_keys,
  (SELECT count(*) FROM financials WHERE company_id IS NULL) AS financials_null_rows,
  (SELECT count(*) FROM ratios WHERE "ID" IS NULL) AS ratios_null_rows,
  (SELECT count(*) FROM financials x FULL OUTER JOIN ratios y ON x.company_id = y."ID") AS raw_join_rows
"""

UNMATCHED_SOURCE_KEYS_SQL = """
WITH f AS (SELECT company_id AS k, count(*) AS c, max(received_at) AS l FROM financials WHERE company_id IS NOT NULL GROUP BY 1),
r AS (SELECT "ID" AS k, count(*) AS c, max(received_at) AS l FROM ratios WHERE "ID" IS NOT NULL GROUP BY 1)
SELECT k AS company_id, 'financials_only' AS side, c AS rows, l AS last_received FROM f WHERE k NOT IN (SELECT k FROM r)
UNION ALL
SELECT k, 'ratios_only', c, l FROM r WHERE k NOT IN (SELECT k FROM f)
"""

RESOLVED_LABELS_SQL = """
SELECT company_id, CAST(max(bankrupt) AS INTEGER) AS bankrupt, count(*) AS records,
  (count(*) FILTER (WHERE bankrupt = 0) > 0 AND count(*) FILTER (WHERE bankrupt = 1) > 0) AS conflicting,
  min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded
FROM bankruptcies GROUP BY company_id HAVING max(bankrupt) IS NOT NULL
"""

_KEYS_SQL = 'keys AS (SELECT company_id FROM financials WHERE company_id IS NOT NULL UNION SELECT "ID" FROM ratios WHERE "ID" IS NOT NULL)'

LABEL_ATTACHMENT_ABSENT_ZERO_SQL = f"""
WITH {_KEYS_SQL}, lab AS ({sq.LABELS})
SELECT k.company_id, coalesce(lab.bankrupt, 0) AS bankrupt, lab.bankrupt IS NOT NULL AS labelled
FROM keys k LEFT JOIN lab ON k.company_id = lab.company_id
"""

CONFLICTING_FILINGS_SQL = """
WITH k AS (SELECT * FROM bankruptcies WHERE bankrupt IS NOT NULL),
last AS (SELECT company_id, arg_max(bankrupt, (recorded_at, bankrupt)) AS last_outcome, max(recorded_at) AS last_recorded FROM k GROUP BY 1)
SELECT company_id, count(*) FILTER (WHERE bankrupt = 0) AS zeros, count(*) FILTER (WHERE bankrupt = 1) AS ones,
  CAST(any_value(last.last_outcome) AS INTEGER) AS last_outcome, any_value(last.last_recorded) AS last_recorded
FROM k JOIN last USING (company_id) GROUP BY company_id
HAVING count(*) FILTER (WHERE bankrupt = 0) > 0 AND count(*) FILTER (WHERE bankrupt = 1) > 0
"""

ORPHAN_FILINGS_SQL = f"""
WITH {_KEYS_SQL}
SELECT company_id, count(*) AS records, CAST(max(bankrupt) AS INTEGER) AS bankrupt FROM bankruptcies
WHERE company_id NOT IN (SELECT company_id FROM keys) GROUP BY company_id
"""

LABEL_COVERAGE_SQL = f"""
WITH {_KEYS_SQL}, per AS (SELECT company_id, max(bankrupt) AS label,
  count(*) FILTER (WHERE bankrupt = 0) > 0 AND count(*) FILTER (WHERE bankrupt = 1) > 0 AS conflict
  FROM bankruptcies GROUP BY 1)
SELECT (SELECT count(*) FROM keys) AS unified_companies,
  (SELECT count(*) FROM keys JOIN per USING (company_id) WHERE label IS NOT NULL) AS labelled,
  (SELECT count(*) FROM keys LEFT JOIN per USING (company_id) WHERE label IS NULL) AS unlabelled,
  (SELECT count(*) FROM keys JOIN per USING (company_id) WHERE label = 1) AS bankrupt_companies,
  (SELECT count(*) FROM keys JOIN per USING (company_id) WHERE label IS NOT NULL AND conflict) AS conflicting,
  (SELECT count(*) FROM per WHERE company_id NOT IN (SELECT company_id FROM keys)) AS orphan_companies,
  (SELECT count(*) FROM bankruptcies WHERE bankrupt IS NULL) AS pending_records
"""

ANALYST_COMPANY_VIEW_SQL = (
    "WITH "
    + sq.unified_cte("decimal")
    + ",\nper AS (SELECT company_id, CAST(max(bankrupt) AS INTEGER) AS bankrupt, count(*) AS filings FROM bankruptcies GROUP BY 1)\n"
    + "SELECT uni.company_id, in_financials, in_ratios, "
    + ", ".join(MEASURES)
    + ", per.bankrupt, coalesce(per.filings, 0) AS filings FROM uni LEFT JOIN per ON uni.company_id = per.company_id"
)

TRAIN_VALIDATION_SPLIT_SQL = f"""
WITH {_KEYS_SQL}, lab AS ({sq.LABELS})
SELECT lab.company_id, {sq.bucket("lab.company_id", "42:", 100)} AS bucket, {sq.split_expr("lab.company_id")} AS split, lab.bankrupt
FROM lab JOIN keys ON lab.company_id = keys.company_id
"""

PROFILE_SCHEMA_CONFORM_SQL = (
    "SELECT company_id, company, "
    + ", ".join(f"{sq.to_decimal(m)} AS {m}" for m in MEASURES)
    + ", request_id, submitted_at, received_at, src_file FROM profiles"
)


SOURCE_FRESHNESS_SQL = """
WITH rows AS (
  SELECT company_id, 'financials' AS source, received_at FROM financials
  UNION ALL SELECT ID, 'ratios', received_at FROM ratios),
now AS (SELECT max(received_at) AS scored_at FROM rows),
companies AS (SELECT DISTINCT company_id FROM rows WHERE company_id IS NOT NULL),
latest AS (SELECT company_id, source, max(received_at) AS last_received FROM rows GROUP BY 1, 2)
SELECT c.company_id, s.source, l.last_received,
       CAST(floor((epoch_us(scored_at) - epoch_us(last_received)) / 86400000000) AS BIGINT) AS age_days
FROM companies c CROSS JOIN (VALUES ('financials'), ('ratios')) s(source) CROSS JOIN now
LEFT JOIN latest l ON l.company_id = c.company_id AND l.source = s.source
"""


def source_freshness(spark: SparkSession, tables_dir: str, scored_at: dt.datetime | None = None) -> DataFrame:
    """Per company and source, the age of the latest delivery when the companies are scored.

    `scored_at` is by default the latest delivery of either source.
    """
    fin = table(spark, tables_dir, "financials").select("company_id", F.lit("financials").alias("source"), "received_at")
    rat = table(spark, tables_dir, "ratios").select(F.col("ID").alias("company_id"), F.lit("ratios").alias("source"), "received_at")
    rows = fin.union(rat)
    now = F.lit(scored_at or rows.agg(F.max("received_at")).first()[0]).cast("timestamp")
    known = rows.where(F.col("company_id").isNotNull() & (F.col("received_at") <= now))
    per_source = [F.max(F.when(F.col("source") == s, F.col("received_at"))).alias(s) for s in ("financials", "ratios")]
    wide = known.groupBy("company_id").agg(*per_source)
    long = wide.select("company_id", F.explode(F.create_map(F.lit("financials"), "financials", F.lit("ratios"), "ratios")).alias("source", "last_received"))
    age = F.floor((F.unix_micros(now) - F.unix_micros("last_received")) / 86_400_000_000)
    return long.withColumn("age_days", age.cast("long"))
