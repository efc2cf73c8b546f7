"""Jobs over the profiles feed sent for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwell.functions.measures import with_numbers
from riskwell.operators import feed
from riskwell.models.trials import validate_trials
from riskwell.plans import sqltext as sq
from riskwell.plans.inputs import table
from riskwell.schema import MEASURES
from riskwell.session import dataset_dir, run_dir
from riskwell.sources.merged import MergedTable
from riskwell.sources.warehouse import path_exists, table_load, zone_write

_CURRENT_COLUMNS = ["company_id", "request_id", "company", "submitted_at", "received_at", "src_file", *MEASURES]
_CURRENT_SCHEMA = (
    "company_id string, request_id bigint, company string, submitted_at timestamp, received_at timestamp, src_file string, "
    + ", ".join(f"{m} string" for m in MEASURES)
)


def profile_request_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per scoring request from its first delivery, with delivery counts."""
    p = table(spark, tables_dir, "profiles")
    firsts = feed.first_deliveries(p)
    counts = feed.request_deliveries(p)
    return firsts.join(counts, "request_id").select(
        "request_id",
        "company_id",
        "company",
        "submitted_at",
        *MEASURES,
        F.col("received_at").alias("first_received"),
        F.col("src_file").alias("first_src_file"),
        "deliveries",
        "files",
    )


def latest_profile_per_company(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Current typed profile per company, from a table into which new deliveries are merged.

    Only files that the table under `state_dir` doesn't hold yet are merged. Any
    order or split of files gives the same table. Without `state_dir`, each version
    of the feed has a table of its own.
    """
    state = state_dir or dataset_dir(spark, "current_profiles", tables_dir)
    current = MergedTable(spark, f"{state}/current", _CURRENT_SCHEMA, ["company_id"])
    requests = MergedTable(spark, f"{state}/requests", "company_id string, request_id bigint", ["company_id", "request_id"])
    new = table(spark, tables_dir, "profiles")
    merged_files = f"{state}/merged_files"
    if path_exists(spark, merged_files):
        new = new.join(spark.read.schema("src_file string").parquet(merged_files), "src_file", "left_anti")
    files = new.select("src_file").distinct().persist()
    if not files.isEmpty():
        known = new.where("company_id is not null")
        current.merge(feed.current_profiles(known).select(*_CURRENT_COLUMNS), feed.current_profiles)
        requests.merge(known.select("company_id", "request_id").distinct(), DataFrame.distinct)
        table_load(files, merged_files)  # last: merging a file again changes nothing
    files.unpersist()
    counts = requests.read().groupBy("company_id").agg(F.count("*").alias("requests"))
    about = ["company_id", "request_id", "company", "submitted_at", "requests"]
    return with_numbers(current.read().join(counts, "company_id"), {m: F.col(m) for m in MEASURES}, "decimal", about)


def company_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each company's name is spelled across requests, and its canonical spelling."""
    return feed.name_variants(table(spark, tables_dir, "profiles"))


def scoring_input_validation(spark: SparkSession, tables_dir: str, max_missing: int = 5, out_root: str | None = None) -> DataFrame:
    """Accept or quarantine each request before scoring.

    Accepted requests are written to the scoring inbox and rejected ones with
    their reasons to a quarantine folder; the verdict of every request is returned.
    """
    root = out_root or run_dir(spark, "scoring_input")
    requests = feed.first_deliveries(table(spark, tables_dir, "profiles"))
    verdicts = feed.validate_requests(requests, MEASURES, max_missing)
    path = zone_write(verdicts, root, "checked", "requests")
    checked = spark.read.parquet(path)
    accepted = requests.join(checked.where("accepted").select("request_id"), "request_id", "left_semi")
    zone_write(accepted, root, "inbox", "profiles")
    zone_write(checked.where(~F.col("accepted")), root, "quarantine", "profiles")
    return checked


def distinct_company_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rows, exact requests and estimated distinct companies (HyperLogLog++, 1% rsd)."""
    return feed.monthly_distinct(table(spark, tables_dir, "profiles"))


def top_requested_companies(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The companies scored most often, exposing watch-listed and hot keys."""
    return feed.top_companies(table(spark, tables_dir, "profiles"), k)


def daily_request_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily arrivals: files, rows, requests, retries, late rows and missing identifiers."""
    return feed.daily_volume(table(spark, tables_dir, "profiles"))


def trial_config_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each model-selection trial setting can run, and which families it allows."""
    return validate_trials(table(spark, tables_dir, "trial_configs"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_FIRST = (
    "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, src_file) AS rn "
    "FROM profiles) WHERE rn = 1"
)

PROFILE_REQUEST_DEDUP_SQL = f"""
WITH f AS ({_FIRST}), c AS (SELECT request_id, count(*) AS deliveries, count(DISTINCT src_file) AS files FROM profiles GROUP BY 1)
SELECT f.request_id, company_id, company, submitted_at, {", ".join(MEASURES)},
  received_at AS first_received, src_file AS first_src_file, deliveries, files
FROM f JOIN c ON f.request_id = c.request_id
"""

LATEST_PROFILE_PER_COMPANY_SQL = f"""
WITH r AS (SELECT * FROM profiles WHERE company_id IS NOT NULL),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_id
  ORDER BY submitted_at DESC, request_id DESC, received_at, src_file) AS rn FROM r) WHERE rn = 1),
n AS (SELECT company_id, count(DISTINCT request_id) AS requests FROM r GROUP BY 1)
SELECT cur.company_id, request_id, company, submitted_at, requests,
  {", ".join(f"{sq.to_decimal(m)} AS {m}" for m in MEASURES)}
FROM cur JOIN n ON cur.company_id = n.company_id
"""

COMPANY_NAME_VARIANTS_SQL = r"""
WITH r AS (SELECT company_id, company FROM profiles WHERE company_id IS NOT NULL AND company IS NOT NULL),
c AS (SELECT company_id, company, count(*) AS c FROM r GROUP BY 1, 2)
SELECT company_id, sum(c) AS rows, count(*) AS spellings,
  count(DISTINCT lower(regexp_replace(trim(nfc_normalize(company)), '\s+', ' ', 'g'))) AS forms,
  arg_min(company, (-c, company)) AS canonical_name
FROM c GROUP BY company_id
"""

SCORING_INPUT_VALIDATION_SQL = (
    f"WITH f AS ({_FIRST}), v AS (SELECT request_id, company_id, "
    + " + ".join(f"CASE WHEN {sq.is_number(m)} THEN 0 ELSE 1 END" for m in MEASURES)
    + " AS missing_measures, "
    + " + ".join(f"CASE WHEN {sq.is_number(m)} AND NOT (TRY_CAST({sq.TRIM.format(c=m)} AS DOUBLE) BETWEEN 0 AND 1) THEN 1 ELSE 0 END" for m in MEASURES)
    + """ AS out_of_range FROM f),
w AS (SELECT *, CASE WHEN company_id IS NULL OR trim(company_id, ' ' || chr(9)) = '' THEN 'missing_company_id'
  WHEN missing_measures + out_of_range > 5 THEN 'too_few_measures' END AS reason FROM v)
SELECT request_id, company_id, CAST(missing_measures AS INTEGER) AS missing_measures,
  CAST(out_of_range AS INTEGER) AS out_of_range, reason IS NULL AS accepted, reason FROM w"""
)

TOP_REQUESTED_COMPANIES_SQL = """
WITH r AS (SELECT * FROM profiles WHERE company_id IS NOT NULL),
per AS (SELECT company_id, count(DISTINCT request_id) AS requests, count(*) AS rows FROM r GROUP BY 1),
t AS (SELECT count(DISTINCT request_id) AS total FROM r)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, company_id) AS INTEGER) AS rank, company_id, requests, rows,
  CAST(requests AS DOUBLE) / total AS share
FROM per, t ORDER BY requests DESC, company_id LIMIT 20
"""

DAILY_REQUEST_VOLUME_SQL = """
WITH p AS (SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM profiles),
firsts AS (SELECT CAST(min(received_at) AT TIME ZONE 'UTC' AS DATE) AS day FROM profiles GROUP BY request_id),
nf AS (SELECT day, count(*) AS n FROM firsts GROUP BY 1)
SELECT p.day, count(DISTINCT src_file) AS files, count(*) AS rows, count(DISTINCT request_id) AS requests,
  count(*) - coalesce(any_value(nf.n), 0) AS repeat_rows,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(submitted_at) > 86400000000) AS late_rows,
  count(*) FILTER (WHERE company_id IS NULL) AS missing_company_id,
  count(*) FILTER (WHERE company IS NULL) AS missing_company
FROM p LEFT JOIN nf ON p.day = nf.day GROUP BY p.day
"""


FEED_RETRY_LATENCY_SQL = """
WITH requests AS (
  SELECT request_id, min(received_at) AS first_at, epoch_us(max(received_at)) - epoch_us(min(received_at)) AS us
  FROM profiles GROUP BY request_id)
SELECT CAST(first_at AS DATE) AS day, count(*) AS requests, count(*) FILTER (us > 0) AS retried,
       quantile_cont(us / 1e6, 0.5) FILTER (us > 0) AS p50_s, quantile_cont(us / 1e6, 0.9) FILTER (us > 0) AS p90_s,
       quantile_cont(us / 1e6, 0.99) FILTER (us > 0) AS p99_s, CAST(max(us) FILTER (us > 0) AS DOUBLE) / 1e6 AS max_s
FROM requests GROUP BY 1
"""


def feed_retry_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of first delivery, how long requests keep being retried.

    Files close every few hours, so delays have few distinct values and the exact
    percentiles need little memory.
    """
    received = F.unix_micros("received_at")
    requests = table(spark, tables_dir, "profiles").groupBy("request_id").agg(
        F.min(received).alias("first_us"), ((F.max(received) - F.min(received)) / F.lit(1e6)).alias("delay")
    )
    retried = F.when(F.col("delay") > 0, F.col("delay"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("first_us") / 86_400_000_000).cast("int"))
    quantiles = [F.percentile(retried, F.lit(p)).alias(f"p{round(100 * p)}_s") for p in (0.5, 0.9, 0.99)]
    return requests.groupBy(day.alias("day")).agg(
        F.count("*").alias("requests"), F.count(retried).alias("retried"), *quantiles, F.max(retried).alias("max_s")
    )
