"""Jobs that check figures, outcomes and deliveries behind the model's advice."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwell.functions import measures as mx
from riskwell.models.logit import fit_logit
from riskwell.operators import feed
from riskwell.operators.unify import company_keys, unified_companies
from riskwell.plans import sqltext as sq
from riskwell.plans.history import UNIFIED_HISTORY_BUILD_SQL, unified_history_build
from riskwell.plans.ingest import UNIFIED_TYPED_REFRESH_SQL
from riskwell.plans.inputs import materialized, table, training, unified
from riskwell.plans.modeling import bagged_fold_scores
from riskwell.schema import DEBT_LOAD, LABEL, LIQUIDITY, MEASURES, PROFITABILITY
from riskwell.session import run_dir
from riskwell.sources.merged import MergedTable
from riskwell.sources.warehouse import table_load


def request_figure_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each scoring request's figures lie from those the sources had delivered by then.

    A request counts as first delivered. Requests of companies unknown at that time
    have no row. Differences are exact decimals until they are reported.
    """
    requests = feed.first_deliveries(table(spark, tables_dir, "profiles")).alias("r")
    known = unified_history_build(spark, tables_dir).alias("k")
    then = (F.col("r.received_at") >= F.col("k.valid_from")) & (F.col("k.valid_to").isNull() | (F.col("r.received_at") < F.col("k.valid_to")))
    apart = [F.abs(mx.to_decimal(F.col(f"r.{m}")) - F.col(f"k.{m}")).alias(m) for m in MEASURES]
    found = requests.join(known, (F.col("r.company_id") == F.col("k.company_id")) & then)
    found = found.select("r.request_id", "r.company_id", "k.valid_from", *apart)
    comparable = reduce(lambda a, b: a + b, [F.col(m).isNotNull().cast("int") for m in MEASURES])
    # A sum of 36 digits keeps all nine decimal places.
    total = reduce(lambda a, b: (a + b).cast("decimal(36,9)"), [F.coalesce(F.col(m), F.lit(0).cast("decimal(29,9)")) for m in MEASURES])
    largest = F.greatest(*MEASURES)
    return found.select(
        "request_id", "company_id", "valid_from", comparable.alias("comparable"),
        F.when(comparable > 0, total.cast("double") / comparable).alias("mean_difference"),
        largest.cast("double").alias("largest_difference"),
        F.coalesce(*[F.when(F.col(m) == largest, F.lit(m)) for m in sorted(MEASURES)]).alias("largest_measure"),
    )


def suspect_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled companies whose figures look like those of the other outcome, with their filings counted.

    Each is scored by models that never saw it. A company is suspect when its
    probability of bankruptcy reaches the mean of the companies labelled otherwise.
    """
    build = lambda: bagged_fold_scores(spark, tables_dir).select("company_id", LABEL, "probability")
    scores = materialized(spark, tables_dir, "fold_scores", build, ("financials", "ratios", "bankruptcies"))
    mean = {r[LABEL]: r.mean for r in scores.groupBy(LABEL).agg(F.avg("probability").alias("mean")).collect()}
    failed = F.col(LABEL) == 1
    other = F.when(failed, F.lit(mean.get(0)).cast("double")).otherwise(F.lit(mean.get(1)).cast("double"))
    suspects = scores.withColumn("other_mean", other).where(
        F.when(failed, F.col("probability") <= F.col("other_mean")).otherwise(F.col("probability") >= F.col("other_mean"))
    )
    filings = table(spark, tables_dir, "bankruptcies").groupBy("company_id").agg(
        F.count_if(F.col("bankrupt") == 1).alias("bankrupt_records"), F.count_if(F.col("bankrupt") == 0).alias("healthy_records")
    )
    return suspects.join(filings, "company_id").select(
        "company_id", F.col(LABEL).cast("int").alias(LABEL), "probability", "other_mean", "bankrupt_records", "healthy_records"
    )


def indicator_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How liquidity, profitability and debt load bear on bankruptcy, alone and with the other two held fixed.

    Effects are changes of the log-odds per standard deviation. They are NULL where
    a model has no unique finite solution.
    """
    return effects_of(training(spark, tables_dir), [LIQUIDITY, PROFITABILITY, DEBT_LOAD])


def effects_of(companies: DataFrame, measures: list[str]) -> DataFrame:
    """Single and adjusted effects of `measures` on the label, over the companies that have them all."""
    rows = companies.select(LABEL, *measures).dropna(subset=measures)
    stats = rows.agg(F.count("*").alias("n"), *[f(m).alias(f"{f.__name__}_{m}") for m in measures for f in (F.avg, F.stddev)]).first()
    spread = {m: stats[f"stddev_{m}"] or 0.0 for m in measures}
    varied = [m for m in measures if spread[m] > 1e-12]
    scaled = rows.select(LABEL, *[((F.col(m) - stats[f"avg_{m}"]) / spread[m]).alias(m) for m in varied]).persist()
    single = {m: fit_logit(scaled, [m], LABEL) for m in varied}
    adjusted = fit_logit(scaled, measures, LABEL) if varied == measures else None
    scaled.unpersist()
    out = []
    for i, m in enumerate(measures):
        alone = float(single[m][0][0]) if single.get(m) else None
        effect, error = (float(adjusted[0][i]), float(adjusted[1][i])) if adjusted else (None, None)
        out.append((m, stats.n, alone, effect, error, None if effect is None else float(np.exp(effect))))
    schema = "measure string, companies bigint, single_effect double, adjusted_effect double, standard_error double, odds_ratio double"
    return companies.sparkSession.createDataFrame(out, schema)


def rebuild_companies(current: MergedTable, companies: DataFrame, financials: DataFrame, ratios: DataFrame) -> None:
    """Give the unified table's `companies` the rows that these deliveries make, or none; all others keep theirs."""
    fin = financials.join(companies, "company_id", "left_semi")
    rat = ratios.join(companies, ratios["ID"] == companies["company_id"], "left_semi")
    rebuilt = unified_companies(fin, rat)
    marks = companies.select("company_id", *[F.lit(None).cast("decimal(28,9)").alias(m) for m in MEASURES])
    current.merge(marks, lambda rows: rows.join(companies, "company_id", "left_anti").unionByName(rebuilt))


def delivery_withdrawal(spark: SparkSession, tables_dir: str, withdrawn_file: str | None = None) -> DataFrame:
    """Take a faulty source file out of the unified table and report the companies whose row changes or vanishes.

    By default the financials file with the most rows. Only the companies that the
    file holds are worked out again, and readers see the table before or after.
    """
    fin, rat = table(spark, tables_dir, "financials"), table(spark, tables_dir, "ratios")
    if withdrawn_file is None:
        largest = fin.groupBy("src_file").count().orderBy(F.desc("count"), "src_file").first()
        withdrawn_file = largest.src_file if largest else ""
    columns = "company_id string, " + ", ".join(f"{m} decimal(28,9)" for m in MEASURES)
    root = run_dir(spark, "withdrawal")
    current = MergedTable(spark, f"{root}/unified", columns, ["company_id"])
    current.merge(unified(spark, tables_dir), lambda rows: rows)
    before = current.read()
    withdrawn = F.col("src_file") == withdrawn_file
    table_load(company_keys(fin.where(withdrawn), rat.where(withdrawn)), f"{root}/touched")
    touched = spark.read.schema("company_id string").parquet(f"{root}/touched")
    rebuild_companies(current, touched, fin.where(~withdrawn), rat.where(~withdrawn))
    after = current.read().select("company_id", F.struct(*MEASURES).alias("now"))
    found = before.join(touched, "company_id", "left_semi").join(after, "company_id", "left")
    changed = found.where(F.col("now").isNull() | ~F.struct(*MEASURES).eqNullSafe(F.col("now")))
    return changed.select("company_id", F.when(F.col("now").isNull(), "removed").otherwise("restored").alias("change"), "now.*")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

REQUEST_FIGURE_CHECK_SQL = f"""
WITH known AS ({UNIFIED_HISTORY_BUILD_SQL}),
requests AS (SELECT * FROM profiles QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, src_file) = 1),
cells AS (
  SELECT r.request_id, r.company_id, k.valid_from,
    unnest([{", ".join(f"struct_pack(name := '{m}', apart := abs(({sq.to_decimal('r.' + m)}) - k.{m}))" for m in MEASURES)}]) AS cell
  FROM requests r JOIN known k ON r.company_id = k.company_id
    AND r.received_at >= k.valid_from AND (k.valid_to IS NULL OR r.received_at < k.valid_to))
SELECT request_id, company_id, valid_from, CAST(count(cell.apart) AS INTEGER) AS comparable,
  CAST(sum(cell.apart) AS DOUBLE) / nullif(count(cell.apart), 0) AS mean_difference,
  CAST(max(cell.apart) AS DOUBLE) AS largest_difference,
  first(cell.name ORDER BY cell.apart DESC, cell.name) FILTER (cell.apart IS NOT NULL) AS largest_measure
FROM cells GROUP BY ALL
"""

DELIVERY_WITHDRAWAL_SQL = f"""
WITH faulty AS (SELECT src_file AS file FROM financials GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
before AS ({UNIFIED_TYPED_REFRESH_SQL}),
fin_left AS (SELECT * FROM financials WHERE src_file <> (SELECT file FROM faulty)),
rat_left AS (SELECT * FROM ratios WHERE src_file <> (SELECT file FROM faulty)),
after AS (WITH financials AS (FROM fin_left), ratios AS (FROM rat_left), {UNIFIED_TYPED_REFRESH_SQL.removeprefix("WITH ")})
SELECT b.company_id, CASE WHEN a.company_id IS NULL THEN 'removed' ELSE 'restored' END AS change, {", ".join(f"a.{m}" for m in MEASURES)}
FROM before b LEFT JOIN after a ON a.company_id = b.company_id
WHERE a.company_id IS NULL OR {" OR ".join(f"a.{m} IS DISTINCT FROM b.{m}" for m in MEASURES)}
"""
