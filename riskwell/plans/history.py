"""Jobs over the history of deliveries: past states, restatements and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskwell.models import training as tr
from riskwell.operators.history import company_periods, delivered_states, known_at
from riskwell.plans.inputs import materialized, table
from riskwell.plans.modeling import default_model
from riskwell.schema import FINANCIALS_MEASURES, MEASURES, RATIOS_MEASURES


def _states(spark: SparkSession, tables_dir: str, parse: str) -> DataFrame:
    return delivered_states(table(spark, tables_dir, "financials"), table(spark, tables_dir, "ratios"), parse)


def unified_history_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unified table's history, written as a table: each company's figures with the period in which they held.

    Rows with an open period are the unified table as it is now.
    """
    build = lambda: company_periods(_states(spark, tables_dir, "decimal"))
    return materialized(spark, tables_dir, "history", build, ("financials", "ratios"))


def restated_label_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose restated figures moved them across the saved model's risk threshold.

    Every delivery of a company is scored and compared with the one just before it.
    A delivery that brings the company's first row in a source is news rather than a
    restatement, and never reported.
    """
    keep = ["company_id", "received_at", "first_rows"]
    scored = tr.probability(default_model(spark, tables_dir), _states(spark, tables_dir, "unit_double"), keep)
    before = F.lag("probability").over(Window.partitionBy("company_id").orderBy("received_at"))
    status = lambda p: F.when(F.col(p) >= 0.5, "High Risk").otherwise("Low Risk")
    moved = scored.withColumn("previous_probability", before).where("not first_rows and previous_probability is not null")
    moved = moved.withColumn("previous_status", status("previous_probability")).withColumn("status", status("probability"))
    return moved.where("previous_status <> status").select(
        "company_id", "received_at", "previous_probability", "probability", "previous_status", "status"
    )


def walk_forward_backtest(spark: SparkSession, tables_dir: str, learner: str = "boosted_trees") -> DataFrame:
    """How the model would have done each quarter, trained on what was known before it began.

    One row per UTC quarter of recorded filings with companies to test and training
    companies of both outcomes. A company is tested on the outcome recorded in the
    quarter when none was known before. Later deliveries and filings never change an
    earlier quarter.
    """
    build = lambda: company_periods(_states(spark, tables_dir, "unit_double"))
    periods = materialized(spark, tables_dir, "history:unit_double", build, ("financials", "ratios"))
    filings = table(spark, tables_dir, "bankruptcies").where("bankrupt is not null")
    # Whole UTC months, whatever the session's time zone is.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("recorded_at") / 86_400_000_000).cast("int"))
    filings = filings.select("company_id", "bankrupt", F.trunc(day, "quarter").alias("quarter"))
    quarters = [r.quarter for r in filings.select("quarter").distinct().orderBy("quarter").collect()]
    rows = []
    for quarter in quarters:  # calendar quarters are few, however many companies there are
        start = F.timestamp_seconds(F.datediff(F.lit(quarter), F.lit("1970-01-01").cast("date")) * 86_400)
        outcomes = filings.where(F.col("quarter") <= quarter).groupBy("company_id").agg(
            F.max(F.when(F.col("quarter") < quarter, F.col("bankrupt"))).alias("known"),
            F.max(F.when(F.col("quarter") == quarter, F.col("bankrupt"))).alias("new"),
        )
        found = known_at(periods, start).join(outcomes, "company_id")
        train = found.where("known is not null").withColumn("bankrupt", F.col("known"))
        test = found.where("known is null").withColumn("bankrupt", F.col("new"))
        size = [d.agg(F.count("*").alias("n"), F.count_if(F.col("bankrupt") == 1).alias("failed")).first() for d in (train, test)]
        if not size[1].n or not 0 < size[0].failed < size[0].n:
            continue
        result = tr.confusion(tr.probability(tr.fit(train, learner, MEASURES), test, ["bankrupt"])).first()
        rows.append((quarter, size[0].n, size[0].failed, size[1].n, size[1].failed, result.tp, result.fp, result.f1))
    schema = (
        "quarter date, train_rows bigint, train_bankrupt bigint, test_rows bigint, test_bankrupt bigint, tp bigint, fp bigint, f1 double"
    )
    return spark.createDataFrame(rows, schema)


def _history_sql() -> str:
    from riskwell.plans.sqltext import to_decimal

    def source(table: str, key: str, measures: list[str]) -> str:
        order = ", ".join(["src_file DESC", *(f"{m} ASC NULLS FIRST" for m in measures)])
        parsed = ", ".join(f"{to_decimal(m)} AS {m.lower()}" for m in measures)
        return f"""SELECT {key} AS company_id, received_at, {parsed} FROM {table} WHERE {key} IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY {key}, received_at ORDER BY {order}) = 1"""

    columns = ", ".join(MEASURES)
    changed = " OR ".join(f"{m} IS DISTINCT FROM lag({m}) OVER w" for m in MEASURES)
    return f"""
    WITH fin AS ({source("financials", "company_id", FINANCIALS_MEASURES)}),
    rat AS ({source("ratios", "ID", RATIOS_MEASURES)}),
    moments AS (SELECT company_id, received_at FROM fin UNION SELECT company_id, received_at FROM rat),
    states AS (
        SELECT m.company_id, m.received_at, {columns} FROM moments m
        ASOF LEFT JOIN fin ON m.company_id = fin.company_id AND m.received_at >= fin.received_at
        ASOF LEFT JOIN rat ON m.company_id = rat.company_id AND m.received_at >= rat.received_at),
    changes AS (
        SELECT * FROM states
        WINDOW w AS (PARTITION BY company_id ORDER BY received_at)
        QUALIFY row_number() OVER w = 1 OR {changed})
    SELECT company_id, received_at AS valid_from,
        lead(received_at) OVER (PARTITION BY company_id ORDER BY received_at) AS valid_to, {columns}
    FROM changes"""


#: The unified table's history, from an as-of join of both sources to all delivery times.
UNIFIED_HISTORY_BUILD_SQL = _history_sql()
