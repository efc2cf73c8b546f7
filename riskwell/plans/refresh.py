"""The scheduled refresh: raw files to recommendations in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwell.models import training as tr
from riskwell.models.scoring import batch_score, unit_features
from riskwell.operators.labels import resolve_labels
from riskwell.operators.latest import first_per_key
from riskwell.plans import ingest, modeling
from riskwell.plans.inputs import table
from riskwell.schema import MEASURES
from riskwell.session import run_dir
from riskwell.sources.warehouse import warehouse_scan, zone_write


def end_to_end_refresh(spark: SparkSession, tables_dir: str, config_id: str = "baseline") -> DataFrame:
    """Ingest, unify, label, select a model under the trial setting, and score the feed.

    1. Raw zone: the four delivered tables copied as Parquet.
    2. Cleaned zone: the unified table, overwritten in the warehouse.
    3. Training zone: unified companies with their resolved label.
    4. Selection: every learner the trial allows, ranked by hold-out F1; the
       best is saved as the trial's selected model.
    5. Scoring: each company's latest request in the feed, with probability,
       risk status and recommendation, written to the recommendations table.
    """
    root = run_dir(spark, "refresh")
    for name in ("financials", "ratios", "bankruptcies", "profiles"):
        zone_write(table(spark, tables_dir, name), root, "raw", name)
    uni = warehouse_scan(spark, ingest.refresh_unified(spark, tables_dir))
    labels = resolve_labels(table(spark, tables_dir, "bankruptcies")).select("company_id", "bankrupt")
    zone_write(uni.join(labels, "company_id"), root, "training", "training")
    board = modeling.model_leaderboard(spark, tables_dir, config_id=config_id)
    board.write.mode("overwrite").parquet(f"{root}/selection/leaderboard")
    model = tr.load(f"{modeling.registry(spark, tables_dir)}/selected_{config_id}")
    feed = spark.read.parquet(f"{root}/raw/profiles").where(F.col("company_id").isNotNull())
    latest = first_per_key(feed, ["company_id"], [F.col("submitted_at").desc(), F.col("request_id").desc()])
    scored = batch_score(model, unit_features(latest, MEASURES), ["company_id", "company"])
    return spark.read.parquet(zone_write(scored, root, "scored", "recommendations"))
