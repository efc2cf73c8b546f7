"""Scoring, summary and analyst jobs against plain recounts in pandas."""

import numpy as np
import pytest

from riskwell.models.training import f1_of, load, probability
from riskwell.plans import feed, modeling


@pytest.fixture(scope="module")
def held_out(spark, sf01):
    rows = modeling.prepared(spark, sf01).where("split = 'validation'")
    return probability(modeling.default_model(spark, sf01), rows, ["company_id", "bankrupt"]).toPandas()


def test_validation_auc_counts_well_ordered_pairs(spark, sf01, held_out):
    failed = held_out.probability[held_out.bankrupt == 1].to_numpy()[:, None]
    healthy = held_out.probability[held_out.bankrupt == 0].to_numpy()
    found = modeling.validation_auc(spark, sf01).first()
    assert found.auc == pytest.approx(np.mean((failed > healthy) + 0.5 * (failed == healthy)), abs=1e-9)
    assert (found.validation_rows, found.positives) == (len(held_out), len(failed))


def test_monthly_risk_agrees_with_each_company_s_history(spark, sf01):
    months = modeling.portfolio_risk_summary(spark, sf01).toPandas().set_index("month")
    history = modeling.company_risk_history(spark, sf01).toPandas()
    by_month = history.groupby("month")
    assert by_month.requests.sum().to_dict() == months.requests.to_dict()
    assert by_month.company_id.nunique().to_dict() == months.companies.to_dict()
    assert np.allclose(months.high_risk_share, months.high_risk_requests / months.requests)
    once = history[history.requests == 1]
    assert len(once) and np.allclose(once.mean_probability, once.max_probability)
    assert ((once.last_status == "High Risk") == (once.max_probability >= 0.5)).all()
    risky = history[history.max_probability >= 0.5].month.value_counts().to_dict()
    assert all(months.high_risk_requests[m] >= n for m, n in risky.items())


def test_importances_add_up_and_are_ranked(spark, sf01):
    report = modeling.feature_importance_report(spark, sf01).toPandas().sort_values("rank")
    assert report["rank"].tolist() == list(range(1, 23)) and report.importance.is_monotonic_decreasing
    assert report.importance.sum() == pytest.approx(1)


def test_estimated_companies_are_near_the_exact_count(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/profiles.parquet").selectExpr("date_format(submitted_at, 'yyyy-MM') AS month", "company_id", "request_id").toPandas()
    exact = rows.groupby("month").agg(rows=("month", "size"), requests=("request_id", "nunique"), companies=("company_id", "nunique"))
    found = feed.distinct_company_estimate(spark, sf01).orderBy("month").toPandas()
    assert found.rows.tolist() == exact.rows.tolist() and found.requests.tolist() == exact.requests.tolist()
    assert np.allclose(found.approx_companies, exact.companies, rtol=0.05)


def test_cross_validation_uses_every_training_row_once(spark, sf01):
    folds = modeling.cross_validated_f1(spark, sf01).toPandas()
    train = modeling.prepared(spark, sf01).where("split = 'training'")
    assert sorted(folds.fold) == sorted(set(folds.fold)) and len(folds) == 5
    assert folds.rows.sum() == train.count() and folds.positives.sum() == train.where("bankrupt = 1").count()
    assert folds.f1.mean() > 2 * folds.positives.sum() / (folds.rows.sum() + folds.positives.sum())


def test_grid_search_ranks_settings_by_the_saved_models_quality(spark, sf01):
    grid = modeling.hyperparameter_grid_search(spark, sf01).orderBy("rank").toPandas()
    assert len(grid[["max_depth", "rounds"]].drop_duplicates()) == 6 and grid["rank"].tolist() == [1, 2, 3, 4, 5, 6]
    assert grid.validation_f1.is_monotonic_decreasing
    best = load(f"{modeling.registry(spark, sf01)}/grid_best")
    rows = modeling.prepared(spark, sf01).where("split = 'validation'")
    assert f1_of(probability(best, rows, ["bankrupt"])) == pytest.approx(grid.validation_f1[0])
    assert (best.stages[-1].getMaxDepth(), best.stages[-1].getMaxIter()) == (grid.max_depth[0], grid.rounds[0])
