"""Properties of the model jobs on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F
from riskwell.models import training as tr
from riskwell.models.scoring import fill_values
from riskwell.plans import feed, modeling
from riskwell.schema import MEASURES


@pytest.fixture(scope="module")
def prepared(spark, sf01):
    return modeling.prepared(spark, sf01)


def test_training_reports_exact_split_sizes_and_quality(spark, sf01, prepared):
    row = modeling.bankruptcy_model_training(spark, sf01).first()
    counts = {r.split: r["count"] for r in prepared.groupBy("split").count().collect()}
    assert row.train_rows == counts["training"] and row.validation_rows == counts["validation"]
    assert row.tp + row.fp + row.fn + row.tn == row.validation_rows
    positives = prepared.where("split = 'validation' AND bankrupt = 1").count()
    always = 2 * positives / (positives + row.validation_rows)
    assert row.f1 is not None and row.f1 > always


def test_splits_share_no_key(prepared):
    t = prepared.where("split = 'training'").select("company_id")
    v = prepared.where("split = 'validation'").select("company_id")
    assert t.join(v, "company_id").count() == 0
    assert prepared.select("company_id").distinct().count() == prepared.count()


def test_saved_model_scores_as_before_saving(spark, sf01, prepared, tmp_path):
    train = prepared.where("split = 'training'")
    val = prepared.where("split = 'validation'")
    model = tr.fit(train, "linear", MEASURES)
    before = {r.company_id: r.probability for r in tr.probability(model, val, ["company_id"]).collect()}
    tr.save(model, str(tmp_path / "m"))
    after = {r.company_id: r.probability for r in tr.probability(tr.load(str(tmp_path / "m")), val, ["company_id"]).collect()}
    assert before == after


def test_first_rounds_of_boosted_trees_equal_a_shorter_fit(prepared, tmp_path):
    short, long = (tr.fit(prepared, "boosted_trees", MEASURES, {"maxDepth": 2, "maxIter": n}) for n in (3, 6))
    tr.save(tr.after_rounds(long, 3), str(tmp_path / "m"))
    cut = tr.load(str(tmp_path / "m"))
    assert (cut.stages[-1].getMaxIter(), cut.stages[-1].getNumTrees) == (3, 3)
    scores = [{r.company_id: r.probability for r in tr.probability(m, prepared, ["company_id"]).collect()} for m in (short, cut)]
    assert scores[1] == pytest.approx(scores[0])


@pytest.mark.parametrize("job", ["fit_boosted_trees", "fit_random_forest", "fit_extra_trees", "fit_logistic", "fit_neural_net"])
def test_learners_score_validation_and_beat_always_positive(spark, sf01, prepared, job):
    out = getattr(modeling, job)(spark, sf01)
    rows = out.collect()
    assert len(rows) == prepared.where("split = 'validation'").count()
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    tp = sum(1 for r in rows if r.bankrupt == 1 and r.predicted == 1)
    fp = sum(1 for r in rows if r.bankrupt == 0 and r.predicted == 1)
    fn = sum(1 for r in rows if r.bankrupt == 1 and r.predicted == 0)
    pos = tp + fn
    assert 2 * tp / (2 * tp + fp + fn) > 2 * pos / (pos + len(rows))


def test_baseline_trial_trains_boosted_trees_only(spark, sf01):
    rows = modeling.model_leaderboard(spark, sf01, config_id="baseline").collect()
    assert [(r.learner, r.families, r.rank, r.selected) for r in rows] == [("boosted_trees", ["XGB"], 1, True)]
    with pytest.raises(ValueError):
        modeling.model_leaderboard(spark, sf01, config_id="none_left")


def test_bagging_gives_one_out_of_fold_score_per_training_row(spark, sf01, prepared):
    out = modeling.bagged_fold_scores(spark, sf01)
    assert out.count() == prepared.count()
    assert out.select("company_id").distinct().count() == prepared.count()
    train = out.where("split = 'training'")
    assert train.where(F.col("fold").isNull()).count() == 0
    assert out.where("split = 'validation' AND fold IS NOT NULL").count() == 0
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_refit_sees_every_labelled_row(spark, sf01, prepared):
    row = modeling.refit_full_model(spark, sf01).first()
    assert row.refit_rows == prepared.count()
    assert row.refit_f1 >= row.validation_f1 - 0.05


def test_threshold_sweep_laws(spark, sf01):
    rows = sorted(modeling.threshold_sweep(spark, sf01).collect(), key=lambda r: r.threshold)
    assert len(rows) == 19
    assert all(r.tp + r.fn == r.positives for r in rows)
    predicted = [r.tp + r.fp for r in rows]
    assert predicted == sorted(predicted, reverse=True)


def test_calibration_rows_sum_to_validation_rows(spark, sf01, prepared):
    rows = modeling.calibration_bins(spark, sf01).collect()
    assert sum(r.rows for r in rows) == prepared.where("split = 'validation'").count()


def test_recommendations_cover_each_company_once(spark, sf01):
    out = modeling.batch_recommendations(spark, sf01)
    n = out.count()
    assert n == out.select("company_id").distinct().count()
    bad = out.where(
        (F.col("probability") < 0) | (F.col("probability") > 1)
        | ((F.col("probability") >= 0.5) != (F.col("recommendation") == "Avoid"))
    )
    assert bad.count() == 0


def test_trial_settings_are_checked_in_order(spark, sf01):
    got = {r.config_id: r for r in feed.trial_config_validation(spark, sf01).collect()}
    assert got["baseline"].valid and got["baseline"].families == ["XGB"] and got["baseline"].time_limit_s == 300
    assert got["baseline"].quality_preset == "good_quality"
    assert got["all_families"].families == ["XGB", "GBM", "CAT", "FASTAI", "NN_TORCH", "LR", "RF", "XT"]
    assert got["trees_only"].valid and got["explainable"].families == ["LR"]
    assert (got["two_presets"].valid, got["two_presets"].reason) == (False, "presets")
    assert got["none_left"].reason == "no_family"
    assert got["regression"].reason == "problem_type"
    assert got["bad_budget"].reason == "time_limit" and got["bad_budget"].time_limit_s is None
    assert got["text_ignored"].valid and got["text_ignored"].time_limit_s == 240
