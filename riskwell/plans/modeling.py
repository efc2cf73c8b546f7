"""Model jobs: training, selection, ensembles, evaluation and batch scoring.

All jobs share one labelled training table with a seeded hold-out split, read
once per session into the checkpoint folder (lineage cut, reused by every fit).
Models live in a registry folder per input data set; the hold-out boosted-tree
model saved by ``bankruptcy_model_training`` is the one scoring jobs load.
"""

from __future__ import annotations

import time

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskwell.functions.metrics import confusion_aggs, f1, precision, recall
from riskwell.functions.timeparts import utc_month
from riskwell.models import ensembles as ens
from riskwell.models import evaluation as ev
from riskwell.models import training as tr
from riskwell.models.learners import pipeline
from riskwell.models.random_trees import grow_trees, rule_scores
from riskwell.models.scoring import batch_score, top_effects, unit_features
from riskwell.models.trials import read_trial
from riskwell.operators import feed
from riskwell.operators.analysis import rank_indicators
from riskwell.operators.labels import resolve_labels
from riskwell.operators.latest import first_per_key
from riskwell.operators.quantiles import exact_percentiles
from riskwell.operators.unify import unified_companies
from riskwell.plans import sqltext as sq
from riskwell.plans.inputs import materialized, table, training_with_split
from riskwell.schema import LIQUIDITY, MEASURES, PROFITABILITY
from riskwell.session import dataset_dir, run_dir
from riskwell.sources.warehouse import path_exists, table_load, warehouse_scan

HOLDOUT = "holdout_boosted_trees"
FOLDS = 5
# Quality presets that refit the selected learner on all labelled rows.
REFIT_PRESETS = ("good_quality", "high_quality", "best_quality")

def prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table with its hold-out split: a projection of the training
    table materialized once per session and input."""
    return training_with_split(spark, tables_dir)


def registry(spark: SparkSession, tables_dir: str) -> str:
    return dataset_dir(spark, "models", tables_dir)


def _split(t: DataFrame, name: str) -> DataFrame:
    return t.where(F.col("split") == name)


def learner_model(spark: SparkSession, tables_dir: str, learner: str, params: dict | None = None, name: str | None = None):
    """Fit a learner on the training rows and save it with its settings."""
    path = f"{registry(spark, tables_dir)}/{name or 'holdout_' + learner}"
    model = tr.fit(_split(prepared(spark, tables_dir), "training"), learner, MEASURES, params)
    tr.save(model, path, {"learner": learner, "params": params or {}, "split": "training"})
    return model


def default_model(spark: SparkSession, tables_dir: str):
    """The saved hold-out boosted-tree model for scoring (trained here only when none is saved yet)."""
    path = f"{registry(spark, tables_dir)}/{HOLDOUT}"
    return tr.load(path) if tr.exists(path) else learner_model(spark, tables_dir, "boosted_trees", name=HOLDOUT)


def rollout_model(spark: SparkSession, tables_dir: str):
    """The model that the last refit made the default (refitted here only when none was yet)."""
    reg = registry(spark, tables_dir)
    if not path_exists(spark, f"{reg}/DEFAULT"):
        refit_full_model(spark, tables_dir)
    return tr.load(f"{reg}/{tr.read_text(f'{reg}/DEFAULT').strip()}")


def _validation_scores(spark: SparkSession, tables_dir: str, model) -> DataFrame:
    return tr.probability(model, _split(prepared(spark, tables_dir), "validation"), ["company_id", "bankrupt"])


def _with_prediction(scored: DataFrame) -> DataFrame:
    return scored.select(
        "company_id", "bankrupt", "probability", tr.predicted("probability").cast("int").alias("predicted")
    )


# --- training and the five learners -------------------------------------------------


def bankruptcy_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the boosted-tree model on training rows, save it, reload it and report
    its validation quality (positive-class F1 at 0.5)."""
    t = prepared(spark, tables_dir)
    path = f"{registry(spark, tables_dir)}/{HOLDOUT}"
    model = tr.fit(_split(t, "training"), "boosted_trees", MEASURES)
    tr.save(model, path, {"learner": "boosted_trees", "split": "training"})
    reloaded = tr.load(path)
    scored = tr.probability(reloaded, _split(t, "validation"), ["company_id", "bankrupt"])
    counts = t.agg(
        F.count_if(F.col("split") == "training").alias("train_rows"),
        F.count_if(F.col("split") == "validation").alias("validation_rows"),
    ).first()
    # The report is one row of bounded metrics.
    c = tr.confusion(scored).first()
    row = (counts.train_rows, counts.validation_rows, c.tp, c.fp, c.fn, c.tn, c.f1, c.accuracy)
    schema = "train_rows bigint, validation_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, f1 double, accuracy double"
    return spark.createDataFrame([row], schema)


def fit_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation scores of the hold-out gradient-boosted trees."""
    return _with_prediction(_validation_scores(spark, tables_dir, learner_model(spark, tables_dir, "boosted_trees")))


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation scores of a random forest fitted on training rows."""
    return _with_prediction(_validation_scores(spark, tables_dir, learner_model(spark, tables_dir, "random_forest")))


def fit_extra_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation scores of extremely randomised trees, whose cuts are drawn at random."""
    held_out = _split(prepared(spark, tables_dir), "validation")
    return _with_prediction(rule_scores(_random_trees(spark, tables_dir), held_out, MEASURES, ["company_id", "bankrupt"]))


def _random_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules grown on the training rows, once per session and version of the input files."""
    grow = lambda: grow_trees(_split(prepared(spark, tables_dir), "training"), MEASURES, "bankrupt")
    return materialized(spark, tables_dir, "random_trees", grow, ("financials", "ratios", "bankruptcies"))


def randomised_tree_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extremely randomised trees as a warehouse table of rules, with which companies can be scored in SQL."""
    path = f"{run_dir(spark, 'warehouse')}/bankruptcy_rules"
    table_load(_random_trees(spark, tables_dir), path)
    return warehouse_scan(spark, path)


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation scores of L2-regularised logistic regression on standardised features."""
    return _with_prediction(_validation_scores(spark, tables_dir, learner_model(spark, tables_dir, "linear")))


def fit_neural_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation scores of a feed-forward network on standardised features."""
    return _with_prediction(_validation_scores(spark, tables_dir, learner_model(spark, tables_dir, "neural_net")))


def feature_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vector (22 doubles, training-mean filled) and numeric label per company."""
    t = prepared(spark, tables_dir)
    prep = pipeline("boosted_trees", MEASURES)
    stages = prep.getStages()[:2]
    fitted = Pipeline(stages=stages).fit(_split(t, "training"))
    out = fitted.transform(t)
    return out.select(
        "company_id",
        "split",
        vector_to_array("features").alias("features"),
        F.col("bankrupt").cast("double").alias("label"),
    )


# --- selection ----------------------------------------------------------------------


def model_leaderboard(spark: SparkSession, tables_dir: str, config_id: str = "all_families", time_limit_s: float | None = None) -> DataFrame:
    """Fit every learner the trial allows, rank by validation F1 and keep the best.

    Each learner is fitted once on the training rows and scored on the hold-out.
    Learners are fitted in turn, each with all executors. The time budget (the
    trial's unless `time_limit_s` is given) is checked before each fit but the
    first; a learner not started in time is listed with NULL F1. Under the good, high and best quality presets
    the selected learner is then refitted on all labelled rows before it is saved.
    """
    trial = read_trial(table(spark, tables_dir, "trial_configs"), config_id)
    if not trial.valid:
        raise ValueError(f"trial {config_id!r} cannot run: {trial.reason}")
    allowed = trial.learners()
    start = time.monotonic()
    budget = float(trial.time_limit_s if time_limit_s is None else time_limit_s)
    results = []
    for learner in allowed:
        if results and time.monotonic() - start > budget:
            results.append((learner, None, None))
            continue
        model = learner_model(spark, tables_dir, learner)
        results.append((learner, model, tr.f1_of(_validation_scores(spark, tables_dir, model))))
    ranked = sorted(results, key=lambda r: (r[2] is None, -(r[2] or 0.0), r[0]))
    rows = []
    for rank, (learner, _, score) in enumerate(ranked, start=1):
        rows.append((learner, allowed[learner], score, rank, rank == 1))
    best = ranked[0]
    if best[1] is not None:
        chosen = best[1]
        meta = {"learner": best[0], "f1": best[2], "preset": trial.quality_preset}
        if trial.quality_preset in REFIT_PRESETS:
            # Higher-quality presets refit the winner on every labelled row;
            # the leaderboard keeps the hold-out score from before the refit.
            chosen = tr.fit(prepared(spark, tables_dir), best[0], MEASURES)
            meta["refit"] = True
        tr.save(chosen, f"{registry(spark, tables_dir)}/selected_{config_id}", meta)
    schema = T.StructType(
        [
            T.StructField("learner", T.StringType()),
            T.StructField("families", T.ArrayType(T.StringType())),
            T.StructField("validation_f1", T.DoubleType()),
            T.StructField("rank", T.IntegerType()),
            T.StructField("selected", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def hyperparameter_grid_search(spark: SparkSession, tables_dir: str, parallelism: int = 3) -> DataFrame:
    """Boosted trees over depth {2, 3, 5} x rounds {20, 50}, ranked by hold-out F1.

    Each depth is fitted once, for the most rounds: its first rounds are the model of fewer.
    """
    depths, rounds = (2, 3, 5), (20, 50)
    train = _split(prepared(spark, tables_dir), "training")

    def job(d: int):
        def run():
            longest = tr.fit(train, "boosted_trees", MEASURES, {"maxDepth": d, "maxIter": max(rounds)})
            found = []
            for r in rounds:
                model = tr.after_rounds(longest, r)
                about = {"learner": "boosted_trees", "params": {"maxDepth": d, "maxIter": r}, "split": "training"}
                tr.save(model, f"{registry(spark, tables_dir)}/grid_d{d}_r{r}", about)
                found.append((d, r, model, tr.f1_of(_validation_scores(spark, tables_dir, model))))
            return found

        return run

    results = [found for of_depth in tr.fit_many([job(d) for d in depths], parallelism) for found in of_depth]
    ranked = sorted(results, key=lambda x: (x[3] is None, -(x[3] or 0.0), x[1], x[0]))
    best = ranked[0]
    tr.save(best[2], f"{registry(spark, tables_dir)}/grid_best", {"maxDepth": best[0], "maxIter": best[1], "f1": best[3]})
    rows = [(d, r, s, i) for i, (d, r, _, s) in enumerate(ranked, start=1)]
    schema = "max_depth int, rounds int, validation_f1 double, rank int"
    return spark.createDataFrame(rows, schema)


def cross_validated_f1(spark: SparkSession, tables_dir: str, parallelism: int = 5) -> DataFrame:
    """Five-fold cross-validated F1 of the boosted trees over training rows."""
    train = ens.with_folds(_split(prepared(spark, tables_dir), "training"), FOLDS, "cv:42:")
    models = ens.fit_folds(train, "boosted_trees", MEASURES, FOLDS, store=f"{registry(spark, tables_dir)}/cv_boosted_trees", parallelism=parallelism)
    oof = ens.out_of_fold(models, train, ["company_id", "bankrupt", "fold"])
    c = oof.withColumn("_pred", tr.predicted()).groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("bankrupt") == 1).alias("positives"), *confusion_aggs("bankrupt", "_pred")
    )
    return c.select("fold", "rows", "positives", f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))


def bagged_fold_scores(spark: SparkSession, tables_dir: str, save_folds: bool = True, parallelism: int = 5) -> DataFrame:
    """Out-of-fold scores for training rows and five-model mean scores for validation rows."""
    t = prepared(spark, tables_dir)
    train = ens.with_folds(_split(t, "training"), FOLDS, "fold:42:")
    store = f"{registry(spark, tables_dir)}/bagged_boosted_trees" if save_folds else None
    models = ens.fit_folds(train, "boosted_trees", MEASURES, FOLDS, store=store, parallelism=parallelism)
    oof = ens.out_of_fold(models, train, ["company_id", "split", "fold", "bankrupt"])
    val = ens.bag_mean(models, _split(t, "validation"), ["company_id", "split", "bankrupt"]).withColumn(
        "fold", F.lit(None).cast("int")
    )
    return oof.unionByName(val).select("company_id", "split", "fold", "bankrupt", "probability")


def stacked_ensemble(spark: SparkSession, tables_dir: str, parallelism: int = 8) -> DataFrame:
    """Boosted trees, random forest and logistic regression, each bagged over five
    folds, stacked under a logistic meta-model trained on out-of-fold scores."""
    t = prepared(spark, tables_dir)
    reg = registry(spark, tables_dir)
    train = ens.with_folds(_split(t, "training"), FOLDS, "fold:42:")
    val = _split(t, "validation")
    bases = ["boosted_trees", "random_forest", "linear"]
    fitted = ens.fit_bags(train, bases, MEASURES, FOLDS, stores={b: f"{reg}/bagged_{b}" for b in bases}, parallelism=parallelism)
    oof = None
    vals = None
    for b, models in fitted.items():
        o = ens.out_of_fold(models, train, ["company_id", "bankrupt"]).withColumnRenamed("probability", f"p_{b}")
        v = ens.bag_mean(models, val, ["company_id", "bankrupt"]).withColumnRenamed("probability", f"p_{b}")
        oof = o if oof is None else oof.join(o.drop("bankrupt"), "company_id")
        vals = v if vals is None else vals.join(v.drop("bankrupt"), "company_id")
    cols = [f"p_{b}" for b in bases]
    meta = ens.fit_meta(oof, cols)
    meta.write().overwrite().save(f"{reg}/stacked/meta")
    tr.write_text(f"{reg}/stacked/manifest.json", '{"bases": %s, "folds": %d, "meta": "meta"}' % (str(bases).replace("'", '"'), FOLDS))
    scored = meta.transform(vals).select(
        "company_id", "bankrupt", vector_to_array("probability")[1].alias("probability")
    )
    return _with_prediction(scored)


def refit_full_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the chosen boosted trees on all labelled rows and make it the default.

    The hold-out F1 is taken from the hold-out model before the refit.
    """
    t = prepared(spark, tables_dir)
    reg = registry(spark, tables_dir)
    holdout_f1 = tr.f1_of(_validation_scores(spark, tables_dir, default_model(spark, tables_dir)))
    refit = tr.fit(t, "boosted_trees", MEASURES)
    tr.save(refit, f"{reg}/refit_boosted_trees", {"learner": "boosted_trees", "split": "all", "holdout_f1": holdout_f1})
    tr.write_text(f"{reg}/DEFAULT", "refit_boosted_trees")
    refit_f1 = tr.f1_of(tr.probability(refit, t, ["company_id", "bankrupt"]))
    rows = t.agg(F.count(F.lit(1)).alias("refit_rows"))
    return rows.select(
        F.lit("boosted_trees").alias("learner"),
        F.lit(holdout_f1).cast("double").alias("validation_f1"),
        "refit_rows",
        F.lit(refit_f1).cast("double").alias("refit_f1"),
    )


# --- evaluation ---------------------------------------------------------------------


def feature_importance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each measure's share of the boosted-tree model's split gain, with its rank and
    its correlation with bankruptcy for direction."""
    model = default_model(spark, tables_dir)
    imps = ev.feature_importances(model, MEASURES)
    imp = spark.createDataFrame(imps, "measure string, importance double")
    corr = rank_indicators(prepared(spark, tables_dir), MEASURES).select("measure", "correlation")
    w = Window.orderBy(F.col("importance").desc(), F.col("measure"))
    return imp.join(corr, "measure", "left").select(
        "measure", "importance", F.row_number().over(w).cast("int").alias("rank"), "correlation"
    )


def rule_baseline_metrics(spark: SparkSession, tables_dir: str, liquidity_cut: float = 0.72, profitability_cut: float = 0.67) -> DataFrame:
    """The analysts' rule (low liquidity and low profitability means bankruptcy), per split."""
    t = prepared(spark, tables_dir)
    rule = F.coalesce((F.col(LIQUIDITY) < liquidity_cut) & (F.col(PROFITABILITY) < profitability_cut), F.lit(False))
    c = t.withColumn("_pred", rule.cast("int")).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), *confusion_aggs("bankrupt", "_pred")
    )
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.select(
        "split", "rows", "tp", "fp", "fn", "tn",
        precision(tp, fp).alias("precision"),
        recall(tp, fn).alias("recall"),
        f1(tp, fp, fn).alias("f1"),
        F.try_divide(tp + tn, F.col("rows")).cast("double").alias("accuracy"),
    )


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of the hold-out boosted trees at thresholds 0.05 to 0.95."""
    scored = _validation_scores(spark, tables_dir, default_model(spark, tables_dir))
    return ev.threshold_sweep(scored, [round(0.05 * k, 2) for k in range(1, 20)])


def validation_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of the hold-out boosted trees on validation rows."""
    scored = _validation_scores(spark, tables_dir, default_model(spark, tables_dir))
    auc = ev.area_under_roc(scored)
    return scored.agg(
        F.count(F.lit(1)).alias("validation_rows"),
        F.count_if(F.col("bankrupt") == 1).alias("positives"),
    ).withColumn("auc", F.lit(auc).cast("double"))


def calibration_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted probability against observed bankruptcy rate in ten bins."""
    return ev.calibration(_validation_scores(spark, tables_dir, default_model(spark, tables_dir)))


# --- scoring ------------------------------------------------------------------------


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request from its first delivery, measures as unit-range doubles."""
    return unit_features(feed.first_deliveries(table(spark, tables_dir, "profiles")), MEASURES)


def _latest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's latest request, measures as unit-range doubles."""
    p = table(spark, tables_dir, "profiles").where(F.col("company_id").isNotNull())
    return unit_features(first_per_key(p, ["company_id"], [F.col("submitted_at").desc(), F.col("request_id").desc()]), MEASURES)


def recommendation_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three measures that speak most against each company that the saved model says to avoid."""
    model = default_model(spark, tables_dir)
    avoided = tr.probability(model, _latest_requests(spark, tables_dir), ["company_id", *MEASURES]).where("probability >= 0.5")
    return top_effects(model, avoided, "company_id", MEASURES)


def batch_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability, risk status and invest-or-avoid advice for each company in the feed,
    scored on its latest request with the saved model; written to the recommendations table."""
    scored = batch_score(default_model(spark, tables_dir), _latest_requests(spark, tables_dir), ["company_id", "company"])
    path = dataset_dir(spark, "recommendations", tables_dir)
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def default_model_rollout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's latest request scored with the refitted default model and with the
    model it replaces, showing whose recommendation changes."""
    p = table(spark, tables_dir, "profiles").where(F.col("company_id").isNotNull())
    order = [F.col("submitted_at").desc(), F.col("request_id").desc(), F.col("received_at").asc(), F.col("src_file").asc()]
    rows = unit_features(first_per_key(p, ["company_id"], order), MEASURES)
    chance = vector_to_array("probability")[1]
    scored = rollout_model(spark, tables_dir).transform(rows).select(*rows.columns, chance.alias("new"))
    scored = default_model(spark, tables_dir).transform(scored).select("company_id", "request_id", "new", chance.alias("old"))
    new, old = (F.when(F.col(c) >= 0.5, "Avoid").otherwise("Invest") for c in ("new", "old"))
    return scored.select(
        "company_id", "request_id", F.col("new").alias("probability"), new.alias("recommendation"),
        F.col("old").alias("previous_probability"), old.alias("previous_recommendation"), (new != old).alias("changed"),
    )


def unified_company_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unified company scored with the saved model, with risk status and advice."""
    uni = unified_companies(table(spark, tables_dir, "financials"), table(spark, tables_dir, "ratios"), parse="unit_double")
    labels = resolve_labels(table(spark, tables_dir, "bankruptcies")).select("company_id", F.lit(True).alias("labelled"))
    rows = uni.join(labels, "company_id", "left").withColumn("labelled", F.coalesce("labelled", F.lit(False)))
    return batch_score(default_model(spark, tables_dir), rows, ["company_id", "labelled"])


def _scored_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    req = _requests(spark, tables_dir).where(F.col("company_id").isNotNull())
    return tr.probability(default_model(spark, tables_dir), req, ["request_id", "company_id", "submitted_at"])


def portfolio_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of submission: requests, companies, high-risk requests and their share."""
    s = _scored_requests(spark, tables_dir)
    return s.groupBy(utc_month(F.col("submitted_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("company_id").alias("companies"),
        F.count_if(F.col("probability") >= 0.5).alias("high_risk_requests"),
    ).withColumn("high_risk_share", (F.col("high_risk_requests") / F.col("requests")).cast("double"))


def company_risk_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company and month: requests, mean and max probability, status of the month's last request."""
    s = _scored_requests(spark, tables_dir).withColumn("month", utc_month(F.col("submitted_at")))
    last = F.max_by(F.col("probability"), F.struct("submitted_at", "request_id"))
    return s.groupBy("company_id", "month").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("probability").alias("mean_probability"),
        F.max("probability").alias("max_probability"),
        last.alias("_last"),
    ).select(
        "company_id", "month", "requests", "mean_probability", "max_probability",
        F.when(F.col("_last") >= 0.5, F.lit("High Risk")).otherwise(F.lit("Low Risk")).alias("last_status"),
    )


def score_drift_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly population stability index of each measure in the feed against training rows.

    Decile edges of the training rows are exact (two bounded passes); the
    22 x 9 edges are broadcast to bin the feed.
    """
    probs = [k / 10 for k in range(1, 10)]
    ref = _split(prepared(spark, tables_dir), "training")
    ref_long = ref.select(*MEASURES).unpivot([], MEASURES, "measure", "value").where(F.col("value").isNotNull())
    edges = (
        exact_percentiles(ref_long, ["measure"], "value", probs)
        .groupBy("measure")
        .agg(F.sort_array(F.collect_list(F.struct("p", "value"))).alias("_e"))
        .select("measure", F.col("_e.value").alias("edges"))
    )
    req = _requests(spark, tables_dir)
    feed_long = req.select(utc_month(F.col("submitted_at")).alias("month"), *MEASURES).unpivot(
        ["month"], MEASURES, "measure", "value"
    ).where(F.col("value").isNotNull())

    def binned(df: DataFrame) -> DataFrame:
        e = F.col("edges")
        b = F.aggregate(e, F.lit(0), lambda acc, x: acc + F.when(F.col("value") >= x, 1).otherwise(0))
        return df.join(F.broadcast(edges), "measure").withColumn("bin", b)

    q = binned(ref_long).groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("qc"))
    q_tot = q.groupBy("measure").agg(F.sum("qc").alias("qn"))
    pcount = binned(feed_long).groupBy("measure", "month", "bin").agg(F.count(F.lit(1)).alias("pc"))
    # Totals per measure and month come from the (small) binned counts, not another pass.
    p_tot = pcount.groupBy("measure", "month").agg(F.sum("pc").alias("n"))
    cells = p_tot.select("measure", "month", "n", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("bin"))
    joined = (
        cells.join(pcount, ["measure", "month", "bin"], "left")
        .join(q, ["measure", "bin"], "left")
        .join(q_tot, "measure", "left")
    )
    p = F.greatest(F.coalesce(F.col("pc"), F.lit(0)) / F.col("n"), F.lit(0.0001))
    qq = F.greatest(F.coalesce(F.col("qc"), F.lit(0)) / F.col("qn"), F.lit(0.0001))
    return joined.groupBy("measure", "month", "n").agg(F.sum((p - qq) * F.log(p / qq)).alias("psi")).select(
        "measure", "month", F.col("n").cast("long").alias("n"), "psi"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the jobs whose results do not depend on a model.

RULE_BASELINE_METRICS_SQL = (
    "WITH "
    + sq.training_cte("unit_double")
    + f""",
s AS (SELECT *, {sq.split_expr()} AS split,
  CASE WHEN {LIQUIDITY} < 0.72 AND {PROFITABILITY} < 0.67 THEN 1 ELSE 0 END AS pred FROM train),
c AS (SELECT split, count(*) AS rows, count(*) FILTER (WHERE bankrupt = 1 AND pred = 1) AS tp,
  count(*) FILTER (WHERE bankrupt = 0 AND pred = 1) AS fp, count(*) FILTER (WHERE bankrupt = 1 AND pred = 0) AS fn,
  count(*) FILTER (WHERE bankrupt = 0 AND pred = 0) AS tn FROM s GROUP BY split)
SELECT split, rows, tp, fp, fn, tn,
  CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) END AS f1,
  CASE WHEN rows > 0 THEN CAST(tp + tn AS DOUBLE) / rows END AS accuracy
FROM c"""
)

FEATURE_ASSEMBLY_SQL = (
    "WITH "
    + sq.training_cte("unit_double")
    + f",\ns AS (SELECT *, {sq.split_expr()} AS split FROM train),\n"
    + "m AS (SELECT "
    + ", ".join(f"avg({c}) AS {c}" for c in MEASURES)
    + " FROM s WHERE split = 'training')\n"
    + "SELECT s.company_id, s.split, ["
    + ", ".join(f"coalesce(s.{c}, m.{c})" for c in MEASURES)
    + "] AS features, CAST(s.bankrupt AS DOUBLE) AS label FROM s, m"
)

SCORE_DRIFT_MONITOR_SQL = (
    "WITH "
    + sq.training_cte("unit_double")
    + f""",
ref AS (UNPIVOT (SELECT {", ".join(MEASURES)} FROM train WHERE {sq.split_expr()} = 'training')
        ON {", ".join(MEASURES)} INTO NAME measure VALUE value),
edges AS (SELECT measure, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS e FROM ref GROUP BY 1),
req AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, src_file) AS rn FROM profiles) WHERE rn = 1),
feedv AS (UNPIVOT (SELECT CAST(date_trunc('month', submitted_at AT TIME ZONE 'UTC') AS DATE) AS month,
          {", ".join(f"{sq.to_unit_double(m)} AS {m}" for m in MEASURES)} FROM req)
        ON {", ".join(MEASURES)} INTO NAME measure VALUE value),
rb AS (SELECT r.measure, len(list_filter(e.e, lambda x: r.value >= x)) AS bin FROM ref r JOIN edges e USING (measure)),
fb AS (SELECT f.measure, f.month, len(list_filter(e.e, lambda x: f.value >= x)) AS bin FROM feedv f JOIN edges e USING (measure)),
q AS (SELECT measure, bin, count(*) AS qc FROM rb GROUP BY 1, 2),
qn AS (SELECT measure, count(*) AS qn FROM rb GROUP BY 1),
pc AS (SELECT measure, month, bin, count(*) AS pc FROM fb GROUP BY 1, 2, 3),
pn AS (SELECT measure, month, count(*) AS n FROM fb GROUP BY 1, 2),
cells AS (SELECT measure, month, n, unnest(range(0, 10)) AS bin FROM pn),
j AS (SELECT c.measure, c.month, c.n,
        greatest(coalesce(pc.pc, 0) / c.n, 0.0001) AS p, greatest(coalesce(q.qc, 0) / qn.qn, 0.0001) AS q
      FROM cells c LEFT JOIN pc USING (measure, month, bin) LEFT JOIN q USING (measure, bin) LEFT JOIN qn USING (measure))
SELECT measure, month, n, sum((p - q) * ln(p / q)) AS psi FROM j GROUP BY measure, month, n"""
)
