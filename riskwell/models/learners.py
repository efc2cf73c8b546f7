"""The MLlib learners that stand for the model families of a trial."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

FEATURES_COL = "features"
LABEL_COL = "label"

# Default settings of each learner; every one can be overridden per fit.
DEFAULTS: dict[str, dict] = {
    "boosted_trees": {"maxIter": 20, "maxDepth": 4, "stepSize": 0.1, "seed": 42},
    "random_forest": {"numTrees": 40, "maxDepth": 8, "seed": 42},
    "extra_trees": {"numTrees": 40, "maxDepth": 10, "seed": 42},
    "linear": {"regParam": 0.001, "elasticNetParam": 0.0, "maxIter": 200},
    "neural_net": {"hidden": [32, 16], "maxIter": 100, "seed": 42},
}


def _estimator(learner: str, n_features: int, params: dict) -> list:
    p = {**DEFAULTS[learner], **params}
    common = {"featuresCol": FEATURES_COL, "labelCol": LABEL_COL}
    # Forests keep each row's node, so that rows do not walk down every tree again at each level.
    if learner == "boosted_trees":
        return [GBTClassifier(**common, **p)]
    if learner == "random_forest":
        return [RandomForestClassifier(**common, cacheNodeIds=True, **p)]
    if learner == "extra_trees":
        # Trees grown on all rows (no bootstrap) with random feature subsets.
        return [RandomForestClassifier(**common, bootstrap=False, featureSubsetStrategy="sqrt", cacheNodeIds=True, **p)]
    if learner == "linear":
        scaled = StandardScaler(inputCol=FEATURES_COL, outputCol="scaled", withMean=True, withStd=True)
        return [scaled, LogisticRegression(featuresCol="scaled", labelCol=LABEL_COL, **p)]
    if learner == "neural_net":
        hidden = p.pop("hidden")
        scaled = StandardScaler(inputCol=FEATURES_COL, outputCol="scaled", withMean=True, withStd=True)
        mlp = MultilayerPerceptronClassifier(
            featuresCol="scaled", labelCol=LABEL_COL, layers=[n_features, *hidden, 2], **p
        )
        return [scaled, mlp]
    raise ValueError(f"unknown learner {learner!r}")


def pipeline(learner: str, features: list[str], params: dict | None = None) -> Estimator:
    """Mean imputation (fitted on the rows the pipeline is fitted on), feature
    vector assembly and the learner, as one Pipeline that saves its fill values."""
    filled = [f"{c}__filled" for c in features]
    stages = [
        Imputer(strategy="mean", inputCols=features, outputCols=filled),
        VectorAssembler(inputCols=filled, outputCol=FEATURES_COL, handleInvalid="keep"),
        *_estimator(learner, len(features), dict(params or {})),
    ]
    return Pipeline(stages=stages)
