"""Fitting, saving, loading and applying bankruptcy models."""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwell.functions.metrics import confusion_aggs, f1
from riskwell.models.learners import FEATURES_COL, LABEL_COL, pipeline


def with_label(df: DataFrame, label: str = "bankrupt") -> DataFrame:
    return df.withColumn(LABEL_COL, F.col(label).cast("double"))


def fit(train: DataFrame, learner: str, features: list[str], params: dict | None = None) -> PipelineModel:
    """Fit one learner (with its imputation) on the given rows only."""
    return fit_alike(train, [learner], features, params)[learner]


def fit_alike(train: DataFrame, learners: list[str], features: list[str], params: dict | None = None) -> dict[str, PipelineModel]:
    """Fit each learner, one after another, on the given rows only, with one imputation for all.

    The filled feature vectors are kept while the learners pass over them, so that
    rows are read, filled and assembled once instead of once a pass.
    """
    stages = {learner: pipeline(learner, features, params).getStages() for learner in learners}
    rows = with_label(train)
    filled = Pipeline(stages=stages[learners[0]][:2]).fit(rows)
    vectors = filled.transform(rows).select(FEATURES_COL, LABEL_COL).persist()
    try:
        learned = {learner: Pipeline(stages=own[2:]).fit(vectors) for learner, own in stages.items()}
    finally:
        vectors.unpersist()
    return {learner: PipelineModel([*filled.stages, *model.stages]) for learner, model in learned.items()}


def after_rounds(model: PipelineModel, rounds: int) -> PipelineModel:
    """A boosted-tree model as it was after its first `rounds` rounds: later rounds only add trees."""
    *filling, boosted = model.stages
    java = boosted._java_obj
    make = SparkContext.getOrCreate()._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    first = make(java.uid(), java.trees()[:rounds], java.treeWeights()[:rounds], java.numFeatures(), java.numClasses())
    return PipelineModel([*filling, boosted._copyValues(GBTClassificationModel(first), {boosted.maxIter: rounds})])


def fit_many(jobs: list[Callable[[], object]], parallelism: int = 4) -> list:
    """Run independent fits concurrently; each is a distributed Spark job of its own."""
    if parallelism <= 1 or len(jobs) <= 1:
        return [j() for j in jobs]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda j: j(), jobs))


def probability(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """keep... and probability, the model's probability of bankruptcy (class 1)."""
    scored = model.transform(df)
    return scored.select(*keep, vector_to_array(F.col("probability"))[1].alias("probability"))


def predicted(p: str = "probability", threshold: float = 0.5):
    return F.when(F.col(p) >= threshold, F.lit(1)).otherwise(F.lit(0))


def confusion(scored: DataFrame, label: str = "bankrupt", threshold: float = 0.5) -> DataFrame:
    """One row: tp, fp, fn, tn, f1 and accuracy of predictions at `threshold`."""
    s = scored.withColumn("_pred", predicted("probability", threshold))
    c = s.agg(*confusion_aggs(label, "_pred"))
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return c.select(
        "tp",
        "fp",
        "fn",
        "tn",
        f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
        F.try_divide(F.col("tp") + F.col("tn"), n).cast("double").alias("accuracy"),
    )


def evaluate_binary(scored: DataFrame, label: str = "bankrupt", threshold: float = 0.5) -> DataFrame:
    """Confusion counts, precision, recall, positive-class F1 and accuracy in one row."""
    c = confusion(scored, label, threshold)
    return c.select(
        "tp",
        "fp",
        "fn",
        "tn",
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("recall"),
        "f1",
        "accuracy",
    )


def f1_of(scored: DataFrame, label: str = "bankrupt", threshold: float = 0.5) -> float | None:
    return confusion(scored, label, threshold).first()["f1"]


def save(model: PipelineModel, path: str, meta: dict | None = None) -> None:
    """Save the fitted pipeline (fill values included) and a small manifest."""
    model.write().overwrite().save(f"{path}/model")
    write_text(f"{path}/manifest.json", json.dumps({"saved_at": time.time(), **(meta or {})}))


def load(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/model")


def exists(path: str) -> bool:
    _, hpath, fs = _fs(f"{path}/manifest.json")
    return fs.exists(hpath)


def read_manifest(path: str) -> dict:
    return json.loads(read_text(f"{path}/manifest.json"))


def _fs(path: str):
    sc = SparkContext.getOrCreate()
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return sc, hpath, hpath.getFileSystem(sc._jsc.hadoopConfiguration())


def write_text(path: str, text: str) -> None:
    sc, hpath, fs = _fs(path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(path: str) -> str:
    sc, hpath, fs = _fs(path)
    stream = fs.open(hpath)
    reader = sc._jvm.java.io.BufferedReader(sc._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)
