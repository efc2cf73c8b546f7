"""Evaluation of scored companies: thresholds, ranking quality and calibration."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwell.functions.metrics import f1, precision, recall


def threshold_sweep(scored: DataFrame, thresholds: list[float], label: str = "bankrupt") -> DataFrame:
    """Confusion counts, precision, recall and F1 at each threshold.

    Each row is expanded once per threshold (a narrow step) and the counts are
    aggregated per threshold with map-side partial aggregation.
    """
    t = F.explode(F.array(*[F.lit(float(x)) for x in thresholds])).alias("threshold")
    rows = scored.select(label, "probability", t)
    pred = F.col("probability") >= F.col("threshold")
    pos = F.col(label) == 1
    c = rows.groupBy("threshold").agg(
        F.count_if(pos).alias("positives"),
        F.count_if(pos & pred).alias("tp"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(~pos & ~pred).alias("tn"),
    )
    return c.select(
        "threshold",
        "positives",
        "tp",
        "fp",
        "fn",
        "tn",
        precision(F.col("tp"), F.col("fp")).alias("precision"),
        recall(F.col("tp"), F.col("fn")).alias("recall"),
        f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
    )


def area_under_roc(scored: DataFrame, label: str = "bankrupt") -> float | None:
    """Exact ROC AUC, ties counting one half.

    MLlib builds the curve with a distributed sort over distinct scores; with
    numBins=0 no score is merged, so the trapezoid area equals the share of
    (positive, negative) pairs ranked correctly, ties counting one half.
    """
    ev = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    data = scored.select(F.col("probability").cast("double"), F.col(label).cast("double").alias("_label"))
    return ev.evaluate(data)


def calibration(scored: DataFrame, bins: int = 10, label: str = "bankrupt") -> DataFrame:
    """Per probability bin of width 1/bins (the last also holding 1): rows,
    mean probability and observed rate."""
    b = F.least(F.floor(F.col("probability") * bins).cast("int"), F.lit(bins - 1))
    return scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"),
    )


def feature_importances(model, features: list[str]) -> list[tuple[str, float]]:
    """(feature, importance) pairs of a fitted tree-ensemble pipeline's last stage."""
    imp = model.stages[-1].featureImportances.toArray()
    return [(f, float(imp[i])) for i, f in enumerate(features)]
