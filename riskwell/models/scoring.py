"""Scoring companies and turning probabilities into advice."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskwell.functions import measures as mx
from riskwell.models.training import probability


def unit_features(df: DataFrame, measures: list[str]) -> DataFrame:
    """Replace measure text with DOUBLE inside [0, 1] (anything else NULL)."""
    others = [c for c in df.columns if c not in measures]
    return mx.with_numbers(df, {c: F.col(c) for c in df.columns if c in measures}, "unit_double", others).select(df.columns)


def recommend(scored: DataFrame, threshold: float = 0.5, p: str = "probability") -> DataFrame:
    """Add predicted_status (High/Low Risk) and recommendation (Avoid/Invest).

    A NULL probability gives NULL advice.
    """
    high = F.col(p) >= threshold
    low = F.col(p) < threshold
    status = F.when(high, F.lit("High Risk")).when(low, F.lit("Low Risk"))
    advice = F.when(high, F.lit("Avoid")).when(low, F.lit("Invest"))
    return scored.withColumn("predicted_status", status).withColumn("recommendation", advice)


def batch_score(model: PipelineModel, df: DataFrame, keep: list[str], threshold: float = 0.5) -> DataFrame:
    """keep..., probability, predicted_status, recommendation. A narrow map: no shuffle."""
    return recommend(probability(model, df, keep), threshold)


def fill_values(model: PipelineModel) -> dict[str, float]:
    """What the model puts in place of each missing measure: the means of its training rows."""
    imputer = model.stages[0]
    means = imputer.surrogateDF.first()
    return {c: means[c] for c in imputer.getInputCols()}


def top_effects(model: PipelineModel, scored: DataFrame, key: str, measures: list[str], top: int = 3) -> DataFrame:
    """The measures that push each row's probability up most.

    `scored` has `key`, the measures and the `probability` that the model gives them.
    The effect of a measure is that probability less the one that the model gives
    when only this measure is replaced by its training mean. Returns `key`, `rank`
    (1 for the largest effect; ties by name), `measure`, `value`, `training_mean` and
    `effect`, for positive effects only. A missing measure has none.
    """
    means = fill_values(model)
    mean = F.create_map(*[x for m in measures for x in (F.lit(m), F.lit(means[m]))])
    present = F.array_compact(F.array(*[F.when(F.col(m).isNotNull(), F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"))) for m in measures]))
    one_out = scored.select(key, "probability", F.explode(present).alias("out"), *measures).select(
        key, F.col("probability").alias("_own"), "out.*", *[F.when(F.col("out.measure") != m, F.col(m)).alias(m) for m in measures]
    )
    effects = probability(model, one_out, [key, "measure", "value", "_own"])
    effects = effects.withColumn("effect", F.col("_own") - F.col("probability")).where("effect > 0")
    effects = effects.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(F.desc("effect"), "measure")))
    return effects.where(F.col("rank") <= top).select(key, "rank", "measure", "value", mean[F.col("measure")].alias("training_mean"), "effect")
