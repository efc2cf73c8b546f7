"""New inputs are seen, late files are kept, and models follow their settings."""

import os
import shutil

from pyspark.sql import functions as F
from riskwell.operators.joins import raw_full_outer
from riskwell.operators.moments import pairwise_moments, pearson_from_moments
from riskwell.plans import modeling


def test_constant_measures_have_no_correlation(spark):
    rows = spark.range(2000).select(
        F.lit(0.15).alias("a"), F.lit(0.37).alias("b"), F.lit(0.72).alias("c"), (F.rand(1)).alias("d")
    )
    found = pearson_from_moments(pairwise_moments(rows, ["a", "b", "c", "d"])).collect()
    assert len(found) == 6 and all(r.correlation is None for r in found)


def test_full_outer_join_reads_each_side_once_and_multiplies_repeats(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 3), ("b", 4)], "k string, x int")
    right = spark.createDataFrame([("a", 5), ("a", 6), (None, 7), ("c", 8)], "j string, y int")
    rows = sorted(map(str, (tuple(r) for r in raw_full_outer(left, right, "k", "j").collect())))
    expect = [("a", x, "a", y) for x in (1, 2) for y in (5, 6)] + [(None, 3, None, None)] * 2
    expect += [("b", 4, None, None), (None, None, None, 7), (None, None, "c", 8)]
    assert rows == sorted(map(str, expect))


def test_a_learner_is_trained_with_the_settings_asked_for(spark, sf001):
    few = modeling.learner_model(spark, sf001, "boosted_trees", {"maxIter": 2}, name="few_rounds")
    more = modeling.learner_model(spark, sf001, "boosted_trees", {"maxIter": 4}, name="few_rounds")
    assert [m.stages[-1].getNumTrees for m in (few, more)] == [2, 4]


def test_a_spent_budget_leaves_later_learners_without_a_score(spark, sf001):
    rows = modeling.model_leaderboard(spark, sf001, time_limit_s=0).collect()
    assert len(rows) > 1 and sum(r.validation_f1 is not None for r in rows) == 1 and rows[0].selected


def test_the_rollout_follows_the_refitted_default(spark, sf001):
    modeling.refit_full_model(spark, sf001)
    rows = modeling.default_model_rollout(spark, sf001).collect()
    assert len(rows) == len({r.company_id for r in rows}) > 0
    assert all(r.changed == (r.recommendation != r.previous_recommendation) for r in rows)
    assert any(r.probability != r.previous_probability for r in rows)
