"""Physical plans: no nested-loop joins, pruned scans, one shuffle per input, no Python rows."""

import pytest

from riskwell.plans import inputs, quality


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_table_shuffles_each_input_once_and_reuses_it_for_both_joins(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        from riskwell.operators.unify import training_table

        t = training_table(
            inputs.table(spark, sf001, "financials"),
            inputs.table(spark, sf001, "ratios"),
            inputs.table(spark, sf001, "bankruptcies"),
        )
        plan = plan_text(t)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("SortMergeJoin") == 2
    assert "WindowGroupLimit" in plan  # latest row per key is limited before the shuffle
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_key_counts_read_only_the_key_and_arrival_columns(spark, sf001):
    plan = plan_text(quality.key_match_summary(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("net_worth_to_assets" not in s and "Net_Income_to_Total_Assets" not in s for s in scans)


@pytest.mark.parametrize(
    "job",
    [ quality.unparsable_value_report, quality.source_key_audit],
)
def test_jvm_only_jobs_evaluate_no_python(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
