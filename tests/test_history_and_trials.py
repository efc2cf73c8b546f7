"""Past states, restatements, backtests, trials by preset, layered stacks and reasons, on small made-up companies."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riskwell.models import scoring
from riskwell.models import training as tr
from riskwell.operators.history import company_periods, delivered_states, known_at
from riskwell.plans import history
from riskwell.plans.inputs import unified
from riskwell.schema import FINANCIALS_MEASURES, MEASURES, RATIOS_MEASURES
from tests.compare import diff

random.seed(6)
DAY = datetime(2026, 3, 1)


def _rows(spark, rows, key, measures):
    """(company, day, file, value) as deliveries whose measures all hold the same text."""
    data = [(c, *[v] * len(measures), f, DAY + timedelta(days=d)) for c, d, f, v in rows]
    text = ", ".join(f"{c} string" for c in [key, *measures, "src_file"])
    return spark.createDataFrame(data, f"{text}, received_at timestamp")


@pytest.fixture(scope="module")
def sources(spark):
    fin = [("a", 0, "f1", "0.1"), ("a", 0, "f2", "0.2"), ("a", 5, "f3", "0.20"), ("a", 9, "f4", "n/a"), ("b", 3, "f1", "0.5"), (None, 1, "f1", "1")]
    rat = [("a", 2, "r1", "0.3"), ("a", 9, "r2", "0.4"), ("c", 1, "r1", "9.5")]
    return _rows(spark, fin, "company_id", FINANCIALS_MEASURES), _rows(spark, rat, "ID", RATIOS_MEASURES)


def test_periods_follow_each_change_and_skip_repeated_figures(sources):
    rows = company_periods(delivered_states(*sources)).orderBy("company_id", "valid_from").collect()
    day = lambda t: t and (t - DAY).days
    number = lambda v: v if v is None else float(v)
    assert [(r.company_id, day(r.valid_from), day(r.valid_to), number(r.tax_rate), number(r.total_asset_turnover)) for r in rows] == [
        ("a", 0, 2, 0.2, None), ("a", 2, 9, 0.2, 0.3), ("a", 9, None, None, 0.4), ("b", 3, None, 0.5, None), ("c", 1, None, None, 9.5),
    ]
    at = known_at(company_periods(delivered_states(*sources)), F.lit(DAY + timedelta(days=2)))
    assert {(r.company_id, number(r.tax_rate), number(r.total_asset_turnover)) for r in at.collect()} == {("a", 0.2, None), ("c", None, 9.5)}


def test_history_equals_sql_and_its_open_periods_the_unified_table(spark, sf001):
    found = history.unified_history_build(spark, sf001)
    assert diff(found, sf001, history.UNIFIED_HISTORY_BUILD_SQL) is None
    now = found.where("valid_to is null").select("company_id", *MEASURES)
    table = unified(spark, sf001).select("company_id", *MEASURES)
    assert now.count() == table.count() and now.exceptAll(table).isEmpty()


def test_only_restatements_that_cross_the_threshold_are_listed(spark, sf01):
    found = history.restated_label_drift(spark, sf01).collect()
    states = delivered_states(*[spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("financials", "ratios")], "unit_double")
    news = {(r.company_id, r.received_at) for r in states.where("first_rows").collect()}
    assert found and not news & {(r.company_id, r.received_at) for r in found}
    for r in found:
        assert (r.previous_probability >= 0.5) != (r.probability >= 0.5) and r.status == ("High Risk" if r.probability >= 0.5 else "Low Risk")


def test_later_rows_never_change_earlier_quarters(spark, sf001, tmp_path):
    cut = datetime(2026, 10, 1)
    for name, time in (("financials", "received_at"), ("ratios", "received_at"), ("bankruptcies", "recorded_at")):
        spark.read.parquet(f"{sf001}/{name}.parquet").where(F.col(time) < cut).write.parquet(f"{tmp_path}/{name}.parquet")
    whole, part = (history.walk_forward_backtest(spark, d, "linear").orderBy("quarter").collect() for d in (sf001, str(tmp_path)))
    assert part and whole[: len(part)] == part and len(whole) > len(part)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up companies that fail when x is low, with some noise."""
    rows = []
    for i in range(400):
        x, y = random.random(), random.random()
        rows.append((f"id_{i}", x if i % 9 else None, y, int(x < 0.3 or random.random() < 0.05), "training" if i % 4 else "validation"))
    return spark.createDataFrame(rows, "company_id string, x double, y double, bankrupt int, split string").repartition(2).cache()


def test_a_fit_derives_its_rows_once_for_fill_values_and_once_for_all_passes(spark, labelled):
    read = spark.sparkContext.accumulator(0)

    def counted(x):
        read.add(1)
        return x

    rows = labelled.withColumn("y", F.udf(counted, "double")("y"))
    tr.fit(rows, "linear", ["x", "y"])
    assert read.value == 2 * rows.count()


def test_reasons_are_effects_of_single_measures(labelled):
    model = tr.fit(labelled, "boosted_trees", ["x", "y"])
    scored = tr.probability(model, labelled, ["company_id", "x", "y"]).where("probability >= 0.5")
    own = {r.company_id: r for r in scored.collect()}
    means = scoring.fill_values(model)
    found = scoring.top_effects(model, scored, "company_id", ["x", "y"]).collect()
    assert {r.company_id for r in found if r.measure == "x" and r["rank"] == 1}
    replaced = {
        m: {r.company_id: r.probability for r in tr.probability(model, scored.drop("probability").withColumn(m, F.lit(means[m])), ["company_id"]).collect()}
        for m in ("x", "y")
    }
    expect = {(c, m): own[c].probability - p for m in ("x", "y") for c, p in replaced[m].items() if own[c][m] is not None and own[c].probability > p}
    assert {(r.company_id, r.measure): r.effect for r in found} == pytest.approx(expect)
    assert all(r.value == own[r.company_id][r.measure] and r.training_mean == means[r.measure] for r in found)
