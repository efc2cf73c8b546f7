"""Effects of measures, suspect outcomes and companies rebuilt after a withdrawal."""

import math

import numpy as np
import pytest

from riskwell.plans.review import effects_of, rebuild_companies, suspect_outcomes
from riskwell.plans.inputs import unified
from riskwell.schema import MEASURES
from riskwell.sources.merged import MergedTable

COLUMNS = "bankrupt int, a double, b double"


def effects(spark, rows):
    return {r.measure: r for r in effects_of(spark.createDataFrame(rows, COLUMNS), ["a", "b"]).collect()}


def likelihood(weights, x, y):
    odds = x @ weights
    return float(np.sum(y * odds - np.logaddexp(0, odds)))


def test_effects_are_at_the_top_of_the_likelihood(spark):
    draw = np.random.default_rng(3)
    a, b = draw.random(400), draw.random(400)
    y = (draw.random(400) < 1 / (1 + np.exp(-(3 * a - 2 * b - 1)))).astype(int)
    rows = [(int(l), float(p), float(q)) for l, p, q in zip(y, a, b)]
    found = effects(spark, rows + [(1, None, 0.5), (0, 0.5, None)])
    assert found["a"].companies == 400
    effect = np.array([found["a"].adjusted_effect, found["b"].adjusted_effect])
    x = np.column_stack([np.ones(400), (a - a.mean()) / a.std(ddof=1), (b - b.mean()) / b.std(ddof=1)])
    # The intercept that fits these effects makes expected and counted failures equal.
    low, high = -20.0, 20.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if np.sum(1 / (1 + np.exp(-(x @ [middle, *effect])))) < y.sum() else (low, middle)
    best = np.array([low, *effect])
    for i in range(3):
        for move in (-1e-3, 1e-3):
            assert likelihood(best + move * np.eye(3)[i], x, y) < likelihood(best, x, y)
    p = 1 / (1 + np.exp(-(x @ best)))
    errors = np.sqrt(np.diag(np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x)))
    assert [found["a"].standard_error, found["b"].standard_error] == pytest.approx(errors[1:], rel=1e-6)
    swapped = effects(spark, [(1 - l, p, q) for l, p, q in rows])
    for m in ("a", "b"):
        assert swapped[m].adjusted_effect == pytest.approx(-found[m].adjusted_effect, abs=1e-8)
        assert swapped[m].single_effect == pytest.approx(-found[m].single_effect, abs=1e-8)
        assert found[m].odds_ratio == pytest.approx(math.exp(found[m].adjusted_effect))


def test_models_without_a_single_best_solution_give_nulls(spark):
    mixed = [0.1, 0.9, 0.4, 0.6, 0.2, 0.8, 0.5, 0.3]
    separable = effects(spark, [(int(i >= 4), i / 10, m) for i, m in enumerate(mixed)])
    assert separable["a"].single_effect is None and separable["b"].single_effect is not None
    assert separable["b"].adjusted_effect is None and separable["b"].companies == 8
    for rows in ([], [(1, m, 1 - m * m) for m in mixed]):
        assert all(r.single_effect is None and r.odds_ratio is None for r in effects(spark, rows).values())
    constant = effects(spark, [(i % 2, 0.5, m) for i, m in enumerate(mixed)])
    assert constant["a"].single_effect is None and constant["b"].single_effect is not None
    assert constant["b"].adjusted_effect is None


def test_a_withdrawn_file_can_be_delivered_again(spark, sf001, tmp_path):
    fin, rat = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("financials", "ratios"))
    file = fin.groupBy("src_file").count().orderBy("count", ascending=False).first().src_file
    fin.where(fin.src_file == file).where("company_id is not null").select("company_id").distinct().write.parquet(str(tmp_path / "keys"))
    keys = spark.read.parquet(str(tmp_path / "keys"))
    first = unified(spark, sf001)
    columns = "company_id string, " + ", ".join(f"{m} decimal(28,9)" for m in MEASURES)
    current = MergedTable(spark, str(tmp_path / "table"), columns, ["company_id"], buckets=400)
    current.merge(first, lambda rows: rows)
    left = fin.where(fin.src_file != file)
    rebuild_companies(current, keys, left, rat)
    once = current.read()
    assert not first.exceptAll(once).isEmpty()
    rebuild_companies(current, keys, left, rat)
    twice = current.read()
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    rebuild_companies(current, keys, fin, rat)
    again = current.read()
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()


def test_suspects_score_like_the_other_outcome(spark, sf001):
    rows = suspect_outcomes(spark, sf001).collect()
    assert rows and len({r.company_id for r in rows}) == len(rows)
    assert len({(r.bankrupt, r.other_mean) for r in rows}) == len({r.bankrupt for r in rows})
    for r in rows:
        if r.bankrupt:
            assert r.probability <= r.other_mean and r.bankrupt_records > 0
        else:
            assert r.probability >= r.other_mean and r.bankrupt_records == 0
