"""Rules of extremely randomised trees against a plain walk of every row down every tree."""

import numpy as np
import pytest

from riskwell.models.random_trees import grow_trees, rule_scores

SCHEMA = "company_id string, bankrupt int, a double, b double, c double"
MEASURES = ["a", "b", "c"]


def made_up_companies(n=300):
    draw = np.random.default_rng(7)
    values = draw.random((n, 2)).tolist()
    rows = [(f"id_{i}", int(a + 0.2 * b > 0.8), a, b if i % 5 else None, None) for i, (a, b) in enumerate(values)]
    return rows + [("twin_1", 1, 0.5, 0.5, None), ("twin_2", 0, 0.5, 0.5, None)]


def leaf_of(rules, tree, row):
    passed, node = [1], rules[tree, 1]
    while node.measure:
        value = row[2 + MEASURES.index(node.measure)]
        below = (node.fill_value if value is None else value) < node.threshold
        passed.append(2 * node.node + (0 if below else 1))
        node = rules[tree, passed[-1]]
    return passed


def test_every_node_counts_the_rows_that_reach_it(spark):
    rows = made_up_companies()
    companies = spark.createDataFrame(rows, SCHEMA)
    table = grow_trees(companies, MEASURES, "bankrupt", trees=4, depth=5, tried=2)
    rules = {(r.tree, r.node): r for r in table.collect()}
    reached, shares = {}, {}
    for row in rows:
        for tree in range(4):
            passed = leaf_of(rules, tree, row)
            for node in passed:
                n, ones = reached.get((tree, node), (0, 0))
                reached[tree, node] = (n + 1, ones + row[1])
            shares.setdefault(row[0], []).append((tree, passed[-1]))
    assert reached == {key: (r.companies, r.bankrupt) for key, r in rules.items()}
    assert max(node for _, node in rules) < 64 and len({rules[t, 1].threshold for t in range(4)}) == 4
    assert all((r.measure is None) == (r.threshold is None) == (r.fill_value is None) and r.measure != "c" for r in rules.values())
    scores = {r.company_id: r.probability for r in rule_scores(table, companies, MEASURES, ["company_id"]).collect()}
    for name, leaves in shares.items():
        assert scores[name] == pytest.approx(np.mean([rules[leaf].bankrupt / rules[leaf].companies for leaf in leaves]))
    assert np.mean([(scores[r[0]] >= 0.5) == r[1] for r in rows]) > 0.9


def test_trees_do_not_depend_on_how_rows_are_spread(spark):
    companies = spark.createDataFrame([r for r in made_up_companies() if r[3] is not None], SCHEMA)
    grown = [grow_trees(companies.repartition(n), ["a"], "bankrupt", trees=2, depth=4).collect() for n in (1, 7)]
    assert grown[0] == grown[1]


def test_rows_that_nothing_parts_stay_in_the_root(spark):
    for rows, counts in (([], (0, 0)), ([("x", 1, 0.5, None, None), ("y", 0, 0.5, None, None)], (2, 1)), (made_up_companies(0)[:1], (1, 1))):
        found = grow_trees(spark.createDataFrame(rows, SCHEMA), MEASURES, "bankrupt", trees=2, depth=3).collect()
        assert [(r.node, r.measure, r.companies, r.bankrupt) for r in found] == [(1, None, *counts)] * 2
