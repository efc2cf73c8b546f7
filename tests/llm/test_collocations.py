"""Collocations against direct counts of all phrases, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from riskwell.llm import collocations

random.seed(4)


@pytest.fixture(scope="module")
def rows():
    words = ["the", "of", "New", "York", "été", "a\0b", "\x01c", "x" * 50, "to", "be", "or"]
    idioms = ["New York", "to be or not", "a\0b\t \x01c", "the end of it"]
    text = lambda n: "".join(
        random.choice(idioms if random.random() < 0.2 else words) + random.choice([" ", "  ", "\t", " ", " ", ", ", "\n", ". "]) for _ in range(n)
    )
    texts = [text(random.randint(1, 80)) for _ in range(120)] + [text(3000)] + ["to be or not"] * 40
    odd = [(None, "en"), ("", "en"), (" \t.,", None), ("one", "fr"), ("ONE one", "fr")]
    return [*odd, *[(t, ["en", "de", None][i % 3]) for i, t in enumerate(texts)]]


def _direct(rows, least, covered, top):
    counts: dict = {}
    for text, lang in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^\x20\x09]+", piece)
            count.update(tuple(w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    result = []
    for lang, f in counts.items():
        found = []
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        for p, a in phrases.items():
            if not any(len(q) > len(p) and 100 * b >= covered * a and inside(p, q) for q, b in phrases.items()):
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        result += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(result)


@pytest.mark.parametrize("least,covered,top,batch", [(30, 80, 2000, 10000), (5, 60, 20, 7)])
def test_collocations_equal_direct_counts(spark, rows, least, covered, top, batch):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(5)
    expect = _direct(rows, least, covered, top)
    assert len(expect) > 20
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = collocations.mine_collocations(docs, least, covered, top).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(tuple(r) for r in found) == expect


def test_a_pair_found_everywhere_is_counted_across_tasks(spark):
    # More than a thousandth of all pairs: its runs are dealt out by their third word.
    rows = [(f"very common w{i % 700} w{i % 11} v{i}", "en") for i in range(40_000)]
    found = {r.phrase: r for r in collocations.mine_collocations(spark.createDataFrame(rows, "text string, lang string")).collect()}
    assert found["very common"].a == found["very common"].l == 40_000 and found["very common"].score == 1_000_000


def test_no_texts_give_no_phrases(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
