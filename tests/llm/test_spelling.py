"""Spelling variants against a comparison of all word pairs, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from riskwell.llm import spelling

random.seed(8)


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _misspell(word: str) -> str:
    i = random.randrange(len(word) + 1)
    return random.choice([word[:i] + word[i + 1 :], word[:i] + random.choice("abé") + word[i:], word[:i] + random.choice("abé") + word[i + 1 :]])


@pytest.fixture(scope="module")
def texts():
    stems = ["".join(random.choices("abé", k=random.randint(6, 9))) for _ in range(60)]
    words = [w for s in stems for w in [s] * 40 + [_misspell(s) for _ in range(4)] * 2 + [_misspell(_misspell(s))] * 2]
    random.shuffle(words)
    rows = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    return [None, "", "a1b", "Aaaaaaa bbbbbbb, ÀBCDEFG àbcdefg", "aaaaaaa " * 300, "x" * 900, "ñandúes×÷ñandúes", *rows]


def _brute_force(counts: Counter, ratio: int) -> dict:
    forms = {}
    for w, n in counts.items():
        near = sorted((-m, u) for u, m in counts.items() if _near(w, u))
        usual = near and -near[0][0] >= ratio * n
        forms[w] = (near[0][1] if usual else None, n, len(near), -near[0][0] if usual else None)
    rows = {}
    for w, (form, *rest) in forms.items():
        root = w
        while forms[root][0]:
            root = forms[root][0]
        rows[w] = (form, root, *rest)
    return rows


@pytest.mark.parametrize("ratio", [2, 10])
def test_variants_equal_a_comparison_of_all_pairs(spark, texts, ratio):
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    expect = _brute_force(Counter({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}), ratio)
    assert sum(form is not None for form, *_ in expect.values()) > 20
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string").repartition(4)
    found = spelling.spelling_variants(spelling.count_words(docs), ratio=ratio).collect()
    assert len(found) == len(expect) and {r.word: tuple(r)[1:] for r in found} == expect


def test_chains_of_forms_end_at_one_root(spark):
    # Made-up words, each ten times as usual as the one before.
    chain = ["abcdefg", "abcdefh", "abcdeih", "abcjeih", "abkjeih", "alkjeih"]
    rows = [(w, 2 * 10**i) for i, w in enumerate(chain)] + [(None, 5), ("abcdefg", None)]
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert [found[w].form for w in chain] == [*chain[1:], None] and {found[w].root for w in chain} == {chain[-1]}


def test_no_words_give_no_variants(spark):
    docs = spark.createDataFrame([(1, None), (2, "short words")], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.count_words(docs)).count() == 0
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).count() == 0
