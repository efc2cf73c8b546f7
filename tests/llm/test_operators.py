"""The corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskwell.llm import embedding_dedup, jaccard_join, language_model, mixing, packing, quality, queries, repeats, toxicity, url_filter, winnowing

random.seed(5)
WORDS = ["".join(random.choices("abcdefghij", k=random.randint(2, 7))) for _ in range(300)]


def _text(n: int) -> str:
    return " ".join(random.choices(WORDS, k=n))


def _near(text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[random.randrange(len(words))] = random.choice(WORDS)
    return " ".join(words)


BASE = _text(150)
SHARED = _text(40)
TEXTS = [
    None, "", "   ", "word", "Word", "two words", "two\nwords", "été\u00a0 là  x", "a" * 900, BASE, BASE, BASE.upper(),
    *[_near(BASE, k) for k in (1, 2, 3, 4, 5, 6, 8, 9) for _ in range(4)],
    *[_text(random.randint(5, 60)) for _ in range(40)], *[_text(20) + " " + SHARED + " " + _text(20) for _ in range(5)],
    _text(4000), "x <|endoftext|> y",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents, with columns whose names the operators also use inside."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, i, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row long, key long").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _groups(n: int, linked) -> list[int]:
    group = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and group[i] != group[j]:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return group


@pytest.mark.parametrize("percent,words,most_sets", [(90, 3, 1000), (80, 5, 1000), (80, 3, 7)])
def test_near_duplicates_equal_all_pairs(docs, percent, words, most_sets):
    sets = []
    for t in TEXTS:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append(set(zip(*[w[k:] for k in range(words)])) if len(w) >= words else {tuple(w)} if w else set())
    both = lambda i, j: len(sets[i] & sets[j])
    expect = _groups(len(sets), lambda i, j: sets[i] and sets[j] and 100 * both(i, j) >= percent * len(sets[i] | sets[j]))
    found = jaccard_join.near_duplicate_groups(docs, percent, words, most_sets=most_sets).collect()
    assert sorted(tuple(r) for r in found) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, expect))]


@pytest.mark.parametrize("most_contexts", [20_000, 1])
def test_repeated_strings_equal_a_scan_of_all_starts(docs, most_contexts):
    length, data = 80, [(t or "").encode() for t in TEXTS]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, length, most_contexts=most_contexts, keep=["key"]).collect()}
    for i, d in enumerate(data):
        cut = {k for s in range(len(d) - length + 1) if seen[d[s : s + length]] > 1 for k in range(s, s + length)}
        assert bytes(found[i].kept) == bytes(c for k, c in enumerate(d) if k not in cut)
        assert sum(s.end - s.start for s in found[i].removed) == len(cut) and found[i].key == i


def test_embeddings_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    vectors = [(centres[i % 20] + rng.normal(scale=0.09, size=16)).tolist() for i in range(300)]
    vectors += [vectors[0], vectors[0], [0.0] * 16, [math.nan] * 16, [math.inf] * 16, [None] * 16, None, []]
    rows = [(i, v, i % 2 if i % 17 else None) for i, v in enumerate(vectors)]
    unit = [np.array(v) / np.linalg.norm(v) if i % 17 and i < 302 else None for i, v, _ in rows]
    near = lambda i, j: i != j and i % 2 == j % 2 and unit[i] is not None and unit[j] is not None and unit[i] @ unit[j] >= 0.98
    expect = _groups(len(rows), near)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for block_rows in (1000, 10):
        found = sorted(tuple(r) for r in embedding_dedup.link_embeddings(df, block_rows=block_rows, least_shared=1).collect())
        assert found == [(i, sum(near(i, j) for j in range(len(rows))), g, g == i) for i, g in enumerate(expect)]


def test_packed_tokens_round_trip_without_padding(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, capacity=512, buffer_tokens=3000).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        ids = np.frombuffer(b"".join(p.token_ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        total = sum(n for _, n in parts)
        assert total <= 512 and total & (total - 1) == 0


def test_token_ids_do_not_depend_on_the_texts_beside_them():
    import pyarrow as pa
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoder = packing.TextEncoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    parts = ["a", "é", "the", " ", " ", "  ", "\u00a0", "\u2003", "\u3000", "\x85", "\n", "“", "7"]
    for _ in range(100):
        texts = ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(20)]
        ids, starts = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_lexicon_may_have_any_number_of_letters():
    terms = [chr(0x4E00 + 3 * i) + chr(0x4E01 + 3 * i) for i in range(200)]
    found = toxicity.FuzzyLexicon(terms).find(np.array([ord(c) for c in f"{terms[0]} {terms[-1]} {terms[0][0]}"], np.uint32))
    assert found[0].tolist() == [0, 3]


def test_language_model_scores_equal_direct_backoff(docs):
    data = [tuple(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in TEXTS]
    count = Counter(d[j - n : j] for d in data for j in range(1, len(d) + 1) for n in range(min(3, j) + 1))

    def score(gram: tuple) -> float:
        if count[gram] > 1:
            return math.log((count[gram] - 1) / (count[gram[:-1]] - 1))
        return math.log(0.5 / count[()]) if len(gram) == 1 else score(gram[1:]) + math.log(0.4)

    rows = language_model.score_documents(docs, portion_bytes=10_000).collect()
    assert sorted((r.doc_id, r.n_words) for r in rows) == [(i, len(d)) for i, d in enumerate(data)]
    for r in rows:
        d = data[r.doc_id]
        assert math.isclose(r.log_score, sum(score(d[max(0, j - 3) : j]) for j in range(1, len(d) + 1)), abs_tol=1e-6)


def test_language_model_prefers_fluent_text_to_the_same_words_shuffled(spark):
    phrases = [_text(12) for _ in range(20)]
    rows = [(i, " ".join(random.choices(phrases, k=5))) for i in range(100)]
    rows += [(100 + i, " ".join(random.sample(t.split(), 60))) for i, t in rows[:20]]
    scores = {r.doc_id: r.score for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(scores[i] > scores[100 + i] + 1 for i in range(20))


def test_winnowing_keeps_the_rightmost_least_run_of_every_window():
    text, gram, window = "abcabcabcabd" * 9, 4, 6
    rows, first = winnowing.winnow([text, "", None, "ab", text], gram, window)
    hashes = {text[p : p + gram]: h for h, p in rows[: first[1]].tolist()}
    every = winnowing.winnow([text[i : i + gram] for i in range(len(text) - gram + 1)], gram, window)[0][:, 0].tolist()
    chosen = {max(range(i, i + window), key=lambda k: (-every[k], k)) for i in range(len(every) - window + 1)}
    assert rows[: first[1], 1].tolist() == sorted(chosen) and hashes
    assert np.diff(first).tolist() == [first[1], 0, 0, 1, first[1]]


def test_short_texts_stay_alike_after_half_is_replaced(spark):
    rows = [(t, t[: n - n // 2] + other[: n // 2]) for n in (32, 60, 123, 200) for t, other in [(_text(99)[:n], _text(99)) for _ in range(20)]]
    found = winnowing.fingerprint_texts(spark.createDataFrame(rows, "text string, edited string"), ["text", "edited"], []).collect()
    assert len(found) == len(rows) and all(r.edited_likeness > 0 for r in found)


def test_equal_texts_have_equal_fingerprints(docs):
    rows = winnowing.fingerprint_texts(docs.withColumn("other", F.col("text")), ["text", "other"]).collect()
    assert len(rows) == len(TEXTS) and all(r.text_fingerprint == r.other_fingerprint and r.other_likeness == 1 for r in rows)


def test_urls_follow_the_longest_rule_and_else_their_template(spark):
    urls = {
        "https://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://a.example.com/EN/1": ("a.example.com", "/EN/1", "com/", "allow"),
        "http://badexample.com?q=/en/": ("badexample.com", "", None, "allow"),
        "x://y.net/fr/#top": ("y.net", "/fr/", "net/fr/", "block"),
        "no-scheme.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        **{f"http://casino-win.org/en/{i}": ("casino-win.org", f"/en/{i}", None, "block") for i in range(20)},
        **{f"http://news.org/en/{i}": ("news.org", f"/en/{i}", None, "allow") for i in range(20)},
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = url_filter.judge_urls(pages, queries.URL_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(urls.values())


def test_mixture_meets_targets_where_tokens_suffice(spark):
    rows = [(i, "w " * 20, "en" if i % 4 else "de", "big" if i % 3 else "small") for i in range(1200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix_documents(df, targets={"source": {"big": 0.5, "small": 0.5}}, keep=0.5, flatten=1.0)
    kept = {r.source: r.kept for r in mixed.groupBy("source").agg(F.sum(F.col("tokens") * F.col("probability")).alias("kept")).collect()}
    assert math.isclose(kept["big"], kept["small"], rel_tol=0.01) and math.isclose(sum(kept.values()), 12_000, rel_tol=0.01)
    drawn = mixing.sample_mixture(df, targets={"source": {"big": 0.5, "small": 0.5}}, keep=0.5, flatten=1.0)
    assert drawn.columns == df.columns
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in mixed.where("sampled").collect()}


def test_mixture_counts_words_and_finds_topics_whatever_the_case_and_spacing(spark):
    # Made-up texts and addresses.
    texts = {
        "one\ntwo\tthree": (3, "general"), "    indented   text ": (2, "general"), "": (1, "general"), None: (1, "general"),
        "ALL RIGHTS RESERVED": (3, "legal"), "MIT LICENSE": (2, "legal"), "an icense": (2, "general"),
        "meet @ noon": (3, "general"), "@name said": (2, "general"), "write to Ann.B@Post-Box.example.com": (3, "contact"), "a | b": (3, "tabular"),
    }
    df = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert [(r.tokens, r.topic) for r in mixing.mix_documents(df).orderBy("doc_id").collect()] == list(texts.values())


@pytest.mark.parametrize("job,label,least", [(queries.quality_scores, "quality", 0.9), (queries.toxicity_scores, "toxic", 0.85)])
def test_held_out_labels_rank_well(spark, sf01, job, label, least):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    rows = job(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    high, low = ([r.score for r in rows if r[label] == v] for v in (1, 0))
    assert np.mean([(h > l) + 0.5 * (h == l) for h in high for l in low]) >= least


def test_a_misspelled_term_is_found_and_a_quoted_one_weighs_less():
    lexicon = toxicity.FuzzyLexicon(["idiot", "scum", "vequ*"])
    model = toxicity.ToxicityModel(lexicon, np.tile(toxicity.DEFAULT_CHANCE, (3, 1)))
    import pyarrow as pa

    texts = ["you idiot", "you idiott", "you idi0t", "he said 'idiot' to me", "scums", "vequtas", "an ideal text", "", None]
    plain, longer, digit, quoted, other, stem, *clean = model.scores(pa.array(texts))
    assert min(plain, longer, digit, stem) > 0.7 > quoted > max(other, *clean)


def test_words_with_common_inflections_are_also_found_misspelled(spark):
    # Made-up abuse.
    words = ["idiot", "idiots", "idiotic"]
    rows = [(f"you {words[i % 3]} {WORDS[i]}x{i}", 1) for i in range(60)] + [(f"a fine day {WORDS[i]}", 0) for i in range(60)]
    terms = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    assert any(t.endswith("*") for t in terms) and "idiot" in terms
    found = toxicity.FuzzyLexicon(terms).find(np.array([ord(c) for c in "idoit 1diot idiotically ideal"], np.uint32))
    assert found[0].tolist() == [0, 6, 12]


def test_the_lexicon_takes_every_term_that_qualifies(spark):
    # Made-up terms.
    terms = ["".join(p) for p in zip("abcdefghij" * 10, "abcdefghij" * 10, [c for c in "klmnopqrst" for _ in range(10)], "uvwxyzuvwx" * 10)]
    rows = [(" ".join(f"{t} n{i}x{k}" for k, t in enumerate(terms)), 1) for i in range(10)]
    assert set(terms) <= set(toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int")))


def test_empty_tables_give_empty_results(spark, empty, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    pages = spark.createDataFrame([], "page_id long, url string")
    results = [
        jaccard_join.near_duplicate_groups(empty), repeats.remove_repeats(empty), packing.pack_documents(empty),
        language_model.score_documents(empty), mixing.mix_documents(empty), mixing.sample_mixture(empty),
        winnowing.fingerprint_texts(empty, ["text"]), embedding_dedup.link_embeddings(vectors),
        url_filter.judge_urls(pages, queries.URL_RULES),
        quality.score_quality(empty, quality.fit_quality(empty, labels)),
        toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert quality.score_quality(docs, quality.fit_quality(docs, labels)).count() == len(TEXTS)
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).count() == len(TEXTS)
