"""Each pipeline stage keeps the documents' columns, and its decision takes effect."""

import os

import corpus_pipeline
from riskwell.llm.texts import saved


def test_stages_hand_on_documents_and_end_in_sequences(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), "test-stage")
        assert docs.dtypes == columns, name
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before


def test_decisions_take_effect_whatever_other_columns_are_called(spark):
    # Made-up documents: a near copy, a repeated id, and a passage that two others share.
    words = lambda a, n: " ".join(f"{a}{i}" for i in range(n))
    shared = words("shared", 40)
    texts = [(1, words("a", 80)), (2, words("a", 80) + " more"), (3, words("b", 50)), (3, words("c", 50)), (3, words("c", 50)),
             (4, f"{words('d', 30)} {shared} {words('e', 9)}"), (5, f"{words('f', 30)} {shared} {words('g', 9)}"), (6, None), (None, "x")]
    rows = [(i, t, "en", "web", len(t or ""), "k", "r", 7, "o") for i, t in texts]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, kept string, removed string, n_bytes int, id string"
    )
    stages = dict(corpus_pipeline.STAGES)
    one = saved(stages["keep one of each group"](spark, docs, ""), "test-stage")
    assert one.dtypes == docs.dtypes and sorted(r.doc_id or 0 for r in one.collect()) == [0, 1, 3, 3, 4, 5, 6]
    cut = stages["cut repeated passages"](spark, one, "")
    assert cut.dtypes == docs.dtypes
    left = {r.doc_id: r for r in cut.collect()}
    assert len(left[1].text) == len(texts[0][1]) and "shared20" not in left[4].text + left[5].text and "d28" in left[4].text
    assert all((r.kept, r.removed, r.n_bytes, r.id, r.n_chars) == ("k", "r", 7, "o", len(r.text)) for r in left.values())
