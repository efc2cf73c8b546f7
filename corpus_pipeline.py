"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `docs` is what the stage before it
kept and `sf_dir` the folder of tables, and returns a DataFrame. All but the last
return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwell.llm import jaccard_join, mixing, packing, quality, repeats
from riskwell.llm.texts import saved
from riskwell.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good_texts(docs, quality.fit_quality(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates (five words, 0.8).

    Documents without an id all stay. Of rows with the same id and text one stays.
    """
    groups = jaccard_join.near_duplicate_groups(docs, percent=80, words=5)
    others = groups.where("doc_id <> component_id").select("doc_id")
    named = docs.where("doc_id is not null").join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return named.select(*docs.columns).union(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more, some 35 words, that occur more than once."""
    columns = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    cut = repeats.remove_repeats(columns, length=200, as_text=True, keep=["document"])
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cut.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def balance_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that no source, language or topic crowds out the others."""
    return mixing.sample_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("keep good documents", keep_good_documents),
    ("keep one of each group", keep_one_of_each_group),
    ("cut repeated passages", cut_repeated_passages),
    ("balance mixture", balance_mixture),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each stage's result is written and read by the next one."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "pipeline/" + name.replace(" ", "-"))
    return docs
