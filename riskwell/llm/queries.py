"""Corpus jobs over a folder of tables: functions of (spark, tables_dir) that return a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwell.llm import (
    collocations,
    embedding_dedup,
    jaccard_join,
    language_model,
    mixing,
    packing,
    page_text,
    quality,
    repeats,
    toxicity,
    url_filter,
)
from riskwell.sources.tables import read_table

#: Sections of the web that the corpus takes or leaves whatever their pages look like.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _fold(id_col: str, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo `folds`."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to judge the scores."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_fold("doc_id", 3) != 1))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out to judge the scores."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    net = quality.fit_quality(docs, labels.where(_fold("doc_id", 5) != 0))
    scores = quality.score_quality(docs, net)
    return scores.select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may enter the corpus, judged by its URL alone."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def mixture_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability in a mixture balanced by source, language and topic, and whether it is drawn."""
    return mixing.mix_documents(read_table(spark, tables_dir, "documents"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings of equal label are near copies of each other, and which one of each group stays."""
    return embedding_dedup.link_embeddings(read_table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in passages of 400 bytes that occur again, and a digest of the rest."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How usual each document's text is under an n-gram model of all documents."""
    return language_model.score_documents(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return jaccard_join.near_duplicate_groups(read_table(spark, tables_dir, "documents"), percent=90, words=3)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return page_text.extract_text(read_table(spark, tables_dir, "pages"))


def collocations_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 closest phrases of two to four words."""
    return collocations.mine_collocations(read_table(spark, tables_dir, "documents"))
