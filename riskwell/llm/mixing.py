"""Sample documents so that sources, languages and topics meet target shares of the tokens."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskwell.llm.texts import saved

#: Topics by the first one of which a lower-cased text has a phrase, or a pattern around a phrase; the rest is `general`.
TOPICS = {
    "legal": ["all rights reserved", "copyright", "license", "licence"],
    "contact": [("@", r"[\w.]@[\w.-]+\.\w"), "http://", "https://"],
    "tabular": [" | "],
}


def _has(text: Column, phrase: str | tuple[str, str]) -> Column:
    """Whether the text has the phrase; of a (phrase, pattern) pair, the pattern is tried only where the phrase occurs."""
    return text.contains(phrase) if isinstance(phrase, str) else text.contains(phrase[0]) & text.rlike(phrase[1])


def topic_of(text: Column, topics: Mapping[str, Sequence[str | tuple[str, str]]] = TOPICS) -> Column:
    def first_found(lower: Column) -> Column:
        found = F.lit("general")
        for name, phrases in reversed(topics.items()):
            found = F.when(reduce(or_, [_has(lower, p) for p in phrases]), name).otherwise(found)
        return found

    # An array of one, so that each text is lower-cased once for all phrases.
    return F.transform(F.array(F.lower(text)), first_found)[0]


DIMENSIONS = ["source", "lang", "topic"]


def _mixed_by(text: Column) -> dict[str, Column]:
    """A document's value of each dimension, and its white-space separated tokens (one at least)."""
    text = F.coalesce(text, F.lit(""))
    values = {c: F.coalesce(F.col(c), F.lit("(none)")) for c in ("source", "lang")} | {"topic": topic_of(text)}
    return values | {"tokens": F.greatest(F.lit(1), F.regexp_count(text, F.lit(r"\S+"))).cast("long")}


def mixture_rates(
    cells: DataFrame,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    flatten: float = 0.8,
    keep: float = 0.8,
    rounds: int = 8,
) -> DataFrame:
    """Sampling probabilities per source, language and topic by iterative proportional fitting.

    `cells` has `source`, `lang`, `topic` and `all_tokens`. In each of `rounds`
    rounds the cells' weights are raked to the target shares of each dimension in
    turn. `targets` maps a dimension to shares by value; a dimension without
    targets takes its own token shares to the power `flatten`, which lifts small
    values. Values that `targets` leaves out get no tokens. A weight never exceeds
    what the cell has over `keep`, so the probability, `keep` x weight / tokens, is
    1 at most.
    """
    dims = DIMENSIONS
    cells = cells.select(*dims, F.col("all_tokens").cast("double"))
    weights = cells.withColumn("weight", F.col("all_tokens"))
    for dim in dims:
        wanted = (targets or {}).get(dim)
        if wanted is None:
            share = F.pow(F.sum("all_tokens").over(Window.partitionBy(dim)), flatten)
        else:
            share = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in wanted.items() for x in kv]), F.col(dim)), F.lit(0.0))
        weights = weights.withColumn(f"{dim}_share", share.cast("double"))
    # Shares are scaled so that each dimension's targets add up to all tokens.
    per_value = [
        weights.groupBy(dim).agg(F.first(f"{dim}_share").alias("share"), F.sum("all_tokens").alias("tokens"))
        .agg(F.try_divide(F.sum("tokens"), F.sum("share")).alias(f"{dim}_scale"))
        for dim in dims
    ]
    scale = {name: value for row in per_value for name, value in row.first().asDict().items()}
    weights = weights.select(
        *dims, "all_tokens", "weight",
        *[(F.col(f"{d}_share") * F.lit(scale[f"{d}_scale"] or 0.0)).alias(f"{d}_target") for d in dims],
    )
    for _ in range(rounds):
        for dim in dims:
            total = F.sum("weight").over(Window.partitionBy(dim))
            raked = F.coalesce(F.try_divide(F.col("weight") * F.col(f"{dim}_target"), total), F.lit(0.0))
            weights = weights.withColumn("weight", F.least(raked, F.col("all_tokens") / keep))
    return weights.select(*dims, F.least(F.lit(1.0), keep * F.col("weight") / F.col("all_tokens")).alias("probability"))


def _drawn(id_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 40)) / float(1 << 40) < F.col("probability")


def mix_documents(
    docs: DataFrame, seed: int = 42, id_col: str = "doc_id", text_col: str = "text", **rates: object
) -> DataFrame:
    """The sampling probability of every document, and whether a hash of its id and `seed` draws it.

    `rates` are the settings of `mixture_rates`. Returns id, `source`, `lang`,
    `topic`, `tokens`, `probability` and `sampled`. Null sources and languages form
    a value of their own, `(none)`. Rows with equal ids are sampled alike.
    """
    values = _mixed_by(F.col(text_col))
    sized = saved(docs.select(F.col(id_col).alias("doc_id"), *[v.alias(c) for c, v in values.items()]), "mix-sizes")
    chance = mixture_rates(sized.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("all_tokens")), **rates)
    return sized.join(chance, DIMENSIONS).select(
        F.col("doc_id").alias(id_col), *DIMENSIONS, "tokens", "probability", _drawn("doc_id", seed).alias("sampled")
    )


def sample_mixture(
    docs: DataFrame, seed: int = 42, id_col: str = "doc_id", text_col: str = "text", **rates: object
) -> DataFrame:
    """The drawn documents themselves, with all their columns; settings as for `mix_documents`."""
    values = _mixed_by(F.col(text_col))
    sized = docs.select(*[v.alias(c) for c, v in values.items()])
    chance = mixture_rates(sized.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("all_tokens")), **rates)
    chance = saved(chance.select(F.concat_ws("\0", *DIMENSIONS).alias("mix_cell"), "probability"), "mix-rates")
    cell = F.concat_ws("\0", *[values[c] for c in DIMENSIONS])
    mixed = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), cell.alias("mix_cell"))
    return mixed.join(chance, "mix_cell").where(_drawn("id", seed)).select("doc.*")
