"""Mine each language's collocations: phrases that occur more often than their parts suggest."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskwell.llm.texts import LOWER, SpanHasher, mix, portions, runs, saved, spans_as_binary, spread, text_bytes

#: Between the words of a key: the least character, so that sorted keys with equal first words lie together.
GAP = "\0"
LONGEST = 4
_BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
_SPACES = np.isin(np.arange(256), [32, 9])


#: Bits of the table that marks frequent words. Unmarked words are surely rare, others may be.
FILTER_BITS = 26


def _hashes(values: pa.Array) -> np.ndarray:
    data, starts = text_bytes(values)
    return SpanHasher(data)(starts[:-1], starts[1:])


class _Words:
    """The words of some texts, lower-cased, side by side with one gap after each."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        data, starts = text_bytes(texts)
        breaks = _BREAKS[data]
        begin, end = runs(~breaks & ~_SPACES[data], starts)
        self.text = np.searchsorted(starts, begin, "right") - 1
        self.piece = np.append(0, np.cumsum(breaks))[begin] + self.text
        size = end - begin
        self.first = np.cumsum(size + 1) - (size + 1)
        self.end = self.first + size
        at = spread(begin, size + 1)
        at[self.end] = len(data)
        # Tabs, which no word has, stand for zero bytes inside words.
        self.data = np.append(np.where(data == 0, np.uint8(9), LOWER[data]), np.uint8(0))[at]
        self.word = SpanHasher(self.data)(self.first, self.end)
        self.key = _key(self.word, _hashes(langs)[self.text])

    def grams(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        return spans_as_binary(self.data, self.first[first], self.end[last]).cast(pa.string())


def _key(word: np.ndarray, lang: np.ndarray) -> np.ndarray:
    return mix(word + mix(lang))


def count_words(docs: DataFrame) -> DataFrame:
    """(`lang`, `phrase`, `n`): how often each language has each word of `text`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in portions(batches, "text"):
            words = _Words(rows["text"], rows["lang"])
            _, at, n = np.unique(words.key, return_index=True, return_counts=True)
            lang = rows["lang"].take(pa.array(words.text[at]))
            yield pa.RecordBatch.from_arrays([lang, words.grams(at, at), pa.array(n)], names=["lang", "phrase", "n"])

    return docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _mark_words(words: DataFrame) -> np.ndarray:
    """A table of `2 ** FILTER_BITS` bits in which every given word has set its own."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            key = _key(_hashes(rows["phrase"]), _hashes(rows["lang"])) >> np.uint64(64 - FILTER_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int64))], names=["place"])

    found = words.select("lang", "phrase").mapInArrow(places, "place long")
    blocks = found.groupBy(F.shiftright("place", 15).alias("block")).agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bits"))
    table = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
    for row in blocks.collect():  # 4 KB each, 8 MB in all
        table[row.block] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def _count_edges(docs: DataFrame, marks: Broadcast) -> DataFrame:
    """(`gram`, `n`): language and two to four words, from each frequent word up to the next rare one or the piece's end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in portions(batches, "text"):
            words = _Words(rows["text"], rows["lang"])
            place = words.key >> np.uint64(64 - FILTER_BITS)
            usual = (marks.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            key, last = words.key.copy(), np.arange(len(words.key))
            goes_on = np.flatnonzero(usual)
            for step in range(1, LONGEST):
                goes_on = goes_on[goes_on < len(usual) - step]
                goes_on = goes_on[usual[goes_on + step] & (words.piece[goes_on + step] == words.piece[goes_on])]
                key[goes_on] = mix(key[goes_on] + words.word[goes_on + step])
                last[goes_on] += 1
            long = np.flatnonzero(last > np.arange(len(last)))
            _, at, n = np.unique(key[long], return_index=True, return_counts=True)
            at = long[at]
            lang = rows["lang"].take(pa.array(words.text[at]))
            grams = pc.binary_join_element_wise(lang, words.grams(at, last[at]), GAP)
            yield pa.RecordBatch.from_arrays([grams, pa.array(n)], names=["gram", "n"])

    return docs.mapInArrow(count, "gram string, n long")


def _flows(least: int, divided: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From sorted edges, how often each beginning of two words or more occurs: what flows into a node flows on or ends.

    Nodes below `least` are dropped, save where another batch or task may hold
    more of their flow. A node that passes all of its flow to one other is merged
    with it: a row stands for the beginnings of `shortest` words to all of its words.
    """

    def flow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread_out = pa.array(divided, pa.string())
        for rows in batches:
            data, starts = text_bytes(rows["gram"])
            gaps = np.flatnonzero(data == 0)
            gap = np.searchsorted(gaps, starts)
            words, gap = np.diff(gap), gap[:-1]
            before = np.append(0, np.cumsum(rows["n"].to_numpy()))
            hasher = SpanHasher(data)
            nodes = []
            for k in range(2, LONGEST + 1):
                has = words >= k
                stop = starts[1:].copy()
                stop[words > k] = gaps[gap[words > k] + k]
                key = hasher(starts[:-1], stop)
                new = np.append(True, (key[1:] != key[:-1]) | ~has[1:] | ~has[:-1])[: len(key)]
                low = np.flatnonzero(new)
                high = np.append(low[1:], len(key))[: len(low)]
                low, high = low[has[low]], high[has[low]]
                n = before[high] - before[low]
                keep = (n >= least) | (low == 0) | (high == len(key))
                if k == 2 and divided:
                    pair = spans_as_binary(data, starts[low], stop[low]).cast(pa.string())
                    keep |= pc.is_in(pair, spread_out).to_numpy(zero_copy_only=False)
                nodes.append(np.stack([low, high, np.full(len(low), k), stop[low], n])[:, keep])
            low, high, k, stop, n = np.concatenate(nodes, axis=1)
            order = np.lexsort((k, high, low))
            low, high, k, stop, n = (x[order] for x in (low, high, k, stop, n))
            path = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]))[: len(low)])
            last = np.append(path[1:], len(low))[: len(path)] - 1
            grams = spans_as_binary(data, starts[low[last]], stop[last]).cast(pa.string())
            yield pa.RecordBatch.from_arrays([grams, pa.array(k[path], pa.int32()), pa.array(n[last])], names=["gram", "shortest", "n"])

    return flow


def count_phrases(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """(`lang`, `phrase`, `k`, `n`): every phrase of two to four words with `least` occurrences or more.

    `words` holds the words with as many; rare ones end a piece of text, since no
    phrase that counts has any. Only the longest runs of words are counted in the
    texts. They are edges of a graph whose nodes are their shorter beginnings, and
    sorted edges give the counts of all nodes. Edges with the same two first words
    meet in one task; those of pairs that make up a thousandth of a sample or more
    are divided by their third word.
    """
    pair = F.substring_index("gram", GAP, 3)
    marks = docs.sparkSession.sparkContext.broadcast(_mark_words(words))
    seen = saved(_count_edges(docs.sample(0.01, seed=1), marks).groupBy(pair.alias("pair")).agg(F.sum("n").alias("n")), "phrase-sample")
    total = seen.agg(F.sum("n")).first()[0] or 0
    divided = [r.pair for r in seen.where(F.col("n") >= max(total / 1000, 100)).collect()]
    task = F.when(pair.isin(divided), F.substring_index("gram", GAP, 4)).otherwise(pair) if divided else pair
    edges = _count_edges(docs, marks).repartition(task).sortWithinPartitions("gram")
    flows = edges.mapInArrow(_flows(least, divided), "gram string, shortest int, n long")
    parts = F.split("gram", GAP)
    nodes = flows.select(parts.alias("words"), F.explode(F.sequence("shortest", F.size(parts) - 1)).alias("k"), "n")
    nodes = nodes.select(F.col("words")[0].alias("lang"), F.array_join(F.slice("words", 2, F.col("k")), GAP).alias("phrase"), "k", "n")
    return nodes.groupBy("lang", "phrase", "k").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def mine_collocations(
    docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Rank each language's phrases of two to four words by how closely their parts hold together.

    Texts are lower-cased (A-Z), cut into pieces at `.,;:!?` and line breaks, and into
    words at spaces and tabs. A phrase with `a` occurrences, cut in two parts with `l`
    and `r` occurrences, scores floor(2000000 a / (l + r)); its weakest cut counts,
    the earliest of equals. Phrases below `least` occurrences are left out, and so are
    those inside a longer one with at least `covered` percent of their occurrences.

    Returns each language's first `top` phrases: `lang` (null languages are `und`),
    `rank`, `phrase`, `a`, `l`, `r`, `n` (words of that language) and `score`. Ties go to
    the more frequent phrase, then to the first in byte order. Null and empty texts
    have no words; repeated rows count each; other columns are not read.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = saved(count_words(texts), "phrase-words")
    usual = words.where(F.col("n") >= least)
    phrases = saved(count_phrases(texts, usual, least), "phrase-counts")
    known = usual.union(phrases.select("lang", "phrase", "n"))
    exact = lambda c: F.col(c).cast("decimal(20,0)")

    cuts = phrases.select("lang", "phrase", "k", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("k") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, '\\0', cut)")).withColumn("rest", F.expr("substring_index(phrase, '\\0', cut - k)"))
    part = lambda column, count: known.select("lang", F.col("phrase").alias(column), F.col("n").alias(count))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    cuts = cuts.withColumn("whole", exact("a") * 2_000_000).withColumn("parts", exact("l") + exact("r"))
    weakest = F.min(F.struct(F.expr("whole div parts").alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest)

    inner = F.expr(
        "flatten(transform(sequence(2, k - 1), m -> transform(sequence(1, k - m + 1), s -> array_join(slice(words, s, m), '\\0'))))"
    )
    longer = phrases.where("k > 2").select("lang", "k", "n", F.split("phrase", GAP).alias("words"))
    longer = longer.select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * covered)
    )
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    readable = F.replace(F.replace("phrase", F.lit(GAP), F.lit(" ")), F.lit("\t"), F.lit(GAP))
    found = alone.select("lang", readable.alias("phrase"), "a", "weakest.l", "weakest.r", "weakest.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of many small shares of a language first, so that no task ranks a whole language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
