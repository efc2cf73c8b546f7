"""Group the spelling variants of a corpus's words: words that differ by one letter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwell.llm.texts import LOWER, SpanHasher, portions, runs, saved, spans_as_binary, text_bytes

_ASCII_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
#: Trie nodes nearer to the root than this are numbered by their letters, deeper ones by the task that holds them.
_SHARED_LEVELS = 4
_FULL, _SKIP, _SKIP_LAST = 0, 1, 2


def count_words(docs: DataFrame, least_letters: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How often each text has each word: one row (id, `word`, `n`) per word of a text.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF with at least
    `least_letters` letters; only A-Z are lower-cased. Null and empty texts have
    none. A very common word may have several rows for one text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in portions(batches, text_col):
            data, starts = text_bytes(rows[text_col])
            wide = data == 0xC3  # U+00C0 to U+00FF are this byte and one more
            letters = _ASCII_LETTER[data] | wide
            letters[1:] |= wide[:-1]
            begin, end = runs(letters, starts)
            size = end - begin - np.diff(np.append(0, np.cumsum(wide))[np.stack([begin, end])], axis=0)[0]
            begin, end = begin[size >= least_letters], end[size >= least_letters]
            data = LOWER[data]
            row = np.searchsorted(starts, begin, "right") - 1
            key = SpanHasher(data)(begin, end) ^ (row.astype(np.uint64) << np.uint64(40))
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            words = spans_as_binary(data, begin[first], end[first]).cast(pa.string())
            yield pa.RecordBatch.from_arrays([rows[id_col].take(pa.array(row[first])), words, pa.array(n)], names=[id_col, "word", "n"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {kind}, word string, n long")


def _trie_paths(words: DataFrame, from_end: bool) -> DataFrame:
    """`words` with the numbers of the trie nodes on each word's path, root first; `from_end` reads words backwards.

    Words that share their first letters are sorted in one task, where a word
    keeps the nodes that it shares with the word before and numbers new ones: only
    one path is held at a time.
    """
    name = "suffixes" if from_end else "prefixes"
    start = F.substring("word", -_SHARED_LEVELS if from_end else 1, _SHARED_LEVELS)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, path, free = "", [-1], TaskContext.get().partitionId() << 36
        for batch in batches:
            nodes: list[int] = []
            ends = [0]
            for word in batch["word"].to_pylist():
                word = word[::-1] if from_end else word
                same, most = 0, min(len(before), len(word))
                while same < most and before[same] == word[same]:
                    same += 1
                del path[same + 1 :]
                for depth in range(same + 1, len(word) + 1):
                    if depth < _SHARED_LEVELS:
                        code = 0
                        for letter in word[:depth]:
                            code = code << 21 | ord(letter) + 1
                        path.append(-1 - code)
                    else:
                        path.append(free)
                        free += 1
                nodes += path
                ends.append(len(nodes))
                before = word
            yield batch.append_column(name, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(nodes, pa.int64())))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    order: Column = F.reverse("word") if from_end else F.col("word")
    return words.repartition(start).sortWithinPartitions(order).mapInArrow(number, f"{schema}, {name} array<long>")


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(prefix node, suffix node) around every border of a word, and around every skipped letter."""
    for batch in batches:
        prefixes, suffixes = (batch[c].flatten().to_numpy() for c in ("prefixes", "suffixes"))
        first = batch["prefixes"].offsets.to_numpy().astype(np.int64)
        first -= first[0]
        size = np.diff(first)  # letters and one
        word = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(word)) - first[word]
        backwards = first[word] + size[word] - 1 - at
        letters = np.array([ord(c) for w in batch["word"].to_pylist() for c in w + "\0"], np.int64)
        skip = at < size[word] - 1
        # Leaving out any of a run of equal letters gives the same word: the last one stands for it.
        last = letters != np.roll(letters, -1)
        kind = np.concatenate([np.full(len(word), _FULL), np.where(last, _SKIP_LAST, _SKIP)[skip]]).astype(np.int8)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([prefixes, prefixes[skip]])),
                pa.array(np.concatenate([suffixes[backwards], suffixes[backwards[skip] - 1]])),
                pa.array(kind),
                *[batch[c].take(pa.array(np.concatenate([word, word[skip]]))) for c in ("word", "n")],
            ],
            names=["prefix", "suffix", "kind", "word", "n"],
        )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word that meets others at a node pair, how many it meets there and the most usual one of them.

    A pair's words differ in one letter, so it has at most as many as there are letters, and one without any.
    """
    names = ["prefix", "suffix", "kind", "word", "n"]
    rest = None

    def meet(rows: pa.Table, first: np.ndarray) -> pa.RecordBatch:
        size = np.diff(np.append(first, len(rows)))
        shared = np.repeat(size > 1, size)
        kind, word, n = (rows[c].filter(pa.array(shared)).to_pylist() for c in names[2:])
        found, at = [], 0
        for k in size[size > 1].tolist():
            group = sorted((-n[i], word[i], kind[i]) for i in range(at, at + k))
            at += k
            for own in group:
                # Words with the letter skipped replace one another; the word without it has one letter less.
                others = [o for o in group if o is not own and (own[2] and o[2] or own[2] + o[2] == _SKIP_LAST)]
                if others:
                    found.append((own[1], -own[0], len(others), others[0][1], -others[0][0]))
        columns = list(zip(*found)) if found else [[]] * 5
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["word", "n", "n_near", "near", "near_n"])

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]).combine_chunks() if rest is not None else rows
        prefix, suffix = rows["prefix"].to_numpy(), rows["suffix"].to_numpy()
        first = np.append(0, np.flatnonzero((prefix[1:] != prefix[:-1]) | (suffix[1:] != suffix[:-1])) + 1)
        yield meet(rows.slice(0, first[-1]), first[:-1])
        rest = rows.slice(first[-1])
    if rest is not None:
        yield meet(rest, np.zeros(1, np.int64))


def spelling_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Find each word's neighbours, one letter inserted, deleted or replaced, and its usual spelling.

    `words` has a `word` and how often it occurs, `n`, in any number of rows per
    word; other columns are not read. Words with fewer than `least_letters`
    letters or `least_count` occurrences are left out, and so are null words and
    null counts.

    Returns one row per word: `word`, `form` (its most usual neighbour if that one
    occurs at least `ratio` times as often, else null; ties go to the first in code
    point order), `root` (where following forms ends), `n`, `n_near` (neighbours)
    and `form_n`.

    Each word is cut at every place into the node of its beginning in a trie and
    the node of its end in a backward trie. Neighbours are the words that share
    such a pair of numbers when one letter is skipped, so every neighbour is
    found, and none but neighbours.
    """
    if ratio < 2:
        raise ValueError("a usual spelling must occur at least twice as often")
    known = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))
    known = saved(known.where(F.col("n") >= least_count), "spelling-words")
    paths = _trie_paths(_trie_paths(known, from_end=False), from_end=True)
    pairs = paths.mapInArrow(_node_pairs, "prefix long, suffix long, kind byte, word string, n long")
    pairs = pairs.repartition("prefix", "suffix").sortWithinPartitions("prefix", "suffix")
    met = pairs.mapInArrow(_neighbours, "word string, n long, n_near long, near string, near_n long")
    alone = known.select("word", "n", F.lit(0).cast("long"), F.lit(None).cast("string"), F.lit(None).cast("long"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))))
    found = met.union(alone).groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    found = saved(
        found.select("word", F.when(usual, F.col("best.word")).alias("form"), "n", "n_near", F.when(usual, -F.col("best.n")).alias("form_n")),
        "spelling-forms",
    )
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken; counts rise along a chain, so it ends
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = saved(roots.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        roots = further.select("word", "root")
        if further.where("next is not null").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
