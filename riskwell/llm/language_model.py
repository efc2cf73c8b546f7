"""Score documents with a stupid-backoff word n-gram model of the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwell.llm.texts import SpanHasher, mix, portions, text_bytes

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def word_grams(data: np.ndarray, starts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each word, a row for each length from 0 to `order`.

    Words are runs of bytes other than ASCII spaces. The n-gram of no words is 0.
    Also returns each word's place in its text and where each text's words start;
    n-grams longer than the place allows reach into the text before and don't count.
    """
    inside = ~_SPACE[data]
    begins = inside & np.append(True, ~inside)[: len(data)]
    heads = starts[:-1][starts[:-1] < len(data)]
    begins[heads] = inside[heads]
    begin = np.flatnonzero(begins)
    end = np.flatnonzero(inside & np.append(~inside | begins, True)[1:]) + 1
    word = SpanHasher(data)(begin, end)
    first = np.searchsorted(begin, starts)
    grams = np.zeros((order + 1, len(word)), np.uint64)
    grams[1:2] = mix(word)
    for n in range(2, order + 1):
        grams[n, 1:] = mix(grams[n - 1, :-1] + word[1:])
    return grams, np.arange(len(word)) - np.repeat(first[:-1], np.diff(first)), first


def _packed(values: np.ndarray) -> bytes:
    """Compressed 64-bit numbers: all first bytes, then all second bytes and so on, so that like bytes meet."""
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        stream.write(values.view(np.uint8).reshape(-1, 8).T.tobytes())
    return sink.getvalue().to_pybytes()


def _unpacked(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The numbers of each value of a binary column."""
    whole = [np.frombuffer(pa.input_stream(v.as_buffer(), "zstd").read(), np.uint8).reshape(8, -1) for v in column]
    return [np.ascontiguousarray(w.T).view(np.uint64).ravel() for w in whole]


def _summed(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams in order, and their counts added up."""
    grams, counts = np.concatenate([*grams, np.zeros(0, np.uint64)]), np.concatenate([*counts, np.zeros(0, np.uint64)])
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    return grams[first], np.add.reduceat(counts[order], first) if len(first) else counts


def score_documents(
    docs: DataFrame,
    discount: float = 0.4,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 3,
    portion_bytes: int = 16_000_000,
) -> DataFrame:
    """How usual every document's text is in this corpus.

    The model counts runs of one to `order` words over all documents. A word's
    score is the share of its context's occurrences that go on with this word,
    without the occurrence at hand. Where nothing is left, it is `discount` times
    the score with a context shorter by one word; a word seen nowhere else counts
    as half an occurrence.

    Documents are dealt by a hash into portions of about `portion_bytes`. Each
    portion's distinct n-grams, known by 64-bit hashes, go with their counts to
    ranges of hashes, where they are added up. Only the totals return, in the order
    of the portion's own n-grams.

    Returns id, `n_words`, `log_score` (sum over all words) and `score` (mean per
    word; higher is more usual). Texts without words have a sum of 0 and a null
    mean. Repeated rows are counted and scored each.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // portion_bytes
    dealt = texts.withColumn("portion", F.pmod(F.xxhash64("id", F.length("text")), F.lit(parts)))
    bounds = np.array([(i << 64) // parts for i in range(parts)], np.uint64)

    def distinct(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for rows in portions(iter(group.to_batches()), "text"):
            grams, place, _ = word_grams(*text_bytes(rows["text"]), order)
            whole = np.concatenate([row[place + 1 >= n] for n, row in enumerate(grams)])
            grams, counts = np.unique(whole, return_counts=True)
            found.append((grams, counts.astype(np.uint64)))
        return _summed(*zip(*found)) if found else _summed([], [])

    def count(group: pa.Table) -> pa.Table:
        grams, counts = distinct(group)
        cuts = [*np.searchsorted(grams, bounds).tolist(), len(grams)]
        used = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.table({
            "portion": pa.array([group["portion"][0].as_py()] * len(used), pa.int64()),
            "part": pa.array([i for i, _, _ in used], pa.int64()),
            "grams": pa.array([_packed(np.diff(grams[a:b], prepend=np.uint64(0))) for _, a, b in used], pa.binary()),
            "counts": pa.array([_packed(counts[a:b]) for _, a, b in used], pa.binary()),
        })

    def add_up(group: pa.Table) -> pa.Table:
        grams = [np.cumsum(steps, dtype=np.uint64) for steps in _unpacked(group["grams"])]
        every, total = _summed(grams, _unpacked(group["counts"]))
        totals = [_packed(total[np.searchsorted(every, own)]) for own in grams]
        return pa.table({"portion": group["portion"], "part": group["part"], "totals": pa.array(totals, pa.binary())})

    def score(group: pa.Table, known: pa.Table) -> pa.Table:
        again = distinct(group)[0]
        counts = np.concatenate([*_unpacked(known.sort_by("part")["totals"]), np.zeros(0, np.uint64)])
        again, counts = again[counts > 1], counts[counts > 1]
        # What isn't listed occurs once; the last entry stands for it.
        again, counts = np.append(again, np.uint64(2**64 - 1)), np.append(counts, np.uint64(1)).astype(np.float64)
        out = []
        for rows in portions(iter(group.to_batches()), "text"):
            grams, place, first = word_grams(*text_bytes(rows["text"]), order)
            own, kind = np.unique(grams, return_inverse=True)
            at = np.searchsorted(again, own)
            seen = np.where(again[at] == own, counts[at], 1.0)[kind].reshape(grams.shape)
            value = np.log(0.5 / seen[0])
            for n in range(1, order + 1):
                context = seen[0] if n == 1 else np.append(1.0, seen[n - 1, :-1])[: len(place)]
                longer = np.log(np.maximum(1, seen[n] - 1) / np.maximum(1, context - 1))
                shorter = value if n == 1 else value + np.log(discount)
                value = np.where(place + 1 < n, value, np.where(seen[n] > 1, longer, shorter))
            total = np.append(0, np.cumsum(value))
            out.append(pa.table({"id": rows["id"], "n_words": np.diff(first), "log_score": total[first[1:]] - total[first[:-1]]}))
        return pa.concat_tables(out)

    grams = dealt.groupBy("portion").applyInArrow(count, "portion long, part long, grams binary, counts binary")
    known = grams.groupBy("part").applyInArrow(add_up, "portion long, part long, totals binary")
    id_type = docs.schema[id_col].dataType.simpleString()
    scored = dealt.groupBy("portion").cogroup(known.groupBy("portion")).applyInArrow(
        score, f"id {id_type}, n_words long, log_score double"
    )
    return scored.select(
        F.col("id").alias(id_col), "n_words", "log_score", F.try_divide("log_score", "n_words").alias("score")
    )
