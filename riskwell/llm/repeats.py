"""Remove passages that occur more than once in a corpus, byte by byte."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwell.llm.texts import SpanHasher, mix, moving_minimum, portions, saved, spread, text_bytes


def anchored_runs(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the starts of all strings of `length` bytes into runs that share a sampled suffix.

    The suffix that a string is filed under begins where, within the string, the
    hash of the next `length // 4` bytes is least. That depends on the string
    alone, so equal strings are filed under equal suffixes at equal distances.

    Returns per run its text, first and last start, the suffix's position, a hash
    of the suffix's first bytes and one of all bytes that the run's strings cover.
    """
    gram = length // 4
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    span = SpanHasher(data)
    at = np.arange(len(data) - gram + 1)
    hashes = span(at, at + gram)
    bits = np.uint64(int(len(data)).bit_length())
    least = moving_minimum((hashes >> bits << bits) | at.astype(np.uint64), length - gram + 1)
    suffix = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    sizes = np.diff(starts)
    fits = np.maximum(0, sizes - length + 1)
    first = spread(starts[:-1], fits)
    text = np.repeat(np.arange(len(sizes)), fits)
    suffix = suffix[first]
    new = np.flatnonzero(np.append(True, (suffix[1:] != suffix[:-1]) | (text[1:] != text[:-1]))) if len(first) else none
    begin, end = first[new], first[np.append(new[1:], len(first)) - 1] if len(first) else none
    suffix = suffix[new]
    covered = mix(span(begin, end + length) ^ mix((suffix - begin).astype(np.uint64)))
    return text[new], begin, end, suffix, hashes[suffix], covered


def _string_hashes(data: np.ndarray, starts: np.ndarray, ahead: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per string of `length` bytes within each context: the context, the start, and a hash with its distance to the suffix."""
    count = np.diff(starts) - length + 1
    first = spread(starts[:-1], count)
    context = np.repeat(np.arange(len(count)), count)
    start = first - starts[:-1][context]
    return context, start, mix(SpanHasher(data)(first, first + length) ^ mix((ahead[context] - start).astype(np.uint64)))


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_contexts: int = 20_000,
    as_text: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cut every byte that lies in a string of `length` bytes which also starts elsewhere in the corpus.

    Texts are UTF-8 bytes; strings never cross texts, may overlap and may repeat
    within one text. Every string is filed under one suffix sampled from its own
    content, and neighbouring strings under one suffix form a run. Runs are
    compared in Spark's external sorts and shuffles: those whose suffix is unique
    are kept; those that occur elsewhere in full are cut; of the rest, the text
    around the suffix is brought together and each string compared. Where more
    than `most_contexts` different texts surround one suffix, the strings are
    counted by their own hash instead.

    Returns for every row its id, `n_bytes`, `removed` (array of start and end)
    and `kept`: the remaining bytes, or with `as_text` the remaining text without
    characters that were cut in two; then the columns `keep` as they were. Null texts are empty. Repeated rows repeat
    each other. Other columns are not read.
    """
    row = F.xxhash64("id", "text").alias("row")
    others = F.struct(*[F.col(c) for c in keep]) if keep else F.lit(0)
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), others.alias("others")
    ).select("id", "text", "others", row)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in portions(batches, "text"):
            data, starts = text_bytes(rows["text"])
            text, begin, end, suffix, key, covered = anchored_runs(data, starts, length)
            base = starts[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(covered.view(np.int64)), rows["row"].take(pa.array(text)),
                 pa.array(begin - base), pa.array(end - base), pa.array(suffix - base)],
                names=["key", "covered", "row", "begin", "end", "suffix"],
            )

    fields = "key long, covered long, row long, begin long, end long, suffix long"
    runs = saved(texts.select("row", "text").mapInArrow(sample, fields), "runs")
    repeated = runs.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    runs = saved(runs.join(repeated, "key"), "runs")

    # A run is known by its suffix and all its bytes; equal runs are represented by one.
    variants = runs.groupBy("key", "covered").agg(F.count("*").alias("n"), F.min(F.struct("row", "begin", "end", "suffix")).alias("one"))
    variants = saved(variants.select("key", "covered", "n", "one.*"), "runs")
    whole = runs.join(variants.where("n > 1").select("key", "covered"), ["key", "covered"]).select(
        "row", F.col("begin").alias("start"), (F.col("end") + length).alias("stop")
    )
    unclear = variants.groupBy("key").agg(F.count("*").alias("variants"), F.min("n").alias("least")).where("variants > 1 and least = 1")
    wanted = variants.join(unclear, "key").groupBy("row").agg(
        F.collect_list(F.struct("key", "n", "begin", "end", "suffix", "variants")).alias("runs")
    )

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in portions(batches, "text"):
            data, starts = text_bytes(rows["text"])
            lists = rows["runs"]
            run = pa.RecordBatch.from_struct_array(lists.flatten())
            text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            begin, end = run["begin"].to_numpy(), run["end"].to_numpy()
            size = end + length - begin
            around = data[spread(starts[text] + begin, size)]
            context = pa.Array.from_buffers(
                pa.large_binary(), len(size), [None, pa.py_buffer(np.append(0, np.cumsum(size)).astype(np.int64)), pa.py_buffer(around)]
            )
            yield pa.RecordBatch.from_arrays(
                [run["key"], run["n"], run["variants"], rows["row"].take(pa.array(text)), run["begin"],
                 pa.array(run["suffix"].to_numpy() - begin), context.cast(pa.binary())],
                names=["key", "n", "variants", "row", "begin", "ahead", "context"],
            )

    contexts = (
        texts.select("row", "text").dropDuplicates(["row"]).join(wanted, "row")
        .mapInArrow(surround, "key long, n long, variants long, row long, begin long, ahead long, context binary")
    )
    contexts = saved(contexts, "contexts")

    def strings(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, starts = text_bytes(rows["context"].cast(pa.large_binary()))
        return _string_hashes(data, starts, rows["ahead"].to_numpy(), length)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Contexts arrive in order of their suffix; the last suffix of a batch waits for the next one."""
        waiting: list[pa.RecordBatch] = []

        def found() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            context, start, hashes = strings(rows)
            hashes = mix(hashes ^ rows["key"].to_numpy().view(np.uint64)[context])
            _, kind, times = np.unique(hashes, return_inverse=True, return_counts=True)
            again = (times[kind] > 1) & (rows["n"].to_numpy()[context] == 1)
            context, start = context[again], start[again]
            gap = np.append(True, (context[1:] != context[:-1]) | (start[1:] > start[:-1] + 1))[: len(context)]
            first = np.flatnonzero(gap)
            last = np.append(first[1:], len(context))[: len(first)] - 1
            base = rows["begin"].to_numpy()[context[first]]
            return pa.RecordBatch.from_arrays(
                [rows["row"].take(pa.array(context[first])), pa.array(base + start[first]), pa.array(base + start[last] + length)],
                names=["row", "start", "stop"],
            )

        for batch in portions(batches, "context", 1 << 20):
            keys = batch["key"].to_numpy()
            same = int(np.searchsorted(keys, keys[-1]))
            if waiting and (same or keys[0] != waiting[-1]["key"][-1].as_py()):
                waiting.append(batch.slice(0, same))
                yield found()
                waiting = []
            elif same:
                waiting = [batch.slice(0, same)]
                yield found()
                waiting = []
            waiting.append(batch.slice(same))
        if waiting:
            yield found()

    spans = "row long, start long, stop long"
    few = contexts.where(F.col("variants") <= most_contexts).repartition("key").sortWithinPartitions("key")
    near = few.mapInArrow(compare, spans)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in portions(batches, "context", 1 << 20):
            context, start, hashes = strings(rows)
            columns = [rows[c].take(pa.array(context)) for c in ("key", "n", "row")]
            start = rows["begin"].to_numpy()[context] + start
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(start), pa.array(hashes.view(np.int64))], names=["key", "n", "row", "start", "string"]
            )

    many = contexts.where(F.col("variants") > most_contexts).mapInArrow(explode, "key long, n long, row long, start long, string long")
    again = many.groupBy("key", "string").agg(F.count("*").alias("times")).where("times > 1").select("key", "string")
    common = many.where("n = 1").join(again, ["key", "string"]).select("row", "start", (F.col("start") + length).alias("stop"))

    cuts = whole.union(near).union(common).groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", 8 << 20):
            removed, kept, sizes = [], [], []
            for text, cuts in zip(batch["text"].to_pylist(), batch["cuts"].to_pylist()):
                data, joined, rest, at = text.encode(), [], [], 0
                for start, stop in sorted((c["start"], c["stop"]) for c in cuts or ()):
                    if joined and start <= joined[-1][1]:
                        joined[-1][1] = max(stop, joined[-1][1])
                    else:
                        joined.append([start, stop])
                for start, stop in joined:
                    rest.append(data[at:start])
                    at = stop
                rest.append(data[at:])
                removed.append([{"start": a, "end": b} for a, b in joined])
                kept.append(b"".join(r.decode("utf-8", "ignore").encode() for r in rest) if as_text else b"".join(rest))
                sizes.append(len(data))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            left = pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(removed, span),
                 left.cast(pa.string()) if as_text else left, batch["others"]],
                names=["id", "n_bytes", "removed", "kept", "others"],
            )

    id_type, other_type = (texts.schema[c].dataType.simpleString() for c in ("id", "others"))
    schema = f"id {id_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept {'string' if as_text else 'binary'}, others {other_type}"
    done = texts.join(cuts, "row", "left").select("id", "text", "others", "cuts").mapInArrow(cut, schema)
    return done.select(F.col("id").alias(id_col), "n_bytes", "removed", "kept", *[F.col("others")[c].alias(c) for c in keep])
