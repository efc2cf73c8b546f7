"""Exact near-duplicate groups by the Jaccard similarity of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwell.llm.components import connected_components
from riskwell.llm.texts import SpanHasher, mix, portions, saved, text_bytes

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of `words` words, A-Z lower-cased.

    Fewer words count as one shingle; a text without words has none.
    """
    data, starts = text_bytes(texts)
    data = _LOWER[data]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[starts[:-1][starts[:-1] < len(data)]] |= inside[starts[:-1][starts[:-1] < len(data)]]
    begin = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    end = np.flatnonzero(ends) + 1
    word = SpanHasher(data)(begin, end)
    run = np.zeros(len(word), np.uint64)
    for i in range(words):
        run[: len(word) - i] = mix(run[: len(word) - i] + word[i:])
    first = np.searchsorted(begin, starts)
    sets = []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(run[a : b - words + 1]))
        else:  # the length keeps a short text apart from longer texts' shingles
            short = np.full(int(b > a), b - a, np.uint64)
            for i in range(a, b):
                short = mix(short + word[i : i + 1])
            sets.append(short)
    return sets


class PartKeys:
    """Keys of which two sets within the similarity always share one.

    Two linked sets of at most `n` shingles differ in at most `d` of them. Cut by
    hash into more than `d` parts, they agree in whole parts. Each set is cut for
    its own range of sizes and for the next ones up to where a larger partner may
    lie. There are `d + spare` parts, of which the `spare - 1` smallest give no key:
    of `spare` parts in common, the largest is never among them.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.bounds = [1]

    def _range(self, i: int) -> tuple[int, int]:
        while len(self.bounds) < i + 2:
            self.bounds.append(max(self.bounds[-1] + 1, self.bounds[-1] * 3 // 2))
        return self.bounds[i], self.bounds[i + 1] - 1

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        n, i, keys = len(shingles), 0, []
        if not n:
            return np.zeros(0, np.uint64)
        while self._range(i)[1] < n:
            i += 1
        sums = np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64))
        while self._range(i)[0] * self.percent <= 100 * n:
            differ = (100 - self.percent) * 2 * self._range(i)[1] // (100 + self.percent)
            if differ:  # else only equal sets are linked
                parts = differ + 1 + differ // 4
                edges = (np.arange(1, parts) * (2.0**64 / parts)).astype(np.uint64)
                at = np.concatenate([[0], np.searchsorted(shingles, edges), [n]])
                size = np.diff(at)
                part = np.argsort(-size, kind="stable")[: differ + 1]
                keys.append(mix(sums[at[part + 1]] - sums[at[part]] + mix(part.astype(np.uint64) + np.uint64(i << 32))))
            i += 1
        return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


#: Cells of a sketch: the sets are cut by hash into so many parts, and each keeps one byte of its part's least shingle.
SKETCH_CELLS = 128


def sketch(shingles: np.ndarray) -> bytes:
    """A short summary of a sorted set; the share of equal cells of two sets estimates their similarity."""
    cells = np.zeros(SKETCH_CELLS, np.uint8)
    cell, first = np.unique(shingles >> np.uint64(64 - SKETCH_CELLS.bit_length() + 1), return_index=True)
    cells[cell.astype(np.int64)] = mix(shingles[first]) % np.uint64(255) + np.uint64(1)
    return cells.tobytes()


def _may_be_near(one: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Whether sketches differ little enough; a linked pair fails with a chance of about one in a billion."""
    filled = np.maximum(((one | others) > 0).sum(axis=1), 1)
    equal = ((one == others) & (one > 0)).sum(axis=1)
    share = percent / 100
    return equal >= filled * share - 6 * np.sqrt(filled * share * (1 - share)) - 1


def _near_sketches(percent: int):
    """From rows sorted by `key`, `i` and `j`: links that connect all sketches of a group that may be near each other."""

    def search(rows: pa.Table, first: np.ndarray) -> pa.RecordBatch:
        ids = rows["id"].to_numpy()
        cells = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH_CELLS)
        size = np.diff(np.append(first, len(rows)))
        pair = first[size == 2]
        pair = pair[_may_be_near(cells[pair], cells[pair + 1], percent)]
        links = [np.stack([ids[pair], ids[pair + 1]])]
        for start, n in zip(first[size > 2].tolist(), size[size > 2].tolist()):
            group, own = np.arange(n), cells[start : start + n]
            for k in range(n - 1):
                near = k + 1 + np.flatnonzero(_may_be_near(own[k], own[k + 1 :], percent))
                near = near[group[near] != group[k]]
                _, one_each = np.unique(group[near], return_index=True)
                links.append(np.stack([np.full(len(one_each), ids[start + k]), ids[start + near[one_each]]]))
                group[np.isin(group, group[near])] = group[k]
        a, b = np.concatenate(links, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]).combine_chunks() if rest is not None else rows
            keys = np.stack([rows[c].to_numpy() for c in ("key", "i", "j")])
            first = np.append(0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)
            if len(first) > 1:
                yield search(rows.slice(0, first[-1]), first[:-1])
            rest = rows.slice(first[-1])
        if rest is not None and len(rest):
            yield search(rest, np.zeros(1, np.int64))

    return near


def _pairs_of_blocks(blocks: Column, block: Column) -> Column:
    """The pairs (`i`, `j`) of blocks for which a member of `block` is needed, so that all of a group's members meet."""
    other = F.when(blocks == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), blocks - 1), block))
    return F.explode(F.transform(other, lambda o: F.struct(F.least(block, o).alias("i"), F.greatest(block, o).alias("j"))))


class SignatureTree:
    """Sets in order of size under nodes that hold the union of their bitmaps and their range of sizes."""

    def __init__(self, sets: list[np.ndarray], fan_out: int = 8):
        self.fan_out = fan_out
        size = np.array([len(s) for s in sets])
        bits = 1 << max(9, int(8 * size.max() - 1).bit_length())
        bitmap = np.zeros((len(sets), bits // 64), np.uint64)
        for row, s in zip(bitmap, sets):
            at = s >> np.uint64(64 - bits.bit_length() + 1)
            np.bitwise_or.at(row, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
        extra = size - np.bitwise_count(bitmap).sum(axis=1)  # shingles that share a bit
        self.levels = [(bitmap, size, size, extra)]
        while len(self.levels[-1][1]) > fan_out:
            bitmap, low, high, extra = self.levels[-1]
            first = np.arange(0, len(low), fan_out)
            self.levels.append(
                (np.bitwise_or.reduceat(bitmap, first), np.minimum.reduceat(low, first),
                 np.maximum.reduceat(high, first), np.maximum.reduceat(extra, first))
            )

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether sets under the nodes could reach the similarity, by their largest possible overlap."""
        bitmap, low, high, extra = self.levels[level]
        shared = np.concatenate(
            [np.bitwise_count(bitmap[a[i : i + 2048]] & bitmap[b[i : i + 2048]]).sum(axis=1) for i in range(0, len(a), 2048)]
            or [np.zeros(0, np.int64)]
        )
        most = np.minimum(shared + np.minimum(extra[a], extra[b]), np.minimum(high[a], high[b]))
        near = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        return near & ((100 + percent) * most >= percent * (low[a] + low[b]))


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect every group of sets whose Jaccard similarity is `percent` or more.

    Pairs of tree nodes are followed down from the top, save where their sets
    cannot overlap enough or are connected already.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sets = [sets[i] for i in order]
    tree = SignatureTree(sets)
    group = np.arange(len(sets))
    links = []

    def compare(i: int, j: int) -> None:
        if group[i] != group[j]:
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                links.append((order[i], order[j]))
                group[group == group[j]] = group[i]

    middle = len(sets) // 2
    for i in range(len(sets)):  # joins most copies of one text before the tree is searched
        compare(middle, i)
    top = len(tree.levels) - 1
    a, b = np.triu_indices(len(tree.levels[top][1]))
    stack = [(top, a, b)]
    while stack:
        level, a, b = stack.pop()
        if len(a) > 4096:
            stack += [(level, a[4096:], b[4096:])]
            a, b = a[:4096], b[:4096]
        width = tree.fan_out**level
        first = np.arange(0, len(sets), width)
        low, high = np.minimum.reduceat(group, first), np.maximum.reduceat(group, first)
        apart = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
        a, b = a[apart], b[apart]
        keep = tree.may_link(level, a, b, percent)
        a, b = a[keep], b[keep]
        if not level:
            for i, j in zip(a.tolist(), b.tolist()):
                compare(i, j)
        elif len(a):
            step = np.arange(tree.fan_out)
            i = np.repeat(a[:, None] * tree.fan_out + step, tree.fan_out, axis=1).ravel()
            j = np.tile(b[:, None] * tree.fan_out + step, (1, tree.fan_out)).ravel()
            n = len(tree.levels[level - 1][1])
            inside = (i < n) & (j < n) & (i <= j)
            stack.append((level - 1, i[inside], j[inside]))
    return links


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = 80,
    words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_sets: int = 1000,
    most_shingles: int = 1_000_000,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `percent` / 100 or more.

    Equal sets are joined first. Sets that share a part key are compared by short
    sketches, which tell sets that only share a phrase from near ones. Those left
    form families that contain every link; each family's texts are brought together
    and searched with a signature tree. A family beyond `most_sets` sets or `most_shingles`
    shingles is dealt into blocks, and each pair of blocks is searched by a task of
    its own.

    Returns for every row its id, `n_shingles` and `component_id`, the smallest id
    reachable by links. Null, empty and blank texts have no shingles and stay
    alone; rows that share an id belong together; a row with a null id has a null
    component. Ids are 64-bit integers. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    part_keys = PartKeys(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in portions(batches, "text"):
            sets = shingle_sets(rows["text"], words)
            sums = [[int(f(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets] for f in (mix, lambda x: mix(x ^ np.uint64(0x5BD1E995)))]
            yield pa.RecordBatch.from_arrays(
                [rows["id"], pa.array([len(s) for s in sets], pa.int64()), *[pa.array(s, pa.int64()) for s in sums],
                 pa.array([sketch(s) for s in sets], pa.binary())],
                names=["id", "n_shingles", "sum1", "sum2", "sketch"],
            )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in portions(batches, "text"):
            keys = [part_keys(s) for s in shingle_sets(rows["text"], words)]
            owner = rows["id"].take(pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys])))
            yield pa.RecordBatch.from_arrays([owner, pa.array(np.concatenate(keys).view(np.int64))], names=["id", "key"])

    same = ["n_shingles", "sum1", "sum2"]
    described = saved(texts.mapInArrow(describe, "id long, n_shingles long, sum1 long, sum2 long, sketch binary"), "shingles")
    distinct = described.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("rep"))
    # The keys are many: they are made anew for either use rather than stored.
    keyed = texts.where("id is not null").mapInArrow(index, "id long, key long")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = shared.select("key", F.ceil(F.col("n") / most_sets).cast("int").alias("blocks"))
    # Of equal sets only the one with the smallest id goes on.
    reps = described.join(distinct.select(F.col("rep").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    members = keyed.join(shared, "key").join(reps.select("id", "sketch"), "id")
    pairs = _pairs_of_blocks(F.col("blocks"), F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    members = members.select("key", pairs.alias("pair"), "id", "sketch").select("key", "pair.i", "pair.j", "id", "sketch")
    near = members.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(_near_sketches(percent), "a long, b long")
    families = connected_components(near)

    sizes = described.groupBy("id").agg(F.max("n_shingles").alias("n"))
    sized = families.join(sizes, families.node == sizes.id).select("node", "component", "n")
    blocks = sized.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / most_sets, F.sum("n") / most_shingles)).cast("int").alias("blocks")
    )
    pairs = _pairs_of_blocks(F.col("blocks"), F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    tasks = families.join(blocks, "component").select("node", "component", pairs.alias("pair")).select("node", "component", "pair.i", "pair.j")

    def search(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids = group["id"].to_pylist()
        found = linked_sets(shingle_sets(group["text"].chunk(0), words), percent)
        ends = [[ids[pair[side]] for pair in found] for side in (0, 1)]
        return pa.table([pa.array(e, pa.int64()) for e in ends], names=["a", "b"])

    gathered = texts.join(tasks, texts.id == tasks.node).select("component", "i", "j", "id", "text")
    links = gathered.groupBy("component", "i", "j").applyInArrow(search, "a long, b long")
    groups = connected_components(links)
    reps = distinct.select(*same, "rep").join(groups, F.col("rep") == F.col("node"), "left")
    found = reps.select(*same, F.coalesce("component", "rep").alias("component_id"))
    return (
        described.join(found, same, "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
    )
