"""Near-duplicate embeddings through an inverted index of nearest reference points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwell.llm.components import connected_components, matrix_components
from riskwell.llm.texts import saved


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def link_embeddings(
    vectors: DataFrame,
    least_cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    most_pivots: int = 256,
    nearest: int = 8,
    least_shared: int = 3,
    block_rows: int = 1000,
) -> DataFrame:
    """Link vectors of equal label whose cosine is `least_cosine` or more, and group them.

    Up to `most_pivots` distinct vectors, chosen by a hash of their id, are the
    reference points. Every vector is described by its `nearest` points in order
    of similarity and enters their inverted lists. Two vectors are candidates
    when they share `least_shared` points or more; a candidate pair is verified
    with its exact cosine, once, in the list of the first point that both share.
    Long lists are dealt into blocks of about `block_rows` vectors, and each pair
    of blocks is a task of its own. Equal vectors are indexed once.

    Returns for every row its id, `n_links` (other rows linked directly),
    `component_id` (smallest id reachable by links) and `kept` (whether it is
    that row). Vectors that are null, empty, zero or hold null or non-finite
    components, and vectors with a null label, link with nothing; so do vectors
    of different lengths. Ids are distinct 64-bit integers.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label")
    )
    limit = F.lit(float("inf"))
    sound = (
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)) & F.exists("vector", lambda x: x != 0)
    )
    equal = ["label", "vector"]
    usable = rows.where(F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    distinct = saved(usable.groupBy(*equal).agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "vectors")

    chosen = distinct.select("vector", "rep").orderBy(F.xxhash64("rep"), "rep").limit(most_pivots).collect()
    pivots: dict[int, list] = {}
    for row in chosen:
        pivots.setdefault(len(row.vector), []).append(row.vector)
    points = {size: _unit(np.array(found)) for size, found in pivots.items()}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch["vector"]])
            near: list = [None] * len(lengths)
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                here = points.get(int(size), np.ones((1, size)))
                close = _unit(_matrix(batch["vector"].take(pa.array(at)))) @ here.T
                for i, order in zip(at, np.argsort(-close, axis=1, kind="stable")[:, :nearest]):
                    near[i] = order.astype(np.int32)
            columns = [*batch.columns, pa.array(lengths, pa.int32()), pa.array(near, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "size", "near"])

    label_type = rows.schema["label"].dataType.simpleString()
    described = distinct.mapInArrow(
        describe, f"label {label_type}, vector array<double>, rep long, copies long, size int, near array<int>"
    )
    lists = saved(described, "vectors").withColumn("point", F.explode("near"))
    place = ["label", "size", "point"]
    blocks = lists.groupBy(*place).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("rep"), "blocks").cast("int")
    tasks = (
        lists.join(blocks, place)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("i", F.least("block", "other"))
        .withColumn("j", F.greatest("block", "other"))
        .select(*place, "i", "j", "block", "rep", "copies", "near", "vector")
    )
    n_points = max([len(p) for p in points.values()], default=1)

    def verify(group: pa.Table) -> pa.Table:
        point, i, j = (group[c][0].as_py() for c in ("point", "i", "j"))
        unit, block = _unit(_matrix(group["vector"])), group["block"].to_numpy()
        near = group["near"].to_pylist()
        has = np.zeros((len(near), n_points), np.float32)
        has[np.repeat(np.arange(len(near)), [len(n) for n in near]), np.concatenate(near)] = 1
        needed = min(least_shared, len(near[0]))
        linked = (has @ has.T >= needed) & (has[:, :point] @ has[:, :point].T == 0) & (unit @ unit.T >= least_cosine)
        linked &= ~np.eye(len(near), dtype=bool) if i == j else (block[:, None] != block)
        rep, copies = group["rep"].to_numpy(), group["copies"].to_numpy()
        some = np.flatnonzero(linked.any(axis=1))
        first = matrix_components(linked[np.ix_(some, some)])
        return pa.table({"rep": rep[some], "links": linked[some] @ copies, "root": rep[some][first]})

    pairs = saved(
        tasks.groupBy(*place, "i", "j").applyInArrow(verify, "rep long, links long, root long"), "vector-links"
    )
    groups = connected_components(pairs.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    counts = pairs.groupBy("rep").agg(F.sum("links").alias("links"))
    found = distinct.join(counts, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left").select(
        *equal, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component_id")
    )
    alone = rows.where(F.col("label").isNull() | ~F.coalesce(sound, F.lit(False))).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")
    )
    result = usable.join(found, equal).select("id", "n_links", "component_id").union(alone)
    return result.select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
