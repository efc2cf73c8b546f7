"""Compact document fingerprints by winnowing, and how alike they are."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskwell.llm.texts import SpanHasher, moving_minimum, portions, spread


def winnow(texts: Sequence[str | None], gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, position) rows of all texts as 32-bit numbers, and where each text's rows start.

    Of every `window` neighbouring runs of `gram` characters, the one with the
    least hash is kept, the rightmost where hashes tie. A text with fewer runs is
    one window; one shorter than `gram` is a single run.
    """
    codes = [np.frombuffer((t or "").encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    size = np.array([len(c) for c in codes], np.int64)
    start = np.append(0, np.cumsum(size))
    data = np.concatenate([*codes, np.zeros(0, np.uint32)])
    runs = np.where(size > 0, np.maximum(1, size - gram + 1), 0)
    first = np.append(0, np.cumsum(runs))
    text = np.repeat(np.arange(len(codes)), runs)
    at = spread(start[:-1], runs)
    hashes = SpanHasher(data)(at, np.minimum(at + gram, start[text + 1])) >> np.uint64(32)
    # The lower half holds how far a run lies from the end, so of equal hashes the last is least.
    order = hashes << np.uint64(32) | (len(at) - np.arange(len(at))).astype(np.uint64)
    windows = np.maximum(0, runs - window + 1)
    least = moving_minimum(order, window)[spread(first[:-1], windows)] if windows.any() else np.zeros(0, np.uint64)
    short = np.flatnonzero((runs > 0) & (runs < window))
    alone = [order[first[i] : first[i + 1]].min() for i in short]
    chosen = np.unique(len(at) - (np.append(least, np.array(alone, np.uint64)) & np.uint64(0xFFFFFFFF)).astype(np.int64))
    rows = np.stack([hashes[chosen], (at - start[text])[chosen]], axis=1).astype(np.uint32)
    return rows, np.searchsorted(chosen, first)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes over all hashes of two fingerprints; 1 for two empty ones."""
    a, b = np.unique(a[:, 0]), np.unique(b[:, 0])
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def fingerprint_texts(
    rows: DataFrame, text_cols: Sequence[str], keep: Sequence[str] = ("doc_id",), gram: int = 8, window: int = 8
) -> DataFrame:
    """Fingerprint one or more text columns and compare each with the first.

    Any passage of `gram` + `window` - 1 characters that two texts share leaves a
    common hash in both fingerprints. A fingerprint is written as 16 hexadecimal
    digits per kept run: its hash and its position in characters.

    Returns the columns `keep`, `<column>_fingerprint` for every text column and
    `<column>_likeness` (0 to 1) for all but the first. Null and empty texts have
    an empty fingerprint. Equal texts have equal fingerprints.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, text_cols[0], 1 << 20):
            prints = []
            for column in text_cols:
                found, first = winnow(batch[column].to_pylist(), gram, window)
                prints.append([found[a:b] for a, b in zip(first, first[1:])])
            text = [pa.array([p.astype(">u4").tobytes().hex() for p in column], pa.string()) for column in prints]
            near = [pa.array([likeness(a, b) for a, b in zip(prints[0], column)], pa.float64()) for column in prints[1:]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), *text, *near], names=names)

    names = [*keep, *(f"{c}_fingerprint" for c in text_cols), *(f"{c}_likeness" for c in text_cols[1:])]
    kinds = [*(rows.schema[c].dataType.simpleString() for c in keep), *["string"] * len(text_cols), *["double"] * (len(text_cols) - 1)]
    schema = ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds))
    return rows.select(*dict.fromkeys([*keep, *text_cols])).mapInArrow(describe, schema)
