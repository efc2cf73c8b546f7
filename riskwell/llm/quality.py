"""A byte-level convolutional classifier of text quality, trained and applied with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwell.llm.texts import portions, text_bytes

#: Bytes between the starts of neighbouring filters, and between the starts of neighbouring chunks.
STRIDE, BLOCK = 4, 256
#: Bytes back over which four equal bytes count as a repetition, and filters over which that is averaged.
LAGS, SPREAD = range(3, 25), 16


def repetition(padded: np.ndarray) -> np.ndarray:
    """For every four bytes, the share of the last `SPREAD` groups that repeat what stands shortly before."""
    n = len(padded) // STRIDE
    behind = np.append(np.zeros(32, np.uint8), padded)
    words = [np.append(behind, np.zeros(4, np.uint8))[r : r + 4 * (n + 8)].view(np.uint32) for r in range(4)]
    now, found = words[0][8 : 8 + n], np.zeros(n, bool)
    for lag in LAGS:
        found |= words[-lag % 4][8 - -(-lag // 4) :][:n] == now
    total = np.append(np.zeros(SPREAD), np.cumsum(found & (now != 0)))
    return ((total[SPREAD:] - total[:-SPREAD]) / SPREAD).astype(np.float32)


class ByteConvNet:
    """Filters of eight bytes every four bytes; their maxima per chunk and document give one probability.

    A chunk is two neighbouring blocks, so chunks overlap by half and cover the
    whole text. Beside the bytes, filters see how much of the text nearby is
    repeated. The document is described by each filter's largest and mean
    chunk maximum.
    """

    def __init__(self, filters: int = 16, width: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.codes = rng.normal(0, 0.5, (256, width)).astype(np.float32)
        self.codes[0] = 0
        self.weights = rng.normal(0, 0.25, (2 * (STRIDE * width + 1), filters)).astype(np.float32)
        self.bias = np.zeros(filters, np.float32)
        self.out = np.append(rng.normal(0, 0.1, 2 * filters), 0).astype(np.float32)

    def _parameters(self) -> list[np.ndarray]:
        return [self.codes, self.weights, self.bias, self.out]

    @staticmethod
    def _blocks(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts padded with zero bytes to whole blocks (two at least), and each text's first block."""
        sizes = np.diff(starts)
        first = np.append(0, np.cumsum(np.maximum(2, -(-sizes // BLOCK))))
        padded = np.zeros(first[-1] * BLOCK + STRIDE, np.uint8)
        padded[np.repeat(first[:-1] * BLOCK - starts[:-1], sizes) + np.arange(len(data))] = data
        return padded, first

    def _groups(self, padded: np.ndarray) -> np.ndarray:
        groups = np.empty((len(padded) // STRIDE, len(self.weights) // 2), np.float32)
        groups[:, :-1] = self.codes[padded].reshape(len(groups), -1)
        groups[:, -1] = repetition(padded)
        return groups

    def _maxima(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's response (positions x filters), and its maximum in each block."""
        filters = len(self.bias)
        half = len(self.weights) // 2
        parts = groups @ np.hstack([self.weights[:half], self.weights[half:]])
        response = (parts[:-1, :filters] + parts[1:, filters:]).reshape(-1, BLOCK // STRIDE, filters)
        return response, response.max(axis=1)

    def _describe(self, maxima: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chunks = np.maximum(0, np.maximum(maxima, np.roll(maxima, -1, axis=0)) + self.bias)
        last = first[1:] - 1  # a text's last block starts no chunk
        chunks[last] = 0
        count = (last - first[:-1]).astype(np.float32)[:, None]
        mean = np.add.reduceat(chunks, first[:-1], axis=0) / count
        top = np.maximum.reduceat(chunks, first[:-1], axis=0)
        return chunks, np.hstack([top, mean, np.ones_like(count)]), count

    def probabilities(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        if len(starts) < 2:
            return np.zeros(0)
        padded, first = self._blocks(data, starts)
        _, features, _ = self._describe(self._maxima(self._groups(padded))[1], first)
        return 1 / (1 + np.exp(-np.clip(features @ self.out, -30, 30).astype(np.float64)))

    def _gradients(self, data: np.ndarray, starts: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        padded, first = self._blocks(data, starts)
        groups = self._groups(padded)
        response, maxima = self._maxima(groups)
        chunks, features, count = self._describe(maxima, first)
        error = (1 / (1 + np.exp(-np.clip(features @ self.out, -30, 30))) - truth).astype(np.float32) / len(truth)
        filters, blocks = len(self.bias), len(maxima)
        doc = np.repeat(np.arange(len(truth)), np.diff(first))
        top = chunks == features[doc, :filters]
        back = error[doc, None] * (self.out[:filters] * top + self.out[filters : 2 * filters] / count[doc])
        back *= chunks > 0
        # Each chunk's gradient goes to the better of its two blocks, there to the best position.
        nearer = maxima >= np.roll(maxima, -1, axis=0)
        on_block = back * nearer + np.roll(back * ~nearer, 1, axis=0)
        block, which = np.nonzero(on_block)
        grad = on_block[block, which]
        position = block * (BLOCK // STRIDE) + response.argmax(axis=1)[block, which]
        seen = np.hstack([groups[position], groups[position + 1]])
        d_weights = np.stack([grad[which == f] @ seen[which == f] for f in range(filters)], axis=1)
        d_seen = (grad[:, None] * self.weights.T[which]).reshape(len(grad), 2, -1)[:, :, :-1].reshape(-1, self.codes.shape[1])
        patch = padded[position[:, None] * STRIDE + np.arange(2 * STRIDE)].ravel()
        d_codes = np.stack([np.bincount(patch, column, 256) for column in d_seen.T], axis=1).astype(np.float32)
        d_codes[0] = 0
        return [d_codes, d_weights, back.sum(axis=0), error @ features]

    def fit(self, texts: list[bytes], truth: np.ndarray, epochs: int, batch: int = 32, rate: float = 0.01) -> ByteConvNet:
        """Train by Adam on whole texts."""
        rng = np.random.default_rng(11)
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self._parameters()]
        step = 0
        total = epochs * -(-len(texts) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for i in range(0, len(order), batch):
                rows = order[i : i + batch]
                data = np.frombuffer(b"".join(texts[j] for j in rows), np.uint8)
                starts = np.append(0, np.cumsum([len(texts[j]) for j in rows]))
                step += 1
                speed = rate * (1 - step / (total + 1))
                for p, g, (m, v) in zip(self._parameters(), self._gradients(data, starts, truth[rows]), moments):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= speed * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    most_rows: int = 3000,
    most_bytes: int = 64_000_000,
    epochs: int = 12,
) -> ByteConvNet:
    """Train the classifier on at most `most_rows` labelled documents, chosen by a hash of their id.

    Rows with a null id or label are ignored. Training texts beyond
    `most_bytes` in all are left out, shortest kept first. Without any labelled
    document every text scores 0.5.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .where("id is not null and label is not null")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(most_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = sorted(
        ((r.text.encode(), r.label, r.id) for r in texts.join(F.broadcast(chosen), "id").toLocalIterator()),
        key=lambda r: (len(r[0]), r[2]),
    )
    within = np.cumsum([len(r[0]) for r in rows]) <= most_bytes
    rows = [r for r, keep in zip(rows, within) if keep]
    net = ByteConvNet()
    return net.fit([r[0] for r in rows], np.array([r[1] for r in rows], np.float32), epochs) if rows else net


def score_quality(docs: DataFrame, net: ByteConvNet, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the probability `score` (0 to 1, higher is better) of every whole text.

    Null and empty texts are scored like a text of zero bytes. Repeated rows are scored each.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in portions(batches, text_col, 1 << 20):
            scores = net.probabilities(*text_bytes(rows[text_col]))
            yield pa.RecordBatch.from_arrays([rows[id_col], pa.array(scores, pa.float64())], names=[id_col, "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {id_type}, score double")


def keep_good_texts(docs: DataFrame, net: ByteConvNet, least_score: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose whole text scores `least_score` or more."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in portions(batches, text_col, 1 << 20):
            yield rows.filter(pa.array(net.probabilities(*text_bytes(rows[text_col])) >= least_score))

    return docs.mapInArrow(choose, docs.schema)
