"""Pack tokenised documents into training sequences of equal size and similar cost."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riskwell.llm.texts import SpanHasher, portions, spread, text_bytes

#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 28, 29, 30, 31, 32])
#: White space beyond ASCII, as the numbers that its two or three bytes form.
_WIDE_SPACES = [
    int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
]


def _beside_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether white space beyond ASCII ends just before, or begins just after, each of the positions."""
    byte = lambda offset: data.take(at + offset, mode="wrap").astype(np.int64)
    beside = np.zeros(len(at), bool)
    for first in (-3, 1):
        three = byte(first) << 16 | byte(first + 1) << 8 | byte(first + 2)
        two = three & 0xFFFF if first < 0 else three >> 8
        beside |= np.isin(three, _WIDE_SPACES) | np.isin(two, _WIDE_SPACES)
    return beside


class TextEncoder:
    """Token ids of many texts at once.

    A single space between two words is always a token border, so texts are cut
    there and each distinct part is tokenised once per call.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS
        )
        self._bytes = np.zeros(max([*ranks.values(), *SPECIAL_TOKENS.values()]) + 1, np.int64)
        for token, rank in [*ranks.items(), *SPECIAL_TOKENS.items()]:
            self._bytes[rank] = len(token)

    def ids(self, text: str) -> np.ndarray:
        if any(token in text for token in SPECIAL_TOKENS):
            return np.array(self._encoding.encode(text, allowed_special="all"), np.uint32)
        return np.array(self._encoding.encode_ordinary(text), np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids start."""
        data, starts = text_bytes(texts)
        before, after = np.roll(data, 1), np.roll(data, -1)
        border = (data == 32) & ~_SPACES[before] & ~_SPACES[after]
        at = np.flatnonzero(border)
        border[at[_beside_wide_space(data, at)]] = False
        filled = starts[:-1][np.diff(starts) > 0]
        border[filled] = True
        begin = np.flatnonzero(border)
        end = np.append(begin[1:], len(data))
        # Parts at a text's start or end may lack the space or end in one: they are tokenised on their own.
        first = np.isin(begin, filled, assume_unique=True)
        edge = first | np.append(first[1:], True)
        _, sample, kind = np.unique(SpanHasher(data)(begin, end) ^ edge.astype(np.uint64), return_index=True, return_inverse=True)
        inner, outer = np.flatnonzero(~edge[sample]), np.flatnonzero(edge[sample])
        n_ids = np.zeros(len(sample), np.int64)
        size = (end - begin)[sample[inner]]
        joined = self.ids(data[spread(begin[sample[inner]], size)].tobytes().decode())
        reached = np.searchsorted(np.cumsum(self._bytes[joined]), np.cumsum(size)) + 1
        n_ids[inner] = np.diff(reached, prepend=0)
        alone = [self.ids(data[begin[i] : end[i]].tobytes().decode()) for i in sample[outer]]
        n_ids[outer] = [len(x) for x in alone]
        order = np.concatenate([inner, outer])
        at = np.zeros(len(sample), np.int64)
        at[order] = np.cumsum(n_ids[order]) - n_ids[order]
        lengths = n_ids[kind]
        ids = np.concatenate([joined, *alone])[spread(at[kind], lengths)]
        before_part = np.append(0, np.cumsum(lengths))
        return ids, before_part[np.searchsorted(begin, starts)]


class SequencePacker:
    """Fills sequences of `capacity` tokens, balancing linear plus quadratic attention cost."""

    def __init__(self, capacity: int, linear: float, quadratic: float, first_id: int):
        self.capacity, self.linear, self.quadratic, self.next_id = capacity, linear, quadratic, first_id
        self.pieces: list[tuple] = []  # (document, start, length)
        self.tokens = 0

    def add(self, document: object, start: int, length: int) -> None:
        self.pieces.append((document, start, length))
        self.tokens += length

    def _cost(self, length: int) -> float:
        return self.linear * length + self.quadratic * length * length

    def pack(self, last: bool = False) -> Iterator[tuple]:
        """Yield (document, start, length, sequence, offset); what doesn't fill a sequence waits unless `last`.

        The final tokens take sequences whose lengths are powers of two, which need no padding.
        """
        rest = self.tokens % self.capacity
        sizes = [self.capacity] * (self.tokens // self.capacity)
        if last:
            sizes += [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
        size = np.array(sizes, np.int64)
        free, cost = size.copy(), np.zeros(len(size))
        waiting: list[tuple] = []

        def put(j: int, document: object, start: int, length: int) -> tuple:
            offset = int(size[j] - free[j])
            free[j] -= length
            cost[j] = cost[j] + self._cost(length) if free[j] else np.inf
            return document, start, length, self.next_id + j, offset

        whole: list[tuple] = []
        for document, start, length in self.pieces:
            while length > self.capacity:
                whole.append((document, start, self.capacity))
                start, length = start + self.capacity, length - self.capacity
            whole.append((document, start, length))
        whole.sort(key=lambda piece: -piece[2])
        for document, start, length in whole:
            fits = np.where(free >= length, cost, np.inf)
            j = int(fits.argmin()) if len(fits) else 0
            if len(fits) and fits[j] < np.inf:
                yield put(j, document, start, length)
            else:
                waiting.append((document, start, length))
        self.pieces, self.tokens = [], 0
        for document, start, length in waiting:  # these are cut to fill what room is left
            while length and len(cost) and cost.min() < np.inf:
                j = int(cost.argmin())
                part = min(length, int(free[j]))
                yield put(j, document, start, part)
                start, length = start + part, length - part
            if length:
                self.add(document, start, length)
        self.next_id += len(size)


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    linear: float = 1.0,
    quadratic: float = 1 / 2048,
    buffer_tokens: int = 2_000_000,
) -> DataFrame:
    """Tokenise every document, append `end_id`, and pack all tokens into sequences.

    Within each input partition, documents are buffered to about `buffer_tokens`
    tokens and assigned from the longest down to the sequence with the lowest
    cost (`linear` x length + `quadratic` x length^2, summed over its pieces)
    that still has room; documents are cut only where they exceed a sequence or
    nothing has room for them whole. No rows are shuffled, and a recomputed
    partition gives the same sequences.

    Returns one row per piece: the document's id, `start` (its tokens before the
    piece), `length`, `doc_tokens`, `sequence_id`, `offset` (within the
    sequence) and `token_ids` (little-endian unsigned 32-bit integers).
    A null text counts as empty and gives the end token alone; repeated rows are
    packed each; a null id is carried along; other columns are not read.
    """
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary"
    names = [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
    end = np.array([end_id], np.uint32).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(ranks_file)
        packer = SequencePacker(capacity, linear, quadratic, TaskContext.get().partitionId() << 33)
        kind = None

        def rows(last: bool) -> pa.RecordBatch:
            out = [(d[0], s, n, len(d[1]) // 4, q, o, d[1][4 * s : 4 * (s + n)]) for d, s, n, q, o in packer.pack(last)]
            columns = list(zip(*out)) if out else [[]] * len(names)
            kinds = [kind, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for batch in portions(batches, text_col, 8 << 20):
            kind = batch.schema.field(0).type
            ids, starts = encoder.encode(batch[text_col])
            for doc, start, stop in zip(batch[id_col].to_pylist(), starts.tolist(), starts[1:].tolist()):
                packer.add((doc, ids[start:stop].tobytes() + end), 0, stop - start + 1)
                if packer.tokens >= buffer_tokens:
                    yield rows(False)
        if kind is not None:
            yield rows(True)

    return docs.select(id_col, text_col).mapInArrow(pack, schema)
