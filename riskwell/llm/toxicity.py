"""Score text for abuse: fuzzy matches of a learned lexicon, weighed by their context."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwell.llm.texts import portions

#: Marks that set off a quotation.
QUOTES = "\"'“”„‟‘’‚«»‹›「」"
#: Chance of abuse for a match as written, edited or a beginning; outside and inside a quotation.
DEFAULT_CHANCE = np.array([[0.9, 0.3], [0.75, 0.2], [0.8, 0.3]])
WORD = re.compile(r"[^\W_]+")


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and word beginning (marked `*`), how many texts of either label have it."""
    for batch in batches:
        found = Counter(), Counter()
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            words = {w for w in WORD.findall(text.lower()) if 4 <= len(w) <= 40}
            stems = {w[:n] + "*" for w in words for n in range(4, min(len(w), 9))}
            found[label].update(words | stems)
        terms = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([f[t] for t in terms], pa.int64()) for f in found)],
            names=["term", "clean", "toxic"],
        )


def learn_lexicon(
    labelled: DataFrame, purity: float = 0.9, least_texts: int = 5, least_share: float = 0.01
) -> list[str]:
    """Words, and beginnings of words (ending in `*`), that hardly occur outside toxic texts.

    `labelled` has `text` and `label` (0 or 1). Of the texts with a term, a share of
    `purity` or more must be toxic, and they must be `least_texts` and
    `least_share` of all toxic texts at least, with as many different following
    words, so that what many copies of one text share doesn't count. The terms that occur in most toxic
    texts come first. Longer beginnings that a chosen one covers are left out; whole
    words stay beside it, as only they are also found misspelled.
    """
    least = max(least_texts, least_share * labelled.where("label = 1").count())
    totals = labelled.mapInArrow(_term_counts, "term string, clean bigint, toxic bigint").groupBy("term")
    ranked = (
        totals.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= least) & (F.col("toxic") >= purity * (F.col("toxic") + F.col("clean"))))
        .orderBy(F.desc("toxic"), F.length("term"), "term")
        .collect()
    )
    candidates = {r.term for r in ranked}

    def followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = set()
            for text in batch["text"].to_pylist():
                words = WORD.findall(text.lower())
                for word, follower in zip(words, [*words[1:], ""]):
                    if len(word) >= 4:
                        pairs.update((t, follower) for t in candidates.intersection((word, *(word[:n] + "*" for n in range(4, 9)))))
            terms, after = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(after, pa.string())], names=["term", "follower"])

    pairs = labelled.where("label = 1").mapInArrow(followers, "term string, follower string").distinct()
    varied = {r.term for r in pairs.groupBy("term").count().where(F.col("count") >= least).collect()}
    ranked = [r for r in ranked if r.term in varied]
    chosen: list[str] = []
    # A beginning is no better than the word itself where only that word has it.
    words = {r.term: r.toxic for r in ranked if not r.term.endswith("*")}
    for row in ranked:
        stem = row.term.rstrip("*")
        if row.term.endswith("*") and any(w.startswith(stem) and n >= 0.9 * row.toxic for w, n in words.items()):
            continue
        if row.term.endswith("*") and any(t.endswith("*") and stem.startswith(t[:-1]) for t in chosen):
            continue
        chosen.append(row.term)
    return chosen


class FuzzyLexicon:
    """One automaton for all words within one edit of a term; two swapped neighbours are one edit.

    The Levenshtein automata of all terms are run along the terms' trie; the
    reachable sets of (trie node, edits so far) become the states of one table.
    A term's first letters must be right for beginnings and for terms under
    `fuzzy_length` letters, which allow no edit.
    """

    def __init__(self, terms: list[str], fuzzy_length: int = 5):
        letters = sorted(set("".join(terms)) - {"*"})
        self.classes = np.zeros(1 << 16, np.uint16)
        for code in range(1 << 16):
            char = chr(code)
            if char.isalnum():
                low = char.lower()
                self.classes[code] = letters.index(low) + 2 if low in letters else 1
        children: list[dict[int, int]] = [{}, {}]
        word_end, stem_end, plain = {}, {}, set()
        for number, term in enumerate(terms):
            stem = term.rstrip("*")
            exact = term.endswith("*") or len(stem) < fuzzy_length
            node = int(exact)  # what lies below the second root allows no edit
            for char in stem:
                node = children[node].setdefault(letters.index(char) + 2, len(children))
                if node == len(children):
                    children.append({})
            (stem_end if term.endswith("*") else word_end)[node] = number
            if exact:
                plain.add(node)

        def closed(state: set) -> frozenset:
            state |= {(child, 1) for node, edits in state if not edits for child in children[node].values()}
            return frozenset(state)

        start = closed({(0, 0), (1, 1)})
        numbers, queue = {frozenset(): 0, start: 1}, [start]
        table = [[0] * (len(letters) + 2)]
        for state in queue:
            row = [0]
            for letter in range(1, len(letters) + 2):
                after = {(children[node][letter], edits) for node, edits in state if edits >= 0 and letter in children[node]}
                after |= {(node, 1) for node, edits in state if edits == -letter}
                for node, edits in state:
                    if not edits:
                        after |= {(node, 1), *((child, 1) for child in children[node].values())}
                        # The second letter came first: what is left to come is kept as a negative number.
                        after |= {(children[child][letter], -first) for first, child in children[node].items() if letter in children[child]}
                after = closed(after)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    queue.append(after)
                row.append(numbers[after])
            table.append(row)
        self.table = np.array(table, np.int32)
        #: For each state, 0: no term, else 3 x the term's number + 1: as written, 2: with an edit, 3: a beginning.
        self.match = np.zeros(len(numbers), np.int32)
        for state, number in numbers.items():
            found = [(2 if edits and node not in plain else 1, word_end[node]) for node, edits in state if edits >= 0 and node in word_end]
            found = [(3, stem_end[node]) for node, _ in state if node in stem_end] or found
            if found:
                kind, term = min(found)
                self.match[number] = 3 * term + kind

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and kind of match of every word of the code points that matches a term."""
        letters = self.classes[np.minimum(codes, 0xFFFF)]
        inside = np.concatenate([[False], letters > 0, [False]])
        border = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = border[::2], border[1::2]
        active, at = np.arange(len(start)), start.copy()
        state = np.ones(len(start), np.int32)
        kind = np.zeros(len(start), np.int32)
        while len(active):
            state = self.table[state, letters[at]]
            at = at + 1
            over = at == end[active]
            match = self.match[state]
            begun = (match > 0) & (match % 3 == 0)
            kind[active[over | begun]] = match[over | begun]
            go = (state > 0) & ~over & ~begun
            active, at, state = active[go], at[go], state[go]
        hit = np.flatnonzero(kind)
        return start[hit], end[hit], kind[hit]


@dataclass
class ToxicityModel:
    """The lexicon's automaton, and how likely a text is toxic given each match in its context.

    `chance` has a row for each term and kind of match (as written, edited,
    beginning), for matches outside and inside a quotation.
    """

    lexicon: FuzzyLexicon
    chance: np.ndarray
    window: int = 60
    base: float = 0.02

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The row and the cell of `chance` (flattened) of every match."""
        plain = [t or "" for t in texts.to_pylist()]
        codes = np.frombuffer(" ".join([*plain, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in plain])
        start, end, kind = self.lexicon.find(codes)
        row = np.searchsorted(ends, start, "right")
        quotes = np.append(0, np.cumsum(np.isin(codes, [ord(q) for q in QUOTES])))
        first, last = (ends - [len(t) + 1 for t in plain])[row], ends[row] - 1
        before = quotes[start] - quotes[np.maximum(first, start - self.window)]
        after = quotes[np.minimum(last, end + self.window)] - quotes[end]
        return row, (kind.astype(np.int64) - 1) * 2 + ((before > 0) & (after > 0))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance of each text's gravest match; further matches close up to a tenth of what is left to 1."""
        row, cell = self.hits(texts)
        chance = self.chance.ravel()[cell]
        top, total = np.full(len(texts), self.base), np.bincount(row, chance, len(texts))
        np.maximum.at(top, row, chance)
        return top + (1 - top) * 0.1 * (1 - np.exp(-total))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_rows: int = 12_000,
    prior_texts: float = 4.0,
) -> ToxicityModel:
    """Learn the lexicon and the matches' weights from labelled documents.

    At most `most_rows` labelled rows are used, up to half of them toxic, chosen
    by a hash of their id. Each weight starts as if `prior_texts` texts had shown
    the default chance, so quotations stay below abuse unless the labels say
    otherwise. Null ids and labels are ignored; without toxic examples the
    lexicon is empty and every text gets the same low score.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)"
    )
    chosen = [
        known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(most_rows // 2) for label in (0, 1)
    ]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    labelled = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").select("text", "label")
    terms = learn_lexicon(labelled)
    model = ToxicityModel(FuzzyLexicon(terms), np.tile(DEFAULT_CHANCE, (len(terms), 1)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, cell = model.hits(batch["text"])
            label = batch["label"].to_numpy()
            pair = np.unique(np.stack([row, cell]), axis=1)
            cells, toxic = pair[1], label[pair[0]]
            none = np.setdiff1d(np.arange(len(label)), row)
            cells, toxic = np.append(cells, np.full(len(none), -1)), np.append(toxic, label[none])
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(toxic, pa.int64())], names=["cell", "toxic"])

    seen = labelled.mapInArrow(count, "cell bigint, toxic bigint").groupBy("cell").agg(F.count("*"), F.sum("toxic")).collect()
    for cell, texts_seen, toxic in seen:
        if cell < 0:
            model.base = min(0.3, (toxic + 0.02 * prior_texts) / (texts_seen + prior_texts))
        else:
            was = model.chance.ravel()[cell]
            model.chance.ravel()[cell] = min(0.99, (toxic + was * prior_texts) / (texts_seen + prior_texts))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the toxicity `score` (0 to 1) of every whole text; null and empty texts get the lowest score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in portions(batches, text_col, 4 << 20):
            yield pa.RecordBatch.from_arrays(
                [rows[id_col], pa.array(model.scores(rows[text_col]), pa.float64())], names=[id_col, "score"]
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {id_type}, score double")
