"""Test items that leaked into training documents.

The items form an inverted index: for each word, the items that hold it and
what it adds to their BM25 score.  Every document is cut into overlapping
passages, and every passage is a query.  An item is retrieved when the passage
reaches a share of the score that the item's own text would get.

Most passages are dismissed early.  An item can reach its threshold only with
some of its weightiest words (its pivots), so other words are not looked up at
first.  Items stand in blocks, and each word has its greatest weight per block:
if the pivots' greatest weights do not suffice for a block, none of its items
is scored.  These bounds never dismiss an item that could be retrieved.

Retrieved items are verified: the runs of five words of the item's question
(its first two thirds) or answer (the rest) must occur in the passage.  An item
whose question would be shorter than such a run is a question as a whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarmeld.llm.store import packed, shuffled
from solarmeld.llm.wordhash import shingles, text_words

K1, B = 1.2, 0.75
RETRIEVE = 0.3
OVERLAP = 0.8
RUN = 5
BLOCK = 16
# An index sent to the tasks holds at most this many words; more items take
# further passes over the documents.
INDEX_WORDS = 2_000_000
# Words of text scored at a time.
SCORED_WORDS = 200_000


@dataclass
class Postings:
    """For each word number: places (items or blocks) and weights."""

    starts: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, places: np.ndarray, weights: np.ndarray, n_words: int) -> Postings:
        """Entries of the same word and place keep the greatest weight."""
        order = np.lexsort((-weights, places, words))
        words, places, weights = words[order], places[order], weights[order]
        first = np.ones(len(words), bool)
        first[1:] = (words[1:] != words[:-1]) | (places[1:] != places[:-1])
        return cls(np.searchsorted(words[first], np.arange(n_words + 1)), places[first], weights[first])

    def totals(self, passages: np.ndarray, words: np.ndarray, n_places: int) -> tuple[np.ndarray, np.ndarray]:
        """Summed weights for every passage and place that share a word, keyed passage * n_places + place."""
        counts = self.starts[words + 1] - self.starts[words]
        at = np.repeat(self.starts[words] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        keys, inverse = np.unique(np.repeat(passages, counts) * n_places + self.places[at], return_inverse=True)
        return keys, np.bincount(inverse, self.weights[at], len(keys))


class ItemIndex:
    """Block-max BM25 index of items whose lengths are alike."""

    def __init__(self, ids: list[int], texts: list[np.ndarray]):
        self.ids = ids
        lengths = np.array([len(t) for t in texts])
        # Each passage is two strides long, so one of them holds any item whole.
        self.stride = int(lengths.max())
        self.vocabulary, numbers = np.unique(np.concatenate(texts), return_inverse=True)
        items, words = np.repeat(np.arange(len(texts)), lengths), numbers
        pairs, times = np.unique(items * len(self.vocabulary) + words, return_counts=True)
        items, words = pairs // len(self.vocabulary), pairs % len(self.vocabulary)
        holding = np.bincount(words, minlength=len(self.vocabulary))
        rarity = np.log(1 + (len(texts) - holding + 0.5) / (holding + 0.5))
        weights = rarity[words] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[items] / lengths.mean()))
        own = np.bincount(items, weights)
        self.needed = RETRIEVE * own
        self.terms = np.split(words, np.searchsorted(items, np.arange(1, len(texts))))
        self.weights = np.split(weights, np.searchsorted(items, np.arange(1, len(texts))))
        # The lightest words of an item that together stay below half of what it needs are no pivots.
        order = np.lexsort((weights, items))
        running = np.cumsum(weights[order])
        running -= np.concatenate(([0.0], np.cumsum(own)[:-1]))[items[order]]
        light = np.zeros(len(words), bool)
        light[order] = running < self.needed[items[order]] / 2
        self.rest = np.bincount(items[light], weights[light], len(texts))
        pivots = ~light
        block = np.arange(len(texts)) // BLOCK
        self.n_blocks = int(block[-1]) + 1
        self.by_item = Postings.of(words[pivots], items[pivots], weights[pivots], len(self.vocabulary))
        self.by_block = Postings.of(words[pivots], block[items[pivots]], weights[pivots], len(self.vocabulary))
        self.block_gap = np.full(self.n_blocks, np.inf)
        np.minimum.at(self.block_gap, block, self.needed - self.rest)
        self.is_pivot = np.diff(self.by_item.starts) > 0
        cut = [len(t) * 2 // 3 if len(t) * 2 // 3 >= RUN else len(t) for t in texts]
        self.questions = [np.unique(shingles(t[:c], RUN)) for t, c in zip(texts, cut)]
        self.answers = [np.unique(shingles(t[c:], RUN)) if len(t) - c >= RUN else None for t, c in zip(texts, cut)]

    def retrieve(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int, float]]:
        """(text, first word, item, share of the item's own score) for passages that reach it."""
        lengths = np.array([len(t) for t in texts])
        # Strides are numbered through, with an empty one after each text.
        first = np.concatenate(([0], np.cumsum(-(-lengths // self.stride) + 1)))
        words = np.concatenate(texts)
        number = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[number] == words)
        text = np.repeat(np.arange(len(texts)), lengths)[known]
        place = known - (np.cumsum(lengths) - lengths)[text]
        stride, number = first[text] + place // self.stride, number[known]
        pivot = self.is_pivot[number]
        size = len(self.vocabulary)
        pairs = np.unique(np.concatenate((stride[pivot], stride[pivot] - 1)) * size + np.tile(number[pivot], 2))
        passages, pivots = pairs // size, pairs % size
        keys, bounds = self.by_block.totals(passages, pivots, self.n_blocks)
        hopeful = np.unique(keys[bounds >= self.block_gap[keys % self.n_blocks]] // self.n_blocks)
        left = np.isin(passages, hopeful)
        keys, sums = self.by_item.totals(passages[left], pivots[left], len(self.ids))
        items = keys % len(self.ids)
        for passage, item in zip(*(x[sums + self.rest[items] >= self.needed[items]] for x in (keys // len(self.ids), items))):
            of = int(np.searchsorted(first, max(passage, 0), "right")) - 1
            start = int(passage - first[of]) * self.stride
            if start < 0:
                continue
            inside = np.searchsorted(stride, [passage, passage + 2])
            score = self.weights[item][np.isin(self.terms[item], number[inside[0]:inside[1]])].sum()
            if score >= self.needed[item]:
                yield of, start, int(item), float(score / self.needed[item] * RETRIEVE)

    def leaks(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item id, score, question overlap, answer overlap) of verified items."""
        for text, start, item, score in self.retrieve(texts):
            runs = shingles(texts[text][start:start + 2 * self.stride], RUN)
            question = float(np.isin(self.questions[item], runs).mean())
            answer = 0.0 if self.answers[item] is None else float(np.isin(self.answers[item], runs).mean())
            if max(question, answer) >= OVERLAP:
                yield text, self.ids[item], score, question, answer


def build_indexes(items: Iterable[tuple[int, str]]) -> Iterator[list[ItemIndex]]:
    """Indexes by item length, in parts of at most ``INDEX_WORDS`` words; items shorter than a run are left out."""
    classes, size = defaultdict(lambda: ([], [])), 0
    for item, text in items:
        words = next(text_words(pa.array([text], pa.string())))
        if len(words) >= RUN:
            ids, texts = classes[max(3, (len(words).bit_length() + 1) // 2)]
            ids.append(item)
            texts.append(words)
            size += len(words)
        if size >= INDEX_WORDS:
            yield [ItemIndex(*c) for c in classes.values()]
            classes.clear()
            size = 0
    if classes:
        yield [ItemIndex(*c) for c in classes.values()]


def _search(indexes: list[ItemIndex]):
    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(ids: list, texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            rows = [(ids[text], *leak) for index in indexes for text, *leak in index.leaks(texts)]
            if rows:
                kinds = [pa.int64()] * 2 + [pa.float64()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            ids, texts, size = [], [], 0
            for doc, words in zip(batch.column(0).to_pylist(), text_words(batch.column(1))):
                if len(words):
                    ids.append(doc)
                    texts.append(words)
                    size += len(words)
                if size >= SCORED_WORDS:
                    yield from found(ids, texts)
                    ids, texts, size = [], [], 0
            if texts:
                yield from found(ids, texts)
    return search


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and test item that it holds, with the best scores.

    Letter case does not matter.  Null and empty texts hold nothing.  Items of fewer than ``RUN`` words
    are never held, as such phrases occur in any text.  Rows that repeat an id count as one document.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.lower(text_col).alias("text"))
    kind = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], kind)
    listed = items.select(F.col(item_id_col).cast("long"), F.lower(item_text_col)).toLocalIterator()
    for indexes in build_indexes(tuple(row) for row in listed):
        found = found.unionByName(rows.mapInArrow(_search(indexes), kind))
    return found.groupBy("doc_id", "item_id").agg(*[F.max(c).alias(c) for c in found.columns[2:]])


def drop_leaking(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no test item."""
    leaking = find_leaks(docs, items, id_col, text_col).select(F.col("doc_id").alias("leaking_id")).distinct()
    rows = packed(docs, id=F.col(id_col).cast("long"))
    return rows.join(shuffled(leaking), F.col("id").eqNullSafe(F.col("leaking_id")), "left_anti").select("row.*")
