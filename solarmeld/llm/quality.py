"""Text quality by a generalised additive model with pairwise interactions.

The score is a sum of table look-ups: one table for each feature and a few for
pairs of features.  The tables are learnt by boosting very small trees, one
feature after the other in turn, on the labelled rows; pairs then explain what
single features leave over.  Scoring bins the features and adds table entries.

Features describe the form of the whole text (length, repetition, letter case,
marks), never its id, source or language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarmeld.llm.store import packed, shuffled, written
from solarmeld.llm.wordhash import text_words

FEATURES = ["log_words", "word_length", "distinct_words", "top_word", "capitals", "marks", "digits",
            "stops", "distinct_lines", "distinct_pairs"]
BINS = 32
# The model is fitted on at most this many labelled rows, chosen by a hash of
# the id; everything else covers all rows.
TRAINING_ROWS = 20_000
ROUNDS = 200
PAIR_ROUNDS = 60
PAIRS = 6
RATE = 0.1


def _byte_classes() -> np.ndarray:
    """For every byte: capital, letter, mark, digit, sentence stop."""
    byte = np.arange(256)
    capital = (byte >= 65) & (byte <= 90)
    letter = capital | ((byte >= 97) & (byte <= 122)) | (byte >= 128)
    digit = (byte >= 48) & (byte <= 57)
    stop = np.isin(byte, [ord(c) for c in ".,;:?"])
    mark = (byte > 32) & (byte < 127) & ~letter & ~digit & ~stop & ~np.isin(byte, [ord(c) for c in "'\"()-"])
    return np.stack([capital, letter, mark, digit, stop], axis=1).astype(np.float64)


BYTE_CLASSES = _byte_classes()


def text_features(text: str, words: np.ndarray) -> list[float]:
    """The features of one text, given the hashes of its words; all defined for empty texts."""
    capitals, letters, marks, digits, stops = (
        np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256) @ BYTE_CLASSES)
    n, size = max(1, len(words)), max(1.0, letters + marks + digits + stops)
    counts = np.unique(words, return_counts=True)[1]
    pairs = np.unique(words[1:] * np.uint64(0x9E3779B97F4A7C15) + words[:-1])
    lines = text.split("\n")
    return [np.log1p(len(words)), size / n, len(counts) / n, counts.max(initial=0) / n, capitals / max(1.0, letters),
            marks / size, digits / size, stops / n, len(set(lines)) / len(lines), len(pairs) / max(1, n - 1)]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1)
        rows = np.array([text_features(text or "", words) for text, words in zip(texts.to_pylist(), text_words(texts))])
        rows = rows.reshape(-1, len(FEATURES))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in rows.T)], ["id", *FEATURES])


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of features per document; a null text counts as empty."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _measure, "id long, " + ", ".join(f"{name} double" for name in FEATURES))


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table per feature, and tables for pairs."""

    edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, "right") for e, c in zip(self.edges, rows.T)], axis=1)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for j, values in enumerate(self.tables):
            total += values[bins[:, j]]
        for (a, b), values in self.pairs.items():
            total += values[bins[:, a], bins[:, b]]
        return total

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(self.bins(rows)), -30, 30)))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient ** 2 / (weight + 1.0)


def split_bins(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree of the given depth over ordered bins, as the value of each bin."""
    out = np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    if depth and len(gradient) > 1:
        g, w = gradient.cumsum()[:-1], weight.cumsum()[:-1]
        at = 1 + int(np.argmax(_gain(g, w) + _gain(gradient.sum() - g, weight.sum() - w)))
        out[:at] = split_bins(gradient[:at], weight[:at], depth - 1)
        out[at:] = split_bins(gradient[at:], weight[at:], depth - 1)
    return out


def split_plane(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best cut of two features into four quadrants: values and gain."""
    g, w = (x.cumsum(0).cumsum(1) for x in (gradient, weight))

    def quadrants(x: np.ndarray) -> list[np.ndarray]:
        low, side, top = x[:-1, :-1], x[:-1, -1:], x[-1:, :-1]
        return [low, side - low, top - low, x[-1, -1] - side - top + low]

    parts = list(zip(quadrants(g), quadrants(w)))
    gain = sum(_gain(*part) for part in parts)
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    values = [_leaf(pg[i, j], pw[i, j]) for pg, pw in parts]
    out = np.empty_like(gradient)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = values
    return out, float(gain[i, j])


def fit(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the tables on rows of features and labels of 0 or 1.

    Without rows, or with one class only, the model gives the smoothed share
    of ones to every text.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    steps = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(c, steps)) if len(rows) else np.empty(0) for c in rows.T]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((rows.shape[1], BINS)))
    if len(np.unique(labels)) < 2:
        return model
    bins, total = model.bins(rows), np.full(len(rows), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for j in range(rows.shape[1]):
            gradient, weight = (np.bincount(bins[:, j], x, BINS) for x in slopes())
            step = RATE * split_bins(gradient, weight)
            model.tables[j] += step
            total += step[bins[:, j]]

    def plane(a: int, b: int) -> tuple[np.ndarray, float]:
        cell = bins[:, a] * BINS + bins[:, b]
        return split_plane(*(np.bincount(cell, x, BINS * BINS).reshape(BINS, BINS) for x in slopes()))

    every = [(a, b) for a in range(rows.shape[1]) for b in range(a)]
    chosen = sorted(every, key=lambda pair: -plane(*pair)[1])[:PAIRS]
    model.pairs = {pair: np.zeros((BINS, BINS)) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for a, b in chosen:
            step = RATE * plane(a, b)[0]
            model.pairs[a, b] += step
            total += step[bins[:, a], bins[:, b]]
    return model


def train(measured: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on rows of (id, label); rows without a label are left out."""
    known = labels.filter(F.col("label").isNotNull() & F.col("id").isNotNull()).groupBy("id").agg(
        F.max("label").cast("double").alias("label"))
    rows = (measured.join(known, "id").orderBy(F.xxhash64("id"), *FEATURES).limit(most)
            .select(*FEATURES, "label").toPandas().to_numpy(np.float64))
    return fit(rows[:, :-1], rows[:, -1])


def score_measured(measured: DataFrame, model: AdditiveModel) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([batch.column(name).to_numpy() for name in FEATURES], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(rows))], ["id", "score"])

    return measured.mapInArrow(score, "id long, score double")


def score_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document (id, score from 0 to 1) by a model of rows (id, label)."""
    measured = written(measure_texts(docs, id_col, text_col), "text-features")
    return score_measured(measured, train(measured, labels))


def keep_good(docs: DataFrame, labels: DataFrame, least: float, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """The documents that score ``least`` or more; rows that share an id stay if one of them does."""
    poor = score_texts(docs, labels, id_col, text_col).groupBy("id").agg(F.max("score").alias("score")).filter(
        F.col("score") < least).select(F.col("id").alias("poor_id"))
    rows = packed(docs, id=F.col(id_col).cast("long"))
    return rows.join(shuffled(poor), F.col("id").eqNullSafe(F.col("poor_id")), "left_anti").select("row.*")
