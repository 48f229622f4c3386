"""Score text quality with a generalised additive model and pair interactions.

Every text gives a short row of numbers. Each number is put into one of a few
bins, and a score is the sum of table entries: one table per number and one per
chosen pair of numbers. The tables are learned by boosting in cycles: a round
visits the numbers in turn, fits a tree of a few leaves over the bins of one of
them to the current error, and adds a small part of it to that table. Pairs
follow in the same way on what the single tables leave unexplained.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from claimsieve.llm.words import LOWER, NOT_SPACE, slices, split_words, utf8

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_LETTER = (LOWER >= 0x61) & (LOWER <= 0x7A) | (_BYTES >= 0x80)
_SYMBOL = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_DIGIT & ~_LETTER & ~np.isin(_BYTES, np.frombuffer(b".,'", np.uint8))


def features(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each text; all are 0 for a text without words."""
    data, bounds = utf8(texts)
    codes, words, places = split_words(texts, NOT_SPACE)
    owner = np.repeat(np.arange(len(texts)), np.diff(places))
    total = np.maximum(1, np.diff(places))
    size = np.maximum(1, np.diff(bounds))

    def per_text(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(flags, dtype=np.float64))
        return sums[ends[1:]] - sums[ends[:-1]]

    lengths = np.array([len(w) for w in words.to_pylist()] or [0])
    letters = np.array([any(c.isalnum() for c in w) for w in words.to_pylist()] or [False])
    each = lengths[codes] if len(codes) else np.zeros(0)
    pairs = np.sort(owner * (len(words) + 1) + codes)
    new = np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]
    runs = np.diff(np.append(np.flatnonzero(new), len(pairs)))
    most = np.zeros(len(texts))
    np.maximum.at(most, owner[new], runs)
    repeated = np.zeros(len(codes), bool)
    repeated[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    upper = per_text(_UPPER[data], bounds)
    return np.column_stack([
        np.log1p(np.diff(places)),
        per_text(each, places) / total,
        np.sqrt(np.maximum(0, per_text(each**2.0, places) / total - (per_text(each, places) / total) ** 2)),
        per_text(new, places) / total,
        most / total,
        per_text(repeated, places) / total,
        per_text(each <= 3, places) / total,
        per_text(each >= 12, places) / total,
        per_text(~letters[codes] if len(codes) else np.zeros(0), places) / total,
        upper / np.maximum(1, per_text(_LETTER[data], bounds)),
        per_text(_DIGIT[data], bounds) / size,
        per_text(_SYMBOL[data], bounds) / size,
        per_text(data == 0x0A, bounds) / total,
        per_text((data == 0x2E) | (data == 0x2C), bounds) / total,
    ])


def _leaves(gradient: np.ndarray, weight: np.ndarray, splits: int, least: float) -> np.ndarray:
    """A tree over ordered bins with up to `splits` cuts: each bin's step."""
    edges = [0, len(gradient)]
    g, h = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1.0)
    for _ in range(splits):
        best = (1e-9, None)
        for a, b in zip(edges, edges[1:]):
            cut = np.arange(a + 1, b)
            cut = cut[(h[cut] - h[a] >= least) & (h[b] - h[cut] >= least)]
            if len(cut):
                gains = gain(a, cut) + gain(cut, b) - gain(a, b)
                best = max(best, (gains.max(), int(cut[gains.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        edges = sorted([*edges, best[1]])
    steps = [(g[b] - g[a]) / (h[b] - h[a] + 1.0) for a, b in zip(edges, edges[1:])]
    return np.repeat(steps, np.diff(edges))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a table into four parts: its gain and each cell's step."""
    g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    best = (0.0, np.zeros_like(gradient))
    for i in range(1, len(gradient)):
        for j in range(1, gradient.shape[1]):
            parts = [
                (x[i, j], x[i, -1] - x[i, j], x[-1, j] - x[i, j], x[-1, -1] - x[i, -1] - x[-1, j] + x[i, j]) for x in (g, h)
            ]
            gain = sum(a * a / (b + 1.0) for a, b in zip(*parts))
            if gain > best[0]:
                steps = np.array([a / (b + 1.0) for a, b in zip(*parts)]).reshape(2, 2)
                best = (gain, np.repeat(np.repeat(steps, (i, len(gradient) - i), 0), (j, gradient.shape[1] - j), 1))
    return best


@dataclass
class AdditiveModel:
    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        for column, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, rows[:, column], side="right")]
        for (a, b), table in self.pairs.items():
            total += table[tuple(np.searchsorted(self.coarse[c], rows[:, c], side="right") for c in (a, b))]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.1, bins: int = 32, pairs: int = 8) -> AdditiveModel:
    """Learn the tables. Without labels of both kinds every score is the share
    of 1 among them (1 where there are none), kept off 0 and 1 by one row."""
    share = (labels.sum() + 1) / (len(labels) + (2 if len(labels) else 1))
    base = float(np.log(share / (1 - share))) if share < 1 else 30.0
    width = rows.shape[1]
    cuts = lambda n: [np.unique(np.quantile(rows[:, c], np.arange(1, n) / n)) if len(rows) else np.zeros(0) for c in range(width)]
    edges, coarse = cuts(bins), cuts(8)
    model = AdditiveModel(base, edges, [np.zeros(len(e) + 1) for e in edges], coarse, {})
    if len(np.unique(labels)) < 2:
        return model
    binned = [np.searchsorted(e, rows[:, c], side="right") for c, e in enumerate(edges)]
    total = np.full(len(rows), base)

    def error() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for column, own in enumerate(binned):
            gradient, weight = (np.bincount(own, x, len(edges[column]) + 1) for x in error())
            step = rate * _leaves(gradient, weight, 3, 0.5)
            model.tables[column] += step
            total += step[own]
    rough = [np.searchsorted(e, rows[:, c], side="right") for c, e in enumerate(coarse)]

    def crossed(a: int, b: int) -> tuple[float, np.ndarray]:
        shape = len(coarse[a]) + 1, len(coarse[b]) + 1
        cell = rough[a] * shape[1] + rough[b]
        return _quadrants(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in error()))

    gains = {pair: crossed(*pair)[0] for pair in combinations(range(width), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pairs = {(a, b): np.zeros((len(coarse[a]) + 1, len(coarse[b]) + 1)) for a, b in chosen}
    for _ in range(rounds // 4):
        for a, b in chosen:
            step = rate * crossed(a, b)[1]
            model.pairs[a, b] += step
            total += step[rough[a], rough[b]]
    return model


def train(
    documents: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 20_000, row: str = "doc_id",
    text: str = "text",
) -> AdditiveModel:
    """Fit the model on at most `sample_rows` labelled documents, picked by a
    hash of their id. Rows of `labels` without an id or a label are left out."""
    given = labels.select(F.col(row).alias("_id"), F.col(label).cast("double").alias("_label")).dropna()
    sample = given.orderBy(F.xxhash64("_id"), "_id").limit(sample_rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            numbers = features(batch.column("text"))
            yield pa.record_batch([batch.column("_label"), pa.array(list(numbers))], ["label", "numbers"])

    # The sample has at most `sample_rows` short rows.
    known = documents.select(F.col(row).alias("_id"), F.col(text).alias("text")).join(F.broadcast(sample), "_id")
    found = known.select("_label", "text").mapInArrow(measure, "label double, numbers array<double>").toArrow()
    width = features(pa.array([""])).shape[1]
    rows = found["numbers"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    return fit(rows, found["label"].to_numpy())


def score_documents(documents: DataFrame, model: AdditiveModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the model's score (0 to 1) of every whole text in a column named
    `score`, in place of any column of that name. Null texts count as empty."""
    documents = documents.drop(score)
    schema = StructType([*documents.schema.fields, StructField(score, DoubleType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 1 << 20):
            yield batch.append_column(score, pa.array(model.score(features(batch.column(text)))))

    return documents.mapInArrow(add, schema)
