"""Predict a text's language with an error-correcting output code.

Every language has a codeword, a row of signs. For each sign a two-way
classifier tells the languages with a plus from those with a minus by the
letters' trigrams. A text gets the language whose codeword fits the
classifiers' answers best, each weighted by its logistic loss, so that a few
wrong or unsure answers do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from claimsieve.llm.words import LOWER, slices, utf8

#: Trigrams are hashed into so many cells.
CELLS = 1 << 16
#: A text of no known language.
UNKNOWN = "und"
_BYTES = np.arange(256)
#: ASCII letters in lower case and all bytes of other characters; the rest is a space.
_LETTERS = np.where((LOWER >= 0x61) & (LOWER <= 0x7A) | (_BYTES >= 0x80), LOWER, 0x20).astype(np.uint8)
SLICE_BYTES = 1 << 20


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The cells of all trigrams of letters and single spaces, and where each
    text's trigrams start (one more entry gives the end)."""
    data, bounds = utf8(texts)
    data = _LETTERS[data]
    kept = data != 0x20
    first = bounds[:-1][bounds[:-1] < len(data)]
    after_letter = np.append(False, kept[:-1])[: len(data)]
    after_letter[first] = False
    kept |= after_letter
    bounds = np.append(0, np.cumsum(kept))[bounds]
    data = data[kept].astype(np.uint32)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(16)
    inside = np.ones(len(data), bool)
    ends = bounds[1:][bounds[1:] > bounds[:-1]]
    inside[np.maximum(ends - 1, 0)] = inside[np.maximum(ends - 2, 0)] = False
    places = np.append(0, np.cumsum(inside))[bounds]
    return codes[inside[: len(codes)]].astype(np.int64), places


def codewords(languages: int) -> np.ndarray:
    """A row of signs for each language. Up to five languages get every way to
    part them in two; more get random signs, with the rows far apart."""
    if languages <= 5:
        ways = [(1, *rest) for rest in product((1, -1), repeat=max(0, languages - 1)) if -1 in rest]
        return np.array(ways, np.int64).reshape(len(ways), languages).T
    length = int(np.ceil(10 * np.log2(languages)))
    random = np.random.default_rng(0)
    tries = [random.choice([-1, 1], (languages, length)) for _ in range(50)]
    apart = lambda code: (code @ code.T - 2 * length * np.eye(languages)).max()
    best = min(tries, key=apart)
    # A sign that all languages share tells nothing.
    return best[:, np.abs(best.sum(0)) < languages]


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    #: For each sign and trigram, how much more likely it is with a plus (log).
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's best language (its number) and the share of every
        language in the decision."""
        cells, places = trigrams(texts)
        count = np.maximum(1, np.diff(places))
        answers = np.empty((len(texts), len(self.weights)))
        for sign, weights in enumerate(self.weights):
            sums = np.append(0, np.cumsum(weights[cells], dtype=np.float64))
            # Neighbouring trigrams say much the same, so evidence grows with the root.
            answers[:, sign] = (sums[places[1:]] - sums[places[:-1]]) / np.sqrt(count)
        loss = np.logaddexp(0, -answers[:, None, :] * self.code).sum(2)
        share = np.exp(loss.min(1, keepdims=True) - loss)
        return loss.argmin(1), share / share.sum(1, keepdims=True)


def train(documents: DataFrame, text: str = "text", language: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from every text whose language is given. Only the trigram counts of
    each language are collected, at most `CELLS` numbers for each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            cells, places = trigrams(batch.column("text"))
            known = batch.column("lang").dictionary_encode()
            names, own = known.dictionary, np.repeat(known.indices.to_numpy(), np.diff(places))
            found = np.bincount(own * CELLS + cells, minlength=1)
            keys = np.flatnonzero(found)
            yield pa.record_batch([names.take(pa.array(keys // CELLS)), pa.array(keys % CELLS), pa.array(found[keys])], ["lang", "cell", "n"])

    given = documents.select(F.col(text).alias("text"), F.col(language).cast("string").alias("lang")).dropna()
    found = given.mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    named = found["lang"].combine_chunks().dictionary_encode()
    languages = sorted(named.dictionary.to_pylist())
    counts = np.zeros((len(languages), CELLS))
    which = np.array([languages.index(name) for name in named.dictionary.to_pylist()], np.int64)
    counts[which[named.indices.to_numpy()], found["cell"].to_numpy()] = found["n"].to_numpy()
    share = (counts + smoothing) / (counts.sum(1, keepdims=True) + smoothing * CELLS)
    code = codewords(len(languages))
    # The mean over the languages with this sign, for every place of the codewords.
    mean = lambda sign: (code == sign).T.astype(float) @ share / (code == sign).sum(0)[:, None]
    weights = np.log(mean(1)) - np.log(mean(-1))
    return LanguageModel(languages, code, weights.astype(np.float32))


def identify(documents: DataFrame, model: LanguageModel, text: str = "text", clear: float = 0.9) -> DataFrame:
    """Add `lang_pred`, `score` (the language's share in the decision, 0 to 1) and
    `ambiguous`, where that share is below `clear`; columns of these names are
    replaced.

    A null text and one without a letter are `und` with score 0, as is every text
    where the model has met no language. Repeated rows get equal answers."""
    documents = documents.drop("lang_pred", "score", "ambiguous")
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())]
    names = pa.array(model.languages, pa.string())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SLICE_BYTES):
            best, share = model.predict(batch.column(text))
            score = share[np.arange(len(best)), best]
            for name, values in (("lang_pred", names.take(pa.array(best))), ("score", pa.array(score)), ("ambiguous", pa.array(score < clear))):
                batch = batch.append_column(name, values)
            yield batch

    if not model.languages:
        known = documents.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    else:
        known = documents.mapInArrow(add, StructType([*documents.schema.fields, *added]))
    spoken = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return known.select(
        *documents.columns, F.when(spoken, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(spoken, F.col("score")).otherwise(0.0).alias("score"), (~spoken | F.col("ambiguous")).alias("ambiguous"),
    )
