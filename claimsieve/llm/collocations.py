"""Phrases whose words stand together more often than apart.

Phrases are counted level by level. A phrase of n words can only be frequent if
the n - 1 words before its last and after its first are, so the frequent phrases
of the level below go to every task as a trie. There all positions of the texts
walk it at once; where two neighbouring positions both end in a phrase, the n
words are a candidate, and its occurrences are counted on the spot. The sums of
all tasks are exact counts, of which the frequent ones make the next trie.

Listing the candidates ahead would take every pair of a frequent word's
neighbours, so only those that occur are made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.llm.tries import PhraseTrie
from claimsieve.llm.words import LOWER, slices, strings, utf8
from claimsieve.scratch import Scratch

_BYTES = np.arange(256)
#: These part a text into pieces that no phrase crosses: . , ; : ! ? and line ends.
_ENDS = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_WORD = ~_ENDS & (_BYTES != 0x20) & (_BYTES != 0x09)
SLICE_BYTES = 1 << 20
COUNTS = "language string, phrase string, n long"


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Lower-cased words as codes into the distinct ones, the piece and the text
    of each."""
    data, bounds = utf8(texts)
    data = LOWER[data]
    inside = _WORD[data]
    first = bounds[:-1][bounds[:-1] < len(data)]
    begins = inside & ~np.append(False, inside[:-1])[: len(data)]
    begins[first] = inside[first]
    cuts = _ENDS[data].astype(np.int64)
    cuts[first] += 1
    at = np.flatnonzero(begins)
    words = strings(data[inside], np.flatnonzero(begins[inside])).dictionary_encode()
    return words.indices.to_numpy(), words.dictionary, np.cumsum(cuts)[at], np.searchsorted(bounds, at, side="right") - 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each language's words, and all of its occurrences with the phrase null."""
    for batch in slices(batches, "text", SLICE_BYTES):
        codes, words, _, owner = _words(batch.column("text"))
        known = batch.column("language").dictionary_encode()
        own = known.indices.to_numpy()[owner].astype(np.int64)
        keys, counts = np.unique(own * len(words) + codes, return_counts=True)
        names = lambda which: known.dictionary.take(pa.array(which))
        yield pa.record_batch([names(keys // max(1, len(words))), words.take(pa.array(keys % max(1, len(words)))).cast(pa.string()), pa.array(counts)], ["language", "phrase", "n"])
        total = np.bincount(own, minlength=len(known.dictionary))
        yield pa.record_batch([known.dictionary, pa.nulls(len(total), pa.string()), pa.array(total)], ["language", "phrase", "n"])


class _Level:
    """The frequent phrases of one length, as a task needs them."""

    def __init__(self, phrases: pa.Table, length: int, whole: bool):
        self.length, self.whole = length, whole
        self.phrases = phrases["phrase"].combine_chunks()
        named = phrases["language"].combine_chunks().dictionary_encode()
        split = pc.split_pattern(self.phrases, " ").flatten().dictionary_encode()
        self.languages, self.words = named.dictionary, split.dictionary
        rows = np.column_stack([named.indices.to_numpy(), split.indices.to_numpy().reshape(-1, length)])
        self.trie = PhraseTrie(rows.astype(np.int64))

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count what stands one word beyond the known phrases."""
        for batch in slices(batches, "text", SLICE_BYTES):
            codes, words, piece, owner = _words(batch.column("text"))
            number = lambda values, among: pc.fill_null(pc.index_in(values, value_set=among), -1).to_numpy()
            language = number(batch.column("language"), self.languages)[owner]
            known = number(words.cast(pa.string()), self.words)[codes].astype(np.int64)
            count = len(codes) - self.length
            if count <= 0:
                continue
            states = self.trie.advance(None, language)
            for ahead in range(self.length):
                states = self.trie.advance(states, np.append(known[ahead:], np.full(ahead, -1)))
            found = (states[:count] >= 0) & (piece[:count] == piece[self.length :])
            if self.whole:
                found &= states[1 : count + 1] >= 0
            at = np.flatnonzero(found)
            candidates, which = np.unique(states[at] * len(words) + codes[at + self.length], return_inverse=True)
            phrase = pa.array(self.trie.phrase[candidates // max(1, len(words))])
            last = words.take(pa.array(candidates % max(1, len(words)))).cast(pa.string())
            first_at = np.zeros(len(candidates), np.int64)
            first_at[which] = at
            yield pa.record_batch([
                self.languages.take(pa.array(language[first_at])), pc.binary_join_element_wise(self.phrases.take(phrase), last, " "),
                pa.array(np.bincount(which, minlength=len(candidates))),
            ], ["language", "phrase", "n"])


def frequent_phrases(
    documents: DataFrame, longest: int = 4, least: int = 30, text: str = "text", language: str = "lang", trie_phrases: int = 2_000_000
) -> DataFrame:
    """Every phrase of up to `longest` words with at least `least` occurrences:
    language, phrase (space-joined), n and words. The row with a null phrase and
    0 words counts all words of the language.

    A trie holds about `trie_phrases` phrases, which bounds what the driver and
    the tasks keep in memory. More phrases are dealt to several tries by their
    first word, each with a scan of its own."""
    spark = documents.sparkSession
    scratch = Scratch(spark, "phrases")
    given = documents.select(
        F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("language")
    )

    def frequent(counted: DataFrame, words: int) -> DataFrame:
        sums = counted.groupBy("language", "phrase").agg(F.sum("n").alias("n"))
        return scratch.store(sums.where(F.col("phrase").isNull() | (F.col("n") >= least)), f"words-{words}")

    level = frequent(given.mapInArrow(_count_words, COUNTS), 1)
    found = level.withColumn("words", F.when(F.col("phrase").isNull(), 0).otherwise(1))
    for length in range(1, longest):
        level = level.where(F.col("phrase").isNotNull())
        tries = -(-level.count() // trie_phrases)
        deal = F.pmod(F.xxhash64(F.substring_index("phrase", " ", 1)), F.lit(max(1, tries)))
        counted = spark.createDataFrame([], COUNTS)
        for part in range(tries):
            own = spark.sparkContext.broadcast(_Level(level.where(deal == part).select("language", "phrase").toArrow(), length, tries == 1))
            counted = counted.unionAll(given.mapInArrow(lambda batches, own=own: own.value.extend(batches), COUNTS))
        level = frequent(counted, length + 1)
        found = found.unionAll(level.withColumn("words", F.lit(length + 1)))
    return found


def _part(phrase: Column, start: Column, words: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, words), " ")


def collocations(
    documents: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, text: str = "text", language: str = "lang",
    trie_phrases: int = 2_000_000,
) -> DataFrame:
    """The `top` phrases of each language whose parts occur together most.

    A phrase is cut in two after each of its words; with `a` occurrences of the
    whole, `l` and `r` of the parts, a cut's score is 2,000,000 a / (l + r),
    rounded down, and the lowest cut counts (the first of equal ones). A phrase is
    left out if a longer one that contains it has at least four fifths of its
    occurrences. Ties go to more occurrences, then to the phrase that sorts first.

    Null texts are empty and a null language is `und`; every repeated row counts.
    Returns language, rank, phrase, a, l, r, n (all words of the language), score.
    """
    scratch = Scratch(documents.sparkSession, "collocations")
    counts = scratch.store(frequent_phrases(documents, longest, least, text, language, trie_phrases), "counts")
    known = counts.where("words > 0")
    wide = lambda column: F.col(column).cast("decimal(19,0)")
    phrases = known.where("words > 1").select("language", "phrase", "words", F.col("n").alias("a"))
    count_of = lambda name, part: known.select("language", F.col("phrase").alias(part), F.col("n").alias(name))
    cuts = (
        phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .withColumn("first", _part(F.col("phrase"), F.lit(1), F.col("k")))
        .withColumn("rest", _part(F.col("phrase"), F.col("k") + 1, F.col("words")))
        .join(count_of("l", "first"), ["language", "first"]).join(count_of("r", "rest"), ["language", "rest"])
        .withColumn("score", F.expr("(2000000BD * cast(a as decimal(19,0))) div (cast(l as decimal(19,0)) + r)"))
    )
    scored = cuts.groupBy("language", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    longer = (
        phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
        .groupBy("language", _part(F.col("phrase"), F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("inside"))
    )
    alone = scored.join(longer, ["language", "phrase"], "left").where(
        F.col("inside").isNull() | (F.lit(100) * wide("inside") < F.lit(80) * wide("a"))
    )
    best = Window.partitionBy("language").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    # A row for each language.
    totals = counts.where("words = 0").select("language", F.col("n").alias("total"))
    return ranked.join(totals, "language").select(
        F.col("language"), "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )
