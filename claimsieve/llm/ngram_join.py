"""Join documents whose sets of word n-grams are nearly equal.

Texts with the same set are one class. Two classes whose sets are as similar
(by Jaccard) as asked for must share tokens among the rarest few of each, so
only a prefix of every set, rarest tokens first, is indexed. A rare token is
indexed by itself. Frequent ones, which would fill large buckets, are indexed in
pairs: the prefix is longer by one token for each group that the pairs are made
in, and two similar sets then share either a rare token or two frequent ones of
the same group.

Tokens are counted on a fixed share of all hash values, which is more than a
prefix takes; the rest come later in the order. They are counted in parts, one
after another, so that only a part of them is exchanged at a time. Signatures
that occur in one text alone are dropped before sketches are added to the others.

Members of a bucket are first compared with the one that has the fewest tokens of
its own, which joins most copies of one original. Only pairs that are then still in
different components are compared with each other. A 512-bit parity sketch, whose
distance never exceeds that of the sets, rules out most others before the sets
themselves are read again to verify a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.words import NOT_SPACE, hashes, slices, split_words
from claimsieve.operators.components import connected_components
from claimsieve.scratch import Scratch

#: Documents with a token up to which it is indexed by itself.
RARE = 16
SKETCH = [f"s{n}" for n in range(8)]
#: The parts that tokens are counted in.
PARTS = [f"part{n}" for n in range(4)]
FILED = f"id long, n long, digest binary, {', '.join(f'{s} long' for s in SKETCH)}, n_low long, {', '.join(f'{p} array<long>' for p in PARTS)}"


class Likeness:
    """What a least similarity of `same` / `of` means for two sets."""

    def __init__(self, similarity: float):
        if not 0.5 <= similarity < 1:
            raise ValueError(f"similarity must be from 0.5 to below 1, not {similarity}")
        share = Fraction(str(similarity)).limit_denominator(1_000_000)
        self.same, self.of = share.numerator, share.denominator
        self.other = self.of - self.same
        #: Tokens are 63-bit hashes; the counted ones lie below this.
        self.counted = min((4 * self.other << 62) // self.of, (1 << 63) - 1)

    def pair_groups(self, size_class: int) -> int:
        """Groups that frequent tokens are paired in, for sets of 2^class tokens on."""
        return max(1, (self.other << size_class) // (8 * self.of))

    def prefix_length(self, n: int) -> int:
        return n * self.other // self.of + self.pair_groups(n.bit_length()) + 1

    def may_link(self, a: str, b: str) -> Column:
        """Whether sizes and sketches allow the similarity s: the sets then
        differ in at most (1 - s) / (1 + s) of their sizes' sum."""
        total = F.col(f"{a}.n") + F.col(f"{b}.n")
        apart = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH), F.lit(0))
        sizes = F.greatest(f"{a}.n", f"{b}.n") * self.same <= F.least(f"{a}.n", f"{b}.n") * self.of
        return sizes & (apart.cast("long") * (self.of + self.same) <= total * self.other)


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's n-grams of words; a text of
    fewer words has one for all of them, one without words has none."""
    codes, words, bounds = split_words(texts, NOT_SPACE)
    values = np.append(hashes(words)[codes] if len(codes) else np.zeros(0, np.uint64), np.zeros(n, np.uint64))
    mixed = np.zeros(len(codes), np.uint64)
    for k in range(n):
        mixed = (mixed ^ values[k : len(codes) + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed = (mixed >> np.uint64(1)).astype(np.int64)
    short = lambda a, b: np.array([xxhash.xxh3_64_intdigest(values[a:b].tobytes()) >> 1][: b - a], np.int64)
    return [np.unique(mixed[a : b - n + 1]) if b - a >= n else short(a, b) for a, b in zip(bounds, bounds[1:])]


def file_sets(documents: DataFrame, row: str, text: str, words: int, like: Likeness) -> DataFrame:
    """Per document the size of its set, a digest, the sketch and, in parts, the
    `n_low` tokens that its prefix is picked from."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 2 << 20):
            sets = ngram_sets(batch.column(text), words)
            low = [s[: max(np.searchsorted(s, like.counted), like.prefix_length(len(s)))] for s in sets]
            bits = np.array([np.bincount(s & 511, minlength=512) & 1 for s in sets], np.uint8)
            sketch = np.packbits(bits, axis=1).view(np.int64)
            yield pa.record_batch(
                [
                    batch.column(row), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets]), *[pa.array(sketch[:, k].copy()) for k in range(8)],
                    pa.array([len(s) for s in low], pa.int64()),
                    *[pa.array([s[s % len(PARTS) == k] for s in low], pa.list_(pa.int64())) for k in range(len(PARTS))],
                ],
                ["id", "n", "digest", *SKETCH, "n_low", *PARTS],
            )

    return documents.select(F.col(row).cast("long").alias(row), F.col(text)).mapInArrow(file, FILED)


def shared_tokens(filed: DataFrame, scratch: Scratch) -> DataFrame:
    """The tokens of each document that others have too, and in how many they are."""
    for part in PARTS:
        tokens = filed.select("id", "n", "n_low", F.explode(part).alias("token"))
        counts = scratch.store(tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1"), "counts")
        found = scratch.store(tokens.join(counts, "token"), f"shared-{part}")
        shared = found if part == PARTS[0] else shared.unionByName(found)
        scratch.drop("counts")
    return shared


def signatures(shared: DataFrame, like: Likeness) -> DataFrame:
    """The index: for each document the signatures of its prefix, with `own`,
    how many tokens it shares with no other document."""
    size_class = F.length(F.bin("n"))
    groups = lambda c: F.greatest(F.lit(1).cast("long"), F.floor(F.pow(F.lit(2.0), c) * like.other / (8 * like.of)))
    prefixes = (
        shared.groupBy("id", "n", "n_low").agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("all"))
        .withColumn("own", F.col("n_low") - F.size("all"))
        .withColumn("slots", (F.floor(F.col("n") * like.other / like.of) + groups(size_class) + 1 - F.col("own")).cast("int"))
        .where("slots > 0")
        .select("id", "n", "own", F.slice("all", 1, F.col("slots")).alias("prefix"))
    )
    frequent = F.array_sort(F.transform(F.filter("prefix", lambda t: t.df > RARE), lambda t: t.token))

    def pairs(c: Column) -> Column:
        """Hashes of all pairs in a group. The larger set of a pair of documents
        decides on the size class, so the smaller one files under both."""
        alike = lambda t, u: (u > t) & (F.pmod(u, groups(c)) == F.pmod(t, groups(c)))
        return F.flatten(F.transform("frequent", lambda t: F.transform(
            F.filter("frequent", lambda u: alike(t, u)), lambda u: F.xxhash64(c, t, u)
        )))

    own_class = size_class - 1
    reaches = F.col("n") * like.of >= F.pow(F.lit(2.0), size_class) * like.same
    rare = F.transform(F.filter("prefix", lambda t: t.df <= RARE), lambda t: t.token)
    both = F.concat(pairs(own_class), F.when(reaches, pairs(size_class)).otherwise(F.array().cast("array<long>")))
    return prefixes.withColumn("frequent", frequent).select("id", "own", F.explode(F.concat(rare, both)).alias("signature"))


def verify(
    documents: DataFrame, pairs: DataFrame, scratch: Scratch, name: str, row: str, text: str, words: int, like: Likeness
) -> DataFrame:
    """Those of the pairs `a`, `b` whose whole sets are similar enough."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 2 << 20):
            yield pa.record_batch([batch.column(row), pa.array(ngram_sets(batch.column(text), words), pa.list_(pa.int64()))], ["id", "tokens"])

    ids = scratch.store(pairs.select(F.explode(F.array("a", "b")).alias(row)).distinct(), f"ids-{name}")
    known = documents.select(F.col(row).cast("long").alias(row), F.col(text)).join(ids, row, "left_semi")
    sets = scratch.store(known.mapInArrow(read, "id long, tokens array<long>"), f"sets-{name}")
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y")).cast("long")
    links = both.where(like.of * common >= like.same * (F.size("x") + F.size("y") - common)).select("a", "b")
    links = scratch.store(links, f"links-{name}")
    scratch.drop(f"ids-{name}", f"sets-{name}")
    return links


def near_duplicate_components(
    documents: DataFrame, row: str = "doc_id", text: str = "text", words: int = 3, similarity: float = 0.9
) -> DataFrame:
    """Return per document `row`, n_shingles (its distinct shingles of `words`
    words) and component_id, the smallest id that links lead to, its own
    included. Documents are linked whose shingles have a Jaccard similarity of
    `similarity` (0.5 to below 1) or more.

    Documents without words link with nothing. Rows without an id are nobody's
    partner and have no component.
    """
    like = Likeness(similarity)
    scratch = Scratch(documents.sparkSession, "ngram-join")
    filed = scratch.store(file_sets(documents, row, text, words, like), "filed")
    classes = scratch.store(filed.where("n > 0").groupBy("digest").agg(F.min("id").alias("first")), "classes")
    sizes = scratch.store(filed.select("id", "n", "digest"), "sizes")
    firsts = classes.select(F.col("first").alias("id"))
    members = scratch.store(filed.select("id", "n", *SKETCH).join(firsts, "id", "left_semi").dropDuplicates(["id"]), "members")
    shared = shared_tokens(filed.where("n > 0 and id is not null"), scratch)
    scratch.drop("filed")
    signed = scratch.store(signatures(shared.join(firsts, "id", "left_semi"), like), "signed")
    scratch.drop(*[f"shared-{part}" for part in PARTS])
    met = signed.groupBy("signature").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    index = scratch.store(signed.join(met, "signature", "left_semi").distinct().join(members, "id"), "index")
    scratch.drop("signed", "members")

    centre = index.groupBy("signature").agg(F.min(F.struct("own", "id", "n", *SKETCH)).alias("c"), F.count("*").alias("size"))
    near = index.alias("m").join(centre.where("size > 1").select("signature", "c.*").alias("c"), "signature")
    first = scratch.store(near.where((F.col("m.id") != F.col("c.id")) & like.may_link("m", "c")).select(
        F.greatest("m.id", "c.id").alias("a"), F.least("m.id", "c.id").alias("b")
    ).distinct(), "first")
    links = verify(documents, first, scratch, "centre", row, text, words, like)

    joined = connected_components(links)
    placed = index.join(joined, index.id == joined.node, "left").drop("node").withColumn("component", F.coalesce("component", "id"))
    split = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = scratch.store(placed.join(split, "signature", "left_semi"), "open")
    left, right = open_.alias("l"), open_.toDF(*open_.columns).alias("r")
    apart = (F.col("l.id") > F.col("r.id")) & (F.col("l.component") != F.col("r.component")) & like.may_link("l", "r")
    rest = left.join(right, (F.col("l.signature") == F.col("r.signature")) & apart).select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))
    untried = scratch.store(rest.distinct().join(first, ["a", "b"], "left_anti"), "untried")
    more = verify(documents, untried, scratch, "rest", row, text, words, like)

    components = connected_components(links.unionByName(more))
    scratch.drop("index", "first", "open", "untried")
    return (
        sizes.join(classes, "digest", "left")
        .join(components, F.col("first") == F.col("node"), "left")
        .select(F.col("id").alias(row), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")).alias("component_id"))
    )
