"""Find test passages in training documents with a positional inverted index.

The index is cut into segments of a few megabytes of text. Within a segment all
words are numbered through, with a gap between documents, and each term has the
sorted list of its positions. A phrase is looked up by starting from its rarest
term: every position, less the term's place in the phrase, is a possible start.
The lists of the other terms, rarest first and moved by their own places, cut
this down until only the phrase's occurrences are left. With `slop`, a term may
also stand up to so many words from its place, which gives proximity matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.words import ALPHANUMERIC, slices, split_words
from claimsieve.scratch import Scratch

#: Word positions left free between two documents of a segment.
GAP = 64
INDEX = "segment long, term string, positions array<int>, rows array<long>"


def build_index(
    documents: DataFrame, terms: frozenset[str] | None = None, row: str = "doc_id", text: str = "text",
    segment_bytes: int = 4 << 20,
) -> DataFrame:
    """One row per segment and term with the term's positions, and one with a
    null term that lists the segment's documents and where each starts (the
    last position, one longer than `rows`, ends the segment). Null texts have
    no words. With `terms`, other terms are counted but not stored."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, text, segment_bytes)):
            codes, words, bounds = split_words(batch.column(text), ALPHANUMERIC)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            positions = np.arange(len(codes)) + owner * GAP
            starts = bounds + np.arange(len(bounds)) * GAP
            names = words.to_pylist()
            stored = np.array([terms is None or w in terms for w in names], bool)
            kept = np.flatnonzero(stored[codes]) if len(codes) else np.zeros(0, np.int64)
            order = kept[np.argsort(codes[kept], kind="stable")]
            used, first = np.unique(codes[order], return_index=True)
            lists = np.concatenate([[0], first + len(starts), [len(order) + len(starts)]]).astype(np.int32)
            values = np.concatenate([starts, positions[order]]).astype(np.int32)
            yield pa.record_batch(
                [
                    pa.array(np.full(len(used) + 1, part + number)),
                    pa.array([None, *map(names.__getitem__, used.tolist())], pa.string()),
                    pa.ListArray.from_arrays(pa.array(lists if len(used) else lists[[0, -1]]), pa.array(values)),
                    pa.array([batch.column(row).to_pylist()] + [None] * len(used), pa.list_(pa.int64())),
                ],
                ["segment", "term", "positions", "rows"],
            )

    return documents.select(F.col(row).cast("long").alias(row), F.col(text)).mapInArrow(index, INDEX)


class Phrases:
    """Every run of `window` words of the items; an item of fewer words is one
    phrase. `terms` numbers the distinct words, -1 pads short phrases."""

    def __init__(self, ids: list, texts: pa.Array, window: int):
        codes, words, bounds = split_words(texts, ALPHANUMERIC)
        self.terms = {w: n for n, w in enumerate(words.to_pylist())}
        runs, self.items = [np.zeros((0, window), np.int64)], []
        for item, a, b in zip(ids, bounds, bounds[1:]):
            if item is None or a == b:
                continue
            own = np.append(codes[a:b], np.full(max(0, window - (b - a)), -1))
            runs.append(np.lib.stride_tricks.sliding_window_view(own, window).astype(np.int64))
            self.items += [item] * len(runs[-1])
        self.runs = np.concatenate(runs)
        self.lengths = np.count_nonzero(self.runs >= 0, axis=1)


def occurrences(phrases: Phrases, codes: np.ndarray, lists: list[np.ndarray], slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the phrases that occur and where, from the positions of the
    terms `codes` (ascending) in a segment."""
    counts = np.zeros(len(phrases.terms) + 1, np.int64)
    counts[codes] = list(map(len, lists))
    # The last count stands for padding, which comes after every term.
    counts[-1] = np.iinfo(np.int64).max
    alive = np.flatnonzero(counts[phrases.runs].min(axis=1, initial=1) > 0)
    postings = np.concatenate([np.zeros(0, np.int64), *[(c << 32) + p.astype(np.int64) for c, p in zip(codes.tolist(), lists)]])
    if not len(alive) or not len(postings):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(counts[phrases.runs[alive]], axis=1, kind="stable")
    firsts = np.searchsorted(postings, np.arange(len(phrases.terms)) << 32)
    rarest = phrases.runs[alive, order[:, 0]]
    each = counts[rarest]
    which = np.repeat(np.arange(len(alive)), each)
    within = np.arange(len(which)) - np.repeat(np.cumsum(each) - each, each)
    starts = (postings[firsts[rarest[which]] + within] & 0xFFFFFFFF) - order[which, 0]
    for step in range(1, phrases.runs.shape[1]):
        place = order[which, step]
        term = phrases.runs[alive[which], place]
        wanted = (term << 32) + starts + place
        near = np.searchsorted(postings, wanted - slop)
        hit = (near < len(postings)) & (postings[np.minimum(near, len(postings) - 1)] <= wanted + slop)
        left = hit | (term < 0)
        which, starts = which[left], starts[left]
    return alive[which], starts


def search(index: DataFrame, blocks: list, row: str, slop: int) -> DataFrame:
    """Look all phrases up in every segment. Returns per document `row`,
    n_words, n_hit (words inside an exact occurrence), items (ids of the items
    with an exact occurrence) and near_items (ones with a proximity match)."""

    def look_up(segment: pa.Table) -> pa.Table:
        terms = segment["term"].to_pylist()
        directory = terms.index(None)
        rows = segment["rows"][directory].as_py()
        starts = np.array(segment["positions"][directory].as_py())
        hit = np.zeros(starts[-1] + 1, np.int64)
        found: list[set] = [set() for _ in range(2 * len(rows))]
        for block in blocks:
            phrases = block.value
            own = sorted((phrases.terms[t], at) for at, t in enumerate(terms) if t in phrases.terms)
            lists = [segment["positions"][at].values.to_numpy() for _, at in own]
            codes = np.array([code for code, _ in own], np.int64)
            for near in (0, 1):
                which, begin = occurrences(phrases, codes, lists, near * slop)
                document = np.searchsorted(starts, np.maximum(begin, 0), side="right") - 1
                for pair in np.unique(document * len(phrases.items) + which).tolist() if len(which) else ():
                    found[2 * (pair // len(phrases.items)) + near].add(phrases.items[pair % len(phrases.items)])
                if not near:
                    np.add.at(hit, begin, 1)
                    np.add.at(hit, begin + phrases.lengths[which], -1)
        covered = np.append(0, np.cumsum(np.cumsum(hit) > 0))
        return pa.table({
            row: pa.array(rows, pa.int64()), "n_words": np.diff(starts) - GAP, "n_hit": covered[starts[1:]] - covered[starts[:-1]],
            "items": pa.array([sorted(f) for f in found[::2]], pa.list_(pa.int64())),
            "near_items": pa.array([sorted(f) for f in found[1::2]], pa.list_(pa.int64())),
        })

    return index.groupBy("segment").applyInArrow(
        look_up, f"`{row}` long, n_words long, n_hit long, items array<long>, near_items array<long>"
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 2, row: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", block_words: int = 2_000_000,
) -> DataFrame:
    """`search` over whole documents for every window of every item. The items
    are taken in blocks of about `block_words` words, which bounds what a task
    holds. Items without an id or without words take no part."""
    spark = documents.sparkSession
    items = benchmark.select(F.col(item).cast("long").alias("item"), F.col(item_text).alias("text"))
    words = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = max(1, math.ceil(words / 5 / block_words))
    blocks, terms = [], set()
    for number in range(count):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == number).toArrow()
        phrases = Phrases(rows["item"].to_pylist(), rows["text"].combine_chunks(), window)
        blocks.append(spark.sparkContext.broadcast(phrases))
        terms |= phrases.terms.keys()
    # A benchmark of many blocks has most words of the language.
    index = build_index(documents, frozenset(terms) if count == 1 else None, row, text)
    return search(Scratch(spark, "index").store(index, "index"), blocks, row, slop)


def is_contaminated():
    """Whether at least a twentieth of a document's words lie in test passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
