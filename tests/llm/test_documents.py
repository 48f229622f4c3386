"""Decontamination, personal data, quality, near copies and shards against
plain Python versions."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsieve.llm import decontaminate, ngram_join, quality, sanitise, shards
from tests.llm import made_up


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_contaminated_words_are_those_of_phrase_occurrences(spark):
    texts = made_up.texts()
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t)) for t in texts]
    items = {1: " ".join(words[4][5:30]), 2: "two words", 3: texts[7], 4: "absent " + " ".join(words[4][8:19]), 5: None, 6: "", 7: "word"}
    benchmark = spark.createDataFrame([*items.items(), (None, texts[8])], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_contamination(made_up.documents(spark), benchmark).collect()}
    for doc, own in enumerate(words):
        hit, names = set(), set()
        for item, text in items.items():
            phrase = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
            for at in range(max(1, len(phrase) - 12) if phrase else 0):
                window = phrase[at : at + 13]
                for start in range(len(own) - len(window) + 1):
                    if own[start : start + len(window)] == window:
                        hit.update(range(start, start + len(window)))
                        names.add(item)
        row = found[doc]
        assert (row.n_words, row.n_hit, row.items) == (len(own), len(hit), sorted(names))
        assert set(row.items) <= set(row.near_items)


def test_proximity_finds_a_phrase_with_an_inserted_word(spark):
    documents = made_up.documents(spark, ["red green very blue white", "red green blue white", "white blue green red"])
    benchmark = spark.createDataFrame([(1, "red green blue white")], "item_id long, text string")
    rows = decontaminate.find_contamination(documents, benchmark, slop=1).orderBy("doc_id").collect()
    assert [(r.items, r.near_items) for r in rows] == [([], [1]), ([1], [1]), ([], [])]


def test_personal_data_and_revealing_names(spark):
    # Made-up people, addresses and numbers.
    r = random.Random(3)
    mail = "j.doe@mail.example.org"
    about = [f"{made_up.sentence(r, 12)} Zanelo {mail} {made_up.sentence(r, 12)}" for _ in range(6)]
    other = [made_up.sentence(r, 60) for _ in range(60)]
    text = "ip 10.0.0.256 and 10.0.0.25, card 4111 1111-1111 1111, call +49 (30) 1234567. no +1 2 😀 a@b.c"
    rows = sanitise.sanitise(made_up.documents(spark, [*about, *other, text, None, "zanelo was here"])).orderBy("doc_id").collect()
    for row in rows[:6]:
        assert "email" in [s.kind for s in row.spans] and "removed" in [s.kind for s in row.spans]
        assert mail not in row.sanitised and "Zanelo" not in row.sanitised
    assert all(not row.spans and row.sanitised == row.text for row in rows[6:66])
    assert [(s.kind, text[s.start : s.end]) for s in rows[66].spans] == [
        ("ip", "10.0.0.25"), ("card", "4111 1111-1111 1111"), ("phone", "+49 (30) 1234567"), ("email", "a@b.c")
    ]
    assert rows[67].sanitised is None and rows[68].sanitised == " was here"


def test_secrets_are_removed_where_something_is_set_to_them(spark):
    # Made-up keys.
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    found = [f'token = "{key}"', f"key:{key}", "x='AbC-123_456/789xyz'", "api_key=0123456789abcdefA end"]
    clean = [key, "a = " + "b" * 40, "n=1234567890123456789012", "see: https://a/b1/c2/d3/e4/f5", "k = short1"]
    rows = sanitise.sanitise(made_up.documents(spark, [*found, *clean])).orderBy("doc_id").collect()
    kinds = [[s.kind for s in row.spans if s.kind == "secret"] for row in rows]
    assert kinds == [["secret"]] * 4 + [[]] * 5
    assert rows[0].sanitised == 'token = "[SECRET]"' and rows[3].sanitised == "api_key=[SECRET] end"


def test_words_without_cells_of_their_own_are_kept_apart(spark):
    terms = spark.createDataFrame([(f"t{i}", 0.9) for i in range(50)], "term string, disclosure double")
    words = spark.createDataFrame([(i, f"t{i}") for i in range(3000)] + [(7, None)], "_row long, term string")
    assert sorted(r.term for r in sanitise.holding(words, terms).collect()) == sorted(f"t{i}" for i in range(50))


def test_names_far_from_an_address_and_short_ones_are_revealing(spark):
    # Made-up people and addresses.
    r = random.Random(9)
    about = [f"Qi Zanelo {made_up.sentence(r, 60)} q.z@mail.example.org" for _ in range(6)]
    copied = made_up.sentence(r, 60).split()
    copies = [" ".join([*copied[: 9 * n], f"changed{'x' * n}", *copied[9 * n :], "copy@mail.example.org"]) for n in range(6)]
    other = [made_up.sentence(r, 60) for _ in range(60)]
    rows = sanitise.sanitise(made_up.documents(spark, [*about, *copies, *other])).orderBy("doc_id").collect()
    assert all([s.kind for s in row.spans] == ["removed", "removed", "email"] for row in rows[:6])
    assert all([s.kind for s in row.spans] == ["email"] for row in rows[6:12])
    assert all(not row.spans for row in rows[12:])


def test_patterns_stand_very_long_runs(spark):
    long = ["1" * 200_000, "a." * 100_000, "x@" + "a." * 50_000 + "b", "+1" + " 2" * 100_000, "1." * 20_000]
    rows = sanitise.sanitise(made_up.documents(spark, long)).orderBy("doc_id").collect()
    assert [len(row.spans) for row in rows] == [0, 0, 1, 0, 5000]
    assert rows[4].spans[4999].end == 39_999


def test_quality_is_learned_on_held_out_documents(spark):
    r = random.Random(5)
    good = [made_up.sentence(r, 80) + "." for _ in range(300)]
    bad = [" | ".join(made_up.sentence(r, 40).split()) if i % 2 else (made_up.sentence(r, 1) + " ") * 60 for i in range(100)]
    documents = made_up.documents(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(400)] + [(None, 1), (9999, None)], "doc_id long, quality int")
    model = quality.train(documents, labels.where("doc_id is null or doc_id % 5 <> 0"))
    scored = quality.score_documents(documents, model).where("doc_id % 5 = 0 and doc_id < 400").collect()
    assert np.mean([(row.score >= 0.5) == (row.doc_id < 300) for row in scored]) > 0.95
    without = quality.train(documents, labels.limit(0))
    assert quality.score_documents(documents, without).where("score between 0 and 1").count() == 402


def components_by_hand(texts: list[str | None], n: int, percent: int) -> list[tuple[int, int]]:
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} if words else set())
    parent = list(range(len(sets)))

    def top(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                parent[max(top(a), top(b))] = min(top(a), top(b))
    return [(len(s), top(i)) for i, s in enumerate(sets)]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_copies_are_joined_exactly(spark, words, percent):
    r = random.Random(11)
    texts = made_up.texts()
    for length in (40, 150, 700):
        original = made_up.sentence(r, length).split()
        for _ in range(45):
            copy = list(original)
            for _ in range(r.randint(0, max(2, length // 40))):
                copy[r.randrange(length)] = made_up.sentence(r, 1) + "x"
            texts.append(" ".join(copy))
    found = ngram_join.near_duplicate_components(made_up.documents(spark, texts), words=words, similarity=percent / 100)
    assert [(row.n_shingles, row.component_id) for row in found.orderBy("doc_id").collect()] == components_by_hand(texts, words, percent)


def test_little_is_exchanged_at_once_to_find_near_duplicates(spark, monkeypatch):
    """Tokens are counted in parts, and signatures of one text alone get no sketch."""
    write, counted, alone = ngram_join.Scratch.store, [], []

    def store(scratch, df, name):
        table = write(scratch, df, name)
        if name == "counts":
            counted.append(table.count())
        if name == "index":
            alone.append(table.groupBy("signature").agg(F.countDistinct("id").alias("texts")).where("texts < 2").count())
        return table

    monkeypatch.setattr(ngram_join.Scratch, "store", store)
    ngram_join.near_duplicate_components(made_up.documents(spark))
    assert alone == [0]
    assert sum(counted) > 0 and max(counted) < sum(counted) / 2


def test_shards_are_of_equal_size_and_gapless(spark):
    texts = made_up.texts() * 4 + ["the same text again and again"] * 1500
    dealt = shards.shard_documents(made_up.documents(spark, texts), shards=4, keep=["doc_id"]).toPandas()
    assert sorted(dealt.doc_id) == list(range(len(texts)))
    for row in dealt.itertuples():
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in dealt.groupby("shard"))
    sizes = dealt.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() - sizes.min() <= 2 * dealt["size"].max()


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_odd_rows_and_empty_tables(spark, kind):
    documents = made_up.odd_documents(spark) if kind == "odd" else made_up.documents(spark).limit(0)
    n = documents.count()
    benchmark = spark.createDataFrame([(1, "two words")], "item_id long, text string")
    assert decontaminate.find_contamination(documents, benchmark).count() == n
    assert decontaminate.find_contamination(documents, benchmark.limit(0)).count() == n
    assert sanitise.sanitise(documents).count() == n
    assert ngram_join.near_duplicate_components(documents).count() == n
    dealt = shards.shard_documents(documents)
    assert dealt.count() == n and {"lang", "slot", "shard"} <= set(dealt.columns)
    assert dealt.where(F.col("slot").isNull()).count() == 0
