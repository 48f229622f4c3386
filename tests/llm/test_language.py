"""Predicted languages on held-out and odd texts."""

from __future__ import annotations

import random

import numpy as np

from claimsieve.llm import language
from tests.llm import made_up

#: Made-up languages: each has syllables of its own besides common ones.
OWN = {"aa": "schi gen ung", "bb": "eaux qui oir", "cc": "cion ado que", "dd": "ing th wh", "ee": "szcz rzy ów", "ff": "ää yö kk"}


def speech(r: random.Random, name: str, words: int) -> str:
    syllables = (OWN[name] + " la to mi re").split()
    return " ".join("".join(r.choices(syllables, k=r.randint(2, 4))) for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    r = random.Random(3)
    for names in (["aa"], ["aa", "bb"], ["aa", "bb", "cc", "dd"], list(OWN)):
        rows = [(i, speech(r, name, r.randint(8, 60)), name) for i in range(60) for name in names]
        table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        model = language.train(table.where("doc_id % 4 != 2"))
        found = language.identify(table.where("doc_id % 4 = 2"), model).collect()
        assert np.mean([row.lang == row.lang_pred for row in found]) >= 0.97, names
        assert all(0 <= row.score <= 1 for row in found)


def test_codewords_differ_in_many_places():
    for languages in range(2, 40):
        code = language.codewords(languages)
        apart = (code[:, None] != code[None]).sum(2) + 99 * np.eye(languages, dtype=int)
        assert apart.min() >= (1 if languages == 2 else 2)
        assert (np.abs(code.sum(0)) < languages).all()


def test_a_mixed_text_is_ambiguous_and_neighbours_do_not_matter(spark):
    r = random.Random(4)
    rows = [(i, speech(r, name, 50), name) for i in range(40) for name in ("aa", "bb", "cc")]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    given = [speech(r, "aa", 30), "x", "12 " + speech(r, "cc", 30), "la to mi re"]
    table = made_up.documents(spark, given)
    together = {row.doc_id: (row.lang_pred, row.score) for row in language.identify(table.coalesce(1), model).collect()}
    apart = {row.doc_id: (row.lang_pred, row.score) for row in language.identify(table.repartition(8), model).collect()}
    assert together == apart and together[0][0] == "aa" and together[2][0] == "cc"
    assert language.identify(table, model).where("doc_id = 3").first().ambiguous


def test_odd_texts_and_tables(spark):
    table = made_up.odd_documents(spark)
    model = language.train(table)
    found = language.identify(table, model)
    assert found.columns == [c for c in table.columns if c != "score"] + ["lang_pred", "score", "ambiguous"]
    rows = found.collect()
    assert len(rows) == table.count()
    for row in rows:
        spoken = any(c.isalpha() for c in row.text or "")
        assert row.lang_pred == ("xx" if spoken else "und") and (spoken or row.score == 0)
    unlabelled = language.train(table.where("false"))
    assert {row.lang_pred for row in language.identify(table, unlabelled).collect()} == {"und"}
    assert language.identify(table.where("false"), model).count() == 0
