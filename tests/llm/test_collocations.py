"""Phrases and their scores against counts made without a trie."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from claimsieve.llm.collocations import collocations
from claimsieve.llm.tries import PhraseTrie

SCHEMA = "text string, lang string, phrase string, n string, rank string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows: list[tuple], longest: int, least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(zip(*[words[i:] for i in range(n)]))
    out = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in phrases.items():
            for n in range(2, len(p)):
                for part in zip(*[p[i:] for i in range(n)]):
                    inside[part] = max(inside[part], a)
        scored = []
        for p, a in phrases.items():
            if 100 * inside[p] < 80 * a:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_texts(r: np.random.Generator) -> list[tuple]:
    words = "the of a Déjà vu new york city x y 漢字 - q1".split(" ")
    text = lambda: "".join(w + s for w, s in zip(r.choice(words, 60), r.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","], 60)))
    rows = [(text(), str(lang), "", "", "") for lang in r.choice(["en", "fr", "de"], 60)]
    odd = [None, "", " .. \n", "the", "A a a a a a a a", "new york " * 500]
    return rows + rows[:3] + [(t, lang, "", "", "") for t in odd for lang in ("en", None)]


@pytest.mark.parametrize("trie_phrases", [1000, 7])
def test_phrases_equal_plain_counts(spark, trie_phrases):
    rows = made_texts(np.random.default_rng(2))
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least=5, top=40, trie_phrases=trie_phrases).collect()
    assert sorted(map(tuple, found)) == plain(rows, 4, 5, 40)
    assert len(found) > 50


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_trie_finds_its_phrases_and_no_others():
    r = np.random.default_rng(0)
    for size, words, length in ((0, 5, 2), (1, 5, 3), (60, 4, 3), (30_000, 70_000, 3)):
        draw = lambda n: np.minimum((r.pareto(0.8, (n, length)) * 20).astype(np.int64), words - 1)
        phrases = r.permutation(np.unique(draw(size), axis=0))
        trie, asked, states = PhraseTrie(phrases), np.vstack([phrases, draw(size + 3)]), None
        for column in asked.T:
            states = trie.advance(states, column)
        number = {tuple(p): i for i, p in enumerate(phrases.tolist())}
        assert np.where(states >= 0, trie.phrase[states], -1).tolist() == [number.get(tuple(p), -1) for p in asked.tolist()]
