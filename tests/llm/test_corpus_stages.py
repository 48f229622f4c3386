"""Stages that remove documents, on rows with missing and repeated ids."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm import made_up


def test_removal_does_not_depend_on_ids(spark, tmp_path):
    r = random.Random(8)
    copied, passage, *other = [made_up.sentence(r, 40) for _ in range(5)]
    given = [(5, copied), (5, copied), (None, copied), (7, copied + " end"), (None, passage), (8, other[0]), (None, other[1]), (None, other[2])]
    docs = spark.createDataFrame(given, "doc_id long, text string").repartition(3)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    single = corpus_pipeline.keep_one_copy(spark, docs, str(tmp_path))
    assert {tuple(row) for row in single.collect()} == {given[0], *given[4:]} and single.count() == 5
    clean = corpus_pipeline.drop_contaminated(spark, single, str(tmp_path))
    assert {tuple(row) for row in clean.collect()} == {given[0], *given[5:]}


def test_names_go_also_from_documents_without_an_id(spark):
    # A made-up person.
    r = random.Random(9)
    about = [(i if i % 2 else None, f"{made_up.sentence(r, 12)} Zanelo j.doe@mail.example.org {made_up.sentence(r, 12)}", 0) for i in range(8)]
    other = [(100 + i, made_up.sentence(r, 60), 0) for i in range(60)]
    docs = spark.createDataFrame(about + other, "doc_id long, text string, n_chars long")
    clean = corpus_pipeline.remove_personal_data(spark, docs, "")
    assert clean.columns == docs.columns and clean.count() == 68
    assert not [row for row in clean.collect() if "Zanelo" in row.text or "@" in row.text or row.n_chars != len(row.text)]


def test_documents_are_not_copied_to_remove_personal_data(spark, tmp_path):
    r = random.Random(11)
    given = [(i, made_up.sentence(r, 20), 0) for i in range(20)]
    spark.createDataFrame(given, "doc_id long, text string, n_chars long").write.parquet(f"{tmp_path}/documents")
    docs = spark.read.parquet(f"{tmp_path}/documents")
    clean = corpus_pipeline.remove_personal_data(spark, docs, "")
    assert set(docs.inputFiles()) <= set(clean.inputFiles())
    assert {(row.doc_id, row.text) for row in clean.collect()} == {row[:2] for row in given}


def test_the_whole_run_packs_what_the_stages_keep(spark, tmp_path):
    r = random.Random(10)
    good = [made_up.sentence(r, 80) for _ in range(60)]
    junk = ["$$$ ### 123 !!! " * 20 + made_up.sentence(r, 3) for _ in range(60)]
    given = [(i, text) for i, text in enumerate([*good, *junk, good[3], good[4] + " end", good[5], None, ""])]
    passage = good[7]
    spark.createDataFrame(given, "doc_id long, text string").selectExpr("*", "length(text) as n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, int(i < 60), 0) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {row.doc_id for row in packed}
    assert {*range(60)} - {7} <= kept and not kept & {7, *range(60, 123)}
    room = {}
    for row in packed:
        room.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in room.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1024
