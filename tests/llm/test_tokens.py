"""Packing, token files and token counts against the tokenizers library."""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimsieve.llm import packing, token_counts, token_files
from tests.llm import made_up

END = 2


def vocabulary(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def expected(path: str, text: str | None) -> np.ndarray:
    ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, END], "<u4")


@pytest.mark.parametrize("group_rows", [3, 50_000])
def test_packing_keeps_every_token_once(spark, group_rows):
    path, length = vocabulary("byte_bpe_50k.json"), 64
    packed = packing.pack_documents(made_up.documents(spark), path, END, length, group_rows=group_rows).toPandas()
    assert sorted(packed.length.groupby(packed.doc_id).sum()) == sorted(len(expected(path, t)) for t in made_up.texts())
    for doc, text in enumerate(made_up.texts()):
        ids = expected(path, text)
        pieces = packed[packed.doc_id == doc].sort_values("piece")
        assert (pieces.length[1:] == length).all()
        for piece in pieces.itertuples():
            assert zlib.crc32(ids[piece.start : piece.start + piece.length].tobytes()) == piece.ids_crc32
    for _, bin_ in packed.sort_values("offset").groupby("sequence_id"):
        assert list(bin_.offset) == [0, *bin_.length.cumsum()[:-1]] and bin_.length.sum() <= length
    least = packed.length.sum() / length
    assert packed.sequence_id.nunique() <= least * 1.05 + 1


def test_items_of_one_size_do_not_pile_up_in_the_last_round(spark):
    rows = [(i, 0, 0, 600, 0) for i in range(500)] + [(i, 0, 0, 400, 0) for i in range(500, 560)]
    packed = packing.pack(spark, spark.createDataFrame(rows, packing.PIECES), 1024, group_rows=40, fan_in=3).toPandas()
    assert len(packed) == 560 and packed.groupby("sequence_id").length.sum().max() <= 1024
    assert packed.sequence_id.nunique() <= 515


def test_token_files_give_back_every_document(spark, tmp_path):
    path = vocabulary("word_bpe_49k.json")
    folder = f"{tmp_path}/{uuid.uuid4().hex}"
    files = token_files.write_token_files(made_up.documents(spark), folder, path, END, length=128)
    read = token_files.read_token_files(files).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(read, made_up.texts(), strict=True):
        ids = expected(path, text)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_transducer_counts_like_the_library(spark):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    # Made up to hold contractions, special strings, spaces and case rules.
    odd = ["'s 'someone !'s it's I'LL 've'll '", "x<|endoftext|>y <|STARTOFTEXT|>", "ΑΣ Σ. İstanbul", "a　b\x1cc  d", "12③ ½x", "é ́x"]
    given = made_up.texts() + odd
    counted = token_counts.count_tokens(made_up.documents(spark, given), path, limit=100).orderBy("doc_id").collect()
    for row, text in zip(counted, given, strict=True):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((text or "").encode()), n, n > 100)


def test_odd_rows_and_empty_tables(spark, tmp_path):
    odd, empty = made_up.odd_documents(spark), made_up.documents(spark).limit(0)
    words, bytes_ = vocabulary("word_bpe_49k.json"), vocabulary("byte_bpe_50k.json")
    n = odd.count()
    assert token_counts.count_tokens(odd, words, 10).count() == n
    assert packing.pack_documents(odd, bytes_, END).where("piece = 0").count() == n
    assert token_files.read_token_files(token_files.write_token_files(odd, f"{tmp_path}/odd", words, END)).count() == n
    assert token_counts.count_tokens(empty, words, 10).count() == 0
    assert packing.pack_documents(empty, bytes_, END).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(empty, f"{tmp_path}/empty", words, END)).count() == 0
