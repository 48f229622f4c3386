"""Small made-up documents with the odd rows that real tables have."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, n_chars long, id string, n string, score string, spans string, shard string, size string, slot string, row string, length string"
SYLLABLES = "ka lo mi ren sta tor ul ve wex yo zan é".split()


def sentence(random_: random.Random, words: int) -> str:
    return " ".join("".join(random_.choices(SYLLABLES, k=random_.randint(1, 4))) for _ in range(words))


def texts() -> list[str | None]:
    """Ordinary texts, near and exact copies, and null, empty, blank, very long
    and unbroken ones."""
    r = random.Random(7)
    plain = [sentence(r, r.randint(20, 300)) for _ in range(40)]
    near = [plain[0] + " " + sentence(r, 2), plain[1].replace(" ", "  ").upper(), plain[2] + " end", "one two three " + plain[2]]
    odd = [None, "", "  \n ", "word", "two words", "a" * 3000, "!?" * 200, "Ünï ÇÖDÉ 漢字 😀. It's 'tis 12.5", sentence(r, 9000), plain[3], plain[3]]
    return plain + near + odd


def documents(spark: SparkSession, given: list[str | None] | None = None) -> DataFrame:
    """The texts with ids from 0, one row repeated, and columns whose names
    operators use themselves."""
    given = texts() if given is None else given
    rows = [(i, t, "xx", len(t or ""), *["kept"] * 9) for i, t in enumerate(given)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null ids, repeated rows and repeated ids besides the odd texts."""
    rows = documents(spark)
    null = rows.limit(2).selectExpr("cast(null as long) as doc_id", *[f"`{c}`" for c in rows.columns[1:]])
    return rows.unionByName(null).unionByName(rows.where("doc_id in (5, 43)"))
