"""Prepare a text corpus for training in five stages.

Each stage takes (spark, docs, data_dir) and works on every document that the
stage before it kept. All but the last return documents with the columns they
were given; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm import decontaminate, ngram_join, packing, quality, sanitise
from claimsieve.llm.queries import END_ID, QUALITY_THRESHOLD, is_learnable, vocabulary
from claimsieve.scratch import Scratch
from claimsieve.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(docs, read_table(spark, data_dir, "labels").where(is_learnable()))
    return quality.score_documents(docs, model, score="_score").where(F.col("_score") >= QUALITY_THRESHOLD).select(docs.columns)


def number_rows(scratch: Scratch, docs: DataFrame) -> DataFrame:
    """Add `_number`, unique to each row. Ids can be missing or repeated. The rows
    are written because a second computation could number them differently."""
    return scratch.store(docs.withColumn("_number", F.monotonically_increasing_id()), "rows")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, which share four fifths of
    their five-word shingles: the one with the smallest id, or any if none has
    an id."""
    scratch = Scratch(spark, "copies")
    rows = number_rows(scratch, docs)
    groups = ngram_join.near_duplicate_components(rows, row="_number", words=5, similarity=0.8)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_number")).alias("first")
    kept = groups.join(rows.select("_number", "doc_id"), "_number").groupBy("component_id").agg(first).select("first._number")
    return rows.join(scratch.store(kept, "kept"), "_number", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    scratch = Scratch(spark, "contaminated")
    rows = number_rows(scratch, docs)
    found = decontaminate.find_contamination(rows, read_table(spark, data_dir, "benchmark"), row="_number")
    bad = scratch.store(found.where(decontaminate.is_contaminated()).select("_number"), "contaminated")
    return rows.join(bad, "_number", "left_anti").select(docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and words that give it away, in every text, also of
    documents without an id. What is replaced follows from the text alone, so a hash of
    it serves as the id, and no copy of the documents has to be written for numbers.
    Texts with the same hash share their words to replace; only a text's own occur in it."""
    clean = sanitise.sanitise(docs.withColumn("_hash", F.hash("text")), row="_hash").withColumn("text", F.col("sanitised"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack the documents into sequences of 1024 tokens."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), END_ID)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", remove_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each result written and read again."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, data_dir), f"stage-{number}")
        if number:
            scratch.drop(f"stage-{number - 1}")
    return docs
