"""The operators of this package applied to the tables of a data folder.

Every function takes the session and the folder and returns one result row per
document (or vector, or message), with checksums in place of long results.
Vocabulary files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm import clusters, collocations, decontaminate, language, neighbours, ngram_join, packing, quality, sanitise, shards, token_counts, token_files, transcripts
from claimsieve.session import fresh_dir
from claimsieve.sources.tables import read_table

#: The id that ends a document in packed and stored token streams.
END_ID = 2
#: Documents scored below this are rejected.
QUALITY_THRESHOLD = 0.3
#: Kinds of personal data that are reported one by one.
COUNTED_KINDS = ("email", "ip", "card", "phone")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items. A
    document is contaminated where that is a twentieth of its words."""
    found = decontaminate.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    documents = read_table(spark, data_dir, "documents")
    return packing.pack_documents(documents, vocabulary("byte_bpe_50k.json"), END_ID)


def is_learnable(id_column: str = "doc_id"):
    """Four fifths of the ids; the rest is held out from training."""
    return F.crc32(F.col(id_column).cast("string")) % 5 != 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document by a model that saw four fifths of
    the labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train(documents, read_table(spark, data_dir, "labels").where(is_learnable()))
    return quality.score_documents(documents, model).select(
        "doc_id", (~is_learnable()).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equal size in bytes."""
    dealt = shards.shard_documents(read_table(spark, data_dir, "documents"), shards=8, keep=["doc_id"])
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read each one back."""
    folder = fresh_dir(spark, "token-sequences")
    files = token_files.write_token_files(
        read_table(spark, data_dir, "documents"), folder, vocabulary("word_bpe_49k.json"), END_ID
    )
    return token_files.read_token_files(files)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"), limit=2048)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data or words that give it away."""
    found = sanitise.sanitise(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("spans", lambda s: s.kind.isin(*COUNTED_KINDS))
    kinds = F.transform("spans", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in COUNTED_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, directly
    or through others."""
    return ngram_join.near_duplicate_components(read_table(spark, data_dir, "documents"))


def chat_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of every conversation as a canonical chat turn."""
    return transcripts.format_transcripts(read_table(spark, data_dir, "conversations")).select("conv_id", "turn", "part", "speaker", "rendered")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language by a model that saw three quarters of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(documents.where(~held_out))
    return language.identify(documents.drop("lang"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in 16 clusters."""
    return clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"), clusters=16)


def collocated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents")).withColumnRenamed("language", "lang")
