"""The corpus operators applied to whole tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import centroids, divergence, exact_dedup, jaccard_join, language, line_dedup, lm_score, mixing
from tickerlens.llm import packing, personal_data, token_counts, vector_search
from tickerlens.sources.tables import read_table

#: Texts with more tokens than this do not fit a model's context.
TOKEN_LIMIT = 2048


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document is kept from training: a fixed quarter, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    found = language.identify(docs, language.fit(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.mix_plan(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the pieces of each document lie in training sequences of 1024 tokens."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", vector_search.fixed_point(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across documents."""
    return line_dedup.drop_recurring_lines(read_table(spark, folder, "documents"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"), length=3, percent=90)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document's language is like that of the documents labelled as good."""
    good = read_table(spark, folder, "labels").where("quality = 1")
    return lm_score.score(read_table(spark, folder, "documents"), good)


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays among those with an equal text."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context."""
    counts = token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, with a digest of what the fixed patterns find."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
                        F.array_join(F.concat("base", "learned"), ",").alias("spans"))


def clustered_vectors(spark: SparkSession, folder: str, components: int = 64) -> DataFrame:
    """The cluster of every sound embedding, around 40 centroids after 5 rounds."""
    vectors = read_table(spark, folder, "embeddings").where(F.size("embedding") == components).select(
        "vec_id", vector_search.fixed_point(F.col("embedding")).alias("vector"))
    return centroids.cluster(vectors.where("vector is not null"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and by which."""
    return divergence.audit(read_table(spark, folder, "documents"))
