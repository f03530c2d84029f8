"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder
of tables, and returns a DataFrame.  ``run`` writes each stage's result as
Parquet and reads it again, so a stage starts from files, not from a long plan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import jaccard_join, language, line_dedup, mixing, packing
from tickerlens.llm.queries import tokenizer
from tickerlens.session import checkpoint_root
from tickerlens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that labelled documents have; all, if none is labelled."""
    model = language.fit(docs)
    return language.accepted(docs, model) if model.languages else docs


def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without boilerplate lines; ``n_chars`` follows the new text."""
    cleaned = line_dedup.drop_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.length("text").cast("long"))
                              .otherwise(F.col("n_chars"))).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("lines", without_recurring_lines),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("pack", packed),
]


#: Bytes of rows that pass to a Python worker at once, so that long texts don't fill its memory.
BATCH_BYTES = 4 << 20


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each run writes to a folder of its own."""
    folder = os.path.join(checkpoint_root(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        for number, (_, stage) in enumerate(STAGES):
            path = os.path.join(folder, str(number))
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return docs
