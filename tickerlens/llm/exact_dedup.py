"""Exact duplicates by two-pass Bloom filtering.

The first pass turns every text into a fingerprint and marks the
fingerprints' places in a Bloom filter that tells places marked once from
places marked again.  In the second pass only documents whose places were all
marked again are shuffled and compared; the others are unique for certain and
pass straight through.  The filter only saves shuffling: which documents are
equal is decided by whole SHA-256 fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.session import checkpoint_root

#: Filter bits for each document, and places marked for each.
BITS_PER_ROW, PLACES = 16, 3
#: The largest filter (32 MB).  With more documents than it suits, more unique
#: ones are shuffled as well; the result stays the same.
MOST_BITS = 1 << 28
#: Bits that are merged as one row, and documents marked by one task.
CHUNK_BITS, MARKED_ROWS = 1 << 16, 2_000_000


def fingerprints(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc_id`` and the SHA-256 of each text with A-Z in lower case; null counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            # bytes.lower() changes only A-Z
            found = [hashlib.sha256((x.as_py() or b"").lower()).digest() for x in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "print"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, print binary")


def _places(prints: pa.Array, bits: int) -> np.ndarray:
    """The places of each fingerprint in a filter: its leading 64-bit words, cut to size."""
    raw = np.frombuffer(b"".join(prints.to_pylist()), np.uint64).reshape(-1, 4)
    return (raw[:, :PLACES] & np.uint64(bits - 1)).astype(np.int64)


def repeated_places(prints: DataFrame, rows: int) -> np.ndarray:
    """A filter's bits, packed: set where fingerprints have marked a place more than once."""
    bits = CHUNK_BITS
    while bits < min(rows * BITS_PER_ROW, MOST_BITS):
        bits *= 2

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(bits, np.uint8)
        for batch in batches:
            if batch.num_rows:
                place, n = np.unique(_places(batch.column("print"), bits), return_counts=True)
                counts[place] = np.minimum(counts[place] + np.minimum(n, 2), 2)
        once, again = np.packbits(counts > 0), np.packbits(counts > 1)
        size = CHUNK_BITS // 8
        touched = [k for k in range(bits // CHUNK_BITS) if once[k * size:(k + 1) * size].any()]
        yield pa.RecordBatch.from_pydict({
            "chunk": pa.array(touched, pa.int32()),
            "once": pa.array([once[k * size:(k + 1) * size].tobytes() for k in touched], pa.binary()),
            "again": pa.array([again[k * size:(k + 1) * size].tobytes() for k in touched], pa.binary())})

    def merged(parts: pd.DataFrame) -> pd.DataFrame:
        once, again = (np.zeros(CHUNK_BITS // 8, np.uint8) for _ in range(2))
        for seen, more in zip(parts["once"], parts["again"], strict=True):
            seen = np.frombuffer(seen, np.uint8)
            again |= np.frombuffer(more, np.uint8) | (once & seen)
            once |= seen
        return pd.DataFrame({"chunk": parts["chunk"].iloc[:1], "again": [again.tobytes()]})

    chunks = (prints.select("print").coalesce(rows // MARKED_ROWS + 1)
              .mapInArrow(marks, "chunk int, once binary, again binary")
              .groupBy("chunk").applyInPandas(merged, "chunk int, again binary").collect())
    out = np.zeros((bits // CHUNK_BITS, CHUNK_BITS // 8), np.uint8)
    for row in chunks:
        out[row.chunk] = np.frombuffer(row.again, np.uint8)
    return out.reshape(-1)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every document, the one that stays among those with an equal text.

    Texts are equal when they are identical after lower-casing A-Z; a null
    text counts as empty.  The row with the largest id stays (rows repeated
    with that id all stay, and a null id counts as the smallest).  Returns
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    prints = fingerprints(docs, id_column, text_column).checkpoint()
    again = spark.sparkContext.broadcast(repeated_places(prints, prints.count()))

    def flagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = again.value
        for batch in batches:
            if batch.num_rows:
                at = _places(batch.column("print"), len(packed) * 8)
                set_bits = (packed[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(set_bits.all(axis=1))],
                                                 ["doc_id", "print", "maybe_repeated"])

    kind = prints.schema["doc_id"].dataType.simpleString()
    rows = prints.mapInArrow(flagged, f"doc_id {kind}, print binary, maybe_repeated boolean")
    unique = rows.where("not maybe_repeated").select(
        "doc_id", "print", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    repeated = rows.where("maybe_repeated").select("doc_id", "print")
    groups = repeated.groupBy("print").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return unique.unionByName(repeated.join(groups, "print")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("print")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose text a row with a larger id repeats."""
    dropped = exact_duplicates(docs, id_column, text_column).where("not kept").select(F.col("doc_id").alias(id_column))
    return docs.join(dropped, id_column, "left_anti")
