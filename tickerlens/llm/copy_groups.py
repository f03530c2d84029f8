"""Groups of texts that are near copies of each other, found by min-hash sketches.

A text's n-grams are dealt into bins, and the smallest hash of each bin is kept:
two texts agree in about as large a share of the bins as their sets share of
their union.  Texts that agree in a whole band of bins are compared by their
sketches, so no text moves.  Groups join texts that a chain of copies connects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.components import connected_components
from tickerlens.llm.jaccard_join import ngram_sets
from tickerlens.llm.text import mix, row_of, slices, span_hashes, text_bytes, word_spans

#: Words of an n-gram, bins of a sketch, and bins of a band.
WORDS, BINS, BAND = 3, 64, 4
#: Share of bins in which near copies agree at least.
AGREE = 0.6


def text_numbers(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A number for each text by its words' hashes, 0 without words; ``before`` counts words up to each row."""
    place = np.arange(len(words)) - before[row_of(before)]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words + mix(place.astype(np.uint64))), dtype=np.uint64)])
    return (sums[before[1:]] - sums[before[:-1]]).view(np.int64)


def sketches(column: pa.Array) -> np.ndarray:
    """The sketch of each text, a row per text."""
    grams, offsets = ngram_sets(column, WORDS)
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))
    hashed = mix(grams + np.uint64(2))
    none = np.uint64(2**64 - 1)
    smallest = np.full(len(column) * BINS, none)
    np.minimum.at(smallest, rows * BINS + (hashed % np.uint64(BINS)).astype(np.int64), hashed // np.uint64(BINS))
    smallest = smallest.reshape(-1, BINS)
    # An empty bin takes what the next bin that holds something has.
    for step in 1 << np.arange(BINS.bit_length() - 1):
        smallest = np.where(smallest == none, np.roll(smallest, -step, axis=1), smallest)
    return smallest


def copy_groups(docs: DataFrame) -> DataFrame:
    """``node``, a text's number as in :func:`text_numbers`, and ``component``, its group's.

    Texts without near copies are left out; equal texts have one number.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            starts, ends, before = word_spans(data, offsets)
            nodes, smallest = text_numbers(span_hashes(data, starts, ends), before), sketches(part.column("text"))
            keyed = mix(smallest + np.arange(BINS, dtype=np.uint64)).reshape(len(nodes), -1, BAND).sum(axis=2)
            bands = pa.FixedSizeListArray.from_arrays(pa.array(mix(keyed).view(np.int64).ravel()), BINS // BAND)
            short = [row.tobytes() for row in smallest.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes), pa.array(short, pa.binary()), bands.cast(pa.list_(pa.int64()))],
                ["node", "sketch", "bands"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(-1, BINS)
                          for name in ("sketch", "other"))
            near = (one == other).mean(axis=1) >= AGREE
            yield batch.select(["a", "b"]).filter(pa.array(near))

    described = docs.select("text").mapInArrow(describe, "node long, sketch binary, bands array<long>").where(
        "node <> 0").dropDuplicates(["node"]).checkpoint()
    in_band = Window.partitionBy("band").orderBy("node")
    pairs = (described.select("node", F.explode("bands").alias("band"))
             .select(F.col("node").alias("a"), F.lag("node").over(in_band).alias("b"))
             .where("b is not null").distinct())
    compared = (pairs.join(described.select(F.col("node").alias("a"), "sketch"), "a")
                .join(described.select(F.col("node").alias("b"), F.col("sketch").alias("other")), "b")
                .select("a", "b", "sketch", "other"))
    return connected_components(compared.mapInArrow(similar, "a long, b long"))
