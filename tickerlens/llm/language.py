"""Language identification by the nearest of several centroids per language.

A text is a vector of byte n-gram counts, damped, weighted by how few training
texts hold an n-gram (TF-IDF) and scaled to length one.  The training texts of
each language form a few clusters, so that one language may cover unlike kinds
of text.  A text gets the language of the centroid with the highest cosine,
and is rejected when it lies much farther from it than the training texts do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.text import SLICE_BYTES, lower_bytes, slices, text_bytes
from tickerlens.session import checkpoint_root

#: Hashed n-grams (a power of two), their lengths in bytes, and clusters per language.
DIMENSIONS, LENGTHS, CLUSTERS = 1 << 15, (2, 3, 4), 3
#: Texts whose vectors are held at once.
ROWS = 64
#: Training texts taken from each language, about; languages with fewer give all.
TRAINING_TEXTS = 600
#: A text is rejected below this share of the cosine that all but 1% of its
#: language's training texts of about its length reach.  Lengths are told apart
#: by the power of two in the number of distinct n-grams; training texts are also
#: cut to these numbers of characters, so that short texts have bounds as well.
REJECT_SHARE, SIZES, CUTS = 0.5, 16, (20, 60, 150, 400, 1000, None)
UNKNOWN = "und"

_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each), their languages and lowest accepted cosines by length, and n-gram weights."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    lowest: np.ndarray


def letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts in lower case, with one space for each run of ASCII characters other than letters."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    other = (data < 97) | ((data > 122) & (data < 128))
    kept = ~other
    kept[1:] |= ~other[:-1]
    return np.where(other, np.uint8(32), data)[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def ngram_counts(column: pa.Array) -> np.ndarray:
    """Hashed n-gram counts of each text, a row per text.

    Each text is counted by itself, so that its counters stay in the processor's cache.
    """
    data, offsets = letters(column)
    counts = np.zeros((len(offsets) - 1, DIMENSIONS), np.float32)
    for first in range(0, len(data), SLICE_BYTES):
        # The n-grams that begin in this stretch of bytes.
        stretch = data[first:first + SLICE_BYTES + max(LENGTHS) - 1].astype(np.uint32) + np.uint32(1)
        hashed, places = np.zeros(len(stretch), np.uint32), {}
        for length in range(1, max(LENGTHS) + 1):
            here = len(stretch) - length + 1
            if here <= 0:
                break
            hashed = (hashed[:here] + stretch[length - 1:]) * _FACTORS[(length - 1) % 3]
            if length in LENGTHS:
                places[length] = ((hashed ^ (hashed >> np.uint32(15))) & np.uint32(DIMENSIONS - 1))[:SLICE_BYTES]
        edges = np.clip(offsets - first, 0, len(stretch))
        for row in np.flatnonzero(np.diff(edges)) if places else ():
            start, end = edges[row], edges[row + 1]
            own = [place[start:max(start, end - length + 1)] for length, place in places.items()]
            counts[row] += np.bincount(np.concatenate(own), minlength=DIMENSIONS).astype(np.float32)
    return counts


def vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Damped counts times weights, scaled to length one (or all zero)."""
    out = np.log1p(counts)
    out *= weights
    out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)
    return out


def size_class(counts: np.ndarray) -> np.ndarray:
    """The power of two in each text's number of distinct n-grams."""
    distinct = np.array([np.count_nonzero(row) for row in counts > 0], int)
    return np.log2(np.maximum(distinct, 1)).astype(int)


def lowest_cosines(parts: Iterator[pa.RecordBatch], weights: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The cosine to the nearest centroid that all but 1% of the texts reach, by size class.

    A class without texts has the bound of the next smaller one.
    """
    sizes, cosines = [], []
    for part in parts:
        for cut in CUTS:
            counts = ngram_counts(pc.utf8_slice_codeunits(part.column("text"), 0, cut))
            sizes.append(size_class(counts))
            cosines.append((vectors(counts, weights) @ centres.T).max(axis=1))
    size, cosine, lowest = np.concatenate(sizes), np.concatenate(cosines), np.zeros(SIZES)
    for i in range(SIZES):
        own = cosine[size == i]
        lowest[i] = np.quantile(own, 0.01) if len(own) else lowest[max(i - 1, 0)]
    return lowest


def has_letter(column: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    data, offsets = text_bytes(column)
    lowered = lower_bytes(data)
    total = np.concatenate([[0], np.cumsum((lowered >= 97) & (lowered <= 122))])[offsets]
    found = np.diff(total) > 0
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in column[int(i)].as_py() or "")
    return found


def cluster(points: np.ndarray, how_many: int, steps: int = 8) -> np.ndarray:
    """The centroids of spherical k-means."""
    centroids = points[np.random.default_rng(1).permutation(len(points))[:how_many]]
    for _ in range(steps):
        nearest = np.argmax(points @ centroids.T, axis=1)
        sums = np.stack([points[nearest == k].sum(axis=0) for k in range(len(centroids))])
        sums = sums[np.linalg.norm(sums, axis=1) > 0]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def training_texts(docs: DataFrame, usable: Column, per_language: int) -> DataFrame:
    """A bounded sample of distinct ``lang`` and ``text``, chosen by a hash of the text."""
    labelled = docs.where(usable & F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text")
    sizes = labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts")).collect()
    if not sizes:
        return labelled
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], min(1.0, per_language / row["texts"]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    return labelled.where(draw < share[F.col("lang")]).distinct()


def fit(docs: DataFrame, usable: Column | None = None, per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang`` of the ``usable`` rows of ``docs``.

    Rows with a null language or without text teach nothing.
    """
    checkpoint_root(docs.sparkSession)
    sample = training_texts(docs, F.lit(True) if usable is None else usable, per_language).checkpoint()

    def frequencies(group: pd.DataFrame) -> pd.DataFrame:
        held = sum((ngram_counts(part.column("text")) > 0).sum(axis=0) for part in _parts(group))
        return pd.DataFrame({"texts": [len(group)], "held": [held.astype(np.int64).tobytes()]})

    held = sample.groupBy("lang").applyInPandas(frequencies, "texts long, held binary").collect()
    texts = sum(row.texts for row in held)
    weights = np.log((1 + texts) / (1 + sum((np.frombuffer(row.held, np.int64) for row in held),
                                            np.zeros(DIMENSIONS)))) + 0.05
    weights = weights.astype(np.float32)

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        points = np.concatenate([vectors(ngram_counts(part.column("text")), weights) for part in _parts(group)])
        centres = cluster(points, CLUSTERS)
        lowest = lowest_cosines(_parts(group), weights, centres).tobytes()
        return pd.DataFrame({"lang": group["lang"].iloc[0], "lowest": lowest,
                             "centroid": [c.astype(np.float32).tobytes() for c in centres]})

    found = sample.groupBy("lang").applyInPandas(centroids, "lang string, lowest binary, centroid binary").collect()
    found.sort(key=lambda row: (row["lang"], row.centroid))
    return LanguageModel(
        weights, np.array([np.frombuffer(row.centroid, np.float32) for row in found]).reshape(-1, DIMENSIONS),
        [row["lang"] for row in found],
        np.array([np.frombuffer(row.lowest) for row in found]).reshape(-1, SIZES) * REJECT_SHARE)


def _parts(group: pd.DataFrame) -> Iterator[pa.RecordBatch]:
    ordered = group[["text"]].sort_values("text")
    return slices(iter(pa.Table.from_pandas(ordered, preserve_index=False).to_batches()), max_rows=ROWS)


def _judge(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's language (its centroid's row, or one past the last), score and whether it is rejected."""
    unknown = len(model.languages)
    if not unknown:
        return np.zeros(len(texts), int), np.zeros(len(texts)), np.ones(len(texts), bool)
    clear, counts = has_letter(texts), ngram_counts(texts)
    cosines = vectors(counts, model.weights) @ model.centroids.T
    lowest = np.vstack([model.lowest, np.zeros(SIZES)])
    best = np.where(clear, cosines.argmax(axis=1), unknown)
    score = np.where(clear, np.clip(cosines.max(axis=1), 0, 1), 0)
    return best, score, ~clear | (score < lowest[best, size_class(counts)])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` of every row of ``docs``.

    Reads only ``text``.  The score is the highest cosine (0 to 1).  A text
    that is null or has no letter gets the language ``und`` and is rejected; a
    text far from all centroids is rejected too, but keeps the nearest
    centroid's language.  A model that learned nothing says ``und``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*sent.value.languages, UNKNOWN], dtype=object)
        for part in slices(batches, max_rows=ROWS):
            best, score, rejected = _judge(part.column("text"), sent.value)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names[best].tolist(), pa.string()), pa.array(score, pa.float64()),
                 pa.array(rejected)], ["doc_id", "lang_pred", "score", "rejected"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def accepted(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, unchanged, that :func:`identify` doesn't reject."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_rows=ROWS):
            yield part.filter(pa.array(~_judge(part.column("text"), sent.value)[2]))

    return docs.mapInArrow(keep, docs.schema)
