"""Score documents by cross-entropy difference between two n-gram models.

A target model learns from chosen documents and a background model from all of
them.  Both share one vocabulary: every word of the corpus.  The most frequent
words are a class each and all others one class.  A word's probability is that
of its class after the class before it, times the word's share of its class.
So pairs of classes fit a table of fixed size, while the words and their counts
are a Spark table that grows with the corpus.

The background's counts are scaled to the size of the target, so that both
models smooth alike.  A document's score is the mean over its words of the
target model's loss less the background model's loss; the lower it is, the more
a text is like the target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.bits import bit_table, in_table
from tickerlens.llm.text import row_of, slices, span_hashes, text_bytes, word_spans
from tickerlens.session import checkpoint_root

#: Words that are a class each.  Both models' tables, which every worker gets,
#: hold the square of this number (2 x 16 MB).
CLASSES = 2046
#: Rarer words whose losses every worker gets as well (16 bytes each); the others' are joined.
SENT_WORDS = 1 << 18
#: Weight of the single-class model in the bigram model, as if so many words had been seen.
PRIOR = 50.0


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash, ignoring the case of A-Z) and how often it occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=1 << 22):
            data, offsets = text_bytes(part.column("text"))
            starts, ends, _ = word_spans(data, offsets)
            words, n = np.unique(span_hashes(data, starts, ends, lower=True), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))],
                                             ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def tokens(column: pa.Array, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every word of a string column: its row, its hash, the class before it, and its class.

    ``frequent`` holds sorted word hashes; their places are the classes, the
    next number stands for other words and the one after it for a text's start.
    """
    data, offsets = text_bytes(column)
    starts, ends, before = word_spans(data, offsets)
    words = span_hashes(data, starts, ends, lower=True)
    token = place_in(frequent, words)
    previous = np.concatenate([[0], token[:-1]])[:len(token)]
    previous[before[:-1][before[:-1] < before[1:]]] = len(frequent) + 1
    return row_of(before), words, previous, token


def place_in(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where each word stands in a sorted array; the array's length if it doesn't."""
    if not len(known):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, at, len(known))


def gram_counts(texts: DataFrame, frequent: np.ndarray, with_words: bool) -> DataFrame:
    """``key`` and ``n``: how often each class follows another (``is_word`` is false), and each rarer word."""
    width = len(frequent) + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(width * width, np.int64)
        for part in slices(batches, max_bytes=1 << 22):
            _, words, previous, token = tokens(part.column("text"), frequent)
            np.add.at(seen, previous * width + token, 1)
            if with_words:
                rare, n = np.unique(words[token == len(frequent)], return_counts=True)
                yield from rows(True, rare.view(np.int64), n)
        cells = np.flatnonzero(seen)
        yield from rows(False, cells, seen[cells])

    def rows(is_word: bool, keys: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(keys), 1 << 16):
            some = slice(at, at + (1 << 16))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys[some]), is_word)), pa.array(keys[some]), pa.array(n[some].astype(np.int64))],
                ["is_word", "key", "n"])

    return (texts.select("text").mapInArrow(count, "is_word boolean, key long, n long")
            .groupBy("is_word", "key").agg(F.sum("n").alias("n")))


def class_losses(counts: DataFrame, width: int, scale: float | None) -> tuple[np.ndarray, float]:
    """Negative log probability of each class after each other one, and the words counted.

    ``scale`` is the number of words to scale the counts to.
    """
    found = counts.where("not is_word").select("key", "n").toArrow()
    seen = np.zeros(width * width)
    seen[found["key"].to_numpy()] = found["n"].to_numpy()
    total, seen = seen.sum(), seen.reshape(width, width)
    if scale is not None:
        seen *= scale / max(total, 1)
    single = seen.sum(axis=0) + 1
    single = single / single.sum()
    losses = -np.log((seen + PRIOR * single) / (seen.sum(axis=1, keepdims=True) + PRIOR))
    return losses.astype(np.float32), float(total)


def chosen(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of the documents with the given ids.

    A bit table of the ids goes to every task, so hardly any other text moves.
    """
    keys = ids.select("doc_id", F.xxhash64("doc_id").alias("key")).where("doc_id is not null").distinct()
    table = docs.sparkSession.sparkContext.broadcast(bit_table(keys, "key"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.filter(pa.array(in_table(table.value, part.column("key").to_numpy())))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.xxhash64("doc_id").alias("key"), F.col("text").cast("string").alias("text"))
            .mapInArrow(keep, f"doc_id {kind}, key long, text string").join(keys, "doc_id", "left_semi").select("text"))


def score(docs: DataFrame, target_ids: DataFrame, classes: int = CLASSES, sent_words: int = SENT_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, the mean loss under each model and their difference, ``score``.

    ``target_ids`` holds the ``doc_id`` of the documents to be like; ids may
    repeat.  Without any, both models are the same and all scores 0.  Texts
    without words (null or empty) have losses and a score of 0.  Rows that share
    a ``doc_id`` count as one document.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    seen = word_counts(docs).checkpoint()
    frequent = np.sort(np.array([row["word"] for row in seen.orderBy(F.desc("n"), "word").limit(classes).collect()],
                                np.int64).view(np.uint64))
    width = len(frequent) + 2
    wanted = gram_counts(chosen(docs, target_ids), frequent, with_words=True).checkpoint()
    target, size = class_losses(wanted, width, None)
    background, whole = class_losses(gram_counts(docs, frequent, with_words=False), width, size)

    # Each rarer word's share of their class, in both models, with one more occurrence of each.
    rare = (seen.join(F.broadcast(spark.createDataFrame([(x,) for x in frequent.view(np.int64).tolist()], "word long")),
                      "word", "left_anti")
            .join(wanted.where("is_word").select(F.col("key").alias("word"), F.col("n").alias("in_target")), "word", "left")
            .select("word", "n", F.coalesce("in_target", F.lit(0)).alias("in_target")).checkpoint())
    sums = rare.agg(F.count("*").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                    F.coalesce(F.sum("in_target"), F.lit(0)).alias("in_target")).first()
    scale = size / max(whole, 1)
    words = rare.select("word", "n",
                        (F.log(F.lit(float(sums["in_target"] + sums["words"]))) - F.log(F.col("in_target") + 1)).alias("target"),
                        (F.log(F.lit(sums["n"] * scale + sums["words"])) - F.log(F.col("n") * scale + 1)).alias("background"))
    # The lowest count that few enough words reach, from the numbers of words by magnitude.
    magnitude = F.floor(F.log2("n") * 8)
    sizes = rare.groupBy(magnitude.alias("magnitude")).agg(F.count("*").alias("words")).orderBy(F.desc("magnitude")).collect()
    fitting = [row["magnitude"] for row, total in zip(sizes, np.cumsum([row["words"] for row in sizes]), strict=True)
               if total <= sent_words]
    is_sent = magnitude >= min(fitting, default=1 << 20)
    table = words.where(is_sent).toArrow().sort_by("word")
    known = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    sent = spark.sparkContext.broadcast((frequent, target, background, known[order], *(
        np.append(table[name].to_numpy()[order], 0).astype(np.float32) for name in ("target", "background"))))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, target, background, known, *known_losses = sent.value
        for part in slices(batches):
            row, words, previous, token = tokens(part.column("text"), frequent)
            is_rare = token == len(frequent)
            at = np.full(len(words), len(known))
            at[is_rare] = place_in(known, words[is_rare])
            sums = [np.bincount(row, model[previous, token] + losses[at], part.num_rows)
                    for model, losses in zip((target, background), known_losses, strict=True)]
            # A row for each document, under any word, and one for each of its words whose losses are elsewhere.
            left = is_rare & (at == len(known))
            distinct, number = np.unique(words[left], return_inverse=True)
            pairs, n = np.unique(row[left] * max(len(distinct), 1) + number, return_counts=True)
            of_row, of_word = np.divmod(pairs, max(len(distinct), 1))
            rows = np.arange(part.num_rows)
            none = np.zeros(len(pairs))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(np.concatenate([rows, of_row]))),
                 pa.array(np.concatenate([part.column("key").to_numpy(), distinct[of_word].view(np.int64)])),
                 pa.array(np.concatenate([rows * 0, n])),
                 pa.array(np.concatenate([np.bincount(row, minlength=part.num_rows), none.astype(np.int64)])),
                 *(pa.array(np.concatenate([x, none])) for x in sums)],
                ["doc_id", "word", "n", "n_words", "target", "background"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", F.xxhash64("doc_id").alias("key"), F.col("text").cast("string").alias("text")).mapInArrow(
        rate, f"doc_id {kind}, word long, n long, n_words long, target double, background double")
    others = words.where(~is_sent).select("word", F.col("target").alias("word_target"),
                                          F.col("background").alias("word_background"))

    def mean(name: str) -> Column:
        own = F.col("n") * F.coalesce(f"word_{name}", F.lit(0.0))
        return (F.sum(F.col(name) + own) / F.greatest(F.sum("n_words"), F.lit(1))).alias(f"{name}_loss")

    return (parts.join(others, "word", "left").groupBy("doc_id")
            .agg(F.sum("n_words").alias("n_words"), mean("target"), mean("background"))
            .withColumn("score", F.col("target_loss") - F.col("background_loss")))
