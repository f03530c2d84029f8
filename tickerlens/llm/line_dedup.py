"""Drop lines that are instances of templates recurring across documents.

Lines are sorted into a tree of fixed depth: by their number of words, then by
their leading words, where a word with a digit counts as a variable field.
Within a leaf, a word that keeps returning in its position is part of a
template, and other words are variable fields.  Lines of one leaf with the same
constant words are instances of one template.

A template recurs when it stands in enough documents that are unlike each other.
A group of near copies counts as one document, however large it is, so copies
are left whole for the stages that deal with them.  The longer a line, the fewer
documents are enough.  What only a few documents share may be a passage rather
than boilerplate, so it stays where it stands first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.llm.bits import BITS, bit_table, in_table
from tickerlens.llm.copy_groups import copy_groups, text_numbers
from tickerlens.llm.text import lower_bytes, mix, slices, span_hashes, text_bytes, word_spans
from tickerlens.session import checkpoint_root

#: Leading words that choose a leaf; lines with fewer words need more documents, and a letter.
LEADING = 3
#: Unlike documents in which a template recurs, and the share of its words that is constant.
DOCUMENTS, CONSTANT = 10, 0.6
#: Fewer documents are enough for a line whose words in all of them come to this number;
#: lines of one or two words need so many documents.
WORDS_IN_ALL = 100

_FIELD = np.uint64(1)  # stands for every word with a digit


def wanted(lengths: np.ndarray) -> np.ndarray:
    """In how many unlike documents lines of so many words recur."""
    documents = -(-WORDS_IN_ALL // np.maximum(lengths, 1))
    return np.where(lengths < LEADING, documents, np.clip(documents, 2, DOCUMENTS))


class Lines:
    """Words of the lines of a string column, and a number for the text that each line is in."""

    def __init__(self, column: pa.Array) -> None:
        data, offsets = text_bytes(column)
        breaks = np.flatnonzero(data == 10)
        row = np.concatenate([np.arange(len(column)), np.searchsorted(offsets, breaks, side="right") - 1])
        begin = np.concatenate([offsets[:-1], breaks + 1])
        order = np.argsort(row, kind="stable")
        self.row, begin = row[order], begin[order]
        starts, ends, before = word_spans(data, offsets)
        self.words = span_hashes(data, starts, ends)
        self.node = text_numbers(self.words, before)[self.row]
        digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
        self.words[digits[ends] > digits[starts]] = _FIELD
        self.edges = np.append(np.searchsorted(starts, begin), len(starts))
        self.lengths = np.diff(self.edges)
        per_row = np.bincount(self.row, minlength=len(column))
        self.number = np.arange(len(self.row)) - (np.cumsum(per_row) - per_row)[self.row]
        leaf = mix(self.lengths.astype(np.uint64))
        for i in range(LEADING):
            word = self.words[np.minimum(self.edges[:-1] + i, len(self.words) - 1)] if len(self.words) else leaf
            leaf = mix(leaf + np.where(self.lengths > i, word, np.uint64(0)))
        self.leaf = leaf
        # Brackets, rules and numbers by themselves belong to code and tables.
        lowered = lower_bytes(data)
        letters = np.concatenate([[0], np.cumsum(((lowered >= 97) & (lowered <= 122)) | (data >= 128))])
        lettered = np.diff(letters[np.append(begin, len(data))]) > 0
        self.counted = (self.lengths >= LEADING) | ((self.lengths > 0) & lettered)


def grouped(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """``lines`` with ``group``, which near copies have in common, in place of ``node``."""
    return lines.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop(
        "node", "component")


def recurring_leaves(docs: DataFrame, groups: DataFrame) -> np.ndarray:
    """A bit table of the leaves whose lines stand in enough documents."""

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lines = Lines(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array((lines.leaf[lines.counted] % np.uint64(BITS)).astype(np.int64)),
                 pa.array(lines.node[lines.counted]), pa.array(wanted(lines.lengths[lines.counted]))],
                ["leaf", "node", "wanted"])

    found = (grouped(docs.select("text").mapInArrow(leaves, "leaf long, node long, wanted long"), groups).distinct()
             .groupBy("leaf", "wanted").count().where("count >= wanted"))
    return bit_table(found, "leaf")


def recurring_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``number`` (from 0) of the lines to drop: instances of recurring templates."""
    checkpoint_root(docs.sparkSession)
    groups = copy_groups(docs).checkpoint()
    sent = docs.sparkSession.sparkContext.broadcast(recurring_leaves(docs, groups))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for part in slices(batches):
            lines = Lines(part.column("text"))
            some = np.flatnonzero(lines.counted & in_table(table, lines.leaf.view(np.int64)))
            lengths = lines.lengths[some]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            at = np.arange(ends[-1]) + np.repeat(lines.edges[:-1][some] - ends[:-1], lengths)
            words = lines.words[at]
            position = np.arange(ends[-1]) - np.repeat(ends[:-1], lengths)
            keyed = np.concatenate([[np.uint64(0)], np.cumsum(mix(words + mix(position.astype(np.uint64))),
                                                              dtype=np.uint64)])
            line = mix(keyed[ends[1:]] - keyed[ends[:-1]] + lines.leaf[some])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(lines.row[some])), pa.array(lines.number[some]),
                 pa.array(lines.node[some]), pa.array(lines.leaf[some].view(np.int64)), pa.array(line.view(np.int64)),
                 pa.array(wanted(lengths)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(words.view(np.int64)))],
                ["doc_id", "number", "node", "leaf", "line", "wanted", "words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    lines = docs.select("doc_id", "text").mapInArrow(
        candidates, f"doc_id {kind}, number long, node long, leaf long, line long, wanted long, words array<long>"
    ).checkpoint()
    # Each distinct line is parsed once, however often it occurs.
    distinct = lines.groupBy("line").agg(F.first("leaf").alias("leaf"), F.first("words").alias("words"),
                                         F.first("wanted").alias("wanted"), F.count("*").alias("n"))
    words = distinct.select("line", "leaf", "wanted", "n", F.size("words").alias("length"), F.posexplode("words"))
    constant = (words.groupBy("leaf", "wanted", "pos", "col").agg(F.sum("n").alias("times")).where("times >= wanted")
                .drop("times", "wanted"))
    templates = (words.join(constant, ["leaf", "pos", "col"]).groupBy("line", "leaf", "wanted", "length")
                 .agg(F.count("*").alias("constants"), F.bit_xor(F.xxhash64("pos", "col")).alias("words"))
                 .where(F.col("constants") >= CONSTANT * F.col("length"))
                 .select("line", "wanted", F.xxhash64("leaf", "words").alias("template")).checkpoint())
    held = grouped(lines.select("line", "node").distinct().join(templates, "line"), groups)
    recurring = (held.select("template", "wanted", "group").distinct()
                 .groupBy("template", "wanted").count().where("count >= wanted")
                 .select("template", (F.col("count") < DOCUMENTS).alias("is_passage")))
    found = lines.select("doc_id", "number", "line").join(
        templates.join(recurring, "template").select("line", "template", "is_passage"), "line")
    first = found.where("is_passage").groupBy("template").agg(F.min(F.struct("doc_id", "number")).alias("first"))
    return found.select("doc_id", "number").join(first.select("first.*"), ["doc_id", "number"], "left_anti")


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without recurring lines, and ``lines_dropped``, how many each text lost.

    Null texts stay null, and a text of which nothing is left becomes empty.
    Other columns stay as they are, but one named ``lines_dropped`` is replaced.
    Rows that share a ``doc_id`` lose the lines found in any of them.
    """
    docs = docs.drop("lines_dropped")
    dropped = recurring_lines(docs).groupBy(F.col("doc_id").alias("of_doc")).agg(
        F.collect_set("number").alias("numbers"))
    joined = docs.join(dropped, docs["doc_id"] == dropped["of_doc"], "left").select(
        *(docs[name] for name in docs.columns), dropped["numbers"].alias("lines_dropped"))
    at = docs.columns.index("text")

    def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts, lost = [], []
            for text, numbers in zip(part.columns[at].to_pylist(), part.columns[-1].to_pylist(), strict=True):
                gone = set(numbers or ())
                if text is not None and gone:
                    text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
                texts.append(text)
                lost.append(len(gone))
            columns = [*part.columns[:at], pa.array(texts, pa.string()), *part.columns[at + 1:-1],
                       pa.array(lost, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, part.schema.names)

    return joined.mapInArrow(remaining, T.StructType([*docs.schema.fields, T.StructField("lines_dropped", T.LongType())]))
