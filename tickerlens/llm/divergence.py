"""Audit how far the sources of each language differ in the terms they use.

Every group (a source within a language) gives each term a share of its text.
A pair of groups is compared by summing, over all terms, how far their shares
lie apart.  Few terms occur in both groups, so the sums come from segment trees:
a group's counts are the leaves of a tree over the term ids, and equal subtrees,
of whatever group, are one node.  Two trees are walked together from their
roots, and each pair of nodes is visited once, however often it occurs; a long
stretch of terms that neither group uses costs one visit.

The term ids of a language are dealt into blocks of bounded size, one task each,
whose sums Spark adds up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.text import lower_bytes, row_of, slices, text_bytes, word_spans
from tickerlens.session import checkpoint_root

#: Shares are counted in parts of this number.
WHOLE = 10**9
#: Documents of a language that a term must occur in, and terms reported for a group.
LEAST_DOCUMENTS, TOP_TERMS = 3, 200
#: Terms and sources whose trees one task holds; the latter twice.
BLOCK_TERMS, TILE_SOURCES = 1 << 15, 32
#: Parts that a language's terms are dealt into where they meet its figures, so that no task gets them all.
SPREAD = 256
#: Counts that a task adds up at once before it hands them on.
MERGED_ROWS = 1 << 21

#: Bytes between terms: ASCII but for letters.
_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[0x41:0x5B] = _BETWEEN[0x61:0x7B] = _BETWEEN[0x80:] = False


def summed(parts: Iterator[pa.RecordBatch], at_once: int = MERGED_ROWS) -> Iterator[pa.RecordBatch]:
    """The counts of a task's parts added up, as far as ``at_once`` rows of them fit in memory."""

    def merge(waiting: list[pa.RecordBatch]) -> pa.Table:
        table = pa.Table.from_batches(waiting).group_by(["term", "lang", "source"], use_threads=False)
        return table.aggregate([("n", "sum"), ("docs", "sum")]).rename_columns(waiting[0].schema.names)

    waiting: list[pa.RecordBatch] = []
    rows = 0
    for part in parts:
        waiting.append(part)
        rows += part.num_rows
        if rows > at_once:
            merged = merge(waiting)
            waiting = merged.to_batches()
            rows = merged.num_rows
            if rows > at_once // 2:
                yield from waiting
                waiting, rows = [], 0
    if waiting:
        yield from merge(waiting).to_batches(max_chunksize=1 << 16)


def term_counts(docs: DataFrame) -> DataFrame:
    """``term``, ``lang``, ``source``, ``n`` (occurrences) and ``docs`` (documents with the term).

    Terms are runs of letters A-Z, a-z and any characters beyond ASCII, with
    A-Z in lower case.  Each group also has a row with a null term and no counts.
    The rows of a term and language share a partition.  Tasks add their counts
    up first, so a frequent term comes there once for each task and source.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=4 << 20, max_rows=1 << 14):
            data, offsets = text_bytes(part.column("text"))
            starts, ends, before = word_spans(data, offsets, _BETWEEN)
            at = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
            found = pa.StringArray.from_buffers(
                len(starts), pa.py_buffer(at), pa.py_buffer(lower_bytes(data[~_BETWEEN[data]]))).dictionary_encode()
            langs, sources = (pc.fill_null(part.column(name), "").dictionary_encode() for name in ("lang", "source"))
            width = len(sources.dictionary)
            group_of = langs.indices.to_numpy().astype(np.int64) * width + sources.indices.to_numpy()
            terms = max(len(found.dictionary), 1)
            # Once per document and term, then once per group and term.
            once, n = np.unique(row_of(before) * terms + found.indices.to_numpy(), return_counts=True)
            cells, cell = np.unique(group_of[once // terms] * terms + once % terms, return_inverse=True)
            groups = np.unique(group_of)
            of_group = np.concatenate([cells // terms, groups])
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([found.dictionary.take(pa.array(cells % terms)), pa.nulls(len(groups), pa.string())]),
                 langs.dictionary.take(pa.array(of_group // width)),
                 sources.dictionary.take(pa.array(of_group % width)),
                 *(pa.array(np.concatenate([x, groups * 0]).astype(np.int64))
                   for x in (np.bincount(cell, n, len(cells)), np.bincount(cell, minlength=len(cells))))],
                ["term", "lang", "source", "n", "docs"])

    texts = docs.select(*(F.col(name).cast("string").alias(name) for name in ("lang", "source", "text")))
    return (texts.mapInArrow(lambda batches: summed(count(batches)),
                             "term string, lang string, source string, n long, docs long")
            .repartition("term", "lang")
            .groupBy("term", "lang", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def shares(counts: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    """``1 + floor(WHOLE * (count + 1) / (total + vocabulary))`` for each count, exactly."""
    values, place = np.unique(counts, return_inverse=True)
    whole = max(total + vocabulary, 1)
    return np.array([1 + WHOLE * (count + 1) // whole for count in values.tolist()], np.int64)[place]


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``floor((p - q) ** 2 / q)``."""
    return (p - q) ** 2 // q


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate([values[:1] == values[:1], values[1:] != values[:-1]]))


class SharedTrees:
    """Segment trees over the rows of a matrix of counts, in which equal subtrees are one node.

    The number of columns is a power of two.
    """

    def __init__(self, leaves: np.ndarray) -> None:
        self.counts, nodes = np.unique(leaves, return_inverse=True)
        nodes, self.levels = nodes.reshape(leaves.shape), []
        while nodes.shape[1] > 1:
            size = int(nodes.max()) + 1
            both, parents = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.levels.append((size, both // size, both % size))
            nodes = parents.reshape(len(nodes), -1)
        self.roots = nodes[:, 0]

    def meet(self, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Which counts of a row and of each other row share a column, and in how many columns.

        Returns the place in ``others``, the places of both counts in
        ``counts``, and the number of columns, in order of the first.
        """
        pair, b = np.arange(len(others)), self.roots[others]
        a, times = np.full(len(b), self.roots[one]), np.ones(len(b), np.int64)
        for size, left, right in reversed(self.levels):
            key = np.concatenate([(pair * size + side[a]) * size + side[b] for side in (left, right)])
            order = np.argsort(key, kind="stable")
            key = key[order]
            first = run_starts(key)
            times, key = np.add.reduceat(np.concatenate([times, times])[order], first), key[first]
            pair, a, b = key // (size * size), key // size % size, key % size
        return pair, a, b, times


class Block:
    """The counts that some groups of a language have for some of its terms.

    In ``rows``, those with a null term describe the groups: ``n`` is a group's
    total, ``in_lang`` the language's, ``vocabulary`` counts the language's terms
    and ``terms`` those of the block.
    """

    def __init__(self, rows: pa.Table, top_terms: int) -> None:
        is_group = pc.is_null(rows["term"])
        groups, rows = rows.filter(is_group), rows.filter(pc.invert(is_group)).combine_chunks()
        self.groups, self.names, self.top_terms = groups, groups["source"].combine_chunks(), top_terms
        self.totals, self.n = groups["n"].to_pylist(), rows["n"].to_numpy()
        self.width, self.vocabulary, self.lang_total = (groups[x][0].as_py() for x in ("terms", "vocabulary", "in_lang"))
        self.group = pc.index_in(rows["source"], self.names).to_numpy()
        found = pc.dictionary_encode(rows["term"]).combine_chunks()
        found = found if isinstance(found, pa.DictionaryArray) else found.chunk(0)
        self.terms, self.term, self.in_lang = found.dictionary, found.indices.to_numpy(), rows["in_lang"].to_numpy()

    def telling_terms(self) -> pa.Table:
        """The terms that each group uses more than its language, those with the largest gaps."""
        p, q = np.zeros_like(self.n), shares(self.in_lang, self.lang_total, self.vocabulary)
        for number, total in enumerate(self.totals):
            own = self.group == number
            p[own] = shares(self.n[own], total, self.vocabulary)
        above = np.flatnonzero(p > q)
        group, term, value = self.group[above], self.term[above], gap(p[above], q[above])
        in_order = np.empty(len(self.terms), np.int64)
        in_order[pc.sort_indices(self.terms).to_numpy()] = np.arange(len(self.terms))
        order = np.lexsort((in_order[term], -value, group))
        first = run_starts(group[order])
        rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
        order = order[rank < self.top_terms]
        return self.result("term", group[order], self.terms.take(pa.array(term[order])), value[order])

    def pairs(self, low: int, high: int) -> Iterator[pa.Table]:
        """The gaps between the groups of two tiles, summed over the block's terms."""
        # Frequent terms come first, so that rare ones form long stretches without counts.
        frequency = np.zeros(len(self.terms), np.int64)
        frequency[self.term] = self.in_lang
        place = np.empty(len(self.terms), np.int64)
        place[np.argsort(-frequency, kind="stable")] = np.arange(len(self.terms))
        leaves = np.zeros((len(self.names), 1 << max(self.width - 1, 0).bit_length()), np.int64)
        leaves[:, self.width:] = -1
        leaves[self.group, place[self.term]] = self.n
        trees, tile = SharedTrees(leaves), self.groups["tile"].to_numpy()
        share = np.array([shares(trees.counts, total, self.vocabulary) for total in self.totals])
        for one in np.flatnonzero(tile == low).tolist():
            others = np.flatnonzero(tile == high)
            others = others[others > one] if low == high else others
            if len(others):
                pair, a, b, times = trees.meet(one, others)
                p, q, first = share[one, a], share[others[pair], b], run_starts(pair)
                same = np.full(len(others), one)
                yield self.result("pair", same, self.names.take(pa.array(others)),
                                  np.add.reduceat(gap(p, q) * times, first))
                yield self.result("pair", others, self.names.take(pa.array(same)),
                                  np.add.reduceat(gap(q, p) * times, first))

    def result(self, part: str, group: np.ndarray, item: pa.Array, value: np.ndarray) -> pa.Table:
        language = self.groups["lang"][0].as_py()
        return pa.table({"lang": pa.array([language] * len(group), pa.string()), "source": self.names.take(pa.array(group)),
                         "part": pa.array([part] * len(group), pa.string()), "item": item, "value": pa.array(value)})


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from the others, and by which terms from the language.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as the empty
    string.  A language keeps the terms that at least ``least_documents`` of its
    documents have.  A group's share of a term is smoothed by one occurrence.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``,
    which orders a group's part by descending value, then by item:

    * part ``pair``: every other source of the language, with the sum of the
      gaps between both groups' shares over all kept terms (0 if there are none);
    * part ``term``: the ``top_terms`` terms that the group uses more than its
      language does, by that gap.

    An empty table gives an empty result, and the only source of a language has
    no ``pair`` rows.

    A block holds some terms of some sources, so its size is bounded whatever
    the corpus.  Every term goes to as many blocks as there are tiles of sources.
    """
    checkpoint_root(docs.sparkSession)
    ordered = Window.partitionBy("term", "lang").orderBy("source")
    across = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counts = (term_counts(docs)
              .withColumn("in_docs", F.sum("docs").over(across)).withColumn("in_lang", F.sum("n").over(across))
              .withColumn("first", (F.row_number().over(ordered) == 1) & F.col("term").isNotNull())
              .where(F.col("term").isNull() | (F.col("in_docs") >= least_documents)).drop("docs", "in_docs").checkpoint())
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("n")).checkpoint()
    langs = (counts.groupBy("lang").agg(F.sum("n").alias("in_lang"), F.count_if("first").alias("vocabulary"))
             .join(groups.groupBy("lang").agg(F.count("*").alias("sources")), "lang")
             .withColumn("blocks", F.greatest(F.ceil(F.col("vocabulary") / BLOCK_TERMS), F.lit(1)))
             .withColumn("tiles", F.ceil(F.col("sources") / TILE_SOURCES)).checkpoint())

    def numbers(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    names = ["lang", "source", "term", "n", "in_lang", "vocabulary", "terms", "block", "tiles"]
    none = F.lit(0).cast("long")
    spread = langs.select("lang", "blocks", "tiles", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    terms = (counts.where("term is not null").withColumn("part", F.pmod(F.hash("term"), F.lit(SPREAD)))
             .join(spread, ["lang", "part"]).withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks"))))
    sizes = terms.where("first").groupBy("lang", "block").agg(F.count("*").alias("terms"))
    marks = (groups.join(langs, "lang").withColumn("block", numbers("blocks")).join(sizes, ["lang", "block"], "left")
             .withColumn("term", F.lit(None).cast("string")).withColumn("terms", F.coalesce("terms", none)))
    rows = (terms.withColumn("vocabulary", none).withColumn("terms", none).select(names).union(marks.select(names))
            .withColumn("tile", F.pmod(F.xxhash64("source"), F.col("tiles"))).withColumn("other", numbers("tiles"))
            .withColumn("tile_a", F.least("tile", "other")).withColumn("tile_b", F.greatest("tile", "other"))
            .drop("other", "tiles"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        block, low, high = Block(table, top_terms), key[2].as_py(), key[3].as_py()
        nothing = block.result("pair", block.group[:0], block.names[:0], block.n[:0])
        return pa.concat_tables([nothing, *([block.telling_terms()] if low == high else []), *block.pairs(low, high)])

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    found = rows.groupBy("lang", "block", "tile_a", "tile_b").applyInArrow(
        compare, "lang string, source string, part string, item string, value long")
    return (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top_terms)))
