"""Link documents whose sets of word n-grams have a high Jaccard similarity.

N-grams are hashed into groups, and the number of n-grams in each group makes a
document a point.  Two sets share at most the sum of the smaller coordinates,
so an R-tree over the points leaves out most pairs before any text is moved; the
pairs that remain are compared n-gram by n-gram.

In many dimensions such a tree alone would hold nearly every pair near the
root, so documents are brought together first by whole groups.  Sets that are
similar enough differ in at most ``d`` n-grams; dealt into groups of which more
than ``d`` hold something, they have such a group in common.  Unrelated texts
have one now and then too, and in a large corpus these would connect nearly
everything.  So where only a few documents have a group in common, every two of
them are first compared by their points.  Documents that are still connected
form a neighbourhood.  Trees over its points part it into smaller ones, and only
within those do texts meet.  No link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.bits import bit_table, in_table
from tickerlens.llm.components import connected_components
from tickerlens.llm.text import mix, row_of, slices, span_hashes, text_bytes, word_spans
from tickerlens.session import checkpoint_root

#: Coordinates of a point, points in a leaf of the tree, and documents in a block.
GROUPS, LEAF, BLOCK = 256, 16, 1024
#: Documents with a common group up to which every two of them are compared by themselves.
FEW = 8
_ROW_BITS = np.uint64(54)  # a row's number in its slice stands above a hash of so many bits
_HASH = np.uint64((1 << 54) - 1)


def ngram_sets(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text as ascending 54-bit hashes, and each row's offsets in them.

    Words are compared without the case of A-Z.  A text with fewer than
    ``length`` words has one n-gram, all its words; one without words has none.
    """
    data, offsets = text_bytes(column)
    starts, ends, before = word_spans(data, offsets)
    words = span_hashes(data, starts, ends, lower=True)
    counts = np.diff(before)
    grams = np.zeros(len(words), np.uint64)
    for step in range(length):
        grams[:max(len(words) - step, 0)] += mix(words[step:] + np.uint64(step + 1))
    last = np.repeat(before[1:], counts)
    whole = np.arange(len(words)) + length <= last
    keys = [(row_of(before)[whole].astype(np.uint64) << _ROW_BITS) | (mix(grams[whole]) & _HASH)]
    short = np.flatnonzero((counts > 0) & (counts < length))
    for row in short:
        own = words[before[row]:before[row + 1]]
        total = mix(own + np.arange(1, len(own) + 1, dtype=np.uint64)).sum(dtype=np.uint64) + np.uint64(len(own))
        keys.append((np.uint64(row) << _ROW_BITS) | (mix(np.array([total])) & _HASH))
    keys = np.sort(np.concatenate(keys))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    rows = (keys >> _ROW_BITS).astype(np.int64)
    return keys & _HASH, np.searchsorted(rows, np.arange(len(counts) + 1))


class SizeClasses:
    """Classes of set sizes: sets with a similarity of ``percent`` are in one class or in adjacent ones."""

    def __init__(self, percent: int, largest: int) -> None:
        self.starts = [1]
        while self.starts[-1] <= largest or len(self.starts) < 4:
            self.starts.append(self.starts[-1] * 100 // percent + 1)
        self.starts += [self.starts[-1] * 100 // percent + 1, self.starts[-1] * 10000 // percent**2 + 2]
        # By how much sets of class i and i + 1 can differ: |a ^ b| <= (100 - p) / (100 + p) * (|a| + |b|)
        self.differ = np.array([(100 - percent) * 2 * (end - 1) // (100 + percent) for end in self.starts[2:]])
        # Groups to deal a set into, so that most likely more than that many hold something.
        wanted = self.differ + 1
        filled = 1 - np.exp(-np.array(self.starts[:-2]) / wanted)
        self.parts = np.where(wanted == 1, 1, np.ceil(1.02 * wanted / filled)).astype(np.int64)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, sizes, side="right") - 1


def common_groups(grams: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two similar sets have at least one in common, and the row of each key.

    A set is dealt into groups once with its own size class as the smaller one
    and once as the larger.  Empty groups say nothing; a set of which too few
    groups hold something is dealt again, into more groups.
    """
    sizes = np.diff(offsets)
    rows_left = np.flatnonzero(sizes)
    classes = SizeClasses(percent, int(sizes.max(initial=1)))
    own = classes.of(np.maximum(sizes, 1))
    keys, rows = [], []
    for lower in (0, 1):
        level, todo, salt = own - lower, rows_left[own[rows_left] >= lower], 0
        while len(todo):
            parts = classes.parts[level[todo]] * (salt + 1)
            first = np.cumsum(parts) - parts
            lengths = sizes[todo]
            at = np.arange(lengths.sum()) + np.repeat(offsets[todo] - (np.cumsum(lengths) - lengths), lengths)
            mixed = mix(grams[at] + np.uint64(salt * 2654435761 + 1))
            group = np.repeat(first, lengths) + (mixed % np.repeat(parts, lengths).astype(np.uint64)).astype(np.int64)
            sums = np.zeros(parts.sum(), np.uint64)
            np.add.at(sums, group, mix(mixed))
            held = np.zeros(len(sums), bool)
            held[group] = True
            of_row = np.repeat(np.arange(len(todo)), parts)
            place = np.arange(len(sums)) - first[of_row] + (level[todo][of_row] << 32)
            keys.append(mix(sums + mix(place.astype(np.uint64) + np.uint64(salt << 50)))[held])
            rows.append(todo[of_row[held]])
            filled = np.bincount(of_row[held], minlength=len(todo))
            todo, salt = todo[filled <= classes.differ[level[todo]]], salt + 1
    return np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, np.int64), *rows])


class CountTree:
    """An R-tree, two levels deep, over the group counts of sets."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self.order = np.lexsort((points.argmax(axis=1), sizes))
        self.points, self.sizes = points[self.order], sizes[self.order]
        edges = np.arange(0, len(sizes), LEAF)
        self.corners = np.maximum.reduceat(self.points, edges, axis=0)
        self.smallest = self.sizes[edges]

    def near(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Numbers of the sets that may share enough with one of ``size`` at ``point``."""
        # The smaller set has at least p percent of the larger one's n-grams.
        first = np.searchsorted(self.sizes, -(-size * percent // 100)) // LEAF
        last = -(-np.searchsorted(self.sizes, size * 100 // percent, side="right") // LEAF)
        # intersection >= p / (100 + p) * (|a| + |b|)
        shared = np.minimum(self.corners[first:last], point).sum(axis=1)
        leaves = np.flatnonzero(shared * (100 + percent) >= percent * (self.smallest[first:last] + size)) + first
        inside = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        inside = inside[inside < len(self.sizes)]
        shared = np.minimum(self.points[inside], point).sum(axis=1)
        return self.order[inside[shared * (100 + percent) >= percent * (self.sizes[inside] + size)]]


def count_points(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many n-grams of each set fall into each of ``GROUPS`` groups."""
    sizes = np.diff(offsets)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return np.bincount(rows * GROUPS + (grams % np.uint64(GROUPS)).astype(np.int64),
                       minlength=len(sizes) * GROUPS).reshape(-1, GROUPS).astype(np.int32)


def joining_pairs(points: np.ndarray, sizes: np.ndarray, asking: np.ndarray, percent: int,
                  similar: Callable[[int, int], bool]) -> list[tuple[int, int]]:
    """Pairs of an asking set and any set that the tree keeps and ``similar`` accepts.

    Only pairs that connect something new are tested and returned.
    """
    tree, root, found = CountTree(points, sizes), list(range(len(sizes))), []

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a in np.flatnonzero(asking).tolist():
        for b in tree.near(points[a], int(sizes[a]), percent).tolist():
            if top(a) != top(b) and similar(a, b):
                root[top(a)] = top(b)
                found.append((a, b))
    return found


def links(grams: np.ndarray, offsets: np.ndarray, asking: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Similar pairs of an asking set and any set, as far as they connect something new."""
    def similar(a: int, b: int) -> bool:
        own, other = grams[offsets[a]:offsets[a + 1]], grams[offsets[b]:offsets[b + 1]]
        at = np.minimum(np.searchsorted(own, other), len(own) - 1)
        shared = int((own[at] == other).sum())
        return 100 * shared >= percent * (len(own) + len(other) - shared)

    return joining_pairs(count_points(grams, offsets), np.diff(offsets), asking, percent, similar)


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents link when their sets of distinct ``length``-word n-grams share at
    least ``percent`` of their union.  ``component_id`` is the smallest
    ``doc_id`` that can be reached by links, the document's own included.  A
    null or empty text, or one without words, links with nothing.  ``doc_id``
    must be a distinct integer; a row without one is left out.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            grams, offsets = ngram_sets(part.column("text"), length)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + np.uint64(i)), dtype=np.uint64)])
                    for i in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets)),
                 *(pa.array((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64)) for s in sums)],
                ["doc_id", "n_shingles", "set1", "set2"])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(members(batches)):
            keys, rows = common_groups(*ngram_sets(part.column("text"), length), percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), part.column("doc_id").take(pa.array(rows))], ["key", "doc_id"])

    described = texts.mapInArrow(describe, "doc_id long, n_shingles long, set1 long, set2 long").checkpoint()
    # Documents with equal sets are one from here on, the first of them.
    same = described.where("n_shingles > 0").groupBy("set1", "set2").agg(F.min("doc_id").alias("first_id")).checkpoint()
    members = _members(texts, same.select(F.col("first_id").alias("doc_id")))
    sharing = _sharing(texts.mapInArrow(keyed, "key long, doc_id long")).checkpoint()
    pairs = _near_pairs(texts, sharing.where("not many").select(F.col("doc_id").alias("a"), F.col("with").alias("b")),
                        length, percent).checkpoint()
    groups = sharing.where("many").select("doc_id", F.col("with").alias("key"))
    near = _near_points(texts, pairs, groups, length, percent)
    components = connected_components(_verified(texts, near, length, percent))
    classes = same.join(components, F.col("first_id") == F.col("node"), "left").select(
        "set1", "set2", F.coalesce("component", "first_id").alias("component_id"))
    return described.join(classes, ["set1", "set2"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _sharing(keys: DataFrame) -> DataFrame:
    """Documents ``doc_id`` and what they share a key ``with``: up to ``FEW`` documents, or ``many``.

    Each of few is listed with each other one, each of many with the key.
    """
    in_key = Window.partitionBy("key").orderBy("doc_id")
    shared = (keys.withColumn("before", F.lag("doc_id").over(in_key)).withColumn("after", F.lead("doc_id").over(in_key))
              .where("before is not null or after is not null")
              .withColumn("many", F.count("*").over(Window.partitionBy("key")) > FEW)
              .withColumn("others", F.collect_list("doc_id").over(in_key.rowsBetween(1 - FEW, -1))))
    return shared.select("doc_id", "many", F.explode(F.when(F.col("many"), F.array("key")).otherwise(F.col("others")))
                         .alias("with")).distinct()


def _near_pairs(texts: DataFrame, pairs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose points are near enough for a link."""
    members = _members(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(members(batches)):
            grams, offsets = ngram_sets(part.column("text"), length)
            # Cut off at 255, two coordinates differ by no more than before.
            points = [point.tobytes() for point in np.minimum(count_points(grams, offsets), 255).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(points, pa.binary())],
                ["doc_id", "size", "point"])

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "point"):
            one, other = (text_bytes(part.column(name))[0].reshape(-1, GROUPS).astype(np.int16)
                          for name in ("point", "point_b"))
            sizes = part.column("size").to_numpy() + part.column("size_b").to_numpy()
            # |a ^ b| <= (100 - p) / (100 + p) * (|a| + |b|)
            kept = np.abs(one - other).sum(axis=1, dtype=np.int64) * (100 + percent) <= (100 - percent) * sizes
            yield part.select(["a", "b"]).filter(pa.array(kept))

    # Dealt out by document even where the join would need no shuffle: a task that both locates
    # and compares would hold two Python workers at once.
    points = texts.mapInArrow(located, "doc_id long, size long, point binary").repartition("doc_id")
    both = (pairs.join(points.withColumnRenamed("doc_id", "a"), "a")
            .join(points.toDF("b", "size_b", "point_b"), "b"))
    return both.mapInArrow(near, "a long, b long")


def _compared(rows: DataFrame, hoods: DataFrame, content: str, read: Callable[[pa.Array], tuple | np.ndarray],
              pairs: Callable[[list, np.ndarray], list[tuple[int, int]]]) -> DataFrame:
    """What ``pairs`` finds within neighbourhoods.  Large ones are cut into blocks, and every two blocks meet.

    ``pairs`` gets what ``read`` makes of the column ``content``, slice by slice;
    the rows themselves are not kept, so a block of long texts needs little memory.
    """
    sizes = hoods.groupBy("hood").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = (hoods.join(sizes, "hood").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
              .withColumn("other", other)
              .select("doc_id", "hood", "block", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asking, held = [], [], []
        for part in slices(batches, content):
            ids.append(part.column("doc_id").to_numpy().copy())
            asking.append(part.column("block").to_numpy() == part.column("low").to_numpy())
            held.append(read(part.column(content)))
        found = np.array(pairs(held, np.concatenate(asking)), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)[side]) for side in found.T], ["a", "b"])

    return rows.join(placed, "doc_id").groupBy("hood", "low", "high").applyInArrow(compare, "a long, b long")


def _members(texts: DataFrame, ids: DataFrame,
             inside: bool = True) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A filter for rows whose ``doc_id`` may be in ``ids`` (few others pass), or for all the other rows."""
    sent = texts.sparkSession.sparkContext.broadcast(bit_table(ids, "doc_id"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("doc_id")
            found = in_table(sent.value, column.fill_null(0).to_numpy())
            found &= column.is_valid().to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(found == inside))

    return members


def _meeting(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id`` and ``hood`` of documents to compare besides ``pairs``: neighbourhoods, or the groups within them.

    Unrelated documents can connect many groups to one large neighbourhood.
    Where that takes fewer rows, documents only meet in the groups they have in common.
    """
    in_group = Window.partitionBy("key")
    groups = groups.select("doc_id", "key", F.min("doc_id").over(in_group).alias("first"),
                           F.ceil(F.count("*").over(in_group) / BLOCK).alias("rows"))
    hoods = connected_components(pairs.union(groups.select("first", "doc_id"))).select(
        F.col("node").alias("doc_id"), F.col("component").alias("hood")).checkpoint()
    placed = groups.join(hoods, "doc_id")
    apart = (hoods.groupBy("hood").agg((F.count("*") * F.ceil(F.count("*") / BLOCK)).alias("together"))
             .join(placed.groupBy("hood").agg(F.sum("rows").alias("rows")), "hood").where("rows < together")
             .select("hood").checkpoint())
    return hoods.join(apart, "hood", "left_anti").select("doc_id", "hood").union(
        placed.join(apart, "hood", "left_semi").select("doc_id", "key")).checkpoint()


def _near_points(texts: DataFrame, pairs: DataFrame, groups: DataFrame, length: int, percent: int) -> DataFrame:
    """Neighbourhoods of documents connected by points that are near enough for a link."""
    hoods = _meeting(pairs, groups)
    members = _members(texts, hoods)

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(members(batches)):
            grams, offsets = ngram_sets(part.column("text"), length)
            points = [point.tobytes() for point in count_points(grams, offsets)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(points, pa.binary())], ["doc_id", "point"])

    def read(column: pa.Array) -> np.ndarray:
        return np.frombuffer(text_bytes(column)[0].tobytes(), np.int32).reshape(-1, GROUPS)

    def near(held: list[np.ndarray], asking: np.ndarray) -> list[tuple[int, int]]:
        points = np.concatenate(held)
        return joining_pairs(points, points.sum(axis=1, dtype=np.int64), asking, percent, lambda a, b: True)

    points = texts.mapInArrow(located, "doc_id long, point binary")
    return connected_components(_compared(points, hoods, "point", read, near).union(pairs)).select(
        F.col("node").alias("doc_id"), F.col("component").alias("hood")).checkpoint()


def _verified(texts: DataFrame, hoods: DataFrame, length: int, percent: int) -> DataFrame:
    """Links within neighbourhoods, by their n-grams."""
    def linked(held: list[tuple[np.ndarray, np.ndarray]], asking: np.ndarray) -> list[tuple[int, int]]:
        sizes = np.concatenate([np.diff(offsets) for _, offsets in held])
        return links(np.concatenate([grams for grams, _ in held]), np.concatenate([[0], np.cumsum(sizes)]),
                     asking, percent)

    return _compared(texts.mapInArrow(_members(texts, hoods), texts.schema), hoods, "text",
                     lambda column: ngram_sets(column, length), linked)


def one_of_each(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document (the smallest ``doc_id``) of each group of linked ones."""
    dropped = (similar_documents(docs.select("doc_id", "text"), length, percent).where("doc_id <> component_id")
               .select("doc_id").checkpoint())
    # Most documents surely stay; only the others are moved to be looked up.
    stay, unsure = (docs.mapInArrow(_members(docs, dropped, inside), docs.schema) for inside in (False, True))
    return stay.union(unsure.join(dropped, "doc_id", "left_anti").select(*docs.columns))
