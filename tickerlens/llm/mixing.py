"""Mix sources to target weights by systematic sampling.

Every document of a source is expected in the mix equally often: its source's
target over its source's size.  Within the source these expected copies are
summed up document by document, from one random offset, and a document enters
the mix once for each whole number that the running sum passes.  Documents run
in the order of their size, so the words taken come near the target as well.

What is still missing or too much, at most about one long document, is settled by
a few documents of the source: a subset-sum search among candidates of all sizes
finds which ones to take once more, or once less, to meet the target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.packing import fill
from tickerlens.llm.text import slices, text_bytes, word_spans
from tickerlens.session import checkpoint_root

#: Weights dealt to the sources in turn, by name.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words in the mix over words in the corpus, and the most a source may be repeated.
SHARE, MOST_REPEATS = 1.5, 2.0
#: Documents of about one size that may settle a source's remainder, and steps of its search.
CANDIDATES, SEARCH_STEPS = 4, 1 << 16


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``: words between ASCII white space (none for null)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            before = word_spans(*text_bytes(part.column("text")))[2]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("source"), pa.array(np.diff(before).astype(np.int64))],
                ["doc_id", "source", "size"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "source", "text").mapInArrow(count, f"doc_id {kind}, source string, size long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """The words to take from each source, given ``source`` and ``source_size``.

    Sources in the order of their names, null last, get the weights in turn
    and divide ``share`` times all words by them.  No source is used more than
    ``most_repeats`` times; what it can't give, the others give by weight.

    In the order of limit over weight, a source is at its limit if it stays
    below the level that the sources from here on would share evenly.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    return (sizes
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
            .withColumn("limit", most_repeats * F.col("source_size"))
            .withColumn("before", F.sum("limit").over(by_limit) - F.col("limit"))
            .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(by_limit)
                        + F.col("weight"))
            .withColumn("level", (share * F.sum("source_size").over(everything) - F.col("before"))
                        / F.col("weight_left"))
            .withColumn("full", F.col("limit") / F.col("weight") <= F.col("level"))
            .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * F.col("level")).alias("target")))


def settle(group: pa.Table) -> pa.Table:
    """Which candidates of a source to take once more (or less), so that their sizes meet its gap best."""
    gap = group["gap"][0].as_py()
    room, change = int(abs(gap)), 1 if gap > 0 else -1
    unit = room // SEARCH_STEPS + 1
    waiting: dict[int, list[int]] = {}
    for at, size in zip(group["at"].to_pylist(), group["size"].to_pylist(), strict=True):
        waiting.setdefault(-(-size // unit), []).append(at)
    chosen = fill(room // unit, sorted(waiting), {size: len(rows) for size, rows in waiting.items()})
    found = [at for size, n in chosen for at in sorted(waiting[size])[:n]]
    return pa.table({"at": pa.array(found, pa.int64()), "change": pa.array([change] * len(found), pa.int64())})


def settled(plan: DataFrame, most_repeats: float) -> DataFrame:
    """The plan with a few copies more or less, so that each source comes close to its target."""
    gaps = plan.groupBy("source").agg((F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    row = F.struct(F.xxhash64("doc_id").alias("draw"), "at", "size")
    # Of each source and size class a few rows are drawn that can be taken once more, and once less.
    drawn = (plan.where("size > 0")
             .groupBy("source", F.floor(F.log2("size") * 4).alias("class"), F.pmod(F.hash("doc_id"), F.lit(CANDIDATES)).alias("slot"))
             .agg(F.min(F.when(F.col("copies") + 1 <= most_repeats, row)).alias("more"),
                  F.min(F.when(F.col("copies") >= 1, row)).alias("less")))
    candidates = (drawn.withColumnRenamed("source", "of_source").join(gaps, F.col("of_source").eqNullSafe(F.col("source")))
                  .withColumn("row", F.when(F.col("gap") > 0, F.col("more")).otherwise(F.col("less")))
                  .where("row is not null and abs(gap) >= 1").select("source", "gap", "row.at", "row.size"))
    changes = candidates.groupBy("source").applyInArrow(settle, "at long, change long")
    return plan.join(changes, "at", "left").withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0)))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
             most_repeats: float = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """How often each row of ``docs`` enters the mix: ``copies``, and ``taken`` words.

    Also returns ``doc_id``, ``size``, ``source_size`` and ``target``.  Null
    sources form one source.  The same documents and seed give the same mix.
    """
    checkpoint_root(docs.sparkSession)
    order = ["source", "size", "doc_id"]
    sizes = document_sizes(docs).checkpoint()
    # Rows run through the partitions in order; the number holds the partition and the row in it.
    rows = (sizes.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("at", F.monotonically_increasing_id())
            .withColumn("part", F.shiftright("at", 33)).checkpoint())
    parts = rows.groupBy("part", "source").agg(F.min("at").alias("first"), F.count("*").alias("n"),
                                               F.sum("size").alias("words"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, most_repeats)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("ahead", F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("p").join(
        targets.alias("t"), F.expr("p.source <=> t.source")).select(
        F.col("p.part").alias("in_part"), F.col("p.source").alias("of_source"), "first", "ahead", "source_size",
        "target", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        (F.pmod(F.xxhash64("p.source", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)).alias("offset"))
    rank = F.col("at") - F.col("first") + F.col("ahead")
    plan = (rows.join(starts, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("copies", F.floor((rank + 1) * F.col("rate") + F.col("offset"))
                        - F.floor(rank * F.col("rate") + F.col("offset")))
            .select("at", "source", "doc_id", "size", "source_size", "target", "copies").checkpoint())
    return settled(plan, most_repeats).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mix(docs: DataFrame, **options: object) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as :func:`mix_plan` says.

    Rows that share a ``doc_id`` all appear as often as the most frequent of them.
    """
    plan = mix_plan(docs, **options).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0").select(
        F.col("doc_id").alias("of_doc"), F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    return docs.join(plan, docs["doc_id"].eqNullSafe(plan["of_doc"])).select(*(docs[name] for name in docs.columns))
