"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.session import checkpoint_root

#: Edges that one task joins by itself.
LOCAL_EDGES = 500_000


def joined_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of one task's edges with the smallest node that these edges lead to."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = top(a), top(b)
            root[max(a, b)] = min(a, b)
    nodes = list(root)
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(top, nodes), pa.int64())], ["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``edges``.

    ``edges`` has the integer columns ``a`` and ``b``.  Tasks first join what
    the edges in their hands connect.  If those were all edges, that is the
    result.  Otherwise every node joins the neighbour that comes first in an
    order drawn anew for the round, and joined nodes become one.  A round
    leaves a fraction of the nodes whatever the graph's shape, so chains and
    hubs both come to fit one task after few rounds.
    """
    checkpoint_root(edges.sparkSession)
    links, roots, step = edges.select("a", "b").distinct().checkpoint(), None, 0
    while True:
        step += 1
        tasks = links.count() // LOCAL_EDGES + 1
        links = links.coalesce(tasks).mapInArrow(joined_locally, "a long, b long").checkpoint()
        if roots is None:
            roots = links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
        if tasks == 1:
            break
        both = links.where("a <> b").union(links.where("a <> b").select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b", F.lit(step)).alias("order"), F.col("b")))
        own = F.struct(F.xxhash64("a", F.lit(step)).alias("order"), F.col("a").alias("b"))
        joined = (both.groupBy("a").agg(first.alias("first")).select("a", F.least("first", own)["b"].alias("to"))
                  .checkpoint())
        roots = roots.join(joined.withColumnRenamed("a", "root"), "root", "left").select(
            "node", F.coalesce("to", "root").alias("root")).checkpoint()
        links = (links.join(joined, "a").select(F.col("to").alias("a2"), F.col("b").alias("a"))
                 .join(joined, "a").select(F.col("a2").alias("a"), F.col("to").alias("b"))
                 .where("a <> b").distinct().checkpoint())
    if step == 1:
        return links.toDF("node", "component")
    named = roots.join(links, roots["root"] == links["a"], "left").select("node", F.coalesce("b", "root").alias("root"))
    return named.join(named.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")
