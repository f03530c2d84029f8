"""Exact top-k search by inner product over vector-approximation files.

Each component of a vector is also stored as a coarse cell.  The cells alone
give bounds for every inner product, so a search scans the cells first and then
reads exact vectors in the order of what they could reach at best, until no
unread vector can enter the result.  Queries and vectors meet in blocks of
bounded size; each pair of blocks gives its own best k, and these are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one task.
VECTOR_BLOCK, QUERY_BLOCK = 4096, 1024
#: Cells along each component, as bits, and exact vectors read at once.
CELL_BITS, READ_AT_ONCE = 5, 64


class ApproximationFile:
    """Integer vectors with their cells."""

    def __init__(self, ids: np.ndarray, exact: np.ndarray) -> None:
        self.ids, self.exact = ids, exact
        span = int(np.abs(exact.astype(float)).max(initial=0)) * 2 + 1
        self.shift = max(0, span.bit_length() - CELL_BITS)
        self.cells = (exact >> self.shift).astype(np.int8 if CELL_BITS < 8 else np.int64)
        self.largest = float(np.abs(exact.astype(float)).max(initial=0))

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest inner product that each vector's cell allows."""
        queries = queries.astype(np.float64)
        corner = queries @ (self.cells.T.astype(np.float64) * 2.0**self.shift)
        width = 2.0**self.shift - 1
        # Large sums are rounded; no inner product is further off than this.
        slack = np.abs(queries).sum(axis=1, keepdims=True) * self.largest * 2.0**-44
        slack[slack < 0.5] = 0
        return (corner + width * np.minimum(queries, 0).sum(axis=1, keepdims=True) - slack,
                corner + width * np.maximum(queries, 0).sum(axis=1, keepdims=True) + slack)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query the ids and scores of its best ``k``, ties to smaller ids."""
        lowest, highest = self.bounds(queries)
        for query_id, query, low, high in zip(query_ids, queries, lowest, highest, strict=True):
            others = self.ids != query_id
            low, high = np.where(others, low, -np.inf), np.where(others, high, -np.inf)
            sure = np.partition(low, -k)[-k] if len(low) > k else -np.inf
            open_ones = np.flatnonzero((high >= sure) & others)
            open_ones = open_ones[np.argsort(-high[open_ones], kind="stable")]
            ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for at in range(0, len(open_ones), READ_AT_ONCE):
                if len(scores) == k and high[open_ones[at]] < scores[-1]:
                    break
                read = open_ones[at:at + READ_AT_ONCE]
                ids = np.concatenate([ids, self.ids[read]])
                scores = np.concatenate([scores, self.exact[read] @ query])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
            yield query_id, ids, scores


def fixed_point(values: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component as a 64-bit integer; null unless all are finite numbers.

    What is beyond 64 bits becomes the nearest integer that fits.
    """
    scaled = F.transform(values, lambda x: x.cast("double") * scale)
    sound = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(sound, F.transform(scaled, lambda x: F.floor(x)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest inner products with the other rows of ``vectors``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers; rows with
    a null in either take no part, and only vectors of equal length meet.
    Queries are the rows for which ``is_query`` holds.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``, and a query with fewer than ``k`` partners gets all of them.
    Rows that repeat a ``vec_id`` each take a rank.  Scores are exact as long as
    they fit 64 bits.
    """
    rows = vectors.where("vec_id is not null and vector is not null").select(
        "vec_id", "vector", F.size("vector").alias("width"), is_query.alias("is_query"))
    size = rows.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).first()
    vector_blocks, query_blocks = size["rows"] // VECTOR_BLOCK + 1, size["queries"] // QUERY_BLOCK + 1
    spread = F.xxhash64("vec_id")
    every = {n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
             for n in (vector_blocks, query_blocks)}
    candidates = rows.select(
        "width", F.pmod(spread, F.lit(vector_blocks)).alias("vector_block"),
        every[query_blocks].alias("query_block"),
        "vec_id", "vector", F.lit(False).alias("asks"))
    queries = rows.where("is_query").select(
        "width", every[vector_blocks].alias("vector_block"),
        F.pmod(spread, F.lit(query_blocks)).alias("query_block"), "vec_id", "vector", F.lit(True).alias("asks"))

    def search(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy(bool)
        ids, exact = block["vec_id"].to_numpy(np.int64), np.stack(block["vector"].to_numpy()).astype(np.int64)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        file = ApproximationFile(ids[~asks], exact[~asks])
        found = list(file.search(ids[asks], exact[asks], k))
        return pd.DataFrame({"query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]),
                             "vec_id": np.concatenate([i for _, i, _ in found]),
                             "score": np.concatenate([s for _, _, s in found])})

    best = candidates.unionByName(queries).groupBy("width", "vector_block", "query_block").applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
