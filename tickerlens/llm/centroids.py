"""Cluster vectors around centroids with inner products that are kept, not recomputed.

Every vector carries its exact integer inner product with every centroid.  When
a centroid moves, only the components in which it moved change that product, so
a round adds just these terms; centroids at rest cost nothing.  The nearest
centroid then follows from the products and the centroids' squared lengths.

All sums are 64-bit integers that may wrap round on the way.  That leaves a
distance exact whenever the distance itself fits; a larger one counts as the
largest 64-bit integer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.session import checkpoint_root

CLUSTERS, ROUNDS = 40, 5
LARGEST = 2**63 - 1


def matrix(column: pa.Array, kind: str) -> np.ndarray:
    """One row of 64-bit integers for each array, or each string of packed integers."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).astype(np.int64)


def packed(rows: np.ndarray, kind: str) -> pa.Array:
    """The rows of a matrix as strings of packed integers."""
    data = np.ascontiguousarray(rows, kind)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * data.itemsize * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def distances(vectors: np.ndarray, products: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centroid, from their inner products."""
    out = (vectors * vectors).sum(axis=1)[:, None] - 2 * products + (centroids * centroids).sum(axis=1)
    # Below this no distance can pass 64 bits.
    if max(np.abs(vectors.astype(float)).max(), np.abs(centroids.astype(float)).max()) ** 2 * vectors.shape[1] >= 2**60:
        for number, centroid in enumerate(centroids.astype(float)):
            out[((vectors - centroid) ** 2).sum(axis=1) >= LARGEST, number] = LARGEST
    return out


def assign(state: DataFrame, centroids: np.ndarray, before: np.ndarray, kind: str) -> DataFrame:
    """Bring ``products`` from the centroids ``before`` to the new ones and find each vector's nearest.

    Returns ``vec_id``, ``vector`` and ``products`` (packed), ``cluster`` and ``distance``.
    """
    moves = [(np.flatnonzero(step), step[step != 0]) for step in centroids - before]
    id_type = state.schema["vec_id"].dataType.simpleString()

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch.column("vector"), kind)
            products = (matrix(batch.column("products"), "<i8") if "products" in batch.schema.names
                        else np.zeros((len(vectors), len(centroids)), np.int64))
            for number, (places, step) in enumerate(moves):
                if len(places):
                    products[:, number] += vectors[:, places] @ step
            apart = distances(vectors, products, centroids)
            nearest = apart.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), packed(vectors, kind), packed(products, "<i8"),
                 pa.array(nearest.astype(np.int32)), pa.array(apart[np.arange(len(apart)), nearest])],
                ["vec_id", "vector", "products", "cluster", "distance"])

    return state.mapInArrow(update, f"vec_id {id_type}, vector binary, products binary, cluster int, distance long")


def means(state: DataFrame, centroids: np.ndarray, kind: str) -> np.ndarray:
    """The floor of the mean of each cluster's vectors; an empty cluster keeps its centroid."""
    shape = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The upper and lower halves of the integers are summed apart, so that no sum overflows.
        high, low, rows = np.zeros(shape, np.int64), np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            vectors, cluster = matrix(batch.column("vector"), kind), batch.column("cluster").to_numpy()
            for number in np.unique(cluster):
                own = vectors[cluster == number]
                high[number] += (own >> 32).sum(axis=0)
                low[number] += (own & 0xFFFFFFFF).sum(axis=0)
                rows[number] += len(own)
        cells = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(cells), *(pa.array(x.ravel()[cells]) for x in (high, low, rows))],
                                         ["cell", "high", "low", "rows"])

    whole = F.sum(F.col("high").cast("decimal(20,0)")) * Decimal(2**32) + F.sum(F.col("low").cast("decimal(20,0)"))
    sums = (state.select("vector", "cluster").mapInArrow(add, "cell long, high long, low long, rows long")
            .groupBy("cell").agg(whole.alias("total"), F.sum("rows").alias("rows")).collect())
    out = centroids.copy()
    for row in sums:
        out.flat[row["cell"]] = int(row["total"]) // row["rows"]
    return out


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([row["vector"] for row in rows], np.int64)


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2) -> DataFrame:
    """Assign each row of ``vectors`` to the nearest of ``clusters`` centroids after ``rounds`` updates.

    ``vectors`` has ``vec_id`` and ``vector``, an array of 64-bit integers; all
    arrays must be of one length and hold no null.  Rows that repeat a
    ``vec_id`` are clustered each.  With fewer rows than ``clusters``, each row
    starts a centroid.  An empty table gives an empty result.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), the distances
    summed over the cluster (``cluster_inertia``) and over all (``inertia``),
    and ``centroid_sha256``, a digest of the cluster's final centroid.  What
    reaches the Spark driver is a few numbers for each centroid.

    Each round is checkpointed, so a lost executor costs no earlier round.  Set
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` to have Spark remove
    the checkpoints of past rounds.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    result = "vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256"
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia",
                                  "'' as centroid_sha256")
    top = vectors.agg(F.max(F.array_max("vector")), F.min(F.array_min("vector"))).first()
    kind = np.promote_types(np.min_scalar_type(min(-1, top[1])), np.min_scalar_type(-abs(top[0]) - 1)).newbyteorder("<").str

    state, before = vectors.select("vec_id", "vector"), np.zeros_like(centroids)
    for _ in range(rounds):
        state = assign(state, centroids, before, kind).checkpoint()
        before, centroids = centroids, means(state, centroids, kind)
    last = assign(state, centroids, before, kind).select("vec_id", "cluster", "distance").checkpoint()

    sums = {row["cluster"]: int(row["total"]) for row in
            last.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}
    whole = min(sum(sums.values()), LARGEST)
    about = spark.createDataFrame(
        [(number, min(total, LARGEST), whole, hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
         for number, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return last.join(F.broadcast(about), "cluster").select(*result.split(", "))
