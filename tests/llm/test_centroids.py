"""Clusters against the same rounds with all distances computed anew."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tickerlens.llm.centroids import LARGEST, cluster

SCHEMA = "vec_id long, vector array<long>, cluster string, distance string"


def plain(rows: list[tuple[int, list[int]]], clusters: int, rounds: int) -> list[tuple]:
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in order[:clusters]]
    for step in range(rounds + 1):
        apart = [[sum((x - y) ** 2 for x, y in zip(v, c, strict=True)) for c in centroids] for _, v in rows]
        nearest = [d.index(min(d)) for d in apart]
        for k in range(len(centroids)) if step < rounds else ():
            own = [v for (_, v), n in zip(rows, nearest, strict=True) if n == k]
            centroids[k] = [sum(x) // len(own) for x in zip(*own, strict=True)] if own else centroids[k]
    distance = [min(d) for d in apart]
    inertia = [sum(d for d, n in zip(distance, nearest, strict=True) if n == k) for k in range(len(centroids))]
    return sorted((i, k, d, min(inertia[k], LARGEST), min(sum(distance), LARGEST),
                   hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
                  for (i, _), k, d in zip(rows, nearest, distance, strict=True))


@pytest.mark.parametrize("scale", [1, 100, 40_000, 10**8])
def test_equals_distances_computed_anew(spark, scale):
    rng = np.random.default_rng(scale)
    rows = [(i, (rng.integers(-3, 4, 6) * scale + rng.integers(0, 2, 6)).tolist()) for i in range(200)]
    rows += [(7, rows[7][1]), (500, [0] * 6), (501, [0] * 6)]
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, cluster(table, clusters=9, rounds=4).collect())) == plain(rows, 9, 4)


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(1, [5, 5], "", ""), (2, [9, 5], "", "")], SCHEMA)
    assert sorted((r.vec_id, r.distance, r.inertia) for r in cluster(table).collect()) == [(1, 0, 0), (2, 0, 0)]
    assert cluster(table.limit(0)).columns == cluster(table).columns
    assert cluster(table.limit(0)).count() == 0


def test_distances_beyond_64_bits_count_as_the_largest(spark):
    rows = [(i, [i, 0]) for i in range(6)] + [(9, [2**62, -(2**62)])]
    found = {r.vec_id: r for r in cluster(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA), 1, 1).collect()}
    assert found[9].distance == LARGEST
    assert found[9].inertia == LARGEST
