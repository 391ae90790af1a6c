"""Centroid clustering against a plain version, on vectors made up for the test."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from citywx.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, v string, cluster string"


def plain_clusters(rows: list[tuple[int, list[float]]], k: int, rounds: int) -> dict[int, tuple]:
    vectors = {i: [math.floor(64 * x) for x in v] for i, v in rows
               if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]

    def assigned():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for i, v in vectors.items()}

    for _ in range(rounds):
        now = assigned()
        for j in range(len(centroids)):
            own = [vectors[i] for i, (_, c) in now.items() if c == j]
            if own:
                centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    now = assigned()
    sums = [sum(d for d, c in now.values() if c == j) for j in range(len(centroids))]
    return {i: (c, d, sums[c], sum(sums), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, (d, c) in now.items()}


def _vectors(n: int, spread: float, size: float = 1.0) -> list[tuple]:
    rng = random.Random(n)
    centres = [[rng.gauss(0, size) for _ in range(64)] for _ in range(9)]
    # Single precision, as stored.
    return [(i, [float(np.float32(c + rng.gauss(0, spread))) for c in rng.choice(centres)]) for i in range(n)]


@pytest.mark.parametrize("rows", [_vectors(700, 0.1), _vectors(300, 3.0), _vectors(60, 1.0, 100_000.0), _vectors(5, 1.0), _vectors(1, 1.0)],
                         ids=["apart", "mixed", "large numbers", "fewer than clusters", "one"])
def test_equals_the_plain_version(spark, rows):
    bad = [(10_001, None), (10_002, []), (10_003, [0.5] * 63), (10_004, [0.5] * 63 + [None]), (10_005, [0.5] * 63 + [float("nan")]),
           (10_006, [0.5] * 63 + [float("-inf")])]
    same = [(20_000 + i, rows[0][1]) for i in range(5)] if len(rows) > 60 else []
    df = spark.createDataFrame([(*r, "own", "own") for r in rows + same + bad], SCHEMA).repartition(3)
    found = clusters.cluster_vectors(clusters.usable_vectors(df), 16, 3)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain_clusters(rows + same, 16, 3)


def test_most_vectors_are_left_alone():
    """Only entries overtaken by the drift leave the heaps."""
    vectors = np.array([[0, 0], [1, 0], [49, 0], [100, 0], [101, 0]], np.int64)
    block = clusters.Block(np.arange(5), vectors)
    before = clusters.Centroids(np.array([[0, 0], [100, 0]]), np.zeros(2))
    block.assign(before)
    after = before.moved_to(np.array([[0, 0], [95, 0]]))
    assert clusters.Block(block.ids, vectors, block.clusters, block.members, block.expiries).popped(after.drift).tolist() == [2]
    assert block.assign(after).tolist() == [[-49, 0, -1], [49, 0, 1]]


def test_no_vectors(spark):
    found = clusters.cluster_vectors(clusters.usable_vectors(spark.createDataFrame([], SCHEMA)))
    assert found.count() == 0 and found.columns[0] == "vec_id"
