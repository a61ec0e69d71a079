"""Clusters against k-means written out with Python's whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from clickflow.llm.centroids import DIMENSIONS, cluster, nearest, spectrum

SCHEMA = "vec_id long, embedding array<float>, cluster string, steps int"


def plain_clusters(rows: list[tuple], clusters: int, rounds: int) -> list[tuple]:
    usable = lambda v: v is not None and len(v) == DIMENSIONS and None not in v and np.isfinite(v).all()
    kept = [(id_, [math.floor(256 * float(np.float32(x))) for x in v]) for id_, v, *_ in rows if usable(v)]
    by_hash = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in by_hash[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    closest = lambda v: min((distance(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        own = [closest(v)[1] for _, v in kept]
        for i in set(own):
            members = [v for (_, v), o in zip(kept, own) if o == i]
            centroids[i] = [sum(column) // len(members) for column in zip(*members)]
    found = [(id_, *closest(v)) for id_, v in kept]
    inertia = lambda c: sum(d for _, d, own in found if c in (None, own))
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return [(id_, c, d, inertia(c), inertia(None), digest(c)) for id_, d, c in found]


@pytest.mark.parametrize("clusters", [7, 500])
def test_same_clusters_as_plain_k_means(spark, clusters):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, DIMENSIONS))
    vectors = [(centres[i % 9] * 0.1 + rng.normal(size=DIMENSIONS) * 0.05).tolist() for i in range(150)]
    vectors += [vectors[0]] * 20 + [[0.0] * DIMENSIONS, [-0.001] * DIMENSIONS, [400000.0] + [0.0] * 63, [-400000.0] * DIMENSIONS]
    vectors += [None, [], [0.5] * 63, [0.5] * 65, [None] + [0.5] * 63, [float("nan")] * DIMENSIONS, [float("-inf")] + [0.5] * 63]
    rows = [(i, v, "clash", 1) for i, v in enumerate(vectors)] + [(3, vectors[3], None, None), (3, vectors[4], None, None), (None, vectors[5], None, None)]
    got = cluster(spark.createDataFrame(rows, SCHEMA).repartition(5), clusters=clusters, rounds=3).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_clusters(rows, clusters, 3)))


def test_search_finds_the_least_distance_and_number():
    rng = np.random.default_rng(1)
    vectors, centroids = rng.integers(-3, 3, (3000, DIMENSIONS)), rng.integers(-2, 2, (30, DIMENSIONS))
    centroids[20:] = centroids[:10]
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    number, distance = nearest(vectors, centroids)
    assert np.array_equal(number, distances.argmin(axis=1)) and np.array_equal(distance, distances.min(axis=1))


def test_transform_keeps_distances_and_starts_with_the_sum():
    x = np.random.default_rng(2).integers(-99, 99, (5, DIMENSIONS))
    found = spectrum(x)
    assert np.array_equal(found[:, 0], x.sum(axis=1))
    assert np.array_equal((found**2).sum(axis=1), DIMENSIONS * (x**2).sum(axis=1))


def test_empty_table(spark):
    assert cluster(spark.createDataFrame([], SCHEMA)).collect() == []
