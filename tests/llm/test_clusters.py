"""Clusters of vectors against a plain computation of every distance."""

import hashlib

import numpy as np
import pytest

from sitecat.llm.hadamard_clusters import cluster_vectors, nearest, with_spread


def plain_clusters(rows: list[tuple[int, list[float]]], clusters: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = np.floor(np.array([v for _, v in rows]) * 256).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest())
    centroids = x[order[:clusters]].copy()
    for turn in range(rounds + 1):
        distance = ((x[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        for k in np.unique(cluster) if turn < rounds else ():
            centroids[k] = x[cluster == k].sum(axis=0) // (cluster == k).sum()
    return cluster, distance.min(axis=1), centroids


@pytest.mark.parametrize("scale", [300, 3_000_000])
def test_nearest_is_exact_and_takes_the_first_of_equals(scale):
    rng = np.random.default_rng(1)
    x, centroids = rng.integers(-scale, scale, (400, 64)), rng.integers(-scale, scale, (30, 64))
    centroids = np.concatenate([centroids, x[:5], x[:5]])
    distance = ((x[:, None] - centroids) ** 2).sum(axis=2)
    cluster, least = nearest(x, centroids)
    assert (cluster == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


def test_clusters_match_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 64))
    vectors = [(i, (centres[i % 12 if i % 3 else 0] + rng.normal(size=64) / 3).tolist()) for i in range(900)]
    vectors += [(900 + i, vectors[0][1]) for i in range(300)]  # one vector many times
    odd = [(2000, None), (2001, [0.5] * 63), (2002, [None] + [0.5] * 63), (2003, [float("nan")] + [0.5] * 63), (2004, [float("inf")] + [0.5] * 63), (2005, [])]
    table = spark.createDataFrame([(i, v, "old") for i, v in vectors + odd], "vec_id long, embedding array<double>, cluster string").repartition(5)
    assigned, centroids = cluster_vectors(table)
    got = {r["vec_id"]: r for r in with_spread(assigned, centroids).collect()}
    cluster, distance, expected = plain_clusters(vectors, 40, 5)
    assert sorted(got) == [i for i, _ in vectors]
    assert [got[i]["cluster"] for i, _ in vectors] == cluster.tolist()
    assert [got[i]["distance"] for i, _ in vectors] == distance.tolist()
    assert (centroids == expected).all()
    assert {r["inertia"] for r in got.values()} == {distance.sum()}
    assert all(r["cluster_inertia"] == distance[cluster == r["cluster"]].sum() for r in got.values())


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(None, [0.25] * 64), (1, [0.5] * 64), (1, [0.5] * 64)], "vec_id long, embedding array<float>")
    rows = cluster_vectors(few)[0].collect()
    assert [r["distance"] for r in rows] == [0, 0, 0]
    assigned, centroids = cluster_vectors(few.limit(0))
    assert with_spread(assigned, centroids).count() == 0
