"""Clusters vectors around centroids, comparing them coarse to fine.

Vectors are scaled to integers, and the Walsh-Hadamard transform keeps integers
whole and multiplies every squared distance by the number of components.  Its
coefficients are compared a few at a time, from the coarsest pattern to the
finest; a centroid whose partial sum already exceeds the full distance of another
can't be the nearest and drops out.  All others are compared to the end, so the
result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.llm.shipping import ship

DIMENSIONS = 64
SCALE = 256
STEPS = (8, 24, DIMENSIONS)  # coefficients compared before each elimination
EXACT_BELOW = 2.0**19  # up to here, all sums are whole numbers that a double holds


def _patterns() -> np.ndarray:
    """The transform's matrix, a pattern of signs per column, from fewest to most changes of sign."""
    signs = reduce(np.kron, [np.array([[1, 1], [1, -1]])] * (DIMENSIONS.bit_length() - 1))
    return signs[:, np.argsort((np.diff(signs, axis=0) != 0).sum(axis=0))].astype(float)


_integers = np.vectorize(int, otypes=[object])


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of each vector's nearest centroid; of equally near ones, the first.

    Both hold whole numbers.  Large ones are compared as Python integers, which are exact but slow.
    """
    small = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) < EXACT_BELOW
    patterns, x, c = (a.astype(float) if small else _integers(a) for a in (_patterns(), vectors, centroids))
    x, c = x @ patterns, c @ patterns
    coarse = slice(0, STEPS[0])
    far = (x[:, coarse] ** 2).sum(axis=1)[:, None] + (c[:, coarse] ** 2).sum(axis=1) - 2 * (x[:, coarse] @ c[:, coarse].T)
    likely = far.argmin(axis=1)
    bound = ((x - c[likely]) ** 2).sum(axis=1)
    row, centroid = np.nonzero(far <= bound[:, None])
    sums = far[row, centroid]
    for begin, end in zip(STEPS, STEPS[1:]):
        sums = sums + ((x[row, begin:end] - c[centroid, begin:end]) ** 2).sum(axis=1)
        left = sums <= bound[row]
        row, centroid, sums = row[left], centroid[left], sums[left]
    # Rows ascend, and centroids within a row.
    order = np.lexsort((centroid, sums, row))
    best = order[np.searchsorted(row[order], np.arange(len(x)))]
    return centroid[best], sums[best] // DIMENSIONS


def _whole_numbers(column: pa.Array) -> np.ndarray:
    return np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE).reshape(-1, DIMENSIONS)


def usable(vector: Column) -> Column:
    """Whether a vector has 64 components, none of them null, infinite or not a number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == DIMENSIONS) & finite, F.lit(False))


def _first_centroids(rows: DataFrame, clusters: int, seed: int) -> np.ndarray:
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return _integers(np.floor(np.array([r["vector"] for r in first], float).reshape(-1, DIMENSIONS) * SCALE)) if first else np.zeros((0, DIMENSIONS), object)


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors; those without vectors stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _whole_numbers(batch["vector"])
            cluster, _ = nearest(vectors, centroids)
            found = np.unique(cluster)
            sums = np.array([vectors[cluster == k].sum(axis=0) for k in found], float).reshape(-1)
            part = np.tile(np.arange(DIMENSIONS), len(found))
            owner, size = np.repeat(found, DIMENSIONS), np.repeat(np.bincount(cluster)[found], DIMENSIONS)
            yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64)) for a in (owner, part, sums, size)], ["cluster", "part", "total", "size"])

    added = rows.select("vector").mapInArrow(add, "cluster long, part long, total long, size long")
    moved = centroids.copy()
    for r in added.groupBy("cluster", "part").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).collect():  # a row per component
        moved[r["cluster"], r["part"]] = r["total"] // r["size"]
    return moved


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 40, rounds: int = 5, seed: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """(``id_col``, ``cluster``, ``distance``) of every usable vector, and the centroids they were compared with.

    Components are multiplied by 256 and rounded down.  The first centroids are the
    vectors with the smallest hash of seed and id; each round moves them to the mean
    of their vectors, rounded down.  ``cluster`` numbers the nearest centroid (the
    first of equally near ones), ``distance`` is the squared distance to it.

    Vectors that are null, have another length or hold a null or non-finite
    component are left out.  Repeated rows count as often as they occur.  With fewer
    vectors than clusters, each is a centroid; without any, there are no rows.
    Squared distances and sums of components have to fit 64 bits.  The table is read
    once per round, and only sums per centroid are gathered.
    """
    ship(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(usable(F.col("vector")))
    centroids = _first_centroids(rows, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_whole_numbers(batch["vector"]), centroids)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance.astype(np.int64))], ["id", "cluster", "distance"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(assign, f"id {id_type}, cluster int, distance long").withColumnRenamed("id", id_col), centroids


def with_spread(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``cluster_inertia`` and ``inertia``, the distances summed per cluster and over all, and ``centroid_sha256``.

    The digest is that of the centroid's components as decimal numbers joined by commas.
    """
    spark = assigned.sparkSession
    totals = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}  # a row per centroid
    texts = [",".join(str(int(x)) for x in centroid) for centroid in centroids]
    facts = [(k, total, sum(totals.values()), hashlib.sha256(texts[k].encode()).hexdigest()) for k, total in totals.items()]
    known = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster")
