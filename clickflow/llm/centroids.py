"""Clusters of vectors around centroids, in whole numbers.

Vectors are turned into whole numbers and clustered by k-means, in which each
centroid moves to the floor of its vectors' mean. No step rounds differently
from run to run, so the clusters are the same however the rows are dealt.

The nearest centroid is found by a progressive search. A Walsh-Hadamard
transform keeps distances (times the number of dimensions) and puts what sets
vectors apart on the large scale into the first coefficients. Squared
differences are summed from coarse coefficients to fine ones. A sum only grows,
so a centroid whose sum is above the whole distance of another one is out.
Those that remain are summed to the last coefficient.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.sources.workspace import stored

DIMENSIONS = 64
#: Whole numbers to a unit.
STEPS = 256
#: The search drops centroids after so many coefficients.
LEVELS = (8, 16, 32, DIMENSIONS)
#: Components are below this. Beyond it, squared distances leave 64 bits.
LIMIT = float(1 << 19)

CLUSTERS, ROUNDS, SEED = 40, 5, 2

#: Sums of squares stay within 64 bits up to this component.
_SMALL = 1 << 24
_PRODUCTS = 1 << 20


def _transform(x: np.ndarray) -> np.ndarray:
    span, n = 1, x.shape[1]
    while span < n:
        halves = x.reshape(len(x), n // (2 * span), 2, span)
        a, b = halves[:, :, 0], halves[:, :, 1]
        x = np.stack((a + b, a - b), axis=2).reshape(len(x), n)
        span *= 2
    return x


@lru_cache
def _coarse_first(n: int) -> np.ndarray:
    """The coefficients by how often their pattern changes its sign."""
    patterns = _transform(np.eye(n, dtype=np.int64))
    return np.argsort(np.count_nonzero(np.diff(patterns, axis=0), axis=0))


def spectrum(x: np.ndarray) -> np.ndarray:
    """The exact Walsh-Hadamard transform of each row of whole numbers, coarse
    coefficients first."""
    return _transform(x)[:, _coarse_first(x.shape[1])]


def _square_sums(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(axis=-1)


def _search(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = LEVELS[0]
    sums = _square_sums(x[:, None, :first], centroids[None, :, :first])
    bound = _square_sums(x, centroids[sums.argmin(axis=1)])
    vector, centroid = np.nonzero(sums <= bound[:, None])
    sums = sums[vector, centroid]
    for start, end in pairwise(LEVELS):
        sums = sums + _square_sums(x[vector, start:end], centroids[centroid, start:end])
        alive = sums <= bound[vector]
        vector, centroid, sums = vector[alive], centroid[alive], sums[alive]
    # by vector, and by number within: the first of the least sums wins a tie
    starts = np.searchsorted(vector, np.arange(len(x)))
    least = np.minimum.reduceat(sums, starts)
    ties = np.flatnonzero(sums == least[vector])
    winner = ties[np.searchsorted(vector[ties], np.arange(len(x)))]
    return centroid[winner], (least // x.shape[1]).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the number of the nearest centroid, the smaller one on a
    tie, and the squared distance to it. All are rows of whole numbers."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) >= _SMALL:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    centroids = spectrum(centroids)
    size = max(1, _PRODUCTS // (LEVELS[0] * len(centroids)))
    found = [_search(spectrum(vectors[i : i + size]), centroids) for i in range(0, len(vectors), size)]
    return np.concatenate([c for c, _ in found]), np.concatenate([d for _, d in found])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, DIMENSIONS)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round. Each task sends one sum for each centroid
    and component; the driver gets as many."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(shared.value), DIMENSIONS + 1), dtype=np.int64)  # the last column counts vectors
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                np.add.at(totals, nearest(x, shared.value)[0], np.column_stack([x, np.ones(len(x), np.int64)]))
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.ravel()[at])], ["at", "total"])

    found = vectors.select("steps").mapInArrow(sums, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros((len(centroids), DIMENSIONS + 1), dtype=np.int64)
    totals.ravel()[found["at"].to_numpy()] = found["total"].to_numpy()
    n = totals[:, DIMENSIONS:]
    return np.where(n > 0, totals[:, :DIMENSIONS] // np.maximum(n, 1), centroids)


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_matrix(batch.column(1)), shared.value)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    schema = T.StructType([vectors.schema["vec_id"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    return vectors.select("vec_id", "steps").mapInArrow(assign, schema)


def cluster(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Cluster the rows of ``vectors`` and return a row for each: ``vec_id``,
    ``cluster``, the squared ``distance`` to its centroid, the sums of distances
    over the cluster (``cluster_inertia``) and over all (``inertia``), and a
    digest of the centroid's components (``centroid_sha256``).

    Each component is rounded down to a whole number of STEPS to a unit. The
    vectors whose ids have the smallest salted hashes are the first centroids;
    with fewer vectors than clusters, each starts as one. Repeated ids are
    separate vectors. Left out are null vectors, those of another length than
    DIMENSIONS, and those with a component that is null, not finite or not
    below LIMIT. A sum beyond 64 bits is null.
    """
    vector = F.col(vector_col)
    usable = (F.size(vector) == DIMENSIONS) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LIMIT, F.lit(False)))
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS).cast("int"))
    rows = stored(vectors.where(usable).select(F.col(id_col).alias("vec_id"), steps.alias("steps")), "vectors")

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = _matrix(rows.orderBy(order, "steps").limit(clusters).select("steps").toArrow()["steps"].combine_chunks())
    for _ in range(rounds):
        centroids = _moved(rows, centroids)

    assigned = stored(_assigned(rows, centroids), "assigned-vectors")
    sums = {r.cluster: r.n for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("n")).collect()}
    whole = lambda n: int(n) if n < 1 << 63 else None
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    found = [(i, whole(sums.get(i, 0)), whole(sum(sums.values())), digest(c)) for i, c in enumerate(centroids.tolist())]
    found = rows.sparkSession.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark, tables: str) -> DataFrame:
    """Cluster the vectors of the embeddings table."""
    return cluster(spark.read.parquet(f"{tables}/embeddings.parquet"))
