"""Grouping vectors around centroids with a vector-approximation file.

Every dimension is cut into 16 cells, and a vector is also stored as the numbers of its
cells, four bits each.  For a set of centroids two lookup tables give the least and the
greatest squared distance that each cell allows in each dimension, so adding up table
entries gives an interval for the distance to each centroid.  Where one interval lies
below all others the nearest centroid is known; only where intervals overlap are
distances worked out from the full vector.  All sums are of integers, so results don't
depend on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylens.llm.tables import bounded_batches, step

CELLS = 16
#: Squared distances between vectors with smaller components fit into 64 bits.
_LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id, v``: floor(scale * x) of the components of ``vectors`` (``vec_id, embedding``).

    Vectors that are null, have another number of components, or hold a null, non-finite or
    huge (2**27 and more after scaling) one drop out.
    """
    held = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < _LARGEST)
    values = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("e"))
    fit = values.where((F.size("e") == dimensions) & F.forall("e", held))
    return fit.select("vec_id", F.transform("e", lambda x: F.floor(x * scale).cast("int")).alias("v"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.int64)


def _edges(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """For each dimension the first value of each cell and, last, the largest value: the middle of the
    values is cut finely, up to two deviations from their mean, and the outer cells take the rest."""
    stats = vectors.select(F.posexplode("v").alias("d", "x")).groupBy("d").agg(F.min("x"), F.max("x"), F.avg("x"), F.stddev_pop("x")).orderBy("d")
    low, high, mean, spread = np.array([r[1:] for r in stats.collect()], np.float64).T
    inner = np.rint(mean[:, None] + spread[:, None] * np.linspace(-2, 2, CELLS - 1))
    inner = np.clip(inner, low[:, None], high[:, None])
    return np.hstack([low[:, None], inner, high[:, None]]).astype(np.int64).reshape(dimensions, CELLS + 1)


def _approximated(edges: np.ndarray):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch["v"])
            cells = np.stack([np.searchsorted(e[1:-1], x, "right") for e, x in zip(edges, v.T, strict=True)], axis=1).astype(np.uint8)
            cells = np.hstack([cells, np.zeros((len(v), v.shape[1] % 2), np.uint8)])
            packed = cells[:, ::2] << 4 | cells[:, 1::2]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([r.tobytes() for r in packed], pa.binary())], ["vec_id", "v", "cells"])

    return of


def distance_tables(edges: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance in each dimension between a value in each cell and each centroid."""
    low, high, c = edges[:, :-1, None], edges[:, 1:, None], centroids.T[:, None, :]
    least = np.maximum(np.maximum(low - c, c - high), 0)
    return least**2, np.maximum(np.abs(c - low), np.abs(high - c)) ** 2


def nearest_centroids(v: np.ndarray, cells: np.ndarray, tables: tuple[np.ndarray, np.ndarray], centroids: np.ndarray) -> np.ndarray:
    """Number of the nearest centroid for each row; of equally near ones the smallest."""
    bounds = [np.zeros((len(v), len(centroids)), np.int64) for _ in tables]
    for d in range(v.shape[1]):
        cell = cells[:, d // 2] >> 4 if d % 2 == 0 else cells[:, d // 2] & 15
        for bound, table in zip(bounds, tables, strict=True):
            bound += table[d][cell]
    possible = bounds[0] <= bounds[1].min(axis=1)[:, None]
    nearest = possible.argmax(axis=1)
    open_ = possible.sum(axis=1) > 1
    best = np.full(len(v), np.iinfo(np.int64).max)
    for k, c in enumerate(centroids):
        rows = np.flatnonzero(open_ & possible[:, k])
        far = ((v[rows] - c) ** 2).sum(axis=1)
        closer = far < best[rows]
        best[rows[closer]], nearest[rows[closer]] = far[closer], k
    return nearest


def _assigned(batch: pa.RecordBatch, tables, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    v = _matrix(batch["v"])
    cells = np.frombuffer(b"".join(batch["cells"].to_pylist()), np.uint8).reshape(len(v), -1)
    return v, nearest_centroids(v, cells, tables, centroids)


def _moved(filed: DataFrame, edges: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean; one without vectors stays."""
    tables = distance_tables(edges, centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                v, nearest = _assigned(batch, tables, centroids)
                own = np.unique(nearest)
                total = [v[nearest == k].sum(axis=0) for k in own]
                yield pa.RecordBatch.from_pydict({"cluster": own.astype(np.int32), "n": np.bincount(nearest)[own], "total": pa.array(total, pa.list_(pa.int64()))})

    parts = filed.mapInArrow(sums, "cluster int, n bigint, total array<bigint>")
    # added up as decimals, which hold the sums of any number of rows
    one = parts.select("cluster", F.posexplode(F.transform("total", lambda x: x.cast("decimal(38,0)"))).alias("d", "x"), "n")
    moved = centroids.copy()
    for r in one.groupBy("cluster", "d").agg(F.sum("x").alias("x"), F.sum("n").alias("n")).collect():
        moved[r.cluster, r.d] = int(r.x) // r.n
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Assigns every row of ``vectors`` (``vec_id, v``: integers, all of one length) to the nearest of ``clusters`` centroids.

    The centroids start as the vectors whose ``seed:vec_id`` has the smallest SHA-256 (all vectors, if
    there are fewer; a null id comes last) and move to the mean of their vectors ``rounds`` times.
    Repeated rows count as often as they stand.  Returns ``vec_id, cluster, distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distance summed over the cluster and over all) and
    ``centroid_sha256`` of the components joined by commas.  No vectors give no rows.
    """
    spark = vectors.sparkSession
    bounded_batches(spark)
    vectors = step(vectors.select("vec_id", "v"), "vectors")
    out = "vec_id bigint, cluster int, distance bigint"
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = [r.v for r in vectors.orderBy(name.asc_nulls_last(), "v").limit(clusters).collect()]
    if not first:
        return spark.createDataFrame([], out + ", cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    centroids = np.array(first, np.int64)
    edges = _edges(vectors, centroids.shape[1])
    filed = step(vectors.mapInArrow(_approximated(edges), "vec_id bigint, v array<int>, cells binary"), "vector-cells")
    for _ in range(rounds):
        centroids = _moved(filed, edges, centroids)
    tables = distance_tables(edges, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                v, nearest = _assigned(batch, tables, centroids)
                far = ((v - centroids[nearest]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(nearest.astype(np.int32)), pa.array(far)], ["vec_id", "cluster", "distance"])

    assigned = step(filed.mapInArrow(assign, out), "clusters")
    inertia = {r.cluster: int(r.s) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    totals = [(k, s, sum(inertia.values()), digest(centroids[k])) for k, s in inertia.items()]
    # one row for each centroid
    totals = spark.createDataFrame(totals, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
