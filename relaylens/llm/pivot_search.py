"""Exact top-k search by inner product with a pivot table.

Inner products become distances once every vector gets one more coordinate that brings
all to the same length.  Distances from each vector to a few pivots are worked out once;
by the triangle inequality the largest difference between a query's and a candidate's
distance to a pivot is a lower bound on the distance between them.  Candidates are
evaluated in the order of their bounds, until the next bound exceeds the k-th best
distance found: nothing that is left can be better, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relaylens.llm.tables import bounded_batches, step

PIVOTS = 48
#: Queries sent to the candidates at once.
QUERY_BLOCK = 4096
_STRIDE = 256


def scaled_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, v`` (integers, floor(scale * x)) of ``vectors`` (``vec_id, embedding``).

    Vectors that are null, or hold a null or non-finite component, drop out, as do rows without id.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    values = F.col("embedding").cast("array<double>")
    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), values.alias("e")).where(
        F.col("vec_id").isNotNull() & F.col("e").isNotNull() & F.forall("e", finite)
    ).select("vec_id", F.transform("e", lambda x: F.floor(x * scale)).alias("v"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lifted(v: np.ndarray, top: float) -> np.ndarray:
    """One more coordinate, so that all vectors are ``sqrt(top)`` long."""
    v = v.astype(np.float64)
    return np.hstack([v, np.sqrt(np.maximum(top - (v * v).sum(axis=1), 0))[:, None]])


def _to_pivots(x: np.ndarray, pivots: np.ndarray, top: float) -> np.ndarray:
    return np.sqrt(np.maximum(2 * top - 2 * x @ pivots.T, 0))


def nearest(ids: np.ndarray, v: np.ndarray, query_id: int, q: np.ndarray, bounds: np.ndarray, k: int, top: float) -> list[tuple[int, int]]:
    """The query's k best (score, vec_id) among the candidates, evaluated in the order of ``bounds``."""
    order = np.argsort(bounds, kind="stable")
    scores, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for at in range(0, len(order), _STRIDE):
        # all scores to come are at most what the bound allows; rounding gets room
        if len(scores) == k and top - bounds[order[at]] ** 2 / 2 + 1e-6 * top + 1 < scores[-1]:
            break
        some = order[at : at + _STRIDE]
        some = some[ids[some] != query_id]
        scores, found = np.r_[scores, v[some] @ q], np.r_[found, ids[some]]
        best = np.lexsort((found, -scores))[:k]
        scores, found = scores[best], found[best]
    return list(zip(scores.tolist(), found.tolist()))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id, v``: integer arrays of one length) with the highest inner
    product for each row that ``is_query`` selects, other than rows with its own id.

    All candidates count; ties go to the smaller vec_id.  Repeated queries count once.
    Returns ``query_id, rank`` (from 1), ``vec_id, score``.
    """
    spark = vectors.sparkSession
    bounded_batches(spark)
    vectors = step(vectors.select("vec_id", "v"), "vectors")
    out = "query_id bigint, vec_id bigint, score bigint"
    top = vectors.agg(F.max(F.aggregate("v", F.lit(0).cast("bigint"), lambda a, x: a + x * x))).first()[0]
    if top is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    top = float(top)
    chosen = np.array([r.v for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()])
    chosen = _lifted(chosen, top)

    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                far = _to_pivots(_lifted(_matrix(batch["v"]), top), chosen, top).astype(np.float32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(far), pa.list_(pa.float32()))], ["vec_id", "v", "far"])

    tabled = step(vectors.mapInArrow(table, "vec_id bigint, v array<bigint>, far array<float>"), "pivot-table")
    queries = tabled.where(is_query).dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    results = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if not len(own):
            continue
        asked = spark.sparkContext.broadcast(tuple(_matrix(own[c].combine_chunks()) if c != "vec_id" else own[c].to_numpy() for c in own.column_names))

        def search(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            query_ids, q, q_far = asked.value
            best: list[list[tuple[int, int]]] = [[] for _ in query_ids]
            for batch in batches:
                if not len(batch):
                    continue
                ids, v, far = batch["vec_id"].to_numpy(), _matrix(batch["v"]), _matrix(batch["far"])
                for i, query_id in enumerate(query_ids.tolist()):
                    bounds = np.abs(far - q_far[i]).max(axis=1)
                    best[i] = sorted(best[i] + nearest(ids, v, query_id, q[i], bounds, k, top), key=lambda x: (-x[0], x[1]))[:k]
            rows = [(q, i, s) for q, found in zip(query_ids.tolist(), best, strict=True) for s, i in found]
            for at in range(0, len(rows), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows[at : at + (1 << 16)], strict=True)], ["query_id", "vec_id", "score"])

        # each block's result is written, so that only one block of queries is held at a time
        found = step(tabled.mapInArrow(search, out), "block-results")
        asked.destroy()
        results = found if results is None else results.union(found)
    if results is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
