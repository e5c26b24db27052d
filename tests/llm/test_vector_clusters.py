"""Clusters against comparing every vector with every centroid."""

import hashlib
import math
import random

import numpy as np
import pytest

from relaylens.llm.vector_clusters import cluster_vectors, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, v string"


def clusters(rows, dimensions, scale, k, rounds):
    fit = lambda e: e is not None and len(e) == dimensions and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in e)
    kept = [(i, [math.floor(scale * float(np.float32(x))) for x in e]) for i, e in rows if fit(e)]
    name = lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1])
    centroids, v = np.array([x for _, x in sorted(kept, key=name)[:k]]), np.array([x for _, x in kept])
    nearest = lambda: ((v[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    for _ in range(rounds):
        own = nearest()
        for c in set(own.tolist()):
            centroids[c] = v[own == c].sum(axis=0) // (own == c).sum()
    own = nearest()
    far = ((v - centroids[own]) ** 2).sum(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return [(i, int(c), int(d), int(far[own == c].sum()), int(far.sum()), digest[c]) for (i, _), c, d in zip(kept, own, far, strict=True)]


@pytest.mark.parametrize(("n", "dimensions", "k"), [(300, 8, 5), (300, 3, 12), (3, 5, 16)])
def test_clusters_match_comparing_all(spark, n, dimensions, k):
    rng = random.Random(n + k)
    rows = [(i, [rng.gauss(rng.choice([-2, 0, 3]), 0.7) for _ in range(dimensions)]) for i in range(n)]
    zeros = [0.0] * dimensions
    rows += [rows[0], rows[0], (n, zeros), (n + 1, zeros), (n + 2, None), (n + 3, zeros[1:]), (n + 4, [*zeros[1:], None]), (None, zeros)]
    rows += [(n + 5 + i, [*zeros[1:], x]) for i, x in enumerate([math.nan, math.inf, -math.inf, 1e30])]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    got = [tuple(r) for r in cluster_vectors(whole_vectors(table, dimensions, 64), k, 3).collect()]
    order = lambda r: (r[0] is None, r)
    assert sorted(got, key=order) == sorted(clusters(rows, dimensions, 64, k, 3), key=order)


def test_no_vectors(spark):
    assert cluster_vectors(whole_vectors(spark.createDataFrame([(1, None, "x")], SCHEMA), 4, 64)).collect() == []
