"""Exact clustering against a plain version, on small made-up vectors."""

import hashlib
import math

import numpy as np
import pytest
from millrace.llm import clustering


def _plain(rows, clusters, rounds, length):
    points = [
        (i, [math.floor(256 * x) for x in v]) for i, v in rows
        if v and len(v) == length and all(x is not None and math.isfinite(x) for x in v)
    ]
    start = sorted(points, key=lambda p: (p[0] is None, hashlib.sha256(f"0:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [list(p) for _, p in start[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(p, c)), j) for j, c in enumerate(centroids)) for _, p in points]

    for _ in range(rounds):
        found = assign()
        for j in range(len(centroids)):
            own = [p for (_, p), (_, c) in zip(points, found) if c == j]
            if own:
                centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    return sorted([(i, c, d) for (i, _), (d, c) in zip(points, assign())], key=repr), centroids


@pytest.mark.parametrize("clusters, spread", [(1, 1.0), (2, 0.01), (9, 1.0), (9, 0.004), (400, 1.0)])
def test_clusters_equal_a_plain_version(spark, clusters, spread):
    rng = np.random.default_rng(clusters)
    centres = rng.normal(size=(6, 5))
    rows = [(i, (centres[i % 6] + rng.normal(size=5) * 0.3 * spread).tolist()) for i in range(300)]
    rows += [(i, rows[i % 7][1]) for i in range(300, 340)]  # copies, and odd rows:
    rows += [(5, rows[5][1]), (400, None), (401, []), (402, [1.0] * 4), (403, [1.0, None, 1.0, 1.0, 1.0]),
             (404, [math.nan] * 5), (405, [math.inf] * 5), (None, [0.5] * 5), (406, [-0.0] * 5)]
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>").repartition(3).withColumn("cluster", clustering.F.lit("x"))
    found = clustering.cluster_vectors(vectors, clusters, rounds=4, length=5)
    members, centroids = _plain(rows, clusters, 4, 5)
    assert sorted(map(tuple, found.members.collect()), key=repr) == members
    assert found.centroids.tolist() == centroids


def test_search_visits_few_centroids_and_breaks_ties_by_number():
    rng = np.random.default_rng(3)
    centroids = np.concatenate([rng.integers(-1000, 1000, (60, 8)), np.zeros((2, 8), int)])
    points = np.concatenate([centroids[rng.integers(0, 62, 500)] + rng.integers(-9, 9, (500, 8)), np.zeros((1, 8), int)])
    apart = ((points[:, None] - centroids[None]) ** 2).sum(2)
    layout = clustering.Layout(centroids, None)
    near, second, least, next_least = clustering.search(points, np.zeros(501, int), np.ones(501, int), layout)
    assert (near == apart.argmin(1)).all() and (least == apart.min(1)).all()
    assert (next_least == np.sort(apart, 1)[:, 1]).all() and near[-1] == 60


def test_huge_components_and_empty_tables(spark):
    rows = [(1, [1e300, 0.0]), (2, [-1e300, 0.0]), (3, [1e300, 0.1])]
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    found = clustering.cluster_vectors(vectors, 2, 2, 2)
    assert {r.vec_id for r in found.members.collect()} == {1, 2, 3} and abs(found.centroids).max() <= clustering.LIMIT
    none = clustering.cluster_vectors(vectors.limit(0), 2, 2, 2)
    assert none.members.count() == 0 and len(none.centroids) == 0
