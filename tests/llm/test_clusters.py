"""Clusters against plain distances to every centroid."""

from __future__ import annotations

import hashlib

import numpy as np

import brute
from llm_tables import tuples
from logvault.llm.clusters import centroid_clusters, cluster_vectors, nearest


def vectors_of(df):
    return [(r["vec_id"], r["embedding"]) for r in df.collect()]


def test_embeddings(spark, small_tables):
    found, centres = brute.clusters(vectors_of(spark.read.parquet(f"{small_tables}/embeddings.parquet")))
    rows = centroid_clusters(spark, small_tables).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in rows) == found
    total = sum(d for _, _, d in found)
    for r in rows:
        assert r["inertia"] == total and r["cluster_inertia"] == sum(d for _, c, d in found if c == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()


def test_unusable_repeated_and_missing_vectors(spark):
    ramp = [i / 7 - 3 for i in range(64)]
    rows = [(1, ramp), (1, ramp), (2, [0.0] * 64), (3, None), (4, []), (5, ramp[:63]), (6, [*ramp[:63], None]), (7, [*ramp[:63], float("nan")]),
            (8, [*ramp[:63], float("-inf")]), (9, [-0.001] * 64), (10, [0.0] * 64)]
    made = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS cluster", "'x' AS numbers")
    found, centroids = cluster_vectors(made)
    want, centres = brute.clusters(vectors_of(made))
    assert tuples(found, "vec_id", "cluster", "distance") == want and centroids.tolist() == centres
    assert cluster_vectors(made.limit(0))[0].count() == 0
    assert cluster_vectors(made.where("vec_id = 3"))[0].columns == ["vec_id", "cluster", "distance"]


def test_ties_go_to_the_smaller_number():
    rng = np.random.default_rng(1)
    rows = rng.integers(-3, 4, (500, 64))
    centroids = rng.integers(-1, 2, (16, 64))
    centroids[9] = centroids[2]
    distances = ((rows[:, None] - centroids[None]) ** 2).sum(axis=2)
    number, distance = nearest(rows, centroids)
    assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
