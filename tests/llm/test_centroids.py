"""Centroid clustering against plain integer arithmetic on rows made up for the tests."""

import hashlib
import math
import random

import pytest

from seriescast.llm.centroids import cluster_vectors, embedding_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, k, rounds, seed=1):
    rows = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    order = sorted(rows, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def assign():
        found = []
        for i, v in rows:
            far = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids]
            found.append((i, far.index(min(far)), min(far)))
        return found

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [v for (_, v), (_, cluster, _) in zip(rows, found, strict=True) if cluster == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return assign(), centroids


@pytest.mark.parametrize("count", [3, 400])
def test_clusters_equal_plain_arithmetic(spark, count):
    rng = random.Random(count)
    rows = [(i, [rng.choice([-1, 1]) * rng.random() * (900 if i % 50 == 0 else 1) for _ in range(20)]) for i in range(count)]
    rows += [rows[0]] * 30 + [(None, rows[1][1])]
    odd = [(7, None), (8, []), (9, [0.5] * 19), (10, [None] + [0.5] * 19), (11, [math.nan] * 20), (12, [math.inf] * 20), (13, [1e300] * 20)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows + odd], SCHEMA).repartition(5)
    found, centroids = cluster_vectors(frame, 20, k=5)
    expected, plain = plain_clusters(rows, 5, 3)
    assert centroids.tolist() == plain
    key = str
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected, key=key)


def test_empty_table(spark):
    found, centroids = cluster_vectors(spark.createDataFrame([], SCHEMA), 20)
    assert found.count() == 0 and len(centroids) == 0


def test_embeddings_get_sums_and_digests(spark, sf0001):
    rows = embedding_clusters(spark, sf0001).collect()
    vectors = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
               if r["embedding"] and len(r["embedding"]) == 64 and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    expected, centroids = plain_clusters(vectors, 16, 3)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    sums = [sum(d for _, c, d in expected if c == k) for k in range(16)]
    assert sorted(map(tuple, rows)) == sorted((i, c, d, sums[c], sum(sums), digests[c]) for i, c, d in expected)
