"""Column-sharded Lloyd against a plain loop over whole vectors."""

import hashlib
import math

import numpy as np

from profilekit.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, chunk int"


def plain(rows, k, rounds):
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in kept[:k]]

    def nearest(v):
        far = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[0]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return {(i, *nearest(v)) for i, v in kept}, centroids


def test_sharded_rounds_equal_whole_ones(spark, monkeypatch):
    monkeypatch.setattr(clusters, "CHUNK_ROWS", 16)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(i % 4, 0.4, 6).tolist()) for i in range(120)]
    rows += [(200 + i, rows[0][1]) for i in range(30)]  # copies of one vector
    rows += [(300, None), (301, [1.0] * 5), (302, [math.nan] * 6), (303, [math.inf] + [0.0] * 5), (304, [None] * 6)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    for k, blocks in ((7, 2), (7, 4), (500, 1)):
        found, centroids = clusters.cluster_vectors(frame, k, 3, 6, blocks=blocks)
        want, means = plain(rows, k, 3)
        assert {tuple(r) for r in found.collect()} == want
        assert centroids.tolist() == means


def test_large_components_stay_exact():
    big = np.array([[1 << 26, -(1 << 26)]], "<i4")
    assert clusters.partial_distances(big, -big.astype(np.int64)).tolist() == [[2 * (1 << 27) ** 2]]


def test_an_empty_table_has_no_clusters(spark):
    found, centroids = clusters.cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and len(centroids) == 0
