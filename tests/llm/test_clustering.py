import hashlib
import math
import random

import numpy as np

from clickflow.llm import clustering
from clickflow.llm.clustering import cluster_vectors, hilbert_keys


def plain_clusters(rows, k, rounds, scale, dimensions):
    """The same clusters by comparing every vector with every centroid."""
    usable = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
              if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in usable if i is not None)
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in usable:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c
                     for n, c in enumerate(centroids)]
    return [(i, nearest(v)[1], nearest(v)[0]) for i, v in usable], centroids


def test_equals_comparing_everything(spark, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK_ROWS", 7)
    rng = random.Random(4)
    middles = [[rng.uniform(-1, 1) for _ in range(5)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, .1) for x in rng.choice(middles)]) for i in range(150)]
    rows += [(i, [0.5, 0.25, 0.0, 0.0, -1.0]) for i in range(150, 300)]  # a point that many rows share
    rows += [(3, rows[3][1]), (None, [0.1] * 5), (301, None), (302, [0.5] * 4), (303, [0.1, None, 0.1, 0.1, 0.1]),
             (304, [float("nan")] * 5), (305, [float("inf")] * 5), (306, []), (307, [1e30] * 5)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int")
    members, clusters = cluster_vectors(df, k=9, rounds=3, scale=256, dimensions=5, seed=2)
    expected, centroids = plain_clusters(rows[:-1], 9, 3, 256, 5)
    assert sorted(map(tuple, members.collect()), key=repr) == sorted(expected, key=repr)
    found = {r.cluster: r for r in clusters.collect()}
    assert [found[n].centroid for n in range(9)] == centroids
    assert {n: r.inertia for n, r in found.items()} == {n: sum(d for _, c, d in expected if c == n) for n in range(9)}
    assert {r.total_inertia for r in found.values()} == {sum(d for *_, d in expected)}
    assert sum(r.size for r in found.values()) == len(expected)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<float>")
    members, clusters = cluster_vectors(few, k=40, rounds=2, scale=1, dimensions=2)
    assert sorted(r.distance for r in members.collect()) == [0, 0] and clusters.count() == 2
    members, clusters = cluster_vectors(few.limit(0), k=3, rounds=1, scale=1, dimensions=2)
    assert members.count() == clusters.count() == 0


def test_curve_moves_one_step_at_a_time():
    for dimensions, bits in [(2, 3), (3, 2), (4, 2)]:
        cells = np.stack(np.meshgrid(*[range(2 ** bits)] * dimensions), axis=-1).reshape(-1, dimensions)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_keep_every_nearest_centroid():
    rng = np.random.default_rng(1)
    for _ in range(200):
        points, centroids = rng.integers(-50, 50, (20, 3)).astype(float), rng.integers(-90, 90, (12, 3)).astype(float)
        possible = clustering.candidate_centroids(points.min(0)[None], points.max(0)[None], centroids)[0]
        best, _ = clustering.nearest(points, centroids, np.arange(12))
        assert possible[best].all()
