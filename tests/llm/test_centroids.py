"""Clusters of vectors against plain distances to every centroid."""

import hashlib

import numpy as np

from salesmart.llm import centroids


def plain_clusters(rows, k, rounds):
    ids = [i for i, _ in rows]
    x = np.floor(np.array([v for _, v in rows], np.float64) * 64).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda r: (hashlib.sha256(f"1:{ids[r]}".encode()).hexdigest(), x[r].tolist()))
    centres = x[order[:k]]
    for turn in range(rounds + 1):
        away = ((x[:, None] - centres) ** 2).sum(axis=2)
        mine, distance = away.argmin(axis=1), away.min(axis=1)
        if turn < rounds:
            centres = np.array([x[mine == c].sum(axis=0) // (mine == c).sum() if (mine == c).any() else centres[c] for c in range(len(centres))])
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    return sorted((i, c, d, distance[mine == c].sum(), distance.sum(), digest[c]) for i, c, d in zip(ids, mine.tolist(), distance.tolist()))


def test_clusters_equal_plain_distances(spark):
    """Crowded vectors with ties and repeated rows, and rows without a usable vector."""
    rng = np.random.default_rng(8)
    near = rng.integers(0, 5, (40, 6)) / 64
    rows = [(int(k), (near[rng.integers(0, 40)] + (k % 3) * 10).astype(np.float32).tolist()) for k in range(600)]
    rows += rows[:7] + [(9000 + k, [1e5 * k] * 6) for k in range(5)]
    unusable = [(1, None), (2, []), (3, [1.0] * 5), (4, [None] + [1.0] * 5), (5, [float("nan")] * 6), (6, [float("-inf")] + [0.0] * 5), (7, [1e30] * 6)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + unusable], "vec_id long, embedding array<float>, cluster int").repartition(5)
    for k in (16, 3):
        found = centroids.cluster_vectors(table, k=k, rounds=3, size=6)
        assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
        assert sorted(map(tuple, found.collect())) == plain_clusters(rows, k, 3)
    few = table.where("vec_id = 9001")
    assert [tuple(r)[:5] for r in centroids.cluster_vectors(few, size=6).collect()] == [(9001, 0, 0, 0, 0)]
    assert centroids.cluster_vectors(table.where("false"), size=6).collect() == []


def test_bounds_stay_below_the_distances():
    rng = np.random.default_rng(9)
    x = rng.integers(-300, 300, (500, 12)) * np.arange(12)
    rotation = centroids.Rotation(len(x), x.sum(axis=0).astype(float), (x.T @ x).astype(float))
    assert rotation.axes.shape[1] < 12
    true = ((x[:, None] - x[:20]) ** 2).sum(axis=2)
    bounds = centroids.lower_bounds(rotation.turn(x).astype(np.float32).astype(float), rotation.turn(x[:20]))
    assert (bounds <= true).all() and bounds.sum() > 0.8 * true.sum()
