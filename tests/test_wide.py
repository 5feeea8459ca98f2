"""Many centers and wide vectors against NumPy, on numbers made up for the tests."""

import numpy as np
import pytest

from tessera.functions.wide import nearest_of_many
from tessera.plans import kmeans, logreg


def clustered(n, k, width, seed):
    own = np.random.default_rng(seed)
    middles = own.normal(0, 10, (k, width))
    return middles[own.integers(0, k, n)] + own.normal(0, 1, (n, width)), middles


def brute(x, centers):
    distance = np.array([((x - c) ** 2).sum(axis=1) for c in centers])
    return distance.argmin(axis=0), distance.min(axis=0)


def test_most_distances_are_skipped_and_ties_kept():
    x, centers = clustered(4_000, 100, 64, 1)
    centers[70], centers[3] = centers[20], centers[20]
    x[:50] = (centers[5] + centers[9]) / 2
    k, distance, needed = nearest_of_many(x, centers)
    want, least = brute(x, centers)
    assert (k == want).all() and (distance == least).all() and 3 in k and 20 not in k
    assert needed < 0.5 * len(x) * len(centers)


def frame(spark, x, y=None):
    rows = [(i, float(y[i]) if y is not None else 1.0, v.tolist()) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "id bigint, y double, x array<double>").repartition(3)


@pytest.mark.parametrize("n, k, width", [(600, 100, 64), (60, 2, 5_000)])
def test_kmeans_equals_numpy(spark, n, k, width):
    x, centers = clustered(n, k, width, 2)
    start = (centers + 0.3).tolist()
    result = kmeans.kmeans(frame(spark, x), start, converge_dist=0.0, max_iter=2)
    want = np.array(start)
    for _ in range(2):
        own, _ = brute(x, want)
        want = np.array([x[own == j].mean(axis=0) if (own == j).any() else want[j] for j in range(k)])
    assert np.allclose(result.centers, want) and sum(result.sizes) == n
    found = {r["id"]: (r["k"], r["dist"]) for r in kmeans.assign(frame(spark, x), result.centers).collect()}
    own, least = brute(x, np.array(result.centers))
    assert [found[i][0] for i in range(n)] == own.tolist() and np.allclose([found[i][1] for i in range(n)], least)


def test_wide_gradient_equals_numpy(spark):
    own = np.random.default_rng(3)
    x, y, w = own.normal(0, 0.05, (80, 5_000)), own.choice([-1.0, 1.0], 80), own.normal(0, 1, 5_000)
    want = ((1 / (1 + np.exp(-y * (x @ w))) - 1) * y) @ x
    points = frame(spark, x, y)
    assert np.allclose(logreg.gradient(points, w.tolist()), want)
    assert np.allclose(logreg.train(points, 5_000, 1, init=w.tolist()), w - want)
    assert logreg.gradient(points.where("false"), w.tolist()) == [0.0] * 5_000
