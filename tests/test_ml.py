import numpy as np

from tessera.functions.seeded import uniform_weights
from tessera.plans import kmeans as km
from tessera.plans import logreg as lr

POINTS = [0.0, 0.1, 0.2, 9.0, 9.1, 9.2, 9.1]


def points_small(spark):
    return spark.createDataFrame([(i, [v] * 3) for i, v in enumerate(POINTS)], "id bigint, x array<double>")


def test_seeded_weights():
    assert uniform_weights(5) == [
        0.4551273600657362,
        0.36644694351969087,
        -0.38256108933468047,
        -0.4458430198517267,
        0.33109790358914726,
    ]


def test_kmeans_goldens(spark):
    pts = points_small(spark)
    r = km.kmeans(pts, [[0.0] * 3, [0.1] * 3], 0.01)
    assert r.rounds == 3
    assert [round(d, 6) for d in r.deltas] == [108.600833, 26.730833, 0.0]
    assert [[round(v, 6) for v in c] for c in r.centers] == [[0.1] * 3, [9.1] * 3]
    assert r.sizes == [3, 4]
    r2 = km.kmeans(pts, [[0.0] * 3, [9.0] * 3], 0.01)
    assert [round(d, 6) for d in r2.deltas] == [0.06, 0.0]
    assert km.kmeans(pts, [[0.1] * 3, [0.2] * 3], 1.0).rounds == 0


def test_kmeans_empty_cluster_keeps_center_and_ties_go_low(spark):
    pts = spark.createDataFrame([(0, [1.0]), (1, [3.0])], "id bigint, x array<double>")
    got = km.assign(pts, [[2.0], [2.0], [100.0]]).collect()
    assert {r.k for r in got} == {0}
    r = km.kmeans(pts, [[2.0], [2.0], [100.0]], 0.01, max_iter=1)
    assert r.centers[1] == [2.0] and r.centers[2] == [100.0] and r.sizes == [2, 0, 0]


def lloyd(x, centers, converge, max_iter=100):
    c = np.array(centers, dtype=float)
    delta, rounds, deltas = 1.0, 0, []
    while delta > converge and rounds < max_iter:
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        k = d.argmin(1)
        new = c.copy()
        for j in range(len(c)):
            if (k == j).any():
                new[j] = x[k == j].mean(0)
        delta = float(((new - c) ** 2).sum())
        c, rounds = new, rounds + 1
        deltas.append(delta)
    return c, deltas


def test_kmeans_matches_numpy_on_random_points(spark):
    rnd = np.random.default_rng(3)
    x = np.concatenate([rnd.normal(-2, 1, (200, 4)), rnd.normal(2, 1, (200, 4)), rnd.normal(0, 0.1, (50, 4))])
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id bigint, x array<double>")
    init = [list(x[i]) for i in range(3)]
    r = km.kmeans(df, init, 1e-6)
    c, deltas = lloyd(x, init, 1e-6)
    assert np.allclose(np.array(r.centers), c, atol=1e-9)
    assert r.rounds == len(deltas)


def test_kmeans_resume(spark, scratch):
    pts = points_small(spark)
    km.kmeans(pts, [[0.0] * 3, [0.1] * 3], 0.01, max_iter=1, state_dir=scratch)
    r = km.kmeans(pts, [[0.0] * 3, [0.1] * 3], 0.01, state_dir=scratch)
    assert r.rounds == 3 and [round(d, 6) for d in r.deltas] == [108.600833, 26.730833, 0.0]


def test_sample_k_depends_only_on_seed_and_keys(spark):
    df = spark.range(0, 500).selectExpr("id * 7 AS point_id", "array(cast(id AS double)) AS x")
    a = sorted(r.point_id for r in km.sample_k(df, "point_id", 5).collect())
    b = sorted(r.point_id for r in km.sample_k(df.repartition(13).orderBy("x"), "point_id", 5).collect())
    c = sorted(r.point_id for r in km.sample_k(df, "point_id", 5, seed=7).collect())
    assert a == b and len(set(a)) == 5 and a != c
    assert km.sample_k(df.limit(3), "point_id", 5).count() == 3


def test_logreg_matches_numpy(spark):
    rnd = np.random.default_rng(5)
    x = rnd.normal(0, 1, (300, 4))
    y = np.where(x @ np.array([1.0, -2.0, 0.5, 0.0]) + rnd.normal(0, 0.3, 300) > 0, 1.0, -1.0)
    df = spark.createDataFrame([(float(a), [float(v) for v in row]) for a, row in zip(y, x)], "y double, x array<double>")
    w = np.array(uniform_weights(4))
    for _ in range(3):
        g = (x * ((1 / (1 + np.exp(-y * (x @ w))) - 1) * y)[:, None]).sum(0)
        w = w - g
    got = lr.train(df, 4, 3)
    assert np.allclose(got, w, rtol=1e-9)
    assert lr.train(df, 4, 0) == uniform_weights(4)
    acc = lr.accuracy(df, got).first()
    assert acc.n == 300 and acc.correct == int((np.where(x @ w > 0, 1, -1) == y).sum())
