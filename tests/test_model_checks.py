"""Run summaries, sampled starts and cross-validation on small inputs made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from tessera.functions.seeded import uniform_weights
from tessera.jobs import points
from tessera.operators.compare import result_value_diff_summary
from tessera.plans import kmeans as km
from tessera.plans import logreg as lr


def test_summary_of_three_runs(spark):
    lines = [("a", "(1,2)"), ("a", "(2,1.0)"), ("a", "(3,5)"), ("a", "(4,1e400)"), ("a", "(1,1)"), ("a", "x"),
             ("b", "(1,2.0)"), ("b", "(2,1.0000001)"), ("b", "(3,6)"), ("b", "(4,7)"), ("b", "(6,1)"), ("c", "no record")]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(lines)], "line_id bigint, run string, line string")
    got = {(r.run_1, r.run_2): tuple(r)[2:] for r in result_value_diff_summary(frame).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert got["a", "b"] == (1, 1, 2, 0, 1)
    assert got["b", "c"] == (0, 0, 0, 5, 0)


def test_sampled_start_gives_the_run_from_the_named_points(spark, data_root):
    root = f"{data_root}/sf0.001"
    rows = sorted(points.kmeans_from_sample(spark, root).collect())
    vectors = {r["point_id"]: r["x"] for r in points.point_vectors(spark, root).collect()}
    again = km.kmeans(points.point_vectors(spark, root), [vectors[r.start_id] for r in rows], 0.01, 100)
    assert len({r.start_id for r in rows}) == 5 and sum(r["size"] for r in rows) == len(vectors)
    assert [(r["size"], r.rounds) for r in rows] == [(s, again.rounds) for s in again.sizes]
    assert np.allclose([r.x for r in rows], again.centers)


def test_cross_validation_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 3))
    y = np.where(x @ [1.0, -2.0, 0.5] + rng.normal(size=60) > 0, 1.0, -1.0)
    frame = spark.createDataFrame([(i, float(b), a.tolist()) for i, (a, b) in enumerate(zip(x, y))], "line_no bigint, y double, x array<double>")
    table, weights = lr.cross_validation(frame.where("line_no % 5 <> 4"), F.col("line_no") % 5, 5, 3, 4)
    got = {r.fold: (r.n, r.correct, r.accuracy) for r in table.collect()}
    fold = np.arange(60) % 5
    for k in range(4):
        own, w = (fold != k) & (fold != 4), np.array(uniform_weights(3, 42))
        for _ in range(4):
            w = w - ((1 / (1 + np.exp(-y[own] * (x[own] @ w))) - 1) * y[own]) @ x[own]
        right = int((np.where(x[fold == k] @ w > 0, 1, -1) == y[fold == k]).sum())
        assert np.allclose(weights[k], w) and got[k] == (12, right, right / 12)
    assert got[4] == (0, 0, None)
