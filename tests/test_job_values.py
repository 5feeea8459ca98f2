"""Values of jobs without reference SQL, on the smallest scale of the test tables, against plain Python."""

import os

import numpy as np
import pytest

from compare import duck
from tessera.jobs import dumps, links, points, shapes, texts


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def lloyd(x, k=4, stop=0.01, most=100):
    """Centers, sizes and movements of k-means started from the first ``k`` points."""
    centers, moved = x[:k].copy(), []
    while not moved or (moved[-1] > stop and len(moved) < most):
        nearest = ((x[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([x[nearest == j].mean(axis=0) if (nearest == j).any() else centers[j] for j in range(k)])
        moved.append(((new - centers) ** 2).sum())
        centers = new
    return centers, np.bincount(nearest, minlength=k), moved


STORED = points.point_vectors, "point_id", points.kmeans_centers, points.kmeans_delta_history, points.kmeans_final_assign
TEXT = points.dense_point_parse, "line_no", points.kmeans_text_centers, points.kmeans_text_delta_history, points.kmeans_text_assign


@pytest.mark.parametrize("read,key,centers,history,assigned", [STORED, TEXT], ids=["stored", "text"])
def test_kmeans_equals_numpy(spark, root, read, key, centers, history, assigned):
    rows = read(spark, root).sort(key).collect()
    x = np.array([r["x"] for r in rows])
    want, sizes, moved = lloyd(x)
    got = centers(spark, root).sort("k").collect()
    assert np.allclose([r["x"] for r in got], want)
    assert [r["size"] for r in got] == sizes.tolist() and {r["rounds"] for r in got} == {len(moved)}
    got = history(spark, root).sort("round").collect()
    assert [r["round"] for r in got] == list(range(1, len(moved) + 1)) and np.allclose([r["delta"] for r in got], moved)
    away = ((x[:, None] - want) ** 2).sum(axis=2)
    got = {r[key]: r["k"] for r in assigned(spark, root).collect()}
    assert len(got) == len(rows)
    assert np.allclose([away[i, got[r[key]]] for i, r in enumerate(rows)], away.min(axis=1))


def test_sampled_points_are_rows_of_the_table(spark, root):
    stored = {r["point_id"]: r["x"] for r in points.point_vectors(spark, root).collect()}
    first, again = (sorted(points.kmeans_sample_init(spark, root).collect()) for _ in range(2))
    assert first == again and len({r["point_id"] for r in first}) == 5
    assert all(stored[r["point_id"]] == r["x"] for r in first)
    assert first != sorted(points.kmeans_sample_init(spark, root, seed=7).collect())


def test_components_equal_a_plain_search(spark, root):
    edges, near = dumps.dump_edges(spark, root).collect(), {}
    for src, dst in edges:
        near.setdefault(src, set()).add(dst)
        near.setdefault(dst, set()).add(src)
    want = {}
    for start in sorted(near):
        todo = [] if start in want else [start]
        while todo:
            if (v := todo.pop()) not in want:
                want[v] = start
                todo.extend(near[v])
    assert {r["id"]: r["label"] for r in dumps.dump_components(spark, root).collect()} == want


def test_top_rectangles_are_those_with_most_partners(spark, root):
    sql = f"SELECT id, n FROM ({shapes.RECT_OVERLAP_COUNTS_SQL}) ORDER BY n DESC, id LIMIT 20"
    got = [tuple(r) for r in shapes.rect_overlap_top(spark, root).sort("pos").collect()]
    assert got == [(i + 1, *row) for i, row in enumerate(duck(root, sql)[1])]


def test_approximate_counts_are_near_the_exact_ones(spark, root):
    (words,) = texts.approx_distinct_tokens(spark, root).collect()
    assert abs(words[0] / texts.word_count(spark, root).count() - 1) <= 0.05
    (vertices,) = links.approx_vertex_count(spark, root).collect()
    edges = links.links(spark, root).select("src", "dst").collect()
    assert abs(vertices[0] / len({v for e in edges for v in e}) - 1) <= 0.02
