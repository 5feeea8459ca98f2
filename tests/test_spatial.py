import random

import numpy as np
import pytest

from tessera.operators import spatial
from tessera.operators.overlap_counts import count_smaller, overlap_numbers


def rects(spark, rows):
    return spark.createDataFrame(rows, "id bigint, x bigint, y bigint, w bigint, h bigint")


def brute(rows):
    out = set()
    for a in rows:
        for b in rows:
            if a[1] <= b[1] + b[3] and b[1] <= a[1] + a[3] and a[2] <= b[2] + b[4] and b[2] <= a[2] + a[4]:
                out.add((a[0], b[0]))
    return out


def test_small_rectangles(spark):
    rows = [(0, 0, 0, 2, 2), (1, 2, 2, 1, 1), (2, 10, 10, 1, 1)]
    r = rects(spark, rows)
    pairs = spatial.overlap_pairs(r)
    assert {(p.a_id, p.b_id) for p in pairs.collect()} == brute(rows)
    assert pairs.count() == 5
    avg = spatial.overlap_average(r, pairs).first()
    assert (avg.pairs, avg.rects, avg.avg) == (5, 3, 1)
    counts = {c.id: c.n for c in spatial.overlap_counts(r, pairs).collect()}
    assert counts == {0: 2, 1: 2, 2: 1}


def test_grid_join_equals_theta_join(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        x, y = rnd.randrange(-200, 2000), rnd.randrange(-200, 2000)
        if i % 10 == 0:
            w, h = rnd.randrange(-40, 1500), rnd.randrange(0, 1500)
        elif i % 5 == 0:
            w, h = -rnd.randrange(0, 30), rnd.randrange(-30, 30)
        else:
            w, h = rnd.randrange(0, 40), rnd.randrange(0, 40)
        rows.append((i, x, y, w, h))
    rows.append((400, 5, 5, 0, 0))
    rows.append((401, 5, 5, 0, 0))
    expected = brute(rows)
    for cell in (None, 1, 16, 4096):
        got = [(p.a_id, p.b_id) for p in spatial.overlap_pairs(rects(spark, rows), cell).collect()]
        assert len(got) == len(set(got))
        assert set(got) == expected


def test_no_rectangles(spark):
    r = rects(spark, [])
    pairs = spatial.overlap_pairs(r)
    assert pairs.count() == 0
    assert tuple(spatial.overlap_average(r, pairs).first()) == (0, 0, 0)


def test_smaller_values_are_counted():
    own = np.random.default_rng(2)
    values, first, below = own.permutation(300), own.integers(0, 301, 500), own.integers(0, 301, 500)
    assert count_smaller(values, first, below).tolist() == [int((values[:n] < b).sum()) for n, b in zip(first, below)]


@pytest.mark.parametrize("slab", [200_000, 20])
def test_numbers_equal_the_pairs(spark, slab):
    """A third of the rectangles are the same, and some have negative sizes; with small slabs most figures come from the table."""
    rnd = random.Random(5)
    rows = [(i, 40, 40, 9, 9) for i in range(100)]
    for i in range(100, 300):
        w, h = rnd.choice([(3, 4), (60, 2), (0, 0), (-5, 3), (-2, -2), (4, -6), (150, 150)])
        rows.append((i, rnd.randrange(-50, 120), rnd.randrange(-50, 120), w, h))
    want = {i: 0 for i, *_ in rows}
    for a, _ in brute(rows):
        want[a] += 1
    assert {r.id: r.n for r in overlap_numbers(rects(spark, rows).repartition(3), slab).collect()} == want
    assert overlap_numbers(rects(spark, []), slab).collect() == []
