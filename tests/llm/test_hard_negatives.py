"""Hard negatives against a plain search over vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.hard_negatives import Bucket, hard_negatives, product, scaled


def plain(rows, anchors):
    found = set()
    for a, label, x in anchors:
        scores = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, other, y in rows if i != a and len(x) == len(y))
        for p, i, _ in [s for s in scores if s[2] == label][:5]:
            below = [s for s in scores if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            found |= {(a, i, k + 1, j, -p, -n) for k, (n, j, _) in enumerate(below)}
    return found


def made_up(n, width, spread, seed):
    """Vectors near a few axes, so that ranges of coordinates leave few rows, or anywhere, with many copies."""
    own = np.random.default_rng(seed)
    middles = np.eye(width)[own.integers(0, width, n)] * own.choice([50, 300, 2_000], n)[:, None]
    vectors = np.floor(middles + own.normal(0, spread, (n, width))).astype(int)
    vectors[: n // 3] = vectors[0]
    return [(int(i), int(own.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("spread, block", [(3, 4_000_000), (200, 4_000_000), (20, 100)])
def test_equals_a_plain_search(spark, spread, block):
    rows = made_up(900, 12, spread, 1) + [(2_000, 1, [5, 6]), (2_001, 1, [5, 5]), (2_002, 2, [5, 5]), (2_003, 1, [0] * 12), (2_004, 9, [1] * 12)]
    df = spark.createDataFrame(rows, "id bigint, label bigint, vector array<bigint>").repartition(4)
    got = hard_negatives(df, df.where("id % 100 = 0"), block_values=block).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain(rows, [r for r in rows if r[0] % 100 == 0])


def test_narrow_ranges_leave_most_rows_unscored():
    vectors = np.array([v for *_, v in made_up(3_000, 12, 2, 5)])[1_000:]
    least = np.full(20, 200_000)
    found = [(a, r) for anchor, row, scores in Bucket(vectors).pairs(vectors[:20], least) for a, r in zip(anchor, row)]
    scores = vectors[:20] @ vectors.T
    assert {(int(a), int(r)) for a, r in zip(*np.nonzero(scores >= 200_000))} <= {(int(a), int(r)) for a, r in found}
    assert len(found) < 0.3 * scores.size


def test_products_are_exact():
    a = np.array([[2**30 + 1, -3], [2**30, 7]])
    assert product(a, a).tolist() == [[(2**30 + 1) ** 2 + 9, (2**30 + 1) * 2**30 - 21], [(2**30 + 1) * 2**30 - 21, 2**60 + 49]]


def test_unusable_rows_and_empty_tables(spark):
    rows = [(1, 1, [0.5, -0.001]), (2, None, [1.0, 1.0]), (3, 1, None), (4, 1, [1.0, None]), (5, 1, [float("nan"), 1.0]), (6, 1, [float("inf"), 1.0]), (7, 2, [])]
    df = scaled(spark.createDataFrame(rows, "vec_id int, label int, v array<float>"), "vec_id", "label", "v")
    assert sorted(map(tuple, df.collect())) == [(1, 1, [128, -1]), (7, 2, [])]
    assert hard_negatives(df, df).collect() == [] and hard_negatives(df.where(F.lit(False)), df.where(F.lit(False))).collect() == []
