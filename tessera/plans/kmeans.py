"""Lloyd's k-means on ``array<double>`` points.

The K centers are a small driver-side matrix.  Each round they are placed in
the assignment expression as literals (large ones are broadcast, see
``tessera.functions.wide``), every point finds its nearest center
on the executors, and one aggregation returns per center the coordinate sums
and the point count (partial sums are combined inside each task, so only K
rows per task cross the shuffle).  The driver turns the K x (D + 1) numbers
into new centers and the round's movement.

Ties go to the lowest center index; a center without points keeps its old
position.  Rounds repeat while the total squared movement ``delta`` exceeds
``converge_dist`` (``delta`` starts at 1.0, so ``converge_dist >= 1`` runs no
round), at most ``max_iter`` times.  Every round's centers are saved so that a
stopped run resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import wide
from tessera.functions.vectors import UNROLL_LIMIT, literal_vector, nearest, squared_distance
from tessera.sources.state import RoundStore


def assign(points: DataFrame, centers: Sequence[Sequence[float]], x: str = "x") -> DataFrame:
    """``points`` plus ``k int`` (nearest center, lowest index on ties) and ``dist double``."""
    if _is_large(centers):
        return wide.assigned(points, np.array(centers, float), x)
    best = nearest(x, centers)
    return points.withColumn("_best", best).withColumn("k", F.col("_best.k")).withColumn(
        "dist", F.col("_best.dist")
    ).drop("_best")


def _is_large(centers: Sequence[Sequence[float]]) -> bool:
    """Whether the centers have more numbers than can be written out in an expression."""
    return sum(map(len, centers)) > UNROLL_LIMIT


def cluster_sums(assigned: DataFrame, dim: int, x: str = "x") -> DataFrame:
    """``(k, n, s0 .. s{dim-1})``: point count and coordinate sums per center."""
    sums = [F.sum(F.col(x)[i]).alias(f"s{i}") for i in range(dim)]
    return assigned.groupBy("k").agg(F.count(F.lit(1)).alias("n"), *sums)


def _sq(a: Sequence[float], b: Sequence[float]) -> float:
    return sum((p - q) * (p - q) for p, q in zip(a, b))


@dataclass
class KMeansResult:
    centers: list[list[float]]
    sizes: list[int]
    rounds: int
    deltas: list[float] = field(default_factory=list)

    def centers_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(k, [float(v) for v in c], int(self.sizes[k]), int(self.rounds)) for k, c in enumerate(self.centers)]
        return spark.createDataFrame(rows, "k int, x array<double>, size bigint, rounds int")

    def delta_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i + 1, float(d)) for i, d in enumerate(self.deltas)]
        return spark.createDataFrame(rows, "round int, delta double")


def _large_sums(points: DataFrame, centers: np.ndarray, x: str) -> dict[int, tuple[int, np.ndarray]]:
    """Point count and coordinate sums of each center that has points."""
    held = points.sparkSession.sparkContext.broadcast(centers)

    def tally(batch):
        own = wide.table_of(batch.column(x))
        nearest_one = wide.nearest_of_many(own, held.value)[0]
        for k in np.unique(nearest_one):
            some = own[nearest_one == k]
            yield int(k), len(some), some.sum(axis=0)

    return wide.sums(points.select(x), centers.shape[1], tally)


def update_round(points: DataFrame, centers: list[list[float]], x: str = "x") -> tuple[list[list[float]], list[int], float]:
    """One Lloyd update: new centers, sizes and total squared movement."""
    dim = len(centers[0])
    new = [list(c) for c in centers]
    sizes = [0] * len(centers)
    if _is_large(centers):
        found = _large_sums(points, np.array(centers, float), x)
    else:
        rows = cluster_sums(assign(points, centers, x), dim, x).collect()
        found = {r["k"]: (r["n"], [r[f"s{i}"] for i in range(dim)]) for r in rows}
    for k, (n, total) in found.items():
        sizes[k] = n
        new[k] = [float(s) / n for s in total]
    delta = sum(_sq(a, b) for a, b in zip(centers, new))
    return new, sizes, delta


def kmeans(
    points: DataFrame,
    init: Sequence[Sequence[float]],
    converge_dist: float = 0.01,
    max_iter: int = 100,
    x: str = "x",
    state_dir: str | None = None,
    storage: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> KMeansResult:
    """Run Lloyd's rounds from the centers ``init``; see the module text for the rules."""
    spark = points.sparkSession
    store = RoundStore(spark, state_dir, "kmeans", start=[list(map(float, c)) for c in init])
    history = [h for h in store.history() if h.round <= max_iter]
    centers = [list(map(float, c)) for c in init]
    sizes = [0] * len(centers)
    deltas: list[float] = []
    delta = 1.0
    rounds = 0
    if history:
        last = history[-1].info
        centers, sizes, rounds = last["centers"], last["sizes"], history[-1].round
        deltas = [h.info["delta"] for h in history]
        delta = deltas[-1]
    if not centers:
        return KMeansResult([], [], 0, [])
    cached = points.select(x).persist(storage)
    try:
        while delta > converge_dist and rounds < max_iter:
            centers, sizes, delta = update_round(cached, centers, x)
            rounds += 1
            deltas.append(delta)
            store.commit(rounds, None, centers=centers, sizes=sizes, delta=delta)
    finally:
        cached.unpersist()
    return KMeansResult(centers, sizes, rounds, deltas)


def first_points(points: DataFrame, k: int, order: str, x: str = "x") -> list[list[float]]:
    """``x`` of the ``k`` rows with the smallest ``order`` value, in that order (a top-k plan)."""
    return [list(r[x]) for r in points.orderBy(order).limit(k).select(x).collect()]


def sample_k(df: DataFrame, key: str, k: int, seed: int = 42) -> DataFrame:
    """``min(k, rows)`` rows without replacement, chosen by a seeded hash of ``key``.

    The choice depends only on the seed and the key values: any partitioning
    or row order of the same table gives the same rows, and every row can be
    chosen.  The plan is a distributed top-k, so only ``k`` rows per task
    travel to the final merge.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(k)


def cost(points: DataFrame, centers: Sequence[Sequence[float]], x: str = "x") -> DataFrame:
    """One row ``(n, cost)``: points and their summed squared distance to the nearest center."""
    return assign(points, centers, x).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("dist"), F.lit(0.0)).alias("cost")
    )


def one_round_frame(points: DataFrame, centers: Sequence[Sequence[float]], x: str = "x") -> DataFrame:
    """``(k, x, n, movement)`` for every center that received points, in one distributed step."""
    dim = len(centers[0])
    sums = cluster_sums(assign(points, centers, x), dim, x)
    mean = F.array(*[(F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in range(dim)])
    old = F.element_at(F.array(*[literal_vector(c) for c in centers]), F.col("k") + 1)
    return sums.select(
        "k", mean.alias("x"), "n", squared_distance(mean, old).alias("movement")
    )

