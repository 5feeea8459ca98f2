"""Logistic regression by fixed-round full-batch gradient descent.

``w := w - g(w)`` with ``g(w)_j = sum_i x_ij * (1 / (1 + exp(-y_i * (w . x_i))) - 1) * y_i``:
step size 1, a sum rather than a mean, no intercept and no regularisation.
The D weights are driver-side literals; each round is one global aggregation
of D sums (combined inside each task before the single-partition merge), so
only D numbers per task cross the network.  Floating overflow follows IEEE
double rules.  Every round's weights are saved so that a stopped run resumes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import wide
from tessera.functions.seeded import uniform_weights
from tessera.functions.vectors import UNROLL_LIMIT, dot_literal
from tessera.sources.state import RoundStore


def initial_weights(dim: int, seed: int = 42) -> list[float]:
    """Start weights ``2u - 1`` of a JVM ``java.util.Random(seed)`` stream."""
    return uniform_weights(dim, seed)


def _factor(w: Sequence[float]) -> Column:
    margin = F.col("y") * dot_literal("x", w)
    return (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)) - F.lit(1.0)) * F.col("y")


def gradient_frame(points: DataFrame, w: Sequence[float]) -> DataFrame:
    """One row ``(g0 .. g{D-1})`` of the gradient at ``w``.

    The per-point factor is computed once in a projection and each sum
    multiplies it by one coordinate; the whole step is one code-generated
    stage plus a single-row merge.
    """
    scaled = points.select(F.col("x"), _factor(w).alias("f"))
    return scaled.agg(
        *[F.coalesce(F.sum(F.col("x")[j] * F.col("f")), F.lit(0.0)).alias(f"g{j}") for j in range(len(w))]
    )


def gradient(points: DataFrame, w: Sequence[float]) -> list[float]:
    if len(w) > UNROLL_LIMIT:
        return _wide_gradient(points, np.array(w, float))
    row = gradient_frame(points, w).first()
    return [float(row[f"g{j}"]) for j in range(len(w))]


def _wide_gradient(points: DataFrame, w: np.ndarray) -> list[float]:
    """The same sums for weights too many to write out."""
    held = points.sparkSession.sparkContext.broadcast(w)

    def tally(batch):
        x, y = wide.table_of(batch.column("x")), batch.column("y").to_numpy(zero_copy_only=False)
        with np.errstate(over="ignore"):
            yield 0, len(x), ((1 / (1 + np.exp(-y * (x @ held.value))) - 1) * y) @ x

    found = wide.sums(points.select("y", "x"), len(w), tally)
    return found[0][1].tolist() if found else [0.0] * len(w)


def gradient_rows(points: DataFrame, w: Sequence[float]) -> DataFrame:
    """``(j int, g double)``: the gradient at ``w`` as one row per coordinate."""
    g = gradient_frame(points, w)
    cells = F.explode(F.array(*[F.struct(F.lit(j).alias("j"), F.col(f"g{j}").alias("g")) for j in range(len(w))]))
    return g.select(cells.alias("c")).select("c.j", "c.g")


def train(
    points: DataFrame,
    dim: int,
    iters: int = 5,
    init: Sequence[float] | None = None,
    seed: int = 42,
    state_dir: str | None = None,
    storage: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> list[float]:
    """Weights after ``iters`` rounds; ``iters = 0`` returns the start weights."""
    spark = points.sparkSession
    w = list(init) if init is not None else initial_weights(dim, seed)
    store = RoundStore(spark, state_dir, "logreg", start=w)
    last = store.last(iters)
    done = 0
    if last is not None:
        w, done = last.info["w"], last.round
    if done >= iters:
        return w
    cached = points.select("y", "x").persist(storage)
    try:
        for r in range(done + 1, iters + 1):
            g = gradient(cached, w)
            w = [a - b for a, b in zip(w, g)]
            store.commit(r, None, w=w)
    finally:
        cached.unpersist()
    return w


def weights_frame(spark, w: Sequence[float]) -> DataFrame:
    return spark.createDataFrame([(j, float(v)) for j, v in enumerate(w)], "j int, w double")


def predict(points: DataFrame, w: Sequence[float]) -> DataFrame:
    """``points`` plus ``score = w . x``, ``p = 1 / (1 + exp(-score))`` and ``pred`` (+1 when score > 0, else -1)."""
    score = dot_literal("x", w)
    return (
        points.withColumn("score", score)
        .withColumn("p", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("score"))))
        .withColumn("pred", F.when((F.col("score") > 0) & ~F.isnan("score"), F.lit(1)).otherwise(F.lit(-1)).cast("int"))
    )


def accuracy(points: DataFrame, w: Sequence[float]) -> DataFrame:
    """One row ``(n, correct, accuracy)`` of the predictions on ``points``."""
    scored = predict(points, w)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("y") == F.col("pred").cast("double")).alias("correct"),
    ).select("n", "correct", F.when(F.col("n") > 0, F.col("correct") / F.col("n")).alias("accuracy"))


def cross_validation(points: DataFrame, fold: Column, folds: int, dim: int, iters: int = 5, seed: int = 42) -> tuple[DataFrame, list[list[float]]]:
    """``(fold, n, correct, accuracy)`` of predictions by weights trained on the other folds, and each fold's weights.

    ``fold`` gives a point's fold, from 0.  All folds train side by side: a round reads the points once.
    """
    cached = points.select("y", "x", fold.cast("int").alias("fold")).persist(StorageLevel.MEMORY_AND_DISK)
    weights = [initial_weights(dim, seed) for _ in range(folds)]
    try:
        for _ in range(iters):
            factors = [F.when(F.col("fold") != k, _factor(w)).alias(f"f{k}") for k, w in enumerate(weights)]
            sums = [F.coalesce(F.sum(F.col("x")[j] * F.col(f"f{k}")), F.lit(0.0)) for k in range(folds) for j in range(dim)]
            row = cached.select("x", *factors).agg(*sums).first()
            weights = [[w - row[k * dim + j] for j, w in enumerate(own)] for k, own in enumerate(weights)]
    finally:
        cached.unpersist()
    score = F.coalesce(*[F.when(fold == k, dot_literal("x", w)) for k, w in enumerate(weights)])
    pred = F.when((score > 0) & ~F.isnan(score), 1.0).otherwise(-1.0)
    counts = points.select(fold.cast("int").alias("fold"), (F.col("y") == pred).alias("right")).groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("right").alias("correct")
    )
    every = points.sparkSession.range(folds, numPartitions=1).select(F.col("id").cast("int").alias("fold"))
    full = every.join(counts, "fold", "left").fillna(0, ["n", "correct"])
    return full.select("fold", "n", "correct", F.when(F.col("n") > 0, F.col("correct") / F.col("n")).alias("accuracy")), weights
