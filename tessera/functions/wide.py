"""Nearest centers and sums for wide vectors and many centers, on Arrow batches.

Written out as column expressions, a distance to every center or a sum of every
coordinate takes one term each, which code generation can't compile beyond a few
dozen.  Here each task works on arrays instead.  Sums leave a task in blocks of
``BLOCK`` coordinates, so that no row grows with the width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

BLOCK = 1_024
VALUES_AT_ONCE = 4_000_000


def visiting_order(between: np.ndarray) -> list[int]:
    """Every center, each the farthest from those before it, for the distances ``between`` them."""
    order, nearest = [0], between[0].copy()
    while len(order) < len(between):
        nearest[order] = -1
        order.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, between[order[-1]])
    return order


def nearest_of_many(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest center of each row of ``x``, its squared distance, and how many distances were needed.

    Ties go to the lowest index.  A center at least twice as far from the best one so
    far as the point is can't be nearer, by the triangle inequality, and is skipped.
    """
    between = np.sqrt(((centers[:, None] - centers[None]) ** 2).sum(axis=2)) if len(centers) * centers.size <= VALUES_AT_ONCE else np.array(
        [np.sqrt(((centers - c) ** 2).sum(axis=1)) for c in centers]
    )
    k, best, needed = np.zeros(len(x), np.int32), np.full(len(x), np.inf), 0
    for j in visiting_order(between):
        # A little slack keeps rounding from skipping a tie.
        some = np.flatnonzero(~(between[k, j] > 2 * np.sqrt(best) * (1 + 1e-9)))
        distance = ((x[some] - centers[j]) ** 2).sum(axis=1)
        needed += len(some)
        nearer = (distance < best[some]) | ((distance == best[some]) & (j < k[some]))
        k[some[nearer]], best[some[nearer]] = j, distance[nearer]
    lost = np.isnan(x).any(axis=1)
    k[lost], best[lost] = 0, np.nan
    return k, best, needed


def table_of(column: pa.Array) -> np.ndarray:
    """An array column whose rows have equal lengths, as a table of numbers."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _parts(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    step = max(1, VALUES_AT_ONCE // max(width, 1))
    return (batch.slice(start, step) for start in range(0, batch.num_rows, step))


def assigned(points: DataFrame, centers: np.ndarray, x: str) -> DataFrame:
    """``points`` plus ``k int`` and ``dist double`` of the nearest of many ``centers``."""
    held = points.sparkSession.sparkContext.broadcast(centers)
    schema = StructType([*points.schema.fields, StructField("k", IntegerType()), StructField("dist", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, centers.shape[1]):
                k, distance, _ = nearest_of_many(table_of(part.column(x)), held.value)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(k), pa.array(distance)], [*part.schema.names, "k", "dist"])

    return points.mapInArrow(run, schema)


def sums(rows: DataFrame, width: int, tally: Callable[[pa.RecordBatch], Iterator[tuple[int, int, np.ndarray]]]) -> dict[int, tuple[int, np.ndarray]]:
    """Counts and vectors of ``width`` numbers, added up by the key that ``tally`` gives them.

    ``tally`` turns a batch into ``(key, count, vector)``.  Each task first adds up
    its own.  The caller gets one vector for each key.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for batch in batches:
            for part in _parts(batch, width):
                for key, n, vector in tally(part):
                    before = held.get(key, (0, 0.0))
                    held[key] = before[0] + n, before[1] + vector
        for key, (n, vector) in held.items():
            for start in range(0, width, BLOCK):
                columns = [[key], [start], [n], [vector[start : start + BLOCK]]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["key", "start", "n", "part"])

    def join(parts: pa.Table) -> pa.Table:
        whole = table_of(parts["part"].combine_chunks()).sum(axis=0)
        return pa.table([parts["key"][:1], parts["start"][:1], pa.array([pc.sum(parts["n"]).as_py()]), pa.array([whole], kinds[3])], names=["key", "start", "n", "part"])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.float64())]
    schema = "key bigint, start bigint, n bigint, part array<double>"
    found = {}
    for r in rows.mapInArrow(add, schema).groupBy("key", "start").applyInArrow(join, schema).collect():
        found.setdefault(r["key"], (r["n"], np.zeros(width)))[1][r["start"] : r["start"] + BLOCK] = r["part"]
    return found
