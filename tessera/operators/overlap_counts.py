"""How many rectangles overlap each rectangle, without building the pairs.

In a crowded place the pairs grow with the square of the rectangles, but their
number can be counted from corners.  Of all rectangles, those that don't overlap a
given one lie wholly left, right, below or above it, and those that lie in two
of these ways are beyond one of its corners:

    overlapping = all - left - right - below - above + beyond its four corners

So every figure is a count of points ``(u, v)`` with ``u < U`` and ``v < V``.  Both
axes are cut into slabs of about ``SLAB`` points.  Whole slabs below ``U`` and ``V``
are read from a small table of counts.  What is left lies in the slab of ``U`` or
in that of ``V``, and each slab is counted on its own, by sorting.  A value so
frequent that it fills slabs gets one for itself, in which nothing is smaller.

Rectangles with a negative size follow no such rule.  They only overlap rectangles
that reach around them, and those few pairs are found by the grid join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.spatial import pairs_with_negative

SLAB, MOST_SLABS = 200_000, 1_000
# The corners: whether points lie right of a rectangle, or else left, and whether above, or else below.
CORNERS = [(right, above) for right in (False, True) for above in (False, True)]


def count_smaller(values: np.ndarray, first: np.ndarray, below: np.ndarray) -> np.ndarray:
    """For each query, how many of the ``first`` so many ``values`` are less than ``below``.

    ``values`` are the numbers from 0 to their count, in any order.  They are
    split bit by bit, and the queries follow the part that their limit is in.
    """
    found, start, end = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64), first.astype(np.int64)
    for bit in reversed(range(int(len(values)).bit_length())):
        one = (values >> bit) & 1 == 1
        zeros = np.concatenate([[0], np.cumsum(~one)])
        up = (below >> bit) & 1 == 1
        found += np.where(up, zeros[end] - zeros[start], 0)
        start, end = (np.where(up, zeros[-1] + at - zeros[at], zeros[at]) for at in (start, end))
        values = np.concatenate([values[~one], values[one]])
    return found


def _corner(x: np.ndarray, y: np.ndarray, w: np.ndarray, h: np.ndarray, corner: tuple[bool, bool]) -> tuple[np.ndarray, ...]:
    """``u, v`` of the rectangles as points and ``U, V`` as queries, so that points beyond the corner are smaller in both."""
    right, above = corner
    u, own_u = (-x, -(x + w)) if right else (x + w, x)
    v, own_v = (-y, -(y + h)) if above else (y + h, y)
    return u, v, own_u, own_v


@dataclass
class Slabs:
    """The lower bounds of the slabs of each corner's ``u`` and ``v``, and the points in slabs before each pair of slabs."""

    bounds: list[tuple[np.ndarray, np.ndarray]]
    before: list[np.ndarray] | None = None

    def places(self, corner: int, u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.searchsorted(bounds, values, "right") for bounds, values in zip(self.bounds[corner], (u, v)))


def _bounds(quantiles: list[int]) -> np.ndarray:
    values, n = np.unique(np.array(quantiles, np.int64), return_counts=True)
    return np.unique(np.concatenate([values, values[n > 1] + 1]))


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    return tuple(batch.column(c).to_numpy(zero_copy_only=False) for c in ("x", "y", "w", "h"))


def _slabs(rects: DataFrame, slab: int) -> tuple[Slabs, int]:
    """The slabs of the ``rects`` and their number."""
    count = rects.count()
    parts = min(MOST_SLABS, -(-count // slab))
    if parts < 2:
        return Slabs([(np.zeros(0, np.int64),) * 2] * len(CORNERS), [np.zeros((2, 2), np.int64)] * len(CORNERS)), count
    shares = [i / parts for i in range(1, parts)]
    ends = {"x0": F.col("x"), "x1": F.col("x") + F.col("w"), "y0": F.col("y"), "y1": F.col("y") + F.col("h")}
    row = rects.agg(*(F.percentile_approx(c, shares, 20 * parts).alias(n) for n, c in ends.items())).first()
    flipped = lambda values: _bounds([-q for q in values])
    slabs = Slabs([(flipped(row["x0"]) if right else _bounds(row["x1"]), flipped(row["y0"]) if above else _bounds(row["y1"])) for right, above in CORNERS])
    held = rects.sparkSession.sparkContext.broadcast(slabs)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [np.zeros((len(u) + 1, len(v) + 1), np.int64) for u, v in held.value.bounds]
        for batch in batches:
            for corner, table in enumerate(tables):
                u, v, *_ = _corner(*_columns(batch), CORNERS[corner])
                np.add.at(table, held.value.places(corner, u, v), 1)
        for corner, table in enumerate(tables):
            i, j = np.nonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), corner)), pa.array(i), pa.array(j), pa.array(table[i, j])], ["corner", "i", "j", "n"])

    slabs.before = [np.zeros((len(u) + 2, len(v) + 2), np.int64) for u, v in slabs.bounds]
    tallied = rects.mapInArrow(tally, "corner bigint, i bigint, j bigint, n bigint")
    for corner, i, j, n in tallied.groupBy("corner", "i", "j").agg(F.sum("n")).collect():
        slabs.before[corner][i + 1, j + 1] = n
    slabs.before = [table.cumsum(axis=0).cumsum(axis=1) for table in slabs.before]
    return slabs, count


def _sized(rects: DataFrame, slab: int) -> DataFrame:
    """``(id, n)`` partial counts, to be added up, of how many of the ``rects`` overlap each; none has a negative size."""
    slabs, count = _slabs(rects, slab)
    held = rects.sparkSession.sparkContext.broadcast(slabs)
    names = ["id", "n", "task", "u", "v", "own_u", "own_v"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each rectangle's figures from whole slabs, and its values for the two slabs of each corner that are counted later."""
        for batch in batches:
            ids, whole = batch.column("id"), np.full(batch.num_rows, count)
            for corner, (right, above) in enumerate(CORNERS):
                u, v, own_u, own_v = _corner(*_columns(batch), (right, above))
                at, own_at = held.value.places(corner, u, v), held.value.places(corner, own_u, own_v)
                before = held.value.before[corner]
                whole += before[own_at]
                # The points on one side are in two corners' tables; each side is taken once.
                whole -= before[own_at[0], -1] if not above else 0
                whole -= before[-1, own_at[1]] if not right else 0
                for axis, values in enumerate(((u, v, own_u, own_v), (v, at[0], own_v, own_at[0]))):
                    # As a point and as a query a rectangle may belong to different slabs.
                    for places, columns in ((at[axis], (*values[:2], None, None)), (own_at[axis], (None, None, *values[2:]))):
                        bounds = np.concatenate([[np.iinfo(np.int64).min], held.value.bounds[corner][axis], [np.iinfo(np.int64).max]])
                        some = np.flatnonzero(bounds[places + 1] - 1 != bounds[places])
                        task = (2 * corner + axis) * (MOST_SLABS * 4) + places[some]
                        rows = [pa.nulls(len(some), pa.int64()) if c is None else pa.array(c[some], pa.int64()) for c in columns]
                        yield pa.RecordBatch.from_arrays([ids.take(pa.array(some)), pa.nulls(len(some), pa.int64()), pa.array(task), *rows], names)
            yield pa.RecordBatch.from_arrays([ids, pa.array(whole), *[pa.nulls(batch.num_rows, pa.int64())] * 5], names)

    def count_in(rows: pa.Table) -> pa.Table:
        """The counts of one slab: points smaller in both values, less those smaller in the first where that side is due."""
        corner, axis = divmod(rows["task"][0].as_py() // (MOST_SLABS * 4), 2)
        right, above = CORNERS[corner]
        is_point = rows["u"].is_valid().to_numpy()
        u, v = (rows[c].filter(pa.array(is_point)).to_numpy() for c in ("u", "v"))
        own_u, own_v = (rows[c].filter(pa.array(~is_point)).to_numpy() for c in ("own_u", "own_v"))
        order = np.argsort(u, kind="stable")
        by_v = np.argsort(v[order], kind="stable")
        rank = np.empty(len(v), np.int64)
        rank[by_v] = np.arange(len(v))
        first = np.searchsorted(u[order], own_u)
        n = count_smaller(rank, first, np.searchsorted(np.sort(v), own_v))
        due = not right if axis else not above
        return pa.table({"id": rows["id"].filter(pa.array(~is_point)), "n": pa.array(n - first if due else n, pa.int64())})

    dealt = rects.mapInArrow(deal, "id bigint, n bigint, task bigint, u bigint, v bigint, own_u bigint, own_v bigint")
    counted = dealt.where("task IS NOT NULL").groupBy("task").applyInArrow(count_in, "id bigint, n bigint")
    return dealt.where("task IS NULL").select("id", "n").unionByName(counted)


def overlap_numbers(rects: DataFrame, slab: int = SLAB) -> DataFrame:
    """``(id, n)``: how many of the ``rects (id, x, y, w, h)`` overlap each, itself included unless it has a negative size."""
    negative = (F.col("w") < 0) | (F.col("h") < 0)
    around = pairs_with_negative(rects).groupBy(F.col("a_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    parts = _sized(rects.where(~negative), slab).unionByName(around).unionByName(rects.select("id", F.lit(0).cast("bigint").alias("n")))
    return parts.groupBy("id").agg(F.sum("n").alias("n"))
