"""Overlap join of axis-parallel rectangles ``(id, x, y, w, h)``.

Two rectangles overlap when ``a.x <= b.x + b.w and b.x <= a.x + a.w and
a.y <= b.y + b.h and b.y <= a.y + a.h`` (closed bounds: touching counts; a
rectangle with a negative size does not even overlap itself).

The join is an equi-join on grid cells, never a cross product:

* A rectangle's *hull* is ``[min(x, x+w), max(x, x+w)] x [min(y, y+h), max(y, y+h)]``.
  Any overlapping pair has intersecting hulls, so it shares a grid cell.
* Grids come in levels with cell side ``cell * 2^level``.  Each rectangle lives
  at the smallest level whose cell side is at least its longer hull side, so
  it covers at most 2 x 2 cells there; a huge rectangle therefore never
  explodes into many small cells.
* A rectangle is a *probe* at its own level and every higher level in use
  (at most 4 cells each) and a *home* at its own level only.  Probes meet
  homes by ``(level, cell)``; the pair ``(probe, home)`` is found at the home's
  level, and the reverse pair is added when the probe's level is lower.
* A pair is kept only in the cell that holds the lower-left corner of the
  two hulls' intersection, so each ordered pair comes out exactly once.

Hot cells (crowded blocks) are ordinary skewed join keys, which adaptive
query execution splits at run time.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _c(t: str, n: str):
    return F.col(f"{t}.{n}")


def overlaps(a: str, b: str):
    """Closed-bounds overlap test between aliased rectangle tables ``a`` and ``b``."""
    c = _c
    return (
        (c(a, "x") <= c(b, "x") + c(b, "w"))
        & (c(b, "x") <= c(a, "x") + c(a, "w"))
        & (c(a, "y") <= c(b, "y") + c(b, "h"))
        & (c(b, "y") <= c(a, "y") + c(a, "h"))
    )


def _hulls(rects: DataFrame) -> DataFrame:
    return rects.select(
        "id",
        "x",
        "y",
        "w",
        "h",
        F.least("x", F.col("x") + F.col("w")).alias("x0"),
        F.greatest("x", F.col("x") + F.col("w")).alias("x1"),
        F.least("y", F.col("y") + F.col("h")).alias("y0"),
        F.greatest("y", F.col("y") + F.col("h")).alias("y1"),
    )


def _level(size, cell: int):
    """Smallest level whose cell side ``cell * 2^level`` is at least ``size``."""
    ratio = F.greatest(size.cast("double") / F.lit(float(cell)), F.lit(1.0))
    return F.ceil(F.log2(ratio)).cast("int")


def _side(cell: int, lvl):
    """Cell side ``cell * 2^lvl`` at grid level ``lvl`` (a column)."""
    return (F.lit(float(cell)) * F.pow(F.lit(2.0), lvl)).cast("bigint")


def _longer_side():
    """Longer hull side of a rectangle: ``greatest(|w|, |h|)``."""
    return F.greatest(F.abs("w"), F.abs("h"))


def _cell_for(median) -> int:
    if not median or median < 1:
        return 1
    return 1 << math.ceil(math.log2(median))


def choose_cell(rects: DataFrame) -> int:
    """Base cell side: the median longer side, rounded up to a power of two."""
    return _cell_for(rects.agg(F.percentile_approx(_longer_side(), 0.5, 1000)).first()[0])


def overlap_pairs(rects: DataFrame, cell: int | None = None) -> DataFrame:
    """``(a_id, b_id)``: every ordered pair of overlapping rectangles, itself included."""
    h, cell, top = _levelled(rects, cell)
    return _meet(h, h, cell, top)


def pairs_with_negative(rects: DataFrame, cell: int | None = None) -> DataFrame:
    """``(a_id, b_id)``: the ordered pairs of overlapping rectangles of which at least one has a negative size."""
    h, cell, top = _levelled(rects, cell)
    negative = (F.col("w") < 0) | (F.col("h") < 0)
    return _meet(h.where(negative), h, cell, top).unionByName(_meet(h.where(~negative), h.where(negative), cell, top))


def _levelled(rects: DataFrame, cell: int | None) -> tuple[DataFrame, int, int]:
    """The rectangles' hulls with their grid level ``lvl``, the base cell side and the top level."""
    # One pass gives the median side (for the cell) and the longest side; the
    # level is non-decreasing in the side, so the top level in use is the
    # level of the longest side, evaluated by the same expression.
    stats = rects.agg(
        F.percentile_approx(_longer_side(), 0.5, 1000).alias("median"), F.max(_longer_side()).alias("longest")
    ).first()
    if cell is None:
        cell = _cell_for(stats["median"])
    top = rects.sparkSession.range(1).select(_level(F.lit(stats["longest"] or 0).cast("bigint"), cell)).first()[0]
    side = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))
    return _hulls(rects).withColumn("lvl", _level(side, cell)), cell, top


def _meet(probing: DataFrame, housed: DataFrame, cell: int, top: int) -> DataFrame:
    """``(a_id, b_id)``: overlapping pairs of a probe and a home on the home's level or below, with the reverse if levels differ."""

    def cells(df: DataFrame, lvl) -> DataFrame:
        side = _side(cell, lvl)
        cx = F.sequence(F.floor(F.col("x0") / side), F.floor(F.col("x1") / side))
        cy = F.sequence(F.floor(F.col("y0") / side), F.floor(F.col("y1") / side))
        return df.withColumn("cx", F.explode(cx)).withColumn("cy", F.explode(cy))

    homes = cells(housed.withColumn("at", F.col("lvl")), F.col("at"))
    probes = cells(probing.withColumn("at", F.explode(F.sequence(F.col("lvl"), F.lit(top)))), F.col("at"))
    a = probes.alias("a")
    b = homes.alias("b")
    joined = a.join(
        b, (F.col("a.at") == F.col("b.at")) & (F.col("a.cx") == F.col("b.cx")) & (F.col("a.cy") == F.col("b.cy"))
    )
    side = _side(cell, F.col("b.at"))
    ref_x = F.floor(F.greatest(F.col("a.x0"), F.col("b.x0")) / side)
    ref_y = F.floor(F.greatest(F.col("a.y0"), F.col("b.y0")) / side)
    found = joined.where(overlaps("a", "b") & (F.col("a.cx") == ref_x) & (F.col("a.cy") == ref_y))
    pair = F.struct(F.col("a.id").alias("a_id"), F.col("b.id").alias("b_id"))
    reverse = F.struct(F.col("b.id").alias("a_id"), F.col("a.id").alias("b_id"))
    # A pair of two levels is met once, so it also gives its reverse; one explode keeps the join single.
    both = F.when(F.col("a.lvl") < F.col("b.lvl"), F.array(pair, reverse)).otherwise(F.array(pair))
    return found.select(F.explode(both).alias("pair")).select("pair.a_id", "pair.b_id")


def overlap_counts(rects: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(id, n)``: overlap partners of every rectangle, 0 for none."""
    per = pairs.groupBy(F.col("a_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return rects.select("id").join(per, "id", "left").select("id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def overlap_average(rects: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row ``(pairs, rects, avg)``: avg = pairs / rects rounded down, 0 without rectangles."""
    from tessera.operators.graph import one_row

    p = pairs.agg(F.count(F.lit(1)).alias("pairs"))
    r = rects.agg(F.count(F.lit(1)).alias("rects"))
    both = one_row([p, r], ["pairs", "rects"])
    return both.select(
        "pairs",
        "rects",
        F.when(F.col("rects") > 0, F.floor(F.col("pairs") / F.col("rects"))).otherwise(0).cast("bigint").alias("avg"),
    )
