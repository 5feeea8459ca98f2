"""Dense-vector column expressions over ``array<double>`` columns.

Centers and weights are small (K x D or D numbers) and travel inside the
expression as literals, the way a closure would capture them; the points never
leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_vector(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)).cast("double") for v in values])


def literal_matrix(rows: Sequence[Sequence[float]]) -> Column:
    return F.array(*[literal_vector(r) for r in rows])


# Up to this many literal terms an expression is written out in full, which
# whole-stage code generation compiles; beyond it the array functions are used.
# A term of a distance takes about 90 bytes of code, and the JVM doesn't compile
# methods over 8,000 bytes.
UNROLL_LIMIT = 64


def dot(x: Column, w: Column) -> Column:
    """Sum of x[i] * w[i] over two array columns."""
    return F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def sql_double(v: float) -> str:
    """A Spark SQL literal that reads back as exactly the double ``v``."""
    v = float(v)
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return f"CAST('{'-' if v < 0 else ''}Infinity' AS DOUBLE)"
    return f"({v!r}D)"


def dot_literal(x: str, w: Sequence[float]) -> Column:
    """Sum of x[i] * w[i] for column ``x`` and literal weights, added left to right.

    The expression is written as one SQL string, so building it costs a single
    call into the JVM however many weights there are.
    """
    if len(w) > UNROLL_LIMIT:
        return dot(F.col(x), literal_vector(w))
    if not w:
        return F.lit(0.0)
    return F.expr(" + ".join(f"`{x}`[{i}] * {sql_double(v)}" for i, v in enumerate(w)))


def _sq_sql(x: str, c: Sequence[float]) -> str:
    terms = " + ".join(f"(`{x}`[{i}] - {sql_double(v)}) * (`{x}`[{i}] - {sql_double(v)})" for i, v in enumerate(c))
    return f"(0.0D + {terms})" if terms else "0.0D"


def squared_distance_literal(x: str, c: Sequence[float]) -> Column:
    """Sum of (x[i] - c[i])^2 for column ``x`` and a literal center, added left to right."""
    if len(c) > UNROLL_LIMIT:
        return squared_distance(F.col(x), literal_vector(c))
    return F.expr(_sq_sql(x, c))


def squared_distance(x: Column, c: Column) -> Column:
    """Sum of (x[i] - c[i])^2."""
    return F.aggregate(
        F.zip_with(x, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0).cast("double"), lambda acc, v: acc + v
    )


def nearest(x: str, centers: Sequence[Sequence[float]]) -> Column:
    """Struct (dist, k) of the nearest center of column ``x``; ties go to the lowest index.

    The struct order compares the distance first and the index second, so the
    array minimum is exactly the strict-less arg-min scan.  For small K x D
    the distances are written out as one SQL expression that code generation
    compiles; larger center sets use array functions over a literal matrix.
    """
    if sum(len(c) for c in centers) <= UNROLL_LIMIT:
        parts = ", ".join(f"named_struct('dist', {_sq_sql(x, c)}, 'k', {k})" for k, c in enumerate(centers))
        return F.expr(f"array_min(array({parts}))")
    x = F.col(x)
    matrix = literal_matrix(centers)
    candidates = F.transform(
        matrix, lambda c, i: F.struct(squared_distance(x, c).alias("dist"), i.cast("int").alias("k"))
    )
    return F.array_min(candidates)


def element(x: Column, i: int) -> Column:
    return F.element_at(x, i + 1)
