"""Operators on parsed key/measure rows ``(line_no, key, measure)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def threshold(rows: DataFrame, min_exclusive: float, col: str = "measure") -> DataFrame:
    """Rows whose ``col`` is strictly above ``min_exclusive``.

    Spark orders NaN above every number, so NaN is excluded explicitly; it
    never passes.  Infinity passes.
    """
    c = F.col(col)
    return rows.where((c > F.lit(float(min_exclusive))) & ~F.isnan(c))


def totals(rows: DataFrame) -> DataFrame:
    """``(key, n, total, max_measure)`` per exact key.

    ``total`` is NaN when any measure is NaN; ``max_measure`` ignores NaN and
    is null when every measure of the key is NaN.  The aggregation is partial
    on the map side, so a key holding a large share of the rows is summed
    inside each task first.
    """
    m = F.col("measure")
    return rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(m).alias("total"),
        F.max(F.when(~F.isnan(m), m)).alias("max_measure"),
    )


def quartiles(rows: DataFrame, bins: int = 100) -> DataFrame:
    """``(key, q1, q3)``: each key's measures at a quarter and three quarters of their order, exactly.

    A key may hold a large share of all rows.  So its measures are first counted in
    ``bins`` of about equal size, and only those of the two bins in question are put
    in order.
    """
    ends = rows.groupBy("key").agg(F.percentile_approx("measure", [i / bins for i in range(1, bins)], 10 * bins).alias("ends"))
    binned = rows.join(ends, "key").select("key", "measure", F.size(F.filter("ends", lambda e: e < F.col("measure"))).alias("bin"))
    counts = binned.groupBy("key", "bin", "measure").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("key", "bin").agg(F.sum("n").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("key").orderBy("bin"))
    sizes = sizes.select("key", "bin", (so_far - F.col("n")).alias("before"), so_far.alias("upto"), F.sum("n").over(Window.partitionBy("key")).alias("total"))
    places = F.explode(F.array(*[F.struct(F.lit(q).alias("q"), F.ceil(F.col("total") * q / 4).alias("place")) for q in (1, 3)])).alias("at")
    wanted = sizes.select("key", "bin", "before", "upto", places).where("at.place > before AND at.place <= upto")
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("key", "bin", "at.q").orderBy("measure"))
    found = counts.join(wanted, ["key", "bin"]).withColumn("reached", reached).where("reached >= at.place")
    return found.groupBy("key").agg(*(F.min(F.when(F.col("at.q") == q, F.col("measure"))).alias(f"q{q}") for q in (1, 3)))


def outliers(rows: DataFrame) -> DataFrame:
    """``(line_no, key, measure, q1, q3)``: finite measures over one and a half quartile ranges outside their key's quartiles."""
    rows = rows.where(F.abs("measure") < float("inf"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    far = (F.col("measure") < F.col("q1") - reach) | (F.col("measure") > F.col("q3") + reach)
    return rows.join(quartiles(rows), "key").where(far).select("line_no", "key", "measure", "q1", "q3")
