"""Relational operators on edge lists ``(src bigint, dst bigint)``.

Hub vertices can own a large share of all edges.  Every per-vertex count here
is a ``groupBy`` with map-side partial aggregation, and every join is between
tables that hold one row per vertex, so no task ever receives a hub's edges
whole.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_HUBS = 1_000_000


def out_degree(edges: DataFrame) -> DataFrame:
    """``(src, out_degree)``; parallel edges and self-links each count."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def in_degree(edges: DataFrame) -> DataFrame:
    """``(dst, in_degree)``; parallel edges and self-links each count."""
    return edges.groupBy("dst").agg(F.count(F.lit(1)).alias("in_degree"))


def _ends(edges: DataFrame, *fields) -> DataFrame:
    """Both ends of every edge as rows ``(id, is_src, ...)`` from a single scan.

    ``fields`` are ``(name, value at the source end, value at the target end)``.
    """
    def end(id_col: str, is_src: bool):
        cols = [F.col(id_col).alias("id"), F.lit(is_src).alias("is_src")]
        return F.struct(*cols, *[(a if is_src else b).alias(n) for n, a, b in fields])

    return edges.select(F.explode(F.array(end("src", True), end("dst", False))).alias("e")).select("e.*")


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree, in_degree)`` of every vertex, in one scan and one aggregation."""
    ends = _ends(edges, ("o", F.lit(1), F.lit(0)), ("i", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg(F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree"))


def dangling_vertices(edges: DataFrame) -> DataFrame:
    """``(id, in_degree)`` of vertices linked to that link nowhere."""
    d = degrees(edges)
    return d.where(F.col("out_degree") == 0).select("id", "in_degree")


def source_only_vertices(edges: DataFrame) -> DataFrame:
    """``(id, out_degree)`` of vertices that link out and are never linked to."""
    d = degrees(edges)
    return d.where(F.col("in_degree") == 0).select("id", "out_degree")


def dedupe_edges(edges: DataFrame) -> DataFrame:
    """``(src, dst, n)``: distinct directed edges with their multiplicity."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def symmetrise(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` of all edges in both directions (one scan of ``edges``)."""
    pair = F.array(
        F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(F.explode(pair).alias("e")).select("e.src", "e.dst").distinct()


def vertex_roles(edges: DataFrame) -> DataFrame:
    """``(id, is_src, is_dst)``: one row per vertex id."""
    return _ends(edges).groupBy("id").agg(F.bool_or("is_src").alias("is_src"), F.bool_or(~F.col("is_src")).alias("is_dst"))


def vertices(edges: DataFrame) -> DataFrame:
    """``(id)``: every id that occurs as src or dst."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def approx_vertex_count(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row ``(vertices)``: HyperLogLog++ estimate of distinct ids among src and dst."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ids.agg(F.approx_count_distinct("id", rsd).cast("bigint").alias("vertices"))


def adjacency_text(pairs: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(src, neighbours, degree)``: all ``dst`` values of each ``src``, joined by blanks.

    Repeats are kept; neighbours are sorted as text so that the output is
    the same on every run.  ``collect_list`` aggregates partially on the map
    side, so a hub's list is built from per-task pieces; its single output row
    is as large as the result demands.
    """
    return pairs.groupBy(F.col(src).alias("src")).agg(
        F.array_join(F.array_sort(F.collect_list(F.col(dst).cast("string"))), " ").alias("neighbours"),
        F.count(F.lit(1)).alias("degree"),
    )


def adjacency_parts(pairs: DataFrame, most: int = 100_000, src: str = "src", dst: str = "dst", line: str = "line_no") -> DataFrame:
    """``(src, part, neighbours, degree)``: the ``dst`` values of each ``src`` in rows of at most ``most``, joined by blanks.

    A hub's neighbours may exceed what one row can hold, so they are dealt out by
    the number of their ``line`` before they are collected.  Repeats are kept.
    Hubs are broadcast; there is at most one for every ``most`` pairs, and if
    those may exceed ``MOST_HUBS``, only larger ones are dealt out, which adds
    work to a task but not to a row.
    """
    pairs = pairs.select(F.col(src).alias("src"), F.col(dst).cast("string").alias("dst"), F.col(line).alias("line"))
    least = max(most, math.ceil(pairs.count() / MOST_HUBS))
    hubs = pairs.groupBy("src").count().where(F.col("count") > least).select("src", F.ceil(F.col("count") / most).alias("parts"))
    own = F.coalesce(F.pmod(F.xxhash64("line"), F.col("parts")), F.lit(0))
    lists = pairs.join(F.broadcast(hubs), "src", "left").groupBy("src", own.alias("own")).agg(F.collect_list("dst").alias("all"))
    starts = F.sequence(F.lit(1), F.size("all"), F.lit(most))
    rows = lists.select("src", "own", F.posexplode(F.transform(starts, lambda i: F.slice("all", i, most))).alias("slice", "some"))
    return rows.select("src", F.concat_ws("-", "own", "slice").alias("part"), F.array_join("some", " ").alias("neighbours"), F.size("some").cast("bigint").alias("degree"))


def one_row(parts: list[DataFrame], names: list[str]) -> DataFrame:
    """Combine one-row aggregates into a single row with columns ``names``.

    Each part is a one-row DataFrame of bigint-compatible columns; the parts
    are unpivoted into ``(name, value)`` rows, stacked and pivoted back by a
    tiny global aggregation, so no cross join is needed and each part's plan
    runs once.
    """
    stacked = None
    for df in parts:
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("bigint").alias("value")) for c in df.columns]))
        part = df.select(cells.alias("cell")).select("cell.name", "cell.value")
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy().agg(
        *[F.coalesce(F.max(F.when(F.col("name") == n, F.col("value"))), F.lit(0)).alias(n) for n in names]
    )


def graph_summary(parsed_lines: DataFrame) -> DataFrame:
    """One row of counts over the parsed link lines.

    ``parsed_lines`` holds every line with ``src`` and ``dst``, both null for
    a line that is not an edge.  Lines are counted per ``(src, dst)``, which
    leaves one row for all invalid lines.  Each pair's counts travel with its
    source end into one aggregation per id, and every figure comes from that,
    so the input is read once.
    """
    pairs = parsed_lines.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    own = F.when(F.col("src") == F.col("dst"), F.col("mult")).otherwise(0)
    ends = _ends(pairs, ("lines", F.col("mult"), F.lit(0)), ("pairs", F.lit(1), F.lit(0)), ("loops", own, F.lit(0)))
    ids = ends.groupBy("id").agg(F.bool_or("is_src").alias("is_src"), *(F.sum(c).alias(c) for c in ("lines", "pairs", "loops")))
    known = F.col("id").isNotNull()
    total = lambda c, where=F.lit(True): F.coalesce(F.sum(F.when(where, F.col(c))), F.lit(0)).cast("bigint")
    return ids.agg(
        total("lines").alias("lines"),
        total("lines", known).alias("valid_edges"),
        total("lines", ~known).alias("invalid_lines"),
        total("pairs", known).alias("distinct_edges"),
        total("loops").alias("self_links"),
        F.count("id").alias("vertices"),
        F.count_if(known & F.col("is_src")).alias("sources"),
        F.count_if(known & ~F.col("is_src")).alias("sinks"),
    )


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``(id, neighbours, triangles)`` of every vertex, edges taken without direction and once each.

    Every edge points from its end with fewer neighbours to the other one, so a
    hub has few outgoing edges: with ``m`` edges, no vertex has more than
    ``sqrt(2m)``.  Two outgoing edges of a vertex whose targets are linked are a
    triangle, and each triangle is found at exactly one vertex.
    """
    ids = vertices(edges)
    pairs = edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    degree = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("neighbours"))
    ranked = pairs
    for end in ("a", "b"):
        rank = F.struct(F.col("neighbours").alias("n"), F.col("id").alias("id")).alias(f"r{end}")
        ranked = ranked.join(degree.select(F.col("id").alias(end), rank), end)
    pointed = ranked.select(F.least("ra", "rb").alias("low"), F.greatest("ra", "rb").alias("high"))
    first = pointed.select("low", F.col("high").alias("x"))
    second = pointed.select("low", F.col("high").alias("y"))
    open_ends = first.join(second, "low").where(F.col("x") < F.col("y"))
    closed = open_ends.join(pointed.select(F.col("low").alias("x"), F.col("high").alias("y")), ["x", "y"])
    corners = closed.select(F.explode(F.array("low.id", "x.id", "y.id")).alias("id"))
    counts = corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return ids.join(degree, "id", "left").join(counts, "id", "left").fillna(0, ["neighbours", "triangles"])
