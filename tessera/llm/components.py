"""Connected components of links between rows, by alternating stars.

Every vertex with its neighbours is turned into a star around the smallest of
them, first for larger neighbours and then for smaller ones, until nothing
changes.  Each step aggregates before it shuffles, is written to the shared
folder, and needs only joins that Spark can split when a vertex is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import saved


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """``edges (src, dst)``, ``src > dst``, with larger or smaller neighbours linked to each vertex's smallest one."""
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    near = edges.unionByName(back) if larger else edges
    least = near.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    if larger:
        linked = back.join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    else:
        linked = edges.join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        linked = linked.unionByName(least.select("src", F.col("least").alias("dst")))
    return linked.where("src > dst").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(id, label)`` for every vertex of ``links (src, dst)`` but each component's smallest, which is the label.

    Links to itself and repeated links don't matter.  Without links there are no rows.
    """
    edges = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where("src > dst").distinct()
    edges, before = saved(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38, 0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("src").alias("id"), F.col("dst").alias("label"))
        edges, before = saved(_star(_star(edges, larger=True), larger=False), "stars"), now
