"""Where vertices sit in a directed graph: shortest ways past them, their place around its core, and how deep they lie in it.

Built on the vertex programs of :mod:`tessera.plans.propagate`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import symmetrise, vertices
from tessera.plans.components import strong_components
from tessera.plans.propagate import Program, is_unchanged, layout_edges, messages, run_program, run_rounds, shuffle_partitions
from tessera.sources.state import RoundStore


def gateways(edges: DataFrame, source: int) -> DataFrame:
    """``(id, distance, passing)`` of every vertex that ``source`` reaches, itself included.

    ``passing`` adds up, over all other reached vertices, the share of the shortest
    paths from ``source`` to them that contain this one.  One run counts the paths
    outwards, round by round of distance; a second one adds up shares on the way back.
    """
    store = RoundStore(edges.sparkSession, name="links")
    edges = store.keep(0, edges.select("src", "dst"))
    value = lambda distance, paths: F.struct(distance.cast("int").alias("distance"), paths.cast("double").alias("paths"))

    def outwards(r: int) -> Program:
        return Program(
            send=lambda v, e: v["paths"],
            combine=F.sum,
            update=lambda old, m: F.when(old.isNull(), value(F.lit(r), m)).otherwise(old),
            keep_unreached=True,
            only_changed=True,
        )

    start = vertices(edges).select("id", F.when(F.col("id") == source, value(F.lit(0), F.lit(1))).alias("value"))
    reached, _ = run_program(edges, outwards, lambda _: start, "shortest-paths", settled=is_unchanged)
    reached = reached.where("value IS NOT NULL").select("id", "value.*")
    farthest = reached.agg(F.max("distance")).first()[0]
    if not farthest:
        store.discard()
        return reached.select("id", "distance", F.lit(0.0).alias("passing"))

    def back(r: int) -> Program:
        own = farthest - r
        added = lambda old, m: F.struct(old["distance"].alias("distance"), old["paths"].alias("paths"), (old["passing"] + old["paths"] * m).alias("passing"))
        return Program(
            send=lambda v, e: F.when(v["distance"] == own + 1, (1 + v["passing"]) / v["paths"]),
            combine=F.sum,
            update=lambda old, m: F.when(old["distance"] == own, added(old, m)).otherwise(old),
            keep_unreached=True,
        )

    start = reached.select("id", F.struct("distance", "paths", F.lit(0.0).alias("passing")).alias("value"))
    links = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    state, _ = run_program(links, back, lambda _: start, "passing", farthest)
    store.discard()
    return state.select("id", "value.distance", "value.passing")


def _spread(edges: DataFrame, start: DataFrame) -> DataFrame:
    """``(id, along, against)``: whether a path leads to each vertex of ``start (id, along, against)`` from one with
    ``along``, and from it to one with ``against``."""
    ways = F.array(
        F.struct("src", "dst", F.lit(False).alias("back")), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(True).alias("back"))
    )
    both = lambda along, against: F.struct(along.alias("along"), against.alias("against"))
    program = Program(
        send=lambda v, e: F.when(F.when(e["back"], v["against"]).otherwise(v["along"]), both(v["along"] & ~e["back"], v["against"] & e["back"])),
        combine=lambda m: both(F.bool_or(m["along"]), F.bool_or(m["against"])),
        update=lambda old, m: both(old["along"] | m["along"], old["against"] | m["against"]),
        keep_unreached=True,
        only_changed=True,
        news=lambda v, old: both(*(v[way] & ~F.coalesce(old[way], F.lit(False)) for way in ("along", "against"))),
    )
    state, _ = run_program(
        edges.select(F.inline(ways)), program, lambda _: start.select("id", both(F.col("along"), F.col("against")).alias("value")),
        "spread", settled=is_unchanged, attributes=["back"],
    )
    return state.select("id", "value.*")


def bow_tie(edges: DataFrame) -> DataFrame:
    """``(id, place)``: every vertex is ``core``, ``in``, ``out``, ``tube``, ``tendril`` or ``apart``.

    The core is the largest strong component, of equals the one with the smallest
    id.  Paths lead from ``in`` to it and from it to ``out``; a ``tube`` leads from
    ``in`` to ``out`` past it, a ``tendril`` only hangs on to these, and the rest is ``apart``.
    Once the core is known, its smallest id stands for all of it, so only the edges outside it are followed.
    """
    store = RoundStore(edges.sparkSession, name="links")
    edges = store.keep(0, edges.select("src", "dst"))
    labels = strong_components(edges)
    largest = labels.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    core = F.lit(largest["label"] if largest else 0)
    is_core = F.col("label") == core
    for end in ("src", "dst"):
        outside = labels.where(~is_core).select(F.col("id").alias(end), F.col("id").alias(f"{end}_outside"))
        edges = edges.join(outside, end, "left")
    ends = (F.coalesce(f"{end}_outside", core).alias(end) for end in ("src", "dst"))
    edges = store.keep(1, edges.select(*ends).where("src != dst").distinct())
    around = labels.where(~is_core | (F.col("id") == core))
    near = _spread(edges, around.select("id", is_core.alias("along"), is_core.alias("against")))
    after, before = F.col("along") & ~F.col("against"), F.col("against") & ~F.col("along")
    past = _spread(edges, near.select("id", before.alias("along"), after.alias("against"))).toDF("id", "from_in", "to_out")
    beside = _spread(symmetrise(edges), near.select("id", (F.col("along") & F.col("against")).alias("along"), F.lit(False).alias("against")))
    place = (
        F.when(F.col("along") & F.col("against"), "core").when(F.col("against"), "in").when(F.col("along"), "out")
        .when(F.col("from_in") & F.col("to_out"), "tube").when(F.col("joined"), "tendril").otherwise("apart")
    )
    joined = near.join(past, "id").join(beside.select("id", F.col("along").alias("joined")), "id")
    store.discard()
    return joined.select("id", place.alias("place")).unionByName(labels.where(is_core & (F.col("id") != core)).select("id", F.lit("core").alias("place")))


def core_numbers(edges: DataFrame, num_partitions: int | None = None, heavy_threshold: int | None = None) -> DataFrame:
    """``(id, core)``: the largest k for which the vertex is in a set whose members each have k neighbours in it.

    Vertices with no more than ``level`` neighbours left fall out, and that level is
    their number.  Each tells its neighbours once, when it falls; all others rest.
    When no vertex falls any more, the level rises to the fewest neighbours that one
    has left.  So all rounds together send one message for each end of an edge.
    """
    spark, every = edges.sparkSession, vertices(edges.select("src", "dst"))
    layout = layout_edges(symmetrise(edges.where("src != dst").select("src", "dst")), num_partitions, heavy_threshold)
    farewell = Program(send=lambda value, e: F.lit(1), combine=F.sum, update=lambda old, m: old - m, keep_unreached=True)
    level, rising = 1, True

    def initial() -> DataFrame:
        links = layout.light.unionByName(layout.heavy) if layout.n_heavy else layout.light
        return links.select(F.col("src").alias("id"), F.col("outdeg").alias("value"), F.lit(False).alias("falls")).distinct()

    def advance(state: DataFrame, r: int) -> DataFrame:
        # ``value`` is the number of neighbours left, or the core number of a vertex that has fallen.
        falling = state.where(F.col("value") == level if rising else F.col("falls"))
        lost = messages(layout, falling, farewell).groupBy("id").agg(F.sum("m").alias("m"))
        if layout.num_partitions != shuffle_partitions(spark):
            lost = lost.repartition(layout.num_partitions, "id")
        stands = (F.col("value") > level) & F.col("m").isNotNull()
        left = F.when(stands, F.greatest(F.col("value") - F.col("m"), F.lit(level))).otherwise(F.col("value"))
        return state.select("id", "value").join(lost, "id", "left").select("id", left.cast("bigint").alias("value"), (stands & (left == level)).alias("falls"))

    def settled(state: DataFrame) -> bool:
        nonlocal level, rising
        falls, fewest = state.agg(F.bool_or("falls"), F.min(F.when(F.col("value") > level, F.col("value")))).first()
        rising = not falls
        if rising and fewest is not None:
            level = fewest
        return fewest is None

    try:
        state, _ = run_rounds(RoundStore(spark, name="core-numbers"), initial, advance, None, settled, layout.num_partitions)
    finally:
        layout.release()
    core: Column = F.coalesce("value", F.lit(0)).cast("bigint")
    return every.join(state, "id", "left").select("id", core.alias("core"))
