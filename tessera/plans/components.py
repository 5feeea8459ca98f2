"""Smallest-id labelling of graph vertices.

* ``walk``: round 0 labels every source with its own id; each round every
  edge ``u -> v`` offers ``min(v, label(u))`` to ``v`` and the new state holds
  exactly the vertices that got an offer, with the smallest one.  After ``t``
  rounds, ``v`` is present iff a walk of exactly ``t`` edges ends at ``v``,
  labelled with the smallest id on any such walk.  Where every edge also leads
  back, that is the smallest id within ``t`` edges: no vertex leaves and labels
  only fall, so a vertex need not repeat a label that it has sent.
* ``sticky``: the vertices are the sources, starting at their own id and never
  removed; each round ``value(v) = min(value(v), min offers)``.
* :func:`components_until_stable`: exact connected components of the
  undirected graph, labelled by their smallest id.
* :func:`flood_max`: the largest id reaching each vertex within a number of
  directed steps.
* :func:`strong_components`: vertices that reach each other along the edges'
  direction, labelled by their smallest id.
* :func:`link_distance`: the fewest directed steps from one vertex to others.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tessera.operators.graph import degrees, vertices
from tessera.plans.propagate import BINS, HEAVY_FLOOR, Program, is_unchanged, layout_edges, run_on, run_program, run_rounds
from tessera.sources.state import RoundStore

_MERGED = StructType().add("id", LongType()).add("into", LongType())


def connected_components(
    edges: DataFrame,
    iters: int = 10,
    variant: str = "walk",
    state_dir: str | None = None,
    num_partitions: int | None = None,
    heavy_threshold: int | None = None,
    both_ways: bool = False,
) -> DataFrame:
    """``(id bigint, label bigint)`` after ``iters`` rounds of smallest-id propagation.

    Say ``both_ways`` if ``edges`` holds every edge in both directions: the labels
    are the same, but only vertices with a new label send it on.
    """
    if variant not in ("walk", "sticky"):
        raise ValueError("variant must be 'walk' or 'sticky'")
    sticky = variant == "sticky" or both_ways
    program = Program(
        send=lambda value, e: F.least(e["dst"], value),
        combine=F.min,
        update=(lambda old, m: F.least(old, m)) if sticky else (lambda old, m: m),
        keep_unreached=sticky,
        only_changed=sticky,
    )
    state, _ = run_program(
        edges, program, lambda ids: ids.select("id", F.col("id").alias("value")), f"components-{variant}", iters,
        about="both ways" if both_ways else None, state_dir=state_dir, num_partitions=num_partitions, heavy_threshold=heavy_threshold,
    )
    return state.select("id", F.col("value").alias("label"))


def label_count(labels: DataFrame) -> DataFrame:
    """One row ``(n bigint)``: number of distinct labels (0 for no rows)."""
    return labels.agg(F.count_distinct("label").alias("n"))


def flood_max(
    edges: DataFrame,
    rounds: int = 3,
    state_dir: str | None = None,
    num_partitions: int | None = None,
    heavy_threshold: int | None = None,
) -> DataFrame:
    """``(id, value)``: largest id with a directed path of at most ``rounds`` edges to each vertex.

    Every id that occurs in an edge is a vertex and starts at its own id.
    """
    program = Program(
        send=lambda value, e: value,
        combine=F.max,
        update=lambda old, m: F.greatest(old, m),
        keep_unreached=True,
        only_changed=True,
    )
    every = vertices(edges.select("src", "dst")).select("id", F.col("id").alias("value"))
    state, _ = run_program(
        edges, program, lambda _: every, "flood-max", rounds,
        state_dir=state_dir, num_partitions=num_partitions, heavy_threshold=heavy_threshold,
    )
    return state


def link_distance(
    edges: DataFrame, source: int, state_dir: str | None = None, num_partitions: int | None = None, heavy_threshold: int | None = None
) -> DataFrame:
    """``(id, distance int)``: the fewest edges on a path from ``source`` to every vertex that it reaches, itself included."""
    program = Program(
        send=lambda value, e: value + 1,
        combine=F.min,
        update=lambda old, m: F.least(old, m),
        keep_unreached=True,
        only_changed=True,
    )
    every = vertices(edges.select("src", "dst")).select("id", F.when(F.col("id") == source, 0).alias("value"))
    state, _ = run_program(
        edges, program, lambda _: every, "link-distance", about=source,
        settled=is_unchanged,
        state_dir=state_dir, num_partitions=num_partitions, heavy_threshold=heavy_threshold,
    )
    return state.where("value IS NOT NULL").select("id", F.col("value").alias("distance"))


def components_until_stable(
    edges: DataFrame, max_rounds: int = 10_000, state_dir: str | None = None, heavy_threshold: int | None = None
) -> DataFrame:
    """``(id, label)``: every vertex of the undirected graph labelled by its component's smallest id.

    Each round ranks the vertices in a new random order, a hub first, and merges every
    vertex into the lowest one among itself and its neighbours.  The merged vertices,
    named by that rank, and the edges left between them are the next round's graph.
    On average more than half of the vertices go in a round, whatever the graph's
    diameter, so all rounds together cost little more than the first.  The run
    stops when no edge is left; reaching ``max_rounds`` before that is an error.
    """
    spark, edges = edges.sparkSession, edges.select("src", "dst")
    store = RoundStore(spark, state_dir, "components", _digest(edges) if state_dir else None)
    merges = RoundStore(spark, os.path.join(store.folder, "merges"))
    last = store.last(max_rounds)
    if last is None:
        r, done, steps, left = 0, False, [], store.read_frame(store.write_frame(0, edges), edges.schema)
    else:
        r, done, steps, left = last.round, last.info["done"], last.info["merges"], store.read_frame(last.path, edges.schema)
    while not done:
        if r == max_rounds:
            raise RuntimeError(f"edges were still left after round {max_rounds}")
        r += 1
        merged = _merged_into(left, r)
        steps = [*steps, merges.write_frame(r, merged)]
        start, end = (merges.read_frame(steps[-1], _MERGED).toDF(c, f"{c}_into") for c in ("src", "dst"))
        ends = left.join(start, "src").join(end, "dst").where("src_into != dst_into")
        path = store.write_frame(r, ends.select(F.least("src_into", "dst_into").alias("src"), F.greatest("src_into", "dst_into").alias("dst")).distinct())
        left = store.read_frame(path, edges.schema)
        done = not left.limit(1).collect()
        store.commit(r, path, done=done, merges=steps)

    # From the last round back to the first: where each vertex ended, and in which round.
    found = None
    for turn in range(r, 0, -1):
        own = merges.read_frame(steps[turn - 1], _MERGED).withColumn("turn", F.lit(turn))
        if found is not None:
            later = found.select(F.col("id").alias("into"), F.col("into").alias("end"), F.col("turn").alias("end_turn"))
            own = own.join(later, "into", "left").select("id", F.coalesce("end", "into").alias("into"), F.coalesce("end_turn", "turn").alias("turn"))
        found = own
    found = merges.read_frame(merges.write_frame(r + 1, found), found.schema)
    return _smallest_ids(found, ["turn", "into"], heavy_threshold or HEAVY_FLOOR).select("id", "label")


def _digest(edges: DataFrame) -> list[int]:
    """Two numbers that tell these edges from others: their count and the sum of their hashes."""
    n, total = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38, 0)"))).first()
    return [n, int(total or 0)]


def _merged_into(edges: DataFrame, seed: int) -> DataFrame:
    """``(id, into)``: the lowest rank among each vertex and its neighbours, or the one that this vertex found itself."""
    hub = _hub(edges)
    rank = lambda c: _shuffled_rank(F.col(c), seed, hub)
    ends = F.array(F.struct(F.col("src").alias("id"), rank("dst").alias("near")), F.struct(F.col("dst").alias("id"), rank("src").alias("near")))
    lowest = edges.select(F.inline(ends)).groupBy("id").agg(F.min("near").alias("near")).select("id", F.least("near", rank("id")).alias("into"))
    return lowest.join(lowest.select(rank("id").alias("into"), F.col("into").alias("further")), "into").select("id", F.col("further").alias("into"))


def _hub(edges: DataFrame) -> int | None:
    """A vertex with very many edges, or None without edges.

    Only ids of the fullest bin are counted one by one, so no table of all ids is shuffled.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    own_bin = F.pmod(F.xxhash64("id"), F.lit(BINS))
    most = lambda rows, c: rows.groupBy(c).count().orderBy(F.desc("count"), c).first()
    fullest = most(ends.select(own_bin.alias("bin")), "bin")
    return most(ends.where(own_bin == fullest["bin"]), "id")["id"] if fullest else None


def _shuffled_rank(vertex: Column, seed: int, first: int | None = None) -> Column:
    """A number for each vertex id, never the same for two, in an order that ``seed`` shuffles and that begins with vertex ``first``, if given.

    Each pass swaps the id's two halves and mixes one into the other, which can be undone.
    """
    high, low = F.shiftright(vertex, 32), vertex.bitwiseAND(F.lit(2**32 - 1))
    for turn in range(3):
        mixed = F.hash(low, F.lit(seed), F.lit(turn)).cast("bigint").bitwiseAND(F.lit(2**32 - 1))
        high, low = low, high.bitwiseAND(F.lit(2**32 - 1)).bitwiseXOR(mixed)
    rank = F.shiftleft(high, 32).bitwiseOR(low)
    if first is None:
        return rank
    return rank.bitwiseXOR(_shuffled_rank(F.lit(first).cast("bigint"), seed)).bitwiseXOR(F.lit(-(2**63)))


def _smallest_ids(found: DataFrame, group: list[str], crowd: int) -> DataFrame:
    """``found (id, ...)`` with ``label``, the smallest id of its ``group``.

    Groups of more than ``crowd`` vertices are few, so their labels are
    broadcast, and only the other vertices are shuffled to meet theirs.
    """
    least = found.groupBy(*group).agg(F.min("id").alias("label"), F.count(F.lit(1)).alias("size"))
    few, many = (least.where(c).select(*group, "label") for c in (F.col("size") > crowd, F.col("size") <= crowd))
    met = found.join(F.broadcast(few), group, "left")
    rest = met.where("label IS NULL").drop("label").join(many, group)
    return met.where("label IS NOT NULL").unionByName(rest)


def strong_components(
    edges: DataFrame, state_dir: str | None = None, num_partitions: int | None = None, heavy_threshold: int | None = None
) -> DataFrame:
    """``(id, label)``: every vertex labelled by the smallest id that it reaches and that reaches it.

    Vertices without incoming or without outgoing edges are alone.  The first round
    only finds what one well linked vertex, the pivot, reaches and what reaches it: in most
    link graphs both hold for most vertices, which then belong together.
    Each further round ranks the open vertices in a new random order and finds, for
    each vertex, the lowest rank ``above`` it (that reaches it) and ``below`` it
    (that it reaches).  Where both are the same vertex's, the two belong
    together, and so do all others with that rank.  Vertices that differ in
    either can't belong together, so edges between them are left out of the
    next round.  The random order keeps the rounds few, also for long chains.
    """
    spark, edges = edges.sparkSession, edges.select("src", "dst")
    # Ranks spread in both directions at once: ``above`` along the edges and ``below`` against them.
    ways = F.array(
        F.struct("src", "dst", F.lit(False).alias("against")), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(True).alias("against"))
    )
    both = lambda of: F.struct(of("above").alias("above"), of("below").alias("below"))
    program = Program(
        send=lambda value, e: F.when(
            F.when(e["against"], value["below"]).otherwise(value["above"]).isNotNull(),
            F.struct(F.when(~e["against"], value["above"]).alias("above"), F.when(e["against"], value["below"]).alias("below")),
        ),
        combine=lambda m: both(lambda end: F.min(m[end])),
        update=lambda old, m: both(lambda end: F.least(old[end], m[end])),
        keep_unreached=True,
        only_changed=True,
        news=lambda value, old: both(lambda end: F.when(~value[end].eqNullSafe(old[end]), value[end])),
    )
    store = RoundStore(spark, state_dir, "strong-components")
    remaining, spreading, unset = RoundStore(spark, name="open-edges"), [], F.lit(None).cast("bigint")
    # Lines may be dear to parse, so the edges are written once and read from there.
    open_edges = [remaining.keep(0, edges)]

    def initial() -> DataFrame:
        spreading.append(RoundStore(spark, name="degrees"))
        found = spreading[0].keep(0, degrees(open_edges[0]).select("id", F.least("out_degree", "in_degree").alias("ways")))
        zero = F.lit(0).cast("bigint")
        return found.select("id", zero.alias("above"), zero.alias("below"), F.when(F.col("ways") == 0, F.col("id")).alias("label"), "ways")

    def advance(state: DataFrame, r: int) -> DataFrame:
        left = state.where("label IS NULL")
        rank = _shuffled_rank(F.col("id"), r)
        if r == 1:
            inner = open_edges[0].where("src != dst")
            pivot = left.orderBy(F.desc("ways"), "id").first()
            own = F.when(F.col("id") == (pivot["id"] if pivot else None), both(lambda _: F.lit(1).cast("bigint")))
        else:
            while spreading:
                spreading.pop().discard()
            start, end = (left.select(F.col("id").alias(c), F.struct("above", "below").alias(f"{c}_part")) for c in ("src", "dst"))
            inner = open_edges[0].join(start, "src").join(end, "dst").where("src_part = dst_part AND src != dst").select("src", "dst")
            # Edges that no longer count are left out for good, so each round reads what the last one wrote.
            open_edges[0] = inner = remaining.keep(r, inner)
            remaining.discard(1)
            own = both(lambda _: rank)
        layout = layout_edges(inner.select(F.inline(ways)), num_partitions, heavy_threshold, attributes=["against"])
        spreading.append(RoundStore(spark, name="spread-ranks"))
        spread, _ = run_on(layout, spreading[-1], program, lambda: left.select("id", own.alias("value")), settled=is_unchanged)
        layout.release()
        # What the pivot does not reach keeps 0 there; such vertices may still belong together.
        reached = F.col("above") == F.col("below")
        if r == 1:
            reached &= F.col("above") == 1
        ranks = spread.select("id", *(F.coalesce(F.col("value")[end], F.lit(0)).alias(end) for end in ("above", "below")))
        found = _smallest_ids(ranks.where(reached), ["above"], heavy_threshold or HEAVY_FLOOR)
        still = ranks.where(~reached).withColumn("label", unset)
        return state.where("label IS NOT NULL").select(*still.columns).unionByName(found).unionByName(still)

    state, _ = run_rounds(store, initial, advance, None, lambda s: not s.where("label IS NULL").limit(1).collect())
    for used in (remaining, *spreading):
        used.discard()
    return state.select("id", "label")


def component_sizes(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``(label, size, edges)``: vertices and edge lines (counted at their src) per component.

    Edges are first counted per source, so the join with the labels is
    between two tables of one row per vertex, and the labels are read once.
    """
    per_src = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("k"))
    edge_lines = F.coalesce(F.sum("k"), F.lit(0)).cast("bigint")
    return labels.join(per_src, "id", "left").groupBy("label").agg(F.count(F.lit(1)).alias("size"), edge_lines.alias("edges"))
