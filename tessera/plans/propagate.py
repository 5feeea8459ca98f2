"""Vertex-centric message passing on Spark DataFrames.

One round: every edge ``u -> v`` whose source is in the state sends a message
computed from the source's value; messages are combined per target with an
aggregate (sum, min, max); the new state is either exactly the vertices that
got messages ("vanishing") or every old vertex, updated where a message
arrived ("sticky", messages to unknown ids are dropped).

Physical layout, chosen for large skewed graphs:

* Parallel edges are collapsed once to ``(src, dst, mult)`` and every edge
  carries its source's ``outdeg`` (sum of multiplicities), so PageRank's
  weight needs no per-round join with a degree table.
* Sources with more edges than ``threshold`` are *heavy*.  Their
  number is at most ``edges / threshold``, and the threshold is never
  below ``edges / max_heavy``, so the heavy ids are a table of proven
  bounded size.  Their edges are spread over all partitions by ``(src, dst)``
  and meet the state through a broadcast of just the heavy vertices' values.  Few
  heavy vertices are looked up by their ids, which reads only their buckets of the state.
* All other edges are hash-partitioned by ``src``, sorted, and cached once.
  Each round only the state is shuffled to meet them; no partition holds more
  than about one average partition of a single source's edges.
* Message combining is a ``groupBy`` with map-side partial aggregation, so a
  hub *target* (a vertex with huge in-degree) is combined inside each task.
* The state of every round is written in buckets of the vertex id, as many as
  the edges have partitions, and read back (see ``tessera.sources.state``).  So
  lineage stays one round deep, a stopped run resumes from the last finished
  round, and the state meets both its edges and its messages where it lies: the
  combined messages are all that a round shuffles.
* A program can have vertices halt: only those whose value changed in the last
  round send, so late rounds cost as many messages as there is still news, and the
  run ends when there is none.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from tessera.sources.state import RoundStore

# Lower bound of the heavy-source threshold: below this many edges
# a source's edges are never worth splitting off.
HEAVY_FLOOR = 100_000
# Upper bound on the number of heavy sources (size of the broadcast id table).
MAX_HEAVY = 1_000_000
# Vertices are counted in so many bins first, to find those with very many edges.
BINS = 65_536


@dataclass
class EdgeLayout:
    """Distinct edges ``(src, dst, ..., mult, outdeg)`` split into light and heavy parts.

    ``few_heavy`` holds the heavy sources' ids if they are no more than the partitions.
    """

    light: DataFrame
    heavy: DataFrame
    heavy_ids: DataFrame
    n_heavy: int
    n_edges: int
    num_partitions: int
    few_heavy: list[int]

    def digest(self) -> list[int]:
        """Two numbers that tell these edges from others: their count and the sum of their hashes."""
        edges = self.light.unionByName(self.heavy) if self.n_heavy else self.light
        total = edges.agg(F.sum(F.xxhash64(*sorted(edges.columns)).cast("decimal(38, 0)"))).first()[0]
        return [self.n_edges, int(total or 0)]

    def release(self) -> None:
        for df in (self.light, self.heavy, self.heavy_ids):
            df.unpersist()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def layout_edges(
    edges: DataFrame,
    num_partitions: int | None = None,
    heavy_threshold: int | None = None,
    storage: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    attributes: Sequence[str] = (),
) -> EdgeLayout:
    """Collapse, weigh and partition ``(src, dst)`` edges for repeated rounds.

    Edges that differ in one of the columns ``attributes`` stay apart.
    """
    spark = edges.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    ends = ["src", "dst", *attributes]
    edges = edges.select(*ends).persist(storage)
    lines = edges.count()
    threshold = heavy_threshold if heavy_threshold is not None else max(HEAVY_FLOOR, math.ceil(lines / n))
    threshold = max(threshold, math.ceil(lines / MAX_HEAVY), 1)
    # Only sources of a bin with so many edges are counted one by one, so no table of all sources is shuffled.
    binned = edges.select("src", F.pmod(F.xxhash64("src"), F.lit(BINS)).alias("bin"))
    full = binned.groupBy("bin").count().where(F.col("count") > threshold)
    per_src = binned.join(F.broadcast(full), "bin", "left_semi").groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    heavy_ids = per_src.where(F.col("outdeg") > threshold).persist(storage)
    n_heavy = heavy_ids.count()
    few_heavy = [row["src"] for row in heavy_ids.collect()] if 0 < n_heavy <= n else []

    # A light source's edges share a partition, so they are collapsed and
    # counted where they lie: all edges are shuffled only once.
    light = edges.join(F.broadcast(heavy_ids), "src", "left_anti") if n_heavy else edges
    outdeg = F.sum("mult").over(Window.partitionBy("src")).cast("bigint").alias("outdeg")
    light = (
        light.repartition(n, "src").groupBy(*ends).agg(F.count(F.lit(1)).alias("mult"))
        .select(*ends, "mult", outdeg).sortWithinPartitions("src").persist(storage)
    )
    n_edges = light.count()
    if n_heavy:
        heavy = (
            edges.join(F.broadcast(heavy_ids), "src").repartition(n, "src", "dst")
            .groupBy(*ends, "outdeg").agg(F.count(F.lit(1)).alias("mult")).select(*ends, "mult", "outdeg").persist(storage)
        )
        n_edges += heavy.count()
    else:
        heavy = light.where(F.lit(False))
    edges.unpersist()
    return EdgeLayout(light, heavy, heavy_ids.select(F.col("src").alias("id")), n_heavy, n_edges, n, few_heavy)


@dataclass
class Program:
    """What a vertex sends, how messages combine, and how a vertex updates.

    A vertex's value may be of any type; a struct makes a state of several columns.
    ``send(value, edge)`` gets the source's value column and a struct column
    with ``src, dst, mult, outdeg`` and the edges' attributes.  ``combine`` is an
    aggregate function such as ``F.sum``.  ``update(old, msg)`` gives the new value
    of a vertex that received a combined message; ``old`` is null in the
    vanishing mode.

    ``post(id, value)`` may give an array of structs ``(id, m)``: messages to any
    ids, linked or not.  A message that is null isn't sent.  With ``only_changed`` a vertex sends and posts in the first
    round if it has a value, and later only after a round that changed its value.
    This suits programs in which a repeated message changes nothing, as with
    minima and maxima; it needs ``keep_unreached``.  ``news(value, old)`` may then
    reduce the value that ``send`` and ``post`` get to what is new in it.
    """

    send: Callable[[Column, Column], Column]
    combine: Callable[[Column], Column]
    update: Callable[[Column, Column], Column]
    keep_unreached: bool
    only_changed: bool = False
    post: Callable[[Column, Column], Column] | None = None
    news: Callable[[Column, Column], Column] | None = None


def is_new() -> Column:
    """Whether the last round changed the value of a vertex in a state ``(id, value, old)``."""
    return ~F.col("value").eqNullSafe(F.col("old"))


def changed(state: DataFrame) -> DataFrame:
    """The vertices of ``state (id, value, old)`` whose value the last round changed."""
    return state.where(is_new())


def is_unchanged(state: DataFrame) -> bool:
    """Whether the last round left every value of ``state (id, value, old)`` as it was."""
    return not changed(state).limit(1).collect()


def messages(layout: EdgeLayout, state: DataFrame, program: Program) -> DataFrame:
    """Uncombined messages ``(id, m)`` of one round from ``state (id, value)``, with ``old`` if only changed vertices send."""
    senders = changed(state) if program.only_changed else state
    value = program.news(F.col("value"), F.col("old")) if program.news else F.col("value")
    sources = senders.select(F.col("id").alias("src"), value.alias("sv"))
    parts = [layout.light.join(sources, "src")]
    if layout.n_heavy:
        if layout.few_heavy:
            hot = sources.where(F.col("src").isin(layout.few_heavy))
        else:
            hot = sources.join(F.broadcast(layout.heavy_ids.withColumnRenamed("id", "src")), "src", "left_semi")
        parts.append(layout.heavy.join(F.broadcast(hot), "src"))
    edge = F.struct(*layout.light.columns)
    sent = [part.select(F.col("dst").alias("id"), program.send(F.col("sv"), edge).alias("m")) for part in parts]
    if program.post is not None:
        posted = sources.select(F.explode(program.post(F.col("src"), F.col("sv"))).alias("p"))
        sent.append(posted.select(F.col("p")["id"].alias("id"), F.col("p")["m"].alias("m")))
    return reduce(DataFrame.unionByName, sent).where("m IS NOT NULL")


def step(layout: EdgeLayout, state: DataFrame, program: Program, keep_old: bool = False) -> DataFrame:
    """State ``(id, value)`` after one round.

    With ``keep_old`` (sticky mode only) the previous value is kept as ``old``.
    """
    combined = messages(layout, state, program).groupBy("id").agg(program.combine(F.col("m")).alias("m"))
    if layout.num_partitions != shuffle_partitions(state.sparkSession):
        combined = combined.repartition(layout.num_partitions, "id")
    if not program.keep_unreached:
        return combined.select("id", program.update(F.lit(None), F.col("m")).alias("value"))
    value = F.when(F.col("m").isNull(), F.col("value")).otherwise(program.update(F.col("value"), F.col("m")))
    old = [F.col("value").alias("old")] if keep_old else []
    following, kind = state.join(combined, "id", "left").select("id", value.alias("value"), *old), state.schema["value"].dataType
    # A cast of a struct would also insist on which of its fields may be missing.
    return following if isinstance(kind, StructType) else following.withColumn("value", F.col("value").cast(kind))


def run_rounds(
    store: RoundStore,
    initial: Callable[[], DataFrame],
    advance: Callable[[DataFrame, int], DataFrame],
    rounds: int | None,
    converged: Callable[[DataFrame], bool] | None = None,
    buckets: int | None = None,
    news: Column | None = None,
) -> tuple[DataFrame, int]:
    """Run ``advance`` up to ``rounds`` times (None: without a limit) from saved or initial state.

    Every round's state is written and committed before the next starts; the
    start state is not written, as it is cheap to derive again.
    With ``converged``, the loop also ends after the first round for which it
    returns True.  With ``news``, a condition on the state's rows, it also ends after
    the first round whose state has no such row; they are counted while the state is
    written, so it isn't read for that.  With ``buckets``, the state is kept in so many
    buckets of ``id``.  Returns the last state (read back from its written table)
    and the number of rounds run in total.
    """
    last = store.last(rounds)
    if last is None:
        state, r, done = initial(), 0, False
    else:
        state, r, done = store.read_frame(last.path, last.info.get("schema"), last.info.get("buckets")), last.round, bool(last.info.get("done"))
    while not done and (rounds is None or r < rounds):
        r += 1
        nxt = advance(state, r)
        seen = Observation()
        path = store.write_frame(r, nxt if news is None else nxt.observe(seen, F.count_if(news).alias("news")), buckets)
        state = store.read_frame(path, nxt.schema, buckets)
        done = bool(converged(state)) if converged is not None else False
        done = done or (news is not None and seen.get["news"] == 0)
        store.commit(r, path, done=done, schema=nxt.schema.json(), buckets=buckets)
    return state, r


def run_on(
    layout: EdgeLayout,
    store: RoundStore,
    program: Program | Callable[[int], Program],
    initial: Callable[[], DataFrame],
    rounds: int | None = None,
    settled: Callable[[DataFrame], bool] | None = None,
) -> tuple[DataFrame, int]:
    """Run a vertex program over edges that are laid out already; see :func:`run_program`."""
    of_round = program if callable(program) else lambda _: program
    keep_old = settled is not None or of_round(1).only_changed

    def start() -> DataFrame:
        state = initial()
        return state.withColumn("old", F.lit(None).cast(state.schema["value"].dataType)) if keep_old else state

    # Once no vertex of such a program has a new value, none will ever send again.
    news = is_new() if settled is None and isinstance(program, Program) and program.only_changed else None
    return run_rounds(store, start, lambda s, r: step(layout, s, of_round(r), keep_old), rounds, settled, layout.num_partitions, news)


def run_program(
    edges: DataFrame,
    program: Program | Callable[[int], Program],
    start: Callable[[DataFrame], DataFrame],
    name: str,
    rounds: int | None = None,
    settled: Callable[[DataFrame], bool] | None = None,
    about: object = None,
    state_dir: str | None = None,
    num_partitions: int | None = None,
    heavy_threshold: int | None = None,
    attributes: Sequence[str] = (),
) -> tuple[DataFrame, int]:
    """Run a vertex program over ``edges (src, dst)``: its final state ``(id, value)`` and the rounds run.

    ``program`` may be a function that gets the number of a round, from 1, and
    returns that round's program.  ``start`` gets the ids with outgoing edges as
    ``(id)`` and returns the first state.  The run ends after ``rounds`` rounds or
    after the first round whose state is ``settled``; one of the two must be given.
    Without ``settled``, a single program with ``only_changed`` also ends after a round
    that changes no value, as further rounds would change none either.
    ``settled`` sees the previous value of every vertex as ``old``, which needs a
    program that keeps unreached vertices; :func:`is_unchanged` is such a test.
    ``attributes`` names further columns of the edges that ``send`` needs.  ``name``,
    ``about`` and the edges mark the rounds in ``state_dir``, so that only the
    same program over the same edges resumes from them.
    """
    if rounds is None and settled is None:
        raise ValueError("give the number of rounds or a test for a settled state")
    layout = layout_edges(edges, num_partitions, heavy_threshold, attributes=attributes)

    def initial() -> DataFrame:
        return start(layout.light.select("src").unionByName(layout.heavy.select("src")).distinct().withColumnRenamed("src", "id"))

    try:
        store = RoundStore(edges.sparkSession, state_dir, name, [about, layout.digest() if state_dir else None])
        state, done = run_on(layout, store, program, initial, rounds, settled)
    finally:
        layout.release()
    return state.select("id", "value"), done
