"""Runs until stable, link distances, triangles and user programs on small graphs made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import counted, edge_frame, lines_frame

from tessera.jobs import links
from tessera.operators.graph import graph_summary, symmetrise, triangle_counts
from tessera.plans import propagate
from tessera.plans.components import component_sizes, components_until_stable, connected_components, link_distance, strong_components
from tessera.plans.propagate import Program, is_unchanged, layout_edges, messages, run_on, run_program, step
from tessera.sources.lines import spread
from tessera.sources.state import KEPT, RoundStore


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("heavy", [None, 1])
def test_link_distance(spark, heavy):
    edges = edge_frame(spark, [(1, 2), (2, 3), (1, 3), (3, 4), (5, 1), (1, 1), (4, 2)])
    assert rows(link_distance(edges, 1, heavy_threshold=heavy)) == {(1, 0), (2, 1), (3, 1), (4, 2)}
    assert rows(link_distance(edges, 4, heavy_threshold=heavy)) == {(4, 0), (2, 1), (3, 2)}
    assert rows(link_distance(edges, 7, heavy_threshold=heavy)) == set()


def test_triangles(spark):
    edges = edge_frame(spark, [(1, 2), (2, 1), (2, 3), (3, 1), (1, 4), (4, 3), (5, 5), (6, 1), (1, 2)])
    assert rows(triangle_counts(edges)) == {(1, 4, 2), (2, 2, 1), (3, 3, 2), (4, 2, 1), (5, 0, 0), (6, 1, 0)}


def test_crowded_label_is_split(spark):
    edges = edge_frame(spark, [(i, i + 1) for i in range(1, 30)] + [(50, 51), (52, 51)])
    want = {(i, 1) for i in range(1, 31)} | {(50, 50), (51, 50), (52, 50)}
    assert rows(components_until_stable(edges, heavy_threshold=2)) == want


def reachable(edges, start):
    found, todo = {start}, [start]
    while todo:
        at = todo.pop()
        new = {b for a, b in edges if a == at} - found
        found |= new
        todo.extend(new)
    return found


@pytest.mark.parametrize("heavy", [None, 3])
def test_strong_components(spark, heavy):
    own = random.Random(4)
    edges = [(i, i + 1) for i in range(40, 60)] + [(60, 55), (70, 70), (3, 1), (1, 2), (2, 3), (2, 1), (2, 1), (1, 40)]
    edges += [(own.randrange(100, 140), own.randrange(100, 140)) for _ in range(55)]
    edges += [(2**63 - 1, 2**62 + 5), (2**62 + 5, 2**63 - 1), (-(2**63), -5), (-5, -(2**63)), (-(2**63), 2**63 - 1)]
    reach = {v: reachable(edges, v) for e in edges for v in e}
    want = {(v, min(w for w in reach[v] if v in reach[w])) for v in reach}
    assert rows(strong_components(edge_frame(spark, edges), heavy_threshold=heavy)) == want
    assert rows(strong_components(edge_frame(spark, edges).where("false"))) == set()


def test_strong_components_read_the_edges_once(spark):
    pairs = [(1, 2), (2, 1), (2, 3), (3, 4), (4, 5), (5, 3)]
    edges, seen = counted(spark, pairs)
    assert rows(strong_components(edges)) == {(1, 1), (2, 1), (3, 3), (4, 3), (5, 3)}
    assert seen.value == len(pairs)


def test_nearly_full_scan_is_not_shuffled(spark):
    slots = spark.sparkContext.defaultParallelism
    assert spread(spark.range(0, 9, 1, slots - 1)).rdd.getNumPartitions() == slots - 1
    assert spread(spark.range(0, 9, 1, 1)).rdd.getNumPartitions() == slots
    assert spread(spark.range(0, 9, 1, slots - 1), slots).rdd.getNumPartitions() == slots


def test_sizes_read_the_labels_once(spark, scratch):
    spark.createDataFrame([(1, 1), (2, 1), (7, 7)], "id bigint, label bigint").write.parquet(scratch + "/labels")
    sizes = component_sizes(edge_frame(spark, [(1, 2), (1, 2), (7, 7)]), spark.read.parquet(scratch + "/labels"))
    assert rows(sizes) == {(1, 2, 2), (7, 1, 1)}
    assert sizes._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_summary_reads_the_lines_once(spark, scratch):
    lines = spark.createDataFrame([(1, 2), (1, 2), (2, 2), (3, 1), (None, None), (None, None)], "src bigint, dst bigint")
    lines.write.parquet(scratch + "/lines")
    summary = graph_summary(spark.read.parquet(scratch + "/lines"))
    assert summary.first().asDict() == {
        "lines": 6, "valid_edges": 4, "invalid_lines": 2, "distinct_edges": 3, "self_links": 1, "vertices": 3, "sources": 3, "sinks": 0,
    }
    assert summary._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    assert set(graph_summary(lines.where("false")).first()) == {0}


def test_user_program_counts_incoming_walks(spark):
    edges = edge_frame(spark, [(1, 2), (2, 3), (1, 3)])
    program = Program(lambda value, e: value * e["mult"], F.sum, lambda old, m: m, keep_unreached=False)
    state, rounds = run_program(edges, program, lambda ids: ids.select("id", F.lit(1).cast("bigint").alias("value")), "walks", 2)
    assert rounds == 2 and rows(state) == {(3, 1)}
    with pytest.raises(ValueError):
        run_program(edges, program, lambda ids: ids, "walks")


def test_a_hub_takes_its_neighbours_in_the_first_round(spark, scratch):
    """A ring whose vertices all have an edge to vertex 500."""
    ring = edge_frame(spark, [(500, i) for i in range(60)] + [(i, (i + 1) % 60) for i in range(60)])
    assert rows(components_until_stable(ring, state_dir=scratch)) == {(i, 0) for i in [*range(60), 500]}
    assert len([f for f in os.listdir(scratch + "/progress") if f.endswith(".json") and f[0] != "."]) == 1


SMALLEST = Program(lambda value, e: value, F.min, lambda old, m: F.least(old, m), keep_unreached=True, only_changed=True)


def own_ids(ids):
    return ids.select("id", F.col("id").alias("value"))


def test_halted_vertices_send_nothing(spark):
    """A path of 8 links beside a star of 50: once the star is labelled, only the path's end still sends."""
    edges = edge_frame(spark, [(i, i + 1) for i in range(8)] + [(100, i) for i in range(101, 151)] + [(i, 100) for i in range(101, 151)])
    layout = layout_edges(edges)
    counts = []

    def settled(state):
        counts.append(messages(layout, state, SMALLEST).count())
        return is_unchanged(state)

    initial = lambda: own_ids(layout.light.select(F.col("src").alias("id")).distinct())
    state, rounds = run_on(layout, RoundStore(spark), SMALLEST, initial, settled=settled)
    assert rounds == 8 and counts == [57, 6, 5, 4, 3, 2, 1, 0]
    assert rows(state.select("id", "value")) == {(i, 0) for i in range(8)} | {(i, 100) for i in range(100, 151)}


def test_labels_on_mutual_links_end_early(spark, scratch):
    """A path of 4 links with a double link, a pair, and a page that only links to itself; the other lines are no links."""
    lines = [f"{i} {i + 1}" for i in range(3, 7)] + ["4 5", "20 10", "30 30", "", "9", "x 1", None]
    lines_frame(spark, lines).write.parquet(scratch + "/link_lines.parquet")
    mutual = symmetrise(links.links(spark, scratch))
    for rounds in (0, 1, 2, 3):
        want = {(i, max(3, i - rounds)) for i in range(3, 8)} | {(10, 10), (20, 10 if rounds else 20), (30, 30)}
        assert rows(links.raw_links_components(spark, scratch, rounds)) == want
        if rounds:
            assert rows(connected_components(mutual, rounds)) == want
    # The fifth round brings no new label, so it is the last of ten.
    assert rows(links.raw_links_components(spark, scratch, state_dir=scratch + "/state")) == {(i, 3) for i in range(3, 8)} | {(10, 10), (20, 10), (30, 30)}
    assert len([f for f in os.listdir(scratch + "/state/progress") if f.endswith(".json") and f[0] != "."]) == 5
    assert rows(links.raw_links_components(spark, scratch, 12, scratch + "/state")) == {(i, 3) for i in range(3, 8)} | {(10, 10), (20, 10), (30, 30)}


def test_state_is_not_shuffled(spark):
    """Neither to its edges nor to its messages: the messages are the only rows that a round deals out anew."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = edge_frame(spark, [(i, i * 7 % 50) for i in range(50)])
        layout = layout_edges(edges)
        state, _ = run_on(layout, RoundStore(spark), SMALLEST, lambda: own_ids(layout.light.select(F.col("src").alias("id")).distinct()), rounds=2)
        following = step(layout, state, SMALLEST, keep_old=True)
        plan = following._jdf.queryExecution().executedPlan().toString()
        plan = plan.split("InMemoryRelation")[0] + plan.split("InMemoryRelation")[-1].split("FileScan", 1)[-1]
        assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_hub_is_looked_up_in_its_own_bucket(spark):
    """Vertex 5 has 40 links, the others two each; where more are heavy than there are partitions, a join looks them up."""
    edges = edge_frame(spark, [(5, i) for i in range(40)] + [(i, end) for i in range(30) for end in (5, i) if i != 5])
    for threshold, hubs in ((20, 1), (1, 30)):
        layout = layout_edges(edges, heavy_threshold=threshold)
        assert layout.n_heavy == hubs
        initial = lambda: own_ids(edges.select(F.col("src").alias("id")).distinct())
        state, _ = run_on(layout, RoundStore(spark), SMALLEST, initial, rounds=1)
        sent = messages(layout, state, SMALLEST)
        assert ("EqualTo(id,5)" in sent._jdf.queryExecution().executedPlan().toString()) == (hubs == 1)
        # Vertex 5 got 0 and sends it to all; vertices 6 to 29 got 5 and send that to both their ends.
        assert sent.count() == 88 and rows(sent) == {(i, 0) for i in range(40)} | {(i, 5) for i in range(5, 30)}
        layout.release()


@pytest.mark.parametrize("bins", [1, 65_536])
def test_only_sources_of_full_bins_are_counted(spark, monkeypatch, bins):
    """Vertex 7 has 30 edges, 20 of them alike; vertex 8 has as many as the threshold, which is not yet heavy."""
    monkeypatch.setattr(propagate, "BINS", bins)
    edges = edge_frame(spark, [(7, 1)] * 20 + [(7, i) for i in range(10, 20)] + [(8, i) for i in range(9)] + [(i, 7) for i in range(50, 90)])
    layout = layout_edges(edges, heavy_threshold=9)
    assert rows(layout.heavy_ids) == {(7,)} and layout.n_heavy == 1 and layout.n_edges == 60
    assert rows(layout.heavy.select("src", "dst", "mult", "outdeg")) == {(7, 1, 20, 30)} | {(7, i, 1, 30) for i in range(10, 20)}
    assert "LeftSemi" in layout.heavy_ids._jdf.queryExecution().executedPlan().toString()
    layout.release()
    nothing = layout_edges(edges.where("false"))
    assert nothing.n_heavy == nothing.n_edges == 0
    nothing.release()


def test_program_with_columns_posted_messages_and_rounds(spark):
    """Vertices count visits and remember the last round that brought one; each also writes to vertex 9, which nothing links to."""
    edges = edge_frame(spark, [(1, 2), (2, 3), (3, 1), (9, 9)])

    def program(r):
        return Program(
            send=lambda value, e: F.lit(1),
            combine=F.sum,
            update=lambda old, m: F.struct((old["visits"] + m).alias("visits"), F.lit(r).alias("round")),
            keep_unreached=True,
            post=lambda id, value: F.when(id != 9, F.array(F.struct(F.lit(9).cast("bigint").alias("id"), F.lit(10).alias("m")))),
        )

    start = lambda ids: ids.select("id", F.struct(F.lit(0).cast("bigint").alias("visits"), F.lit(0).alias("round")).alias("value"))
    state, rounds = run_program(edges, program, start, "visits", 3)
    assert rounds == 3 and rows(state.select("id", "value.visits", "value.round")) == {(1, 3, 3), (2, 3, 3), (3, 3, 3), (9, 93, 3)}


def test_attributes_keep_edges_apart(spark):
    edges = spark.createDataFrame([(1, 2, 5), (1, 2, 3), (2, 3, 1), (1, 3, 9)], "src bigint, dst bigint, length int")
    program = Program(lambda value, e: value + e["length"], F.min, lambda old, m: F.least(old, m), keep_unreached=True, only_changed=True)
    start = lambda ids: ids.unionByName(spark.createDataFrame([(3,)], "id bigint")).select("id", F.when(F.col("id") == 1, 0).alias("value"))
    state, _ = run_program(edges, program, start, "shortest", settled=is_unchanged, attributes=["length"])
    assert rows(state) == {(1, 0), (2, 3), (3, 4)}


def test_old_rounds_are_removed_and_the_rest_resumes(spark, scratch):
    edges = edge_frame(spark, [(i, i + 1) for i in range(12)])
    run = lambda own, rounds: run_program(own, SMALLEST, own_ids, "smallest", rounds, state_dir=scratch)
    run(edges, 6)
    kept = [f for f in os.listdir(scratch) if f.startswith("round-")]
    assert len(kept) == KEPT
    state, rounds = run(edges, 9)
    assert rounds == 9 and rows(state) == {(i, max(0, i - 9)) for i in range(12)}
    assert len([f for f in os.listdir(scratch) if f.startswith("round-")]) == 2 * KEPT
    # A shorter run starts anew, as its round is gone; other edges don't resume.
    assert rows(run(edges, 2)[0]) == {(i, max(0, i - 2)) for i in range(12)}
    with pytest.raises(ValueError, match="another run"):
        run(edges.where("src > 0"), 9)


def test_links_of_a_large_table_are_dealt_out(spark, scratch, monkeypatch, capsys):
    lines_frame(spark, [f"{i % 7} {i % 5}" for i in range(60)] + ["no link"] * 3).write.parquet(scratch + "/link_lines.parquet")
    want = links.graph_summary(spark, scratch).first()
    monkeypatch.setattr(links, "LINES_A_TASK", 2)
    found = links.graph_summary(spark, scratch)
    assert found.first() == want and want["lines"] == 63 and want["distinct_edges"] == 35
    found.explain()
    assert "32), REPARTITION_BY_NUM" in capsys.readouterr().out
