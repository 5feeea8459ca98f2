import random
from pathlib import Path

import pytest
from conftest import edge_frame

from tessera.operators import graph
from tessera.plans.components import component_sizes, components_until_stable, connected_components, flood_max

SMALL = [(1, 2), (1, 3), (1, 4), (5, 6), (6, 8), (7, 9), (5, 9), (5, 10), (11, 12), (12, 13), (13, 14), (3, 14)]
DIRECTED = [(1, 2), (2, 3), (3, 2), (3, 4), (3, 4)]


def small(spark):
    return edge_frame(spark, SMALL + [(b, a) for a, b in SMALL])


def ranks(df):
    return {r.id: round(r.rank, 6) for r in df.collect()}


def labels(df):
    return {r.id: r.label for r in df.collect()}


@pytest.mark.parametrize("heavy", [None, 1])
def test_component_goldens(spark, heavy):
    d = edge_frame(spark, DIRECTED)
    assert labels(connected_components(d, 1, heavy_threshold=heavy)) == {2: 1, 3: 2, 4: 3}
    assert labels(connected_components(d, 2, heavy_threshold=heavy)) == {2: 2, 3: 1, 4: 2}
    assert labels(connected_components(d, 1, "sticky", heavy_threshold=heavy)) == {1: 1, 2: 1, 3: 2}
    assert labels(connected_components(d, 2, "sticky", heavy_threshold=heavy)) == {1: 1, 2: 1, 3: 1}
    counts = [len(set(labels(connected_components(small(spark), k)).values())) for k in range(1, 7)]
    assert counts == [7, 4, 4, 3, 2, 2]


def union_find(pairs):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_merged_vertices_leave_the_graph(spark, scratch):
    edges = edge_frame(spark, [(i * 7919 % 5003, (i + 1) * 7919 % 5003) for i in range(5000)])
    components_until_stable(edges, state_dir=scratch)
    sizes = [spark.read.parquet(str(path)).count() for path in sorted(Path(scratch, "merges").glob("round-*"))[:-1]]
    assert sizes[0] == 5001 and sum(sizes) < 2 * sizes[0] and len(sizes) < 15


def test_stopped_components_resume(spark, scratch):
    edges = edge_frame(spark, [(i, i + 1) for i in range(60)] + [(100, 101)])
    with pytest.raises(RuntimeError, match="round 1"):
        components_until_stable(edges, max_rounds=1, state_dir=scratch)
    for _ in range(2):
        assert labels(components_until_stable(edges, state_dir=scratch)) == {i: 0 for i in range(61)} | {100: 100, 101: 100}
    assert len(list(Path(scratch, "merges").glob("round-00001-*"))) == 1


def test_components_until_stable_matches_union_find(spark):
    rnd = random.Random(7)
    # A long chain (many label-propagation rounds), a star, self-links and random edges.
    pairs = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(200, 260)]
    pairs += [(rnd.randrange(300, 400), rnd.randrange(300, 400)) for _ in range(60)] + [(999, 999)]
    expected = union_find(pairs)
    for heavy in (None, 5):
        got = labels(components_until_stable(edge_frame(spark, pairs), heavy_threshold=heavy))
        assert got == expected
    sizes = {r.label: (r.size, r.edges) for r in component_sizes(edge_frame(spark, pairs), components_until_stable(edge_frame(spark, pairs))).collect()}
    assert sizes[100] == (61, 60)
    assert sizes[999] == (1, 1)


def test_flood_max(spark):
    d = edge_frame(spark, DIRECTED)
    got = {r.id: r.value for r in flood_max(d, 3).collect()}
    assert got == {1: 1, 2: 3, 3: 3, 4: 4}


def test_relational_graph_ops(spark):
    d = edge_frame(spark, DIRECTED + [(4, 4)])
    assert {(r.src, r.dst, r.n) for r in graph.dedupe_edges(d).collect()} == {(1, 2, 1), (2, 3, 1), (3, 2, 1), (3, 4, 2), (4, 4, 1)}
    assert {(r.id, r.out_degree) for r in graph.source_only_vertices(d).collect()} == {(1, 1)}
    assert graph.dangling_vertices(d).count() == 0
    sym = {(r.src, r.dst) for r in graph.symmetrise(d).collect()}
    assert all((b, a) in sym for a, b in sym) and (4, 4) in sym and len(sym) == 7
    adj = {r.src: (r.neighbours, r.degree) for r in graph.adjacency_text(d).collect()}
    assert adj[3] == ("2 4 4", 3)


@pytest.mark.parametrize("hubs", [1_000_000, 3])
def test_hub_neighbours_in_bounded_rows(spark, monkeypatch, hubs):
    monkeypatch.setattr(graph, "MOST_HUBS", hubs)
    pairs = [(i, 1, i % 40) for i in range(100)] + [(100 + i, 1, 7) for i in range(50)] + [(200, 2, 3), (201, 2, 3), (202, 4, 5)]
    df = spark.createDataFrame(pairs, "line_no bigint, src bigint, dst bigint").repartition(3)
    parts = graph.adjacency_parts(df, most=10).collect()
    assert max(r.degree for r in parts) <= 10 and len({(r.src, r.part) for r in parts}) == len(parts)
    joined = {}
    for r in parts:
        assert len(r.neighbours.split()) == r.degree
        joined.setdefault(r.src, []).extend(r.neighbours.split())
    assert {s: sorted(n) for s, n in joined.items()} == {r.src: r.neighbours.split() for r in graph.adjacency_text(df).collect()}
