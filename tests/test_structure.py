"""Gateways, places around the core and core numbers against plain searches on small graphs made up for the tests."""

import random
from collections import Counter, deque

import pytest

from conftest import counted, edge_frame

from tessera.plans import structure
from tessera.plans.propagate import messages
from tessera.plans.structure import bow_tie, core_numbers, gateways


def made_up(n, links, seed):
    own = random.Random(seed)
    return [(own.randrange(n), own.randrange(n)) for _ in range(links)] + [(0, 1), (0, 1), (n, n), (n + 1, n + 2), (n + 3, 0)]


def ways(edges, start):
    """Distance and number of shortest paths from ``start``."""
    next_to, found, todo = {}, {start: (0, 1)}, deque([start])
    for a, b in set(edges):
        next_to.setdefault(a, []).append(b)
    while todo:
        a = todo.popleft()
        for b in next_to.get(a, []):
            if b not in found:
                found[b] = (found[a][0] + 1, 0)
                todo.append(b)
            if found[b][0] == found[a][0] + 1:
                found[b] = (found[b][0], found[b][1] + found[a][1])
    return found


def test_gateways(spark):
    edges = made_up(16, 34, 3)
    first = ways(edges, 0)
    after = {v: ways(edges, v) for v in first}
    want = {}
    for v, (d, paths) in first.items():
        share = lambda t: paths * after[v][t][1] / first[t][1] if t in after[v] and d + after[v][t][0] == first[t][0] else 0
        want[v] = (d, pytest.approx(sum(share(t) for t in first if t != v)))
    assert {r.id: (r.distance, r.passing) for r in gateways(edge_frame(spark, edges), 0).collect()} == want
    assert [tuple(r) for r in gateways(edge_frame(spark, edges), 16).collect()] == [(16, 0, 0.0)]
    assert gateways(edge_frame(spark, edges), 99).collect() == []


def test_bow_tie(spark):
    edges = [(1, 2), (2, 3), (3, 1), (10, 1), (11, 10), (3, 20), (20, 21), (11, 30), (30, 31), (31, 21), (11, 40), (41, 21), (40, 42), (50, 51), (51, 50), (60, 60)]
    want = {1: "core", 2: "core", 3: "core", 10: "in", 11: "in", 20: "out", 21: "out", 30: "tube", 31: "tube", 40: "tendril", 41: "tendril", 42: "tendril"}
    assert {r.id: r.place for r in bow_tie(edge_frame(spark, edges)).collect()} == want | {50: "apart", 51: "apart", 60: "apart"}
    assert bow_tie(edge_frame(spark, [])).collect() == []


@pytest.mark.parametrize("job", [bow_tie, lambda edges: gateways(edges, 1)])
def test_edges_are_read_once(spark, job):
    pairs = [(1, 2), (2, 1), (2, 3), (3, 4)]
    edges, seen = counted(spark, pairs)
    assert {r.id for r in job(edges).collect()} == {1, 2, 3, 4} and seen.value == len(pairs)


@pytest.mark.parametrize("heavy", [None, 4])
def test_core_numbers(spark, heavy):
    edges = made_up(40, 130, 4)
    left = {frozenset(e) for e in edges if e[0] != e[1]}
    want = {v: 0 for e in edges for v in e}
    k = 0
    while left:
        degree = Counter(v for e in left for v in e)
        low = {v for v, n in degree.items() if n <= k}
        if low:
            want |= {v: k for v in low}
            gone = {e for e in left if e & low}
            want |= {v: k for e in gone for v in e if v in low}
            left -= gone
            degree = Counter(v for e in left for v in e)
            want |= {v: k for e in gone for v in e if v not in degree and v not in low}
        else:
            k += 1
    assert {r.id: r.core for r in core_numbers(edge_frame(spark, edges), heavy_threshold=heavy).collect()} == want


def test_core_numbers_send_each_edge_once(spark, monkeypatch):
    """However many rounds it takes: a path's ends fall one by one, then the clique beside it."""
    sent = []

    def counted(*args):
        found = messages(*args)
        sent.append(found.count())
        return found

    monkeypatch.setattr(structure, "messages", counted)
    edges = [(i, i + 1) for i in range(9)] + [(a, b) for a in range(20, 25) for b in range(20, a)]
    got = {r.id: r.core for r in core_numbers(edge_frame(spark, edges)).collect()}
    assert got == {i: 1 for i in range(10)} | {i: 4 for i in range(20, 25)}
    assert len(sent) > 4 and sum(sent) == 2 * len(edges)
