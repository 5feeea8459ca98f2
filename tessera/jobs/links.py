"""Jobs over a link graph given as raw lines ``src dst`` (table ``link_lines``).

Each job takes the Spark session and the folder holding the tables, plus its
parameters, and returns a lazy DataFrame (iterative jobs run their rounds
first and return the final saved state).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.jobs import sqlparts as sql
from tessera.operators import graph, text
from tessera.operators.parse import Parsed, parse_edges, text_pairs
from tessera.plans import components, structure
from tessera.plans.components import (
    component_sizes as _component_sizes,
    components_until_stable,
    connected_components,
    flood_max,
    label_count,
)
from tessera.plans.pagerank import pagerank, pagerank_until_stable as until_stable
from tessera.sources.lines import read_lines, table_path
from tessera.sources.state import RoundStore

TABLE = "link_lines"
LINES_A_TASK = 500_000


def link_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_lines(spark, table_path(root, TABLE))


def parsed_links(spark: SparkSession, root: str) -> Parsed:
    return parse_edges(link_lines(spark, root))


def links(spark: SparkSession, root: str) -> DataFrame:
    """Valid edges ``(src, dst)`` of the link lines."""
    return parsed_links(spark, root).valid.select("src", "dst")


def edge_parse(spark: SparkSession, root: str) -> DataFrame:
    """``(line_no, src, dst)``: one edge per valid link line."""
    return parsed_links(spark, root).valid


def edge_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """``(line_no, line, reason)`` of the link lines that are not edges.

    Together with ``edge_parse`` it covers every line exactly once, so a data
    team can see what was set aside and why.
    """
    return parsed_links(spark, root).rejected


def int_token_count(spark: SparkSession, root: str) -> DataFrame:
    """``(token bigint, n)`` over every integer token of the link lines."""
    return text.int_token_count(link_lines(spark, root))


def pagerank_vanishing(spark: SparkSession, root: str, iters: int = 10, state_dir: str | None = None) -> DataFrame:
    return pagerank(links(spark, root), iters, "vanishing", state_dir)


def pagerank_sticky(spark: SparkSession, root: str, iters: int = 10, state_dir: str | None = None) -> DataFrame:
    return pagerank(links(spark, root), iters, "sticky", state_dir)


def pagerank_until_stable(spark: SparkSession, root: str, tolerance: float = 0.01, state_dir: str | None = None) -> DataFrame:
    """``(id, rank, rounds)``: sticky PageRank, ended by the first round that changes all ranks together by less than ``tolerance``."""
    return until_stable(links(spark, root), tolerance, state_dir)[0]


def link_distance(spark: SparkSession, root: str, source: int = 1, state_dir: str | None = None) -> DataFrame:
    """``(id, distance)``: how many links a reader must follow from page ``source``."""
    return components.link_distance(links(spark, root), source, state_dir)


def triangle_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(id, neighbours, triangles)``: how closely each page's neighbourhood is knit."""
    return graph.triangle_counts(links(spark, root))


def top_ranked_pages(spark: SparkSession, root: str, k: int = 20, iters: int = 10) -> DataFrame:
    """``(id, rank)`` of the ``k`` pages with the highest sticky PageRank, ties to the smaller id.

    Sorting with a limit plans as a top-k inside every partition merged into
    one small result, so no more than ``k`` rows per partition travel.
    """
    return pagerank_sticky(spark, root, iters).orderBy(F.desc("rank"), F.asc("id")).limit(k)


def cc_walk(spark: SparkSession, root: str, iters: int = 10, state_dir: str | None = None) -> DataFrame:
    return connected_components(links(spark, root), iters, "walk", state_dir)


def cc_sticky(spark: SparkSession, root: str, iters: int = 10, state_dir: str | None = None) -> DataFrame:
    return connected_components(links(spark, root), iters, "sticky", state_dir)


def cc_label_count(spark: SparkSession, root: str, iters: int = 10) -> DataFrame:
    return label_count(cc_walk(spark, root, iters))


def cc_sticky_label_count(spark: SparkSession, root: str, iters: int = 10) -> DataFrame:
    return label_count(cc_sticky(spark, root, iters))


def symmetrise_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.symmetrise(links(spark, root))


def raw_links_components(spark: SparkSession, root: str, iters: int = 10, state_dir: str | None = None) -> DataFrame:
    """Walk labelling on the symmetrised link graph: smallest id within ``iters`` steps."""
    return connected_components(graph.symmetrise(links(spark, root)), iters, "walk", state_dir, both_ways=True)


def out_degree(spark: SparkSession, root: str) -> DataFrame:
    return graph.out_degree(links(spark, root))


def in_degree(spark: SparkSession, root: str) -> DataFrame:
    return graph.in_degree(links(spark, root))


def dangling_vertices(spark: SparkSession, root: str) -> DataFrame:
    return graph.dangling_vertices(links(spark, root))


def source_only_vertices(spark: SparkSession, root: str) -> DataFrame:
    return graph.source_only_vertices(links(spark, root))


def graph_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row of counts over all link lines.

    A task keeps a counter for every link that it gets.  So the links of a large
    table are dealt out to as many tasks as give each about ``LINES_A_TASK``
    lines.  Invalid lines meet in one task, which keeps a single counter for them.
    """
    valid = F.col("reason").isNull()
    ends = parsed_links(spark, root).tagged.select(*(F.when(valid, F.col(c)).alias(c) for c in ("src", "dst")))
    tasks = math.ceil(link_lines(spark, root).count() / LINES_A_TASK)
    if tasks > spark.sparkContext.defaultParallelism:
        ends = ends.repartition(tasks, "src", "dst")
    return graph.graph_summary(ends)


def dedupe_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.dedupe_edges(links(spark, root))


def adjacency_pairs(spark: SparkSession, root: str) -> Parsed:
    """Text pairs (token 1, token 2) of the link lines, no numeric check."""
    return text_pairs(link_lines(spark, root), 1, 2)


def adjacency_text(spark: SparkSession, root: str) -> DataFrame:
    """``(src, neighbours, degree)`` from the link lines, grouped as text."""
    return graph.adjacency_text(adjacency_pairs(spark, root).valid, "first", "second")


def adjacency_parts(spark: SparkSession, root: str, most: int = 100_000) -> DataFrame:
    """``(src, part, neighbours, degree)``: the lists of ``adjacency_text`` in rows of bounded size, so that hubs of any size fit."""
    return graph.adjacency_parts(adjacency_pairs(spark, root).valid, most, "first", "second")


def message_passing_max(spark: SparkSession, root: str, rounds: int = 3, state_dir: str | None = None) -> DataFrame:
    return flood_max(links(spark, root), rounds, state_dir)


def cc_until_stable(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    return components_until_stable(links(spark, root), state_dir=state_dir)


def strong_components(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """``(id, label)``: pages that can reach each other by following links share the smallest id among them."""
    return components.strong_components(links(spark, root), state_dir)


def component_sizes(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """``(label, size, edges)``: how many pages and link lines every connected part of the graph has."""
    store = RoundStore(spark, name="links")
    edges = store.keep(0, links(spark, root))
    return _component_sizes(edges, components_until_stable(edges, state_dir=state_dir))


def link_gateways(spark: SparkSession, root: str, source: int = 1) -> DataFrame:
    """``(id, distance, passing)``: the pages that readers who start at ``source`` and take the shortest way pass most often."""
    return structure.gateways(links(spark, root), source)


def link_bow_tie(spark: SparkSession, root: str) -> DataFrame:
    """``(id, place)``: which pages form the graph's core, lead into it, are led to from it, or lie beside it."""
    return structure.bow_tie(links(spark, root))


def link_core_numbers(spark: SparkSession, root: str) -> DataFrame:
    """``(id, core)``: how deep every page sits in the closely linked heart of the graph."""
    return structure.core_numbers(links(spark, root))


def approx_vertex_count(spark: SparkSession, root: str) -> DataFrame:
    return graph.approx_vertex_count(links(spark, root))


# DuckDB reference SQL over the table ``link_lines``: what each job returns.
_EDGES = sql.edges_cte()
_DEG = "deg AS (SELECT src, count(*) AS d FROM edges GROUP BY src)"
_VOTES = "SELECT e.dst AS id, sum(r.value / g.d) AS s FROM edges e JOIN deg g ON g.src = e.src JOIN {prev} r ON r.id = e.src GROUP BY e.dst"
_OFFERS = "SELECT e.dst AS id, min(least(e.dst, r.value)) AS m FROM {edges} e JOIN {prev} r ON r.id = e.src GROUP BY e.dst"

EDGES_SQL = f"WITH {_EDGES} SELECT line_no, src, dst FROM edges"

INT_TOKEN_COUNT_SQL = (
    f"WITH t AS (SELECT unnest({sql.tokens('line')}) AS tok FROM link_lines) "
    f"SELECT v AS token, count(*) AS n FROM (SELECT {sql.to_long('tok')} AS v FROM t) WHERE v IS NOT NULL GROUP BY v"
)

PAGERANK_VANISHING_SQL = (
    f"WITH {_EDGES}, {_DEG}, "
    + sql.rounds("r", 10, "SELECT src AS id, 1.0::DOUBLE AS value FROM deg", f"SELECT id, 0.15 + 0.85 * s AS value FROM ({_VOTES})")
    + " SELECT id, value AS rank FROM r10"
)

PAGERANK_STICKY_SQL = (
    f"WITH {_EDGES}, {_DEG}, "
    + sql.rounds(
        "r",
        10,
        "SELECT src AS id, 1.0::DOUBLE AS value FROM deg",
        f"SELECT v.id, CASE WHEN m.s IS NULL THEN v.value ELSE 0.15 + 0.85 * m.s END AS value FROM {{prev}} v LEFT JOIN ({_VOTES}) m ON m.id = v.id",
    )
    + " SELECT id, value AS rank FROM r10"
)

# Top 20 of the sticky ranks, ties to the smaller id.
TOP_RANKED_PAGES_SQL = f"SELECT id, rank FROM ({PAGERANK_STICKY_SQL}) ORDER BY rank DESC, id LIMIT 20"

CC_WALK_SQL = (
    f"WITH {_EDGES}, "
    + sql.rounds("r", 10, "SELECT DISTINCT src AS id, src AS value FROM edges", "SELECT id, m AS value FROM (" + _OFFERS.format(edges="edges", prev="{prev}") + ")")
    + " SELECT id, value AS label FROM r10"
)

CC_STICKY_SQL = (
    f"WITH {_EDGES}, "
    + sql.rounds(
        "r",
        10,
        "SELECT DISTINCT src AS id, src AS value FROM edges",
        "SELECT v.id, least(v.value, coalesce(o.m, v.value)) AS value FROM {prev} v LEFT JOIN ("
        + _OFFERS.format(edges="edges", prev="{prev}")
        + ") o ON o.id = v.id",
    )
    + " SELECT id, value AS label FROM r10"
)

CC_LABEL_COUNT_SQL = f"SELECT count(DISTINCT label) AS n FROM ({CC_WALK_SQL})"
CC_STICKY_LABEL_COUNT_SQL = f"SELECT count(DISTINCT label) AS n FROM ({CC_STICKY_SQL})"

_SYM = "sym AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges)"
SYMMETRISE_EDGES_SQL = f"WITH {_EDGES}, {_SYM} SELECT src, dst FROM sym"

RAW_LINKS_COMPONENTS_SQL = (
    f"WITH {_EDGES}, {_SYM}, "
    + sql.rounds("r", 10, "SELECT DISTINCT src AS id, src AS value FROM sym", "SELECT id, m AS value FROM (" + _OFFERS.format(edges="sym", prev="{prev}") + ")")
    + " SELECT id, value AS label FROM r10"
)

OUT_DEGREE_SQL = f"WITH {_EDGES} SELECT src, count(*) AS out_degree FROM edges GROUP BY src"
IN_DEGREE_SQL = f"WITH {_EDGES} SELECT dst, count(*) AS in_degree FROM edges GROUP BY dst"
DANGLING_VERTICES_SQL = (
    f"WITH {_EDGES} SELECT dst AS id, count(*) AS in_degree FROM edges "
    "WHERE dst NOT IN (SELECT src FROM edges) GROUP BY dst"
)
SOURCE_ONLY_VERTICES_SQL = (
    f"WITH {_EDGES} SELECT src AS id, count(*) AS out_degree FROM edges "
    "WHERE src NOT IN (SELECT dst FROM edges) GROUP BY src"
)
DEDUPE_EDGES_SQL = f"WITH {_EDGES} SELECT src, dst, count(*) AS n FROM edges GROUP BY src, dst"

GRAPH_SUMMARY_SQL = (
    f"WITH {_EDGES}, ids AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges) SELECT "
    "(SELECT count(*) FROM link_lines) AS lines, "
    "(SELECT count(*) FROM edges) AS valid_edges, "
    "(SELECT count(*) FROM link_lines) - (SELECT count(*) FROM edges) AS invalid_lines, "
    "(SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges)) AS distinct_edges, "
    "(SELECT count(*) FROM edges WHERE src = dst) AS self_links, "
    "(SELECT count(*) FROM ids) AS vertices, "
    "(SELECT count(DISTINCT src) FROM edges) AS sources, "
    "(SELECT count(DISTINCT dst) FROM edges WHERE dst NOT IN (SELECT src FROM edges)) AS sinks"
)

ADJACENCY_TEXT_SQL = (
    f"WITH t AS (SELECT {sql.tokens('line')} AS tk FROM link_lines) "
    "SELECT tk[1] AS src, string_agg(tk[2], ' ' ORDER BY tk[2]) AS neighbours, count(*) AS degree "
    "FROM t WHERE len(tk) >= 2 GROUP BY tk[1]"
)

MESSAGE_PASSING_MAX_SQL = (
    f"WITH {_EDGES}, "
    + sql.rounds(
        "r",
        3,
        "SELECT src AS id, src AS value FROM edges UNION SELECT dst, dst FROM edges",
        "SELECT v.id, greatest(v.value, coalesce(m.m, v.value)) AS value FROM {prev} v LEFT JOIN "
        "(SELECT e.dst AS id, max(r.value) AS m FROM edges e JOIN {prev} r ON r.id = e.src GROUP BY e.dst) m ON m.id = v.id",
    )
    + " SELECT id, value FROM r3"
)

TRIANGLE_COUNTS_SQL = (
    f"WITH {_EDGES}, n AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst), "
    "t AS (SELECT x.a AS id, count(*) AS k FROM n x JOIN n y ON x.a = y.a AND x.b < y.b JOIN n z ON z.a = x.b AND z.b = y.b GROUP BY x.a), "
    "d AS (SELECT a AS id, count(*) AS k FROM n GROUP BY a), ids AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges) "
    "SELECT ids.id, coalesce(d.k, 0) AS neighbours, coalesce(t.k, 0) AS triangles "
    "FROM ids LEFT JOIN d ON d.id = ids.id LEFT JOIN t ON t.id = ids.id"
)

LINK_DISTANCE_SQL = (
    f"WITH RECURSIVE {_EDGES}, r AS (SELECT DISTINCT 1::BIGINT AS id, 0 AS distance FROM edges WHERE src = 1 OR dst = 1 "
    "UNION SELECT e.dst, r.distance + 1 FROM r JOIN (SELECT DISTINCT src, dst FROM edges) e ON e.src = r.id WHERE r.distance < 30) "
    "SELECT id, min(distance)::INTEGER AS distance FROM r GROUP BY id"
)
