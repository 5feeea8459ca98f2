"""Jobs over a raw link dump ``ns src dst`` (table ``dump_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.jobs import sqlparts as sql
from tessera.operators import graph
from tessera.operators.parse import Parsed, arity_filter as _arity_filter
from tessera.operators.parse import dump_project as _dump_project
from tessera.operators.parse import parse_dump_edges, text_pairs
from tessera.plans.components import components_until_stable
from tessera.plans.pagerank import pagerank
from tessera.sources.lines import read_lines, table_path

TABLE = "dump_lines"


def dump_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_lines(spark, table_path(root, TABLE))


def dump_project(spark: SparkSession, root: str) -> DataFrame:
    """``(line_no, value)``: 'src dst' text of every dump line with at least 3 tokens."""
    return _dump_project(dump_lines(spark, root)).valid


def arity_filter(spark: SparkSession, root: str) -> DataFrame:
    """``(line_no, line)`` of the dump lines that do not hold exactly one token."""
    return _arity_filter(dump_lines(spark, root)).select("line_no", "line")


def dump_pairs(spark: SparkSession, root: str) -> Parsed:
    """Text pairs (token 2, token 3) after dropping one-token lines."""
    return text_pairs(_arity_filter(dump_lines(spark, root)), 2, 3)


def dump_to_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """``(src, neighbours, degree)``: the dump projected and grouped as adjacency text."""
    return graph.adjacency_text(dump_pairs(spark, root).valid, "first", "second")


def dump_edges(spark: SparkSession, root: str) -> DataFrame:
    return parse_dump_edges(dump_lines(spark, root)).valid.select("src", "dst")


def dump_pagerank_vanishing(spark: SparkSession, root: str, iters: int = 10, state_dir: str | None = None) -> DataFrame:
    return pagerank(dump_edges(spark, root), iters, "vanishing", state_dir)


def dump_pagerank_sticky(spark: SparkSession, root: str, iters: int = 10, state_dir: str | None = None) -> DataFrame:
    return pagerank(dump_edges(spark, root), iters, "sticky", state_dir)


def dump_components(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """``(id, label)``: connected components of the dump's links, each named by its smallest id."""
    return components_until_stable(dump_edges(spark, root), state_dir=state_dir)


# DuckDB reference SQL over the table ``dump_lines``: what each job returns.
_TOKENS = f"t AS (SELECT line_no, line, {sql.tokens('line')} AS tk FROM dump_lines)"

DUMP_PROJECT_SQL = f"WITH {_TOKENS} SELECT line_no, tk[2] || ' ' || tk[3] AS value FROM t WHERE len(tk) >= 3"

ARITY_FILTER_SQL = f"WITH {_TOKENS} SELECT line_no, line FROM t WHERE len(tk) <> 1"

DUMP_TO_ADJACENCY_SQL = (
    f"WITH {_TOKENS} SELECT tk[2] AS src, string_agg(tk[3], ' ' ORDER BY tk[3]) AS neighbours, "
    "count(*) AS degree FROM t WHERE len(tk) >= 3 GROUP BY tk[2]"
)

_EDGES = sql.edges_cte("dump_lines", 2, 3)
_DEG = "deg AS (SELECT src, count(*) AS d FROM edges GROUP BY src)"
_VOTES = (
    "SELECT e.dst AS id, sum(r.value / g.d) AS s FROM edges e JOIN deg g ON g.src = e.src "
    "JOIN {prev} r ON r.id = e.src GROUP BY e.dst"
)

DUMP_PAGERANK_VANISHING_SQL = (
    f"WITH {_EDGES}, {_DEG}, "
    + sql.rounds("r", 10, "SELECT src AS id, 1.0::DOUBLE AS value FROM deg", f"SELECT id, 0.15 + 0.85 * s AS value FROM ({_VOTES})")
    + " SELECT id, value AS rank FROM r10"
)

DUMP_PAGERANK_STICKY_SQL = (
    f"WITH {_EDGES}, {_DEG}, "
    + sql.rounds(
        "r",
        10,
        "SELECT src AS id, 1.0::DOUBLE AS value FROM deg",
        "SELECT v.id, CASE WHEN m.s IS NULL THEN v.value ELSE 0.15 + 0.85 * m.s END AS value "
        f"FROM {{prev}} v LEFT JOIN ({_VOTES}) m ON m.id = v.id",
    )
    + " SELECT id, value AS rank FROM r10"
)
