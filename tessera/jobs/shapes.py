"""Jobs over rectangles (``rect_lines``), two runs' output (``run_lines``) and parse quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.jobs import sqlparts as sql
from tessera.operators import compare, spatial
from tessera.operators.overlap_counts import overlap_numbers
from tessera.operators.parse import (
    dump_project,
    parse_edges,
    parse_labeled,
    parse_measures,
    parse_points,
    parse_rects,
)
from tessera.sources.lines import read_lines, read_table, table_path

NEEDLES = ["(1,", "(5,", "0.15)"]


def rect_parse(spark: SparkSession, root: str) -> DataFrame:
    return parse_rects(read_lines(spark, table_path(root, "rect_lines"))).valid


def rect_overlap_pairs(spark: SparkSession, root: str) -> DataFrame:
    return spatial.overlap_pairs(rect_parse(spark, root))


def rect_overlap_counts(spark: SparkSession, root: str) -> DataFrame:
    return overlap_numbers(rect_parse(spark, root))


def rect_overlap_average(spark: SparkSession, root: str) -> DataFrame:
    """One row ``(pairs, rects, avg)``, from the number of partners of each rectangle."""
    counts = overlap_numbers(rect_parse(spark, root)).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("pairs"), F.count(F.lit(1)).alias("rects"))
    return counts.select("pairs", "rects", F.coalesce(F.expr("pairs div nullif(rects, 0)"), F.lit(0)).cast("bigint").alias("avg"))


def run_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_lines").select(
        F.col("line_id").cast("bigint"), F.col("run").cast("string"), F.col("line").cast("string")
    )


def result_counts(spark: SparkSession, root: str) -> DataFrame:
    return compare.result_counts(run_lines(spark, root))


def result_compare(spark: SparkSession, root: str, needles: list[str] | None = None) -> DataFrame:
    return compare.result_compare(run_lines(spark, root), NEEDLES if needles is None else needles)


def result_matching_counts(spark: SparkSession, root: str, needles: list[str] | None = None) -> DataFrame:
    return compare.result_matching_counts(run_lines(spark, root), NEEDLES if needles is None else needles)


def result_value_diff(spark: SparkSession, root: str) -> DataFrame:
    return compare.result_value_diff(run_lines(spark, root))


def result_value_diff_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row for every two runs: how many ids agree exactly, after rounding, differ, or are in one run only."""
    return compare.result_value_diff_summary(run_lines(spark, root))


def rect_overlap_top(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """``(pos, id, n)``: the ``top`` rectangles with the most overlap partners, ties to the smaller id."""
    rows = rect_overlap_counts(spark, root).orderBy(F.desc("n"), "id").limit(top).collect()
    return spark.createDataFrame([(i + 1, r["id"], r["n"]) for i, r in enumerate(rows)], "pos int, id bigint, n bigint")


# Validity rule of every raw line table.
PARSERS = {
    "link_lines": parse_edges,
    "dump_lines": dump_project,
    "measure_lines": parse_measures,
    "point_lines": lambda lines: parse_points(lines, 3),
    "labeled_lines": lambda lines: parse_labeled(lines, 10),
    "rect_lines": parse_rects,
}


def parse_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """``(table_name, valid, invalid, empty)``: one row per raw line table, one scan each."""
    parts = []
    for name, parser in PARSERS.items():
        counts = parser(read_lines(spark, table_path(root, name))).counts()
        parts.append(counts.select(F.lit(name).alias("table_name"), "valid", "invalid", "empty"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB reference SQL over ``rect_lines``, ``run_lines`` and all raw line tables.
_RECT_TOKENS = f"t AS (SELECT line_no, {sql.tokens('line')} AS tk FROM rect_lines)"
_RECT_VALUES = (
    f"v AS (SELECT line_no, {sql.to_int('tk[1]')}::BIGINT AS a, {sql.to_int('tk[2]')}::BIGINT AS b, "
    f"{sql.to_int('tk[3]')}::BIGINT AS c, {sql.to_int('tk[4]')}::BIGINT AS d FROM t WHERE len(tk) = 4)"
)
RECT_PARSE_SQL = (
    f"WITH {_RECT_TOKENS}, {_RECT_VALUES} SELECT line_no AS id, a AS x, d AS y, c - a AS w, b - d AS h FROM v "
    "WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL"
)
_OVERLAP = (
    f"r AS ({RECT_PARSE_SQL}), p AS (SELECT a.id AS a_id, b.id AS b_id FROM r a JOIN r b ON "
    "a.x <= b.x + b.w AND b.x <= a.x + a.w AND a.y <= b.y + b.h AND b.y <= a.y + a.h)"
)
RECT_OVERLAP_PAIRS_SQL = f"WITH {_OVERLAP} SELECT a_id, b_id FROM p"
RECT_OVERLAP_COUNTS_SQL = (
    f"WITH {_OVERLAP} SELECT r.id, count(p.a_id) AS n FROM r LEFT JOIN p ON p.a_id = r.id GROUP BY r.id"
)
RECT_OVERLAP_AVERAGE_SQL = (
    f"WITH {_OVERLAP} SELECT (SELECT count(*) FROM p) AS pairs, (SELECT count(*) FROM r) AS rects, "
    "CASE WHEN (SELECT count(*) FROM r) > 0 THEN (SELECT count(*) FROM p) // (SELECT count(*) FROM r) ELSE 0 END AS avg"
)

_MATCH = "(contains(line, '(1,') OR contains(line, '(5,') OR contains(line, '0.15)'))"
_RUNS = "(VALUES ('a'), ('b')) AS runs(run)"
RESULT_COUNTS_SQL = (
    f"SELECT runs.run, count(l.line_id) AS n FROM {_RUNS} LEFT JOIN run_lines l ON l.run = runs.run GROUP BY runs.run"
)
RESULT_COMPARE_SQL = f"SELECT run, line_id, line FROM run_lines WHERE {_MATCH}"
RESULT_MATCHING_COUNTS_SQL = (
    f"SELECT runs.run, count(l.line_id) AS n, count(DISTINCT l.line) AS distinct_lines FROM {_RUNS} "
    f"LEFT JOIN (SELECT * FROM run_lines WHERE {_MATCH}) l ON l.run = runs.run GROUP BY runs.run"
)
_RECORD = r"\(([+-]?[0-9]+),(" + sql.NUM.replace(r"[\x00-\x20]*", "") + r")\)"
RESULT_VALUE_DIFF_SQL = (
    f"WITH rec AS (SELECT run, TRY_CAST(regexp_extract(line, '{_RECORD}', 1) AS BIGINT) AS id, "
    f"TRY_CAST(regexp_extract(line, '{_RECORD}', 2) AS DOUBLE) AS value FROM run_lines "
    f"WHERE regexp_full_match(line, '{_RECORD}')), "
    "m AS (SELECT run, id, max(value) AS value FROM rec WHERE id IS NOT NULL GROUP BY run, id), "
    "j AS (SELECT coalesce(a.id, b.id) AS id, a.value AS value_a, b.value AS value_b FROM "
    "(SELECT * FROM m WHERE run = 'a') a FULL OUTER JOIN (SELECT * FROM m WHERE run = 'b') b ON a.id = b.id) "
    "SELECT id, value_a, value_b, CASE WHEN value_b IS NULL THEN 'only_a' WHEN value_a IS NULL THEN 'only_b' "
    "ELSE 'differ' END AS status FROM j WHERE value_a IS NULL OR value_b IS NULL "
    "OR abs(value_a - value_b) > 1e-6 * greatest(abs(value_a), abs(value_b))"
)


def _report_row(name: str, valid_where: str, source: str) -> str:
    return (
        f"SELECT '{name}' AS table_name, count(*) FILTER (WHERE {valid_where}) AS valid, "
        f"count(*) FILTER (WHERE NOT ({valid_where})) AS invalid, "
        f"count(*) FILTER (WHERE regexp_full_match(line, '{sql.WS}*')) AS empty FROM {source}"
    )


def _tokenized(table: str) -> str:
    return f"(SELECT line, {sql.tokens('line')} AS tk FROM {table})"


_ALL_NUM = "list_aggregate(list_transform({l}, lambda f: " + sql.is_num("f") + "), 'bool_and')"
PARSE_QUARANTINE_REPORT_SQL = " UNION ALL ".join(
    [
        _report_row(
            "link_lines",
            f"len(tk) >= 2 AND {sql.to_long('tk[1]')} IS NOT NULL AND {sql.to_long('tk[2]')} IS NOT NULL",
            _tokenized("link_lines"),
        ),
        _report_row("dump_lines", "len(tk) >= 3", _tokenized("dump_lines")),
        _report_row(
            "measure_lines",
            f"coalesce({sql.is_num('string_split(line, \',\')[2]')}, false)",
            "measure_lines",
        ),
        _report_row("point_lines", "len(tk) = 3 AND " + _ALL_NUM.format(l="tk"), _tokenized("point_lines")),
        _report_row(
            "labeled_lines",
            "len(fs) = 11 AND " + _ALL_NUM.format(l="fs"),
            "(SELECT line, string_split(regexp_replace(line, ' +$', ''), ' ') AS fs FROM labeled_lines)",
        ),
        _report_row(
            "rect_lines",
            "len(tk) = 4 AND " + " AND ".join(f"{sql.to_int(f'tk[{i}]')} IS NOT NULL" for i in range(1, 5)),
            _tokenized("rect_lines"),
        ),
    ]
)
