"""Jobs over prose lines (table ``text_lines``) and key/measure lines (``measure_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.jobs import sqlparts as sql
from tessera.operators import measures, text
from tessera.operators.parse import parse_measures
from tessera.sources.lines import read_lines, table_path

SUFFIX = "ion"
NEEDLES = ["quas", "日本", "café", ", "]
THRESHOLD = 5000.0


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_lines(spark, table_path(root, "text_lines"))


def text_tokens(spark: SparkSession, root: str) -> DataFrame:
    return text.text_tokens(text_lines(spark, root))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return text.word_count(text_lines(spark, root))


def suffix_token_filter(spark: SparkSession, root: str, suffix: str = SUFFIX) -> DataFrame:
    return text.suffix_token_filter(text_lines(spark, root), suffix)


def suffix_token_count(spark: SparkSession, root: str, suffix: str = SUFFIX) -> DataFrame:
    return text.suffix_token_count(text_lines(spark, root), suffix)


def contains_any_filter(spark: SparkSession, root: str, needles: list[str] | None = None) -> DataFrame:
    return text.contains_any_filter(text_lines(spark, root), NEEDLES if needles is None else needles)


def distinct_text_lines(spark: SparkSession, root: str) -> DataFrame:
    return text.distinct_lines(text_lines(spark, root))


def text_word_weights(spark: SparkSession, root: str) -> DataFrame:
    """``(line_no, word, n, in_lines, weight)``: how typical every word is of its line, for search and ranking."""
    return text.word_weights(text_lines(spark, root))


def approx_distinct_tokens(spark: SparkSession, root: str) -> DataFrame:
    return text.approx_distinct_tokens(text_lines(spark, root))


def measure_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_lines(spark, table_path(root, "measure_lines"))


def measure_parse(spark: SparkSession, root: str) -> DataFrame:
    return parse_measures(measure_lines(spark, root)).valid


def measure_threshold(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    return measures.threshold(measure_parse(spark, root), threshold)


def measure_totals(spark: SparkSession, root: str) -> DataFrame:
    return measures.totals(measure_parse(spark, root))


def measure_outliers(spark: SparkSession, root: str) -> DataFrame:
    """``(line_no, key, measure, q1, q3)``: measures that are unusually low or high for their key."""
    return measures.outliers(measure_parse(spark, root))


def measure_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """``(line_no, line, reason)`` of the unusable key/measure lines: too few ``fields``, or a ``measure`` that is no number."""
    bad = parse_measures(read_lines(spark, table_path(root, "measure_lines"))).rejected
    reason = F.when(F.col("reason") == "measure not a number", "measure").otherwise("fields")
    return bad.select("line_no", "line", reason.alias("reason"))


# DuckDB reference SQL over ``text_lines`` and ``measure_lines``: what each job returns.
_TOKENS = (
    f"t AS (SELECT line_no, unnest({sql.tokens('line')}) AS token, "
    f"generate_subscripts({sql.tokens('line')}, 1) AS pos FROM text_lines)"
)

TEXT_TOKENS_SQL = f"WITH {_TOKENS} SELECT line_no, pos::INTEGER AS pos, token FROM t"
WORD_COUNT_SQL = f"WITH {_TOKENS} SELECT token, count(*) AS n FROM t WHERE token <> '' GROUP BY token"
SUFFIX_TOKEN_FILTER_SQL = f"WITH {_TOKENS} SELECT line_no, pos::INTEGER AS pos, token FROM t WHERE suffix(token, 'ion')"
SUFFIX_TOKEN_COUNT_SQL = f"WITH {_TOKENS} SELECT token, count(*) AS n FROM t WHERE suffix(token, 'ion') GROUP BY token"
CONTAINS_ANY_FILTER_SQL = (
    "SELECT line_no, line FROM text_lines WHERE contains(line, 'quas') OR contains(line, '日本') "
    "OR contains(line, 'café') OR contains(line, ', ')"
)
DISTINCT_TEXT_LINES_SQL = "SELECT line, count(*) AS n, min(line_no) AS first_line_no FROM text_lines GROUP BY line"

_FIELDS = "f AS (SELECT line_no, line, string_split(line, ',') AS fs FROM measure_lines)"
MEASURE_PARSE_SQL = (
    f"WITH {_FIELDS} SELECT line_no, fs[1] AS key, {sql.to_double('fs[2]')} AS measure "
    f"FROM f WHERE len(fs) >= 2 AND {sql.is_num('fs[2]')}"
)
MEASURE_THRESHOLD_SQL = f"SELECT * FROM ({MEASURE_PARSE_SQL}) WHERE measure > 5000.0 AND NOT isnan(measure)"
MEASURE_TOTALS_SQL = (
    f"SELECT key, count(*) AS n, sum(measure) AS total, max(measure) FILTER (WHERE NOT isnan(measure)) AS max_measure "
    f"FROM ({MEASURE_PARSE_SQL}) GROUP BY key"
)
TEXT_WORD_WEIGHTS_SQL = (
    f"WITH {_TOKENS}, w AS (SELECT line_no, token AS word, count(*) AS n FROM t WHERE token <> '' GROUP BY ALL), "
    "d AS (SELECT word, count(*) AS in_lines FROM w GROUP BY word) "
    "SELECT line_no, word, n, in_lines, n * ln((SELECT count(DISTINCT line_no) FROM w) / in_lines) AS weight FROM w JOIN d USING (word)"
)
MEASURE_OUTLIERS_SQL = (
    f"WITH m AS (SELECT * FROM ({MEASURE_PARSE_SQL}) WHERE isfinite(measure)), l AS (SELECT key, list_sort(list(measure)) AS v FROM m GROUP BY key), "
    "q AS (SELECT key, v[ceil(len(v) / 4)::BIGINT] AS q1, v[ceil(3 * len(v) / 4)::BIGINT] AS q3 FROM l) "
    "SELECT line_no, key, measure, q1, q3 FROM m JOIN q USING (key) WHERE measure < q1 - 1.5 * (q3 - q1) OR measure > q3 + 1.5 * (q3 - q1)"
)
