"""Parsers from raw line tables to typed rows, with a quarantine.

Each parser tags every line once with either its typed fields or a reason,
then splits the tagged rows into ``valid`` and ``rejected``.  Both sides are
lazy DataFrames over the same scan; filters on ``valid`` are pushed through
the tagging projection, and bad lines never fail the job.

``rejected`` always has ``line_no bigint, line string, reason string``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import (
    all_numbers,
    blank_split,
    comma_split,
    is_blank,
    is_integer,
    is_number,
    to_double,
    to_int,
    to_long,
    ws_tokens,
)


@dataclass
class Parsed:
    """Typed rows of the lines that parse, and the lines that do not."""

    valid: DataFrame
    rejected: DataFrame
    tagged: DataFrame | None = None

    def counts(self) -> DataFrame:
        """One row ``(valid, invalid, empty)`` over all lines, in one scan."""
        return self.tagged.agg(
            F.count_if(F.col("reason").isNull()).alias("valid"),
            F.count_if(F.col("reason").isNotNull()).alias("invalid"),
            F.count_if(F.coalesce(is_blank(F.col("line")), F.lit(False))).alias("empty"),
        )


def _split(tagged: DataFrame, reason: Column, fields: list[str]) -> Parsed:
    tagged = tagged.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).select("line_no", *fields)
    rejected = tagged.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return Parsed(valid, rejected, tagged.select("line_no", "line", "reason", *fields))


def _token(tokens: Column, field: int) -> Column:
    """1-based field of a token array; null when the line is shorter."""
    return F.get(tokens, field - 1)


def _is_comment(line: Column) -> Column:
    """True for lines that start with ``#``; only asked of lines that are unusable anyway."""
    return F.startswith(F.ltrim(line), F.lit("#"))


def _arity_reason(line: Column, n: Column, need: int) -> Column:
    return (
        F.when(line.isNull(), F.lit("null line"))
        .when(n == 0, F.lit("blank line"))
        .when(line == "", F.lit("empty line"))
        .when(n < need, F.when(_is_comment(line), F.lit("comment")).otherwise(F.lit(f"fewer than {need} fields")))
    )


def once(expr: Column, name: str) -> Column:
    """``expr`` as a column that later filters cannot rewrite into ``expr`` again.

    Filters on parsed fields are pushed below plain projections with every
    alias replaced by its expression, which would repeat a regex split once
    per reference.  A one-element generator keeps the value computed once.
    """
    return F.explode(F.array(expr)).alias(name)


# Up to this many fields the per-field rules are written out in full, which
# whole-stage code generation compiles; beyond it array functions are used.
_UNROLL_FIELDS = 64


def _numbers(fields: Column, start: int, count: int) -> Column:
    """``array<double>`` of ``count`` fields from 0-based position ``start``."""
    if count <= _UNROLL_FIELDS:
        return F.array(*[to_double(F.get(fields, start + i)) for i in range(count)])
    return F.transform(F.slice(fields, start + 1, count), to_double)


def _all_numbers(fields: Column, count: int) -> Column:
    """True when the first ``count`` fields are all numbers (the caller checks the size)."""
    if count <= _UNROLL_FIELDS:
        checks = [is_number(F.get(fields, i)) for i in range(count)]
        out = checks[0]
        for c in checks[1:]:
            out = out & c
        return out
    return all_numbers(fields)


def tokenize(lines: DataFrame, most: int = -1) -> DataFrame:
    """``(line_no, line, tokens)`` by the white-space rule; with ``most``, the rest of the line after so many tokens stays whole."""
    return lines.select("line_no", "line", once(ws_tokens(F.col("line"), most), "tokens"))


def parse_edges(lines: DataFrame, src_field: int = 1, dst_field: int = 2) -> Parsed:
    """Edges ``(line_no, src bigint, dst bigint)`` from lines of integer ids.

    ``src_field`` and ``dst_field`` are 1-based token positions; further
    tokens are ignored.  Both must be decimal integers that fit 64 bits.
    Every valid line is one edge, so parallel edges and self-links stay.
    """
    need = max(src_field, dst_field)
    t = tokenize(lines, need)
    a, b = _token(F.col("tokens"), src_field), _token(F.col("tokens"), dst_field)
    ids = once(F.struct(to_long(a).alias("src"), to_long(b).alias("dst")), "_ids")
    tagged = t.select("line_no", "line", F.size("tokens").alias("_n"), a.alias("_a"), b.alias("_b"), ids).select("*", "_ids.*")
    reason = _arity_reason(F.col("line"), F.col("_n"), need).when(
        F.col("src").isNull() | F.col("dst").isNull(),
        F.when(_is_comment(F.col("line")), F.lit("comment"))
        .when(is_integer(F.col("_a")) & is_integer(F.col("_b")), F.lit("id out of range"))
        .otherwise(F.lit("id not an integer")),
    )
    return _split(tagged, reason, ["src", "dst"])


def parse_dump_edges(lines: DataFrame) -> Parsed:
    """Edges from dump lines ``ns src dst``: tokens 2 and 3, at least 3 tokens."""
    return parse_edges(lines, src_field=2, dst_field=3)


def text_pairs(lines: DataFrame, first_field: int, second_field: int) -> Parsed:
    """``(line_no, first string, second string)`` from two token positions, as text.

    No numeric check; lines with fewer tokens than the larger position go to
    the quarantine.
    """
    need = max(first_field, second_field)
    t = tokenize(lines)
    tagged = t.select(
        "line_no",
        "line",
        F.size("tokens").alias("_n"),
        _token(F.col("tokens"), first_field).alias("first"),
        _token(F.col("tokens"), second_field).alias("second"),
    )
    reason = F.when(F.col("line").isNull(), F.lit("null line")).when(
        F.col("_n") < need, F.lit(f"fewer than {need} tokens")
    )
    return _split(tagged, reason, ["first", "second"])


def dump_project(lines: DataFrame) -> Parsed:
    """``(line_no, value)`` with value = token 2 + blank + token 3 of ``ns src dst`` lines."""
    pairs = text_pairs(lines, 2, 3)
    valid = pairs.valid.select("line_no", F.concat_ws(" ", "first", "second").alias("value"))
    return Parsed(valid, pairs.rejected, pairs.tagged)


def arity_filter(lines: DataFrame) -> DataFrame:
    """Lines, unchanged, except those holding exactly one token.

    An empty line is one empty token and is dropped; an all-white line has no
    token and is kept.
    """
    return lines.where(F.coalesce(F.size(ws_tokens(F.col("line"))) != 1, F.lit(False)))


def parse_measures(lines: DataFrame) -> Parsed:
    """``(line_no, key string, measure double)`` from ``key,measure[,...]`` lines.

    The line is split at every comma with no quoting and no trimming; the
    second field must be a number.  The key is the first field as written.
    """
    split = lines.select("line_no", "line", once(comma_split(F.col("line")), "_f"))
    tagged = split.select(
        "line_no",
        "line",
        F.get(F.col("_f"), 0).alias("key"),
        F.get(F.col("_f"), 1).alias("_m"),
    ).withColumn("measure", to_double(F.col("_m")))
    reason = (
        F.when(F.col("line").isNull(), F.lit("null line"))
        .when(F.col("line") == "", F.lit("empty line"))
        .when(F.col("_m").isNull(), F.lit("no measure field"))
        .when(~is_number(F.col("_m")), F.lit("measure not a number"))
    )
    return _split(tagged, reason, ["key", "measure"])


def parse_points(lines: DataFrame, dim: int = 3) -> Parsed:
    """``(line_no, x array<double>)`` from lines of exactly ``dim`` white-space separated numbers."""
    t = tokenize(lines)
    tagged = t.select("line_no", "line", "tokens", F.size("tokens").alias("_n")).withColumn(
        "x", _numbers(F.col("tokens"), 0, dim)
    )
    reason = (
        F.when(F.col("line").isNull(), F.lit("null line"))
        .when(is_blank(F.col("line")), F.lit("blank line"))
        .when(F.col("_n") != dim, F.lit(f"not {dim} values"))
        .when(~_all_numbers(F.col("tokens"), dim), F.lit("value not a number"))
    )
    return _split(tagged, reason, ["x"])


def parse_labeled(lines: DataFrame, dim: int = 10) -> Parsed:
    """``(line_no, y double, x array<double>)`` from ``y x0 ... x{dim-1}`` lines.

    Trailing blanks are dropped, then the line is split at every single blank
    (a double blank makes an empty field; a tab is not a separator).  The
    label is not checked.
    """
    fields = blank_split(F.col("line"))
    tagged = lines.select("line_no", "line", once(fields, "_f")).select(
        "line_no",
        "line",
        "_f",
        F.size("_f").alias("_n"),
        to_double(F.get(F.col("_f"), 0)).alias("y"),
        _numbers(F.col("_f"), 1, dim).alias("x"),
    )
    reason = (
        F.when(F.col("line").isNull(), F.lit("null line"))
        .when(is_blank(F.col("line")), F.lit("blank line"))
        .when(F.col("_n") != dim + 1, F.lit(f"not {dim + 1} fields"))
        .when(~_all_numbers(F.col("_f"), dim + 1), F.lit("field not a number"))
    )
    return _split(tagged, reason, ["y", "x"])


def parse_rects(lines: DataFrame) -> Parsed:
    """Rectangles ``(id, x, y, w, h)`` from ``xLeft yTop xRight yBottom`` lines.

    id = line_no, x = xLeft, y = yBottom, w = xRight - xLeft,
    h = yTop - yBottom; zero or negative sizes are kept as computed.  Each
    value must be an integer that fits 32 bits.
    """
    t = tokenize(lines)
    tok = [to_int(_token(F.col("tokens"), i)).cast("bigint") for i in (1, 2, 3, 4)]
    tagged = t.select(
        "line_no",
        "line",
        F.size("tokens").alias("_n"),
        *[c.alias(f"_v{i}") for i, c in enumerate(tok, start=1)],
    )
    ok = F.col("_v1").isNotNull() & F.col("_v2").isNotNull() & F.col("_v3").isNotNull() & F.col("_v4").isNotNull()
    reason = (
        F.when(F.col("line").isNull(), F.lit("null line"))
        .when(is_blank(F.col("line")), F.lit("blank line"))
        .when(F.col("_n") != 4, F.lit("not 4 values"))
        .when(~ok, F.lit("value not a 32-bit integer"))
    )
    tagged = tagged.select(
        "line_no",
        "line",
        "_n",
        "_v1",
        "_v2",
        "_v3",
        "_v4",
        F.col("line_no").alias("id"),
        F.col("_v1").alias("x"),
        F.col("_v4").alias("y"),
        (F.col("_v3") - F.col("_v1")).alias("w"),
        (F.col("_v2") - F.col("_v4")).alias("h"),
    )
    p = _split(tagged, reason, ["id", "x", "y", "w", "h"])
    return Parsed(p.valid.drop("line_no"), p.rejected, p.tagged)
