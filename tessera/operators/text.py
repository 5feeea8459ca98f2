"""Token and line operators over text line tables.

All counting is a ``groupBy`` whose partial aggregation runs map-side, so a
word or line that makes up a large share of the input is combined inside each
task before the shuffle and never lands whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import contains_any, ends_with, to_long, ws_tokens


def text_tokens(lines: DataFrame) -> DataFrame:
    """``(line_no, pos int, token)``: one row per token, pos 1-based.

    An empty line gives one row with the empty token; an all-white line none.
    """
    return lines.select("line_no", F.posexplode(ws_tokens(F.col("line"))).alias("pos0", "token")).select(
        "line_no", (F.col("pos0") + 1).cast("int").alias("pos"), "token"
    )


def words(lines: DataFrame) -> DataFrame:
    """Non-empty tokens ``(token)``, exact text."""
    return (
        lines.select(F.explode(ws_tokens(F.col("line"))).alias("token")).where(F.col("token") != "")
    )


def token_count(tokens: DataFrame, col: str = "token") -> DataFrame:
    """``(token, n bigint)``: occurrences of each distinct token."""
    return tokens.groupBy(F.col(col).alias("token")).agg(F.count(F.lit(1)).alias("n"))


def word_count(lines: DataFrame) -> DataFrame:
    """``(token string, n bigint)`` over all non-empty tokens; case and punctuation matter."""
    return token_count(words(lines))


def int_tokens(lines: DataFrame) -> DataFrame:
    """``(value bigint)`` for every token; null when the token is not a 64-bit integer."""
    return lines.select(F.explode(ws_tokens(F.col("line"))).alias("token")).select(
        to_long(F.col("token")).alias("value")
    )


def int_token_count(lines: DataFrame) -> DataFrame:
    """``(token bigint, n bigint)``: integer tokens compared by value ('+7', '07', '7' are one)."""
    return (
        int_tokens(lines)
        .where(F.col("value").isNotNull())
        .groupBy(F.col("value").alias("token"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def skipped_int_tokens(lines: DataFrame) -> DataFrame:
    """One row ``(skipped bigint)``: tokens that are not 64-bit integers."""
    return int_tokens(lines).agg(F.count_if(F.col("value").isNull()).alias("skipped"))


def suffix_filter(tokens: DataFrame, suffix: str, col: str = "token") -> DataFrame:
    """Rows whose token ends with ``suffix`` (exact, case-sensitive)."""
    return tokens.where(ends_with(F.col(col), suffix))


def suffix_token_filter(lines: DataFrame, suffix: str) -> DataFrame:
    """``(line_no, pos, token)`` of every token ending with ``suffix``."""
    return suffix_filter(text_tokens(lines), suffix)


def suffix_token_count(lines: DataFrame, suffix: str) -> DataFrame:
    """``(token, n)`` over the tokens ending with ``suffix``."""
    return token_count(suffix_filter(words(lines), suffix))


def contains_any_filter(lines: DataFrame, needles: list[str], col: str = "line") -> DataFrame:
    """Rows, unchanged, whose ``col`` contains at least one needle."""
    return lines.where(contains_any(F.col(col), needles))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """``(line, n, first_line_no)``: one row per distinct exact line value."""
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line_no"))


def approx_distinct_tokens(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row ``(distinct_tokens)``: HyperLogLog++ estimate of distinct non-empty tokens.

    Each task keeps one sketch of fixed size, so memory does not grow with the
    number of words; ``rsd`` is the relative standard deviation.
    """
    return words(lines).agg(F.approx_count_distinct("token", rsd).cast("bigint").alias("distinct_tokens"))


def word_weights(lines: DataFrame, crowd: int = 100_000) -> DataFrame:
    """``(line_no, word, n, in_lines, weight)``: how typical each word is of each line that has it.

    ``weight`` is ``n * ln(N / in_lines)`` for ``N`` lines with words.  Words in more
    than ``crowd`` lines are few for a text's length, so their figures are
    broadcast, and only the other words' rows are shuffled to meet theirs.
    """
    words = text_tokens(lines).where("token <> ''").groupBy("line_no", F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    total = words.agg(F.count_distinct("line_no")).first()[0]
    known = words.groupBy("word").agg(F.count(F.lit(1)).alias("in_lines"))
    met = words.join(F.broadcast(known.where(F.col("in_lines") > crowd)), "word", "left")
    rest = met.where("in_lines IS NULL").drop("in_lines").join(known.where(F.col("in_lines") <= crowd), "word")
    weight = F.col("n") * F.log(F.lit(float(total)) / F.col("in_lines"))
    return met.where("in_lines IS NOT NULL").unionByName(rest).select("line_no", "word", "n", "in_lines", weight.alias("weight"))
