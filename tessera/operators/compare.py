"""Comparing the output lines of two runs of a job.

The input is ``(line_id, run, line)`` with ``run`` either ``'a'`` or ``'b'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import NUMBER_BODY, contains_any

RUNS = ("a", "b")

# A record line is exactly "(" integer "," number ")", with no blanks.
RECORD = rf"\A\(([+-]?[0-9]+),({NUMBER_BODY})\)\z"


def _runs(spark) -> DataFrame:
    return spark.createDataFrame([(r,) for r in RUNS], "run string")


def result_counts(lines: DataFrame) -> DataFrame:
    """``(run, n)`` for runs a and b, 0 for a run without lines."""
    counts = lines.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return _runs(lines.sparkSession).join(counts, "run", "left").select(
        "run", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def result_compare(lines: DataFrame, needles: list[str]) -> DataFrame:
    """``(run, line_id, line)`` of the lines containing at least one needle."""
    return lines.where(contains_any(F.col("line"), needles)).select("run", "line_id", "line")


def result_matching_counts(lines: DataFrame, needles: list[str]) -> DataFrame:
    """``(run, n, distinct_lines)`` of matching lines per run, 0 when none match."""
    matching = result_compare(lines, needles).groupBy("run").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("line").alias("distinct_lines")
    )
    return _runs(lines.sparkSession).join(matching, "run", "left").select(
        "run",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("distinct_lines", F.lit(0)).cast("bigint").alias("distinct_lines"),
    )


def records(lines: DataFrame) -> DataFrame:
    """``(run, id, value)`` of every record line."""
    parsed = lines.select(
        "run",
        F.regexp_extract("line", RECORD, 1).alias("_id"),
        F.regexp_extract("line", RECORD, 2).alias("_v"),
        F.col("line").rlike(RECORD).alias("_ok"),
    ).where("_ok")
    typed = parsed.select("run", F.col("_id").try_cast("bigint").alias("id"), F.col("_v").try_cast("double").alias("value"))
    return typed.where(F.col("id").isNotNull())


def result_value_diff(lines: DataFrame, rel_tol: float = 1e-6) -> DataFrame:
    """``(id, value_a, value_b, status)`` for ids whose records differ between the runs.

    status is ``only_a``, ``only_b`` or ``differ`` (both present and
    ``|a - b| > rel_tol * max(|a|, |b|)``).  An id with several records in a
    run has its largest value.  Equal infinities don't differ.
    """
    of = lambda run: F.max(F.when(F.col("run") == run, F.col("value")))
    rec = records(lines).where(F.col("run").isin(*RUNS))
    both = rec.groupBy("id").agg(of("a").alias("value_a"), of("b").alias("value_b"))
    va, vb = F.col("value_a"), F.col("value_b")
    status = (
        F.when(vb.isNull() & va.isNotNull(), F.lit("only_a"))
        .when(va.isNull() & vb.isNotNull(), F.lit("only_b"))
        .when(va == vb, F.lit(None))
        .when(F.abs(va - vb) > F.lit(rel_tol) * F.greatest(F.abs(va), F.abs(vb)), F.lit("differ"))
    )
    return both.select("id", "value_a", "value_b", status.alias("status")).where(F.col("status").isNotNull())


def result_value_diff_summary(lines: DataFrame, rel_tol: float = 1e-6) -> DataFrame:
    """``(run_1, run_2, exact, rounded, differ, missing, extra)``: how the ids' values agree, for every two runs.

    ``rounded`` values are within ``rel_tol`` of each other; infinite and NaN
    values agree only with the same value.  ``missing`` ids are only in
    ``run_1``, ``extra`` ones only in ``run_2``.  An id meets another run's
    value inside its own small list of one value per run.
    """
    values = records(lines).groupBy("run", "id").agg(F.max("value").alias("value"))
    per_id = values.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("run", "value"))).alias("v"))
    two = _pairs("v")
    a, b = F.col("p.a.value"), F.col("p.b.value")
    finite = ~(F.isnan(a) | F.isnan(b) | (F.abs(a) == float("inf")) | (F.abs(b) == float("inf")))
    close = finite & (F.abs(a - b) <= rel_tol * F.greatest(F.abs(a), F.abs(b)))
    status = F.when(a == b, "exact").when(close, "rounded").otherwise("differ")
    met = per_id.select(F.explode(two).alias("p")).select(F.col("p.a.run").alias("run_1"), F.col("p.b.run").alias("run_2"), status.alias("status"))
    agreed = met.groupBy("run_1", "run_2").agg(*(F.count_if(F.col("status") == s).alias(s) for s in ("exact", "rounded", "differ")))
    sizes = values.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    names = lines.agg(F.array_sort(F.collect_set(F.struct("run"))).alias("v")).select(F.explode(_pairs("v")).alias("p"))
    names = names.select(F.col("p.a.run").alias("run_1"), F.col("p.b.run").alias("run_2"))
    full = names.join(agreed, ["run_1", "run_2"], "left")
    for k in ("1", "2"):
        full = full.join(sizes.select(F.col("run").alias(f"run_{k}"), F.col("n").alias(f"n_{k}")), f"run_{k}", "left")
    full = full.fillna(0)
    both = F.col("exact") + F.col("rounded") + F.col("differ")
    return full.select("run_1", "run_2", "exact", "rounded", "differ", (F.col("n_1") - both).alias("missing"), (F.col("n_2") - both).alias("extra"))


def _pairs(items: str):
    """Every two elements of a sorted array, the earlier one as ``a``."""
    later = lambda i: F.slice(items, i + 2, F.size(items))
    return F.flatten(F.transform(items, lambda a, i: F.transform(later(i), lambda b: F.struct(a.alias("a"), b.alias("b")))))
