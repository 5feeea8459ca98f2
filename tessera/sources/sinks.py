"""Writing results.

Every sink refuses an output folder that already exists, so a job never
mixes its files with those of an earlier run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, line: Column | str, path: str) -> None:
    """Write one text line per row; fails when ``path`` exists."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.cast("string").alias("value")).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table; fails when ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def tuple_text(*cols: Column | str) -> Column:
    """Text ``(a,b,...)`` of the given columns, as a tuple prints."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def words_text(*cols: Column | str) -> Column:
    """Text ``a b ...`` of the given columns, joined by single blanks."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.concat_ws(" ", *parts)
