"""Reading raw line tables.

A line table has ``line_no bigint`` and ``line string``.  It is either a
Parquet table holding those columns, or plain text files read one line per
row; text lines get a ``line_no`` that is unique but not dense.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread a scan that arrives in fewer splits than ``partitions``, by default the cluster's task slots.

    A large input already comes in many splits and is returned unchanged; a
    small one stored as a single row group would otherwise be parsed by one
    task while the other slots idle.  Splits are packed by size, so a large
    input may also leave a few slots free.  Shuffling all its lines would cost more
    than those slots give, so without ``partitions`` half of them are enough.
    """
    slots, found = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if found < (partitions or slots / 2):
        return df.repartition(partitions or slots)
    return df


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_lines(spark: SparkSession, path: str, fmt: str | None = None, partitions: int | None = None) -> DataFrame:
    """Read a line table as ``(line_no bigint, line string)``.

    ``fmt`` is ``"parquet"`` or ``"text"``; by default a path ending in
    ``.parquet`` is Parquet and anything else is text.  The lines come in
    ``partitions`` partitions at least.
    """
    if fmt is None:
        fmt = "parquet" if path.rstrip("/").endswith(".parquet") else "text"
    if fmt == "parquet":
        return spread(spark.read.parquet(path).select(F.col("line_no").cast("bigint"), F.col("line").cast("string")), partitions)
    if fmt == "text":
        raw = spark.read.text(path)
        return spread(raw.select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")), partitions)
    raise ValueError(f"unknown line format {fmt!r}")


def read_points(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Read stored dense points ``(point_id bigint, x array<double>)``."""
    return spread(spark.read.parquet(path).select(F.col("point_id").cast("bigint"), F.col("x").cast("array<double>")), partitions)
