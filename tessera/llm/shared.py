"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tessera.sources.state import fresh_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the session's checkpoint folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor never makes Spark repeat the work before this point.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(column: pa.Array) -> list[str]:
    """A text column as Python strings; a missing text counts as an empty one."""
    return [t or "" for t in column.to_pylist()]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``most`` bytes of text, so that long texts don't pile up in memory."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def map_slices(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema, column: str = "text") -> DataFrame:
    """``df`` with ``fn`` applied to runs of rows of bounded text size, inside Spark's tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield fn(part)

    return df.mapInArrow(run, schema)
