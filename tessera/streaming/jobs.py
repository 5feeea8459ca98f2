"""Structured Streaming versions of the line jobs.

Line tables arrive as files in a folder (or as one file); each micro-batch
takes up to ``files_per_batch`` new files.  Progress and aggregation state
live in the query's checkpoint folder, so a stopped query started again with
the same folders continues where it stopped.

* Counting jobs keep running counts in Spark's state store and emit, per
  batch, the updated ``(token, n)`` rows.  The result is the largest ``n`` seen
  per token; a batch written again after a restart repeats the same rows and
  cannot double-count.
* The edge parser writes edges and quarantine through file sinks, whose
  commit log makes each batch's files appear exactly once.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.parse import parse_edges
from tessera.operators.text import int_tokens, words
from tessera.sources.lines import table_path
from tessera.sources.state import fresh_folder

LINE_SCHEMA = "line_no bigint, line string"
EDGE_SCHEMA = "line_no bigint, src bigint, dst bigint"
FILES_PER_BATCH = 1_000


def stream_lines(
    spark: SparkSession, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """A streaming ``(line_no, line)`` DataFrame over ``table``, a Parquet file or a folder of them.

    A stream takes a plain path only for a folder, so the path is given as a
    pattern that matches just itself.
    """
    table = table.rstrip("/")
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{table[:-1]}[{table[-1]}]")


def _run_counts(counts: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    def emit(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("append").parquet(out_dir)

    writer = counts.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_counts(spark: SparkSession, out_dir: str, key_type: str) -> DataFrame:
    """Current counts ``(token, n)`` from the emitted updates (none before the first batch)."""
    schema = f"token {key_type}, n bigint"
    try:
        updates = spark.read.schema(schema).parquet(out_dir)
    except AnalysisException:
        updates = spark.createDataFrame([], schema)
    return updates.groupBy("token").agg(F.max("n").alias("n"))


def word_counts_stream(lines: DataFrame) -> DataFrame:
    return words(lines).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def int_token_counts_stream(lines: DataFrame) -> DataFrame:
    return (
        int_tokens(lines)
        .where(F.col("value").isNotNull())
        .groupBy(F.col("value").alias("token"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def run_word_count(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Process every available text line file, then return the word counts."""
    lines = stream_lines(spark, source, files_per_batch)
    _run_counts(word_counts_stream(lines), out_dir, checkpoint).awaitTermination()
    return read_counts(spark, out_dir, "string")


def run_int_token_count(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Process every available link line file, then return the integer token counts."""
    lines = stream_lines(spark, source, files_per_batch)
    _run_counts(int_token_counts_stream(lines), out_dir, checkpoint).awaitTermination()
    return read_counts(spark, out_dir, "bigint")


def run_edge_parse(
    spark: SparkSession,
    source: str,
    edges_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Parse every available link line file into an edge table and a quarantine; return the edges."""
    parsed = parse_edges(stream_lines(spark, source, files_per_batch))
    queries = [
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", os.path.join(checkpoint, name))
        .trigger(availableNow=True)
        .start()
        for df, path, name in (
            (parsed.valid, edges_dir, "edges"),
            (parsed.rejected, quarantine_dir, "quarantine"),
        )
    ]
    for q in queries:
        q.awaitTermination()
    try:
        return spark.read.schema(EDGE_SCHEMA).parquet(edges_dir)
    except AnalysisException:  # no file has arrived yet
        return spark.createDataFrame([], EDGE_SCHEMA)


def streaming_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of ``text_lines`` in ``root``, maintained by a stream."""
    base = fresh_folder(spark, "stream-word-count")
    return run_word_count(spark, table_path(root, "text_lines"), f"{base}/counts", f"{base}/checkpoint")


def streaming_int_token_count(spark: SparkSession, root: str) -> DataFrame:
    """Integer token counts of ``link_lines`` in ``root``, maintained by a stream."""
    base = fresh_folder(spark, "stream-int-token-count")
    return run_int_token_count(spark, table_path(root, "link_lines"), f"{base}/counts", f"{base}/checkpoint")


def streaming_edge_parse(spark: SparkSession, root: str) -> DataFrame:
    """Edges of ``link_lines`` in ``root``, appended by a stream with a quarantine beside them."""
    base = fresh_folder(spark, "stream-edge-parse")
    return run_edge_parse(
        spark, table_path(root, "link_lines"), f"{base}/edges", f"{base}/quarantine", f"{base}/checkpoint"
    )
