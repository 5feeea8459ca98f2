"""Streaming jobs survive a stop and restart without losing or double-counting lines."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from conftest import lines_frame

from tessera.operators import text
from tessera.streaming import jobs as streaming


def _write_lines(folder, name, start, lines):
    table = pa.table({"line_no": pa.array(range(start, start + len(lines)), pa.int64()), "line": lines})
    pq.write_table(table, os.path.join(folder, name))


def _counts(df):
    return {r["token"]: r["n"] for r in df.collect()}


def test_word_count_restarts_without_loss_or_double_count(spark, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    out, checkpoint = os.path.join(scratch, "counts"), os.path.join(scratch, "checkpoint")
    # Made-up lines for the test.
    first = ["a b a", "", "  c  ", "b\tb"]
    second = ["a", "d a", "c"]

    _write_lines(source, "part-1.parquet", 0, first)
    got = _counts(streaming.run_word_count(spark, source, out, checkpoint))
    assert got == _counts(text.word_count(lines_frame(spark, first)))

    # A stopped query started again sees only the new file.
    _write_lines(source, "part-2.parquet", 100, second)
    got = _counts(streaming.run_word_count(spark, source, out, checkpoint))
    assert got == _counts(text.word_count(lines_frame(spark, first + second)))

    # Nothing new: the counts stay as they are.
    again = _counts(streaming.run_word_count(spark, source, out, checkpoint))
    assert again == got


def test_edge_parse_restart_appends_each_line_once(spark, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    edges, quarantine, checkpoint = (os.path.join(scratch, n) for n in ("edges", "quarantine", "checkpoint"))
    # Made-up link lines for the test, one of them not an edge.
    _write_lines(source, "part-1.parquet", 0, ["1 2", "2 3", "x y"])
    streaming.run_edge_parse(spark, source, edges, quarantine, checkpoint)
    _write_lines(source, "part-2.parquet", 10, ["3 1", "# note"])
    result = streaming.run_edge_parse(spark, source, edges, quarantine, checkpoint)
    streaming.run_edge_parse(spark, source, edges, quarantine, checkpoint)
    assert sorted(tuple(r) for r in result.select("line_no", "src", "dst").collect()) == [(0, 1, 2), (1, 2, 3), (10, 3, 1)]
    assert sorted(r.line_no for r in spark.read.parquet(quarantine).collect()) == [2, 11]
