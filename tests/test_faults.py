"""Edge cases with expected rows written out by hand; all lines are made up for the test."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import edge_frame, lines_frame
from tessera.jobs import texts
from tessera.operators import compare
from tessera.operators.parse import parse_edges
from tessera.plans import logreg
from tessera.plans.components import components_until_stable
from tessera.streaming import jobs as streaming


def test_hash_sign_only_explains_unusable_lines(spark):
    parsed = parse_edges(lines_frame(spark, ["# 5 6", "# 5", "# x y", "7 8 9"]), 2, 3)
    assert sorted(tuple(r) for r in parsed.valid.collect()) == [(0, 5, 6), (3, 8, 9)]
    assert {r["line_no"]: r["reason"] for r in parsed.rejected.collect()} == {1: "comment", 2: "comment"}


def test_missing_score_predicts_minus_one(spark):
    points = spark.createDataFrame([(1.0, [float("nan")]), (1.0, [2.0]), (1.0, [0.0])], "y double, x array<double>")
    assert [r["pred"] for r in logreg.predict(points, [1.0]).collect()] == [-1, 1, -1]


def test_equal_infinities_do_not_differ(spark):
    rows = [(1, "a", "(1,Infinity)"), (2, "b", "(1,Infinity)"), (3, "a", "(6,4)"), (4, "b", "(6,5)"), (5, "a", "(3,1)"), (6, "b", "(4,1)"), (7, "a", "(5,2)"), (8, "b", "(5,2)")]
    found = compare.result_value_diff(spark.createDataFrame(rows, "line_id bigint, run string, line string"))
    assert {r["id"]: r["status"] for r in found.collect()} == {6: "differ", 3: "only_a", 4: "only_b"}


def test_streams_read_tables_of_several_files(spark, scratch):
    lines = ["1 2", "2 3", "x y", "3 1", "1 2"]
    table = os.path.join(scratch, "link_lines.parquet")
    os.makedirs(table)
    for i, line in enumerate(lines):
        pq.write_table(pa.table({"line_no": pa.array([i], pa.int64()), "line": [line]}), os.path.join(table, f"part-{i}.parquet"))
    edges = sorted(tuple(r) for r in streaming.streaming_edge_parse(spark, scratch).collect())
    assert edges == [(0, 1, 2), (1, 2, 3), (3, 3, 1), (4, 1, 2)]
    assert {r["token"]: r["n"] for r in streaming.streaming_int_token_count(spark, scratch).collect()} == {1: 3, 2: 3, 3: 2}


def test_stream_without_edges_gives_an_empty_table(spark, scratch):
    pq.write_table(pa.table({"line_no": pa.array([1], pa.int64()), "line": ["no edge"]}), os.path.join(scratch, "link_lines.parquet"))
    found = streaming.streaming_edge_parse(spark, scratch)
    assert found.columns == ["line_no", "src", "dst"] and found.count() == 0


def test_unfinished_components_are_an_error(spark):
    with pytest.raises(RuntimeError, match="round 1"):
        components_until_stable(edge_frame(spark, [(i, i + 1) for i in range(30)]), max_rounds=1)


def test_empty_fields_at_the_end_of_a_measure_line_do_not_count(spark, scratch):
    lines = ["abc,", "abc,,,", ",", "", "abc", "abc,,5", "abc,n/a,", ",5", "abc,5,,", '"a,b",5']
    lines_frame(spark, lines).write.parquet(os.path.join(scratch, "measure_lines.parquet"))
    found = {r["line_no"]: r["reason"] for r in texts.measure_quarantine(spark, scratch).collect()}
    assert found == {0: "fields", 1: "fields", 2: "fields", 3: "fields", 4: "fields", 5: "measure", 6: "measure", 9: "measure"}
