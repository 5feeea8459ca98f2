"""The command line refuses an existing output folder before doing any work."""

import os

import pytest

from conftest import lines_frame

from tessera import cli


def test_existing_output_is_refused_up_front(spark, scratch):
    source = os.path.join(scratch, "lines")
    # Made-up lines for the test.
    lines_frame(spark, ["a b", "b"]).write.parquet(source + ".parquet")
    out = os.path.join(scratch, "out")
    os.makedirs(out)
    with pytest.raises(SystemExit):
        cli.main(["word-count", "--input", source + ".parquet", "--output", out], spark=spark)
    assert os.listdir(out) == []


def test_word_count_writes_tuples(spark, scratch):
    source = os.path.join(scratch, "lines.parquet")
    lines_frame(spark, ["a b a", ""]).write.parquet(source)
    out = os.path.join(scratch, "counts")
    cli.main(["word-count", "--input", source, "--output", out], spark=spark)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["(a,2)", "(b,1)"]


def test_resumed_command_keeps_its_complete_quarantine(spark, scratch):
    source, out, state = (os.path.join(scratch, name) for name in ("links.parquet", "ranks", "state"))
    # Made-up links for the test.
    lines_frame(spark, ["1 2", "2 1", "n/a"]).write.parquet(source)
    command = ["pagerank", "--input", source, "--iters", "2", "--quarantine", out + "-bad"]
    cli.main([*command, "--output", out, "--state-dir", state], spark=spark)
    assert [r.line for r in spark.read.parquet(out + "-bad").collect()] == ["n/a"]
    cli.main([*command, "--output", out + "-again", "--state-dir", state], spark=spark)
    assert sorted(spark.read.text(out).collect()) == sorted(spark.read.text(out + "-again").collect())
    with pytest.raises(SystemExit):
        cli.main([*command, "--output", out + "-third"], spark=spark)


def test_runs_from_two_inputs_have_distinct_line_ids_and_rejected_lines_are_kept(spark, scratch):
    source, out = os.path.join(scratch, "lines.parquet"), os.path.join(scratch, "out")
    lines_frame(spark, ["1 2", "x"]).write.parquet(source)
    cli.main(["result-compare", "--input-a", source, "--input-b", source, "--needle", "x", "--needle", "1", "--output", out], spark=spark)
    assert len({r.line_id for r in spark.read.parquet(out).collect()}) == 4
    cli.main(["edge-parse", "--input", source, "--output", out + "-edges"], spark=spark)
    assert [r.line for r in spark.read.parquet(out + "-edges-rejected").collect()] == ["x"]


def run(spark, scratch, lines, *command):
    """The report and the output folder of a job over made-up ``lines``, run with three partitions."""
    source, out = os.path.join(scratch, "input.parquet"), os.path.join(scratch, "out")
    lines_frame(spark, lines).write.parquet(source)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        report = cli.main([command[0], "--input", source, "--output", out, "--partitions", "3", *command[1:]], spark=spark)
        with pytest.raises(SystemExit):
            cli.main([command[0], "--input", source, "--output", out], spark=spark)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    return report, out


def text_of(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_link_distance_and_quarantine(spark, scratch):
    report, out = run(spark, scratch, ["7 8", "8 9", "9 7", "1 7", "n/a"], "link-distance", "--source", "7")
    assert report == {"farthest": 2} and text_of(spark, out) == ["(7,0)", "(8,1)", "(9,2)"]
    assert [r.line for r in spark.read.parquet(out + "-rejected").collect()] == ["n/a"]


def test_pagerank_until_stable_reports_every_change(spark, scratch):
    report, out = run(spark, scratch, ["1 2", "2 1", "3 1", "x"], "pagerank-until-stable", "--tolerance", "0.1")
    assert len(report["changes"]) == report["rounds"] and report["changes"][-1] < 0.1 <= min(report["changes"][:-1])
    assert len(text_of(spark, out)) == 3


def test_components_of_a_dump_with_their_edges(spark, scratch):
    edges = os.path.join(scratch, "edges")
    report, out = run(spark, scratch, ["0 5 6", "0 6 7", "0 007 6", "1 2"], "components-until-stable", "--dump", "--edges-out", edges)
    assert report == {"components": 1} and text_of(spark, out) == ["(5,5)", "(6,5)", "(7,5)"]
    assert text_of(spark, edges) == ["5 6", "6 5", "6 7", "7 6"]


def test_cross_validation_reports_weights(spark, scratch):
    lines = [f"{y} {y * 2 + i / 10} {i}" for i in range(6) for y in (1, -1)]
    report, out = run(spark, scratch, [*lines, "bad"], "logreg-cross-validation", "--dim", "2", "--folds", "3", "--iters", "1")
    assert [len(w) for w in report["weights"]] == [2, 2, 2]
    assert sum(r.n for r in spark.read.parquet(out).collect()) == 12 and spark.read.parquet(out + "-rejected").count() == 1


def test_kmeans_from_sampled_points(spark, scratch):
    source, out = os.path.join(scratch, "points.parquet"), os.path.join(scratch, "out")
    spark.createDataFrame([(i, [float(i % 3 * 10), 0.0]) for i in range(30)], "point_id bigint, x array<double>").write.parquet(source)
    report = cli.main(["kmeans-from-sample", "--input", source, "--output", out, "--k", "2"], spark=spark)
    assert len(set(report["start_ids"])) == 2 and len(report["deltas"]) == report["rounds"]
    assert sum(r["size"] for r in spark.read.parquet(out).collect()) == 30
