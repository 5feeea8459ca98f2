"""Command-line entry points: ``python -m tessera <job> --input ... --output ... [parameters]``.

Every job reads its input path (a Parquet line table, or a folder of text
files read one line per row), writes its result to ``--output`` and refuses
an output folder that already exists.  Lines that do not parse go to
``--quarantine`` (default: the output path with ``-rejected`` added).  Iterative jobs save their round
state under ``--state-dir`` (default: a new folder under the session's
``spark.checkpoint.dir``); running the same command again with the same
``--state-dir`` resumes from the last finished round and keeps the side
outputs that were already complete.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import compare, graph, measures, spatial, text
from tessera.operators.parse import (
    arity_filter,
    dump_project,
    parse_dump_edges,
    parse_edges,
    parse_labeled,
    parse_measures,
    parse_points,
    parse_rects,
    text_pairs,
)
from tessera.plans import kmeans as km
from tessera.plans import logreg as lr
from tessera.plans.components import components_until_stable, connected_components, link_distance
from tessera.plans.pagerank import pagerank, pagerank_until_stable
from tessera.sources.lines import read_lines, read_points
from tessera.sources.sinks import tuple_text, words_text, write_table, write_text


def _exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists; checked before any work so a run never ends in a refused write."""
    try:
        spark.read.format("text").load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return False
        raise
    return True


def _wanted(args, path: str | None) -> bool:
    """True for a side output that was asked for and that no earlier, stopped run has completed."""
    return bool(path) and path not in args.complete


def _quarantine(args, rejected: DataFrame) -> None:
    if _wanted(args, args.quarantine):
        write_table(rejected, args.quarantine)


def _lines(spark: SparkSession, args) -> DataFrame:
    return read_lines(spark, args.input, partitions=args.partitions)


def _edges(spark: SparkSession, args) -> DataFrame:
    lines = _lines(spark, args)
    parsed = parse_dump_edges(lines) if args.dump else parse_edges(lines)
    _quarantine(args, parsed.rejected)
    if args.dump and _wanted(args, args.projected):
        write_text(dump_project(lines).valid, "value", args.projected)
    return parsed.valid.select("src", "dst")


def run_word_count(spark, args):
    write_text(text.word_count(_lines(spark, args)), tuple_text("token", "n"), args.output)


def run_int_token_count(spark, args):
    lines = _lines(spark, args)
    write_text(text.int_token_count(lines), tuple_text("token", "n"), args.output)
    return {"skipped_tokens": text.skipped_int_tokens(lines).first()["skipped"]}


def run_edge_parse(spark, args):
    parsed = parse_edges(_lines(spark, args))
    _quarantine(args, parsed.rejected)
    write_table(parsed.valid, args.output)


def run_pagerank(spark, args):
    ranks = pagerank(_edges(spark, args), args.iters, args.variant, args.state_dir)
    write_text(ranks, tuple_text("id", "rank"), args.output)


def run_pagerank_until_stable(spark, args):
    ranks, changes = pagerank_until_stable(_edges(spark, args), args.tolerance, args.state_dir)
    write_text(ranks, tuple_text("id", "rank"), args.output)
    return {"rounds": (ranks.first() or {"rounds": 0})["rounds"], "changes": changes}


def run_link_distance(spark, args):
    distances = link_distance(_edges(spark, args), args.source, args.state_dir)
    write_text(distances, tuple_text("id", "distance"), args.output)
    return {"farthest": distances.agg(F.max("distance")).first()[0]}


def run_components(spark, args):
    edges = _edges(spark, args)
    if args.symmetrise:
        edges = graph.symmetrise(edges)
        if _wanted(args, args.edges_out):
            write_text(edges, words_text("src", "dst"), args.edges_out)
    labels = connected_components(edges, args.iters, args.variant, args.state_dir)
    write_text(labels, tuple_text("id", "label"), args.output)
    return {"distinct_labels": labels.agg(F.count_distinct("label")).first()[0]}


def run_components_until_stable(spark, args):
    edges = _edges(spark, args)
    if _wanted(args, args.edges_out):
        write_text(graph.symmetrise(edges), words_text("src", "dst"), args.edges_out)
    labels = components_until_stable(edges, state_dir=args.state_dir)
    write_text(labels, tuple_text("id", "label"), args.output)
    return {"components": labels.agg(F.count_distinct("label")).first()[0]}


def run_symmetrise(spark, args):
    write_text(graph.symmetrise(_edges(spark, args)), words_text("src", "dst"), args.output)


def run_adjacency(spark, args):
    lines = _lines(spark, args)
    if args.dump:
        lines = arity_filter(lines)
        pairs = text_pairs(lines, 2, 3)
        if _wanted(args, args.projected):
            write_text(pairs.valid, words_text("first", "second"), args.projected)
    else:
        pairs = text_pairs(lines, 1, 2)
    _quarantine(args, pairs.rejected)
    adj = graph.adjacency_text(pairs.valid, "first", "second")
    write_text(adj, words_text("src", "neighbours"), args.output)


def run_dump_project(spark, args):
    projected = dump_project(_lines(spark, args))
    _quarantine(args, projected.rejected)
    write_text(projected.valid, "value", args.output)


def run_arity_filter(spark, args):
    write_text(arity_filter(_lines(spark, args)), "line", args.output)


def run_suffix_filter(spark, args):
    kept = text.suffix_token_filter(_lines(spark, args), args.suffix)
    write_text(kept, "token", args.output)


def run_measure_threshold(spark, args):
    parsed = parse_measures(_lines(spark, args))
    _quarantine(args, parsed.rejected)
    kept = measures.threshold(parsed.valid, args.threshold)
    write_text(kept, tuple_text("key", "measure"), args.output)


def run_kmeans_from_sample(spark, args):
    points = read_points(spark, args.input, args.partitions)
    start = km.sample_k(points, "point_id", args.k, args.seed).select("point_id", "x").collect()
    result = km.kmeans(points, [r["x"] for r in start], args.converge_dist, args.max_iter, state_dir=args.state_dir)
    write_table(result.centers_frame(spark), args.output)
    return {"start_ids": [r["point_id"] for r in start], "rounds": result.rounds, "deltas": result.deltas, "centers": result.centers}


def run_kmeans(spark, args):
    if args.text_points:
        parsed = parse_points(_lines(spark, args), args.dim)
        _quarantine(args, parsed.rejected)
        points, order = parsed.valid, "line_no"
    else:
        points, order = read_points(spark, args.input, args.partitions), "point_id"
    init = km.first_points(points, args.k, order)
    result = km.kmeans(points, init, args.converge_dist, args.max_iter, state_dir=args.state_dir)
    write_table(result.centers_frame(spark), args.output)
    if _wanted(args, args.assign_out):
        write_table(km.assign(points, result.centers).select(order, "k", "dist"), args.assign_out)
    return {"rounds": result.rounds, "deltas": result.deltas}


def run_logreg(spark, args):
    parsed = parse_labeled(_lines(spark, args), args.dim)
    _quarantine(args, parsed.rejected)
    w = lr.train(parsed.valid, args.dim, args.iters, seed=args.seed, state_dir=args.state_dir)
    write_table(lr.weights_frame(spark, w), args.output)
    return {"weights": w}


def run_logreg_cross_validation(spark, args):
    parsed = parse_labeled(_lines(spark, args), args.dim)
    _quarantine(args, parsed.rejected)
    scores, weights = lr.cross_validation(parsed.valid, F.pmod("line_no", F.lit(args.folds)), args.folds, args.dim, args.iters, args.seed)
    write_table(scores, args.output)
    return {"weights": weights}


def run_rect_overlap(spark, args):
    parsed = parse_rects(_lines(spark, args))
    _quarantine(args, parsed.rejected)
    pairs = spatial.overlap_pairs(parsed.valid)
    write_table(pairs, args.output)
    return spatial.overlap_average(parsed.valid, pairs).first().asDict()


def _runs(spark, args) -> DataFrame:
    if args.input:
        return spark.read.parquet(args.input).select("line_id", "run", "line")
    a = read_lines(spark, args.input_a).select((2 * F.col("line_no")).alias("line_id"), F.lit("a").alias("run"), "line")
    b = read_lines(spark, args.input_b).select((2 * F.col("line_no") + 1).alias("line_id"), F.lit("b").alias("run"), "line")
    return a.unionByName(b)


def run_result_compare(spark, args):
    runs = _runs(spark, args)
    write_table(compare.result_compare(runs, args.needle or []), args.output)
    return {r["run"]: r["n"] for r in compare.result_counts(runs).collect()}


JOBS = {
    "word-count": run_word_count,
    "int-token-count": run_int_token_count,
    "edge-parse": run_edge_parse,
    "pagerank": run_pagerank,
    "pagerank-until-stable": run_pagerank_until_stable,
    "link-distance": run_link_distance,
    "components": run_components,
    "components-until-stable": run_components_until_stable,
    "symmetrise": run_symmetrise,
    "adjacency": run_adjacency,
    "dump-project": run_dump_project,
    "arity-filter": run_arity_filter,
    "suffix-filter": run_suffix_filter,
    "measure-threshold": run_measure_threshold,
    "kmeans": run_kmeans,
    "kmeans-from-sample": run_kmeans_from_sample,
    "logreg": run_logreg,
    "logreg-cross-validation": run_logreg_cross_validation,
    "rect-overlap": run_rect_overlap,
    "result-compare": run_result_compare,
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--input")
    p.add_argument("--input-a")
    p.add_argument("--input-b")
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine")
    p.add_argument("--partitions", type=int, help="partitions of the input, at least, and of every shuffle")
    p.add_argument("--state-dir")
    p.add_argument("--projected", help="also write the projected 'src dst' lines of a dump here")
    p.add_argument("--edges-out", help="also write the symmetrised edges here")
    p.add_argument("--dump", action="store_true", help="input lines are 'ns src dst'")
    p.add_argument("--symmetrise", action="store_true")
    p.add_argument("--variant")
    p.add_argument("--iters", type=int, default=10)
    p.add_argument("--tolerance", type=float, default=0.01)
    p.add_argument("--source", type=int, default=1, help="the page that distances are counted from")
    p.add_argument("--folds", type=int, default=5)
    p.add_argument("--suffix", default="ion")
    p.add_argument("--threshold", type=float, default=5000.0)
    p.add_argument("--needle", action="append")
    p.add_argument("--k", type=int, default=4)
    p.add_argument("--dim", type=int, default=3)
    p.add_argument("--converge-dist", type=float, default=0.01)
    p.add_argument("--max-iter", type=int, default=100)
    p.add_argument("--text-points", action="store_true")
    p.add_argument("--assign-out")
    p.add_argument("--seed", type=int, default=42)
    return p


_DEFAULT_VARIANT = {"pagerank": "vanishing", "components": "walk"}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = parser().parse_args(argv)
    if args.variant is None:
        args.variant = _DEFAULT_VARIANT.get(args.job)
    spark = spark or SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    if args.partitions:
        spark.conf.set("spark.sql.shuffle.partitions", args.partitions)
    args.quarantine = args.quarantine or args.output.rstrip("/") + "-rejected"
    args.complete = set()
    for path in (args.output, args.quarantine, args.projected, args.edges_out, args.assign_out):
        if path and _exists(spark, path):
            if args.state_dir and path != args.output and _exists(spark, os.path.join(path, "_SUCCESS")):
                args.complete.add(path)
                continue
            raise SystemExit(f"{path} already exists; choose a new output folder")
    report = JOBS[args.job](spark, args) or {}
    print(json.dumps(report, default=str))
    return report


if __name__ == "__main__":
    main(sys.argv[1:])
