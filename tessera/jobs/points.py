"""Jobs over dense points: stored vectors (``point_vectors``) and text lines (``point_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import element
from tessera.jobs import sqlparts as sql
from tessera.operators.parse import parse_points
from tessera.plans import kmeans as km
from tessera.sources.lines import read_lines, read_points, table_path

K = 4
CONVERGE_DIST = 0.01
MAX_ITER = 100
SAMPLE_K = 5
SEED = 42
STORED_DIM = 8
TEXT_DIM = 3


def given_centers(dim: int = STORED_DIM) -> list[list[float]]:
    """Fixed centers: all -0.7, all 0.7, all 0.0."""
    return [[-0.7] * dim, [0.7] * dim, [0.0] * dim]


def point_vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_points(spark, table_path(root, "point_vectors"))


def kmeans_assign(spark: SparkSession, root: str) -> DataFrame:
    """``(point_id, k, dist)`` to the nearest of the fixed centers."""
    return km.assign(point_vectors(spark, root), given_centers()).select("point_id", "k", "dist")


def kmeans_cost(spark: SparkSession, root: str) -> DataFrame:
    return km.cost(point_vectors(spark, root), given_centers())


def kmeans_round(spark: SparkSession, root: str) -> DataFrame:
    return km.one_round_frame(point_vectors(spark, root), given_centers())


def kmeans_sample_init(spark: SparkSession, root: str, k: int = SAMPLE_K, seed: int = SEED) -> DataFrame:
    return km.sample_k(point_vectors(spark, root), "point_id", k, seed).select("point_id", "x")


def stored_run(
    spark: SparkSession, root: str, k: int = K, converge_dist: float = CONVERGE_DIST, state_dir: str | None = None
) -> km.KMeansResult:
    points = point_vectors(spark, root)
    init = km.first_points(points, k, "point_id")
    return km.kmeans(points, init, converge_dist, MAX_ITER, state_dir=state_dir)


def kmeans_centers(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """``(k, x, size, rounds)`` of Lloyd's k-means on the stored vectors."""
    return stored_run(spark, root, state_dir=state_dir).centers_frame(spark)


def kmeans_delta_history(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """``(round, delta)``: total squared center movement of every round."""
    return stored_run(spark, root, state_dir=state_dir).delta_frame(spark)


def kmeans_final_assign(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """``(point_id, k)`` to the final centers."""
    result = stored_run(spark, root, state_dir=state_dir)
    return km.assign(point_vectors(spark, root), result.centers).select("point_id", "k")


def kmeans_from_sample(
    spark: SparkSession, root: str, k: int = SAMPLE_K, seed: int = SEED, converge_dist: float = CONVERGE_DIST, state_dir: str | None = None
) -> DataFrame:
    """``(k, start_id, x, size, rounds)`` of k-means on the stored vectors, started from sampled points."""
    start = kmeans_sample_init(spark, root, k, seed).collect()
    result = km.kmeans(point_vectors(spark, root), [r["x"] for r in start], converge_dist, MAX_ITER, state_dir=state_dir)
    ids = spark.createDataFrame([(i, r["point_id"]) for i, r in enumerate(start)], "k int, start_id bigint")
    return result.centers_frame(spark).join(ids, "k").select("k", "start_id", "x", "size", "rounds")


def point_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_lines(spark, table_path(root, "point_lines"))


def dense_point_parse(spark: SparkSession, root: str, dim: int = TEXT_DIM) -> DataFrame:
    return parse_points(point_lines(spark, root), dim).valid


def dense_point_stats(spark: SparkSession, root: str, dim: int = TEXT_DIM) -> DataFrame:
    """``(j, n, mean, min, max)`` per coordinate j = 1..dim, in one pass over the points.

    NaN makes the mean NaN and is ignored by min and max.
    """
    pts = dense_point_parse(spark, root, dim)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(dim):
        v = element(F.col("x"), i)
        finite = F.when(~F.isnan(v), v)
        aggs += [F.avg(v).alias(f"mean{i}"), F.min(finite).alias(f"min{i}"), F.max(finite).alias(f"max{i}")]
    one = pts.agg(*aggs)
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("j"),
                    F.col("n").alias("n"),
                    F.col(f"mean{i}").alias("mean"),
                    F.col(f"min{i}").alias("min"),
                    F.col(f"max{i}").alias("max"),
                )
                for i in range(dim)
            ]
        )
    )
    return one.select(cells.alias("c")).select("c.j", "c.n", "c.mean", "c.min", "c.max")


def text_run(
    spark: SparkSession, root: str, k: int = K, converge_dist: float = CONVERGE_DIST, state_dir: str | None = None
) -> km.KMeansResult:
    points = dense_point_parse(spark, root)
    init = km.first_points(points, k, "line_no")
    return km.kmeans(points, init, converge_dist, MAX_ITER, state_dir=state_dir)


def kmeans_text_centers(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    return text_run(spark, root, state_dir=state_dir).centers_frame(spark)


def kmeans_text_delta_history(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """``(round, delta)``: total squared center movement of every round over the text points."""
    return text_run(spark, root, state_dir=state_dir).delta_frame(spark)


def kmeans_text_assign(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    result = text_run(spark, root, state_dir=state_dir)
    return km.assign(dense_point_parse(spark, root), result.centers).select("line_no", "k", "dist")


# DuckDB reference SQL over ``point_vectors`` and ``point_lines``: what each job returns.
def _dist(c: float) -> str:
    return f"list_sum(list_transform(x, lambda v: (v - ({c})) * (v - ({c}))))"


_ASSIGNED = (
    f"a AS (SELECT point_id, x, {_dist(-0.7)} AS d0, {_dist(0.7)} AS d1, {_dist(0.0)} AS d2 FROM point_vectors), "
    "b AS (SELECT point_id, x, CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS k, "
    "least(d0, d1, d2) AS dist FROM a)"
)

KMEANS_ASSIGN_SQL = f"WITH {_ASSIGNED} SELECT point_id, k::INTEGER AS k, dist FROM b"
KMEANS_COST_SQL = f"WITH {_ASSIGNED} SELECT count(*) AS n, coalesce(sum(dist), 0.0) AS cost FROM b"
_MEANS = ", ".join(f"avg(x[{i + 1}])" for i in range(STORED_DIM))
KMEANS_ROUND_SQL = (
    f"WITH {_ASSIGNED}, m AS (SELECT k, list_value({_MEANS}) AS x, count(*) AS n FROM b GROUP BY k) "
    "SELECT k::INTEGER AS k, x, n, list_sum(list_transform(x, lambda v: (v - c) * (v - c))) AS movement "
    "FROM m JOIN (VALUES (0, -0.7), (1, 0.7), (2, 0.0)) AS cs(ck, c) ON cs.ck = m.k"
)

_POINT_TOKENS = f"t AS (SELECT line_no, {sql.tokens('line')} AS tk FROM point_lines)"
DENSE_POINT_PARSE_SQL = (
    f"WITH {_POINT_TOKENS} SELECT line_no, list_transform(tk, lambda f: {sql.to_double('f')}) AS x FROM t "
    f"WHERE len(tk) = {TEXT_DIM} AND list_aggregate(list_transform(tk, lambda f: {sql.is_num('f')}), 'bool_and')"
)
DENSE_POINT_STATS_SQL = " UNION ALL ".join(
    f"SELECT {j + 1} AS j, count(*) AS n, avg(x[{j + 1}]) AS mean, "
    f"min(x[{j + 1}]) FILTER (WHERE NOT isnan(x[{j + 1}])) AS min, "
    f"max(x[{j + 1}]) FILTER (WHERE NOT isnan(x[{j + 1}])) AS max FROM ({DENSE_POINT_PARSE_SQL})"
    for j in range(TEXT_DIM)
)
