"""Jobs over labelled points ``y x0 ... x9`` (table ``labeled_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.jobs import sqlparts as sql
from tessera.operators.parse import parse_labeled
from tessera.plans import logreg as lr
from tessera.sources.lines import read_lines, table_path

DIM = 10
ITERS = 5
SEED = 42


def labeled_points(spark: SparkSession, root: str, dim: int = DIM) -> DataFrame:
    return parse_labeled(read_lines(spark, table_path(root, "labeled_lines")), dim).valid


def labeled_point_parse(spark: SparkSession, root: str) -> DataFrame:
    return labeled_points(spark, root)


def labeled_class_counts(spark: SparkSession, root: str) -> DataFrame:
    return labeled_points(spark, root).groupBy("y").agg(F.count(F.lit(1)).alias("n"))


def logreg_gradient(spark: SparkSession, root: str) -> DataFrame:
    """``(j, g)``: gradient at the seeded start weights."""
    return lr.gradient_rows(labeled_points(spark, root), lr.initial_weights(DIM, SEED))


def trained(spark: SparkSession, root: str, iters: int = ITERS, state_dir: str | None = None) -> list[float]:
    return lr.train(labeled_points(spark, root), DIM, iters, seed=SEED, state_dir=state_dir)


def logreg_weights(spark: SparkSession, root: str, iters: int = ITERS, state_dir: str | None = None) -> DataFrame:
    return lr.weights_frame(spark, trained(spark, root, iters, state_dir))


def logreg_predictions(spark: SparkSession, root: str, iters: int = ITERS) -> DataFrame:
    w = trained(spark, root, iters)
    return lr.predict(labeled_points(spark, root), w).select("line_no", "y", "score", "p", "pred")


def logreg_cross_validation(spark: SparkSession, root: str, folds: int = 5, iters: int = ITERS) -> DataFrame:
    """``(fold, n, correct, accuracy)``: how well weights trained on the other folds predict each fold's lines."""
    fold = F.pmod(F.col("line_no"), F.lit(folds))
    return lr.cross_validation(labeled_points(spark, root), fold, folds, DIM, iters, SEED)[0]


def logreg_training_accuracy(spark: SparkSession, root: str, iters: int = ITERS) -> DataFrame:
    w = trained(spark, root, iters)
    return lr.accuracy(labeled_points(spark, root), w)


# DuckDB reference SQL over ``labeled_lines``: what each job returns.
_FIELDS = "f AS (SELECT line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS fs FROM labeled_lines)"
LABELED_POINT_PARSE_SQL = (
    f"WITH {_FIELDS} SELECT line_no, {sql.to_double('fs[1]')} AS y, "
    f"list_transform(fs[2:{DIM + 1}], lambda v: {sql.to_double('v')}) AS x FROM f "
    f"WHERE len(fs) = {DIM + 1} AND list_aggregate(list_transform(fs, lambda v: {sql.is_num('v')}), 'bool_and')"
)
LABELED_CLASS_COUNTS_SQL = f"SELECT y, count(*) AS n FROM ({LABELED_POINT_PARSE_SQL}) GROUP BY y"

_W = [f"w{j}" for j in range(DIM)]
_DOT = " + ".join(f"x[{j + 1}] * w{j}" for j in range(DIM))
_FACTOR = f"(1.0 / (1.0 + exp(-y * ({_DOT}))) - 1.0) * y"
_START = "SELECT " + ", ".join(f"{v!r}::DOUBLE AS w{j}" for j, v in enumerate(lr.initial_weights(DIM, SEED)))
_STEP = (
    "SELECT "
    + ", ".join(f"any_value(w{j}) - sum(x[{j + 1}] * f) AS w{j}" for j in range(DIM))
    + f" FROM (SELECT x, {', '.join(_W)}, {_FACTOR} AS f FROM pts, {{prev}})"
)
_TRAINED = f"pts AS ({LABELED_POINT_PARSE_SQL}), " + sql.rounds("r", ITERS, _START, _STEP)

LOGREG_GRADIENT_SQL = (
    f"WITH pts AS ({LABELED_POINT_PARSE_SQL}), r0 AS ({_START}), g AS (SELECT "
    + ", ".join(f"sum(x[{j + 1}] * f) AS g{j}" for j in range(DIM))
    + f" FROM (SELECT x, {_FACTOR} AS f FROM pts, r0)) "
    + " UNION ALL ".join(f"SELECT {j} AS j, g{j} AS g FROM g" for j in range(DIM))
)
LOGREG_WEIGHTS_SQL = f"WITH {_TRAINED} " + " UNION ALL ".join(f"SELECT {j} AS j, w{j} AS w FROM r{ITERS}" for j in range(DIM))
_SCORED = (
    f"WITH {_TRAINED}, s AS (SELECT line_no, y, {_DOT} AS score FROM pts, r{ITERS}) "
)
LOGREG_PREDICTIONS_SQL = (
    _SCORED
    + "SELECT line_no, y, score, 1.0 / (1.0 + exp(-score)) AS p, (CASE WHEN score > 0 THEN 1 ELSE -1 END)::INTEGER AS pred FROM s"
)
LOGREG_TRAINING_ACCURACY_SQL = (
    _SCORED
    + "SELECT count(*) AS n, count(*) FILTER (WHERE y = CASE WHEN score > 0 THEN 1 ELSE -1 END) AS correct, "
    "CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE y = CASE WHEN score > 0 THEN 1 ELSE -1 END) / count(*) END AS accuracy FROM s"
)
