"""Row-set comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(root: str, sql: str):
    """Run DuckDB SQL with every Parquet table in ``root`` registered as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, int):
        return ("num", float(v))
    return ("str", v)


def _key(row):
    return tuple(_rounded(_norm(v)) for v in row)


def _rounded(n):
    if n[0] == "num":
        return ("num", round(n[1] + 1e-9, 6) if abs(n[1]) < 1e12 else float(f"{n[1]:.9e}"))
    if n[0] == "list":
        return ("list", tuple(_rounded(x) for x in n[1]))
    return n


def _close(a, b, rel=1e-7):
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return a[1] == b[1] or math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def same_rows(spark_rows, duck_rows, rel=1e-7) -> tuple[bool, str]:
    """Compare two row multisets; numbers within a relative tolerance."""
    if len(spark_rows) != len(duck_rows):
        return False, f"row count {len(spark_rows)} != {len(duck_rows)}"
    left = sorted(([_norm(v) for v in r] for r in spark_rows), key=lambda r: tuple(map(_rounded, r)))
    right = sorted(([_norm(v) for v in r] for r in duck_rows), key=lambda r: tuple(map(_rounded, r)))
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"row {i}: {a} != {b}"
    return True, ""
