"""Building blocks of the DuckDB reference SQL kept beside the jobs.

The reference SQL states in plain SQL what each job returns, so tests can
compare the Spark result with an independent engine over the same tables.
These helpers spell the parse rules (white-space tokens, integers, numbers)
in DuckDB's dialect; lists are 1-based there.
"""

from __future__ import annotations

WS = r"[ \t\n\v\f\r]"
NUM = r"[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*"


def tokens(e: str) -> str:
    """Token list of a line by the white-space rule."""
    return (
        f"(CASE WHEN regexp_full_match({e}, '{WS}+') THEN []::VARCHAR[] "
        f"ELSE string_split_regex(regexp_replace({e}, '{WS}+$', ''), '{WS}+') END)"
    )


def is_int(t: str) -> str:
    return f"coalesce(regexp_full_match({t}, '[+-]?[0-9]+'), false)"


def to_long(t: str) -> str:
    return f"(CASE WHEN {is_int(t)} THEN TRY_CAST({t} AS BIGINT) END)"


def to_int(t: str) -> str:
    return f"(CASE WHEN {is_int(t)} THEN TRY_CAST({t} AS INTEGER) END)"


def is_num(f: str) -> str:
    return f"coalesce(regexp_full_match({f}, '{NUM}'), false)"


def to_double(f: str) -> str:
    trimmed = rf"regexp_replace({f}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    return f"(CASE WHEN {is_num(f)} THEN TRY_CAST({trimmed} AS DOUBLE) END)"


def edges_cte(table: str = "link_lines", src: int = 1, dst: int = 2, name: str = "edges") -> str:
    """CTE ``name(line_no, src, dst)`` of the valid integer edges of a line table."""
    need = max(src, dst)
    return (
        f"{name}_t AS (SELECT line_no, {tokens('line')} AS tk FROM {table}), "
        f"{name}_p AS (SELECT line_no, {to_long(f'tk[{src}]')} AS src, {to_long(f'tk[{dst}]')} AS dst "
        f"FROM {name}_t WHERE len(tk) >= {need}), "
        f"{name} AS (SELECT line_no, src, dst FROM {name}_p WHERE src IS NOT NULL AND dst IS NOT NULL)"
    )


def rounds(name: str, count: int, first: str, step: str) -> str:
    """Unrolled CTEs ``name0 .. name{count}``; ``step`` uses ``{prev}`` for the previous round."""
    parts = [f"{name}0 AS MATERIALIZED ({first})"]
    for i in range(1, count + 1):
        parts.append(f"{name}{i} AS MATERIALIZED ({step.format(prev=f'{name}{i - 1}')})")
    return ", ".join(parts)
