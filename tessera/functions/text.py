"""Column rules for reading raw text lines.

Every rule here is a plain Spark SQL expression, so it runs inside
whole-stage code generation on the executors; nothing calls back into Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for tokenising: space, tab, LF, VT, FF, CR.  Any other
# character (a no-break space, an ideographic space) belongs to a token.
WHITE = r"[ \t\n\x0B\f\r]"
WHITE_CHARS = " \t\n\x0b\f\r"

# Characters a number field may carry around it (every ASCII control
# character and the blank), as a field trim in the JVM does.
PAD = r"[\x00-\x20]"

# Decimal with optional sign, optional fraction and optional exponent, or
# NaN / Infinity with an optional sign.
NUMBER_BODY = r"[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
NUMBER = rf"\A{PAD}*{NUMBER_BODY}{PAD}*\z"

# Decimal integer with an optional sign.
INTEGER = r"\A[+-]?[0-9]+\z"


def ws_tokens(line: Column, most: int = -1) -> Column:
    """Split a line at runs of white space, if wanted only its first ``most`` tokens; what follows them is one more.

    Leading white space gives an empty first token, trailing white space
    gives nothing, an empty line is one empty token and an all-white line
    has no token.  A null line gives a null array.
    """
    stripped = F.rtrim(line, F.lit(WHITE_CHARS))
    return F.when((stripped == "") & (line != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, rf"{WHITE}+", most + 1 if most > 0 else -1)
    )


def blank_split(line: Column) -> Column:
    """Drop trailing blanks (U+0020 only), then split at every single blank."""
    return F.split(F.regexp_replace(line, r" +\z", ""), " ")


def comma_split(line: Column) -> Column:
    """Split at every comma (no quoting, no trimming); empty fields at the end are dropped."""
    return F.split(F.regexp_replace(line, r",+\z", ""), ",")


def is_blank(line: Column) -> Column:
    """True for an empty line or a line of white space only."""
    return line.rlike(rf"\A{WHITE}*\z")


def is_integer(token: Column) -> Column:
    return F.coalesce(token.rlike(INTEGER), F.lit(False))


def is_number(field: Column) -> Column:
    return F.coalesce(field.rlike(NUMBER), F.lit(False))


def to_long(token: Column) -> Column:
    """The 64-bit value of an integer token; null when not an integer or out of range."""
    return F.when(is_integer(token), token.try_cast("bigint"))


def to_int(token: Column) -> Column:
    """The 32-bit value of an integer token; null when not an integer or out of range."""
    return F.when(is_integer(token), token.try_cast("int"))


def to_double(field: Column) -> Column:
    """The value of a number field; null when the field is not a number."""
    trimmed = F.regexp_replace(field, rf"\A{PAD}+|{PAD}+\z", "")
    return F.when(is_number(field), trimmed.try_cast("double"))


def all_numbers(fields: Column) -> Column:
    return F.forall(fields, lambda f: is_number(f))


def contains_any(text: Column, needles: list[str]) -> Column:
    """True when at least one needle occurs in the text (exact, case-sensitive).

    An empty needle list matches nothing; an empty needle matches everything.
    """
    if not needles:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, [text.contains(F.lit(n)) for n in needles]), F.lit(False))


def ends_with(token: Column, suffix: str) -> Column:
    return F.coalesce(F.endswith(token, F.lit(suffix)), F.lit(False))
