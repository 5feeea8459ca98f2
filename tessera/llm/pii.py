"""Personal data in texts: patterns, and terms that give a protected value away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern and
check.  They are the protected values.  A term that the corpus keeps showing
in one document with one of them can disclose it even where the value itself is gone: if
knowing the term supplies most of the information that the value carries, the
term is marked too.  The measure is the pointwise mutual information of term
and value as a share of the value's own information content.

Documents that are copies of each other, also with small edits, count once
in these statistics.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import saved

SHARE, SUPPORT = 0.8, 4
BROADCAST_TERMS = 500_000
BLOCK = 256
SPANS = "array<struct<kind: string, start: int, end: int>>"
PLACED = "struct<kind: string, start: int, end: int, value: string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a number's check digit is right: every second digit from the right counts double."""
    double = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(double(c.cast("int"))))
    return F.aggregate(F.filter(each, lambda d: d.isNotNull()), F.lit(0), lambda a, d: a + d) % 10 == 0


@dataclass(frozen=True)
class Kind:
    """``hint``: text without a match of it has no match of ``pattern``."""

    name: str
    hint: str
    pattern: str
    check: object


#: In the order in which spans are listed.  Possessive repeats keep long runs from being searched again.
KINDS = [
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    Kind(
        "ip", "[0-9][.][0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
    ),
    Kind("card", "[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++", lambda m: F.length(_digits(m)).between(13, 19) & passes_luhn(_digits(m))),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15)),
]


def _placed(found: Column, between: Column, kind: str) -> Column:
    """Matches with their places, from the matches and the texts between them.

    Appending copies an array, so places are gathered in blocks of ``BLOCK``
    matches: a text with very many matches takes little more time for each.
    """
    empty = f"CAST(array() AS array<{PLACED}>)"

    def add(s: Column, x: Column) -> Column:
        start = s["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(s["spans"], span).alias("spans"))

    def add_block(matches: Column, s: Column, first: Column) -> Column:
        block = F.aggregate(F.slice(matches, first, BLOCK), F.struct(s["at"].alias("at"), F.expr(empty).alias("spans")), add)
        return _bound(block, lambda b: F.struct(b["at"].alias("at"), F.array_append(s["blocks"], b["spans"]).alias("blocks")))

    def place(matches: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.expr(f"CAST(array() AS array<array<{PLACED}>>)").alias("blocks"))
        firsts = F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(BLOCK))
        return F.flatten(F.aggregate(firsts, start, lambda s, first: add_block(matches, s, first), lambda s: s["blocks"]))

    # The text after the last match has no match of its own.
    pairs = F.zip_with(found, between, lambda m, gap: F.struct(m.alias("value"), gap.alias("gap")))
    return _bound(F.filter(pairs, lambda x: x["value"].isNotNull()), place)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` needs it."""
    return F.transform(F.array(value), use)[0]


def _checked(spans: Column, kind: Kind) -> Column:
    return F.filter(spans, lambda s: kind.check(s["value"]))


def with_values(docs: DataFrame) -> DataFrame:
    """``docs (text)`` with ``found``: every protected value with kind, place and text.

    Places count code points from 0.  Matches of one kind never overlap; those
    that fail their check are dropped.
    """
    none = F.expr("CAST(array() AS array<string>)")
    for kind in KINDS:
        docs = docs.withColumn(f"_{kind.name}", F.when(F.col("text").rlike(kind.hint), F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))).otherwise(none))
    empty = F.expr(f"CAST(array() AS array<{PLACED}>)")
    spans = []
    for kind in KINDS:
        placed = _placed(F.col(f"_{kind.name}"), F.split("text", kind.pattern, -1), kind.name)
        spans.append(F.when(F.size(f"_{kind.name}") > 0, _checked(placed, kind)).otherwise(empty))
    return docs.withColumn("found", F.concat(*spans)).drop(*[f"_{kind.name}" for kind in KINDS])


def family(text, seed: int = 0) -> Column:
    """A number that copies of a text mostly share, small edits included: the smallest hash of its lines."""
    return F.array_min(F.transform(F.split(text, "\n"), lambda line: F.xxhash64(line, F.lit(seed))))


def _terms(text) -> Column:
    return F.filter(F.array_distinct(F.split(text, r"[^\p{L}]+")), lambda w: F.length(w) >= 3)


def revealing_terms(values: DataFrame, texts: DataFrame, share: float = SHARE, support: int = SUPPORT) -> DataFrame:
    """``(key, terms)``: for each text, its terms that give a protected value away.

    ``values (key, family, value)`` has the protected values of each text,
    ``texts (key, family, text)`` the corpus.  A term needs ``support`` families
    that show it in one text with the same value.  Parts of e-mail addresses
    don't count as terms there.
    """
    n = texts.select(F.approx_count_distinct("family")).first()[0]
    per_value = saved(values.select("value", "family").distinct().groupBy("value").agg(F.count("*").alias("with_value")).where(F.col("with_value") >= support), "frequent-values")
    often = F.broadcast(per_value.select("value")) if per_value.count() <= BROADCAST_TERMS else per_value.select("value")
    shown = saved(values.join(often, "value").distinct(), "values-of-texts")
    rest = F.regexp_replace("text", KINDS[0].pattern, " ")
    words = texts.join(shown.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"]).select("key", F.explode(_terms(rest)).alias("term"))
    pairs = shown.join(words, "key").select("family", "value", "term")
    joint = saved(pairs.distinct().groupBy("value", "term").agg(F.count("*").alias("together")).where(F.col("together") >= support), "terms-near-values")
    terms = joint.select("term").distinct()
    if terms.count() <= BROADCAST_TERMS:
        terms = F.broadcast(terms)
    held = saved(texts.select("key", "family", F.explode(_terms("text")).alias("term")).join(terms, "term"), "candidate-terms")
    per_term = held.select("term", "family").distinct().groupBy("term").agg(F.count("*").alias("with_term"))
    content = F.log(F.greatest(F.lit(n), F.col("with_value") + 1) / F.col("with_value"))
    mutual = content + F.log(F.col("together") / F.greatest("with_term", "together"))
    known = joint.join(per_value, "value").join(per_term, "term").where(mutual >= share * content).select("term").distinct()
    return held.join(known, "term").groupBy("key").agg(F.collect_set("term").alias("terms"))


def personal_data(docs: DataFrame, share: float = SHARE, support: int = SUPPORT) -> DataFrame:
    """``(doc_id, text, spans)`` for every row of ``docs (doc_id, text)``.

    ``spans`` lists kind, start and end of the protected values by kind and
    start, then of the revealing terms (kind ``term``).  A missing text counts
    as empty; repeated rows get the same spans.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = with_values(texts).withColumn("key", F.xxhash64("text"))
    own = found.where(F.size("found") > 0).select("key", family("text").alias("family"), "found")
    own = saved(own.dropDuplicates(["key"]), "protected-values")
    values = own.select("key", "family", F.explode("found").alias("v")).select("key", "family", "v.value")
    corpus = texts.select(F.xxhash64("text").alias("key"), family("text").alias("family"), "text")
    terms = revealing_terms(values, corpus, share, support)
    marks = own.select("key", "found").join(terms, "key", "full")
    bare = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))

    # One search for all terms of a text; they consist of letters only.
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    placed = F.transform(_placed(F.regexp_extract_all("text", pattern, F.lit(0)), F.split("text", pattern, -1), "term"), bare)
    none = F.expr(f"CAST(array() AS {SPANS})")
    named = F.when(F.size("terms") > 0, placed).otherwise(none)
    spans = F.concat(F.coalesce(F.transform("found", bare), none), named)
    joined = texts.withColumn("key", F.xxhash64("text")).join(marks, "key", "left")
    return joined.select("doc_id", "text", spans.alias("spans"))


def sanitised(found: DataFrame) -> DataFrame:
    """``found (doc_id, text, spans)`` with each span of ``text`` generalised to its kind, like ``[email]``.

    Where spans overlap, the one that starts first stands for both.
    """
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def add(s: Column, x: Column) -> Column:
        kept = F.substring("text", s["at"] + 1, F.greatest(x["start"] - s["at"], F.lit(0)))
        mark = F.when(x["start"] >= s["at"], F.concat(F.lit("["), x["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.concat(s["done"], kept, mark).alias("done"))

    ordered = F.array_sort("spans", lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(b["end"] - a["end"]))
    rest = lambda s: F.concat(s["done"], F.substring("text", s["at"] + 1, F.length("text")))
    return found.withColumn("text", F.aggregate(ordered, state, add, rest))
