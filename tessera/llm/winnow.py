"""Document fingerprints by winnowing, in DataFrame expressions only.

A text is a sequence of words.  Every run of ``GRAM`` words is hashed, and from
every ``WINDOW`` hashes in a row the smallest is kept, the rightmost one among
equals, with its position.  Two texts that share ``GRAM + WINDOW - 1`` words in
a row therefore always share a hash, and the position says where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM, WINDOW = 5, 16
_LAST = 2**32 - 1


def _shifted(values: str, by: int) -> Column:
    return F.slice(values, by + 1, F.size(values))


def with_fingerprint(docs: DataFrame, text: str = "text", column: str = "marks", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as ``array<bigint>``: 31 bits of hash above 32 bits of position.

    The position is stored counting down, so that the smallest number of a
    window is its smallest hash and, among equal ones, the rightmost.  White
    space parts words, and an ideograph starts one.  A text with fewer words
    than a run has one hash; a missing text counts as empty.
    """
    words = F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+|(?=\p{IsIdeographic})")
    steps = [("_words", F.transform(words, lambda w: F.xxhash64(w))), ("_grams", F.col("_words"))]
    for i in range(1, gram):  # a word past the end counts as missing
        steps.append(("_grams", F.zip_with("_grams", _shifted("_words", i), lambda a, b: F.xxhash64(a, b))))
    steps.append(("_grams", F.slice("_grams", 1, F.greatest(F.size("_words") - gram + 1, F.lit(1)))))
    steps.append(("_least", F.transform("_grams", lambda g, i: F.shiftleft(g.bitwiseAND(F.lit(2**31 - 1)), 32) + F.lit(_LAST) - i)))
    width = 1
    while width < window:  # minima of runs twice as long, up to the window's length
        step = min(width, window - width)
        steps.append(("_least", F.zip_with("_least", _shifted("_least", step), lambda a, b: F.least(a, b))))
        width += step
    steps.append(("_least", F.slice("_least", 1, F.greatest(F.size("_grams") - window + 1, F.lit(1)))))
    steps.append((column, F.filter("_least", lambda m, i: (i == 0) | (m != F.get("_least", i - 1)))))
    for name, value in steps:
        docs = docs.withColumn(name, value)
    return docs.drop("_words", "_grams", "_least")


def hashes(marks) -> Column:
    return F.array_distinct(F.transform(marks, lambda m: F.shiftright(m, 32)))


def as_text(marks) -> Column:
    """A fingerprint as ``hash@word`` parts, comma-joined in order of position."""
    part = lambda m: F.concat(F.lower(F.hex(F.shiftright(m, 32))), F.lit("@"), (F.lit(_LAST) - m.bitwiseAND(F.lit(_LAST))).cast("string"))
    return F.array_join(F.transform(marks, part), ",")


def likeness(a, b) -> Column:
    """Shared hashes of two fingerprints as a share of all their hashes, 0 to 1."""
    return F.size(F.array_intersect(hashes(a), hashes(b))) / F.size(F.array_union(hashes(a), hashes(b)))


def with_next(docs: DataFrame, columns: list[str], buckets: int | None = None) -> DataFrame:
    """``docs`` with ``next``, a struct of the ``columns`` of the row with the next higher ``doc_id``; the last row gets the first's.

    Rows are dealt into ranges of ``doc_id``.  The first row of each range also
    visits the range before it, so every row finds its successor in its own.
    """
    buckets = buckets or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = ", ".join(str(k / buckets) for k in range(1, buckets))
    bounds = docs.selectExpr(f"percentile_approx(doc_id, array({shares}))").first()[0] if buckets > 1 else None
    literal = F.array(*map(F.lit, sorted(set(bounds or []))))
    bucket = F.size(F.filter(literal, lambda b: b < F.col("doc_id"))) if bounds else F.lit(0)
    firsts = sorted((r["first"], r["bucket"]) for r in docs.groupBy(bucket.alias("bucket")).agg(F.min("doc_id").alias("first")).collect() if r["first"] is not None)
    before = {first: firsts[i - 1][1] for i, (first, _) in enumerate(firsts)}
    home = F.struct(bucket.alias("bucket"), F.lit(False).alias("guest"))
    places = F.array(home)
    if before:
        visited = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("doc_id"))
        places = F.when(visited.isNotNull(), F.array(home, F.struct(visited.alias("bucket"), F.lit(True).alias("guest")))).otherwise(places)
    order = Window.partitionBy("_place.bucket").orderBy("_place.guest", "doc_id")
    dealt = docs.withColumn("_place", F.explode(places))
    return dealt.withColumn("next", F.lead(F.struct(*columns)).over(order)).where(~F.col("_place.guest")).drop("_place")


def compared(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprints of every text and of an edited copy, to show how well they hold.

    In the edited copy, the text's second half gives way to the start of the
    next document.  Returns ``doc_id``, ``text``, ``marks``, ``edited``,
    ``edited_marks``, ``near_edited`` and ``near_next``.  Expects distinct,
    numeric ``doc_id``; a missing text counts as empty.
    """
    own = with_fingerprint(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), gram=gram, window=window)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next.text", F.lit(1), half))
    paired = with_next(own, ["text", "marks"]).select("doc_id", "text", "marks", edited.alias("edited"), likeness("marks", "next.marks").alias("near_next"))
    both = with_fingerprint(paired, "edited", "edited_marks", gram, window)
    return both.withColumn("near_edited", likeness("marks", "edited_marks"))
