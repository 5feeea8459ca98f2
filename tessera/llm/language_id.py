"""Which language a text is in, by character models with interpolated Kneser-Ney smoothing.

A text is read as words of symbols: a-z, 37 classes for all other letters, and a
word's end.  A language's model gives the probability of every symbol after the
``ORDER - 1`` before it in its word.  Seen sequences of each length lie in a sorted
array of their hashes, 6 bits a symbol, with their probabilities beside them, so
a language has 2**24 sequences at most, however much text it is learnt from.  The
language whose model needs the fewest bits a symbol is the text's.

One learning text in ``ASIDE`` is put aside at first.  Models of the others show, over
all those put aside, how confident an answer may be, and how many bits a symbol
are too many for any text of the language.  The final models count every learning text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import saved, slices, texts_of

ORDER, BITS = 4, 6
CLASSES = 37
PIECE = 4_000_000
ASIDE = 16
MODEL_BYTES = 300_000_000
UNKNOWN = "und"


@cache
def _symbols() -> np.ndarray:
    """The symbol of every code point: 1 to 63 for letters, 0 for all else, which ends words."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(len(table)):
        if chr(code).isalpha():
            low = ord(chr(code).lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low % CLASSES
    return table


def sequences(text: str) -> np.ndarray:
    """The hash of every symbol of the text's words and ends of words, with the ``ORDER - 1`` symbols before it in the word."""
    found = _symbols()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.uint32)
    found = found[np.concatenate([[True], (found[1:] > 0) | (found[:-1] > 0)])]
    if len(found) < 2:
        return found[:0]
    own, before = found[1:], found[:-1]
    for back in range(1, ORDER):
        own = own | (before << np.uint32(BITS * back))
        before = np.where(before > 0, np.concatenate([[0], before[:-1]]), 0).astype(np.uint32)
    return own


def _merged(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([a[1], b[1]]), len(keys)).astype(np.int64)


def counted(texts: DataFrame) -> DataFrame:
    """``(lang, sequence, n)`` over all ``texts (lang, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for batch in batches:
            for part in slices(batch, most=PIECE):
                by_lang = {}
                for lang, text in zip(part.column("lang").to_pylist(), texts_of(part.column("text"))):
                    by_lang.setdefault(lang, []).append(text)
                for lang, own in by_lang.items():
                    new = np.unique(sequences("\n".join(own)), return_counts=True)
                    held[lang] = _merged(held[lang], new) if lang in held else new
        for lang, (keys, n) in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys, pa.int64()), pa.array(n, pa.int64())], ["lang", "sequence", "n"])

    return texts.mapInArrow(run, "lang string, sequence bigint, n bigint").groupBy("lang", "sequence").agg(F.sum("n").alias("n"))


@dataclass
class Level:
    """Sorted sequences of one length with their log probabilities, and what is left for unseen symbols after each context."""

    keys: np.ndarray
    chance: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray


def _found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in the sorted ``table``, and whether they are there."""
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


def smoothed(keys: np.ndarray, counts: np.ndarray) -> list[Level]:
    """The model of one language, from single symbols up, for its sorted sequences and their counts.

    Shorter sequences are counted by how many different symbols come before them.
    """
    found = [(keys, counts)]
    for length in range(ORDER - 1, 0, -1):
        found.append(np.unique(found[-1][0] & np.uint32(2 ** (BITS * length) - 1), return_counts=True))
    levels, below = [], None
    for keys, n in reversed(found):
        once, twice = (np.count_nonzero(n == k) for k in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts, first, kinds = np.unique(keys >> np.uint32(BITS), return_index=True, return_counts=True)
        total = np.add.reduceat(n, first)
        rest = discount * kinds / total
        lower = 2.0**-BITS if below is None else np.exp(below.chance)[_found(below.keys, keys & np.uint32(2 ** (BITS * len(levels)) - 1))[0]]
        chance = (n - discount) / np.repeat(total, kinds) + np.repeat(rest, kinds) * lower
        below = Level(keys, np.log(chance), contexts, np.log(rest))
        levels.append(below)
    return levels


def chances(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """The log probability of each sequence's last symbol after the others."""
    result, open_ = np.zeros(len(keys)), np.arange(len(keys))
    for length in range(len(levels), 0, -1):
        level, own = levels[length - 1], keys[open_] & np.uint32(2 ** (BITS * length) - 1)
        place, seen = _found(level.keys, own)
        result[open_[seen]] += level.chance[place[seen]]
        open_, own = open_[~seen], own[~seen]
        place, seen = _found(level.contexts, own >> np.uint32(BITS))
        result[open_[seen]] += level.rest[place[seen]]
    result[open_] -= BITS * np.log(2)
    return result


def _costs(models: list[list[Level]], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The number of symbols of each text, and the bits that they need together in each model."""
    length, bits = np.zeros(len(texts), np.int64), np.zeros((len(texts), len(models)))
    pieces = [(i, t[start : start + PIECE]) for i, t in enumerate(texts) for start in range(0, len(t), PIECE)]
    owners, keys = [i for i, _ in pieces], [sequences(t) for _, t in pieces]
    sizes = np.array([len(k) for k in keys])
    keys = np.concatenate([*keys, np.zeros(0, np.uint32)])
    if len(keys):
        # Each sequence that occurs is looked up once.
        place = np.zeros(2 ** (ORDER * BITS), np.int32)
        place[keys] = 1
        some = np.flatnonzero(place).astype(np.uint32)
        place[some] = np.arange(len(some))
        place, owner = place[keys], np.repeat(owners, sizes)
        length = np.bincount(owner, minlength=len(texts))
        for j, levels in enumerate(models):
            bits[:, j] = np.bincount(owner, (-chances(levels, some) / np.log(2))[place], len(texts))
    return length, bits


def _with_bits(texts: DataFrame, models: list[list[Level]]) -> DataFrame:
    """``texts (row, text, letters, bits)`` with ``letters`` counted and, added to ``bits``, those that each model needs for a symbol."""
    held = texts.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=PIECE):
                length, cost = _costs(held.value, texts_of(part.column("text")))
                cost = cost / np.maximum(length, 1)[:, None]
                bits = [old + new for old, new in zip(part.column("bits").to_pylist(), cost.tolist())]
                columns = [part.column("row"), part.column("text"), pa.array(length, pa.int64()), pa.array(bits, pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "text", "letters", "bits"])

    return texts.mapInArrow(run, texts.schema)


@dataclass
class Identifier:
    """Learnt languages with their models, and how to read their figures.

    ``sharpness`` turns a difference in bits a symbol into confidence.  ``usual``,
    ``spread`` and ``limit`` tell how many bits texts of a language need.
    """

    languages: list[str]
    models: list[list[Level]]
    sharpness: float = 10.0
    usual: tuple[float, ...] = ()
    spread: tuple[float, ...] = ()
    limit: float = np.inf

    def blocks(self) -> Iterator[list[list[Level]]]:
        """The models in runs of bounded size, each small enough to broadcast."""
        own, size = [], 0
        for levels in self.models:
            more = sum(a.nbytes for level in levels for a in vars(level).values())
            if own and size + more > MODEL_BYTES:
                yield own
                own, size = [], 0
            own, size = [*own, levels], size + more
        yield own


def _scored(identifier: Identifier, docs: DataFrame) -> DataFrame:
    """``(row, text, letters, bits)``: each of the ``docs`` with its figures; between blocks of models these are written out."""
    found = docs.select(F.struct("*").alias("row"), "text", F.lit(0).cast("bigint").alias("letters"), F.expr("CAST(array() AS array<double>)").alias("bits"))
    for i, block in enumerate(identifier.blocks()):
        found = _with_bits(saved(found, "language-bits") if i else found, block)
    return found


def _models(counts: DataFrame) -> dict[str, list[Level]]:
    """The model of every language in ``counts (lang, sequence, n)``."""

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("sequence")
        levels = smoothed(rows["sequence"].to_numpy().astype(np.uint32), rows["n"].to_numpy())
        parts = [[np.asarray(a, np.float32 if a.dtype.kind == "f" else np.uint32).tobytes() for a in vars(level).values()] for level in levels]
        return pa.table({"lang": [rows["lang"][0].as_py()], "parts": pa.array([parts], pa.list_(pa.list_(pa.binary())))})

    models = {}
    for r in counts.groupBy("lang").applyInArrow(build, "lang string, parts array<array<binary>>").collect():
        models[r["lang"]] = [Level(*(np.frombuffer(part, t) for part, t in zip(parts, (np.uint32, np.float32) * 2))) for parts in r["parts"]]
    return models


def learn(texts: DataFrame) -> Identifier:
    """The languages of ``texts (lang, text)``; rows without a language or a text are left out."""
    texts = texts.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    aside = F.pmod(F.xxhash64("text"), F.lit(ASIDE)) == 0
    counts, more = (saved(counted(texts.where(some)), "letter-sequences") for some in (~aside, aside))
    models = _models(counts)
    known = sorted(models)
    tested = calibrated(Identifier(known, [models[lang] for lang in known]), texts.where(aside)) if known else Identifier([], [])
    models = _models(counts.unionByName(more).groupBy("lang", "sequence").agg(F.sum("n").alias("n")))
    names = sorted(models)
    if not tested.usual:
        return Identifier(names, [models[lang] for lang in names])
    # A language whose texts were all put aside has the figures of the others.
    figures = {lang: own for lang, *own in zip(known, tested.usual, tested.spread)}
    others = [float(np.mean(v)) for v in (tested.usual, tested.spread)]
    usual, spread = zip(*(figures.get(lang, others) for lang in names))
    return Identifier(names, [models[lang] for lang in names], tested.sharpness, usual, spread, tested.limit)


def calibrated(identifier: Identifier, texts: DataFrame) -> Identifier:
    """``identifier`` with its confidence and limits taken from all ``texts (lang, text)`` of its languages."""
    names = identifier.languages
    rows = _scored(identifier, texts.where(F.col("lang").isin(names))).where("letters > 0")
    own = F.array_position(F.array(*map(F.lit, names)), F.col("row.lang")).cast("int") - 1
    rows = saved(rows.select(own.alias("own"), "letters", "bits", F.get("bits", own).alias("needed")), "language-figures")
    # The mean loss of each sharpness; the least bits are taken out first, so that no power overflows.
    least = F.array_min("bits")
    loss = lambda a: F.avg(F.log(F.aggregate("bits", F.lit(0.0), lambda n, b: n + F.exp(-a * (b - least)))) + a * (F.col("needed") - least))
    tried = [0.5 * 1.5**k for k in range(16)]
    square = lambda mean: F.sum(F.col("letters") * (F.col("needed") - mean) ** 2)
    n, mean, *losses = rows.agg(F.count("*"), F.avg("needed"), *map(loss, tried)).first()
    if not n:
        return identifier
    sharpness = tried[int(np.argmin(losses))]
    usual = [mean] * len(names)
    for r in rows.groupBy("own").agg((F.sum(F.col("letters") * F.col("needed")) / F.sum("letters")).alias("usual")).collect():
        usual[r["own"]] = r["usual"]
    values = lambda v: F.get(F.array(*map(F.lit, v)), F.col("own"))
    spread = [math.sqrt(rows.agg(square(F.lit(mean))).first()[0] / n) + 1e-9] * len(names)
    for r in rows.groupBy("own").agg((square(values(usual)) / F.count("*")).alias("square")).collect():
        spread[r["own"]] = math.sqrt(r["square"]) + 1e-9
    excess = (F.col("needed") - values(usual)) * F.sqrt("letters") / values(spread)
    limit = rows.agg(F.percentile_approx(excess, 0.999, 1_000_000)).first()[0]
    return Identifier(names, identifier.models, sharpness, tuple(usual), tuple(spread), 2 * limit)


def identified(docs: DataFrame, identifier: Identifier) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``known``; columns of these names are replaced.

    ``lang_pred`` is the learnt language that fits best, ties to the first by name,
    or ``und`` for a missing text, one without letters, or if nothing was learnt.
    ``score`` is the confidence, from 0 to 1.  ``known`` is false for ``und``
    and for texts that fit no language well enough.
    """
    docs = docs.drop("lang_pred", "score", "known")
    if not identifier.languages:
        return docs.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("known"))
    values = lambda v: F.array(*map(F.lit, v))
    found = _scored(identifier, docs)
    least = F.array_min("bits")
    best = F.array_position("bits", least).cast("int") - 1
    sure = 1 / F.aggregate("bits", F.lit(0.0), lambda n, b: n + F.exp(-identifier.sharpness * (b - least)))
    some, fits = F.col("letters") > 0, F.lit(True)
    if identifier.usual:
        fits = (least - F.get(values(identifier.usual), best)) * F.sqrt("letters") <= identifier.limit * F.get(values(identifier.spread), best)
    return found.select(
        *(F.col("row")[c].alias(c) for c in docs.columns),
        F.when(some, F.get(values(identifier.languages), best)).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(some, sure).otherwise(0.0).alias("score"),
        (some & (sure >= 0.5) & fits).alias("known"),
    )
