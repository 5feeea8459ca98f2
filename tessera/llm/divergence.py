"""How far the word use of each source departs from that of other sources and of its language.

The documents are read twice.  The first pass counts in how many documents each
term occurs and keeps the terms of at least ``least_docs`` documents of their
language.  Those are dealt into shards, and each shard gets a minimal perfect
hash: a function that numbers its terms from 0 without gaps.  The second pass has
the shards broadcast, so that a term's count is a slot of a dense array for each
group of language and source.  A hash gives strangers a number too, so every term
is compared with the one stored under its number.

Both passes count inside their tasks before anything is shuffled.  If the shards
exceed ``BLOCK_BYTES``, they are broadcast in blocks, with a pass for each.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.shared import saved, slices

SHARD_TERMS = 50_000
BLOCK_BYTES = 64_000_000
HELD_TERMS = 300_000
HELD_SLOTS = 8_000_000
WIDTH, TILE = 4_096, 400
SMOOTHING, UNIT = 5, 1_000_000_000

# A-Z become a-z; every other ASCII byte that isn't a letter parts terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_FOLD).split()


class PerfectHash:
    """Numbers ``size`` known 64-bit keys from 0 without gaps.

    Each level is a field of bits twice as long as its keys are many.  Keys that
    have a place to themselves set its bit, and the others go on to the next
    level.  A key's number is the count of bits set before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.size, self.levels, before = len(keys), [], 0
        while len(keys):
            length = 64 * -(-2 * len(keys) // 64)
            place = self._places(keys, len(self.levels), length)
            taken = np.bincount(place, minlength=length)
            words = np.packbits(taken == 1, bitorder="little").view("<u8")
            ranks = before + np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((words, ranks[:-1]))
            keys, before = keys[taken[place] > 1], int(ranks[-1])

    @staticmethod
    def _places(keys: np.ndarray, level: int, length: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(length)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that isn't known gets any number or -1."""
        found = np.full(len(keys), -1, np.int64)
        for level, (words, ranks) in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            place = self._places(keys[open_], level, 64 * len(words))
            word, bit = words[place >> 6], (place & 63).astype(np.uint64)
            own = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[own]] = (ranks[place >> 6] + below)[own]
        return found


class Shard:
    """Terms that a perfect hash numbers, in the order of their numbers."""

    def __init__(self, known: list[bytes]):
        self.seed = 0
        while len(np.unique(keys := self._keys(known))) < len(known):
            self.seed += 1
        self.hash = PerfectHash(keys)
        self.terms = pa.array(known, pa.large_binary()).take(pa.array(np.argsort(self.hash.numbers(keys))))

    def _keys(self, some: list[bytes]) -> np.ndarray:
        return np.fromiter((xxhash.xxh3_64_intdigest(t, self.seed) for t in some), np.uint64, len(some))

    def numbers(self, some: list[bytes]) -> np.ndarray:
        """The number of each term, -1 for one that isn't in the shard."""
        found = self.hash.numbers(self._keys(some))
        same = pc.equal(self.terms.take(pa.array(np.maximum(found, 0))), pa.array(some, pa.large_binary()))
        return np.where(same.to_numpy(zero_copy_only=False), found, -1)


def _shard_of(term: bytes, shards: int) -> int:
    return xxhash.xxh3_64_intdigest(term, 7) % shards


def _groups_of(batch: pa.RecordBatch) -> Iterator[tuple[str, str, bytes]]:
    texts = batch.column("text").cast(pa.binary()).to_pylist()
    return zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts)


def frequent_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """``(lang, term binary)`` of the terms that at least ``least_docs`` documents of the language have."""

    def rows(held: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts)), pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["lang", "term", "n"]
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(Counter)
        for batch in batches:
            for part in slices(batch):
                for lang, _, text in _groups_of(part):
                    held[lang].update(set(terms(text)))
                if sum(map(len, held.values())) > HELD_TERMS:
                    yield from rows(held)
                    held.clear()
        yield from rows(held)

    counts = docs.mapInArrow(run, "lang string, term binary, n bigint")
    return counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_docs).select("lang", "term")


def numbered_terms(kept: DataFrame, shard_terms: int) -> DataFrame:
    """``(lang, shard, first, terms array<binary>)``: the terms ``(lang, term)`` of each shard in the order of their numbers.

    ``first`` is the slot of a shard's first term; each language's slots start from 0.
    """
    sizes = kept.groupBy("lang").agg(F.ceil(F.count("*") / shard_terms).alias("shards"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [_shard_of(t, n) for t, n in zip(batch.column("term").to_pylist(), batch.column("shards").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(own, pa.int64()), batch.column("term")], ["lang", "shard", "term"])

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        known = Shard(sorted(rows["term"])).terms.to_pylist()
        return pd.DataFrame({"lang": rows["lang"].iloc[:1], "shard": rows["shard"].iloc[:1], "terms": [known]})

    dealt = kept.join(sizes, "lang").mapInArrow(deal, "lang string, shard bigint, term binary")
    built = dealt.groupBy("lang", "shard").applyInPandas(build, "lang string, shard bigint, terms array<binary>")
    before = Window.partitionBy("lang").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return built.withColumn("first", F.coalesce(F.sum(F.size("terms")).over(before), F.lit(0)))


def _count_slots(docs: DataFrame, shards: list, counts: dict[str, int]) -> DataFrame:
    """``(lang, source, slot, n)``: partial counts of the terms of ``shards (lang, shard, first, terms)``.

    ``counts`` has the number of shards of every language.
    """
    tables = defaultdict(dict)
    for r in shards:
        tables[r["lang"]][r["shard"]] = r["first"], Shard([bytes(t) for t in r["terms"]])
    held_tables = docs.sparkSession.sparkContext.broadcast(dict(tables))

    def rows(slots: dict[tuple, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lang, source, shard), n in slots.items():
            used = np.flatnonzero(n)
            first = held_tables.value[lang][shard][0]
            columns = [pa.array([v] * len(used), pa.string()) for v in (lang, source)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(first + used), pa.array(n[used])], ["lang", "source", "slot", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, size = {}, 0
        for batch in batches:
            for part in slices(batch):
                groups = defaultdict(Counter)
                for lang, source, text in _groups_of(part):
                    if lang in held_tables.value:
                        groups[lang, source].update(terms(text))
                for (lang, source), found in groups.items():
                    for shard, (_, table) in held_tables.value[lang].items():
                        some = list(found) if counts[lang] == 1 else [t for t in found if _shard_of(t, counts[lang]) == shard]
                        number = table.numbers(some)
                        if (lang, source, shard) not in slots:
                            slots[lang, source, shard] = np.zeros(len(table.terms), np.int64)
                            size += len(table.terms)
                        known = number >= 0
                        slots[lang, source, shard][number[known]] += np.fromiter((found[t] for t in some), np.int64, len(some))[known]
                    if size > HELD_SLOTS:
                        yield from rows(slots)
                        slots, size = {}, 0
        yield from rows(slots)

    return docs.mapInArrow(run, "lang string, source string, slot bigint, n bigint")


def counted_slots(docs: DataFrame, numbered: DataFrame, block_bytes: int) -> DataFrame:
    """``(lang, source, slot, n)``: how often each group of ``docs`` has each term, where it has it."""
    size = F.aggregate("terms", F.lit(0).cast("bigint"), lambda n, t: n + F.length(t) + 16)
    sizes = numbered.select("lang", "shard", size.alias("size")).orderBy("lang", "shard").collect()
    blocks, counts = defaultdict(list), Counter(r["lang"] for r in sizes)
    for r, end in zip(sizes, accumulate(r["size"] for r in sizes)):
        blocks[end // block_bytes].append((r["lang"], r["shard"]))
    parts = [docs.sparkSession.createDataFrame([], "lang string, source string, slot bigint, n bigint")]
    for own in blocks.values():
        names = docs.sparkSession.createDataFrame(own, "lang string, shard bigint")
        part = _count_slots(docs, numbered.join(F.broadcast(names), ["lang", "shard"]).collect(), counts).groupBy("lang", "source", "slot").agg(F.sum("n").alias("n"))
        parts.append(saved(part, "term-counts"))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _share(n: Column | int, total: str) -> Column:
    """1 + the smoothed share of ``n`` in billionths, rounded down."""
    n = n if isinstance(n, Column) else F.lit(n)
    up = (n + SMOOTHING).cast("decimal(20, 0)") * F.lit(UNIT).cast("decimal(10, 0)")
    return F.call_function("div", up, F.col(total).cast("decimal(20, 0)")) + 1


def _between_sources(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: summed differences of the shares of every two sources of a language.

    The slots are cut into strips and many sources into tiles, so that a task
    compares a bounded part of two tiles.
    """

    result = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])

    def tiles(df: DataFrame) -> DataFrame:
        own = F.pmod(F.xxhash64("source"), F.col("tiles"))
        every = F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)
        pairs = F.array_distinct(F.concat(F.transform(every, lambda t: F.struct(own.alias("i"), t.alias("j"))), F.transform(every, lambda t: F.struct(t.alias("i"), own.alias("j")))))
        return df.withColumn("tile", own).withColumn("pair", F.explode(pairs)).select("lang", "strip", "pair", "tile", "source", "slot", "p", "width")

    def compare(rows: pa.Table) -> pa.Table:
        lang, pair = rows["lang"][0].as_py(), rows["pair"][0].as_py()
        heads, cells = rows.filter(pc.less(rows["slot"], 0)), rows.filter(pc.greater_equal(rows["slot"], 0))
        names = heads["source"].combine_chunks()
        table = np.repeat(heads["p"].to_numpy()[:, None], heads["width"][0].as_py(), axis=1)
        table[pc.index_in(cells["source"], names).to_numpy(), cells["slot"].to_numpy() % WIDTH] = cells["p"].to_numpy()
        left, right = (np.flatnonzero(heads["tile"].to_numpy() == pair[end]) for end in ("i", "j"))
        found = []
        for i in left:
            others = right[right != i]
            value = np.abs(table[others] - table[i]).sum(axis=1)
            found.append(pa.table({"lang": [lang] * len(others), "source": [names[i].as_py()] * len(others), "item": names.take(pa.array(others)), "value": value}, schema=result))
        return pa.concat_tables(found) if found else result.empty_table()

    strips = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.ceil(F.col("terms") / WIDTH) - 1, F.lit(0)))
    heads = groups.withColumn("strip", F.explode(strips)).withColumn("slot", F.lit(-1).cast("bigint")).withColumn("p", F.when(F.col("terms") > 0, _share(0, "total")).otherwise(0))
    heads = heads.withColumn("width", F.least(F.lit(WIDTH), F.col("terms") - F.col("strip") * WIDTH))
    cells = counts.withColumn("strip", F.floor(F.col("slot") / WIDTH)).withColumn("width", F.lit(None).cast("bigint"))
    parts = tiles(heads).unionByName(tiles(cells)).groupBy("lang", "strip", "pair").applyInArrow(compare, "lang string, source string, item string, value bigint")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame, least_docs: int = 30, top_terms: int = 50, shard_terms: int = SHARD_TERMS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets the sources of ``docs (lang, source, text)`` apart.

    A group is a language and a source; missing ones and missing texts count as
    empty.  A group's share of a term is smoothed and counted in billionths.
    ``pair`` rows compare a group with every other source of its language:
    ``value`` is the sum of the differences of all shares, 0 if the language has
    no frequent term.  ``term`` rows name up to ``top_terms`` terms that the group
    uses more than its language, by the difference.  Groups without any term
    take part; without documents there are no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    numbered = saved(numbered_terms(saved(frequent_terms(docs, least_docs), "frequent-terms"), shard_terms), "numbered-terms")
    counts = counted_slots(docs, numbered, block_bytes)

    sizes = numbered.groupBy("lang").agg(F.sum(F.size("terms")).alias("terms"))
    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["n", "terms"])
    tiles = groups.groupBy("lang").agg(F.ceil(F.count("*") / TILE).alias("tiles"), F.sum("n").alias("lang_n"))
    groups = groups.join(tiles, "lang").withColumn("total", F.col("n") + SMOOTHING * F.col("terms")).withColumn("lang_total", F.col("lang_n") + SMOOTHING * F.col("terms"))
    groups = saved(groups.drop("n", "lang_n"), "source-totals")
    counts = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), "total"))

    whole = counts.groupBy("lang", "slot").agg(F.sum("n").alias("lang_n"))
    more = counts.join(whole, ["lang", "slot"]).withColumn("value", F.col("p") - _share(F.col("lang_n"), "lang_total")).where("value > 0")
    names = numbered.select("lang", "first", F.posexplode("terms").alias("at", "term")).select("lang", (F.col("first") + F.col("at")).alias("slot"), F.col("term").cast("string").alias("item"))
    more = more.join(names, ["lang", "slot"]).select("lang", "source", "item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(_between_sources(counts, groups), "pair").unionByName(ranked(more, "term").where(F.col("rank") <= top_terms))
