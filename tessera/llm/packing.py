"""Packing tokenised documents into as few training sequences as possible.

Documents longer than a sequence are cut into full sequences and one shorter
first piece.  What remains is a bin-packing problem in which only the number of
pieces of each length matters, so the plan is made from one count per length,
however many documents there are.

The plan first applies Martello and Toth's dominance reduction: for the longest
piece left, it fixes a set of pieces that no other way of filling its sequence
can beat.  What the reduction can't settle is placed best fit, longest first.
The plan says which pieces, by their rank among those of equal length, go where;
Spark ranks the pieces and looks their places up.
"""

from __future__ import annotations

import base64
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.shared import saved, slices, texts_of

CAPACITY, END = 1_024, 2
CACHED_WORDS = 1_000_000
BROADCAST_RANKS = 1_000_000
LONG_BLANK = 100_000

#: How byte-level tokenizers of this kind part a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Vocabulary:
    """A byte-level tokenizer: the id of each byte string, lower ids merging first, and of special tokens."""

    ranks: dict[bytes, int]
    special: dict[str, int]

    @classmethod
    def read(cls, path: str, special: dict[str, int]) -> Vocabulary:
        """From a file with a base64 byte string and its id on each line."""
        with open(path, "rb") as file:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}, special)


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers, with the ids of words that recur kept.

    A byte-level tokenizer starts a new token at a space before a word, so a
    text is encoded word by word, each with the space before it.  Texts with a
    space before other white space or at the end, or with special tokens, are
    encoded whole.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens=vocabulary.special)
        self.whole = re.compile("|".join([r" (?:\s|\Z)", "\0", *map(re.escape, vocabulary.special)])).search
        # The white space of Unicode, as the pattern understands it.
        blank = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
        self.long_blank = re.compile(f"{blank}{{{LONG_BLANK},}}").search
        self.kept: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        """The ids of ``text``.

        The pattern that parts a text fails on very long white space.  All of it but
        its last character is one part, unless the text ends there, so it is merged on its own.
        """
        found = []
        while len(text) > LONG_BLANK and (blank := self.long_blank(text)):
            end = blank.end() - (blank.end() < len(text))
            found += [self._ids(text[: blank.start()]), array("I", self.encoding._encode_single_piece(text[blank.start() : end])).tobytes()]
            text = text[end:]
        return b"".join([*found, self._ids(text)])

    def _ids(self, text: str) -> bytes:
        if self.whole(text):
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        words = text.replace(" ", "\0 ").split("\0")
        try:
            return b"".join([self.kept[w] for w in words])
        except KeyError:
            if len(self.kept) > CACHED_WORDS:
                self.kept.clear()
            encode = self.encoding.encode_ordinary
            for w in words:
                if w not in self.kept:
                    self.kept[w] = array("I", encode(w)).tobytes()
            return b"".join([self.kept[w] for w in words])


def pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """``(doc_id, piece, start, length, ids, part, nth)``: the token pieces of every row of ``docs (doc_id, text)``.

    ``ids`` holds little-endian 32-bit token ids; every document ends with the id ``end``, so an empty or missing
    text is one piece of one token.  ``part`` and ``nth`` number the pieces of
    equal length within a task.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["doc_id", "piece", "start", "length", "ids", "part", "nth"]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = Encoder(vocabulary.value), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in (s for b in batches for s in slices(b, most=4_000_000)):
            rows, columns = [], [[] for _ in kinds]
            for row, text in enumerate(texts_of(batch.column("text"))):
                ids = encode(text) + end.to_bytes(4, "little")
                stop, start, piece = len(ids) // 4, 0, 0
                while start < stop:
                    length = (stop - start) % capacity or capacity
                    values = piece, start, length, ids[4 * start : 4 * (start + length)], part, seen[length]
                    for column, value in zip(columns, values):
                        column.append(value)
                    rows.append(row)
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids binary, part int, nth bigint"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


@dataclass
class Group:
    """``count`` sequences that hold the same lengths and have ``room`` left."""

    count: int
    room: int
    lengths: list[int] = field(default_factory=list)


def reduce_by_dominance(counts: list[int], capacity: int) -> list[Group]:
    """Fixes sets of pieces that dominate every other filling of their sequence, and takes them out of ``counts``.

    ``counts[n]`` is the number of pieces of length ``n``.  For the longest piece
    ``j``, with ``i`` the longest other piece that fits beside it: ``j`` alone
    dominates if nothing fits; ``{j, i}`` dominates if it fills the sequence, if
    no two others fit beside ``j``, or if at most two others fit and no such two
    are longer together than ``i``.  Taking pieces away never ends such a
    dominance, so all pairs of ``j`` and ``i`` are fixed at once and the number of
    groups depends on the distinct lengths only.
    """
    fixed = []

    def fix(lengths: list[int], times: int) -> None:
        fixed.append(Group(times, capacity - sum(lengths), lengths))
        for n in lengths:
            counts[n] -= times

    for j in range(capacity, 0, -1):
        while counts[j]:
            counts[j] -= 1  # one is in the sequence; the others can join it
            have = [n for n in range(1, capacity - j + 1) if counts[n]]
            counts[j] += 1
            if not have:
                fix([j], counts[j])
                continue
            i, room = have[-1], capacity - j
            least = [n for n in have[:3] for _ in range(min(3, counts[n] - (n == j)))][:3]
            wins = i == room or len(least) < 2 or least[0] + least[1] > room
            if not wins and (len(least) < 3 or sum(least) > room):
                wins = i >= best_two(counts, have, room, j)
            if not wins:
                break
            fix([j, i], counts[j] // 2 if i == j else min(counts[j], counts[i]))
    return fixed


def best_two(counts: list[int], have: list[int], room: int, taken: int) -> int:
    """The largest sum up to ``room`` of two pieces, ``taken`` having one piece fewer."""
    best = 0
    for a in have:
        k = bisect_right(have, room - a) - 1
        if k >= 0 and have[k] == a and counts[a] - (a == taken) < 2:
            k -= 1
        if k >= 0:
            best = max(best, a + have[k])
    return best


def best_fit(counts: list[int], capacity: int) -> list[Group]:
    """Places the pieces of ``counts``, longest first, each in the fullest sequence with room for it."""
    groups: list[Group] = []
    for n in range(capacity, 0, -1):
        left = counts[n]
        while left:
            group = min((g for g in groups if g.room >= n), key=lambda g: g.room, default=None)
            if group is None:
                each = capacity // n
                group = Group(-(-left // each), capacity)
                groups.append(group)
            each = min(group.room // n, left)
            times = min(group.count, left // each)
            if times < group.count:
                groups.append(Group(group.count - times, group.room, list(group.lengths)))
            group.count, group.room, group.lengths = times, group.room - each * n, group.lengths + [n] * each
            left -= each * times
        counts[n] = 0
    return [g for g in groups if g.lengths]


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length: ``(length, first rank, end rank, first sequence, offset)``."""
    left = [counts.get(n, 0) for n in range(capacity + 1)]
    places, sequence, rank = [], 0, [0] * (capacity + 1)
    for group in reduce_by_dominance(left, capacity) + best_fit(left, capacity):
        offset = 0
        for n in group.lengths:
            places.append((n, rank[n], rank[n] + group.count, sequence, offset))
            rank[n] += group.count
            offset += n
        sequence += group.count
    return places


def packed(docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """``(doc_id, piece, start, length, ids, sequence_id, offset)`` for every piece of every row of ``docs``.

    Sequences are filled from offset 0 without gaps.  Without documents there are no rows.
    """
    spark: SparkSession = docs.sparkSession
    cut = saved(pieces(docs, vocabulary, capacity, end), "token-pieces")
    by_part = cut.groupBy("length", "part").count()
    totals = by_part.groupBy("length").agg(F.sum("count").alias("n"), F.count("*").alias("parts")).collect()
    counts = {r["length"]: r["n"] for r in totals}
    places = spark.createDataFrame(
        plan(counts, capacity), "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, offset bigint"
    )
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    if sum(r["parts"] for r in totals) <= BROADCAST_RANKS:
        ranks = F.broadcast(ranks)
    ranked = cut.join(ranks, ["length", "part"]).withColumn("rank", F.col("base") + F.col("nth"))
    fits = (ranked["length"] == places["length"]) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    return ranked.join(F.broadcast(places), fits).select(
        "doc_id", "piece", "start", ranked["length"], "ids", (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset"
    )
