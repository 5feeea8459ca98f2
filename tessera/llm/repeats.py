"""Exact removal of long byte strings that occur more than once in a corpus.

A string counts as repeated when ``LENGTH`` or more bytes of it start anywhere
else too, in the same or in another document.  The bytes of all occurrences go.

1. Every window of ``LENGTH`` bytes is filed under the smallest hash of the
   ``GRAM``-byte strings in it.  Equal windows have equal hashes, and
   neighbouring windows mostly share theirs, so each text becomes a short list
   of runs of windows.
2. Runs of the same hash and content are repeats as a whole.  A run whose hash
   is unique can only repeat inside itself, and then its smallest string occurs
   at several places.  Without that it has no repeat, and its text isn't looked at.
3. Those are dealt out by hash.  Each task builds an enhanced suffix array over
   the windows it has, scans its common-prefix intervals with a stack, and takes
   those whose occurrences have different bytes before them: the others only
   continue a repeat that begins one byte earlier.  An interval holds all
   occurrences of its repeat.
4. Hashes with very many different runs are counted window by window instead,
   which Spark spreads and adds up before it shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import map_slices, saved

LENGTH, GRAM, RUN = 200, 40, 256
CROWD = 3_000
WINDOWS_AT_ONCE = 100_000

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Hasher:
    """64-bit hashes of any substring from running sums: each byte's number counts times a power of its place."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(data):
            size = max(2 * len(self.up), len(data) + 1)
            powers = []
            for base in (_BASE, pow(_BASE, -1, 2**64)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                powers.append(np.cumprod(factors, dtype=np.uint64))
            self.up, self.down = powers
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self.up[: len(data)], out=sums[1:])
        return sums

    def of(self, sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice, first: np.ndarray | slice) -> np.ndarray:
        found = (sums[end] - sums[start]) * self.down[first]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


def _several(grams: np.ndarray, width: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether the smallest of ``grams`` in each run of windows, which they share, lies at more than one place."""
    windows, found = np.lib.stride_tricks.sliding_window_view(grams, width), np.zeros(len(first), bool)
    for i in range(0, len(first), 4_096):
        a, b = first[i : i + 4_096], end[i : i + 4_096] - 1
        found[i : i + 4_096] = a + windows[a].argmin(axis=1) != b + width - 1 - windows[b, ::-1].argmin(axis=1)
    return found


def runs_of(data: np.ndarray, hasher: Hasher, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of windows of one text: hash they are filed under, hash of their content, first window, end, and whether they may repeat inside."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    sums, width = hasher.sums(data), length - gram + 1
    count = len(data) - gram + 1
    grams = np.full(-(-count // width) * width, 2**64 - 1, np.uint64)
    grams[:count] = hasher.of(sums, slice(count), slice(gram, None), slice(count))
    blocks = grams.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(after[:n], before[width - 1 : width - 1 + n])
    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    end = np.append(first[1:], n)
    if (end - first).max() > RUN:
        parts = [np.arange(a, b, RUN) for a, b in zip(first, end)]
        first = np.concatenate(parts)
        end = np.append(first[1:], n)
    content = hasher.of(sums, first, end + length - 1, first) + (end - first).astype(np.uint64)
    return least[first], content, first, end, _several(grams, width, first, end)


def intervals(common: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(depth, first, end)`` of the common-prefix intervals of a suffix array whose suffixes have different bytes before them.

    ``common[i]`` is the common prefix of suffixes ``i`` and ``i+1``; ``before``
    has the byte before each suffix, or a number of its own where none is known.
    """
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*common.tolist(), 0]):
        first = i
        while stack and stack[-1][0] > depth:
            height, first = stack.pop()
            if changes[i] != changes[first]:
                yield height, first, i + 1
        if depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def repeated(texts: list[bytes], length: int = LENGTH) -> list[tuple[int, int, int]]:
    """``(text, start, end)`` of the strings of ``length`` or more bytes in ``texts`` that occur more than once."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = np.maximum(sizes - length + 1, 0)
    width = int(sizes.max(initial=length))
    gap = width - length + 1  # zeros after each text, so that no suffix runs into the next one
    data = np.frombuffer(b"".join([t + bytes(gap) for t in texts]) + bytes(width), np.uint8)
    owner = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(sizes + gap) - sizes - gap)[owner] + start
    hasher = Hasher()
    hashes = hasher.of(hasher.sums(data), at, at + length, at)
    order = np.argsort(hashes)
    twice = hashes[order[1:]] == hashes[order[:-1]]
    keep = order[np.append(twice, False) | np.insert(twice, 0, False)]  # others can't begin a repeat
    keep = keep[np.argsort((sizes[owner] - start)[keep], kind="stable")]  # among suffixes that zeros make look equal, shorter ones come first
    owner, start, at = owner[keep], start[keep], at[keep]
    room = sizes[owner] - start
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, width)[at])
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    owner, start, room, at = owner[order], start[order], room[order], at[order]
    common = np.zeros(max(len(order) - 1, 0), np.int64)
    for part in np.array_split(np.arange(len(common)), len(common) // 20_000 + 1):
        differ = suffixes[order[part]] != suffixes[order[part + 1]]
        same = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
        common[part] = np.minimum(same, np.minimum(room[part], room[part + 1]))
    common[common < length] = 0
    before = np.where(start > 0, data[at - 1].astype(np.int64), 256 + np.arange(len(at)))
    found = []
    edges = np.flatnonzero(np.diff(np.concatenate([[0], common > 0, [0]])))
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if changes[a] == changes[b]:
            continue
        deepest = np.zeros(b - a + 1, np.int64)
        for depth, first, end in intervals(common[a:b], before[a : b + 1]):
            np.maximum(deepest[first:end], depth, out=deepest[first:end])
        for i in np.flatnonzero(deepest).tolist():
            found.append((int(owner[a + i]), int(start[a + i]), int(start[a + i] + deepest[i])))
    return found


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        hasher, keys, parts = Hasher(), batch.column("key").to_numpy(), []
        for data in batch.column("data").to_pylist():
            parts.append(runs_of(np.frombuffer(data, np.uint8), hasher, length, min(GRAM, length)))
        gram, content, first, end, inside = (np.concatenate([p[k] for p in parts]) for k in range(5))
        key = np.repeat(keys, [len(p[0]) for p in parts])
        columns = [key, gram.view(np.int64), content.view(np.int64), first.astype(np.int32), end.astype(np.int32), inside]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "gram", "content", "first", "end", "inside"])

    return map_slices(docs, run, "key bigint, gram bigint, content bigint, first int, end int, inside boolean", "data")


def _cut(held: DataFrame, length: int) -> DataFrame:
    """The bytes of each wanted run; runs of crowded hashes come as one row for each window, with its hash instead."""
    schema = "key bigint, gram bigint, copies bigint, first int, part binary"

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, hasher = [], Hasher()
        for key, data, wanted in zip(*(batch.column(c).to_pylist() for c in ("key", "data", "wanted"))):
            sums = None
            for w in wanted:
                if not w["crowded"]:
                    rows.append((key, w["gram"], w["copies"], w["first"], data[w["first"] : w["end"] + length - 1]))
                    continue
                sums = hasher.sums(np.frombuffer(data, np.uint8)) if sums is None else sums
                at = np.arange(w["first"], w["end"])
                hashes = hasher.of(sums, at, at + length, at).view(np.int64).tolist()
                rows.extend((key, h, w["copies"], i, None) for h, i in zip(hashes, at.tolist()))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["key", "gram", "copies", "first", "part"])

    return map_slices(held, run, schema, "data")


def _searched(parts: DataFrame, length: int) -> DataFrame:
    """``(key, start, end)`` of the repeats in ``parts``, which lie together by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, windows, last = [], 0, None

        def flush() -> pa.RecordBatch:
            found = [(rows[i][0], rows[i][1] + a, rows[i][1] + b) for i, a, b in repeated([r[2] for r in rows], length)]
            return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate((pa.int64(), pa.int32(), pa.int32()))], ["key", "start", "end"])

        for batch in batches:
            for key, gram, first, part in zip(*(batch.column(c).to_pylist() for c in ("key", "gram", "first", "part"))):
                if gram != last and windows > WINDOWS_AT_ONCE:
                    yield flush()
                    rows, windows = [], 0
                rows.append((key, first, part))
                windows, last = windows + len(part) - length + 1, gram
        if rows:
            yield flush()

    return parts.repartition("gram").sortWithinPartitions("gram").mapInArrow(run, "key bigint, start int, end int")


def repeats(texts: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """``(key, spans)``: byte ranges of each text of ``texts (key, data)`` that repeat elsewhere; ranges may overlap."""
    runs = saved(_runs(texts, length), "window-runs")
    one = F.min(F.struct("key", "first", "end")).alias("one")
    kinds = saved(runs.groupBy("gram", "content").agg(F.count("*").alias("copies"), one, F.max("inside").alias("inside")), "distinct-runs")
    shared = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.max("inside").alias("inside")).where("kinds > 1 OR inside").drop("inside")
    whole = runs.join(kinds.where("copies > 1").select("gram", "content"), ["gram", "content"])
    whole = whole.select("key", F.col("first").alias("start"), (F.col("end") + length - 1).alias("end"))
    wanted = kinds.join(shared, "gram").select("one.key", F.struct("gram", "copies", "one.first", "one.end", (F.col("kinds") > crowd).alias("crowded")).alias("run"))
    held = texts.join(wanted.groupBy("key").agg(F.collect_list("run").alias("wanted")), "key")
    parts = saved(_cut(held, length), "run-texts")
    crowded = parts.where("part IS NULL")
    twice = crowded.groupBy("gram").agg(F.sum("copies").alias("times")).where("times > 1").select("gram")
    single = crowded.where("copies = 1").join(twice, "gram").select("key", F.col("first").alias("start"), (F.col("first") + length).alias("end"))
    found = whole.unionByName(_searched(parts.where("part IS NOT NULL").drop("copies"), length)).unionByName(single)
    return found.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """``(doc_id, n_bytes, kept, removed)`` for every row of ``docs (doc_id, text)``.

    ``kept`` has the text's UTF-8 bytes without those of repeats, ``removed`` the
    longest removed ranges.  A missing text counts as empty.  Repeated rows are
    repeats of each other.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), data.alias("data"))
    joined = texts.join(repeats(texts.select("key", "data"), length, crowd), "key", "left")
    ranges = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, removed = [], []
        for data, spans in zip(batch.column("data").to_pylist(), batch.column("spans").to_pylist()):
            gone: list[dict] = []
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if gone and start <= gone[-1]["end"]:
                    gone[-1]["end"] = max(end, gone[-1]["end"])
                else:
                    gone.append({"start": start, "end": end})
            edges = [0, *(x for g in gone for x in (g["start"], g["end"])), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(gone)
        sizes = pc.binary_length(batch.column("data")).cast(pa.int64())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(kept, pa.binary()), pa.array(removed, ranges)], ["doc_id", "n_bytes", "kept", "removed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes bigint, kept binary, removed array<struct<start: int, end: int>>"
    return map_slices(joined.drop("key"), run, schema, "data")
