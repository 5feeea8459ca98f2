"""Passages that near-duplicate a passage of another document, found with compact windows.

A text is a sequence of hashed five-word shingles.  Two runs of ``LENGTH`` words
are alike if the Jaccard similarity of their shingles is ``ALIKE`` or more.  So few
shingles may differ that two such runs have a long stretch in common, and a
short stretch of this one, a *pivot*, is found in both texts: all subsequences
whose smallest hash is the same one form a compact window, and the Cartesian
tree over the hashes lists these windows, each node splitting its part at the
smallest hash.

The surroundings of a pivot hold every run that contains it.  Where they are the
same in several texts, all of these runs repeat and one text stands for the
others.  Different surroundings of a pivot are compared with each other, all of
them, so nothing depends on which texts happen to meet first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.shared import map_slices, saved, texts_of

SHINGLE, LENGTH, ALIKE = 5, 50, 0.8
# Surroundings of one pivot that a task compares with each other; more are dealt out in blocks.
BLOCK = 20_000
# Groups of no more surroundings than this are compared in bulk.
FEW = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)
_WEIGHTS: dict[int, np.ndarray] = {}


def shingles_of(text: str, size: int = SHINGLE) -> np.ndarray:
    """A hash of every run of ``size`` words, A-Z in lower case; empty for shorter texts."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if len(words) < size:
        return np.zeros(0, np.uint64)
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter(map(digest, words), np.uint64, len(words))
    found = hashes[: len(words) - size + 1].copy()
    for i in range(1, size):
        found = (found ^ (found >> np.uint64(29))) * _ODD + hashes[i : len(words) - size + 1 + i]
    return found


def compact_windows(hashes: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """``(first, smallest, end)`` of the Cartesian tree's nodes that span ``least`` or more hashes; the leftmost of equal ones is the root."""
    found, todo = [], [(0, len(hashes))] if len(hashes) >= least else []
    while todo:
        first, end = todo.pop()
        at = first + int(hashes[first:end].argmin())
        found.append((first, at, end))
        if at - first >= least:
            todo.append((first, at))
        if end - at - 1 >= least:
            todo.append((at + 1, end))
    return found


def repeated_words(own: np.ndarray, other: np.ndarray, run: int, alike: float = ALIKE) -> list[tuple[int, int]]:
    """Stretches of ``own`` shingles made up of runs that resemble ``other``, as first shingle and end.

    Two equally long runs of ``n`` shingles with ``s`` in common have a
    similarity of ``s / (2n - s)``.
    """
    if len(own) < run:
        return []
    shared = np.concatenate([[0], np.cumsum(np.isin(own, other))])
    good = np.flatnonzero(shared[run:] - shared[:-run] >= 2 * run * alike / (1 + alike) - 1e-9)
    if not len(good):
        return []
    breaks = np.flatnonzero(np.diff(good) > run)
    starts, ends = good[np.append(0, breaks + 1)], good[np.append(breaks, len(good) - 1)] + run
    return list(zip(starts.tolist(), ends.tolist()))


def _common(run: int, alike: float) -> tuple[int, int, int]:
    """How many shingles two runs of ``run`` shingles share at least if they are alike, how many of these in one stretch, and a pivot's size.

    A change in the middle of a run costs ``SHINGLE - 1`` shingles or more.
    """
    common = math.ceil(2 * run * alike / (1 + alike) - 1e-9)
    stretch = math.ceil(common / ((run - common) // (SHINGLE - 1) + 1))
    return common, stretch, max(stretch // 3, 1)


def _row_hashes(values: np.ndarray) -> np.ndarray:
    """A hash of every row of ``values``."""
    if values.shape[1] not in _WEIGHTS:
        _WEIGHTS[values.shape[1]] = np.random.default_rng(3).integers(0, 2**63, values.shape[1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return (values * _WEIGHTS[values.shape[1]]).sum(axis=1, dtype=np.uint64)


def pivots(own: np.ndarray, run: int, alike: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of a text's pivots, hashes of their surroundings, these themselves, and the shingle at which they start.

    Beyond the text's ends the surroundings are zero.
    """
    _, stretch, wide = _common(run, alike)
    reach = run - wide
    if len(own) < run:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros((0, reach + run), np.uint64), np.zeros(0, np.int64)
    size = len(own) - wide + 1
    units = own[:size]
    for i in (wide // 2, wide - 1):
        units = (units ^ (units >> np.uint64(31))) * _ODD + own[i : i + size]
    units = (units ^ (units >> np.uint64(29))) * _ODD
    at = np.array([w[1] for w in compact_windows(units, stretch - wide + 1)], np.int64)
    padded = np.concatenate([np.zeros(reach, np.uint64), own, np.zeros(run, np.uint64)])
    around = padded[at[:, None] + np.arange(reach + run)]
    return units[at], _row_hashes(around), around, at - reach


def _pivot_rows(texts: DataFrame, run: int, alike: float) -> DataFrame:
    """``(key, signature, around)``: the different surroundings of every text's pivots, by their hash."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [[np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]]
        for key, text in zip(batch.column("key").to_pylist(), texts_of(batch.column("text"))):
            signatures, around, *_ = pivots(shingles_of(text), run, alike)
            around, first = np.unique(around, return_index=True)
            for part, values in zip(parts, (np.full(len(around), key, np.int64), signatures[first], around)):
                part.append(values)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(p).view(np.int64)) for p in parts], ["key", "signature", "around"])

    return map_slices(texts, work, "key bigint, signature bigint, around bigint")


def _spans(good: np.ndarray, run: int) -> Iterator[tuple[int, int]]:
    """Stretches of words covered by the runs that start at the sorted shingles ``good``."""
    if len(good):
        breaks = np.flatnonzero(np.diff(good) > run)
        yield from zip(good[np.append(0, breaks + 1)].tolist(), (good[np.append(breaks, len(good) - 1)] + run + SHINGLE - 1).tolist())


def _looked_up(texts: DataFrame, run: int, alike: float) -> DataFrame:
    """Repeated stretches ``(key, start, end)`` of ``texts (key, text, same, open)``, and surroundings to compare.

    ``same`` lists surroundings that another text has too, ``open`` those that are to be
    compared.  Rows of the latter have a ``signature`` and ``values``, four bytes for each shingle.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        columns = (batch.column("key").to_pylist(), texts_of(batch.column("text")), batch.column("same"), batch.column("open"))
        for key, text, same, compared in zip(*columns):
            own = shingles_of(text)
            signatures, hashes, around, starts = pivots(own, run, alike)
            same, compared = (np.array(x.as_py() or [], np.int64).view(np.uint64) for x in (same, compared))
            known = np.isin(hashes, same)
            covered = np.unique(starts[known][:, None] + np.arange(around.shape[1] - run + 1))
            rows += [(key, a, b, None, None, None, None) for a, b in _spans(covered[(covered >= 0) & (covered <= len(own) - run)], run)]
            chosen = np.isin(hashes, compared)
            once = np.unique(hashes, return_index=True)[1]
            # A run with several equal pivots is left to the first of them.
            order = np.lexsort((starts, signatures))
            skipped, follows = np.zeros(len(starts), np.int64), np.flatnonzero(np.diff(signatures[order]) == 0)
            skipped[order[follows + 1]] = np.maximum(around.shape[1] - run + 1 - np.diff(starts[order])[follows], 0)
            for i in np.union1d(np.flatnonzero(chosen & ~known), once[chosen[once]]).tolist():
                values = (around[i] >> np.uint64(32)).astype(np.uint32).tobytes()
                rows.append((key, int(starts[i]), None, int(signatures[i].view(np.int64)), bool(known[i]), int(skipped[i]), values))
        types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], ["key", "start", "end", "signature", "known", "skipped", "values"])

    return map_slices(texts, work, "key bigint, start int, end int, signature bigint, known boolean, skipped int, values binary")


def _enough(hits: np.ndarray, run: int, common: int) -> np.ndarray:
    """For every row of ``hits`` and every place, whether the run that starts there has ``common`` hits."""
    sums = np.zeros((len(hits), hits.shape[1] + 1), np.int16)
    np.cumsum(hits, axis=1, out=sums[:, 1:])
    return sums[:, run:] - sums[:, :-run] >= common


def alike_pairs(values: np.ndarray, pairs: np.ndarray, run: int, alike: float) -> np.ndarray:
    """For every row of ``values`` and every place, whether the run that starts there is alike to one of a row paired with it."""
    found = np.zeros((len(values), values.shape[1] - run + 1), bool)
    for some in np.array_split(pairs, len(pairs) // 64 + 1):
        one, two = values[some[:, 0]], values[some[:, 1]]
        equal = one[:, :, None] == two[:, None, :]
        for rows, own, hits in ((some[:, 0], one, equal.any(axis=2)), (some[:, 1], two, equal.any(axis=1))):
            good = _enough(hits & (own != 0), run, _common(run, alike)[0])
            np.logical_or.at(found, rows, good)
    return found


def alike_runs(values: np.ndarray, owners: np.ndarray, known: np.ndarray, skipped: np.ndarray, run: int, alike: float) -> Iterator[tuple[int, np.ndarray]]:
    """Row numbers of ``values`` with the places where a run starts that is alike to another owner's row.

    Rows that are ``known`` stand for several owners, and are only compared with.
    The first ``skipped`` runs of a row are left to another row of its owner.
    Values that no other owner has are left out first.  Rows that are then equal are
    each other's best match, so only the others are compared one by one.
    """
    (n, width), common = values.shape, _common(run, alike)[0]
    # Known rows count as owners of their own.
    names = np.where(known, -1 - np.arange(n), np.unique(owners, return_inverse=True)[1])
    by_name = np.argsort(names, kind="stable")
    flat, whose = values[by_name].ravel(), np.repeat(names[by_name], width)
    order = np.argsort(flat, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(flat[order]) != 0))
    last = np.append(first[1:], len(flat)) - 1
    shared = (whose[order[first]] != whose[order[last]]) & (flat[order[first]] != 0)
    codes = np.empty(len(flat), np.int64)
    codes[order] = np.repeat(np.where(shared, np.cumsum(shared), 0), last - first + 1)
    codes = codes.reshape(n, width)[np.argsort(by_name)]

    possible = _enough(codes > 0, run, common) & (np.arange(width - run + 1) >= skipped[:, None])
    wanted = np.flatnonzero(possible.any(axis=1) & ~known)
    if not len(wanted):
        return
    _, chosen, kind = np.unique(_row_hashes(codes.astype(np.uint64)), return_index=True, return_inverse=True)
    kinds = codes[chosen]
    # For each kind of row two different owners, if it has them.
    low, high = np.full(len(kinds), n), np.full(len(kinds), -n - 1)
    np.minimum.at(low, kind, names)
    np.maximum.at(high, kind, names)
    several = low < high
    # Which kinds have each code, and how many.
    sizes = np.bincount(kinds.ravel())
    listed, begins = np.argsort(kinds.ravel(), kind="stable") // width, np.cumsum(sizes) - sizes
    sizes[0] = n * width
    places = np.zeros(len(sizes), np.int64)
    for i in wanted.tolist():
        k, own = kind[i], codes[i]
        if several[k]:
            yield i, np.flatnonzero(possible[i])
            continue
        # A row that lacks the rarest codes of a run lacks too many for it, so these tell whom to compare.
        rarest = np.argpartition(np.lib.stride_tricks.sliding_window_view(sizes[own], run)[possible[i]], run - common, axis=1)[:, : run - common + 1]
        near = np.zeros(len(kinds), bool)
        for c in set(own[rarest + np.flatnonzero(possible[i])[:, None]].ravel().tolist()) - {0}:
            near[listed[begins[c] : begins[c] + sizes[c]]] = True
        near &= several | (low != names[i])
        others, found, start, size = np.flatnonzero(near), np.zeros(width - run + 1, bool), 0, 32
        known_codes, local = np.unique(np.append(0, own), return_inverse=True)
        places[known_codes] = np.arange(len(known_codes))
        while start < len(others) and (found < possible[i]).any():
            some = others[start : start + size]
            has = np.zeros((len(some), len(known_codes)), bool)
            has[np.arange(len(some))[:, None], places[kinds[some]]] = True
            has[:, 0] = False
            found |= _enough(has[:, local.ravel()[1:]], run, common).any(axis=0)
            start, size = start + size, min(4 * size, 4_096)
        places[known_codes] = 0
        yield i, np.flatnonzero(found)


def _compared(surroundings: DataFrame, run: int, alike: float) -> DataFrame:
    """Repeated stretches ``(key, start, end)`` in words among surroundings of equal pivots."""
    crowded = surroundings.groupBy("signature").count().where(F.col("count") > BLOCK)
    crowded = crowded.select("signature", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("key", "start"), F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    pairs = F.transform(other, lambda b: F.struct(F.least(own, b).alias("one"), F.greatest(own, b).alias("two")))
    alone = F.array(F.struct(F.lit(0).alias("one"), F.lit(0).alias("two")))
    dealt = surroundings.join(F.broadcast(crowded), "signature", "left")
    dealt = dealt.withColumn("block", F.explode(F.when(F.col("blocks").isNull(), alone).otherwise(pairs)))
    group = F.xxhash64("signature", "block.one", "block.two").alias("group")
    dealt = dealt.select(group, "key", "start", "known", "skipped", "values").repartition("group").sortWithinPartitions("group")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            groups, keys, starts, known, skipped = (table.column(c).to_numpy() for c in ("group", "key", "start", "known", "skipped"))
            values = np.frombuffer(b"".join(table.column("values").to_pylist()), np.uint32).reshape(len(groups), -1)
            ends, rows = np.append(np.flatnonzero(np.diff(groups)) + 1, len(groups)), []
            begins = np.append(0, ends[:-1])
            # Groups of a few rows are many, so all of them are compared at once, pair by pair.
            small = ends - begins <= FEW
            pairs = np.concatenate([
                np.stack([at + i, at + j], axis=1) for i, j in combinations(range(FEW), 2) for at in [begins[small & (ends - begins > j)]]
            ])
            pairs = pairs[(keys[pairs[:, 0]] != keys[pairs[:, 1]]) | known[pairs].any(axis=1)]
            pairs = pairs[~known[pairs].all(axis=1)]
            alike_rows = alike_pairs(values, pairs, run, alike) & ~known[:, None] & (np.arange(values.shape[1] - run + 1) >= skipped[:, None])
            for i in np.flatnonzero(alike_rows.any(axis=1)).tolist():
                rows += [(int(keys[i]), a, b) for a, b in _spans(np.flatnonzero(alike_rows[i]) + int(starts[i]), run)]
            for first, end in zip(begins[~small].tolist(), ends[~small].tolist()):
                for i, good in alike_runs(values[first:end], keys[first:end], known[first:end], skipped[first:end], run, alike):
                    rows += [(int(keys[first + i]), a, b) for a, b in _spans(good + int(starts[first + i]), run)]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int32(), pa.int32()))], ["key", "start", "end"])

        # The last group of a batch may go on in the next one.
        held = []
        for batch in batches:
            groups = batch.column("group").to_numpy()
            cut = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            if held and len(groups) and held[-1].column("group")[-1].as_py() != groups[0]:
                yield result(pa.Table.from_batches(held))
                held = []
            if cut:
                yield result(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            if len(groups):
                held.append(batch.slice(cut))
        if held:
            yield result(pa.Table.from_batches(held))

    return dealt.mapInArrow(work, "key bigint, start int, end int")


def repeated_passages(docs: DataFrame, length: int = LENGTH, alike: float = ALIKE) -> DataFrame:
    """``(doc_id, copies, passages)`` for every row of ``docs (doc_id, text)``.

    ``copies`` counts the rows with exactly this text, itself included.
    ``passages`` lists the stretches of ``length`` or more words that nearly
    repeat in another text, as first word and end, merged where they touch.
    Missing texts count as empty.
    """
    run = length - SHINGLE + 1
    text = F.coalesce("text", F.lit("")).alias("text")
    texts = docs.select("doc_id", text).withColumn("key", F.xxhash64("text"))
    found = _pivot_rows(texts.select("key", "text"), run, alike).repartition("signature")
    pivot, same = Window.partitionBy("signature"), Window.partitionBy("signature", "around")
    ends = lambda c, over: (F.min(c).over(over), F.max(c).over(over))
    (low, high), (one, two), (first, last) = ends("key", pivot), ends("around", pivot), ends("key", same)
    found = found.select("key", "around", (low < high).alias("met"), (one < two).alias("differ"), first.alias("first"), (first < last).alias("same")).where("met")
    # Of equal surroundings, those of one text are compared with others.
    compared = F.col("differ") & (F.col("key") == F.col("first"))
    marks = found.where(F.col("same") | compared).groupBy("key").agg(
        F.collect_set(F.when(F.col("same"), F.col("around"))).alias("same"), F.collect_set(F.when(compared, F.col("around"))).alias("open")
    )
    held = texts.groupBy("key").agg(F.first("text").alias("text"))
    spans = saved(_looked_up(held.join(marks, "key").select("key", "text", "same", "open"), run, alike), "passages")
    compared = _compared(spans.where("signature IS NOT NULL"), run, alike)
    found = spans.where("signature IS NULL").select("key", "start", "end").unionByName(compared).distinct()
    found = found.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("found"))
    copies = texts.groupBy("key").agg(F.count("*").alias("copies"))
    state = F.expr("CAST(array() AS array<struct<start: int, end: int>>)")

    def merge(done, x):
        top = F.element_at(done, -1)
        wider = F.struct(top["start"].alias("start"), F.greatest(top["end"], x["end"]).alias("end"))
        joined = F.array_append(F.slice(done, 1, F.size(done) - 1), wider)
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= x["start"]), joined).otherwise(F.array_append(done, x))

    passages = F.aggregate(F.coalesce("found", state), state, merge)
    return texts.select("doc_id", "key").join(copies, "key").join(found, "key", "left").select("doc_id", "copies", passages.alias("passages"))
