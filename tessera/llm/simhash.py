"""Near-duplicate documents by SimHash fingerprints, linked through vantage-point trees.

A fingerprint has 64 bits.  Two documents are linked when their fingerprints
differ in at most ``max_distance`` bits, and documents joined by a chain of
links form one component.

Finding the links: a pair within ``max_distance`` bits agrees to within half
that distance on the left or on the right 32 bits.  So each half gets a
vantage-point tree of its own: an inner node holds a vantage point and a
radius, and sends a fingerprint inwards or outwards by its Hamming distance to
that point.  By the triangle inequality, a close pair is only split at a node
when both distances lie near the radius; there the inner fingerprint also
visits the outer side.  The leaves are the shards that Spark deals out, and
each finds its own pairs exactly.

The tree is built from a bounded sample, which decides only how even the
shards are, never which pairs are found.  Equal fingerprints are collapsed
first, so copies cost nothing, and a shard with too many fingerprints is cut
into blocks that are compared two at a time.  A shard returns a spanning
forest of its links instead of all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.shared import map_slices, saved, texts_of

SHARD = 2_000
BLOCK = 20_000
SAMPLE, SAMPLE_PER_SHARD = 65_536, 16
#: Enough for two billion distinct fingerprints; the trees then take 10 MB and their sample 128 MB.
MAX_LEVELS = 20


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A text of fewer words than a shingle has one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        hashes = np.array([digest(b" ".join(words), 42)], np.uint64)
    else:
        shingles = zip(*(words[i:] for i in range(shingle_words)))
        hashes = np.fromiter((digest(b" ".join(s), 42) for s in shingles), np.uint64, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fp bigint)`` for every row of ``docs (doc_id, text)``."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = pa.array([fingerprint(t, shingle_words) for t in texts_of(batch.column("text"))], pa.int64())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs.select("doc_id", "text"), run, f"doc_id {kind}, fp bigint")


def build_tree(sample: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of a full binary tree; node ``i`` has children ``2i+1`` and ``2i+2``."""
    vantage, radius = np.zeros(2**levels - 1, np.uint32), np.full(2**levels - 1, 16, np.int8)
    held = {0: sample}
    for node in range(2**levels - 1):
        own = held.pop(node)
        if len(own):
            vantage[node] = own[0]
            away = np.bitwise_count(own ^ own[0]).astype(np.int64)
            radius[node] = np.median(away)
        else:
            away = np.zeros(0, np.int64)
        if 2 * node + 2 < 2**levels - 1:
            held[2 * node + 1], held[2 * node + 2] = own[away <= radius[node]], own[away > radius[node]]
    return vantage, radius


def visits(points: np.ndarray, vantage: np.ndarray, radius: np.ndarray, levels: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of ``points`` and the leaves they visit, so that any two within ``reach`` meet in a leaf."""
    row, node, guest = np.arange(len(points)), np.zeros(len(points), np.int64), np.zeros(len(points), bool)
    for _ in range(levels):
        away = np.bitwise_count(points[row] ^ vantage[node]).astype(np.int64)
        edge = radius[node]
        inwards = np.where(guest, away - reach <= edge, away <= edge)
        outwards = away + reach > edge
        outwards[~guest & (away > edge)] = True
        strays = guest | (away <= edge)
        row = np.concatenate([row[inwards], row[outwards]])
        guest = np.concatenate([guest[inwards], strays[outwards]])
        node = np.concatenate([2 * node[inwards] + 1, 2 * node[outwards] + 2])
    return row, node - (2**levels - 1)


def link_forest(points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect distinct 64-bit ``points`` exactly as all links within ``reach`` bits do.

    Points are kept in rings by their distance to a vantage point, and only
    rings within ``reach`` of a point's own are searched.
    """
    if len(points) < 2:
        return points[:0], points[:0]
    ring = np.bitwise_count(points ^ points[0]).astype(np.int64)
    order = np.argsort(ring, kind="stable")
    points, ring = points[order], ring[order]
    first = np.searchsorted(ring, np.arange(66 + reach))
    free, left, right = np.ones(len(points), bool), [], []
    for start in range(len(points)):
        if not free[start]:
            continue
        free[start], todo = False, [start]
        while todo:
            i = todo.pop()
            lo, hi = max(first[max(ring[i] - reach, 0)], start), first[ring[i] + reach + 1]
            near = np.flatnonzero(np.bitwise_count(points[lo:hi] ^ points[i]) <= reach) + lo
            near = near[free[near]]
            if len(near):
                free[near] = False
                left.append(np.full(len(near), points[i]))
                right.append(points[near])
                todo.extend(near.tolist())
    if not left:
        return points[:0], points[:0]
    return np.concatenate(left), np.concatenate(right)


def links(distinct: DataFrame, max_distance: int = 3, shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """``(src, dst)`` links between the fingerprints of ``distinct (fp bigint)``, enough to connect every component."""
    spark, reach = distinct.sparkSession, max_distance // 2
    n = distinct.count()
    levels = min(MAX_LEVELS, max(0, math.ceil(math.log2(max(n, 1) / shard))))
    every = max(1, n // max(SAMPLE, SAMPLE_PER_SHARD * 2**levels))
    rows = distinct.where(F.pmod(F.xxhash64("fp"), F.lit(every)) == 0).toPandas() if levels else pd.DataFrame({"fp": []})
    sample = np.sort(rows["fp"].to_numpy(np.int64)).view(np.uint64)
    sample = np.random.default_rng(0).permutation(sample)
    trees = [build_tree((sample >> np.uint64(32 * half)).astype(np.uint32), levels) for half in (0, 1)]
    trees = spark.sparkContext.broadcast(trees)

    def deal(batches):
        for batch in batches:
            fp = batch.column("fp").to_numpy(zero_copy_only=False).astype(np.int64)
            for half in (0, 1):
                points = (fp.view(np.uint64) >> np.uint64(32 * half)).astype(np.uint32)
                row, leaf = visits(points, *trees.value[half], levels, reach)
                yield pa.RecordBatch.from_arrays([pa.array(2 * leaf + half), pa.array(fp[row])], ["shard", "fp"])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        src, dst = link_forest(rows["fp"].to_numpy(np.int64).view(np.uint64), max_distance)
        return pd.DataFrame({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    dealt = distinct.mapInArrow(deal, "shard bigint, fp bigint")
    crowded = dealt.groupBy("shard").count().where(F.col("count") > block)
    blocks = crowded.select("shard", F.ceil(F.col("count") / block).alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, own).alias("i"), F.greatest(i, own).alias("j")))
    spread = (
        dealt.join(blocks, "shard", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .select("shard", "fp", F.explode(pairs).alias("pair"))
    )
    return spread.groupBy("shard", "pair").applyInPandas(join, "src bigint, dst bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row: its fingerprint and the smallest ``doc_id`` of its component.

    Empty and missing texts have fingerprint 0 and are linked like any other.
    A component whose ids are all missing has a missing ``component_id``.
    """
    own = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(own.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    labels = components(links(distinct.select("fp"), max_distance))
    rooted = distinct.join(labels.withColumnRenamed("id", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("label", "fp").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return own.join(rooted.join(named, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one row left of each component, the one with the smallest ``doc_id``; columns as given.

    Rows without a ``doc_id`` come last.  Among different texts of the same
    ``doc_id``, a hash of the text decides; of repeated rows, one stays.
    """
    own = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash"))
    groups = near_duplicates(docs.select(own.alias("doc_id"), "text"), shingle_words, max_distance)
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_own"))
    # A merge join leaves the rows dealt out by ``_own``, so that the texts needn't be shuffled again for repeated rows.
    left = docs.withColumn("_own", own.cast(gone.schema["_own"].dataType)).join(gone.hint("merge"), "_own", "left_anti")
    return left.dropDuplicates(["_own"]).select(docs.columns)
