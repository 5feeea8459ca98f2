"""Hard negatives: for an anchor and a row of its label, rows of other labels that score nearly as high.

The score of two rows is the inner product of their vectors.  Each task takes its
rows in buckets of similar length, longest first, and keeps the vectors' directions
in one sorted list for each coordinate.  An anchor still needs rows above a certain
score; over the lengths of anchor and bucket, that is the widest angle that a row
may have to the anchor.  So a row's coordinates must lie in ranges around the
anchor's own.  Where the ranges of the anchor's largest coordinates leave few rows,
their intersection is scored; where they leave much of the bucket, all of it is.
Either way the scores are exact, and a row is only skipped if it can't be among the
best.

Anchors are broadcast in blocks of bounded size, and each block reads all rows twice:
once for the best rows of the anchors' labels, and once for the negatives below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.shared import saved

BLOCK_VALUES = 4_000_000
SCORES_AT_ONCE = 4_000_000
FIRST_BUCKET = 64
FOCUS, NARROW = 5, 0.1
LOWEST, HIGHEST = -(2**63), 2**63 - 1


@dataclass
class Search:
    """What each anchor looks for: rows with scores from ``least`` to ``most``, several ranges an anchor."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same_label: bool


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two integer tables, exact below 2**63."""
    most = max(a.max(initial=0), -a.min(initial=0)) * max(b.max(initial=0), -b.min(initial=0)) * a.shape[1]
    if most < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class Bucket:
    """Vectors with the sorted lists of their directions' coordinates."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        length = np.linalg.norm(vectors, axis=1)
        self.longest = length.max()
        self.directions = vectors / np.maximum(length, 1e-300)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0)

    def pairs(self, anchors: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places of anchors and rows with their scores, in parts; no pair with a score of ``least`` or more is left out."""
        length = np.linalg.norm(anchors, axis=1)
        # A little slack keeps rounding from shutting out a row.
        cosine = np.where(length * self.longest > 0, least / np.maximum(length * self.longest, 1e-300), np.where(least > 0, 2, -1)) - 1e-9
        open_ = np.flatnonzero(cosine <= 1)
        if not len(open_):
            return
        angle = np.arccos(np.clip(cosine[open_], -1, 1))
        own = anchors[open_] / np.maximum(length[open_], 1e-300)[:, None]
        focus = np.argsort(-np.abs(own), axis=1)[:, :FOCUS]
        middle = np.arccos(np.clip(np.take_along_axis(own, focus, axis=1), -1, 1))
        low = np.cos(np.minimum(middle + angle[:, None], np.pi)) - 1e-9
        high = np.cos(np.maximum(middle - angle[:, None], 0)) + 1e-9
        start, end = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for column in np.unique(focus):
            some = focus == column
            start[some] = np.searchsorted(self.sorted[:, column], low[some])
            end[some] = np.searchsorted(self.sorted[:, column], high[some], "right")
        narrowest = np.argmin(end - start, axis=1)
        narrow = (end - start)[np.arange(len(open_)), narrowest] <= NARROW * len(self.vectors)
        for i in np.flatnonzero(narrow):
            first = narrowest[i]
            rows = self.order[start[i, first] : end[i, first], focus[i, first]]
            values = self.directions[rows[:, None], focus[i]]
            rows = rows[((values >= low[i]) & (values <= high[i])).all(axis=1)]
            if len(rows):
                yield np.full(len(rows), open_[i]), rows, product(anchors[open_[i]][None], self.vectors[rows])[0]
        wide, step = open_[~narrow], max(1, SCORES_AT_ONCE // len(self.vectors))
        for part in (wide[i : i + step] for i in range(0, len(wide), step)):
            scores = product(anchors[part], self.vectors)
            anchor, row = np.nonzero(scores >= least[part][:, None])
            yield part[anchor], row, scores[anchor, row]


class Best:
    """The ``top`` best rows found so far for each range of each anchor: higher scores first, then smaller ids."""

    def __init__(self, search: Search, top: int):
        self.search, self.top = search, top
        self.scores = np.full((*search.least.shape, top), LOWEST)
        self.ids = np.full((*search.least.shape, top), HIGHEST)
        self.found = np.zeros(search.least.shape, np.int64)

    def least(self) -> np.ndarray:
        """The lowest score that can still change an anchor's rows."""
        return np.maximum(self.search.least, self.scores[:, :, -1]).min(axis=1)

    def add(self, anchor: np.ndarray, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> None:
        s = self.search
        fits = ((s.labels[anchor] == labels) == s.same_label) & (s.ids[anchor] != ids)
        for k in range(s.least.shape[1]):
            last_score, last_id = self.scores[anchor, k, -1], self.ids[anchor, k, -1]
            better = (scores > last_score) | ((scores == last_score) & ((ids < last_id) | (self.found[anchor, k] < self.top)))
            some = np.flatnonzero(fits & better & (scores >= s.least[anchor, k]) & (scores <= s.most[anchor, k]))
            if not len(some):
                continue
            who = np.unique(anchor[some])
            held = np.arange(self.top) < self.found[who, k][:, None]
            owner = np.concatenate([np.repeat(who, self.found[who, k]), anchor[some]])
            all_scores = np.concatenate([self.scores[who, k][held], scores[some]])
            all_ids = np.concatenate([self.ids[who, k][held], ids[some]])
            order = np.lexsort((all_ids, -all_scores, owner))
            owner, all_scores, all_ids = owner[order], all_scores[order], all_ids[order]
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            kept = place < self.top
            self.scores[owner[kept], k, place[kept]], self.ids[owner[kept], k, place[kept]] = all_scores[kept], all_ids[kept]
            self.found[who, k] = np.minimum(np.bincount(owner, minlength=len(s.ids))[who], self.top)

    def rows(self) -> pa.RecordBatch:
        anchor, k, place = np.nonzero(np.arange(self.top) < self.found[:, :, None])
        columns = [anchor, k, self.ids[anchor, k, place], self.scores[anchor, k, place]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "range", "id", "score"])


def _tables(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of rows whose vectors have the same number of components."""
    values = pc.list_flatten(batch.column("vector")).to_numpy(zero_copy_only=False)
    ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
    return ids, labels, values.reshape(len(ids), -1)


def _without_spare_copies(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Places of the rows but for those with ``most`` equal rows of smaller ids, which always come before them."""
    _, kind = np.unique(np.column_stack([labels, vectors]), axis=0, return_inverse=True)
    order = np.lexsort((ids, kind))
    kind = kind[order]
    return order[np.arange(len(kind)) - np.searchsorted(kind, kind) < most]


def best_rows(rows: DataFrame, search: Search, top: int) -> DataFrame:
    """``(anchor, range, id, score, rank)``: up to ``top`` of the ``rows (id, label, vector)`` for each range of each anchor.

    ``anchor`` and ``range`` are places in ``search``.
    """
    held = rows.sparkSession.sparkContext.broadcast(search)
    width = search.vectors.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(held.value, top)
        for batch in batches:
            ids, labels, vectors = _tables(batch)
            kept = _without_spare_copies(ids, labels, vectors, top + 1)
            kept = kept[np.argsort(-np.linalg.norm(vectors[kept], axis=1), kind="stable")]
            start, size = 0, FIRST_BUCKET
            while start < len(kept):
                own = kept[start : start + size]
                for anchor, row, scores in Bucket(vectors[own]).pairs(held.value.vectors, best.least()):
                    best.add(anchor, ids[own[row]], labels[own[row]], scores)
                start, size = start + size, 4 * size
        yield best.rows()

    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id")
    found = rows.where(F.size("vector") == width).mapInArrow(run, "anchor bigint, range bigint, id bigint, score bigint")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def scaled(table: DataFrame, id: str, label: str, vector: str, scale: int = 256) -> DataFrame:
    """``(id, label, vector array<bigint>)`` with each component times ``scale``, rounded down.

    Rows without a label or vector, or with a missing or endless component, are left out.
    """
    usable = F.col(label).isNotNull() & F.col(vector).isNotNull()
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(vector, lambda v: F.floor(scale * v.cast("double")).cast("bigint"))
    return table.where(usable & finite).select(F.col(id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), whole.alias("vector"))


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for ``anchors``, which are some of the ``rows``.

    Both are ``(id, label, vector array<bigint>)``.  An anchor's positives are the
    ``positives`` best other rows of its label.  For each, the negatives are the
    ``negatives`` best rows of other labels that score no more than it and at least
    ``percent`` hundredths of it.  Higher scores come first, then smaller ids.
    Vectors only meet others with as many components.  Scores must fit 64 bits.
    Anchors without a positive and positives without a negative give no rows.
    """
    spark = rows.sparkSession
    rows, widths = saved(rows, "vectors"), anchors.groupBy(F.size("vector").alias("width")).count().orderBy("width").collect()
    parts = [spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")]
    for width, count in widths:
        blocks = -(-count * max(width, 1) // block_values)
        for block in range(blocks):
            own = anchors.where((F.size("vector") == width) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).toArrow()
            if own.num_rows and width:
                parts.append(saved(_block(rows, own.combine_chunks().to_batches()[0], positives, negatives, percent), "hard-negatives"))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _block(rows: DataFrame, anchors: pa.RecordBatch, positives: int, negatives: int, percent: int) -> DataFrame:
    ids, labels, vectors = _tables(anchors)
    every = np.full((len(ids), 1), LOWEST)
    found = best_rows(rows, Search(ids, labels, vectors, every, -1 - every, True), positives).toPandas()
    place = found["anchor"].to_numpy(), found["rank"].to_numpy() - 1
    # A range that no score lies in stands for a missing positive.
    least, most, positive = (np.full((len(ids), positives), v) for v in (HIGHEST, LOWEST, LOWEST))
    most[place], positive[place] = found["score"], found["id"]
    least[place] = -(-percent * most[place] // 100)
    names = rows.sparkSession.createDataFrame(
        pa.table({"anchor": place[0], "range": place[1].astype(np.int64), "anchor_id": ids[place[0]], "positive_id": positive[place], "positive_score": most[place]})
    )
    negative = best_rows(rows, Search(ids, labels, vectors, least, most, False), negatives)
    return negative.join(F.broadcast(names), ["anchor", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
