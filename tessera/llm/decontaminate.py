"""Benchmark passages in training documents, found with suffix arrays over the training words.

Each task sorts the suffixes of its documents' words into a suffix array and
binary-searches the first words of every benchmark suffix in it.  Matches of
neighbouring suffixes are joined to the longest verbatim matches, with their
places on both sides.  Suffixes that begin with a word no benchmark item has
can't match and are left out of the array, which keeps it small without losing
a match.

The benchmark is read in blocks of bounded size.  Each block is sent to the
executors once and searched in every document; what it found is saved before
the next block is read, so that only one block is in memory at a time.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import map_slices, saved, texts_of

WINDOW = 10
BLOCK_WORDS = 5_000_000
PASSAGES = "array<struct<start: int, end: int>>"
MATCHES = "array<struct<start: int, end: int, item: string, item_start: int>>"

#: First word and end in the text, the item, and its first matching word.
Match = tuple[int, int, str | None, int]

#: Keeps digits, letters in lower case and all bytes of non-ASCII characters; other ASCII parts words.
_WORD_BYTES = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


@dataclass
class Windows:
    """The distinct windows of some benchmark items: ``low`` and ``high`` bound the suffixes that start with one.

    ``places`` has the sorted places of all windows, one window after another, in
    the items' words, which stand in a row with a gap between items; ``bounds`` parts
    them by window.  ``firsts`` and ``names`` are the first place and the id of each item.
    """

    vocabulary: dict[bytes, int]
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    places: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray
    names: list[str | None]
    width: int

    def places_of(self, window: int) -> np.ndarray:
        return self.places[self.bounds[window] : self.bounds[window + 1]]

    def items_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, places, "right") - 1


def windows_of(items: list[tuple[str | None, list[bytes]]], width: int = WINDOW) -> Windows:
    vocabulary: dict[bytes, int] = {}
    found: dict[tuple[int, ...], array] = {}
    firsts, names, first = [], [], 0
    for item, words in items:
        ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words]
        for i in range(max(1, len(ids) - width + 1)) if ids else ():
            found.setdefault(tuple(ids[i : i + width]), array("q")).append(first + i)
        firsts.append(first)
        names.append(item)
        first += len(ids) + 1
    keys = sorted(found)
    places = np.frombuffer(b"".join(found[k] for k in keys), np.int64)
    bounds = np.cumsum([0] + [len(found[k]) for k in keys])
    low, high = np.zeros((len(keys), width), ">u4"), np.full((len(keys), width), 2**32 - 1, ">u4")
    for i, key in enumerate(keys):
        low[i, : len(key)] = high[i, : len(key)] = key
    length = np.array([len(k) for k in keys], np.int64)
    low, high = (bound.view(f"S{4 * width}").ravel() for bound in (low, high))
    return Windows(vocabulary, low, high, length, places, bounds, np.array(firsts, np.int64), names, width)


def longest_matches(at: np.ndarray, which: np.ndarray, windows: Windows) -> list[Match]:
    """The longest verbatim matches of one text, from the places and windows of its hits.

    A match goes on while the next word's window follows in the same item.  For
    every stretch that isn't part of a longer match, one place in the benchmark is given.
    """
    found: list[tuple[int, int, int]] = []
    last, own, begun = -2, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def end() -> None:
        k = int(begun.argmin())
        found.append((int(begun[k]), last + windows.width, int(own[k] - last + begun[k])))

    for k in np.argsort(at, kind="stable").tolist():
        p, places = int(at[k]), windows.places_of(which[k])
        if windows.length[which[k]] < windows.width:
            found.append((p, p + int(windows.length[which[k]]), int(places[0])))
            continue
        starts = np.full(len(places), p)
        if p == last + 1:
            before = np.minimum(np.searchsorted(own, places - 1), len(own) - 1)
            starts = np.where(own[before] == places - 1, begun[before], p)
        if len(own) and (p > last + 1 or starts.min() > begun.min()):
            end()
        last, own, begun = p, places, starts
    if len(own):
        end()
    items = windows.items_at([f[2] for f in found])
    return uncovered([(a, b, windows.names[i], place - int(windows.firsts[i])) for (a, b, place), i in zip(found, items)])


def uncovered(matches: list[Match]) -> list[Match]:
    """``matches`` by start, without those inside another one; of equal stretches, the first stays."""
    kept: list[Match] = []
    for match in sorted(matches, key=lambda m: (m[0], -m[1])):
        if not kept or match[1] > kept[-1][1]:
            kept.append(match)
    return kept


def search(texts: list[str], windows: Windows) -> tuple[np.ndarray, np.ndarray, list[set[str]], list[list[Match]]]:
    """Where each text's words start, which words are hit, and the items and longest matches found in each text.

    Words of all texts stand one after another with a gap of one between texts.
    """
    get, ids, starts = windows.vocabulary.get, [], [0]
    for text in texts:
        ids.extend([get(w, 0) for w in words_of(text)])
        ids.append(0)
        starts.append(len(ids))
    starts, n = np.array(starts), len(ids)
    items: list[set[str]] = [set() for _ in texts]
    longest: list[list[Match]] = [[] for _ in texts]
    if not len(windows.length):
        return starts, np.zeros(n, bool), items, longest
    ids = np.array(ids + [0] * windows.width, ">u4")
    gaps = np.flatnonzero(ids == 0)
    known = gaps[np.searchsorted(gaps, np.arange(n))] - np.arange(n)  # words in a row that the benchmark has
    suffixes = np.flatnonzero(known >= windows.length.min())
    keys = np.lib.stride_tricks.sliding_window_view(ids, windows.width)[suffixes]
    keys = np.ascontiguousarray(keys).view(windows.low.dtype).ravel()
    order = np.argsort(keys, kind="stable")
    keys, suffixes = keys[order], suffixes[order]
    low, high = np.searchsorted(keys, windows.low, "left"), np.searchsorted(keys, windows.high, "right")
    times = high - low
    which = np.repeat(np.arange(len(low)), times)
    at = suffixes[np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)]
    edges = np.bincount(at, minlength=n + 1) - np.bincount(at + windows.length[which], minlength=n + 1)
    text = np.searchsorted(starts, at, "right") - 1
    for pair in np.unique(text * len(low) + which).tolist():
        own = np.unique(windows.items_at(windows.places_of(pair % len(low))))
        items[pair // len(low)].update(name for i in own if (name := windows.names[i]) is not None)
    order = np.argsort(text, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(text[order])) + 1) if len(order) else ():
        longest[text[own[0]]] = longest_matches(at[own] - starts[text[own[0]]], which[own], windows)
    return starts, np.cumsum(edges)[:n] > 0, items, longest


def blocks(benchmark: DataFrame, width: int, block_words: int) -> Iterator[Windows]:
    """The benchmark's windows in blocks of about ``block_words`` words."""
    held, size, any_block = [], 0, False
    for row in benchmark.select(F.col("item_id").cast("string").alias("item"), "text").toLocalIterator():
        words = words_of(row["text"] or "")
        held.append((row["item"], words))
        size += len(words)
        if size >= block_words:
            yield windows_of(held, width)
            held, size, any_block = [], 0, True
    if held or not any_block:  # also without items: the words of the documents are still counted
        yield windows_of(held, width)


def _block_by_block(docs: DataFrame, benchmark: DataFrame, width: int, block_words: int, step: Callable[[DataFrame, Broadcast], DataFrame]) -> DataFrame:
    """``docs`` after ``step`` with each block of the benchmark, saved before the next block is sent out."""
    sent = None
    for windows in blocks(benchmark, width, block_words):
        if sent:
            docs = saved(docs, "searched-documents")
            sent.destroy()
        sent = docs.sparkSession.sparkContext.broadcast(windows)
        docs = step(docs, sent)
    return docs


def matches(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What every row of ``docs (doc_id, text)`` shares with ``benchmark (item_id, text)``.

    Returns ``doc_id``, ``n_words``, ``passages`` (longest stretches of matched
    words, as first word and end), ``items`` (sorted ids of the items with a
    window in the text) and ``matches`` (the longest verbatim matches: first word and
    end in the text, an item that has them and its first matching word).  A window is ``width`` words in a row of an item, or a
    whole shorter item.  Missing texts have no words.  An item without an id
    still matches but isn't listed.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    empty = "CAST(array() AS {})".format
    schema = f"doc_id {kind}, text string, n_words bigint, passages {PASSAGES}, items array<string>, matches {MATCHES}"
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    places = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("item", pa.string()), ("item_start", pa.int32())]))
    result = docs.selectExpr(
        "doc_id", "text", "0L AS n_words", f"{empty(PASSAGES)} AS passages", f"{empty('array<string>')} AS items", f"{empty(MATCHES)} AS matches"
    )

    def searched(result: DataFrame, windows) -> DataFrame:
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            starts, hit, items, longest = search(texts_of(batch.column("text")), windows.value)
            passages = []
            for i, earlier in enumerate(batch.column("passages").to_pylist()):
                own = hit[starts[i] : starts[i + 1]].copy()
                for p in earlier:
                    own[p["start"] : p["end"]] = True
                turns = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist() if own.any() else []
                passages.append([{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])])
            both = [sorted(new.union(old)) for new, old in zip(items, batch.column("items").to_pylist())]
            matches = [uncovered([tuple(m.values()) for m in old] + new) for new, old in zip(longest, batch.column("matches").to_pylist())]
            matches = [[dict(zip(("start", "end", "item", "item_start"), m)) for m in own] for own in matches]
            columns = [batch.column("doc_id"), batch.column("text"), pa.array(np.diff(starts) - 1), pa.array(passages, spans)]
            columns += [pa.array(both, pa.list_(pa.string())), pa.array(matches, places)]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "passages", "items", "matches"])

        return map_slices(result, run, schema)

    return _block_by_block(result, benchmark, width, block_words, searched).drop("text")


def without_matches(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` without the rows that hold a window of the benchmark; columns as given."""

    def kept(docs: DataFrame, windows) -> DataFrame:
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            starts, hit, _, _ = search(texts_of(batch.column("text")), windows.value)
            return batch.filter(pa.array([not hit[a:b].any() for a, b in zip(starts[:-1], starts[1:])], pa.bool_()))

        return map_slices(docs, run, docs.schema)

    return _block_by_block(docs, benchmark, width, block_words, kept)
