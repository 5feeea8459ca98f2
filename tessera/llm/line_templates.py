"""Boilerplate lines that recur across documents, found with a tree of log templates.

A line's place in the tree is fixed by its number of tokens and its first
``DEPTH`` tokens, tokens with digits counting as the same variable field.  A leaf
holds many templates.  Each is what its lines have in common besides one variable
field: one of the ``FIELDS`` stretches that the rest of a line is cut into, or
the words that start with a capital letter, if that is no more than a fifth of the line.
Lines of one or two tokens are templates by their exact text.  Blank lines have
no template.

A template recurs when it appears in ``FAMILIES`` or more documents of which no two
are copies of each other.  Lines that recur only among edited copies are left for
document deduplication to judge.  Two texts are copies if ``COPIES`` of their pairs
of neighbouring words are the same, judged by a sketch of each text.  Pages that
share most of their lines but have a line of their own aren't copies.

Texts are never shuffled.  They are read three times: to count templates, to compare
the texts of frequent ones, and to mark the lines of recurring ones.  The last two
have the templates' hashes broadcast, in blocks of ``BLOCK`` with a pass for each,
and only look at lines in the leaves of these templates.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import saved, slices, texts_of

DEPTH, FIELDS, VARIABLE, FAMILIES = 3, 5, 0.2, 8
COPIES, BINS = 0.87, 256
BLOCK, HELD = 8_000_000, 200_000
_NUMBER = re.compile("[0-9]")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def sketch(text: str) -> np.ndarray:
    """``BINS`` bytes: one of the smallest hash in each bin of the text's word pairs, 0 for an empty bin."""
    words = text.encode("utf-8", "surrogatepass").split()
    pairs = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) > 1:
        pairs = (pairs[:-1] ^ (pairs[:-1] >> np.uint64(29))) * _ODD + pairs[1:]
    pairs = (pairs ^ (pairs >> np.uint64(32))) * _ODD
    least = np.full(BINS, 2**64 - 1, np.uint64)
    np.minimum.at(least, (pairs >> np.uint64(32)) % np.uint64(BINS), pairs)
    return np.where(least == 2**64 - 1, 0, 1 + (least ^ (least >> np.uint64(17))) % np.uint64(255)).astype(np.uint8)


def are_copies(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether the text of the sketch ``own`` is a copy of those of ``others``, one in each row."""
    used = (own | others) != 0
    return ((own == others) & used).sum(axis=1) >= COPIES * used.sum(axis=1)


def _general(tokens: list[str]) -> list[str]:
    return ["<*>" if _NUMBER.search(t) else t for t in tokens]


def leaf(line: str) -> int:
    """The hash of a stripped line's place in the tree; for lines of one or two tokens, of the whole line."""
    start = line.split(" ", DEPTH)[:DEPTH]
    if len(start) > 2 and _NUMBER.search(line):
        start = _general(start)
    return xxhash.xxh3_64_intdigest(f"{line.count(' ')} {' '.join(start)}")


def _fields(line: str) -> tuple[int, ...]:
    """Hashes of the stretches of a stripped line after its first tokens, and of them all without names; 0 if there are none, or too many."""
    tokens = line.split(" ")
    if _NUMBER.search(line):
        tokens = _general(tokens)
    n, digest = len(tokens) - DEPTH, xxhash.xxh3_64_intdigest
    ends = [DEPTH + n * i // FIELDS for i in range(FIELDS + 1)]
    rest = tokens[DEPTH:]
    names = [t for t in rest if t[:1].isupper()]
    plain = digest(" ".join(["<A>" if t[:1].isupper() else t for t in rest])) if 0 < len(names) <= VARIABLE * len(tokens) else 0
    return (*[digest(" ".join(tokens[a:b])) for a, b in zip(ends, ends[1:])], plain)


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * _ODD
    return (keys ^ (keys >> np.uint64(29))).view(np.int64)


def templates(texts: list[str], leaves: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each template of each line, with the places of its text and its line, and its leaf.

    Only lines in the sorted ``leaves`` are looked at, if these are given.
    """
    lines = [(i, j, own) for i, text in enumerate(texts) for j, line in enumerate(text.split("\n")) if (own := line.strip())]
    place = np.fromiter((leaf(own) for *_, own in lines), np.uint64, len(lines)).view(np.int64)
    some = np.arange(len(lines)) if leaves is None else np.flatnonzero(_known(leaves, place))
    lines, place = [lines[k] for k in some.tolist()], place[some]
    n = np.array([own.count(" ") + 1 for *_, own in lines], np.int64)
    long = np.flatnonzero(n > 2)
    fields = np.zeros((len(lines), FIELDS + 1), np.uint64)
    fields[long] = np.array([_fields(lines[k][2]) for k in long.tolist()], np.uint64).reshape(-1, FIELDS + 1)
    stretches = fields[:, :FIELDS] * (_ODD * np.arange(1, 2 * FIELDS, 2, dtype=np.uint64))
    whole = place.view(np.uint64) + stretches.sum(axis=1, dtype=np.uint64)
    found, owner = [_mixed(whole)], [np.arange(len(lines))]
    for i in range(FIELDS):
        size = (n - DEPTH) * (i + 1) // FIELDS - (n - DEPTH) * i // FIELDS
        own = np.flatnonzero((n > 2) & (size > 0) & (size <= VARIABLE * n))
        found.append(_mixed(whole[own] - stretches[own, i] + np.uint64(i + 1)))
        owner.append(own)
    own = np.flatnonzero(fields[:, FIELDS])
    found.append(_mixed(place.view(np.uint64)[own] + fields[own, FIELDS] * np.uint64(3)))
    owner = np.concatenate([*owner, own])
    text, line = (np.array([entry[k] for entry in lines], np.int64)[owner] for k in (0, 1))
    return np.concatenate(found), text, line, place[owner]


def _frequent(docs: DataFrame, families: int) -> DataFrame:
    """``(template, leaf)`` of the templates that at least ``families`` different texts have."""

    def rows(held: dict[tuple, set]) -> pa.RecordBatch:
        each = np.array(list(held), np.int64).reshape(-1, 2)
        template, leaf = np.repeat(each, [len(k) for k in held.values()], axis=0).T
        keys = np.fromiter((k for own in held.values() for k in own), np.int64, len(template))
        return pa.RecordBatch.from_arrays([pa.array(template), pa.array(leaf), pa.array(keys)], ["template", "leaf", "key"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # More than ``families`` texts of a template tell nothing new.
        held = defaultdict(set)
        for batch in batches:
            for part in slices(batch):
                texts = list(set(texts_of(part.column("text"))))
                keys = np.array([xxhash.xxh3_64_intdigest(t.encode("utf-8", "surrogatepass")) for t in texts], np.uint64).view(np.int64).tolist()
                hashes, text, _, leaf = templates(texts)
                for template, i in zip(zip(hashes.tolist(), leaf.tolist()), text.tolist()):
                    own = held[template]
                    if len(own) < families:
                        own.add(keys[i])
                if len(held) > HELD:
                    yield rows(held)
                    held.clear()
        yield rows(held)

    seen = docs.select("text").mapInArrow(run, "template bigint, leaf bigint, key bigint").repartition("template", "leaf")
    return seen.groupBy("template", "leaf").agg(F.count_distinct("key").alias("n")).where(F.col("n") >= families).select("template", "leaf")


def _blocks(templates: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted hashes and leaves of the saved ``templates (template, leaf)``, in blocks of about ``BLOCK``."""
    blocks = -(-templates.count() // BLOCK)
    for block in range(blocks):
        own = templates.where(F.pmod("template", F.lit(blocks)) == block).toArrow()
        yield np.unique(own["template"].to_numpy()), np.unique(own["leaf"].to_numpy())


def _known(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return table[np.minimum(np.searchsorted(table, hashes), len(table) - 1)] == hashes


def _unlike(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray], families: int) -> DataFrame:
    """``(template, leaf, sketch)``: for each frequent template, up to ``families`` texts of every task's rows, no two of them copies."""
    table = docs.sparkSession.sparkContext.broadcast(frequent)

    def rows(held: dict[tuple, list]) -> pa.RecordBatch:
        template, leaf = np.repeat(np.array(list(held), np.int64).reshape(-1, 2), [len(s) for s in held.values()], axis=0).T
        sketches = pa.array([s for own in held.values() for s in own], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(template), pa.array(leaf), sketches], ["template", "leaf", "sketch"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for batch in batches:
            for part in slices(batch):
                texts = list(set(texts_of(part.column("text"))))
                hashes, text, _, leaf = templates(texts, table.value[1])
                some = _known(table.value[0], hashes)
                sketches = {i: sketch(texts[i]).tobytes() for i in np.unique(text[some]).tolist()}
                for template, i in zip(zip(hashes[some].tolist(), leaf[some].tolist()), text[some].tolist()):
                    size += _add_unlike(held[template], sketches[i], families)
                if size > HELD:
                    yield rows(held)
                    held, size = defaultdict(list), 0
        yield rows(held)

    return docs.select("text").mapInArrow(run, "template bigint, leaf bigint, sketch binary")


def _add_unlike(held: list[bytes], new: bytes, families: int) -> bool:
    """Adds ``new`` to ``held`` unless there are ``families`` sketches already or one is of a copy."""
    if len(held) >= families or new in held:
        return False
    if held and are_copies(np.frombuffer(new, np.uint8), np.frombuffer(b"".join(held), np.uint8).reshape(-1, BINS)).any():
        return False
    held.append(new)
    return True


def recurring_templates(docs: DataFrame, families: int = FAMILIES) -> DataFrame:
    """``(template, leaf)``: hashes of the templates that ``families`` or more of the ``docs (text)`` have, no two of them copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, []
        for batch in batches:
            found = []
            for *template, own in zip(*(batch.column(c).to_pylist() for c in ("template", "leaf", "sketch"))):
                if template != last:
                    last, held = template, []
                if _add_unlike(held, own, families) and len(held) == families:
                    found.append(template)
            yield pa.RecordBatch.from_arrays([pa.array([t[k] for t in found], pa.int64()) for k in (0, 1)], ["template", "leaf"])

    frequent = saved(_frequent(docs, families), "frequent-templates")
    whole = docs.sparkSession.createDataFrame([], "template bigint, leaf bigint")
    for block in _blocks(frequent):
        unlike = _unlike(docs, block, families).repartition("template", "leaf").sortWithinPartitions("template", "leaf", "sketch")
        whole = whole.unionByName(saved(unlike.mapInArrow(run, "template bigint, leaf bigint"), "recurring-templates"))
    return whole


def _marked(docs: DataFrame, recurring: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``docs (row, text, lines)`` with the numbers of the lines that fit a recurring template added to ``lines``."""
    table = docs.sparkSession.sparkContext.broadcast(recurring)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, text, line, _ = templates(texts_of(part.column("text")), table.value[1])
                some, lines = _known(table.value[0], hashes), [set(own) for own in part.column("lines").to_pylist()]
                for i, j in zip(text[some].tolist(), line[some].tolist()):
                    lines[i].add(j)
                marked = pa.array([sorted(own) for own in lines], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("text"), marked], ["row", "text", "lines"])

    return docs.mapInArrow(run, docs.schema)


def without_recurring_lines(docs: DataFrame, column: str = "dropped", families: int = FAMILIES) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text`` and their numbers, from 0, in the new ``column``.

    Other columns and all rows stay.  A missing text stays missing.
    """
    others = [c for c in docs.columns if c != "text"]
    marked = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), "text", F.expr("CAST(array() AS array<int>)").alias("lines"))
    for i, block in enumerate(_blocks(saved(recurring_templates(docs, families), "all-recurring-templates"))):
        marked = _marked(saved(marked, "marked-lines") if i else marked, block)
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("lines", i))
    text = F.when(F.size("lines") == 0, F.col("text")).otherwise(F.array_join(kept, "\n"))
    return marked.select(*(text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns), F.col("lines").alias(column))
