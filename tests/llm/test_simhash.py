import numpy as np
import xxhash

from llm.conftest import rows_of
from tessera.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, marks, most=3):
    label = {i: i for i in ids}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and (marks[i] ^ marks[j]).bit_count() <= most:
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {i: root(i) for i in ids}


def test_equals_all_pairs(odd_docs):
    texts = rows_of(odd_docs, "text")
    marks = {i: plain_fingerprint(r["text"]) for i, r in texts.items()}
    found = rows_of(simhash.near_duplicates(odd_docs), "fp", "component_id")
    assert {i: r["fp"] & (2**64 - 1) for i, r in found.items()} == marks
    assert {i: r["component_id"] for i, r in found.items()} == plain_components(list(texts), marks)


def test_links_connect_as_all_pairs_do(spark):
    rng = np.random.default_rng(1)
    points = [int(p) for p in rng.integers(0, 2**63, 300)]
    for p in points[:60]:  # chains and dense groups of close points
        for _ in range(6):
            p ^= sum(1 << int(b) for b in rng.integers(0, 63, 3))
            points.append(p)
    points = sorted(set(points))
    df = spark.createDataFrame([(p,) for p in points], "fp bigint")
    found = simhash.links(df, 3, shard=20, block=40).collect()
    label = {p: p for p in points}

    def root(p):
        while label[p] != p:
            p = label[p]
        return p

    for r in found:
        assert (r["src"] ^ r["dst"]).bit_count() <= 3
        a, b = sorted((root(r["src"]), root(r["dst"])))
        label[b] = a
    assert {p: root(p) for p in points} == plain_components(points, {p: p for p in points})


def test_one_document_stays(odd_docs, no_docs):
    left = simhash.one_per_group(odd_docs)
    assert left.columns == odd_docs.columns
    groups = {r["component_id"] for r in simhash.near_duplicates(odd_docs).collect()}
    assert {r["doc_id"] for r in left.collect()} == groups
    assert simhash.one_per_group(no_docs).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "x y z"), (2, None)], "doc_id bigint, text string")
    found = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, 1), (1, 1), (None, None), (2, 2)], key=str)


def test_one_row_stays_of_repeated_ids_and_rows(spark):
    rows = [(1, "a b c", 0), (1, "a b c", 0), (2, "a b c", 1), (2, "x y z", 2), (None, "x y z", 3), (None, "other words here", 4), (3, None, 5), (4, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n int")
    left = simhash.one_per_group(docs)
    assert sorted(r["n"] for r in left.collect()) == [0, 2, 4, 5]
