import numpy as np

from llm.conftest import prose, rows_of
from tessera.llm import passages


def test_compact_windows_hold_every_long_subsequence_once():
    hashes = np.random.default_rng(0).integers(0, 40, 60).astype(np.uint64)
    found = passages.compact_windows(hashes, 7)
    for first in range(60):
        for end in range(first + 7, 61):
            holds = [w for w in found if w[0] <= first <= w[1] < end <= w[2]]
            assert len(holds) == 1 and hashes[holds[0][1]] == hashes[first:end].min()


def test_shared_passages_are_found_and_others_are_not(spark):
    texts = {}
    for k in range(30):
        shared = prose(80, 500 + k).split()
        edited = [*shared[:40], "changed", *shared[41:]]
        texts[2 * k] = f"{prose(70, k)} {' '.join(shared)} {prose(60, 100 + k)}"
        texts[2 * k + 1] = f"{prose(90, 200 + k)} {' '.join(edited)}"
    texts |= {100 + k: prose(150, 900 + k) + " " + " ".join(prose(20, 77).split()) for k in range(10)}  # too short a passage
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = rows_of(passages.repeated_passages(docs), "passages")
    hits = [i for i in range(60) if found[i]["passages"]]
    assert len(hits) >= 57
    for i in hits:
        (p,) = found[i]["passages"]
        start = 70 if i % 2 == 0 else 90
        assert abs(p["start"] - start) <= 8 and abs(p["end"] - start - 80) <= 8
    assert not any(found[i]["passages"] for i in range(100, 110))


def test_odd_texts(odd_docs, no_docs):
    found = rows_of(passages.repeated_passages(odd_docs), "copies", "passages")
    assert len(found) == odd_docs.count()
    assert found[0]["copies"] == 2 and found[9]["copies"] == 3
    assert found[12]["passages"] and found[14]["passages"] and found[15]["passages"] and not found[13]["passages"]
    assert passages.repeated_passages(no_docs).count() == 0


def test_every_version_of_an_edited_passage_is_found(spark, monkeypatch):
    """Made-up chains of versions, each with one more word changed, so that only neighbours in a chain are alike."""
    monkeypatch.setattr(passages, "BLOCK", 7)
    texts = []
    for chain in range(6):
        words = prose(70, 300 + chain).split()
        for k in range(25):
            words[(k * 29) % 70] = f"new{chain}x{k}"
            texts.append(f"{prose(30, 1000 + 50 * chain + k)} {' '.join(words)} {prose(20, 2000 + 50 * chain + k)}")
    shingles = [passages.shingles_of(t) for t in texts]
    expected = {}
    for i, own in enumerate(shingles):
        hit = set()
        for j, other in enumerate(shingles):
            hit.update(w for a, b in (passages.repeated_words(own, other, 46) if i != j else []) for w in range(a, b + 4))
        expected[i] = hit
    found = rows_of(passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")), "passages")
    assert sum(map(bool, expected.values())) > 100
    assert {i: {w for p in r["passages"] for w in range(p["start"], p["end"])} for i, r in found.items()} == expected
