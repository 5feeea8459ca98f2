import random

from llm.conftest import rows_of
from tessera.llm import repeats


def plain(texts, length):
    """Removed byte ranges of each text, by looking at every window."""
    seen = {}
    for i, t in texts.items():
        for s in range(len(t) - length + 1):
            seen.setdefault(t[s : s + length], []).append((i, s))
    gone = {i: bytearray(len(t)) for i, t in texts.items()}
    for places in seen.values():
        if len(places) > 1:
            for i, s in places:
                gone[i][s : s + length] = b"\x01" * length
    return gone


def check(docs, length, crowd):
    texts = {i: (r["text"] or "").encode() for i, r in rows_of(docs, "text").items()}
    found = rows_of(repeats.without_repeats(docs, length, crowd), "n_bytes", "kept", "removed")
    assert found.keys() == texts.keys()
    for i, gone in plain(texts, length).items():
        mine = bytearray(len(gone))
        for r in found[i]["removed"]:
            mine[r["start"] : r["end"]] = b"\x01" * (r["end"] - r["start"])
        assert mine == gone, i
        assert bytes(found[i]["kept"]) == bytes(b for b, g in zip(texts[i], gone) if not g)
        assert found[i]["n_bytes"] == len(gone)


def test_equals_plain_search_on_odd_texts(odd_docs, no_docs):
    check(odd_docs, 200, 3_000)
    assert repeats.without_repeats(no_docs).count() == 0


def test_overlapping_and_crowded_repeats(spark):
    own = random.Random(4)
    letters = lambda n, kinds="abcd": "".join(own.choice(kinds) for _ in range(n))
    common, other = letters(90), letters(140)
    texts = [letters(own.randrange(120)) + common[own.randrange(20) :] + letters(own.randrange(120)) for _ in range(60)]
    texts += [letters(50) + other[own.randrange(60) :][: own.randrange(40, 120)] + letters(30, "a\0") for _ in range(40)]
    texts += ["ab" * 400, "ab" * 300 + "c", "a" * 39, "a" * 41, other, other]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    for crowd in (3, 3_000):  # window by window, and by suffix arrays
        check(docs, 50, crowd)


def test_repeats_inside_one_run(spark):
    own = random.Random(5)
    letters = lambda n: "".join(own.choice("abcdefgh") for _ in range(n))
    line = letters(150)
    texts = ["a" * 300, "b" * 200, "c" * 201, letters(400) + (line * 3)[:400] + letters(300), letters(90) + "xyz" * 80 + letters(90), letters(900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    check(docs, 200, 3_000)
    found = rows_of(repeats.without_repeats(docs), "kept")
    assert [len(found[i]["kept"]) for i in range(3)] == [0, 200, 0]


def test_intervals_hold_all_occurrences_with_different_left_bytes():
    import numpy as np

    # suffixes: two share 9, all four share 5; the deeper pair has equal bytes before it
    found = list(repeats.intervals(np.array([5, 9, 5]), np.array([1, 2, 2, 3])))
    assert found == [(5, 0, 4)]
    found = list(repeats.intervals(np.array([5, 9, 5]), np.array([1, 2, 4, 3])))
    assert found == [(9, 1, 3), (5, 0, 4)]
