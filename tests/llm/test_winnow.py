import re

from llm.conftest import prose, rows_of
from tessera.llm import winnow


def test_marks_are_the_rightmost_smallest_of_each_window(spark):
    docs = spark.createDataFrame([(1, "a b c d e f " * 20), (2, prose(200, 1)), (3, "one"), (4, None)], "doc_id bigint, text string")
    grams = winnow.with_fingerprint(docs, window=1)  # a window of one keeps every hash
    every, some = rows_of(grams, "marks"), rows_of(winnow.with_fingerprint(docs), "marks")
    for i, r in every.items():
        hashes = [m >> 32 for m in r["marks"]]
        chosen = []
        for a in range(max(1, len(hashes) - winnow.WINDOW + 1)):
            window = hashes[a : a + winnow.WINDOW]
            at = a + max(k for k, h in enumerate(window) if h == min(window))
            if at not in chosen:
                chosen.append(at)
        assert [2**32 - 1 - (m & (2**32 - 1)) for m in some[i]["marks"]] == chosen


def test_shared_passage_always_shares_a_mark(spark):
    common = prose(winnow.GRAM + winnow.WINDOW - 1, 7)
    docs = spark.createDataFrame([(i, f"{prose(50 + i, i)} {common} {prose(40, 100 + i)}") for i in range(20)], "doc_id bigint, text string")
    marks = [{m >> 32 for m in r["marks"]} for r in rows_of(winnow.with_fingerprint(docs), "marks").values()]
    assert all(a & b for a in marks for b in marks)


def test_edited_copy_takes_the_next_document(odd_docs, no_docs):
    texts = {i: r["text"] or "" for i, r in rows_of(odd_docs, "text").items()}
    ids = sorted(texts)
    found = rows_of(winnow.compared(odd_docs), "text", "edited", "marks", "edited_marks", "near_edited", "near_next")
    assert found.keys() == texts.keys()
    for k, i in enumerate(ids):
        after, half = texts[ids[(k + 1) % len(ids)]], len(texts[i]) // 2
        assert found[i]["edited"] == texts[i][: len(texts[i]) - half] + after[:half]
        own, other = ({m >> 32 for m in found[j]["marks"]} for j in (i, ids[(k + 1) % len(ids)]))
        assert found[i]["near_next"] == len(own & other) / len(own | other)
        assert 0 <= found[i]["near_edited"] <= 1
    assert found[9]["near_next"] == 1 and found[9]["marks"] == found[10]["marks"]
    assert winnow.compared(no_docs).count() == 0
    assert winnow.compared(odd_docs.where("doc_id = 5")).count() == 1
