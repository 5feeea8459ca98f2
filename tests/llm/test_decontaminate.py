import random
import re

from llm.conftest import prose, rows_of
from tessera.llm import decontaminate


def plain(text, items, width=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        for i in range(max(1, len(item) - width + 1)) if item else ():
            window = item[i : i + width]
            for j in range(len(own) - len(window) + 1):
                if own[j : j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    names.add(name)
    return len(own), len(hit), sorted(n for n in names if n)


def test_equals_plain_search(spark, odd_docs):
    items = [("b", prose(60, 5)), ("a", prose(20, 2)), ("a", "Two, WORDS!"), ("c", None), ("d", ""), (None, "word"), ("e", prose(12, 99)), ("f", "1 2 3"), ("g", "漢字かな")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    texts = rows_of(odd_docs, "text")
    expected = {i: plain(r["text"], items) for i, r in texts.items()}
    for block in (1, 5_000_000):  # one item a block, and all in one
        found = rows_of(decontaminate.matches(odd_docs, benchmark, block_words=block), "n_words", "passages", "items")
        assert {i: (r["n_words"], sum(p["end"] - p["start"] for p in r["passages"]), r["items"]) for i, r in found.items()} == expected
        left = decontaminate.without_matches(odd_docs, benchmark, block_words=block)
        assert left.columns == odd_docs.columns
        assert {r["doc_id"] for r in left.collect()} == {i for i, e in expected.items() if not e[1]}


def longest(text, items, width=10):
    """Stretches of a text that an item has word for word, none inside another, by trying every pair of places."""
    own, found = decontaminate.words_of(text or ""), set()
    for _, item in items:
        item = decontaminate.words_of(item or "")
        for p in range(len(own)):
            for q in range(len(item)):
                n = 0
                while p + n < len(own) and q + n < len(item) and own[p + n] == item[q + n]:
                    n += 1
                if n >= min(width, len(item)):
                    found.add((p, p + n))
    return sorted(m for m in found if not any(o != m and o[0] <= m[0] and m[1] <= o[1] for o in found))


def test_longest_matches_equal_plain_search(spark):
    own = random.Random(0)
    draw = lambda n, kinds="ab": " ".join(own.choice(kinds) for _ in range(n))
    items = [(str(i), draw(own.randrange(1, 30))) for i in range(12)] + [("z", "a " * 25), (None, prose(40, 1)), ("y", prose(40, 1)[30:])]
    texts = [draw(own.randrange(40), "aabbc") for _ in range(60)] + ["a " * 40, f"x {prose(40, 1)} {draw(20)}", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    words = {name: decontaminate.words_of(item) for name, item in items}
    for block in (100, 5_000_000):
        found = rows_of(decontaminate.matches(docs, benchmark, block_words=block), "matches")
        for i, text in enumerate(texts):
            assert [(m["start"], m["end"]) for m in found[i]["matches"]] == longest(text, items), text
            for m in found[i]["matches"]:
                n, item = m["end"] - m["start"], words[m["item"]]
                assert decontaminate.words_of(text)[m["start"] : m["end"]] == item[m["item_start"] : m["item_start"] + n]


def test_empty_tables(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "item_id string, text string")
    found = decontaminate.matches(odd_docs, none).collect()
    assert len(found) == odd_docs.count() and all(not r["items"] and not r["passages"] for r in found)
    assert decontaminate.matches(no_docs, none).count() == 0
    assert decontaminate.without_matches(odd_docs, none).count() == odd_docs.count()
