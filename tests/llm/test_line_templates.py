from collections import Counter

from llm.conftest import prose, rows_of
from tessera.llm import line_templates


def test_recurring_templates_go_and_copies_stay(spark, odd_docs, no_docs):
    body = lambda i: "\n".join(prose(12, 1_000 * i + k) for k in range(4))
    names = "ash birch cedar date elm fir gum hazel iris jute kale lime".split()
    texts = {i: f"{body(i)}\nPosted on {i} May by the site of {names[i]} with all rights reserved\nEnd." for i in range(12)}
    texts |= {100 + i: body(100) for i in range(30)}  # copies
    texts |= {200 + i: body(200) + f"\nown words {names[i]} here" for i in range(12)}  # near copies
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, line string")
    found = rows_of(line_templates.without_recurring_lines(docs), "text", "dropped", "line")
    assert len(found) == len(texts)
    for i in range(12):
        assert found[i]["dropped"] == [4, 5] and found[i]["text"] == body(i)
    for i in texts:
        if i >= 100:
            assert found[i]["text"] == texts[i]


def test_shared_lines_of_similar_pages_go(spark):
    shared = [prose(12, 50 + k) for k in range(10)]
    texts = {i: "\n".join([*shared, prose(12, 3_000 + i)]) for i in range(60)}
    texts |= {100 + i: "\n".join([*shared[:5], *(prose(12, 10 * i + k + 5_000) for k in range(5))]) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = rows_of(line_templates.without_recurring_lines(docs), "dropped")
    assert all(found[i]["dropped"] == list(range(10 if i < 100 else 5)) for i in texts)


def test_footer_goes_also_from_a_large_group_of_edited_copies(spark):
    footer = "All rights reserved by the owners of this site"
    words = [prose(12, 700 + k).split() for k in range(20)]
    texts = {i: f"{prose(40, 9_000 + i)}\n{footer}" for i in range(40)}
    for i in range(300):  # made-up edits: another word in one line
        lines = [[*w[:5], f"edit{chr(97 + i % 26)}{chr(97 + i // 26)}", *w[6:]] if k == i % 20 else w for k, w in enumerate(words)]
        texts[100 + i] = "\n".join([*map(" ".join, lines), footer])
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = rows_of(line_templates.without_recurring_lines(docs), "dropped")
    assert all(found[i]["dropped"] == [1 if i < 100 else 20] for i in texts)


def test_short_lines_count_by_their_exact_text(spark):
    texts = {i: f"Read more\n\n{prose(40, 4_000 + i)}\n \t\nPage {i}\nAdvertisement\n{i}" for i in range(12)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = rows_of(line_templates.without_recurring_lines(docs), "dropped")
    assert all(found[i]["dropped"] == [0, 5] for i in texts)


def test_templates_that_start_alike_are_told_apart(spark):
    names = [f"{a}{b}" for a in "ash birch cedar date elm fir gum hazel".split() for b in ("wood", "field", "ham", "ford", "by")]
    footers = [f"All rights reserved by {n} and the whole team here" for n in names] + [f"All rights reserved for {n} in every land under law" for n in names]
    docs = spark.createDataFrame([(i, f"{prose(40, 6_000 + i)}\n{f}") for i, f in enumerate(footers)], "doc_id bigint, text string")
    found = rows_of(line_templates.without_recurring_lines(docs), "dropped")
    assert all(r["dropped"] == [1] for r in found.values())


def test_equals_a_plain_count_in_blocks(spark, monkeypatch):
    """Few templates a block, and counts that are passed on often, change nothing."""
    texts = [prose(9, 40 + i % 5) + f"\n{prose(30, 8_000 + i)}\nNo {i} of the list" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    own = [[{*line_templates.templates([line])[0].tolist()} for line in text.split("\n")] for text in texts]
    seen = Counter(t for lines in own for t in set().union(*lines))
    want = [[j for j, line in enumerate(lines) if any(seen[t] >= 8 for t in line)] for lines in own]
    monkeypatch.setattr(line_templates, "BLOCK", 10)
    monkeypatch.setattr(line_templates, "HELD", 20)
    found = rows_of(line_templates.without_recurring_lines(docs), "dropped")
    assert [found[i]["dropped"] for i in range(60)] == want and want[0] == [0, 2]


def test_odd_texts_stay(odd_docs, no_docs):
    before = rows_of(odd_docs, "text")
    after = line_templates.without_recurring_lines(odd_docs)
    assert after.columns == [*odd_docs.columns, "dropped"]
    assert {i: r["text"] for i, r in rows_of(after, "text").items()} == {i: r["text"] for i, r in before.items()}
    assert line_templates.without_recurring_lines(no_docs).count() == 0
