import re

from llm.conftest import prose, rows_of
from tessera.llm import pii

#: Made-up personal data.
TEXTS = [
    "mail a.b+c@ex-ample.co.uk, or x@y.z_d@e.f now", "@@ a@b a@b.c.@d.e a@.b", "at 10.0.0.1 and 256.1.1.1 and 1.2.3.4.5 and 001.02.3.255",
    "card 4111 1111 1111 1111, bad 4111 1111 1111 1112, 4111-1111-1111-1111-", "0" * 13 + " x 79927398713 " + "4" * 6_000, "call +1 (555) 010-9999. or +49 30 1234567 +12 +1234567890123456",
    "😀 é mail ü@x.de w@x.de 😀 9.9.9.9 +441632960001", None, "", "1 2 3 4 5 6 7 8 9 0 1 2 8", "+1" * 50, "a@b.c" * 40, "5500 0000 0000 0004 5500000000000004",
]


def plain(text):
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, pattern, good in kinds for m in re.finditer(pattern, text or "") if good(m[0])]


def test_values_equal_plain_search(spark, odd_docs, no_docs):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    for df in (docs, odd_docs):
        texts = rows_of(df, "text")
        found = rows_of(pii.personal_data(df), "spans")
        assert {i: [tuple(s) for s in r["spans"] if s["kind"] != "term"] for i, r in found.items()} == {i: plain(r["text"]) for i, r in texts.items()}
    assert pii.personal_data(no_docs).count() == 0


def test_terms_that_give_a_value_away(spark):
    # made-up people and addresses
    texts = [f"note {'abcdefgh'[i]}\nplease ask Quillon at quillon@example.org about the plan {i}" for i in range(6)]
    texts += [f"please ask anybody about the plan of week {'abcdefghijklmnopqrstuvwxyz'[i]}" for i in range(26)]
    texts += ["Quillon wrote to Quillonia about 😀 Quillon"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = pii.personal_data(docs)
    spans = rows_of(found, "spans")
    assert [tuple(s) for s in spans[32]["spans"]] == [("term", 0, 7), ("term", 35, 42)]
    assert not spans[10]["spans"]
    clean = rows_of(pii.sanitised(found), "text")
    assert clean[32]["text"] == "[term] wrote to Quillonia about 😀 [term]"
    assert clean[0]["text"] == "[term] a\nplease ask [term] at [email] about the plan 0"
    assert clean[10]["text"] == texts[10]


def test_terms_anywhere_in_the_document_give_a_value_away(spark):
    # made-up people and addresses
    texts = [f"Velmora vm@example.org {prose(40, i)}\n{prose(40, 50 + i)} and Brandolf left" for i in range(6)]
    texts += [prose(80, 100 + i) + " and somebody left" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = rows_of(pii.personal_data(docs), "spans")
    for i in range(6):
        terms = {texts[i][s["start"] : s["end"]] for s in found[i]["spans"] if s["kind"] == "term"}
        assert {"Velmora", "Brandolf"} <= terms and not terms & {"and", "left", "example", "org"}


def test_a_text_with_very_many_numbers(spark):
    # made-up numbers; every tenth passes the check of card numbers
    text = " x ".join("4111111111111111" if i % 10 == 0 else str(i) for i in range(100_000))
    docs = spark.createDataFrame([(0, text), (1, "+441632960001 " * 700)], "doc_id bigint, text string")
    found = rows_of(pii.with_values(docs), "found")
    for i, row in enumerate(docs.sort("doc_id").collect()):
        assert [(s["kind"], s["start"], s["end"]) for s in found[i]["found"]] == plain(row["text"])
