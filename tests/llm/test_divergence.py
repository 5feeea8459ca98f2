"""Source divergence against a plain count over documents made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import divergence
from tessera.llm.divergence import PerfectHash, Shard, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(docs, least, top=50):
    """All rows by counting every term of every group one by one."""
    docs = [tuple(v or "" for v in d) for d in docs]
    found = [(lang, source, [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text)]) for lang, source, text in docs]
    seen, count, whole, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, own in found:
        seen[lang].update(set(own))
        count[lang, source].update(own)
        whole[lang].update(own)
        groups[lang].add(source)
    rows = set()
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        share, base = {s: shares(count[lang, s]) for s in sources}, shares(whole[lang])
        for s in sources:
            pairs = [(o, sum(abs(share[s][t] - share[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, share[s][t] - base[t]) for t in kept if count[lang, s][t] and share[s][t] > base[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda v: (-v[1], v[0].encode()))[:most]
                rows |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ordered)}
    return rows


def made_up(n):
    own = random.Random(3)
    words = [f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(100)] + ["Éa", "éa", "漢字", "😀x", "THE", "the"]
    rows = []
    for i in range(n):
        source = own.choice(["a", "b", "b", "b", None, "", "é", "long name"])
        text = own.choice([" ", "-", "7", "\x00", ", "]).join(own.choices(words[own.randrange(50):], k=own.randrange(40)))
        rows.append((own.choice(["en", "en", "fr", None]), source, text))
    return rows + [("xx", "lone", "one two"), ("yy", "a", None), ("yy", "b", "few words"), ("en", "no terms", "1 2 3"), ("en", None, "the " * 4_000)]


def rows(df):
    return [tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect()]


@pytest.mark.parametrize("small", [False, True])
def test_equals_a_plain_count(spark, monkeypatch, small):
    if small:
        # Many shards, blocks, strips and tiles, and counts that are passed on often.
        for name, value in {"WIDTH": 16, "TILE": 2, "HELD_TERMS": 20, "HELD_SLOTS": 50}.items():
            monkeypatch.setattr(divergence, name, value)
    docs = made_up(300)
    # An extra column and one with the name of a helper column.
    df = spark.createDataFrame([(*d, 1, 2) for d in docs], "lang string, source string, text string, n int, slot int").repartition(3)
    got = rows(source_divergence(df, 8, 20, **({"shard_terms": 10, "block_bytes": 500} if small else {})))
    assert len(got) == len(set(got)) and set(got) == plain(docs, 8, 20)


def test_no_documents_and_no_frequent_terms(spark):
    none = spark.createDataFrame([], "lang string, source string, text string")
    assert rows(source_divergence(none)) == []
    few = spark.createDataFrame([("en", "a", "x"), ("en", "b", "y")], "lang string, source string, text string")
    assert sorted(rows(source_divergence(few))) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(0, 2**63, 5_000).astype(np.uint64)
    assert sorted(PerfectHash(keys).numbers(keys)) == list(range(5_000))
    assert len(PerfectHash(keys[:0]).numbers(keys)) == 5_000


def test_shard_knows_its_own_terms_only():
    known = [f"t{i}".encode() for i in range(3_000)]
    shard = Shard(known)
    numbers = shard.numbers(known)
    assert sorted(numbers) == list(range(3_000)) and shard.terms[numbers[17]].as_py() == b"t17"
    assert set(shard.numbers([f"other{i}".encode() for i in range(3_000)])) == {-1}
