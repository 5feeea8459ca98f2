"""Language identification against a plain Kneser-Ney model, and on held-out real documents."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.conftest import prose, rows_of

from tessera.llm import language_id
from tessera.llm.language_id import chances, identified, learn, sequences, smoothed

ENGLISH = "the river and the stone, of winter and harbour with a lantern that the signal of morning shows".split()
GERMAN = "der fluss und der stein, von winter und hafen mit einer laterne die das zeichen am morgen zeigt größer".split()


def made_up(words, n, seed):
    own = np.random.default_rng(seed)
    return [" ".join(own.choice(words, 30)) for _ in range(n)]


def plain_sequences(text):
    """Each symbol of a word and its end, after up to three symbols of the same word."""
    found, word = [], [0, 0, 0]
    for c in text + " ":
        low = c.lower()[0] if c.isalpha() else ""
        symbol = 0 if not low else ord(low) - 96 if "a" <= low <= "z" else 27 + ord(low) % 37
        if symbol or word[-1]:
            found.append((*word[-3:], symbol))
        word = [*word, symbol] if symbol else [0, 0, 0]
    return found


def plain_chance(counts, sequence):
    """Interpolated Kneser-Ney probability by its recursive definition."""
    if not sequence:
        return 1 / 64
    own = counts[len(sequence)]
    sizes = Counter(own.values())
    discount = sizes[1] / (sizes[1] + 2 * sizes[2]) if sizes[1] and sizes[2] else 0.5
    after = [n for s, n in own.items() if s[:-1] == sequence[:-1]]
    lower = plain_chance(counts, sequence[1:])
    if not after:
        return lower
    return (max(own[sequence] - discount, 0) + discount * len(after) * lower) / sum(after)


def test_model_equals_its_definition():
    text = "\n".join(made_up(ENGLISH + GERMAN, 40, 1)) + "\n123 Ünï 漢字 x\x00y"
    counts = defaultdict(Counter, {4: Counter(plain_sequences(text))})
    for length in (3, 2, 1):
        counts[length] = Counter(s[1:] for s in counts[length + 1])
    keys = sequences(text)
    code = lambda s: sum(v << (6 * i) for i, v in enumerate(reversed(s)))
    assert sorted(keys) == sorted(map(code, plain_sequences(text)))
    levels = smoothed(*np.unique(keys, return_counts=True))
    some = sorted(counts[4])[::7] + plain_sequences("zebra quilt 12 µß the")
    got = chances(levels, np.array([code(s) for s in some], np.uint32))
    assert got == pytest.approx([math.log(plain_chance(counts, s)) for s in some])


@pytest.mark.parametrize("model_bytes", [language_id.MODEL_BYTES, 1])
def test_odd_documents(spark, odd_docs, no_docs, monkeypatch, model_bytes):
    monkeypatch.setattr(language_id, "MODEL_BYTES", model_bytes)
    texts = [("en", t) for t in made_up(ENGLISH, 60, 2)] + [("de", t) for t in made_up(GERMAN, 60, 3)] + [(None, "x"), ("fr", None), ("it", "123")]
    identifier = learn(spark.createDataFrame(texts, "lang string, text string"))
    assert identifier.languages == ["de", "en"] and len(list(identifier.blocks())) == (1 if model_bytes > 1 else 2)
    got = identified(odd_docs, identifier)
    assert got.columns == ["doc_id", "text", "key", "n_chars", "lang_pred", "score", "known"]
    rows = rows_of(got, "text", "lang_pred", "score", "known")
    assert len(rows) == odd_docs.count()
    for r in rows.values():
        letters = any(c.isalpha() for c in r["text"] or "")
        assert (r["lang_pred"] == "und") == (not letters) and 0 <= r["score"] <= 1 and (letters or not r["known"])
    new = spark.createDataFrame([(1, made_up(ENGLISH, 1, 9)[0]), (2, made_up(GERMAN, 1, 9)[0]), (3, "漢字かな交じり文 " * 40)], "doc_id int, text string")
    rows = rows_of(identified(new, identifier), "lang_pred", "known")
    assert [(rows[i]["lang_pred"], rows[i]["known"]) for i in (1, 2)] == [("en", True), ("de", True)] and not rows[3]["known"]
    assert identified(no_docs, identifier).collect() == []
    assert {r["lang_pred"] for r in identified(odd_docs, learn(no_docs.withColumn("lang", F.lit("en")))).collect()} == {"und"}


def test_every_learning_text_counts(spark):
    texts = [("en", t) for t in made_up(ENGLISH, 60, 2)] + [("de", t) for t in made_up(GERMAN, 60, 3)]
    identifier = learn(spark.createDataFrame(texts, "lang string, text string"))
    for lang, levels in zip(identifier.languages, identifier.models):
        want = np.unique(np.concatenate([sequences(t) for own, t in texts if own == lang]), return_counts=True)
        for got, expected in zip(levels, smoothed(*want)):
            assert np.array_equal(got.keys, expected.keys) and np.allclose(got.chance, expected.chance, atol=1e-5)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("lang IS NOT NULL AND text IS NOT NULL")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    rows = identified(docs.where(held_out), learn(docs.where(~held_out))).select("lang", "lang_pred", "known").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    assert np.mean([r["known"] for r in rows]) > 0.95
