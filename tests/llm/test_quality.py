import zlib

import numpy as np

from llm.conftest import prose, rows_of
from tessera.llm import quality


def made_up(n):
    """Texts with labels: shouted ones are bad, also if only their end is."""
    texts, labels = [], []
    for i in range(n):
        text = prose(60 + i % 90, i)
        bad = i % 3 == 0
        texts.append(text[: len(text) // 2] + text[len(text) // 2 :].upper().replace(" ", "!! ") if bad else text)
        labels.append(int(not bad))
    return texts, np.array(labels)


def test_learns_on_held_out_texts():
    texts, labels = made_up(400)
    net = quality.fit(texts[:300], labels[:300])
    scores = net.score(texts[300:], net.pairs())
    assert ((scores >= 0.5) == labels[300:]).mean() > 0.97


def test_chunks_cover_every_filter_position():
    text = prose(300, 1)
    chunks, firsts = quality.chunks_of(["", text, "ab"])
    data = text.encode() + bytes(quality.CHUNK)
    assert firsts.tolist() == [0, 1, len(chunks) - 1]
    for k, chunk in enumerate(chunks[1:-1]):
        assert bytes(chunk) == (data[k * quality.CHUNK :] + bytes(9))[: len(chunk)]


def test_every_row_gets_a_score(spark, odd_docs, no_docs):
    texts, labels = made_up(200)
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    marks = spark.createDataFrame([(i, int(x)) for i, x in enumerate(labels)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    net = quality.train(docs, marks)
    found = quality.scored(odd_docs, net, "quality_score")
    assert found.columns == [*odd_docs.columns, "quality_score"]
    assert all(0 <= r["quality_score"] <= 1 for r in found.collect()) and found.count() == odd_docs.count()
    assert quality.scored(no_docs, net, "quality_score").count() == 0
    assert quality.train(no_docs, marks.limit(0)).score(["x", ""], net.pairs()).tolist() == [0.5, 0.5]
    held = {r["doc_id"]: r["h"] for r in docs.select("doc_id", quality.held_out(docs["doc_id"]).alias("h")).collect()}
    assert held == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in held}


def test_scores_equal_a_plain_convolution():
    net = quality.fit(*made_up(60), rounds=1)
    for text in ["", "ab", "é" * 200, prose(200, 3)]:
        padded = np.frombuffer(text.encode() + bytes(quality.CHUNK + quality.TAPS), np.uint8)
        chunks = range(0, max(1, len(text.encode())), quality.CHUNK)
        response = np.array([[sum(net.taps[k, padded[p + k]] for k in range(quality.TAPS)) for p in range(i, i + quality.CHUNK)] for i in chunks])
        best = np.maximum(response.max(axis=1) + net.bias, 0)
        score = 1 / (1 + np.exp(-(np.concatenate([best.max(axis=0), best.mean(axis=0)]) @ net.out + net.base[0])))
        assert abs(net.score([text], net.pairs())[0] - score) < 1e-5


def test_long_texts_serve_for_training_within_the_bound(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "fit", lambda texts, labels: seen.append(sorted(map(len, texts))))
    # made-up lengths; none of these ids is held out
    ids = [i for i in range(40) if zlib.crc32(str(i).encode()) % 5][:20]
    docs = spark.createDataFrame([(i, "x" * (50_000 if k % 2 else 100)) for k, i in enumerate(ids)] + [(ids[0], None)], "doc_id bigint, text string")
    marks = spark.createDataFrame([(i, 1) for i in ids], "doc_id bigint, quality int")
    quality.train(docs, marks)
    quality.train(docs, marks, size=220_000)
    assert seen[0] == [100] * 10 + [50_000] * 10
    assert 100_000 <= sum(seen[1]) <= 220_000 and max(seen[1]) == 50_000
