"""The named corpus queries and the pipeline's stages on a small folder of tables made up for the tests."""

import hashlib
import os
import tempfile
import zlib

import pytest

import corpus_pipeline
from llm.conftest import prose, rows_of
from llm.test_decontaminate import plain as benchmark_hits
from llm.test_pii import TEXTS
from llm.test_pii import plain as personal_values
from tessera.llm import packing, queries, simhash

ITEM = prose(40, 900)
FOOTER = "All rights reserved by the makers of this page"


@pytest.fixture(scope="module")
def folder(spark):
    """Good and shouted texts, copies, a footer, a benchmark passage, personal data, and missing and empty texts."""
    texts = [prose(60 + i % 50, i) + "\n" + FOOTER for i in range(90)]
    texts += [prose(70, 200 + i).upper().replace(" ", "!! ") for i in range(40)]
    texts += [texts[0]] * 3 + [f"{prose(30, 300)} {ITEM} {prose(30, 301)}", None, "", *TEXTS]
    root = tempfile.mkdtemp(prefix="tables-")
    rows = [(i, t, None if t is None else len(t), "en" if i % 2 else None, "web") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint, lang string, source string")
    docs.write.parquet(os.path.join(root, "documents.parquet"))
    marks = [(i, int(not 90 <= i < 130)) for i in range(133)]
    spark.createDataFrame(marks, "doc_id bigint, quality int").write.parquet(os.path.join(root, "labels.parquet"))
    spark.createDataFrame([("q1", ITEM), ("q2", "")], "item_id string, text string").write.parquet(os.path.join(root, "benchmark.parquet"))
    return root, texts


def digest(value):
    return hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def test_fingerprints_are_written_as_hex(spark, folder):
    root, texts = folder
    found = rows_of(queries.near_duplicate_documents(spark, root), "fingerprint", "component_id")
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{simhash.fingerprint(t or '') % 2**64:016x}" for i, t in enumerate(texts)}
    assert [found[i]["component_id"] for i in (130, 131, 132)] == [0, 0, 0]


def test_benchmark_digests(spark, folder):
    root, texts = folder
    for r in queries.benchmark_matches(spark, root).collect():
        n, hit, items = benchmark_hits(texts[r["doc_id"]], [("q1", ITEM)])
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (n, hit, len(items), hit > 0)
        assert r["items_sha256"] == digest(",".join(items))


def test_personal_data_digests(spark, folder):
    root, texts = folder
    for r in queries.personal_data(spark, root).collect():
        own = personal_values(texts[r["doc_id"]])
        assert r["base_sha256"] == digest(",".join(f"{k}:{a}:{b}" for k, a, b in own))
        assert [r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]] == [sum(s[0] == k for s in own) for k in ("email", "ip", "card", "phone")]


def test_kept_bytes_digests(spark, folder):
    root, texts = folder
    texts = [(t or "").encode() for t in texts]
    places = {}
    for i, t in enumerate(texts):
        for p in range(len(t) - 199):
            places.setdefault(t[p : p + 200], []).append((i, p))
    gone = [bytearray(len(t)) for t in texts]
    for own in places.values():
        for i, p in own if len(own) > 1 else ():
            gone[i][p : p + 200] = b"\1" * 200
    for r in queries.text_without_repeats(spark, root).collect():
        t, g = texts[r["doc_id"]], bytes(gone[r["doc_id"]])
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(t), sum(g), len([run for run in g.split(b"\0") if run]))
        assert r["kept_sha256"] == digest(bytes(c for c, x in zip(t, g) if not x))


def test_quality_and_language_hold_out_rows(spark, folder):
    root, texts = folder
    crc = [zlib.crc32(str(i).encode()) for i in range(len(texts))]
    found = rows_of(queries.document_quality(spark, root), "held_out", "score", "predicted")
    assert {i: r["held_out"] for i, r in found.items()} == {i: c % 5 == 0 for i, c in enumerate(crc)}
    assert all(r["predicted"] == (r["score"] >= 0.3) for r in found.values())
    found = rows_of(queries.document_languages(spark, root), "held_out", "lang_pred")
    assert {i: r["held_out"] for i, r in found.items()} == {i: c % 3 == 1 for i, c in enumerate(crc)}
    assert found[texts.index(None)]["lang_pred"] == "und"


def test_pipeline_stages(spark, folder):
    root, texts = folder
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizers")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    good = corpus_pipeline.good_documents(spark, docs, root)
    kept = rows_of(good, "text")
    assert len(set(range(90)) & set(kept)) >= 88 and len(set(range(90, 130)) & set(kept)) <= 2
    lines = corpus_pipeline.without_boilerplate(spark, docs, root)
    assert not any(FOOTER in (r["text"] or "") for r in lines.collect()) and lines.count() == len(texts)
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in lines.collect())
    single = rows_of(corpus_pipeline.without_near_duplicates(spark, docs, root), "text")
    assert 0 in single and not {130, 131, 132} & set(single) and set(range(90)) <= set(single)
    clean = rows_of(corpus_pipeline.without_benchmark(spark, docs, root), "text")
    assert set(range(len(texts))) - set(clean) == {133}
    assert all(stage.columns == docs.columns for stage in (good, lines))
    encode = packing.Encoder(queries.vocabulary())
    packed = corpus_pipeline.training_sequences(spark, docs, root).collect()
    assert sum(r["length"] for r in packed) == sum(len(encode(t or "")) // 4 + 1 for t in texts)
    assert corpus_pipeline.run(spark, root).select("doc_id").distinct().count() <= len(set(kept) & set(single) & set(clean))
