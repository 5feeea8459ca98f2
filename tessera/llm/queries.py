"""Named queries over the corpus tables ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each takes the session and the folder of tables, applies one operator to whole
tables, and derives short digests from its results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, divergence, language_id, line_templates, packing, passages, pii, quality, repeats, simhash, url_filter, winnow
from tessera.sources.lines import read_table

URL_RULES = [
    url_filter.Rule("com", "/", True),
    url_filter.Rule("example.com", "/en/", False),
    url_filter.Rule("www.example.com", "/en/", True),
    url_filter.Rule("net", "/es/", False),
    url_filter.Rule("net", "/fr/", False),
]
GOOD_SCORE = 0.3


def vocabulary(folder: str | None = None) -> packing.Vocabulary:
    """The byte-level tokenizer of 50,257 tokens in ``folder``, by default the one that TOKENIZER_DIR names."""
    return packing.Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50_256})


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    groups = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's address with its rule and verdict."""
    return url_filter.judged(read_table(spark, sf_dir, "pages"), URL_RULES).drop("url")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and which items they come from."""
    found = decontaminate.matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("bigint"), lambda n, p: n + p["end"] - p["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("passages") > 0).alias("contaminated"), "passages", "matches",
    )


def lines_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    kept = line_templates.without_recurring_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", F.size("dropped").cast("bigint").alias("n_dropped"), "dropped", "text")


def text_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is left without byte strings that repeat anywhere."""
    found = repeats.without_repeats(read_table(spark, sf_dir, "documents"))
    removed = F.col("n_bytes") - F.length("kept")
    return found.select(
        "doc_id", "n_bytes", removed.cast("bigint").alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 or more words that nearly repeat in another document."""
    found = passages.repeated_passages(read_table(spark, sf_dir, "documents"))
    return found.withColumn("repeated", (F.col("copies") > 1) | (F.size("passages") > 0))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document piece in sequences of 1024 tokens."""
    packed = packing.packed(read_table(spark, sf_dir, "documents"), vocabulary())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", F.col("offset").cast("bigint"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts, places, and terms that give it away."""
    found = pii.personal_data(read_table(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *(count(k.name) for k in pii.KINDS), F.sha2(text(base), 256).alias("base_sha256"), text("spans").alias("spans"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of good quality."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    network = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return quality.scored(docs, network).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def winnowed_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Winnowing fingerprints of every document and its half-replaced copy, and how alike they are."""
    both = winnow.compared(read_table(spark, sf_dir, "documents"))
    return both.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), winnow.as_text("marks").alias("fingerprint"),
        winnow.as_text("edited_marks").alias("edited_fingerprint"), "near_edited", "near_next",
    )


def source_word_use(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far every source's word use departs from other sources and from its language."""
    return divergence.source_divergence(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, learnt from two thirds of those whose language is given."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    identifier = language_id.learn(docs.where(~held_out).select("lang", "text"))
    found = language_id.identified(docs.select("doc_id", "text"), identifier)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "known")
