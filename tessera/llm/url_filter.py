"""Allow or block web pages by their address: rules first, gradient-boosted trees for the rest.

The trees see only lexical features of the address: lengths, path depth, digit
ratio, character entropy, numbers of parameters, and how often labelled
addresses with the same host suffix are blocked.  They learn from the addresses
that the rules decide.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import saved

TRAIN_ROWS = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "hyphens", "suffix_blocked"]


@dataclass(frozen=True)
class Rule:
    """Judges the pages of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path


def with_address(pages: DataFrame) -> DataFrame:
    """``pages (url)`` with ``host`` and ``path``; both are empty without a ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract("url", pattern, k), F.lit(""))
    return pages.withColumn("host", F.translate(part(1), UPPER, LOWER)).withColumn("path", part(2))


def best_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as ``struct(text, allow)``, or null."""
    found = F.lit(None).cast("struct<text: string, allow: boolean>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def with_features(pages: DataFrame) -> DataFrame:
    """``pages (url, host, path)`` with the lexical features but the suffix statistics, and ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    n = F.greatest(F.length(url), F.lit(1))
    counts = F.transform(
        F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / n
    )
    entropy = F.aggregate(counts, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return pages.withColumns(
        {
            "length": F.length(url),
            "host_length": F.length("host"),
            "depth": F.size(F.split("path", "/")) - 1,
            "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / n,
            "entropy": entropy,
            "parameters": F.length(F.regexp_replace(url, "[^=]", "")),
            "host_labels": F.size(F.split("host", r"\.")),
            "hyphens": F.length(F.regexp_replace("host", "[^-]", "")),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


@dataclass
class UrlModel:
    """The trees and, for each host suffix of the labelled pages, the share of them that is blocked."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked: float

    def with_score(self, featured: DataFrame) -> DataFrame:
        """``featured`` with ``block_score``, the probability that the page is to be blocked."""
        if self.trees is None:
            return featured.withColumn("block_score", F.lit(self.blocked))
        joined = self._joined(featured)
        scored = self.trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(joined))
        return scored.withColumn("block_score", vector_to_array("probability")[1])

    def _joined(self, featured: DataFrame) -> DataFrame:
        return featured.join(F.broadcast(self.suffixes), "suffix", "left").fillna(self.blocked, ["suffix_blocked"])


def train(labelled: DataFrame, rows: int = TRAIN_ROWS) -> UrlModel:
    """Fits the trees to about ``rows`` of the labelled pages (``url, host, path, blocked double``).

    The suffix statistics are of all labelled pages.  Without sampled rows of both
    kinds, every page gets the share of blocked pages as its score.
    """
    pages, blocked = labelled.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    share, every = blocked / pages if pages else 0.0, max(1, pages // rows)
    chosen = with_features(labelled).where(F.pmod(F.xxhash64("url"), F.lit(every)) == 0).repartition(4).cache()
    n, total = chosen.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    smoothed = (F.sum("blocked") + 10 * F.lit(share)) / (F.count("*") + 10)
    suffixes = labelled.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(smoothed.alias("suffix_blocked"))
    model = UrlModel(None, saved(suffixes, "suffix-shares"), share)
    if 0 < total < n:
        rows_in = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(model._joined(chosen))
        model.trees = GBTClassifier(labelCol="blocked", maxDepth=4, maxIter=10, seed=1).fit(rows_in.select("features", "blocked"))
    chosen.unpersist()
    return model


def judged(pages: DataFrame, rules: list[Rule], rows: int = TRAIN_ROWS, threshold: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` (null where a rule decides).

    The longest fitting rule decides; the trees judge pages that no rule fits,
    a missing address among them.  Columns of ``pages`` other than ``page_id``
    and ``url`` are left out.
    """
    found = with_address(pages.select("page_id", "url")).withColumn("best", best_rule(rules))
    decided = found.where("best IS NOT NULL").select("url", "host", "path", (~F.col("best.allow")).cast("double").alias("blocked"))
    scored = train(decided, rows).with_score(with_features(found))
    verdict = F.when(F.coalesce("best.allow", F.col("block_score") < threshold), "allow").otherwise("block")
    return scored.select(
        "page_id", "url", "host", "path", F.col("best.text").alias("rule"), verdict.alias("verdict"),
        F.when(F.col("best").isNull(), F.col("block_score")).alias("block_score"),
    )
