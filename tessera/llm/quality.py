"""Text quality from raw bytes: a small convolutional network in NumPy.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it.
Each learned filter looks at ``TAPS`` neighbouring bytes; a chunk keeps a
filter's largest response, and the text keeps the largest and the mean response
of its chunks.  A logistic unit turns these into the probability that the text
is good.  Only the text's bytes are ever an input.

Convolving one-hot bytes is a table lookup, so scoring needs two lookups for a
byte position: tables for pairs of neighbouring bytes are made once from the
learned weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.llm.shared import map_slices, saved, texts_of

TAPS, FILTERS, CHUNK = 4, 8, 256
BLOCK = 2_048
TRAIN_ROWS, TRAIN_BYTES = 4_000, 16_000_000


def chunks_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every chunk's bytes, one row each, and the first chunk of each text.

    Neighbouring chunks share ``TAPS - 1`` bytes, so no filter position is
    lost.  Zeros fill the last chunk; an empty text has one chunk of zeros.
    """
    rows, firsts, n = [], [], 0
    for text in texts:
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        count = max(1, -(-len(data) // CHUNK))
        padded = np.zeros(count * CHUNK + TAPS - 1, np.uint8)
        padded[: len(data)] = data
        rows.append(np.lib.stride_tricks.sliding_window_view(padded, CHUNK + TAPS - 1)[::CHUNK])
        firsts.append(n)
        n += count
    return np.concatenate(rows), np.array(firsts)


@dataclass
class Network:
    """``taps``: (TAPS, 256, FILTERS) weights; ``bias``: one per filter; ``out``: weights of the pooled responses; ``base``: its bias."""

    taps: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    base: np.ndarray

    def pairs(self) -> list[np.ndarray]:
        """Responses to every pair of neighbouring bytes, for taps 0 and 1, and 2 and 3."""
        return [(self.taps[k][:, None] + self.taps[k + 1][None]).reshape(65_536, FILTERS) for k in (0, 2)]

    def strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each filter responds most in each chunk, and that response without the bias."""
        where = np.empty((len(chunks), FILTERS), np.int64)
        largest = np.empty((len(chunks), FILTERS), np.float32)
        for i in range(0, len(chunks), BLOCK):
            response = sum(self.taps[k].take(chunks[i : i + BLOCK, k : k + CHUNK], axis=0) for k in range(TAPS))
            where[i : i + BLOCK] = response.argmax(axis=1)
            largest[i : i + BLOCK] = response.max(axis=1)
        return where, largest

    def score(self, texts: list[str], pairs: list[np.ndarray], block: int = BLOCK) -> np.ndarray:
        chunks, firsts = chunks_of(texts)
        largest = np.empty((len(chunks), FILTERS), np.float32)
        for i in range(0, len(chunks), block):
            part = chunks[i : i + block].astype(np.int32)
            both = part[:, :-1] * 256 + part[:, 1:]
            response = pairs[0].take(both[:, :CHUNK], axis=0)
            response += pairs[1].take(both[:, 2 : CHUNK + 2], axis=0)
            largest[i : i + block] = response.max(axis=1)
        return self.combine(np.maximum(largest + self.bias, 0), firsts)[1]

    def combine(self, responses: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pooled responses of each text, and its probability."""
        counts = np.diff(np.append(firsts, len(responses)))[:, None]
        pooled = np.hstack([np.maximum.reduceat(responses, firsts), np.add.reduceat(responses, firsts) / counts])
        return pooled, 1 / (1 + np.exp(-np.clip(pooled @ self.out + self.base, -30, 30)))


def fit(texts: list[str], labels: np.ndarray, rounds: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 0) -> Network:
    """A network trained by Adam on whole texts; both classes weigh the same."""
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels, np.float64)
    net = Network(
        rng.normal(0, 0.1, (TAPS, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), rng.normal(0, 0.1, 2 * FILTERS), np.zeros(1)
    )
    if not len(texts) or labels.min() == labels.max():
        net.out[:], net.base[:] = 0, 4 if len(texts) and labels.max() else 0
        return net
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    moments = [[np.zeros_like(p, np.float64), np.zeros_like(p, np.float64)] for p in (net.taps, net.bias, net.out, net.base)]
    step = 0
    for _ in range(rounds):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            own = order[start : start + batch]
            chunks, firsts = chunks_of([texts[i] for i in own])
            where, largest = net.strongest(chunks)
            responses = np.maximum(largest + net.bias, 0)
            pooled, p = net.combine(responses, firsts)
            error = (p - labels[own]) * weight[own] / len(own)
            counts = np.diff(np.append(firsts, len(chunks)))
            text = np.repeat(np.arange(len(own)), counts)
            back = np.outer(error, net.out)
            top = responses == pooled[text, :FILTERS]
            d = (back[text, :FILTERS] * top + back[text, FILTERS:] / counts[text, None]) * (responses > 0)
            d_taps = np.zeros(net.taps.shape)
            for k in range(TAPS):
                np.add.at(d_taps[k], (chunks[np.arange(len(chunks))[:, None], where + k], np.arange(FILTERS)), d)
            step += 1
            grads = (d_taps, d.sum(0), pooled.T @ error + 1e-4 * net.out, error.sum(keepdims=True))
            for value, grad, m in zip((net.taps, net.bias, net.out, net.base), grads, moments):
                m[0] += 0.1 * (grad - m[0])
                m[1] += 0.001 * (grad**2 - m[1])
                value -= (rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)).astype(value.dtype)
    return net


def held_out(doc_id) -> F.Column:
    """True for the fifth of documents that never serve for training."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, size: int = TRAIN_BYTES) -> Network:
    """A network fitted to about ``rows`` labelled documents of together at most ``size`` bytes, none held out.

    A hash picks the documents, so long ones have the same chance as short
    ones; where they are too large together, fewer are taken.  ``labels (doc_id,
    quality)`` may cover a part of the documents; rows with a missing id, label
    or text aren't used.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull()).select("doc_id", "quality")
    every = max(1, usable.count() // rows)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    sample = docs.select("doc_id", "text").where(F.octet_length("text") <= size).join(F.broadcast(chosen), "doc_id")
    sample = saved(sample.withColumn("turn", F.xxhash64("doc_id", "text", F.lit(1))), "training-texts")
    sizes = sample.select("turn", F.octet_length("text").alias("size")).toPandas().sort_values("turn", ignore_index=True)
    fits = sizes["turn"][sizes["size"].cumsum() <= size]
    frame: pd.DataFrame = sample.where(F.col("turn") <= int(fits.max() if len(fits) else -(2**63))).toPandas()
    frame = frame.sort_values(["doc_id", "quality", "text"])
    return fit(frame["text"].tolist(), frame["quality"].to_numpy())


def scored(docs: DataFrame, network: Network, column: str = "score") -> DataFrame:
    """``docs`` with each text's probability of good quality in a new last column; missing texts count as empty."""
    network = docs.sparkSession.sparkContext.broadcast(network)
    tables: list[np.ndarray] = []

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not tables:
            tables.extend(network.value.pairs())
        scores = network.value.score(texts_of(batch.column("text")), tables)
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, column])

    return map_slices(docs, run, StructType([*docs.schema.fields, StructField(column, DoubleType())]))
