"""Toxicity scores by logistic regression on hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal: each weight has its own learning rate
and an L1 penalty sets most weights to exactly zero, so what remains is a short
list of (slot, weight) pairs that travels to every task. Features are single
words, adjacent pairs and pairs with one word between them, lower-cased and
hashed into 2**BITS slots.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paperlane.llm import bytescan
from paperlane.llm.texts import filter_texts, fit_sample, held_out, map_texts, read_table

BITS = 24
TRAINING_ROWS = 16_000
TRAINING_BYTES = 1 << 18  # of texts whose features are made at a time
THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse weights; a text's score is the logistic of the bias and its features' weights."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """A function from a column of texts to their scores; it fills its weight table on first use."""
        table: list[np.ndarray] = []

        def score(texts: pa.Array) -> np.ndarray:
            if not table:
                table.append(np.zeros(1 << BITS, dtype=np.float32))
                table[0][self.slots] = self.weights
            out = np.full(len(texts), self.bias)
            for chunk in bytescan.chunks(texts):
                for slots, first in features(chunk):
                    out[chunk.first_row : chunk.first_row + len(chunk)] += bytescan.row_sums(table[0][slots], first)
            return 1 / (1 + np.exp(-np.clip(out, -30, 30)))

        return score


def features(chunk: bytescan.Chunk) -> list[tuple[np.ndarray, np.ndarray]]:
    """Slots of the chunk's words, adjacent pairs and skip pairs, each with the firsts by row."""
    starts, ends, first = bytescan.words(chunk)
    hashes = bytescan.span_hash(bytescan.prefix_hash(bytescan.LOWER_ASCII[chunk.data]), starts, ends)
    shift = np.uint64(64 - BITS)
    found = [((hashes >> shift).astype(np.int64), first)]
    counts = np.diff(first)
    for gap, factor in ((1, 0xA24BAED4963EE407), (2, 0x9FB21C651E98DF25)):
        kept = np.maximum(counts - gap, 0)
        pair_first = np.concatenate(([0], np.cumsum(kept)))
        at = np.arange(pair_first[-1]) + np.repeat(first[:-1] - pair_first[:-1], kept)
        pairs = hashes[at] * np.uint64(factor) + hashes[at + gap]
        found.append(((bytescan.mix(pairs) >> shift).astype(np.int64), pair_first))
    return found


def fit(
    texts: list[str] | pa.Array,
    labels: np.ndarray,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 2.0,
    l2: float = 0.1,
    epochs: int = 3,
    min_texts: int = 8,
) -> ToxicityModel:
    """Train on texts labelled 0 or 1. Without any text every score is 0; with one class only, near that class.

    Features seen in fewer than `min_texts` texts are left out: they would only
    let the model remember single texts.
    """
    if not len(texts):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0, np.float32), -30.0)
    column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())

    def counted() -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
        for chunk in bytescan.chunks(column, TRAINING_BYTES):
            parts = features(chunk)
            yield [
                np.unique(np.concatenate([slots[first[row] : first[row + 1]] for slots, first in parts]), return_counts=True)
                for row in range(len(chunk))
            ]

    # Two passes, so that only features that are used are held in memory, in numbers as short as they
    # can be. The first counts each feature's texts up to `min_texts`.
    number = np.zeros(1 << BITS, dtype=np.min_scalar_type(min_texts))
    for rows in counted():
        for slots, _ in rows:
            number[slots] += number[slots] < min_texts
    used = np.flatnonzero(number >= min_texts)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for rows in counted():
        kept = [number[slots] >= min_texts for slots, _ in rows]
        ends = np.cumsum([np.count_nonzero(x) for x in kept])[:-1]
        at = np.searchsorted(used, np.concatenate([slots[x] for (slots, _), x in zip(rows, kept, strict=True)])).astype(np.int32)
        counts = np.concatenate([counts[x] for (_, counts), x in zip(rows, kept, strict=True)])
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        held += zip(np.split(at, ends), np.split(counts, ends), strict=True)
    del number

    z, n = np.zeros(len(used)), np.zeros(len(used))
    rate = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3))
    bias, bias_n = np.log(rate / (1 - rate)), 1.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(texts)):
            at, counts = held[i]
            zs, ns = z[at], n[at]
            w = weights(zs, ns)
            error = 1 / (1 + np.exp(-np.clip(bias + w @ counts, -30, 30))) - labels[i]
            gradient = error * counts
            grown = ns + gradient * gradient
            z[at] = zs + gradient - (np.sqrt(grown) - np.sqrt(ns)) / alpha * w
            n[at] = grown
            bias_n += error * error
            bias -= 0.1 * error / np.sqrt(bias_n)
    final = weights(z, n)
    kept = np.flatnonzero(final)
    return ToxicityModel(used[kept], final[kept].astype(np.float32), float(bias))


def fit_documents(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on a repeatable sample of at most `max_rows` labelled documents outside the held-out fold."""
    return fit_sample(docs, labels, "toxic", max_rows, fit)


def score_texts(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Score every row's whole text: doc_id, score (0 to 1) and predicted (1 from the threshold on).

    A null text counts as empty and gets the score of the bias alone.
    """
    score = model.scorer()

    def compute(texts: pa.Array) -> dict[str, object]:
        scores = score(texts)
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return map_texts(docs, compute, "score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents scored below the threshold, with all their columns."""
    score = model.scorer()
    return filter_texts(docs, lambda texts: score(texts) < threshold)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_documents(docs, read_table(spark, tables_dir, "labels"))
    return score_texts(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
