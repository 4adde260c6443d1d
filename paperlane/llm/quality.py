"""Text quality by how well dictionaries of good and of bad text compress it.

Two Zstandard dictionaries are built from labelled texts, one of each kind. A
text that resembles the good examples becomes smaller with the good
dictionary, and the other way round. The difference of the two compressed
sizes, divided by their sum, becomes a probability through a logistic
curve fitted on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from paperlane.llm.texts import fit_sample, held_out, map_texts, read_table

TRAINING_ROWS = 8_000
DICTIONARY_BYTES = 112 * 1024
SEGMENT_BYTES = 256
LEVEL = 3
PIECE_BYTES = 2048
FRAME_BYTES = 9  # what an empty frame and block take
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve that turns size features into a probability."""

    good: bytes
    bad: bytes
    curve: np.ndarray

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """A function from a column of texts to their scores; it loads the dictionaries on first use."""
        sizes: list[Callable[[pa.Array], np.ndarray]] = []

        def score(texts: pa.Array) -> np.ndarray:
            if not sizes:
                sizes.append(size_features(self.good, self.bad))
            return 1 / (1 + np.exp(-np.clip(sizes[0](texts) @ self.curve, -30, 30)))

        return score


def size_features(good: bytes, bad: bytes) -> Callable[[pa.Array], np.ndarray]:
    """Per text: 1, the normalised size difference, and how small the text becomes at all.

    Every text is compressed whole, in pieces of PIECE_BYTES, so that a long one
    keeps leaning on the dictionary instead of on its own beginning.
    """
    compressors = []
    for content in (good, bad):
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        if content:
            known.precompute_compress(level=LEVEL)
        compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False))

    def features(texts: pa.Array) -> np.ndarray:
        out = np.zeros((len(texts), 3))
        out[:, 0] = 1
        for i, text in enumerate(texts):
            raw = (text.as_py() or "").encode()
            if raw:
                pieces = [raw[k : k + PIECE_BYTES] for k in range(0, len(raw), PIECE_BYTES)]
                with_good, with_bad = (sum(len(c.compress(x)) - FRAME_BYTES for x in pieces) for c in compressors)
                out[i, 1] = (with_bad - with_good) / max(1, with_bad + with_good)
                out[i, 2] = min(with_good, with_bad) / len(raw)
        return out

    return features


def dictionary(texts: list[str], size: int = DICTIONARY_BYTES) -> bytes:
    """All texts where they fit, else the segments from any part of them that most of the rest resembles."""
    data = [text.encode() for text in texts]
    if sum(map(len, data)) + len(data) <= size:
        return b"\n".join(data)
    pieces = [raw[k : k + PIECE_BYTES] for raw in data for k in range(0, len(raw), PIECE_BYTES)]
    return zstandard.train_dictionary(size, pieces, k=SEGMENT_BYTES, d=8, split_point=1.0).as_bytes()


def fit_curve(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method."""
    curve = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ curve, -30, 30)))
        gradient = features.T @ (p - labels) + ridge * curve
        hessian = (features * (p * (1 - p) + 1e-9)[:, None]).T @ features + ridge * np.eye(len(curve))
        step = np.linalg.solve(hessian, gradient)
        curve -= step
        if np.abs(step).max() < 1e-8:
            break
    return curve


def fit(texts: list[str], labels: np.ndarray) -> QualityModel:
    """Build the dictionaries from every other text of each kind and fit the curve on the rest.

    Without labelled texts of both kinds the score is the share of good ones (0 without any).
    """
    built = np.zeros(len(texts), dtype=bool)
    for kind in (0, 1):
        built[np.flatnonzero(labels == kind)[::2]] = True
    curved = ~built
    chosen = [[t for t, y, use in zip(texts, labels, built, strict=True) if use and y == kind and t] for kind in (1, 0)]
    good, bad = map(dictionary, chosen)
    if not good or not bad or len(set(labels[curved])) < 2:
        rate = float(np.clip(labels.mean(), 1e-6, 1 - 1e-6)) if len(labels) else 1e-9
        return QualityModel(good, bad, np.array([np.log(rate / (1 - rate)), 0, 0]))
    rest = pa.array([t for t, use in zip(texts, curved, strict=True) if use], pa.large_string())
    return QualityModel(good, bad, fit_curve(size_features(good, bad)(rest), labels[curved]))


def fit_documents(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on a repeatable sample of at most `max_rows` labelled documents outside the held-out fold."""
    return fit_sample(docs, labels, "quality", max_rows, lambda texts, marks: fit(texts.to_pylist(), marks))


def score_texts(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Score every row's whole text: doc_id, score (0 to 1, higher is better) and predicted.

    A null text counts as empty; an empty text gets the score of no size difference.
    """
    score = model.scorer()

    def compute(texts: pa.Array) -> dict[str, object]:
        scores = score(texts)
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return map_texts(docs, compute, "score double, predicted int")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_documents(docs, read_table(spark, tables_dir, "labels"))
    return score_texts(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
