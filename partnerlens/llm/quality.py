"""Quality classifier: a factorisation machine over hashed words, structure statistics and text size.

Besides a weight, every feature has a short vector; the product of two vectors weighs the pair of features. Over all
pairs that sum equals half the square of the summed vectors minus the summed squares, so scoring takes time linear in
the features. The model learns from a bounded sample of labelled rows and then scores every document where it is read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlens.llm.common import labelled_sample, per_text

#: Most labelled rows per class that the model learns from.
SAMPLE_ROWS = 3000
BUCKETS = 1024
RANK = 8
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_PLAIN = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or chr(b).isspace())


def structure(text: str, data: bytes, words: list[bytes]) -> list[float]:
    """Shares between 0 and 1 that describe a text's form, whatever its language, and its size."""
    n, size = max(1, len(words)), max(1, len(data))
    lines = text.split("\n")
    counts: dict[bytes, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    return [
        np.log1p(len(words)) / 12, np.log1p(len(text)) / 15, min(1.0, size / n / 20), len(text) / size,
        (size - len(data.translate(None, _UPPER))) / size, (size - len(data.translate(None, _DIGITS))) / size,
        len(data.translate(None, _PLAIN)) / size,
        len(counts) / n, max(counts.values(), default=0) / n, sum(a == b for a, b in pairwise(words)) / n,
        sum(len(w) == 1 for w in words) / n, len(set(lines)) / len(lines), min(1.0, len(lines) / n),
        sum(w[-1] in b".,;:" for w in words) / n,
    ]


N_FEATURES = BUCKETS + 14


def features(text: str | None) -> np.ndarray:
    """Feature row of a text: word counts by hash bucket, scaled to length one, and the structure statistics."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    buckets = np.fromiter(map(crc32, words), np.uint32, len(words)) % BUCKETS
    counts = np.bincount(buckets, minlength=BUCKETS).astype(np.float32)
    row = np.empty(N_FEATURES, np.float32)
    row[:BUCKETS] = counts / max(1.0, float(np.sqrt(counts @ counts)))
    row[BUCKETS:] = structure(text, data, words)
    return row


@dataclass
class FactorisationMachine:
    """Bias, one weight and one short vector per feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        summed = x @ self.vectors
        return self.bias + x @ self.weights + 0.5 * ((summed ** 2).sum(1) - (x ** 2) @ (self.vectors ** 2).sum(1))

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 0.02, decay: float = 1e-5,
        seed: int = 7) -> FactorisationMachine:
    """Minimise the logistic loss with Adam; both classes weigh the same. One class only gives a constant score."""
    model = FactorisationMachine(0.0, np.zeros(x.shape[1], np.float32),
                                 np.random.default_rng(seed).normal(0, 0.02, (x.shape[1], RANK)).astype(np.float32))
    if len(np.unique(y)) < 2:
        model.bias, model.vectors = (-30.0 if len(y) and y[0] == 0 else 30.0), model.vectors * 0
        return model
    share = np.where(y == 1, 0.5 / (y == 1).mean(), 0.5 / (y == 0).mean())
    params = [np.zeros(1, np.float32), model.weights, model.vectors]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    rng, step = np.random.default_rng(seed), 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for i in range(0, len(y), batch):
            rows = order[i:i + batch]
            xb = x[rows]
            model.bias = float(params[0][0])
            error = ((model.score(xb) - y[rows]) * share[rows] / len(rows)).astype(np.float32)
            summed = xb @ model.vectors
            slopes = [error.sum(keepdims=True), xb.T @ error,
                      xb.T @ (error[:, None] * summed) - ((xb ** 2).T @ error)[:, None] * model.vectors]
            step += 1
            for p, g, m, v in zip(params, slopes, first, second):
                g = g + decay * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    model.bias = float(params[0][0])
    return model


def train_quality(documents: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2,
                  sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on at most ``sample_rows`` labelled documents per class, none from the held-out fold.

    Without a bad example every text scores 1: nothing speaks against it.
    """
    def setup() -> Callable:
        return lambda batch: [features(t).tobytes() for t in batch]

    sample = labelled_sample(documents, labels, "quality", folds, fold, {0: sample_rows, 1: sample_rows})
    rows = sample.select("doc_id", "y", per_text(setup, "binary")(F.col("text")).alias("x")).collect()
    rows.sort(key=lambda r: (r["doc_id"], bytes(r["x"])))  # the same model whatever the partitioning
    x = np.frombuffer(b"".join(bytes(r["x"]) for r in rows), np.float32).reshape(-1, N_FEATURES)
    return fit(x, np.array([r["y"] for r in rows], np.int64))


def quality_score(texts: Column, model: FactorisationMachine) -> Column:
    """Probability of good quality per text; null and empty texts are scored by their (zero) features."""
    def setup() -> Callable:
        return lambda batch: model.score(np.stack([features(t) for t in batch])).astype(float).tolist()
    return per_text(setup, "double")(texts)
