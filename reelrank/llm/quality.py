"""A quality score for documents from a factorisation machine.

A text is described by hashed word counts, figures of its structure and its length.  The model
weighs each feature and, by vectors of a few factors, each pair of features.  The sum over
pairs equals half of (the square of the sum minus the sum of the squares), so a score takes
time in proportion to the number of features.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.rows import map_texts
from reelrank.session import ship_package

WORD_FEATURES = 1024
MOST_LABELS = 8000
FACTORS = 8
ROUNDS = 30


def _share(counts: np.ndarray, characters: str) -> float:
    return float(counts[list(characters.encode())].sum())


def describe(text: str | None) -> np.ndarray:
    """The features of a whole text; one without words has only zeros and a length."""
    data = (text or "").encode()
    words = data.split()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size, n = max(1, len(data)), max(1, len(words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    distinct = len(set(words))
    figures = [
        np.log1p(len(data)), np.log1p(len(words)), len(lines) / n, len(b"".join(words)) / n / 10,
        counts[65:91].sum() / size, counts[48:58].sum() / size, counts[128:].sum() / size,
        _share(counts, "#*$%&") / size, _share(counts, "|<>{}[]=_/\\") / size, _share(counts, "!?") / size, _share(counts, ".,;:") / size,
        distinct / n, 1 - len(set(lines)) / max(1, len(lines)),
        sum(map(bytes.__eq__, words[1:], words)) / n, np.log1p(n / max(1, distinct)),
    ]
    hashed = np.bincount([zlib.crc32(word) % WORD_FEATURES for word in data.lower().split()], minlength=WORD_FEATURES)
    return np.concatenate([figures, np.sqrt(hashed / n)]).astype(np.float32)


@dataclass
class FactorisationMachine:
    """Scores rows of features; ``centre`` and ``spread`` bring them to one scale."""

    centre: np.ndarray
    spread: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.centre) / self.spread, -4, 4) / np.sqrt(rows.shape[1])

    def margins(self, scaled: np.ndarray) -> np.ndarray:
        pairs = (scaled @ self.factors) ** 2 - scaled**2 @ self.factors**2
        return self.bias[0] + scaled @ self.weights + 0.5 * pairs.sum(axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(self.scaled(rows)), -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, seed: int = 0) -> FactorisationMachine:
    """Fit by Adam on the logistic loss, in small batches; all-equal labels give a constant score."""
    rng = np.random.default_rng(seed)
    width = rows.shape[1]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(
        rows.mean(axis=0) if len(rows) else np.zeros(width), (rows.std(axis=0) if len(rows) else np.zeros(width)) + 1e-3,
        np.array([np.log(share / (1 - share))]), np.zeros(width), rng.normal(0, 0.02, (width, FACTORS)),
    )
    if not 0 < labels.sum() < len(labels):
        return model
    scaled = model.scaled(rows)
    parts = [model.bias, model.weights, model.factors]
    means, squares, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    for _ in range(rounds):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 256):
            x, y = scaled[order[at : at + 256]], labels[order[at : at + 256]]
            error = (1 / (1 + np.exp(-np.clip(model.margins(x), -30, 30))) - y) / len(x)
            slopes = [
                np.array([error.sum()]), x.T @ error + 1e-4 * model.weights,
                x.T @ (error[:, None] * (x @ model.factors)) - (x**2).T @ error[:, None] * model.factors + 1e-3 * model.factors,
            ]
            step += 1
            for part, slope, mean, square in zip(parts, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                part -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"quality": batch["quality"], "features": [describe(text).tobytes() for text in batch["text"]]})


def train(documents: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELS) -> FactorisationMachine:
    """Learn from the documents that ``labels`` (doc_id, quality 0 or 1) covers.

    At most ``most_labels`` labels are used, picked by a hash of their id; that bounds the
    sample that is brought together.
    """
    ship_package(documents.sparkSession)
    picked = labels.filter("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    sample = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "quality")
    found = sample.mapInPandas(_features, "quality int, features binary").toPandas().sort_values(["features", "quality"])
    width = len(describe(""))
    rows = np.frombuffer(b"".join(found["features"]), np.float32).reshape(-1, width)
    return fit(rows.astype(np.float64), found["quality"].to_numpy(np.float64))


def _score(model: FactorisationMachine) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": model.scores(np.stack([describe(text) for text in part["text"]]))})

    return score


def score_documents(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better) of every whole text.

    Null and empty texts are scored as texts without words.
    """
    ship_package(documents.sparkSession)
    return map_texts(documents, _score(model), "doc_id long, score double")
