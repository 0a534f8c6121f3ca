"""Quality of whole texts: a linear classifier on n-grams scaled by their class odds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.llm.ngrams import hashed_ngrams
from comarca.operators.joins import broadcast_if_small
from comarca.session import ship_package

BITS, SIZES = 15, (1, 2, 3)
# Shares of words that repeat the word before them, each an indicator of its own.
REPEATS = (0.02, 0.1, 0.3, 0.6)
_DIGITS = bytes(48 if 48 <= b <= 57 else b for b in range(256))


def _indicators(text: str | None) -> np.ndarray:
    """Which n-grams a text has; digits count as one, letter case matters."""
    data = (text or "").encode()
    words = data.split()
    repeated = sum(map(eq, words, words[1:])) / max(1, len(words))
    seen = np.bincount(hashed_ngrams(data.translate(_DIGITS), SIZES, BITS), minlength=1 << BITS) > 0
    return np.append(np.flatnonzero(seen), [(1 << BITS) + i for i, share in enumerate(REPEATS) if repeated > share]
                     ).astype(np.int64)


@dataclass
class QualityModel:
    """``odds`` scale the indicators, ``weights`` separate the classes, the rest turns margins into scores."""

    odds: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, found: np.ndarray) -> float:
        odds = self.odds[found]
        return float(odds @ self.weights[found] / max(np.linalg.norm(odds), 1e-9)) + self.bias

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(_indicators(text)) + self.shift, -30, 30))))


def class_odds(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log of how much likelier each indicator is in class 1 than in class 0."""
    counts = np.ones((2, (1 << BITS) + len(REPEATS)))
    for row, label in zip(rows, labels):
        counts[int(label), row] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def dual_descent(rows: list[np.ndarray], labels: np.ndarray, odds: np.ndarray, penalty: float = 1.0,
                 rounds: int = 12) -> tuple[np.ndarray, float]:
    """Weights of least hinge loss, one dual variable at a time.

    The classes weigh the same in total, however many rows each has.
    """
    rng = np.random.default_rng(1)
    sign = np.where(labels == 1, 1.0, -1.0)
    caps = penalty * len(rows) / 2 / np.where(labels == 1, (labels == 1).sum(), (labels == 0).sum())
    values = [odds[r] / max(np.linalg.norm(odds[r]), 1e-9) for r in rows]
    weights, bias, dual = np.zeros(len(odds)), 0.0, np.zeros(len(rows))
    for _ in range(rounds):
        for i in rng.permutation(len(rows)).tolist():
            slack = 1 - sign[i] * (values[i] @ weights[rows[i]] + bias)
            new = min(max(dual[i] + slack / 2, 0.0), caps[i])  # rows have length 1, the bias adds 1
            step = (new - dual[i]) * sign[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return weights, bias


def fit_scores(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits labels to margins, by Newton's method."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    params = np.array([2.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ params, -30, 30)))
        slope = x.T @ (p - labels) + 1e-2 * params
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        params = params - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(params[0]), float(params[1])


def _train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows, labels = [], []
    for batch in batches:
        rows += [_indicators(t) for t in batch.text]
        labels += batch.label.tolist()
    labels = np.array(labels, float)
    if not len(rows):
        return
    held = np.arange(len(rows)) % 4 == 3  # margins of unseen rows set the scores
    if len(set(labels[~held])) < 2:
        odds = weights = np.zeros((1 << BITS) + len(REPEATS))
        bias, slope, shift = 0.0, 0.0, float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    else:
        kept = [r for r, h in zip(rows, held) if not h]
        odds = class_odds(kept, labels[~held])
        weights, bias = dual_descent(kept, labels[~held], odds)
        model = QualityModel(odds, weights, bias, 1, 0)
        slope, shift = fit_scores(np.array([model.margin(r) for r, h in zip(rows, held) if h]), labels[held])
    yield pd.DataFrame({"odds": [odds], "weights": [weights], "bias": bias, "slope": slope, "shift": shift})


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> QualityModel:
    """Learn from ``labels(doc_id, label)`` of 0 and 1 and the texts of ``docs(doc_id, text)``.

    Fitted in one task on a sample of about ``sample_rows`` labelled rows.
    Other labels and nulls are left out. Without any labelled row, every text
    scores 0.5.
    """
    ship_package(docs.sparkSession)
    usable = labels.filter("label in (0, 1) and doc_id is not null").select("doc_id", "label")
    count = usable.count()
    sample = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * sample_rows / max(count, 1))
    found = (docs.select("doc_id", "text").join(broadcast_if_small(sample), "doc_id")
             .orderBy(F.xxhash64("doc_id", "text")).select("text", "label").coalesce(1)
             .mapInPandas(_train, "odds array<double>, weights array<double>, bias double, slope double, shift double")
             .collect())
    if not found:
        nothing = np.zeros((1 << BITS) + len(REPEATS))
        return QualityModel(nothing, nothing, 0.0, 0.0, 0.0)
    row = found[0]
    return QualityModel(np.array(row["odds"]), np.array(row["weights"]), row["bias"], row["slope"], row["shift"])


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Score each whole text, by its text alone.

    Returns per row ``doc_id``, ``score`` (0 to 1, higher for better texts) and
    ``predicted`` (1 from ``threshold`` on). Null texts score like empty ones.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()),
                 pa.array([int(s >= threshold) for s in scores], pa.int32())],
                names=["doc_id", "score", "predicted"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        score, "doc_id long, score double, predicted int")
