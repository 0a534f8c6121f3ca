"""Language of whole texts by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.llm.ngrams import hashed_ngrams
from comarca.session import ship_package

BITS, SIZES = 13, (2, 3)
UNDETERMINED = "und"
# Short texts lie farther from their centroid than long ones, so the least cosine goes by length.
LENGTHS = np.array([4, 8, 16, 32, 64, 128, 256, 512, 1024])
# It is this share of the cosine that all but the lowest twentieth of held-out texts reach.
MARGIN, LOWEST, HELD_OUT = 0.5, 0.05, 400
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _profile(text: str) -> np.ndarray:
    """Damped n-gram counts of a text's letters; other ASCII characters count as spaces."""
    words = text.lower().encode().translate(_LETTERS).split()
    grams = hashed_ngrams(b" " + b" ".join(words) + b" ", SIZES, BITS)
    return np.log1p(np.bincount(grams, minlength=1 << BITS)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of unit rows by cosine, started from rows far from each other."""
    centres = rows[:1]
    while len(centres) < min(clusters, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([rows[nearest == c].sum(axis=0) for c in np.unique(nearest)]))
    return centres


def least_cosines(texts: list[str], weights: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Least cosine to accept for each of ``LENGTHS``, from starts of texts that did not shape the centres."""
    floors = np.zeros(len(LENGTHS))
    for i, length in enumerate(LENGTHS):
        starts = [t[:length] for t in texts if len(t) >= length and any(map(str.isalpha, t[:length]))]
        floors[i] = floors[max(0, i - 1)]
        if starts:
            near = (_unit(np.stack([_profile(t) for t in starts]) * weights) @ centres.T).max(axis=1)
            floors[i] = MARGIN * np.quantile(near, LOWEST)
    return floors


@dataclass
class LanguageModel:
    """Term weights, and for each centroid its language and the least cosine it accepts by text length."""

    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, cosine and whether the text is too far from every centroid."""
        spoken = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        out = [(UNDETERMINED, 0.0, True)] * len(texts)
        if spoken and self.languages:
            rows = _unit(np.stack([_profile(texts[i]) for i in spoken]) * self.weights)
            near = rows @ self.centroids.T
            sizes = np.searchsorted(LENGTHS, [len(texts[i]) for i in spoken], side="right") - 1
            for i, row, best, size in zip(spoken, near, near.argmax(axis=1).tolist(), np.maximum(sizes, 0).tolist()):
                out[i] = (self.languages[best], float(min(1.0, max(0.0, row[best]))),
                          bool((row < self.floors[:, size]).all()))
        return out


def _trainer(clusters: int):
    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        langs, rows, texts = [], [], []
        for batch in batches:
            langs += batch.lang.tolist()
            rows += [_profile(t) for t in batch.text]
            texts += [t[:LENGTHS[-1]] for t in batch.text]
        if not rows:
            return
        rows = np.stack(rows)
        weights = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))).astype(np.float32) + 1
        rows = _unit(rows * weights)
        yield pd.DataFrame({"lang": [None], "floors": [np.zeros(0)], "vector": [weights]})
        langs = np.array(langs)
        for lang in sorted(set(langs.tolist())):
            own = rows[langs == lang]
            centres = cluster(own, clusters)
            held_out = [texts[i] for i in np.flatnonzero(langs == lang)[1::2][:HELD_OUT]] or [texts[np.argmax(langs == lang)]]
            floors = least_cosines(held_out, weights, cluster(own[::2], clusters))
            yield pd.DataFrame({"lang": lang, "floors": [floors] * len(centres), "vector": list(centres)})
    return train


def fit_languages(texts: DataFrame, sample_rows: int = 4000, clusters: int = 4) -> LanguageModel:
    """Learn centroids from ``texts(lang, text)``.

    The model is fitted in one task on a sample of about ``sample_rows`` rows,
    shared evenly among the languages. Rows with a null language or without
    letters are left out.
    """
    ship_package(texts.sparkSession)
    usable = texts.filter("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    share = {lang: min(1.0, sample_rows / len(counts) / n) for lang, n in counts.items()}
    rows = (usable.sampleBy("lang", share, seed=1).filter(r"text rlike '\\p{L}'").select("lang", "text")
            .repartition(1).mapInPandas(_trainer(clusters), "lang string, floors array<double>, vector array<float>")
            .collect()) if counts else []
    found = [r for r in rows if r["lang"] is not None]
    return LanguageModel(
        np.array(next((r["vector"] for r in rows if r["lang"] is None), [0] * (1 << BITS)), np.float32),
        [r["lang"] for r in found],
        np.array([r["vector"] for r in found], np.float32).reshape(-1, 1 << BITS),
        np.array([r["floors"] for r in found], np.float32).reshape(-1, len(LENGTHS)))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Predict each whole text's language from its text alone.

    Returns per row ``doc_id``, ``lang_pred``, ``score`` (cosine to the nearest
    centroid, 0 to 1) and ``rejected`` (farther from every centroid than nearly
    all known texts of its length, by a wide margin). Null texts and texts without a letter get
    ``und``, 0 and true, as does every text if the model saw no languages.
    """
    ship_package(docs.sparkSession)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                langs, scores, rejected = zip(*model.predict(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                     pa.array(rejected, pa.bool_())], names=["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, rejected boolean")
