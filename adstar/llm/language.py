"""Language identification with string kernels.

The kernel of two texts is the share of character n-grams of several lengths
that occur in both (a blended-spectrum presence kernel).  A sample of labelled
texts serves as landmarks, which gives a Nystrom approximation of the kernel,
and one ridge regression per language is fitted on it.  Scoring a batch of texts
is two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm.ngrams import code_points, hashed_ngrams
from adstar.llm.sampling import capped, drawn

LENGTHS = (1, 2, 3)
BINS = 1 << 14
#: Labelled texts per language to fit on, and how many of all are landmarks.
TEXTS_PER_LANGUAGE = 500
LANDMARKS = 192
RIDGE = 1e-3
BATCH = 128
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


class KernelModel(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray  # bins x landmarks, each column of unit length
    weights: np.ndarray  # landmarks x languages


def presence(texts: list[str]) -> np.ndarray:
    """Texts x bins: which hashed n-grams a text holds, scaled to unit length."""
    out = np.zeros((len(texts), BINS), dtype=np.float32)
    for row, text in zip(out, texts):
        for grams in hashed_ngrams(code_points(text.lower()), LENGTHS):
            row[grams & np.uint32(BINS - 1)] = 1.0
        row /= max(1.0, np.sqrt(row.sum()))
    return out


def fit(texts: list[str], labels: list[str]) -> KernelModel:
    """Fit on labelled texts; landmarks are spread evenly over the languages.

    Without any text the model knows no language.
    """
    languages = sorted(set(labels))
    if not languages:
        return KernelModel([], np.zeros((BINS, 0), np.float32), np.zeros((0, 0), np.float32))
    labels = np.array(labels)
    share = -(-LANDMARKS // len(languages))
    chosen = np.concatenate([np.flatnonzero(labels == language)[:share] for language in languages])
    landmarks = presence([texts[i] for i in chosen]).T.copy()
    kernel = np.concatenate([presence(texts[i:i + BATCH]) @ landmarks for i in range(0, len(texts), BATCH)])
    kernel = kernel.astype(np.float64)
    targets = np.where(labels[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    # Every language weighs the same, however many texts it has.
    weight = (1.0 / (targets > 0).sum(axis=0))[np.argmax(targets, axis=1)][:, None]
    between = landmarks.T.astype(np.float64) @ landmarks
    system = kernel.T @ (weight * kernel) + RIDGE * between + 1e-9 * np.eye(len(chosen))
    return KernelModel(languages, landmarks, np.linalg.solve(system, kernel.T @ (weight * targets)).astype(np.float32))


def classify(model: KernelModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and score of each text.

    Null texts and texts without a letter are ``und`` with score 0.  A score is
    the best language's regression value, moved from -1..1 to 0..1.
    """
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    known = [i for i, text in enumerate(texts) if model.languages and text and LETTER.search(text)]
    for start in range(0, len(known), BATCH):
        rows = known[start:start + BATCH]
        values = presence([texts[i] for i in rows]) @ model.landmarks @ model.weights
        best = values.argmax(axis=1)
        for i, k in zip(rows, best):
            names[i] = model.languages[k]
        scores[rows] = np.clip((values[np.arange(len(rows)), best] + 1) / 2, 0, 1)
    return names, scores


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = TEXTS_PER_LANGUAGE) -> KernelModel:
    """Fit on up to ``per_language`` labelled texts of each language in ``docs``.

    Repeated rows count once; one id may have several texts and languages.  Rows
    without a text or language are left out, and without any the model knows none.
    """
    rows = docs.where(F.length(text_col) > 0).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
    sample = capped(drawn(rows, per_language), per_language).toPandas().sort_values(["id", "text"])
    return fit(sample["text"].tolist(), sample["label"].tolist())


def language_of(model: KernelModel, text: Column) -> Column:
    """Struct of ``language`` and ``score`` for each text."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = classify(shared.value, texts.tolist())
            yield pd.DataFrame({"language": names, "score": scores})

    return predict(text)

