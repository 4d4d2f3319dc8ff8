"""Toxicity classifier that does not react to who is mentioned.

A text is described by the character n-grams it holds; those most tied to the
label are kept.  The logistic regression on them also sees each labelled text
with its identity terms swapped for those of other groups, and pays for every
change of score between the two.  Terms that only name a group therefore end up
with little weight, also where the labelled insults often come with them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm.ngrams import code_points, hashed_ngrams
from adstar.llm.sampling import capped, drawn

#: Terms that name groups of people; each row can stand for any other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"), ("gay", "straight", "lesbian", "transgender"),
    ("black", "white", "asian", "latino"), ("immigrants", "natives", "refugees"), ("frauen", "männer"),
    ("muslime", "christen", "juden"), ("ausländer", "einheimische"), ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"), ("étrangers", "français"), ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"), ("extranjeros", "españoles"),
)
LENGTHS = (5, 8)
#: Labelled texts per class to fit on, and how many n-grams are kept.
TEXTS_PER_CLASS = 1500
FEATURES = 1024
MIN_TEXTS = 3
#: How many times more frequent a kept n-gram is in one class than in the other;
#: lower ones tell languages and subjects apart rather than insults.
MIN_LIFT = 3.0
RIDGE = 0.3
#: Weight of the squared change of a text's logit when its terms are swapped.
SWAP_PENALTY = 10.0
MAX_STEPS = 50
SLOTS = 1 << 20

SWAPS = {term: row[(k + 1) % len(row)] for row in IDENTITY_TERMS for k, term in enumerate(row)}
TERM = re.compile(rf"\b(?:{'|'.join(sorted(SWAPS, key=len, reverse=True))})\b")


class ToxicityModel(NamedTuple):
    grams: np.ndarray  # hashes of the kept n-grams
    weights: np.ndarray
    bias: float


def swap_identities(text: str) -> str:
    """``text`` in lower case with every identity term replaced by another of
    its row."""
    return TERM.sub(lambda found: SWAPS[found[0]], text.lower())


def grams_of(text: str) -> np.ndarray:
    """Distinct hashes of the n-grams of a text, set between spaces so that a
    word's ends count."""
    grams = hashed_ngrams(code_points(f" {text.lower()} "), LENGTHS)
    return np.unique(np.concatenate([np.zeros(0, np.uint32), *grams]))


def _select(grams: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The n-grams whose share of texts differs most between the classes, by
    the two-proportion z statistic."""
    # Classes are counted one after the other, to sort half as much at a time.
    found = [np.unique(np.concatenate([np.zeros(0, np.uint32), *[g for g, y in zip(grams, toxic) if y == label]]),
                       return_counts=True) for label in (1, 0)]
    found = [(v[c >= MIN_TEXTS - 1], c[c >= MIN_TEXTS - 1]) for v, c in found]
    values = np.union1d(found[0][0], found[1][0])
    inside, outside = np.zeros(len(values)), np.zeros(len(values))
    for total, (own, counts) in zip((inside, outside), found):
        total[np.searchsorted(values, own)] = counts
    n, m = max(1, toxic.sum()), max(1, (1 - toxic).sum())
    pooled = (inside + outside) / (n + m)
    z = (inside / n - outside / m) / np.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m) + 1e-12)
    rates = np.stack([(inside + 0.5) / (n + 1), (outside + 0.5) / (m + 1)])
    z[(inside + outside < MIN_TEXTS) | (rates.max(axis=0) < MIN_LIFT * rates.min(axis=0))] = 0
    best = np.argsort(-np.abs(z), kind="stable")[:FEATURES]
    return np.sort(values[best[z[best] != 0]])


def _matrix(grams: list[np.ndarray], kept: np.ndarray) -> np.ndarray:
    out = np.zeros((len(grams), len(kept) + 1))
    out[:, -1] = 1.0
    for row, own in zip(out, grams):
        row[:-1] = np.isin(kept, own, assume_unique=True)
    return out


def fit(grams: list[np.ndarray], swapped: list[np.ndarray], toxic: np.ndarray) -> ToxicityModel:
    """Newton's method on the logistic loss with the swap penalty.

    Both classes weigh the same.  With only one class, every score is that
    class; without texts it is 0.  Raises if the fit does not converge.
    """
    if len(set(toxic.tolist())) < 2:
        bias = 10.0 if len(toxic) and toxic[0] == 1 else -10.0
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), bias)
    kept = _select(grams, toxic)
    x = _matrix(grams, kept)
    change = x - _matrix(swapped, kept)
    change = change[np.abs(change).sum(axis=1) > 0]
    share = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum()) * len(toxic)
    fixed = SWAP_PENALTY * change.T @ change + RIDGE * np.eye(x.shape[1])
    fixed[-1, -1] -= RIDGE * 0.999
    w = np.zeros(x.shape[1])
    for _ in range(MAX_STEPS):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (share * (p - toxic)) + fixed @ w
        curvature = (x * (share * p * (1 - p))[:, None]).T @ x + fixed
        step = np.linalg.solve(curvature, gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            return ToxicityModel(kept, w[:-1], float(w[-1]))
    raise RuntimeError(f"the toxicity fit did not converge in {MAX_STEPS} steps")


def score(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """Score of each text, 0 to 1; null and empty texts get the bias alone."""
    mask = np.uint32(SLOTS - 1)
    occupied = np.zeros(SLOTS, dtype=bool)
    occupied[model.grams & mask] = True
    logits = np.full(len(texts), model.bias)
    for i, text in enumerate(texts):
        for grams in hashed_ngrams(code_points(f" {(text or '').lower()} "), LENGTHS):
            # Few n-grams fall in an occupied slot; only those are compared.
            likely = np.unique(grams[occupied[grams & mask]])
            logits[i] += model.weights[np.isin(model.grams, likely, assume_unique=True)].sum()
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Fit on up to ``per_class`` texts of each class.  Workers turn the texts into
    n-gram hashes.

    Labels other than 0 and 1 and those of unknown ids are left out.  Repeated rows
    count once, and a null text is an empty one.
    """
    labelled = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    @F.pandas_udf("own binary, swapped binary")
    def hashes(batch: pd.Series) -> pd.DataFrame:
        pairs = [(grams_of(t).tobytes(), grams_of(swap_identities(t)).tobytes() if TERM.search(t.lower()) else b"")
                 for t in batch]
        return pd.DataFrame(pairs, columns=["own", "swapped"])

    rows = texts.join(F.broadcast(drawn(labelled, per_class)), "id").distinct()
    sample = (capped(rows, per_class).select("id", "label", hashes("text").alias("grams"))
              .select("id", "label", "grams.*").toPandas().sort_values(["id", "own"]))
    own = [np.frombuffer(b, np.uint32) for b in sample["own"]]
    swapped = [np.frombuffer(b, np.uint32) if b else o for b, o in zip(sample["swapped"], own)]
    return fit(own, swapped, sample["label"].to_numpy(dtype=np.int64))


def toxicity_of(model: ToxicityModel, text: Column) -> Column:
    """Toxicity score of each text, 0 to 1; null and empty texts have one too."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(score(shared.value, texts.tolist()))

    return predict(text)
