"""Language of whole texts by the nearest of several centroids per language.

A text is a vector of byte n-gram weights (TF-IDF, length 1). Each language has
a few centroids, clustered from a bounded sample of labelled texts. The nearest
centroid by cosine names the language; a text far from all of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

SIZE = 1 << 12  # hashed n-grams
# Anything in ASCII but a letter parts words.
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
UNKNOWN = "und"
FULL_SIZE = 200  # characters; shorter texts lie farther from any centroid


def ngram_counts(texts: list[str]) -> np.ndarray:
    """Counts of hashed byte trigrams of whole texts, one row each."""
    out = np.zeros((len(texts), SIZE), np.float32)
    for row, text in enumerate(texts):
        words = b" ".join(text.lower().encode().translate(LETTERS).split())
        b = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
        code = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(20)
        out[row] = np.bincount(code, minlength=SIZE)
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]  # of each centroid
    least: float  # similarity below which a text is rejected

    def similarities(self, texts: list[str]) -> np.ndarray:
        return unit(np.log1p(ngram_counts(texts)) * self.idf) @ self.centroids.T


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` centroids of unit rows by cosine, started from the rows least alike."""
    centers = unit(rows.mean(axis=0, keepdims=True))
    while len(centers) < min(k, len(rows)):
        centers = np.vstack([centers, rows[(rows @ centers.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (rows @ centers.T).argmax(axis=1)
        centers = unit(np.stack([rows[nearest == c].mean(axis=0) if (nearest == c).any()
                                 else centers[c] for c in range(len(centers))]))
    return centers


def fit_language_model(labelled: DataFrame, per_language: int = 300,
                       clusters: int = 4) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``labelled``.

    Rows with a null in either or without a letter are left out. At most
    ``per_language`` texts of each language are used, picked at random. A text is
    rejected when it is less than a third as close to a centroid as 95% of the full-size
    texts of every language. No labelled rows give a model that knows no language.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.coalesce(*(F.when(F.col("lang") == lang, min(1.0, 2 * per_language / n))
                         for lang, n in counts.items()), F.lit(0.0))
    sample = labelled.where(F.rand(seed=0) < share).toPandas()
    sample = sample.groupby("lang").head(per_language)
    counts_of = ngram_counts(list(sample["text"]))
    idf = np.log((1 + len(sample)) / (1 + (counts_of > 0).sum(axis=0))).astype(np.float32) + 1
    rows, lang = unit(np.log1p(counts_of) * idf), sample["lang"].to_numpy()
    full = np.array([len(text) >= FULL_SIZE for text in sample["text"]], bool)
    centroids, languages, closest = [np.zeros((0, SIZE), np.float32)], [], [1.0]
    for name in sorted(set(lang)):
        own = rows[lang == name]
        centroids.append(cluster(own, clusters))
        languages += [name] * len(centroids[-1])
        near, long = (own @ centroids[-1].T).max(axis=1), full[lang == name]
        closest.append(float(np.quantile(near[long] if long.any() else near, 0.05)))
    return LanguageModel(idf, np.vstack(centroids).astype(np.float32), languages, min(closest) / 3)


def language(text: Column, model: LanguageModel) -> Column:
    """``lang_pred, score, accepted`` of a text column.

    ``score`` is the cosine to the nearest centroid, 0 to 1. Null texts and texts
    without a letter are ``und`` with score 0 and not accepted. Short texts lie
    farther from any centroid, so below ``FULL_SIZE`` the bar sinks in proportion.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)
    kind = (StructType().add("lang_pred", StringType()).add("score", DoubleType())
            .add("accepted", BooleanType()))

    @F.pandas_udf(kind)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "accepted": False},
                               index=range(len(texts)))
            rows = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
            for begin in range(0, len(rows) if known.languages else 0, 256):
                part = rows[begin:begin + 256]
                sizes = np.array([len(texts.iloc[i]) for i in part])
                near = known.similarities([texts.iloc[i] for i in part])
                best = near.max(axis=1).clip(0, 1).astype(float)
                out.loc[part, "lang_pred"] = [known.languages[i] for i in near.argmax(axis=1)]
                out.loc[part, "score"] = best
                out.loc[part, "accepted"] = best >= known.least * np.minimum(1, sizes / FULL_SIZE)
            yield out

    return predict(text)
