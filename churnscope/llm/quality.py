"""Text quality from random-indexing word vectors and a small neural network.

Every term gets a sparse random index vector; a term's word vector adds up the
index vectors of the terms beside it and its own. A document is the mean of its
word vectors, over all terms and over distinct ones, which tells repetition. A
two-layer network turns that into a probability, calibrated by a temperature.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType

TERMS = re.compile(r"\w+|[^\w\s]+")
SHAPES = ["<upper>", "<title>", "<lower>", "<digits>", "<other>"]  # of terms without a vector
AGAIN = len(SHAPES)  # stands for a term that repeats the one before it


class Vocabulary(dict):
    """Numbers of terms; a term outside the vocabulary counts as its shape."""

    def __missing__(self, term: str) -> int:
        for shape, test in enumerate((str.isupper, str.istitle, str.islower, str.isdigit)):
            if test(term):
                return shape
        return len(SHAPES) - 1

    def read(self, text: str | None) -> np.ndarray:
        terms = TERMS.findall(text or "")
        ids = np.fromiter(map(self.__getitem__, terms), np.int64, len(terms))
        hashes = np.fromiter(map(hash, terms), np.int64, len(terms))
        ids[1:][hashes[1:] == hashes[:-1]] = AGAIN
        return ids


def index_words(documents: list[np.ndarray], terms: int, size: int, reach: int = 2) -> np.ndarray:
    """Word vectors of length 1: sums of the random index vectors within ``reach``."""
    random = np.random.default_rng(0)
    index = random.choice([-1.0, 0.0, 1.0], (terms, size), p=[0.05, 0.9, 0.05])
    gap = np.full(reach, terms)  # no term, so that documents do not touch
    ids = np.concatenate([gap, *(x for d in documents for x in (d, gap))])
    here = ids[reach:-reach]
    vectors = np.empty((terms, size))
    for column in range(size):
        beside = np.append(index[:, column], 0.0)[ids]
        around = sum(beside[k:len(ids) - 2 * reach + k] for k in range(2 * reach + 1))
        vectors[:, column] = np.bincount(here, around, terms + 1)[:-1]
    vectors += index
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype("f4")


@dataclass
class QualityModel:
    vocabulary: Vocabulary
    vectors: np.ndarray
    layers: list[np.ndarray]  # weights and offsets of two layers
    temperature: float = 1.0

    def pooled(self, ids: np.ndarray) -> np.ndarray:
        if not len(ids):
            return np.zeros(2 * self.vectors.shape[1], np.float32)
        count = np.bincount(ids)
        distinct = np.flatnonzero(count)
        found = self.vectors[distinct]
        return np.concatenate([count[distinct] @ found / len(ids), found.mean(axis=0)])

    def logits(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh(rows @ w1 + b1) @ w2 + b2

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows) / self.temperature, -50, 50)))


def train_network(rows: np.ndarray, labels: np.ndarray, hidden: int = 16,
                  steps: int = 400, rate: float = 0.02) -> list[np.ndarray]:
    """Weights of tanh and logistic layers by Adam on the cross-entropy."""
    random = np.random.default_rng(0)
    layers = [random.normal(0, 0.3, (rows.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, 0.3, hidden), np.zeros(1)]
    mean, square = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    for step in range(1, steps + 1):
        inner = np.tanh(rows @ layers[0] + layers[1])
        logit = inner @ layers[2] + layers[3]
        error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - labels) / len(labels)
        back = np.outer(error, layers[2]) * (1 - inner ** 2)
        slopes = [rows.T @ back + 1e-4 * layers[0], back.sum(axis=0),
                  inner.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
        for k, slope in enumerate(slopes):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope ** 2
            layers[k] = layers[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (
                np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return layers


def fit_quality_model(labelled: DataFrame, rows: int = 4000, terms: int = 20_000,
                      size: int = 64) -> QualityModel:
    """Learn from ``text`` and ``label`` (0 or 1) of about ``rows`` rows of ``labelled``.

    Rows with a null label are left out; a null text counts as empty. A fifth of
    the sample sets the temperature. Without labelled rows every score is 0.5.
    """
    labelled = labelled.where("label is not null").select("text", "label")
    share = min(1.0, rows / max(1, labelled.count()))
    sample = labelled.where(F.rand(seed=0) < share).limit(2 * rows).toPandas()
    counts = Counter(t for text in sample["text"] for t in TERMS.findall(text or ""))
    words = [t for t, n in counts.most_common(terms) if n > 2]
    vocabulary = Vocabulary((t, i) for i, t in enumerate([*SHAPES, "<again>", *words]))
    read = [vocabulary.read(text) for text in sample["text"]]
    model = QualityModel(vocabulary, index_words(read, len(vocabulary), size),
                         [np.zeros((2 * size, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    if len(sample):
        inputs = np.stack([model.pooled(ids) for ids in read])
        labels = sample["label"].to_numpy(float)
        check = np.arange(len(labels)) % 5 == 4
        model.layers = train_network(inputs[~check], labels[~check])
        if check.any():
            def loss(temperature: float) -> float:
                model.temperature = temperature
                p = model.probabilities(inputs[check]).clip(1e-9, 1 - 1e-9)
                return -np.log(np.where(labels[check] == 1, p, 1 - p)).mean()
            model.temperature = min(np.geomspace(0.5, 8, 30), key=loss)
    return model


def quality(text: Column, model: QualityModel) -> Column:
    """Probability, 0 to 1, that a text is of good quality; null and empty texts get one too."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        for texts in batches:
            rows = [known.pooled(known.vocabulary.read(text)) for text in texts]
            yield pd.Series(known.probabilities(np.stack(rows)) if rows else [], dtype=float)

    return score(text)
