"""Text quality: random-indexing word vectors, pooled, under a small calibrated network.

Every word has a sparse random index vector; its word vector adds up the index vectors of the words
that stand beside it in the sample. A document is the mean and spread of its word vectors. A network
with one hidden layer scores it, and a temperature fitted on rows that the network did not see turns
scores into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.texts import labelled_sample

BUCKETS = 1 << 15
WIDTH = 48
POOLED = 2 * WIDTH + 2
GOOD_WEIGHT = 0.8
WORDS_AT_ONCE = 1 << 16
#: Letters and digits, or a run of symbols: markup and shouting marks count as words of their own.
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")


def word_buckets(text: str | None) -> np.ndarray:
    """The bucket of each word of a text."""
    tokens = TOKEN.findall((text or "").encode("utf-8"))
    return np.fromiter(map(crc32, tokens), np.int64, len(tokens)) & (BUCKETS - 1)


def index_vectors(seed: int = 3) -> np.ndarray:
    """Ternary vectors in which about one component in six is set."""
    rng = np.random.default_rng(seed)
    return rng.choice(np.array([-1, 0, 1], np.float32), (BUCKETS, WIDTH), p=[1 / 12, 5 / 6, 1 / 12])


def context_vectors(texts: list[np.ndarray]) -> np.ndarray:
    """Unit word vectors; a word that the texts lack keeps its index vector."""
    index = index_vectors()
    vectors = np.zeros_like(index)
    for words in texts:
        order = np.argsort(words, kind="stable")
        beside = np.zeros((len(words), WIDTH), np.float32)
        beside[1:] += index[words[:-1]]
        beside[:-1] += index[words[1:]]
        if len(words):
            own, first = np.unique(words[order], return_index=True)
            vectors[own] += np.add.reduceat(beside[order], first)
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    return unit(unit(vectors) + unit(index))


def pooled(words: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of a document's word vectors, likeness of neighbours, and length.

    Neighbours are alike where words repeat. A text without words is all zeros.
    """
    total, squares, alike, n = np.zeros(WIDTH), np.zeros(WIDTH), 0.0, max(len(words), 1)
    for at in range(0, len(words), WORDS_AT_ONCE):
        some = vectors[words[at : at + WORDS_AT_ONCE + 1]]
        alike += np.einsum("ij,ij->", some[1:], some[:-1])
        some = some[:WORDS_AT_ONCE]
        total += some.sum(0)
        squares += np.einsum("ij,ij->j", some, some)
    mean = total / n
    return np.concatenate([mean, np.sqrt(np.maximum(squares / n - mean**2, 0)), [alike / n, np.log1p(len(words))]])


@dataclass
class QualityModel:
    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, documents: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((documents - self.center) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, documents: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(documents) / self.temperature, -60, 60)))


def fit_quality_model(sample: pd.DataFrame, hidden: int = 24, steps: int = 400, seed: int = 11) -> QualityModel:
    """Fit on a frame with columns text and label (0 or 1); a fifth of it only sets the temperature."""
    words = [word_buckets(t) for t in sample["text"]]
    vectors = context_vectors(words)
    documents = np.array([pooled(w, vectors) for w in words]).reshape(-1, POOLED)
    labels = sample["label"].to_numpy(float)
    rng = np.random.default_rng(seed)
    aside = rng.random(len(labels)) < 0.2
    x, y = documents[~aside], labels[~aside]
    center = x.mean(0) if len(x) else np.zeros(POOLED)
    scale = x.std(0) + 1e-3 if len(x) else np.ones(POOLED)
    layers = [rng.normal(0, POOLED**-0.5, (POOLED, hidden)), np.zeros(hidden), rng.normal(0, 0.1, hidden), np.zeros(1)]
    model = QualityModel(vectors, center, scale, layers, 1.0)
    if not len(x):
        return model
    x = (x - center) / scale
    # Losing a good text is worse than keeping a bad one, so good ones weigh more.
    share = np.where(y == 1, GOOD_WEIGHT / max(y.sum(), 1), (1 - GOOD_WEIGHT) / max((1 - y).sum(), 1))
    mean, square = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = layers
        inner = np.tanh(x @ w1 + b1)
        error = (1 / (1 + np.exp(-(inner @ w2 + b2))) - y) * share
        back = error[:, None] * w2 * (1 - inner**2)
        slopes = [x.T @ back + 1e-3 * w1, back.sum(0), inner.T @ error + 1e-3 * w2, np.array([error.sum()])]
        for p, g, m, s in zip(layers, slopes, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    unseen, truth = model.logits(documents[aside]), labels[aside]
    if len(truth):
        choices = np.geomspace(0.5, 8, 40)
        loss = [np.logaddexp(0, np.where(truth == 1, -unseen, unseen) / t).mean() for t in choices]
        model.temperature = float(choices[int(np.argmin(loss))])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_label: int = 1500) -> QualityModel:
    """Fit on about ``per_label`` labelled documents of either label (0 or 1)."""
    return fit_quality_model(labelled_sample(docs, labels.where(F.col(label).isin(0, 1)), key, text, label, per_label))


def score_quality(docs: DataFrame, text: str, model: QualityModel) -> DataFrame:
    """The documents with ``score``: the probability that a text is of label 1.

    The whole text is read. Null and empty texts get the score of a text without words. An input
    column named score is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            documents = np.array([pooled(word_buckets(t), model.vectors) for t in texts]).reshape(-1, POOLED)
            yield pd.Series(model.scores(documents), dtype="float64")

    return docs.withColumn("score", score(F.col(text)))
