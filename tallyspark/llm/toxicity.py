"""Toxic spans: a linear-chain conditional random field over the words of each document.

Labels mark whole documents. Token labels come from the few word stems that together explain the
toxic documents of the sample and hardly occur in the others. The field then learns weights for
whole words and word starts and for the step from one tag to the next. Forward-backward marginals
give each word's chance to be toxic; a document scores as its most toxic word, and runs of toxic
words are returned with their offsets.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.texts import labelled_sample

WORD = re.compile(r"\w+")
STARTS = range(4, 9)
MOST_REMEMBERED = 1 << 18
#: Words of training texts are cut into chains of this length.
CHAIN = 64


def features_of(word: str) -> list[str]:
    """The word itself, marked at its end, and its starts."""
    return [word + "$", *(word[:n] for n in STARTS if n <= len(word))]


def explaining_stems(toxic: list[set[str]], clean: list[set[str]], most: int = 300) -> set[str]:
    """Features that cover the toxic documents, most telling first, each hardly seen in clean ones."""
    often, rare = Counter(), Counter()
    for found in toxic:
        often.update(found)
    for found in clean:
        rare.update(found)
    odds = (len(clean) + 1) / (len(toxic) + 1)
    least = 2 if len(toxic) < 200 else 4
    telling = {f for f, n in often.items() if n >= least and n * odds > 20 * rare[f]}
    holders = defaultdict(set)
    for i, found in enumerate(toxic):
        for f in found & telling:
            holders[f].add(i)
    chosen, left = set(), set(range(len(toxic)))
    while left and holders and len(chosen) < most:
        best = max(holders, key=lambda f: (len(holders[f]), -rare[f], len(f), f))
        covered = holders.pop(best)
        if len(covered) < least:
            break
        chosen.add(best)
        left -= covered
        holders = {f: rest for f, docs in holders.items() if len(rest := docs - covered) >= least}
    return chosen


def marginals(emit: np.ndarray, lengths: np.ndarray, step: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Chance of tag 1 at every position of chains that lie one after another in ``emit``.

    ``emit`` is the score of tag 1 over tag 0, ``step[i, j]`` the factor from tag i to j. All chains
    move on together; those that have ended drop out, so the work is that of the words there are.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    odds = np.exp(np.clip(emit, -30, 30))
    ahead = np.empty(len(emit))  # ratio of tag 1 to tag 0 after the words so far
    for t, n in enumerate(running):
        at = first[:n] + t
        if t:
            before = ahead[at - 1]
            ahead[at] = odds[at] * (step[0, 1] + before * step[1, 1]) / (step[0, 0] + before * step[1, 0])
        else:
            ahead[at] = odds[at] * start[1] / start[0]
    behind = np.ones(len(emit))
    for t in range(len(running) - 2, -1, -1):
        at = first[: running[t + 1]] + t
        after = odds[at + 1] * behind[at + 1]
        behind[at] = (step[1, 0] + step[1, 1] * after) / (step[0, 0] + step[0, 1] * after)
    both = ahead * behind
    return both / (1 + both)


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float
    step: np.ndarray
    start: np.ndarray

    def emission(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in features_of(word))


class Emissions(dict):
    """Emission scores of words met so far; starts anew when full, so memory stays bounded."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= MOST_REMEMBERED:
            self.clear()
        self[word] = found = self.model.emission(word)
        return found


def fit_toxicity_model(sample: pd.DataFrame, steps: int = 60) -> ToxicityModel:
    """Fit on a frame with columns text and label (1: toxic)."""
    texts = [WORD.findall(t.lower()) for t in sample["text"]]
    flags = sample["label"].to_numpy() == 1
    kinds: dict[str, int] = {}
    ids = [np.array([kinds.setdefault(w, len(kinds)) for w in words], np.int64) for words in texts]
    parts = [features_of(w) for w in kinds]
    found = [{f for w in set(words) for f in features_of(w)} for words in texts]
    stems = explaining_stems([f for f, t in zip(found, flags, strict=True) if t], [f for f, t in zip(found, flags, strict=True) if not t])
    model = ToxicityModel({}, -8.0, np.array([[0.98, 0.02], [0.9, 0.1]]), np.array([0.98, 0.02]))
    if not stems:
        return model
    seen = Counter(f for one in found for f in one)
    names = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n >= 3 or f in stems))}
    pairs = np.array([(k, names[f]) for k, own in enumerate(parts) for f in own if f in names], np.int64).reshape(-1, 2)
    kind, feature = pairs[:, 0], pairs[:, 1]
    marked = np.array([any(f in stems for f in own) for own in parts])
    words = np.concatenate(ids)
    tags = np.concatenate([marked[i] & t for i, t in zip(ids, flags, strict=True)]).astype(float)
    lengths = np.concatenate([[min(CHAIN, len(i) - at) for at in range(0, len(i), CHAIN)] for i in ids if len(i)]).astype(np.int64)
    opens = np.zeros(len(words), bool)
    opens[np.cumsum(lengths) - lengths] = True
    inside = np.flatnonzero(~opens)
    # Counts of the labelled tags give the steps; gradient ascent on the likelihood gives the rest.
    moves = np.array([[np.sum((tags[inside - 1] == i) & (tags[inside] == j)) for j in (0, 1)] for i in (0, 1)]) + np.array([[1, 0.1], [1, 0.1]])
    step = moves / moves.sum(1, keepdims=True)
    start = np.array([1 - tags.mean(), tags.mean()]).clip(1e-6)
    weights, speed, bias = np.zeros(len(names)), np.zeros(len(names)), 0.0
    heavy = 0.5 / max(tags.sum(), 1)
    for _ in range(steps):
        emit = bias + np.bincount(kind, weights[feature], len(kinds))
        miss = (tags - marginals(emit[words], lengths, step, start)) * heavy
        slope = np.bincount(feature, np.bincount(words, miss, len(kinds))[kind], len(names)) - 1e-4 * weights
        speed = 0.9 * speed + slope
        weights += 5 * speed
        bias += 0.5 * miss.sum()
    return ToxicityModel({f: float(weights[i]) for f, i in names.items() if abs(weights[i]) > 1e-3}, float(bias), step, start)


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_label: int = 1000) -> ToxicityModel:
    """Fit on about ``per_label`` labelled documents of either label (0 or 1)."""
    return fit_toxicity_model(labelled_sample(docs, labels.where(F.col(label).isin(0, 1)), key, text, label, per_label))


def toxic_spans(text: str, chances: np.ndarray, least: float) -> list[dict[str, int]]:
    """Character offsets of the runs of words whose chance reaches ``least``."""
    spans: list[dict[str, int]] = []
    last = -2
    for i, word in enumerate(WORD.finditer(text)):
        if chances[i] >= least:
            if last == i - 1:
                spans[-1]["end"] = word.end()
            else:
                spans.append({"start": word.start(), "end": word.end()})
            last = i
    return spans


def tag_toxicity(docs: DataFrame, text: str, model: ToxicityModel, least: float = 0.7) -> DataFrame:
    """The documents with ``score`` (0 to 1) and ``toxic_spans``, offsets into the text.

    The whole text is read. Null texts and texts without a word score 0 and have no spans. Input
    columns with the names of the results are replaced.
    """

    @F.pandas_udf("score double, toxic_spans array<struct<start:int,end:int>>")
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Emissions(model)
        for texts in batches:
            emit, lengths = [], []
            for t in texts:
                words = WORD.findall(_lower(t)) if t else []
                emit.append(np.fromiter(map(known.__getitem__, words), np.float64, len(words)))
                lengths.append(len(words))
            chances = marginals(np.concatenate([*emit, np.zeros(0)]), np.array(lengths, np.int64), model.step, model.start)
            scores, spans, at = [], [], 0
            for t, n in zip(texts, lengths, strict=True):
                own = chances[at : at + n]
                at += n
                scores.append(float(own.max(initial=0.0)))
                spans.append(toxic_spans(_lower(t), own, least) if scores[-1] >= least else [])
            yield pd.DataFrame({"score": scores, "toxic_spans": spans})

    kept = docs.drop("score", "toxic_spans")
    return kept.withColumn("_found", tag(F.col(text))).select(*kept.columns, "_found.*")


def _lower(text: str) -> str:
    """Lower case of the same length, so that offsets hold in the text as it was."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
