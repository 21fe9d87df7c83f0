"""Language identification with error-correcting output codes.

Every language gets a codeword of several bits, and one binary classifier over character trigrams
learns each bit. A text goes to the language whose codeword loses least, each bit weighing as much
as its classifier proved reliable; texts for which a second language comes close are ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.texts import labelled_sample, send_few_texts

UNDETERMINED = "und"
FEATURE_BITS = 12
BYTES_AT_ONCE = 1 << 20
LETTER = regex.compile(r"\p{L}")
#: Bytes that may belong to a letter stay, all others become a space.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_profile(text: str) -> np.ndarray:
    """Dampened, length-normalised counts of hashed trigrams over the lower-cased letters."""
    data = b" " + b" ".join(text.lower().encode("utf-8").translate(LETTERS_ONLY).split()) + b" "
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    for at in range(0, len(data), BYTES_AT_ONCE):
        b = np.frombuffer(data[at : at + BYTES_AT_ONCE + 2], np.uint8).astype(np.uint32)
        if len(b) > 2:
            mixed = b[:-2] * np.uint32(2654435761) + b[1:-1] * np.uint32(2246822519) + b[2:] * np.uint32(3266489917)
            counts += np.bincount(mixed >> np.uint32(32 - FEATURE_BITS), minlength=len(counts))
    damped = np.sqrt(counts, dtype=np.float32)
    return damped / max(float(np.linalg.norm(damped)), 1e-9)


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """A row of +1 and -1 for each language, chosen so that the closest two rows differ widely."""
    if languages < 2:
        return np.ones((languages, 1), np.float32)
    rng = np.random.default_rng(seed)
    bits = max(15, int(np.ceil(10 * np.log2(languages))))
    best, widest = None, -1
    for _ in range(200):
        code = rng.choice(np.array([-1, 1], np.float32), (languages, bits))
        for column in np.flatnonzero(np.abs(code.sum(0)) == languages):  # a bit must tell languages apart
            code[rng.integers(languages), column] *= -1
        distance = (bits - code @ code.T) / 2 + np.eye(languages) * bits
        if distance.min() > widest:
            best, widest = code, distance.min()
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # features x bits
    bias: np.ndarray
    trust: np.ndarray  # languages x bits, each row sums to 1

    def probabilities(self, profiles: np.ndarray) -> np.ndarray:
        """Texts x languages: the loss of every codeword, turned into shares that sum to 1."""
        margins = profiles @ self.weights + self.bias
        losses = np.logaddexp(0, -margins[:, None, :] * self.code[None]) * self.trust
        fit = -losses.sum(2) * self.code.shape[1]
        fit = np.exp(fit - fit.max(1, keepdims=True))
        return fit / fit.sum(1, keepdims=True)


def fit_language_model(sample: pd.DataFrame, steps: int = 150) -> LanguageModel:
    """Fit one logistic classifier for each bit, all bits at once."""
    languages = sorted(sample["label"].unique())
    code = codewords(len(languages))
    profiles = np.array([trigram_profile(t) for t in sample["text"]], np.float32).reshape(-1, 1 << FEATURE_BITS)
    own = np.searchsorted(languages, sample["label"]) if len(sample) else np.zeros(0, int)
    signs = code[own]
    share = 1 / np.maximum(np.bincount(own, minlength=len(languages)), 1)[own, None]  # languages weigh alike
    share = (share / max(share.sum(), 1e-9)).astype(np.float32)
    weights, bias = np.zeros((profiles.shape[1], code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    speed = np.zeros_like(weights)
    for _ in range(steps if len(languages) > 1 else 0):
        pull = signs * share / (1 + np.exp(signs * (profiles @ weights + bias)))
        speed = 0.9 * speed + profiles.T @ pull - 1e-5 * weights
        weights += 20 * speed
        bias += 2 * pull.sum(0)
    right = (signs * (profiles @ weights + bias) > 0).astype(np.float32)
    trust = np.array([right[own == k].mean(0) for k in range(len(languages))]).reshape(code.shape) + 1e-3
    return LanguageModel(languages, code, weights, bias, trust / trust.sum(1, keepdims=True))


def learn_languages(docs: DataFrame, key: str, text: str, language: str, per_language: int = 800) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language that the column ``language`` names."""
    return fit_language_model(labelled_sample(docs, docs, key, text, language, per_language))


def identify_language(docs: DataFrame, text: str, model: LanguageModel, least_score: float = 0.6) -> DataFrame:
    """The documents with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    The whole text is read. Null texts and texts without a letter are ``und`` with score 0, as is
    everything if the model knows no language. A text is ambiguous if its best language scores
    below ``least_score``. Input columns with the names of the results are replaced.
    """
    send_few_texts(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def decide(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if t and model.languages and LETTER.search(t)]
            for at in range(0, len(known), 1000):
                some = known[at : at + 1000]
                shares = model.probabilities(np.array([trigram_profile(texts.iloc[i]) for i in some]))
                names[some] = np.array(model.languages, object)[shares.argmax(1)]
                scores[some] = shares.max(1)
            clear = np.zeros(len(texts), bool)
            clear[known] = scores[known] >= least_score
            undetermined = names == UNDETERMINED
            yield pd.DataFrame({"lang_pred": names, "score": scores, "ambiguous": ~clear & ~undetermined})

    kept = docs.drop("lang_pred", "score", "ambiguous") if text not in ("lang_pred", "score") else docs
    return kept.withColumn("_found", decide(F.col(text))).select(*kept.columns, "_found.*")
