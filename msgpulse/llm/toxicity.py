"""Toxicity from subword-bag embeddings averaged into a linear softmax.

The character n-grams that tell the labels apart have an embedding each.  A text
is the average of the embeddings of its n-grams, and a linear softmax over that
average gives the score.  Embeddings and softmax are trained together, so a
misspelling that was never seen scores by the n-grams it shares with known
words.  Once trained, each n-gram comes down to one number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from msgpulse.llm.training import labelled_texts

#: Labelled documents read for training; more labels are sampled down to about this many.
TRAINED_ON = 8_000
#: Hash buckets of n-grams, those that get an embedding, and texts an n-gram must occur in for that.
BUCKETS, EMBEDDED, LEAST_TEXTS = 1 << 20, 4096, 5
#: Least chi-squared statistic of an n-gram: chance alone reaches it in none of a million buckets.
TELLING = 30
SIZE = 8
#: Weight of the zero vector in every average: a text with few known n-grams stays near the constant.
EMPTY = 10.0
#: Bytes of a text that are taken apart at once.
PIECE = 1 << 20
#: ASCII signs end a word, as white space does.
LETTERS = np.array([c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], np.uint32)


def grams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the n-grams of 4 to 6 bytes inside the words of a lower-cased text, piece by piece.

    One space before and after a word marks its ends."""
    data = f" {text.lower()} ".encode("utf-8", "replace")
    for at in range(0, len(data), PIECE):
        part = LETTERS[np.frombuffer(data, np.uint8, min(PIECE + 5, len(data) - at), at)]
        gaps = np.cumsum(part == 32, dtype=np.int32)
        mixed = part[:-1] * np.uint32(257) + part[1:]
        for n in range(3, 7):
            if len(part) < n:
                break
            mixed = mixed[:len(part) - n + 1] * np.uint32(16777619) + part[n - 1:]
            if n > 3:
                starts = len(part) - n + 1 if at + PIECE >= len(data) else PIECE
                inside = gaps[n - 2:n - 2 + starts] == gaps[:starts]
                yield ((mixed[:starts][inside] * np.uint32(2654435761)) >> np.uint32(12)).astype(np.int32)


@dataclass
class Toxicity:
    """A trained model: one number for each known n-gram bucket (NaN for the others) and a constant."""

    buckets: np.ndarray
    constant: float

    def score(self, texts: Iterable[str]) -> np.ndarray:
        """Probability of the label 1 for each text."""
        known = ~np.isnan(self.buckets)
        values = np.where(known, self.buckets, 0)
        means = []
        for text in texts:
            total, number = 0.0, 0
            for found in grams(text):
                total += float(values[found].sum())
                number += int(np.count_nonzero(known[found]))
            means.append(total / (number + EMPTY))
        return 1 / (1 + np.exp(-np.clip(np.array(means, float) + self.constant, -60, 60)))


def telling(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """The buckets whose presence depends most on the label, by the chi-squared statistic."""
    seen = np.zeros((2, BUCKETS))
    for text, label in zip(texts, labels, strict=True):
        here = np.zeros(BUCKETS, bool)
        for found in grams(text):
            here[found] = True
        seen[label, np.flatnonzero(here)] += 1
    total = np.bincount(labels, minlength=2).astype(float)
    both = seen.sum(axis=0)
    expected = np.outer(total / total.sum(), both)
    with np.errstate(divide="ignore", invalid="ignore"):
        score = ((seen - expected) ** 2 / expected).sum(axis=0) / (1 - both / total.sum() + 1e-9)
    score[both < LEAST_TEXTS] = 0
    best = np.argsort(-score, kind="stable")[:EMBEDDED]
    return best[score[best] >= TELLING]


def train(texts: list[str], labels: np.ndarray, steps: int = 300, rate: float = 0.05, seed: int = 1) -> Toxicity:
    """Fits embeddings and softmax together by Adam on the mean log loss."""
    share = float(np.clip(np.mean(labels) if len(labels) else 0, 1e-3, 1 - 1e-3))
    model = Toxicity(np.full(BUCKETS, np.nan, np.float32), float(np.log(share / (1 - share))))
    if not len(texts) or labels.min() == labels.max():
        return model
    known = telling(texts, labels)
    place = np.full(BUCKETS, -1, np.int32)
    place[known] = np.arange(len(known))
    bags = [np.concatenate([p[p >= 0] for p in map(place.__getitem__, grams(text))] or [place[:0]]) for text in texts]
    doc = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    cell, times = np.unique(doc * len(known) + np.concatenate(bags), return_counts=True)
    doc, gram = np.divmod(cell, max(len(known), 1))
    part = times / (np.bincount(doc, times, len(bags)) + EMPTY)[doc]

    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.1, (len(known), SIZE)), rng.normal(0, 0.1, (SIZE, 2)), np.log([1 - share, share])]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    wanted = np.eye(2)[labels]
    for step in range(1, steps + 1):
        means = np.stack([np.bincount(doc, part * weights[0][gram, k], len(bags)) for k in range(SIZE)], axis=1)
        scores = means @ weights[1] + weights[2]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (scores / scores.sum(axis=1, keepdims=True) - wanted) / len(bags)
        back = error @ weights[1].T
        slopes = [np.stack([np.bincount(gram, part * back[doc, k], len(known)) for k in range(SIZE)], axis=1),
                  means.T @ error, error.sum(axis=0)]
        for w, g, (m, v) in zip(weights, slopes, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    model.buckets[known] = weights[0] @ (weights[1][:, 1] - weights[1][:, 0])
    model.constant = float(weights[2][1] - weights[2][0])
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Toxicity:
    """Trains on a bounded sample of documents with a label; ``labels`` has ``id`` and ``label`` (0 or 1).

    Without labels, or with one value only, every text gets a constant score."""
    known = labelled_texts(docs, labels, TRAINED_ON, id_col, text_col).distinct().toPandas().sort_values(["text", "label"])
    return train(known.text.tolist(), known.label.to_numpy(np.int64))


def score_toxicity(docs: DataFrame, model: Toxicity, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Adds the probability that a text is toxic, from its whole text alone.

    A null or empty text gets the model's score for a text without words.  An
    existing column of the name ``score_col`` is replaced; all other columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts))

    return docs.withColumn(score_col, score(F.coalesce(text_col, F.lit(""))))
