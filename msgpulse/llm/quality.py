"""Text quality learned from trusted good texts and unlabelled ones only.

No bad example is needed.  With a class prior p, the risk of calling a text bad
is what unlabelled texts show minus p times what good texts show; the estimate is
kept from falling below zero, which is what makes flexible models overfit.  The
prior is estimated from the scores of all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from msgpulse.llm.training import chosen, labelled_texts

#: Good texts and unlabelled texts that the model is fitted to; more are sampled down to about so many.
GOOD, UNLABELLED = 5_000, 8_000
#: Bytes of a text that are taken apart at once.
PIECE = 1 << 20


def classes() -> np.ndarray:
    """Class of each byte: kinds of letters, digits and white space, and one class for every common sign."""
    signs = ".,;:!?'\"-_|#$%&*@/\\<>()[]{}=+~^`"
    table = np.zeros(256, np.int32)
    for byte in range(256):
        c = chr(byte)
        table[byte] = (1 if byte >= 192 else 2 if byte >= 128 else 3 if c in "aeiou" else 4 if c.islower() else 5 if c.isupper()
                       else 6 if c.isdigit() else 7 if c == " " else 8 if c == "\n" else 9 + signs.index(c) if c in signs else 0)
    return table


CLASSES = classes()
KINDS = int(CLASSES.max()) + 1
#: Pairs of neighbouring kinds, then two features of repetition and three of length.
SIZE = KINDS * KINDS + 5


def features(text: str) -> np.ndarray:
    """Square roots of the shares of neighbouring character kinds, of repeated words and lines, and the lengths of text, words and lines."""
    data = text.encode("utf-8", "replace")
    pairs = np.zeros(KINDS * KINDS, np.int64)
    for at in range(0, len(data), PIECE):
        kinds = CLASSES[np.frombuffer(data, np.uint8, min(PIECE + 1, len(data) - at), at)]
        pairs += np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
    size = max(len(data), 1)
    lengths = np.log([size, size / (data.count(b" ") + 1), size / (data.count(b"\n") + 1)]) / 10
    words, lines = data.split(), data.split(b"\n")
    repeats = np.sqrt([sum(map(eq, words, words[1:])) / (len(words) + 10), 1 - len(set(lines)) / len(lines)])
    return np.concatenate([np.sqrt(pairs / size), repeats, lengths]).astype(np.float32)


@dataclass
class Quality:
    weights: np.ndarray
    constant: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability that a text is good."""
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights + self.constant, -60, 60)))


def descend(slope, steps: int, rate: float, size: int) -> np.ndarray:
    """Adam from zero; ``slope`` maps weights (the constant last) to their gradient."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = slope(w)
        m += 0.1 * (g - m)
        v += 0.001 * (g * g - v)
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w


def separator(good: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Weights of a model that tells good texts from unlabelled ones."""
    rows = np.vstack([good, unlabelled])
    side = np.r_[np.full(len(good), -0.5 / len(good)), np.full(len(unlabelled), 0.5 / len(unlabelled))]

    def slope(x: np.ndarray) -> np.ndarray:
        z = rows @ x[:-1].astype(np.float32) + x[-1]
        pull = side / (1 + np.exp(np.clip(-np.sign(side) * z, -60, 60)))
        return np.r_[pull.astype(np.float32) @ rows + 1e-4 * x[:-1], pull.sum()]

    return descend(slope, 200, 0.05, good.shape[1] + 1)[:-1]


def share_of_good(good: np.ndarray, counts: np.ndarray) -> float:
    """Share of good texts among all, from a separator's scores.

    ``good`` are the sorted scores of good texts, and ``counts`` says how many of all
    texts fall below the first, between each two, and above the last.  Above any
    score, all texts are at least ``share`` times as frequent as good ones; the score
    where that ratio, with its margin of error, is least gives the estimate."""
    above = 1 - np.searchsorted(good, good) / len(good)
    all_above = 1 - np.cumsum(counts)[np.searchsorted(good, good)] / counts.sum()
    margin = np.sqrt(np.log(40) / 2) * (len(good) ** -0.5 + counts.sum() ** -0.5)
    best = np.argmin((all_above + margin) / above)
    return float(np.clip(all_above[best] / above[best], 0.01, 0.99))


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled; half of both is held out from the separator."""
    weights = separator(good[::2], unlabelled[::2])
    scores = np.sort(good[1::2] @ weights)
    return share_of_good(scores, np.bincount(np.searchsorted(scores, unlabelled[1::2] @ weights), minlength=len(scores) + 1))


def train(good: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, steps: int = 400) -> Quality:
    """Minimises the non-negative unbiased risk of the logistic loss."""
    if len(good) < 10 or len(unlabelled) < 10:
        return Quality(np.zeros(SIZE), 0.0)
    prior = class_prior(good, unlabelled) if prior is None else prior

    def slope(x: np.ndarray) -> np.ndarray:
        zp, zu = (np.clip(rows @ x[:-1].astype(np.float32) + x[-1], -60, 60) for rows in (good, unlabelled))
        as_good = -prior / (1 + np.exp(zp)) / len(good)
        bad_p, bad_u = -prior / (1 + np.exp(-zp)) / len(good), 1 / (1 + np.exp(-zu)) / len(unlabelled)
        risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        if risk < 0:  # the estimate has overshot: undo some of it instead of following it
            as_good, bad_p, bad_u = 0 * as_good, -bad_p, -bad_u
        of_good = as_good + bad_p
        return np.r_[of_good.astype(np.float32) @ good + bad_u.astype(np.float32) @ unlabelled + 1e-5 * x[:-1], of_good.sum() + bad_u.sum()]

    x = descend(slope, steps, 0.05, good.shape[1] + 1)
    return Quality(x[:-1], float(x[-1]))


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Quality:
    """Trains on trusted good documents (``label`` 1 in ``labels``) and on unlabelled ones.

    The share of good texts is estimated from the scores of all documents but those that
    the separator has learned from.  The model itself is fitted on the driver to at most
    about GOOD and UNLABELLED texts.  With fewer than ten of either, every text scores
    0.5.  Repeated rows count as often as they occur; rows without an id aren't drawn."""
    good = labelled_texts(docs, labels.where("label = 1"), GOOD, id_col, text_col).select("text")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    first = F.coalesce(F.pmod(F.xxhash64(F.lit("separator"), "id"), F.lit(2)) == 0, F.lit(False))
    few = chosen(F.col("id"), UNLABELLED / max(texts.count(), UNLABELLED))
    known = np.array([features(t) for t in sorted(good.toPandas().text)], np.float32).reshape(-1, SIZE)
    some = texts.where("id is not null").where(few).select("text", first.alias("first")).toPandas().sort_values(["text", "first"])
    unlabelled = np.array([features(t) for t in some.text], np.float32).reshape(-1, SIZE)
    if len(known) < 10 or some["first"].sum() < 10:
        return train(known[:0], unlabelled)
    weights = separator(known[::2], unlabelled[some["first"].to_numpy(bool)])
    scores = np.sort(known[1::2] @ weights)

    @F.pandas_udf("int")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([int(np.searchsorted(scores, features(t) @ weights)) for t in batch], dtype="int32")

    held = texts.where(~(first & F.coalesce(few, F.lit(False))))
    counts = np.zeros(len(scores) + 1)
    for at, number in held.select(place("text").alias("at")).groupBy("at").count().collect():
        counts[at] = number
    return train(known, unlabelled, share_of_good(scores, counts) if counts.sum() else None)


def score_quality(docs: DataFrame, model: Quality, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Adds the probability that a text is good, from its whole text alone.

    A null text counts as empty and gets a score too.  An existing column of the
    name ``score_col`` is replaced; all other columns stay.  Repeated rows get equal
    scores, and an empty table gives an empty result."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([float(shared.value.score(features(t))) for t in texts], dtype=float)

    return docs.withColumn(score_col, score(F.coalesce(text_col, F.lit(""))))
