"""Quality classifier: regularised quadratic discriminant analysis over figures of a text's form."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"
STOPS = b".,;:"
LINE_ENDS = b"\n"

#: Texts that score at least this count as good.
KEEP_FROM = 0.7

#: What the classifier sees of a text, in this order.
FEATURES = ("words", "word_length", "upper", "digits", "symbols", "marks", "stops", "lines", "repeats", "variety")


def text_features(text: str | None) -> list[float]:
    """Length and word length as logarithms, shares of kinds of characters as square roots, the
    share of words that repeat the word before, and how far the text is from using each word once
    (Heaps' law makes the logarithm comparable between lengths). Null counts as empty."""
    text = text or ""
    data = text.encode()
    words = text.split()
    n, size = max(len(words), 1), max(len(data), 1)
    shares = [(len(data) - len(data.translate(None, kind))) / size
              for kind in (UPPER, DIGITS, SYMBOLS, MARKS, STOPS, LINE_ENDS)]
    again = sum(map(eq, words, words[1:])) / n
    variety = np.log((len(set(words)) + 1) / (n + 1)) / np.log(n + 2)
    return [np.log1p(len(words)), np.log1p(len(text) / n), *np.sqrt(shares), np.sqrt(again), variety]


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Per class (0, 1): log prior, mean and the inverse of the covariance's Cholesky factor.

    ``prior`` alone decides where a class had no rows to learn from."""

    prior: float
    means: np.ndarray | None = None
    whiten: np.ndarray | None = None

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``."""
        odds = np.full(len(x), np.log(self.prior / (1 - self.prior)))
        if self.means is not None:
            density = [np.log(np.diag(w)).sum() - 0.5 * np.square((x - m) @ w.T).sum(axis=1)
                       for m, w in zip(self.means, self.whiten, strict=True)]
            odds += density[1] - density[0]
        return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))


def fit_discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray,
                     shrink: float = 0.4, ridge: float = 1e-4) -> QuadraticDiscriminant:
    """The model from each class's number of rows, sums and sums of products of the features.

    ``shrink`` moves each class's covariance towards the one of all classes together; ``ridge`` is
    added to the diagonal, so that constant features and repeated rows do no harm."""
    prior = float((counts[1] + 1) / (counts.sum() + 2))
    if counts.min() < 2:
        return QuadraticDiscriminant(prior)
    means = sums / counts[:, None]
    own = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.tensordot(counts, own, 1) / counts.sum()
    covariances = (1 - shrink) * own + shrink * pooled + ridge * np.eye(sums.shape[1])
    whiten = np.array([np.linalg.inv(np.linalg.cholesky(c)) for c in covariances])
    return QuadraticDiscriminant(prior, means, whiten)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def features_of(texts: pd.Series) -> pd.Series:
    return texts.map(text_features, na_action=None)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", shrink: float = 0.4) -> QuadraticDiscriminant:
    """Learns from every text whose id has a label 0 or 1; other labels and nulls teach nothing.

    Only the two classes' sums of features and of their products reach the driver."""
    wanted = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    x = (docs.select(F.col(id_col).alias("id"), features_of(text_col).alias("x")).join(wanted, "id"))
    k = range(len(FEATURES))
    pairs = [(i, j) for i in k for j in k if i <= j]
    rows = x.groupBy("label").agg(
        F.count("*"), *(F.sum(F.col("x")[i]) for i in k), *(F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs)).collect()
    d = len(FEATURES)
    counts, sums, products = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for label, n, *rest in rows:
        counts[label], sums[label] = n, rest[:d]
        for (i, j), v in zip(pairs, rest[d:], strict=True):
            products[label, i, j] = products[label, j, i] = v
    return fit_discriminant(counts, sums, products, shrink)


def quality_score(model: QuadraticDiscriminant, text: str | Column) -> Column:
    """The probability that a text is of quality 1, from the text alone. Null counts as empty."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([text_features(t) for t in texts]).reshape(-1, len(FEATURES))
            yield pd.Series(model.score(x), dtype=float)

    return F.pandas_udf(score, T.DoubleType())(text)
