"""Quality classifier: hashed word n-grams under logistic regression.

A text's features are its words, word pairs, and runs of up to three word
shapes (case, digits, marks, immediate repeats). Shapes let the model judge
words it has never seen. Every group of n-grams counts as shares of the text, so
long and short texts are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellside.llm import linear
from sellside.llm.tokens import WORD, Tokens, chunks, mix, tokenize
from sellside.llm.work import bounded_rows, text_of

BITS = 18
SIZE = (1 << BITS) + 1
MAX_TRAINING_ROWS = 6000
_SCALE = 8.0


def _groups(t: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, feature number) of each n-gram, one group at a time."""
    again = np.zeros(len(t.hash), bool)
    again[1:] = (t.hash[1:] == t.hash[:-1]) & (t.text[1:] == t.text[:-1])
    shape = np.where(t.kind == WORD, t.shape.astype(np.uint64) * np.uint64(2) + again, t.hash)
    for salt, values, width in ((1, t.hash, 1), (2, t.hash, 2), (3, shape, 1), (4, shape, 2), (5, shape, 3)):
        n = max(0, len(values) - width + 1)
        run = np.full(n, salt, np.uint64)
        for i in range(width):
            run = run * np.uint64(0x100000001B3) + values[i : n + i]
        text = t.text[:n]
        inside = text == t.text[width - 1 : width - 1 + n]
        yield text[inside], (mix(run[inside]) >> np.uint64(64 - BITS)).astype(np.int64)


def _rows(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sparse feature rows for training."""
    out = []
    for text in texts:
        ids, values = [np.array([SIZE - 1])], [np.ones(1)]
        for _, features in _groups(tokenize([text], marks=True)):
            if len(features):
                found, counts = np.unique(features, return_counts=True)
                ids.append(found)
                values.append(counts * (_SCALE / len(features)))
        every, place = np.unique(np.concatenate(ids), return_inverse=True)
        out.append((every, np.bincount(place, np.concatenate(values))))
    return out


def train_quality(texts: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Fit the classifier on labelled texts.

    ``labels`` has doc_id and 0/1 labels; ids or labels that are null are left
    out, and an id labelled twice takes the larger label. At most ``max_rows``
    labelled ids are used, picked by hash. Without any usable row all weights
    are 0, and every text scores 0.5.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).alias("target"))
    picked = F.broadcast(bounded_rows(known, max_rows, "doc_id"))
    rows = texts.select("doc_id", text_of(F.col("text")).alias("text")).join(picked, "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "text"])
    if rows.empty:
        return np.zeros(SIZE)
    return linear.train(_rows(list(rows.text)), rows.target.to_numpy(float), SIZE)


def score_texts(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Scores from 0 to 1: the weights' sum over each text's feature shares."""
    out = []
    for part in chunks(texts):
        z = np.full(len(part), weights[-1])
        for text, features in _groups(tokenize(part, marks=True)):
            n = np.bincount(text, minlength=len(part))
            z += np.bincount(text, weights[features], len(part)) * _SCALE / np.maximum(n, 1)
        out.append(linear.sigmoid(z))
    return np.concatenate(out) if out else np.zeros(0)


def quality_score(weights: np.ndarray, spark) -> Callable[[Column], Column]:
    """A column function giving each text's score; null and empty texts get the constant's score."""
    model = spark.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(list(texts), model.value.astype(float)))

    return score
