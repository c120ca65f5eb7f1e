"""Toxicity by weak supervision: many weak voters, a label model, a linear classifier.

1. Voters. From labelled texts, every word or word beginning that is frequent in
   toxic texts and rare in others becomes a lexicon or pattern voter.
2. Label model. Expectation-maximisation estimates how often each voter fires on
   toxic and on clean texts, and how voters correlate within a class; a voter that
   repeats others counts for less. The result is a probability for each text.
3. Classifier. Logistic regression on hashed words and word beginnings learns
   those probabilities, so texts are scored without the voters.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellside.llm import linear
from sellside.llm.tokens import chunks, tokenize
from sellside.llm.work import bounded_rows, text_of

BITS = 20
SIZE = (1 << BITS) + 1
MAX_TRAINING_ROWS = 8000
MAX_VOTERS = 300
REPEATS = 0.6
PREFIXES = (4, 5, 6)


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature number) of each word and word beginning."""
    t = tokenize(texts, prefixes=PREFIXES)
    values, text = [t.hash], [t.text]
    for head in t.prefixes.values():
        values.append(head[head != 0])
        text.append(t.text[head != 0])
    return np.concatenate(text), (np.concatenate(values) >> np.uint64(64 - BITS)).astype(np.int64)


def _voters(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Features that tell toxic texts: in at least three and 2% of them, and at least 50 times as frequent there."""
    counts = [np.bincount(np.concatenate([rows[k] for k in np.flatnonzero(toxic == y)] or [[]]).astype(np.int64), minlength=SIZE) for y in (0, 1)]
    rates = [(c + 0.1) / (1 + np.sum(toxic == y)) for y, c in enumerate(counts)]
    telling = np.where((counts[1] >= max(3, 0.02 * toxic.sum())) & (rates[1] >= 50 * rates[0]), counts[1], 0)
    best = np.argsort(-telling, kind="stable")[:MAX_VOTERS]
    return best[telling[best] > 0]


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each row of 0/1 votes belongs to the positive class.

    A voter that stays silent abstains; only rows where all do count as evidence
    of their own. Rates of firing per class and the class share come from
    expectation-maximisation, begun at the probabilities ``start``. A voter's weight is 1
    over its summed positive correlation with all voters inside a class, taken
    only from ``REPEATS`` on and between voters that fire there at least five times.
    """
    if not votes.size:
        return np.zeros(len(votes))
    v = votes.astype(float)
    p = start.astype(float)
    weight = np.ones(v.shape[1])
    for step in range(rounds):
        rates = [np.clip((w @ v + 0.01) / (w.sum() + 0.1), 1e-5, 1 - 1e-5) for w in (1 - p, p)]
        if step in (1, 5):
            shared = np.zeros((v.shape[1],) * 2)
            for w, rate in zip((1 - p, p), rates, strict=True):
                spread = np.sqrt(rate * (1 - rate))
                joint = (v * w[:, None]).T @ v / (w.sum() + 0.1)
                known = rate * w.sum() >= 5
                found = (joint - np.outer(rate, rate)) / np.outer(spread, spread)
                shared = np.maximum(shared, np.where(np.outer(known, known), found, 0))
            np.fill_diagonal(shared, 1)
            weight = 1 / np.where(shared > REPEATS, np.minimum(shared, 1), 0).sum(1)
        prior, quiet = np.clip(p.mean(), 1e-4, 1 - 1e-4), ~votes.any(1)
        silence = [np.clip(w @ quiet / (w.sum() + 0.1), 1e-3, 1) for w in (1 - p, p)]
        evidence = v @ (weight * np.log(rates[1] / rates[0])) + quiet * np.log(silence[1] / silence[0])
        p = linear.sigmoid(np.log(prior / (1 - prior)) + evidence)
    return p


def train_toxicity(texts: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Fit voters, label model and classifier on at most ``max_rows`` labelled texts, picked by hash.

    Null ids or labels are left out, and an id labelled twice takes the larger
    label. Without toxic examples there are no voters, and every text scores near 0.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).alias("target"))
    picked = F.broadcast(bounded_rows(known, max_rows, "doc_id"))
    found = texts.select("doc_id", text_of(F.col("text")).alias("text")).join(picked, "doc_id").toPandas()
    found = found.sort_values(["doc_id", "text"]).drop_duplicates("text")
    rows = [np.unique(_features([t])[1]).astype(np.int32) for t in found.text]
    voters = _voters(rows, found.target.to_numpy(int))
    votes = np.array([np.isin(voters, row) for row in rows]).reshape(len(rows), len(voters))
    posterior = label_model(votes, np.where(found.target == 1, 0.95, 0.01))
    constant = np.array([SIZE - 1], np.int32)
    both = [np.append(row, constant) for row in rows]
    weights = linear.train([(i, np.ones(len(i))) for i in both], posterior, SIZE, epochs=6, alpha=0.5, l1=2.0)
    if not len(voters):
        weights[-1] = -5.0
    return weights


def score_texts(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Scores from 0 to 1; each weighted feature counts once per text."""
    out = []
    for part in chunks(texts):
        text, features = _features(part)
        used = weights[features] != 0
        pairs = np.unique((text[used].astype(np.int64) << BITS) | features[used])
        z = np.bincount(pairs >> BITS, weights[pairs & ((1 << BITS) - 1)], len(part))
        out.append(linear.sigmoid(z + weights[-1]))
    return np.concatenate(out) if out else np.zeros(0)


def toxicity_score(weights: np.ndarray, spark) -> Callable[[Column], Column]:
    """A column function giving each text's score; null and empty texts get the constant's score."""
    model = spark.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(list(texts), model.value))

    return score
