"""Language identification by rank-order profiles.

A profile lists a language's most frequent letter n-grams (one to three letters,
word edges included) by rank. A text is ranked the same way, and the language
whose profile has the text's n-grams least out of place wins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellside.llm.tokens import chunks
from sellside.llm.work import text_of

RANKS = 400
MAX_ROWS_PER_LANGUAGE = 1500
UNKNOWN = "und"
_GRAMS = (1 << 18) + (1 << 12) + (1 << 6)


def _letters() -> np.ndarray:
    """A number from 1 to 63 for each letter below 65,536, upper and lower case alike; 0 for the rest."""
    out = np.zeros(65536, np.int64)
    for code in range(65536):
        c = chr(code)
        if c.isalpha():
            low = ord(c.lower()[0])
            out[code] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return out


_LETTERS: list[np.ndarray] = []


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, n-gram number) of every n-gram."""
    if not _LETTERS:
        _LETTERS.append(_letters())
    codes = np.frombuffer("\0".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _LETTERS[0][np.minimum(codes, 65535)]
    rare = np.flatnonzero(codes >= 65536)
    if len(rare):
        found, place = np.unique(codes[rare], return_inverse=True)
        letters[rare] = np.array([27 + c % 37 if chr(c).isalpha() else 0 for c in found.tolist()])[place]
    text = np.repeat(np.arange(len(texts) + 2), [1, *(len(t) + 1 for t in texts), 0])[: len(codes)] - 1
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0  # one edge after each word
    a, text = letters[keep], np.maximum(text[keep], 0)
    a = np.concatenate([[0], a])
    text = np.concatenate([text[:1], text])
    one = a[1:]
    two = (a[:-1] << 6) | a[1:]
    three = (a[:-2] << 12) | two[1:]
    parts = (
        (text[1:][one > 0], one[one > 0] + (1 << 18) + (1 << 12)),
        (text[1:], two + (1 << 18)),
        (text[1:-1][a[1:-1] > 0], three[a[1:-1] > 0]),
    )
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _ranked(text: np.ndarray, grams: np.ndarray, ranks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, n-gram, rank from 0) of each text's most frequent n-grams; ties go by n-gram number."""
    keys = np.sort((text.astype(np.int64) << 19) | grams)
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    order = np.lexsort((keys, -counts, keys >> 19))
    keys = keys[order]
    text = keys >> 19
    rank = np.arange(len(keys)) - np.searchsorted(text, text)
    top = rank < ranks
    return text[top], keys[top] & ((1 << 19) - 1), rank[top]


@dataclass
class Profiles:
    """Rank of each n-gram in each language; ``RANKS`` where the profile lacks it."""

    languages: list[str]
    ranks: np.ndarray


def train_profiles(docs: DataFrame, most: int = MAX_ROWS_PER_LANGUAGE) -> Profiles:
    """Profiles of the languages named in ``lang``, from about ``most`` texts of each, picked by hash.

    Rows whose lang or text is null are left out.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return Profiles([], np.zeros((0, _GRAMS), np.int16))
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, most / n))])
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def counted(batches):
        for b in batches:
            for name, texts in b.groupby("lang").text:
                total = np.zeros(_GRAMS, np.int64)
                for part in chunks(list(texts)):
                    total += np.bincount(_grams(part)[1], minlength=_GRAMS)
                found = np.flatnonzero(total)
                yield pd.DataFrame({"lang": name, "gram": found, "n": total[found]})

    sums = picked.select("lang", "text").mapInPandas(counted, "lang string, gram long, n long")
    sums = sums.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(sums.lang.unique())
    ranks = np.full((len(names), _GRAMS), RANKS, np.int16)
    for k, name in enumerate(names):
        own = sums[sums.lang == name].sort_values(["n", "gram"], ascending=[False, True]).gram.to_numpy()[:RANKS]
        ranks[k, own] = np.arange(len(own))
    return Profiles(names, ranks)


def identify(texts: list[str], profiles: Profiles) -> tuple[list[str], np.ndarray]:
    """Language and score of each text: 1 if all ranks agree, 0 if the profile has none of its n-grams.

    Texts without letters, and all texts if there are no profiles, give ``und`` and 0.
    """
    names, scores = [], []
    for part in chunks(texts):
        text, gram, rank = _ranked(*_grams(part), RANKS)
        n = np.bincount(text, minlength=len(part))[: len(part)]
        if not len(profiles.languages):
            n[:] = 0
        far = np.array([np.bincount(text, np.abs(own[gram] - rank), len(part))[: len(part)] for own in profiles.ranks])
        best = far.argmin(0) if len(far) else np.zeros(len(part), int)
        near = far.min(0) if len(far) else np.zeros(len(part))
        names += [profiles.languages[b] if k else UNKNOWN for b, k in zip(best, n, strict=True)]
        scores.append(np.where(n > 0, np.clip(1 - near / np.maximum(n * RANKS, 1), 0, 1), 0.0))
    return names, np.concatenate(scores) if scores else np.zeros(0)


def language_of(profiles: Profiles, spark) -> Callable[[Column], Column]:
    """A column function giving ``struct<lang, score>`` for each text."""
    model = spark.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = identify(list(texts), model.value)
        return pd.DataFrame({"lang": names, "score": scores})

    return lambda text: predict(text_of(text))
