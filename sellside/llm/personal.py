"""Personal data by weak supervision: voters on candidate spans, a reliability model, a span classifier.

Four kinds have exact rules and always count: email, ip, card and phone. Further
candidates (credentials, telephone numbers without a country code, names) are
judged by labelers: shapes, word lists and the words before the span.
Expectation-maximisation estimates the labelers' reliabilities from their
agreement, and a logistic span classifier learns the resulting probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellside.llm.linear import sigmoid
from sellside.llm.work import stored, text_of

BASE_KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("credential", "telephone", "name")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def emails(text: str) -> list[tuple[int, int]]:
    """Each address is found from its @ sign: the run of characters before it, then the domain."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        m = _DOMAIN.match(text, at + 1) if start < at else None
        if m:
            out.append((start, m.end()))
            free = m.end()
        at = text.find("@", max(at + 1, free))
    return out


def addresses(text: str) -> list[tuple[int, int]]:
    """Four dotted numbers at a time from each dotted run; a part above 255 drops the four."""
    out = []
    for run in _DOTTED.finditer(text):
        if run.group().count(".") < 3:
            continue
        parts, start = run.group().split("."), run.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k : k + 4]
            size = len(".".join(four))
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                out.append((start, start + size))
            start += size + 1
    return out


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(v if k % 2 == 0 else sum(divmod(2 * v, 10)) for k, v in enumerate(values)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start, then kind, in code points."""
    found = [("email", *s) for s in emails(text)] if "@" in text else []
    if re.search("[0-9]", text):
        found += [("ip", *s) for s in addresses(text)]
        for m in _CARD.finditer(text):
            d = _digits(m.group())
            if 14 <= len(d) <= 19 and passes_luhn(d):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
    return sorted(found, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


GIVEN_NAMES = (
    "James Mary John Patricia Robert Jennifer Michael Linda William Elizabeth David Barbara Richard Susan Joseph Jessica "
    "Thomas Sarah Charles Karen Daniel Nancy Anna Maria Peter Paul Hans Pierre Marie Jean Carlos Juan Luis Carmen Wolfgang Klaus"
).split()
CREDENTIAL_WORDS = {"token", "secret", "password", "passwd", "pwd", "key", "apikey", "api", "auth", "bearer", "credential"}
CONTACT_WORDS = {"call", "tel", "telephone", "phone", "fax", "mobile", "cell", "contact", "dial", "whatsapp"}
NAME_WORDS = {"mr", "mrs", "ms", "dr", "prof", "herr", "frau", "señor", "señora", "monsieur", "madame", "name", "named"}
ISSUED = ("AKIA", "ASIA", "ghp_", "gho_", "sk_live_", "sk-", "xoxb-", "xoxp-", "AIza", "eyJ")
CONTEXT_WORDS = dict(zip(MORE_KINDS, (CREDENTIAL_WORDS, CONTACT_WORDS, NAME_WORDS), strict=True))
_CANDIDATES = {
    "credential": re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{16,}+"),
    "telephone": re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
    "name": re.compile(r"\b(?:" + "|".join(GIVEN_NAMES) + r") [^\W\d_]{2,20}\b"),
}
_ANY_NAME = re.compile("|".join(GIVEN_NAMES))


def _entropy(text: str) -> float:
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def _labelers(kind: str, span: str, before: str) -> list[int]:
    """Votes of four labelers: shape, word list, context, variety of characters; 1 for, -1 against, 0 silent."""
    words = set(re.findall(r"[^\W\d_]+", before.lower())[-4:])
    listed = span.startswith(ISSUED) if kind == "credential" else kind == "name"
    if kind == "credential":
        hexadecimal = re.fullmatch(r"[0-9a-f]{32,}|[A-Z0-9]{20}|[A-Za-z0-9_-]{32,}", span)
        shape = 1 if hexadecimal else -1
        variety = 1 if _entropy(span) >= 3 else -1
    elif kind == "telephone":
        shape, variety = (1 if span[0] == "(" or span.count("-") == 2 else 0), (1 if len(set(_digits(span))) > 3 else -1)
    else:
        shape, variety = (1 if span.split(" ")[1].istitle() else -1), 0
    return [shape, int(listed), int(bool(words & CONTEXT_WORDS[kind])), variety]


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int, list[float]]]:
    """Further spans outside ``taken``, with the classifier's inputs: votes, and votes by kind."""
    out = []
    digits = re.search("[0-9]", text)
    for place, kind in enumerate(MORE_KINDS):
        if not (_ANY_NAME.search(text) if kind == "name" else digits):
            continue
        for m in _CANDIDATES[kind].finditer(text):
            start, end = m.span()
            if any(s < end and start < e for _, s, e in taken):
                continue
            votes = _labelers(kind, m.group(), text[max(0, start - 40) : start])
            out.append((kind, start, end, [float(v) for v in votes] + [float(place == k) for k in range(len(MORE_KINDS))]))
    return out


def reliabilities(votes: np.ndarray, times: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability that spans with each row of votes (1, 0, -1) are personal data; ``times`` counts these spans."""
    p = sigmoid(1.5 * votes.sum(1))
    for _ in range(rounds):
        share = np.clip((p * times).sum() / times.sum(), 0.02, 0.98)
        odds = np.full(len(votes), np.log(share / (1 - share)))
        for j in range(votes.shape[1]):
            for value in (-1, 0, 1):
                cast = votes[:, j] == value
                rate = [(w[cast].sum() + 1) / (w.sum() + 3) for w in (times * (1 - p), times * p)]
                odds[cast] += np.log(rate[1] / rate[0])
        p = sigmoid(odds)
    return p


def train_spans(spans: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Weights of the span classifier, the last being the constant, from distinct inputs and how often each occurs.

    Without spans all are 0.
    """
    if not len(spans):
        return np.zeros(4 + len(MORE_KINDS) + 1)
    target = reliabilities(spans[:, :4], times)
    x = np.column_stack([spans, np.ones(len(spans))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = sigmoid(x @ w)
        w += np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), x.T @ (times * (target - p)) - w)
    return w


SCANNED = (
    "base array<struct<kind:string,start:bigint,end:bigint>>, "
    "more array<struct<kind:string,start:bigint,end:bigint,inputs:array<double>>>"
)


def _scan(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        base = base_spans(text)
        more = candidates(text, base)
        names = ("kind", "start", "end", "inputs")
        rows.append(([dict(zip(names, s, strict=False)) for s in base], [dict(zip(names, s, strict=True)) for s in more]))
    return pd.DataFrame(rows, columns=["base", "more"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id with ``base`` and ``spans``: arrays of (kind, start, end), each by start, then kind.

    One row per input row; null and empty texts have no spans. ``spans`` holds the
    base spans and the candidates that the classifier gives 0.5 or more. It is
    fitted on all candidates, counted by their votes and kind.
    """
    scan = F.pandas_udf(_scan, SCANNED)
    scanned = docs.select("doc_id", scan(text_of(F.col("text"))).alias("s"))
    found = stored(scanned.select("doc_id", "s.base", "s.more"), "spans")
    votes = found.select(F.explode("more").alias("c")).groupBy("c.inputs").count().orderBy("inputs").collect()
    weights = train_spans(np.array([r["inputs"] for r in votes]), np.array([r["count"] for r in votes]))

    def wanted(c: Column) -> Column:
        return sum((c["inputs"][k] * float(w) for k, w in enumerate(weights[:-1])), F.lit(float(weights[-1]))) >= 0

    more = F.transform(F.filter("more", wanted), lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    order = F.create_map(*[F.lit(x) for k, name in enumerate(BASE_KINDS + MORE_KINDS) for x in (name, k)])
    keyed = F.transform(F.concat("base", more), lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("k"), s["end"].alias("end"), s["kind"].alias("kind")))
    spans = F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", "base", spans.alias("spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
