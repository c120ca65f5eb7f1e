"""Packing documents into fixed-length training sequences by column generation.

Documents are tokenised and cut into pieces of at most ``capacity`` ids. The
histogram of piece lengths is a cutting-stock problem: a linear program over
patterns (sets of lengths that share a sequence), whose new columns come from a
knapsack recursion over the dual prices. Rounded-down pattern counts, and greedy
patterns for what rounding leaves, give every piece a place: the k-th piece of a
length takes that length's k-th slot. Only the histogram, of at most ``capacity``
numbers, reaches the driver.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellside.llm.tokens import chunks
from sellside.llm.work import as_text, stored, text_of

CAPACITY = 1024
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXT_END = "<|endoftext|>"
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")
END_ID = 0


def read_vocabulary(folder: str | None = None) -> bytes:
    """The byte-level vocabulary ``byte_bpe_50k`` as rank lines; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encoder(vocabulary: bytes) -> Callable[[str], np.ndarray]:
    """Token ids of a text by rank lines; the vocabulary's end-of-text mark keeps its own id.

    The splitting pattern fails on very long runs of white space. It would make one
    word of such a run, but for the last blank before a word, so these are cut out and encoded whole.
    """
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    texts = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={TEXT_END: len(ranks)})
    blanks = tiktoken.Encoding("byte_bpe_blanks", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        try:
            return texts.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            parts, at = [], 0
            for run in LONG_BLANK.finditer(text):
                end = run.end() - (run.end() < len(text))
                parts += [texts.encode_to_numpy(text[at : run.start()], allowed_special="all"), blanks.encode_to_numpy(text[run.start() : end])]
                at = end
            return np.concatenate([*parts, texts.encode_to_numpy(text[at:], allowed_special="all")])

    return encode


def cut_documents(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, token_ids, task and place.

    A document's ids are those of its text (null: empty) and a closing 0. It is
    cut every ``capacity`` ids. ``token_ids`` holds little-endian unsigned 32-bit
    ids; ``task`` and ``place`` number the pieces of each length within a task.
    """
    lines = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        encode = encoder(lines.value)
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for b in batches:
            ids_of = iter(b.doc_id)
            for part in chunks(list(b.text)):
                rows = []
                for text in part:
                    doc_id, ids = next(ids_of), np.append(encode(text), END_ID).astype("<u4")
                    for start in range(0, len(ids), capacity):
                        piece = ids[start : start + capacity]
                        rows.append((doc_id, start, len(piece), len(ids), piece.tobytes(), task, seen[len(piece)]))
                        seen[len(piece)] += 1
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "token_ids", "task", "place"])

    schema = "doc_id string, start long, length long, doc_tokens long, token_ids binary, task int, place long"
    pieces = docs.select(as_text("doc_id"), text_of(F.col("text")).alias("text")).mapInPandas(cut, schema)
    return pieces.withColumn("doc_id", F.col("doc_id").cast(id_type))


def _cost(fill: np.ndarray | int, capacity: int) -> np.ndarray:
    """Stored length of a sequence with ``fill`` ids: padded to ``capacity`` unless it is a power of two."""
    fill = np.asarray(fill)
    return np.where((fill & (fill - 1)) == 0, fill, capacity)


def _greedy(left: np.ndarray, capacity: int) -> tuple[dict[int, int], int]:
    """A pattern from the longest lengths that are left and fit, and how often it can be used in full."""
    pattern: dict[int, int] = {}
    room = capacity
    while room > 0:
        fits = np.flatnonzero(left[: room + 1] - np.array([pattern.get(k, 0) for k in range(room + 1)]) > 0)
        if not len(fits):
            break
        pattern[int(fits[-1])] = pattern.get(int(fits[-1]), 0) + 1
        room -= int(fits[-1])
    return pattern, min(int(left[k] // n) for k, n in pattern.items())


def _price(duals: np.ndarray, capacity: int) -> tuple[dict[int, int], float]:
    """Knapsack recursion: the pattern whose dual value most exceeds its cost, and that excess."""
    lengths = np.flatnonzero(duals > 1e-12)
    worth, last = np.full(capacity + 1, -np.inf), np.zeros(capacity + 1, int)
    worth[0] = 0
    for room in range(1, capacity + 1):
        fits = lengths[: np.searchsorted(lengths, room, "right")]
        if len(fits):
            values = worth[room - fits] + duals[fits]
            k = int(values.argmax())
            worth[room], last[room] = values[k], fits[k]
    excess = worth[1:] - _cost(np.arange(1, capacity + 1), capacity)
    room = int(excess.argmax()) + 1
    best, pattern = float(excess[room - 1]), {}
    while room > 0:
        pattern[int(last[room])] = pattern.get(int(last[room]), 0) + 1
        room -= int(last[room])
    return pattern, best


def plan_patterns(histogram: np.ndarray, capacity: int = CAPACITY, gap: float = 2e-3, rounds: int = 150) -> list[tuple[dict[int, int], int]]:
    """Patterns and how often each is used, holding exactly ``histogram[length]`` pieces of every length.

    The program is solved by the simplex method from a greedy basis until no
    pattern is worth adding, the cost is proven within ``gap`` of the least, or
    ``rounds`` columns have been added.
    """
    lengths = np.flatnonzero(histogram)
    row, m = {int(k): i for i, k in enumerate(lengths)}, len(lengths)
    if not m:
        return []
    demand = histogram[lengths].astype(float)
    # Greedy basis: each pattern uses up one more length, so its columns are triangular.
    basis, columns, left = [None] * m, np.zeros((m, m)), histogram.astype(float).copy()
    while (left > 1e-9).any():
        pattern, room = {}, capacity
        while len(fits := np.flatnonzero(left[: room + 1] > 1e-9)):
            pattern[int(fits[-1])] = pattern.get(int(fits[-1]), 0) + 1
            room -= int(fits[-1])
        times, used_up = min((left[k] / n, k) for k, n in pattern.items())
        for k, n in pattern.items():
            left[k] -= n * times
            columns[row[k], row[used_up]] = n
        left[used_up] = 0
        basis[row[used_up]] = pattern
    for i in (i for i, p in enumerate(basis) if p is None):  # used up together with another length
        basis[i], columns[i, i] = {int(lengths[i]): 1}, 1
    inverse = np.linalg.inv(columns)
    fill = lambda p: sum(k * n for k, n in p.items())
    costs = np.array([float(_cost(fill(p), capacity)) for p in basis])
    uses = np.maximum(inverse @ demand, 0)
    for _ in range(rounds):
        prices = costs @ inverse
        duals = np.zeros(capacity + 1)
        duals[lengths] = prices
        pattern, excess = _price(duals, capacity)
        cost = float(_cost(fill(pattern), capacity))
        if excess / cost <= gap:
            break
        entering = np.zeros(m)
        for k, n in pattern.items():
            entering[row[k]] = n
        step = inverse @ entering
        ratios = np.where(step > 1e-9, uses / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratios.argmin())
        if not np.isfinite(ratios[out]):
            break
        uses = np.maximum(uses - ratios[out] * step, 0)
        uses[out] = ratios[out]
        inverse[out] /= step[out]
        others = np.delete(np.arange(m), out)
        inverse[others] -= np.outer(step[others], inverse[out])
        basis[out], costs[out] = pattern, cost
    plan, rest = [], histogram.astype(np.int64).copy()
    for pattern, use in sorted(zip(basis, uses, strict=True), key=lambda x: -x[1]):
        times = min([int(use + 1e-6), *(int(rest[k] // n) for k, n in pattern.items())])
        if times > 0:
            plan.append((pattern, times))
            for k, n in pattern.items():
                rest[k] -= n * times
    while rest.any():
        pattern, times = _greedy(rest, capacity)
        plan.append((pattern, times))
        for k, n in pattern.items():
            rest[k] -= n * times
    return plan


def slots(plan: list[tuple[dict[int, int], int]]) -> pd.DataFrame:
    """For each length, the ranks that a pattern holds: length, first_rank, sequence, per_sequence, offset."""
    rows, sequence, taken = [], 0, {}
    for pattern, times in plan:
        offset = 0
        for k, n in sorted(pattern.items(), reverse=True):
            rows.append((k, taken.get(k, 0), sequence, n, offset))
            taken[k] = taken.get(k, 0) + n * times
            offset += k * n
        sequence += times
    found = pd.DataFrame(rows, columns=["length", "first_rank", "sequence", "per_sequence", "offset"])
    return found.astype("int64").sort_values(["length", "first_rank"], ignore_index=True)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece of ``cut_documents`` its sequence_id and offset; further columns stay.

    Sequence ids run from 0, and a sequence's pieces fill it from offset 0 without
    gaps. An empty input gives an empty result.
    """
    held = stored(pieces, "pieces")
    sizes = stored(held.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    histogram = np.zeros(capacity + 1, np.int64)
    for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[r["length"]] = r["n"]
    places = held.sparkSession.sparkContext.broadcast(slots(plan_patterns(histogram, capacity)))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_begin"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table, span = places.value, np.int64(1) << 40
        k = np.searchsorted(table.length.to_numpy() * span + table.first_rank.to_numpy(), length.to_numpy() * span + rank.to_numpy(), "right") - 1
        own = table.iloc[k]
        inner = rank.to_numpy() - own.first_rank.to_numpy()
        per = own.per_sequence.to_numpy()
        return pd.DataFrame({
            "sequence_id": own.sequence.to_numpy() + inner // per,
            "offset": own.offset.to_numpy() + inner % per * length.to_numpy(),
        })

    ranked = held.join(begins, ["length", "task"]).withColumn("_at", place("length", F.col("place") + F.col("_begin")))
    return ranked.select(*[c for c in held.columns if c not in ("task", "place")], "_at.sequence_id", "_at.offset")
