"""Alignment of two tokenizers' tokens over the same texts.

A byte-level vocabulary (A) and one of pieces with byte fallback (B) cut the
same bytes in different places. Character offsets of the first and spans of the
second give coarse cuts at whole characters; where tokens share a character, the
bytes that each token stands for refine them. Offsets where tokens of both end
cut them into groups, and tokens whose bytes overlap are linked.

Both tokenizers end a token before a single space between visible characters. So
the words between such spaces are aligned once per block of documents, however
often they occur, and a document's alignment is that of its words in order.

How common a link is, is counted over the whole corpus: each block sends its
distinct pairs of ids, and gets back their counts, never a document's links.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellside.llm.work import stored

BLOCK_CHARS = 1 << 23
BATCH_CHARS = 1 << 15
_WORD_END = re.compile(r"(?<=[\w!-~]) (?=[\w!-~])")
_OPEN_EDGE = re.compile(r"[^\w!-~]|(?s:.*)[^\w!-~]\Z")


def read_tokenizers(folder: str | None = None) -> tuple[bytes, bytes]:
    """The files ``byte_bpe_50k.json`` (A) and ``piece_bpe_32k.model`` (B); ``folder`` defaults to TOKENIZER_DIR."""
    found = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            found.append(f.read())
    return found[0], found[1]


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Words:
    """Alignments of distinct words: token, group and link counts, id pairs of all links in order, and groups as text."""

    valid: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    pairs: np.ndarray
    groups: list[bytes]


class Aligner:
    """Both tokenizers, with the bytes of each token."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_buffer(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        letters = _byte_letters()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(letters.get(c, 0x20) for c in token)
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in t]) for t in (self.bytes_a, self.bytes_b))

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends of A and of B over a space and ``text``; None if either does not give back its bytes."""
        source = " " + text
        codes = np.frombuffer(source.encode("utf-32-le"), np.uint32)
        at = np.concatenate([[0], np.cumsum(1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))])
        found = self.a.encode(source, add_special_tokens=False)
        ids_a, spans = found.ids, at[np.fromiter(chain.from_iterable(found.offsets), np.int64)]
        pieces = self.b.encode(text, return_type="proto").pieces
        ids_b, begins, ends = [p.id for p in pieces], np.array([p.begin for p in pieces]), np.array([p.end for p in pieces])
        expected = source.encode()
        if b"".join([self.bytes_a[i] for i in ids_a]) != expected or b"".join([self.bytes_b[i] for i in ids_b]) != expected:
            return None
        a, b = np.array(ids_a), np.array(ids_b)
        return a, byte_ends(spans[::2], spans[1::2], self.sizes_a[a]), b, byte_ends(begins + 1, ends + 1, self.sizes_b[b])

    def words(self, words: list[str], alone: int = 0) -> Words:
        """Align distinct words, many at a time as one text, but the last ``alone`` words each by itself."""
        sizes = np.cumsum([len(w) + 1 for w in words])
        parts, first, joined_to = [], 0, len(words) - alone
        while first < len(words):
            last = int(np.searchsorted(sizes[:joined_to], (sizes[first - 1] if first else 0) + BATCH_CHARS))
            last = max(first + 1, last)
            parts += self._batch(words[first:last])
            first = last
        joined = [np.concatenate([getattr(p, f) for p in parts]) for f in ("valid", "n_a", "n_b", "n_groups", "n_links", "pairs")]
        return Words(*joined, [g for p in parts for g in p.groups])

    def _batch(self, words: list[str]) -> list[Words]:
        found = self.tokens(" ".join(words))
        if found is None:
            if len(words) > 1:
                half = len(words) // 2
                return self._batch(words[:half]) + self._batch(words[half:])
            none = np.zeros(1, np.int64)
            return [Words(none > 0, none, none, none, none, none[:0], [b""])]
        a, ends_a, b, ends_b = found
        stops = np.cumsum([len(w.encode()) + 1 for w in words])
        # Two ways to cut the same bytes: every piece between neighbouring ends is the overlap of one token of each.
        ends = np.union1d(ends_a, ends_b)
        pairs = (a[np.searchsorted(ends_a, ends)] << 32) + b[np.searchsorted(ends_b, ends)]
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        per_word = [np.diff(np.searchsorted(e, stops, "right"), prepend=0) for e in (ends_a, ends_b, shared, ends)]
        text = groups_text(a, np.searchsorted(shared, ends_a), b, np.searchsorted(shared, ends_b), per_word[0] + per_word[1])
        return [Words(np.ones(len(words), bool), *per_word, pairs, text)]


def byte_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Exact byte end of every token from coarse spans of whole characters and the number of bytes of each token.

    A span's end holds if the next token starts there. Tokens that share a
    character have equal or empty spans; their own bytes count from the last end that holds.
    """
    if not len(ends):
        return ends
    holds = np.append(starts[1:] >= ends[:-1], True) & (ends > starts)
    total = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(holds, np.arange(len(ends)), -1))
    return total + np.where(last >= 0, ends[last] - total[last], 0)


@lru_cache(1)
def _digits(width: int = 7) -> np.ndarray:
    """Decimal digits of the ids below 2**17 as right-aligned ASCII bytes, 0 in front, and a free last byte."""
    numbers = np.arange(1 << 17)
    powers = 10 ** np.arange(width - 2, -1, -1)
    found = (numbers[:, None] // powers % 10 + 48).astype(np.uint8)
    found[(numbers[:, None] < powers) & (powers > 1)] = 0
    return np.hstack([found, np.zeros((len(numbers), 1), np.uint8)])


def groups_text(a: np.ndarray, group_a: np.ndarray, b: np.ndarray, group_b: np.ndarray, per_word: np.ndarray) -> list[bytes]:
    """The groups of each word as ``a1,a2|b1;`` with decimal ids; ``per_word`` counts a word's tokens of both kinds."""
    at_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
    at_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")
    ids, mark = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[at_a], ids[at_b] = a, b
    mark[at_a[np.append(np.diff(group_a) > 0, True)]] = ord("|")
    mark[at_b[np.append(np.diff(group_b) > 0, True)]] = ord(";")
    letters = _digits()[ids]
    letters[:, -1] = mark
    written = letters > 0
    stops = np.concatenate([[0], np.cumsum(written.sum(1))])[np.cumsum(per_word)]
    text = letters[written].tobytes()
    return [text[i:j] for i, j in zip([0, *stops[:-1]], stops, strict=True)]


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each of ``counts`` steps, one range after another."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _align_block(texts: list[str | None], aligner: Aligner, block: int) -> dict[str, pa.Array]:
    """Columns of ``align_tokens`` for the documents of one block."""
    words = [_WORD_END.split(t) if t else [] for t in texts]
    per_text = np.array([len(w) for w in words], np.int64)
    n, stops = len(texts), np.cumsum(per_text)
    number, distinct = pd.factorize(np.array([w for x in words for w in x], object))
    if not len(distinct):
        found = Words(np.zeros(0, bool), *[np.zeros(0, np.int64)] * 5, [])
    else:
        # White space at the edge of a text would merge with a space that joins two words.
        edge = np.array([_OPEN_EDGE.match(w) is not None for w in distinct])
        order = np.argsort(edge, kind="stable")
        number = np.argsort(order)[number]
        found = aligner.words(list(distinct[order]), int(edge.sum()))
    text = np.repeat(np.arange(n), per_text)
    spoilt = np.bincount(text[~found.valid[number]], minlength=n) > 0
    kept = ~spoilt[text]
    number, text = number[kept], text[kept]
    total = lambda per_word: np.bincount(text, per_word[number], n).astype(np.int64)
    distinct_pairs, place = np.unique(found.pairs, return_inverse=True)
    first = np.cumsum(found.n_links) - found.n_links
    span = max(len(distinct_pairs), 1)
    links = np.repeat(text, found.n_links[number]) * span + place[_spread(first[number], found.n_links[number])]
    own, times = np.unique(links, return_counts=True)
    offsets = pa.array(np.searchsorted(own, np.arange(n + 1) * span), pa.int32())
    written = np.array([*found.groups, b""], object)[:-1]
    bounds = np.searchsorted(text, np.arange(n + 1))
    groups = [b"".join(written[number[i:j]])[:-1].decode() for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
    in_first_row = pa.array([0, *[len(distinct_pairs)] * n], pa.int32())
    return {
        "n_a": pa.array(total(found.n_a)),
        "n_b": pa.array(total(found.n_b)),
        "n_groups": pa.array(total(found.n_groups)),
        "n_links": pa.array(total(found.n_links)),
        "groups": pa.array(groups, pa.string()),
        "block": pa.array(np.full(n, block)),
        "places": pa.ListArray.from_arrays(offsets, pa.array(own % span, pa.int32())),
        "times": pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
        "pairs": pa.ListArray.from_arrays(in_first_row, pa.array(distinct_pairs, pa.int64())),
        "pair_docs": pa.ListArray.from_arrays(in_first_row, pa.array(np.bincount(own % span, minlength=len(distinct_pairs)), pa.int64())),
    }


def align_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """One row per row of ``docs``: doc_id, the numbers of tokens, groups and links, and ``groups`` as text.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of A and of B per group, in order.
    A text that is null, empty, or not given back byte for byte by both tokenizers
    has no tokens. Further columns serve ``count_links``: the ``block`` of the row, its
    distinct links as ``places`` among those of the block with their ``times``, and in the
    first row of a block these links themselves and the number of documents with each.
    """
    files = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def align(batches):
        aligner = Aligner(*files.value)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column("text").to_pylist()
            sizes = np.cumsum([len(t or "") + 1 for t in texts])
            first = 0
            while first < len(texts):
                last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + BLOCK_CHARS)))
                columns = {"doc_id": batch.column("doc_id").slice(first, last - first)} | _align_block(texts[first:last], aligner, block)
                yield pa.RecordBatch.from_pydict(columns)
                first, block = last, block + 1

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long, n_links long, groups string"
    schema = f"doc_id {id_type}, {counts}, block long, places array<int>, times array<int>, pairs array<long>, pair_docs array<long>"
    return docs.select("doc_id", "text").mapInArrow(align, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the rows of ``align_tokens``.

    A link's count is the number of documents that hold its pair of ids.
    ``count_sum`` adds these up over a document's links; ``n_best`` counts the links
    that no other pair with the same id of A exceeds.
    """
    held = stored(aligned, "aligned")
    own = held.where(F.size("pairs") > 0).select("block", F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("place", "of"))
    own = own.select("block", "place", F.col("of.pairs").alias("pair"), F.col("of.pair_docs").alias("docs"))
    counts = stored(own.groupBy("pair").agg(F.sum("docs").alias("count")).withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    rated = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    rated = own.join(rated, "pair").select(F.col("block").alias("rated_block"), "place", "count", "best")
    kept = [c for c in held.columns if c not in ("block", "places", "times", "pairs", "pair_docs")]

    def add_up(docs: pa.Table, rates: pa.Table) -> pa.Table:
        place = rates.column("place").to_numpy()
        count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        count[place], best[place] = rates.column("count").to_numpy(), rates.column("best").to_numpy().astype(np.int64)
        places, times = (docs.column(c).combine_chunks() for c in ("places", "times"))
        stops = np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy())])
        of, n = places.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        sums = {}
        for name, value in (("n_best", best), ("count_sum", count)):
            total = np.concatenate([[0], np.cumsum(value[of] * n)])[stops]
            sums[name] = pa.array(np.diff(total))
        return pa.table({c: docs.column(c) for c in kept} | sums)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in held.schema if f.name in kept)
    sides = held.select(*kept, "block", "places", "times").groupBy("block"), rated.groupBy("rated_block")
    return sides[0].cogroup(sides[1]).applyInArrow(add_up, f"{schema}, n_best long, count_sum long")
