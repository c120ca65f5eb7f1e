"""Tokens of many texts at once, as NumPy arrays.

All texts of a batch are laid end to end as code points. Character classes come
from a lookup table, and a prefix sum of a polynomial hash gives every token's
64-bit hash without a loop over tokens. Work per character is a few vector
operations, whatever the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

SPACE, WORD, MARK = 0, 1, 2
LOWER, TITLE, UPPER, DIGITS = 1, 2, 3, 4
CHUNK_CHARS = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_WRAP = 1 << 64


@lru_cache(1)
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class, lower-case form and kind (upper case 1, digit 2) of each code point below 65,536."""
    classes, lower, kinds = np.ones(65536, np.uint8), np.arange(65536, dtype=np.uint32), np.zeros(65536, np.uint8)
    for code in range(65535):
        c = chr(code)
        if 0xD800 <= code < 0xE000:
            continue
        if c.isalnum() or c == "_" or 0x300 <= code < 0x370:
            if len(c.lower()) == 1:
                lower[code] = ord(c.lower())
            kinds[code] = 2 if c.isdigit() else int(c.isupper())
        else:
            classes[code] = SPACE if c.isspace() or code < 32 else MARK
    return classes, lower, kinds


@lru_cache(2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, _WRAP)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can be used alone."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Tokens:
    """Tokens of ``n_texts`` texts in order: hash of the lower-cased token, place in the text, class and shape.

    ``prefixes`` has, by length, the hash of each token's first characters; shorter tokens have 0 there.
    """

    n_texts: int
    text: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    shape: np.ndarray
    prefixes: dict[int, np.ndarray]

    def bounds(self) -> np.ndarray:
        """Where each text's tokens begin, with the total as last value."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))


def tokenize(texts: Sequence[str], marks: bool = False, prefixes: Sequence[int] = ()) -> Tokens:
    """Words (runs of letters, digits and ``_``) and, if asked for, runs of other marks."""
    classes, lower, kinds = _characters()
    codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter((len(t) for t in texts), np.int64, len(texts)) + 1
    first = np.cumsum(sizes) - sizes
    low = np.minimum(codes, 65535)
    cls = classes[low]
    if not marks:
        cls = np.where(cls == WORD, WORD, SPACE).astype(np.uint8)
    edge = np.flatnonzero(np.diff(cls, prepend=np.uint8(SPACE)))
    starts = edge[cls[edge] != SPACE] if len(edge) else edge
    stops = np.append(edge, len(cls))
    ends = stops[np.searchsorted(stops, starts, "right")]
    size = 1 << max(19, int(len(codes) + 1).bit_length())
    power, inverse = powers(size)
    value = np.where(codes < 65535, lower[low], codes).astype(np.uint64) + np.uint64(0x51)
    value = value * np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(32)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(value * power[: len(codes)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    heads = {}
    for k in prefixes:
        stop = np.minimum(starts + k, len(codes))
        heads[k] = np.where(stop <= ends, mix((total[stop] - total[starts]) * inverse[starts] + np.uint64(k)), np.uint64(0))
    kind_of = kinds[low]
    uppers = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(kind_of == 1, out=uppers[1:])
    n_upper, long = uppers[ends] - uppers[starts], ends - starts > 1
    shape = np.where((n_upper == ends - starts) & long, UPPER, np.where(kind_of[starts] == 1, TITLE, LOWER))
    shape = np.where(kind_of[starts] == 2, DIGITS, shape).astype(np.uint8)
    text = np.searchsorted(first, starts, "right") - 1
    return Tokens(len(texts), text, hashes, starts - first[text], ends - first[text], cls[starts], shape, heads)


def chunks(texts: Sequence[str | None]) -> Iterator[list[str]]:
    """The texts in order, nulls as empty, in lists of about half a million characters (longer texts stand alone)."""
    part: list[str] = []
    size = 0
    for t in texts:
        t = t or ""
        if part and size + len(t) > CHUNK_CHARS:
            yield part
            part, size = [], 0
        part.append(t)
        size += len(t)
    if part:
        yield part


def windows(tokens: Tokens, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every run of ``width`` tokens."""
    n = len(tokens.hash) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    run = np.zeros(n, np.uint64)
    for i in range(width):
        run = run * np.uint64(0x100000001B3) + tokens.hash[i : n + i]
    inside = tokens.text[:n] == tokens.text[width - 1 :]
    return tokens.text[:n][inside], mix(run[inside])
