"""Benchmark decontamination by template windows.

Numbers, names and units become typed placeholders, so a benchmark item that was
copied with other values keeps its template. Windows of template words are looked
up in the benchmark's windows. Windows with numbers or names are also looked up word by
word, so that copies of items that are mostly numbers or names are found too. Windows that match are gathered into occurrences of the
item. A document holds an item if one occurrence has enough of the item's windows, or a
long passage without a gap, and its placeholders agree: one value of the item always
stands for one value of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellside.llm.tokens import DIGITS, TITLE, Tokens, chunks, mix, tokenize
from sellside.llm.work import as_text, text_of

WINDOW = 8
MIN_COVERAGE = 0.5
MIN_AGREEMENT = 0.8
MIN_PASSAGE = 30
BLOCK_CHARS = 20_000_000
UNITS = (
    "mm cm m km in ft yd mi mg g kg lb oz ml l gal s sec min h hr ms hz khz mhz ghz w kw mw v a j kj cal kcal pa kpa "
    "inch inches foot feet yard yards mile miles meter meters metre metres gram grams kilogram kilograms pound pounds "
    "ounce ounces liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years dollar dollars cent cents euro euros usd eur gbp percent degrees"
).split()
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (11, 22, 33))


def template(t: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Template word of each token, and whether it is a placeholder.

    A unit counts only after a number. A name is a capitalised word one space after another word.
    """
    after = np.zeros(len(t.hash), bool)
    after[1:] = (t.text[1:] == t.text[:-1]) & (t.start[1:] - t.end[:-1] == 1)
    number = t.shape == DIGITS
    unit = np.isin(t.hash, tokenize(UNITS).hash)
    unit[1:] &= number[:-1]
    unit[:1] = False
    name = (t.shape == TITLE) & after & ~number
    words = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, t.hash)))
    return words, number | name | unit


def _windows(t: Tokens, words: np.ndarray, slots: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first token, hash, is a template) of the windows inside one text.

    Templates have more words than placeholders. A window with placeholders is also there word by word.
    """
    n = max(0, len(words) - width + 1)
    filled = np.concatenate([[0], np.cumsum(slots)])
    filled = filled[width : n + width] - filled[:n]
    inside = t.text[:n] == t.text[width - 1 : width - 1 + n]
    places, hashes = [], []
    for values, own in ((mix(words), filled * 2 < width), (mix(t.hash), filled > 0)):
        at = np.flatnonzero(inside & own)
        run = np.full(len(at), width, np.uint64)
        for i in range(width):
            run = run * np.uint64(0x100000001B3) + values[at + i]
        places.append(at)
        hashes.append(mix(run))
    return np.concatenate(places), np.concatenate(hashes), np.repeat([True, False], [len(at) for at in places])


def _numbered(at: np.ndarray, hashes: np.ndarray, width: int) -> np.ndarray:
    """The hashes, with windows that overlap an equal one numbered from the first on.

    In a run such as ``0 0 0 0`` each window then meets one window of an equal run
    instead of all, so the matches of two runs are as many as the shorter one has windows.
    """
    order = np.lexsort((at, hashes))
    again = np.zeros(len(at), bool)
    again[1:] = (np.diff(hashes[order]) == 0) & (np.diff(at[order]) < width)
    place = np.arange(len(at))
    number = np.zeros(len(at), np.uint64)
    number[order] = place - np.maximum.accumulate(np.where(again, 0, place))
    return np.where(number > 0, mix(hashes + number), hashes)


class BenchmarkIndex:
    """The windows of a block of benchmark items, sorted by hash."""

    def __init__(self, texts: list[str], window: int = WINDOW):
        t = tokenize(texts)
        words, slots = template(t)
        sizes = np.bincount(t.text, minlength=len(texts))
        found = []
        self.seen = np.zeros(1 << 22, bool)
        self.templates = np.zeros(len(words), bool)
        self.widths = sorted({min(window, int(n)) for n in sizes if n})
        for width in self.widths:
            at, hashes, templates = _windows(t, words, slots, width)
            own = np.minimum(sizes[t.text[at]], window) == width
            self.templates[at[own & templates]] = True
            self.seen[hashes[own] >> np.uint64(42)] = True
            found.append((at[own], _numbered(at[own], hashes[own], width), np.full(own.sum(), width)))
        at, hashes, widths = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3))
        order = np.argsort(hashes, kind="stable")
        self.at, self.hashes, self.width = at[order], hashes[order].astype(np.uint64), widths[order]
        self.item, self.value, self.slots = t.text, t.hash, slots
        self.sizes = sizes
        self.total = np.maximum(sizes - window, 0) + 1
        self.total_templates = np.bincount(t.text[self.templates], minlength=len(texts))

    def search(self, texts: list[str], min_coverage: float, min_agreement: float, min_passage: int) -> pd.DataFrame:
        """text, item, coverage, changed_slots, start, end of each item found."""
        t = tokenize(texts)
        hits = self._hits(t)
        shift = hits.d - hits.i
        other = (hits.text.diff() != 0) | (hits.item.diff() != 0)
        moved = other | (shift.diff() != 0)
        # Copies with a few words more or less, copies word by word, parts scattered over the text, and passages without a gap.
        levels = (other | (shift.diff() * 2 > self.sizes[hits["item"]]), moved, other, moved | (hits.d.diff() != 1))
        found = []
        for level, begins in enumerate(levels):
            if found and hits.empty:
                break
            out = self._judge(t, hits, begins.cumsum().loc[hits.index])
            enough = out.coverage >= min_coverage
            if level == 3:
                enough |= out["last"] - out["first"] + out.w >= min_passage
            out = out[enough & (out.agreement >= min_agreement)]
            out = out.sort_values(["coverage", "changed_slots", "start"], ascending=[False, True, True])
            found.append(out.drop_duplicates(["text", "item"]))
            hits = hits[~(hits.text * len(self.sizes) + hits["item"]).isin(out.text * len(self.sizes) + out["item"])]
        return pd.concat(found)[["text", "item", "coverage", "changed_slots", "start", "end"]]

    def _hits(self, t: Tokens) -> pd.DataFrame:
        """Windows of the texts that items have too: text, item, first token in each (d, i) and width, by text, item and d - i."""
        words, slots = template(t)
        doc_at, item_at, widths = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0, int)]
        for width in self.widths:
            at, hashes, _ = _windows(t, words, slots, width)
            near = self.seen[hashes >> np.uint64(42)]
            at, hashes = at[near], _numbered(at[near], hashes[near], width)
            low, high = np.searchsorted(self.hashes, hashes, "left"), np.searchsorted(self.hashes, hashes, "right")
            times = high - low
            k = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            doc_at.append(np.repeat(at, times))
            item_at.append(self.at[k])
            widths.append(self.width[k])
        d, i, w = np.concatenate(doc_at), np.concatenate(item_at).astype(int), np.concatenate(widths).astype(int)
        order = np.lexsort((d, d - i, self.item[i], t.text[d]))
        d, i, w = d[order], i[order], w[order]
        once = (np.diff(d, prepend=-1) != 0) | (np.diff(i, prepend=-1) != 0)
        d, i, w = d[once], i[once], w[once]
        return pd.DataFrame({"text": t.text[d], "item": self.item[i], "d": d, "i": i, "w": w, "template": self.templates[i]})

    def _judge(self, t: Tokens, hits: pd.DataFrame, occurrence: pd.Series) -> pd.DataFrame:
        """text, item, coverage, agreement, changed_slots, start and end of each occurrence."""
        hits = hits.assign(o=occurrence)
        pairs = hits.loc[hits.index.repeat(hits.w), ["o", "d", "i"]]
        step = pairs.groupby(level=0).cumcount().to_numpy()
        pairs["d"], pairs["i"] = pairs.d + step, pairs.i + step
        pairs = pairs[self.slots[pairs.i]].drop_duplicates()
        pairs["old"], pairs["new"] = self.value[pairs.i], t.hash[pairs.d]
        votes = pairs.groupby(["o", "old", "new"]).size().rename("n").reset_index()
        agreed = votes.groupby(["o", "old"]).n.agg(["max", "sum"]).groupby("o").sum()
        out = hits.groupby("o").agg(
            text=("text", "first"), item=("item", "first"), n=("i", "nunique"), first=("d", "min"), last=("d", "max"), w=("w", "max")
        )
        templates = hits[hits.template].groupby("o").i.nunique().reindex(out.index).fillna(0)
        templates = templates / np.maximum(self.total_templates[out["item"]], 1)
        out["coverage"] = np.maximum(out.n / self.total[out["item"]], templates)
        out["agreement"] = (agreed["max"] / agreed["sum"]).reindex(out.index).fillna(1.0)
        out["changed_slots"] = votes[votes.old != votes.new].groupby("o").n.sum().reindex(out.index).fillna(0).astype(int)
        out["start"], out["end"] = t.start[out["first"]], t.end[out["last"] + out.w - 1]
        return out


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_coverage: float = MIN_COVERAGE,
    min_agreement: float = MIN_AGREEMENT,
    min_passage: int = MIN_PASSAGE,
) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, coverage, changed_slots, start, end.

    One row per input row and item, for the occurrence that has most of the item;
    ``start`` and ``end`` bound it in code points. A passage of ``min_passage`` words
    counts whatever share of the item it is. Items shorter than ``window`` words are looked up as a whole; null or
    wordless items and texts match nothing. The benchmark is searched in blocks of
    about ``BLOCK_CHARS`` characters, so each broadcast index stays bounded.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    types = (docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString())
    schema = f"doc_id string, item_id {types[1]}, coverage double, changed_slots long, start long, end long"
    texts = docs.select(as_text("doc_id"), text_of(F.col("text")).alias("text"))
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        index = spark.sparkContext.broadcast((own.item_id.to_numpy(), BenchmarkIndex(list(own.text), window)))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            item_ids, known = index.value
            for b in batches:
                first = 0
                for part in chunks(list(b.text)):
                    out = known.search(part, min_coverage, min_agreement, min_passage)
                    if len(out):
                        out.insert(0, "doc_id", b.doc_id.to_numpy()[first + out.text.to_numpy(int)])
                        out.insert(1, "item_id", item_ids[out["item"].to_numpy(int)])
                        yield out.drop(columns=["text", "item"])
                    first += len(part)

        part = texts.mapInPandas(search, schema)
        found = part if found is None else found.unionByName(part)
    return found.withColumn("doc_id", F.col("doc_id").cast(types[0]))
