"""Near-duplicate documents: an n-gram Jaccard join over a MinHash LSH forest.

Documents with the same set of word n-grams form a class, and one of them stands
for it. In each tree of the forest a class has a label, a sequence of MinHash values,
and the tree is the sorted list of labels: classes that share a long prefix lie side
by side. Each class meets the neighbours with the longest shared prefix first. The
prefix then shortens, but only between classes that nothing joins yet, down to the
length at which two documents at the threshold meet in some tree with the target recall.
Classes that meet are joined if their whole signatures agree often enough, so pages that
merely share a template stay apart. Inside a joined group every pair is verified
by its exact Jaccard similarity, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellside.llm.links import components, local_roots
from sellside.llm.tokens import chunks, mix, tokenize, windows
from sellside.llm.work import as_text, stored, text_of

WORDS = 5
THRESHOLD = 0.8
TREES = 20
DEEPEST = 8
RECALL = 0.9999
BLOCK = 512
NODE_BLOCK = 4096
SMALL_NODE = 64
MAX_BROADCAST_CLASSES = 1_000_000


def prefix_depth(threshold: float = THRESHOLD, recall: float = RECALL, trees: int = TREES, deepest: int = DEEPEST) -> int:
    """The longest prefix at which pairs at the threshold meet in some tree with probability ``recall``."""
    depth = deepest
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def least_agreement(threshold: float = THRESHOLD, recall: float = RECALL, values: int = TREES * DEEPEST) -> float:
    """The share of equal signature values that pairs at the threshold reach with probability ``recall``."""
    return threshold - NormalDist().inv_cdf(recall) * (threshold * (1 - threshold) / values) ** 0.5


def shingles(texts: list[str], words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's n-grams; a shorter text has one n-gram, of all its words."""
    t = tokenize(texts)
    text, hashes = windows(t, words)
    bounds, own = t.bounds(), np.searchsorted(text, np.arange(len(texts) + 1))
    out = []
    for k in range(len(texts)):
        if own[k] < own[k + 1]:
            out.append(np.unique(hashes[own[k] : own[k + 1]]))
        else:
            all_words = t.hash[bounds[k] : bounds[k + 1]]
            order = np.arange(1, len(all_words) + 1, dtype=np.uint64)
            out.append(mix(np.array([np.sum(mix(all_words + order))], np.uint64)) if len(all_words) else all_words)
    return out


def _signatures(sets: list[np.ndarray], trees: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the hash of the first ``depth`` MinHash values in each tree, and one byte of every value."""
    rng = np.random.default_rng(11)
    odd = rng.integers(0, 1 << 31, (trees, DEEPEST)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 1 << 32, (trees, DEEPEST), dtype=np.uint64).astype(np.uint32)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    first = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((len(sets), trees), np.uint64)
    labels = np.zeros((len(sets), trees, DEEPEST), np.uint8)
    for tree in range(trees):
        key = np.full(len(sets), tree + 1, np.uint64)
        for level in range(DEEPEST):
            mixed = values * odd[tree, level]
            mixed ^= mixed >> np.uint32(15)
            least = mix(np.minimum.reduceat(mixed * odd[tree, level] + shift[tree, level], first).astype(np.uint64))
            labels[:, tree, level] = least >> np.uint64(56)
            if level < depth:
                key = mix(key + least)
        keys[:, tree] = key
    return keys.view(np.int64), labels.reshape(len(sets), -1)


def sign_documents(docs: DataFrame, words: int, trees: int, depth: int) -> DataFrame:
    """doc_id, text_hash, digest of the n-gram set (null without words), its shortest prefix in each tree and its labels."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            first = 0
            for part in chunks(list(b.text)):
                own = b.iloc[first : first + len(part)]
                first += len(part)
                sets = shingles(part, words)
                full = np.array([len(s) > 0 for s in sets])
                out = pd.DataFrame({"doc_id": own.doc_id.to_numpy(), "text_hash": own.text_hash.to_numpy(), "digest": None, "trees": None, "labels": None})
                if full.any():
                    some = [s for s in sets if len(s)]
                    keys, labels = _signatures(some, trees, depth)
                    out.loc[full, "digest"] = [f"{np.sum(s):016x}{np.sum(mix(s)):016x}" for s in some]
                    out.loc[full, "trees"] = pd.Series(list(keys), index=out.index[full])
                    out.loc[full, "labels"] = pd.Series([x.tobytes() for x in labels], index=out.index[full])
                yield out

    text = text_of(F.col("text"))
    signed = docs.select(as_text("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text")).mapInPandas(
        sign, "doc_id string, text_hash long, digest string, trees array<long>, labels binary"
    )
    return signed.withColumn("doc_id", F.col("doc_id").cast("long"))


def joined_neighbours(node: np.ndarray, labels: np.ndarray, least: float) -> np.ndarray:
    """For rows sorted by node and label, the first row of the same node that likely links reach.

    Rows are compared with the next one, then the one after it, and so on: the further
    apart, the shorter the shared prefix. Rows that are joined already aren't compared again.
    """
    root, rows, step = np.arange(len(node)), np.arange(len(node)), 1
    last = np.searchsorted(node, node, side="right")
    while len(rows := rows[rows + step < last[rows]]):
        apart = rows[root[rows] != root[rows + step]]
        for some in np.array_split(apart, len(apart) // 65536 + 1):
            like = some[(labels[some] == labels[some + step]).mean(axis=1) >= least]
            if len(like):
                root = local_roots(len(root), root[like], root[like + step])[root]
        step += 1
    return root


def _join_nodes(least: float):
    """Joins the classes in one bundle of nodes, or in two blocks of a large node."""

    def join(b: pd.DataFrame) -> pd.DataFrame:
        labels = np.frombuffer(b"".join(b.labels), np.uint8).reshape(len(b), -1)
        levels = b.tree.to_numpy()[:, None] * DEEPEST + np.arange(DEEPEST)
        own = np.ascontiguousarray(np.take_along_axis(labels, levels, axis=1)).view(">u8")[:, 0]
        order = np.lexsort((own, b.node.to_numpy()))
        ids = b.id.to_numpy()[order]
        root = joined_neighbours(b.node.to_numpy()[order], labels[order], least)
        joined = root != np.arange(len(root))
        return pd.DataFrame({"a": ids[joined], "b": ids[root[joined]]})

    return join


def likely_links(classes: DataFrame, least: float) -> DataFrame:
    """Pairs a, b of class ids that join all classes which meet in the forest and have like signatures."""
    met = classes.select("id", F.posexplode("trees").alias("tree", "node"))
    crowds = met.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(met.join(crowds, "node"), "nodes")
    bundles = max(1, shared.count() // 4096)
    blocks = F.ceil(F.col("n") / NODE_BLOCK)
    # A node of several blocks is compared by pairs of blocks; each pair also covers its two blocks.
    other = F.when(blocks == 1, F.array(F.lit(0).cast("long"))).otherwise(F.array_remove(F.sequence(F.lit(0).cast("long"), blocks - 1), F.col("block")))
    dealt = shared.withColumn("block", F.pmod(F.xxhash64("id"), blocks)).withColumn("other", F.explode(other)).select(
        "id", "tree", "node", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        F.when(F.col("n") <= SMALL_NODE, F.pmod(F.xxhash64("node"), F.lit(bundles))).otherwise(F.col("node")).alias("bundle"),
    )
    dealt = dealt.join(classes.select("id", "labels"), "id")
    return dealt.groupBy("bundle", "i", "j").applyInPandas(_join_nodes(least), "a long, b long").distinct()


def linked_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one set from ``left`` and one from ``right`` (positions) whose Jaccard similarity reaches the threshold."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        common += held[left] @ held[right].T
    union = sizes[left][:, None] + sizes[right][None, :] - common
    i, j = np.nonzero((common >= threshold * union - 1e-6) & (left[:, None] != right[None, :]))
    return left[i], right[j]


def _verify(words: int, threshold: float):
    """Verifies one bundle: whole candidate groups, or two blocks of a large group."""

    def verify(b: pd.DataFrame) -> pd.DataFrame:
        b = b.sort_values(["grp", "id"], ignore_index=True)
        sets = [s for part in chunks(list(b.text)) for s in shingles(part, words)]
        links, root = np.zeros(len(b), np.int64), np.arange(len(b))
        copies, block, ids = b.copies.to_numpy(), b.block.to_numpy(), b.id.to_numpy()
        edges = np.flatnonzero(np.diff(b.grp.to_numpy(), prepend=b.grp[0] - 1))
        for low, high in zip(edges, np.append(edges[1:], len(b)), strict=True):
            own = np.arange(high - low)
            one, two = block[low:high] == b.i[low], block[low:high] == b.j[low]
            x, y = linked_pairs(sets[low:high], own[one], own[two], threshold)
            np.add.at(links, low + x, copies[low + y])
            if b.i[low] != b.j[low]:
                np.add.at(links, low + y, copies[low + x])
            root[low:high] = low + local_roots(high - low, x, y)
        return pd.DataFrame({"id": ids, "links": links, "root": ids[root]})

    return verify


def near_duplicates(docs: DataFrame, words: int = WORDS, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """doc_id, component_id, n_links, kept and text_hash, one row per input row.

    ``n_links`` counts the other rows whose n-gram sets reach the Jaccard
    ``threshold``, copies included. ``component_id`` is the smallest doc_id that
    links reach, and ``kept`` marks that document. Rows with one doc_id but different
    texts are documents of their own, which ``text_hash`` tells apart; only one of them
    is kept if they are alike, while equal rows share one verdict. Texts without words,
    and rows without a doc_id, link with nothing and are kept.
    """
    signed = stored(sign_documents(docs, words, TREES, prefix_depth(threshold, recall)), "signatures")
    known = signed.where("digest is not null and doc_id is not null")
    # Equal n-gram sets have equal signatures, so any row of a class can lend it its own.
    classes = known.groupBy("digest").agg(
        F.first("trees").alias("trees"), F.first("labels").alias("labels"),
        F.min(F.struct("doc_id", "text_hash")).alias("row"), F.count(F.lit(1)).alias("copies"),
    )
    classes = stored(classes.withColumn("id", F.monotonically_increasing_id()), "classes")
    groups = components(likely_links(classes, least_agreement(threshold, recall)))

    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    n = groups.count()
    bundles = max(1, n // (BLOCK // 2))
    placed = groups.join(sizes, "component").join(classes.select("id", "copies", "row.*"), "id").withColumn("blocks", F.ceil(F.col("size") / BLOCK))
    wanted = stored(placed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")), "groups")
    if n <= MAX_BROADCAST_CLASSES:
        wanted = F.broadcast(wanted)
    text = text_of(F.col("text"))
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text")).join(wanted, ["doc_id", "text_hash"]).dropDuplicates(["id"])
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = texts.withColumn("other", other).select(
        "id", "text", "copies", "block", F.col("component").alias("grp"),
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bundles))).otherwise(-1 - F.col("component")).alias("bundle"),
    )
    verified = stored(dealt.groupBy("bundle", "i", "j").applyInPandas(_verify(words, threshold), "id long, links long, root long"), "verified")
    linked = components(verified.select(F.col("id").alias("a"), F.col("root").alias("b")).where("a != b"))
    heads = linked.join(classes.select("id", "row"), "id").groupBy("component").agg(F.min("row").alias("head"))
    links = verified.groupBy("id").agg(F.sum("links").alias("links"))
    judged = classes.select("digest", "id", "row", "copies").join(links, "id", "left").join(linked.join(heads, "component"), "id", "left")
    judged = judged.select("digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("head", "row").alias("head"))
    usable = F.when(F.col("doc_id").isNotNull(), F.col("digest"))
    out = signed.select("doc_id", "text_hash", usable.alias("digest")).join(judged, "digest", "left")
    return out.select(
        "doc_id", F.coalesce("head.doc_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.col("head") == F.struct("doc_id", "text_hash"), F.lit(True)).alias("kept"), "text_hash",
    )
