"""Near-duplicate embeddings by product quantisation.

Unit vectors are filed in coarse inverted lists, and what the list's centre leaves
over is coded per subspace. A vector probes the lists nearest to it: table lookups
give approximate cosines to all codes of a list, and pairs that can reach the
threshold are reranked by exact cosine. A code keeps its error's length, which
bounds the approximation, so coding itself loses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellside.llm.links import components, local_roots
from sellside.llm.work import bounded_rows, stored

THRESHOLD = 0.93
PROBES = 8
SUBSPACES = 8
CODES = 256
ROWS_PER_LIST = 500
MAX_LISTS = 1024
MAX_FITTED_ROWS = 20_000
BLOCK = 2048


def _nearest(x: np.ndarray, centres: np.ndarray, k: int = 1) -> np.ndarray:
    far = (centres**2).sum(1)[None, :] - 2 * x @ centres.T
    return far.argmin(1)[:, None] if k == 1 else np.argsort(far, axis=1, kind="stable")[:, :k]


def _centres(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """k-means; a centre that loses all rows stays where it was."""
    centres = x[np.random.default_rng(5).choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        own = _nearest(x, centres)[:, 0]
        n = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def _unit_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors at length 1 in double precision; those that are zero or not finite throughout are left out."""
    for b in batches:
        out = []
        for v in b.vector:
            x = np.asarray(v, float)
            top = np.abs(x).max()
            x = x / top if 0 < top < np.inf else x * np.nan  # lengths of huge and tiny vectors stay finite
            out.append(x / np.sqrt(x @ x))
        yield b.assign(vector=out)[[bool(np.isfinite(x).all()) for x in out]]


@dataclass
class Quantiser:
    """Centres of the coarse lists, and of each subspace of the residuals."""

    lists: np.ndarray
    codebooks: list[np.ndarray]
    cuts: list[slice]

    def encode(self, x: np.ndarray, probes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest lists (the first is the vector's own), codes, and the length of the coding error."""
        near = _nearest(x, self.lists, min(probes, len(self.lists))) if len(self.lists) > 1 else np.zeros((len(x), 1), int)
        left = x - self.lists[near[:, 0]]
        codes = np.column_stack([_nearest(left[:, c], book)[:, 0] for c, book in zip(self.cuts, self.codebooks, strict=True)])
        for m, (c, book) in enumerate(zip(self.cuts, self.codebooks, strict=True)):
            left[:, c] -= book[codes[:, m]]
        return near, codes.astype(np.uint8), np.sqrt((left**2).sum(1))


def fit_quantiser(x: np.ndarray, rows: int) -> Quantiser:
    """Fit on sample ``x`` of unit vectors for a table of ``rows`` vectors."""
    lists = _centres(x, int(np.clip(rows // ROWS_PER_LIST, 1, MAX_LISTS)))
    left = x - lists[_nearest(x, lists)[:, 0]]
    edges = np.linspace(0, x.shape[1], min(SUBSPACES, x.shape[1]) + 1).astype(int)
    cuts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return Quantiser(lists, [_centres(left[:, c], CODES) for c in cuts], cuts)


def _search(quantiser, threshold: float):
    """Searches one list, or a block of it, for the vectors that probe it."""

    def search(b: pd.DataFrame) -> pd.DataFrame:
        q = quantiser.value
        asks, held = b[b.asks].reset_index(drop=True), b[~b.asks].reset_index(drop=True)
        if asks.empty or held.empty:
            return pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
        x, y = np.stack(asks.vector.to_numpy()), np.stack(held.vector.to_numpy())
        codes = np.frombuffer(b"".join(held.codes), np.uint8).reshape(len(held), -1)
        own = int(held.near[0][0])
        found = []
        for low in range(0, len(x), 256):
            part = x[low : low + 256]
            cosine = np.repeat((part @ q.lists[own])[:, None], len(y), 1)
            for m, (c, book) in enumerate(zip(q.cuts, q.codebooks, strict=True)):
                cosine += (part[:, c] @ book.T)[:, codes[:, m]]
            i, j = np.nonzero(cosine + held.error.to_numpy()[None, :] >= threshold - 1e-9)
            for k in range(0, len(i), 1 << 15):
                a, e = i[k : k + (1 << 15)], j[k : k + (1 << 15)]
                close = np.einsum("ij,ij->i", part[a], y[e]) >= threshold
                found.append(np.column_stack([a[close] + low, e[close]]))
        pairs = np.concatenate(found) if found else np.zeros((0, 2), int)
        a_ids, h_ids = asks.id.to_numpy(), held.id.to_numpy()
        pairs = pairs[a_ids[pairs[:, 0]] != h_ids[pairs[:, 1]]]
        a, h = pairs.T
        # A held vector finds the asking one by itself only if it probes that one's list.
        asking_list = np.array([n[0] for n in asks.near])
        probed = np.stack(held.near.to_numpy())
        one_way = ~(probed[h] == asking_list[a][:, None]).any(1)
        ids, place = np.unique(np.concatenate([a_ids, h_ids]), return_inverse=True)
        a, h = place[: len(asks)][a], place[len(asks) :][h]
        links = np.bincount(a, minlength=len(ids)) + np.bincount(h[one_way], minlength=len(ids))
        out = pd.DataFrame({"id": ids, "links": links, "root": ids[local_roots(len(ids), a, h)]})
        return out[out.links + (out.root != out.id) > 0]

    return search


def _linked(unit: DataFrame, count: int, threshold: float, probes: int) -> DataFrame:
    """id, links and root of the vectors that have links among ``count`` unit vectors of one length."""
    sample = np.stack(bounded_rows(unit.select("id", "vector"), MAX_FITTED_ROWS, "id").toPandas().vector.to_numpy())
    quantiser = unit.sparkSession.sparkContext.broadcast(fit_quantiser(sample, count))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            near, codes, error = quantiser.value.encode(np.stack(b.vector.to_numpy()), probes)
            yield b.assign(near=list(near), codes=[c.tobytes() for c in codes], error=error)

    schema = "id long, label int, vector array<double>, near array<long>, codes binary, error double"
    coded = stored(unit.mapInPandas(encode, schema), "coded")
    asking = coded.withColumn("list", F.explode("near"))
    sizes = asking.groupBy("label", "list").agg(
        F.ceil(F.sum((F.col("near")[0] == F.col("list")).cast("long")) / BLOCK).alias("held_blocks"),
        F.ceil(F.count(F.lit(1)) / BLOCK).alias("asking_blocks"),
    ).where("held_blocks > 0")

    def dealt(rows: DataFrame, asks: bool) -> DataFrame:
        """Each row goes to one block of its own side, against every block of the other side."""
        own, other = ("asking_blocks", "held_blocks") if asks else ("held_blocks", "asking_blocks")
        rows = rows.join(sizes, ["label", "list"]).withColumn("own", F.pmod(F.xxhash64("id"), own))
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).withColumn("asks", F.lit(asks))
        return rows.withColumns({"i": F.col("own" if asks else "other"), "j": F.col("other" if asks else "own")}).drop("own", "other", "held_blocks", "asking_blocks")

    both = dealt(asking, True).unionByName(dealt(coded.withColumn("list", F.col("near")[0]), False))
    found = both.groupBy("label", "list", "i", "j").applyInPandas(_search(quantiser, threshold), "id long, links long, root long")
    return stored(found, "vector-links")


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD, probes: int = PROBES) -> DataFrame:
    """vec_id, n_links, component_id and kept, one row per input row.

    Vectors are compared if their labels are equal and not null. Null or zero
    vectors, those with null or non-finite components and rows without vec_id link
    with nothing; nor do vectors of different lengths. vec_id is taken as unique.
    Each length has its own index, fitted on at most ``MAX_FITTED_ROWS`` vectors,
    picked by hash; every vector is filed and searched.
    """
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null and size(embedding) > 0")
    usable = usable.select(F.col("vec_id").alias("id"), F.col("label").cast("int").alias("label"), F.col("embedding").alias("vector"))
    unit = stored(usable.mapInPandas(_unit_vectors, "id long, label int, vector array<double>"), "unit-vectors")
    widths = unit.groupBy(F.size("vector").alias("width")).count().orderBy("width").collect()
    if not widths:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    linked = [_linked(unit.where(F.size("vector") == r["width"]), r["count"], threshold, probes) for r in widths]
    found = reduce(DataFrame.unionByName, linked)
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")).where("a != b")).withColumnRenamed("id", "vec_id")
    links = found.groupBy(F.col("id").alias("vec_id")).agg(F.sum("links").alias("links"))
    out = vectors.select("vec_id").join(links, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
