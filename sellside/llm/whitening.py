"""Whitening of embeddings through singular values.

The centred vectors are never multiplied with themselves, which would square their
condition: blocks of rows are reduced by QR factorisation to small triangles, whose
singular values and directions give the whitening. Blocks are reduced where they
lie and merged a few dozen at a time, so no task and not the driver sees more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellside.llm.singular import EPS, right_singular
from sellside.llm.work import stored

SCALE, OFFSET = 64, 1_000_000
MERGED_AT_ONCE = 64
LARGEST = float(1 << 40)


@dataclass
class Whitening:
    """Fitted to ``n`` vectors: their sums by dimension, and variances and directions (columns) of all components."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows whose vector has entries, all of them finite numbers."""
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return embeddings.where(finite & (F.size("embedding") > 0)).select("vec_id", "embedding")


def _rows(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors: their row numbers and their entries as a matrix."""
    lengths, entries = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy().astype(float)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, entries[starts[rows][:, None] + np.arange(length)]


def _matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``_rows`` as whole numbers."""
    for rows, x in _rows(vectors):
        yield rows, np.clip(np.floor(x * SCALE), -LARGEST, LARGEST).astype(np.int64) + OFFSET


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows minus their mean; the difference is taken in whole numbers, so only the division rounds."""
    return (x * n - sums) / n


def _totals(rows: DataFrame, column: str, read: Callable, add: Callable, kind: str) -> dict[int, tuple[int, np.ndarray]]:
    """By width of the matrices that ``read`` finds in ``column``: their number of rows and the sum of ``add(matrix)``."""

    def run(batches):
        found: dict[int, list] = {}
        for batch in batches:
            for _, x in read(batch.column(column)):
                total = found.setdefault(x.shape[1], [0, 0])
                total[0], total[1] = total[0] + len(x), total[1] + add(x)
        for width, (n, total) in found.items():
            size = len(total)
            yield pa.RecordBatch.from_pydict({"width": np.full(size, width), "place": np.arange(size), "n": np.full(size, n), "total": total})

    parts = rows.select(column).mapInArrow(run, f"width long, place long, n long, total {kind}")
    sums: dict[int, tuple[int, list]] = {}
    for r in parts.groupBy("width", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("width", "place").collect():
        sums.setdefault(r.width, (r.n, []))[1].append(r.total)
    return {width: (n, np.array(total)) for width, (n, total) in sums.items()}


def _triangles(vectors: DataFrame, means: dict[int, tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """R of the QR factorisation of all centred vectors, by length."""

    def reduce(batches):
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _matrices(batch.column("embedding")):
                width = x.shape[1]
                above = found.get(width, np.zeros((width, width)))
                found[width] = np.linalg.qr(np.vstack([above, _centred(x, *means[width])]), mode="r")
        part = TaskContext.get().partitionId()
        for width, r in found.items():
            yield pa.RecordBatch.from_pydict({"width": np.array([width]), "part": np.array([part]), "r": [r.tobytes()]})

    def merge(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        width, part = group["width"][0].as_py(), group["part"][0].as_py()
        stacked = np.vstack([np.frombuffer(r).reshape(width, width) for r in group["r"].to_pylist()])
        r = np.linalg.qr(stacked, mode="r")
        return pa.table({"width": np.array([width]), "part": np.array([part // MERGED_AT_ONCE]), "r": [r.tobytes()]})

    parts = stored(vectors.select("embedding").mapInArrow(reduce, "width long, part long, r binary"), "triangles")
    last = parts.agg(F.max("part")).first()[0] or 0
    while last > 0:
        parts = parts.groupBy("width", F.expr(f"part div {MERGED_AT_ONCE}").alias("group")).applyInArrow(merge, parts.schema)
        last //= MERGED_AT_ONCE
    return {r.width: np.frombuffer(bytes(r.r)).reshape(r.width, r.width) for r in parts.collect()}


def fit_whitening(vectors: DataFrame) -> dict[int, Whitening]:
    """Whitening of the rows of ``usable``, by length of vector; an empty table has none.

    An entry c counts as the whole number floor(64 c) + 1,000,000, held within 2**40.
    Components are numbered by falling variance; one that only rounding sets apart from 0 counts as 0.
    """
    means = _totals(vectors, "embedding", _matrices, lambda x: x.sum(0), "long")
    found = {}
    for width, r in _triangles(vectors, means).items():
        values, directions = right_singular(r)
        values[values <= (10 * width * EPS) ** 2 * values[0]] = 0
        n, sums = means[width]
        found[width] = Whitening(n, sums, values / n, directions)
    return found


def whiten(vectors: DataFrame, fitted: dict[int, Whitening], components: int = 32) -> DataFrame:
    """vec_id, n, deviation, whitened and explained of every row of ``usable``.

    ``whitened`` holds the vector along the first ``components`` directions, each with
    variance 1 (NaN where there is no variance), and ``explained`` their shares of the
    variance. ``deviation`` is the exact sum of the squares of n times the centred
    entries, null if it exceeds 64 bits.
    """

    def run(batches):
        for batch in batches:
            for rows, x in _matrices(batch.column("embedding")):
                model = fitted[x.shape[1]]
                far = x * model.n - model.sums
                exact = (far.astype(float) ** 2).sum(1) < 2.0**63
                kept = model.variances[:components]
                with np.errstate(divide="ignore", invalid="ignore"):
                    scale = np.where(kept > 0, 1 / np.sqrt(kept), np.nan)
                    shares = kept / model.variances.sum()
                white = (far / model.n) @ model.directions[:, :components] * scale
                stops = pa.array(np.arange(len(x) + 1) * len(kept), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id").take(pa.array(rows)),
                    "n": np.full(len(x), model.n),
                    "deviation": pa.array((far * far).sum(1), mask=~exact),
                    "whitened": pa.ListArray.from_arrays(stops, pa.array(white.ravel())),
                    "explained": pa.ListArray.from_arrays(stops, pa.array(np.tile(shares, len(x)))),
                })

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(run, f"vec_id {id_type}, n long, deviation long, whitened array<double>, explained array<double>")


def identity_error(whitened: DataFrame) -> float:
    """Largest entry, without sign, of the covariance of ``whitened`` minus the identity; components without variance are left out."""
    means = {width: total / n for width, (n, total) in _totals(whitened, "whitened", _rows, lambda x: x.sum(0), "double").items()}

    def products(x: np.ndarray) -> np.ndarray:
        rows = x - means[x.shape[1]]
        return (rows.T @ rows).ravel()

    errors = [0.0]
    for width, (n, total) in _totals(whitened, "whitened", _rows, products, "double").items():
        errors.append(np.nanmax(np.append(np.abs(total.reshape(width, width) / n - np.eye(width)), 0)))
    return float(max(errors))
