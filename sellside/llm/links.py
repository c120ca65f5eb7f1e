"""Groups of linked rows: within a task on arrays, and over the whole cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellside.llm.work import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 under links a-b, the smallest node that each one reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that it reaches, for every end of ``edges`` (long columns a and b).

    Every id points to its smallest neighbour or itself, and pointers are followed
    until all end at such a local minimum. Links then shrink to those between
    different minima, which are at most half as many ids, until none is left.
    """
    pair = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    edges = stored(edges.where("a != b").select(*pair).distinct(), "links")
    found = None
    while found is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min("b").alias("low"))
        points = stored(near.select(F.col("a").alias("id"), F.least("a", "low").alias("component"), F.lit(True).alias("moved")), "pointers")
        while not points.where("moved").isEmpty():
            up = points.select(F.col("id").alias("component"), F.col("component").alias("up"))
            further = points.join(up, "component")
            points = stored(further.select("id", F.col("up").alias("component"), (F.col("up") != F.col("component")).alias("moved")), "pointers")
        ends = points.select("id", "component")
        if found is None:
            found = ends
        else:
            later = ends.select(F.col("id").alias("component"), F.col("component").alias("later"))
            found = stored(found.join(later, "component", "left").select("id", F.coalesce("later", "component").alias("component")), "components")
        to_a, to_b = (ends.select(F.col("id").alias(x), F.col("component").alias(f"{x}_end")) for x in ("a", "b"))
        ended = edges.join(to_a, "a").join(to_b, "b").select(F.col("a_end").alias("a"), F.col("b_end").alias("b"))
        edges = stored(ended.where("a != b").select(*pair).distinct(), "links")
    return found
