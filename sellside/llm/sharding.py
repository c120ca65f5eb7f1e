"""Placement of documents in shards by a weighted hash tree.

Shards stand in racks and racks in regions. At each level every child draws a hashed
number that tends to be lower the more weight it has, and the lowest goes on. A draw
depends on the document's key, the child and its weight alone. So a changed weight
moves documents only into or out of the region, rack and shard that hold it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellside.llm.work import stored

# Weights of shards, by region and rack.
Tree = list[list[list[float]]]


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """A tree with ``shards`` shards of equal weight in each of ``racks`` racks of each region."""
    return [[[1.0] * shards for _ in range(racks)] for _ in range(regions)]


def grown(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own: no document moves but into that shard."""
    return [*tree, [[weight]]]


def _lowest(key: Column, names: list[str], weights: list[float]) -> Column:
    """Number of the child with the lowest draw: an exponential variable with the weight as rate."""

    def draw(name: str, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11)
        return -F.log((bits + 0.5) / float(1 << 53)) / weight

    draws = [F.struct(draw(n, w).alias("draw"), F.lit(i).alias("child")) for i, (n, w) in enumerate(zip(names, weights, strict=True)) if w > 0]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["child"]


def _chosen(number: Column, options: list[Column]) -> Column:
    found = options[-1]
    for i in reversed(range(len(options) - 1)):
        found = F.when(number == i, options[i]).otherwise(found)
    return found


def place(docs: DataFrame, tree: Tree, name: str = "shard", key: str = "doc_id") -> DataFrame:
    """Add the column ``name``: the shard of each row, numbered from 0 through the tree.

    Rows with equal keys share a shard, null keys too. Regions, racks and shards of weight 0 stay empty.
    """
    of = F.col(key)
    racks, shards, first = [], [], 0
    for i, region in enumerate(tree):
        racks.append(_lowest(of, [f"{i}/{j}" for j in range(len(region))], [sum(r) for r in region]) if sum(map(sum, region)) else F.lit(0))
        inside = []
        for j, rack in enumerate(region):
            inside.append(_lowest(of, [f"{i}/{j}/{k}" for k in range(len(rack))], rack) + first if sum(rack) else F.lit(first))
            first += len(rack)
        shards.append(inside)
    region = _lowest(of, [str(i) for i in range(len(tree))], [sum(map(sum, r)) for r in tree])
    placed = docs.withColumn("_region", region).withColumn("_rack", _chosen(F.col("_region"), racks))
    shard = _chosen(F.col("_region"), [_chosen(F.col("_rack"), s) for s in shards])
    return placed.withColumn(name, shard.cast("int")).drop("_region", "_rack")


def with_slots(placed: DataFrame, shard: str = "shard") -> DataFrame:
    """Add ``slot``: the row's number within its shard, from 0 without gaps.

    Rows are counted where they lie, and each task's numbers start behind those of
    the tasks before it; a shard is never gathered or sorted.
    """

    def count(batches):
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            own = batch.column(shard).to_numpy()
            places = np.empty(len(own), np.int64)
            for s in np.unique(own):
                rows = np.flatnonzero(own == s)
                places[rows] = np.arange(len(rows)) + seen.get(s, 0)
                seen[s] = seen.get(s, 0) + len(rows)
            arrays = [*batch.columns, pa.array(np.full(len(own), task)), pa.array(places)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names, "_task", "_place"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema)
    counted = stored(placed.mapInArrow(count, f"{columns}, _task long, _place long"), "placed")
    earlier = Window.partitionBy(shard).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    begins = counted.groupBy(shard, "_task").agg(F.count(F.lit(1)).alias("_n"))
    begins = begins.select(shard, "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_begin"))
    slot = (F.col("_begin") + F.col("_place")).alias("slot")
    return counted.join(begins, [shard, "_task"]).select(*placed.columns, slot)
