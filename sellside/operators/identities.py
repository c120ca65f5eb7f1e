"""Listing identities: connected groups of listings sharing an item id or SKU.

The relation is a bipartite graph between listings and key values. Instead of
joining listings pairwise (which explodes on a popular SKU), every listing
links only to its key nodes, and labels flow listing -> key -> listing as
minimum-id aggregates until nothing changes. Each round is two grouped
aggregates plus joins on the key; adaptive execution splits a hot key's join
partition. Each round's labels are checkpointed so lineage stays short and a
lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellside.functions.text import present


def key_edges(listings: DataFrame) -> DataFrame:
    """(id, key) for every non-empty item id and SKU; keys are tagged by kind."""
    item = listings.where(present(F.col("ebay_item_id"))).select(
        "id", F.concat(F.lit("i:"), F.col("ebay_item_id")).alias("key")
    )
    sku = listings.where(present(F.col("sku"))).select("id", F.concat(F.lit("s:"), F.col("sku")).alias("key"))
    return item.unionByName(sku).distinct()


def link_identities(listings: DataFrame) -> DataFrame:
    """id, group_id (lowest id of the connected group) and group_size.

    Each round spreads the smallest label one hop (listing -> key -> listing)
    and then lets every listing adopt its label's own label (pointer jumping),
    so a long chain of shared SKUs and item ids closes in about log2(length)
    rounds instead of one round per link.
    """
    edges = key_edges(listings).checkpoint(eager=True)
    labels = listings.select("id", F.col("id").alias("label")).checkpoint(eager=True)
    while True:
        key_label = edges.join(labels, "id").groupBy("key").agg(F.min("label").alias("klabel"))
        best = edges.join(key_label, "key").groupBy("id").agg(F.min("klabel").alias("best"))
        spread = labels.join(best, "id", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("best"), F.col("label"))).alias("label")
        )
        parent = spread.select(F.col("id").alias("label"), F.col("label").alias("parent_label"))
        new = (
            spread.join(parent, "label", "left")
            .select("id", F.least(F.col("label"), F.coalesce(F.col("parent_label"), F.col("label"))).alias("label"))
            .checkpoint(eager=True)
        )
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old"))
        labels = new
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("group_id"), "group_size")
