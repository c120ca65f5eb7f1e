"""Erasing buyers: the names go, and every other character of the tables stays."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from sellside.operators import privacy as P

HEADERS = {"buyer user id", "buyer username", "buyer id", "buyer", "buyer_username"}


def test_text_around_an_erased_name_is_kept(spark):
    # File texts and names made up for the test.
    texts = {
        1: "\ufeff\r\n\"Title\", BUYER ,Buyer ID\r\n\"a, \"\"b\"\"\",ann,\"ann\"\r\n\r\nx\ny,Ann,ann \n",
        2: "Buyer\nann\nbob",
        3: "Title\nann\n",
        4: "",
        5: "Title,Buyer\nshort\n\"open, ann",
        6: "ann,Buyer\n1,\"a\"\"n\"\n,ann,ann",
    }
    files = spark.createDataFrame(list(texts.items()), "file_id long, content string")
    buyers = spark.createDataFrame([("ann",), ("ann",), ('a"n',), ("",), (None,)], "buyer_username string")
    cells = P.cells_naming(files, buyers).cache()
    assert {(r.file_id, r.row_no): sorted(r.positions) for r in cells.collect()} == {(1, 1): [1, 2], (2, 1): [0], (6, 1): [1], (6, 2): [1]}
    assert {r.file_id: r.content for r in P.without_cells(files, cells).collect()} == texts | {
        1: "\ufeff\r\n\"Title\", BUYER ,Buyer ID\r\n\"a, \"\"b\"\"\",,\r\n\r\nx\ny,Ann,ann \n",
        2: "Buyer\n\"\"\nbob",
        6: "ann,Buyer\n1,\n,,ann",
    }


def test_rows_are_erased_in_even_tasks(spark):
    """Neither rows without a name nor those of one buyer end up in one task."""
    name = F.when(F.col("id") % 2 == 0, "ann")
    rows = spark.range(0, 8000, 1, 8).select("id", name.alias("buyer_username"))
    buyers = spark.createDataFrame([("ann",), ("bob",)], "buyer_username string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = P.without_names(rows, buyers).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(r.id for r in out) == list(range(8000)) and {r.buyer_username for r in out} == {None}
    assert max(Counter(r.task for r in out).values()) < 3000
