"""Tables that change in part: untouched files stay, readers follow finished changes only."""

from __future__ import annotations

import glob
import os

from conftest import assert_same_rows, to_pandas
from sellside import schema
from sellside.plans import changes
from sellside.sources import store

SCHEMA = "id long, name string"


def _rows(spark, path):
    return sorted(tuple(r) for r in store.read(spark, path, _struct(spark)).collect())


def _struct(spark):
    return spark.createDataFrame([], SCHEMA).schema


def test_change_writes_only_the_parts_it_alters(spark, tmp_path):
    path = str(tmp_path)
    store.create(spark.createDataFrame([(i, "old") for i in range(100)], SCHEMA), path, part_ids=10)
    before = set(glob.glob(f"{path}/files/*/*/*.parquet"))
    altered = spark.createDataFrame([(3, "new", False), (57, None, True), (205, "added", False)], f"{SCHEMA}, removed boolean")
    assert store.change(altered, path, _struct(spark)) == [0, 5, 20]
    written = set(glob.glob(f"{path}/files/*/*/*.parquet")) - before
    assert {f.split("_part=")[1].split("/")[0] for f in written} == {"0", "5", "20"}
    expected = [(i, "new" if i == 3 else "old") for i in range(100) if i != 57] + [(205, "added")]
    assert _rows(spark, path) == expected


def test_a_change_adds_its_rows_until_they_outgrow_the_part(spark, tmp_path):
    path = str(tmp_path)
    store.create(spark.createDataFrame([(i, "old") for i in range(10)], SCHEMA), path, part_ids=10)
    written = []
    for n in range(1, 8):
        before = set(glob.glob(f"{path}/files/*"))
        altered = [(i, f"new{n}", False) for i in range(4)] + [(9, None, n % 2 == 1)]
        store.change(spark.createDataFrame(altered, f"{SCHEMA}, removed boolean"), path, _struct(spark))
        written.append(sum(spark.read.parquet(f).count() for f in set(glob.glob(f"{path}/files/*")) - before))
        last = [] if n % 2 else [(9, None)]
        assert _rows(spark, path) == [(i, f"new{n}") for i in range(4)] + [(i, "old") for i in range(4, 9)] + last
    assert written == [5, 5, 5, 5, 9, 5, 5]


def test_parts_may_become_empty_and_fill_again(spark, tmp_path):
    path = str(tmp_path)
    store.create(spark.createDataFrame([(1, "a"), (11, "b")], SCHEMA), path, part_ids=10)
    gone = spark.createDataFrame([(1, None, True)], f"{SCHEMA}, removed boolean")
    store.change(gone, path, _struct(spark))
    assert _rows(spark, path) == [(11, "b")]
    store.change(gone.limit(0), path, _struct(spark))
    store.change(spark.createDataFrame([(2, "c", False)], f"{SCHEMA}, removed boolean"), path, _struct(spark))
    assert _rows(spark, path) == [(2, "c"), (11, "b")]


def test_files_of_an_unfinished_change_are_not_read(spark, tmp_path):
    path = str(tmp_path)
    store.create(spark.createDataFrame([(1, "a")], SCHEMA), path)
    spark.createDataFrame([(1, "half", 0)], f"{SCHEMA}, _part long").write.partitionBy("_part").parquet(f"{path}/files/000000001-stopped")
    assert _rows(spark, path) == [(1, "a")]


def test_monthly_changes_end_at_the_full_replay(spark, tmp_path):
    """The first two months of arrival, stopped in between, give the table that one replay of them gives."""
    source, out = str(tmp_path / "tables"), str(tmp_path / "out")
    tables_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    spark.read.parquet(f"{tables_dir}/listings.parquet").write.parquet(f"{source}/listings.parquet")
    log = spark.read.parquet(f"{tables_dir}/listing_changes.parquet")
    months = sorted(r[0] for r in log.selectExpr("date_trunc('month', received_at)").distinct().collect())[:3]
    log.where(log.received_at < months[1]).write.parquet(f"{source}/listing_changes.parquet")
    first = changes.incremental_listing_changes(spark, source, out, part_ids=50).collect()
    log.where((log.received_at >= months[1]) & (log.received_at < months[2])).write.mode("append").parquet(f"{source}/listing_changes.parquet")
    both = changes.incremental_listing_changes(spark, source, out, part_ids=50)
    assert {r.run_month for r in first} == {months[0].date()} and both.where(both.run_month == months[0].date()).count() == len(first)
    # Added listings get their ids by month of arrival in one and by request time in the other.
    table = store.read(spark, f"{out}/listings", schema.LISTING_SCHEMA)
    largest = spark.read.parquet(f"{source}/listings.parquet").agg({"id": "max"}).first()[0]
    changes.apply_listing_changes(spark, source, str(tmp_path / "full"))
    full = spark.read.parquet(str(tmp_path / "full"))
    assert_same_rows(to_pandas(table.where(table.id <= largest)), to_pandas(full.where(full.id <= largest)))
    assert table.count() == full.count()
