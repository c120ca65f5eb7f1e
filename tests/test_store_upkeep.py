"""Hand-made cases of the jobs that keep the store in step with exports and remote inventory."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest

from conftest import duck
from sellside import schema
from sellside.operators import reconcile as X

DAYS = [dt.date(2025, 1, d) for d in (1, 2, 3)]


def listings_of(spark, rows):
    """Listings with the given values; every other column is null."""
    types = schema.LISTING_TYPES
    ddl = ", ".join(f"{c} {types[c].simpleString()}" for c in schema.LISTING_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.LISTING_COLUMNS) for r in rows], ddl)


def exports_of(spark, contents):
    """Export files made up for the test, landed one day apart."""
    rows = [(k, f"f{k}.csv", dt.datetime(2025, 3, k), text) for k, text in enumerate(contents, 1)]
    return spark.createDataFrame(rows, "file_id long, file_name string, landed_at timestamp, content string")


def test_snapshot_changes(spark):
    items = [
        (DAYS[0], "same", 1, "1.00", 1), (DAYS[0], "gone", 1, "2.00", 1), (DAYS[0], "price", 1, "3.00", 1),
        (DAYS[0], None, 1, "9.00", 1), (DAYS[0], "empty", 1, None, None),
        (DAYS[1], "same", 1, "7.00", 7), (DAYS[1], "same", 2, "1.00", 1), (DAYS[1], "price", 1, None, 1),
        (DAYS[1], "new", 1, "4.00", 2), (DAYS[1], "empty", 1, None, None),
    ]
    rows = [(day, key, "f", 1, n, Decimal(p) if p else None, q) for day, key, n, p, q in items]
    items = spark.createDataFrame(
        rows, "snapshot_date date, sync_key string, file_name string, report_id long, row_no long, list_price decimal(18,2), available_quantity long"
    )
    files = spark.createDataFrame([(d,) for d in DAYS], "snapshot_date date")
    got = {tuple(r) for r in X.snapshot_changes(items, files).collect()}
    one, four = Decimal("1.00"), Decimal("4.00")
    assert got == {
        (DAYS[1], "gone", "vanished", Decimal("2.00"), None, 1, None),
        (DAYS[1], "price", "changed", Decimal("3.00"), None, 1, 1),
        (DAYS[1], "new", "appeared", None, four, None, 2),
        (DAYS[2], "same", "vanished", one, None, 1, None),
        (DAYS[2], "price", "vanished", None, None, 1, None),
        (DAYS[2], "new", "vanished", four, None, 2, None),
        (DAYS[2], "empty", "vanished", None, None, None, None),
    }


def test_item_ids_are_filled_without_repeating_a_pair(spark):
    listings = listings_of(spark, [
        {"id": 1, "sku": "A"}, {"id": 2, "sku": "A", "ebay_item_id": ""}, {"id": 3, "sku": "B"},
        {"id": 4, "sku": "C"}, {"id": 5, "sku": "C", "ebay_item_id": "30"}, {"id": 6, "sku": ""}, {"id": 7},
        {"id": 8, "sku": "a"}, {"id": 9, "sku": "D", "ebay_item_id": "99"}, {"id": 10, "sku": "D"},
    ])
    remote = spark.createDataFrame(
        [("A", "10"), ("A", "10"), ("B", "20"), ("B", "21"), ("C", "30"), ("D", "40"), ("a", None), (None, "50")],
        "sku string, ebay_item_id string",
    )
    fills = X.item_id_fills(listings, remote)
    assert {tuple(r) for r in fills.collect()} == {
        (1, "A", 1, "filled", "10"), (2, "A", 1, "taken", None), (3, "B", 2, "ambiguous", None),
        (4, "C", 1, "taken", None), (10, "D", 1, "filled", "40"),
    }
    new = X.with_filled_ids(listings, fills)
    assert new.columns == schema.LISTING_COLUMNS and new.count() == 10
    assert X.item_id_fills(new, remote).where("outcome = 'filled'").count() == 0


def test_items_known_by_id_or_sku_are_not_adopted(spark):
    listings = listings_of(spark, [{"id": 7, "ebay_item_id": "1", "sku": "A"}, {"id": 9, "ebay_item_id": "", "sku": ""}])
    items = [
        ("1", "1", "Z", 1), ("2", "2", "A", 1), ("3", "3", None, 1), ("4", "4", "a", 1), ("4", "4", "b", 2),
        ("C", None, "C", 1), (None, None, None, 1), ("5", "5", "b", 1),
    ]
    rows = [(key, "f", 1, row_no, item, sku, "t", " Active", Decimal("1.00"), 2) for key, item, sku, row_no in items]
    remote = spark.createDataFrame(rows, (
        "sync_key string, file_name string, report_id long, row_no long, ebay_item_id string, sku string, title string, "
        "status string, list_price decimal(18,2), available_quantity long"
    ))
    found = X.unknown_items(listings, remote)
    assert {(r.sync_key, r.ebay_item_id, r.sku, r.status, r.quantity) for r in found.collect()} == {
        ("3", "3", "", "listed", 2), ("4", "4", "b", "listed", 2), ("5", "5", "b", "listed", 2), ("C", None, "C", "listed", 2),
    }
    new = X.adopted_listings(found, 9)
    assert new.columns == schema.LISTING_COLUMNS and sorted(r.id for r in new.collect()) == [10, 11, 12, 13]
    assert X.unknown_items(listings.unionByName(new), remote).isEmpty()
