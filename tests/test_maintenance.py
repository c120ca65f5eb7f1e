"""Maintenance jobs against SQL, hand cases and a brute-force identity check."""

from __future__ import annotations

from decimal import Decimal

import pytest

from conftest import assert_same_rows, duck, to_pandas
from sellside.operators import identities


DDL = "id long, ebay_item_id string, sku string, status string, sold_date date, sold_price decimal(18,2), last_updated timestamp"


def _brute_force_groups(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            same_item = a[1] not in (None, "") and a[1] == b[1]
            same_sku = a[2] not in (None, "") and a[2] == b[2]
            if same_item or same_sku:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {r[0]: find(r[0]) for r in rows}
    sizes = {}
    for g in groups.values():
        sizes[g] = sizes.get(g, 0) + 1
    return {i: (g, sizes[g]) for i, g in groups.items()}


def test_link_identities_matches_brute_force_on_chains(spark):
    # A chain 1-2-3-4 through alternating item ids and SKUs, a hub SKU, and loners.
    rows = [
        (1, "A", "s1", None, None, None, None), (2, "A", "s2", None, None, None, None),
        (3, "B", "s2", None, None, None, None), (4, "B", "", None, None, None, None),
        (5, None, "hub", None, None, None, None), (6, "", "hub", None, None, None, None),
        (7, "C", "hub", None, None, None, None), (8, "C", None, None, None, None, None),
        (9, None, None, None, None, None, None), (10, "", "", None, None, None, None),
        (11, "D", "s9", None, None, None, None),
    ]
    got = {r.id: (r.group_id, r.group_size) for r in identities.link_identities(spark.createDataFrame(rows, DDL)).collect()}
    assert got == _brute_force_groups(rows)


def test_link_identities_closes_long_chains(spark):
    # A chain of 300 listings where each shares an item id with the next and a SKU with the one after.
    rows = []
    for i in range(1, 301):
        item = f"I{(i + 1) // 2}" if i % 2 else f"I{i // 2}"
        sku = f"S{(i - 1) // 2}" if i % 2 else f"S{i // 2}"
        rows.append((i, item, sku, None, None, None, None))
    got = {r.id: (r.group_id, r.group_size) for r in identities.link_identities(spark.createDataFrame(rows, DDL)).collect()}
    want = _brute_force_groups(rows)
    assert set(want.values()) == {(1, 300)}
    assert got == want
