"""Change-log jobs against SQL, and the full replay against a sequential replay."""

from __future__ import annotations

from decimal import Decimal

import pytest

from conftest import assert_same_rows, duck, to_pandas
from sellside import schema
from sellside.plans import changes as P

CASES = [
    (P.add_listings, P.ADD_LISTINGS_SQL),
    (P.edit_listings, P.EDIT_LISTINGS_SQL),
    (P.update_metrics, P.UPDATE_METRICS_SQL),
    (P.mark_sold, P.MARK_SOLD_SQL),
    (P.relist, P.RELIST_SQL),
    (P.delete_listings, P.DELETE_LISTINGS_SQL),
    (P.top_changed_listings, P.TOP_CHANGED_LISTINGS_SQL),
    (P.relist_effectiveness, P.RELIST_EFFECTIVENESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_change_jobs_match_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(to_pandas(job(spark, tables_dir)), duck(tables_dir, sql))


def _none(v):
    return None if v is None or v != v else v


def blank(v):
    return None if v == "" else v


def sequential_replay(tables_dir: str, as_of=None) -> dict:
    """Apply each change one at a time, exactly as the rules read."""
    listings = duck(tables_dir, "SELECT * FROM listings").astype(object)
    changes = duck(
        tables_dir,
        "SELECT DISTINCT ON (change_id) * FROM listing_changes ORDER BY change_id",
    ).astype(object)
    table = {}
    for rec in listings.to_dict("records"):
        table[rec["id"]] = {k: _none(v) for k, v in rec.items()}
    max_id = max(table)
    rows = [{k: (_none(v) if not hasattr(v, "tolist") else v.tolist()) for k, v in r.items()} for r in changes.to_dict("records")]
    rows.sort(key=lambda r: (r["requested_at"], r["change_id"]))
    if as_of is not None:
        rows = [r for r in rows if r["requested_at"] <= as_of]
    next_id = max_id
    for r in rows:
        a, t = r["action"], r["requested_at"]
        if a == "add":
            next_id += 1
            new = {k: None for k in table[max_id]}
            new.update(id=next_id, sku=blank(r["sku"]), title=blank(r["title"]), category=blank(r["category"]),
                       condition=blank(r["condition"]), status=blank(r["status"]) or "draft",
                       list_price=r["list_price"] if r["list_price"] not in (None, 0) else None,
                       bin_price=r["bin_price"] if r["bin_price"] not in (None, 0) else None,
                       cost_of_goods=r["cost_of_goods"] if r["cost_of_goods"] is not None else Decimal(0),
                       notes=blank(r["notes"]), ebay_item_id=blank(r["ebay_item_id"]),
                       shipping_cost_seller=Decimal(0), ebay_fees=Decimal(0), tax_collected=Decimal(0),
                       views=0, watchers=0, bids=0, quantity=1, relist_count=0, last_updated=t)
            table[next_id] = new
            continue
        row = table.get(r["listing_id"])
        if row is None:
            continue
        if a == "delete":
            del table[r["listing_id"]]
            continue
        if a == "edit":
            for c in r["set_fields"] or []:
                v = r[c]
                if c in ("sku", "title", "category", "condition", "status", "notes", "ebay_item_id"):
                    v = blank(v)
                if c in ("list_price", "bin_price") and v == 0:
                    v = None
                row[c] = v
        elif a == "metrics":
            for c in ("views", "watchers", "bids"):
                row[c] = (row[c] or 0) + (r[c + "_delta"] or 0)
            for c in ("ebay_fees", "shipping_cost_seller", "cost_of_goods"):
                if r[c] not in (None, 0):
                    row[c] = r[c]
                elif row[c] is None:
                    row[c] = Decimal(0)
        elif a == "sold":
            row["status"] = "sold"
            row["sold_price"], row["shipping_cost_buyer"] = r["sold_price"], r["shipping_cost_buyer"]
            row["buyer_username"], row["order_id"] = blank(r["buyer_username"]), blank(r["order_id"])
            row["sold_date"] = r["sold_date"]
        elif a == "relist":
            row["status"] = "listed"
            row["relist_count"] = (row["relist_count"] or 0) + 1
            row["list_date"] = t.date()
        row["last_updated"] = t
    return table


def _compare_replay(got_df, table):
    import datetime as dt

    def ts(v):
        if v is None:
            return None
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v

    got = {r.id: r for r in got_df.collect()}
    assert set(got) == set(table)
    bad = []
    for i, want in table.items():
        g = got[i]
        for c in P.REPLAY_COLUMNS:
            w, v = want[c], getattr(g, c)
            if c == "last_updated":
                w, v = ts(w), ts(v)
            if hasattr(w, "date") and c == "sold_date" and isinstance(w, dt.datetime):
                w = w.date()
            if w != v:
                bad.append((i, c, w, v))
    assert not bad, bad[:5]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_apply_listing_changes_equals_sequential_replay(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    _compare_replay(P.apply_listing_changes(spark, tables_dir), sequential_replay(tables_dir))


def test_listing_state_as_of_equals_replay_of_prefix(spark, sf001):
    import datetime as dt

    cut = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    got = P.listing_state_as_of(spark, sf001, as_of="2025-01-01 00:00:00")
    _compare_replay(got, sequential_replay(sf001, as_of=cut))
