"""Import jobs against a brute-force reading of the files with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from conftest import duck
from sellside.plans import imports as P

MARKERS = {"Title", "Custom label", "Custom label (SKU)", "Item number", "Item ID", "Listing Status"}
ACTIVE_QTY = {"Sold quantity", "Quantity Sold", "Qty Sold", "Available quantity", "Quantity Available", "Quantity"}
STATUS = ["Status", "Listing Status", "Result"]


def files_of(tables_dir):
    df = duck(tables_dir, "SELECT file_id, file_name, landed_at, content FROM export_files").astype(object)
    return df.to_dict("records")


def parse(content):
    text = content[1:] if content.startswith("﻿") else content
    recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    return recs[0], recs[1:]


def kind_of(header):
    if not any(h in MARKERS for h in header):
        return "template"
    stripped = [h.strip() for h in header]
    if any(h in ACTIVE_QTY for h in stripped) and not any(h in STATUS for h in stripped):
        return "active"
    if any(h.lower() in [s.lower() for s in STATUS] for h in stripped):
        return "with_status"
    return "other"


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, files_of(tables_dir)


def test_scan_export_files_matches_csv_module(spark, case):
    tables_dir, files = case
    want = set()
    for f in files:
        header, rows = parse(f["content"])
        for i, r in enumerate(rows, 1):
            for j, h in enumerate(header, 1):
                v = r[j - 1] if j <= len(r) else None
                want.add((f["file_id"], i, j, h, v if v != "" else None))
    got = {tuple(r) for r in P.scan_export_files(spark, tables_dir).collect()}
    assert got == want


def test_classify_and_fingerprint(spark, case):
    tables_dir, files = case
    kinds = {r.file_id: r.kind for r in P.classify_exports(spark, tables_dir).collect()}
    assert kinds == {f["file_id"]: kind_of(parse(f["content"])[0]) for f in files}
    hashes = {f["file_id"]: hashlib.md5(f["content"].encode("utf-8")).hexdigest() for f in files}
    got = {r.file_id: (r.file_hash, r.copies) for r in P.fingerprint_files(spark, tables_dir).collect()}
    assert got == {i: (h, list(hashes.values()).count(h)) for i, h in hashes.items()}


def _export_number(text, is_count):
    s = (text or "").strip()
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s):
        return Decimal("0.00")
    d = Decimal(s)
    if is_count and d != d.to_integral_value():
        return Decimal("0.00")
    return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _export_date(text):
    if text is None:
        return None
    s = text.strip()
    for pat, order in [(r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"), (r"(\d{1,2})/(\d{1,2})/(\d{4})", "mdy"),
                       (r"([A-Za-z]{3})-(\d{1,2})-(\d{2})", "Mdyy"), (r"([A-Za-z]{3}) (\d{1,2}), (\d{4})", "Mdy")]:
        m = re.match(pat, s)
        if not m:
            continue
        a, b, c = m.groups()
        try:
            if order == "ymd":
                return dt.date(int(a), int(b), int(c))
            if order == "mdy":
                return dt.date(int(c), int(a), int(b))
            mon = MONTHS.index(a.lower()) + 1 if a.lower() in MONTHS else None
            if mon is None:
                return None
            year = 2000 + int(c) if order == "Mdyy" else int(c)
            return dt.date(year, mon, int(b))
        except ValueError:
            return None
    return None


PRICE_H = {h.lower() for h in [
    "Current price", "Start price", "Price", "Auction Buy It Now price", "Buy It Now Price", "Sold Price", "Sold For",
    "Total price", "Price (total)", "Shipping And Handling", "Shipping charged to buyer",
    "Postage and packaging - paid by buyer", "Shipping paid by buyer"]}
COUNT_H = {h.lower() for h in ["Watchers", "Bids", "Views", "View Count", "Available quantity", "Quantity",
                               "Quantity Available", "Quantity Listed"]}
DATE_H = {h.lower() for h in ["Start date", "Start time", "Creation Date", "Sale Date", "Paid On", "Order Date",
                              "End Date", "End time", "list_date", "sold_date"]}


def _cells(files):
    for f in files:
        header, rows = parse(f["content"])
        for i, r in enumerate(rows, 1):
            for j, h in enumerate(header, 1):
                v = r[j - 1] if j <= len(r) else None
                yield f["file_id"], i, h, (v if v != "" else None)


def test_cell_cleaning_and_quarantine(spark, case):
    tables_dir, files = case
    nums, dates, bad = set(), set(), set()
    for fid, i, h, v in _cells(files):
        key = h.strip().lower()
        filled = v is not None and v.strip() != ""
        if key in PRICE_H or key in COUNT_H:
            n = _export_number(v, key in COUNT_H)
            nums.add((fid, i, h.strip(), n))
            s = (v or "").strip()
            readable = bool(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s)) and (
                key not in COUNT_H or Decimal(s) == Decimal(s).to_integral_value())
            if filled and not readable:
                bad.add((fid, i, h.strip(), v))
        if key in DATE_H:
            d = _export_date(v)
            dates.add((fid, i, h.strip(), d))
            if filled and d is None:
                bad.add((fid, i, h.strip(), v))
    assert {tuple(r) for r in P.coerce_export_numbers(spark, tables_dir).collect()} == nums
    assert {tuple(r) for r in P.coerce_export_dates(spark, tables_dir).collect()} == dates
    assert {tuple(r) for r in P.quarantine_export_rows(spark, tables_dir).collect()} == bad


def _pick(header, row, aliases):
    keys = {h.strip().lower(): j for j, h in enumerate(header)}
    for a in aliases:
        if a.lower() in keys:
            j = keys[a.lower()]
            v = row[j] if j < len(row) else None
            return True, (v if v != "" else None)
    return False, None


STATUS_MAP = {"active": "listed", "listed": "listed", "live": "listed", "unsold": "archived", "ended": "archived",
              "completed": "archived", "sold": "sold", "return": "returned", "returned": "returned", "draft": "draft"}


def test_infer_status(spark, case):
    tables_dir, files = case
    want = set()
    for f in files:
        header, rows = parse(f["content"])
        kind = kind_of(header)
        if kind == "template":
            continue
        for i, r in enumerate(rows, 1):
            if kind == "active":
                s = "listed"
            else:
                has, v = _pick(header, r, STATUS)
                if has:
                    s = None if v is None else STATUS_MAP.get(v.strip().lower(), v.strip().lower())
                else:
                    hp, p = _pick(header, r, ["Sold Price", "Sold For", "Total price", "Price (total)"])
                    _, d = _pick(header, r, ["Sale Date", "Paid On", "Order Date", "End Date", "End time"])
                    sold = (hp and _export_number(p, False) > 0) or _export_date(d) is not None
                    s = "sold" if sold else "listed"
            want.add((f["file_id"], i, s))
    assert {tuple(r) for r in P.infer_status(spark, tables_dir).collect()} == want


def _brute_import(tables_dir, files, force=False):
    ledger = set(duck(tables_dir, "SELECT file_hash FROM imports")["file_hash"])
    stored = {
        (a, b) for a, b in duck(tables_dir, "SELECT ebay_item_id, sku FROM listings").astype(object).itertuples(index=False)
        if a is not None and a == a and b is not None and b == b
    }
    seen, out, inserted_pairs = set(), {}, []
    for f in sorted(files, key=lambda f: (f["landed_at"], f["file_id"])):
        h = hashlib.md5(f["content"].encode("utf-8")).hexdigest()
        skip = (h in ledger or h in seen) and not (force and h not in seen)
        seen.add(h)
        if skip:
            out[f["file_id"]] = (f["file_id"], h, True, 0, 0)
            continue
        header, rows = parse(f["content"])
        template = kind_of(header) == "template"
        n_ins = 0
        for i, r in enumerate(rows, 1):
            _, item = _pick(header, r, ["ebay_item_id"] if template else ["Item number", "Item ID", "ItemID"])
            _, sku = _pick(header, r, ["sku"] if template else ["Custom label (SKU)", "Custom label", "SKU"])
            sku = "" if sku is None else sku
            if item is None or (item, sku) not in stored:
                n_ins += 1
                inserted_pairs.append((f["file_id"], i, item, sku))
                if item is not None:
                    stored.add((item, sku))
        out[f["file_id"]] = (f["file_id"], h, False, len(rows), n_ins)
    return out, inserted_pairs


def test_import_exports_and_insert_ignore(spark, case):
    tables_dir, files = case
    want, pairs = _brute_import(tables_dir, files)
    got = {r.file_id: tuple(r) for r in P.import_exports(spark, tables_dir).collect()}
    assert got == want
    ins = P.insert_ignore_listings(spark, tables_dir).collect()
    assert sorted((r.source_file_id, r.source_row_no, r.ebay_item_id, r.sku) for r in ins) == sorted(pairs)
    max_id = int(duck(tables_dir, "SELECT max(id) AS m FROM listings")["m"][0])
    order = {(f["file_id"]): (f["landed_at"], f["file_id"]) for f in files}
    by_order = sorted(ins, key=lambda r: (order[r.source_file_id], r.source_row_no))
    assert [r.id for r in by_order] == list(range(max_id + 1, max_id + 1 + len(ins)))
    counts = {r.file_id: (r.rows_parsed, r.rows_inserted, r.listings_after) for r in P.import_counts(spark, tables_dir).collect()}
    n_listings = int(duck(tables_dir, "SELECT count(*) AS n FROM listings")["n"][0])
    parsed_all = {f["file_id"]: len(parse(f["content"])[1]) for f in files}
    for fid, (parsed, inserted, after) in counts.items():
        if fid is None:
            assert parsed == sum(parsed_all.values()) and inserted == len(pairs)
        else:
            assert parsed == parsed_all[fid] and inserted == want[fid][4]
        assert after == n_listings + len(pairs)


def test_skip_and_record_imports(spark, case):
    tables_dir, files = case
    want, _ = _brute_import(tables_dir, files)
    chosen = {r.file_id for r in P.skip_imported_files(spark, tables_dir).collect()}
    assert chosen == {fid for fid, v in want.items() if not v[2]}
    ledger = P.record_imports(spark, tables_dir).collect()
    hashes = [r.file_hash for r in ledger]
    assert len(hashes) == len(set(hashes))
    old = set(duck(tables_dir, "SELECT file_hash FROM imports")["file_hash"])
    assert {r.file_hash for r in ledger if not r.new} == old
    assert {r.file_hash for r in ledger if r.new} == {
        hashlib.md5(f["content"].encode("utf-8")).hexdigest() for f in files} - old


def test_template_rows_and_normalize_export_shapes(spark, case):
    tables_dir, files = case
    tmpl = P.import_template_exports(spark, tables_dir)
    n_tmpl = sum(len(parse(f["content"])[1]) for f in files if kind_of(parse(f["content"])[0]) == "template")
    assert tmpl.count() == n_tmpl
    assert tmpl.where("sku IS NULL").count() == 0
    norm = P.normalize_export(spark, tables_dir)
    n_norm = sum(len(parse(f["content"])[1]) for f in files if kind_of(parse(f["content"])[0]) != "template")
    assert norm.count() == n_norm
    assert len(norm.columns) == 29


def test_every_typed_value_of_hand_made_files(spark, tmp_path):
    contents = [
        'Item number,Title,Custom label (SKU),Available quantity,Current price,Start date,Watchers\n'
        '1,"12"" lamp, red",A-1,4,12.505,Oct-02-25 23:10:11 PDT,3.5\n'
        ',,,"1,003",$7,soon,6\n',
        'ITEM ID ,Item title,Custom label,Sold For,Sale Date,Buyer Username,Order ID,Shipping And Handling\n'
        '22,Book,,9.99,10/2/2025,ann,o-1,3.00\n',
        'sku,title,status,list_price,views,sold_date,last_updated,Category\n'
        ',Mug,Active,$5,3.5,2025-10-02,2025-10-02 01:02:03,toys\n'
        'm2,Mug,sold,5.25,7,soon,2025-10-02,toys\n',
    ]
    rows = [(i, f"{i}.csv", dt.datetime(2025, 1, i), c) for i, c in enumerate(contents, 1)]
    names = "file_id long, file_name string, landed_at timestamp, content string"
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_path}/export_files.parquet")

    def filled(job):
        found = job(spark, str(tmp_path)).orderBy("file_id", "row_no").collect()
        return [{k: v for k, v in r.asDict().items() if v is not None and k not in ("file_id", "row_no", "kind")} for r in found]

    active, _, sale, *_ = filled(P.map_export_columns)
    assert active == {"ebay_item_id": "1", "sku": "A-1", "title": '12" lamp, red', "quantity": "4", "list_price": "12.505",
                      "list_date": "Oct-02-25 23:10:11 PDT", "watchers": "3.5"}
    assert sale == {"ebay_item_id": "22", "sold_price": "9.99", "sold_date": "10/2/2025", "buyer_username": "ann", "order_id": "o-1",
                    "shipping_cost_buyer": "3.00"}

    zero, day = Decimal("0.00"), dt.date(2025, 10, 2)
    costs = {"shipping_cost_seller": zero, "ebay_fees": zero, "tax_collected": zero, "cost_of_goods": zero, "relist_count": 0}
    assert filled(P.normalize_export) == [
        {"sku": "A-1", "title": '12" lamp, red', "status": "listed", "ebay_item_id": "1", "quantity": 4, "list_price": Decimal("12.51"),
         "list_date": day, "watchers": 0, **costs},
        {"sku": "", "status": "listed", "quantity": 0, "list_price": zero, "watchers": 6, **costs},
        {"sku": "", "status": "sold", "ebay_item_id": "22", "sold_price": Decimal("9.99"), "sold_date": day, "buyer_username": "ann",
         "order_id": "o-1", "shipping_cost_buyer": Decimal("3.00"), **costs},
    ]
    assert filled(P.import_template_exports) == [
        {"sku": "", "title": "Mug", "status": "Active", "sold_date": day, "last_updated": dt.datetime(2025, 10, 2, 1, 2, 3)},
        {"sku": "m2", "title": "Mug", "status": "sold", "list_price": Decimal("5.25"), "views": 7},
    ]
