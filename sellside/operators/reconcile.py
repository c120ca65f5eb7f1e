"""Reconciling local listings against a remote inventory snapshot.

Both sides are keyed by a sync key and reduced to one item per key with
grouped "last read wins" aggregates (partial aggregation keeps a popular key
cheap). Matching, orphan detection and outcome classification are equi-joins
on the sync key; adaptive execution splits a hot key's partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellside import schema
from sellside.functions import numbers
from sellside.functions.dates import iso_timestamp, utc_midnight
from sellside.functions.status import normalize_status
from sellside.functions.text import blank_to_null, present, strip, try_cast
from sellside.operators.imports import ZERO_DEFAULT_FIELDS
from sellside.operators.ordinal import with_ordinal
from sellside.operators.runs import outcome_action
from sellside.sources import delimited as D

# Local item columns read from local CSV files (exact header names).
LOCAL_ID_COLUMNS = ["id", "ebay_item_id", "item_id", "itemId"]
# Change-time fields of a local item, in the order they are tried.
TIMESTAMP_FIELDS = [
    "updated_at", "modified", "last_modified", "lastUpdate", "last_updated", "mtime", "modified_at",
    "date_modified", "changed_at", "created", "created_at", "listed_at",
]
LOCAL_COLUMNS = LOCAL_ID_COLUMNS + ["sku", "title", "status", "list_price"] + TIMESTAMP_FIELDS
# Sync key candidates of a local item, in priority order.
SYNC_KEY_FIELDS = ["ebay_item_id", "id", "sku", "itemId", "item_id"]

# Inventory report header aliases (compared stripped, without case), first present wins.
REPORT_ALIASES: dict[str, list[str]] = {
    "sku": ["SKU", "Custom label"],
    "ebay_item_id": ["Item ID", "ItemId", "item_id", "ebay_item_id"],
    "title": ["Title", "Item title"],
    "status": ["Status", "Listing Status", "Result"],
    "price": ["Price", "Current price", "BIN price", "Buy It Now price"],
    "sold": ["Sold quantity", "Quantity Sold", "Qty Sold"],
    "available": ["Available quantity", "Quantity Available", "Quantity"],
}


# ---------------------------------------------------------------- local item files


def local_records(local_files: DataFrame) -> DataFrame:
    """One row per local record: file_id, file_name, row_no and one text column
    per known header (NULL when the file lacks the header; '' for an empty field)."""
    per_file = {f"ix_{c}": (lambda h, c=c: D.exact_header_index(h, c)) for c in LOCAL_COLUMNS}
    recs = D.parse_records(local_files, ["file_id", "file_name"], ",", per_file, spread=True)
    cols = [D.field_at(F.col("fields"), F.col(f"ix_{c}")).alias(c) for c in LOCAL_COLUMNS]
    return recs.select("file_id", "file_name", "row_no", *cols)


def local_cells(local_files: DataFrame) -> DataFrame:
    recs = D.parse_records(local_files, ["file_id"], ",")
    return D.explode_cells(recs, ["file_id"]).select("file_id", "row_no", "header", "value")


def assigned_id(id_columns: list[str]) -> Column:
    """First usable item id; a chosen 'None' or no id falls to sku, then the row ordinal."""
    first = F.coalesce(*[F.when(present(F.col(c)), F.col(c)) for c in id_columns])
    sku_ok = present(F.col("sku")) & (F.col("sku") != "None")
    fallback = F.when(sku_ok, F.col("sku")).otherwise(F.col("row_no").cast("string"))
    return F.when(first.isNotNull() & (first != "None"), first).otherwise(fallback)


def sync_key() -> Column:
    """First of ebay_item_id, id, sku, itemId, item_id that is present and not ''."""
    return F.coalesce(*[F.when(present(F.col(c)), F.col(c)) for c in SYNC_KEY_FIELDS])


def with_ids_and_keys(local: DataFrame) -> DataFrame:
    with_id = local.withColumn("id", assigned_id(LOCAL_ID_COLUMNS))
    return with_id.withColumn("sync_key", sync_key())


def changed_at() -> Column:
    """First timestamp field whose stripped text parses (ISO 8601, UTC when no zone)."""
    return F.coalesce(*[iso_timestamp(F.col(c)) for c in TIMESTAMP_FIELDS])


def since_cutoff(since: str) -> Column:
    """Midnight UTC of a yyyy-MM-dd date; a malformed date raises at once."""
    try:
        day = dt.date.fromisoformat(since)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"since must be a yyyy-MM-dd date, got {since!r}") from exc
    if len(since) != 10:
        raise ValueError(f"since must be a yyyy-MM-dd date, got {since!r}")
    return utc_midnight(F.lit(day.isoformat()).cast("date"))


def table_local_items(listings: DataFrame) -> DataFrame:
    """Listings as local items: row_no is the 1-based rank by id; the id comes from ebay_item_id."""
    ranked = with_ordinal(listings.select("id", "ebay_item_id", "sku", "title"), [F.col("id")], "row_no")
    return ranked.select(
        F.lit(None).cast("long").alias("file_id"), "row_no",
        assigned_id(["ebay_item_id"]).alias("id"), "sku", "title",
    )


# ---------------------------------------------------------------- inventory reports


def report_records(report_files: DataFrame) -> DataFrame:
    """Report records parsed with each file's own delimiter (headers as written)."""
    per_file = {f"ix_{f}": (lambda h, a=a: D.header_index(h, a)) for f, a in REPORT_ALIASES.items()}
    return D.parse_records(report_files, ["report_id", "file_name", "snapshot_date"], None, per_file, spread=True)


def report_cells(report_files: DataFrame) -> DataFrame:
    recs = report_records(report_files)
    cells = D.explode_cells(recs, ["report_id"])
    return cells.select("report_id", "row_no", strip(F.col("header")).alias("header"),
                        blank_to_null(F.col("value")).alias("value"))


def _report_pick(field: str) -> Column:
    return blank_to_null(D.field_at(F.col("fields"), F.col(f"ix_{field}")))


def remote_items(report_files: DataFrame) -> DataFrame:
    """Typed remote items; records with all seven fields empty are dropped."""
    recs = report_records(report_files)
    raw = recs.select(
        "report_id", "file_name", "snapshot_date", "row_no", *[_report_pick(f).alias(f"_{f}") for f in REPORT_ALIASES]
    )
    kept = raw.where(F.coalesce(*[F.col(f"_{f}") for f in REPORT_ALIASES]).isNotNull())
    return kept.select(
        "report_id", "file_name", "snapshot_date", "row_no",
        F.coalesce(F.col("_ebay_item_id"), F.col("_sku")).alias("sync_key"),
        F.col("_ebay_item_id").alias("ebay_item_id"),
        F.col("_sku").alias("sku"),
        F.col("_title").alias("title"),
        F.col("_status").alias("status"),
        numbers.report_price(F.col("_price")).alias("list_price"),
        numbers.report_quantity(F.col("_sold")).alias("sold_quantity"),
        numbers.report_quantity(F.col("_available")).alias("available_quantity"),
    )


def report_number_texts(report_files: DataFrame) -> DataFrame:
    """Distinct price and quantity texts under any of their aliases, with their cleaned number."""
    kinds = {"price": "price", "sold": "quantity", "available": "quantity"}
    aliases = [(f"ix_{field}_{n}", kind, alias) for field, kind in kinds.items() for n, alias in enumerate(REPORT_ALIASES[field])]
    per_file = {name: (lambda h, a=alias: D.header_index(h, [a])) for name, _, alias in aliases}
    recs = D.parse_records(report_files, ["report_id"], None, per_file, spread=True)
    texts = [
        F.struct(blank_to_null(D.field_at(F.col("fields"), F.col(name))).alias("raw"), F.lit(kind).alias("kind"))
        for name, kind, _ in aliases
    ]
    vals = recs.select(F.explode(F.array(*texts)).alias("v"))
    vals = vals.select("v.raw", "v.kind").where(F.col("raw").isNotNull()).distinct()
    number = F.when(F.col("kind") == "price", numbers.report_price(F.col("raw"))).otherwise(
        try_cast(numbers.report_quantity(F.col("raw")), "decimal(18,2)")
    )
    return vals.select("raw", "kind", number.cast("decimal(18,2)").alias("number"))


def snapshot(report_files: DataFrame, snapshot_date: str | None) -> DataFrame:
    """The files of one snapshot (the latest one landed when no date is given), chosen before any is parsed."""
    if snapshot_date is None:
        latest = report_files.agg(F.max("snapshot_date").alias("d")).first()["d"]
        return report_files.where(F.col("snapshot_date") == F.lit(latest).cast("date"))
    return report_files.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))


def last_per_key(items: DataFrame, source_col: str) -> DataFrame:
    """The last item read per sync key, in (file_name, source id, row_no) order."""
    order = F.struct("file_name", source_col, "row_no")
    return items.where(F.col("sync_key").isNotNull()).groupBy("sync_key").agg(
        F.max_by(F.struct(F.col(source_col).alias("source_id"), "row_no", *[c for c in items.columns
                 if c not in ("sync_key", source_col, "row_no")]), order).alias("_last"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


def snapshot_changes(items: DataFrame, report_files: DataFrame) -> DataFrame:
    """Items that appeared, vanished or changed price or quantity from one snapshot to the next.

    Every item counts once as the new state of its own snapshot and once as the old
    state of the next one, so a single aggregation puts both states side by side.
    """
    days = report_files.select("snapshot_date").distinct()
    days = days.withColumn("next", F.lead("snapshot_date").over(Window.orderBy("snapshot_date")))
    first = F.min("snapshot_date").over(Window.partitionBy())
    days = days.withColumn("first", F.col("snapshot_date") == first)
    state = F.struct(F.col("list_price").alias("price"), F.col("available_quantity").alias("quantity"))
    last = items.where(F.col("sync_key").isNotNull()).groupBy("snapshot_date", "sync_key").agg(
        F.max_by(state, F.struct("file_name", "report_id", "row_no")).alias("state")
    )
    dated = last.join(F.broadcast(days), "snapshot_date")
    new = dated.where(~F.col("first")).select("snapshot_date", "sync_key", F.col("state").alias("new"))
    old = dated.where(F.col("next").isNotNull()).select(F.col("next").alias("snapshot_date"), "sync_key", F.col("state").alias("old"))
    both = new.unionByName(old, allowMissingColumns=True).groupBy("snapshot_date", "sync_key").agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    change = F.when(F.col("old").isNull(), "appeared").when(F.col("new").isNull(), "vanished").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "snapshot_date", "sync_key", change.alias("change"),
        F.col("old.price").alias("old_price"), F.col("new.price").alias("new_price"),
        F.col("old.quantity").alias("old_quantity"), F.col("new.quantity").alias("new_quantity"),
    )


# ---------------------------------------------------------------- missing item ids


def item_id_fills(listings: DataFrame, remote: DataFrame) -> DataFrame:
    """Listings without an item id whose SKU the remote inventory knows: id, sku, candidates, outcome, ebay_item_id.

    ``ambiguous`` SKUs have several remote item ids. ``taken`` ones would repeat an
    (item id, SKU) pair: another listing has it already, or a lower id is filled with it.
    """
    known = remote.where(present(F.col("ebay_item_id")) & present(F.col("sku"))).select("sku", "ebay_item_id").distinct()
    known = known.groupBy("sku").agg(F.count(F.lit(1)).alias("candidates"), F.min("ebay_item_id").alias("item"))
    unfilled = listings.where(~present(F.col("ebay_item_id")) & present(F.col("sku"))).select("id", "sku")
    first = unfilled.groupBy("sku").agg(F.min("id").alias("first"))
    held = listings.select("sku", F.col("ebay_item_id").alias("item"), F.lit(True).alias("held")).distinct()
    per_sku = known.join(first, "sku").join(held, ["sku", "item"], "left")
    outcome = (
        F.when(F.col("candidates") > 1, "ambiguous")
        .when(F.col("held") | (F.col("id") != F.col("first")), "taken")
        .otherwise("filled")
    )
    fills = unfilled.join(per_sku, "sku").withColumn("outcome", outcome)
    return fills.select("id", "sku", "candidates", "outcome", F.when(F.col("outcome") == "filled", F.col("item")).alias("ebay_item_id"))


def with_filled_ids(listings: DataFrame, fills: DataFrame) -> DataFrame:
    """The listings table with the filled item ids; all else is unchanged."""
    filled = fills.where("outcome = 'filled'").select("id", F.col("ebay_item_id").alias("_filled"))
    item = F.coalesce("_filled", "ebay_item_id").alias("ebay_item_id")
    return listings.join(filled, "id", "left").select(*[item if c == "ebay_item_id" else c for c in schema.LISTING_COLUMNS])


# ---------------------------------------------------------------- items that exist only remotely


def _identifiers(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per non-empty item id or SKU of each row, as ``identifier`` with its kind."""
    texts = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("text")) for c in ("ebay_item_id", "sku")])
    return rows.select(*keep, F.explode(texts).alias("identifier")).where(present(F.col("identifier.text")))


def unknown_items(listings: DataFrame, remote: DataFrame) -> DataFrame:
    """The last remote item of every sync key whose item id and SKU no stored listing has."""
    columns = ["ebay_item_id", "sku", "title", "status", "list_price", "available_quantity"]
    last = last_per_key(remote.select("sync_key", "file_name", "report_id", "row_no", *columns), "report_id")
    items = last.select("sync_key", *[f"_last.{c}" for c in columns])
    known = _identifiers(items, "sync_key").join(_identifiers(listings).distinct(), "identifier", "left_semi")
    return items.join(known.select("sync_key").distinct(), "sync_key", "left_anti").select(
        "sync_key", "ebay_item_id", F.coalesce("sku", F.lit("")).alias("sku"), "title", normalize_status(F.col("status")).alias("status"),
        "list_price", F.col("available_quantity").alias("quantity"),
    )


def adopted_listings(items: DataFrame, max_id: int) -> DataFrame:
    """``items`` as new listings with ids after ``max_id``; costs and relists start at 0, as in every import."""
    rows = with_ordinal(items, [F.col("sync_key")], "id", start=max_id + 1)
    values = {c: F.col(c) for c in ("id", *items.columns)} | {c: F.lit(0) for c in ZERO_DEFAULT_FIELDS}
    return rows.select(*[values.get(c, F.lit(None)).cast(t).alias(c) for c, t in schema.LISTING_TYPES.items()])


# ---------------------------------------------------------------- listings as the local side


def listing_key() -> Column:
    """Local key of a stored listing: its ebay_item_id if non-empty, else its id as text."""
    return F.coalesce(F.when(present(F.col("ebay_item_id")), F.col("ebay_item_id")), F.col("id").cast("string"))


def local_keys(listings: DataFrame) -> DataFrame:
    return listings.groupBy(listing_key().alias("sync_key")).agg(F.count(F.lit(1)).cast("long").alias("local_rows"))


def remote_keys(remote: DataFrame) -> DataFrame:
    return remote.where(F.col("sync_key").isNotNull()).groupBy("sync_key").agg(
        F.count(F.lit(1)).cast("long").alias("remote_rows")
    )


def match(listings: DataFrame, remote: DataFrame) -> DataFrame:
    rk = remote_keys(remote)
    return local_keys(listings).join(rk, "sync_key", "left").select(
        "sync_key", "local_rows", F.coalesce("remote_rows", F.lit(0)).cast("long").alias("remote_rows"),
        F.col("remote_rows").isNotNull().alias("matched"),
    )


def orphans(listings: DataFrame, remote: DataFrame) -> DataFrame:
    last = last_per_key(remote.select("sync_key", "file_name", "report_id", "row_no", "title"), "report_id")
    lk = listings.select(listing_key().alias("sync_key")).distinct()
    return last.join(lk, "sync_key", "left_anti").select("sync_key", F.col("rows").alias("remote_rows"),
                                                         F.col("_last.title").alias("title"))


def _text(c: Column) -> Column:
    return c.cast("string")


def field_diffs(listings: DataFrame, remote: DataFrame) -> DataFrame:
    """For keys on both sides, one row per disagreeing field (title, list_price, status)."""
    local = listings.groupBy(listing_key().alias("sync_key")).agg(
        F.max_by(F.struct("title", "list_price", "status"), F.col("id")).alias("_l")
    )
    rem = last_per_key(remote.select("sync_key", "file_name", "report_id", "row_no", "title", "list_price", "status"),
                       "report_id")
    both = local.join(rem, "sync_key")
    checks = [
        ("title", F.col("_l.title"), F.col("_last.title")),
        ("list_price", F.col("_l.list_price"), F.col("_last.list_price")),
        ("status", normalize_status(F.col("_l.status")), normalize_status(F.col("_last.status"))),
    ]
    diffs = F.array_compact(F.array(*[
        F.when(~lv.eqNullSafe(rv), F.struct(F.lit(name).alias("field"), _text(lv).alias("local_value"),
                                            _text(rv).alias("remote_value")))
        for name, lv, rv in checks
    ]))
    return both.select("sync_key", F.explode(diffs).alias("d")).select("sync_key", "d.field", "d.local_value", "d.remote_value")


# ---------------------------------------------------------------- outcomes


def latest_call(results: DataFrame, run_id: int, call: str) -> DataFrame:
    """The run's latest write result per item for one call kind."""
    r = results.where((F.col("run_id") == run_id) & (F.col("call") == call))
    return r.groupBy(F.col("item_key").alias("sync_key")).agg(
        F.max_by(F.struct("ok", "result", "error"), F.struct("returned_at", "result_id")).alias("_w")
    )


def plan_outcomes(local_side: DataFrame, all_listings: DataFrame, remote: DataFrame, results: DataFrame,
                  run_id: int | None, deletes: bool) -> DataFrame:
    """One outcome per distinct local key (add or update) and, with deletes, per orphan key."""
    rk = remote_keys(remote)
    lk = local_side.select(listing_key().alias("sync_key")).distinct()
    ups = lk.join(rk, "sync_key", "left").select(
        "sync_key", F.when(F.col("remote_rows").isNotNull(), F.lit("updated")).otherwise(F.lit("added")).alias("planned"),
        F.lit("upsert").alias("call"),
    )
    planned = ups
    if deletes:
        all_keys = all_listings.select(listing_key().alias("sync_key")).distinct()
        dels = rk.join(all_keys, "sync_key", "left_anti").select(
            "sync_key", F.lit("deleted").alias("planned"), F.lit("delete").alias("call")
        )
        planned = ups.unionByName(dels)
    if run_id is None:
        empty = results.where(F.lit(False))
        upsert_w = latest_call(empty, -1, "upsert")
        delete_w = latest_call(empty, -1, "delete")
    else:
        upsert_w = latest_call(results, run_id, "upsert")
        delete_w = latest_call(results, run_id, "delete")
    w = upsert_w.withColumn("call", F.lit("upsert")).unionByName(delete_w.withColumn("call", F.lit("delete")))
    joined = planned.join(w, ["sync_key", "call"], "left")
    ok, result = F.col("_w.ok"), F.col("_w.result")
    action = F.when(F.col("_w").isNull(), F.lit("skipped")).otherwise(
        outcome_action(ok, result, F.col("call"), planned=F.col("planned"))
    )
    failed = ok == F.lit(False)
    reason = (
        F.when(failed & (F.col("call") == "delete"), F.lit("delete_remote_item"))
        .when(failed, F.lit("upsert_remote_item"))
        .when(F.col("call") == "delete", F.lit("reconcile-delete"))
        .otherwise(F.lit("upsert"))
    )
    planned_word = F.when(F.col("planned") == "added", F.lit("add")).when(F.col("planned") == "updated", F.lit("update")).otherwise(F.lit("delete"))
    return joined.select(
        F.col("sync_key").alias("item_key"), planned_word.alias("planned"),
        F.coalesce(action, F.lit("skipped")).alias("action"), reason.alias("reason"),
        F.when(failed, F.col("_w.error")).alias("error"),
    )
