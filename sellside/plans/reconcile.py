"""Reconciliation jobs: local items, inventory reports, keys, matching, outcomes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellside import schema
from sellside.operators import reconcile as X
from sellside.operators import reporting
from sellside.plans.runs import run_artifacts
from sellside.session import job_folder
from sellside.sources import sinks
from sellside.sources.tables import load, load_if_present

# Cutoff used by the since-filter jobs when the caller gives none.
DEFAULT_SINCE = "2025-10-01"


def _local(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.local_records(load(spark, tables_dir, "local_files"))


def _remote(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.remote_items(load(spark, tables_dir, "report_files"))


def _snapshot(spark: SparkSession, tables_dir: str, snapshot_date: str | None) -> DataFrame:
    return X.remote_items(X.snapshot(load(spark, tables_dir, "report_files"), snapshot_date))


# ---------------------------------------------------------------- local side


def scan_local_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every local CSV cell as text, with 1-based record ordinals."""
    return X.local_cells(load(spark, tables_dir, "local_files"))


def assign_local_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each local item's id: first usable item id, else sku, else its ordinal."""
    return _local(spark, tables_dir).select("file_id", "row_no", X.assigned_id(X.LOCAL_ID_COLUMNS).alias("id"))


def derive_sync_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each local item's sync key (ids assigned first)."""
    return X.with_ids_and_keys(_local(spark, tables_dir)).select("file_id", "row_no", "sync_key")


def resolve_item_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each local item's change time from the first parseable timestamp field."""
    return _local(spark, tables_dir).select("file_id", "row_no", X.changed_at().alias("changed_at"))


def filter_since(spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Local items changed at or after midnight UTC of ``since``."""
    cutoff = X.since_cutoff(since)
    items = _local(spark, tables_dir).select("file_id", "row_no", X.changed_at().alias("changed_at"))
    return items.where(F.col("changed_at").isNotNull() & (F.col("changed_at") >= cutoff))


_LOCAL_ITEM_SCHEMA = "file_id long, row_no long, id string, sku string, title string"
_WRITE_RESULT_SCHEMA = (
    "result_id long, run_id long, item_key string, call string, ok boolean, result string, error string, "
    "returned_at timestamp"
)


def _missing_source(spark: SparkSession, name: str, deletes: bool) -> DataFrame:
    if deletes:
        raise FileNotFoundError(
            f"the local source {name!r} has not landed; with deletes planned every remote item would look orphaned"
        )
    return spark.createDataFrame([], _LOCAL_ITEM_SCHEMA)


def load_local_items(spark: SparkSession, tables_dir: str, source: str | None = None, deletes: bool = False) -> DataFrame:
    """The local side of a reconciliation: the local item files, or the listings table.

    ``source`` is 'files', 'table', or None for the files when they have
    landed and the table otherwise. A source that has not landed gives no
    rows, or raises when deletes are planned.
    """
    files = load_if_present(spark, tables_dir, "local_files")
    if source is None:
        source = "files" if files is not None else "table"
    if source == "files":
        if files is None:
            return _missing_source(spark, "local_files", deletes)
        local = X.local_records(files)
        return local.select(
            "file_id", "row_no", X.assigned_id(X.LOCAL_ID_COLUMNS).alias("id"),
            F.col("sku"), F.col("title"),
        )
    if source == "table":
        listings = load_if_present(spark, tables_dir, "listings")
        if listings is None:
            return _missing_source(spark, "listings", deletes)
        return X.table_local_items(listings)
    raise ValueError("source must be 'files' or 'table'")


# ---------------------------------------------------------------- remote side


def scan_inventory_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report cell, each file read with its own delimiter."""
    return X.report_cells(load(spark, tables_dir, "report_files"))


def normalize_inventory_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed remote items of every report record."""
    return _remote(spark, tables_dir).drop("file_name", "snapshot_date")


def clean_report_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct report price and quantity texts with their lenient reading."""
    return X.report_number_texts(load(spark, tables_dir, "report_files"))


# ---------------------------------------------------------------- both sides


def last_item_per_key(spark: SparkSession, tables_dir: str, snapshot_date: str | None = None) -> DataFrame:
    """The last item read per sync key on each side."""
    local = X.with_ids_and_keys(_local(spark, tables_dir)).select("sync_key", "file_name", "file_id", "row_no")
    remote = _snapshot(spark, tables_dir, snapshot_date).select("sync_key", "file_name", "report_id", "row_no")
    lo = X.last_per_key(local, "file_id").select(F.lit("local").alias("side"), "sync_key",
                                                  F.col("_last.source_id").alias("source_id"), F.col("_last.row_no").alias("row_no"))
    re_ = X.last_per_key(remote, "report_id").select(F.lit("remote").alias("side"), "sync_key",
                                                     F.col("_last.source_id").alias("source_id"), F.col("_last.row_no").alias("row_no"))
    return lo.unionByName(re_)


def match_local_remote(spark: SparkSession, tables_dir: str, snapshot_date: str | None = None) -> DataFrame:
    """Every distinct local key with its remote record count."""
    remote = _snapshot(spark, tables_dir, snapshot_date)
    return X.match(load(spark, tables_dir, "listings"), remote)


def find_remote_orphans(spark: SparkSession, tables_dir: str, snapshot_date: str | None = None) -> DataFrame:
    """Remote keys no stored listing has: the delete candidates."""
    remote = _snapshot(spark, tables_dir, snapshot_date)
    return X.orphans(load(spark, tables_dir, "listings"), remote)


def diff_matched_fields(spark: SparkSession, tables_dir: str, snapshot_date: str | None = None) -> DataFrame:
    """Fields whose local and remote values disagree, for keys on both sides."""
    remote = _snapshot(spark, tables_dir, snapshot_date)
    return X.field_diffs(load(spark, tables_dir, "listings"), remote)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _record_run(spark: SparkSession, path: str, source: str, outcomes: DataFrame, started: dt.datetime) -> DataFrame:
    """Write the run document, log line, summary CSV and begin and end run records.

    The end record's notes say 'failed' when any outcome is an error.
    """
    summary = run_artifacts(outcomes, started, _now(), path).first()
    failed = summary["errors"] > 0
    items_seen = sum(summary[c] for c in ("added", "updated", "skipped", "deleted", "errors"))
    events = spark.createDataFrame(
        [("begin", started, source, 0, 0, None), ("end", summary["ended_at"], source, items_seen, 0, "failed" if failed else "ok")],
        "kind string, at timestamp, source string, items_seen long, offers_seen long, notes string",
    )
    sinks.write_table(events, f"{path}/run_events", mode="append")
    return summary


def reconcile_inventory(
    spark: SparkSession, tables_dir: str, snapshot_date: str | None = None, run_id: int | None = None,
    since: str | None = None, deletes: bool = False, out_dir: str | None = None,
) -> DataFrame:
    """One outcome per sync key of a reconciliation run.

    Local keys come from the stored listings (optionally only those updated
    since a date); remote keys from one inventory snapshot. Each key's planned
    action (add, update, or delete for remote orphans when deletes are on) is
    matched with the run's latest write result for that key. The run's
    document, log line, summary CSV and begin and end records are written.
    """
    started = _now()
    listings = load(spark, tables_dir, "listings")
    results = load_if_present(spark, tables_dir, "write_results")
    if results is None:
        results = spark.createDataFrame([], _WRITE_RESULT_SCHEMA)
    if run_id is None:
        run_id = results.agg(F.max("run_id")).first()[0]
    local_side = listings
    if since is not None:
        cutoff = X.since_cutoff(since)
        view = reporting.listings_for_sync(listings).where(F.col("updated_at") >= cutoff).select("id")
        local_side = listings.join(view, "id", "left_semi")
    remote = _snapshot(spark, tables_dir, snapshot_date)
    path = out_dir or job_folder(spark, "reconcile_inventory")
    outcomes = sinks.write_table(X.plan_outcomes(local_side, listings, remote, results, run_id, deletes), f"{path}/outcomes/{started:%Y%m%dT%H%M%S%f}")
    _record_run(spark, path, "sync", outcomes, started)
    return outcomes


def reconcile_dry_run(spark: SparkSession, tables_dir: str, since: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Dry run over the local item files: no remote data, every key skipped."""
    started = _now()
    items = X.with_ids_and_keys(_local(spark, tables_dir))
    if since is not None:
        cutoff = X.since_cutoff(since)
        items = items.withColumn("_t", X.changed_at()).where(F.col("_t").isNotNull() & (F.col("_t") >= cutoff))
    keyed = items.where(F.col("sync_key").isNotNull()).select(F.col("sync_key").alias("item_key")).distinct().select(
        "item_key", F.lit("skipped").alias("action"), F.lit("dry-run").alias("reason")
    )
    keyless = items.where(F.col("sync_key").isNull()).select(
        F.lit("(unknown)").alias("item_key"), F.lit("skipped").alias("action"), F.lit("no-id-key").alias("reason")
    )
    path = out_dir or job_folder(spark, "reconcile_dry_run")
    outcomes = sinks.write_table(keyed.unionByName(keyless), f"{path}/outcomes/{started:%Y%m%dT%H%M%S%f}")
    _record_run(spark, path, "sync --dry-run", outcomes.withColumn("error", F.lit(None).cast("string")), started)
    return outcomes


def remote_inventory_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that appeared, vanished or changed price or quantity, per inventory snapshot but the first."""
    return X.snapshot_changes(_remote(spark, tables_dir), load(spark, tables_dir, "report_files"))


def backfill_item_ids(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill missing item ids of listings from the latest inventory snapshot by SKU.

    Writes the new listings table and, beside it, one row per listing that could be filled.
    """
    listings = load(spark, tables_dir, "listings")
    path = out_dir or job_folder(spark, "backfill_item_ids")
    fills = sinks.write_table(X.item_id_fills(listings, _snapshot(spark, tables_dir, None)), f"{path}/fills")
    sinks.write_table(X.with_filled_ids(listings, fills), f"{path}/listings")
    return fills


def adopt_remote_items(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add items that only the latest inventory snapshot has to the listings, in place of deleting them remotely.

    Writes the new listings table and, beside it, one row per adopted item.
    """
    listings = load(spark, tables_dir, "listings")
    path = out_dir or job_folder(spark, "adopt_remote_items")
    items = sinks.write_table(X.unknown_items(listings, _snapshot(spark, tables_dir, None)), f"{path}/adopted")
    max_id = listings.agg(F.max("id")).first()[0] or 0
    new_table = listings.select(*schema.LISTING_COLUMNS).unionByName(X.adopted_listings(items, max_id))
    sinks.write_table(new_table, f"{path}/listings")
    return items
