"""Import jobs over landed export files: ``job(spark, tables_dir) -> DataFrame``.

The full import (:func:`import_exports`) writes a new listings table and an
extended ledger into a folder of its own, and then one line into the log
``runs`` beside it. The next import into the same place starts from the tables
of the last logged run, so no file is imported twice. A run that stopped is not
in the log, and what it left is never read.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellside import schema
from sellside.operators import imports as I
from sellside.operators.ordinal import with_ordinal
from sellside.session import job_folder
from sellside.sources import delimited as D
from sellside.sources import sinks
from sellside.sources.tables import load, read_if_present


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "export_files")


def scan_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data cell of every export file, headers kept as written."""
    return I.cells(_files(spark, tables_dir)).select("file_id", "row_no", "col_no", "header", "value")


def fingerprint_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MD5 of each export file's content and how many files share it."""
    prints = I.fingerprints(_files(spark, tables_dir))
    return I.with_copies(prints).select("file_id", "file_name", "file_hash", "copies")


def classify_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """template, active, with_status or other, per export file."""
    return I.classify(_files(spark, tables_dir))


def map_export_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 21 listing fields of every export record, resolved by header alias."""
    mapped = I.mapped_fields(I.records(_files(spark, tables_dir)))
    return mapped.drop("file_name", "landed_at")


def normalize_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed 27-column listing rows of every non-template export record."""
    return I.normalize_export(I.records(_files(spark, tables_dir))).drop("file_name", "landed_at")


def coerce_export_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and count cells as the importer reads them (unreadable -> 0)."""
    return I.number_cells(I.cells(_files(spark, tables_dir))).select("file_id", "row_no", "header", "number")


def coerce_export_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date cells as calendar dates; unparseable text gives NULL."""
    return I.date_cells(I.cells(_files(spark, tables_dir))).select("file_id", "row_no", "header", "parsed")


def infer_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imported status of every non-template export record."""
    recs = I.records(_files(spark, tables_dir)).where(F.col("kind") != "template")
    return recs.select("file_id", "row_no", I.infer_status_column().alias("status"))


def quarantine_export_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cells whose text the importer could not read; written to a side table."""
    path = out_dir or job_folder(spark, "quarantine_export_rows")
    return sinks.write_table(I.bad_cells(I.cells(_files(spark, tables_dir))), path)


def import_template_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Template export records typed as listing rows (exact-name headers only)."""
    return I.normalize_template(I.records(_files(spark, tables_dir))).drop("file_name", "landed_at")


def skip_imported_files(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    """Export files still to import: new content, one file per content."""
    prints = I.fingerprints(_files(spark, tables_dir))
    return I.choose_files(prints, load(spark, tables_dir, "imports"), force)


def _ledger_with_ids(prints: DataFrame, ledger: DataFrame, only_hashes: DataFrame | None = None) -> DataFrame:
    max_id = ledger.agg(F.max("id")).first()[0] or 0
    fresh = I.ledger_rows(prints, ledger, only_hashes)
    fresh = with_ordinal(fresh, [F.col("imported_at"), F.col("_file_id")], "id", start=max_id + 1)
    old = ledger.select("id", "file_hash", "file_name", "imported_at", F.lit(False).alias("new"))
    new = fresh.select("id", "file_hash", "file_name", "imported_at", F.lit(True).alias("new"))
    return old.unionByName(new)


def record_imports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ledger extended with every export hash not yet in it; written out."""
    prints = I.fingerprints(_files(spark, tables_dir))
    ledger = load(spark, tables_dir, "imports")
    path = out_dir or job_folder(spark, "record_imports")
    written = sinks.write_table(_ledger_with_ids(prints, ledger), path)
    return written.select("file_hash", "file_name", "imported_at", "new")


def _insertions(spark: SparkSession, tables_dir: str, force: bool):
    """(inserted rows, stored listings)."""
    listings = load(spark, tables_dir, "listings")
    _, _, inserted, _ = I.import_batch(_files(spark, tables_dir), load(spark, tables_dir, "imports"), listings, force)
    return inserted, listings


def insert_ignore_listings(spark: SparkSession, tables_dir: str, force: bool = False, out_dir: str | None = None) -> DataFrame:
    """Append new-pair records to listings and write the new 28-column table."""
    inserted, listings = _insertions(spark, tables_dir, force)
    path = out_dir or job_folder(spark, "insert_ignore_listings")
    added = sinks.write_table(inserted, f"{path}/inserted")
    new_table = listings.select(*schema.LISTING_COLUMNS).unionByName(added.select(*schema.LISTING_COLUMNS))
    sinks.write_table(new_table, f"{path}/listings")
    return added.select(
        F.col("file_id").alias("source_file_id"), F.col("row_no").alias("source_row_no"), "id", "ebay_item_id", "sku"
    )


def known_fingerprints(spark: SparkSession, files: DataFrame, path: str) -> DataFrame:
    """Fingerprints of ``files`` from the index at ``path``, to which files not yet in it are added.

    A landed file keeps its id and content, so later runs read no text of files they have seen.
    """
    known = read_if_present(lambda: spark.read.schema("file_id long").parquet(path))
    fresh = files if known is None else files.join(known, "file_id", "left_anti")
    index = sinks.write_table(I.fingerprints(fresh), path, mode="append")
    return index.join(files.select("file_id"), "file_id", "left_semi")


def _import_files(
    spark: SparkSession, tables_dir: str, files: DataFrame, path: str, force: bool = False, kinds: dict[int, str] | None = None
) -> DataFrame:
    """Import ``files`` into the tables below ``path``, or into the stored ones if nothing was imported there yet."""
    if read_if_present(lambda: spark.read.parquet(f"{path}/runs")) is None:
        listings, ledger = load(spark, tables_dir, "listings"), load(spark, tables_dir, "imports")
    else:
        listings, ledger = imported_tables(spark, path)
    run = f"run-{uuid.uuid4().hex}"
    prints = known_fingerprints(spark, files, f"{path}/fingerprints")
    prints, chosen, inserted, parsed = I.import_batch(files, ledger, listings, force, kinds, prints)
    added = sinks.write_table(inserted, f"{path}/{run}/inserted")
    new_table = listings.select(*schema.LISTING_COLUMNS).unionByName(added.select(*schema.LISTING_COLUMNS))
    sinks.write_table(new_table, f"{path}/{run}/listings")
    sinks.write_table(_ledger_with_ids(prints, ledger, only_hashes=chosen).drop("new"), f"{path}/{run}/imports")
    outcomes = sinks.write_table(I.file_outcomes(prints, chosen, parsed, added), f"{path}/{run}/outcomes")
    line = outcomes.agg(F.count_if(~F.col("skipped")).alias("files"), F.sum("rows_inserted").alias("rows_inserted"))
    line = line.select(F.lit(run).alias("run"), F.current_timestamp().alias("finished_at"), "files", "rows_inserted")
    sinks.write_table(line, f"{path}/runs", mode="append")
    return outcomes


def import_exports(
    spark: SparkSession, tables_dir: str, force: bool = False, out_dir: str | None = None, kinds: dict[int, str] | None = None
) -> DataFrame:
    """Import landed exports idempotently; per-file outcome counts.

    Writes ``listings`` (stored rows plus inserted rows with new ascending ids)
    and ``imports`` (the ledger plus one row per newly imported hash). With the
    ``out_dir`` of an earlier import, continues from the tables that it left.
    ``kinds`` states the kind of some files by id (see ``preview_kind_override``).
    """
    path = out_dir or job_folder(spark, "import_exports")
    return _import_files(spark, tables_dir, _files(spark, tables_dir), path, force, kinds)


def imported_tables(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Listings and ledger as the last finished import into ``out_dir`` left them."""
    last = spark.read.parquet(f"{out_dir}/runs").orderBy(F.desc("finished_at")).first()["run"]
    return spark.read.parquet(f"{out_dir}/{last}/listings"), spark.read.parquet(f"{out_dir}/{last}/imports")


def recurring_imports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One import per UTC calendar year in which files landed, each continuing from the one before.

    A run sees all files landed up to the end of its year. One row per run and file seen.
    """
    path = out_dir or job_folder(spark, "recurring_imports")
    files = _files(spark, tables_dir)
    years = sorted(r[0] for r in files.select(F.year("landed_at")).distinct().collect() if r[0] is not None)
    runs = [
        _import_files(spark, tables_dir, files.where(F.year("landed_at") <= year), path).select(
            F.lit(year).alias("run_year"), "file_id", "skipped", "rows_parsed", "rows_inserted"
        )
        for year in years
    ]
    empty = spark.createDataFrame([], "run_year int, file_id long, skipped boolean, rows_parsed long, rows_inserted long")
    return reduce(DataFrame.unionByName, runs, empty)


def import_counts(spark: SparkSession, tables_dir: str, force: bool = False, dry_run: bool = False) -> DataFrame:
    """Records parsed and inserted per export file, plus a total row (file_id NULL).

    ``dry_run`` reports parsed records only and leaves the insert columns 0.
    """
    files = _files(spark, tables_dir)
    parsed = files.select("file_id", D.data_record_count(F.col("content")).alias("rows_parsed"))
    listings = load(spark, tables_dir, "listings")
    total_before = listings.count()
    if dry_run:
        ins = files.select("file_id", F.lit(0).cast("long").alias("rows_inserted"))
    else:
        ins = I.insert_counts(files, load(spark, tables_dir, "imports"), listings, force)
    per_file = (
        files.select("file_id")
        .join(parsed, "file_id", "left")
        .join(ins, "file_id", "left")
        .select(
            "file_id",
            F.coalesce("rows_parsed", F.lit(0)).cast("long").alias("rows_parsed"),
            F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted"),
        )
        .checkpoint(eager=True)
    )
    total = per_file.agg(
        F.lit(None).cast("long").alias("file_id"),
        F.coalesce(F.sum("rows_parsed"), F.lit(0)).cast("long").alias("rows_parsed"),
        F.coalesce(F.sum("rows_inserted"), F.lit(0)).cast("long").alias("rows_inserted"),
    )
    inserted_total = total.first()["rows_inserted"]
    after = F.lit(total_before + inserted_total).cast("long").alias("listings_after")
    return per_file.unionByName(total).select("*", after)


def preview_kind_override(spark: SparkSession, tables_dir: str, kinds: dict[int, str] | None = None) -> DataFrame:
    """How imported statuses change if the caller states file kinds; by default active files are read as orders."""
    return I.kind_effects(_files(spark, tables_dir), kinds)


def record_exported_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Record sales from order files on the stored listings they belong to; writes the new listings table."""
    listings = load(spark, tables_dir, "listings")
    path = out_dir or job_folder(spark, "record_exported_sales")
    sales = sinks.write_table(I.exported_sales(_files(spark, tables_dir), listings), f"{path}/sales")
    sinks.write_table(I.with_sales(listings, sales), f"{path}/listings")
    return sales.select("id", "file_id", "row_no", "sold_price", "sold_date", "shipping_cost_buyer", "buyer_username", "order_id")


def refresh_exported_listings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring prices, quantities and counters of stored listings up to date from later active-listing exports.

    An import ignores these records, as their listings exist. Writes the new listings
    table and, beside it, one row per refreshed listing.
    """
    listings = load(spark, tables_dir, "listings")
    path = out_dir or job_folder(spark, "refresh_exported_listings")
    refreshes = sinks.write_table(I.exported_refreshes(_files(spark, tables_dir), listings), f"{path}/refreshes")
    sinks.write_table(I.with_refreshes(listings, refreshes), f"{path}/listings")
    return refreshes.drop("landed_at")
