"""Jobs for deletion requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellside.operators import privacy as P
from sellside.session import job_folder
from sellside.sources import sinks
from sellside.sources.tables import load_many

# Without a list of names, buyers who bought nothing since this day are erased.
DEFAULT_LAST_SALE_BEFORE = "2025-01-01"


def erase_buyers(spark: SparkSession, tables_dir: str, buyers: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Erase names of buyers from listings, change log and landed export files.

    Writes the three tables without the names, and the import ledger, in which files
    imported before still count as imported although their content is another now.
    One row per record that held a name, with the number of its cells erased.
    """
    listings, changes, files, ledger = load_many(spark, tables_dir, "listings", "listing_changes", "export_files", "imports")
    if buyers is None:
        names = P.buyers_until(listings, DEFAULT_LAST_SALE_BEFORE)
    else:
        names = spark.createDataFrame([(b,) for b in buyers], "buyer_username string")
    path = out_dir or job_folder(spark, "erase_buyers")
    cells = sinks.write_table(P.cells_naming(files, names), f"{path}/cells")
    sinks.write_table(P.without_names(listings, names), f"{path}/listings.parquet")
    sinks.write_table(P.without_names(changes, names), f"{path}/listing_changes.parquet")
    erased = sinks.write_table(P.without_cells(files, cells), f"{path}/export_files.parquet")
    sinks.write_table(P.ledger_after(ledger, files, erased), f"{path}/imports.parquet")

    def found(source: str, ids: DataFrame) -> DataFrame:
        return ids.toDF("record_id").distinct().select(F.lit(source).alias("source"), "record_id", F.lit(1).cast("long").alias("cells"))

    in_files = cells.groupBy(F.col("file_id").alias("record_id")).agg(F.sum(F.size("positions")).alias("cells"))
    rows = found("listings", P.rows_naming(listings, names).select("id"))
    rows = rows.unionByName(found("listing_changes", P.rows_naming(changes, names).select("change_id")))
    return sinks.write_table(rows.unionByName(in_files.withColumn("source", F.lit("export_files"))), f"{path}/erased")
