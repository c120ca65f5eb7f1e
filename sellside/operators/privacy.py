"""Erasing the names of buyers from the stored tables, as a deletion request demands.

The names may be as many as the table's buyers, so they are joined, never collected,
and nothing here stores them: what is kept of a found cell is only its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellside.functions.text import present, strip
from sellside.operators import imports as I
from sellside.operators import reporting
from sellside.operators.changes import SHARES, with_each_share
from sellside.operators.ordinal import with_ordinal
from sellside.sources import delimited as D

# Headers of buyer names in landed files; case and surrounding spaces do not count.
BUYER_HEADERS = [*I.EXPORT_ALIASES["buyer_username"], "buyer_username"]


def buyers_until(listings: DataFrame, day: str) -> DataFrame:
    """Buyers whose last purchase was before ``day``, as ``buyer_username``."""
    counts = reporting.buyer_purchase_counts(listings)
    return counts.where(F.col("last_sale") < F.lit(day).cast("date")).select("buyer_username")


def rows_naming(rows: DataFrame, buyers: DataFrame) -> DataFrame:
    names = buyers.where(present(F.col("buyer_username")))
    return rows.join(names, "buyer_username", "left_semi")


def without_names(rows: DataFrame, buyers: DataFrame) -> DataFrame:
    """``rows`` with null for every buyer_username among ``buyers``.

    Most rows name nobody and one buyer may have many, so the former stay where they
    are read and the latter are joined in shares.
    """
    names = buyers.where(present(F.col("buyer_username"))).distinct().withColumn("_erased", F.lit(True))
    has_name = F.col("buyer_username").isNotNull()
    named = rows.where(has_name).withColumn("share", F.pmod(F.xxhash64(*rows.columns), F.lit(SHARES)))
    name = F.when(F.col("_erased").isNull(), F.col("buyer_username")).alias("buyer_username")
    joined = named.join(with_each_share(names), ["buyer_username", "share"], "left")
    return rows.where(~has_name).unionByName(joined.select(*[name if c == "buyer_username" else c for c in rows.columns]))


# ---------------------------------------------------------------- landed files


def _records(files: DataFrame) -> DataFrame:
    """Every record of files with buyer columns, the header as row_no 0: file_id, lead, columns, row_no, record, breaks."""
    is_buyer = lambda h: F.lower(strip(h)).isin([b.lower() for b in BUYER_HEADERS])
    header = I.header_of(F.col("content"))
    columns = F.array_compact(F.transform(header, lambda h, i: F.when(is_buyer(h), i)))
    parsed = D.spread_files(files, "file_id").select(
        "file_id", D.lead(F.col("content")).alias("lead"), columns.alias("columns"), D.written_records(F.col("content")).alias("records")
    )
    rows = parsed.where(F.size("columns") > 0).select("file_id", "lead", "columns", F.posexplode("records").alias("row_no", "_r"))
    return rows.select("file_id", "lead", "columns", "row_no", "_r.record", "_r.breaks")


def cells_naming(files: DataFrame, buyers: DataFrame) -> DataFrame:
    """Where landed files name one of ``buyers``: file_id, row_no and the field positions, from 0."""
    rows = _records(files).where("row_no > 0").withColumn("fields", D.split_fields(F.col("record"), ","))
    cell = F.transform("columns", lambda i: F.struct(i.alias("position"), F.try_element_at("fields", i + 1).alias("buyer_username")))
    cells = rows.select("file_id", "row_no", F.explode(cell).alias("_c")).select("file_id", "row_no", "_c.*")
    return rows_naming(cells, buyers).groupBy("file_id", "row_no").agg(F.collect_list("position").alias("positions"))


def without_cells(files: DataFrame, cells: DataFrame) -> DataFrame:
    """``files`` with the ``cells`` of :func:`cells_naming` emptied and every other character as it was."""
    touched = cells.select("file_id").distinct()
    rows = _records(files.join(touched, "file_id", "left_semi")).join(cells, ["file_id", "row_no"], "left")
    record = F.when(F.col("positions").isNull(), F.col("record")).otherwise(D.with_empty_fields(F.col("record"), F.col("positions")))
    before = F.when(F.col("row_no") == 0, F.col("lead")).otherwise("")
    # A landed file is one cell of the table, so its records fit in one task.
    pieces = F.array_sort(F.collect_list(F.struct("row_no", F.concat(before, record, "breaks").alias("text"))))
    texts = rows.groupBy("file_id").agg(F.array_join(pieces["text"], "").alias("content"))
    changed = files.drop("content").join(texts, "file_id").select(*files.columns)
    return files.join(touched, "file_id", "left_anti").select(*files.columns).unionByName(changed)


def ledger_after(ledger: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """The import ledger with the new fingerprints of files whose old content was imported.

    ``before`` and ``after`` are the landed files. Two files that differ only in erased
    names become one content, which counts as imported if either was.
    """
    old = I.fingerprints(before).select("file_id", "file_hash").join(ledger.drop("id"), "file_hash")
    new = I.fingerprints(after).select("file_id", F.col("file_hash").alias("new_hash"))
    moved = old.join(new, "file_id").groupBy(F.col("new_hash").alias("file_hash")).agg(F.min(F.struct("imported_at", "file_name")).alias("_i"))
    fresh = moved.join(ledger.select("file_hash"), "file_hash", "left_anti").select("file_hash", "_i.*")
    max_id = ledger.agg(F.max("id")).first()[0] or 0
    numbered = with_ordinal(fresh, [F.col("imported_at"), F.col("file_hash")], "id", start=max_id + 1)
    return ledger.unionByName(numbered.select(*ledger.columns))
