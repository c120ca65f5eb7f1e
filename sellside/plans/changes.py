"""Change-log jobs: apply add, edit, metrics, sale, relist and delete requests.

Each single-action job reads the stored listings and the change log and
returns the rows the action touches. ``apply_listing_changes`` replays the
whole log and writes the new 28-column table; it is a pure function of the
stored table and the log written to a fresh folder, so a restart after a stop
recomputes from the same inputs and never applies a change twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellside import schema
from sellside.operators import changes as C
from sellside.operators import history
from sellside.session import job_folder
from sellside.sources import sinks, store
from sellside.sources.tables import load

# Moment used by the as-of rebuild when the caller gives none (UTC).
DEFAULT_AS_OF = "2025-01-01 00:00:00"


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, tables_dir, "listings"), load(spark, tables_dir, "listing_changes")


def _max_id(listings: DataFrame) -> int:
    return listings.agg(F.max("id")).first()[0] or 0


ADD_COLUMNS = [
    "change_id", "id", "sku", "title", "category", "condition", "status", "list_price", "bin_price",
    "cost_of_goods", "notes", "ebay_item_id", "shipping_cost_seller", "ebay_fees", "tax_collected",
    "views", "watchers", "bids", "quantity", "relist_count", "last_updated",
]


def add_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New listings from add requests, ids after the largest stored id."""
    listings, changes = _inputs(spark, tables_dir)
    return C.added_listings(changes, _max_id(listings)).select(*ADD_COLUMNS)


ADD_LISTINGS_SQL = """
WITH adds AS (SELECT DISTINCT ON (change_id) * FROM listing_changes WHERE action = 'add'),
     m AS (SELECT coalesce(max(id), 0) AS m FROM listings)
SELECT change_id, CAST(m.m + row_number() OVER (ORDER BY requested_at, change_id) AS BIGINT) AS id,
       nullif(sku, '') AS sku, nullif(title, '') AS title, nullif(category, '') AS category,
       nullif(condition, '') AS condition, coalesce(nullif(status, ''), 'draft') AS status,
       CASE WHEN list_price <> 0 THEN list_price END AS list_price,
       CASE WHEN bin_price <> 0 THEN bin_price END AS bin_price,
       coalesce(cost_of_goods, 0) AS cost_of_goods, nullif(notes, '') AS notes,
       nullif(ebay_item_id, '') AS ebay_item_id,
       CAST(0 AS DECIMAL(18,2)) AS shipping_cost_seller, CAST(0 AS DECIMAL(18,2)) AS ebay_fees,
       CAST(0 AS DECIMAL(18,2)) AS tax_collected, 0::BIGINT AS views, 0::BIGINT AS watchers, 0::BIGINT AS bids,
       1::BIGINT AS quantity, 0::BIGINT AS relist_count, requested_at AS last_updated
FROM adds, m
"""


def edit_listings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Edited listings: each supplied column from its latest edit, NULLs included.

    Edits whose new complete (ebay_item_id, sku) pair another listing already
    holds are flagged in a side table rather than silently applied.
    """
    listings, changes = _inputs(spark, tables_dir)
    edits = C.distinct_changes(changes.where(F.col("action") == "edit"), C.EDIT_INPUTS)
    edited = C.apply_edits(listings, C.edit_effects(edits))
    path = out_dir or job_folder(spark, "edit_listings")
    written = sinks.write_table(edited, f"{path}/edited")
    sinks.write_table(C.edit_collisions(listings, written), f"{path}/collisions")
    return written


def _latest_edit_sql(c: str, value: str) -> str:
    return (
        f"max_by(struct_pack(v := {value}), (requested_at, change_id)) "
        f"FILTER (WHERE list_contains(set_fields, '{c}'))"
    )


_EDIT_VALUES = {
    "sku": "nullif(e.sku, '')", "title": "nullif(e.title, '')", "category": "nullif(e.category, '')",
    "condition": "nullif(e.condition, '')", "status": "nullif(e.status, '')",
    "list_price": "CASE WHEN e.list_price <> 0 THEN e.list_price END",
    "bin_price": "CASE WHEN e.bin_price <> 0 THEN e.bin_price END",
    "cost_of_goods": "e.cost_of_goods", "notes": "nullif(e.notes, '')", "ebay_item_id": "nullif(e.ebay_item_id, '')",
}

EDIT_LISTINGS_SQL = (
    "WITH e AS (SELECT DISTINCT ON (change_id) * FROM listing_changes WHERE action = 'edit'),\n"
    "x AS (SELECT e.listing_id AS id, "
    + ", ".join(f"{_latest_edit_sql(c, v)} AS x_{c}" for c, v in _EDIT_VALUES.items())
    + ", max(requested_at) AS last FROM e GROUP BY e.listing_id)\n"
    "SELECT l.id, "
    + ", ".join(f"CASE WHEN x_{c} IS NOT NULL THEN x_{c}.v ELSE l.{c} END AS {c}" for c in _EDIT_VALUES)
    + ", x.last AS last_updated FROM listings l JOIN x ON l.id = x.id"
)


def update_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters plus deltas; fees, seller shipping and cost set where non-zero."""
    listings, changes = _inputs(spark, tables_dir)
    metrics = C.distinct_changes(changes.where(F.col("action") == "metrics"), C.METRIC_INPUTS)
    return C.apply_metrics(listings, C.metric_effects(metrics))


UPDATE_METRICS_SQL = """
WITH m AS (SELECT DISTINCT ON (change_id) * FROM listing_changes WHERE action = 'metrics'),
x AS (SELECT listing_id AS id,
             sum(coalesce(views_delta, 0)) AS dv, sum(coalesce(watchers_delta, 0)) AS dw,
             sum(coalesce(bids_delta, 0)) AS db,
             max_by(ebay_fees, (requested_at, change_id)) FILTER (WHERE ebay_fees <> 0) AS fees,
             max_by(shipping_cost_seller, (requested_at, change_id)) FILTER (WHERE shipping_cost_seller <> 0) AS ship,
             max_by(cost_of_goods, (requested_at, change_id)) FILTER (WHERE cost_of_goods <> 0) AS cog,
             max(requested_at) AS last
      FROM m GROUP BY listing_id)
SELECT l.id, CAST(coalesce(l.views, 0) + x.dv AS BIGINT) AS views,
       CAST(coalesce(l.watchers, 0) + x.dw AS BIGINT) AS watchers, CAST(coalesce(l.bids, 0) + x.db AS BIGINT) AS bids,
       CAST(coalesce(x.fees, l.ebay_fees, 0) AS DECIMAL(18,2)) AS ebay_fees,
       CAST(coalesce(x.ship, l.shipping_cost_seller, 0) AS DECIMAL(18,2)) AS shipping_cost_seller,
       CAST(coalesce(x.cog, l.cost_of_goods, 0) AS DECIMAL(18,2)) AS cost_of_goods,
       x.last AS last_updated
FROM listings l JOIN x ON l.id = x.id
"""


def mark_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold listings with the latest sale's price, shipping, buyer, order and date."""
    listings, changes = _inputs(spark, tables_dir)
    sales = C.distinct_changes(changes.where(F.col("action") == "sold"), C.SALE_INPUTS)
    return C.apply_sales(listings, C.sale_effects(sales))


MARK_SOLD_SQL = """
WITH s AS (SELECT DISTINCT ON (change_id) * FROM listing_changes WHERE action = 'sold'),
x AS (SELECT listing_id AS id,
             max_by(struct_pack(sold_price, shipping_cost_buyer, buyer_username := nullif(buyer_username, ''),
                                order_id := nullif(order_id, ''), sold_date, t := requested_at),
                    (requested_at, change_id)) AS s
      FROM s GROUP BY listing_id)
SELECT l.id, 'sold' AS status, x.s.sold_price AS sold_price, x.s.shipping_cost_buyer AS shipping_cost_buyer,
       x.s.buyer_username AS buyer_username, x.s.order_id AS order_id, x.s.sold_date AS sold_date,
       l.quantity, x.s.t AS last_updated
FROM listings l JOIN x ON l.id = x.id
"""


def relist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relisted listings: listed again, relists counted, list date restarted."""
    listings, changes = _inputs(spark, tables_dir)
    relists = C.distinct_changes(changes.where(F.col("action") == "relist"), C.RELIST_INPUTS)
    return C.apply_relists(listings, C.relist_effects(relists))


RELIST_SQL = """
WITH r AS (SELECT DISTINCT ON (change_id) * FROM listing_changes WHERE action = 'relist'),
x AS (SELECT listing_id AS id, count(*) AS n, max(requested_at) AS last FROM r GROUP BY listing_id)
SELECT l.id, 'listed' AS status, CAST(coalesce(l.relist_count, 0) + x.n AS BIGINT) AS relist_count,
       CAST(x.last AS DATE) AS list_date, l.sold_price, l.sold_date, x.last AS last_updated
FROM listings l JOIN x ON l.id = x.id
"""


def delete_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings left after removing every listing a delete request names."""
    listings, changes = _inputs(spark, tables_dir)
    return C.delete_listings(listings, changes).select("id", "sku", "title", "status")


DELETE_LISTINGS_SQL = """
SELECT id, sku, title, status FROM listings
WHERE id NOT IN (SELECT listing_id FROM listing_changes WHERE action = 'delete' AND listing_id IS NOT NULL)
"""

REPLAY_COLUMNS = [
    "id", "sku", "status", "list_price", "sold_price", "sold_date", "views", "watchers", "bids",
    "ebay_fees", "relist_count", "last_updated",
]


def _replay_and_write(spark: SparkSession, listings: DataFrame, changes: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    path = out_dir or job_folder(spark, job)
    table = sinks.write_table(C.replay(listings, changes, _max_id(listings)), path)
    return table.select(*REPLAY_COLUMNS)


def apply_listing_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the whole change log in request order and write the new table."""
    listings, changes = _inputs(spark, tables_dir)
    return _replay_and_write(spark, listings, changes, "apply_listing_changes", out_dir)


_ALTERED = T.StructType([T.StructField(c, T.BooleanType()) for c in ("removed", "added")] + schema.LISTING_SCHEMA.fields)


def _altered_rows(listings: DataFrame, changes: DataFrame, stored: DataFrame, done: list[dt.date]) -> DataFrame:
    """Rows that each month of arrival not yet ``done`` alters, with run_month, removed and added.

    A listing's row is compared with its row after the month before that named it, and the
    first one with the ``stored`` row.
    """
    columns = [c for c in schema.LISTING_COLUMNS if c != "id"]
    rows = C.month_end_rows(listings, changes, _max_id(listings), moment="received_at").where(~F.col("month").isin(done))
    rows = rows.select("id", "month", F.when(~F.col("deleted"), F.struct(*columns)).alias("after"))
    months = Window.partitionBy("id").orderBy("month")
    earlier = rows.join(stored.select("id", F.struct(*columns).alias("stored")), "id", "left").withColumn(
        "before", F.when(F.row_number().over(months) == 1, F.col("stored")).otherwise(F.lag("after").over(months))
    )
    return earlier.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        F.col("month").alias("run_month"), F.col("after").isNull().alias("removed"), F.col("before").isNull().alias("added"), "id", "after.*"
    )


def incremental_listing_changes(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, part_ids: int = store.PART_IDS
) -> DataFrame:
    """Apply the change log month by month of arrival, writing only the rows that change.

    One row per month and listing that it altered. The table lies below ``out_dir``
    (``store.read`` gives its current rows); months finished there earlier are not applied again.
    The log is read once for all months, and each month then changes the stored table in turn.
    """
    path = out_dir or job_folder(spark, "incremental_listing_changes")
    listings, changes = _inputs(spark, tables_dir)
    if store.manifest(spark, f"{path}/listings") is None:
        store.create(listings.select(*schema.LISTING_COLUMNS), f"{path}/listings", part_ids)

    def finished() -> dict[dt.date, str]:
        labels = store.manifest(spark, f"{path}/listings").where("label IS NOT NULL").select("label").distinct()
        return {dt.date.fromisoformat(r.label.split("run_month=")[1][:10]): r.label for r in labels.collect()}

    done = finished()
    months = {r[0] for r in changes.select(F.to_date(F.date_trunc("month", "received_at"))).distinct().collect()}
    if months - set(done):
        stored = store.read(spark, f"{path}/listings", schema.LISTING_SCHEMA)
        folder = f"altered/attempt={uuid.uuid4().hex}"
        altered = _altered_rows(listings, changes, stored, list(done))
        altered.repartition("run_month", store.part(part_ids)).write.partitionBy("run_month").parquet(f"{path}/{folder}")
        of_month = spark.read.schema(altered.schema).parquet(f"{path}/{folder}")
        for month in sorted(months - set(done)):
            rows = of_month.where(F.col("run_month") == F.lit(month)).drop("run_month")
            store.change(rows, f"{path}/listings", schema.LISTING_SCHEMA, label=f"{folder}/run_month={month}")
        done = finished()
    kind = F.when(F.col("removed"), "removed").when(F.col("added"), "added").otherwise("changed").alias("change")
    columns = ["status", "list_price", "views", "last_updated"]
    if not done:
        return listings.limit(0).select(F.current_date().alias("run_month"), "id", F.lit("").alias("change"), *columns)
    # A stopped call may have prepared months that it did not finish; those folders have no label.
    folder = F.regexp_extract("_metadata.file_path", "(altered/[^/]+/[^/]+)/[^/]+$", 1)
    rows = spark.read.schema(_ALTERED).option("recursiveFileLookup", "true").parquet(*{f"{path}/{f.split('/run_month=')[0]}" for f in done.values()})
    month = F.regexp_extract(folder, "run_month=([^/]+)", 1).cast("date").alias("run_month")
    return rows.where(folder.isin(list(done.values()))).select(month, "id", kind, *columns)


def listing_state_as_of(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """The table as it stood at ``as_of``: only changes requested by then apply."""
    listings, changes = _inputs(spark, tables_dir)
    upto = changes.where(F.col("requested_at") <= F.lit(as_of).cast("timestamp"))
    return _replay_and_write(spark, listings, upto, "listing_state_as_of", out_dir)


def listing_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Periods of unchanged status and list price of every listing, deleted ones included; written out."""
    listings, changes = _inputs(spark, tables_dir)
    return sinks.write_table(history.periods(listings, changes, _max_id(listings)), out_dir or job_folder(spark, "listing_history"))


def kpis_by_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed and sold count, gross sales and net profit as they stood at the end of every month."""
    listings, changes = _inputs(spark, tables_dir)
    return history.kpis_by_month_end(listings, changes, _max_id(listings))


def top_changed_listings(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k listings with the most change requests (ties: lower id first)."""
    changes = load(spark, tables_dir, "listing_changes")
    counts = (
        C.distinct_changes(changes.where(F.col("listing_id").isNotNull()), ["change_id", "listing_id", "action"])
        .groupBy("listing_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("changes"),
            F.count_if(F.col("action") == "metrics").cast("long").alias("metrics"),
        )
    )
    top = counts.orderBy(F.col("changes").desc(), F.col("listing_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col("listing_id"))))
    return ranked.select("listing_id", "changes", "metrics", F.col("rank").cast("int"))


TOP_CHANGED_LISTINGS_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM listing_changes WHERE listing_id IS NOT NULL),
g AS (SELECT listing_id, CAST(count(*) AS BIGINT) AS changes,
             CAST(count(*) FILTER (WHERE action = 'metrics') AS BIGINT) AS metrics FROM c GROUP BY listing_id)
SELECT listing_id, changes, metrics, CAST(row_number() OVER (ORDER BY changes DESC, listing_id) AS INTEGER) AS rank
FROM g ORDER BY changes DESC, listing_id LIMIT 20
"""


def relist_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the share of relisted listings that later sold and the days each relist added."""
    return C.relist_effectiveness(*_inputs(spark, tables_dir))


RELIST_EFFECTIVENESS_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM listing_changes WHERE action IN ('relist', 'sold')),
o AS (SELECT listing_id AS id, action, CAST(requested_at AS DATE) AS day,
             row_number() OVER (PARTITION BY listing_id ORDER BY requested_at, change_id) AS n FROM c),
f AS (SELECT id, min(n) AS relisted FROM o WHERE action = 'relist' GROUP BY id),
s AS (SELECT o.id, min(o.n) AS sold FROM o JOIN f ON o.id = f.id WHERE action = 'sold' AND n > relisted GROUP BY o.id),
p AS (SELECT o.id, relisted, sold, count(*) FILTER (WHERE action = 'relist' AND n < sold) AS relists,
             min(day) FILTER (WHERE n = sold) - min(day) FILTER (WHERE n = relisted) AS days
      FROM o JOIN f ON o.id = f.id LEFT JOIN s ON o.id = s.id GROUP BY o.id, relisted, sold)
SELECT category, count(*) AS relisted, count(sold) AS later_sold, count(sold) / count(*) AS sold_share,
       CAST(sum(relists) AS BIGINT) AS relists, CAST(coalesce(sum(days), 0) AS BIGINT) AS days_added,
       coalesce(sum(days), 0) / nullif(sum(relists), 0) AS days_per_relist
FROM listings JOIN p ON listings.id = p.id GROUP BY category
"""
