"""Report jobs over the stored listings: ``job(spark, tables_dir) -> DataFrame``.

The ``*_SQL`` constants state the same results in plain SQL over the stored
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellside import schema
from sellside.operators import reporting as R
from sellside.session import job_folder
from sellside.sources import sinks
from sellside.sources.tables import load

# Default cutoff of the freshness and staleness reports (UTC).
DEFAULT_CUTOFF = "2025-10-01 00:00:00"


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "listings")


def net_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-listing net profit, for every status."""
    return R.with_net_profit(_listings(spark, tables_dir)).select("id", "net_profit")


NET_PROFIT_SQL = """
SELECT id,
       CAST(coalesce(sold_price, 0) + coalesce(shipping_cost_buyer, 0) - coalesce(shipping_cost_seller, 0)
            - coalesce(ebay_fees, 0) - coalesce(cost_of_goods, 0) AS DECIMAL(18,2)) AS net_profit
FROM listings
"""


def listing_kpis(spark: SparkSession, tables_dir: str, statuses=(), category_pattern="", sku_pattern="") -> DataFrame:
    """The dashboard's four figures over the (optionally filtered) listings."""
    return R.listing_kpis(_listings(spark, tables_dir), statuses, category_pattern, sku_pattern)


LISTING_KPIS_SQL = """
SELECT CAST(count(*) FILTER (WHERE status = 'listed') AS BIGINT) AS listed,
       CAST(count(*) FILTER (WHERE status = 'sold') AS BIGINT) AS sold,
       CAST(coalesce(sum(coalesce(sold_price, 0)) FILTER (WHERE status = 'sold'), 0) AS DECIMAL(38,2)) AS gross_sales,
       CAST(coalesce(sum(coalesce(sold_price, 0) + coalesce(shipping_cost_buyer, 0) - coalesce(shipping_cost_seller, 0)
            - coalesce(ebay_fees, 0) - coalesce(cost_of_goods, 0)) FILTER (WHERE status = 'sold'), 0)
            AS DECIMAL(38,2)) AS net_profit
FROM listings
"""


def filter_listings(spark: SparkSession, tables_dir: str, statuses=(), category_pattern="", sku_pattern="") -> DataFrame:
    """Listings passing the dashboard filter (no filter by default)."""
    rows = R.filter_listings(_listings(spark, tables_dir), statuses, category_pattern, sku_pattern)
    return rows.select("id", "status", "category", "sku")


FILTER_LISTINGS_SQL = "SELECT id, status, category, sku FROM listings"


def listings_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All listings, newest id first, as the dashboard lists them."""
    return _listings(spark, tables_dir).select(*R.SYNC_VIEW_COLUMNS).orderBy(F.col("id").desc())


LISTINGS_NEWEST_FIRST_SQL = """
SELECT id, sku, title, status, list_price, sold_price, ebay_item_id FROM listings ORDER BY id DESC
"""


def listings_for_sync(spark: SparkSession, tables_dir: str, view_name: str = "listings_for_sync") -> DataFrame:
    """The sync view, registered as a temporary view for later jobs."""
    view = R.listings_for_sync(_listings(spark, tables_dir))
    view.createOrReplaceTempView(view_name)
    return view


_UPDATED_AT_SQL = "coalesce(last_updated, CAST(sold_date AS TIMESTAMPTZ), CAST(list_date AS TIMESTAMPTZ))"

LISTINGS_FOR_SYNC_SQL = f"""
SELECT id, sku, title, status, list_price, sold_price, ebay_item_id, {_UPDATED_AT_SQL} AS updated_at
FROM listings
"""


def freshness_audit(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Counts of all, dated and recently updated listings in one pass."""
    return R.freshness_audit(_listings(spark, tables_dir), cutoff)


FRESHNESS_AUDIT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count({_UPDATED_AT_SQL}) AS BIGINT) AS dated,
       CAST(count(*) FILTER (WHERE {_UPDATED_AT_SQL} >= TIMESTAMPTZ '{DEFAULT_CUTOFF}+00') AS BIGINT) AS recent
FROM listings
"""


def sample_dated_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five dated rows of the sync view, lowest ids first."""
    return R.sample_dated_listings(_listings(spark, tables_dir), 5)


SAMPLE_DATED_LISTINGS_SQL = f"""
SELECT id, sku, {_UPDATED_AT_SQL} AS updated_at FROM listings
WHERE {_UPDATED_AT_SQL} IS NOT NULL ORDER BY id LIMIT 5
"""


def stale_active_listings(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Listed rows with no change since the cutoff, or no change time at all."""
    return R.stale_active_listings(_listings(spark, tables_dir), cutoff)


STALE_ACTIVE_LISTINGS_SQL = f"""
SELECT id, sku, {_UPDATED_AT_SQL} AS updated_at FROM listings
WHERE status = 'listed'
  AND ({_UPDATED_AT_SQL} IS NULL OR {_UPDATED_AT_SQL} < TIMESTAMPTZ '{DEFAULT_CUTOFF}+00')
"""


def lookup_listings(spark: SparkSession, tables_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Picker labels for requested ids.

    Without an explicit id list, every listing id named in the change log is
    looked up (unknown ids included), which is what a change review screen asks.
    """
    if ids is None:
        ids = load(spark, tables_dir, "listing_changes").select(F.col("listing_id").alias("id"))
    return R.lookup_listings(_listings(spark, tables_dir), ids)


LOOKUP_LISTINGS_SQL = """
SELECT id, '[' || CAST(id AS VARCHAR) || '] ' || coalesce(sku, '') || ' - ' || coalesce(title, '') AS label
FROM listings WHERE id IN (SELECT listing_id FROM listing_changes WHERE listing_id IS NOT NULL)
"""


def normalize_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw status spelling with its canonical status and row count."""
    return R.status_spellings(_listings(spark, tables_dir))


NORMALIZE_STATUS_SQL = """
SELECT status AS raw_status,
       CASE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g'))
         WHEN 'active' THEN 'listed' WHEN 'listed' THEN 'listed' WHEN 'live' THEN 'listed'
         WHEN 'unsold' THEN 'archived' WHEN 'ended' THEN 'archived' WHEN 'completed' THEN 'archived'
         WHEN 'sold' THEN 'sold' WHEN 'return' THEN 'returned' WHEN 'returned' THEN 'returned'
         WHEN 'draft' THEN 'draft'
         ELSE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) END AS status,
       CAST(count(*) AS BIGINT) AS listings
FROM listings GROUP BY status
"""


def profit_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales count, gross sales and net profit per category and sale month."""
    return R.profit_by_category_month(_listings(spark, tables_dir))


_NET_SQL = (
    "coalesce(sold_price, 0) + coalesce(shipping_cost_buyer, 0) - coalesce(shipping_cost_seller, 0)"
    " - coalesce(ebay_fees, 0) - coalesce(cost_of_goods, 0)"
)

PROFIT_BY_CATEGORY_MONTH_SQL = f"""
SELECT category, CAST(date_trunc('month', sold_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS sold,
       CAST(sum(coalesce(sold_price, 0)) AS DECIMAL(38,2)) AS gross_sales,
       CAST(sum({_NET_SQL}) AS DECIMAL(38,2)) AS net_profit
FROM listings WHERE status = 'sold' GROUP BY 1, 2
"""


def fee_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketplace costs as a share of gross sales per sale month."""
    return R.fee_share_by_month(_listings(spark, tables_dir))


FEE_SHARE_BY_MONTH_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', sold_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS sold,
                  CAST(sum(coalesce(sold_price, 0)) AS DECIMAL(38,2)) AS gross_sales,
                  CAST(sum(coalesce(ebay_fees, 0)) AS DECIMAL(38,2)) AS fees,
                  CAST(sum(coalesce(shipping_cost_seller, 0)) AS DECIMAL(38,2)) AS seller_shipping
           FROM listings WHERE status = 'sold' GROUP BY 1)
SELECT *, CAST(fees AS DOUBLE) / nullif(CAST(gross_sales AS DOUBLE), 0) AS fee_share,
       CAST(seller_shipping AS DOUBLE) / nullif(CAST(gross_sales AS DOUBLE), 0) AS shipping_share,
       CAST(fees + seller_shipping AS DOUBLE) / nullif(CAST(gross_sales AS DOUBLE), 0) AS cost_share
FROM m
"""


def sell_through_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live versus sold listings per category and the share that sold."""
    return R.sell_through_by_category(_listings(spark, tables_dir))


SELL_THROUGH_BY_CATEGORY_SQL = """
SELECT category, CAST(count(*) AS BIGINT) AS listings,
       CAST(count(*) FILTER (WHERE status = 'listed') AS BIGINT) AS listed,
       CAST(count(*) FILTER (WHERE status = 'sold') AS BIGINT) AS sold,
       CASE WHEN count(*) FILTER (WHERE status IN ('listed', 'sold')) > 0
            THEN CAST(count(*) FILTER (WHERE status = 'sold') AS DOUBLE)
                 / count(*) FILTER (WHERE status IN ('listed', 'sold')) END AS sell_through
FROM listings GROUP BY category
"""


def buyer_purchase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, spend and first and last sale per buyer."""
    return R.buyer_purchase_counts(_listings(spark, tables_dir))


BUYER_PURCHASE_COUNTS_SQL = """
SELECT buyer_username, CAST(count(*) AS BIGINT) AS purchases,
       CAST(sum(coalesce(sold_price, 0)) AS DECIMAL(38,2)) AS spend,
       min(sold_date) AS first_sale, max(sold_date) AS last_sale
FROM listings WHERE status = 'sold' AND buyer_username IS NOT NULL AND buyer_username <> ''
GROUP BY buyer_username
"""


def approx_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyers per category of sold listings."""
    return R.approx_distinct_buyers(_listings(spark, tables_dir))


def approx_sold_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile sale price per category."""
    return R.approx_sold_price_quantiles(_listings(spark, tables_dir))


def days_to_sell_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from listing to sale per category, with inconsistent dates counted apart."""
    return R.days_to_sell_by_category(_listings(spark, tables_dir))


DAYS_TO_SELL_BY_CATEGORY_SQL = """
SELECT category,
       CAST(count(*) FILTER (WHERE sold_date >= list_date) AS BIGINT) AS sold,
       avg(sold_date - list_date) FILTER (WHERE sold_date >= list_date) AS avg_days,
       CAST(min(sold_date - list_date) FILTER (WHERE sold_date >= list_date) AS BIGINT) AS min_days,
       CAST(max(sold_date - list_date) FILTER (WHERE sold_date >= list_date) AS BIGINT) AS max_days,
       CAST(count(*) FILTER (WHERE sold_date < list_date) AS BIGINT) AS inconsistent
FROM listings WHERE status = 'sold' AND list_date IS NOT NULL AND sold_date IS NOT NULL
GROUP BY category
"""


def export_listings_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every listing with net profit, newest first, as headered CSV.

    The output is range-partitioned by id descending, so its part files read in
    name order are the rows in order; nothing funnels through a single task.
    Returns the rows read back from the written files.
    """
    path = out_dir or job_folder(spark, "export_listings_csv")
    rows = R.with_net_profit(_listings(spark, tables_dir)).select(*schema.LISTING_COLUMNS, "net_profit")
    sinks.write_csv(rows.orderBy(F.col("id").desc()), path)
    back_schema = rows.schema
    return sinks.read_csv(spark, path, back_schema).orderBy(F.col("id").desc())
