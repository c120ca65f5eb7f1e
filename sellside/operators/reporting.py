"""Dashboard reports over the stored listing table.

All reports are scans with pushed-down projections followed by at most one
aggregation, so a report costs one pass over the needed columns plus a
partial (map-side) aggregate; none of them joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellside.functions.dates import utc_midnight
from sellside.functions.money import money_sum, net_profit, zero_if_null
from sellside.functions.status import normalize_status

SYNC_VIEW_COLUMNS = ["id", "sku", "title", "status", "list_price", "sold_price", "ebay_item_id"]


def with_net_profit(listings: DataFrame) -> DataFrame:
    return listings.withColumn("net_profit", net_profit())


def listing_filter(statuses: Sequence[str] = (), category_pattern: str = "", sku_pattern: str = "") -> Column:
    """Predicate of the dashboard filter; an empty argument switches its test off.

    Patterns are Java regular expressions searched anywhere in the value, case
    insensitive with Unicode case folding; NULL text counts as ''.
    """
    cond = F.lit(True)
    if statuses:
        cond = cond & F.col("status").isin(list(statuses)) & F.col("status").isNotNull()
    if category_pattern:
        cond = cond & F.coalesce(F.col("category"), F.lit("")).rlike("(?iu)" + category_pattern)
    if sku_pattern:
        cond = cond & F.coalesce(F.col("sku"), F.lit("")).rlike("(?iu)" + sku_pattern)
    return cond


def filter_listings(listings: DataFrame, statuses=(), category_pattern="", sku_pattern="") -> DataFrame:
    return listings.where(listing_filter(statuses, category_pattern, sku_pattern))


def listing_kpis(listings: DataFrame, statuses=(), category_pattern="", sku_pattern="") -> DataFrame:
    """Listed count, sold count, gross sales and net profit of sold rows (one row)."""
    rows = filter_listings(listings, statuses, category_pattern, sku_pattern)
    is_sold = F.col("status") == "sold"
    return rows.agg(
        F.count_if(F.col("status") == "listed").cast("long").alias("listed"),
        F.count_if(is_sold).cast("long").alias("sold"),
        money_sum(F.when(is_sold, F.coalesce(F.col("sold_price"), F.lit(0)))).alias("gross_sales"),
        money_sum(F.when(is_sold, net_profit())).alias("net_profit"),
    )


def listings_for_sync(listings: DataFrame) -> DataFrame:
    """Seven listing columns plus updated_at, the first present change time.

    updated_at is last_updated, else the sale date, else the list date (dates at
    00:00 UTC); it is the first present value, not the latest.
    """
    updated_at = F.coalesce(
        F.col("last_updated"), utc_midnight(F.col("sold_date")), utc_midnight(F.col("list_date"))
    )
    return listings.select(*SYNC_VIEW_COLUMNS, updated_at.alias("updated_at"))


def freshness_audit(listings: DataFrame, cutoff: str) -> DataFrame:
    view = listings_for_sync(listings)
    ts = F.col("updated_at")
    return view.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count(ts).cast("long").alias("dated"),
        F.count_if(ts >= F.lit(cutoff).cast("timestamp")).cast("long").alias("recent"),
    )


def sample_dated_listings(listings: DataFrame, n: int = 5) -> DataFrame:
    view = listings_for_sync(listings)
    return view.where(F.col("updated_at").isNotNull()).orderBy("id").limit(n).select("id", "sku", "updated_at")


def stale_active_listings(listings: DataFrame, cutoff: str) -> DataFrame:
    view = listings_for_sync(listings)
    stale = F.col("updated_at").isNull() | (F.col("updated_at") < F.lit(cutoff).cast("timestamp"))
    return view.where((F.col("status") == "listed") & stale).select("id", "sku", "updated_at")


def lookup_listings(listings: DataFrame, ids: DataFrame) -> DataFrame:
    """Listings named in ``ids`` (column ``id``), labelled '[id] sku - title'.

    The id list is a DataFrame so it may be as large as the table: a left semi
    join keeps each existing listing once however often it is requested.
    """
    hits = listings.join(ids.select("id").where(F.col("id").isNotNull()), "id", "left_semi")
    label = F.concat(
        F.lit("["), F.col("id").cast("string"), F.lit("] "),
        F.coalesce(F.col("sku"), F.lit("")), F.lit(" - "), F.coalesce(F.col("title"), F.lit("")),
    )
    return hits.select("id", label.alias("label"))


def status_spellings(listings: DataFrame) -> DataFrame:
    """Each distinct raw status, its canonical form and how many rows carry it."""
    return (
        listings.groupBy(F.col("status").alias("raw_status"))
        .agg(F.count(F.lit(1)).cast("long").alias("listings"))
        .select("raw_status", normalize_status(F.col("raw_status")).alias("status"), "listings")
    )


def _sold(listings: DataFrame) -> DataFrame:
    return listings.where(F.col("status") == "sold")


def profit_by_category_month(listings: DataFrame) -> DataFrame:
    return (
        _sold(listings)
        .groupBy("category", F.trunc("sold_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("sold"),
            money_sum(F.coalesce(F.col("sold_price"), F.lit(0))).alias("gross_sales"),
            money_sum(net_profit()).alias("net_profit"),
        )
    )


def fee_share_by_month(listings: DataFrame) -> DataFrame:
    """Fees and seller-paid shipping per sale month, and their shares of gross sales (null without sales value)."""
    sums = _sold(listings).groupBy(F.trunc("sold_date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("sold"),
        money_sum(zero_if_null("sold_price")).alias("gross_sales"),
        money_sum(zero_if_null("ebay_fees")).alias("fees"),
        money_sum(zero_if_null("shipping_cost_seller")).alias("seller_shipping"),
    )

    def share(cost: Column) -> Column:
        return F.when(F.col("gross_sales") != 0, cost.cast("double") / F.col("gross_sales").cast("double"))

    fees, shipping = F.col("fees"), F.col("seller_shipping")
    return sums.select(
        "*", share(fees).alias("fee_share"), share(shipping).alias("shipping_share"), share(fees + shipping).alias("cost_share")
    )


def sell_through_by_category(listings: DataFrame) -> DataFrame:
    agg = listings.groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.count_if(F.col("status") == "listed").cast("long").alias("listed"),
        F.count_if(F.col("status") == "sold").cast("long").alias("sold"),
    )
    denom = F.col("listed") + F.col("sold")
    return agg.withColumn("sell_through", F.when(denom > 0, F.col("sold").cast("double") / denom))


def _sold_with_buyer(listings: DataFrame) -> DataFrame:
    return _sold(listings).where(F.col("buyer_username").isNotNull() & (F.col("buyer_username") != ""))


def buyer_purchase_counts(listings: DataFrame) -> DataFrame:
    return _sold_with_buyer(listings).groupBy("buyer_username").agg(
        F.count(F.lit(1)).cast("long").alias("purchases"),
        money_sum(F.coalesce(F.col("sold_price"), F.lit(0))).alias("spend"),
        F.min("sold_date").alias("first_sale"),
        F.max("sold_date").alias("last_sale"),
    )


def approx_distinct_buyers(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct buyers per category by HyperLogLog++ (fixed-size sketches).

    Sketches merge map-side, so a hot category never gathers its buyers in one
    task; the estimate is capped by the exact sale count.
    """
    agg = _sold_with_buyer(listings).groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("sold"),
        F.approx_count_distinct("buyer_username", rsd).cast("long").alias("buyers"),
    )
    return agg.withColumn("buyers", F.least("buyers", "sold"))


def approx_sold_price_quantiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile sale price per category from mergeable digests."""
    rows = _sold(listings).where(F.col("sold_price").isNotNull())
    agg = rows.groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("sold"),
        F.percentile_approx("sold_price", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "category", "sold",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
    )


def days_to_sell_by_category(listings: DataFrame) -> DataFrame:
    """How long sold listings took to sell, per category.

    Sold rows with both dates and a sale on or after the list date count; rows
    whose sale predates the listing are counted apart as ``inconsistent``.
    """
    sold = _sold(listings).where(F.col("list_date").isNotNull() & F.col("sold_date").isNotNull())
    days = F.datediff("sold_date", "list_date")
    ok = days >= 0
    return sold.groupBy("category").agg(
        F.count_if(ok).cast("long").alias("sold"),
        F.avg(F.when(ok, days)).alias("avg_days"),
        F.min(F.when(ok, days)).cast("long").alias("min_days"),
        F.max(F.when(ok, days)).cast("long").alias("max_days"),
        F.count_if(~ok).cast("long").alias("inconsistent"),
    )
