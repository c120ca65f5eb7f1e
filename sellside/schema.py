"""Column lists and types of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# The stored listing table, in its canonical column order.
LISTING_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("sku", T.StringType()),
    ("title", T.StringType()),
    ("category", T.StringType()),
    ("condition", T.StringType()),
    ("status", T.StringType()),
    ("list_date", T.DateType()),
    ("list_price", MONEY),
    ("bin_price", MONEY),
    ("sold_price", MONEY),
    ("sold_date", T.DateType()),
    ("buyer_username", T.StringType()),
    ("order_id", T.StringType()),
    ("shipping_cost_buyer", MONEY),
    ("shipping_cost_seller", MONEY),
    ("ebay_fees", MONEY),
    ("tax_collected", MONEY),
    ("cost_of_goods", MONEY),
    ("views", T.LongType()),
    ("watchers", T.LongType()),
    ("bids", T.LongType()),
    ("quantity", T.LongType()),
    ("relist_count", T.LongType()),
    ("item_url", T.StringType()),
    ("photo_urls", T.StringType()),
    ("notes", T.StringType()),
    ("last_updated", T.TimestampType()),
    ("ebay_item_id", T.StringType()),
]

LISTING_COLUMNS = [name for name, _ in LISTING_FIELDS]
LISTING_TYPES = dict(LISTING_FIELDS)
LISTING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LISTING_FIELDS])

MONEY_COLUMNS = [n for n, t in LISTING_FIELDS if t == MONEY]

OFFER_FIELDS: list[tuple[str, T.DataType]] = [
    ("offer_id", T.StringType()),
    ("sku", T.StringType()),
    ("listing_id", T.StringType()),
    ("marketplace_id", T.StringType()),
    ("format", T.StringType()),
    ("listing_status", T.StringType()),
    ("available_quantity", T.LongType()),
    ("sold_quantity", T.LongType()),
    ("price_value", MONEY),
    ("price_currency", T.StringType()),
    ("last_seen_at", T.TimestampType()),
]
OFFER_COLUMNS = [n for n, _ in OFFER_FIELDS]
OFFER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in OFFER_FIELDS])

# Canonical statuses a stored listing may carry.
CANONICAL_STATUSES = ["draft", "listed", "sold", "returned", "archived"]
