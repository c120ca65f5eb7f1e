"""Report jobs against their SQL statements, plus hand-built edge cases."""

from __future__ import annotations

from decimal import Decimal

import math

import pytest

from conftest import assert_same_rows, duck, to_pandas
from sellside.plans import reporting as P
from sellside.operators import reporting as R

CASES = [
    (P.net_profit, P.NET_PROFIT_SQL, False),
    (P.listing_kpis, P.LISTING_KPIS_SQL, False),
    (P.filter_listings, P.FILTER_LISTINGS_SQL, False),
    (P.listings_newest_first, P.LISTINGS_NEWEST_FIRST_SQL, True),
    (P.listings_for_sync, P.LISTINGS_FOR_SYNC_SQL, False),
    (P.freshness_audit, P.FRESHNESS_AUDIT_SQL, False),
    (P.sample_dated_listings, P.SAMPLE_DATED_LISTINGS_SQL, True),
    (P.stale_active_listings, P.STALE_ACTIVE_LISTINGS_SQL, False),
    (P.lookup_listings, P.LOOKUP_LISTINGS_SQL, False),
    (P.normalize_status, P.NORMALIZE_STATUS_SQL, False),
    (P.profit_by_category_month, P.PROFIT_BY_CATEGORY_MONTH_SQL, False),
    (P.fee_share_by_month, P.FEE_SHARE_BY_MONTH_SQL, False),
    (P.sell_through_by_category, P.SELL_THROUGH_BY_CATEGORY_SQL, False),
    (P.buyer_purchase_counts, P.BUYER_PURCHASE_COUNTS_SQL, False),
    (P.days_to_sell_by_category, P.DAYS_TO_SELL_BY_CATEGORY_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(to_pandas(job(spark, tables_dir)), duck(tables_dir, sql), ordered=ordered)


LISTING_DDL = (
    "id long, sku string, title string, category string, status string, sold_price decimal(18,2), "
    "shipping_cost_buyer decimal(18,2), shipping_cost_seller decimal(18,2), ebay_fees decimal(18,2), "
    "cost_of_goods decimal(18,2), tax_collected decimal(18,2)"
)


def test_kpis_hand_case(spark):
    d = Decimal
    rows = [
        (1, "A", "t", "c", "sold", d(100), d(10), d(8), d(13), d(40), d(7)),
        (2, "B", "t", "c", "listed", None, None, None, None, d(5), None),
    ]
    out = R.listing_kpis(spark.createDataFrame(rows, LISTING_DDL)).collect()[0]
    assert (out.listed, out.sold, out.gross_sales, out.net_profit) == (1, 1, d("100.00"), d("49.00"))


def test_kpis_empty_input_gives_zeros(spark):
    out = R.listing_kpis(spark.createDataFrame([], LISTING_DDL)).collect()[0]
    assert (out.listed, out.sold, out.gross_sales, out.net_profit) == (0, 0, Decimal("0.00"), Decimal("0.00"))


def test_filter_patterns_case_insensitive_and_null_as_empty(spark):
    rows = [
        (1, "ÄBC-1", "t", "Toys", "listed", None, None, None, None, None, None),
        (2, None, "t", None, "listed", None, None, None, None, None, None),
        (3, "äbc-2", "t", "toys > cars", None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, LISTING_DDL)

    def ids(**kw):
        return sorted(r.id for r in R.filter_listings(df, **kw).collect())

    assert ids(sku_pattern="äbc") == [1, 3]
    assert ids(category_pattern="^toys") == [1, 3]
    assert ids(statuses=["listed"]) == [1, 2]
    assert ids(sku_pattern="^$") == [2]


def test_approx_reports_within_bounds(spark, sf001):
    exact = duck(
        sf001,
        "SELECT category, count(*) AS sold, count(DISTINCT buyer_username) AS d FROM listings "
        "WHERE status = 'sold' AND buyer_username IS NOT NULL AND buyer_username <> '' GROUP BY 1",
    )
    got = {r.category: r for r in P.approx_distinct_buyers(spark, sf001).collect()}
    assert len(got) == len(exact)
    for cat, sold, d in exact.astype(object).itertuples(index=False, name=None):
        cat = None if cat != cat else cat
        r = got[cat]
        assert r.sold == sold and r.buyers <= sold
        assert abs(r.buyers - d) <= max(1, 0.05 * d)

    prices = duck(
        sf001, "SELECT category, sold_price FROM listings WHERE status = 'sold' AND sold_price IS NOT NULL"
    )
    q = {r.category: r for r in P.approx_sold_price_quantiles(spark, sf001).collect()}
    for cat, grp in prices.astype(object).groupby("category", dropna=False):
        cat = None if cat != cat else cat
        vals = sorted(grp["sold_price"])
        n = len(vals)
        r = q[cat]
        assert r.sold == n and r.p50 <= r.p90
        for qq, got_v in ((0.5, r.p50), (0.9, r.p90)):
            want = math.ceil(qq * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got_v]
            assert ranks and min(abs(k - want) for k in ranks) <= tol


def test_export_csv_round_trip(spark, sf001):
    back = P.export_listings_csv(spark, sf001)
    direct = P.net_profit(spark, sf001)
    assert back.count() == direct.count()
    listings = spark.read.parquet(f"{sf001}/listings.parquet")
    diff = back.drop("net_profit").exceptAll(listings)
    assert diff.count() == 0
    assert back.join(direct, ["id", "net_profit"], "left_anti").count() == 0
    ids = [r.id for r in back.select("id").collect()]
    assert ids == sorted(ids, reverse=True)


def test_freshness_counts_are_nested(spark, odd):
    r = P.freshness_audit(spark, odd).collect()[0]
    assert r.total >= r.dated >= r.recent
