"""Periods of unchanged status and price against the table rebuilt at single moments."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from sellside.operators import history
from sellside.plans import changes


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_periods_give_the_state_at_any_moment(spark, request, which):
    folder = request.getfixturevalue(which)
    periods = changes.listing_history(spark, folder).cache()
    times = [r[0] for r in spark.read.parquet(f"{folder}/listing_changes.parquet").select("requested_at").distinct().collect()]
    picked = random.Random(5).sample(sorted(times), 3)
    for moment in [min(times) - timedelta(days=1), picked[0], picked[1], picked[2] + timedelta(microseconds=1), max(times)]:
        at = F.lit(moment)
        held = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
        found = periods.where(held).select("id", "status", "list_price")
        expected = changes.listing_state_as_of(spark, folder, moment).select("id", "status", "list_price")
        assert found.count() == expected.count()
        assert found.exceptAll(expected).isEmpty()


def test_periods_are_as_long_as_possible(spark, sf001):
    rows = changes.listing_history(spark, sf001).orderBy("id", F.asc_nulls_first("valid_from")).collect()
    for a, b in zip(rows, rows[1:]):
        if a.id == b.id:
            assert a.valid_to == b.valid_from
            assert (a.status, a.list_price) != (b.status, b.list_price)


def test_month_end_figures_without_requests(spark, odd):
    listings, log = [spark.read.parquet(f"{odd}/{name}.parquet") for name in ("listings", "listing_changes")]
    assert history.kpis_by_month_end(listings, log.limit(0), 10**6).isEmpty()
