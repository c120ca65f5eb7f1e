"""Money arithmetic on decimal columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellside.schema import MONEY


def zero_if_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0).cast(MONEY))


def net_profit() -> Column:
    """sold + buyer shipping - seller shipping - fees - cost of goods, NULL as 0.

    Computed for every status; tax collected is passed through to the state
    and is not part of the seller's profit.
    """
    value = (
        zero_if_null("sold_price")
        + zero_if_null("shipping_cost_buyer")
        - zero_if_null("shipping_cost_seller")
        - zero_if_null("ebay_fees")
        - zero_if_null("cost_of_goods")
    )
    return value.cast(MONEY)


def money_sum(c: Column) -> Column:
    """Exact decimal sum that is 0, not NULL, over no rows."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")
