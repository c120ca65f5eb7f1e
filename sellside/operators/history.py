"""The past of the listings: periods of unchanged status and list price, and the dashboard's figures by month.

One listing may hold a third of all changes, so its events are never ordered in
one task: windows run within a listing's hours, and each hour learns what came
before it, or comes after it, from one summary row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from sellside.functions.money import net_profit, zero_if_null
from sellside.operators import changes as C


def _in_hour() -> WindowSpec:
    return Window.partitionBy("id", "hour").orderBy("at")


def _over_hours() -> WindowSpec:
    return Window.partitionBy("id").orderBy("hour")


def _before_all() -> Column:
    return F.lit("0001-01-01").cast("timestamp")


def _set(condition: Column, value: Column) -> Column:
    """The value that the latest change with ``condition`` sets, wrapped so that a set null differs from no change."""
    return F.max_by(F.when(condition, F.struct(value.alias("value"))), F.when(condition, F.col("change_id")))


def state_events(listings: DataFrame, changes: DataFrame, max_id: int) -> DataFrame:
    """What each listing's status and list price became at each instant: id, at, status, list_price, gone.

    Stored rows come first, with a null instant. ``status`` and ``list_price`` are
    structs, null where nothing set them; ``gone`` marks a deletion.
    """
    sets_status = C.edits_field("status") | F.col("action").isin("sold", "relist")
    sets_price, deletes = C.edits_field("list_price"), F.col("action") == "delete"
    inputs = ["change_id", "listing_id", "action", "requested_at", "set_fields", "status", "list_price"]
    named = changes.where(F.col("listing_id").isNotNull() & (F.col("action") != "add") & (sets_status | sets_price | deletes))
    named = C.distinct_changes(named, inputs).withColumnRenamed("listing_id", "id")

    added = C.added_listings(changes, max_id).select("id", "change_id", "requested_at", "status", "list_price")
    born = added.select("id", C.order_key().alias("_born"))
    later = named.where(F.col("id") > max_id).join(born, "id").where(C.order_key() > F.col("_born")).drop("_born")
    own = named.where(F.col("id") <= max_id).join(listings.select("id"), "id", "left_semi").unionByName(later)

    status = F.when(F.col("action") == "sold", F.lit("sold")).when(F.col("action") == "relist", F.lit("listed")).otherwise(C.edited_value("status"))
    sets = own.select(
        "id", "requested_at", "change_id", deletes.alias("gone"), sets_status.alias("sets_status"), status.alias("status"),
        sets_price.alias("sets_price"), C.edited_value("list_price").alias("list_price"),
    )
    births = added.select("*", F.lit(False).alias("gone"), F.lit(True).alias("sets_status"), F.lit(True).alias("sets_price"))
    instants = sets.unionByName(births).groupBy("id", F.col("requested_at").alias("at")).agg(
        _set(F.col("sets_status"), F.col("status")).alias("status"),
        _set(F.col("sets_price"), F.col("list_price")).alias("list_price"),
        F.max("gone").alias("gone"),
    )
    stored = listings.select(
        "id", F.lit(None).cast("timestamp").alias("at"), F.struct(F.col("status").alias("value")).alias("status"),
        F.struct(F.col("list_price").alias("value")).alias("list_price"), F.lit(False).alias("gone"),
    )
    return stored.unionByName(instants)


def _carried(events: DataFrame) -> DataFrame:
    """Every instant with the state after it and the state before it; instants after a deletion are left out."""
    values = ["status", "list_price"]
    last = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.coalesce("at", _before_all()))).alias(c)
    hours = events.groupBy("id", "hour").agg(*map(last, values), F.max("gone").alias("gone"))
    earlier = _over_hours().rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select(
        "id", "hour", *[F.last(c, ignorenulls=True).over(earlier).alias(f"earlier_{c}") for c in values],
        F.coalesce(F.max("gone").over(earlier), F.lit(False)).alias("earlier_gone"),
    )
    joined = events.join(before, ["id", "hour"]).where(~F.col("earlier_gone"))
    now, previous = _in_hour().rowsBetween(Window.unboundedPreceding, 0), _in_hour().rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        "id", "hour", "at", "gone", F.coalesce(F.max("gone").over(previous), F.lit(False)).alias("was_gone"),
        *[F.coalesce(F.last(c, ignorenulls=True).over(now), F.col(f"earlier_{c}")).alias(c) for c in values],
        *[F.coalesce(F.last(c, ignorenulls=True).over(previous), F.col(f"earlier_{c}")).alias(f"old_{c}") for c in values],
    ).where(~F.col("was_gone"))


def periods(listings: DataFrame, changes: DataFrame, max_id: int) -> DataFrame:
    """id, valid_from (included), valid_to (excluded), status and list_price of each listing's longest unchanged periods."""
    events = state_events(listings, changes, max_id).withColumn("hour", F.coalesce(F.date_trunc("hour", "at"), _before_all()))
    differs = ~F.col("status").eqNullSafe(F.col("old_status")) | ~F.col("list_price").eqNullSafe(F.col("old_list_price"))
    turns = _carried(events).where(differs | F.col("gone"))
    hours = turns.groupBy("id", "hour").agg(F.min("at").alias("first"))
    following = hours.select("id", "hour", F.lead("first").over(_over_hours()).alias("next_hour"))
    ends = turns.join(following, ["id", "hour"]).withColumn("valid_to", F.coalesce(F.lead("at").over(_in_hour()), "next_hour"))
    return ends.where(~F.col("gone")).select(
        "id", F.col("at").alias("valid_from"), "valid_to", F.col("status.value").alias("status"), F.col("list_price.value").alias("list_price")
    )


FIGURES = {"listed": "long", "sold": "long", "gross_sales": "decimal(38,2)", "net_profit": "decimal(38,2)"}


def _figures(exists: Column) -> Column:
    """What one listing adds to each of the dashboard's four figures."""
    listed, sold = exists & (F.col("status") == "listed"), exists & (F.col("status") == "sold")
    parts = [(listed, F.lit(1)), (sold, F.lit(1)), (sold, zero_if_null("sold_price")), (sold, net_profit())]
    return F.struct(*[F.when(on, part).otherwise(0).cast("decimal(20,2)").alias(name) for name, (on, part) in zip(FIGURES, parts)])


def kpis_by_month_end(listings: DataFrame, changes: DataFrame, max_id: int) -> DataFrame:
    """The dashboard's four figures at the end of every month from the first request to the last.

    Listings count only where a month changed them: the figures of a month are those of
    the month before plus the differences that its requests made.
    """
    exists = F.lit(True)
    ends = C.month_end_rows(listings, changes, max_id, _figures(exists)).select("id", "month", "before", _figures(~F.col("deleted")).alias("after"))
    earlier = F.lag("after").over(Window.partitionBy("id").orderBy("month"))
    steps = ends.withColumn("before", F.coalesce(earlier, "before")).groupBy("month").agg(*[
        F.sum(F.col(f"after.{name}") - F.coalesce(F.col(f"before.{name}"), F.lit(0))).alias(name) for name in FIGURES
    ])
    # The figures before any request stand in front of the first month, without a month of their own.
    start = listings.select(_figures(exists).alias("at")).agg(*[F.sum(f"at.{name}").alias(name) for name in FIGURES])
    start = start.withColumn("month", F.lit(None).cast("date"))
    first, last = [F.to_date(F.date_trunc("month", f("requested_at"))) for f in (F.min, F.max)]
    months = changes.agg(first.alias("first"), last.alias("last")).select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    so_far = Window.orderBy(F.asc_nulls_first("month")).rowsBetween(Window.unboundedPreceding, 0)
    return months.join(steps, "month", "left").unionByName(start).select("month", *[
        F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast(kind).alias(name) for name, kind in FIGURES.items()
    ]).where("month IS NOT NULL")
