"""Dense 1-based ordinals in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by the order columns, each row
is tagged with its position inside its partition (the low bits of
``monotonically_increasing_id`` after the sort), the tagged rows are
checkpointed so the tags are fixed, and a per-partition running count (one row
per partition, a size bound of the partition count) gives every partition its
offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def with_ordinal(df: DataFrame, order: list[Column], name: str, start: int | Column = 1) -> DataFrame:
    """Add ``name``: start + (0-based rank of the row in ``order``), dense and unique.

    ``order`` must be a total order (end it with a unique column).
    """
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), 33)
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = tagged.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid")
    return out.withColumn(
        name, (start_col + F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).cast("long")
    ).drop("_mid", "_pid", "_off")
