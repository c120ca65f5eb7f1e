"""Small text helpers shared by the cleaning functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind (Spark's trim removes only spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove surrounding white space (tabs, newlines and Unicode spaces too)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    """'' becomes NULL; every other value, spaces included, is kept."""
    return F.nullif(c, F.lit(""))


def present(c: Column) -> Column:
    """True when the text is neither NULL nor ''."""
    return c.isNotNull() & (c != F.lit(""))


def try_cast(c: Column, to: str) -> Column:
    """Cast that gives NULL instead of failing (ANSI mode stays on elsewhere)."""
    return c.try_cast(to)
