"""Number cleaning for export cells and inventory report cells.

Two rule sets exist on purpose. Export imports are strict: anything that is
not a plain decimal becomes 0. Inventory reports are lenient: symbols are
stripped first and whatever cannot be read becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellside.functions.text import strip, try_cast
from sellside.schema import MONEY

_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_SIGNED_INTEGER = r"^[+-]?[0-9]+$"
_LOOSE_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Wide enough to hold any money value before rounding to cents, so rounding
# happens once (half up) and never twice.
_WIDE = "decimal(38,18)"


def round_money(text: Column) -> Column:
    """Parse decimal text and round it half up to cents; NULL when it does not fit."""
    return try_cast(F.round(try_cast(text, _WIDE), 2), MONEY)


def export_price(raw: Column) -> Column:
    """Export price rule: a plain decimal rounded to cents, anything else 0."""
    s = strip(raw)
    parsed = F.when(s.rlike(_PLAIN_DECIMAL), round_money(s))
    return F.coalesce(parsed, F.lit(0).cast(MONEY))


def export_count(raw: Column) -> Column:
    """Export count rule: like a price, but a non-zero fraction also gives 0."""
    s = strip(raw)
    wide = F.when(s.rlike(_PLAIN_DECIMAL), try_cast(s, _WIDE))
    whole = wide.isNotNull() & (wide == F.floor(wide))
    return F.coalesce(F.when(whole, try_cast(wide, MONEY)), F.lit(0).cast(MONEY))


def export_count_long(raw: Column) -> Column:
    return export_count(raw).cast("long")


def export_number_is_readable(raw: Column, is_count: Column | bool) -> Column:
    """True when the export rules read the cell, False when they fall back to 0."""
    s = strip(raw)
    plain = s.rlike(_PLAIN_DECIMAL)
    wide = try_cast(s, _WIDE)
    whole = wide == F.floor(wide)
    is_count = F.lit(is_count) if isinstance(is_count, bool) else is_count
    return plain & (~is_count | whole)


def report_quantity(raw: Column) -> Column:
    """Report quantity rule: drop commas, strip, then a signed integer or NULL."""
    s = strip(F.regexp_replace(raw, ",", ""))
    return F.when(s.rlike(_SIGNED_INTEGER), try_cast(s, "long"))


def report_price(raw: Column) -> Column:
    """Report price rule: keep digits, '.', '+', '-', then a decimal or NULL."""
    s = F.regexp_replace(raw, r"[^0-9.+\-]", "")
    return F.when(s.rlike(_LOOSE_DECIMAL), round_money(s))
