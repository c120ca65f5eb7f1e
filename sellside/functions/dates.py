"""Date and time parsing for export cells and local item files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellside.functions.text import strip, try_cast

# Date shapes accepted at the start of an export date cell: a regex over the
# whole cell and its rewrite into a strict pattern. Whatever follows the date is
# ignored; yy means 20yy; month names are English abbreviations in any case.
_EXPORT_DATE_SHAPES = [
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?s:.*)$", "$1-$2-$3", "yyyy-M-d"),  # yyyy-M-d
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?s:.*)$", "$3-$1-$2", "yyyy-M-d"),  # M/d/yyyy
    (r"^([A-Za-z]{3})-([0-9]{1,2})-([0-9]{2})(?s:.*)$", "20$3-$1-$2", "yyyy-MMM-d"),  # MMM-d-yy
    (r"^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})(?s:.*)$", "$3-$1-$2", "yyyy-MMM-d"),  # MMM d, yyyy
]


def export_date(raw: Column) -> Column:
    """The calendar date written at the start of an export cell, or NULL.

    The written wall-clock date is kept: a trailing time or zone never shifts it.
    Impossible dates (2025-02-30) give NULL.
    """
    s = strip(raw)
    parsed = [
        F.when(s.rlike(pattern), F.try_to_date(F.regexp_replace(s, pattern, rewrite), fmt))
        for pattern, rewrite, fmt in _EXPORT_DATE_SHAPES
    ]
    return F.coalesce(*parsed)


# ISO 8601 date-times: full date, optional time (T or space) with optional
# seconds and fraction, optional zone (Z or +hh, +hhmm, +hh:mm).
_ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    r"(?:[T ][0-9]{2}(?::[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"
)
# Basic forms (20251002T101112) and a decimal comma, rewritten to the extended form.
_BASIC_FORMS = [
    (r"^([0-9]{4})([0-9]{2})([0-9]{2})(?=$|[T ])", "$1-$2-$3"),
    (r"([T ][0-9]{2})([0-9]{2})([0-9]{2})(?=$|[.,Z+-])", "$1:$2:$3"),
    (r"([T ][0-9]{2})([0-9]{2})(?=$|[Z+-])", "$1:$2"),
    (r"(:[0-9]{2}),([0-9])", "$1.$2"),
]
# A zone right after HH:mm (no seconds), which Spark's cast does not take.
_MINUTES_THEN_ZONE = r"([T ][0-9]{2}:[0-9]{2})(Z|[+-])"


def iso_timestamp(raw: Column) -> Column:
    """Parse an ISO 8601 date or date-time; without a zone the time is UTC.

    Only full dates qualify: bare years, epoch seconds and US-style dates give
    NULL, as do impossible dates. The session time zone must be UTC.
    """
    s = strip(raw)
    for basic, extended in _BASIC_FORMS:
        s = F.regexp_replace(s, basic, extended)
    fixed = F.regexp_replace(s, _MINUTES_THEN_ZONE, "$1:00$2")
    return F.when(s.rlike(_ISO_DATETIME), try_cast(fixed, "timestamp"))


def utc_midnight(d: Column) -> Column:
    """A date as a timestamp at 00:00 UTC (session time zone UTC)."""
    return d.cast("timestamp")
