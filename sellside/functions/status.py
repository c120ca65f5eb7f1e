"""Status spellings and their canonical form."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellside.functions.text import strip

# Raw spellings (after strip and lower-case) and the canonical status each one means.
STATUS_SPELLINGS = {
    "active": "listed",
    "listed": "listed",
    "live": "listed",
    "unsold": "archived",
    "ended": "archived",
    "completed": "archived",
    "sold": "sold",
    "return": "returned",
    "returned": "returned",
    "draft": "draft",
}

# Header names that carry a status column in exports and reports.
STATUS_HEADERS = ["Status", "Listing Status", "Result"]


def _status_map() -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(STATUS_SPELLINGS.items())])


def normalize_status(raw: Column) -> Column:
    """Map a raw status to its canonical value.

    Surrounding white space and case never matter; an unknown spelling passes
    through stripped and lower-cased; NULL stays NULL.
    """
    cleaned = F.lower(strip(raw))
    return F.coalesce(F.try_element_at(_status_map(), cleaned), cleaned)
