"""Strict date and time parsing, formatting and elapsed-time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-width text layouts accepted for transaction times: ``dd-MM-yyyy HH:mm:ss`` and
# ``yyyy-MM-dd HH:mm:ss``.
DAY_FIRST = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}:[0-5]\d\z"
YEAR_FIRST = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"

# 1-based (start, length) of year, month, day, hour, minute and second in each layout.
_FIELDS = {
    DAY_FIRST: ((7, 4), (4, 2), (1, 2), (12, 2), (15, 2), (18, 2)),
    YEAR_FIRST: ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)),
}


def strict_timestamp(text: Column, layout: str) -> Column:
    """Parse ``text`` in exactly ``layout`` into a timestamp without zone.

    Returns null unless the whole text matches the layout and names a real
    calendar instant (``31-02-2025``, hour 24 and second 60 give null). The result does not
    depend on the session time zone.
    """
    parts = [F.substring(text, start, length).cast("int") for start, length in _FIELDS[layout]]
    # One pattern test, then fixed-position fields: far cheaper than a regex per field.
    return F.when(text.rlike(layout), F.call_function("try_make_timestamp_ntz", *parts))


def first_timestamp(text: Column, layouts: list[str]) -> Column:
    """The first layout that parses ``text`` wins."""
    return F.coalesce(*[strict_timestamp(text, lay) for lay in layouts])


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``, exact to the microsecond."""
    return micros_between(start, end) / F.lit(3_600_000_000.0)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 for a timestamp without zone."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def upper_format(col: Column, pattern: str) -> Column:
    """``date_format`` with upper-cased names, as in ``04/JUL/2014`` or ``FRI``."""
    return F.upper(F.date_format(col, pattern))
