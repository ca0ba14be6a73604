"""Elapsed time between zone-free timestamps.

Subtracting ``timestamp_ntz`` values through ``timestamp_diff`` converts them
to instants in the session time zone first, so a span that crosses a
daylight-saving change gains or loses an hour.  Here the span is computed
from the wall-clock fields alone: whole days between the dates plus the
difference of the times of day, with microseconds, as an exact decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _second_of_day(ts: Column) -> Column:
    # extract(SECOND) keeps the fraction: decimal(8,6)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Exact seconds from ``start`` to ``end`` (negative when ``end`` is earlier); NULL if either is."""
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("decimal(20,6)")
    return days * 86400 + (_second_of_day(end) - _second_of_day(start))


def whole_units_between(start: Column, end: Column, unit_seconds: int) -> Column:
    """Whole ``unit_seconds`` units from ``start`` to ``end``, truncated toward zero."""
    return (elapsed_seconds(start, end) / unit_seconds).cast("long")
