"""Calendar buckets of timestamps (session time zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_of(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def monday_of(ts: Column) -> Column:
    """The Monday of the ISO week holding ``ts``."""
    return F.date_trunc("week", ts).cast("date")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    # Casting the exact quotient to long truncates toward zero.
    return (micros.cast("decimal(38,0)") / F.lit(1_000_000)).cast("long")
