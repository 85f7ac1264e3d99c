"""Timestamps crossing between Python and Spark without local-time surprises."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = timezone.utc
_FMT = "%Y-%m-%d %H:%M:%S.%f"


def as_utc(value: datetime) -> datetime:
    return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)


def ts_lit(value: datetime) -> Column:
    """A timestamp literal; naive datetimes are taken as UTC."""
    return F.lit(as_utc(value).strftime(_FMT)).cast("timestamp")


def max_timestamp(df: DataFrame, col: str) -> datetime | None:
    """The largest value of a timestamp column as an aware UTC datetime.

    One scalar aggregate; formatted on the executors in the (UTC) session zone
    so the driver's local zone never matters.
    """
    row = df.agg(F.date_format(F.max(col), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("m")).first()
    if row is None or row["m"] is None:
        return None
    return datetime.strptime(row["m"], _FMT).replace(tzinfo=UTC)
