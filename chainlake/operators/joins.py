"""Join helpers that choose broadcast only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(dim: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast when ``dim`` has at most ``max_rows`` rows.

    The count is one cheap action over a dimension.  Larger inputs keep a
    shuffle join, where adaptive execution splits skewed partitions.
    """
    if is_small(dim, max_rows):
        return F.broadcast(dim)
    return dim


def is_small(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows
