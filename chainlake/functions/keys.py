"""Surrogate keys and composite keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for NULL parts of a surrogate key, so NULL and '' hash differently.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column) -> Column:
    """MD5 hex of the dash-joined text values, NULL parts replaced by a sentinel.

    For a single column this is ``md5(value)``.
    """
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))

