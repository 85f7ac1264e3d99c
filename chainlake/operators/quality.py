"""Data tests that return their failing rows; an empty result is a pass.

Row-level checks are evaluated together in one scan: each row yields an
array of the checks it fails, which is exploded into one row per failure.
:func:`table_failures` adds uniqueness and freshness to the same scan; alone
they are small aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlake.clock import ts_lit

HEX_PATTERN = "0[xX][0-9a-fA-F]+"

FAILURE_SCHEMA = "check string, column_name string, _id string"


@dataclass(frozen=True)
class RowCheck:
    """A row-level check: ``fails`` is true on a failing row."""

    check: str
    column: str
    fails: Column


def check_not_null(col: str) -> RowCheck:
    return RowCheck("not_null", col, F.col(col).isNull())


def check_not_null_where(col: str, where: Column) -> RowCheck:
    """NULLs only count inside the subset where ``where`` is true."""
    return RowCheck("not_null_where", col, F.col(col).isNull() & F.coalesce(where, F.lit(False)))


def check_regex(col: str, pattern: str = HEX_PATTERN) -> RowCheck:
    """A non-NULL value must contain a match of ``pattern`` somewhere; NULL passes."""
    return RowCheck("hex", col, F.col(col).isNotNull() & ~F.col(col).rlike(pattern))


def row_failures(df: DataFrame, checks: Sequence[RowCheck], id_col: str = "_id",
                 extra: Sequence[str] = ()) -> DataFrame:
    """One row per (row, failed check), from a single scan of ``df``."""
    tags = [F.when(c.fails, F.struct(F.lit(c.check).alias("check"),
                                     F.lit(c.column).alias("column_name")))
            for c in checks]
    failed = F.filter(F.array(*tags), lambda t: t.isNotNull())
    return (df.select(*extra, F.col(id_col).cast("string").alias("_id"),
                      F.explode(failed).alias("__f"))
              .select(F.col("__f.check").alias("check"),
                      F.col("__f.column_name").alias("column_name"), "_id", *extra))


def table_failures(df: DataFrame, checks: Sequence[RowCheck], id_col: str, time_col: str,
                   now: datetime, interval: timedelta) -> DataFrame:
    """Failures of the row checks, of :func:`check_unique` and of :func:`check_recent`, all
    from one scan.  Every row also tells its id and its time, and these are counted; rows
    that fail a row check stay apart, so that many failures never meet in one group."""
    entry = lambda check, column, key, row: F.struct(F.lit(check).alias("check"), F.lit(column).alias("column_name"),
                                                     key.alias("_id"), row.alias("row"))
    none, row = F.lit(None).cast("string"), F.monotonically_increasing_id()
    told = df.select(F.col(id_col).cast("string").alias("__id"), F.col(time_col).alias("at"), row.alias("__row"),
                     F.array(*[F.when(c.fails, F.lit(i)) for i, c in enumerate(checks)]).alias("__failed"))
    names = F.array(*[F.struct(F.lit(c.check).alias("check"), F.lit(c.column).alias("column_name")) for c in checks])
    failed = F.transform(F.array_compact("__failed"), lambda i: F.struct(
        names[i]["check"].alias("check"), names[i]["column_name"].alias("column_name"), F.col("__id").alias("_id"), F.col("__row").alias("row")))
    no_row = F.lit(None).cast("long")
    always = F.array(entry("unique", id_col, F.col("__id"), no_row), entry("recent", time_col, none, no_row))
    entries = told.select("at", F.inline(F.concat(always, failed)))
    nothing = df.sparkSession.range(1).select(F.lit(None).cast("timestamp").alias("at"), F.inline(F.array(entry("recent", time_col, none, no_row))))
    counted = (entries.unionByName(nothing).groupBy("check", "column_name", "_id", "row")
                      .agg(F.count(F.lit(1)).alias("rows"), F.max("at").alias("latest")))
    stale = F.col("latest").isNull() | (F.col("latest") < ts_lit(now - interval))
    return (counted.filter(F.when(F.col("check") == "unique", F.col("rows") > 1).when(F.col("check") == "recent", stale).otherwise(True))
                   .select("check", "column_name", "_id"))


def check_unique(df: DataFrame, col: str = "_id") -> DataFrame:
    """One row per value of ``col`` occurring more than once."""
    return (df.groupBy(col).count().filter("count > 1")
              .select(F.lit("unique").alias("check"), F.lit(col).alias("column_name"),
                      F.col(col).cast("string").alias("_id")))


def check_type(df: DataFrame, col: str, check: str = "numeric_type") -> DataFrame:
    """One row when ``col`` does not have a numeric type (decided from the schema)."""
    spark = df.sparkSession
    numeric = isinstance(df.schema[col].dataType, T.NumericType)
    rows = [] if numeric else [(check, col, None)]
    return spark.createDataFrame(rows, FAILURE_SCHEMA)


def check_recent(df: DataFrame, col: str, now: datetime, interval: timedelta,
                 check: str = "recent") -> DataFrame:
    """One row unless some row has ``col >= now - interval``; an empty table fails."""
    latest = df.agg(F.max(col).alias("__latest"))
    return (latest.filter(F.col("__latest").isNull()
                          | (F.col("__latest") < ts_lit(now - interval)))
                  .select(F.lit(check).alias("check"), F.lit(col).alias("column_name"),
                          F.lit(None).cast("string").alias("_id")))
