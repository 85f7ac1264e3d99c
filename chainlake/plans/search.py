"""Equality and substring search over the stored silver table.

Equality searches are served by the Parquet Bloom filters and min/max
statistics written with the table (:mod:`chainlake.sources.store`), so a
lookup reads only the row groups that may hold the value.  For substring
searches a table of three-letter sequences names the files that may hold a
text, and a date range prunes partitions.  It helps where a file has few
distinct values, such as tokens, chains and contracts; a large file of random
hex text holds every sequence and is read as before.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.sources.store import EQUALITY_SEARCH_COLUMNS, PARTITION_COLUMN

SUBSTRING_SEARCH_COLUMNS = (
    "origin_function_signature", "bridge_address", "sender", "receiver",
    "destination_chain_receiver", "destination_chain", "token_address", "token_symbol",
)


def point_lookup(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; NULL never matches."""
    if col not in EQUALITY_SEARCH_COLUMNS:
        raise ValueError(f"{col} is not an equality-searchable column")
    return df.filter(F.col(col) == F.lit(value))


def substring_search(df: DataFrame, col: str, text: str, from_date: date | None = None,
                     to_date: date | None = None) -> DataFrame:
    """Rows whose ``col`` contains ``text`` (case-sensitive) within the dates.

    On the stored table, pass the partition column through ``df`` so the date
    bounds prune whole partitions.
    """
    if col not in SUBSTRING_SEARCH_COLUMNS:
        raise ValueError(f"{col} is not a substring-searchable column")
    day = F.col(PARTITION_COLUMN) if PARTITION_COLUMN in df.columns else F.to_date("block_timestamp")
    cond = F.col(col).contains(F.lit(text))
    if from_date is not None:
        cond = cond & (day >= F.lit(from_date))
    if to_date is not None:
        cond = cond & (day <= F.lit(to_date))
    return df.filter(cond)


GRAM = 3


def _grams(text: Column) -> Column:
    """The distinct sequences of three characters in a text."""
    starts = F.when(F.length(text) >= GRAM, F.sequence(F.lit(1), F.length(text) - GRAM + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(GRAM))))


def build_substring_index(spark: SparkSession, table: str, index: str, columns: Sequence[str] = SUBSTRING_SEARCH_COLUMNS) -> None:
    """Write below ``index`` which files of the stored ``table`` hold which sequences, sorted
    so that a search reads little of it.  Distinct values are taken apart once per file."""
    file = F.input_file_name().alias("file")  # spelled as DataFrame.inputFiles() does
    values = spark.read.parquet(table).select(file, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))).filter("value IS NOT NULL").distinct()
    sequences = values.select("column", F.explode(_grams(F.col("value"))).alias("gram"), "file").distinct()
    sequences.repartitionByRange("column", "gram").sortWithinPartitions("column", "gram").write.mode("overwrite").parquet(f"{index}/sequences")
    spark.read.parquet(table).select(file).distinct().write.mode("overwrite").parquet(f"{index}/files")


def files_to_search(spark: SparkSession, table: str, index: str, col: str, text: str) -> list[str]:
    """The files of ``table`` that may hold ``text`` in ``col``: those with all its sequences,
    and those written since the index was built."""
    present = spark.read.parquet(table).inputFiles()
    if len(text) < GRAM:
        return list(present)
    wanted = sorted({text[i:i + GRAM] for i in range(len(text) - GRAM + 1)})
    found = (spark.read.parquet(f"{index}/sequences").filter((F.col("column") == col) & F.col("gram").isin(wanted))
                  .groupBy("file").count().filter(F.col("count") == len(wanted)))
    may_hold = {r["file"] for r in found.collect()}
    known = {r["file"] for r in spark.read.parquet(f"{index}/files").collect()}
    return [file for file in present if file in may_hold or file not in known]


def indexed_substring_search(spark: SparkSession, table: str, index: str, col: str, text: str,
                             from_date: date | None = None, to_date: date | None = None) -> DataFrame:
    """:func:`substring_search` over a stored table, reading only the files that its
    substring index names."""
    files = files_to_search(spark, table, index, col, text)
    stored = spark.read.parquet(table)
    if not files:
        return stored.limit(0)
    some = spark.read.schema(stored.schema).option("basePath", table).parquet(*files)
    return substring_search(some, col, text, from_date, to_date)
