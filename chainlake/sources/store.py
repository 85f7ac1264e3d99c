"""Writing stored tables: clustered layout, partition replacement, staging, views."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.sources.tables import path_exists

PARTITION_COLUMN = "block_date"

# Most of a row is hashes and addresses in hex, which Spark's default codec cannot shrink.
COMPRESSION = "zstd"

# Columns searched by equality on the silver table; their values go into
# Parquet Bloom filters so a lookup skips row groups that cannot hold them.
EQUALITY_SEARCH_COLUMNS = (
    "tx_hash", "origin_from_address", "origin_to_address", "origin_function_signature",
    "bridge_address", "sender", "receiver", "destination_chain_receiver",
    "destination_chain_id", "destination_chain", "token_address", "token_symbol",
)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def remove_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this library created in the same run."""
    fs, hpath = _hadoop_fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_partitions(spark: SparkSession, path: str, column: str = PARTITION_COLUMN) -> list[str]:
    """Partition values present under a partitioned table folder."""
    if not path_exists(spark, path):
        return []
    fs, hpath = _hadoop_fs(spark, path)
    prefix = f"{column}="
    return sorted(s.getPath().getName()[len(prefix):] for s in fs.listStatus(hpath)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def with_block_date(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, F.to_date("block_timestamp"))


def _clustered_writer(df: DataFrame, bloom_columns: Sequence[str]):
    # REBALANCE lets adaptive execution split a large date into several files
    # and merge small ones, instead of one task per date.
    laid_out = (with_block_date(df)
                .hint("rebalance", PARTITION_COLUMN)
                .sortWithinPartitions(PARTITION_COLUMN, "platform", "block_number"))
    writer = laid_out.write.partitionBy(PARTITION_COLUMN).option("compression", COMPRESSION)
    for col in bloom_columns:
        if col in df.columns:
            writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
    return writer


def write_clustered(df: DataFrame, path: str,
                    bloom_columns: Sequence[str] = EQUALITY_SEARCH_COLUMNS) -> None:
    """Overwrite a table in full, partitioned by block date and sorted by platform."""
    _clustered_writer(df, bloom_columns).mode("overwrite").parquet(path)


def _partition_files(spark: SparkSession, path: str, dates: Iterable[str]) -> dict[str, set[str]]:
    """File names under each of the ``dates`` that the table has."""
    found = {}
    for date in dates:
        fs, folder = _hadoop_fs(spark, f"{path}/{PARTITION_COLUMN}={date}")
        if fs.exists(folder):
            found[date] = {s.getPath().getName() for s in fs.listStatus(folder)}
    return found


def overwrite_partitions(spark: SparkSession, df: DataFrame, path: str,
                         touched_dates: Iterable[str],
                         bloom_columns: Sequence[str] = EQUALITY_SEARCH_COLUMNS) -> None:
    """Replace exactly the ``touched_dates`` partitions of ``path`` with ``df``.

    ``df`` may read these partitions itself: Spark moves the new files into place
    only when all are written.  Dynamic overwrite rewrites the partitions ``df`` has
    rows for; a touched partition that ends up empty keeps its old files, so those
    are removed explicitly afterwards.
    """
    before = _partition_files(spark, path, sorted(set(touched_dates)))
    (_clustered_writer(df, bloom_columns)
        .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path))
    for date, files in _partition_files(spark, path, before).items():
        if files & before[date]:
            remove_path(spark, f"{path}/{PARTITION_COLUMN}={date}")


def stage_batch(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Materialise a batch once, so every later step sees the same rows."""
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return spark.read.parquet(path)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _comment(text: str) -> str:
    return f" COMMENT {_quoted(text)}" if text else ""


def publish_table(spark: SparkSession, df: DataFrame, name: str, path: str, comment: str = "",
                  column_comments: dict[str, str] | None = None) -> DataFrame:
    """Store ``df`` under ``path`` and enter it in the catalog as ``name`` (``schema.table``).

    A table with a ``block_timestamp`` is partitioned by its date, in a column
    ``block_date`` of its own.  Storing it again replaces its rows.
    """
    if "block_timestamp" in df.columns:
        rows = with_block_date(df).hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(PARTITION_COLUMN, "block_number")
        rows.write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return register_table(spark, df, name, path, comment, column_comments)


def register_table(spark: SparkSession, df: DataFrame, name: str, path: str, comment: str = "",
                   column_comments: dict[str, str] | None = None) -> DataFrame:
    """Enter the files under ``path``, which hold rows like ``df``'s, in the catalog."""
    partitioned = "block_timestamp" in df.columns
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quoted(path)}")
    else:
        comments = column_comments or {}
        columns = [f"`{f.name}` {f.dataType.simpleString()}{_comment(comments.get(f.name, ''))}" for f in df.schema.fields if f.name != PARTITION_COLUMN]
        columns += [f"{PARTITION_COLUMN} date COMMENT 'UTC date of block_timestamp.'"] * partitioned
        spark.sql(f"CREATE TABLE {name} ({', '.join(columns)}) USING parquet"
                  + f" PARTITIONED BY ({PARTITION_COLUMN})" * partitioned + f" LOCATION {_quoted(path)}{_comment(comment)}")
    if partitioned:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def publish_view(spark: SparkSession, name: str, query: str, columns: Sequence[str], comment: str = "",
                 column_comments: dict[str, str] | None = None, tags: dict[str, str] | None = None) -> DataFrame:
    """Enter a query over stored tables in the catalog as the view ``name``
    (``schema.view``), with comments and tags.  It stores no rows."""
    named = ", ".join(f"`{c}`{_comment((column_comments or {}).get(c, ''))}" for c in columns)
    properties = ", ".join(f"{_quoted(k)} = {_quoted(v)}" for k, v in (tags or {}).items())
    spark.sql(f"CREATE OR REPLACE VIEW {name} ({named}){_comment(comment)}"
              + (f" TBLPROPERTIES ({properties})" if tags else "") + f" AS {query}")
    return spark.table(name)


def replace_rows(spark: SparkSession, path: str, rows: DataFrame, delete_keys: DataFrame,
                 keys: Sequence[str], partition_col: str = PARTITION_COLUMN,
                 null_safe: bool = False) -> None:
    """Delete stored rows matching ``delete_keys`` on ``keys``, insert ``rows``.

    Only the partitions holding a deleted or an inserted row are rewritten;
    both inputs are staged first, so a replayed call writes the same result.
    With ``null_safe`` a NULL key part matches NULL.
    """
    staging = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex[:12]}"
    staged_rows = stage_batch(spark, rows, f"{staging}/rows")
    staged_keys = stage_batch(spark, delete_keys.select(*keys).distinct(), f"{staging}/keys")
    if not path_exists(spark, path):
        staged_rows.write.partitionBy(partition_col).parquet(path)
        remove_path(spark, staging)
        return
    stored = spark.read.parquet(path)

    def matches(left: DataFrame, right: DataFrame):
        conds = [left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in keys]
        return reduce(lambda a, b: a & b, conds)

    doomed = stored.join(staged_keys, matches(stored, staged_keys), "left_semi")
    dates = {r[0] for r in staged_rows.select(partition_col).union(doomed.select(partition_col))
             .distinct().collect()}
    touched = sorted(dates, key=lambda d: (d is None, str(d)))
    if not touched:
        remove_path(spark, staging)
        return
    in_touched = F.col(partition_col).isin([d for d in touched if d is not None])
    if None in dates:
        in_touched = in_touched | F.col(partition_col).isNull()
    affected = stored.filter(in_touched)
    kept = affected.join(staged_keys, matches(affected, staged_keys), "left_anti")
    new_parts = kept.unionByName(staged_rows.select(*affected.columns))
    staged_parts = stage_batch(spark, new_parts, f"{staging}/partitions")
    (staged_parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col).parquet(path))
    present = set(list_partitions(spark, path, partition_col))
    written = {str(r[0]) for r in staged_parts.select(partition_col).distinct().collect()}
    for value in sorted({str(d) for d in touched if d is not None} & present - written):
        remove_path(spark, f"{path}/{partition_col}={value}")
    remove_path(spark, staging)
