"""Writing merge results back to a stored silver table.

The new contents are computed with :mod:`chainlake.operators.merge`, and only
the date partitions that change are rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.config import BridgeConfig
from chainlake.operators.joins import broadcast_if_small
from chainlake.operators.merge import column_bounds, merge_upsert
from chainlake.plans.bridge import read_silver
from chainlake.session import materialise, new_work_dir
from chainlake.sources.store import (PARTITION_COLUMN, overwrite_partitions, remove_path,
                                     stage_batch, with_block_date)


def upsert_stored(spark: SparkSession, target_path: str, source: DataFrame, key: str = "_id",
                  predicate: Column | None = None) -> DataFrame:
    """Merge ``source`` into the stored table by ``key``; returns the new state.

    Partitions that change are those holding a source row or a target row the
    source replaces; they are recomputed and overwritten, and every
    other partition is left as it is.
    """
    staging = new_work_dir(spark, "staged_merge")
    staged_source = stage_batch(spark, with_block_date(source), f"{staging}/source")
    stored = spark.read.option("mergeSchema", "true").parquet(target_path)
    eligible = F.coalesce(predicate, F.lit(False)) if predicate is not None else F.lit(True)
    replaced = materialise(stored.filter(eligible).join(staged_source.select(key).distinct(), key, "left_semi")
                                 .select(key, PARTITION_COLUMN).distinct(), "replaced")
    dates = {r[0] for r in staged_source.select(PARTITION_COLUMN)
             .union(replaced.select(PARTITION_COLUMN)).distinct().collect() if r[0] is not None}
    touched = [d.isoformat() for d in sorted(dates)]
    if touched:
        affected = stored.filter(F.col(PARTITION_COLUMN).isin(touched))
        present = broadcast_if_small(replaced.select(key).distinct(), BridgeConfig.broadcast_row_limit)
        merged = merge_upsert(affected, staged_source.select(*affected.columns), key, predicate, present)
        overwrite_partitions(spark, merged.drop(PARTITION_COLUMN), target_path, touched)
    remove_path(spark, staging)
    return read_silver(spark, target_path)


def range_merge_stored(spark: SparkSession, target_path: str, source: DataFrame,
                       key: str = "_id", range_col: str = "block_number") -> DataFrame:
    """Merge where only target rows inside the source's range of ``range_col`` match.

    The bounds are computed once; an empty source leaves the table unchanged.
    """
    lo, hi = column_bounds(source, range_col)
    if lo is None:
        return read_silver(spark, target_path)
    return upsert_stored(spark, target_path, source, key,
                         F.col(range_col).between(F.lit(lo), F.lit(hi)))
