"""Incremental loads of the stored silver bridge table.

A run finds the feed rows that arrived at or after a cutoff (the stored
table's latest arrival minus a lookback, one value for every feed), takes the
replacement groups ``(block_number, platform, version)`` they touch, rebuilds
those groups from all of their feed rows, and replaces them in the stored
table (delete+insert).  Only the date partitions holding touched groups are
rewritten.  Named feeds can be replayed in full, ignoring the cutoff.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake import schemas
from chainlake.clock import max_timestamp, ts_lit
from chainlake.config import BridgeConfig
from chainlake.operators.joins import broadcast_if_small
from chainlake.operators.merge import delete_insert
from chainlake.plans.bridge import (FRESH, GROUP_KEY, bridge_activity, enrich, finalize,
                                    normalize_feed, read_silver, union_feeds)
from chainlake.session import materialise, new_work_dir
from chainlake.sources.store import (PARTITION_COLUMN, overwrite_partitions, remove_path,
                                     stage_batch, with_block_date, write_clustered)
from chainlake.sources.tables import read_target


def high_watermark(target: DataFrame, cfg: BridgeConfig) -> datetime | None:
    """Latest stored arrival minus the lookback; ``None`` for an empty table."""
    latest = max_timestamp(target, "_inserted_timestamp")
    return None if latest is None else latest - cfg.lookback


def tagged_feed_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Normalised rows of every feed, tagged with the feed's name."""
    return union_feeds([normalize_feed(df).withColumn("__feed", F.lit(name))
                        for name, df in feeds.items()])


def new_rows(rows: DataFrame, cutoff: datetime, cfg: BridgeConfig) -> DataFrame:
    """Rows at or after the cutoff, plus every row of a replayed feed."""
    fresh = F.col("_inserted_timestamp") >= ts_lit(cutoff)
    if cfg.replay_feeds:
        fresh = fresh | F.col("__feed").isin(list(cfg.replay_feeds))
    return rows.filter(fresh)


def group_rows(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """All feed rows of the touched groups.

    The block-number range of the touched groups is applied first as a plain
    range filter, which Parquet statistics turn into skipped row groups, then
    a semi-join keeps exactly the touched groups.
    """
    bounds = touched.agg(F.min("block_number").alias("lo"), F.max("block_number").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return rows.limit(0)
    in_range = rows.filter(F.col("block_number").between(bounds["lo"], bounds["hi"]))
    return in_range.join(broadcast_if_small(touched, BridgeConfig.broadcast_row_limit), GROUP_KEY, "left_semi")


@dataclass
class Batch:
    """Rows a run writes and the groups whose stored rows they replace."""

    rows: DataFrame
    groups: DataFrame


def fresh_batch(feeds: dict[str, DataFrame], contracts: DataFrame, prices: DataFrame,
                chains: DataFrame, cutoff: datetime, cfg: BridgeConfig) -> Batch:
    """Silver rows of the groups touched since ``cutoff``, before deduplication."""
    rows = tagged_feed_rows(feeds)
    arrived = new_rows(rows, cutoff, cfg)
    touched = materialise(arrived.select(*GROUP_KEY).distinct(), "touched_groups")
    source = group_rows(rows, touched) if cfg.complete_groups else arrived
    candidates = enrich(source.drop("__feed"), contracts, prices, chains, cfg)
    return Batch(candidates.withColumn("__branch", F.lit(FRESH)), touched)


def apply_batch(spark: SparkSession, target_path: str, batch_rows: DataFrame,
                carried_groups: DataFrame | None = None) -> None:
    """Replace the batch's groups in the stored table, rewriting touched dates only.

    The batch is staged once, so the delete and the insert see the same rows.
    """
    staging = new_work_dir(spark, "staged_batch")
    staged = stage_batch(spark, with_block_date(batch_rows), f"{staging}/batch")
    stored = spark.read.option("mergeSchema", "true").parquet(target_path)
    groups = staged.select(*GROUP_KEY).distinct()
    bounds = staged.agg(F.min("block_number").alias("lo"), F.max("block_number").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        remove_path(spark, staging)
        return
    replaced = materialise(stored.filter(F.col("block_number").between(bounds["lo"], bounds["hi"]))
                                 .join(groups, GROUP_KEY, "left_semi").select(*GROUP_KEY, PARTITION_COLUMN).distinct(), "replaced")
    dates = {r[0] for r in staged.select(PARTITION_COLUMN).union(
        replaced.select(PARTITION_COLUMN)).distinct().collect() if r[0] is not None}
    touched = [d.isoformat() for d in sorted(dates)]
    affected = stored.filter(F.col(PARTITION_COLUMN).isin(touched))
    present = broadcast_if_small(replaced.select(*GROUP_KEY).distinct(), BridgeConfig.broadcast_row_limit)
    new_parts = delete_insert(affected, staged.select(*affected.columns), GROUP_KEY, present)
    overwrite_partitions(spark, new_parts.drop(PARTITION_COLUMN), target_path, touched)
    remove_path(spark, staging)


def bridge_activity_incremental(spark: SparkSession, target_path: str,
                                feeds: dict[str, DataFrame], contracts: DataFrame,
                                prices: DataFrame, chains: DataFrame,
                                cfg: BridgeConfig) -> DataFrame:
    """One recurring load; returns the new stored state.

    An absent or empty stored table means a full load.
    """
    stored = read_target(spark, target_path, schemas.SILVER)
    cutoff = high_watermark(stored, cfg) if stored is not None else None
    if cutoff is None:
        write_clustered(bridge_activity(feeds, contracts, prices, chains, cfg, to_store=True), target_path)
        return read_silver(spark, target_path)
    batch = fresh_batch(feeds, contracts, prices, chains, cutoff, cfg)
    apply_batch(spark, target_path, finalize(batch.rows, cfg, to_store=True))
    return read_silver(spark, target_path)
