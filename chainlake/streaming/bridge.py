"""Keeping the silver bridge table (and an hourly USD rollup) current from the
protocol feed streams.

An event's silver row is its latest version, so the stream keeps just that per event,
with the hours that any of its versions named, as Spark's own keyed state.  A batch
writes the events it changes to a log beside the table.  Once the feeds are drained, the
logged events replace their stored rows in one pass over the dates these were ever stored
under: an event that moves to another block leaves nothing behind.  A run that stops
earlier leaves its log to the next one.  For state beyond the executors' memory set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake import schemas
from chainlake.config import BridgeConfig
from chainlake.functions.timeparts import hour_of
from chainlake.operators.dedup import latest_whole_rows
from chainlake.operators.joins import broadcast_if_small
from chainlake.plans.bridge import (FRESH, VERSION_ORDER, add_token_values, exclude_home_chain, normalize_feed,
                                    read_silver, resolve_destination, stamp_audit)
from chainlake.plans.bridge_reports import hourly_usd
from chainlake.plans.gold import ez_bridge_activity
from chainlake.session import materialise
from chainlake.sources.store import (PARTITION_COLUMN, list_partitions, overwrite_partitions, remove_path, replace_rows,
                                     write_clustered)
from chainlake.sources.tables import path_exists
from chainlake.streaming.common import BATCH_COLUMN, land, read_stream, run_available

FEED_SCHEMAS = {"layerzero_v2": schemas.LAYERZERO_FEED, "stargate_v2": schemas.STARGATE_FEED}
APPLIED = "batch long"


@dataclass(frozen=True)
class BridgeStreamPaths:
    """Where a bridge stream keeps its state, all beside the silver table."""

    table: str

    @property
    def checkpoint(self) -> str:
        return f"{self.table}_checkpoint"

    @property
    def changes(self) -> str:
        return f"{self.table}_changes"

    @property
    def applied(self) -> str:
        return f"{self.table}_applied"

    @property
    def hourly(self) -> str:
        return f"{self.table}_hourly_usd"


Dimensions = Callable[[], tuple[DataFrame, DataFrame, DataFrame]]


def feed_stream(spark: SparkSession, landing: dict[str, str],
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Both feeds as one stream of normalised rows."""
    streams = [normalize_feed(read_stream(spark, path, FEED_SCHEMAS[name], max_files_per_trigger))
               for name, path in landing.items()]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def latest_events(rows: DataFrame, chains: DataFrame, cfg: BridgeConfig) -> DataFrame:
    """Per event of the stream, its latest version and the ``hours`` of all its versions."""
    resolved = exclude_home_chain(resolve_destination(rows, chains, cfg), cfg.home_chain).withColumn("__branch", F.lit(FRESH))
    version = F.struct(*VERSION_ORDER, F.struct(*resolved.columns).alias("row"))
    return (resolved.groupBy("_id").agg(F.max(version).alias("latest"), F.collect_set(hour_of(F.col("block_timestamp"))).alias("hours"))
                    .select("latest.row.*", "hours"))


def replace_events(spark: SparkSession, table: str, rows: DataFrame, ids: DataFrame, dates: list) -> None:
    """Put ``rows`` in place of the stored rows of the events ``ids``, which lie under
    ``dates``.  Writing the same rows again changes nothing."""
    if not path_exists(spark, table):
        write_clustered(rows, table)
        return
    affected = spark.read.parquet(table).filter(F.col(PARTITION_COLUMN).isin(dates))
    # Most events are new: only the ids that are stored already are looked up in the whole rows.
    hashed = ids.select(F.col("_id").alias("__id"), F.xxhash64("_id").alias("__hash"))
    present = materialise(hashed.join(affected.select(F.xxhash64("_id").alias("__hash")), "__hash", "left_semi")
                                .select("__id").distinct(), "replaced")
    kept = affected.join(broadcast_if_small(present, BridgeConfig.broadcast_row_limit), F.col("_id").eqNullSafe(F.col("__id")), "left_anti")
    overwrite_partitions(spark, kept.drop(PARTITION_COLUMN).unionByName(rows), table, [d.isoformat() for d in dates])


def pending_batches(spark: SparkSession, paths: BridgeStreamPaths) -> list[int]:
    """Batches whose changes are not in the silver table yet."""
    applied = spark.read.schema(APPLIED).parquet(paths.applied).agg(F.max("batch")).first()[0] if path_exists(spark, paths.applied) else None
    landed = sorted(int(batch) for batch in list_partitions(spark, paths.changes, BATCH_COLUMN))
    return [batch for batch in landed if applied is None or batch > applied]


def apply_changes(spark: SparkSession, paths: BridgeStreamPaths, dimensions: Dimensions, cfg: BridgeConfig,
                  after: Callable[[DataFrame], None]) -> None:
    """Store the events that the pending batches changed, each as its last batch left it.

    All batches are applied together, so a date is rewritten once however many batches
    brought events of it.  ``after`` gets the hours these events belong or belonged to.
    """
    pending = pending_batches(spark, paths)
    if not pending:
        return
    contracts, prices, _ = dimensions()
    changes = spark.read.parquet(paths.changes).filter(F.col(BATCH_COLUMN) >= pending[0])
    hours = changes.select(F.explode("hours").alias("hour")).distinct()
    dates = [r[0] for r in hours.select(F.to_date("hour").alias("date")).distinct().orderBy("date").collect()]
    latest = latest_whole_rows(changes.drop("hours"), ["_id"], [F.col(BATCH_COLUMN)], cfg.broadcast_row_limit) if len(pending) > 1 else changes
    rows = stamp_audit(add_token_values(latest, contracts, prices, cfg), cfg.now, cfg.run_id)
    replace_events(spark, paths.table, rows, changes, dates)
    after(hours)
    spark.createDataFrame([(pending[-1],)], APPLIED).coalesce(1).write.mode("append").parquet(paths.applied)


def _drain(spark: SparkSession, landing: dict[str, str], paths: BridgeStreamPaths, dimensions: Dimensions, cfg: BridgeConfig,
           max_files_per_trigger: int | None, after: Callable[[DataFrame], None] = lambda hours: None) -> None:
    _, _, chains = dimensions()
    events = latest_events(feed_stream(spark, landing, max_files_per_trigger), chains, cfg)
    landed = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            land(spark, batch, paths.changes, batch_id)
            landed.append(batch_id)

    run_available(events, paths.checkpoint, handle, f"bridge_{abs(hash(paths.table)) % 10**8}", "update")
    apply_changes(spark, paths, dimensions, cfg, after)
    for batch_id in landed:
        remove_path(spark, f"{paths.changes}/{BATCH_COLUMN}={batch_id}")


def bridge_activity_stream(spark: SparkSession, landing: dict[str, str], table: str,
                           dimensions: Dimensions, cfg: BridgeConfig,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the feed streams into the silver table; returns the stored table."""
    _drain(spark, landing, BridgeStreamPaths(table), dimensions, cfg, max_files_per_trigger)
    return read_silver(spark, table)


def bridge_hourly_usd_stream(spark: SparkSession, landing: dict[str, str], table: str,
                             dimensions: Dimensions, variants: Callable[[], DataFrame],
                             cfg: BridgeConfig, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the feed streams into silver and keep the hourly USD rollup of the
    public view current; hours touched by a batch are re-derived in full."""
    paths = BridgeStreamPaths(table)

    def roll_up(hours: DataFrame) -> None:
        dates = [r[0] for r in hours.select(F.to_date("hour")).distinct().collect()]
        silver = spark.read.parquet(paths.table).filter(F.col(PARTITION_COLUMN).isin(dates))
        gold = ez_bridge_activity(silver.select(*schemas.SILVER_COLUMNS), variants(),
                                  cfg.usd_cap, cfg.broadcast_row_limit)
        rolled = (hourly_usd(gold).join(hours, "hour", "left_semi")
                  .withColumn("hour_date", F.to_date("hour")))
        replace_rows(spark, paths.hourly, rolled, hours, ["hour"], partition_col="hour_date")

    _drain(spark, landing, paths, dimensions, cfg, max_files_per_trigger, roll_up)
    return spark.read.parquet(paths.hourly).select("hour", "destination_chain", "transfers",
                                                   "amount_usd")
