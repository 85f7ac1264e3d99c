"""Repairing stored silver rows whose token metadata or price arrived late.

A heal run is an incremental run with two more candidate branches, both
computed from the stored state before the run:

* stale groups: groups holding a row older than the cutoff whose decimals are
  missing although the contract index now has them (recently), or whose USD
  value is missing although a price for its token and hour has since
  arrived.  All stored rows of those groups are re-enriched from the current
  dimensions, keeping arrival time and destination;
* re-verified tokens: tokens whose verification changed recently.  Their
  stored rows are re-priced from the stored amount.

Every candidate then goes through the same home-chain filter, per-event
deduplication (fresh over healed over re-verified over carried rows) and
group replacement as a plain incremental run.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake import schemas
from chainlake.clock import ts_lit
from chainlake.config import BridgeConfig
from chainlake.functions.money import scale_amount, usd_value
from chainlake.functions.timeparts import hour_of
from chainlake.operators.joins import broadcast_if_small
from chainlake.plans.bridge import (CARRIED, ENRICHED_COLUMNS, GROUP_KEY, HEALED, REVERIFIED,
                                    bridge_activity, finalize, join_hourly_price,
                                    join_token_metadata, read_silver)
from chainlake.plans.incremental import apply_batch, fresh_batch, high_watermark
from chainlake.session import materialise
from chainlake.sources.store import write_clustered
from chainlake.sources.tables import read_target

EPOCH = datetime(1970, 1, 1)


def recent_rows(df: DataFrame, col: str, now: datetime, horizon: timedelta) -> DataFrame:
    """Rows that arrived strictly after ``now - horizon``."""
    return df.filter(F.col(col) > ts_lit(now - horizon))


def missing_decimals_groups(target: DataFrame, contracts: DataFrame, cutoff: datetime,
                            now: datetime, horizon: timedelta) -> DataFrame:
    """Groups with an old row lacking decimals that the contract index now has."""
    known = (recent_rows(contracts.filter(F.col("token_decimals").isNotNull()),
                         "_inserted_timestamp", now, horizon)
             .select(F.col("contract_address").alias("__address")).distinct())
    old = target.filter(F.col("token_decimals").isNull()
                        & (F.col("_inserted_timestamp") < ts_lit(cutoff)))
    return (old.join(known, old["token_address"] == known["__address"], "left_semi")
               .select(*GROUP_KEY).distinct())


def missing_price_groups(target: DataFrame, token_prices: DataFrame, cutoff: datetime,
                         now: datetime, horizon: timedelta) -> DataFrame:
    """Groups with an old unpriced row whose token and hour now have a price."""
    priced = (recent_rows(token_prices.filter(F.col("price").isNotNull()),
                          "_inserted_timestamp", now, horizon)
              .select(F.col("token_address").alias("__token"), F.col("hour").alias("__hour"))
              .distinct())
    old = target.filter(F.col("amount_usd").isNull()
                        & (F.col("_inserted_timestamp") < ts_lit(cutoff)))
    cond = (old["token_address"] == priced["__token"]) & (hour_of(old["block_timestamp"])
                                                          == priced["__hour"])
    return old.join(priced, cond, "left_semi").select(*GROUP_KEY).distinct()


def heal_candidates(target: DataFrame, contracts: DataFrame, token_prices: DataFrame,
                    cutoff: datetime, now: datetime,
                    horizon: timedelta = timedelta(days=14)) -> DataFrame:
    """Which stored groups a heal run would repair, and why."""
    decimals = missing_decimals_groups(target, contracts, cutoff, now, horizon)
    price = missing_price_groups(target, token_prices, cutoff, now, horizon)
    return (decimals.withColumn("reason", F.lit("decimals"))
                    .unionByName(price.withColumn("reason", F.lit("price"))))


def rows_in_groups(target: DataFrame, groups: DataFrame) -> DataFrame:
    return target.join(groups, GROUP_KEY, "left_semi")


def _stored_candidates(rows: DataFrame, branch: int) -> DataFrame:
    return rows.select(*ENRICHED_COLUMNS).withColumn("__match", F.lit(0)) \
               .withColumn("__branch", F.lit(branch))


def heal_groups(target: DataFrame, groups: DataFrame, contracts: DataFrame, prices: DataFrame,
                cfg: BridgeConfig) -> DataFrame:
    """Re-enrich every stored row of the given groups from current dimensions.

    Symbol and decimals come from the contract index (no feed-symbol fallback),
    USD is left unrounded; arrival time and destination are kept.
    """
    rows = rows_in_groups(target, groups).drop("token_symbol", "token_decimals", "amount",
                                                "amount_usd", "token_is_verified")
    with_meta = join_token_metadata(rows, contracts, cfg)
    with_price = join_hourly_price(with_meta, prices, cfg)
    healed = (with_price
              .withColumn("token_symbol", F.col("__c_symbol"))
              .withColumn("token_decimals", F.col("__c_decimals"))
              .withColumn("amount", scale_amount(F.col("amount_unadj"), F.col("__c_decimals")))
              .withColumn("amount_usd", usd_value(F.col("amount"), F.col("__p_price"),
                                                  F.col("__c_decimals"), rounded=False))
              .withColumn("token_is_verified", F.col("__p_verified")))
    return _stored_candidates(healed, HEALED)


def reverified_tokens(metadata: DataFrame, now: datetime,
                      horizon: timedelta = timedelta(days=10)) -> DataFrame:
    """Tokens whose verification changed strictly within ``horizon`` (NULL is 1970)."""
    changed = F.coalesce(F.col("is_verified_modified_timestamp"), ts_lit(EPOCH))
    return (metadata.filter(changed > ts_lit(now - horizon))
                    .select(F.col("token_address").alias("__token"))
                    .filter(F.col("__token").isNotNull()).distinct())


def heal_reverified(target: DataFrame, tokens: DataFrame, prices: DataFrame,
                    cfg: BridgeConfig) -> DataFrame:
    """Re-price stored rows of re-verified tokens from their stored amount."""
    rows = (target.join(tokens, target["token_address"] == tokens["__token"], "left_semi")
                  .drop("amount_usd", "token_is_verified"))
    with_price = join_hourly_price(rows, prices, cfg)
    repriced = (with_price
                .withColumn("amount_usd", usd_value(F.col("amount"), F.col("__p_price"),
                                                    F.col("token_decimals"), rounded=False))
                .withColumn("token_is_verified", F.col("__p_verified")))
    return _stored_candidates(repriced, REVERIFIED)


def heal_batch(target: DataFrame, feeds: dict[str, DataFrame], contracts: DataFrame,
               prices: DataFrame, chains: DataFrame, token_prices: DataFrame,
               metadata: DataFrame, cutoff: datetime, cfg: BridgeConfig) -> DataFrame:
    """All candidate rows of a heal run, before filtering and deduplication."""
    fresh = fresh_batch(feeds, contracts, prices, chains, cutoff, cfg)
    stale = (missing_decimals_groups(target, contracts, cutoff, cfg.now, cfg.heal_horizon)
             .unionByName(missing_price_groups(target, token_prices, cutoff, cfg.now,
                                               cfg.heal_horizon))
             .distinct())
    stale = broadcast_if_small(materialise(stale, "stale_groups"), cfg.broadcast_row_limit)
    healed = heal_groups(target, stale, contracts, prices, cfg)
    tokens = reverified_tokens(metadata, cfg.now, cfg.reverify_horizon)
    repriced = heal_reverified(target, tokens, prices, cfg)
    candidates = fresh.rows.unionByName(healed).unionByName(repriced)
    if cfg.complete_groups:
        # Re-pricing emits one token's rows, but replacing a group deletes all
        # of it: carry the group's other stored rows unless it is reloaded.
        carried_groups = (repriced.select(*GROUP_KEY).distinct()
                          .join(fresh.groups, GROUP_KEY, "left_anti")
                          .join(stale, GROUP_KEY, "left_anti"))
        carried = rows_in_groups(target, broadcast_if_small(materialise(carried_groups, "carried_groups"), cfg.broadcast_row_limit))
        candidates = candidates.unionByName(_stored_candidates(carried, CARRIED))
    return candidates


def bridge_activity_heal(spark: SparkSession, target_path: str, feeds: dict[str, DataFrame],
                         contracts: DataFrame, prices: DataFrame, chains: DataFrame,
                         token_prices: DataFrame, metadata: DataFrame,
                         cfg: BridgeConfig) -> DataFrame:
    """An incremental run that also repairs late metadata and prices.

    Runs between stream triggers, never alongside one: it reads the stored
    state once and replaces the groups it touches.
    """
    stored = read_target(spark, target_path, schemas.SILVER)
    cutoff = high_watermark(stored, cfg) if stored is not None else None
    if cutoff is None:
        write_clustered(bridge_activity(feeds, contracts, prices, chains, cfg, to_store=True), target_path)
        return read_silver(spark, target_path)
    candidates = heal_batch(stored, feeds, contracts, prices, chains, token_prices, metadata,
                            cutoff, cfg)
    apply_batch(spark, target_path, finalize(candidates, cfg, to_store=True))
    return read_silver(spark, target_path)


def run_heal_candidates(spark: SparkSession, root: str, now: datetime | None = None,
                        cutoff: datetime | None = None,
                        heal_horizon: timedelta = timedelta(days=14)) -> DataFrame:
    """Preview a heal run against a full refresh of the tables under ``root``.

    ``now`` defaults to the latest feed arrival and ``cutoff`` to the latest
    stored arrival minus the four-hour lookback.  Nothing is written.
    """
    from chainlake.clock import max_timestamp
    from chainlake.plans.bridge import latest_feed_arrival, read_feeds, silver_from_tables
    from chainlake.session import prepare_session
    from chainlake.sources.tables import read_table
    prepare_session(spark)
    now = now or latest_feed_arrival(read_feeds(spark, root))
    silver = silver_from_tables(spark, root, now)
    if cutoff is None:
        latest = max_timestamp(silver, "_inserted_timestamp")
        cutoff = latest - timedelta(hours=4) if latest else now
    return heal_candidates(silver, read_table(spark, root, "token_contracts"),
                           read_table(spark, root, "price_arrivals"), cutoff, now, heal_horizon)


HEAL_CANDIDATES_SQL = """
WITH cut AS (SELECT max(_inserted_timestamp) - INTERVAL 4 HOUR AS cutoff FROM silver),
old AS (SELECT s.* FROM silver s, cut WHERE s._inserted_timestamp < cut.cutoff)
SELECT DISTINCT o.block_number, o.platform, o.version, 'decimals' AS reason
FROM old o JOIN token_contracts c ON o.token_address = c.contract_address
WHERE o.token_decimals IS NULL AND c.token_decimals IS NOT NULL
  AND c._inserted_timestamp > (SELECT now FROM run_clock) - INTERVAL 14 DAY
UNION ALL
SELECT DISTINCT o.block_number, o.platform, o.version, 'price' AS reason
FROM old o JOIN price_arrivals p
  ON o.token_address = p.token_address AND date_trunc('hour', o.block_timestamp) = p.hour
WHERE o.amount_usd IS NULL AND p.price IS NOT NULL
  AND p._inserted_timestamp > (SELECT now FROM run_clock) - INTERVAL 14 DAY"""
