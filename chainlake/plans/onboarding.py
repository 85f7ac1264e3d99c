"""Adding the history of another bridge protocol to the stored silver table.

A new protocol names destination chains unreliably: by an id, a name, or neither as the
chain dimension has them.  Each event gets the one chain that fits best, where the
recurring loads give one candidate row per match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.config import BridgeConfig
from chainlake.operators.joins import is_small
from chainlake.plans.bridge import FRESH, add_token_values, finalize, normalize_feed, read_silver
from chainlake.plans.incremental import apply_batch


def _best_chain(chains: DataFrame, key: Column, alias: str, home_chain: str) -> DataFrame:
    """Per match key its best chain other than the home chain: smallest name, then id."""
    name = F.lower("chain")
    best = F.min(F.when(name != home_chain, F.struct(name.alias("name"), F.col("chain_id").isNull().alias("no_id"), "chain_id")))
    return chains.filter(key.isNotNull()).groupBy(key.alias(f"__{alias}")).agg(best.alias(f"__by_{alias}"), F.lit(True).alias(f"__knows_{alias}"))


def resolve_best_destination(rows: DataFrame, chains: DataFrame, cfg: BridgeConfig) -> DataFrame:
    """One destination per event: a chain with its id before one with its name; an event
    that fits no chain keeps its own, one that fits only the home chain is dropped."""
    by_id = _best_chain(chains, F.col("chain_id").cast("string"), "id", cfg.home_chain)
    by_name = _best_chain(chains, F.lower("chain"), "name", cfg.home_chain)
    if is_small(chains, cfg.broadcast_row_limit):
        by_id, by_name = F.broadcast(by_id), F.broadcast(by_name)
    matched = (rows.join(by_id, F.col("destination_chain_id") == F.col("__id"), "left")
                   .join(by_name, F.lower("destination_chain") == F.col("__name"), "left"))
    best = F.coalesce("__by_id", "__by_name")
    only_home = best.isNull() & (F.col("__knows_id").isNotNull() | F.col("__knows_name").isNotNull())
    return (matched.filter(~only_home)
                   .withColumn("destination_chain_id", F.coalesce(best["chain_id"].cast("string"), "destination_chain_id"))
                   .withColumn("destination_chain", F.coalesce(best["name"], F.lower("destination_chain")))
                   .select(*rows.columns, F.lit(0).alias("__match")))


def add_feed(spark: SparkSession, target_path: str, feed: DataFrame, contracts: DataFrame, prices: DataFrame,
             chains: DataFrame, cfg: BridgeConfig) -> DataFrame:
    """Load all of ``feed`` into the stored silver table; returns the new state.

    Only stored rows of the feed's own platform, version and blocks are replaced, so a
    second run changes nothing but write stamps.  Symbols that the feed names itself fill
    in for tokens without one.
    """
    rows = normalize_feed(feed)
    platforms = [r[0] for r in rows.select("platform").distinct().collect()]
    cfg = cfg.with_(own_symbols=(*cfg.own_symbols, *platforms))
    resolved = resolve_best_destination(rows, chains, cfg)
    enriched = add_token_values(resolved, contracts, prices, cfg).withColumn("__branch", F.lit(FRESH))
    apply_batch(spark, target_path, finalize(enriched, cfg, to_store=True))
    return read_silver(spark, target_path)
