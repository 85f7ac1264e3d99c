"""Silver cross-chain bridge activity.

Both protocol feeds are normalised to one shape, unioned, enriched with token
metadata, the token's hourly price and a resolved destination chain, filtered
of transfers to the home chain and reduced to the latest version of each
event.  The plan is one lazy DataFrame; the only shuffle on the fact rows is
the per-event deduplication, because every dimension whose size is bounded
by the token or chain universe is broadcast after a row-count check.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake import schemas
from chainlake.clock import max_timestamp, ts_lit
from chainlake.config import BridgeConfig, default_run_id
from chainlake.functions.keys import surrogate_key
from chainlake.functions.money import scale_amount, usd_value
from chainlake.functions.timeparts import hour_of
from chainlake.operators.dedup import latest_per_key, latest_whole_rows
from chainlake.operators.joins import broadcast_if_small, is_small
from chainlake.sources.tables import read_table
from chainlake.sqltext import round2

# Feed name (as used for replays) -> stored table name.
FEED_TABLES = {"layerzero_v2": "feed_layerzero", "stargate_v2": "feed_stargate"}

# Rank of the branch a candidate row comes from; larger wins a tie on arrival.
FRESH, HEALED, REVERIFIED, CARRIED = 3, 2, 1, 0

GROUP_KEY = ["block_number", "platform", "version"]

ENRICHED_COLUMNS = [c for c in schemas.SILVER_COLUMNS
                    if c not in ("complete_bridge_activity_id", "inserted_timestamp",
                                 "modified_timestamp", "_invocation_id")]


def read_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Each protocol feed, read with its declared schema."""
    return {name: read_table(spark, root, table) for name, table in FEED_TABLES.items()}


def normalize_feed(df: DataFrame) -> DataFrame:
    """One feed in the common shape: text chain id, double amount, ``_id`` and arrival.

    A feed that carries its own token symbol keeps it; the others get NULL.
    """
    symbol = F.col("token_symbol") if "token_symbol" in df.columns else F.lit(None).cast("string")
    return df.select(
        "block_number", "block_timestamp", "origin_from_address", "origin_to_address",
        "origin_function_signature", "tx_hash", "event_index", "bridge_address", "event_name",
        "platform", "version", "sender", "receiver", "destination_chain_receiver",
        F.col("destination_chain_id").cast("string").alias("destination_chain_id"),
        "destination_chain", "token_address", symbol.alias("token_symbol"),
        F.col("amount_unadj").cast("double").alias("amount_unadj"),
        F.col("_log_id").alias("_id"),
        F.col("inserted_timestamp").alias("_inserted_timestamp"),
    )


def union_feeds(feeds: list[DataFrame]) -> DataFrame:
    """``UNION ALL`` of normalised feeds."""
    return reduce(DataFrame.unionByName, feeds)


def _pair(df_platform: Column, df_version: Column) -> Column:
    return F.concat(df_platform, F.lit("-"), df_version)


def _chain_matches(chains: DataFrame, key: Column, alias: str) -> DataFrame:
    """Chain rows grouped by one match key: ``key -> [struct(rid, id, chain)]``.

    ``rid`` numbers the dimension rows (repeats included), so a row matched
    by id and by name is recognised as the same match.
    """
    numbered = chains.withColumn(
        "__rid", F.row_number().over(Window.partitionBy("chain_id", "chain").orderBy("chain_id")))
    return (numbered.filter(key.isNotNull())
                    .groupBy(key.alias(f"__{alias}_key"))
                    .agg(F.collect_list(F.struct(
                        F.xxhash64("chain_id", "chain", "__rid").alias("rid"),
                        F.col("chain_id").cast("string").alias("chain_id"),
                        F.col("chain").alias("chain"))).alias(f"__{alias}_matches")))


def resolve_destination(rows: DataFrame, chains: DataFrame, cfg: BridgeConfig) -> DataFrame:
    """Destination id and lower-cased name, adding ``__match`` (2 id, 1 name, 0 none).

    Trusted platform-version pairs keep their own values.  Other rows take
    every chain row whose id equals theirs as text or whose name equals theirs
    ignoring case (one output row per matching chain row), falling back to
    their own values.  The disjunctive join is evaluated as two equi-joins
    against the chain rows grouped by id and by lower-cased name, so the feed
    is scanned once and no nested-loop join is needed.
    """
    trusted = F.coalesce(_pair(F.col("platform"), F.col("version")).isin(list(cfg.trusted)),
                         F.lit(False))
    by_id = _chain_matches(chains, F.col("chain_id").cast("string"), "id")
    by_name = _chain_matches(chains, F.lower("chain"), "name")
    # Both groupings have at most as many rows as the chain table: one count decides.
    if is_small(chains, cfg.broadcast_row_limit):
        by_id, by_name = F.broadcast(by_id), F.broadcast(by_name)
    probe = (rows.withColumn("__trusted", trusted)
                 .withColumn("__id_probe", F.when(~F.col("__trusted"), F.col("destination_chain_id")))
                 .withColumn("__name_probe",
                             F.when(~F.col("__trusted"), F.lower("destination_chain"))))
    joined = (probe.join(by_id, probe["__id_probe"] == by_id["__id_key"], "left")
                   .join(by_name, probe["__name_probe"] == by_name["__name_key"], "left"))
    empty = F.array().cast("array<struct<rid:bigint,chain_id:string,chain:string>>")
    id_matches = F.coalesce("__id_matches", empty)
    id_rids = F.transform(id_matches, lambda m: m["rid"])
    name_only = F.filter(F.coalesce("__name_matches", empty),
                         lambda m: ~F.array_contains(id_rids, m["rid"]))
    tagged = F.concat(F.transform(id_matches, lambda m: F.struct(m.alias("m"), F.lit(2).alias("k"))),
                      F.transform(name_only, lambda m: F.struct(m.alias("m"), F.lit(1).alias("k"))))
    exploded = joined.withColumn("__cand", F.explode_outer(tagged))
    dest_id = F.when(F.col("__trusted"), F.col("destination_chain_id")).otherwise(
        F.coalesce(F.col("__cand.m.chain_id"), F.col("destination_chain_id")))
    dest_name = F.when(F.col("__trusted"), F.lower("destination_chain")).otherwise(
        F.lower(F.coalesce(F.col("__cand.m.chain"), F.col("destination_chain"))))
    return (exploded.withColumn("destination_chain_id", dest_id)
                    .withColumn("destination_chain", dest_name)
                    .withColumn("__match", F.coalesce(F.col("__cand.k"), F.lit(0)))
                    .select(*rows.columns, "__match"))


def token_metadata(contracts: DataFrame) -> DataFrame:
    return contracts.select(F.col("contract_address").alias("__c_address"),
                            F.col("token_symbol").alias("__c_symbol"),
                            F.col("token_decimals").alias("__c_decimals"))


def join_token_metadata(rows: DataFrame, contracts: DataFrame, cfg: BridgeConfig) -> DataFrame:
    """Left join on the exact token address (case matters)."""
    dim = broadcast_if_small(token_metadata(contracts), cfg.broadcast_row_limit)
    return rows.join(dim, rows["token_address"] == dim["__c_address"], "left").drop("__c_address")


def hourly_price_dim(prices: DataFrame) -> DataFrame:
    return prices.select(F.col("token_address").alias("__p_token"), F.col("hour").alias("__p_hour"),
                         F.col("price").alias("__p_price"),
                         F.col("is_verified").alias("__p_verified"))


def join_hourly_price(rows: DataFrame, prices: DataFrame, cfg: BridgeConfig,
                      ts_col: str = "block_timestamp") -> DataFrame:
    """Left join on token and the hour containing the event; no nearest hour."""
    dim = broadcast_if_small(hourly_price_dim(prices), cfg.broadcast_row_limit)
    cond = (rows["token_address"] == dim["__p_token"]) & (hour_of(rows[ts_col]) == dim["__p_hour"])
    return rows.join(dim, cond, "left").drop("__p_token", "__p_hour")


def enrich(rows: DataFrame, contracts: DataFrame, prices: DataFrame, chains: DataFrame,
           cfg: BridgeConfig) -> DataFrame:
    """Normalised feed rows -> enriched rows (all silver columns but the audit ones)."""
    return add_token_values(resolve_destination(rows, chains, cfg), contracts, prices, cfg)


def add_token_values(resolved: DataFrame, contracts: DataFrame, prices: DataFrame, cfg: BridgeConfig) -> DataFrame:
    """Rows with a resolved destination -> enriched rows: token fields, amount and USD value."""
    with_meta = join_token_metadata(resolved, contracts, cfg)
    with_price = join_hourly_price(with_meta, prices, cfg)
    symbol = (F.when(F.col("platform").isin(list(cfg.own_symbols)), F.coalesce("__c_symbol", "token_symbol"))
               .otherwise(F.col("__c_symbol")))
    amount = scale_amount(F.col("amount_unadj"), F.col("__c_decimals"))
    return (with_price
            .withColumn("token_symbol", symbol)
            .withColumn("token_decimals", F.col("__c_decimals"))
            .withColumn("amount", amount)
            .withColumn("amount_usd", usd_value(F.col("amount"), F.col("__p_price"),
                                                F.col("__c_decimals")))
            .withColumn("token_is_verified", F.col("__p_verified"))
            .select(*ENRICHED_COLUMNS, "__match"))


def exclude_home_chain(df: DataFrame, home_chain: str) -> DataFrame:
    """Drop transfers to the home chain and those with no destination."""
    return df.filter(F.col("destination_chain") != F.lit(home_chain))


# What makes one version of an event the later one, most important first.
VERSION_ORDER = ("_inserted_timestamp", "__branch", "__match", "destination_chain", "destination_chain_id")


def latest_per_event(candidates: DataFrame, whole_rows_up_to: int | None = None) -> DataFrame:
    """One row per ``_id``: newest arrival; then fresh over repaired over carried
    rows (``__branch``); then an id match over a name match; then the greatest
    destination, in which alone the rows of one event can still differ.

    With ``whole_rows_up_to``, rows of events that come once are not shuffled, if at
    most so many events come again."""
    order = [F.col(c) for c in VERSION_ORDER]
    if whole_rows_up_to is None:
        return latest_per_key(candidates, ["_id"], order)
    return latest_whole_rows(candidates, ["_id"], order, whole_rows_up_to)


def stamp_audit(df: DataFrame, now: datetime, run_id: str) -> DataFrame:
    """Surrogate key, write times and run id; the verified flag defaults to false."""
    return (df.withColumn("token_is_verified", F.coalesce("token_is_verified", F.lit(False)))
              .withColumn("complete_bridge_activity_id", surrogate_key(F.col("_id")))
              .withColumn("inserted_timestamp", ts_lit(now))
              .withColumn("modified_timestamp", ts_lit(now))
              .withColumn("_invocation_id", F.lit(run_id))
              .select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SILVER.fields]))


def finalize(candidates: DataFrame, cfg: BridgeConfig, to_store: bool = False) -> DataFrame:
    """Home-chain filter, per-event deduplication and audit stamps.

    ``to_store`` is for rows that are written with all their columns: the candidates are
    read once more to find the repeated events, and only these are shuffled.
    """
    latest = latest_per_event(exclude_home_chain(candidates, cfg.home_chain), cfg.broadcast_row_limit if to_store else None)
    return stamp_audit(latest, cfg.now, cfg.run_id)


def bridge_activity(feeds: dict[str, DataFrame], contracts: DataFrame, prices: DataFrame,
                    chains: DataFrame, cfg: BridgeConfig, to_store: bool = False) -> DataFrame:
    """Silver rows from whole feeds (a full refresh), as one lazy plan; ``to_store`` as
    in :func:`finalize`."""
    rows = union_feeds([normalize_feed(df) for df in feeds.values()])
    fresh = enrich(rows, contracts, prices, chains, cfg).withColumn("__branch", F.lit(FRESH))
    return finalize(fresh, cfg, to_store)


def latest_feed_arrival(feeds: dict[str, DataFrame]) -> datetime | None:
    """The newest arrival time over all feeds, the default clock of a replayed run."""
    arrivals = union_feeds([df.select("inserted_timestamp") for df in feeds.values()])
    return max_timestamp(arrivals, "inserted_timestamp")


def config_for(feeds: dict[str, DataFrame], now: datetime | None = None,
               run_id: str | None = None, **params) -> BridgeConfig:
    """A config whose clock defaults to the latest feed arrival."""
    now = now or latest_feed_arrival(feeds)
    return BridgeConfig(now=now, run_id=run_id or default_run_id(now), **params)


def load_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Feeds and dimensions of the bridge jobs, by logical name."""
    return {
        "feeds": read_feeds(spark, root),
        "contracts": read_table(spark, root, "token_contracts"),
        "prices": read_table(spark, root, "hourly_prices"),
        "chains": read_table(spark, root, "chain_dim"),
    }


def silver_from_tables(spark: SparkSession, root: str, now: datetime | None = None,
                       run_id: str | None = None, to_store: bool = False, **params) -> DataFrame:
    """Silver rows of a full refresh over the tables under ``root`` (not stored)."""
    from chainlake.session import prepare_session
    prepare_session(spark)
    inp = load_inputs(spark, root)
    cfg = config_for(inp["feeds"], now, run_id, **params)
    return bridge_activity(inp["feeds"], inp["contracts"], inp["prices"], inp["chains"], cfg, to_store)


# Reference SQL (DuckDB) of a full refresh, over views named after the tables.
# The clock is the latest feed arrival and the run id is derived from it.
_FEED_SELECT = """
    SELECT block_number, block_timestamp, origin_from_address, origin_to_address,
           origin_function_signature, tx_hash, event_index, bridge_address, event_name,
           platform, version, sender, receiver, destination_chain_receiver,
           CAST(destination_chain_id AS VARCHAR) AS destination_chain_id, destination_chain,
           token_address, CAST(NULL AS VARCHAR) AS token_symbol,
           CAST(amount_unadj AS DOUBLE) AS amount_unadj, _log_id AS _id,
           inserted_timestamp AS _inserted_timestamp
    FROM {table} WHERE {where}"""

RUN_CLOCK_SQL = """
    SELECT max(inserted_timestamp) AS now,
           'run-' || strftime(max(inserted_timestamp), '%Y%m%dT%H%M%SZ') AS run_id
    FROM (SELECT inserted_timestamp FROM feed_layerzero
          UNION ALL SELECT inserted_timestamp FROM feed_stargate)"""

BRIDGE_ENRICHED_SQL = f"""
    SELECT f.block_number, f.block_timestamp, f.origin_from_address, f.origin_to_address,
           f.origin_function_signature, f.tx_hash, f.event_index, f.bridge_address,
           f.event_name, f.platform, f.version, f.sender, f.receiver,
           f.destination_chain_receiver,
           CASE WHEN f.trusted THEN f.destination_chain_id
                ELSE COALESCE(CAST(d.chain_id AS VARCHAR), f.destination_chain_id) END
               AS destination_chain_id,
           CASE WHEN f.trusted THEN lower(f.destination_chain)
                ELSE lower(COALESCE(d.chain, f.destination_chain)) END AS destination_chain,
           f.token_address,
           CASE WHEN f.platform = 'axelar' THEN COALESCE(c.token_symbol, f.token_symbol)
                ELSE c.token_symbol END AS token_symbol,
           c.token_decimals,
           f.amount_unadj,
           CASE WHEN c.token_decimals IS NOT NULL
                THEN f.amount_unadj / pow(10, c.token_decimals) ELSE f.amount_unadj END AS amount,
           CASE WHEN c.token_decimals IS NOT NULL AND p.price IS NOT NULL
                THEN {round2("(f.amount_unadj / pow(10, c.token_decimals)) * p.price")} END
               AS amount_usd,
           p.is_verified AS token_is_verified,
           f._id, f._inserted_timestamp,
           CASE WHEN CAST(d.chain_id AS VARCHAR) = f.destination_chain_id THEN 2
                WHEN d.chain IS NOT NULL THEN 1 ELSE 0 END AS match_rank
    FROM (SELECT *, COALESCE(platform || '-' || version IN ('layerzero-v2', 'stargate-v2'), false)
                      AS trusted
          FROM {{rows}}) f
    LEFT JOIN chain_dim d
      ON NOT f.trusted
     AND (CAST(d.chain_id AS VARCHAR) = f.destination_chain_id
          OR lower(d.chain) = lower(f.destination_chain))
    LEFT JOIN {{contracts}} c ON f.token_address = c.contract_address
    LEFT JOIN {{prices}} p
      ON f.token_address = p.token_address AND date_trunc('hour', f.block_timestamp) = p.hour"""

SILVER_SQL = """
    SELECT e.block_number, e.block_timestamp, e.origin_from_address, e.origin_to_address,
           e.origin_function_signature, e.tx_hash, e.event_index, e.bridge_address,
           e.event_name, e.platform, e.version, e.sender, e.receiver,
           e.destination_chain_receiver, e.destination_chain_id, e.destination_chain,
           e.token_address, e.token_symbol, e.token_decimals, e.amount_unadj, e.amount,
           e.amount_usd, COALESCE(e.token_is_verified, false) AS token_is_verified,
           e._id, e._inserted_timestamp,
           md5(COALESCE(e._id, '_dbt_utils_surrogate_key_null_')) AS complete_bridge_activity_id,
           k.now AS inserted_timestamp, k.now AS modified_timestamp, k.run_id AS _invocation_id
    FROM {enriched} e CROSS JOIN run_clock k
    WHERE e.destination_chain <> 'kestrel'
    QUALIFY row_number() OVER (PARTITION BY e._id
                               ORDER BY e._inserted_timestamp DESC, e.match_rank DESC) = 1"""


def silver_ctes(name: str = "silver", layerzero_where: str = "true",
                stargate_where: str = "true", contracts: str = "token_contracts",
                prices: str = "hourly_prices") -> list[tuple[str, str]]:
    """CTEs computing a full refresh as relation ``name`` (reference SQL).

    The optional conditions restrict the feed rows, and other relations can
    stand in for the dimensions, to express a load over part of the input.
    """
    rows = (_FEED_SELECT.format(table="feed_layerzero", where=layerzero_where)
            + "\n    UNION ALL" + _FEED_SELECT.format(table="feed_stargate", where=stargate_where))
    return [(f"{name}_feed_rows", rows), ("run_clock", RUN_CLOCK_SQL),
            (f"{name}_enriched", BRIDGE_ENRICHED_SQL.format(
                rows=f"{name}_feed_rows", contracts=contracts, prices=prices)),
            (name, SILVER_SQL.format(enriched=f"{name}_enriched"))]


SILVER_CTES = silver_ctes()


def run_bridge_activity_full_load(spark: SparkSession, root: str, target: str | None = None,
                                  now: datetime | None = None,
                                  run_id: str | None = None) -> DataFrame:
    """Rebuild the stored silver table in full from the tables under ``root``.

    The table is written to ``target`` (by default a new folder below the
    session's checkpoint directory), partitioned by block date, sorted by
    platform, with Bloom filters on the searchable columns; the stored rows
    are returned.
    """
    from chainlake.session import new_work_dir
    from chainlake.sources.store import write_clustered
    silver = silver_from_tables(spark, root, now, run_id, to_store=True)
    target = target or new_work_dir(spark, "silver_bridge_activity")
    write_clustered(silver, target)
    return read_silver(spark, target)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """The stored silver table, in its declared column order."""
    return spark.read.schema(schemas.SILVER).parquet(path).select(*schemas.SILVER_COLUMNS)
