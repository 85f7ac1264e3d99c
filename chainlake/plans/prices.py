"""Prices and asset metadata: hourly OHLC from ticks, one price per asset and
hour from provider arrivals, gaps in price series, provider metadata versions,
and the contract dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.functions.timeparts import hour_of
from chainlake.operators.dedup import descending_text, latest_per_key
from chainlake.plans.chain import fact_traces
from chainlake.session import prepare_session, work_root
from chainlake.sources.tables import read_table

HOUR_SECONDS = 3600


def fact_prices_ohlc_hourly(ticks: DataFrame) -> DataFrame:
    """Open, high, low, close per asset and hour from ``(asset, ts, price, tick_id)`` ticks.

    Open is the earliest tick (ties: smallest id, then smallest price); close
    the latest (ties: largest id, then largest price).  All four come from
    one partial aggregate per (asset, hour).
    """
    t = ticks.withColumn("hour", hour_of(F.col("ts")))
    agg = (t.groupBy("asset", "hour")
            .agg(F.min(F.struct("ts", "tick_id", "price")).alias("__open"),
                 F.max(F.struct("ts", "tick_id", "price")).alias("__close"),
                 F.max("price").alias("high"), F.min("price").alias("low"),
                 F.count(F.lit(1)).alias("ticks")))
    return agg.select("asset", "hour", F.col("__open.price").alias("open"), "high", "low",
                      F.col("__close.price").alias("close"), "ticks")


def ez_prices_hourly(price_arrivals: DataFrame) -> DataFrame:
    """One price per (token address as stored, hour): the latest arrival;
    ties by provider ascending, then highest price."""
    rows = price_arrivals.filter(F.col("price").isNotNull() & F.col("hour").isNotNull())
    provider_desc = descending_text(F.col("provider"))
    best = F.max(F.struct(F.col("_inserted_timestamp").alias("__ins"), provider_desc.alias("__p"),
                          F.col("price").alias("__price"),
                          F.struct("price", "provider", "symbol", "_inserted_timestamp")
                          .alias("__row")))
    agg = (rows.groupBy("token_address", "hour")
               .agg(best.alias("__best"), F.count(F.lit(1)).alias("revisions")))
    return agg.select("token_address", "hour", "__best.__row.price", "__best.__row.provider",
                      "__best.__row.symbol", F.col("token_address").isNull().alias("is_native"),
                      "__best.__row._inserted_timestamp", "revisions")


def price_gaps(prices: DataFrame) -> DataFrame:
    """Runs of missing whole hours inside each token's priced span.

    Windows are per token over its own hours, bounded by time span, not data.
    """
    priced = (prices.filter(F.col("price").isNotNull())
                    .select("token_address", F.col("hour")).distinct())
    w = Window.partitionBy("token_address").orderBy("hour")
    nxt = priced.withColumn("__next", F.lead("hour").over(w))
    step = (F.unix_seconds(F.col("__next")) - F.unix_seconds(F.col("hour"))) / HOUR_SECONDS
    gaps = nxt.filter(step > 1)
    return gaps.select("token_address",
                       (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
                       (F.col("__next") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
                       (step - 1).cast("long").alias("missing_hours"))


def dim_asset_metadata(metadata: DataFrame) -> DataFrame:
    """The latest record per provider and lower-cased address (NULL is the native asset)."""
    keyed = metadata.withColumn("__address", F.lower("token_address"))
    best = latest_per_key(keyed, ["provider", "__address"],
                          order=[F.col("_inserted_timestamp")],
                          tiebreak=[F.col("is_verified"), F.col("symbol"), F.col("name"), F.col("decimals"),
                                    F.col("is_verified_modified_timestamp")])
    return best.select("provider", F.col("__address").alias("token_address"), "symbol", "name",
                       "decimals", "is_verified", "is_verified_modified_timestamp",
                       "_inserted_timestamp")


def ez_asset_metadata(metadata: DataFrame) -> DataFrame:
    """One row per asset across providers: latest record, ties by provider ascending."""
    dims = dim_asset_metadata(metadata)
    provider_desc = descending_text(F.col("provider"))
    best = latest_per_key(dims.withColumn("__pdesc", provider_desc), ["token_address"],
                          order=[F.col("_inserted_timestamp")], tiebreak=[F.col("__pdesc")])
    return best.select("token_address", "provider", "symbol", "name", "decimals", "is_verified",
                       "is_verified_modified_timestamp",
                       F.col("token_address").isNull().alias("is_native"))


def latest_contract_rows(contracts: DataFrame) -> DataFrame:
    """Per lower-cased address, the contract row with the latest index time."""
    keyed = contracts.withColumn("__address", F.lower("contract_address"))
    return latest_per_key(keyed, ["__address"], order=[F.col("_inserted_timestamp")],
                          tiebreak=[F.col("contract_address")])


def token_metadata_conflicts(contracts: DataFrame, metadata: DataFrame) -> DataFrame:
    c = latest_contract_rows(contracts).select(
        F.col("__address").alias("token_address"),
        F.col("token_decimals").alias("contracts_decimals"),
        F.col("token_symbol").alias("contracts_symbol"))
    m = ez_asset_metadata(metadata).filter(F.col("token_address").isNotNull()).select(
        "token_address", F.col("decimals").alias("metadata_decimals"),
        F.col("symbol").alias("metadata_symbol"))
    j = c.join(m, "token_address")
    dec = F.coalesce(F.col("contracts_decimals") != F.col("metadata_decimals"), F.lit(False))
    trimmed = lambda symbol: F.lower(F.regexp_replace(symbol, r"^\s+|\s+$", ""))
    sym = F.coalesce(trimmed("contracts_symbol") != trimmed("metadata_symbol"), F.lit(False))
    return (j.withColumn("decimals_conflict", dec).withColumn("symbol_conflict", sym)
             .filter(F.col("decimals_conflict") | F.col("symbol_conflict"))
             .select("token_address", "contracts_decimals", "metadata_decimals",
                     "contracts_symbol", "metadata_symbol", "decimals_conflict",
                     "symbol_conflict"))


def dim_contracts(traces: DataFrame, contracts: DataFrame) -> DataFrame:
    """Known contracts: creation facts from traces, token fields from the index."""
    created = (traces.filter(F.col("type").isin("CREATE", "CREATE2")
                             & F.col("effective_succeeded") & F.col("to_address").isNotNull())
                     .groupBy(F.lower("to_address").alias("contract_address"))
                     .agg(F.min(F.struct("block_number", "tx_hash", "trace_address",
                                         "from_address", "block_timestamp")).alias("__c")))
    tokens = latest_contract_rows(contracts).select(
        F.col("__address").alias("contract_address"), "token_symbol", "token_name",
        "token_decimals")
    keys = created.select("contract_address").unionByName(tokens.select("contract_address")) \
                  .distinct()
    return (keys.join(created, "contract_address", "left").join(tokens, "contract_address", "left")
                .select("contract_address", F.col("__c.from_address").alias("creator_address"),
                        F.col("__c.tx_hash").alias("created_tx_hash"),
                        F.col("__c.block_number").alias("created_block_number"),
                        F.col("__c.block_timestamp").alias("created_block_timestamp"),
                        "token_symbol", "token_name", "token_decimals"))


# Jobs ------------------------------------------------------------------------------

def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare_session(spark)
    return [read_table(spark, root, n) for n in names]


def run_ez_prices_hourly(spark: SparkSession, root: str) -> DataFrame:
    return ez_prices_hourly(*_read(spark, root, "price_arrivals"))


def run_price_gaps(spark: SparkSession, root: str) -> DataFrame:
    return price_gaps(*_read(spark, root, "hourly_prices"))


def run_dim_asset_metadata(spark: SparkSession, root: str) -> DataFrame:
    return dim_asset_metadata(*_read(spark, root, "asset_metadata"))


def run_ez_asset_metadata(spark: SparkSession, root: str) -> DataFrame:
    return ez_asset_metadata(*_read(spark, root, "asset_metadata"))


def run_token_metadata_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return token_metadata_conflicts(*_read(spark, root, "token_contracts", "asset_metadata"))


def run_dim_contracts(spark: SparkSession, root: str) -> DataFrame:
    traces, blocks, contracts = _read(spark, root, "raw_traces", "raw_blocks", "token_contracts")
    work_root(spark)
    return dim_contracts(fact_traces(traces, blocks), contracts)


# Reference SQL (DuckDB) ------------------------------------------------------------

EZ_PRICES_HOURLY_SQL = """
SELECT token_address, hour, price, provider, symbol, token_address IS NULL AS is_native,
       _inserted_timestamp, count(*) OVER (PARTITION BY token_address, hour) AS revisions
FROM price_arrivals WHERE price IS NOT NULL AND hour IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY token_address, hour
                           ORDER BY _inserted_timestamp DESC, provider ASC, price DESC) = 1"""

PRICE_GAPS_SQL = """
SELECT token_address, hour + INTERVAL 1 HOUR AS gap_start, nxt - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch(nxt) - epoch(hour)) / 3600 - 1 AS BIGINT) AS missing_hours
FROM (SELECT token_address, hour, lead(hour) OVER (PARTITION BY token_address ORDER BY hour) AS nxt
      FROM (SELECT DISTINCT token_address, hour FROM hourly_prices WHERE price IS NOT NULL))
WHERE epoch(nxt) - epoch(hour) > 3600"""

DIM_ASSET_METADATA_SQL = """
SELECT provider, lower(token_address) AS token_address, symbol, name, decimals, is_verified,
       is_verified_modified_timestamp, _inserted_timestamp
FROM asset_metadata
QUALIFY row_number() OVER (PARTITION BY provider, lower(token_address)
                           ORDER BY _inserted_timestamp DESC, is_verified DESC NULLS LAST,
                                    symbol DESC NULLS LAST) = 1"""

EZ_ASSET_METADATA_SQL = """
SELECT token_address, provider, symbol, name, decimals, is_verified,
       is_verified_modified_timestamp, token_address IS NULL AS is_native
FROM dim_asset_metadata
QUALIFY row_number() OVER (PARTITION BY token_address
                           ORDER BY _inserted_timestamp DESC, provider ASC) = 1"""

TOKEN_METADATA_CONFLICTS_SQL = """
WITH c AS (SELECT lower(contract_address) AS token_address, token_decimals, token_symbol
           FROM token_contracts
           QUALIFY row_number() OVER (PARTITION BY lower(contract_address)
                                      ORDER BY _inserted_timestamp DESC, contract_address DESC) = 1),
j AS (SELECT c.token_address, c.token_decimals AS contracts_decimals,
             m.decimals AS metadata_decimals, c.token_symbol AS contracts_symbol,
             m.symbol AS metadata_symbol,
             COALESCE(c.token_decimals <> m.decimals, false) AS decimals_conflict,
             COALESCE(lower(trim(c.token_symbol)) <> lower(trim(m.symbol)), false) AS symbol_conflict
      FROM c JOIN ez_asset_metadata m ON c.token_address = m.token_address)
SELECT * FROM j WHERE decimals_conflict OR symbol_conflict"""

DIM_CONTRACTS_SQL = """
WITH cr AS (SELECT lower(to_address) AS contract_address,
                   first(from_address ORDER BY block_number, tx_hash, trace_address) AS creator_address,
                   first(tx_hash ORDER BY block_number, tx_hash, trace_address) AS created_tx_hash,
                   first(block_number ORDER BY block_number, tx_hash, trace_address)
                       AS created_block_number,
                   first(block_timestamp ORDER BY block_number, tx_hash, trace_address)
                       AS created_block_timestamp
            FROM fact_traces
            WHERE type IN ('CREATE', 'CREATE2') AND effective_succeeded AND to_address IS NOT NULL
            GROUP BY 1),
tk AS (SELECT lower(contract_address) AS contract_address, token_symbol, token_name, token_decimals
       FROM token_contracts
       QUALIFY row_number() OVER (PARTITION BY lower(contract_address)
                                  ORDER BY _inserted_timestamp DESC, contract_address DESC) = 1),
k AS (SELECT contract_address FROM cr UNION SELECT contract_address FROM tk)
SELECT k.contract_address, cr.creator_address, cr.created_tx_hash, cr.created_block_number,
       cr.created_block_timestamp, tk.token_symbol, tk.token_name, tk.token_decimals
FROM k LEFT JOIN cr USING (contract_address) LEFT JOIN tk USING (contract_address)"""


def chain_ctes() -> list[tuple[str, str]]:
    from chainlake.plans.chain import CHAIN_CTES, FACT_TRACES_SQL
    return CHAIN_CTES + [("fact_traces", FACT_TRACES_SQL),
                         ("dim_asset_metadata", DIM_ASSET_METADATA_SQL),
                         ("ez_asset_metadata", EZ_ASSET_METADATA_SQL)]
