"""Build every published table in one run, and run reports over the stored tables.

Tables are built in order of dependence, each from the ones already stored, so every
landed feed is parsed once.  They are entered in the catalog with comments; the public
bridge view is a view over the stored silver table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.config import BridgeConfig
from chainlake.plans import abis, addresses, bridge, bridge_reports, chain, chain_reports, gold, prices, transfers
from chainlake.plans.bridge_quality import bridge_quality_checks, store_failures
from chainlake.session import prepare_session, work_root
from chainlake.sources.store import publish_table
from chainlake.sources.tables import read_seed_or_table, read_table

INPUTS = ("address_labels", "raw_blocks", "raw_receipts", "raw_traces", "contract_abis", "token_contracts",
          "hourly_prices", "price_arrivals", "asset_metadata")

COLUMN_COMMENTS = {
    "block_number": "Number of the block.", "block_timestamp": "Time of the block, UTC.", "tx_hash": "Transaction hash.",
    "event_index": "Position of the event log in its block.", "contract_address": "Address of the contract concerned.",
    "from_address": "Sending address.", "to_address": "Receiving address.", "token_address": "Address of the token; null for the native asset.",
    "amount": "Amount in whole tokens; null if the decimals are unknown.", "amount_usd": "Value in USD at the hour's price; null if unpriced.",
    "decoded": "Argument names and their values as text.", "hour": "Start of the hour, UTC.", "_inserted_timestamp": "When the row arrived.",
}

# Name, comment, and how the table follows from the inputs and the tables before it.
TABLES: list[tuple[str, str, Callable[[dict[str, DataFrame]], DataFrame]]] = [
    ("fact_blocks", "One row per block: its latest valid delivery.", lambda t: chain.fact_blocks(t["raw_blocks"])),
    ("fact_transactions", "Transactions with their outcome and fee.", lambda t: chain.fact_transactions(t["raw_blocks"], t["raw_receipts"])),
    ("fact_event_logs", "Event logs with their topics and data.", lambda t: chain.fact_event_logs(t["raw_receipts"], t["fact_blocks"])),
    ("fact_traces", "One row per call of each transaction's call tree.", lambda t: chain.fact_traces(t["raw_traces"], t["fact_blocks"])),
    ("dim_labels", "The latest label of each address.", lambda t: addresses.dim_labels(t["address_labels"], t["home_chain"])),
    ("dim_contracts", "Contracts with their creator and token fields.", lambda t: prices.dim_contracts(t["fact_traces"], t["token_contracts"])),
    ("dim_contract_abis", "The preferred ABI of each contract.", lambda t: abis.dim_contract_abis(t["contract_abis"])),
    ("dim_asset_metadata", "The latest metadata per provider and asset.", lambda t: prices.dim_asset_metadata(t["asset_metadata"])),
    ("ez_asset_metadata", "One metadata row per asset.", lambda t: prices.ez_asset_metadata(t["asset_metadata"])),
    ("ez_prices_hourly", "One price per asset and hour.", lambda t: prices.ez_prices_hourly(t["price_arrivals"])),
    ("fact_prices_ohlc_hourly", "Open, high, low and close price per asset and hour.", lambda t: prices.fact_prices_ohlc_hourly(t["price_ticks"])),
    ("ez_decoded_event_logs", "Event logs with named arguments.",
     lambda t: abis.ez_decoded_event_logs(t["fact_event_logs"], abis.event_inputs(t["dim_contract_abis"]))),
    ("ez_native_transfers", "Calls that move the native asset.", lambda t: transfers.ez_native_transfers(t["fact_traces"], t["price_arrivals"])),
    ("ez_token_transfers", "Transfers of fungible tokens.",
     lambda t: transfers.ez_token_transfers(t["fact_event_logs"], t["token_contracts"], t["hourly_prices"])),
    ("ez_nft_transfers", "Transfers of non-fungible tokens.", lambda t: transfers.ez_nft_transfers(t["fact_event_logs"])),
]
BRIDGE_VIEW = "ez_bridge_activity"
PUBLISHED = [name for name, *_ in TABLES] + [BRIDGE_VIEW]


def read_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The landed tables under ``root`` that :func:`build_warehouse` takes, but for price ticks."""
    found = {name: read_table(spark, root, name) for name in INPUTS if name != "address_labels"}
    return found | {"address_labels": addresses.read_labels(spark, root), "chain_dim": read_table(spark, root, "chain_dim"),
                    "chain_variants": read_seed_or_table(spark, root, "chain_variants")}


def build_warehouse(spark: SparkSession, inputs: dict[str, DataFrame], feeds: dict[str, DataFrame], cfg: BridgeConfig,
                    path: str, schema: str = "warehouse") -> DataFrame:
    """Build and store all published tables below ``path`` and enter them in ``schema``.

    Unparseable deliveries go to ``path``'s ``quarantine``, failures of the silver table's
    tests to ``quality_failures``.  Another run over the same inputs stores the same rows
    again in place of the old ones.  Returns :func:`table_summary`.
    """
    prepare_session(spark)
    work_root(spark)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    chain.raw_feed_quarantine(*(inputs[n] for n in ("raw_blocks", "raw_receipts", "raw_traces", "contract_abis"))) \
         .write.mode("overwrite").partitionBy("source").parquet(f"{path}/quarantine")
    known: dict = {**inputs, "home_chain": cfg.home_chain}
    for name, comment, build in TABLES:
        rows = build(known)
        known[name] = publish_table(spark, rows, f"{schema}.{name}", f"{path}/{name}", comment, COLUMN_COMMENTS).select(*rows.columns)
    silver = gold.store_bridge_activity(
        spark, bridge.bridge_activity(feeds, inputs["token_contracts"], inputs["hourly_prices"], inputs["chain_dim"], cfg),
        inputs["chain_variants"], schema, path)
    store_failures(bridge_quality_checks(silver, cfg.now), f"{path}/quality_failures", cfg.run_id, cfg.now)
    return table_summary(spark, schema)


def table_summary(spark: SparkSession, schema: str = "warehouse") -> DataFrame:
    """``(table_name, row_count, first_block, last_block)`` of every published table, read
    from what is stored."""
    def summary(name: str) -> DataFrame:
        table = spark.table(f"{schema}.{name}")
        block = F.col("block_number") if "block_number" in table.columns else F.lit(None)
        return table.agg(F.count(F.lit(1)).alias("row_count"), F.min(block.cast("long")).alias("first_block"),
                         F.max(block.cast("long")).alias("last_block")).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(summary, PUBLISHED))


# Reports and the stored tables they read.
REPORTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "bridge_usd_daily": (bridge_reports.usd_daily, (BRIDGE_VIEW,)),
    "bridge_destination_flows_weekly": (bridge_reports.destination_flows_weekly, (BRIDGE_VIEW,)),
    "bridge_new_users_daily": (bridge_reports.new_users_daily, (BRIDGE_VIEW,)),
    "bridge_user_retention": (bridge_reports.user_retention, (BRIDGE_VIEW,)),
    "large_bridge_transfers": (bridge_reports.large_transfers, (BRIDGE_VIEW,)),
    "top_bridgers": (bridge_reports.top_bridgers, (BRIDGE_VIEW,)),
    "bridge_price_coverage": (bridge_reports.price_coverage, (gold.SILVER_TABLE,)),
    "bridge_volume_by_token_daily": (bridge_reports.volume_by_token_daily, (gold.SILVER_TABLE,)),
    "chain_stats_hourly": (chain_reports.chain_stats_hourly, ("fact_blocks", "fact_transactions")),
    "gas_fees_daily": (chain_reports.gas_fees_daily, ("fact_transactions",)),
    "contract_call_failures": (chain_reports.contract_call_failures, ("fact_transactions",)),
    "contract_deployments_daily": (chain_reports.contract_deployments_daily, ("fact_traces",)),
    "address_activity_summary": (chain_reports.address_activity_summary, ("fact_transactions",)),
    "native_transfer_flows_daily": (transfers.native_transfer_flows_daily, ("ez_native_transfers",)),
    "address_first_funder": (transfers.address_first_funder, ("ez_native_transfers",)),
    "token_transfer_volume_daily": (transfers.token_transfer_volume_daily, ("ez_token_transfers",)),
    "token_holder_balances": (transfers.token_holder_balances, ("ez_token_transfers",)),
    "nft_collection_activity_daily": (transfers.nft_collection_activity_daily, ("ez_nft_transfers",)),
    "dex_swap_volume_daily": (abis.dex_swap_volume_daily, ("ez_decoded_event_logs",)),
}


def report(spark: SparkSession, name: str, schema: str = "warehouse") -> DataFrame:
    """One of :data:`REPORTS` over the stored tables, without touching the landed feeds."""
    build, tables = REPORTS[name]
    return build(*(spark.table(f"{schema}.{table}") for table in tables))
