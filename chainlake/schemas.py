"""Declared schemas of every input table and of the silver and gold outputs.

Inputs are always read with a declared schema: no inference, and a changed
upstream type fails loudly instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

from chainlake.ddl import parse_schema


def _struct(spec: str) -> T.StructType:
    return parse_schema(spec)


_FEED_COMMON_HEAD = (
    "block_number bigint, block_timestamp timestamp, origin_from_address string, "
    "origin_to_address string, origin_function_signature string, tx_hash string, "
    "event_index bigint, bridge_address string, event_name string, platform string, "
    "version string, sender string, receiver string, destination_chain_receiver string"
)

# The two protocol feeds share a shape but not every type.
LAYERZERO_FEED = _struct(
    _FEED_COMMON_HEAD + ", destination_chain_id bigint, destination_chain string, "
    "token_address string, amount_unadj double, _log_id string, inserted_timestamp timestamp"
)
STARGATE_FEED = _struct(
    _FEED_COMMON_HEAD + ", destination_chain_id string, destination_chain string, "
    "token_address string, amount_unadj decimal(38,0), _log_id string, inserted_timestamp timestamp"
)

FEED_COLUMNS = [f.name for f in LAYERZERO_FEED.fields]

TOKEN_CONTRACTS = _struct(
    "contract_address string, token_symbol string, token_decimals int, token_name string, "
    "_inserted_timestamp timestamp"
)
HOURLY_PRICES = _struct(
    "token_address string, hour timestamp, price double, is_verified boolean, modified_timestamp timestamp"
)
PRICE_ARRIVALS = _struct(
    "token_address string, hour timestamp, price double, provider string, "
    "_inserted_timestamp timestamp, symbol string"
)
ASSET_METADATA = _struct(
    "token_address string, provider string, symbol string, name string, decimals int, "
    "is_verified boolean, is_verified_modified_timestamp timestamp, _inserted_timestamp timestamp"
)
CHAIN_DIM = _struct("chain_id bigint, chain string")
CHAIN_VARIANTS = _struct("variation string, standardized_name string")

RAW_FEED = _struct("block_number bigint, data string, _inserted_timestamp timestamp")
CONTRACT_ABIS = _struct(
    "contract_address string, abi string, abi_source string, _inserted_timestamp timestamp"
)
EVENTS = _struct(
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
)

SILVER = _struct(
    "block_number bigint, block_timestamp timestamp, origin_from_address string, "
    "origin_to_address string, origin_function_signature string, tx_hash string, "
    "event_index bigint, bridge_address string, event_name string, platform string, "
    "version string, sender string, receiver string, destination_chain_receiver string, "
    "destination_chain_id string, destination_chain string, token_address string, "
    "token_symbol string, token_decimals int, amount_unadj double, amount double, "
    "amount_usd double, token_is_verified boolean, _id string, _inserted_timestamp timestamp, "
    "complete_bridge_activity_id string, inserted_timestamp timestamp, "
    "modified_timestamp timestamp, _invocation_id string"
)
SILVER_COLUMNS = [f.name for f in SILVER.fields]

GOLD = _struct(
    "block_number bigint, block_timestamp timestamp, origin_from_address string, "
    "origin_to_address string, origin_function_signature string, tx_hash string, "
    "event_index bigint, bridge_address string, event_name string, platform string, "
    "sender string, receiver string, destination_chain_receiver string, "
    "destination_chain string, destination_chain_id string, token_address string, "
    "token_symbol string, amount_unadj double, amount double, amount_usd double, "
    "token_is_verified boolean, ez_bridge_activity_id string, inserted_timestamp timestamp, "
    "modified_timestamp timestamp"
)
GOLD_COLUMNS = [f.name for f in GOLD.fields]

# Logical table name -> declared schema, for every table a job may read.
TABLES: dict[str, T.StructType] = {
    "feed_layerzero": LAYERZERO_FEED,
    "feed_stargate": STARGATE_FEED,
    "token_contracts": TOKEN_CONTRACTS,
    "hourly_prices": HOURLY_PRICES,
    "price_arrivals": PRICE_ARRIVALS,
    "asset_metadata": ASSET_METADATA,
    "chain_dim": CHAIN_DIM,
    "chain_variants": CHAIN_VARIANTS,
    "raw_blocks": RAW_FEED,
    "raw_receipts": RAW_FEED,
    "raw_traces": RAW_FEED,
    "contract_abis": CONTRACT_ABIS,
    "raw_bridge_receipts": RAW_FEED,
    "bridge_abis": CONTRACT_ABIS,
    "events": EVENTS,
}
