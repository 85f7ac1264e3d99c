"""Mapping one bridge protocol's decoded events to the 20-column feed shape."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake import schemas
from chainlake.plans.abis import event_inputs, ez_decoded_event_logs
from chainlake.plans.chain import bridge_logs, bridge_transactions
from chainlake.session import prepare_session
from chainlake.sources.tables import read_table


@dataclass(frozen=True)
class BridgeEventSpec:
    """Which decoded events are one protocol's bridge events, and where each feed
    column comes from: a decoded argument name, or a column of the log or its
    transaction."""

    platform: str
    version: str
    event_name: str
    contracts: tuple[str, ...] = ()
    arguments: dict[str, str] = field(default_factory=dict)
    destination_chain_ids: dict[int, str] = field(default_factory=dict)


# Tokens that leave through a gateway; the address on the other chain is the only receiver named.
TOKEN_SENT = BridgeEventSpec(
    platform="gateway", version="v1", event_name="TokenSent",
    arguments={"sender": "sender", "receiver": "destinationAddress",
               "destination_chain_receiver": "destinationAddress", "destination_chain_id": "destinationChainId",
               "destination_chain": "destinationChain", "token_address": "token", "token_symbol": "symbol", "amount": "amount"})


def extract_bridge_events(decoded: DataFrame, txs: DataFrame, spec: BridgeEventSpec) -> DataFrame:
    """Rows of ``spec``'s events in the bridge feed shape (string chain id,
    double amount, ``_log_id = tx_hash-event_index``) with the event's own ``token_symbol``."""
    events = decoded.filter(F.col("event_name") == spec.event_name)
    if spec.contracts:
        events = events.filter(F.lower("contract_address").isin([c.lower() for c in spec.contracts]))
    tx = txs.select(F.col("tx_hash").alias("__tx"), F.col("from_address").alias("__origin_from"),
                    F.col("to_address").alias("__origin_to"),
                    F.col("origin_function_signature").alias("__sig"),
                    F.col("_inserted_timestamp").alias("__arrival"))
    rows = events.join(tx, events["tx_hash"] == tx["__tx"], "left")

    def arg(name: str) -> Column:
        key = spec.arguments.get(name)
        return F.col("decoded")[key] if key else F.lit(None).cast("string")

    chain_id = arg("destination_chain_id")
    names = F.create_map(*[x for k, v in spec.destination_chain_ids.items()
                           for x in (F.lit(str(k)), F.lit(v))]) if spec.destination_chain_ids else None
    out = rows.select(
        "block_number", "block_timestamp", F.col("__origin_from").alias("origin_from_address"),
        F.col("__origin_to").alias("origin_to_address"),
        F.col("__sig").alias("origin_function_signature"), "tx_hash", "event_index",
        F.col("contract_address").alias("bridge_address"), "event_name",
        F.lit(spec.platform).alias("platform"), F.lit(spec.version).alias("version"),
        arg("sender").alias("sender"), arg("receiver").alias("receiver"),
        arg("destination_chain_receiver").alias("destination_chain_receiver"),
        chain_id.alias("destination_chain_id"),
        (F.coalesce(arg("destination_chain"), names[chain_id]) if names is not None else arg("destination_chain"))
        .alias("destination_chain"),
        arg("token_address").alias("token_address"), arg("token_symbol").alias("token_symbol"),
        arg("amount").try_cast("double").alias("amount_unadj"),
        F.concat_ws("-", "tx_hash", F.col("event_index").cast("string")).alias("_log_id"),
        F.col("__arrival").alias("inserted_timestamp"))
    return out.select(*schemas.FEED_COLUMNS, "token_symbol")


def run_bridge_events(spark: SparkSession, root: str) -> DataFrame:
    """The tokens sent through the gateways, in the bridge feed shape."""
    return gateway_feed(spark, root).drop("token_symbol")


def gateway_feed(spark: SparkSession, root: str) -> DataFrame:
    """Like :func:`run_bridge_events`, with the token symbol that each event names."""
    prepare_session(spark)
    txs = bridge_transactions(read_table(spark, root, "raw_bridge_receipts"))
    events = event_inputs(read_table(spark, root, "bridge_abis"))
    return extract_bridge_events(ez_decoded_event_logs(bridge_logs(txs), events), txs, TOKEN_SENT)
