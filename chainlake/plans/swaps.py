"""Exchange swaps with the tokens they moved, and the prices they imply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.functions.money import sum_usd_exact
from chainlake.functions.timeparts import hour_of
from chainlake.plans.abis import event_inputs, ez_decoded_event_logs, swap_logs
from chainlake.plans.chain import fact_event_logs
from chainlake.plans.transfers import ez_token_transfers
from chainlake.session import prepare_session
from chainlake.sources.tables import read_table


def ez_dex_swaps(decoded: DataFrame, transfers: DataFrame) -> DataFrame:
    """One row per swap log with the token sold and the token bought.

    The token sold is the last transfer to the swap contract before the log, the token
    bought the first one from it after the log.  Swaps and both ends of every transfer are
    laid out per transaction and contract in log order, where these are the nearest
    non-null neighbours: one shuffle, and no join of swaps with transfers.
    """
    leg = F.struct(F.col("contract_address").alias("token"), F.col("token_symbol").alias("symbol"), "amount", "amount_usd")
    place = ["tx_hash", "event_index"]
    paid = transfers.select(*place, F.lower("to_address").alias("__contract"), leg.alias("__sold"))
    received = transfers.select(*place, F.lower("from_address").alias("__contract"), leg.alias("__bought"))
    swaps = swap_logs(decoded).select(
        *place, F.lower("contract_address").alias("__contract"),
        F.struct("block_number", "block_timestamp", "contract_address", F.col("decoded")["sender"].alias("sender"),
                 F.col("decoded")["to"].alias("recipient")).alias("__swap"))
    events = swaps.unionByName(paid, allowMissingColumns=True).unionByName(received, allowMissingColumns=True)
    in_order = Window.partitionBy("tx_hash", "__contract").orderBy("event_index")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    after = in_order.rowsBetween(1, Window.unboundedFollowing)
    found = (events.withColumn("__in", F.last("__sold", ignorenulls=True).over(before))
                   .withColumn("__out", F.first("__bought", ignorenulls=True).over(after))
                   .filter(F.col("__swap").isNotNull()))
    side = lambda name: [F.col(f"__{name}.{field}").alias(f"{alias}_{name}{usd}") for field, alias, usd in
                         (("token", "token", ""), ("symbol", "symbol", ""), ("amount", "amount", ""), ("amount_usd", "amount", "_usd"))]
    return found.select("__swap.block_number", "__swap.block_timestamp", *place, "__swap.contract_address",
                        "__swap.sender", "__swap.recipient", *side("in"), *side("out"))


def dex_prices_hourly(swaps: DataFrame, prices: DataFrame) -> DataFrame:
    """Prices per token and hour from swaps whose other side has a USD value, weighted by
    amount, beside the provider's price."""
    usable = swaps.filter(F.col("block_timestamp").isNotNull() & (F.col("token_in") != F.col("token_out"))
                          & (F.col("amount_in") > 0) & (F.col("amount_out") > 0))
    priced = lambda own, other: F.struct(F.col(f"token_{own}").alias("token_address"), F.col(f"amount_{own}").alias("amount"),
                                         F.col(f"amount_{other}_usd").alias("value"))
    sides = (usable.select(hour_of(F.col("block_timestamp")).alias("hour"), F.inline(F.array(priced("in", "out"), priced("out", "in"))))
                   .filter(F.col("value").isNotNull()))
    hourly = (sides.groupBy("token_address", "hour")
                   .agg(F.sum("amount").alias("amount"), sum_usd_exact(F.col("value")).alias("volume_usd"), F.count(F.lit(1)).alias("swaps")))
    provider = prices.select("token_address", "hour", F.col("price").alias("provider_price"))
    return (hourly.join(provider, ["token_address", "hour"], "left")
                  .select("token_address", "hour", (F.col("volume_usd") / F.col("amount")).alias("price"), "amount", "volume_usd",
                          "swaps", "provider_price"))


def swaps_from_tables(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    receipts, blocks, abis, contracts, prices = (
        read_table(spark, root, name) for name in ("raw_receipts", "raw_blocks", "contract_abis", "token_contracts", "hourly_prices"))
    logs = fact_event_logs(receipts, blocks)
    return ez_dex_swaps(ez_decoded_event_logs(logs, event_inputs(abis)), ez_token_transfers(logs, contracts, prices))


def run_ez_dex_swaps(spark: SparkSession, root: str) -> DataFrame:
    return swaps_from_tables(spark, root)


def run_dex_prices_hourly(spark: SparkSession, root: str) -> DataFrame:
    return dex_prices_hourly(swaps_from_tables(spark, root), read_table(spark, root, "hourly_prices"))
