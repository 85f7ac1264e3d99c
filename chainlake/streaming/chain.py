"""Keeping block, price and token-transfer tables current from landed streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake import schemas
from chainlake.plans.chain import fact_blocks, fact_event_logs
from chainlake.plans.prices import ez_prices_hourly
from chainlake.plans.transfers import ez_token_transfers
from chainlake.sources.raw import unparseable
from chainlake.sources.store import replace_rows
from chainlake.streaming.common import land, landed, read_stream, run_available


def _state(table: str) -> tuple[str, str, str]:
    """Checkpoint, bronze and quarantine folders beside the output table."""
    return f"{table}_checkpoint", f"{table}_bronze", f"{table}_quarantine"


def _quarantine(spark: SparkSession, batch: DataFrame, source: str, path: str, batch_id: int) -> None:
    (unparseable(batch, source).withColumn("_batch_id", F.lit(batch_id))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("_batch_id").parquet(path))


def blocks_stream(spark: SparkSession, landing: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Each block number holds its latest parseable delivery seen so far."""
    checkpoint, bronze, quarantine = _state(table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        new = land(spark, batch, bronze, batch_id)
        _quarantine(spark, new, "raw_blocks", quarantine, batch_id)
        touched = new.select("block_number").distinct()
        seen = landed(spark, bronze, schemas.RAW_FEED).join(touched, "block_number", "left_semi")
        rows = fact_blocks(seen).withColumn("block_date", F.to_date("block_timestamp"))
        replace_rows(spark, table, rows, touched, ["block_number"])

    run_available(read_stream(spark, landing, schemas.RAW_FEED, max_files_per_trigger),
                  checkpoint, handle, f"blocks_{abs(hash(table)) % 10**8}")
    return spark.read.parquet(table).drop("block_date")


def prices_hourly_stream(spark: SparkSession, landing: str, table: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Each (token, hour) key holds the price chosen among all arrivals so far."""
    checkpoint, bronze, _ = _state(table)
    keys = ["token_address", "hour"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        new = land(spark, batch, bronze, batch_id)
        touched = new.filter(F.col("hour").isNotNull()).select(*keys).distinct()
        seen = landed(spark, bronze, schemas.PRICE_ARRIVALS)
        cond = (seen["token_address"].eqNullSafe(touched["token_address"])
                & (seen["hour"] == touched["hour"]))
        rows = (ez_prices_hourly(seen.join(touched, cond, "left_semi"))
                .withColumn("price_date", F.to_date("hour")))
        replace_rows(spark, table, rows, touched, keys, partition_col="price_date", null_safe=True)

    run_available(read_stream(spark, landing, schemas.PRICE_ARRIVALS, max_files_per_trigger),
                  checkpoint, handle, f"prices_{abs(hash(table)) % 10**8}")
    return spark.read.parquet(table).drop("price_date")


def token_transfers_stream(spark: SparkSession, landing: str, table: str,
                           current: Callable[[], tuple[DataFrame, DataFrame, DataFrame]],
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Fungible transfers from the receipt stream; a later valid delivery of a
    receipt replaces the rows of the earlier one.  ``current`` returns the
    blocks, contracts and prices as they are when a batch runs."""
    checkpoint, bronze, quarantine = _state(table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        new = land(spark, batch, bronze, batch_id)
        _quarantine(spark, new, "raw_receipts", quarantine, batch_id)
        tx = F.get_json_object("data", "$.transactionHash")
        touched = new.select(tx.alias("tx_hash")).filter(F.col("tx_hash").isNotNull()).distinct()
        seen = landed(spark, bronze, schemas.RAW_FEED)
        seen = seen.join(touched, F.get_json_object(seen["data"], "$.transactionHash")
                         == touched["tx_hash"], "left_semi")
        blocks, contracts, prices = current()
        rows = (ez_token_transfers(fact_event_logs(seen, blocks), contracts, prices)
                .withColumn("block_date", F.to_date("block_timestamp")))
        replace_rows(spark, table, rows, touched, ["tx_hash"])

    run_available(read_stream(spark, landing, schemas.RAW_FEED, max_files_per_trigger),
                  checkpoint, handle, f"token_transfers_{abs(hash(table)) % 10**8}")
    return spark.read.parquet(table).drop("block_date")
