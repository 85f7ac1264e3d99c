"""Chain activity reports over blocks, transactions and traces.

Fees are summed as exact integer wei and converted once, so totals do not
depend on the order rows meet in a shuffle.  Medians come from exact
histograms of values with a running count, never from collecting a group.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.clock import max_timestamp, ts_lit
from chainlake.functions.timeparts import hour_of, utc_date, whole_seconds_between
from chainlake.plans.chain import WEI, fact_blocks, fact_traces, fact_transactions, fee_wei
from chainlake.session import prepare_session, work_root
from chainlake.sources.tables import read_table


def _fees(txs: DataFrame) -> Column:
    """Total fee in native units from exact wei; 0 when no fee is known."""
    wei = F.sum(fee_wei(F.col("gas_used"), F.col("effective_gas_price")))
    return F.coalesce(wei.cast("double") / WEI, F.lit(0.0))


def lower_median(df: DataFrame, keys: list[str], col: str, name: str) -> DataFrame:
    """Per key, the smallest value v with at least half the non-NULL values <= v."""
    values = df.filter(F.col(col).isNotNull())
    hist = values.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*keys).orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*keys)
    return (hist.withColumn("__cum", F.sum("__n").over(w))
                .withColumn("__total", F.sum("__n").over(total))
                .filter(F.col("__cum") * 2 >= F.col("__total"))
                .groupBy(*keys).agg(F.min(col).alias(name)))


def chain_stats_hourly(blocks: DataFrame, txs: DataFrame) -> DataFrame:
    per_hour_blocks = (blocks.groupBy(hour_of(F.col("block_timestamp")).alias("hour"))
                             .agg(F.count(F.lit(1)).alias("block_count"),
                                  F.max("block_number").alias("max_block_number")))
    per_hour_txs = (txs.groupBy(hour_of(F.col("block_timestamp")).alias("hour"))
                       .agg(F.count(F.lit(1)).alias("tx_count"),
                            F.count(F.when(F.col("tx_succeeded") == F.lit(False), 1))
                            .alias("failed_tx_count"),
                            F.countDistinct(F.lower("from_address")).alias("unique_senders"),
                            _fees(txs).alias("total_fees")))
    return (per_hour_blocks.join(per_hour_txs, "hour", "left")
            .fillna(0, ["tx_count", "failed_tx_count", "unique_senders"])
            .fillna(0.0, ["total_fees"])
            .select("hour", "block_count", "tx_count", "failed_tx_count", "unique_senders",
                    "total_fees", "max_block_number"))


def chainhead_lag(blocks: DataFrame, head_block: int, now: datetime) -> DataFrame:
    """One row: how far the block table trails the supplied chain head."""
    top = blocks.agg(F.max(F.struct("block_number", "block_timestamp")).alias("__top"))
    return top.select(
        F.lit(head_block).cast("long").alias("head_block"),
        F.col("__top.block_number").alias("max_block_number"),
        F.col("__top.block_timestamp").alias("max_block_timestamp"),
        (F.lit(head_block).cast("long") - F.col("__top.block_number")).alias("lag_blocks"),
        whole_seconds_between(F.col("__top.block_timestamp"), ts_lit(now)).alias("lag_seconds"))


def gas_fees_daily(txs: DataFrame) -> DataFrame:
    days = txs.withColumn("block_date", utc_date(F.col("block_timestamp")))
    agg = (days.groupBy("block_date")
               .agg(F.count(F.lit(1)).alias("tx_count"),
                    F.count(F.when(F.col("tx_succeeded") == F.lit(False), 1)).alias("failed"),
                    F.count(F.when(F.col("tx_succeeded").isNull(), 1)).alias("no_receipt"),
                    _fees(days).alias("total_fees"),
                    F.countDistinct(F.lower("from_address")).alias("senders"),
                    F.max("gas_price").alias("max_gas_price")))
    median = lower_median(days, ["block_date"], "gas_price", "median_gas_price")
    return agg.join(median, "block_date", "left").select(
        "block_date", "tx_count", "failed", "no_receipt", "total_fees", "senders",
        "median_gas_price", "max_gas_price")


def contract_call_failures(txs: DataFrame, min_calls: int = 1) -> DataFrame:
    calls = txs.filter(F.col("tx_succeeded").isNotNull() & F.col("to_address").isNotNull())
    failed = F.col("tx_succeeded") == F.lit(False)
    agg = (calls.groupBy(F.lower("to_address").alias("to_address"))
                .agg(F.count(F.lit(1)).alias("calls"), F.count(F.when(failed, 1)).alias("failed"),
                     F.countDistinct(F.lower("from_address")).alias("distinct_callers"),
                     F.max(F.when(failed, F.col("block_timestamp"))).alias("last_failure")))
    return agg.filter(F.col("calls") >= min_calls).select(
        "to_address", "calls", "failed", (F.col("failed") / F.col("calls")).alias("failure_rate"),
        "distinct_callers", "last_failure")


def contract_deployments_daily(traces: DataFrame) -> DataFrame:
    creates = traces.filter(F.col("type").isin("CREATE", "CREATE2")
                            & F.col("block_timestamp").isNotNull())
    return (creates.groupBy(utc_date(F.col("block_timestamp")).alias("block_date"))
                   .agg(F.count(F.when(F.col("effective_succeeded"), 1)).alias("deployments"),
                        F.count(F.when(~F.col("effective_succeeded"), 1)).alias("failed_deployments"),
                        F.countDistinct(F.lower("from_address")).alias("deployers")))


def address_activity_summary(txs: DataFrame) -> DataFrame:
    senders = txs.filter(F.col("from_address").isNotNull())
    return (senders.groupBy(F.lower("from_address").alias("address"))
                   .agg(F.min("block_timestamp").alias("first_seen"),
                        F.max("block_timestamp").alias("last_seen"),
                        F.count(F.lit(1)).alias("tx_sent"),
                        F.count(F.when(F.col("tx_succeeded") == F.lit(False), 1)).alias("failed_sent"),
                        F.countDistinct(F.lower("to_address")).alias("distinct_to"),
                        F.count(F.when(F.col("to_address").isNull(), 1)).alias("contracts_created"),
                        F.try_sum("value_raw").cast("decimal(38,0)").alias("value_sent_raw"),
                        _fees(senders).alias("fees_paid")))


# Jobs ----------------------------------------------------------------------------

def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare_session(spark)
    return [read_table(spark, root, n) for n in names]


def run_chain_stats_hourly(spark: SparkSession, root: str) -> DataFrame:
    blocks, receipts = _tables(spark, root, "raw_blocks", "raw_receipts")
    return chain_stats_hourly(fact_blocks(blocks), fact_transactions(blocks, receipts))


def run_chainhead_lag(spark: SparkSession, root: str, head_block: int | None = None,
                      now: datetime | None = None) -> DataFrame:
    """Lag against ``head_block`` at ``now``; by default the highest block number
    any delivery names and the latest delivery time."""
    (blocks,) = _tables(spark, root, "raw_blocks")
    if head_block is None:
        head_block = blocks.agg(F.max("block_number")).first()[0]
    now = now or max_timestamp(blocks, "_inserted_timestamp")
    return chainhead_lag(fact_blocks(blocks), head_block, now)


def run_gas_fees_daily(spark: SparkSession, root: str) -> DataFrame:
    blocks, receipts = _tables(spark, root, "raw_blocks", "raw_receipts")
    return gas_fees_daily(fact_transactions(blocks, receipts))


def run_contract_call_failures(spark: SparkSession, root: str) -> DataFrame:
    blocks, receipts = _tables(spark, root, "raw_blocks", "raw_receipts")
    return contract_call_failures(fact_transactions(blocks, receipts))


def run_contract_deployments_daily(spark: SparkSession, root: str) -> DataFrame:
    traces, blocks = _tables(spark, root, "raw_traces", "raw_blocks")
    work_root(spark)
    return contract_deployments_daily(fact_traces(traces, blocks))


def run_address_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    blocks, receipts = _tables(spark, root, "raw_blocks", "raw_receipts")
    return address_activity_summary(fact_transactions(blocks, receipts))


_FEE_SUM = ("COALESCE(CAST(sum(CAST(gas_used AS HUGEINT) * CAST(effective_gas_price AS HUGEINT))"
            " AS DOUBLE) / 1e18, 0)")

CHAIN_STATS_HOURLY_SQL = f"""
WITH b AS (SELECT date_trunc('hour', block_timestamp) AS hour, count(*) AS block_count,
                  max(block_number) AS max_block_number FROM fact_blocks GROUP BY 1),
t AS (SELECT date_trunc('hour', block_timestamp) AS hour, count(*) AS tx_count,
             count(*) FILTER (WHERE tx_succeeded = false) AS failed_tx_count,
             count(DISTINCT lower(from_address)) AS unique_senders, {_FEE_SUM} AS total_fees
      FROM fact_transactions GROUP BY 1)
SELECT b.hour, block_count, COALESCE(tx_count, 0), COALESCE(failed_tx_count, 0),
       COALESCE(unique_senders, 0), COALESCE(total_fees, 0.0), max_block_number
FROM b LEFT JOIN t USING (hour)"""

CHAINHEAD_LAG_SQL = """
WITH top AS (SELECT block_number, block_timestamp FROM fact_blocks
             ORDER BY block_number DESC LIMIT 1),
head AS (SELECT max(block_number) AS head_block, max(_inserted_timestamp) AS now FROM raw_blocks)
SELECT h.head_block, t.block_number AS max_block_number, t.block_timestamp AS max_block_timestamp,
       h.head_block - t.block_number AS lag_blocks,
       CAST(trunc((epoch_us(h.now) - epoch_us(t.block_timestamp)) / 1000000) AS BIGINT)
           AS lag_seconds
FROM head h LEFT JOIN top t ON true"""

GAS_FEES_DAILY_SQL = f"""
SELECT CAST(block_timestamp AS DATE) AS block_date, count(*) AS tx_count,
       count(*) FILTER (WHERE tx_succeeded = false) AS failed,
       count(*) FILTER (WHERE tx_succeeded IS NULL) AS no_receipt, {_FEE_SUM} AS total_fees,
       count(DISTINCT lower(from_address)) AS senders,
       quantile_disc(gas_price, 0.5) AS median_gas_price, max(gas_price) AS max_gas_price
FROM fact_transactions GROUP BY 1"""

CONTRACT_CALL_FAILURES_SQL = """
SELECT lower(to_address) AS to_address, count(*) AS calls,
       count(*) FILTER (WHERE NOT tx_succeeded) AS failed,
       count(*) FILTER (WHERE NOT tx_succeeded) / count(*) AS failure_rate,
       count(DISTINCT lower(from_address)) AS distinct_callers,
       max(block_timestamp) FILTER (WHERE NOT tx_succeeded) AS last_failure
FROM fact_transactions WHERE tx_succeeded IS NOT NULL AND to_address IS NOT NULL
GROUP BY 1 HAVING count(*) >= 1"""

CONTRACT_DEPLOYMENTS_DAILY_SQL = """
SELECT CAST(block_timestamp AS DATE) AS block_date,
       count(*) FILTER (WHERE effective_succeeded) AS deployments,
       count(*) FILTER (WHERE NOT effective_succeeded) AS failed_deployments,
       count(DISTINCT lower(from_address)) AS deployers
FROM fact_traces WHERE type IN ('CREATE', 'CREATE2') AND block_timestamp IS NOT NULL
GROUP BY 1"""

ADDRESS_ACTIVITY_SUMMARY_SQL = f"""
SELECT lower(from_address) AS address, min(block_timestamp) AS first_seen,
       max(block_timestamp) AS last_seen, count(*) AS tx_sent,
       count(*) FILTER (WHERE tx_succeeded = false) AS failed_sent,
       count(DISTINCT lower(to_address)) AS distinct_to,
       count(*) FILTER (WHERE to_address IS NULL) AS contracts_created,
       CAST(sum(value_raw) AS DECIMAL(38,0)) AS value_sent_raw, {_FEE_SUM} AS fees_paid
FROM fact_transactions WHERE from_address IS NOT NULL GROUP BY 1"""


def chain_ctes() -> list[tuple[str, str]]:
    """CTEs of the chain tables used by the reference SQL of these reports."""
    from chainlake.plans.chain import CHAIN_CTES, FACT_TRACES_SQL
    return CHAIN_CTES + [("fact_traces", FACT_TRACES_SQL)]
