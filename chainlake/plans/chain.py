"""Typed chain tables from landed raw JSON: blocks, transactions, logs, traces,
and the ingestion checks around them (quarantine, reorgs, gaps, work queue).

Every table keeps the latest parseable delivery per natural key, then parses
it once with a declared JSON schema.  Hex quantities become integers with
built-in functions (``conv`` and a 128-bit fold into ``decimal(38,0)``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.functions.hexcodec import hex_to_decimal, hex_to_int, hex_to_long
from chainlake.operators.joins import broadcast_if_small
from chainlake.session import new_work_dir, prepare_session
from chainlake.sources.raw import (BLOCK_JSON, BRIDGE_RECEIPT_JSON, RECEIPT_JSON, is_json_object,
                                   latest_valid_delivery, unparseable)
from chainlake.sources.store import PARTITION_COLUMN
from chainlake.sources.tables import read_table

WEI = 1e18


def chosen_blocks(raw_blocks: DataFrame) -> DataFrame:
    """Latest parseable delivery per block number, parsed."""
    best = latest_valid_delivery(raw_blocks, F.col("block_number"), "block_number")
    return best.select("block_number", "_inserted_timestamp", "data",
                       F.from_json("data", BLOCK_JSON).alias("b"))


def fact_blocks(raw_blocks: DataFrame) -> DataFrame:
    """One typed row per block number."""
    b = chosen_blocks(raw_blocks)
    txs = F.col("b.transactions")
    return b.select(
        "block_number",
        F.timestamp_seconds(hex_to_long(F.col("b.timestamp"))).alias("block_timestamp"),
        F.col("b.hash").alias("block_hash"), F.col("b.parentHash").alias("parent_hash"),
        F.col("b.miner").alias("miner"),
        hex_to_long(F.col("b.gasUsed")).alias("gas_used"),
        hex_to_long(F.col("b.gasLimit")).alias("gas_limit"),
        hex_to_long(F.col("b.baseFeePerGas")).alias("base_fee_per_gas"),
        F.when(txs.isNull(), 0).otherwise(F.size(txs)).cast("int").alias("tx_count"),
        "_inserted_timestamp")


def block_transactions(raw_blocks: DataFrame) -> DataFrame:
    """One row per transaction of each chosen block, with the block's time."""
    b = chosen_blocks(raw_blocks)
    return b.select("block_number",
                    F.timestamp_seconds(hex_to_long(F.col("b.timestamp"))).alias("block_timestamp"),
                    F.explode("b.transactions").alias("t"))


def chosen_receipts(raw_receipts: DataFrame) -> DataFrame:
    """Latest parseable delivery per transaction hash, parsed."""
    key = F.get_json_object("data", "$.transactionHash")
    best = latest_valid_delivery(raw_receipts, key, "__tx_hash")
    return best.select("block_number", "__tx_hash", F.from_json("data", RECEIPT_JSON).alias("r"))


def fee_wei(gas_used: Column, gas_price: Column) -> Column:
    """Fee in wei as an exact integer."""
    return gas_used.cast("decimal(38,0)") * gas_price.cast("decimal(38,0)")


def fact_transactions(raw_blocks: DataFrame, raw_receipts: DataFrame) -> DataFrame:
    """Transactions of the chosen blocks with their receipt outcome and fee."""
    txs = block_transactions(raw_blocks)
    receipts = chosen_receipts(raw_receipts).select(
        F.col("__tx_hash").alias("__r_hash"),
        (F.col("r.status") == "0x1").alias("tx_succeeded"),
        hex_to_long(F.col("r.gasUsed")).alias("gas_used"),
        hex_to_long(F.col("r.effectiveGasPrice")).alias("effective_gas_price"))
    joined = txs.join(receipts, F.col("t.hash") == F.col("__r_hash"), "left")
    value_raw = hex_to_decimal(F.col("t.value"))
    return joined.select(
        "block_number", "block_timestamp", F.col("t.hash").alias("tx_hash"),
        hex_to_int(F.col("t.transactionIndex")).alias("tx_position"),
        F.col("t.from").alias("from_address"), F.col("t.to").alias("to_address"),
        F.substring(F.col("t.input"), 1, 10).alias("origin_function_signature"),
        F.col("t.input").alias("input_data"),
        value_raw.alias("value_raw"), (value_raw.cast("double") / WEI).alias("value"),
        hex_to_long(F.col("t.nonce")).alias("nonce"),
        hex_to_long(F.col("t.gas")).alias("gas_limit"),
        hex_to_long(F.col("t.gasPrice")).alias("gas_price"),
        "tx_succeeded", "gas_used", "effective_gas_price",
        (fee_wei(F.col("gas_used"), F.col("effective_gas_price")).cast("double") / WEI)
        .alias("tx_fee"))


def block_times(blocks: DataFrame) -> DataFrame:
    """The time of each block, from the block table or from raw block deliveries."""
    table = fact_blocks(blocks) if "data" in blocks.columns else blocks
    return table.select(F.col("block_number").alias("__bn"), F.col("block_timestamp").alias("__bts"))


def fact_event_logs(raw_receipts: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per log of each chosen receipt; ``blocks`` as :func:`block_times` takes them."""
    r = chosen_receipts(raw_receipts)
    logs = r.select("block_number", "__tx_hash", F.col("r.status").alias("__status"),
                    F.col("r.from").alias("origin_from_address"),
                    F.col("r.to").alias("origin_to_address"),
                    F.explode("r.logs").alias("l"))
    times = block_times(blocks)
    with_time = logs.join(times, logs["block_number"] == times["__bn"], "left")
    topics = F.col("l.topics")
    return with_time.select(
        "block_number", F.col("__bts").alias("block_timestamp"),
        F.col("__tx_hash").alias("tx_hash"),
        hex_to_long(F.col("l.logIndex")).alias("event_index"),
        F.col("l.address").alias("contract_address"), topics.alias("topics"),
        *[F.get(topics, i).alias(f"topic_{i}") for i in range(4)],
        F.col("l.data").alias("data"), (F.col("__status") == "0x1").alias("tx_succeeded"),
        "origin_from_address", "origin_to_address")


# Gateways of a bridge protocol, whose receipts its own indexer delivers ------------

def bridge_transactions(raw_bridge_receipts: DataFrame) -> DataFrame:
    """The latest valid delivery of each gateway transaction, with its logs and arrival."""
    best = latest_valid_delivery(raw_bridge_receipts, F.get_json_object("data", "$.transactionHash"), "tx_hash")
    receipt = best.select("block_number", "tx_hash", "_inserted_timestamp", F.from_json("data", BRIDGE_RECEIPT_JSON).alias("r"))
    return receipt.select(
        "block_number", F.timestamp_seconds(hex_to_long(F.col("r.blockTimestamp"))).alias("block_timestamp"), "tx_hash",
        F.col("r.from").alias("from_address"), F.col("r.to").alias("to_address"),
        F.substring("r.input", 1, 10).alias("origin_function_signature"), "_inserted_timestamp", F.col("r.logs").alias("logs"))


def bridge_logs(txs: DataFrame) -> DataFrame:
    """One row per log of the given transactions."""
    return (txs.select("block_number", "block_timestamp", "tx_hash", F.explode("logs").alias("l"))
               .select("block_number", "block_timestamp", "tx_hash", hex_to_long(F.col("l.logIndex")).alias("event_index"),
                       F.col("l.address").alias("contract_address"), F.col("l.topics").alias("topics"),
                       F.get("l.topics", F.lit(0)).alias("topic_0"), F.col("l.data").alias("data")))


# Traces ------------------------------------------------------------------------

_NODE_FIELDS = ("type", "from", "to", "value", "gas", "gasUsed", "input", "output", "error")


def _node_columns(node: Column) -> list[Column]:
    return [F.variant_get(node, f"$.{f}", "string").alias(f"__{f}") for f in _NODE_FIELDS]


def fact_traces(raw_traces: DataFrame, blocks: DataFrame) -> DataFrame:
    """Flatten each chosen call tree into one row per call.

    The tree is walked level by level: each level's frontier (calls that
    have children) is materialised with a reliable checkpoint, and the next
    level explodes their ``calls``; the walk ends at the first empty level,
    so any depth is handled without a fixed nesting in the schema.
    """
    key = F.get_json_object("data", "$.txHash")
    best = latest_valid_delivery(raw_traces, key, "tx_hash")
    level = best.select(
        "block_number", "tx_hash", F.lit("ORIGIN").alias("trace_address"),
        F.lit(0).alias("depth"), F.lit(False).alias("__ancestor_failed"),
        F.variant_get(F.parse_json("data"), "$.result", "variant").alias("__node"))
    levels = []
    while True:
        calls = F.variant_get(F.col("__node"), "$.calls", "array<variant>")
        current = (level.select("*", *_node_columns(F.col("__node")),
                                F.coalesce(F.size(calls), F.lit(0)).alias("sub_traces"),
                                calls.alias("__calls"))
                        .withColumn("__failed", F.col("__ancestor_failed")
                                    | F.col("__error").isNotNull())
                        .drop("__node").checkpoint())
        levels.append(current.drop("__calls"))
        parents = current.filter(F.col("sub_traces") > 0)
        if parents.isEmpty():
            break
        children = parents.select(
            "block_number", "tx_hash", "trace_address", "depth", "__failed",
            F.posexplode("__calls").alias("__i", "__child"))
        level = children.select(
            "block_number", "tx_hash",
            F.when(F.col("trace_address") == "ORIGIN", F.col("__i").cast("string"))
             .otherwise(F.concat("trace_address", F.lit("_"), F.col("__i").cast("string")))
             .alias("trace_address"),
            (F.col("depth") + 1).alias("depth"),
            F.col("__failed").alias("__ancestor_failed"), F.col("__child").alias("__node"))
    nodes = reduce(DataFrame.unionByName, levels)
    times = block_times(blocks)
    with_time = nodes.join(times, nodes["block_number"] == times["__bn"], "left")
    return with_time.select(
        "block_number", F.col("__bts").alias("block_timestamp"), "tx_hash", "trace_address",
        F.col("depth").cast("int").alias("depth"), F.col("__type").alias("type"),
        F.col("__from").alias("from_address"), F.col("__to").alias("to_address"),
        hex_to_decimal(F.col("__value")).alias("value_raw"),
        hex_to_long(F.col("__gas")).alias("gas"), hex_to_long(F.col("__gasUsed")).alias("gas_used"),
        F.col("__input").alias("input"), F.col("__output").alias("output"),
        F.col("__error").alias("error"), F.col("sub_traces").cast("int").alias("sub_traces"),
        F.col("__error").isNull().alias("trace_succeeded"),
        (~F.col("__failed")).alias("effective_succeeded"))


# Ingestion checks ----------------------------------------------------------------

def raw_feed_quarantine(raw_blocks: DataFrame, raw_receipts: DataFrame, raw_traces: DataFrame,
                        contract_abis: DataFrame) -> DataFrame:
    """Every landed payload that does not parse, with where it came from."""
    return reduce(DataFrame.unionByName, [
        unparseable(raw_blocks, "raw_blocks"), unparseable(raw_receipts, "raw_receipts"),
        unparseable(raw_traces, "raw_traces"),
        unparseable(contract_abis, "contract_abis", payload="abi", array_payload=True)])


def reorged_blocks(raw_blocks: DataFrame) -> DataFrame:
    """Blocks whose parseable deliveries carry more than one hash."""
    valid = (raw_blocks.filter(is_json_object(F.col("data")))
                       .withColumn("__hash", F.get_json_object("data", "$.hash")))
    agg = (valid.groupBy("block_number")
                .agg(F.count(F.lit(1)).alias("deliveries"),
                     F.countDistinct("__hash").alias("distinct_hashes"),
                     F.min(F.struct("_inserted_timestamp", "data", "__hash")).alias("__first"),
                     F.max(F.struct("_inserted_timestamp", "data", "__hash")).alias("__final"),
                     F.min("_inserted_timestamp").alias("first_arrival"),
                     F.max("_inserted_timestamp").alias("last_arrival")))
    return agg.filter("distinct_hashes > 1").select(
        "block_number", "deliveries", "distinct_hashes",
        F.col("__first.__hash").alias("first_hash"), F.col("__final.__hash").alias("final_hash"),
        "first_arrival", "last_arrival")


def missing_runs(numbers: DataFrame, col: str, start: int | None = None,
                 end: int | None = None, bucket: int = 1 << 20) -> DataFrame:
    """Maximal runs of integers in ``[start, end]`` absent from ``numbers[col]``.

    Successors are found within fixed-width buckets of the number line (a
    window per bucket), and across buckets from a small table of per-bucket
    minima, so no step orders the whole sequence in one task.
    """
    spark = numbers.sparkSession
    present = numbers.select(F.col(col).cast("long").alias("n")).filter(F.col("n").isNotNull())
    if start is None or end is None:
        bounds = present.agg(F.min("n").alias("lo"), F.max("n").alias("hi")).first()
        if bounds is None or bounds["lo"] is None:
            return spark.createDataFrame([], "gap_start long, gap_end long, missing long")
        start = bounds["lo"] if start is None else start
        end = bounds["hi"] if end is None else end
    sentinels = spark.createDataFrame([(start - 1,), (end + 1,)], "n long")
    points = (present.filter(F.col("n").between(start, end)).unionByName(sentinels).distinct()
                     .withColumn("b", F.floor(F.col("n") / bucket)))
    in_bucket = points.withColumn("next", F.lead("n").over(Window.partitionBy("b").orderBy("n")))
    firsts = points.groupBy("b").agg(F.min("n").alias("first"))
    # One row per non-empty bucket: ordering them all is cheap.
    next_first = firsts.withColumn("next_first", F.lead("first").over(Window.orderBy("b")))
    # One row per non-empty bucket of 2^20 numbers: small by construction.
    resolved = (in_bucket.join(broadcast_if_small(next_first.select("b", "next_first"), 1_000_000),
                               "b", "left")
                         .withColumn("next", F.coalesce("next", "next_first")))
    gaps = resolved.filter(F.col("next") - F.col("n") > 1)
    return gaps.select((F.col("n") + 1).alias("gap_start"), (F.col("next") - 1).alias("gap_end"),
                       (F.col("next") - F.col("n") - 1).alias("missing"))


def block_gaps(blocks: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    return missing_runs(blocks, "block_number", start, end)


def pending_blocks(blocks: DataFrame, referrers: dict[str, DataFrame], limit: int = 500) -> DataFrame:
    """The ``limit`` lowest block numbers referred to but without a valid block."""
    refs = reduce(DataFrame.unionByName,
                  [df.select("block_number", F.lit(name).alias("__source"))
                   for name, df in referrers.items()])
    pending = refs.join(blocks.select("block_number"), "block_number", "left_anti")
    grouped = (pending.groupBy("block_number")
                      .agg(F.array_sort(F.collect_set("__source")).alias("referenced_by"),
                           F.count(F.lit(1)).alias("references")))
    return grouped.orderBy("block_number").limit(limit)


def block_receipt_mismatches(raw_blocks: DataFrame, raw_receipts: DataFrame) -> DataFrame:
    """Blocks whose transaction hashes and stored receipts disagree."""
    txs = block_transactions(raw_blocks).select("block_number", F.col("t.hash").alias("h"))
    blocks = fact_blocks(raw_blocks).select("block_number", "tx_count")
    receipts = (chosen_receipts(raw_receipts)
                .select("block_number", F.col("__tx_hash").alias("h"))
                .join(blocks.select("block_number"), "block_number", "left_semi"))
    both = (txs.withColumn("__in_block", F.lit(True))
               .join(receipts.withColumn("__has_receipt", F.lit(True)), ["block_number", "h"],
                     "full_outer"))
    per_block = (both.groupBy("block_number")
                     .agg(F.count(F.when(F.col("__has_receipt"), 1)).alias("receipt_count"),
                          F.count(F.when(F.col("__in_block") & F.col("__has_receipt").isNull(), 1))
                          .alias("missing_receipts"),
                          F.count(F.when(F.col("__has_receipt") & F.col("__in_block").isNull(), 1))
                          .alias("extra_receipts")))
    return (blocks.join(per_block, "block_number", "left")
                  .fillna(0, ["receipt_count", "missing_receipts", "extra_receipts"])
                  .filter((F.col("missing_receipts") > 0) | (F.col("extra_receipts") > 0))
                  .select("block_number", F.col("tx_count").cast("long").alias("tx_count"),
                          "receipt_count", "missing_receipts", "extra_receipts"))


# Jobs over the tables under a storage root ----------------------------------------

def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, name)


def run_fact_blocks(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the block table partitioned by block date; quarantine bad deliveries."""
    raw = _raw(spark, root, "raw_blocks")
    out_dir = out_dir or new_work_dir(spark, "fact_blocks")
    unparseable(raw, "raw_blocks").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    (fact_blocks(raw).withColumn(PARTITION_COLUMN, F.to_date("block_timestamp"))
        .write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(f"{out_dir}/table"))
    return spark.read.parquet(f"{out_dir}/table").drop(PARTITION_COLUMN)


def _set_aside(out_dir: str, **raw: DataFrame) -> None:
    """Write the unparseable deliveries of each feed, one folder per feed."""
    for name, deliveries in raw.items():
        unparseable(deliveries, name).write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}")


def run_fact_transactions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Transactions with their outcome; bad deliveries go to ``out_dir``'s quarantine."""
    blocks, receipts = _raw(spark, root, "raw_blocks"), _raw(spark, root, "raw_receipts")
    _set_aside(out_dir or new_work_dir(spark, "fact_transactions"), raw_blocks=blocks, raw_receipts=receipts)
    return fact_transactions(blocks, receipts)


def run_fact_event_logs(spark: SparkSession, root: str) -> DataFrame:
    return fact_event_logs(_raw(spark, root, "raw_receipts"), _raw(spark, root, "raw_blocks"))


def run_fact_traces(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Flattened call trees; bad deliveries go to ``out_dir``'s quarantine."""
    traces = _raw(spark, root, "raw_traces")
    _set_aside(out_dir or new_work_dir(spark, "fact_traces"), raw_traces=traces)
    return fact_traces(traces, _raw(spark, root, "raw_blocks"))


def run_raw_feed_quarantine(spark: SparkSession, root: str,
                            out_dir: str | None = None) -> DataFrame:
    """Collect unparseable payloads, written to one folder per source."""
    tables = {n: _raw(spark, root, n) for n in ("raw_blocks", "raw_receipts", "raw_traces",
                                                  "contract_abis")}
    out_dir = out_dir or new_work_dir(spark, "raw_quarantine")
    bad = raw_feed_quarantine(*tables.values())
    bad.write.mode("overwrite").partitionBy("source").parquet(out_dir)
    return spark.read.schema(bad.schema).parquet(out_dir).select(*bad.columns)


def run_reorged_blocks(spark: SparkSession, root: str) -> DataFrame:
    return reorged_blocks(_raw(spark, root, "raw_blocks"))


def run_block_gaps(spark: SparkSession, root: str) -> DataFrame:
    return block_gaps(fact_blocks(_raw(spark, root, "raw_blocks")))


def run_pending_blocks(spark: SparkSession, root: str) -> DataFrame:
    blocks = fact_blocks(_raw(spark, root, "raw_blocks"))
    refs = {n: _raw(spark, root, n) for n in ("raw_receipts", "raw_traces", "feed_layerzero",
                                              "feed_stargate")}
    return pending_blocks(blocks, refs)


def run_block_receipt_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return block_receipt_mismatches(_raw(spark, root, "raw_blocks"),
                                    _raw(spark, root, "raw_receipts"))


# Reference SQL (DuckDB) -------------------------------------------------------------

def _hex_long(x: str) -> str:
    return f"TRY_CAST({x} AS BIGINT)"


def _hex_dec(x: str) -> str:
    return f"TRY_CAST(TRY_CAST({x} AS UHUGEINT) AS DECIMAL(38,0))"


_VALID = "(CASE WHEN json_valid({c}) THEN json_type({c}) = 'OBJECT' ELSE false END)"

CHOSEN_BLOCKS_SQL = f"""
SELECT block_number, _inserted_timestamp, data
FROM (SELECT * FROM raw_blocks WHERE {_VALID.format(c='data')})
QUALIFY row_number() OVER (PARTITION BY block_number
                           ORDER BY _inserted_timestamp DESC, data DESC, block_number DESC) = 1"""

FACT_BLOCKS_SQL = f"""
SELECT block_number, to_timestamp({_hex_long("data->>'timestamp'")}) AS block_timestamp,
       data->>'hash' AS block_hash, data->>'parentHash' AS parent_hash, data->>'miner' AS miner,
       {_hex_long("data->>'gasUsed'")} AS gas_used, {_hex_long("data->>'gasLimit'")} AS gas_limit,
       {_hex_long("data->>'baseFeePerGas'")} AS base_fee_per_gas,
       CAST(COALESCE(json_array_length(data->'transactions'), 0) AS INTEGER) AS tx_count,
       _inserted_timestamp
FROM chosen_blocks"""

BLOCK_TXS_SQL = f"""
SELECT block_number, to_timestamp({_hex_long("data->>'timestamp'")}) AS block_timestamp,
       unnest(from_json(data->'transactions', '["JSON"]')) AS t
FROM chosen_blocks"""

CHOSEN_RECEIPTS_SQL = f"""
SELECT block_number, data->>'transactionHash' AS tx_hash, data
FROM (SELECT * FROM raw_receipts WHERE {_VALID.format(c='data')})
QUALIFY row_number() OVER (PARTITION BY data->>'transactionHash'
                           ORDER BY _inserted_timestamp DESC, data DESC, block_number DESC) = 1"""

FACT_TRANSACTIONS_SQL = f"""
SELECT x.block_number, x.block_timestamp, x.t->>'hash' AS tx_hash,
       TRY_CAST({_hex_long("x.t->>'transactionIndex'")} AS INTEGER) AS tx_position,
       x.t->>'from' AS from_address, x.t->>'to' AS to_address,
       left(x.t->>'input', 10) AS origin_function_signature, x.t->>'input' AS input_data,
       {_hex_dec("x.t->>'value'")} AS value_raw,
       CAST({_hex_dec("x.t->>'value'")} AS DOUBLE) / 1e18 AS value,
       {_hex_long("x.t->>'nonce'")} AS nonce, {_hex_long("x.t->>'gas'")} AS gas_limit,
       {_hex_long("x.t->>'gasPrice'")} AS gas_price,
       r.data->>'status' = '0x1' AS tx_succeeded,
       {_hex_long("r.data->>'gasUsed'")} AS gas_used,
       {_hex_long("r.data->>'effectiveGasPrice'")} AS effective_gas_price,
       CAST(CAST({_hex_long("r.data->>'gasUsed'")} AS HUGEINT)
            * CAST({_hex_long("r.data->>'effectiveGasPrice'")} AS HUGEINT) AS DOUBLE) / 1e18 AS tx_fee
FROM block_txs x LEFT JOIN chosen_receipts r ON x.t->>'hash' = r.tx_hash"""

FACT_EVENT_LOGS_SQL = f"""
WITH logs AS (
  SELECT block_number, tx_hash, data->>'status' AS status, data->>'from' AS origin_from_address,
         data->>'to' AS origin_to_address, unnest(from_json(data->'logs', '["JSON"]')) AS l
  FROM chosen_receipts)
SELECT g.block_number, b.block_timestamp, g.tx_hash, {_hex_long("g.l->>'logIndex'")} AS event_index,
       g.l->>'address' AS contract_address, from_json(g.l->'topics', '["VARCHAR"]') AS topics,
       from_json(g.l->'topics', '["VARCHAR"]')[1] AS topic_0,
       from_json(g.l->'topics', '["VARCHAR"]')[2] AS topic_1,
       from_json(g.l->'topics', '["VARCHAR"]')[3] AS topic_2,
       from_json(g.l->'topics', '["VARCHAR"]')[4] AS topic_3,
       g.l->>'data' AS data, g.status = '0x1' AS tx_succeeded, g.origin_from_address,
       g.origin_to_address
FROM logs g LEFT JOIN fact_blocks b ON g.block_number = b.block_number"""

FACT_TRACES_SQL = f"""
WITH RECURSIVE chosen AS (
  SELECT block_number, data->>'txHash' AS tx_hash, data
  FROM (SELECT * FROM raw_traces WHERE {_VALID.format(c='data')})
  QUALIFY row_number() OVER (PARTITION BY data->>'txHash'
                             ORDER BY _inserted_timestamp DESC, data DESC, block_number DESC) = 1),
nodes(block_number, tx_hash, trace_address, depth, node, failed) AS (
  SELECT block_number, tx_hash, 'ORIGIN', 0, data->'result', (data->'result'->>'error') IS NOT NULL
  FROM chosen
  UNION ALL
  SELECT n.block_number, n.tx_hash,
         CASE WHEN n.trace_address = 'ORIGIN' THEN CAST(r.i AS VARCHAR)
              ELSE n.trace_address || '_' || CAST(r.i AS VARCHAR) END,
         n.depth + 1, json_extract(n.node, '$.calls[' || r.i || ']'),
         n.failed OR (json_extract(n.node, '$.calls[' || r.i || ']')->>'error') IS NOT NULL
  FROM nodes n, range(CAST(COALESCE(json_array_length(n.node->'calls'), 0) AS BIGINT)) r(i))
SELECT n.block_number, b.block_timestamp, n.tx_hash, n.trace_address,
       CAST(n.depth AS INTEGER) AS depth, n.node->>'type' AS type, n.node->>'from' AS from_address,
       n.node->>'to' AS to_address, {_hex_dec("n.node->>'value'")} AS value_raw,
       {_hex_long("n.node->>'gas'")} AS gas, {_hex_long("n.node->>'gasUsed'")} AS gas_used,
       n.node->>'input' AS input, n.node->>'output' AS output, n.node->>'error' AS error,
       CAST(COALESCE(json_array_length(n.node->'calls'), 0) AS INTEGER) AS sub_traces,
       (n.node->>'error') IS NULL AS trace_succeeded, NOT n.failed AS effective_succeeded
FROM nodes n LEFT JOIN fact_blocks b ON n.block_number = b.block_number"""

_BAD = "NOT " + _VALID
RAW_FEED_QUARANTINE_SQL = f"""
SELECT 'raw_blocks' AS source, block_number, CAST(NULL AS VARCHAR) AS contract_address,
       _inserted_timestamp, CAST(length(data) AS INTEGER) AS payload_chars
FROM raw_blocks WHERE {_BAD.format(c='data')}
UNION ALL SELECT 'raw_receipts', block_number, NULL, _inserted_timestamp, length(data)
FROM raw_receipts WHERE {_BAD.format(c='data')}
UNION ALL SELECT 'raw_traces', block_number, NULL, _inserted_timestamp, length(data)
FROM raw_traces WHERE {_BAD.format(c='data')}
UNION ALL SELECT 'contract_abis', NULL, contract_address, _inserted_timestamp, length(abi)
FROM contract_abis
WHERE NOT (CASE WHEN json_valid(abi) THEN json_type(abi) = 'ARRAY' ELSE false END)"""

REORGED_BLOCKS_SQL = f"""
WITH v AS (SELECT block_number, _inserted_timestamp, data, data->>'hash' AS h
           FROM (SELECT * FROM raw_blocks WHERE {_VALID.format(c='data')}))
SELECT block_number, count(*) AS deliveries, count(DISTINCT h) AS distinct_hashes,
       first(h ORDER BY _inserted_timestamp ASC, data ASC) AS first_hash,
       first(h ORDER BY _inserted_timestamp DESC, data DESC) AS final_hash,
       min(_inserted_timestamp) AS first_arrival, max(_inserted_timestamp) AS last_arrival
FROM v GROUP BY block_number HAVING count(DISTINCT h) > 1"""

BLOCK_GAPS_SQL = """
SELECT n + 1 AS gap_start, nxt - 1 AS gap_end, nxt - n - 1 AS missing
FROM (SELECT block_number AS n, lead(block_number) OVER (ORDER BY block_number) AS nxt
      FROM fact_blocks)
WHERE nxt - n > 1"""

PENDING_BLOCKS_SQL = """
WITH refs AS (
  SELECT block_number, 'raw_receipts' AS src FROM raw_receipts
  UNION ALL SELECT block_number, 'raw_traces' FROM raw_traces
  UNION ALL SELECT block_number, 'feed_layerzero' FROM feed_layerzero
  UNION ALL SELECT block_number, 'feed_stargate' FROM feed_stargate)
SELECT block_number, list_sort(list(DISTINCT src)) AS referenced_by, count(*) AS "references"
FROM refs WHERE block_number NOT IN (SELECT block_number FROM fact_blocks)
GROUP BY block_number ORDER BY block_number LIMIT 500"""

BLOCK_RECEIPT_MISMATCHES_SQL = """
WITH tx AS (SELECT block_number, t->>'hash' AS h FROM block_txs),
rc AS (SELECT block_number, tx_hash AS h FROM chosen_receipts
       WHERE block_number IN (SELECT block_number FROM fact_blocks)),
per AS (
  SELECT b.block_number, CAST(b.tx_count AS BIGINT) AS tx_count,
         (SELECT count(*) FROM rc WHERE rc.block_number = b.block_number) AS receipt_count,
         (SELECT count(*) FROM tx WHERE tx.block_number = b.block_number
            AND NOT EXISTS (SELECT 1 FROM rc WHERE rc.block_number = tx.block_number
                            AND rc.h = tx.h)) AS missing_receipts,
         (SELECT count(*) FROM rc WHERE rc.block_number = b.block_number
            AND NOT EXISTS (SELECT 1 FROM tx WHERE tx.block_number = rc.block_number
                            AND tx.h = rc.h)) AS extra_receipts
  FROM fact_blocks b)
SELECT * FROM per WHERE missing_receipts > 0 OR extra_receipts > 0"""

CHAIN_CTES = [("chosen_blocks", CHOSEN_BLOCKS_SQL), ("fact_blocks", FACT_BLOCKS_SQL),
              ("block_txs", BLOCK_TXS_SQL), ("chosen_receipts", CHOSEN_RECEIPTS_SQL),
              ("fact_transactions", FACT_TRANSACTIONS_SQL)]


def number_sequence(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Every integer from ``start`` to ``end`` inclusive as ``block_number``,
    generated in parallel by ``spark.range``."""
    return spark.range(start, end + 1).withColumnRenamed("id", "block_number")


def completeness_report(blocks: DataFrame, txs: DataFrame) -> DataFrame:
    """Blocks whose stated transaction count differs from the transactions stored."""
    stored = txs.groupBy("block_number").agg(F.count(F.lit(1)).alias("stored_txs"))
    return (blocks.join(stored, "block_number", "left")
                  .withColumn("stored_txs", F.coalesce("stored_txs", F.lit(0)))
                  .filter(F.col("stored_txs") != F.col("tx_count"))
                  .select("block_number", "tx_count", "stored_txs"))
