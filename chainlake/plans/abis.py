"""Contract ABIs and decoding event logs with them.

The preferred ABI per contract is chosen with a partial-aggregate dedup;
its event entries become a small dimension keyed by (contract, topic 0),
and logs are decoded in Arrow batches by the event's inputs: indexed inputs
come from topics, the others from the data in standard ABI encoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.abicodec import decode_arguments
from chainlake.functions.timeparts import utc_date
from chainlake.operators.dedup import latest_per_key
from chainlake.plans.chain import bridge_logs, bridge_transactions, fact_event_logs
from chainlake.session import new_work_dir, prepare_session
from chainlake.sources.raw import ABI_JSON, is_json_array, unparseable
from chainlake.sources.tables import read_table


def dim_contract_abis(contract_abis: DataFrame) -> DataFrame:
    """One preferred parseable ABI per lower-cased contract address.

    Fetched ABIs win over submitted ones, then the latest arrival, then the
    greatest ABI text.
    """
    valid = contract_abis.filter(is_json_array(F.col("abi")))
    source_rank = (F.when(F.col("abi_source") == "fetched", 2)
                    .when(F.col("abi_source") == "submitted", 1).otherwise(0))
    keyed = valid.withColumn("__address", F.lower("contract_address"))
    best = latest_per_key(keyed, ["__address"],
                          order=[source_rank, F.col("_inserted_timestamp")],
                          tiebreak=[F.col("abi")])
    entries = F.from_json("abi", ABI_JSON)
    return best.select(
        F.col("__address").alias("contract_address"), "abi", "abi_source", "_inserted_timestamp",
        F.size(F.filter(entries, lambda e: e["type"] == "event")).cast("int").alias("event_count"))


def event_inputs(contract_abis: DataFrame) -> DataFrame:
    """The rows of :func:`dim_event_abis` with their inputs as JSON text, ``inputs``."""
    entries = dim_contract_abis(contract_abis).select(
        "contract_address", F.explode(F.from_json("abi", ABI_JSON)).alias("e"))
    events = entries.filter((F.col("e.type") == "event") & F.col("e.topic0").isNotNull())
    inputs = F.transform(F.coalesce(F.col("e.inputs"), F.array().cast(ABI_JSON.elementType["inputs"].dataType)),
                         lambda i: i.withField("indexed", F.coalesce(i["indexed"], F.lit(False))))
    types = F.transform(inputs, lambda i: i["type"])
    return events.select(
        "contract_address", F.lower("e.topic0").alias("topic_0"),
        F.col("e.name").alias("event_name"),
        F.concat(F.col("e.name"), F.lit("("), F.array_join(types, ","), F.lit(")"))
         .alias("event_signature"),
        F.transform(inputs, lambda i: i["name"]).alias("input_names"), types.alias("input_types"),
        F.transform(inputs, lambda i: i["indexed"]).alias("input_indexed"),
        F.size(F.filter(inputs, lambda i: i["indexed"])).cast("int").alias("indexed_count"),
        F.to_json(inputs).alias("inputs"))


def dim_event_abis(contract_abis: DataFrame) -> DataFrame:
    """One row per event of each contract's preferred ABI."""
    return event_inputs(contract_abis).drop("inputs")


def argument_names(names: Column) -> Column:
    """Distinct names: missing and repeated ones are replaced by their position."""
    return F.transform(names, lambda name, i: F.when(
        (F.coalesce(name, F.lit("")) == "") | (F.array_position(names, name) <= i), i.cast("string")).otherwise(name))


def matched_logs(logs: DataFrame, events: DataFrame) -> DataFrame:
    """Logs with the event they are an instance of: contract, first topic and number of
    topics agree.  ``events`` as :func:`event_inputs` gives them."""
    events = events.select(F.col("contract_address").alias("__abi_address"), F.col("topic_0").alias("__abi_topic"),
                           "event_name", "input_names", "input_types", "indexed_count", "inputs")
    return logs.join(events, (F.lower(logs["contract_address"]) == events["__abi_address"])
                     & (logs["topic_0"] == events["__abi_topic"])
                     & (F.size(logs["topics"]) == events["indexed_count"] + 1), "inner")


def ez_decoded_event_logs(logs: DataFrame, events: DataFrame) -> DataFrame:
    """Logs decoded into ``name -> text`` maps using each contract's preferred ABI.

    An argument without a name, or with one that an earlier argument has, goes by its
    position, counted from 0.  Logs whose data is too short are left out.
    """
    arguments = decode_arguments("inputs", "topics", "data")
    # Exploding an array of none or one drops undecodable logs and, unlike a filter, never
    # makes Spark decode twice; filters on other columns still move below it.
    decoded = matched_logs(logs, events).withColumn("__values", F.explode(F.array_compact(F.array(arguments))))
    return decoded.select(
        "block_number", "block_timestamp", "tx_hash", "event_index", "contract_address",
        "event_name", F.map_from_arrays(argument_names(F.col("input_names")), "__values").alias("decoded"))


def decoded_log_arguments(logs: DataFrame, events: DataFrame) -> DataFrame:
    """One row per argument of every decodable log, to search events by value."""
    arguments = F.posexplode(decode_arguments("inputs", "topics", "data")).alias("position", "value")
    return (matched_logs(logs, events)
            .select("tx_hash", "event_index", "contract_address", "event_name", "input_names", "input_types", arguments)
            .select("tx_hash", "event_index", "position", "contract_address", "event_name",
                    F.coalesce(F.get("input_names", F.col("position")), F.lit("")).alias("arg_name"),
                    F.get("input_types", F.col("position")).alias("arg_type"), "value"))


def event_signature_counts(logs: DataFrame, event_abis: DataFrame) -> DataFrame:
    names = (event_abis.groupBy("contract_address", "topic_0")
                       .agg(F.min("event_name").alias("event_name")))
    counts = (logs.groupBy(F.lower("contract_address").alias("contract_address"), "topic_0")
                  .agg(F.count(F.lit(1)).alias("logs"), F.min("block_number").alias("first_block"),
                       F.max("block_number").alias("last_block")))
    joined = counts.join(names.withColumn("__known", F.lit(True)),
                         (counts["contract_address"] == names["contract_address"])
                         & counts["topic_0"].eqNullSafe(names["topic_0"]), "left")
    return joined.select(counts["contract_address"], counts["topic_0"], "logs", "first_block",
                         "last_block", "event_name",
                         F.coalesce("__known", F.lit(False)).alias("decodable"))


def decoding_coverage_daily(logs: DataFrame, decoded: DataFrame, contract_abis: DataFrame) -> DataFrame:
    keys = decoded.select("tx_hash", "event_index").distinct().withColumn("__decoded", F.lit(True))
    known = contract_abis.select(F.col("contract_address").alias("__abi_address")).distinct()
    day = logs.withColumn("block_date", utc_date(F.col("block_timestamp")))
    flagged = (day.join(keys, ["tx_hash", "event_index"], "left")
                  .join(known.withColumn("__has_abi", F.lit(True)),
                        F.lower(F.col("contract_address")) == F.col("__abi_address"), "left"))
    agg = (flagged.groupBy("block_date")
                  .agg(F.count(F.lit(1)).alias("logs"),
                       F.count(F.when(F.col("__decoded"), 1)).alias("decoded"),
                       F.countDistinct(F.when(F.col("__has_abi").isNull(),
                                              F.lower("contract_address")))
                       .alias("contracts_without_abi")))
    return agg.withColumn("coverage", F.col("decoded") / F.col("logs"))


def swap_logs(decoded: DataFrame) -> DataFrame:
    """The decoded logs that tell of an exchange swap."""
    m = F.col("decoded")
    return decoded.filter((F.col("event_name") == "Swap") & F.map_contains_key(m, "sender")
                          & F.map_contains_key(m, "amountIn") & F.map_contains_key(m, "amountOut"))


def dex_swap_volume_daily(decoded: DataFrame) -> DataFrame:
    m = F.col("decoded")
    return (swap_logs(decoded).groupBy(utc_date(F.col("block_timestamp")).alias("block_date"), "contract_address")
                 .agg(F.count(F.lit(1)).alias("swaps"),
                      F.countDistinct(m["sender"]).alias("swappers"),
                      F.try_sum(m["amountIn"].try_cast("decimal(38,0)")).cast("decimal(38,0)")
                      .alias("amount_in_raw"),
                      F.try_sum(m["amountOut"].try_cast("decimal(38,0)")).cast("decimal(38,0)")
                      .alias("amount_out_raw")))


# Jobs ----------------------------------------------------------------------------

def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare_session(spark)
    return [read_table(spark, root, n) for n in names]


def run_dim_contract_abis(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Preferred ABIs; unparseable ABI rows are set aside in a quarantine folder."""
    (abis,) = _read(spark, root, "contract_abis")
    out_dir = out_dir or new_work_dir(spark, "contract_abis")
    unparseable(abis, "contract_abis", payload="abi", array_payload=True) \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return dim_contract_abis(abis)


def run_dim_event_abis(spark: SparkSession, root: str) -> DataFrame:
    (abis,) = _read(spark, root, "contract_abis")
    return dim_event_abis(abis)


def decoded_from_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    receipts, blocks, abis = _read(spark, root, "raw_receipts", "raw_blocks", "contract_abis")
    logs = fact_event_logs(receipts, blocks)
    return logs, ez_decoded_event_logs(logs, event_inputs(abis)), abis


def run_ez_decoded_event_logs(spark: SparkSession, root: str) -> DataFrame:
    return decoded_from_tables(spark, root)[1]


def run_decoded_log_arguments(spark: SparkSession, root: str) -> DataFrame:
    """Every argument of the chain's event logs and of the bridge gateways' own."""
    receipts, blocks, abis, gateway_receipts, gateway_abis = _read(
        spark, root, "raw_receipts", "raw_blocks", "contract_abis", "raw_bridge_receipts", "bridge_abis")
    return (decoded_log_arguments(fact_event_logs(receipts, blocks), event_inputs(abis))
            .unionByName(decoded_log_arguments(bridge_logs(bridge_transactions(gateway_receipts)), event_inputs(gateway_abis))))


def run_event_signature_counts(spark: SparkSession, root: str) -> DataFrame:
    receipts, blocks, abis = _read(spark, root, "raw_receipts", "raw_blocks", "contract_abis")
    return event_signature_counts(fact_event_logs(receipts, blocks), dim_event_abis(abis))


def run_decoding_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    logs, decoded, abis = decoded_from_tables(spark, root)
    return decoding_coverage_daily(logs, decoded, dim_contract_abis(abis))


def run_dex_swap_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    return dex_swap_volume_daily(decoded_from_tables(spark, root)[1])


# Reference SQL (DuckDB) ----------------------------------------------------------

_ABI_VALID = "(CASE WHEN json_valid(abi) THEN json_type(abi) = 'ARRAY' ELSE false END)"

DIM_CONTRACT_ABIS_SQL = f"""
SELECT lower(contract_address) AS contract_address, abi, abi_source, _inserted_timestamp,
       CAST(len(list_filter(from_json(abi, '[{{"type":"VARCHAR"}}]'), lambda e: e.type = 'event'))
            AS INTEGER) AS event_count
FROM (SELECT * FROM contract_abis WHERE {_ABI_VALID})
QUALIFY row_number() OVER (
  PARTITION BY lower(contract_address)
  ORDER BY CASE abi_source WHEN 'fetched' THEN 2 WHEN 'submitted' THEN 1 ELSE 0 END DESC,
           _inserted_timestamp DESC, abi DESC) = 1"""

DIM_EVENT_ABIS_SQL = """
WITH e AS (
  SELECT contract_address, unnest(from_json(abi,
    '[{"type":"VARCHAR","name":"VARCHAR","topic0":"VARCHAR",
       "inputs":[{"name":"VARCHAR","type":"VARCHAR","indexed":"BOOLEAN"}]}]')) AS e
  FROM dim_contract_abis)
SELECT contract_address, lower(e.topic0) AS topic_0, e.name AS event_name,
       e.name || '(' || array_to_string(list_transform(COALESCE(e.inputs, []), lambda i: i.type), ',')
           || ')' AS event_signature,
       list_transform(COALESCE(e.inputs, []), lambda i: i.name) AS input_names,
       list_transform(COALESCE(e.inputs, []), lambda i: i.type) AS input_types,
       list_transform(COALESCE(e.inputs, []), lambda i: COALESCE(i.indexed, false)) AS input_indexed,
       CAST(len(list_filter(COALESCE(e.inputs, []), lambda i: COALESCE(i.indexed, false))) AS INTEGER)
           AS indexed_count
FROM e WHERE e.type = 'event' AND e.topic0 IS NOT NULL"""

EVENT_SIGNATURE_COUNTS_SQL = """
WITH names AS (SELECT contract_address, topic_0, min(event_name) AS event_name
               FROM dim_event_abis GROUP BY ALL)
SELECT l.contract_address, l.topic_0, l.logs, l.first_block, l.last_block, n.event_name,
       n.contract_address IS NOT NULL AS decodable
FROM (SELECT lower(contract_address) AS contract_address, topic_0, count(*) AS logs,
             min(block_number) AS first_block, max(block_number) AS last_block
      FROM fact_event_logs GROUP BY ALL) l
LEFT JOIN names n ON n.contract_address = l.contract_address AND n.topic_0 IS NOT DISTINCT FROM l.topic_0"""


def chain_ctes() -> list[tuple[str, str]]:
    from chainlake.plans.chain import CHAIN_CTES, FACT_EVENT_LOGS_SQL
    return CHAIN_CTES + [("fact_event_logs", FACT_EVENT_LOGS_SQL),
                         ("dim_contract_abis", DIM_CONTRACT_ABIS_SQL),
                         ("dim_event_abis", DIM_EVENT_ABIS_SQL)]
