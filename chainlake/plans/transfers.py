"""Value transfers: native-asset calls from traces, and token transfers decoded
from event logs (fungible single-value transfers, single-token transfers and
multi-token single and batch transfers), with their daily reports.

ABI words are decoded with built-in string and ``conv`` functions; batch
arrays are walked with ``sequence`` and ``transform`` inside the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.hexcodec import hex_to_decimal, hex_to_long, topic_address, word, word_count
from chainlake.functions.money import sum_usd_exact, sum_usd_sql
from chainlake.functions.timeparts import hour_of, utc_date
from chainlake.operators.dedup import latest_per_key
from chainlake.operators.joins import broadcast_if_small
from chainlake.plans.chain import WEI, fact_event_logs, fact_traces
from chainlake.session import prepare_session, work_root
from chainlake.sources.tables import read_table

# Event topics (keccak-256 of the event signatures) of the token standards.
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
TRANSFER_SINGLE_TOPIC = "0xc3d58168c5ae7397731d063d5bbf3d657854427343f4c083240f7aacaa2d0f62"
TRANSFER_BATCH_TOPIC = "0x4a39dc06d4c0dbc64b70af90fd698a233a518aa5d07e595d983b8c0526c8f7fb"

DIM_ROW_LIMIT = 1_000_000


# Native asset ----------------------------------------------------------------------

def native_hourly_price(price_arrivals: DataFrame) -> DataFrame:
    """The native asset's price per hour: latest arrival, ties by highest price."""
    native = price_arrivals.filter(F.col("token_address").isNull() & F.col("hour").isNotNull())
    best = latest_per_key(native, ["hour"], order=[F.col("_inserted_timestamp")],
                          tiebreak=[F.col("price")])
    return best.select(F.col("hour").alias("__hour"), F.col("price").alias("__price"))


def ez_native_transfers(traces: DataFrame, price_arrivals: DataFrame) -> DataFrame:
    moves = traces.filter((F.col("type") == "CALL") & (F.col("value_raw") > 0)
                          & F.col("effective_succeeded"))
    prices = broadcast_if_small(native_hourly_price(price_arrivals), DIM_ROW_LIMIT)
    joined = moves.join(prices, hour_of(moves["block_timestamp"]) == prices["__hour"], "left")
    amount = F.col("value_raw").cast("double") / WEI
    return joined.select(
        "block_number", "block_timestamp", "tx_hash", "trace_address", "from_address",
        "to_address", F.col("value_raw").alias("amount_raw"), amount.alias("amount"),
        F.round(amount * F.col("__price"), 2).alias("amount_usd"))


def native_transfer_flows_daily(native: DataFrame) -> DataFrame:
    agg = (native.groupBy(utc_date(F.col("block_timestamp")).alias("block_date"))
                 .agg(F.count(F.lit(1)).alias("transfers"),
                      F.countDistinct(F.lower("from_address")).alias("senders"),
                      F.countDistinct(F.lower("to_address")).alias("receivers"),
                      F.try_sum("amount_raw").cast("decimal(38,0)").alias("amount_raw"),
                      sum_usd_exact(F.col("amount_usd")).alias("amount_usd"),
                      F.count(F.when(F.col("amount_usd").isNull(), 1)).alias("unpriced")))
    return agg.select("block_date", "transfers", "senders", "receivers", "amount_raw",
                      (F.col("amount_raw").cast("double") / WEI).alias("amount"), "amount_usd",
                      "unpriced")


def address_first_funder(native: DataFrame) -> DataFrame:
    """Per receiving address, its first funding transfer and how many it got."""
    q = native.filter(F.lower("from_address") != F.lower("to_address"))
    first = F.min(F.struct("block_number", "tx_hash", "trace_address", "from_address",
                           "block_timestamp", "amount"))
    agg = (q.groupBy(F.lower("to_address").alias("address"))
            .agg(first.alias("__f"), F.count(F.lit(1)).alias("inbound_transfers")))
    return agg.select("address", F.lower("__f.from_address").alias("funder"),
                      F.col("__f.block_number").alias("funded_block_number"),
                      F.col("__f.block_timestamp").alias("funded_at"),
                      F.col("__f.tx_hash").alias("funding_tx_hash"),
                      F.col("__f.amount").alias("amount"), "inbound_transfers")


# Fungible tokens --------------------------------------------------------------------

def _contracts_dim(contracts: DataFrame) -> DataFrame:
    return broadcast_if_small(
        contracts.select(F.col("contract_address").alias("__c_address"),
                         F.col("token_symbol").alias("__c_symbol"),
                         F.col("token_decimals").alias("__c_decimals")), DIM_ROW_LIMIT)


def ez_token_transfers(logs: DataFrame, contracts: DataFrame, prices: DataFrame) -> DataFrame:
    transfers = logs.filter(F.col("tx_succeeded") & (F.col("topic_0") == TRANSFER_TOPIC)
                            & (F.size("topics") == 3))
    meta = _contracts_dim(contracts)
    px = broadcast_if_small(prices.select(F.col("token_address").alias("__p_token"),
                                          F.col("hour").alias("__p_hour"),
                                          F.col("price").alias("__p_price")), DIM_ROW_LIMIT)
    with_meta = transfers.join(meta, transfers["contract_address"] == meta["__c_address"], "left")
    with_px = with_meta.join(px, (with_meta["contract_address"] == px["__p_token"])
                             & (hour_of(with_meta["block_timestamp"]) == px["__p_hour"]), "left")
    well_formed = F.col("data").rlike("^0x[0-9a-fA-F]{64}$")
    raw_amount = F.when(well_formed, hex_to_decimal(F.col("data")))
    amount = F.when(F.col("__c_decimals").isNotNull(),
                    F.col("raw_amount").cast("double") / F.pow(F.lit(10.0), F.col("__c_decimals")))
    return (with_px.withColumn("raw_amount", raw_amount)
            .withColumn("amount", amount)
            .select("block_number", "block_timestamp", "tx_hash", "event_index", "contract_address",
                    topic_address(F.col("topic_1")).alias("from_address"),
                    topic_address(F.col("topic_2")).alias("to_address"),
                    F.col("data").alias("raw_amount_hex"), "raw_amount",
                    F.col("__c_symbol").alias("token_symbol"),
                    F.col("__c_decimals").alias("token_decimals"), "amount",
                    F.round(F.col("amount") * F.col("__p_price"), 2).alias("amount_usd")))


def token_transfer_volume_daily(transfers: DataFrame) -> DataFrame:
    return (transfers.groupBy(utc_date(F.col("block_timestamp")).alias("block_date"),
                              "contract_address")
                     .agg(F.max("token_symbol").alias("token_symbol"),
                          F.count(F.lit(1)).alias("transfers"),
                          F.countDistinct("from_address").alias("senders"),
                          F.countDistinct("to_address").alias("receivers"),
                          F.try_sum("raw_amount").cast("decimal(38,0)").alias("raw_volume"),
                          F.sum("amount").alias("amount"),
                          sum_usd_exact(F.col("amount_usd")).alias("amount_usd")))


def token_holder_balances(transfers: DataFrame) -> DataFrame:
    """Net balance per (token, holder) from all observed transfers; non-zero only.

    High and low digits are summed apart, so a sum that overflows on the way still
    gives the balance; a balance that does not fit its column raises an error.
    """
    t = transfers.filter(F.col("raw_amount").isNotNull())
    legs = (t.select("contract_address", F.col("to_address").alias("address"),
                     F.col("raw_amount").alias("delta"), F.lit(1).alias("i"), F.lit(0).alias("o"),
                     "token_decimals")
             .unionByName(t.select("contract_address", F.col("from_address").alias("address"),
                                   (-F.col("raw_amount")).alias("delta"), F.lit(0).alias("i"),
                                   F.lit(1).alias("o"), "token_decimals")))
    unit = F.expr("100000000000000000000BD")
    high = F.expr("delta div 100000000000000000000BD").cast("decimal(19,0)")
    agg = (legs.groupBy("contract_address", "address")
               .agg((F.sum(high) * unit + F.sum(F.col("delta") % unit)).cast("decimal(38,0)").alias("balance_raw"),
                    F.sum("i").cast("long").alias("transfers_in"),
                    F.sum("o").cast("long").alias("transfers_out"),
                    F.max("token_decimals").alias("__d")))
    balance = F.when(F.col("__d").isNotNull(),
                     F.col("balance_raw").cast("double") / F.pow(F.lit(10.0), F.col("__d")))
    return agg.filter(F.col("balance_raw") != 0).select(
        "contract_address", "address", "balance_raw", balance.alias("balance"),
        "transfers_in", "transfers_out")


def approx_top_tokens(transfers: DataFrame, share: float = 0.01) -> DataFrame:
    """Tokens carrying at least ``share`` of all transfers.

    Per-token counts are exact here: a partial aggregate per token is as cheap
    as a sketch, because its state is one counter per token per task.
    """
    counts = transfers.groupBy("contract_address").agg(F.count(F.lit(1)).alias("n"))
    total = transfers.agg(F.count(F.lit(1))).scalar()
    return (counts.filter(F.col("n") >= F.lit(share) * total)
                  .select("contract_address", F.col("n").alias("transfers_estimate"),
                          (F.col("n") / total).alias("share_estimate")))


def approx_distinct_holders(transfers: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct receivers per token from mergeable HLL sketches; exact transfer counts."""
    return (transfers.groupBy("contract_address")
                     .agg(F.hll_sketch_agg("to_address", lg_k).alias("__s"),
                          F.count(F.lit(1)).alias("transfers"))
                     .select("contract_address",
                             F.hll_sketch_estimate("__s").alias("receivers_estimate"),
                             "transfers"))


# Non-fungible tokens ------------------------------------------------------------------

def with_uint_array(df: DataFrame, data: str, slot: int, out: str) -> DataFrame:
    """Add ``out``: the dynamic ``uint256[]`` whose offset sits in head word ``slot``.

    Built in stages (offset, length, element words, values) so every stage
    refers to the previous one by column instead of repeating it.
    """
    d = F.col(data)
    staged = (df.withColumn(f"{out}__start",
                            F.floor(hex_to_long(F.concat(F.lit("0x"), word(d, slot))) / 32))
                .withColumn(f"{out}__len",
                            hex_to_long(F.concat(F.lit("0x"), word(d, F.col(f"{out}__start"))))))
    start, length = F.col(f"{out}__start"), F.col(f"{out}__len")
    fits = (length >= 0) & (start + length + 1 <= word_count(d))
    words = F.transform(F.sequence(F.lit(1), length.try_cast("int")),
                        lambda i: F.substring(d, ((start + i) * 64 + 3).try_cast("int"), 64))
    staged = staged.withColumn(
        f"{out}__words", F.when(fits & (length == 0), F.array().cast("array<string>"))
                          .when(fits, words))
    return (staged.withColumn(out, F.transform(F.col(f"{out}__words"),
                                               lambda w: hex_to_decimal(w)))
                  .drop(f"{out}__start", f"{out}__len", f"{out}__words"))


def ez_nft_transfers(logs: DataFrame) -> DataFrame:
    """One row per token moved by a single-token or multi-token transfer log.

    A single pass: each log yields an array of (position, token id, quantity)
    moves according to its kind, which is exploded once.
    """
    topic0, n_topics = F.col("topic_0"), F.size("topics")
    is721 = (topic0 == TRANSFER_TOPIC) & (n_topics == 4)
    is_single = topic0 == TRANSFER_SINGLE_TOPIC
    is_batch = topic0 == TRANSFER_BATCH_TOPIC
    ok = (logs.filter(F.col("tx_succeeded") & (is721 | is_single | is_batch))
              .withColumn("__batch_data", F.when(is_batch, F.col("data")))
              .withColumn("__w0", F.concat(F.lit("0x"), word(F.col("data"), 0)))
              .withColumn("__w1", F.concat(F.lit("0x"), word(F.col("data"), 1))))
    ok = with_uint_array(with_uint_array(ok, "__batch_data", 0, "__ids"), "__batch_data", 1, "__qty")
    move = "struct<i:int,id:decimal(38,0),qty:decimal(38,0)>"

    def one(token_id: Column, qty: Column) -> Column:
        return F.array(F.struct(F.lit(0).alias("i"), token_id.alias("id"),
                                qty.alias("qty")).cast(move))

    batch_moves = F.transform(F.arrays_zip(F.col("__ids").alias("id"), F.col("__qty").alias("qty")),
                              lambda p, i: F.struct(i.cast("int").alias("i"), p["id"].alias("id"),
                                                    p["qty"].alias("qty")).cast(move))
    moves = (F.when(is721, one(hex_to_decimal(F.col("topic_3")), F.lit(1).cast("decimal(38,0)")))
              .when(is_single, one(hex_to_decimal(F.col("__w0")), hex_to_decimal(F.col("__w1"))))
              .otherwise(batch_moves))
    exploded = ok.select("*", F.explode(moves).alias("__m"))
    return exploded.select(
        "block_number", "block_timestamp", "tx_hash", "event_index",
        F.col("__m.i").alias("intra_event_index"), "contract_address",
        F.when(is721, F.lit("erc721")).otherwise(F.lit("erc1155")).alias("token_standard"),
        F.when(is721, F.lit(None).cast("string")).otherwise(topic_address(F.col("topic_1")))
         .alias("operator_address"),
        F.when(is721, topic_address(F.col("topic_1"))).otherwise(topic_address(F.col("topic_2")))
         .alias("from_address"),
        F.when(is721, topic_address(F.col("topic_2"))).otherwise(topic_address(F.col("topic_3")))
         .alias("to_address"),
        F.col("__m.id").alias("token_id"), F.col("__m.qty").alias("quantity"))


def nft_collection_activity_daily(nfts: DataFrame) -> DataFrame:
    return (nfts.groupBy(utc_date(F.col("block_timestamp")).alias("block_date"),
                         "contract_address", "token_standard")
                .agg(F.countDistinct("tx_hash", "event_index").alias("events"),
                     F.count(F.lit(1)).alias("tokens_moved"),
                     F.try_sum("quantity").cast("decimal(38,0)").alias("quantity"),
                     F.countDistinct("token_id").alias("distinct_tokens"),
                     F.countDistinct("to_address").alias("receivers")))


# Jobs ------------------------------------------------------------------------------

def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare_session(spark)
    return [read_table(spark, root, n) for n in names]


def native_from_tables(spark: SparkSession, root: str) -> DataFrame:
    traces, blocks, arrivals = _read(spark, root, "raw_traces", "raw_blocks", "price_arrivals")
    work_root(spark)
    return ez_native_transfers(fact_traces(traces, blocks), arrivals)


def token_transfers_from_tables(spark: SparkSession, root: str) -> DataFrame:
    receipts, blocks, contracts, prices = _read(spark, root, "raw_receipts", "raw_blocks",
                                                "token_contracts", "hourly_prices")
    return ez_token_transfers(fact_event_logs(receipts, blocks), contracts, prices)


def nft_transfers_from_tables(spark: SparkSession, root: str) -> DataFrame:
    receipts, blocks = _read(spark, root, "raw_receipts", "raw_blocks")
    return ez_nft_transfers(fact_event_logs(receipts, blocks))


def run_ez_native_transfers(spark: SparkSession, root: str) -> DataFrame:
    return native_from_tables(spark, root)


def run_native_transfer_flows_daily(spark: SparkSession, root: str) -> DataFrame:
    return native_transfer_flows_daily(native_from_tables(spark, root))


def run_address_first_funder(spark: SparkSession, root: str) -> DataFrame:
    return address_first_funder(native_from_tables(spark, root))


def run_ez_token_transfers(spark: SparkSession, root: str) -> DataFrame:
    return token_transfers_from_tables(spark, root)


def run_token_transfer_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    return token_transfer_volume_daily(token_transfers_from_tables(spark, root))


def run_token_holder_balances(spark: SparkSession, root: str) -> DataFrame:
    return token_holder_balances(token_transfers_from_tables(spark, root))


def run_approx_top_tokens(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_tokens(token_transfers_from_tables(spark, root))


def run_approx_distinct_holders(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_holders(token_transfers_from_tables(spark, root))


def run_ez_nft_transfers(spark: SparkSession, root: str) -> DataFrame:
    return nft_transfers_from_tables(spark, root)


def run_nft_collection_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    return nft_collection_activity_daily(nft_transfers_from_tables(spark, root))


# Reference SQL (DuckDB) ----------------------------------------------------------

def _round2(x: str) -> str:
    from chainlake.sqltext import round2
    return round2(x)


def _hexdec(x: str) -> str:
    return f"TRY_CAST(TRY_CAST({x} AS UHUGEINT) AS DECIMAL(38,0))"


def _word(k: str) -> str:
    return f"'0x' || substring(data, 3 + 64 * ({k}), 64)"


EZ_NATIVE_TRANSFERS_SQL = f"""
WITH np AS (SELECT hour, price FROM price_arrivals WHERE token_address IS NULL AND hour IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY hour
                                       ORDER BY _inserted_timestamp DESC, price DESC) = 1)
SELECT t.block_number, t.block_timestamp, t.tx_hash, t.trace_address, t.from_address,
       t.to_address, t.value_raw AS amount_raw, CAST(t.value_raw AS DOUBLE) / 1e18 AS amount,
       {_round2("(CAST(t.value_raw AS DOUBLE) / 1e18) * np.price")} AS amount_usd
FROM fact_traces t LEFT JOIN np ON date_trunc('hour', t.block_timestamp) = np.hour
WHERE t.type = 'CALL' AND t.value_raw > 0 AND t.effective_succeeded"""

NATIVE_TRANSFER_FLOWS_DAILY_SQL = f"""
SELECT CAST(block_timestamp AS DATE) AS block_date, count(*) AS transfers,
       count(DISTINCT lower(from_address)) AS senders, count(DISTINCT lower(to_address)) AS receivers,
       CAST(sum(amount_raw) AS DECIMAL(38,0)) AS amount_raw,
       CAST(sum(amount_raw) AS DOUBLE) / 1e18 AS amount,
       {sum_usd_sql("amount_usd")} AS amount_usd,
       count(*) FILTER (WHERE amount_usd IS NULL) AS unpriced
FROM ez_native_transfers GROUP BY 1"""

ADDRESS_FIRST_FUNDER_SQL = """
SELECT lower(to_address) AS address,
       lower(first(from_address ORDER BY block_number, tx_hash, trace_address)) AS funder,
       first(block_number ORDER BY block_number, tx_hash, trace_address) AS funded_block_number,
       first(block_timestamp ORDER BY block_number, tx_hash, trace_address) AS funded_at,
       first(tx_hash ORDER BY block_number, tx_hash, trace_address) AS funding_tx_hash,
       first(amount ORDER BY block_number, tx_hash, trace_address) AS amount,
       count(*) AS inbound_transfers
FROM ez_native_transfers WHERE lower(from_address) <> lower(to_address) GROUP BY 1"""

EZ_TOKEN_TRANSFERS_SQL = f"""
SELECT l.block_number, l.block_timestamp, l.tx_hash, l.event_index, l.contract_address,
       '0x' || lower(right(l.topic_1, 40)) AS from_address,
       '0x' || lower(right(l.topic_2, 40)) AS to_address, l.data AS raw_amount_hex,
       CASE WHEN regexp_full_match(l.data, '0x[0-9a-fA-F]{{64}}') THEN {_hexdec("l.data")} END
           AS raw_amount,
       c.token_symbol, c.token_decimals,
       CASE WHEN c.token_decimals IS NOT NULL AND regexp_full_match(l.data, '0x[0-9a-fA-F]{{64}}')
            THEN CAST({_hexdec("l.data")} AS DOUBLE) / pow(10, c.token_decimals) END AS amount,
       {_round2("CAST(" + _hexdec("l.data") + " AS DOUBLE) / pow(10, c.token_decimals) * p.price")}
           AS amount_usd
FROM fact_event_logs l
LEFT JOIN token_contracts c ON l.contract_address = c.contract_address
LEFT JOIN hourly_prices p
  ON l.contract_address = p.token_address AND date_trunc('hour', l.block_timestamp) = p.hour
WHERE l.tx_succeeded AND l.topic_0 = '{TRANSFER_TOPIC}' AND len(l.topics) = 3"""

TOKEN_TRANSFER_VOLUME_DAILY_SQL = f"""
SELECT CAST(block_timestamp AS DATE) AS block_date, contract_address,
       max(token_symbol) AS token_symbol, count(*) AS transfers,
       count(DISTINCT from_address) AS senders, count(DISTINCT to_address) AS receivers,
       CAST(sum(raw_amount) AS DECIMAL(38,0)) AS raw_volume, sum(amount) AS amount,
       {sum_usd_sql("amount_usd")} AS amount_usd
FROM ez_token_transfers GROUP BY 1, 2"""

TOKEN_HOLDER_BALANCES_SQL = """
WITH legs AS (
  SELECT contract_address, to_address AS address, raw_amount AS delta, 1 AS i, 0 AS o, token_decimals
  FROM ez_token_transfers WHERE raw_amount IS NOT NULL
  UNION ALL
  SELECT contract_address, from_address, -raw_amount, 0, 1, token_decimals
  FROM ez_token_transfers WHERE raw_amount IS NOT NULL)
SELECT contract_address, address, CAST(sum(delta) AS DECIMAL(38,0)) AS balance_raw,
       CAST(sum(delta) AS DOUBLE) / pow(10, max(token_decimals)) AS balance,
       sum(i) AS transfers_in, sum(o) AS transfers_out
FROM legs GROUP BY 1, 2 HAVING sum(delta) <> 0"""

APPROX_TOP_TOKENS_SQL = """
SELECT contract_address, count(*) AS transfers_estimate,
       count(*) / (SELECT count(*) FROM ez_token_transfers) AS share_estimate
FROM ez_token_transfers GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ez_token_transfers)"""

EZ_NFT_TRANSFERS_SQL = f"""
WITH ok AS (SELECT *, floor((length(data) - 2) / 64) AS wc FROM fact_event_logs WHERE tx_succeeded),
b1 AS (SELECT *, TRY_CAST({_word('0')} AS BIGINT) // 32 AS s1,
              TRY_CAST({_word('1')} AS BIGINT) // 32 AS s2
       FROM ok WHERE topic_0 = '{TRANSFER_BATCH_TOPIC}'),
b2 AS (SELECT *, TRY_CAST({_word('s1')} AS BIGINT) AS n1, TRY_CAST({_word('s2')} AS BIGINT) AS n2
       FROM b1)
SELECT block_number, block_timestamp, tx_hash, event_index, 0 AS intra_event_index,
       contract_address, 'erc721' AS token_standard, CAST(NULL AS VARCHAR) AS operator_address,
       '0x' || lower(right(topic_1, 40)) AS from_address, '0x' || lower(right(topic_2, 40)) AS to_address,
       {_hexdec("topic_3")} AS token_id, CAST(1 AS DECIMAL(38,0)) AS quantity
FROM ok WHERE topic_0 = '{TRANSFER_TOPIC}' AND len(topics) = 4
UNION ALL
SELECT block_number, block_timestamp, tx_hash, event_index, 0, contract_address, 'erc1155',
       '0x' || lower(right(topic_1, 40)), '0x' || lower(right(topic_2, 40)),
       '0x' || lower(right(topic_3, 40)), {_hexdec(_word('0'))}, {_hexdec(_word('1'))}
FROM ok WHERE topic_0 = '{TRANSFER_SINGLE_TOPIC}'
UNION ALL
SELECT block_number, block_timestamp, tx_hash, event_index, CAST(r.i AS INTEGER), contract_address,
       'erc1155', '0x' || lower(right(topic_1, 40)), '0x' || lower(right(topic_2, 40)),
       '0x' || lower(right(topic_3, 40)),
       CASE WHEN r.i < n1 THEN {_hexdec(_word('s1 + 1 + r.i'))} END,
       CASE WHEN r.i < n2 THEN {_hexdec(_word('s2 + 1 + r.i'))} END
FROM b2, range(CAST(greatest(n1, n2) AS BIGINT)) r(i)
WHERE n1 >= 0 AND s1 + n1 + 1 <= wc AND n2 >= 0 AND s2 + n2 + 1 <= wc"""

NFT_COLLECTION_ACTIVITY_DAILY_SQL = """
SELECT CAST(block_timestamp AS DATE) AS block_date, contract_address, token_standard,
       count(DISTINCT row(tx_hash, event_index)) AS events, count(*) AS tokens_moved,
       CAST(sum(quantity) AS DECIMAL(38,0)) AS quantity, count(DISTINCT token_id) AS distinct_tokens,
       count(DISTINCT to_address) AS receivers
FROM ez_nft_transfers GROUP BY 1, 2, 3"""


def chain_ctes() -> list[tuple[str, str]]:
    """CTEs of the chain and transfer tables used by this module's reference SQL."""
    from chainlake.plans.chain import CHAIN_CTES, FACT_EVENT_LOGS_SQL, FACT_TRACES_SQL
    return CHAIN_CTES + [("fact_traces", FACT_TRACES_SQL), ("fact_event_logs", FACT_EVENT_LOGS_SQL),
                         ("ez_native_transfers", EZ_NATIVE_TRANSFERS_SQL),
                         ("ez_token_transfers", EZ_TOKEN_TRANSFERS_SQL),
                         ("ez_nft_transfers", EZ_NFT_TRANSFERS_SQL)]
