"""Address-level dimensions: labels and activity scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.operators.dedup import latest_per_key
from chainlake.plans.chain import fact_event_logs, fact_traces, fact_transactions
from chainlake.plans.transfers import ez_token_transfers
from chainlake.session import prepare_session, work_root
from chainlake.sources.tables import read_table

LABEL_FEED_COLUMNS = ["chain", "address", "label_type", "label", "source", "_inserted_timestamp"]


def dim_labels(labels: DataFrame, chain: str) -> DataFrame:
    """The latest label per lower-cased address on ``chain`` from a cross-chain
    label feed ``(chain, address, label_type, label, source, _inserted_timestamp)``;
    ties go to the greatest label text."""
    on_chain = (labels.filter(F.lower(F.trim("chain")) == F.lit(chain.lower()))
                      .filter(F.col("address").isNotNull())
                      .withColumn("address", F.lower("address")))
    best = latest_per_key(on_chain, ["address"], order=[F.col("_inserted_timestamp")],
                          tiebreak=[F.col("label_type"), F.col("label"), F.col("source")])
    return best.select("address", F.lit(chain).alias("chain"), "label_type", "label", "source",
                       F.col("_inserted_timestamp").alias("labeled_at"))


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    """The ``address_labels`` feed in the shape that :func:`dim_labels` takes."""
    feed = read_table(spark, root, "address_labels", "blockchain string, address string, label_type string,"
                      " label string, source string, _inserted_timestamp timestamp")
    return feed.withColumnRenamed("blockchain", "chain")


def run_dim_labels(spark: SparkSession, root: str, chain: str = "kestrel") -> DataFrame:
    """The latest label per home-chain address from the ``address_labels`` feed."""
    prepare_session(spark)
    return dim_labels(read_labels(spark, root), chain)


# Activity scores ------------------------------------------------------------------

SCORE_COMPONENTS = ("active_days", "transactions", "counterparties", "contracts_called",
                    "tokens_moved", "deployments")
# Each component scores one point per threshold it reaches (thresholds are ours).
SCORE_THRESHOLDS = {"active_days": (2, 7), "transactions": (5, 50), "counterparties": (3, 20),
                    "contracts_called": (2,), "tokens_moved": (1, 5), "deployments": (1,)}


def address_scores(txs: DataFrame, traces: DataFrame, token_transfers: DataFrame) -> DataFrame:
    """Per sending address: activity components and a 0-12 score.

    Components: distinct active days, transactions sent, distinct
    counterparties, distinct contracts called successfully (destinations with
    code, i.e. with a call below the root), distinct tokens sent, and
    successful deployments.  All are partial aggregates by address.
    """
    senders = txs.filter(F.col("from_address").isNotNull()).withColumn("address", F.lower("from_address"))
    base = (senders.groupBy("address")
                   .agg(F.countDistinct(F.to_date("block_timestamp")).alias("active_days"),
                        F.count(F.lit(1)).alias("transactions"),
                        F.countDistinct(F.lower("to_address")).alias("counterparties")))
    calls = (traces.filter((F.col("depth") > 0) & F.col("effective_succeeded"))
                   .select("tx_hash").distinct())
    contract_calls = (senders.join(calls, "tx_hash", "left_semi")
                             .groupBy("address")
                             .agg(F.countDistinct(F.lower("to_address")).alias("contracts_called")))
    tokens = (token_transfers.groupBy(F.col("from_address").alias("address"))
                             .agg(F.countDistinct("contract_address").alias("tokens_moved")))
    deploys = (traces.filter(F.col("type").isin("CREATE", "CREATE2") & F.col("effective_succeeded"))
                     .groupBy(F.lower("from_address").alias("address"))
                     .agg(F.count(F.lit(1)).alias("deployments")))
    joined = (base.join(contract_calls, "address", "left").join(tokens, "address", "left")
                  .join(deploys, "address", "left")
                  .fillna(0, ["contracts_called", "tokens_moved", "deployments"]))
    points = [F.when(F.col(c) >= t, 1).otherwise(0) for c, ts in SCORE_THRESHOLDS.items() for t in ts]
    score = points[0]
    for p in points[1:]:
        score = score + p
    return joined.select("address", *SCORE_COMPONENTS, score.cast("int").alias("score"))


def run_address_scores(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    work_root(spark)
    blocks, receipts, traces = (read_table(spark, root, n)
                                for n in ("raw_blocks", "raw_receipts", "raw_traces"))
    contracts, prices = read_table(spark, root, "token_contracts"), read_table(spark, root, "hourly_prices")
    txs = fact_transactions(blocks, receipts)
    return address_scores(txs, fact_traces(traces, blocks),
                          ez_token_transfers(fact_event_logs(receipts, blocks), contracts, prices))
