"""Token flows of labelled entities, such as an exchange with all its addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.money import sum_usd_exact
from chainlake.functions.timeparts import utc_date
from chainlake.operators.joins import broadcast_if_small
from chainlake.plans.addresses import dim_labels, read_labels
from chainlake.plans.transfers import DIM_ROW_LIMIT, token_transfers_from_tables


def entity_flows_daily(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Per day and entity (label type and label), the transfers into and out of it.

    A transfer within one entity is left out; one between two counts for both.  Labels
    are looked up by address on both sides, and each labelled side then gives one row.
    """
    labels = broadcast_if_small(labels.select(F.lower("address").alias("labelled"), F.struct("label_type", "label").alias("entity")), DIM_ROW_LIMIT)
    side = lambda name: labels.select(F.col("labelled").alias(f"__{name}"), F.col("entity").alias(f"{name}_entity"))
    known = (transfers.join(side("from"), F.lower("from_address") == F.col("__from"), "left")
                      .join(side("to"), F.lower("to_address") == F.col("__to"), "left"))
    leg = lambda own, other, received: F.struct(F.col(f"{own}_entity").alias("entity"), F.col(f"{other}_address").alias("counterparty"),
                                                F.lit(received).alias("received"))
    legs = (known.filter(~F.col("from_entity").eqNullSafe(F.col("to_entity")))
                 .select(utc_date(F.col("block_timestamp")).alias("block_date"), "amount_usd",
                         F.inline(F.array(leg("to", "from", True), leg("from", "to", False))))
                 .filter(F.col("entity").isNotNull()))
    count = lambda condition: F.count(F.when(condition, 1))
    usd = lambda received: F.coalesce(sum_usd_exact(F.when(F.col("received") == received, F.col("amount_usd"))), F.lit(0.0))
    return (legs.groupBy("block_date", "entity.label_type", "entity.label")
                .agg(count(F.col("received")).alias("transfers_in"), count(~F.col("received")).alias("transfers_out"),
                     usd(True).alias("inflow_usd"), usd(False).alias("outflow_usd"), count(F.col("amount_usd").isNull()).alias("unpriced"),
                     F.count_distinct("counterparty").alias("counterparties")))


def run_entity_flows_daily(spark: SparkSession, root: str, chain: str = "kestrel") -> DataFrame:
    return entity_flows_daily(token_transfers_from_tables(spark, root), dim_labels(read_labels(spark, root), chain))


# Reference SQL (DuckDB) over the transfers and a view ``labels`` (address, label_type, label).
ENTITY_FLOWS_DAILY_SQL = """
WITH known AS (
  SELECT t.*, f.label_type AS from_type, f.label AS from_label, r.label_type AS to_type, r.label AS to_label
  FROM ez_token_transfers t LEFT JOIN labels f ON f.address = t.from_address LEFT JOIN labels r ON r.address = t.to_address),
legs AS (
  SELECT block_timestamp, to_type AS label_type, to_label AS label, from_address AS counterparty, true AS received, amount_usd FROM known
  WHERE to_label IS NOT NULL AND (from_type, from_label) IS DISTINCT FROM (to_type, to_label)
  UNION ALL
  SELECT block_timestamp, from_type, from_label, to_address, false, amount_usd FROM known
  WHERE from_label IS NOT NULL AND (from_type, from_label) IS DISTINCT FROM (to_type, to_label))
SELECT CAST(block_timestamp AS DATE) AS block_date, label_type, label, count(*) FILTER (received) AS transfers_in,
       count(*) FILTER (NOT received) AS transfers_out,
       COALESCE(CAST(sum(CAST(amount_usd AS DECIMAL(38,2))) FILTER (received) AS DOUBLE), 0) AS inflow_usd,
       COALESCE(CAST(sum(CAST(amount_usd AS DECIMAL(38,2))) FILTER (NOT received) AS DOUBLE), 0) AS outflow_usd,
       count(*) FILTER (amount_usd IS NULL) AS unpriced, count(DISTINCT counterparty) AS counterparties
FROM legs GROUP BY ALL"""
