"""The data tests of the silver bridge table, and storing their failures."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.clock import ts_lit
from chainlake.operators import quality as Q
from chainlake.plans.bridge import latest_feed_arrival, read_feeds, silver_from_tables
from chainlake.session import new_work_dir, prepare_session

NOT_NULL_COLUMNS = (
    "block_number", "block_timestamp", "origin_from_address", "origin_function_signature",
    "tx_hash", "bridge_address", "sender", "receiver", "destination_chain_receiver",
    "token_address", "amount_unadj", "destination_chain", "platform", "version",
)
HEX_COLUMNS = ("origin_from_address", "origin_to_address", "tx_hash", "bridge_address",
               "sender", "receiver", "token_address")


def eventless():
    """Rows exempt from the event index and name checks."""
    return (F.col("version") == "v1-native") | F.col("platform").isin("wormhole", "meson")

FRESHNESS = timedelta(days=3)


def silver_row_checks() -> list[Q.RowCheck]:
    checks = [Q.check_not_null(c) for c in NOT_NULL_COLUMNS]
    checks.append(Q.check_not_null_where("origin_to_address", F.col("platform") != "stargate"))
    checks += [Q.check_not_null_where(c, ~eventless()) for c in ("event_index", "event_name")]
    checks += [Q.check_regex(c) for c in HEX_COLUMNS]
    return checks


def bridge_quality_checks(silver: DataFrame, now: datetime) -> DataFrame:
    """Every failure of the silver table's tests: one row per (check, column, _id)."""
    return (Q.table_failures(silver, silver_row_checks(), "_id", "_inserted_timestamp", now, FRESHNESS)
             .unionByName(Q.check_type(silver, "amount_unadj")))


def store_failures(failures: DataFrame, path: str, run_id: str, now: datetime) -> DataFrame:
    """Write the failing rows with the run's id and time, and read them back."""
    (failures.withColumn("run_id", F.lit(run_id)).withColumn("checked_at", ts_lit(now))
             .write.mode("overwrite").parquet(path))
    return failures.sparkSession.read.parquet(path)


def run_bridge_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Test a full refresh of the silver table and store the failures."""
    prepare_session(spark)
    now = latest_feed_arrival(read_feeds(spark, root))
    silver = silver_from_tables(spark, root, now)
    from chainlake.config import default_run_id
    stored = store_failures(bridge_quality_checks(silver, now),
                            new_work_dir(spark, "quality_failures"), default_run_id(now), now)
    return stored.select("check", "column_name", "_id")


BRIDGE_QUALITY_CHECKS_SQL = """
SELECT 'unique' AS "check", '_id' AS column_name, _id FROM silver GROUP BY _id HAVING count(*) > 1
UNION ALL
SELECT c.chk, c.col, s._id FROM silver s, LATERAL (VALUES
  ('not_null', 'block_number', s.block_number IS NULL),
  ('not_null', 'block_timestamp', s.block_timestamp IS NULL),
  ('not_null', 'origin_from_address', s.origin_from_address IS NULL),
  ('not_null', 'origin_function_signature', s.origin_function_signature IS NULL),
  ('not_null', 'tx_hash', s.tx_hash IS NULL),
  ('not_null', 'bridge_address', s.bridge_address IS NULL),
  ('not_null', 'sender', s.sender IS NULL),
  ('not_null', 'receiver', s.receiver IS NULL),
  ('not_null', 'destination_chain_receiver', s.destination_chain_receiver IS NULL),
  ('not_null', 'token_address', s.token_address IS NULL),
  ('not_null', 'amount_unadj', s.amount_unadj IS NULL),
  ('not_null', 'destination_chain', s.destination_chain IS NULL),
  ('not_null', 'platform', s.platform IS NULL),
  ('not_null', 'version', s.version IS NULL),
  ('not_null_where', 'origin_to_address',
   s.origin_to_address IS NULL AND COALESCE(s.platform <> 'stargate', false)),
  ('not_null_where', 'event_index', s.event_index IS NULL AND COALESCE(NOT (s.version = 'v1-native'
   OR s.platform IN ('wormhole', 'meson')), false)),
  ('not_null_where', 'event_name', s.event_name IS NULL AND COALESCE(NOT (s.version = 'v1-native'
   OR s.platform IN ('wormhole', 'meson')), false)),
  ('hex', 'origin_from_address', NOT regexp_matches(s.origin_from_address, '0[xX][0-9a-fA-F]+')),
  ('hex', 'origin_to_address', NOT regexp_matches(s.origin_to_address, '0[xX][0-9a-fA-F]+')),
  ('hex', 'tx_hash', NOT regexp_matches(s.tx_hash, '0[xX][0-9a-fA-F]+')),
  ('hex', 'bridge_address', NOT regexp_matches(s.bridge_address, '0[xX][0-9a-fA-F]+')),
  ('hex', 'sender', NOT regexp_matches(s.sender, '0[xX][0-9a-fA-F]+')),
  ('hex', 'receiver', NOT regexp_matches(s.receiver, '0[xX][0-9a-fA-F]+')),
  ('hex', 'token_address', NOT regexp_matches(s.token_address, '0[xX][0-9a-fA-F]+'))
) AS c(chk, col, failed)
WHERE c.failed
UNION ALL
SELECT 'recent', '_inserted_timestamp', NULL FROM silver
HAVING COALESCE(max(_inserted_timestamp) < (SELECT now FROM run_clock) - INTERVAL 3 DAY, true)"""
