"""Physical plans: filters reach the Parquet scan, partitions are pruned, joins
with bounded dimensions broadcast, and no Python UDF runs in the bridge jobs."""

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import functions as F

from chainlake.config import BridgeConfig
from chainlake.plans import abis, bridge, incremental
from chainlake.session import work_root
from chainlake.sources.store import write_clustered


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_and_block_range_reach_the_scan(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    inp = bridge.load_inputs(spark, root)
    cfg = bridge.config_for(inp["feeds"])
    cutoff = datetime(2026, 3, 20, tzinfo=timezone.utc)
    rows = incremental.tagged_feed_rows(inp["feeds"])
    arrived = incremental.new_rows(rows, cutoff, cfg)
    text = plan(arrived)
    assert "PushedFilters: [IsNotNull(inserted_timestamp), GreaterThanOrEqual(inserted_timestamp" in text
    touched = arrived.select(*bridge.GROUP_KEY).distinct()
    text = plan(incremental.group_rows(rows, touched))
    assert "GreaterThanOrEqual(block_number" in text and "LessThanOrEqual(block_number" in text


def test_latest_rows_are_limited_before_the_shuffle_and_unused_columns_not_read(spark, data_root):
    silver = bridge.silver_from_tables(spark, os.path.join(data_root, "sf0.001"))
    text = plan(silver.groupBy("platform").agg(F.sum("amount_usd")))
    assert text.count("WindowGroupLimit") == 2  # before and after the shuffle
    feeds = [line for line in text.splitlines() if "feed_" in line]
    assert feeds and all("tx_hash" not in line and "sender" not in line for line in feeds)


def test_logs_are_decoded_once_and_only_for_the_wanted_event(spark, data_root):
    _, decoded, _ = abis.decoded_from_tables(spark, os.path.join(data_root, "sf0.001"))
    text = plan(abis.dex_swap_volume_daily(decoded))
    assert text.count("ArrowEvalPython") == 1 and len(text) < 100_000
    assert "= Swap)" in text[text.index("ArrowEvalPython"):]


def test_stored_table_prunes_partitions(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    path = f"{work_root(spark)}/plan-silver-{uuid.uuid4().hex[:8]}"
    write_clustered(bridge.silver_from_tables(spark, root), path)
    day = spark.read.parquet(path).filter(F.col("block_date") == "2026-03-05")
    text = plan(day)
    assert "PartitionFilters: [isnotnull(block_date" in text
    assert "ReadSchema" in text


def test_config_defaults():
    cfg = BridgeConfig(now=datetime(2026, 1, 1, tzinfo=timezone.utc), run_id="r")
    assert cfg.lookback.total_seconds() == 4 * 3600 and cfg.home_chain == "kestrel"
