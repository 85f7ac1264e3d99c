"""Streams end equal to the batch jobs, across restarts and replayed batches."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from chainlake.plans import bridge, chain
from chainlake.session import work_root
from chainlake.sources.tables import read_table
from chainlake.streaming import bridge as bridge_streams
from chainlake.streaming import chain as chain_streams
from tests.support import canonical, spark_rows

STAMPS = ("inserted_timestamp", "modified_timestamp", "_invocation_id")


def _base(spark):
    return f"{work_root(spark)}/streams-{uuid.uuid4().hex[:8]}"


def test_bridge_stream_restart_and_replay(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    inp = bridge.load_inputs(spark, root)
    cfg = bridge.config_for(inp["feeds"])
    base = _base(spark)
    landing = {n: f"{base}/landing/{n}" for n in inp["feeds"]}

    def dims():
        return inp["contracts"], inp["prices"], inp["chains"]

    halves = {n: df.randomSplit([0.5, 0.5], seed=11) for n, df in inp["feeds"].items()}
    for name in inp["feeds"]:
        halves[name][0].coalesce(1).write.mode("append").parquet(landing[name])
    bridge_streams.bridge_activity_stream(spark, landing, f"{base}/silver", dims, cfg, 1)
    for name in inp["feeds"]:
        halves[name][1].coalesce(1).write.mode("append").parquet(landing[name])
    got = bridge_streams.bridge_activity_stream(spark, landing, f"{base}/silver", dims, cfg, 1)
    want = bridge.bridge_activity(inp["feeds"], inp["contracts"], inp["prices"], inp["chains"], cfg)
    assert canonical(spark_rows(got.drop(*STAMPS))) == canonical(spark_rows(want.drop(*STAMPS)))
    # A batch whose end was not recorded is applied again after a restart, and changes nothing.
    commits = f"{bridge_streams.BridgeStreamPaths(f'{base}/silver').checkpoint}/commits"
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    again = bridge_streams.bridge_activity_stream(spark, landing, f"{base}/silver", dims, cfg, 1)
    assert canonical(spark_rows(again.drop(*STAMPS))) == canonical(spark_rows(want.drop(*STAMPS)))


def test_an_event_that_moves_leaves_nothing_behind(spark, data_root):
    """The second and third deliveries, made up here, put one event under other blocks and days."""
    inp = bridge.load_inputs(spark, os.path.join(data_root, "sf0.001"))
    row = inp["feeds"]["layerzero_v2"].filter("destination_chain = 'arbitrum'").limit(1)
    day = F.expr("INTERVAL 1 DAY")
    versions = [row.withColumns({"block_number": F.col("block_number") + 9000 * i, "block_timestamp": F.col("block_timestamp") + day * i,
                                 "inserted_timestamp": F.col("inserted_timestamp") + day * late})
                for i, late in ((0, 0), (1, 2), (2, 1))]
    variants = lambda: read_table(spark, os.path.join(data_root, "sf0.001"), "chain_variants")
    dims = lambda: (inp["contracts"], inp["prices"], inp["chains"])
    base, feed = _base(spark), {}
    for i, version in enumerate(versions):
        version.coalesce(1).write.mode("append").parquet(f"{base}/landing")
        feed = {"layerzero_v2": spark.read.parquet(f"{base}/landing")}
        cfg = bridge.config_for(feed)
        hourly = bridge_streams.bridge_hourly_usd_stream(spark, {"layerzero_v2": f"{base}/landing"}, f"{base}/silver", dims, variants, cfg)
        want = bridge.bridge_activity(feed, *dims(), cfg)
        got = bridge.read_silver(spark, f"{base}/silver")
        assert got.count() == 1 and [r["transfers"] for r in hourly.collect()] == [1]
        assert canonical(spark_rows(got.drop(*STAMPS))) == canonical(spark_rows(want.drop(*STAMPS)))


def test_blocks_stream_equals_batch(spark, data_root):
    root = os.path.join(data_root, "odd")
    raw = read_table(spark, root, "raw_blocks")
    base = _base(spark)
    for part in raw.randomSplit([0.5, 0.5], seed=3):
        part.coalesce(1).write.mode("append").parquet(f"{base}/landing")
    got = chain_streams.blocks_stream(spark, f"{base}/landing", f"{base}/blocks", 1)
    want = chain.fact_blocks(raw)
    assert canonical(spark_rows(got.select(*want.columns))) == canonical(spark_rows(want))
