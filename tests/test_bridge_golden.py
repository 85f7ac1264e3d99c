"""Hand-worked bridge cases on small rows built here (all values made up for the test).

Home chain 'homechain'; every event has block time 10:15 on 2024-01-01 and
version v2; ``now`` is 2024-01-02 00:00.
"""

import decimal
import uuid
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from chainlake import schemas
from chainlake.config import BridgeConfig
from chainlake.operators.merge import range_merge
from chainlake.plans import heal, incremental
from chainlake.session import work_root

UTC = timezone.utc
DAY = datetime(2024, 1, 1, tzinfo=UTC)
NOW = datetime(2024, 1, 2, tzinfo=UTC)


def at(hh, mm=0, ss=0):
    return DAY.replace(hour=hh, minute=mm, second=ss)


def feed_row(log_id, platform, block, token, raw, dest, arrival):
    return {"block_number": block, "block_timestamp": at(10, 15), "origin_from_address": "0xf1",
            "origin_to_address": "0xf2", "origin_function_signature": "0xabcdef01",
            "tx_hash": f"0x{block:x}", "event_index": 1, "bridge_address": "0xb1",
            "event_name": "Sent", "platform": platform, "version": "v2", "sender": "0x5e",
            "receiver": "0x7e", "destination_chain_receiver": "0x7e",
            "destination_chain_id": None, "destination_chain": dest, "token_address": token,
            "amount_unadj": raw, "_log_id": log_id, "inserted_timestamp": arrival}


BASE_ROWS = [
    feed_row("a", "layerzero", 100, "0xa1", 1234567.0, "Ethereum", at(10, 30)),
    feed_row("b", "layerzero", 100, "0xa3", 500.0, "BSC", at(10, 30)),
    feed_row("c", "stargate", 101, "0xa2", 2.5e18, "Arbitrum One", at(10, 30)),
    feed_row("d", "stargate", 102, "0xa4", 7000000.0, "Base", at(10, 30)),
    feed_row("e", "layerzero", 103, "0xa1", 1.0, "Homechain", at(10, 30)),
    feed_row("f", "layerzero", 104, "0xa1", 1.0, None, at(10, 30)),
    feed_row("g", "stargate", 105, "0xa1", 1000000.0, "Base", at(10, 30)),
    feed_row("g", "stargate", 105, "0xa1", 3000000.0, "Base", at(20)),
    feed_row("h", "stargate", 106, "0xa1", 1e21, "Base", at(10, 30)),
]


class Tables:
    def __init__(self, spark):
        self.spark = spark

    def feeds(self, extra=()):
        rows = BASE_ROWS + list(extra)
        lz = [r for r in rows if r["platform"] == "layerzero"]
        sg = [dict(r, amount_unadj=None if r["amount_unadj"] is None
                   else decimal.Decimal(int(r["amount_unadj"])))
              for r in rows if r["platform"] == "stargate"]
        return {"layerzero_v2": self.spark.createDataFrame(lz, schemas.LAYERZERO_FEED),
                "stargate_v2": self.spark.createDataFrame(sg, schemas.STARGATE_FEED)}

    def contracts(self, extra=()):
        old = datetime(2023, 12, 1, tzinfo=UTC)
        rows = [("0xa1", "AAA", 6, "A", old), ("0xa2", "BBB", 18, "B", old),
                ("0xa4", "DDD", 6, "D", old)] + list(extra)
        return self.spark.createDataFrame(rows, schemas.TOKEN_CONTRACTS)

    def prices(self, extra=()):
        rows = [("0xa1", at(10), 2.0, True, at(10)), ("0xa2", at(10), 2000.0, False, at(10)),
                ("0xa3", at(10), 5.0, True, at(10))] + list(extra)
        return self.spark.createDataFrame(rows, schemas.HOURLY_PRICES)

    def token_prices(self, extra=()):
        return self.spark.createDataFrame(list(extra), schemas.PRICE_ARRIVALS)

    def metadata(self, extra=()):
        return self.spark.createDataFrame(list(extra), schemas.ASSET_METADATA)

    def chains(self):
        return self.spark.createDataFrame([], schemas.CHAIN_DIM)

    def variants(self):
        return self.spark.createDataFrame([("arbitrum one", "arbitrum")], schemas.CHAIN_VARIANTS)


@pytest.fixture()
def t(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Tables(spark)


def cfg(**kw):
    return BridgeConfig(now=NOW, run_id="run-1", home_chain="homechain", **kw)


def by_id(df):
    return {r["_id"]: r for r in df.collect()}


def target_path(spark):
    return f"{work_root(spark)}/golden-{uuid.uuid4().hex[:8]}"


def load(spark, t, feeds=None, contracts=None, prices=None, path=None, **kw):
    path = path or target_path(spark)
    out = incremental.bridge_activity_incremental(
        spark, path, feeds or t.feeds(), contracts or t.contracts(), prices or t.prices(),
        t.chains(), cfg(**kw))
    return path, out


def test_rerun_rewrites_only_the_late_group(spark, t):
    path, _ = load(spark, t)
    later = NOW + timedelta(hours=1)
    out = incremental.bridge_activity_incremental(
        spark, path, t.feeds(), t.contracts(), t.prices(), t.chains(),
        BridgeConfig(now=later, run_id="run-2", home_chain="homechain"))
    rows = by_id(out)
    assert sorted(rows) == ["a", "b", "c", "d", "g", "h"]
    rewritten = {k for k, r in rows.items() if r["_invocation_id"] == "run-2"}
    assert rewritten == {"g"}


def test_cutoff_boundary_and_replay(spark, t):
    extra = [feed_row("i", "stargate", 107, "0xa1", 1.0, "Base", at(16)),
             feed_row("j", "stargate", 108, "0xa1", 1.0, "Base", at(15, 59, 59))]
    path, _ = load(spark, t)
    _, out = load(spark, t, feeds=t.feeds(extra), path=path)
    assert "i" in by_id(out) and "j" not in by_id(out)
    path2, _ = load(spark, t)
    _, replayed = load(spark, t, feeds=t.feeds(extra), path=path2, replay_feeds=("stargate_v2",))
    assert {"i", "j"} <= set(by_id(replayed))


@pytest.mark.parametrize("complete,expected", [(True, 7), (False, 5)])
def test_late_sibling_keeps_group(spark, t, complete, expected):
    path, _ = load(spark, t)
    late = [feed_row("k", "layerzero", 100, "0xa1", 1.0, "Base", at(21))]
    _, out = load(spark, t, feeds=t.feeds(late), path=path, complete_groups=complete)
    assert out.count() == expected


def _heal(spark, t, path, contracts=None, prices=None, token_prices=None, metadata=None, **kw):
    return heal.bridge_activity_heal(
        spark, path, t.feeds(), contracts or t.contracts(), prices or t.prices(), t.chains(),
        token_prices if token_prices is not None else t.token_prices(),
        metadata if metadata is not None else t.metadata(), cfg(**kw))


def test_horizon_boundary_no_repair(spark, t):
    path, _ = load(spark, t)
    late = t.contracts([("0xa3", "CCC", 2, "C", NOW - timedelta(days=14))])
    rows = by_id(_heal(spark, t, path, contracts=late))
    assert rows["b"]["amount"] == 500.0 and rows["b"]["amount_usd"] is None


def test_late_price_and_probe_only(spark, t):
    path, _ = load(spark, t)
    arrival = [("0xa4", at(10), 1.5, "p", at(12), None)]
    priced = _heal(spark, t, path, prices=t.prices([("0xa4", at(10), 1.5, True, at(12))]),
                   token_prices=t.token_prices(arrival))
    assert by_id(priced)["d"]["amount_usd"] == pytest.approx(10.5)
    path2, _ = load(spark, t)
    probed = by_id(_heal(spark, t, path2, token_prices=t.token_prices(arrival)))
    assert probed["d"]["amount_usd"] is None


@pytest.mark.parametrize("complete,expected", [(True, 6), (False, 5)])
def test_reverification_keeps_siblings(spark, t, complete, expected):
    path, _ = load(spark, t)
    meta = t.metadata([("0xa3", "p", "CCC", "C", 2, True, at(12), at(12))])
    assert _heal(spark, t, path, metadata=meta, complete_groups=complete).count() == expected


def test_empty_target_is_a_first_load(spark, t):
    path = target_path(spark)
    spark.createDataFrame([], schemas.SILVER).write.parquet(path)
    _, out = load(spark, t, path=path)
    assert out.count() == 6


def test_range_merge_example(spark):
    target = spark.createDataFrame([(1, 1), (2, 5)], "key int, t int")
    source = spark.createDataFrame([(1, 5), (2, 6)], "key int, t int")
    got = sorted(tuple(r) for r in range_merge(target, source, "key", "t").collect())
    assert got == [(1, 1), (1, 5), (2, 6)]
