"""Loading an unreliable third feed, on small made-up rows."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainlake import schemas
from chainlake.plans import addresses, bridge, entities, onboarding, transfers
from chainlake.sources.store import write_clustered
from chainlake.sqltext import with_ctes
from tests.support import assert_same, canonical, duck, spark_rows
from tests.test_bridge_golden import NOW, Tables, at, cfg, feed_row, target_path

CHAINS = [(1, "Ethereum"), (1, "Ethereum"), (56, "BSC"), (56, "BNB Chain"), (7, "homechain"), (9, "Base"), (8, "Base"), (None, "Solana")]


def chains(spark):
    return spark.createDataFrame(CHAINS, "chain_id long, chain string")


def test_each_event_gets_the_best_chain(spark):
    named = [("1", "BSC"), ("56", None), ("7", "Base"), ("7", "x"), (None, "SOLANA"), ("77", "Nowhere"), ("77", "HomeChain"), ("5", None), ("", "base")]
    rows = spark.createDataFrame([(i, *n) for i, n in enumerate(named)], "i int, destination_chain_id string, destination_chain string")
    got = {r["i"]: (r["destination_chain_id"], r["destination_chain"]) for r in onboarding.resolve_best_destination(rows, chains(spark), cfg()).collect()}
    assert got == {0: ("1", "ethereum"), 1: ("56", "bnb chain"), 2: ("8", "base"), 4: (None, "solana"), 5: ("77", "nowhere"),
                   7: ("5", None), 8: ("8", "base")}


def events(spark, platform, rows):
    """Feed rows of one platform from (id, chain id, chain name, token)."""
    made = [feed_row(i, platform, 500 + k, token, Decimal(5), name, at(11)) | {"destination_chain_id": chain}
            for k, (i, chain, name, token) in enumerate(rows)]
    return spark.createDataFrame(made, schemas.STARGATE_FEED).withColumn("token_symbol", F.lit("OWN"))


def test_recurring_loads_take_untrusted_feeds_too(spark):
    """Every matching chain gives a candidate; an id match wins, and axelar names its own symbols."""
    t = Tables(spark)
    feed = events(spark, "axelar", [("i", "1", "BSC", "0xa1"), ("n", "66", "base", "0xa9"), ("o", "66", "Nowhere", None), ("h", "7", "Base", None)])
    got = {r["_id"]: (r["destination_chain_id"], r["destination_chain"], r["token_symbol"])
           for r in bridge.bridge_activity({"axelar": feed}, t.contracts(), t.prices(), chains(spark), cfg()).collect()}
    assert got == {"i": ("1", "ethereum", "AAA"), "n": ("9", "base", "OWN"), "o": ("66", "nowhere", "OWN"), "h": ("9", "base", "OWN")}
    other = bridge.bridge_activity({"other": events(spark, "other", [("n", "66", "base", "0xa9")])}, t.contracts(), t.prices(), chains(spark), cfg())
    assert [r["token_symbol"] for r in other.collect()] == [None]


def test_a_third_feed_leaves_stored_rows_alone(spark):
    t, path = Tables(spark), target_path(spark)
    stored = bridge.bridge_activity(t.feeds(), t.contracts(), t.prices(), chains(spark), cfg())
    write_clustered(stored, path)
    before = canonical(spark_rows(bridge.read_silver(spark, path)))
    feed = events(spark, "gateway", [("x", "1", "?", "0xa1"), ("y", None, "Base", "0xa9"), ("z", "7", "?", "0xa1")])
    feed = feed.unionByName(feed.withColumn("inserted_timestamp", F.lit(at(9))))  # an earlier delivery of each
    for hour in (1, 2):
        run = cfg().with_(now=NOW.replace(hour=hour))
        got = onboarding.add_feed(spark, path, feed, t.contracts(), t.prices(), chains(spark), run)
        assert canonical(spark_rows(got.filter("platform <> 'gateway'"))) == before
        new = {r["_id"]: (r["token_symbol"], r["amount"], r["amount_usd"], r["destination_chain"]) for r in got.filter("platform = 'gateway'").collect()}
        assert new == {"x": ("AAA", 5e-6, 0.0, "ethereum"), "y": ("OWN", 5.0, None, "base")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_entity_flows(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    con = duck(root)
    labels = addresses.dim_labels(addresses.read_labels(spark, root), "kestrel").select("address", "label_type", "label").toPandas()
    con.register("labels", labels)
    sql = with_ctes(entities.ENTITY_FLOWS_DAILY_SQL, transfers.chain_ctes() + [("ez_token_transfers", transfers.EZ_TOKEN_TRANSFERS_SQL)])
    assert_same(entities.run_entity_flows_daily(spark, root), con, sql)
