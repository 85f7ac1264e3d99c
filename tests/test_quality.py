"""Each data test catches a fault planted in otherwise clean rows built here."""

from datetime import datetime, timedelta, timezone

import pytest

from chainlake import schemas
from chainlake.plans.bridge_quality import bridge_quality_checks

NOW = datetime(2024, 1, 2, tzinfo=timezone.utc)


def clean_row(**changes):
    row = {f.name: None for f in schemas.SILVER.fields}
    row.update(block_number=1, block_timestamp=NOW - timedelta(hours=2), origin_from_address="0xaa",
               origin_to_address="0xbb", origin_function_signature="0x12345678", tx_hash="0x01",
               event_index=0, bridge_address="0xcc", event_name="Sent", platform="layerzero",
               version="v2", sender="0xdd", receiver="0xee", destination_chain_receiver="0xee",
               destination_chain_id="1", destination_chain="ethereum", token_address="0xff",
               amount_unadj=1.0, _id="x", _inserted_timestamp=NOW - timedelta(hours=1))
    row.update(changes)
    return row


def failures(spark, rows, now=NOW):
    df = spark.createDataFrame(rows, schemas.SILVER)
    return sorted((r["check"], r["column_name"], r["_id"]) for r in bridge_quality_checks(df, now).collect())


def test_clean_table_passes(spark):
    assert failures(spark, [clean_row()]) == []


@pytest.mark.parametrize("column", ["block_number", "tx_hash", "sender", "amount_unadj",
                                    "destination_chain", "platform", "version"])
def test_not_null(spark, column):
    assert failures(spark, [clean_row(), clean_row(_id="y", **{column: None})]) == [
        ("not_null", column, "y")]


def test_not_null_where(spark):
    rows = [clean_row(_id="s", platform="stargate", origin_to_address=None),
            clean_row(_id="l", origin_to_address=None),
            clean_row(_id="w", platform="wormhole", event_index=None),
            clean_row(_id="n", event_name=None)]
    assert failures(spark, rows) == [("not_null_where", "event_name", "n"),
                                     ("not_null_where", "origin_to_address", "l")]


def test_hex_pattern_is_unanchored_and_null_passes(spark):
    rows = [clean_row(_id="bad", sender="0x"), clean_row(_id="ok1", sender="zz0x1g"),
            clean_row(_id="ok2", origin_to_address=None, platform="stargate")]
    assert failures(spark, rows) == [("hex", "sender", "bad")]


def test_unique_and_recent(spark):
    rows = [clean_row(_id="d"), clean_row(_id="d", tx_hash="0x02")]
    assert failures(spark, rows) == [("unique", "_id", "d")]
    stale = [clean_row(_inserted_timestamp=NOW - timedelta(days=4))]
    assert failures(spark, stale) == [("recent", "_inserted_timestamp", None)]
    assert failures(spark, []) == [("recent", "_inserted_timestamp", None)]
