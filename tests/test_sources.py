"""Raw JSON landing, generic hex decoding and block-sequence helpers on rows built here."""

import json
import uuid

from pyspark.sql import functions as F

from chainlake.ddl import parse_schema
from chainlake.functions.hexcodec import decode_hex_columns
from chainlake.plans.chain import completeness_report, number_sequence
from chainlake.session import work_root
from chainlake.sources.raw import read_raw_json


def test_read_raw_json_sets_malformed_lines_aside(spark):
    folder = f"{work_root(spark)}/raw-json-{uuid.uuid4().hex[:8]}"
    lines = [json.dumps({"number": "0x10", "hash": "0xaa"}),
             '{"number": "0x11", "hash": ',  # made-up truncated delivery
             json.dumps({"number": "0x12", "hash": "0xbb"})]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1) \
         .write.mode("overwrite").text(folder)
    df = read_raw_json(spark, folder, parse_schema("number string, hash string")).cache()
    assert df.filter(F.col("_corrupt_record").isNotNull()).count() == 1
    good = decode_hex_columns(df.filter(F.col("_corrupt_record").isNull()), {"number": "long"})
    assert sorted(r["number"] for r in good.collect()) == [16, 18]


def test_decode_hex_columns_kinds(spark):
    df = spark.createDataFrame([("0xff", "0x" + "f" * 64, "0x" + "0" * 24 + "AB" * 20)],
                               "a string, b string, c string")
    row = decode_hex_columns(df, {"a": "int", "b": "text", "c": "address"}).first()
    assert row["a"] == 255 and row["b"] == str(2**256 - 1) and row["c"] == "0x" + "ab" * 20


def test_number_sequence_and_completeness(spark):
    assert number_sequence(spark, 5, 9).count() == 5
    blocks = spark.createDataFrame([(1, 2), (2, 0), (3, 1)], "block_number long, tx_count int")
    txs = spark.createDataFrame([(1,), (1,), (3,), (3,)], "block_number long")
    got = sorted(tuple(r) for r in completeness_report(blocks, txs).collect())
    assert got == [(3, 1, 2)]
