"""Hex quantities convert exactly, including values beyond 64 and 128 bits."""

import random

from pyspark.sql import functions as F

from chainlake.functions.hexcodec import hex_to_decimal, hex_to_decimal_text, hex_to_long


def test_conversions(spark):
    rng = random.Random(7)
    values = [0, 1, 255, 2**63 - 1, 2**64 - 1, 10**38 - 1, 10**38, 2**128 - 1, 2**256 - 1]
    values += [rng.getrandbits(rng.randint(1, 256)) for _ in range(200)]
    df = spark.createDataFrame([("0x" + format(v, "064x"), format(v, "x")) for v in values],
                               "word string, short string")
    rows = df.select(hex_to_long(F.col("word")).alias("l"), hex_to_decimal(F.col("word")).alias("d"),
                     hex_to_decimal_text(F.col("short")).alias("t")).collect()
    for v, r in zip(values, rows):
        assert r["l"] == (v if v < 2**63 else None)
        assert r["d"] == (v if v < 10**38 else None)
        assert r["t"] == str(v)


def test_malformed_is_null(spark):
    df = spark.createDataFrame([("0x",), ("0xzz",), (None,), ("12",)], "w string")
    rows = df.select(hex_to_long(F.col("w")).alias("l")).collect()
    assert [r["l"] for r in rows] == [None, None, None, 18]
