"""Keeping the latest row per key without moving the rows whose key comes once."""

import re

import pytest
from pyspark.sql import functions as F

from chainlake.operators.dedup import latest_per_key, latest_whole_rows
from tests.support import canonical, spark_rows


@pytest.fixture
def versions(spark):
    once = [(f"k{i}", 1, f"only {i}") for i in range(50)]
    again = [("a", 1, "old"), ("a", 2, "new"), ("b", None, "undated"), ("b", 1, "dated"), (None, 1, "old"), (None, 3, "new")]
    return spark.createDataFrame(once + again, "key string, at int, text string").repartition(4)


@pytest.mark.parametrize("max_repeated", [10, 0])
def test_whole_rows_are_the_latest_per_key(versions, max_repeated):
    got = canonical(spark_rows(latest_whole_rows(versions, ["key"], [F.col("at")], max_repeated)))
    assert got == canonical(spark_rows(latest_per_key(versions, ["key"], [F.col("at")])))
    assert len(got) == 53


def test_only_repeated_keys_are_shuffled(spark, versions, tmp_path):
    versions.write.parquet(str(tmp_path / "versions"))
    latest = latest_whole_rows(spark.read.parquet(str(tmp_path / "versions")), ["key"], [F.col("at")], 10)
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    alone, repeated = re.split(r"\n:- |\n\+- ", plan)[1:3]
    assert "Join LeftAnti" in alone and "Window" not in alone
    assert "Window" in repeated and "Join LeftSemi" in repeated
