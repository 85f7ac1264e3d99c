"""Dollar sums do not depend on the size or the order of the amounts."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from chainlake.functions.money import sum_usd_exact, sum_usd_sql


@pytest.mark.parametrize("amounts, total", [
    ([0.1, 0.2, None], 0.3),
    ([None], None),
    ([1.07487933794582e43, 0.1, 2e40], 1.07687933794582e43),
    ([9e35] * 20, 1.8e37),
    ([1e70, 0.25, -1e70], 0.25),
])
def test_sums_of_any_size(spark, amounts, total):
    rows = spark.createDataFrame([(a,) for a in amounts], "usd double").repartition(3)
    summed = rows.agg(sum_usd_exact(F.col("usd"))).first()[0]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (usd DOUBLE)")
    con.executemany("INSERT INTO t VALUES (?)", [(a,) for a in amounts])
    reference = con.execute(f"SELECT {sum_usd_sql('usd')} FROM t").fetchone()[0]
    for found in (summed, reference):
        assert found is None if total is None else math.isclose(found, total, rel_tol=1e-14)
