"""Approximate reports stay within their stated error against exact counts."""

import os

from pyspark.sql import functions as F

from chainlake.plans import  transfers


def test_distinct_holders(spark, data_root):
    root = os.path.join(data_root, "odd")
    t = transfers.token_transfers_from_tables(spark, root)
    approx = {r[0]: (r[1], r[2]) for r in transfers.approx_distinct_holders(t).collect()}
    for addr, n, rows in t.groupBy("contract_address").agg(
            F.countDistinct("to_address"), F.count(F.lit(1))).collect():
        est, count = approx[addr]
        assert count == rows
        assert est == n if n <= 20 else abs(est - n) <= 0.05 * n
