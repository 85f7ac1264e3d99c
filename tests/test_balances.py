"""Holder balances on hand-built transfers."""

from decimal import Decimal

from chainlake.plans.transfers import token_holder_balances


def test_balance_survives_an_overflow_on_the_way(spark):
    big = Decimal(9 * 10 ** 37)
    rows = [("t", "a", "x", big, 18), ("t", "b", "x", big, 18), ("t", "x", "c", big, 18), ("t", "d", "e", Decimal(7), 0),
            ("t", "e", "d", Decimal(7), 0)]
    transfers = spark.createDataFrame(rows, "contract_address string, from_address string, to_address string,"
                                            " raw_amount decimal(38,0), token_decimals int")
    got = {r["address"]: r["balance_raw"] for r in token_holder_balances(transfers).collect()}
    assert got == {"x": big, "c": big, "a": -big, "b": -big}
