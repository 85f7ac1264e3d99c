"""Daily holders and exchange swaps against plain versions, on made-up transfers."""

import os
import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from chainlake.plans import holders, swaps, transfers

SCHEMA = "contract_address string, from_address string, to_address string, raw_amount decimal(38,0), block_timestamp timestamp"


def plain_holders(rows):
    rows = [r for r in rows if r[3] is not None and r[4] is not None]
    last = max(r[4].date() for r in rows)
    out = set()
    for token in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == token]
        balances, before, day = defaultdict(int), set(), min(r[4].date() for r in own)
        while day <= last:
            for _, source, target, amount, _ in (r for r in own if r[4].date() == day):
                balances[source] -= int(amount)
                balances[target] += int(amount)
            now = {a for a, b in balances.items() if b > 0}
            largest = sorted((balances[a] for a in now), reverse=True)
            share = round(sum(largest[:10]) / sum(largest), 9) if now else None
            out.add((day, token, len(now), len(now - before), len(before - now), share))
            before, day = now, day + timedelta(days=1)
    return out


def got_holders(df):
    return {(*tuple(r)[:5], None if r["top10_share"] is None else round(r["top10_share"], 9)) for r in holders.token_holders_daily(df).collect()}


def test_holders_on_every_day(spark):
    draw = random.Random(4)
    start = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)
    names = [f"a{i}" for i in range(40)]
    rows = []
    for _ in range(900):
        day = draw.choice([0, 1, 2, 3, 9, 17, 18, 40])
        big = Decimal(draw.choice([9 * 10**37, 10**30, 5, 17, 0]))
        rows.append((draw.choice(["t", "u"]), draw.choice(names), draw.choice(names), big, start + timedelta(days=day)))
    rows += [("v", "x", "x", Decimal(5), start), ("v", "x", "y", Decimal(5), start + timedelta(days=2)), ("v", "y", "x", Decimal(5), start + timedelta(days=30)),
             ("t", "x", "y", None, start - timedelta(days=3)), ("t", "x", "y", Decimal(1), None)]
    assert got_holders(spark.createDataFrame(rows, SCHEMA)) == plain_holders(rows)
    assert holders.token_holders_daily(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_holders_of_the_tables(spark, data_root, scale):
    moved = transfers.token_transfers_from_tables(spark, os.path.join(data_root, scale)).select(*(c.split()[0] for c in SCHEMA.split(", ")))
    moved = spark.createDataFrame(moved.collect(), SCHEMA)
    assert got_holders(moved) == plain_holders([tuple(r) for r in moved.collect()])


def test_spans_cover_each_day_once(spark):
    pairs = [(a, b) for a in range(0, 40, 3) for b in range(a + 1, 60, 4)] + [(20500, 20531)]
    rows = spark.createDataFrame(pairs, "a int, b int").select("a", "b", holders.spans(holders.F.col("a"), holders.F.col("b")).alias("s")).collect()
    for r in rows:
        covered = [d for s in r["s"] for d in range(s["span"] << s["level"], (s["span"] + 1) << s["level"])]
        assert sorted(covered) == list(range(r["a"], r["b"]))


def swap_log(tx, index, contract="0xP", **arguments):
    known = {"sender": "0xs", "amountIn": "1", "amountOut": "2"} | arguments
    return (7, datetime(2026, 3, 1, 5, 30, tzinfo=timezone.utc), tx, index, contract, "Swap", known)


def test_two_swaps_in_one_transaction(spark):
    decoded = spark.createDataFrame([swap_log("t", 5, to="0xr"), swap_log("t", 9), swap_log("t", 20, "0xq"), swap_log("u", 1)],
                                    "block_number long, block_timestamp timestamp, tx_hash string, event_index long, contract_address string,"
                                    " event_name string, decoded map<string,string>")
    legs = [("t", 1, "A", "0xa", "0xp", 4.0, None), ("t", 4, "B", "0xa", "0xp", 10.0, None), ("t", 6, "C", "0xp", "0xb", 2.0, 30.0),
            ("t", 7, "D", "0xp", "0xb", 1.0, 1.0), ("t", 10, "E", "0xp", "0xq", 3.0, 6.0), ("t", 30, "E", "0xz", "0xb", 3.0, 6.0)]
    moved = spark.createDataFrame(legs, "tx_hash string, event_index long, contract_address string, from_address string, to_address string,"
                                        " amount double, amount_usd double").selectExpr("*", "lower(contract_address) token_symbol")
    found = swaps.ez_dex_swaps(decoded, moved)
    got = {(r["tx_hash"], r["event_index"]): (r["token_in"], r["token_out"], r["amount_out_usd"], r["recipient"]) for r in found.collect()}
    assert got == {("t", 5): ("B", "C", 30.0, "0xr"), ("t", 9): ("B", "E", 6.0, None), ("t", 20): ("E", None, None, None), ("u", 1): (None, None, None, None)}
    prices = spark.createDataFrame([("B", datetime(2026, 3, 1, 5, tzinfo=timezone.utc), 1.5)], "token_address string, hour timestamp, price double")
    (row,) = swaps.dex_prices_hourly(found, prices).collect()
    assert (row["token_address"], row["price"], row["amount"], row["volume_usd"], row["swaps"], row["provider_price"]) == ("B", 1.8, 20.0, 36.0, 2, 1.5)


def test_swaps_of_the_tables(spark, data_root):
    """Every swap's tokens, looked up one by one."""
    root = os.path.join(data_root, "sf0.1")  # smaller tables hold no swaps
    moved = defaultdict(list)
    for t in transfers.token_transfers_from_tables(spark, root).collect():
        moved[t["tx_hash"]].append(t)
    rows = swaps.run_ez_dex_swaps(spark, root).collect()
    assert rows
    for r in rows:
        pool = r["contract_address"].lower()
        sold = [t for t in moved[r["tx_hash"]] if t["to_address"] == pool and t["event_index"] < r["event_index"]]
        bought = [t for t in moved[r["tx_hash"]] if t["from_address"] == pool and t["event_index"] > r["event_index"]]
        sold, bought = max(sold, key=lambda t: t["event_index"], default=None), min(bought, key=lambda t: t["event_index"], default=None)
        assert (r["token_in"], r["amount_in"]) == ((sold["contract_address"], sold["amount"]) if sold else (None, None))
        assert (r["token_out"], r["amount_out_usd"]) == ((bought["contract_address"], bought["amount_usd"]) if bought else (None, None))
