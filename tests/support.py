"""Helpers for comparing a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = [
    "feed_layerzero", "feed_stargate", "token_contracts", "hourly_prices", "price_arrivals",
    "asset_metadata", "chain_dim", "chain_variants", "raw_blocks", "raw_receipts",
    "raw_traces", "contract_abis", "events",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, decimal.Decimal)):
        f = float(value)
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((str(k), _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        if value and all(isinstance(v, tuple) and len(v) == 2 for v in value) and False:
            return tuple(value)
        return tuple(_norm(v, digits) for v in value)
    return value


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = float(f"{v:.5g}")
        out.append((v is None, str(type(v)), repr(v) if isinstance(v, tuple) else v))
    return tuple(out)


def canonical(rows, digits: int = 12):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql: str, rel: float = 1e-7):
    got = canonical(spark_rows(df))
    want = canonical(duck_rows(con, sql))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert _close(a, b, rel), f"row {i} differs:\n spark={a}\n duck ={b}"
