"""Compare a Spark job with a reference SQL statement run by DuckDB.

Both sides read the same landed tables; DuckDB sees each as a view under its
table name.  Rows are compared as multisets, with doubles compared to a
relative tolerance, since sums in another order differ in the last bits.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "relay_fills",
    "relay_deposits",
    "chain_txs",
    "chain_blocks",
    "token_prices",
    "token_registry",
    "sync_cursors",
    "relay_quotes",
    "hourly_quotes",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a[:1] == ("f",) and b[:1] == ("f",):
        return math.isclose(a[1], b[1], rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, root: str, sql: str) -> int:
    names, expected = duckdb_rows(root, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = normalized(spark_df.collect())
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not bad, bad[:3]
    return len(got)


def write_busy_sample(source: str, target: str, price_factor: int = 3) -> str:
    """A copy of a sample folder in which the target screen selects lanes.

    Every block time is folded into the week before the analysis date and
    every price is multiplied by ``price_factor``, so daily volumes pass the
    screen and the reports built on targets have rows.  All other tables are
    copied unchanged.
    """
    os.makedirs(target, exist_ok=True)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        src = os.path.join(source, f"{t}.parquet")
        if t == "chain_blocks":
            query = (
                "SELECT chain_id, block_number, to_timestamp(epoch(TIMESTAMPTZ '2024-10-25 00:00:00+00')"
                " + (CAST(epoch(block_timestamp) AS BIGINT) % 604800)) AS block_timestamp,"
                f" gas_used, gas_limit, base_fee_per_gas FROM read_parquet('{src}')"
            )
        elif t == "token_prices":
            query = (
                "SELECT token_address, symbol, price_date,"
                f" CAST(price_usd * {price_factor} AS DECIMAL(30,18)) AS price_usd FROM read_parquet('{src}')"
            )
        else:
            query = f"SELECT * FROM read_parquet('{src}')"
        con.execute(f"COPY ({query}) TO '{os.path.join(target, t + '.parquet')}' (FORMAT PARQUET)")
    return target
