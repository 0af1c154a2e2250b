"""Loads, stores, fetch plans and decoding, on small hand-built batches."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from relaylens.operators import canonical, ingest
from relaylens.sources.store import TableStore
from tests.conftest import T0, addr, dec, make, txh


def fill(i, **kw):
    row = dict(chain_id=1, input_token=addr(1), output_token=addr(2), input_amount=dec(10), output_amount=dec(9),
               origin_chain_id=10, deposit_id=i, relayer=addr(3), transaction_hash=txh(i), block_number=100 + i, log_index=0)
    row.update(kw)
    return row


def test_fill_validation_reasons(spark):
    rows = [
        fill(1),
        fill(2, relayer="0x123"),
        fill(3, transaction_hash="0xzz"),
        fill(4, input_amount=dec(-1)),
        fill(5, log_index=-2),
    ]
    got = sorted((r.deposit_id, r.reason) for r in canonical.fill_rejects(make(spark, "relay_fills", rows)).collect())
    assert got == [(2, "address"), (3, "hash"), (4, "amount"), (5, "position")]


def test_deposit_amount_over_38_digits_is_rejected(spark):
    rows = [
        dict(chain_id=10, block_number=1, transaction_hash=txh(1), destination_chain_id=1, deposit_id=1, input_token=addr(1), output_token=addr(2),
             input_amount=str(10**21)),
        dict(chain_id=10, block_number=1, transaction_hash=txh(2), destination_chain_id=1, deposit_id=2, input_token=addr(1), output_token=addr(2),
             input_amount=str(2**256 - 1)),
    ]
    df = make(spark, "relay_deposits", rows)
    assert [r.reason for r in canonical.deposit_rejects(df).collect()] == ["amount"]
    kept = canonical.load_deposits(df).collect()
    assert [r.input_amount for r in kept] == [str(10**21)]


def test_stored_row_wins_and_reloads_add_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    first = make(spark, "relay_fills", [fill(i, landed_at=T0) for i in range(3)])
    again = make(spark, "relay_fills", [fill(i, landed_at=T0 + dt.timedelta(hours=1), transaction_hash=txh(i).upper().replace("0X", "0x")) for i in range(3)])
    assert ingest.store_fills(store, first) == 3
    assert ingest.store_fills(store, first) == 0
    assert ingest.store_fills(store, again) == 0
    stored = store.read("fills")
    assert stored.count() == 3
    assert stored.filter(F.col("landed_at") == F.lit(T0)).count() == 3


def test_upsert_new_price_wins(spark, scratch):
    store = TableStore(spark, scratch)
    day = dt.date(2024, 10, 1)
    p1 = make(spark, "token_prices", [dict(token_address=addr(1).upper().replace("0X", "0x"), symbol="USDC", price_date=day, price_usd=dec(1))])
    p2 = make(spark, "token_prices", [dict(token_address=addr(1), symbol="USDC", price_date=day, price_usd=dec(2)),
                                      dict(token_address=addr(2), symbol=None, price_date=day, price_usd=dec(3))])
    ingest.store_prices(store, p1)
    ingest.store_prices(store, p1)
    assert store.read("prices").count() == 1
    out = ingest.store_prices(store, p2).collect()
    assert [(r.token_address, float(r.price_usd)) for r in out] == [(addr(1), 2.0)]
