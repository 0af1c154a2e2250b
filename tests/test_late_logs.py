"""Facts follow the logs landed so far: late lower logs replace or withdraw them."""

from __future__ import annotations

import pytest

from relaylens.operators import ingest
from relaylens.operators.canonical import LOG_KEY
from relaylens.plans.runs import RELAY_LAYOUTS, enrich_landed, relay_layout, store_deposit_matches
from relaylens.sources.store import TableStore
from tests.conftest import T0, addr, dec, make, txh


@pytest.mark.parametrize("layouts", [{}, RELAY_LAYOUTS, {t: relay_layout(x["part_chain"], 2) for t, x in RELAY_LAYOUTS.items()}], ids=["flat", "folders", "small folders"])
def test_late_logs_revise_stored_facts(spark, scratch, layouts):
    # made-up relays for the test
    def fill(deposit, block, relayer, token=1):
        return dict(chain_id=1, origin_chain_id=10, deposit_id=deposit, input_token=addr(token), output_token=addr(2), input_amount=dec(10),
                    output_amount=dec(9), relayer=addr(relayer), transaction_hash=txh(block), block_number=block, log_index=deposit)

    deposits = make(spark, "relay_deposits", [dict(chain_id=10, destination_chain_id=1, deposit_id=d, block_number=5, transaction_hash=txh(5), log_index=d,
                                                   input_token=addr(1), output_token=addr(2)) for d in (1, 2, 3)])
    txs = make(spark, "chain_txs", [dict(chain_id=1, transaction_hash=txh(b), block_timestamp=T0, gas_used=1, gas_price=dec(1), total_gas_fee=dec(1),
                                         event_type="fill") for b in range(20, 40)])
    blocks = make(spark, "chain_blocks", [dict(chain_id=c, block_number=b, block_timestamp=T0, gas_used=1, gas_limit=1) for c in (1, 10) for b in range(40)])
    prices = make(spark, "token_prices", [dict(token_address=addr(t), symbol="USDC", price_date=T0.date(), price_usd=dec(1)) for t in (1, 2, 9)])
    registry = make(spark, "token_registry", [dict(token_address=addr(t), chain_id=1, symbol="USDC", decimals=6, allowed=t != 9) for t in (1, 2, 9)])
    store = TableStore(spark, scratch, layouts)
    store_deposit_matches(store, deposits)

    def run(*fills, txs=txs):
        landed = make(spark, "relay_fills", list(fills))
        ingest.store_fills(store, landed)
        enrich_landed(store, landed, None, txs, blocks, prices, registry)
        return {r.deposit_id: r.relayer for r in store.read("facts").collect()}

    assert run(fill(1, 30, 7), fill(2, 30, 7), fill(4, 30, 7)) == {1: addr(7), 2: addr(7)}
    assert [tuple(r) for r in store.read("waiting_relays").select("origin_chain_id", "deposit_id").collect()] == [(10, 4)]
    # A lower fill of relay 1 lands late, and one of a token that is not allowed for relay 2.
    assert run(fill(1, 25, 8), fill(2, 25, 8, token=9), fill(3, 25, 8)) == {1: addr(8), 3: addr(8)}
    assert run(fill(1, 25, 8)) == {1: addr(8), 3: addr(8)}
    # What waits is kept with its logs, so a batch looks among the stored ones for its own relays only.
    assert [tuple(r) for r in store.read("touched_relays").collect()] == [(10, 1)]
    # A lower fill of relay 2 waits for its gas, and gets its fact in a run that nothing of this relay lands in.
    assert run(fill(2, 20, 7), txs=txs.where("false")) == {1: addr(8), 3: addr(8)}
    assert run(fill(1, 25, 8)) == {1: addr(8), 2: addr(7), 3: addr(8)}


def test_only_logs_that_may_be_repeated_are_compared(spark, scratch):
    """Made-up deposits: of two batches, only the log that comes again is handed to the choice between copies."""
    store, compared = TableStore(spark, scratch, RELAY_LAYOUTS), []

    def choose(rows):
        compared.append(sorted(r.deposit_id for r in rows.collect()))
        return rows.dropDuplicates(LOG_KEY)

    for ids in ((1, 2, 2), (2, 3)):
        logs = make(spark, "relay_deposits", [dict(chain_id=10, deposit_id=d, log_index=0, transaction_hash=txh(d)) for d in ids])
        store.append_once("deposits", logs, LOG_KEY, choose)
    assert compared == [[2, 2], [2]]
    assert sorted(r.deposit_id for r in store.read("deposits").collect()) == [1, 2, 3]


def test_a_table_in_buckets_is_joined_without_moving_it(spark, scratch):
    store, key = TableStore(spark, scratch), ["transaction_hash", "chain_id"]
    txs = make(spark, "chain_txs", [dict(chain_id=1, transaction_hash=txh(n), gas_used=n) for n in range(9)])
    gas = store.replace_in_buckets("gas", txs, key)
    joined = txs.select(*key).hint("merge").join(gas, key)
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert joined.count() == 9
    store.forget("gas")
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("gas_")]


def test_a_first_batch_is_written_once(spark, scratch):
    """Made-up deposits: the first batch goes straight into the table, and matching keeps only what it needs."""
    store = TableStore(spark, scratch, RELAY_LAYOUTS)
    deposits = [make(spark, "relay_deposits", [dict(chain_id=10, deposit_id=d, block_number=5, transaction_hash=txh(d)) for d in ids]) for ids in ((1, 2), (2, 3))]
    assert store_deposit_matches(store, deposits[0]) == 2 and not store.exists("new_deposit_matches")
    assert store_deposit_matches(store, deposits[1]) == 1
    matches = store.read("deposit_matches")
    assert sorted(r.deposit_id for r in matches.collect()) == [1, 2, 3] and "message" not in matches.columns
