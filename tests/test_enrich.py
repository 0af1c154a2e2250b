"""The fact table on small hand-built relays: formulas, matching rules and traps."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from relaylens.operators import bidding, canonical, enrich, relayers, routes
from tests.conftest import T0, addr, dec, make, txh

WETH_1, WETH_8453, USDC_1 = addr(0xA1), addr(0xA2), addr(0xA3)


def world(spark, fills=None, deposits=None, txs=None, blocks=None, prices=None, registry=None):
    """One WETH relay from 8453 to 1: 2 WETH in, 1.996 out, price 2500,
    100,000 gas at 12 gwei with a 10 gwei base fee."""
    fills = fills or [
        dict(
            chain_id=1,
            input_token=WETH_8453,
            output_token=WETH_1,
            input_amount=dec(2 * 10**18),
            output_amount=dec(1996 * 10**15),
            origin_chain_id=8453,
            deposit_id=7,
            relayer=addr(9),
            transaction_hash=txh(1),
            block_number=100,
            log_index=3,
        )
    ]
    deposits = deposits or [
        dict(chain_id=8453, block_number=50, transaction_hash=txh(2), destination_chain_id=1, deposit_id=7, input_token=WETH_8453, output_token=WETH_1)
    ]
    txs = txs or [
        dict(chain_id=1, transaction_hash=txh(1), gas_used=100000, gas_price=dec(12 * 10**9), total_gas_fee=dec(12 * 10**14))
    ]
    blocks = blocks or [
        dict(chain_id=1, block_number=100, block_timestamp=T0 + dt.timedelta(seconds=40), base_fee_per_gas=dec(10**10)),
        dict(chain_id=8453, block_number=50, block_timestamp=T0, base_fee_per_gas=dec(1)),
    ]
    prices = prices or [
        dict(token_address=WETH_1, symbol="WETH", price_date=dt.date(2024, 10, 19), price_usd=dec(2500)),
        dict(token_address=WETH_8453, symbol="WETH", price_date=dt.date(2024, 10, 19), price_usd=dec(2500)),
    ]
    registry = registry or [
        dict(token_address=WETH_1, chain_id=1, symbol="WETH"),
        dict(token_address=WETH_8453, chain_id=8453, symbol="WETH"),
    ]
    return (
        make(spark, "relay_fills", fills),
        make(spark, "relay_deposits", deposits),
        make(spark, "chain_txs", txs),
        make(spark, "chain_blocks", blocks),
        make(spark, "token_prices", prices),
        make(spark, "token_registry", registry),
    )


def test_fact_formulas(spark):
    f = enrich.enrich_relays(*world(spark)).collect()
    assert len(f) == 1
    r = f[0]
    assert r.input_amount_usd == pytest.approx(5000)
    assert r.output_amount_usd == pytest.approx(4990)
    assert r.gas_fee == pytest.approx(0.0012)
    assert r.priority_fee == pytest.approx(0.0002)
    assert r.base_fee_per_gas == pytest.approx(10)
    assert r.priority_fee_per_gas == pytest.approx(2)
    assert r.relay_time == 40
    assert r.recipient == addr(502)
    p = enrich.relay_profit(spark.createDataFrame([r])).first()
    assert p.profit == pytest.approx(6.76)
    assert p.priority_ratio == pytest.approx(0.54 / 10)


def test_net_profit_with_quote(spark):
    facts = enrich.enrich_relays(*world(spark))
    net = facts.select(
        (enrich.profit() - F.col("output_amount_usd") * F.lit(10**14).cast("double") / 1e18).alias("net")
    ).first().net
    assert net == pytest.approx(6.261)


def test_transaction_landed_twice_gives_one_fact(spark):
    txs = [
        dict(chain_id=1, transaction_hash=txh(1), gas_used=100000, gas_price=dec(12 * 10**9), total_gas_fee=dec(12 * 10**14), event_type="fill"),
        dict(chain_id=1, transaction_hash=txh(1).upper().replace("0X", "0x"), gas_used=100000, gas_price=dec(12 * 10**9), total_gas_fee=dec(12 * 10**14), event_type="deposit"),
    ]
    assert enrich.enrich_relays(*world(spark, txs=txs)).count() == 1


def test_same_id_from_two_origins_gives_two_facts(spark):
    base = world(spark)
    fills = [
        dict(chain_id=1, input_token=WETH_8453, output_token=WETH_1, input_amount=dec(10**18), output_amount=dec(10**18),
             origin_chain_id=o, deposit_id=7, relayer=addr(9), transaction_hash=txh(10 + o % 7), block_number=100, log_index=o % 5)
        for o in (8453, 42161)
    ]
    deposits = [
        dict(chain_id=o, block_number=50, transaction_hash=txh(20 + o % 7), destination_chain_id=1, deposit_id=7)
        for o in (8453, 42161)
    ]
    txs = [dict(chain_id=1, transaction_hash=txh(10 + o % 7), gas_used=1, gas_price=dec(1), total_gas_fee=dec(1)) for o in (8453, 42161)]
    blocks = [dict(chain_id=c, block_number=b, block_timestamp=T0, base_fee_per_gas=dec(1)) for c, b in ((1, 100), (8453, 50), (42161, 50))]
    f = enrich.enrich_relays(
        make(spark, "relay_fills", fills), make(spark, "relay_deposits", deposits), make(spark, "chain_txs", txs),
        make(spark, "chain_blocks", blocks), base[4], base[5],
    )
    assert sorted(r.origin_chain_id for r in f.collect()) == [8453, 42161]


def test_letter_case_and_replays_match(spark):
    fills = world(spark)[0].collect()[0].asDict()
    replay = dict(fills, transaction_hash=fills["transaction_hash"].upper().replace("0X", "0x"), relayer=fills["relayer"].upper().replace("0X", "0x"),
                  landed_at=T0 + dt.timedelta(hours=3))
    f = enrich.enrich_relays(*world(spark, fills=[fills, replay]))
    rows = f.collect()
    assert len(rows) == 1 and rows[0].relayer == addr(9)


def test_null_base_fee_and_low_gas_price(spark):
    blocks = [
        dict(chain_id=1, block_number=100, block_timestamp=T0, base_fee_per_gas=None),
        dict(chain_id=8453, block_number=50, block_timestamp=T0, base_fee_per_gas=dec(1)),
    ]
    r = enrich.enrich_relays(*world(spark, blocks=blocks)).first()
    assert r.priority_fee is None and r.base_fee_per_gas is None and r.priority_fee_per_gas is None
    blocks[0]["base_fee_per_gas"] = dec(13 * 10**9)
    r = enrich.enrich_relays(*world(spark, blocks=blocks)).first()
    assert r.priority_fee == 0.0


def test_newest_price_up_to_as_of_and_asof_mode(spark):
    prices = [
        dict(token_address=t, symbol="WETH", price_date=d, price_usd=dec(p))
        for t in (WETH_1, WETH_8453)
        for d, p in ((dt.date(2024, 10, 1), 2000), (dt.date(2024, 10, 25), 3000), (dt.date(2024, 11, 5), 9999))
    ]
    r = enrich.enrich_relays(*world(spark, prices=prices)).first()
    assert r.input_amount_usd == pytest.approx(6000)
    a = enrich.enrich_relays_asof(*world(spark, prices=prices)).first()
    assert a.input_amount_usd == pytest.approx(4000)
    assert a.price_date_in == dt.date(2024, 10, 1)


def _facts(spark, rows):
    cols = ["origin_chain_id", "destination_chain_id", "input_symbol", "output_symbol", "deposit_id", "relayer",
            "input_amount_usd", "output_amount_usd", "gas_fee", "priority_fee", "relay_time", "fill_block_time"]
    schema = ("origin_chain_id long, destination_chain_id long, input_symbol string, output_symbol string, deposit_id long, "
              "relayer string, input_amount_usd double, output_amount_usd double, gas_fee double, priority_fee double, "
              "relay_time long, fill_block_time timestamp")
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def test_priority_ratio_filter_keeps_negative_spreads(spark):
    # priority 1 USD; spreads 0, -2, 1, 2
    rows = [dict(origin_chain_id=1, destination_chain_id=10, input_symbol="USDC", output_symbol="USDC", deposit_id=i,
                 input_amount_usd=100.0 + s, output_amount_usd=100.0, gas_fee=0.0, priority_fee=1 / 2700, relay_time=1,
                 fill_block_time=T0) for i, s in enumerate((0, -2, 1, 2))]
    facts = _facts(spark, rows)
    targets = spark.createDataFrame([(1, 10, "USDC", "USDC", "0-1k")], "origin_chain_id long, destination_chain_id long, input_symbol string, output_symbol string, amount_range string")
    kept = sorted(r.deposit_id for r in bidding.ratio_rows(facts, targets).collect())
    assert kept == [1, 3]


def test_route_band_semi_join_counts_each_fill_once(spark):
    rows = [dict(origin_chain_id=1, destination_chain_id=10, input_symbol="USDC", output_symbol="USDC", deposit_id=i,
                 input_amount_usd=500.0, output_amount_usd=499.0, gas_fee=0.0, priority_fee=0.0, relay_time=1, fill_block_time=T0)
            for i in range(3)]
    targets = spark.createDataFrame(
        [(1, 10, "USDC", "USDC", "0-1k"), (1, 10, "USDC", "USDC", "1k-10k")],
        "origin_chain_id long, destination_chain_id long, input_symbol string, output_symbol string, amount_range string",
    )
    assert routes.in_target_routes(_facts(spark, rows), targets).count() == 3


def test_quoted_share_need_not_sum_to_100(spark):
    # one relayer, four fills, two quoted, each earning 20
    rows = [dict(origin_chain_id=1, destination_chain_id=10, input_symbol="USDC", output_symbol="USDC", deposit_id=i,
                 input_amount_usd=520.0, output_amount_usd=500.0, gas_fee=0.0, priority_fee=0.0, relay_time=1,
                 relayer=addr(1), fill_block_time=dt.datetime(2024, 10, 30, tzinfo=dt.timezone.utc)) for i in range(4)]
    targets = spark.createDataFrame([(1, 10, "USDC", "USDC", "0-1k")], "origin_chain_id long, destination_chain_id long, input_symbol string, output_symbol string, amount_range string")
    quotes = spark.createDataFrame([(1, 10, i, dec(0)) for i in range(2)], "origin_chain_id long, destination_chain_id long, deposit_id long, lp_fee_pct decimal(38,0)")
    r = relayers.relayer_leaderboard(_facts(spark, rows), targets, quotes, min_profit=0.0).first()
    assert r.transaction_percentage == pytest.approx(50.0)
    assert r.total_profit_usd == pytest.approx(40.0)


def test_all_time_leaders_need_a_minimum_profit(spark):
    """Shares count the fills of relayers that the profit floor then leaves out."""
    rows = [dict(deposit_id=i, gas_fee=0.0, relayer="0xa" if i < 3 else "0xb", input_amount_usd=500.0, output_amount_usd=400.0 if i < 3 else 499.0) for i in range(4)]
    f = _facts(spark, [dict(origin_chain_id=1, destination_chain_id=10, input_symbol="USDC", output_symbol="USDC") | r for r in rows])
    found = relayers.relayer_leaderboard_all_time(f, routes.with_combo(f), min_profit=50.0, gas_token_usd=0.0).collect()
    assert [(r.relayer, r.transaction_count, r.transaction_percentage, r.total_profit_usd) for r in found] == [("0xa", 3, 75.0, 300.0)]
    assert found[0].total_profit_ratio == 0.25


def test_targets_are_chosen_from_the_days_before_only(spark):
    """One combination earns well for three days, then nothing: it is chosen until these days are too old."""
    day = dt.datetime(2024, 10, 1, 12, tzinfo=dt.timezone.utc)
    rows = [dict(deposit_id=i, fill_block_time=day + dt.timedelta(days=i // 100), input_amount_usd=9000.0, output_amount_usd=8000.0, gas_fee=0.0) for i in range(300)]
    found = {str(r.choice_date): r for r in routes.target_selection_backtest(_facts(spark, rows)).collect()}
    assert sorted(found) == [f"2024-10-{d:02d}" for d in range(2, 12)]
    assert all(r.chosen and r.past_daily_profit_usd == 100_000.0 for r in found.values())
    assert [found[f"2024-10-0{d}"].next_count for d in (2, 3, 4)] == [200, 100, 0]
    assert found["2024-10-02"].next_profit_usd == 200_000.0


def test_sorts_compare_a_column_of_many_values_first(spark):
    """Sorted by chain first, nearly every comparison of two rows would have to look at the next columns too."""
    tables = [make(spark, name, []) for name in ("relay_fills", "relay_deposits", "chain_txs", "chain_blocks", "token_registry")]
    for rows in (enrich.winning_fills(tables[0]), enrich.deposit_per_relay(tables[1]), canonical.gas_by_transaction(tables[2]), canonical.load_fills(tables[0])):
        plan = rows._jdf.queryExecution().sparkPlan().toString()
        first = re.findall(r"Window .*?\], \[(\w+)#", plan)
        assert first and not any("chain" in column for column in first), plan
