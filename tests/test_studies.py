"""Studies on small hand-built facts, checked against worked cases and brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from relaylens.functions.columns import ROUTE
from relaylens.operators import allocation, bidding, capital, latency, quotes
from relaylens.operators.windows import running_sum
from tests.conftest import T0, addr, make, txh

FACT_SCHEMA = (
    "origin_chain_id long, destination_chain_id long, input_symbol string, output_symbol string, deposit_id long, "
    "relayer string, input_amount_usd double, output_amount_usd double, gas_fee double, priority_fee double, "
    "relay_time long, fill_block_time timestamp"
)
COLS = [c.split()[0] for c in FACT_SCHEMA.split(", ")]
ROUTE_ROW = dict(origin_chain_id=1, destination_chain_id=8453, input_symbol="USDC", output_symbol="USDC", relayer=addr(1))


def facts(spark, rows):
    return spark.createDataFrame([tuple({**ROUTE_ROW, **r}.get(c) for c in COLS) for r in rows], FACT_SCHEMA)


def brute_replay(rows, fund, refill=7200):
    """The sequential replay, written plainly: (time_s, output, profit) in order."""
    balance, anchor = fund, None
    kept = missed_n = 0
    kept_p = missed_p = 0.0
    for t, out, p in rows:
        if anchor is None:
            anchor = t
        if t >= anchor + refill:
            balance, anchor = fund, t
        if balance >= out:
            balance -= out
            kept_p += p
        else:
            missed_n += 1
            missed_p += p
    return kept_p, missed_n, missed_p


def test_replay_worked_case(spark):
    # fund 100; (minute, output, profit)
    events = [(0, 60, 6), (30, 50, 5), (60, 40, 4), (120, 100, 10), (150, 10, 1)]
    rows = facts(spark, [
        dict(deposit_id=i, fill_block_time=T0 + dt.timedelta(minutes=m), output_amount_usd=float(o),
             input_amount_usd=float(o + p), gas_fee=0.0)
        for i, (m, o, p) in enumerate(events)
    ]).withColumn("profit", F.col("input_amount_usd") - F.col("output_amount_usd"))
    funds = spark.createDataFrame([(1, 8453, "USDC", "USDC", 0, 100 * capital.MICROS)],
                                  "origin_chain_id long, destination_chain_id long, input_symbol string, output_symbol string, level int, fund_micro long")
    r = capital.replay(rows, funds, ROUTE).first()
    assert r.total_profit == pytest.approx(20)
    assert r.missed_orders == 2
    assert r.missed_profit == pytest.approx(6)


def test_backtest_matches_brute_force_and_conserves_profit(spark):
    rng = random.Random(7)
    rows, plain = [], {}
    for route in range(3):
        t = 0
        for i in range(rng.randint(5, 60)):
            t += rng.choice([60, 600, 3600, 7200, 9000])
            out = float(rng.randint(10000, 100000))
            p = round(rng.uniform(-20, 80), 3)
            rows.append(dict(origin_chain_id=1, destination_chain_id=route, deposit_id=route * 1000 + i,
                             fill_block_time=T0 + dt.timedelta(seconds=t), output_amount_usd=out, input_amount_usd=out + p, gas_fee=0.0))
            plain.setdefault(route, []).append((t, out, p))
    f = facts(spark, rows)
    routes_df = spark.createDataFrame([(1, r, "USDC", "USDC") for r in range(3)], "origin_chain_id long, destination_chain_id long, input_symbol string, output_symbol string")
    curve = capital.capital_backtest(f, routes_df).collect()
    assert len(curve) == 60
    for r in curve:
        got = brute_replay(plain[r.destination_chain_id], r.fund)
        assert r.total_profit == pytest.approx(got[0], abs=1e-6)
        assert r.missed_orders == got[1]
        assert r.missed_profit == pytest.approx(got[2], abs=1e-6)
    by_route = {}
    for r in curve:
        by_route.setdefault(r.destination_chain_id, set()).add(round(r.total_profit + r.missed_profit, 6))
    assert all(len(v) == 1 for v in by_route.values())


def test_crowded_segments_span_batches(spark):
    """Hundreds of fills between two refills, handed to the replay a few at a time, at several fund levels."""
    rng = random.Random(3)
    plain = {r: sorted((rng.randint(0, 9000), i, float(rng.choice([0, 1, 5, 40, 300])), round(rng.uniform(-9, 9), 3)) for i in range(400)) for r in (1, 2)}
    rows = [dict(destination_chain_id=r, deposit_id=i, fill_block_time=T0 + dt.timedelta(seconds=t), output_amount_usd=out, input_amount_usd=out + p)
            for r, fills in plain.items() for t, i, out, p in fills]
    rows = facts(spark, rows).withColumn("profit", F.col("input_amount_usd") - F.col("output_amount_usd"))
    levels = (0, 3, 700, 9000, 10**6)
    funds = spark.createDataFrame([(1, r, "USDC", "USDC", n, fund * capital.MICROS) for r in plain for n, fund in enumerate(levels)],
                                  "origin_chain_id long, destination_chain_id long, input_symbol string, output_symbol string, level int, fund_micro long")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 37)
    try:
        found = capital.replay(rows, funds, ROUTE).collect()
    finally:
        spark.conf.set(size, before)
    assert len(found) == 2 * len(levels)
    for r in found:
        kept, missed, missed_profit = brute_replay([(t, out, p) for t, _, out, p in plain[r.destination_chain_id]], levels[r.level])
        assert r.missed_orders == missed
        assert r.total_profit == pytest.approx(kept, abs=1e-6)
        assert r.missed_profit == pytest.approx(missed_profit, abs=1e-6)


def test_peak_wraps_and_doubles_lone_bucket(spark):
    vol = spark.createDataFrame(
        [(1, 2, "A", "A", T0 + dt.timedelta(hours=2 * i), v, 1) for i, v in enumerate((100.0, 10.0, 20.0, 90.0))]
        + [(1, 3, "B", "B", T0, 7.0, 1)],
        "origin_chain_id long, destination_chain_id long, input_symbol string, output_symbol string, bucket_start timestamp, volume_usd double, n long",
    )
    peaks = {r.destination_chain_id: r.peak_usd for r in capital.peak_capital(vol).collect()}
    assert peaks == {2: 190.0, 3: 14.0}


def test_fund_levels_are_exact_fractions(spark):
    peak = spark.createDataFrame([(1, 2, "A", "A", 100.0)], "origin_chain_id long, destination_chain_id long, input_symbol string, output_symbol string, peak_usd double")
    funds = sorted((r.level, r.fund) for r in capital.fund_levels(peak).collect())
    assert funds[0] == (0, 100.0) and funds[7] == (7, 65.0) and funds[19] == (19, 5.0)


def brute_allocation(options, capacity):
    by_route = {}
    for route, steps, profit in options:
        by_route.setdefault(route, []).append((steps, profit))
    best = 0.0
    for pick in itertools.product(*[[None] + v for v in by_route.values()]):
        cost = sum(p[0] for p in pick if p)
        if cost <= capacity:
            best = max(best, sum(p[1] for p in pick if p))
    return best


def _curve(spark, rows):
    return spark.createDataFrame(
        [(1, r, "S", "S", float(fund), float(profit)) for r, fund, profit in rows],
        "origin_chain_id long, destination_chain_id long, input_symbol string, output_symbol string, fund double, total_profit double",
    )


def test_allocation_worked_case(spark):
    rows = [(1, 4000, 50), (1, 9000, 70), (2, 5000, 30), (2, 10000, 90), (3, 12000, 130)]
    out = allocation.allocate_capital(_curve(spark, rows), budget=15000).collect()
    assert {(r.destination_chain_id, r.allocation) for r in out} == {(1, 5000.0), (2, 10000.0)}
    assert out[0].total_expected_profit == pytest.approx(140)


def test_allocation_equals_brute_force(spark):
    rng = random.Random(3)
    for _ in range(4):
        rows = [(r, rng.randint(1, 40) * 1000, rng.randint(-10, 100)) for r in range(4) for _ in range(rng.randint(1, 4))]
        got = allocation.allocate_capital(_curve(spark, rows), budget=30000).collect()
        want = brute_allocation([(r, math.ceil(f / 5000), p) for r, f, p in rows if p > 0], 6)
        total = got[0].total_expected_profit if got else 0.0
        assert total == pytest.approx(want)
        assert sum(r.allocation for r in got) <= 30000


def test_allocation_options_never_fall(spark):
    rows = [(1, 4000, 50), (1, 9000, 70), (1, 26000, 60)]
    opts = sorted((r.steps, r.best_profit) for r in allocation.allocation_options(_curve(spark, rows)).collect())
    assert opts[0] == (1, 50.0) and opts[1] == (2, 70.0) and opts[-1] == (200, 70.0)
    assert all(a[1] <= b[1] for a, b in zip(opts, opts[1:]))


def test_running_sum_matches_window_across_slices(spark):
    rng = random.Random(5)
    rows = [(k % 3, float(rng.randint(1, 50)), i, float(rng.randint(-5, 9))) for i, k in enumerate(range(400))]
    df = spark.createDataFrame(rows, "k long, amount double, id long, v double")
    got = {r.id: r.c for r in running_sum(df, ["k"], ["amount", "id"], "v", "c", slices=7).collect()}
    for k in range(3):
        acc = 0.0
        for _, amount, i, v in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])):
            acc += v
            assert got[i] == pytest.approx(acc)


def test_marginal_curve_worked_case(spark):
    from relaylens.operators.curves import marginal_profit_curve

    rows = facts(spark, [
        dict(deposit_id=i, output_amount_usd=o, input_amount_usd=o + p, gas_fee=0.0, fill_block_time=T0)
        for i, (o, p) in enumerate(((20000.0, 10.0), (20000.0, 30.0), (50000.0, 60.0)))
    ])
    targets = spark.createDataFrame([(1, 8453, "USDC", "USDC", "10k-100k")], "origin_chain_id long, destination_chain_id long, input_symbol string, output_symbol string, amount_range string")
    out = sorted(marginal_profit_curve(rows, targets).collect(), key=lambda r: r.deposit_id)
    assert [r.cumulative_profit for r in out] == pytest.approx([10, 40, 100])
    assert [r.average_rate for r in out] == pytest.approx([0.000125, 0.0005, 0.0005])


def _ratio_rows(spark, ratios, spread=10.0, gas_usd=4.0):
    rows = facts(spark, [
        dict(deposit_id=i, input_amount_usd=100.0 + spread, output_amount_usd=100.0, gas_fee=gas_usd / 2700,
             priority_fee=r * spread / 2700, fill_block_time=T0)
        for i, r in enumerate(ratios)
    ])
    targets = spark.createDataFrame([(1, 8453, "USDC", "USDC", "0-1k")], "origin_chain_id long, destination_chain_id long, input_symbol string, output_symbol string, amount_range string")
    return bidding.ratio_rows(rows, targets)


def test_bid_curve_matches_unsimplified_model(spark):
    ratios = [0.1, 0.2, 0.3]
    rows = _ratio_rows(spark, ratios)
    curve = {r.percentile: r for r in bidding.bid_curve(rows).collect()}
    assert len(curve) == 99
    for p in range(1, 100):
        u = p / 100
        q = float(np.quantile(ratios, u))
        want = np.mean([((10 - 4) - q * 10) * (1 - u) - 4 * u for _ in ratios])
        assert curve[p].priority_ratio == pytest.approx(q)
        assert curve[p].expected_profit == pytest.approx(want)
    best = bidding.optimal_bid(bidding.bid_curve(rows)).first()
    assert best.percentile == 1
    assert best.priority_ratio == pytest.approx(0.102)
    assert best.expected_profit == pytest.approx(4.8902)


def test_approx_bid_curve_is_monotone_and_close(spark):
    rng = random.Random(11)
    ratios = [rng.random() * 0.9 for _ in range(500)]
    rows = _ratio_rows(spark, ratios)
    approx = sorted(bidding.bid_curve(rows, approximate=True).collect(), key=lambda r: r.percentile)
    qs = [r.priority_ratio for r in approx]
    assert qs == sorted(qs)
    s = sorted(ratios)
    for r in approx:
        rank = sum(1 for x in s if x <= r.priority_ratio)
        assert abs(rank - r.percentile / 100 * len(s)) <= 0.001 * len(s) + 1


def test_latency_fences_worked_case(spark):
    rows = facts(spark, [
        dict(deposit_id=i, relay_time=t, input_amount_usd=500.0, output_amount_usd=499.0, gas_fee=0.0, fill_block_time=T0)
        for i, t in enumerate((2, 4, 5, 7, 8, 100))
    ]).withColumn("amount_range", F.lit("0-1k")).withColumn("fill_date", F.to_date("fill_block_time"))
    kept = latency.latency_inliers(rows).collect()
    assert sorted(r.relay_time for r in kept) == [2, 4, 5, 7, 8]
    assert kept[0].q1 == pytest.approx(4.25) and kept[0].q3 == pytest.approx(7.75)
    daily = latency.daily_latency_inliers(rows).first()
    assert daily.n == 6 and daily.n_inliers == 5


def test_probe_size_is_magnitude_of_mean_magnitude(spark):
    # USDC outputs 5, 50 and 500 on one pair
    facts_df = spark.createDataFrame(
        [(1, 10, i, addr(1), addr(2), float(o), "USDC") for i, o in enumerate((5.0, 50.0, 500.0))],
        "origin_chain_id long, destination_chain_id long, deposit_id long, input_token string, output_token string, output_amount_usd double, output_symbol string",
    )
    fills = make(spark, "relay_fills", [
        dict(chain_id=10, origin_chain_id=1, deposit_id=i, input_token=addr(1), output_token=addr(2), input_amount=Decimal(1),
             output_amount=Decimal(o * 10**6), relayer=addr(3), transaction_hash=txh(i + 1), block_number=5)
        for i, o in enumerate((5, 50, 500))
    ])
    out = quotes.quote_probe_sizes(facts_df, fills).collect()
    assert [(r.band, r.amount) for r in out] == [("0-1k", "10000000")]


def test_backtest_matches_sequential_replay_on_sample(spark, data_dir):
    """The split replay equals a plain sequential replay of the whole sample slice."""
    import os

    from relaylens.plans import analysis
    from tests.reference import duckdb_rows

    root = os.path.join(data_dir, "sf0.01")
    _, rows = duckdb_rows(
        root,
        f"WITH slice AS ({capital.BACKTEST_SLICE_SQL}) SELECT origin_chain_id, destination_chain_id, input_symbol,"
        " epoch(fill_block_time), deposit_id, output_amount_usd, profit FROM slice",
    )
    by_route = {}
    for o, d, s, t, dep, out, p in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3], r[4])):
        by_route.setdefault((o, d, s), []).append((t, round(out * 1e6), p))
    curve = analysis.capital_backtest(spark, root).collect()
    assert len(curve) == 20 * len(by_route)
    for r in curve:
        fund = round(r.fund * 1e6)
        kept, missed_n, missed_p = brute_replay(by_route[(r.origin_chain_id, r.destination_chain_id, r.input_symbol)], fund)
        assert r.missed_orders == missed_n
        assert r.total_profit == pytest.approx(kept, rel=1e-9, abs=1e-6)
        assert r.missed_profit == pytest.approx(missed_p, rel=1e-9, abs=1e-6)


def test_exact_percentiles_equal_percentile_aggregate(spark):
    """Ranked across tasks, yet equal to Spark's percentile: tiny, tied and large groups, NULLs skipped."""
    from relaylens.operators.windows import exact_percentiles

    rng = random.Random(1)
    rows = [(g, rng.choice([rng.random(), 0.5, 0.25])) for g, size in enumerate((1, 2, 5000)) for _ in range(size)]
    df = spark.createDataFrame(rows + [(0, None)], "g long, x double")
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    want = df.groupBy("g").agg(F.percentile("x", F.array(*[F.lit(p) for p in probs])).alias("qs")).collect()
    for few in (1_000_000, 3):  # ranked in the first ranges, and after cutting these finer
        got = {(r.g, r.i): r.q for r in exact_percentiles(df, ["g"], "x", probs, few).collect()}
        assert len(got) == 15
        for r in want:
            for i, q in enumerate(r.qs):
                assert got[(r.g, i)] == pytest.approx(q, abs=1e-12)
