"""Properties on generated inputs: results ignore partitioning, percentiles equal NumPy's."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from relaylens.functions.columns import ROUTE
from relaylens.operators import capital
from relaylens.operators.windows import exact_percentiles
from tests.conftest import T0
from tests.test_studies import brute_replay, facts

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

fills = st.lists(
    st.tuples(
        st.sampled_from([2, 3]),  # destination chain: two routes
        st.integers(0, 40_000),  # seconds after the start
        st.integers(100, 30_000),  # output USD
        st.integers(-50, 200),  # profit USD
    ),
    min_size=1,
    max_size=60,
)


@SLOW
@given(rows=fills, partitions=st.sampled_from([1, 3, 17]))
def test_replay_ignores_partitioning(spark, rows, partitions):
    data = [
        dict(origin_chain_id=1, destination_chain_id=d, deposit_id=i, fill_block_time=T0 + dt.timedelta(seconds=t),
             output_amount_usd=float(out), input_amount_usd=float(out + p), gas_fee=0.0)
        for i, (d, t, out, p) in enumerate(rows)
    ]
    f = facts(spark, data).repartition(partitions).withColumn("profit", F.col("input_amount_usd") - F.col("output_amount_usd"))
    fund = 25_000
    funds = f.select(*ROUTE).distinct().select(*ROUTE, F.lit(0).alias("level"), F.lit(fund * capital.MICROS).alias("fund_micro"))
    got = {r.destination_chain_id: r for r in capital.replay(f, funds, ROUTE).collect()}
    for d in {r[0] for r in rows}:
        plain = sorted((t, i, out, p) for i, (dd, t, out, p) in enumerate(rows) if dd == d)
        kept, missed_n, missed_p = brute_replay([(t, out, p) for t, _, out, p in plain], fund)
        assert got[d].missed_orders == missed_n
        assert got[d].total_profit == pytest.approx(kept, abs=1e-6)
        assert got[d].missed_profit == pytest.approx(missed_p, abs=1e-6)


@SLOW
@given(values=st.lists(st.lists(st.floats(-5, 5, allow_nan=False), min_size=1, max_size=40), min_size=1, max_size=4),
       partitions=st.sampled_from([1, 5]))
def test_exact_percentiles_equal_numpy(spark, values, partitions):
    probs = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    rows = [(g, float(v)) for g, vs in enumerate(values) for v in vs]
    df = spark.createDataFrame(rows, "g long, x double").repartition(partitions)
    got = {(r.g, r.i): r.q for r in exact_percentiles(df, ["g"], "x", probs).collect()}
    for g, vs in enumerate(values):
        want = np.percentile(np.array(vs), [p * 100 for p in probs], method="linear")
        for i, w in enumerate(want):
            assert got[(g, i)] == pytest.approx(w, rel=1e-9, abs=1e-12)
