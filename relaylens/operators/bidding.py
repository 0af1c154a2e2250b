"""Priority-fee studies: fee intensity over time, the bid curve, the optimal
bid, the per-route summary, a readable report and the drill-down.

The priority ratio is the USD tip over the spread.  Studies keep ratio < 1,
which drops zero spreads and NULL tips but keeps negative spreads.

The bid model values bidding the u-quantile q of the ratio as
``(profit - q * spread) * (1 - u) - gas_usd * u`` averaged over a group.  Its
mean is linear in the group's sums, so the whole 99-point curve needs one
aggregate (sums plus one percentile array) instead of 99 scans.  Under this
model the best percentile is 1 when the mean spread is positive and 99 when
it is negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylens import settings
from relaylens.functions.columns import ROUTE, decade_start, half_day, output_band, safe_div
from relaylens.operators.enrich import FACTS_SQL
from relaylens.operators.routes import TARGETS_SQL, in_target_routes
from relaylens.operators.windows import exact_percentiles

PERCENTILES = list(range(1, 100))


def ratio_rows(facts: DataFrame, targets: DataFrame, gas_token_usd: float = settings.GAS_TOKEN_USD) -> DataFrame:
    """Facts on target routes with spread, gas and ratio; ratio < 1 kept."""
    spread = F.col("input_amount_usd") - F.col("output_amount_usd")
    return (
        in_target_routes(facts, targets)
        .withColumn("spread", spread)
        .withColumn("gas_usd", F.col("gas_fee") * gas_token_usd)
        .withColumn("profit", F.col("spread") - F.col("gas_usd"))
        .withColumn("ratio", safe_div(F.col("priority_fee") * gas_token_usd, "spread"))
        .filter(F.col("ratio") < 1)
    )


def fee_intensity(rows: DataFrame) -> DataFrame:
    """Mean priority ratio per route, output band, fill date and half day."""
    keys = ROUTE + ["output_band", "fill_date", "half_day"]
    return (
        rows.withColumn("output_band", output_band("output_amount_usd"))
        .withColumn("fill_date", F.to_date("fill_block_time"))
        .withColumn("half_day", half_day("fill_block_time"))
        .groupBy(*keys)
        .agg(F.avg("ratio").alias("avg_priority_fee_ratio"), F.count(F.lit(1)).alias("n"))
        .orderBy(*keys)
    )


def _expected_profit(u: F.Column, q: F.Column) -> F.Column:
    """Mean of (profit - q spread)(1 - u) - gas u from the group sums."""
    n = F.col("n")
    return (1 - u) * (F.col("sum_profit") - q * F.col("sum_spread")) / n - u * F.col("sum_gas") / n


def bid_curve(rows: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Expected profit at percentiles 1..99 per target route and size decade.

    Exact percentiles rank rows across tasks (``exact_percentiles``), so a
    route holding most fills is not sorted in one task; the approximate form
    keeps a bounded sketch per group instead.
    """
    us = [p / 100 for p in PERCENTILES]
    keys = ROUTE + ["decade_start"]
    banded = rows.withColumn("decade_start", decade_start("input_amount_usd")).filter(F.col("decade_start").isNotNull())
    g = banded.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("profit").alias("sum_profit"),
        F.sum("spread").alias("sum_spread"),
        F.sum("gas_usd").alias("sum_gas"),
    )
    if approximate:
        sketch = banded.groupBy(*keys).agg(F.percentile_approx("ratio", us, accuracy).cast("array<double>").alias("qs"))
        qs = sketch.select(*keys, F.posexplode("qs").alias("i", "priority_ratio"))
    else:
        qs = exact_percentiles(banded, keys, "ratio", us).withColumnRenamed("q", "priority_ratio")
    curve = g.join(qs, keys)
    u = (F.col("i") + 1) / 100.0
    return curve.select(
        *keys,
        (F.col("i") + 1).cast("int").alias("percentile"),
        "priority_ratio",
        _expected_profit(u, F.col("priority_ratio")).alias("expected_profit"),
        "n",
    )


def optimal_bid(curve: DataFrame) -> DataFrame:
    """Best percentile per route and decade; the lowest percentile wins ties."""
    keys = ROUTE + ["decade_start"]
    best = F.max_by(
        F.struct("percentile", "priority_ratio", "expected_profit"),
        F.struct(F.col("expected_profit"), -F.col("percentile")),
    )
    return (
        curve.groupBy(*keys)
        .agg(best.alias("b"), F.first("n").alias("n"))
        .select(*keys, "b.percentile", "b.priority_ratio", "b.expected_profit", "n")
    )


def bid_summary(rows: DataFrame) -> DataFrame:
    """Per target route: usable ratios and min(1, their 99th percentile)."""
    p99 = exact_percentiles(rows, ROUTE, "ratio", [0.99]).select(*ROUTE, F.least(F.lit(1.0), F.col("q")).alias("p99_capped"))
    return rows.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("n")).join(p99, ROUTE)


def bid_report(best: DataFrame, summary: DataFrame) -> DataFrame:
    """The optimal bids as readable text, with the route's sample size."""
    label = F.concat(
        F.col("input_symbol"),
        F.lit("->"),
        F.col("output_symbol"),
        F.lit(" ("),
        F.col("origin_chain_id").cast("string"),
        F.lit("->"),
        F.col("destination_chain_id").cast("string"),
        F.lit(")"),
    )
    rng = F.concat(
        F.lit("$"),
        F.format_number(F.col("decade_start"), 0),
        F.lit(" - $"),
        F.format_number(F.col("decade_start") * 10, 0),
    )
    return best.join(summary.select(*ROUTE, F.col("n").alias("route_n")), ROUTE, "left").select(
        label.alias("label"),
        rng.alias("range"),
        "percentile",
        F.format_string("%.4f", "priority_ratio").alias("ratio_text"),
        F.concat(F.lit("$"), F.format_string("%.2f", "expected_profit")).alias("profit_text"),
        "n",
        "route_n",
    )


def priority_drilldown(
    facts: DataFrame,
    origin_chain_id: int = settings.DRILLDOWN_LANE["origin_chain_id"],
    destination_chain_id: int = settings.DRILLDOWN_LANE["destination_chain_id"],
    input_symbol: str = settings.DRILLDOWN_LANE["input_symbol"],
    min_output_usd: float = settings.DRILLDOWN_LANE["min_output_usd"],
    max_output_usd: float = settings.DRILLDOWN_LANE["max_output_usd"],
    gas_token_usd: float = settings.GAS_TOKEN_USD,
) -> DataFrame:
    """Fills of one lane and output-size window, newest day first, highest ratio first."""
    spread = F.col("input_amount_usd") - F.col("output_amount_usd")
    priority = F.col("priority_fee") * gas_token_usd
    lane = facts.filter(
        (F.col("origin_chain_id") == origin_chain_id)
        & (F.col("destination_chain_id") == destination_chain_id)
        & (F.col("input_symbol") == input_symbol)
        & (F.col("output_amount_usd") > min_output_usd)
        & (F.col("output_amount_usd") < max_output_usd)
    )
    return lane.select(
        "deposit_id",
        "relayer",
        "input_amount_usd",
        "output_amount_usd",
        (F.col("gas_fee") * gas_token_usd).alias("gas_fee_usd"),
        "fill_block_time",
        "relay_time",
        priority.alias("priority"),
        safe_div(priority, spread).alias("priority_fee_ratio"),
        "exclusive_relayer",
        "transaction_hash",
    ).orderBy(
        F.to_date("fill_block_time").desc(),
        F.col("priority_fee_ratio").desc_nulls_last(),
        "deposit_id",
    )


# Reference SQL (DuckDB, landed tables as views under their names) for the
# drill-down; the tests compare the Spark job with it.

PRIORITY_DRILLDOWN_SQL = f"""
WITH facts AS ({FACTS_SQL})
SELECT deposit_id, relayer, input_amount_usd, output_amount_usd, gas_fee * 2700 AS gas_fee_usd, fill_block_time,
  relay_time, priority_fee * 2700 AS priority,
  CASE WHEN input_amount_usd - output_amount_usd = 0 THEN NULL
       ELSE priority_fee * 2700 / (input_amount_usd - output_amount_usd) END AS priority_fee_ratio,
  exclusive_relayer, transaction_hash
FROM facts
WHERE origin_chain_id = 8453 AND destination_chain_id = 1 AND input_symbol = 'WETH'
  AND output_amount_usd > 20000 AND output_amount_usd < 100000
ORDER BY CAST(timezone('UTC', fill_block_time) AS DATE) DESC, priority_fee_ratio DESC NULLS LAST, deposit_id
"""

FEE_INTENSITY_SQL = f"""
WITH facts AS ({FACTS_SQL}), t AS ({TARGETS_SQL}),
r AS (
  SELECT *, CASE WHEN input_amount_usd - output_amount_usd = 0 THEN NULL
                 ELSE priority_fee * 2700 / (input_amount_usd - output_amount_usd) END AS ratio
  FROM facts SEMI JOIN t USING (origin_chain_id, destination_chain_id, input_symbol, output_symbol))
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol,
  CASE WHEN output_amount_usd < 1000 THEN '0-1000' WHEN output_amount_usd < 10000 THEN '1000-10000'
       WHEN output_amount_usd < 100000 THEN '10000-100000' WHEN output_amount_usd < 1000000 THEN '100000-1000000'
       ELSE '1000000+' END AS output_band,
  CAST(timezone('UTC', fill_block_time) AS DATE) AS fill_date,
  CASE WHEN hour(timezone('UTC', fill_block_time)) < 12 THEN 'AM' ELSE 'PM' END AS half_day,
  avg(ratio) AS avg_priority_fee_ratio, count(*) AS n
FROM r WHERE ratio < 1
GROUP BY ALL ORDER BY ALL
"""

_RATIO_ROWS_SQL = f"""
WITH facts AS ({FACTS_SQL}), t AS ({TARGETS_SQL})
SELECT * FROM (
  SELECT *, input_amount_usd - output_amount_usd AS spread, gas_fee * 2700 AS gas_usd,
    input_amount_usd - output_amount_usd - gas_fee * 2700 AS profit,
    CASE WHEN input_amount_usd - output_amount_usd = 0 THEN NULL
         ELSE priority_fee * 2700 / (input_amount_usd - output_amount_usd) END AS ratio,
    CASE WHEN input_amount_usd >= 1 AND input_amount_usd < 1e6
         THEN pow(10, floor(log10(input_amount_usd))) END AS decade_start
  FROM facts SEMI JOIN t USING (origin_chain_id, destination_chain_id, input_symbol, output_symbol))
WHERE ratio < 1
"""

# The curve written out as the model states it, the mean over rows of
# (profit - q spread)(1 - u) - gas u, not through group sums.
BID_CURVE_SQL = f"""
WITH r AS (SELECT * FROM ({_RATIO_ROWS_SQL}) WHERE decade_start IS NOT NULL),
q AS (SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, decade_start, count(*) AS n,
        quantile_cont(ratio, [{", ".join(str(p / 100) for p in range(1, 100))}]) AS qs
      FROM r GROUP BY ALL),
p AS (SELECT *, unnest(range(1, 100)) AS percentile FROM q),
pq AS (SELECT *, qs[percentile] AS priority_ratio, percentile / 100.0 AS u FROM p)
SELECT pq.origin_chain_id, pq.destination_chain_id, pq.input_symbol, pq.output_symbol, pq.decade_start,
  CAST(pq.percentile AS INTEGER) AS percentile, pq.priority_ratio,
  avg((r.profit - pq.priority_ratio * r.spread) * (1 - pq.u) - r.gas_usd * pq.u) AS expected_profit, pq.n
FROM pq JOIN r USING (origin_chain_id, destination_chain_id, input_symbol, output_symbol, decade_start)
GROUP BY ALL
"""

OPTIMAL_BID_SQL = f"""
WITH c AS ({BID_CURVE_SQL})
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, decade_start, percentile, priority_ratio,
  expected_profit, n FROM (
  SELECT *, row_number() OVER (PARTITION BY origin_chain_id, destination_chain_id, input_symbol, output_symbol, decade_start
                               ORDER BY expected_profit DESC, percentile) AS rn FROM c)
WHERE rn = 1
"""

BID_SUMMARY_SQL = f"""
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, count(*) AS n,
  least(1.0, quantile_cont(ratio, 0.99)) AS p99_capped
FROM ({_RATIO_ROWS_SQL}) GROUP BY ALL
"""
