"""Fill latency: daily means, interquartile fences and inliers of the leading relayers, and
what a relayer of a given speed could still win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaylens import settings
from relaylens.functions.columns import COMBO
from relaylens.operators.canonical import small_side
from relaylens.operators.enrich import FACTS_SQL, profit
from relaylens.operators.relayers import LEADERBOARD_SQL
from relaylens.operators.routes import with_combo
from relaylens.operators.windows import exact_percentiles

LEADER_KEY = COMBO + ["relayer"]


def leader_fills(facts: DataFrame, leaders: DataFrame) -> DataFrame:
    """All-history facts of the (combination, relayer) pairs on the leaderboard."""
    pairs = small_side(leaders.select(*LEADER_KEY).distinct())
    return with_combo(facts).join(pairs, LEADER_KEY, "left_semi").withColumn("fill_date", F.to_date("fill_block_time"))


def daily_latency(rows: DataFrame) -> DataFrame:
    """Mean relay time per leading pair and day, outliers included."""
    return rows.groupBy(*LEADER_KEY, "fill_date").agg(
        F.avg("relay_time").alias("avg_relay_time"), F.count(F.lit(1)).alias("n")
    )


def latency_fences(rows: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Quartiles of relay time per pair and the 1.5 IQR fences around them.

    Exact quartiles interpolate linearly at position p (n - 1), as NumPy does,
    from ranks computed across tasks, so a relayer with most fills is not
    sorted in one task; the approximate form keeps a bounded sketch per pair
    (rank error 1/accuracy).
    """
    n = rows.groupBy(*LEADER_KEY).agg(F.count(F.lit(1)).alias("n"))
    if approximate:
        q = rows.groupBy(*LEADER_KEY).agg(
            F.percentile_approx("relay_time", [0.25, 0.75], accuracy).cast("array<double>").alias("q")
        )
        quartiles = q.select(*LEADER_KEY, F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    else:
        q = exact_percentiles(rows, LEADER_KEY, "relay_time", [0.25, 0.75])
        quartiles = q.groupBy(*LEADER_KEY).agg(
            F.max(F.when(F.col("i") == 0, F.col("q"))).alias("q1"), F.max(F.when(F.col("i") == 1, F.col("q"))).alias("q3")
        )
    iqr = F.col("q3") - F.col("q1")
    return (
        quartiles.join(n, LEADER_KEY)
        .withColumn("lo", F.col("q1") - 1.5 * iqr)
        .withColumn("hi", F.col("q3") + 1.5 * iqr)
    )


def flag_inliers(rows: DataFrame, fences: DataFrame) -> DataFrame:
    """Each fill with its pair's fences and whether it lies inside them.

    Fences hold one row per leading pair; broadcast after a size check, they
    reach every task, so a relayer with a large share of the fills is not
    gathered into one partition by the join.
    """
    inside = (F.col("relay_time") >= F.col("lo")) & (F.col("relay_time") <= F.col("hi"))
    return rows.join(small_side(fences.drop("n")), LEADER_KEY).withColumn("inlier", inside)


def latency_inliers(rows: DataFrame) -> DataFrame:
    """Facts of each leading pair whose latency lies within its fences, inclusive."""
    return (
        flag_inliers(rows, latency_fences(rows))
        .filter("inlier")
        .select(*LEADER_KEY, "deposit_id", "fill_block_time", "relay_time", "q1", "q3")
    )


def daily_latency_inliers(rows: DataFrame) -> DataFrame:
    """Daily raw mean next to the daily mean of inliers (fences over the whole history)."""
    return (
        flag_inliers(rows, latency_fences(rows))
        .groupBy(*LEADER_KEY, "fill_date")
        .agg(
            F.avg("relay_time").alias("avg_relay_time"),
            F.count(F.lit(1)).alias("n"),
            F.avg(F.when(F.col("inlier"), F.col("relay_time"))).alias("avg_inlier_time"),
            F.count_if(F.col("inlier")).alias("n_inliers"),
        )
    )


def approx_latency_fences(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and fences per pair, with exact counts under those fences."""
    fences = latency_fences(rows, approximate=True, accuracy=accuracy)
    inliers = flag_inliers(rows, fences).groupBy(*LEADER_KEY).agg(F.count_if("inlier").alias("n_inliers"))
    return fences.join(inliers, LEADER_KEY).select(*LEADER_KEY, "q1", "q3", "lo", "hi", "n", "n_inliers")


def speed_curve(facts: DataFrame, gas_token_usd: float = settings.GAS_TOKEN_USD) -> DataFrame:
    """Per combination and fill time in seconds: the profitable orders that took at least so long.

    These are the orders a new relayer of that speed could have won.  Orders reserved for one relayer are left out.
    Orders are summed by their seconds first, so the running sums cover distinct times, not orders.
    """
    nobody = "0x" + "0" * 40
    times = (
        with_combo(facts)
        .withColumn("profit", profit(gas_token_usd))
        .where((F.col("profit") > 0) & (F.col("exclusive_relayer") == nobody))
        .groupBy(*COMBO, F.col("relay_time").alias("seconds"))
        .agg(F.count("*").alias("orders"), F.sum("output_amount_usd").alias("volume_usd"), F.sum("profit").alias("profit_usd"))
    )
    slower = Window.partitionBy(*COMBO).orderBy(F.desc("seconds")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return times.select(*COMBO, "seconds", *[F.sum(c).over(slower).alias(c) for c in ("orders", "volume_usd", "profit_usd")])


# Reference SQL (DuckDB, landed tables as views under their names); the tests
# compare the Spark jobs with it.

_LEADER_FILLS_SQL = f"""
WITH facts AS ({FACTS_SQL}), leaders AS ({LEADERBOARD_SQL})
SELECT *, CAST(timezone('UTC', fill_block_time) AS DATE) AS fill_date FROM (
  SELECT *, CASE WHEN input_amount_usd < 1000 THEN '0-1k' WHEN input_amount_usd < 10000 THEN '1k-10k'
                 WHEN input_amount_usd < 100000 THEN '10k-100k' ELSE '100k+' END AS amount_range
  FROM facts)
SEMI JOIN leaders USING (origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range, relayer)
"""

_FENCED_SQL = f"""
WITH rows AS ({_LEADER_FILLS_SQL}),
q AS (SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range, relayer,
        quantile_cont(relay_time, 0.25) AS q1, quantile_cont(relay_time, 0.75) AS q3
      FROM rows GROUP BY ALL)
SELECT rows.*, q.q1, q.q3,
  relay_time >= q.q1 - 1.5 * (q.q3 - q.q1) AND relay_time <= q.q3 + 1.5 * (q.q3 - q.q1) AS inlier
FROM rows JOIN q USING (origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range, relayer)
"""

DAILY_LATENCY_SQL = f"""
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range, relayer, fill_date,
  avg(relay_time) AS avg_relay_time, count(*) AS n
FROM ({_LEADER_FILLS_SQL}) GROUP BY ALL
"""

LATENCY_INLIERS_SQL = f"""
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range, relayer, deposit_id,
  fill_block_time, relay_time, q1, q3
FROM ({_FENCED_SQL}) WHERE inlier
"""

DAILY_LATENCY_INLIERS_SQL = f"""
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range, relayer, fill_date,
  avg(relay_time) AS avg_relay_time, count(*) AS n,
  avg(CASE WHEN inlier THEN relay_time END) AS avg_inlier_time, count(*) FILTER (WHERE inlier) AS n_inliers
FROM ({_FENCED_SQL}) GROUP BY ALL
"""

SPEED_CURVE_SQL = f"""
WITH facts AS ({FACTS_SQL}),
rows AS (
  SELECT *, input_amount_usd - output_amount_usd - gas_fee * 2700 AS profit,
    CASE WHEN input_amount_usd < 1000 THEN '0-1k' WHEN input_amount_usd < 10000 THEN '1k-10k'
         WHEN input_amount_usd < 100000 THEN '10k-100k' ELSE '100k+' END AS amount_range
  FROM facts
  WHERE input_amount_usd - output_amount_usd - gas_fee * 2700 > 0 AND exclusive_relayer = '0x' || repeat('0', 40))
SELECT DISTINCT origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range, relay_time AS seconds,
  count(*) OVER slower AS orders, sum(output_amount_usd) OVER slower AS volume_usd, sum(profit) OVER slower AS profit_usd
FROM rows
WINDOW slower AS (PARTITION BY origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range
                  ORDER BY relay_time DESC RANGE UNBOUNDED PRECEDING)
"""
