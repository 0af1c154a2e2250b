"""Relayer leaderboards on the target combinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaylens import settings
from relaylens.functions.columns import COMBO, RELAY_KEY, safe_div
from relaylens.operators.enrich import FACTS_SQL, profit
from relaylens.operators.quotes import INGEST_RELAY_QUOTES_SQL
from relaylens.operators.routes import TARGETS_SQL, combo_totals, in_target_combos, recent_hours


def relayer_leaderboard(
    facts: DataFrame,
    targets: DataFrame,
    stored_quotes: DataFrame,
    as_of=settings.AS_OF,
    hours: int = 168,
    min_profit: float = settings.LEADERBOARD_MIN_PROFIT_USD,
    gas_token_usd: float = settings.GAS_TOKEN_USD,
) -> DataFrame:
    """Per target combination and relayer over the last week: share, gross and
    net profit (net of the quoted LP fee), latency and tips.

    Only quoted fills count, while shares divide by all of the combination's
    fills, so shares need not add to 100.
    """
    totals = combo_totals(facts, targets, as_of, hours)
    lp = stored_quotes.select(*RELAY_KEY, "lp_fee_pct")
    rows = (
        in_target_combos(recent_hours(facts, as_of, hours), targets)
        .join(lp, RELAY_KEY)
        .withColumn("profit", profit(gas_token_usd))
        .withColumn("net", F.col("profit") - F.col("output_amount_usd") * F.col("lp_fee_pct").cast("double") / 1e18)
    )
    g = rows.groupBy(*COMBO, "relayer").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg("profit").alias("avg_profit_usd"),
        F.sum("profit").alias("total_profit_usd"),
        F.avg("output_amount_usd").alias("_avg_out"),
        F.sum("output_amount_usd").alias("_sum_out"),
        F.avg("net").alias("avg_net_profit_usd"),
        F.sum("net").alias("total_net_profit_usd"),
        F.avg("relay_time").alias("avg_relay_time"),
        F.avg(F.col("priority_fee") * gas_token_usd).alias("avg_priority_fee"),
    )
    return (
        g.join(totals, COMBO)
        .filter(F.col("total_profit_usd") > min_profit)
        .select(
            *COMBO,
            "relayer",
            "transaction_count",
            (F.col("transaction_count") * 100.0 / F.col("total_count")).alias("transaction_percentage"),
            "total_volume_usd",
            (F.col("total_volume_usd") / 7).alias("daily_volume_usd"),
            "avg_profit_usd",
            "total_profit_usd",
            safe_div("avg_profit_usd", "_avg_out").alias("avg_profit_ratio"),
            safe_div("total_profit_usd", "_sum_out").alias("total_profit_ratio"),
            "avg_net_profit_usd",
            "total_net_profit_usd",
            safe_div("avg_net_profit_usd", "_avg_out").alias("avg_net_profit_ratio"),
            safe_div("total_net_profit_usd", "_sum_out").alias("total_net_profit_ratio"),
            "avg_relay_time",
            "avg_priority_fee",
        )
        .orderBy(*COMBO, F.col("total_net_profit_usd").desc(), "relayer")
    )


def relayer_leaderboard_all_time(
    facts: DataFrame,
    targets: DataFrame,
    min_profit: float = settings.ALL_TIME_LEADERBOARD_MIN_PROFIT_USD,
    gas_token_usd: float = settings.GAS_TOKEN_USD,
) -> DataFrame:
    """Per target combination and relayer over all history: share and gross profit.

    Shares are taken over all matched fills of the combination before the
    profit floor removes relayers.
    """
    g = (
        in_target_combos(facts, targets)
        .withColumn("profit", profit(gas_token_usd))
        .groupBy(*COMBO, "relayer")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.avg("profit").alias("avg_profit_usd"),
            F.sum("profit").alias("total_profit_usd"),
            F.avg("output_amount_usd").alias("_avg_out"),
            F.sum("output_amount_usd").alias("_sum_out"),
        )
    )
    combo_count = F.sum("transaction_count").over(Window.partitionBy(*COMBO))
    return (
        g.withColumn("transaction_percentage", F.col("transaction_count") * 100.0 / combo_count)
        .filter(F.col("total_profit_usd") > min_profit)
        .select(
            *COMBO,
            "relayer",
            "transaction_count",
            "transaction_percentage",
            "avg_profit_usd",
            "total_profit_usd",
            safe_div("avg_profit_usd", "_avg_out").alias("avg_profit_ratio"),
            safe_div("total_profit_usd", "_sum_out").alias("total_profit_ratio"),
        )
        .orderBy(*COMBO, F.col("total_profit_usd").desc(), "relayer")
    )


# Reference SQL (DuckDB, landed tables as views under their names) for the
# all-time leaderboard; the tests compare the Spark job with it.

LEADERBOARD_ALL_TIME_SQL = f"""
WITH facts AS ({FACTS_SQL}), t AS ({TARGETS_SQL}),
c AS (SELECT *, CASE WHEN input_amount_usd < 1000 THEN '0-1k' WHEN input_amount_usd < 10000 THEN '1k-10k'
                     WHEN input_amount_usd < 100000 THEN '10k-100k' ELSE '100k+' END AS amount_range,
        input_amount_usd - output_amount_usd - gas_fee * 2700 AS profit
      FROM facts),
m AS (SELECT * FROM c SEMI JOIN t USING (origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range)),
g AS (SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range, relayer,
        count(*) AS transaction_count, avg(profit) AS avg_profit_usd, sum(profit) AS total_profit_usd,
        avg(output_amount_usd) AS avg_out, sum(output_amount_usd) AS sum_out
      FROM m GROUP BY ALL),
s AS (SELECT *, transaction_count * 100.0 / sum(transaction_count) OVER (
        PARTITION BY origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range)
        AS transaction_percentage FROM g)
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range, relayer,
  transaction_count, transaction_percentage, avg_profit_usd, total_profit_usd,
  avg_profit_usd / nullif(avg_out, 0) AS avg_profit_ratio, total_profit_usd / nullif(sum_out, 0) AS total_profit_ratio
FROM s WHERE total_profit_usd > 300
ORDER BY origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range, total_profit_usd DESC
"""

LEADERBOARD_SQL = f"""
WITH facts AS ({FACTS_SQL}), t AS ({TARGETS_SQL}), q AS ({INGEST_RELAY_QUOTES_SQL}),
c AS (SELECT *, CASE WHEN input_amount_usd < 1000 THEN '0-1k' WHEN input_amount_usd < 10000 THEN '1k-10k'
                     WHEN input_amount_usd < 100000 THEN '10k-100k' ELSE '100k+' END AS amount_range,
        input_amount_usd - output_amount_usd - gas_fee * 2700 AS profit
      FROM facts WHERE fill_block_time >= TIMESTAMPTZ '2024-10-25 00:00:00+00'),
m AS (SELECT * FROM c SEMI JOIN t USING (origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range)),
totals AS (SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range,
             sum(output_amount_usd) AS total_volume_usd, count(*) AS total_count FROM m GROUP BY ALL),
j AS (SELECT m.*, m.profit - m.output_amount_usd * CAST(q.lp_fee_pct AS DOUBLE) / 1e18 AS net
      FROM m JOIN q ON q.deposit_id = m.deposit_id AND q.origin_chain_id = m.origin_chain_id
        AND q.destination_chain_id = m.destination_chain_id),
g AS (SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range, relayer,
        count(*) AS transaction_count, avg(profit) AS avg_profit_usd, sum(profit) AS total_profit_usd,
        avg(output_amount_usd) AS avg_out, sum(output_amount_usd) AS sum_out,
        avg(net) AS avg_net_profit_usd, sum(net) AS total_net_profit_usd,
        avg(relay_time) AS avg_relay_time, avg(priority_fee * 2700) AS avg_priority_fee
      FROM j GROUP BY ALL)
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range, relayer, transaction_count,
  transaction_count * 100.0 / total_count AS transaction_percentage, total_volume_usd, total_volume_usd / 7 AS daily_volume_usd,
  avg_profit_usd, total_profit_usd, avg_profit_usd / nullif(avg_out, 0) AS avg_profit_ratio,
  total_profit_usd / nullif(sum_out, 0) AS total_profit_ratio, avg_net_profit_usd, total_net_profit_usd,
  avg_net_profit_usd / nullif(avg_out, 0) AS avg_net_profit_ratio, total_net_profit_usd / nullif(sum_out, 0) AS total_net_profit_ratio,
  avg_relay_time, avg_priority_fee
FROM g JOIN totals USING (origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range)
WHERE total_profit_usd > 30
ORDER BY origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range, total_net_profit_usd DESC
"""
