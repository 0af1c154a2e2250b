"""Route economics: daily and per-combination statistics, ranking and targets.

A route is (origin chain, destination chain, input symbol, output symbol); a
combination adds the input-USD size band.  Statistics are two-level: per day
and combination first, then unweighted means over the days that had a fill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaylens import settings
from relaylens.functions.columns import COMBO, ROUTE, safe_div, size_band
from relaylens.operators.canonical import small_side
from relaylens.operators.enrich import FACTS_SQL, as_of_date, profit


def with_combo(facts: DataFrame) -> DataFrame:
    return facts.withColumn("amount_range", size_band("input_amount_usd"))


def daily_combo_stats(facts: DataFrame, gas_token_usd: float = settings.GAS_TOKEN_USD) -> DataFrame:
    """Per UTC fill date and combination: volume, profit, count, latency, largest order, return."""
    return (
        with_combo(facts)
        .withColumn("fill_date", F.to_date("fill_block_time"))
        .withColumn("profit", profit(gas_token_usd))
        .groupBy("fill_date", *COMBO)
        .agg(
            F.sum("output_amount_usd").alias("daily_volume_usd"),
            F.sum("profit").alias("daily_total_profit_usd"),
            F.count(F.lit(1)).alias("transaction_count"),
            F.avg("relay_time").alias("avg_relay_time_seconds"),
            F.max("input_amount_usd").alias("max_transaction_size_usd"),
            F.sum("input_amount_usd").alias("_input_usd"),
        )
        .withColumn("daily_roi", safe_div("daily_total_profit_usd", "_input_usd"))
        .drop("_input_usd")
    )


def combo_stats(daily: DataFrame, *within: str) -> DataFrame:
    """Per combination: unweighted means of the daily statistics over active days.

    Columns named in ``within`` split the combinations further.
    """
    return (
        daily.groupBy(*within, *COMBO)
        .agg(
            F.avg("daily_volume_usd").alias("avg_daily_volume_usd"),
            F.avg("daily_total_profit_usd").alias("avg_daily_profit_usd"),
            F.avg("transaction_count").alias("avg_daily_transaction_count"),
            F.avg("avg_relay_time_seconds").alias("avg_relay_time_seconds"),
            F.max("max_transaction_size_usd").alias("max_transaction_size_usd"),
            F.count(F.lit(1)).alias("active_days"),
        )
        .withColumn("daily_roi", safe_div("avg_daily_profit_usd", "avg_daily_volume_usd"))
        .withColumn("annual_roi", F.col("daily_roi") * 365)
        .select(
            *within,
            *COMBO,
            "avg_daily_volume_usd",
            "avg_daily_profit_usd",
            "avg_daily_transaction_count",
            "avg_relay_time_seconds",
            "max_transaction_size_usd",
            "daily_roi",
            "annual_roi",
            "active_days",
        )
    )


def _worth_serving(min_volume: float, min_count: float | None) -> Column:
    cond = (
        (F.col("annual_roi") > 0)
        & (F.col("amount_range") != settings.SIZE_BANDS[-1])
        & (F.col("avg_daily_volume_usd") > min_volume)
    )
    if min_count is not None:
        cond = cond & (F.col("avg_daily_transaction_count") > min_count)
    return cond


def _screen(stats: DataFrame, min_volume: float, min_count: float | None) -> DataFrame:
    return stats.filter(_worth_serving(min_volume, min_count))


def capital_metrics(stats: DataFrame) -> DataFrame:
    """Suggested allocation, turnover, usage and annual profit of a combination."""
    v, m, n = F.col("avg_daily_volume_usd"), F.col("max_transaction_size_usd"), F.col("avg_daily_transaction_count")
    cap = F.greatest(v, m)
    allocation = F.when(v > 0, cap).otherwise(F.lit(0.0))
    turnover = safe_div(v, cap)
    return stats.select(
        *COMBO,
        allocation.alias("estimated_allocation_needed"),
        turnover.alias("daily_capital_turnover"),
        (allocation * turnover * F.col("annual_roi")).alias("estimated_annual_profit_usd"),
        (n * F.col("avg_relay_time_seconds") / 86400).alias("daily_capital_usage_ratio"),
        safe_div(v, n).alias("avg_daily_volume_per_trx"),
        "annual_roi",
        "avg_daily_volume_usd",
        "avg_daily_profit_usd",
        "avg_daily_transaction_count",
        "avg_relay_time_seconds",
    )


def route_performance(
    facts: DataFrame,
    min_volume: float = settings.MIN_DAILY_VOLUME_USD,
    min_count: float = settings.RANKING_MIN_DAILY_COUNT,
    gas_token_usd: float = settings.GAS_TOKEN_USD,
) -> DataFrame:
    """Profitable combinations with their capital needs, best annual return first."""
    stats = combo_stats(daily_combo_stats(facts, gas_token_usd))
    return capital_metrics(_screen(stats, min_volume, min_count)).orderBy(
        F.col("annual_roi").desc(), *COMBO
    )


def select_targets(
    facts: DataFrame,
    as_of=settings.AS_OF,
    lookback_days: int = 8,
    min_volume: float = settings.MIN_DAILY_VOLUME_USD,
    gas_token_usd: float = settings.GAS_TOKEN_USD,
) -> DataFrame:
    """Combinations worth serving, judged on fills dated as_of - lookback_days onward."""
    start = as_of_date(as_of) - dt.timedelta(days=lookback_days)
    recent = facts.filter(F.to_date("fill_block_time") >= F.lit(start))
    stats = combo_stats(daily_combo_stats(recent, gas_token_usd))
    return _screen(stats, min_volume, None).orderBy(F.col("annual_roi").desc(), *COMBO).select(*COMBO)


def select_targets_all_time(
    facts: DataFrame,
    min_volume: float = settings.MIN_DAILY_VOLUME_USD,
    min_count: float = settings.ALL_TIME_MIN_DAILY_COUNT,
    gas_token_usd: float = settings.GAS_TOKEN_USD,
) -> DataFrame:
    """The target screen over all history, with a daily-count floor."""
    stats = combo_stats(daily_combo_stats(facts, gas_token_usd))
    return (
        _screen(stats, min_volume, min_count)
        .orderBy(F.col("annual_roi").desc(), *COMBO)
        .select(*COMBO, "annual_roi", "avg_daily_volume_usd")
    )


def target_selection_backtest(
    facts: DataFrame,
    as_of=settings.AS_OF,
    lookback_days: int = 8,
    horizon_days: int = 7,
    min_volume: float = settings.MIN_DAILY_VOLUME_USD,
    gas_token_usd: float = settings.GAS_TOKEN_USD,
) -> DataFrame:
    """What the target screen would have chosen on each past date, and what came of it.

    A choice sees the ``lookback_days`` dates before it; its outcome is what the combination
    earned on the choice date and after, ``horizon_days`` dates in all.  The last choice is the one whose
    outcome ends before ``as_of``.  Facts are summed by day first; only these sums are copied to the dates they count for.
    """
    daily = daily_combo_stats(facts, gas_token_usd)
    last_choice = F.lit(as_of_date(as_of) - dt.timedelta(days=horizon_days))

    def for_dates(first: int, last: int) -> DataFrame:
        dates = F.sequence(F.date_add("fill_date", first), F.date_add("fill_date", last))
        return daily.withColumn("choice_date", F.explode(dates)).where(F.col("choice_date") <= last_choice)

    past = combo_stats(for_dates(1, lookback_days), "choice_date").select(
        "choice_date",
        *COMBO,
        F.col("avg_daily_profit_usd").alias("past_daily_profit_usd"),
        F.coalesce(_worth_serving(min_volume, None), F.lit(False)).alias("chosen"),
    )
    outcome = {
        "next_profit_usd": F.sum("daily_total_profit_usd"),
        "next_volume_usd": F.sum("daily_volume_usd"),
        "next_count": F.sum("transaction_count"),
    }
    after = for_dates(1 - horizon_days, 0).groupBy("choice_date", *COMBO).agg(*[v.alias(n) for n, v in outcome.items()])
    # Grouped, not joined: a combination may lack a symbol.
    both = past.unionByName(after, allowMissingColumns=True).groupBy("choice_date", *COMBO)
    both = both.agg(*[F.max(c).alias(c) for c in ("past_daily_profit_usd", "chosen", *outcome)])
    return both.where("chosen is not null").fillna(0, list(outcome))


def target_routes(targets: DataFrame) -> DataFrame:
    """Distinct routes of the targets, with the number of target bands each."""
    return targets.groupBy(*ROUTE).agg(F.countDistinct("amount_range").alias("n_bands"))


def in_target_combos(facts: DataFrame, targets: DataFrame) -> DataFrame:
    """Facts whose route and input-USD band is a target (semi-join: no fan-out)."""
    t = small_side(targets.select(*COMBO).distinct())
    return with_combo(facts).join(t, COMBO, "left_semi")


def in_target_routes(facts: DataFrame, targets: DataFrame) -> DataFrame:
    """Facts on a target route, each counted once however many bands it has."""
    t = small_side(targets.select(*ROUTE).distinct())
    return facts.join(t, ROUTE, "left_semi")


def recent_hours(facts: DataFrame, as_of=settings.AS_OF, hours: int = 168) -> DataFrame:
    start = as_of - dt.timedelta(hours=hours)
    return facts.filter(F.col("fill_block_time") >= F.lit(start))


def combo_totals(facts: DataFrame, targets: DataFrame, as_of=settings.AS_OF, hours: int = 168) -> DataFrame:
    """Output volume and fill count per target combination over the last `hours`."""
    return (
        in_target_combos(recent_hours(facts, as_of, hours), targets)
        .groupBy(*COMBO)
        .agg(F.sum("output_amount_usd").alias("total_volume_usd"), F.count(F.lit(1)).alias("total_count"))
    )


# Reference SQL (DuckDB, landed tables as views under their names) for the
# route statistics, built on the fact table statement.  The tests compare the
# Spark jobs with it.

_DAILY_TEMPLATE = """
WITH facts AS ({facts}),
c AS (
  SELECT *, CAST(timezone('UTC', fill_block_time) AS DATE) AS fill_date,
    CASE WHEN input_amount_usd < 1000 THEN '0-1k' WHEN input_amount_usd < 10000 THEN '1k-10k'
         WHEN input_amount_usd < 100000 THEN '10k-100k' ELSE '100k+' END AS amount_range,
    input_amount_usd - output_amount_usd - gas_fee * 2700 AS profit
  FROM facts {where})
SELECT fill_date, origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range,
  sum(output_amount_usd) AS daily_volume_usd, sum(profit) AS daily_total_profit_usd,
  count(*) AS transaction_count, avg(relay_time) AS avg_relay_time_seconds,
  max(input_amount_usd) AS max_transaction_size_usd,
  CASE WHEN sum(input_amount_usd) = 0 THEN NULL ELSE sum(profit) / sum(input_amount_usd) END AS daily_roi
FROM c GROUP BY ALL
"""

_COMBO_TEMPLATE = """
WITH daily AS ({daily})
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range,
  avg(daily_volume_usd) AS avg_daily_volume_usd, avg(daily_total_profit_usd) AS avg_daily_profit_usd,
  avg(transaction_count) AS avg_daily_transaction_count, avg(avg_relay_time_seconds) AS avg_relay_time_seconds,
  max(max_transaction_size_usd) AS max_transaction_size_usd,
  CASE WHEN avg(daily_volume_usd) = 0 THEN NULL ELSE avg(daily_total_profit_usd) / avg(daily_volume_usd) END AS daily_roi,
  CASE WHEN avg(daily_volume_usd) = 0 THEN NULL ELSE avg(daily_total_profit_usd) / avg(daily_volume_usd) END * 365 AS annual_roi,
  count(*) AS active_days
FROM daily GROUP BY ALL
"""

_RECENT_DAYS = "WHERE CAST(timezone('UTC', fill_block_time) AS DATE) >= DATE '2024-10-24'"

DAILY_COMBO_STATS_SQL = _DAILY_TEMPLATE.format(facts=FACTS_SQL, where="")
COMBO_STATS_SQL = _COMBO_TEMPLATE.format(daily=DAILY_COMBO_STATS_SQL)
RECENT_COMBO_STATS_SQL = _COMBO_TEMPLATE.format(daily=_DAILY_TEMPLATE.format(facts=FACTS_SQL, where=_RECENT_DAYS))

ROUTE_PERFORMANCE_SQL = f"""
WITH s AS ({COMBO_STATS_SQL})
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range,
  CASE WHEN avg_daily_volume_usd > 0 THEN greatest(avg_daily_volume_usd, max_transaction_size_usd) ELSE 0 END
    AS estimated_allocation_needed,
  avg_daily_volume_usd / nullif(greatest(avg_daily_volume_usd, max_transaction_size_usd), 0) AS daily_capital_turnover,
  CASE WHEN avg_daily_volume_usd > 0 THEN greatest(avg_daily_volume_usd, max_transaction_size_usd) ELSE 0 END
    * (avg_daily_volume_usd / nullif(greatest(avg_daily_volume_usd, max_transaction_size_usd), 0)) * annual_roi
    AS estimated_annual_profit_usd,
  avg_daily_transaction_count * avg_relay_time_seconds / 86400 AS daily_capital_usage_ratio,
  avg_daily_volume_usd / nullif(avg_daily_transaction_count, 0) AS avg_daily_volume_per_trx,
  annual_roi, avg_daily_volume_usd, avg_daily_profit_usd, avg_daily_transaction_count, avg_relay_time_seconds
FROM s
WHERE annual_roi > 0 AND amount_range <> '100k+' AND avg_daily_volume_usd > 100000 AND avg_daily_transaction_count > 5
ORDER BY annual_roi DESC
"""

TARGETS_SQL = f"""
WITH s AS ({RECENT_COMBO_STATS_SQL})
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range
FROM s
WHERE annual_roi > 0 AND amount_range <> '100k+' AND avg_daily_volume_usd > 100000
ORDER BY annual_roi DESC
"""

TARGETS_ALL_TIME_SQL = f"""
WITH s AS ({COMBO_STATS_SQL})
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range, annual_roi, avg_daily_volume_usd
FROM s
WHERE annual_roi > 0 AND amount_range <> '100k+' AND avg_daily_volume_usd > 100000 AND avg_daily_transaction_count > 10
ORDER BY annual_roi DESC
"""

TARGET_SELECTION_BACKTEST_SQL = f"""
WITH daily AS ({DAILY_COMBO_STATS_SQL}),
dates AS (SELECT CAST(unnest(generate_series((SELECT min(fill_date) FROM daily), DATE '2024-10-25', INTERVAL 1 DAY)) AS DATE) AS choice_date),
past AS (
  SELECT choice_date, origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range,
    avg(daily_volume_usd) AS volume, avg(daily_total_profit_usd) AS past_daily_profit_usd
  FROM dates JOIN daily ON fill_date BETWEEN choice_date - 8 AND choice_date - 1 GROUP BY ALL)
SELECT choice_date, p.origin_chain_id, p.destination_chain_id, p.input_symbol, p.output_symbol, p.amount_range,
  past_daily_profit_usd,
  coalesce(past_daily_profit_usd / nullif(volume, 0) > 0 AND p.amount_range <> '100k+' AND volume > 100000, false) AS chosen,
  coalesce(sum(d.daily_total_profit_usd), 0) AS next_profit_usd, coalesce(sum(d.daily_volume_usd), 0) AS next_volume_usd,
  CAST(coalesce(sum(d.transaction_count), 0) AS BIGINT) AS next_count
FROM past p LEFT JOIN daily d
  ON d.fill_date BETWEEN choice_date AND choice_date + 6
  AND (d.origin_chain_id, d.destination_chain_id, d.input_symbol, d.output_symbol, d.amount_range)
    IS NOT DISTINCT FROM (p.origin_chain_id, p.destination_chain_id, p.input_symbol, p.output_symbol, p.amount_range)
GROUP BY ALL
"""

TARGET_ROUTES_SQL = f"""
WITH t AS ({TARGETS_SQL})
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, count(DISTINCT amount_range) AS n_bands
FROM t GROUP BY ALL
"""

COMBO_TOTALS_SQL = f"""
WITH facts AS ({FACTS_SQL}), t AS ({TARGETS_SQL}),
c AS (SELECT *, CASE WHEN input_amount_usd < 1000 THEN '0-1k' WHEN input_amount_usd < 10000 THEN '1k-10k'
                     WHEN input_amount_usd < 100000 THEN '10k-100k' ELSE '100k+' END AS amount_range
      FROM facts WHERE fill_block_time >= TIMESTAMPTZ '2024-10-25 00:00:00+00')
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range,
  sum(output_amount_usd) AS total_volume_usd, count(*) AS total_count
FROM c SEMI JOIN t USING (origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range)
GROUP BY ALL
"""
