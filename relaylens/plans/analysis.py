"""Jobs over the fact table: each reads a table folder and returns a report.

Every function here takes ``(spark, root)``, where ``root`` is the folder
holding the landed tables as ``<name>.parquet``, and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relaylens.operators import allocation, bidding, capital, curves, enrich, inventory, latency, quotes, relayers, routes
from relaylens.sources.tables import RelayTables


def enrich_relays(spark: SparkSession, root: str) -> DataFrame:
    """The fact table every analysis reads, built from the landed tables."""
    return RelayTables(spark, root).build_facts()


def enrich_relays_asof(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    facts = enrich.enrich_relays_asof(
        t.relay_fills, t.relay_deposits, t.chain_txs, t.chain_blocks, t.token_prices, t.token_registry
    )
    return facts.select(
        "origin_chain_id",
        "destination_chain_id",
        "deposit_id",
        "input_symbol",
        "output_symbol",
        "input_amount_usd",
        "output_amount_usd",
        "price_date_in",
        "price_date_out",
    )


def relay_profit(spark: SparkSession, root: str) -> DataFrame:
    return enrich.relay_profit(RelayTables(spark, root).facts())


def raw_earnings(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    return enrich.raw_earnings(t.relay_fills, t.relay_deposits, t.chain_txs, t.chain_blocks, t.token_prices)


def price_fanout_check(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    return enrich.price_fanout_check(t.facts(), t.token_prices)


def daily_combo_stats(spark: SparkSession, root: str) -> DataFrame:
    return routes.daily_combo_stats(RelayTables(spark, root).facts())


def combo_stats(spark: SparkSession, root: str) -> DataFrame:
    return routes.combo_stats(routes.daily_combo_stats(RelayTables(spark, root).facts()))


def route_performance(spark: SparkSession, root: str) -> DataFrame:
    return routes.route_performance(RelayTables(spark, root).facts())


def route_performance_unscreened(spark: SparkSession, root: str) -> DataFrame:
    """The ranking with zero volume and count floors, for small samples."""
    return routes.route_performance(RelayTables(spark, root).facts(), min_volume=0.0, min_count=0.0)


def select_targets_report(spark: SparkSession, root: str) -> DataFrame:
    return routes.select_targets(RelayTables(spark, root).facts())


def select_targets_all_time(spark: SparkSession, root: str) -> DataFrame:
    return routes.select_targets_all_time(RelayTables(spark, root).facts())


def target_selection_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Whether the rule that picks targets would have picked well."""
    return routes.target_selection_backtest(RelayTables(spark, root).facts())


def target_routes(spark: SparkSession, root: str) -> DataFrame:
    return routes.target_routes(RelayTables(spark, root).targets())


def combo_totals(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    return routes.combo_totals(t.facts(), t.targets())


# ---------------------------------------------------------------- quotes and relayers


def _targets(t: RelayTables) -> DataFrame:
    return t.targets()


def quote_requests(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    req = quotes.quote_requests(t.facts(), t.relay_fills, _targets(t))
    return req.select("input_token", "output_token", "origin_chain_id", "destination_chain_id", "amount", "timestamp", "deposit_id")


def quote_request_keys(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    return quotes.quote_request_keys(quotes.quote_requests(t.facts(), t.relay_fills, _targets(t)))


def ingest_relay_quotes(spark: SparkSession, root: str) -> DataFrame:
    return quotes.ingest_relay_quotes(RelayTables(spark, root).relay_quotes)


def quote_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    req = quotes.quote_requests(t.facts(), t.relay_fills, _targets(t))
    return quotes.quote_coverage(req, quotes.ingest_relay_quotes(t.relay_quotes))


def quote_probe_sizes(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    return quotes.quote_probe_sizes(t.facts(), t.relay_fills)


def hourly_probe_requests(spark: SparkSession, root: str) -> DataFrame:
    return quotes.hourly_probe_requests(quote_probe_sizes(spark, root))


def paid_vs_quoted_fees(spark: SparkSession, root: str) -> DataFrame:
    """Where relayers underbid or overcharge."""
    t = RelayTables(spark, root)
    return quotes.paid_vs_quoted_fees(t.facts(), t.relay_fills, t.hourly_quotes)


def _leaders(t: RelayTables) -> DataFrame:
    return t.leaders()


def relayer_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The stored leaderboard in report order: combination, then net profit descending."""
    from pyspark.sql import functions as F

    from relaylens.functions.columns import COMBO

    return _leaders(RelayTables(spark, root)).orderBy(*COMBO, F.col("total_net_profit_usd").desc(), "relayer")


def relayer_leaderboard_all_time(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    return relayers.relayer_leaderboard_all_time(t.facts(), _targets(t))


# ---------------------------------------------------------------- latency


def _leader_rows(t: RelayTables) -> DataFrame:
    return latency.leader_fills(t.facts(), _leaders(t))


def daily_latency(spark: SparkSession, root: str) -> DataFrame:
    return latency.daily_latency(_leader_rows(RelayTables(spark, root)))


def latency_inliers(spark: SparkSession, root: str) -> DataFrame:
    return latency.latency_inliers(_leader_rows(RelayTables(spark, root)))


def daily_latency_inliers(spark: SparkSession, root: str) -> DataFrame:
    return latency.daily_latency_inliers(_leader_rows(RelayTables(spark, root)))


def speed_curve(spark: SparkSession, root: str) -> DataFrame:
    """How much a new relayer could win at each speed."""
    return latency.speed_curve(RelayTables(spark, root).facts())


def approx_latency_fences(spark: SparkSession, root: str) -> DataFrame:
    return latency.approx_latency_fences(_leader_rows(RelayTables(spark, root)))


# ---------------------------------------------------------------- bidding


def _ratio_rows(t: RelayTables) -> DataFrame:
    return bidding.ratio_rows(t.facts(), _targets(t))


def fee_intensity(spark: SparkSession, root: str) -> DataFrame:
    return bidding.fee_intensity(_ratio_rows(RelayTables(spark, root)))


def bid_curve(spark: SparkSession, root: str) -> DataFrame:
    return bidding.bid_curve(_ratio_rows(RelayTables(spark, root)))


def approx_bid_curve(spark: SparkSession, root: str) -> DataFrame:
    return bidding.bid_curve(_ratio_rows(RelayTables(spark, root)), approximate=True)


def optimal_bid(spark: SparkSession, root: str) -> DataFrame:
    return bidding.optimal_bid(bidding.bid_curve(_ratio_rows(RelayTables(spark, root))))


def bid_summary(spark: SparkSession, root: str) -> DataFrame:
    return bidding.bid_summary(_ratio_rows(RelayTables(spark, root)))


def bid_report(spark: SparkSession, root: str) -> DataFrame:
    rows = _ratio_rows(RelayTables(spark, root))
    return bidding.bid_report(bidding.optimal_bid(bidding.bid_curve(rows)), bidding.bid_summary(rows))


def priority_drilldown(spark: SparkSession, root: str) -> DataFrame:
    return bidding.priority_drilldown(RelayTables(spark, root).facts())


def marginal_profit_curve(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    return curves.marginal_profit_curve(t.facts(), _targets(t))


# ---------------------------------------------------------------- capital


def _slice(t: RelayTables) -> DataFrame:
    return capital.route_slice(t.facts(), capital.backtest_routes(t.spark))


def window_volume(spark: SparkSession, root: str) -> DataFrame:
    return capital.window_volume(_slice(RelayTables(spark, root)))


def peak_capital(spark: SparkSession, root: str) -> DataFrame:
    return capital.peak_capital(capital.window_volume(_slice(RelayTables(spark, root))))


def fund_levels(spark: SparkSession, root: str) -> DataFrame:
    peak = capital.peak_capital(capital.window_volume(_slice(RelayTables(spark, root))))
    return capital.fund_levels(peak).drop("fund_micro")


def _curve(t: RelayTables) -> DataFrame:
    return capital.capital_backtest(t.facts(), capital.backtest_routes(t.spark))


def _relayer_curve(t: RelayTables) -> DataFrame:
    return capital.relayer_backtest(t.facts(), capital.backtest_routes(t.spark))


def capital_backtest(spark: SparkSession, root: str) -> DataFrame:
    return _curve(RelayTables(spark, root))


def relayer_backtest(spark: SparkSession, root: str) -> DataFrame:
    return _relayer_curve(RelayTables(spark, root))


def best_fund(spark: SparkSession, root: str) -> DataFrame:
    return capital.best_fund(_curve(RelayTables(spark, root)))


def full_fund_return(spark: SparkSession, root: str) -> DataFrame:
    return capital.full_fund_return(_relayer_curve(RelayTables(spark, root)))


def allocation_options(spark: SparkSession, root: str) -> DataFrame:
    return allocation.allocation_options(_curve(RelayTables(spark, root)))


def allocate_capital(spark: SparkSession, root: str) -> DataFrame:
    return allocation.allocate_capital(_curve(RelayTables(spark, root)))


def allocate_capital_by_relayer(spark: SparkSession, root: str) -> DataFrame:
    return allocation.allocate_capital(_relayer_curve(RelayTables(spark, root)), portfolio=["relayer"])


# ---------------------------------------------------------------- supply and demand


def relayer_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    return inventory.relayer_inventory(t.facts(), t.relay_fills)


def unserved_demand(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    return inventory.unserved_demand(t.relay_deposits, t.relay_fills, t.token_prices, t.token_registry)
