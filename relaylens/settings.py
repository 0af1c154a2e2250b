"""Defaults shared by the relay analyses.

Every value here is a default: the operators take each one as a parameter so
that a caller can rerun a study at another date, gas price or threshold.
"""

from __future__ import annotations

import datetime as dt

# The analysis date: "now" for every look-back window.
AS_OF = dt.datetime(2024, 11, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# The bridge's contract, the same on every chain, and the first topics of its events.
BRIDGE_CONTRACT = "0x" + "b1" * 20
FILL_KIND = "0x" + "f1" * 32
DEPOSIT_KIND = "0x" + "d0" * 32

# USD price of the gas token, applied to gas and priority fees on every chain.
GAS_TOKEN_USD = 2700.0

# Decimal places of the symbols whose raw amounts are scaled to whole tokens.
# Any other symbol is left in raw units.
TOKEN_DECIMALS = {
    "WETH": 18,
    "ETH": 18,
    "DAI": 18,
    "WBTC": 8,
    "USDC": 6,
    "USDT": 6,
}

# Input-USD size bands of a route combination, upper edges exclusive.
SIZE_BANDS = ("0-1k", "1k-10k", "10k-100k", "100k+")

# Output-USD bands of the fee-intensity study, upper edges exclusive.
OUTPUT_BANDS = ("0-1000", "1000-10000", "10000-100000", "100000-1000000", "1000000+")

# The routes of the capital study: origin chain, destination chain and the
# symbol carried on both sides.
BACKTEST_ROUTES = (
    (1, 8453, "USDC"),
    (1, 42161, "USDC"),
    (1, 42161, "USDT"),
    (1, 42161, "WETH"),
    (8453, 1, "USDC"),
    (8453, 1, "WETH"),
    (42161, 1, "DAI"),
    (42161, 1, "USDC"),
    (42161, 1, "WBTC"),
    (42161, 1, "WETH"),
)

# Output-USD slice of the capital study, both ends inclusive.
BACKTEST_MIN_USD = 10000.0
BACKTEST_MAX_USD = 100000.0

# Refill period of a backtested fund, and the number of fund levels.
REFILL_SECONDS = 2 * 3600
FUND_LEVELS = 20

# Capital budget and its step for the allocation study.
BUDGET_USD = 1_000_000.0
BUDGET_STEP_USD = 5000.0

# Screens of the target selection.
MIN_DAILY_VOLUME_USD = 100000.0
RANKING_MIN_DAILY_COUNT = 5.0
ALL_TIME_MIN_DAILY_COUNT = 10.0

# Leaderboard profit floors.
LEADERBOARD_MIN_PROFIT_USD = 30.0
ALL_TIME_LEADERBOARD_MIN_PROFIT_USD = 300.0

# Default lane of the priority-fee drill-down.
DRILLDOWN_LANE = dict(
    origin_chain_id=8453,
    destination_chain_id=1,
    input_symbol="WETH",
    min_output_usd=20000.0,
    max_output_usd=100000.0,
)
