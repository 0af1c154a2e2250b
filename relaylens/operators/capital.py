"""The capital study: how much capital each route needs and what it earns.

Fills of the backtest routes are bucketed into aligned two-hour windows; the
peak of two consecutive non-empty buckets sizes the largest fund, and twenty
levels from 100% down to 5% of it are replayed against the recorded fills.

A fund refills when a fill comes at least two hours after the last refill,
and a fill is paid only if the remaining balance covers it.  The refill times
depend only on fill times, so they are found first from each group's distinct
block times; every refill then starts an independent segment of at most two
hours, and segments are replayed in parallel, carrying the balances of all
twenty levels at once.  A route holding most fills therefore spreads over as
many tasks as it has refill periods.  Money is compared in whole micro-dollars
so that equal amounts compare equal.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaylens import settings
from relaylens.functions.columns import ROUTE
from relaylens.operators.canonical import small_side
from relaylens.operators.enrich import FACTS_SQL, profit

MICROS = 1_000_000

# The grouped work below runs in Python workers; its code travels with each
# task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def backtest_routes(spark: SparkSession, routes=settings.BACKTEST_ROUTES) -> DataFrame:
    """The configured routes as a small table: one symbol on both sides."""
    schema = "origin_chain_id long, destination_chain_id long, input_symbol string, output_symbol string"
    return spark.createDataFrame([(o, d, s, s) for o, d, s in routes], schema)


def route_slice(
    facts: DataFrame,
    routes: DataFrame,
    min_output_usd: float | None = settings.BACKTEST_MIN_USD,
    max_output_usd: float | None = settings.BACKTEST_MAX_USD,
    gas_token_usd: float = settings.GAS_TOKEN_USD,
) -> DataFrame:
    """Facts on the listed routes within an inclusive output-USD range, with profit.

    The route list is a caller-supplied parameter table of a few rows, so it
    is broadcast.
    """
    rows = facts.join(F.broadcast(routes.select(*ROUTE)), ROUTE)
    if min_output_usd is not None:
        rows = rows.filter(F.col("output_amount_usd") >= min_output_usd)
    if max_output_usd is not None:
        rows = rows.filter(F.col("output_amount_usd") <= max_output_usd)
    return rows.withColumn("profit", profit(gas_token_usd))


def window_volume(rows: DataFrame, keys: list[str] = ROUTE, seconds: int = settings.REFILL_SECONDS) -> DataFrame:
    """Output USD and fill count per group and aligned bucket that holds fills."""
    bucket = F.window("fill_block_time", f"{seconds} seconds")["start"]
    return rows.groupBy(*keys, bucket.alias("bucket_start")).agg(
        F.sum("output_amount_usd").alias("volume_usd"), F.count(F.lit(1)).alias("n")
    )


def peak_capital(volume: DataFrame, keys: list[str] = ROUTE) -> DataFrame:
    """Largest sum of a bucket and the previous non-empty one, per group.

    The first bucket pairs with the last, so a lone bucket counts twice.  A
    group has at most one row per bucket of its time span, so the window is
    bounded by time, not by the number of fills.
    """
    order = Window.partitionBy(*keys).orderBy("bucket_start")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pair = F.col("volume_usd") + F.coalesce(F.lag("volume_usd").over(order), F.last("volume_usd").over(whole))
    return (
        volume.withColumn("pair", pair)
        .groupBy(*keys)
        .agg(F.max("pair").alias("peak_usd"), F.count(F.lit(1)).alias("buckets"))
    )


def fund_levels(peak: DataFrame, keys: list[str] = ROUTE, levels: int = settings.FUND_LEVELS) -> DataFrame:
    """Funds at (levels - i) / levels of the peak for i = 0..levels-1, in micro-dollars."""
    micro = F.round(F.col("peak_usd") * (levels - F.col("level")) / levels * MICROS).cast("long")
    return (
        peak.select(*keys, "peak_usd", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level"))
        .withColumn("fund_micro", micro)
        .select(*keys, F.col("level").cast("int").alias("level"), (F.col("fund_micro") / MICROS).alias("fund"), "fund_micro")
    )


def _anchor_schema(keys_schema: T.StructType) -> T.StructType:
    return T.StructType(list(keys_schema.fields) + [T.StructField("anchor_us", T.LongType())])


def _group_starts(pdf: pd.DataFrame, keys: list[str]) -> tuple[list[int], list[tuple]]:
    """Row positions where a new group begins in a batch sorted by ``keys``,
    with each group's key, plus the batch length as the last position."""
    k = pdf[keys]
    changed = (k != k.shift()).any(axis=1).to_numpy()
    changed[0] = True
    starts = np.flatnonzero(changed)
    columns = [pdf[c].to_numpy()[starts].tolist() for c in keys]
    return list(starts) + [len(pdf)], list(zip(*columns))


def _walk_refills(batches: Iterator[pd.DataFrame], keys: list[str], refill_us: int) -> Iterator[pd.DataFrame]:
    """Refill times of consecutive groups from their sorted distinct fill times.

    The first time of a group is a refill; each next refill is the first time
    at least ``refill_us`` after the previous one, found by binary search, so
    the work per batch is one search per refill.  State carried across batches
    is the current group and its last refill.
    """
    cur, last = None, None
    for pdf in batches:
        if pdf.empty:
            continue
        times = pdf["t_us"].to_numpy(dtype=np.int64)
        starts, group_keys = _group_starts(pdf, keys)
        out_keys, out_t = [], []
        for a, b, k in zip(starts[:-1], starts[1:], group_keys):
            if k != cur:
                cur, last = k, None
            seg = times[a:b]
            i = 0 if last is None else int(np.searchsorted(seg, last + refill_us, side="left"))
            while i < len(seg):
                last = int(seg[i])
                out_keys.append(k)
                out_t.append(last)
                i = int(np.searchsorted(seg, last + refill_us, side="left"))
        if out_t:
            frame = pd.DataFrame(out_keys, columns=keys)
            frame["anchor_us"] = np.asarray(out_t, dtype=np.int64)
            yield frame


def refill_anchors(rows: DataFrame, keys: list[str], refill_seconds: int = settings.REFILL_SECONDS) -> DataFrame:
    """The refill times of each group: its first fill, then every first fill at
    least ``refill_seconds`` after the previous refill.

    The walk needs only distinct fill times.  Fill times are block times, so a
    group has at most one per block whatever the volume; the distinct is taken
    map-side before the shuffle, and the sequential part reads one long per
    block.  The result holds at most one row per group and refill period.
    """
    times = rows.select(*keys, F.unix_micros("fill_block_time").alias("t_us")).distinct()
    key_schema = T.StructType([times.schema[k] for k in keys])
    refill_us = refill_seconds * MICROS
    ordered = times.repartition(*keys).sortWithinPartitions(*keys, "t_us")
    return ordered.mapInPandas(lambda it: _walk_refills(it, keys, refill_us), schema=_anchor_schema(key_schema))


def with_refill_segment(rows: DataFrame, anchors: DataFrame, keys: list[str], refill_seconds: int) -> DataFrame:
    """Tag each fill with the refill that starts its segment, and the refill's columns.

    A segment runs from a refill at ``a`` to the next refill, and every fill of
    it lies in [a, a + refill): the next refill is the first fill past that.
    Refills are at least a period apart, so a fill's refill lies in its aligned
    period or the one before; the join is an equi-join on (group, period)
    with a range check, never a scan of a group.
    """
    refill_us = refill_seconds * MICROS
    period = F.floor(F.col("anchor_us") / refill_us).cast("long")
    spread = anchors.withColumn("_period", F.explode(F.array(period, period + 1)))
    tagged = rows.withColumn("t_us", F.unix_micros("fill_block_time")).withColumn(
        "_period", F.floor(F.col("t_us") / refill_us).cast("long")
    )
    return (
        tagged.join(small_side(spread), [*keys, "_period"])
        .filter((F.col("t_us") >= F.col("anchor_us")) & (F.col("t_us") < F.col("anchor_us") + refill_us))
        .drop("_period")
    )


def _segment_schema(keys_schema: T.StructType) -> T.StructType:
    return T.StructType(
        list(keys_schema.fields)
        + [
            T.StructField("anchor_us", T.LongType()),
            T.StructField("level", T.IntegerType()),
            T.StructField("fund_micro", T.LongType()),
            T.StructField("total_profit", T.DoubleType()),
            T.StructField("missed_orders", T.LongType()),
            T.StructField("missed_profit", T.DoubleType()),
            T.StructField("balance_micro", T.LongType()),
        ]
    )


def _pay_in_order(amounts: np.ndarray, segment: np.ndarray, balance: np.ndarray) -> np.ndarray:
    """Which fills each fund level pays, as a (levels, fills) mask; ``balance`` (levels, segments) is drawn down in place.

    A fill is paid when what earlier fills left covers it.  Balances only fall within a segment, so a fill above the
    balance is out for good.  Each round serves every segment and level at once: it pays all open fills up to the
    first that is not covered, then drops those that have become too large.
    """
    levels, segments = balance.shape
    left = balance.reshape(-1)
    paid = np.zeros((levels, len(amounts)), dtype=bool)
    fill = np.tile(np.arange(len(amounts)), levels)
    purse = np.repeat(np.arange(levels) * segments, len(amounts)) + np.tile(segment, levels)
    while True:
        affordable = amounts[fill] <= left[purse]
        fill, purse = fill[affordable], purse[affordable]
        if not len(fill):
            return paid
        first = np.flatnonzero(np.diff(purse, prepend=-1))
        size = np.diff(first, append=len(purse))
        spent = np.cumsum(amounts[fill])
        spent -= np.repeat(spent[first] - amounts[fill[first]], size)
        uncovered = np.where(spent > left[purse], np.arange(len(purse)), len(purse))
        stop = np.minimum(np.minimum.reduceat(uncovered, first), first + size)  # past the first fill, which is covered
        now = np.arange(len(purse)) < np.repeat(stop, size)
        paid[purse[now] // segments, fill[now]] = True
        left[purse[first]] -= spent[stop - 1]
        fill, purse = fill[~now], purse[~now]


def _replay_segments(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Replay sorted segments, all of a batch together; each starts every level at its full fund.

    Rows arrive sorted by (group, refill, time, deposit id).  The last segment of a batch may go on in the next,
    so its rows are held back and carried into that.
    """
    seg_keys = keys + ["anchor_us"]
    sums = ["total_profit", "missed_orders", "missed_profit"]
    held = None
    for pdf in batches:
        if pdf.empty:
            continue
        starts = np.asarray(_group_starts(pdf, seg_keys)[0][:-1])
        segment = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(pdf)))
        funds = np.stack(pdf["funds"].iloc[starts].to_list(), axis=1).astype(np.int64)
        levels, balance = len(funds), funds.copy()
        goes_on = held is not None and held[seg_keys].iloc[0].to_list() == pdf[seg_keys].iloc[0].to_list()
        if goes_on:
            balance[:, 0] = held["balance_micro"]
        paid = _pay_in_order(pdf["amount_micro"].to_numpy(dtype=np.int64), segment, balance)
        profits = pdf["profit"].to_numpy(dtype=np.float64)
        out = pdf[seg_keys].iloc[np.repeat(starts, levels)].reset_index(drop=True)
        columns = {
            "level": np.broadcast_to(np.arange(levels, dtype=np.int32)[:, None], funds.shape),
            "fund_micro": funds,
            "total_profit": np.add.reduceat(np.where(paid, profits, 0.0), starts, axis=1),
            "missed_orders": np.add.reduceat(~paid, starts, axis=1, dtype=np.int64),
            "missed_profit": np.add.reduceat(np.where(paid, 0.0, profits), starts, axis=1),
            "balance_micro": balance,
        }
        out = out.assign(**{name: values.T.ravel() for name, values in columns.items()})
        if goes_on:
            for name in sums:
                out.loc[: levels - 1, name] += held[name].to_numpy()
        elif held is not None:
            yield held
        yield out.iloc[:-levels]
        held = out.iloc[-levels:]
    if held is not None:
        yield held


def replay_segments(
    rows: DataFrame, funds: DataFrame, keys: list[str], refill_seconds: int = settings.REFILL_SECONDS
) -> DataFrame:
    """Replay each group's fills, split at refills, one result row per segment and level.

    ``rows`` needs fill_block_time, deposit_id, output_amount_usd and profit;
    ``funds`` has one row per group and level with fund_micro, as many levels in
    each group.  A refill resets every level to its fund, so segments are independent: they are
    replayed in parallel, a hot group spreading over many tasks.
    """
    fund_arrays = funds.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("level", "fund_micro"))), lambda s: s["fund_micro"]).alias("funds")
    )
    # Both sides hold one row per group (and refill), so the fund levels ride
    # along with the refills instead of joining the fills a second time.
    anchors = refill_anchors(rows, keys, refill_seconds).join(fund_arrays, keys)
    prepared = with_refill_segment(rows, anchors, keys, refill_seconds).select(
        *keys,
        "anchor_us",
        "t_us",
        "deposit_id",
        F.round(F.col("output_amount_usd") * MICROS).cast("long").alias("amount_micro"),
        "profit",
        "funds",
    )
    key_schema = T.StructType([prepared.schema[k] for k in keys])
    ordered = prepared.repartition(*keys, "anchor_us").sortWithinPartitions(*keys, "anchor_us", "t_us", "deposit_id")
    return ordered.mapInPandas(lambda it: _replay_segments(it, keys), schema=_segment_schema(key_schema))


def combine_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Per group and level: segment results summed; the balance and refill
    time of the last segment are the group's current state."""
    return segments.groupBy(*keys, "level").agg(
        F.first("fund_micro").alias("fund_micro"),
        F.sum("total_profit").alias("total_profit"),
        F.sum("missed_orders").alias("missed_orders"),
        F.sum("missed_profit").alias("missed_profit"),
        F.max_by("balance_micro", "anchor_us").alias("balance_micro"),
        F.max("anchor_us").alias("last_refill_us"),
    )


def replay(rows: DataFrame, funds: DataFrame, keys: list[str], refill_seconds: int = settings.REFILL_SECONDS) -> DataFrame:
    """Replay each group's fills, in (time, deposit id) order, against its fund levels."""
    return combine_segments(replay_segments(rows, funds, keys, refill_seconds), keys)


def _curve_columns(result: DataFrame) -> DataFrame:
    fund = F.col("fund_micro") / MICROS
    return (
        result.withColumn("fund", fund)
        .withColumn(
            "profit_to_allocation_ratio",
            F.when(F.col("fund") > 0, F.col("total_profit") / F.col("fund")).otherwise(F.lit(0.0)),
        )
        .withColumn("_whole", F.col("total_profit") + F.col("missed_profit"))
        .withColumn(
            "profit_loss_percentage",
            F.when(F.col("_whole") > 0, F.col("missed_profit") * 100.0 / F.col("_whole")).otherwise(F.lit(0.0)),
        )
        .drop("_whole")
    )


def run_backtest(rows: DataFrame, keys: list[str], refill_seconds: int = settings.REFILL_SECONDS) -> DataFrame:
    """Buckets, peak, fund levels and the replay for each group of ``rows``."""
    peak = peak_capital(window_volume(rows, keys, refill_seconds), keys)
    funds = fund_levels(peak, keys)
    return _curve_columns(replay(rows, funds, keys, refill_seconds))


def capital_backtest(
    facts: DataFrame,
    routes: DataFrame,
    min_output_usd: float = settings.BACKTEST_MIN_USD,
    max_output_usd: float = settings.BACKTEST_MAX_USD,
) -> DataFrame:
    """The fund-level curve of each backtest route."""
    rows = route_slice(facts, routes, min_output_usd, max_output_usd)
    return run_backtest(rows, ROUTE).select(
        *ROUTE,
        "level",
        F.lit(float(min_output_usd)).alias("min_amount"),
        F.lit(float(max_output_usd)).alias("max_amount"),
        "fund",
        "total_profit",
        "missed_orders",
        "missed_profit",
        "profit_to_allocation_ratio",
        "profit_loss_percentage",
    )


def relayer_backtest(facts: DataFrame, routes: DataFrame) -> DataFrame:
    """The same curve per relayer and route over the relayer's own fills, any size."""
    keys = ["relayer"] + ROUTE
    rows = route_slice(facts, routes, None, None)
    return run_backtest(rows, keys).select(
        *keys, "level", "fund", "total_profit", "missed_orders", "missed_profit", "profit_to_allocation_ratio"
    )


def best_fund(curve: DataFrame, keys: list[str] = ROUTE) -> DataFrame:
    """The level with the best profit per dollar; the lowest level wins ties."""
    best = F.max_by(
        F.struct("level", "fund", "total_profit", "missed_orders", "profit_to_allocation_ratio"),
        F.struct(F.col("profit_to_allocation_ratio"), -F.col("level")),
    )
    return curve.groupBy(*keys).agg(best.alias("b")).select(*keys, "b.*")


def full_fund_return(curve: DataFrame, keys: list[str] = ["relayer"] + ROUTE) -> DataFrame:
    """Fund and return at the full-peak level next to the best level."""
    full = curve.filter(F.col("level") == 0).select(
        *keys, F.col("fund").alias("full_fund"), F.col("profit_to_allocation_ratio").alias("full_ratio")
    )
    best = best_fund(curve, keys).select(
        *keys,
        F.col("level").alias("best_level"),
        F.col("fund").alias("best_fund"),
        F.col("profit_to_allocation_ratio").alias("best_ratio"),
    )
    return full.join(best, keys)


def stream_state_columns(result: DataFrame) -> DataFrame:
    """Replay output as balances and refill times for the live capital view."""
    return result.select(
        *[c for c in result.columns if c not in ("fund_micro", "balance_micro", "last_refill_us", "level")],
        (F.col("fund_micro") / MICROS).alias("fund"),
        (F.col("balance_micro") / MICROS).alias("balance"),
        F.timestamp_micros("last_refill_us").alias("last_refill"),
    )


# Reference SQL (DuckDB, landed tables as views under their names) for the
# slice, bucket, peak and level steps of the study; the tests compare the
# Spark jobs with it.

_ROUTE_VALUES = ", ".join(f"({o}, {d}, '{s}')" for o, d, s in settings.BACKTEST_ROUTES)

BACKTEST_SLICE_SQL = f"""
WITH facts AS ({FACTS_SQL})
SELECT f.*, f.input_amount_usd - f.output_amount_usd - f.gas_fee * 2700 AS profit FROM facts f
JOIN (VALUES {_ROUTE_VALUES}) AS r(o, d, s)
  ON f.origin_chain_id = r.o AND f.destination_chain_id = r.d AND f.input_symbol = r.s AND f.output_symbol = r.s
WHERE f.output_amount_usd BETWEEN 10000 AND 100000
"""

WINDOW_VOLUME_SQL = f"""
WITH slice AS ({BACKTEST_SLICE_SQL})
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol,
  to_timestamp(CAST(floor(epoch(fill_block_time) / 7200) AS BIGINT) * 7200) AS bucket_start,
  sum(output_amount_usd) AS volume_usd, count(*) AS n
FROM slice GROUP BY ALL
"""

PEAK_CAPITAL_SQL = f"""
WITH v AS ({WINDOW_VOLUME_SQL}),
paired AS (
  SELECT *, volume_usd + coalesce(
      lag(volume_usd) OVER (PARTITION BY origin_chain_id, destination_chain_id, input_symbol, output_symbol
                            ORDER BY bucket_start),
      last_value(volume_usd) OVER (PARTITION BY origin_chain_id, destination_chain_id, input_symbol, output_symbol
                                   ORDER BY bucket_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS pair
  FROM v)
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, max(pair) AS peak_usd, count(*) AS buckets
FROM paired GROUP BY ALL
"""

FUND_LEVELS_SQL = f"""
WITH p AS ({PEAK_CAPITAL_SQL}),
levels AS (SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, peak_usd,
             unnest(range(20)) AS level FROM p)
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, CAST(level AS INTEGER) AS level,
  CAST(round(peak_usd * (20 - level) / 20 * 1000000) AS BIGINT) / 1000000 AS fund
FROM levels
"""

_ROUTE_COLS = "origin_chain_id, destination_chain_id, input_symbol, output_symbol"


def _backtest_sql(keys: str, slice_sql: str, fund_lists_sql: str | None = None) -> str:
    """The fund replay as a recursive statement: each group's fills in
    (time, deposit id) order, one step per fill, carrying the twenty balances
    and tallies as lists.  Written row by row, with no segments, it checks the
    segmented replay independently."""
    cols = keys.split(", ")
    if fund_lists_sql is None:
        # Twenty levels from the wrap-around two-bucket peak of each group.
        fund_lists_sql = f"""
SELECT {keys}, list_transform(range(20), lambda i: CAST(round(peak * (20 - i) / 20 * 1000000) AS BIGINT)) AS fl
FROM (SELECT {keys}, max(pair) AS peak FROM paired GROUP BY ALL)"""
    on = " AND ".join(f"o.{k} = r.{k}" for k in cols)
    fund_on = " AND ".join(f"f.{k} = o.{k}" for k in cols)
    return f"""
WITH RECURSIVE slice AS ({slice_sql}),
buckets AS (SELECT {keys}, to_timestamp(CAST(floor(epoch(fill_block_time) / 7200) AS BIGINT) * 7200) AS b,
              sum(output_amount_usd) AS v FROM slice GROUP BY ALL),
paired AS (SELECT {keys}, v + coalesce(lag(v) OVER (PARTITION BY {keys} ORDER BY b),
             last_value(v) OVER (PARTITION BY {keys} ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
             AS pair FROM buckets),
fund_lists AS ({fund_lists_sql}),
o AS (SELECT {keys}, row_number() OVER (PARTITION BY {keys} ORDER BY fill_block_time, deposit_id) AS i,
        epoch_us(fill_block_time) AS t, CAST(round(output_amount_usd * 1000000) AS BIGINT) AS amt, profit FROM slice),
r AS (
  SELECT {", ".join(f"o.{k}" for k in cols)}, o.i, o.t AS anchor, f.fl,
    list_transform(f.fl, lambda b: CASE WHEN b >= o.amt THEN b - o.amt ELSE b END) AS bal,
    list_transform(f.fl, lambda b: CASE WHEN b >= o.amt THEN o.profit ELSE 0.0 END) AS kept,
    list_transform(f.fl, lambda b: CASE WHEN b >= o.amt THEN 0 ELSE 1 END) AS mn,
    list_transform(f.fl, lambda b: CASE WHEN b >= o.amt THEN 0.0 ELSE o.profit END) AS mp
  FROM o JOIN fund_lists f ON {fund_on} WHERE o.i = 1
  UNION ALL
  SELECT {", ".join(f"r.{k}" for k in cols)}, o.i, x.anchor, r.fl,
    list_transform(x.base, lambda b: CASE WHEN b >= o.amt THEN b - o.amt ELSE b END),
    list_transform(range(20), lambda j: r.kept[j + 1] + CASE WHEN x.base[j + 1] >= o.amt THEN o.profit ELSE 0.0 END),
    list_transform(range(20), lambda j: r.mn[j + 1] + CASE WHEN x.base[j + 1] >= o.amt THEN 0 ELSE 1 END),
    list_transform(range(20), lambda j: r.mp[j + 1] + CASE WHEN x.base[j + 1] >= o.amt THEN 0.0 ELSE o.profit END)
  FROM r JOIN o ON {on} AND o.i = r.i + 1,
  LATERAL (SELECT CASE WHEN o.t >= r.anchor + 7200000000 THEN o.t ELSE r.anchor END AS anchor,
                  CASE WHEN o.t >= r.anchor + 7200000000 THEN r.fl ELSE r.bal END AS base) x),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY i DESC) AS rk FROM r) WHERE rk = 1),
levels AS (SELECT {keys}, fl, kept, mn, mp, bal, anchor, unnest(range(len(fl))) AS level FROM last)
SELECT {keys}, CAST(level AS INTEGER) AS level, fl[level + 1] / 1000000 AS fund, kept[level + 1] AS total_profit,
  CAST(mn[level + 1] AS BIGINT) AS missed_orders, mp[level + 1] AS missed_profit,
  CASE WHEN fl[level + 1] > 0 THEN kept[level + 1] / (fl[level + 1] / 1000000) ELSE 0 END AS profit_to_allocation_ratio,
  CASE WHEN kept[level + 1] + mp[level + 1] > 0 THEN mp[level + 1] * 100.0 / (kept[level + 1] + mp[level + 1]) ELSE 0 END
    AS profit_loss_percentage,
  bal[level + 1] / 1000000 AS balance, make_timestamptz(anchor) AS last_refill
FROM levels
"""


_BACKTEST_CURVE_SQL = _backtest_sql(_ROUTE_COLS, BACKTEST_SLICE_SQL)

CAPITAL_BACKTEST_SQL = f"""
SELECT {_ROUTE_COLS}, level, CAST(10000 AS DOUBLE) AS min_amount, CAST(100000 AS DOUBLE) AS max_amount, fund, total_profit, missed_orders,
  missed_profit, profit_to_allocation_ratio, profit_loss_percentage
FROM ({_BACKTEST_CURVE_SQL})
"""

RELAYER_SLICE_SQL = f"""
WITH facts AS ({FACTS_SQL})
SELECT f.*, f.input_amount_usd - f.output_amount_usd - f.gas_fee * 2700 AS profit FROM facts f
JOIN (VALUES {_ROUTE_VALUES}) AS r(o, d, s)
  ON f.origin_chain_id = r.o AND f.destination_chain_id = r.d AND f.input_symbol = r.s AND f.output_symbol = r.s
"""

RELAYER_BACKTEST_SQL = f"""
SELECT relayer, {_ROUTE_COLS}, level, fund, total_profit, missed_orders, missed_profit, profit_to_allocation_ratio
FROM ({_backtest_sql("relayer, " + _ROUTE_COLS, RELAYER_SLICE_SQL)})
"""

BEST_FUND_SQL = f"""
SELECT {_ROUTE_COLS}, level, fund, total_profit, missed_orders, profit_to_allocation_ratio FROM (
  SELECT *, row_number() OVER (PARTITION BY {_ROUTE_COLS} ORDER BY profit_to_allocation_ratio DESC, level) AS rk
  FROM ({CAPITAL_BACKTEST_SQL}))
WHERE rk = 1
"""

FULL_FUND_RETURN_SQL = f"""
WITH c AS ({RELAYER_BACKTEST_SQL}),
best AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY relayer, {_ROUTE_COLS} ORDER BY profit_to_allocation_ratio DESC, level) AS rk
  FROM c) WHERE rk = 1)
SELECT c.relayer, c.origin_chain_id, c.destination_chain_id, c.input_symbol, c.output_symbol,
  c.fund AS full_fund, c.profit_to_allocation_ratio AS full_ratio, b.level AS best_level, b.fund AS best_fund,
  b.profit_to_allocation_ratio AS best_ratio
FROM c JOIN best b USING (relayer, origin_chain_id, destination_chain_id, input_symbol, output_symbol)
WHERE c.level = 0
"""

ALLOCATION_OPTIONS_SQL = f"""
WITH o AS (SELECT {_ROUTE_COLS}, total_profit, CAST(ceil(fund / 5000) AS INTEGER) AS steps
           FROM ({CAPITAL_BACKTEST_SQL}) WHERE total_profit > 0),
k AS (SELECT {_ROUTE_COLS}, total_profit, unnest(range(steps, 201)) AS k_steps FROM o WHERE steps <= 200)
SELECT {_ROUTE_COLS}, CAST(k_steps AS INTEGER) AS steps, max(total_profit) AS best_profit FROM k GROUP BY ALL
"""

# The live capital view equals a batch replay of the whole slice at one fund
# of 100,000 USD per route.
STREAM_CAPITAL_SQL = f"""
SELECT {_ROUTE_COLS}, fund, total_profit, missed_orders, missed_profit, balance, last_refill
FROM ({_backtest_sql(_ROUTE_COLS, BACKTEST_SLICE_SQL,
                     f"SELECT DISTINCT {_ROUTE_COLS}, [CAST(100000000000 AS BIGINT)] AS fl FROM slice")})
"""
