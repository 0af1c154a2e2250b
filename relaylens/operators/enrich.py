"""The fact table: one USD-valued row per relay.

A relay is keyed by (origin chain, destination chain, deposit id).  Its
winning fill (lowest block, hash, log index) is matched to its deposit, the
fill transaction's gas, the fill and deposit blocks, and a USD price for both
tokens.  Every match is inner, so a relay missing any input has no fact yet
(``pending_relays`` says which input is missing).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaylens import settings
from relaylens.functions.columns import RELAY_KEY, seconds_between, token_units
from relaylens.operators.canonical import (
    allowed_tokens,
    canonical_fills,
    first_by,
    gas_by_transaction,
    lower_ids,
    small_side,
)

FACT_COLUMNS = [
    "deposit_id",
    "destination_chain_id",
    "origin_chain_id",
    "input_token",
    "output_token",
    "relayer",
    "depositor",
    "recipient",
    "input_amount",
    "output_amount",
    "input_amount_usd",
    "output_amount_usd",
    "input_symbol",
    "output_symbol",
    "gas_fee",
    "priority_fee",
    "base_fee_per_gas",
    "gas_used",
    "priority_fee_per_gas",
    "relay_time",
    "deposit_block_time",
    "fill_block_time",
    "transaction_hash",
    "exclusive_relayer",
]


def as_of_date(as_of: dt.datetime | dt.date) -> dt.date:
    return as_of.date() if isinstance(as_of, dt.datetime) else as_of


def winning_fills(fills: DataFrame) -> DataFrame:
    """One fill per relay key: lowest (block, hash, log index) after lower-casing.

    Fills are hash-partitioned by (deposit id, origin chain), a subset of the
    relay key: that clusters each relay for the choice and is already the
    partitioning and order the deposit join needs, so the largest table is
    shuffled and sorted once for both.  Deposit ids are unique per origin chain, so no key is hot.
    """
    f = (
        canonical_fills(fills)
        .withColumn("destination_chain_id", F.col("chain_id"))
        .repartition("deposit_id", "origin_chain_id")
    )
    return first_by(
        f,
        ["deposit_id", "origin_chain_id", "destination_chain_id"],
        ["block_number", "transaction_hash", "log_index", F.col("landed_at").asc_nulls_last()],
    )


def deposit_per_relay(deposits: DataFrame) -> DataFrame:
    """One deposit per (origin chain, deposit id), the earliest logged."""
    d = lower_ids(deposits, ["transaction_hash", "recipient"])
    return first_by(
        d,
        ["deposit_id", "chain_id"],
        ["block_number", "transaction_hash", "log_index", F.col("landed_at").asc_nulls_last()],
    )


def latest_prices(prices: DataFrame, as_of=settings.AS_OF) -> DataFrame:
    """Per lower-cased token: the newest price on or before as_of.

    Same-day rows resolve to the lowest symbol (NULL last), then lowest price.
    """
    p = prices.select(
        F.lower("token_address").alias("token_address"), "symbol", "price_date", "price_usd"
    ).filter(F.col("price_date") <= F.lit(as_of_date(as_of)))
    return first_by(
        p,
        ["token_address"],
        [F.col("price_date").desc(), F.col("symbol").asc_nulls_last(), F.col("price_usd").asc_nulls_last()],
    )


def daily_price_calendar(prices: DataFrame, horizon=settings.AS_OF) -> DataFrame:
    """Per lower-cased token and calendar day: the price in force that day.

    A price holds from its date until the token's next price date; the last
    one holds through ``horizon``.  The result has one row per (token, day),
    so valuing a fill at its date is an equi-join instead of a range join.
    """
    from pyspark.sql import Window

    p = prices.select(F.lower("token_address").alias("token_address"), "symbol", "price_date", "price_usd")
    one_per_day = first_by(
        p,
        ["token_address", "price_date"],
        [F.col("symbol").asc_nulls_last(), F.col("price_usd").asc_nulls_last()],
    )
    w = Window.partitionBy("token_address").orderBy("price_date")
    end = F.coalesce(F.date_sub(F.lead("price_date").over(w), 1), F.lit(as_of_date(horizon)))
    return (
        one_per_day.withColumn("valid_to", end)
        .filter(F.col("valid_to") >= F.col("price_date"))
        .withColumn("day", F.explode(F.sequence("price_date", "valid_to")))
        .drop("valid_to")
    )


def _priced(side: str, prices: DataFrame) -> DataFrame:
    """A price lookup renamed for the input or the output token."""
    return prices.select(
        F.col("token_address").alias(f"{side}_token"),
        F.col("symbol").alias(f"{side}_symbol"),
        F.col("price_usd").cast("double").alias(f"{side}_price"),
    )


def matched_relays(
    fills: DataFrame,
    deposits: DataFrame,
    txs: DataFrame,
    blocks: DataFrame,
    registry: DataFrame,
    one_per_tx: bool = False,
) -> DataFrame:
    """Winning fills of allowed tokens joined to deposit, gas and both blocks.

    ``one_per_tx`` says that ``txs`` is what ``gas_by_transaction`` returns, and need not be reduced to it again.
    """
    allowed = small_side(allowed_tokens(registry))
    f = (
        winning_fills(fills)
        .join(allowed.withColumnRenamed("token_address", "input_token"), "input_token", "left_semi")
        .join(allowed.withColumnRenamed("token_address", "output_token"), "output_token", "left_semi")
    )
    d = deposit_per_relay(deposits).select(
        F.col("chain_id").alias("origin_chain_id"),
        "deposit_id",
        F.col("block_number").alias("deposit_block_number"),
        F.col("recipient").alias("deposit_recipient"),
    )
    gas = (txs if one_per_tx else gas_by_transaction(txs)).select(
        "chain_id",
        "transaction_hash",
        F.col("gas_used").alias("tx_gas_used"),
        "gas_price",
        "total_gas_fee",
    )
    b = blocks.select("chain_id", "block_number", "block_timestamp", "base_fee_per_gas").dropDuplicates(
        ["block_number", "chain_id"]
    )
    fill_block = b.select(
        "chain_id", "block_number", F.col("block_timestamp").alias("fill_block_time"), "base_fee_per_gas"
    )
    deposit_block = b.select(
        F.col("chain_id").alias("origin_chain_id"),
        F.col("block_number").alias("deposit_block_number"),
        F.col("block_timestamp").alias("deposit_block_time"),
    )
    return (
        f.join(d, ["deposit_id", "origin_chain_id"])
        .join(gas, ["transaction_hash", "chain_id"])
        .join(fill_block, ["block_number", "chain_id"])
        .join(deposit_block, ["deposit_block_number", "origin_chain_id"])
    )


def _fact_columns(x: DataFrame) -> DataFrame:
    base_fee = F.col("base_fee_per_gas")
    tip = F.when(base_fee.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(0.0), (F.col("gas_price") - base_fee).cast("double"))
    )
    in_units = token_units("input_amount", "input_symbol")
    out_units = token_units("output_amount", "output_symbol")
    return x.select(
        "deposit_id",
        "destination_chain_id",
        "origin_chain_id",
        "input_token",
        "output_token",
        "relayer",
        "depositor",
        F.col("deposit_recipient").alias("recipient"),
        in_units.alias("input_amount"),
        out_units.alias("output_amount"),
        (in_units * F.col("input_price")).alias("input_amount_usd"),
        (out_units * F.col("output_price")).alias("output_amount_usd"),
        "input_symbol",
        "output_symbol",
        (F.coalesce(F.col("total_gas_fee"), F.lit(0)).cast("double") / 1e18).alias("gas_fee"),
        (tip * F.col("tx_gas_used") / 1e18).alias("priority_fee"),
        (base_fee.cast("double") / 1e9).alias("base_fee_per_gas"),
        F.col("tx_gas_used").alias("gas_used"),
        (tip / 1e9).alias("priority_fee_per_gas"),
        seconds_between("deposit_block_time", "fill_block_time").alias("relay_time"),
        "deposit_block_time",
        "fill_block_time",
        "transaction_hash",
        "exclusive_relayer",
        *[c for c in ("price_date_in", "price_date_out") if c in x.columns],
    )


def enrich_relays(
    fills: DataFrame,
    deposits: DataFrame,
    txs: DataFrame,
    blocks: DataFrame,
    prices: DataFrame,
    registry: DataFrame,
    as_of=settings.AS_OF,
    one_per_tx: bool = False,
) -> DataFrame:
    """The 24-column fact table, valued at each token's newest price up to as_of."""
    p = small_side(latest_prices(prices, as_of))
    x = matched_relays(fills, deposits, txs, blocks, registry, one_per_tx)
    x = x.join(_priced("input", p), "input_token").join(_priced("output", p), "output_token")
    return _fact_columns(x).select(*FACT_COLUMNS)


def enrich_relays_asof(
    fills: DataFrame,
    deposits: DataFrame,
    txs: DataFrame,
    blocks: DataFrame,
    prices: DataFrame,
    registry: DataFrame,
    horizon=settings.AS_OF,
) -> DataFrame:
    """Facts valued at each token's newest price on or before the fill date."""
    newest = blocks.agg(F.max(F.to_date("block_timestamp"))).first()[0]  # the last price holds to the last fill
    horizon = max(as_of_date(horizon), newest or as_of_date(horizon))
    cal = small_side(daily_price_calendar(prices, horizon), max_rows=2_000_000)
    x = matched_relays(fills, deposits, txs, blocks, registry).withColumn("fill_date", F.to_date("fill_block_time"))

    def side(name: str, tag: str) -> DataFrame:
        return cal.select(
            F.col("token_address").alias(f"{name}_token"),
            F.col("day").alias("fill_date"),
            F.col("symbol").alias(f"{name}_symbol"),
            F.col("price_usd").cast("double").alias(f"{name}_price"),
            F.col("price_date").alias(f"price_date_{tag}"),
        )

    x = x.join(side("input", "in"), ["input_token", "fill_date"]).join(side("output", "out"), ["output_token", "fill_date"])
    return _fact_columns(x)


def relay_profit(facts: DataFrame, gas_token_usd: float = settings.GAS_TOKEN_USD) -> DataFrame:
    """Per relay: spread, gas and tip in USD, profit, priority ratio and bands."""
    from relaylens.functions.columns import decade_start, output_band, safe_div, size_band

    spread = F.col("input_amount_usd") - F.col("output_amount_usd")
    gas_usd = F.col("gas_fee") * gas_token_usd
    tip_usd = F.col("priority_fee") * gas_token_usd
    return facts.select(
        *RELAY_KEY,
        spread.alias("spread"),
        gas_usd.alias("gas_fee_usd"),
        tip_usd.alias("priority_fee_usd"),
        (spread - gas_usd).alias("profit"),
        safe_div(tip_usd, spread).alias("priority_ratio"),
        size_band("input_amount_usd").alias("size_band"),
        output_band("output_amount_usd").alias("output_band"),
        decade_start("input_amount_usd").alias("decade_start"),
    )


def profit(gas_token_usd: float = settings.GAS_TOKEN_USD) -> Column:
    """Spread less gas, in USD."""
    return F.col("input_amount_usd") - F.col("output_amount_usd") - F.col("gas_fee") * gas_token_usd


def price_fanout_check(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Rows a date-free price join would produce per fact: n_in x n_out."""
    counts = prices.groupBy(F.lower("token_address").alias("token_address")).agg(F.count("*").alias("n"))
    counts = small_side(counts)
    return (
        facts.select(*RELAY_KEY, "input_token", "output_token")
        .join(counts.select(F.col("token_address").alias("input_token"), F.col("n").alias("n_in")), "input_token", "left")
        .join(counts.select(F.col("token_address").alias("output_token"), F.col("n").alias("n_out")), "output_token", "left")
        .select(
            *RELAY_KEY,
            F.coalesce("n_in", F.lit(0)).alias("n_in"),
            F.coalesce("n_out", F.lit(0)).alias("n_out"),
            (F.coalesce("n_in", F.lit(0)) * F.coalesce("n_out", F.lit(0))).alias("copies"),
        )
    )


def raw_earnings(
    fills: DataFrame,
    deposits: DataFrame,
    txs: DataFrame,
    blocks: DataFrame,
    prices: DataFrame,
    as_of=settings.AS_OF,
) -> DataFrame:
    """Per relay earnings in raw base units; wei and token units are mixed on purpose.

    The same matches as the fact table, without the allow-list and without
    scaling, so the USD columns are raw units times price.
    """
    everyone = fills.select(F.lower("input_token").alias("token_address"), F.lit(True).alias("allowed")).union(
        fills.select(F.lower("output_token").alias("token_address"), F.lit(True).alias("allowed"))
    ).distinct()
    x = matched_relays(fills, deposits, txs, blocks, everyone)
    p = small_side(latest_prices(prices, as_of))
    x = x.join(_priced("input", p), "input_token").join(_priced("output", p), "output_token")
    gas = F.coalesce(F.col("total_gas_fee"), F.lit(0).cast("decimal(38,0)"))
    tip = F.when(F.col("base_fee_per_gas").isNull(), F.lit(None).cast("decimal(38,0)")).otherwise(
        F.greatest(F.lit(0).cast("decimal(38,0)"), F.col("gas_price") - F.col("base_fee_per_gas"))
    )
    in_usd = F.col("input_amount").cast("double") * F.col("input_price")
    out_usd = F.col("output_amount").cast("double") * F.col("output_price")
    return x.select(
        "destination_chain_id",
        "origin_chain_id",
        "input_token",
        "output_token",
        "input_amount",
        "output_amount",
        "deposit_id",
        "relayer",
        "depositor",
        F.col("deposit_recipient").alias("recipient"),
        (F.col("input_amount") - F.col("output_amount") - gas).cast("decimal(38,0)").alias("earned_amount"),
        gas.cast("decimal(38,0)").alias("gas_fee"),
        F.try_multiply(tip, F.col("tx_gas_used").cast("decimal(20,0)")).cast("decimal(38,0)").alias("priority_fee"),
        in_usd.alias("input_amount_usd"),
        out_usd.alias("output_amount_usd"),
        (in_usd - out_usd - gas.cast("double")).alias("earned_amount_usd"),
    )


# Reference SQL (DuckDB, landed tables as views under their names): the fact
# table written as one statement, used by the tests as an independent oracle.
TOKEN_SCALE_SQL = """CASE WHEN upper({s}) IN ('WETH', 'ETH', 'DAI') THEN 1e18
     WHEN upper({s}) = 'WBTC' THEN 1e8
     WHEN upper({s}) IN ('USDC', 'USDT') THEN 1e6 ELSE 1.0 END"""

FACTS_SQL = f"""
WITH f AS (
  SELECT *, lower(input_token) AS it, lower(output_token) AS ot, lower(transaction_hash) AS th,
    row_number() OVER (PARTITION BY origin_chain_id, chain_id, deposit_id
                       ORDER BY block_number, lower(transaction_hash), log_index, landed_at NULLS LAST) AS rn
  FROM relay_fills),
allowed AS (SELECT DISTINCT lower(token_address) AS a FROM token_registry WHERE allowed),
d AS (
  SELECT chain_id, deposit_id, block_number, lower(recipient) AS recipient,
    row_number() OVER (PARTITION BY chain_id, deposit_id
                       ORDER BY block_number, lower(transaction_hash), log_index, landed_at NULLS LAST) AS rn
  FROM relay_deposits),
t AS (
  SELECT chain_id, lower(transaction_hash) AS th, gas_used, gas_price, total_gas_fee,
    row_number() OVER (PARTITION BY chain_id, lower(transaction_hash)
                       ORDER BY event_type NULLS LAST, gas_used, gas_price, total_gas_fee) AS rn
  FROM chain_txs),
b AS (SELECT chain_id, block_number, min(block_timestamp) AS ts, min(base_fee_per_gas) AS base_fee
      FROM chain_blocks GROUP BY chain_id, block_number),
p AS (
  SELECT lower(token_address) AS a, symbol, CAST(price_usd AS DOUBLE) AS price,
    row_number() OVER (PARTITION BY lower(token_address) ORDER BY price_date DESC, symbol NULLS LAST, price_usd) AS rn
  FROM token_prices WHERE price_date <= DATE '2024-11-01'),
x AS (
  SELECT f.*, d.recipient AS dep_recipient, t.gas_used AS tx_gas, t.gas_price, t.total_gas_fee,
    fb.ts AS fill_block_time, fb.base_fee, db.ts AS deposit_block_time,
    pi.symbol AS input_symbol, pi.price AS in_price, po.symbol AS output_symbol, po.price AS out_price,
    CASE WHEN fb.base_fee IS NULL THEN NULL
         ELSE greatest(0.0, CAST(t.gas_price - fb.base_fee AS DOUBLE)) END AS tip
  FROM f
  JOIN d ON d.rn = 1 AND d.chain_id = f.origin_chain_id AND d.deposit_id = f.deposit_id
  JOIN t ON t.rn = 1 AND t.chain_id = f.chain_id AND t.th = f.th
  JOIN b fb ON fb.chain_id = f.chain_id AND fb.block_number = f.block_number
  JOIN b db ON db.chain_id = f.origin_chain_id AND db.block_number = d.block_number
  JOIN p pi ON pi.rn = 1 AND pi.a = f.it
  JOIN p po ON po.rn = 1 AND po.a = f.ot
  WHERE f.rn = 1 AND f.it IN (SELECT a FROM allowed) AND f.ot IN (SELECT a FROM allowed))
SELECT deposit_id, chain_id AS destination_chain_id, origin_chain_id, it AS input_token, ot AS output_token,
  lower(relayer) AS relayer, lower(depositor) AS depositor, dep_recipient AS recipient,
  CAST(input_amount AS DOUBLE) / {TOKEN_SCALE_SQL.format(s="input_symbol")} AS input_amount,
  CAST(output_amount AS DOUBLE) / {TOKEN_SCALE_SQL.format(s="output_symbol")} AS output_amount,
  CAST(input_amount AS DOUBLE) / {TOKEN_SCALE_SQL.format(s="input_symbol")} * in_price AS input_amount_usd,
  CAST(output_amount AS DOUBLE) / {TOKEN_SCALE_SQL.format(s="output_symbol")} * out_price AS output_amount_usd,
  input_symbol, output_symbol,
  CAST(coalesce(total_gas_fee, 0) AS DOUBLE) / 1e18 AS gas_fee,
  tip * tx_gas / 1e18 AS priority_fee,
  CAST(base_fee AS DOUBLE) / 1e9 AS base_fee_per_gas,
  tx_gas AS gas_used,
  tip / 1e9 AS priority_fee_per_gas,
  CAST(epoch(fill_block_time) - epoch(deposit_block_time) AS BIGINT) AS relay_time,
  deposit_block_time, fill_block_time, th AS transaction_hash, lower(exclusive_relayer) AS exclusive_relayer
FROM x
"""

RELAY_PROFIT_SQL = f"""
WITH facts AS ({FACTS_SQL})
SELECT origin_chain_id, destination_chain_id, deposit_id,
  input_amount_usd - output_amount_usd AS spread,
  gas_fee * 2700 AS gas_fee_usd,
  priority_fee * 2700 AS priority_fee_usd,
  input_amount_usd - output_amount_usd - gas_fee * 2700 AS profit,
  CASE WHEN input_amount_usd - output_amount_usd = 0 THEN NULL
       ELSE priority_fee * 2700 / (input_amount_usd - output_amount_usd) END AS priority_ratio,
  CASE WHEN input_amount_usd < 1000 THEN '0-1k' WHEN input_amount_usd < 10000 THEN '1k-10k'
       WHEN input_amount_usd < 100000 THEN '10k-100k' ELSE '100k+' END AS size_band,
  CASE WHEN output_amount_usd < 1000 THEN '0-1000' WHEN output_amount_usd < 10000 THEN '1000-10000'
       WHEN output_amount_usd < 100000 THEN '10000-100000' WHEN output_amount_usd < 1000000 THEN '100000-1000000'
       ELSE '1000000+' END AS output_band,
  CASE WHEN input_amount_usd >= 1 AND input_amount_usd < 1e6
       THEN pow(10, floor(log10(input_amount_usd))) END AS decade_start
FROM facts
"""

PRICE_FANOUT_CHECK_SQL = f"""
WITH facts AS ({FACTS_SQL}),
n AS (SELECT lower(token_address) AS a, count(*) AS n FROM token_prices GROUP BY 1)
SELECT f.origin_chain_id, f.destination_chain_id, f.deposit_id,
  coalesce(ni.n, 0) AS n_in, coalesce(no.n, 0) AS n_out, coalesce(ni.n, 0) * coalesce(no.n, 0) AS copies
FROM facts f LEFT JOIN n ni ON ni.a = f.input_token LEFT JOIN n no ON no.a = f.output_token
"""

# The relay matches shared by the statements below: the winning fill per
# relay key, the earliest deposit per (origin chain, deposit id), one gas row
# per (chain, hash) and one header per block.
_MATCH_CTES = """
f AS (
  SELECT *, lower(input_token) AS it, lower(output_token) AS ot, lower(transaction_hash) AS th,
    row_number() OVER (PARTITION BY origin_chain_id, chain_id, deposit_id
                       ORDER BY block_number, lower(transaction_hash), log_index, landed_at NULLS LAST) AS rn
  FROM relay_fills),
d AS (
  SELECT chain_id, deposit_id, block_number, lower(recipient) AS recipient,
    row_number() OVER (PARTITION BY chain_id, deposit_id
                       ORDER BY block_number, lower(transaction_hash), log_index, landed_at NULLS LAST) AS rn
  FROM relay_deposits),
t AS (
  SELECT chain_id, lower(transaction_hash) AS th, gas_used, gas_price, total_gas_fee,
    row_number() OVER (PARTITION BY chain_id, lower(transaction_hash)
                       ORDER BY event_type NULLS LAST, gas_used, gas_price, total_gas_fee) AS rn
  FROM chain_txs),
b AS (SELECT chain_id, block_number, min(block_timestamp) AS ts, min(base_fee_per_gas) AS base_fee
      FROM chain_blocks GROUP BY chain_id, block_number),
m AS (
  SELECT f.*, d.recipient AS dep_recipient, t.gas_used AS tx_gas, t.gas_price, t.total_gas_fee,
    fb.ts AS fill_block_time, fb.base_fee, db.ts AS deposit_block_time
  FROM f
  JOIN d ON d.rn = 1 AND d.chain_id = f.origin_chain_id AND d.deposit_id = f.deposit_id
  JOIN t ON t.rn = 1 AND t.chain_id = f.chain_id AND t.th = f.th
  JOIN b fb ON fb.chain_id = f.chain_id AND fb.block_number = f.block_number
  JOIN b db ON db.chain_id = f.origin_chain_id AND db.block_number = d.block_number
  WHERE f.rn = 1)"""

RAW_EARNINGS_SQL = f"""
WITH {_MATCH_CTES},
p AS (
  SELECT lower(token_address) AS a, CAST(price_usd AS DOUBLE) AS price,
    row_number() OVER (PARTITION BY lower(token_address) ORDER BY price_date DESC, symbol NULLS LAST, price_usd) AS rn
  FROM token_prices WHERE price_date <= DATE '2024-11-01'),
x AS (
  SELECT m.*, pi.price AS in_price, po.price AS out_price, coalesce(m.total_gas_fee, 0) AS gas,
    CASE WHEN m.base_fee IS NULL THEN NULL ELSE greatest(0, m.gas_price - m.base_fee) END AS tip
  FROM m JOIN p pi ON pi.rn = 1 AND pi.a = m.it JOIN p po ON po.rn = 1 AND po.a = m.ot)
SELECT chain_id AS destination_chain_id, origin_chain_id, it AS input_token, ot AS output_token,
  input_amount, output_amount, deposit_id, lower(relayer) AS relayer, lower(depositor) AS depositor,
  dep_recipient AS recipient,
  CAST(input_amount - output_amount - gas AS DECIMAL(38,0)) AS earned_amount,
  CAST(gas AS DECIMAL(38,0)) AS gas_fee,
  CAST(CAST(tip AS HUGEINT) * tx_gas AS DECIMAL(38,0)) AS priority_fee,
  CAST(input_amount AS DOUBLE) * in_price AS input_amount_usd,
  CAST(output_amount AS DOUBLE) * out_price AS output_amount_usd,
  CAST(input_amount AS DOUBLE) * in_price - CAST(output_amount AS DOUBLE) * out_price - CAST(gas AS DOUBLE)
    AS earned_amount_usd
FROM x
"""

FACTS_ASOF_SQL = f"""
WITH {_MATCH_CTES},
allowed AS (SELECT DISTINCT lower(token_address) AS a FROM token_registry WHERE allowed),
x AS (SELECT *, CAST(timezone('UTC', fill_block_time) AS DATE) AS fill_date FROM m
      WHERE it IN (SELECT a FROM allowed) AND ot IN (SELECT a FROM allowed)),
pr AS (SELECT lower(token_address) AS a, symbol, price_date, CAST(price_usd AS DOUBLE) AS price, price_usd FROM token_prices),
pin AS (
  SELECT x.origin_chain_id, x.chain_id, x.deposit_id, pr.symbol, pr.price, pr.price_date,
    row_number() OVER (PARTITION BY x.origin_chain_id, x.chain_id, x.deposit_id
                       ORDER BY pr.price_date DESC, pr.symbol NULLS LAST, pr.price_usd) AS rn
  FROM x JOIN pr ON pr.a = x.it AND pr.price_date <= x.fill_date),
pout AS (
  SELECT x.origin_chain_id, x.chain_id, x.deposit_id, pr.symbol, pr.price, pr.price_date,
    row_number() OVER (PARTITION BY x.origin_chain_id, x.chain_id, x.deposit_id
                       ORDER BY pr.price_date DESC, pr.symbol NULLS LAST, pr.price_usd) AS rn
  FROM x JOIN pr ON pr.a = x.ot AND pr.price_date <= x.fill_date)
SELECT x.origin_chain_id, x.chain_id AS destination_chain_id, x.deposit_id,
  pin.symbol AS input_symbol, pout.symbol AS output_symbol,
  CAST(x.input_amount AS DOUBLE) / {TOKEN_SCALE_SQL.format(s="pin.symbol")} * pin.price AS input_amount_usd,
  CAST(x.output_amount AS DOUBLE) / {TOKEN_SCALE_SQL.format(s="pout.symbol")} * pout.price AS output_amount_usd,
  pin.price_date AS price_date_in, pout.price_date AS price_date_out
FROM x
JOIN pin ON pin.rn = 1 AND pin.origin_chain_id = x.origin_chain_id AND pin.chain_id = x.chain_id AND pin.deposit_id = x.deposit_id
JOIN pout ON pout.rn = 1 AND pout.origin_chain_id = x.origin_chain_id AND pout.chain_id = x.chain_id
  AND pout.deposit_id = x.deposit_id
"""
