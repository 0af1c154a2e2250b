"""Fee quotes: which relays need a historical quote, request keys, stored quotes,
coverage, and the hourly probe sizes and history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylens import settings
from relaylens.functions.columns import COMBO, ROUTE, RELAY_KEY, decimal_digits_exponent, power_of_ten_text, safe_div, size_band
from relaylens.operators.canonical import first_by, small_side
from relaylens.operators.enrich import FACTS_SQL, as_of_date, winning_fills
from relaylens.operators.routes import TARGETS_SQL, with_combo
from relaylens.operators.windows import last_before

QUOTE_COLUMNS = [
    "timestamp",
    "input_token",
    "output_token",
    "origin_chain_id",
    "destination_chain_id",
    "amount",
    "total_relay_fee_pct",
    "relayer_capital_fee_pct",
    "relayer_gas_fee_pct",
    "lp_fee_pct",
    "quote_block",
    "min_deposit",
    "max_deposit",
    "max_deposit_instant",
    "max_deposit_short_delay",
    "recommended_deposit_instant",
]

# Target bands that get historical quotes, with their strict output-USD bounds.
QUOTED_BANDS = (("1k-10k", 1000.0, 10000.0), ("10k-100k", 10000.0, 100000.0))


def ingest_relay_quotes(quotes: DataFrame) -> DataFrame:
    """One usable quote per relay key.

    Failed quotes (no fee at all) and rows without a key are dropped; a relay
    quoted twice keeps the latest timestamp, then the largest quote block,
    then the smallest LP fee.
    """
    q = quotes.filter(
        F.col("deposit_id").isNotNull()
        & F.col("origin_chain_id").isNotNull()
        & F.col("destination_chain_id").isNotNull()
        & (F.col("lp_fee_pct").isNotNull() | F.col("total_relay_fee_pct").isNotNull())
    ).withColumns({"input_token": F.lower("input_token"), "output_token": F.lower("output_token")})
    rest = [c for c in QUOTE_COLUMNS if c not in ("timestamp", "quote_block", "lp_fee_pct")]
    order = [
        F.col("timestamp").desc_nulls_last(),
        F.col("quote_block").desc_nulls_last(),
        F.col("lp_fee_pct").asc_nulls_last(),
    ] + [F.col(c).asc_nulls_last() for c in rest]
    return first_by(q, RELAY_KEY, order).select(*QUOTE_COLUMNS, "deposit_id")


def quote_requests(
    facts: DataFrame, fills: DataFrame, targets: DataFrame, as_of=settings.AS_OF, lookback_days: int = 7
) -> DataFrame:
    """Recent relays on target routes whose output size falls in a quoted target band.

    The raw output amount comes from the winning fill; the timestamp is the
    deposit block's epoch second.
    """
    start = as_of_date(as_of) - dt.timedelta(days=lookback_days)
    bands = targets.filter(F.col("amount_range").isin(*[b for b, _, _ in QUOTED_BANDS]))
    bands = small_side(bands.select(*ROUTE, "amount_range").distinct())
    recent = facts.filter(F.to_date("fill_block_time") >= F.lit(start))
    out = F.col("output_amount_usd")
    in_band = None
    for band, lo, hi in QUOTED_BANDS:
        cond = (F.col("amount_range") == band) & (out > lo) & (out < hi)
        in_band = cond if in_band is None else in_band | cond
    kept = recent.join(bands, ROUTE).filter(in_band).select(*RELAY_KEY).distinct()
    raw = winning_fills(fills).select(*RELAY_KEY, F.col("output_amount").alias("amount"))
    return (
        recent.join(kept, RELAY_KEY, "left_semi")
        .join(raw, RELAY_KEY)
        .select(
            "input_token",
            "output_token",
            "origin_chain_id",
            "destination_chain_id",
            "amount",
            F.unix_seconds("deposit_block_time").alias("timestamp"),
            "deposit_id",
            "input_symbol",
            "output_symbol",
            "output_amount_usd",
        )
    )


def request_string() -> F.Column:
    """The quote request parameters, in their fixed order, as the response key."""
    return F.concat(
        F.lit("inputToken="),
        F.lower("input_token"),
        F.lit("&outputToken="),
        F.lower("output_token"),
        F.lit("&destinationChainId="),
        F.col("destination_chain_id").cast("string"),
        F.lit("&originChainId="),
        F.col("origin_chain_id").cast("string"),
        F.lit("&amount="),
        F.col("amount").cast("string"),
        F.lit("&quoteTimestamp="),
        F.col("timestamp").cast("string"),
        F.lit("&skipAmountLimit=true"),
    )


def hourly_probe_requests(probes: DataFrame, run_time=settings.AS_OF) -> DataFrame:
    """The request string of each probe of ``quote_probe_sizes``, asked at ``run_time``."""
    asked = probes.withColumn("timestamp", F.lit(int(run_time.timestamp())))
    return asked.select("destination_chain_id", "origin_chain_id", "output_token", "input_token", "band", request_string().alias("request"))


def quote_request_keys(requests: DataFrame) -> DataFrame:
    """Each request's exact query string and how many relays share it."""
    r = requests.select(*RELAY_KEY, request_string().alias("request"))
    shared = r.groupBy("request").agg(F.count(F.lit(1)).alias("n_deposits"))
    return r.join(shared, "request").select(*RELAY_KEY, "request", "n_deposits")


def quote_coverage(requests: DataFrame, stored_quotes: DataFrame) -> DataFrame:
    """Requested versus usably quoted relays per route and quoted band."""
    q = stored_quotes.select(*RELAY_KEY, (F.col("lp_fee_pct").cast("double") / 1e18).alias("lp"), F.lit(1).alias("has"))
    band = F.when(F.col("output_amount_usd") < 10000, "1k-10k").otherwise("10k-100k")
    return (
        requests.withColumn("band", band)
        .join(q, RELAY_KEY, "left")
        .groupBy(*ROUTE, "band")
        .agg(
            F.count(F.lit(1)).alias("requested"),
            F.count("has").alias("quoted"),
            F.avg(F.when(F.col("has").isNotNull(), F.col("lp"))).alias("mean_lp_fee_pct"),
        )
    )


def quote_probe_sizes(facts: DataFrame, fills: DataFrame) -> DataFrame:
    """A power-of-ten probe amount per token pair and output-USD band.

    The amount is the magnitude of the mean magnitude of the relays' output in
    base units.  Base units are the winning fill's raw output amount, so the
    magnitudes are exact digit counts.  Each group is first reduced, map-side,
    to a histogram of digit counts (at most 39 entries), and the mean is taken
    from it relative to the group's largest magnitude, which keeps it exact at
    10^38 and keeps a busy token pair out of any join.
    """
    raw = winning_fills(fills).select(*RELAY_KEY, F.col("output_amount").alias("raw_out"))
    keys = ["destination_chain_id", "origin_chain_id", "output_token", "input_token", "band"]
    hist = (
        facts.join(raw, RELAY_KEY)
        .filter(F.col("raw_out") > 0)
        .withColumn("band", size_band("output_amount_usd"))
        .withColumn("e", decimal_digits_exponent("raw_out"))
        .groupBy(*keys, "e")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    groups = hist.groupBy(*keys).agg(
        F.max("e").alias("e_max"),
        F.sum("c").alias("n"),
        F.collect_list(F.struct("e", "c")).alias("h"),
    )
    weighted = F.aggregate(
        "h", F.lit(0.0), lambda acc, x: acc + x["c"] * F.pow(F.lit(10.0), x["e"] - F.col("e_max"))
    )
    exponent = F.col("e_max") + F.floor(F.log10(weighted / F.col("n")) + F.lit(1e-12))
    return groups.select(*keys, power_of_ten_text(exponent).alias("amount")).orderBy(*keys)


def valid_probes(probes: DataFrame) -> DataFrame:
    """Probe rows worth storing: a time, both chains and tokens, an amount and a total fee."""
    return probes.filter(
        F.col("timestamp").isNotNull()
        & F.col("origin_chain_id").isNotNull()
        & F.col("destination_chain_id").isNotNull()
        & F.col("input_token").isNotNull()
        & F.col("output_token").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("total_relay_fee_pct").isNotNull()
    )


def hourly_fee_levels(history: DataFrame) -> DataFrame:
    """Mean total fee per lane and hour of the stored probe history."""
    return (
        history.groupBy(
            "origin_chain_id",
            "destination_chain_id",
            F.lower("input_token").alias("input_token"),
            F.lower("output_token").alias("output_token"),
            F.date_trunc("hour", "timestamp").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("n_probes"),
            F.avg(F.col("total_relay_fee_pct").cast("double") / 1e18).alias("avg_total_fee_pct"),
        )
    )


def paid_vs_quoted_fees(facts: DataFrame, fills: DataFrame, probes: DataFrame) -> DataFrame:
    """Per combination: the fees users paid, next to those quoted last before their deposits.

    A relay's quote is the latest valid probe, at its deposit time or before, for its chains and tokens and the
    power of ten below its raw output amount.  Relays without one count as orders only.
    Relays and probes are laid out in order of time, by the hour, so a busy lane is searched by many tasks.
    """
    lane = ["origin_chain_id", "destination_chain_id", "input_token", "output_token", "size"]
    raw = winning_fills(fills).select(*RELAY_KEY, F.col("output_amount").alias("raw_out"))
    size = F.when(F.col("raw_out") > 0, power_of_ten_text(decimal_digits_exponent("raw_out"))).otherwise("0")
    spread = F.col("input_amount_usd") - F.col("output_amount_usd")
    relays = with_combo(facts).join(raw, RELAY_KEY).withColumns({"size": size, "paid": spread, "time": F.col("deposit_block_time")})
    relays = relays.select(*lane, "input_symbol", "output_symbol", "amount_range", "time", "paid", "output_amount_usd", F.lit(1).alias("is_relay"))

    asked = valid_probes(probes).withColumns({"input_token": F.lower("input_token"), "output_token": F.lower("output_token")})
    asked = asked.withColumns({"size": F.col("amount").cast("string"), "time": F.col("timestamp")}).where("amount > 0")
    asked = asked.groupBy(*lane, "time").agg(F.min("total_relay_fee_pct").cast("double").alias("fee")).withColumn("is_relay", F.lit(0))

    rows = relays.unionByName(asked, allowMissingColumns=True).withColumn("hour", F.date_trunc("hour", "time"))
    rows = last_before(rows, lane, "hour", ["time", "is_relay"], "fee", "quote").where("is_relay = 1")
    quoted = F.col("quote").isNotNull()
    return (
        rows.groupBy(*COMBO)
        .agg(
            F.count("*").alias("orders"),
            F.count_if(quoted).alias("quoted"),
            F.sum(F.when(quoted, F.col("paid")).otherwise(0.0)).alias("paid_usd"),
            F.sum(F.when(quoted, F.col("output_amount_usd") * F.col("quote") / 1e18).otherwise(0.0)).alias("quoted_usd"),
        )
        .withColumn("paid_ratio", safe_div("paid_usd", "quoted_usd"))
    )


# Reference SQL (DuckDB, landed tables as views under their names); the tests
# compare the Spark jobs with it.

INGEST_RELAY_QUOTES_SQL = """
SELECT timestamp, input_token, output_token, origin_chain_id, destination_chain_id, amount, total_relay_fee_pct,
  relayer_capital_fee_pct, relayer_gas_fee_pct, lp_fee_pct, quote_block, min_deposit, max_deposit,
  max_deposit_instant, max_deposit_short_delay, recommended_deposit_instant, deposit_id
FROM (
  SELECT * REPLACE (lower(input_token) AS input_token, lower(output_token) AS output_token),
    row_number() OVER (PARTITION BY origin_chain_id, destination_chain_id, deposit_id
                       ORDER BY timestamp DESC NULLS LAST, quote_block DESC NULLS LAST, lp_fee_pct NULLS LAST,
                         lower(input_token) NULLS LAST, lower(output_token) NULLS LAST, amount NULLS LAST,
                         total_relay_fee_pct NULLS LAST, relayer_capital_fee_pct NULLS LAST,
                         relayer_gas_fee_pct NULLS LAST, min_deposit NULLS LAST, max_deposit NULLS LAST,
                         max_deposit_instant NULLS LAST, max_deposit_short_delay NULLS LAST,
                         recommended_deposit_instant NULLS LAST) AS rn
  FROM relay_quotes
  WHERE deposit_id IS NOT NULL AND origin_chain_id IS NOT NULL AND destination_chain_id IS NOT NULL
    AND (lp_fee_pct IS NOT NULL OR total_relay_fee_pct IS NOT NULL))
WHERE rn = 1
"""

HOURLY_FEE_LEVELS_SQL = """
SELECT origin_chain_id, destination_chain_id, lower(input_token) AS input_token, lower(output_token) AS output_token,
  timezone('UTC', date_trunc('hour', timezone('UTC', timestamp))) AS hour, count(*) AS n_probes,
  avg(CAST(total_relay_fee_pct AS DOUBLE) / 1e18) AS avg_total_fee_pct
FROM hourly_quotes
WHERE timestamp IS NOT NULL AND origin_chain_id IS NOT NULL AND destination_chain_id IS NOT NULL
  AND input_token IS NOT NULL AND output_token IS NOT NULL AND amount IS NOT NULL AND total_relay_fee_pct IS NOT NULL
GROUP BY ALL
"""

QUOTE_PROBE_SIZES_SQL = f"""
WITH facts AS ({FACTS_SQL}),
raw AS (
  SELECT origin_chain_id, chain_id AS destination_chain_id, deposit_id, output_amount AS raw_out FROM (
    SELECT *, row_number() OVER (PARTITION BY origin_chain_id, chain_id, deposit_id
                                 ORDER BY block_number, lower(transaction_hash), log_index, landed_at NULLS LAST) AS rn
    FROM relay_fills) WHERE rn = 1),
rows AS (
  SELECT f.destination_chain_id, f.origin_chain_id, f.output_token, f.input_token,
    CASE WHEN f.output_amount_usd < 1000 THEN '0-1k' WHEN f.output_amount_usd < 10000 THEN '1k-10k'
         WHEN f.output_amount_usd < 100000 THEN '10k-100k' ELSE '100k+' END AS band,
    length(CAST(r.raw_out AS VARCHAR)) - 1 AS e
  FROM facts f JOIN raw r USING (origin_chain_id, destination_chain_id, deposit_id)
  WHERE r.raw_out > 0),
g AS (SELECT destination_chain_id, origin_chain_id, output_token, input_token, band,
        CAST(floor(log10(avg(pow(10.0, e))) + 1e-9) AS INTEGER) AS k
      FROM rows GROUP BY ALL)
SELECT destination_chain_id, origin_chain_id, output_token, input_token, band, '1' || repeat('0', k) AS amount
FROM g ORDER BY ALL
"""

_WINNING_OUTPUT_SQL = """
SELECT origin_chain_id, chain_id AS destination_chain_id, deposit_id, output_amount AS amount FROM (
  SELECT *, row_number() OVER (PARTITION BY origin_chain_id, chain_id, deposit_id
                               ORDER BY block_number, lower(transaction_hash), log_index, landed_at NULLS LAST) AS rn
  FROM relay_fills) WHERE rn = 1
"""

_REQUESTED_SQL = f"""
WITH facts AS ({FACTS_SQL}), t AS ({TARGETS_SQL}),
bands AS (SELECT DISTINCT origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range
          FROM t WHERE amount_range IN ('1k-10k', '10k-100k')),
recent AS (SELECT * FROM facts WHERE CAST(timezone('UTC', fill_block_time) AS DATE) >= DATE '2024-10-25'),
kept AS (SELECT DISTINCT r.origin_chain_id, r.destination_chain_id, r.deposit_id
         FROM recent r JOIN bands b USING (origin_chain_id, destination_chain_id, input_symbol, output_symbol)
         WHERE (b.amount_range = '1k-10k' AND r.output_amount_usd > 1000 AND r.output_amount_usd < 10000)
            OR (b.amount_range = '10k-100k' AND r.output_amount_usd > 10000 AND r.output_amount_usd < 100000)),
raw AS ({_WINNING_OUTPUT_SQL})
SELECT r.input_token, r.output_token, r.origin_chain_id, r.destination_chain_id, raw.amount,
  CAST(epoch(r.deposit_block_time) AS BIGINT) AS timestamp, r.deposit_id, r.input_symbol, r.output_symbol,
  r.output_amount_usd
FROM recent r SEMI JOIN kept USING (origin_chain_id, destination_chain_id, deposit_id)
JOIN raw USING (origin_chain_id, destination_chain_id, deposit_id)
"""

QUOTE_REQUESTS_SQL = f"""
SELECT input_token, output_token, origin_chain_id, destination_chain_id, amount, timestamp, deposit_id
FROM ({_REQUESTED_SQL})
"""

QUOTE_REQUEST_KEYS_SQL = f"""
WITH r AS (
  SELECT origin_chain_id, destination_chain_id, deposit_id,
    'inputToken=' || lower(input_token) || '&outputToken=' || lower(output_token)
    || '&destinationChainId=' || CAST(destination_chain_id AS VARCHAR) || '&originChainId=' || CAST(origin_chain_id AS VARCHAR)
    || '&amount=' || CAST(amount AS VARCHAR) || '&quoteTimestamp=' || CAST(timestamp AS VARCHAR)
    || '&skipAmountLimit=true' AS request
  FROM ({QUOTE_REQUESTS_SQL}))
SELECT origin_chain_id, destination_chain_id, deposit_id, request, count(*) OVER (PARTITION BY request) AS n_deposits FROM r
"""

QUOTE_COVERAGE_SQL = f"""
WITH r AS ({_REQUESTED_SQL}), q AS ({INGEST_RELAY_QUOTES_SQL})
SELECT r.origin_chain_id, r.destination_chain_id, r.input_symbol, r.output_symbol,
  CASE WHEN r.output_amount_usd < 10000 THEN '1k-10k' ELSE '10k-100k' END AS band,
  count(*) AS requested, count(q.deposit_id) AS quoted, avg(CAST(q.lp_fee_pct AS DOUBLE) / 1e18) AS mean_lp_fee_pct
FROM r LEFT JOIN q ON q.origin_chain_id = r.origin_chain_id AND q.destination_chain_id = r.destination_chain_id
  AND q.deposit_id = r.deposit_id
GROUP BY ALL
"""

HOURLY_PROBE_REQUESTS_SQL = f"""
SELECT destination_chain_id, origin_chain_id, output_token, input_token, band,
  'inputToken=' || lower(input_token) || '&outputToken=' || lower(output_token) || '&destinationChainId=' || destination_chain_id
  || '&originChainId=' || origin_chain_id || '&amount=' || amount || '&quoteTimestamp=1730419200&skipAmountLimit=true' AS request
FROM ({QUOTE_PROBE_SIZES_SQL})
"""

PAID_VS_QUOTED_FEES_SQL = f"""
WITH facts AS ({FACTS_SQL}),
raw AS (
  SELECT origin_chain_id, chain_id AS destination_chain_id, deposit_id, output_amount AS raw_out FROM (
    SELECT *, row_number() OVER (PARTITION BY origin_chain_id, chain_id, deposit_id
                                 ORDER BY block_number, lower(transaction_hash), log_index, landed_at NULLS LAST) AS rn
    FROM relay_fills) WHERE rn = 1),
rows AS (
  SELECT f.*, CASE WHEN raw_out > 0 THEN '1' || repeat('0', length(CAST(raw_out AS VARCHAR)) - 1) END AS size,
    CASE WHEN input_amount_usd < 1000 THEN '0-1k' WHEN input_amount_usd < 10000 THEN '1k-10k'
         WHEN input_amount_usd < 100000 THEN '10k-100k' ELSE '100k+' END AS amount_range
  FROM facts f JOIN raw USING (origin_chain_id, destination_chain_id, deposit_id)),
probes AS (
  SELECT origin_chain_id, destination_chain_id, lower(input_token) AS input_token, lower(output_token) AS output_token,
    CAST(amount AS VARCHAR) AS size, timestamp AS asked, CAST(min(total_relay_fee_pct) AS DOUBLE) AS fee
  FROM hourly_quotes WHERE timestamp IS NOT NULL AND total_relay_fee_pct IS NOT NULL GROUP BY ALL),
q AS (
  SELECT r.*, p.fee FROM rows r ASOF LEFT JOIN probes p
    ON r.origin_chain_id = p.origin_chain_id AND r.destination_chain_id = p.destination_chain_id
    AND r.input_token = p.input_token AND r.output_token = p.output_token AND r.size = p.size AND r.deposit_block_time >= p.asked)
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range, count(*) AS orders, count(fee) AS quoted,
  coalesce(sum(input_amount_usd - output_amount_usd) FILTER (WHERE fee IS NOT NULL), 0) AS paid_usd,
  coalesce(sum(output_amount_usd * fee / 1e18), 0) AS quoted_usd,
  coalesce(sum(input_amount_usd - output_amount_usd) FILTER (WHERE fee IS NOT NULL), 0)
    / nullif(coalesce(sum(output_amount_usd * fee / 1e18), 0), 0) AS paid_ratio
FROM q GROUP BY ALL
"""
