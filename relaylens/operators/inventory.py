"""Supply and demand: the token balances that relayers run on, and the orders nobody served."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaylens import settings
from relaylens.functions.columns import COMBO, RELAY_KEY, safe_div, size_band, token_units
from relaylens.operators.canonical import LOAD_DEPOSITS_SQL, LOAD_FILLS_SQL, allowed_tokens, first_by, load_deposits, load_fills, small_side
from relaylens.operators.enrich import FACTS_SQL, latest_prices, winning_fills

RAW = "decimal(38,0)"


def relayer_inventory(facts: DataFrame, fills: DataFrame) -> DataFrame:
    """Daily running balance per relayer, chain and token, in exact base units.

    A fill pays its output on the destination chain and is paid back its input on the
    repayment chain.  ``deepest`` is the lowest balance so far: the funding it took.
    Movements are summed per day first, so a balance runs over days, not over fills.
    """
    raw = winning_fills(fills).select(*RELAY_KEY, F.col("input_amount").alias("raw_in"), F.col("output_amount").alias("raw_out"), "repayment_chain_id")
    none = F.lit(0).cast(RAW)

    def movement(chain: str, symbol: str, out, back):
        return F.struct(F.col(chain).alias("chain_id"), F.col(symbol).alias("symbol"), out.alias("paid_out"), back.alias("paid_back"))

    moves = F.array(
        movement("destination_chain_id", "output_symbol", F.col("raw_out"), none),
        movement("repayment_chain_id", "input_symbol", none, F.col("raw_in")),
    )
    key = ["relayer", "chain_id", "symbol"]
    days = (
        facts.select(*RELAY_KEY, F.lower("relayer").alias("relayer"), "input_symbol", "output_symbol", F.to_date("fill_block_time").alias("fill_date"))
        .join(raw, RELAY_KEY)
        .select("relayer", "fill_date", F.explode(moves).alias("move"))
        .select("relayer", "fill_date", "move.*")
        .groupBy(*key, "fill_date")
        .agg(F.sum("paid_out").cast(RAW).alias("paid_out"), F.sum("paid_back").cast(RAW).alias("paid_back"))
    )
    so_far = Window.partitionBy(*key).orderBy("fill_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.withColumn("balance", F.sum((F.col("paid_back") - F.col("paid_out")).cast(RAW)).over(so_far).cast(RAW))
        .withColumn("deepest", F.least(none, F.min("balance").over(so_far)))
        .select(*key, "fill_date", "paid_out", "paid_back", "balance", "deepest")
    )


def unserved_demand(deposits: DataFrame, fills: DataFrame, prices: DataFrame, registry: DataFrame, as_of=settings.AS_OF) -> DataFrame:
    """Per route and size band: orders filled, expired and still open at ``as_of``, and the USD value that expired.

    Orders with a token that is not allowed or has no price are left out.
    """
    key = {"chain_id": "origin_chain_id", "destination_chain_id": "destination_chain_id", "deposit_id": "deposit_id"}
    orders = first_by(load_deposits(deposits), list(key), ["block_number", "transaction_hash", "log_index"]).withColumnsRenamed(key)
    served = load_fills(fills).select("origin_chain_id", F.col("chain_id").alias("destination_chain_id"), "deposit_id", F.lit(True).alias("served")).distinct()
    tokens = small_side(latest_prices(prices, as_of).join(allowed_tokens(registry), "token_address"))
    for side in ("input", "output"):
        named = {"token_address": f"{side}_token", "symbol": f"{side}_symbol", "price_usd": f"{side}_price"}
        orders = orders.join(tokens.select(*named).withColumnsRenamed(named), f"{side}_token")

    usd = token_units("input_amount", "input_symbol") * F.col("input_price").cast("double")
    state = F.when(F.col("served"), "filled").when(F.col("fill_deadline") < int(as_of.timestamp()), "expired").otherwise("open")
    found = orders.join(served, RELAY_KEY, "left").withColumns({"usd": usd, "state": state}).withColumn("amount_range", size_band("usd"))
    return (
        found.groupBy(*COMBO)
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("state") == "filled").alias("filled"),
            F.count_if(F.col("state") == "expired").alias("expired"),
            F.count_if(F.col("state") == "open").alias("open_orders"),
            F.sum(F.when(F.col("state") == "expired", F.col("usd")).otherwise(0.0)).alias("expired_usd"),
        )
        .withColumn("fill_rate", safe_div(F.col("filled").cast("double"), F.col("filled") + F.col("expired")))
    )


# Reference SQL (DuckDB, landed tables as views under their names).

RELAYER_INVENTORY_SQL = f"""
WITH facts AS ({FACTS_SQL}),
won AS (SELECT origin_chain_id, chain_id AS destination_chain_id, deposit_id, input_amount AS raw_in, output_amount AS raw_out, repayment_chain_id
        FROM relay_fills
        QUALIFY row_number() OVER (PARTITION BY origin_chain_id, chain_id, deposit_id
                                   ORDER BY block_number, lower(transaction_hash), log_index, landed_at) = 1),
served AS (SELECT * FROM facts JOIN won USING (origin_chain_id, destination_chain_id, deposit_id)),
moves AS (SELECT relayer, destination_chain_id AS chain_id, output_symbol AS symbol, CAST(fill_block_time AS DATE) AS fill_date,
                 raw_out AS paid_out, CAST(0 AS DECIMAL(38,0)) AS paid_back FROM served
          UNION ALL
          SELECT relayer, repayment_chain_id, input_symbol, CAST(fill_block_time AS DATE), 0, raw_in FROM served),
days AS (SELECT relayer, chain_id, symbol, fill_date, sum(paid_out) AS paid_out, sum(paid_back) AS paid_back FROM moves GROUP BY ALL),
running AS (SELECT *, sum(paid_back - paid_out) OVER (PARTITION BY relayer, chain_id, symbol ORDER BY fill_date) AS balance FROM days)
SELECT *, least(0, min(balance) OVER (PARTITION BY relayer, chain_id, symbol ORDER BY fill_date)) AS deepest FROM running
"""

UNSERVED_DEMAND_SQL = f"""
WITH fills AS ({LOAD_FILLS_SQL}), deposits AS ({LOAD_DEPOSITS_SQL}),
newest AS (SELECT lower(token_address) AS token, symbol, CAST(price_usd AS DOUBLE) AS price FROM token_prices WHERE price_date <= DATE '2024-11-01'
           QUALIFY row_number() OVER (PARTITION BY lower(token_address) ORDER BY price_date DESC, symbol NULLS LAST, price_usd) = 1),
tokens AS (SELECT * FROM newest WHERE token IN (SELECT lower(token_address) FROM token_registry WHERE allowed)),
orders AS (SELECT * FROM deposits
           QUALIFY row_number() OVER (PARTITION BY chain_id, destination_chain_id, deposit_id ORDER BY block_number, transaction_hash, log_index) = 1),
valued AS (
  SELECT o.chain_id AS origin_chain_id, o.destination_chain_id, i.symbol AS input_symbol, u.symbol AS output_symbol,
         CAST(o.input_amount AS DOUBLE) * i.price / CASE WHEN upper(i.symbol) IN ('WETH', 'ETH', 'DAI') THEN 1e18
           WHEN upper(i.symbol) = 'WBTC' THEN 1e8 WHEN upper(i.symbol) IN ('USDC', 'USDT') THEN 1e6 ELSE 1 END AS usd,
         CASE WHEN EXISTS (SELECT 1 FROM fills f WHERE f.origin_chain_id = o.chain_id AND f.chain_id = o.destination_chain_id AND f.deposit_id = o.deposit_id)
              THEN 'filled' WHEN o.fill_deadline < 1730419200 THEN 'expired' ELSE 'open' END AS state
  FROM orders o JOIN tokens i ON i.token = o.input_token JOIN tokens u ON u.token = o.output_token)
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol,
       CASE WHEN usd < 1000 THEN '0-1k' WHEN usd < 10000 THEN '1k-10k' WHEN usd < 100000 THEN '10k-100k' ELSE '100k+' END AS amount_range,
       count(*) AS orders, count(*) FILTER (state = 'filled') AS filled, count(*) FILTER (state = 'expired') AS expired,
       count(*) FILTER (state = 'open') AS open_orders, coalesce(sum(usd) FILTER (state = 'expired'), 0) AS expired_usd,
       count(*) FILTER (state = 'filled') / nullif(count(*) FILTER (state <> 'open'), 0) AS fill_rate
FROM valued GROUP BY ALL
"""
