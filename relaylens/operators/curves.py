"""The marginal profit curve: what larger orders add on each target route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylens import settings
from relaylens.functions.columns import ROUTE
from relaylens.operators.enrich import FACTS_SQL, profit
from relaylens.operators.routes import TARGETS_SQL, in_target_routes
from relaylens.operators.windows import running_sum


def marginal_profit_curve(
    facts: DataFrame,
    targets: DataFrame,
    min_output_usd: float = 10000.0,
    capital_factor: float = 4.0,
    gas_token_usd: float = settings.GAS_TOKEN_USD,
) -> DataFrame:
    """Profitable fills above min_output_usd on target routes, in ascending order
    size, with the running profit and the running profit per unit of this
    order's capital (capital_factor x output USD).
    """
    rows = (
        in_target_routes(facts, targets)
        .withColumn("profit", profit(gas_token_usd))
        .filter((F.col("profit") > 0) & (F.col("output_amount_usd") > min_output_usd))
        .select(*ROUTE, "deposit_id", (F.col("output_amount_usd") * capital_factor).alias("amount"), "profit")
        .withColumn("profit_rate", F.col("profit") / F.col("amount"))
    )
    curve = running_sum(rows, ROUTE, ["amount", "deposit_id"], "profit", "cumulative_profit")
    return curve.withColumn("average_rate", F.col("cumulative_profit") / F.col("amount")).select(
        *ROUTE, "deposit_id", "amount", "profit", "profit_rate", "cumulative_profit", "average_rate"
    )


# Reference SQL (DuckDB, landed tables as views under their names); the tests
# compare the Spark job with it.
MARGINAL_PROFIT_CURVE_SQL = f"""
WITH facts AS ({FACTS_SQL}), t AS ({TARGETS_SQL}),
r AS (SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, deposit_id,
        output_amount_usd * 4 AS amount, input_amount_usd - output_amount_usd - gas_fee * 2700 AS profit
      FROM facts SEMI JOIN t USING (origin_chain_id, destination_chain_id, input_symbol, output_symbol)
      WHERE input_amount_usd - output_amount_usd - gas_fee * 2700 > 0 AND output_amount_usd > 10000)
SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, deposit_id, amount, profit,
  profit / amount AS profit_rate, cumulative_profit, cumulative_profit / amount AS average_rate
FROM (SELECT *, sum(profit) OVER (PARTITION BY origin_chain_id, destination_chain_id, input_symbol, output_symbol
                                  ORDER BY amount, deposit_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                AS cumulative_profit FROM r)
"""
