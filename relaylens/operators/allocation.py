"""Splitting a capital budget over routes from their backtested fund curves.

Each profitable curve row is an option costing ceil(fund / step) budget
steps.  Choosing at most one option per route to maximise total profit within
the budget is a multiple-choice knapsack.  The data-sized work (the replay
that produced the curves) is already done; each portfolio is then at most a
few hundred options, solved by dynamic programming in one grouped pandas task
per portfolio, so portfolios run in parallel and nothing reaches the driver.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaylens import settings
from relaylens.functions.columns import ROUTE

# The grouped work below runs in Python workers; its code travels with each
# task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def options(curve: DataFrame, step: float = settings.BUDGET_STEP_USD) -> DataFrame:
    """Profitable curve rows with their cost in budget steps."""
    return curve.filter(F.col("total_profit") > 0).withColumn("steps", F.ceil(F.col("fund") / step).cast("int"))


def allocation_options(
    curve: DataFrame,
    keys: list[str] = ROUTE,
    step: float = settings.BUDGET_STEP_USD,
    budget: float = settings.BUDGET_USD,
) -> DataFrame:
    """Best profit per group using at most k steps, for k from the cheapest option up to the budget."""
    max_steps = int(math.floor(budget / step))
    o = options(curve, step).filter(F.col("steps") <= max_steps)
    return (
        o.select(*keys, "total_profit", F.explode(F.sequence(F.col("steps"), F.lit(max_steps))).alias("steps"))
        .groupBy(*keys, "steps")
        .agg(F.max("total_profit").alias("best_profit"))
        .select(*keys, F.col("steps").cast("int").alias("steps"), "best_profit")
    )


def _solve(pdf: pd.DataFrame, portfolio: list[str], capacity: int, step: float) -> pd.DataFrame:
    """Multiple-choice knapsack over one portfolio's options."""
    cols = portfolio + ROUTE + ["allocation", "expected_profit", "total_allocation", "total_expected_profit"]
    if pdf.empty:
        return pd.DataFrame(columns=cols)
    pdf = pdf.sort_values(ROUTE + ["steps", "total_profit"], kind="mergesort").reset_index(drop=True)
    groups = [g for _, g in pdf.groupby(ROUTE, sort=True)]
    neg = np.iinfo(np.int64).min // 4
    best = np.full(capacity + 1, neg, dtype=np.int64)
    best[0] = 0
    choices = []
    for g in groups:
        costs = g["steps"].to_numpy(dtype=np.int64)
        gains = np.round(g["total_profit"].to_numpy() * 1e6).astype(np.int64)
        nxt = best.copy()
        pick = np.full(capacity + 1, -1, dtype=np.int64)
        for j in range(len(g)):
            c = costs[j]
            if c > capacity:
                continue
            cand = np.full(capacity + 1, neg, dtype=np.int64)
            cand[c:] = np.where(best[: capacity + 1 - c] > neg, best[: capacity + 1 - c] + gains[j], neg)
            better = cand > nxt
            nxt = np.where(better, cand, nxt)
            pick = np.where(better, j, pick)
        choices.append(pick)
        best = nxt
    cap = int(np.argmax(best))
    rows = []
    for g, pick in zip(reversed(groups), reversed(choices)):
        j = int(pick[cap])
        if j >= 0:
            r = g.iloc[j]
            rows.append(r)
            cap -= int(r["steps"])
        # when j < 0 this route is unfunded and the same capacity carries back
    rows.reverse()
    if not rows:
        return pd.DataFrame(columns=cols)
    head = pdf.iloc[0]
    out = pd.DataFrame(
        {
            **{k: [head[k]] * len(rows) for k in portfolio},
            **{k: [r[k] for r in rows] for k in ROUTE},
            "allocation": [float(r["steps"]) * step for r in rows],
            "expected_profit": [float(r["total_profit"]) for r in rows],
        }
    )
    out["total_allocation"] = float(out["allocation"].sum())
    out["total_expected_profit"] = float(sum(float(r["total_profit"]) for r in rows))
    return out[cols]


def allocate_capital(
    curve: DataFrame,
    portfolio: list[str] | None = None,
    budget: float = settings.BUDGET_USD,
    step: float = settings.BUDGET_STEP_USD,
) -> DataFrame:
    """The most profitable split of ``budget`` per portfolio, at most one option per route."""
    portfolio = portfolio or []
    capacity = int(math.floor(budget / step))
    o = options(curve, step).filter(F.col("steps") <= capacity).select(*portfolio, *ROUTE, "steps", "total_profit")
    key_fields = [f for f in o.schema.fields if f.name in portfolio + ROUTE]
    by_name = {f.name: f for f in key_fields}
    schema = T.StructType(
        [by_name[k] for k in portfolio + ROUTE]
        + [
            T.StructField("allocation", T.DoubleType()),
            T.StructField("expected_profit", T.DoubleType()),
            T.StructField("total_allocation", T.DoubleType()),
            T.StructField("total_expected_profit", T.DoubleType()),
        ]
    )
    grouping = portfolio if portfolio else [F.lit(0).alias("_portfolio")]
    if not portfolio:
        o = o.withColumn("_portfolio", F.lit(0))
        grouping = ["_portfolio"]
    return o.groupBy(*grouping).applyInPandas(
        lambda pdf: _solve(pdf, portfolio, capacity, step), schema=schema
    )
