"""Canonical forms of the landed tables and their validation rules.

Landed rows repeat (a log is replayed in a later batch) and carry addresses and
hashes in mixed letter case.  These functions lower-case identifiers, keep one
row per key by an explicit order, and split invalid rows off with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relaylens.functions.columns import (
    ADDRESS_PATTERN,
    AMOUNT_TEXT_PATTERN,
    HASH_PATTERN,
    all_of,
    matches,
)

FILL_ADDRESSES = ["input_token", "output_token", "exclusive_relayer", "relayer", "depositor", "recipient"]
DEPOSIT_ADDRESSES = ["input_token", "output_token", "depositor", "recipient", "exclusive_relayer"]
# The hash comes first: sorts compare key columns in this order, and nearly every hash differs.
LOG_KEY = ["transaction_hash", "log_index", "chain_id"]

# Row-count ceiling for a lookup side that is broadcast instead of shuffled.
BROADCAST_MAX_ROWS = 200_000


def first_by(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key: the first in the given order.

    row_number() = 1 lets Spark insert a partial per-key limit before the
    shuffle, so repeated rows are dropped map-side.  Rows are sorted by ``keys``
    as they stand: with a column of few values first, such as the chain, nearly
    every comparison has to look at the others too.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a lookup side only after checking it holds at most max_rows.

    A larger side is returned as is and joins by shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def lower_ids(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: F.lower(F.col(c)) for c in columns})


# ---------------------------------------------------------------- fills


def fill_reject_reason(df: DataFrame) -> Column:
    """The first failed rule of a landed fill, NULL when it is valid."""
    address_ok = all_of([matches(c, ADDRESS_PATTERN) for c in FILL_ADDRESSES])
    hash_ok = matches("transaction_hash", HASH_PATTERN)
    amount_ok = F.coalesce((F.col("input_amount") >= 0) & (F.col("output_amount") >= 0), F.lit(False))
    position_ok = F.coalesce((F.col("block_number") >= 0) & (F.col("log_index") >= 0), F.lit(False))
    return (
        F.when(~address_ok, "address")
        .when(~hash_ok, "hash")
        .when(~amount_ok, "amount")
        .when(~position_ok, "position")
    )


def canonical_fills(fills: DataFrame) -> DataFrame:
    """Lower-cased identifiers; every landed row kept."""
    return lower_ids(fills, FILL_ADDRESSES + ["transaction_hash"])


def dedup_logs(df: DataFrame) -> DataFrame:
    """One row per log key: the earliest landed, then the smallest values."""
    rest = [c for c in df.columns if c not in LOG_KEY and c != "landed_at"]
    order = [F.col("landed_at").asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]
    return first_by(df, LOG_KEY, order)


def valid_fills(fills: DataFrame) -> DataFrame:
    return canonical_fills(fills.filter(fill_reject_reason(fills).isNull()))


def fill_rejects(fills: DataFrame) -> DataFrame:
    """Every landed fill row that fails validation, with the first failed rule."""
    return (
        fills.withColumn("reason", fill_reject_reason(fills))
        .filter(F.col("reason").isNotNull())
        .select("chain_id", "transaction_hash", "log_index", "deposit_id", "landed_at", "reason")
    )


def load_fills(fills: DataFrame) -> DataFrame:
    """Valid fills, lower-cased, one row per log key."""
    return dedup_logs(valid_fills(fills)).select(*fills.columns)


# ---------------------------------------------------------------- deposits


def deposit_reject_reason(df: DataFrame) -> Column:
    address_ok = all_of([matches(c, ADDRESS_PATTERN) for c in DEPOSIT_ADDRESSES])
    hash_ok = matches("transaction_hash", HASH_PATTERN)
    amount_ok = F.coalesce(
        F.col("input_amount").rlike(AMOUNT_TEXT_PATTERN) & F.col("output_amount").rlike(AMOUNT_TEXT_PATTERN),
        F.lit(False),
    )
    epoch_ok = F.coalesce(
        (F.col("quote_timestamp") >= 0) & (F.col("fill_deadline") >= 0) & (F.col("exclusivity_deadline") >= 0),
        F.lit(False),
    )
    return (
        F.when(~address_ok, "address")
        .when(~hash_ok, "hash")
        .when(~amount_ok, "amount")
        .when(~epoch_ok, "epoch")
    )


def canonical_deposits(deposits: DataFrame) -> DataFrame:
    return lower_ids(deposits, DEPOSIT_ADDRESSES + ["transaction_hash"])


def valid_deposits(deposits: DataFrame) -> DataFrame:
    return canonical_deposits(deposits.filter(deposit_reject_reason(deposits).isNull()))


def deposit_rejects(deposits: DataFrame) -> DataFrame:
    return (
        deposits.withColumn("reason", deposit_reject_reason(deposits))
        .filter(F.col("reason").isNotNull())
        .select("chain_id", "transaction_hash", "log_index", "deposit_id", "landed_at", "reason")
    )


def load_deposits(deposits: DataFrame) -> DataFrame:
    """Valid deposits, lower-cased, amounts kept as landed text, one row per log key."""
    return dedup_logs(valid_deposits(deposits)).select(*deposits.columns)


# ---------------------------------------------------------------- chain data


def load_transactions(txs: DataFrame) -> DataFrame:
    """One gas record per (chain, hash); kinds lists the event types seen."""
    t = txs.withColumn("transaction_hash", F.lower("transaction_hash"))
    kinds = t.groupBy("chain_id", "transaction_hash").agg(F.sort_array(F.collect_set("event_type")).alias("kinds"))
    one = first_by(
        t,
        ["chain_id", "transaction_hash"],
        [
            F.col("event_type").asc_nulls_last(),
            "block_timestamp",
            "gas_used",
            "gas_price",
            "total_gas_fee",
        ],
    ).drop("event_type")
    return one.join(kinds, ["chain_id", "transaction_hash"]).select(
        "chain_id", "transaction_hash", "block_timestamp", "gas_used", "gas_price", "total_gas_fee", "kinds"
    )


def gas_by_transaction(txs: DataFrame) -> DataFrame:
    """One gas row per (chain, lower-cased hash), from the smallest event type.

    A transaction holding a fill and a deposit is landed twice; charging its
    gas once per fill needs exactly one row here.
    """
    t = txs.select(
        "chain_id",
        F.lower("transaction_hash").alias("transaction_hash"),
        "event_type",
        "gas_used",
        "gas_price",
        "total_gas_fee",
    )
    return first_by(
        t,
        ["transaction_hash", "chain_id"],
        [F.col("event_type").asc_nulls_last(), "gas_used", "gas_price", "total_gas_fee"],
    ).drop("event_type")


def load_blocks(blocks: DataFrame) -> DataFrame:
    """One header per (chain, block); rows sharing a key are copies."""
    return first_by(
        blocks,
        ["chain_id", "block_number"],
        [
            "block_timestamp",
            "gas_used",
            "gas_limit",
            F.col("base_fee_per_gas").asc_nulls_last(),
        ],
    )


def allowed_tokens(registry: DataFrame) -> DataFrame:
    """Lower-cased addresses on the allow-list."""
    return (
        registry.filter(F.col("allowed"))
        .select(F.lower("token_address").alias("token_address"))
        .distinct()
    )


# Reference SQL (DuckDB, landed tables as views under their names) for the
# validation and load rules; the tests compare the Spark jobs with it.

_ADDRESS_SQL = "coalesce(regexp_full_match(lower({c}), '0x[0-9a-f]{{40}}'), false)"
_HASH_SQL = "coalesce(regexp_full_match(lower(transaction_hash), '0x[0-9a-f]{64}'), false)"
_AMOUNT_TEXT_SQL = "coalesce(regexp_full_match({c}, '[0-9]{{1,38}}'), false)"

FILL_REASON_SQL = f"""CASE
  WHEN NOT ({' AND '.join(_ADDRESS_SQL.format(c=c) for c in FILL_ADDRESSES)}) THEN 'address'
  WHEN NOT {_HASH_SQL} THEN 'hash'
  WHEN NOT coalesce(input_amount >= 0 AND output_amount >= 0, false) THEN 'amount'
  WHEN NOT coalesce(block_number >= 0 AND log_index >= 0, false) THEN 'position' END"""

DEPOSIT_REASON_SQL = f"""CASE
  WHEN NOT ({' AND '.join(_ADDRESS_SQL.format(c=c) for c in DEPOSIT_ADDRESSES)}) THEN 'address'
  WHEN NOT {_HASH_SQL} THEN 'hash'
  WHEN NOT ({_AMOUNT_TEXT_SQL.format(c='input_amount')} AND {_AMOUNT_TEXT_SQL.format(c='output_amount')}) THEN 'amount'
  WHEN NOT coalesce(quote_timestamp >= 0 AND fill_deadline >= 0 AND exclusivity_deadline >= 0, false) THEN 'epoch' END"""

FILL_REJECTS_SQL = f"""
SELECT chain_id, transaction_hash, log_index, deposit_id, landed_at, reason
FROM (SELECT *, {FILL_REASON_SQL} AS reason FROM relay_fills)
WHERE reason IS NOT NULL
"""

DEPOSIT_REJECTS_SQL = f"""
SELECT chain_id, transaction_hash, log_index, deposit_id, landed_at, reason
FROM (SELECT *, {DEPOSIT_REASON_SQL} AS reason FROM relay_deposits)
WHERE reason IS NOT NULL
"""

_FILL_COLUMNS = [
    "chain_id", "input_token", "output_token", "input_amount", "output_amount", "repayment_chain_id",
    "origin_chain_id", "deposit_id", "fill_deadline", "exclusivity_deadline", "exclusive_relayer", "relayer",
    "depositor", "recipient", "message", "transaction_hash", "block_number", "log_index", "landed_at",
]
_DEPOSIT_COLUMNS = [
    "chain_id", "block_number", "transaction_hash", "log_index", "input_token", "output_token", "input_amount",
    "output_amount", "destination_chain_id", "deposit_id", "quote_timestamp", "fill_deadline",
    "exclusivity_deadline", "depositor", "recipient", "exclusive_relayer", "message", "landed_at",
]


def _load_logs_sql(table: str, columns: list[str], lowered: list[str], reason: str) -> str:
    shown = ", ".join(f"lower({c}) AS {c}" if c in lowered else c for c in columns)
    rest = [c for c in columns if c not in LOG_KEY and c != "landed_at"]
    order = ", ".join(["landed_at NULLS LAST"] + [f"{c} NULLS FIRST" for c in rest])
    return f"""
SELECT {', '.join(columns)} FROM (
  SELECT *, row_number() OVER (PARTITION BY chain_id, transaction_hash, log_index ORDER BY {order}) AS rn
  FROM (SELECT {shown} FROM {table} WHERE ({reason}) IS NULL))
WHERE rn = 1
"""


LOAD_FILLS_SQL = _load_logs_sql("relay_fills", _FILL_COLUMNS, FILL_ADDRESSES + ["transaction_hash"], FILL_REASON_SQL)
LOAD_DEPOSITS_SQL = _load_logs_sql(
    "relay_deposits", _DEPOSIT_COLUMNS, DEPOSIT_ADDRESSES + ["transaction_hash"], DEPOSIT_REASON_SQL
)

LOAD_TRANSACTIONS_SQL = """
SELECT chain_id, transaction_hash, block_timestamp, gas_used, gas_price, total_gas_fee, kinds FROM (
  SELECT chain_id, lower(transaction_hash) AS transaction_hash, block_timestamp, gas_used, gas_price, total_gas_fee,
    row_number() OVER (PARTITION BY chain_id, lower(transaction_hash)
                       ORDER BY event_type NULLS LAST, block_timestamp, gas_used, gas_price, total_gas_fee) AS rn,
    list_sort(list_distinct(list(event_type) OVER (PARTITION BY chain_id, lower(transaction_hash)))) AS kinds
  FROM chain_txs)
WHERE rn = 1
"""

LOAD_BLOCKS_SQL = """
SELECT chain_id, block_number, block_timestamp, gas_used, gas_limit, base_fee_per_gas FROM (
  SELECT *, row_number() OVER (PARTITION BY chain_id, block_number
                               ORDER BY block_timestamp, gas_used, gas_limit, base_fee_per_gas NULLS LAST) AS rn
  FROM chain_blocks)
WHERE rn = 1
"""
