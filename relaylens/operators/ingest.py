"""Landed batches into stored tables.

The loads validate, canonicalise and de-duplicate a landed batch and apply it
to a stored table with the table's write rule: logs and blocks keep the stored
row (append-new), prices and cursors take the new row (upsert), quotes are
replaced in full, and hourly probes are appended as they come.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaylens.operators import canonical
from relaylens.operators.canonical import LOG_KEY, first_by
from relaylens.session import together
from relaylens.sources.store import TableStore

PRICE_KEY = ["token_address", "symbol", "price_date"]
REJECT_KEY = [*LOG_KEY, "landed_at", "reason"]


def price_batch(prices: DataFrame) -> DataFrame:
    """One row per (token, symbol, day) of a landed price batch; later rows win.

    Rows without a symbol or a price are skipped; addresses are lower-cased.
    Input order is that of file names, then of rows in a file; for rows that
    come from no file it is the order of partitions.
    """
    try:
        position = F.struct("_metadata.file_path", "_metadata.row_index")
        prices.select(position)
    except AnalysisException:
        position = F.monotonically_increasing_id()
    p = (
        prices.filter(F.col("symbol").isNotNull() & F.col("price_usd").isNotNull())
        .withColumn("token_address", F.lower("token_address"))
        .withColumn("_pos", position)
    )
    return first_by(p, PRICE_KEY, [F.col("_pos").desc()]).drop("_pos").select(*prices.columns)


def store_logs(store: TableStore, name: str, logs: DataFrame, keep_batch: bool) -> int:
    """Store each valid log once; with ``keep_batch`` those of this batch stand in ``new_<name>`` too."""
    if keep_batch:
        return store.append_new(name, canonical.dedup_logs(logs), LOG_KEY)
    return store.append_once(name, logs, LOG_KEY, canonical.dedup_logs)


def store_fills(store: TableStore, landed: DataFrame, keep_batch: bool = True) -> int:
    """Append a landed fill batch: rejects kept apart, new logs stored once."""
    added, _ = together(
        lambda: store_logs(store, "fills", canonical.valid_fills(landed), keep_batch),
        lambda: store.append_new("fill_rejects", canonical.fill_rejects(landed), REJECT_KEY),
    )
    return added


def store_deposits(store: TableStore, landed: DataFrame, keep_batch: bool = True) -> int:
    added, _ = together(
        lambda: store_logs(store, "deposits", canonical.valid_deposits(landed), keep_batch),
        lambda: store.append_new("deposit_rejects", canonical.deposit_rejects(landed), REJECT_KEY),
    )
    return added


def store_transactions(store: TableStore, landed: DataFrame) -> int:
    return store.append_new("transactions", canonical.load_transactions(landed), ["chain_id", "transaction_hash"])


def store_blocks(store: TableStore, landed: DataFrame) -> int:
    return store.append_new("blocks", canonical.load_blocks(landed), ["chain_id", "block_number"])


def store_prices(store: TableStore, landed: DataFrame) -> DataFrame:
    return store.upsert("prices", price_batch(landed), PRICE_KEY)


def store_cursors(store: TableStore, cursors: DataFrame) -> DataFrame:
    return store.upsert("cursors", cursors, ["chain_id"])


def read_evolved(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Read files of older and newer layouts under one declared schema.

    Columns a file lacks read as NULL; nothing is inferred from the files.
    """
    return spark.read.schema(schema).parquet(*paths)
