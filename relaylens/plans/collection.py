"""Collection jobs: loads into stored tables and the fetch plans.

Jobs that store write under a new folder in the session's shared folder
(``spark.checkpoint.dir``) and return the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relaylens.operators import canonical, collection, ingest, quotes
from relaylens.session import run_dir
from relaylens.sources.store import TableStore
from relaylens.sources.tables import RelayTables


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, run_dir(spark, name))


def load_fills(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, "load_fills")
    ingest.store_fills(store, RelayTables(spark, root).relay_fills)
    return store.read("fills")


def fill_rejects(spark: SparkSession, root: str) -> DataFrame:
    return canonical.fill_rejects(RelayTables(spark, root).relay_fills)


def load_deposits(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, "load_deposits")
    ingest.store_deposits(store, RelayTables(spark, root).relay_deposits)
    return store.read("deposits")


def deposit_rejects(spark: SparkSession, root: str) -> DataFrame:
    return canonical.deposit_rejects(RelayTables(spark, root).relay_deposits)


def load_transactions(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, "load_transactions")
    ingest.store_transactions(store, RelayTables(spark, root).chain_txs)
    return store.read("transactions")


def load_blocks(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, "load_blocks")
    ingest.store_blocks(store, RelayTables(spark, root).chain_blocks)
    return store.read("blocks")


def load_prices(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, "load_prices")
    return ingest.store_prices(store, RelayTables(spark, root).token_prices)


def update_sync_cursors(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    store = _store(spark, "update_sync_cursors")
    store.replace("cursors", t.sync_cursors)
    return ingest.store_cursors(store, collection.update_sync_cursors(t.relay_fills, t.sync_cursors))


def block_ranges(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    return collection.block_ranges(t.sync_cursors, t.chain_blocks)


def pending_blocks(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    return collection.pending_blocks(t.relay_fills, t.relay_deposits, t.chain_blocks)


def missed_deposits(spark: SparkSession, root: str) -> DataFrame:
    """Deposits that the collection lost, refused ones not among them."""
    t = RelayTables(spark, root)
    return collection.missed_deposits(t.relay_deposits, t.relay_fills)


def pending_transactions(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    return collection.pending_transactions(t.relay_fills, t.relay_deposits, t.chain_txs)


def referenced_blocks(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    return collection.referenced_blocks(t.relay_fills, t.relay_deposits)


def token_universe(spark: SparkSession, root: str) -> DataFrame:
    return collection.token_universe(RelayTables(spark, root).relay_fills)


def unpriced_tokens(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    return collection.unpriced_tokens(t.relay_fills, t.token_prices)


def resolve_symbols(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    return collection.resolve_symbols(t.relay_fills, t.token_registry, t.token_prices)


def pending_relays(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    return collection.pending_relays(
        t.relay_fills, t.relay_deposits, t.chain_txs, t.chain_blocks, t.token_prices, t.token_registry
    )


def block_at_time(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    return collection.block_at_time(t.relay_deposits, t.chain_blocks)


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    return collection.ingest_summary(t.relay_fills, t.relay_deposits)


def store_relay_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored quote table with one usable quote per relay."""
    store = _store(spark, "relay_quotes")
    return store.replace("relay_quotes", quotes.ingest_relay_quotes(RelayTables(spark, root).relay_quotes))


def append_hourly_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Append valid probes to the probe history and summarise it per lane and hour."""
    store = _store(spark, "hourly_quotes")
    history = store.append("hourly_quotes", quotes.valid_probes(RelayTables(spark, root).hourly_quotes))
    return quotes.hourly_fee_levels(history)


def store_facts(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact table once per relay key and return it."""
    store = _store(spark, "facts")
    store.append_new("facts", RelayTables(spark, root).build_facts(), ["origin_chain_id", "destination_chain_id", "deposit_id"])
    return store.read("facts")

