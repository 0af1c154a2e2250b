"""End-to-end runs that keep stored tables between steps.

* ``enrich_relays_incremental``: after each landing period, add or revise the
  facts of the relays it touches; those lacking an input wait in a durable
  table and are retried every run.
* ``hourly_collection``: per landing hour, store new logs, list missing blocks
  and transactions, move the cursors.
* ``analysis_refresh``: enrich new fills, replace targets and leaders, export
  both reports as CSV.
* ``capital_study``: replay, store the curve as CSV, read it back under a fixed
  schema, reject inconsistent rows, allocate the budget.

Hour-by-hour runs are driven from the distinct landing hours, a list bounded
by the calendar; each run is an ordinary distributed job over the rows landed
so far.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylens import settings
from relaylens.functions.columns import COMBO, HASH_PATTERN, RELAY_KEY, matches
from relaylens.operators import allocation, canonical, capital, enrich, ingest, quotes, relayers, routes
from relaylens.operators.canonical import LOG_KEY
from relaylens.session import run_dir, together
from relaylens.sources.files import CURVE_SCHEMA, export_csv, read_curve, reject_inconsistent_curve
from relaylens.sources.store import TableStore
from relaylens.sources.tables import RelayTables


def landing_batches(*tables: DataFrame, unit: str = "hour") -> list[dt.datetime]:
    """Distinct landing periods (landed_at truncated to ``unit``), oldest first.

    The list is bounded by the calendar; each period is one run.
    """
    periods = None
    for t in tables:
        h = t.select(F.date_trunc(unit, "landed_at").alias("h"))
        periods = h if periods is None else periods.unionByName(h)
    return [r.h for r in periods.distinct().orderBy("h").collect()]


_UNIT_SPAN = {"minute": dt.timedelta(minutes=1), "hour": dt.timedelta(hours=1), "day": dt.timedelta(days=1), "week": dt.timedelta(days=7)}


def landed_in(df: DataFrame, period: dt.datetime, unit: str = "hour") -> DataFrame:
    """Rows landed in one period.  The range bounds reach the parquet scan as
    pushed filters, so a run reads only the row groups of its period."""
    rows = df.filter(F.col("landed_at") >= F.lit(period))
    if unit in _UNIT_SPAN:
        rows = rows.filter(F.col("landed_at") < F.lit(period + _UNIT_SPAN[unit]))
    return rows.filter(F.date_trunc(unit, "landed_at") == F.lit(period))


# ---------------------------------------------------------------- incremental facts


# A deposit, and with it every fill that claims it.
DEPOSIT_KEY = ["origin_chain_id", "deposit_id"]


def relay_layout(chain: str, ids: int = 50_000) -> dict[str, str]:
    """Folders by origin chain and range of deposit ids.  Ids count up, so a landed batch belongs to few of them."""
    return {"part_chain": chain, "part_ids": f"deposit_id div {ids}"}


#: How the logs and facts of relays are laid out.
RELAY_LAYOUTS = {
    "fills": relay_layout("origin_chain_id"),
    "deposits": relay_layout("chain_id"),
    "deposit_matches": relay_layout("chain_id"),
    "facts": relay_layout("origin_chain_id"),
}


def logs_of(store: TableStore, name: str, touched: DataFrame, since: dt.datetime | None) -> DataFrame:
    """The stored logs of touched relays, by the columns of ``touched``.

    Of the logs landed ``since`` the batch began nearly all belong to them, of older ones nearly none.  So the bare keys
    are compared first, and whole rows only with the short list of exceptions: history is read, but not shuffled.
    """
    key = touched.columns
    old = F.coalesce(F.col("landed_at") < F.lit(since), F.lit(False))
    logs = store.near(name, touched).dropna(subset=key).withColumn("_old", old)
    keys = logs.select(*key, "_old").join(touched.withColumn("_touched", F.lit(True)), key, "left")
    odd = store.replace(f"odd_{name}", keys.where(F.col("_old") == F.col("_touched").isNotNull()).select(*key, "_old").distinct())
    logs = logs.join(canonical.small_side(odd.withColumn("_odd", F.lit(True))), [*key, "_old"], "left")
    return logs.where(F.col("_old") == F.col("_odd").isNotNull()).drop("_old", "_odd")


def touched_logs(store: TableStore, new_fills: DataFrame | None, new_deposits: DataFrame | None, deposits: str = "deposit_matches") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The relays that a landed batch touches, and all stored fills and deposits of these and of the relays still waiting.

    Before there are facts, that is every stored fill and deposit.  What waits is kept with its logs, so it is not
    looked for among the stored ones again.
    """
    if not store.exists("facts"):
        fills = store.read("fills")
        return fills.select(*DEPOSIT_KEY), fills, store.read(deposits)
    batch = []
    if new_fills is not None:
        batch.append(new_fills.select(*DEPOSIT_KEY, "landed_at"))
    if new_deposits is not None:
        batch.append(new_deposits.select(F.col("chain_id").alias("origin_chain_id"), "deposit_id", "landed_at"))
    batch = reduce(DataFrame.union, batch)
    since = batch.agg(F.min("landed_at")).first()[0]
    touched = store.replace("touched_relays", batch.select(*DEPOSIT_KEY).distinct())
    origins = touched.withColumnRenamed("origin_chain_id", "chain_id")
    found = together(lambda: logs_of(store, "fills", touched, since), lambda: logs_of(store, deposits, origins, since))
    waiting = [store.read("waiting_relays").join(touched, DEPOSIT_KEY, "left_anti"), store.read("waiting_deposits").join(origins, origins.columns, "left_anti")]
    return touched, *[logs.unionByName(more.select(*logs.columns)) for logs, more in zip(found, waiting, strict=True)]


def store_touched_facts(store: TableStore, touched: DataFrame, fills: DataFrame, deposits: DataFrame, found: DataFrame, registry: DataFrame) -> int:
    """Replace the facts of touched relays by those ``found``, and keep relays without one waiting."""
    first = not store.exists("facts")
    found = store.replace("facts" if first else "touched_facts", found)
    if first:
        store_waiting_relays(store, fills, deposits, found, registry)
        return found.count()
    added, _ = together(lambda: revise_facts(store, touched, found), lambda: store_waiting_relays(store, fills, deposits, found, registry))
    return added


def revise_facts(store: TableStore, touched: DataFrame, found: DataFrame) -> int:
    """Replace or withdraw the stored facts of touched relays that changed, and add new ones; returns how many were added.

    Few touched relays have a fact already.  They are found by their keys alone.
    """
    stored = store.near("facts", touched)
    known = store.replace("known_relays", stored.select(*RELAY_KEY).join(touched, DEPOSIT_KEY, "left_semi").select(*RELAY_KEY))
    listed = canonical.small_side(known)
    before = stored.join(listed, RELAY_KEY, "left_semi").select(*RELAY_KEY, F.struct(*found.columns).alias("before"))
    now = found.join(listed, RELAY_KEY, "left_semi").select(*RELAY_KEY, F.struct(*found.columns).alias("now"))
    revised = before.join(now, RELAY_KEY, "left").where(~F.col("before").eqNullSafe(F.col("now"))).select(*RELAY_KEY)
    revised = store.replace("revised_relays", revised)
    if not revised.isEmpty():
        stored = store.near("facts", revised)
        store.rewrite("facts", stored, stored.join(canonical.small_side(revised), RELAY_KEY, "left_anti").select(*found.columns))
    kept = canonical.small_side(known.join(revised, RELAY_KEY, "left_anti"))
    return store.insert("facts", found.join(kept, RELAY_KEY, "left_anti").select(*found.columns))


def store_waiting_relays(store: TableStore, fills: DataFrame, deposits: DataFrame, found: DataFrame, registry: DataFrame) -> None:
    """Keep the relays of allowed tokens that have a winning fill but no fact, with that fill and their deposits."""
    relay = [F.col("chain_id").alias("destination_chain_id") if c == "destination_chain_id" else F.col(c) for c in RELAY_KEY]
    without = store.replace("relays_without_fact", fills.select(*relay).join(found, RELAY_KEY, "left_anti").distinct())
    listed = canonical.small_side(without.withColumnRenamed("destination_chain_id", "chain_id"))
    waiting = enrich.winning_fills(fills.join(listed, listed.columns, "left_semi"))
    allowed = canonical.small_side(canonical.allowed_tokens(registry))
    for side in ("input_token", "output_token"):
        waiting = waiting.join(allowed.withColumnRenamed("token_address", side), side, "left_semi")
    waiting = store.replace("waiting_relays", waiting)
    origins = waiting.select(F.col("origin_chain_id").alias("chain_id"), "deposit_id").distinct()
    store.replace("waiting_deposits", deposits.join(canonical.small_side(origins), origins.columns, "left_semi").select(*deposits.columns))


def enrich_landed(
    store: TableStore,
    new_fills: DataFrame | None,
    new_deposits: DataFrame | None,
    txs: DataFrame,
    blocks: DataFrame,
    prices: DataFrame,
    registry: DataFrame,
    as_of=settings.AS_OF,
    one_per_tx: bool = False,
) -> int:
    """Bring the facts of all relays that a landed batch touches up to date; returns how many were added.

    The batch must be stored already.  It touches the relays of its fills and deposits; those
    still waiting for an input are tried again, without expiry.  Their fills and deposits are
    chosen anew from all that landed so far, so a lower log that lands late replaces or
    withdraws the stored fact.  Winning fills of allowed tokens without a fact keep waiting.
    ``one_per_tx`` is that of ``enrich.matched_relays``.
    """
    if not (store.exists("fills") and store.exists("deposit_matches")):
        return 0
    touched, fills, deposits = touched_logs(store, new_fills, new_deposits)
    found = enrich.enrich_relays(fills, deposits, txs, blocks, prices, registry, as_of, one_per_tx)
    return store_touched_facts(store, touched, fills, deposits, found, registry)


def store_deposit_matches(store: TableStore, deposits: DataFrame) -> int:
    """Keep what matching needs of every landed deposit log (lower-cased, once per log key).

    Matching a fill needs only the deposit's key, block and recipient, so a
    deposit whose amount text is refused by the deposit table still matches.
    """
    logs = canonical.lower_ids(deposits, ["transaction_hash", "recipient"]).select(*LOG_KEY, "block_number", "deposit_id", "recipient", "landed_at")
    return store.append_once("deposit_matches", logs, LOG_KEY, canonical.dedup_logs)


def incremental_run(
    store: TableStore, t: RelayTables, fills: DataFrame, deposits: DataFrame, as_of=settings.AS_OF, gas: DataFrame | None = None
) -> int:
    """Store one landed batch of fills and deposits, then bring the facts it touches up to date.

    ``gas`` is what ``gas_by_transaction`` makes of the transactions, where it is stored already.
    """
    together(
        lambda: ingest.store_fills(store, fills, keep_batch=False),
        lambda: ingest.store_deposits(store, deposits, keep_batch=False),
        lambda: store_deposit_matches(store, deposits),
    )
    txs = t.chain_txs if gas is None else gas
    return enrich_landed(store, fills, deposits, txs, t.chain_blocks, t.token_prices, t.token_registry, as_of, gas is not None)


def enrich_relays_incremental(spark: SparkSession, root: str, unit: str = "week") -> DataFrame:
    """Incremental enrichment over the landed history, one run per landing period.

    The final table does not depend on the period length; ``unit`` is any
    ``date_trunc`` unit ("hour" for the hourly schedule).  Every run looks up gas
    among all transactions, so these are put in buckets once.
    """
    t = RelayTables(spark, root)
    store = TableStore(spark, run_dir(spark, "incremental_facts"), RELAY_LAYOUTS)
    fills, deposits = t.relay_fills, t.relay_deposits
    gas = store.replace_in_buckets("gas", canonical.gas_by_transaction(t.chain_txs), ["transaction_hash", "chain_id"])
    try:
        for period in landing_batches(fills, deposits, unit=unit):
            incremental_run(store, t, landed_in(fills, period, unit), landed_in(deposits, period, unit), gas=gas)
    finally:
        store.forget("gas")
    return store.read("facts").select(
        "deposit_id",
        "destination_chain_id",
        "origin_chain_id",
        "relayer",
        "input_amount_usd",
        "output_amount_usd",
        "gas_fee",
        "relay_time",
        "fill_block_time",
    )


# ---------------------------------------------------------------- hourly collection


def collect_hour(store: TableStore, fills: DataFrame, deposits: DataFrame, blocks: DataFrame, txs: DataFrame) -> None:
    """One collection run over one landed batch.

    The block and transaction stores only grow, so what stored logs still
    miss is what was missing after the last run plus what this batch
    references, less what the stores now hold.  Likewise the highest stored
    fill block per chain is the running maximum over batches.  A run therefore
    reads its batch and the small missing lists, never the whole log tables.
    ``store`` needs the layouts of ``RELAY_LAYOUTS``, which keep the batch's logs apart.
    """
    ingest.store_fills(store, fills)
    ingest.store_deposits(store, deposits)
    new_fills, new_deposits = store.read("new_fills"), store.read("new_deposits")

    refs = new_fills.select("chain_id", "block_number").unionByName(new_deposits.select("chain_id", "block_number"))
    before = store.read("missing_blocks")
    if before is not None:
        refs = refs.unionByName(before)
    store.replace("missing_blocks", refs.distinct().join(blocks.select("chain_id", "block_number"), ["chain_id", "block_number"], "left_anti"))

    kinds = new_fills.select("chain_id", "transaction_hash", F.lit("fill").alias("event_type")).unionByName(
        new_deposits.select("chain_id", "transaction_hash", F.lit("deposit").alias("event_type"))
    )
    before = store.read("missing_transactions")
    if before is not None:
        kinds = kinds.unionByName(before)
    # Hashes of stored logs are valid; as bytes they take half the room when the whole transaction table is shuffled.
    in_bytes = F.unhex(F.substring("transaction_hash", 3, 64)).alias("hash")
    stored_txs = txs.where(matches("transaction_hash", HASH_PATTERN)).select("chain_id", in_bytes)
    store.replace("missing_transactions", kinds.distinct().select("*", in_bytes).join(stored_txs, ["chain_id", "hash"], "left_anti").drop("hash"))

    heads = new_fills.groupBy("chain_id").agg(F.max("block_number").alias("last_synced_block"))
    before = store.read("fill_heads")
    if before is not None:
        heads = heads.unionByName(before).groupBy("chain_id").agg(F.max("last_synced_block").alias("last_synced_block"))
    heads = store.replace("fill_heads", heads)
    ingest.store_cursors(store, heads)


def hourly_collection(spark: SparkSession, root: str, unit: str = "week") -> DataFrame:
    """Collection runs over the landed history, one per landing period.

    The final cursors and missing lists do not depend on the period length;
    ``unit`` is any ``date_trunc`` unit ("hour" for the hourly schedule).
    """
    t = RelayTables(spark, root)
    store = TableStore(spark, run_dir(spark, "hourly_collection"), RELAY_LAYOUTS)
    store.replace("cursors", t.sync_cursors)
    fills, deposits = t.relay_fills, t.relay_deposits
    for period in landing_batches(fills, deposits, unit=unit):
        collect_hour(store, landed_in(fills, period, unit), landed_in(deposits, period, unit), t.chain_blocks, t.chain_txs)
    mb = store.read("missing_blocks").groupBy("chain_id").agg(F.count(F.lit(1)).alias("missing_blocks"))
    mt = store.read("missing_transactions").groupBy("chain_id").agg(F.count(F.lit(1)).alias("missing_transactions"))
    chains = store.read("cursors").select("chain_id").unionByName(store.read("fills").select("chain_id")).distinct()
    return (
        chains.join(store.read("cursors"), "chain_id", "left")
        .join(mb, "chain_id", "left")
        .join(mt, "chain_id", "left")
        .select(
            "chain_id",
            "last_synced_block",
            F.coalesce("missing_blocks", F.lit(0)).cast("long").alias("missing_blocks"),
            F.coalesce("missing_transactions", F.lit(0)).cast("long").alias("missing_transactions"),
        )
    )


# ---------------------------------------------------------------- analysis refresh


def refresh(store: TableStore, t: RelayTables, report_dir: str, as_of=settings.AS_OF) -> DataFrame:
    """One analysis run: new facts, targets, leaders on stored quotes, and CSV reports in a folder of their own."""
    incremental_run(store, t, t.relay_fills, t.relay_deposits, as_of)
    facts = store.read("facts")
    targets = store.replace("targets", routes.select_targets(facts, as_of))
    stored_quotes = store.read("relay_quotes")
    leaders = store.replace("leaders", relayers.relayer_leaderboard(facts, targets, stored_quotes, as_of))
    run = store.current_path("leaders").rsplit("/", 1)[-1]
    export_csv(targets, f"{report_dir}/{run}/targets")
    export_csv(leaders.orderBy(*COMBO, F.col("total_net_profit_usd").desc(), "relayer"), f"{report_dir}/{run}/leaders")
    return leaders


def analysis_refresh(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    base = run_dir(spark, "analysis_refresh")
    store = TableStore(spark, f"{base}/tables")
    store.replace("relay_quotes", quotes.ingest_relay_quotes(t.relay_quotes))
    leaders = refresh(store, t, f"{base}/reports")
    return leaders.select(*COMBO, "relayer", "transaction_count", "total_profit_usd", "total_net_profit_usd")


# ---------------------------------------------------------------- stored reports


def select_targets(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored targets table; return it best annual return first."""
    t = RelayTables(spark, root)
    store = TableStore(spark, run_dir(spark, "targets"))
    stats = routes.combo_stats(
        routes.daily_combo_stats(
            t.facts().filter(F.to_date("fill_block_time") >= F.lit(enrich.as_of_date(settings.AS_OF) - dt.timedelta(days=8)))
        )
    )
    ranked = routes.select_targets(t.facts()).join(stats.select(*COMBO, "annual_roi"), COMBO)
    stored = store.replace("targets", ranked)
    return stored.orderBy(F.col("annual_roi").desc(), *COMBO).select(*COMBO)


def relayer_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored leaders table; return it in report order."""
    t = RelayTables(spark, root)
    store = TableStore(spark, run_dir(spark, "leaders"))
    facts = t.facts()
    leaders = relayers.relayer_leaderboard(facts, t.targets(), quotes.ingest_relay_quotes(t.relay_quotes))
    stored = store.replace("leaders", leaders)
    return stored.orderBy(*COMBO, F.col("total_net_profit_usd").desc(), "relayer")


def capital_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The backtest curve, also written as CSV with a header."""
    t = RelayTables(spark, root)
    curve = capital.capital_backtest(t.facts(), capital.backtest_routes(spark))
    store = TableStore(spark, run_dir(spark, "capital_backtest"))
    stored = store.replace("curve", curve)
    export_csv(curve_file_columns(stored), f"{store.root}/curve_csv")
    return stored


def curve_file_columns(curve: DataFrame) -> DataFrame:
    """The backtest curve under its nine file columns."""
    return curve.select(
        F.col("origin_chain_id").alias("origin_chain"),
        F.col("destination_chain_id").alias("destination_chain"),
        "input_symbol",
        "output_symbol",
        "min_amount",
        "max_amount",
        F.col("fund").alias("simulated_allocation"),
        F.col("total_profit").alias("profit"),
        F.col("profit_to_allocation_ratio").alias("profit_ratio"),
    )


def capital_study(spark: SparkSession, root: str) -> DataFrame:
    t = RelayTables(spark, root)
    base = run_dir(spark, "capital_study")
    curve = capital.capital_backtest(t.facts(), capital.backtest_routes(spark))
    stored = export_csv(curve_file_columns(curve), f"{base}/curve")
    rows = read_curve(spark, f"{base}/curve") if stored else spark.createDataFrame([], CURVE_SCHEMA)
    good, _bad = reject_inconsistent_curve(rows)
    options = good.select(
        F.col("origin_chain").alias("origin_chain_id"),
        F.col("destination_chain").alias("destination_chain_id"),
        "input_symbol",
        "output_symbol",
        F.col("simulated_allocation").alias("fund"),
        F.col("profit").alias("total_profit"),
    )
    return allocation.allocate_capital(options)


# Reference SQL (DuckDB, landed tables as views under their names): the state
# after the last run, stated without runs.

INCREMENTAL_FACTS_SQL = (
    "SELECT deposit_id, destination_chain_id, origin_chain_id, relayer, input_amount_usd, output_amount_usd, "
    f"gas_fee, relay_time, fill_block_time FROM ({enrich.FACTS_SQL})"
)

HOURLY_COLLECTION_SQL = f"""
WITH fills AS ({canonical.LOAD_FILLS_SQL}), deposits AS ({canonical.LOAD_DEPOSITS_SQL}),
cur AS (SELECT chain_id, max(block_number) AS last_synced_block FROM fills GROUP BY chain_id
        UNION ALL
        SELECT chain_id, last_synced_block FROM sync_cursors WHERE chain_id NOT IN (SELECT chain_id FROM fills)),
mb AS (SELECT chain_id, count(*) AS n
       FROM (SELECT chain_id, block_number FROM fills UNION SELECT chain_id, block_number FROM deposits) r
       WHERE NOT EXISTS (SELECT 1 FROM chain_blocks b WHERE b.chain_id = r.chain_id AND b.block_number = r.block_number)
       GROUP BY chain_id),
mt AS (SELECT chain_id, count(*) AS n
       FROM (SELECT chain_id, transaction_hash, 'fill' AS kind FROM fills
             UNION SELECT chain_id, transaction_hash, 'deposit' AS kind FROM deposits) c
       WHERE NOT EXISTS (SELECT 1 FROM chain_txs t
                         WHERE t.chain_id = c.chain_id AND lower(t.transaction_hash) = c.transaction_hash)
       GROUP BY chain_id),
chains AS (SELECT chain_id FROM cur UNION SELECT chain_id FROM fills)
SELECT c.chain_id, cur.last_synced_block, coalesce(mb.n, 0) AS missing_blocks, coalesce(mt.n, 0) AS missing_transactions
FROM chains c LEFT JOIN cur ON cur.chain_id = c.chain_id LEFT JOIN mb ON mb.chain_id = c.chain_id
LEFT JOIN mt ON mt.chain_id = c.chain_id
"""

ANALYSIS_REFRESH_SQL = (
    "SELECT origin_chain_id, destination_chain_id, input_symbol, output_symbol, amount_range, relayer, "
    f"transaction_count, total_profit_usd, total_net_profit_usd FROM ({relayers.LEADERBOARD_SQL})"
)
