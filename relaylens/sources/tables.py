"""Typed scans of the landed relay tables.

Each table is read with a declared schema, so a file written under an older
layout (a missing nullable column) reads as NULLs instead of failing, and the
scan only decodes the columns a plan actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from relaylens.session import pin_utc

RAW = T.DecimalType(38, 0)
L, S, TS = T.LongType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


QUOTE_FIELDS = (
    ("timestamp", TS),
    ("input_token", S),
    ("output_token", S),
    ("origin_chain_id", L),
    ("destination_chain_id", L),
    ("amount", RAW),
    ("total_relay_fee_pct", RAW),
    ("relayer_capital_fee_pct", RAW),
    ("relayer_gas_fee_pct", RAW),
    ("lp_fee_pct", RAW),
    ("quote_block", L),
    ("min_deposit", RAW),
    ("max_deposit", RAW),
    ("max_deposit_instant", RAW),
    ("max_deposit_short_delay", RAW),
    ("recommended_deposit_instant", RAW),
)

SCHEMAS: dict[str, T.StructType] = {
    "relay_fills": _schema(
        ("chain_id", L),
        ("input_token", S),
        ("output_token", S),
        ("input_amount", RAW),
        ("output_amount", RAW),
        ("repayment_chain_id", L),
        ("origin_chain_id", L),
        ("deposit_id", L),
        ("fill_deadline", TS),
        ("exclusivity_deadline", TS),
        ("exclusive_relayer", S),
        ("relayer", S),
        ("depositor", S),
        ("recipient", S),
        ("message", S),
        ("transaction_hash", S),
        ("block_number", L),
        ("log_index", L),
        ("landed_at", TS),
    ),
    "relay_deposits": _schema(
        ("chain_id", L),
        ("block_number", L),
        ("transaction_hash", S),
        ("log_index", L),
        ("input_token", S),
        ("output_token", S),
        ("input_amount", S),
        ("output_amount", S),
        ("destination_chain_id", L),
        ("deposit_id", L),
        ("quote_timestamp", L),
        ("fill_deadline", L),
        ("exclusivity_deadline", L),
        ("depositor", S),
        ("recipient", S),
        ("exclusive_relayer", S),
        ("message", S),
        ("landed_at", TS),
    ),
    "chain_txs": _schema(
        ("chain_id", L),
        ("transaction_hash", S),
        ("block_timestamp", TS),
        ("gas_used", L),
        ("gas_price", RAW),
        ("total_gas_fee", RAW),
        ("event_type", S),
    ),
    "chain_blocks": _schema(
        ("chain_id", L),
        ("block_number", L),
        ("block_timestamp", TS),
        ("gas_used", L),
        ("gas_limit", L),
        ("base_fee_per_gas", RAW),
    ),
    "token_prices": _schema(
        ("token_address", S),
        ("symbol", S),
        ("price_date", T.DateType()),
        ("price_usd", T.DecimalType(30, 18)),
    ),
    "token_registry": _schema(
        ("token_address", S),
        ("chain_id", L),
        ("symbol", S),
        ("decimals", T.IntegerType()),
        ("allowed", T.BooleanType()),
    ),
    "sync_cursors": _schema(("chain_id", L), ("last_synced_block", L)),
    "relay_quotes": _schema(*QUOTE_FIELDS, ("deposit_id", L)),
    "hourly_quotes": _schema(*QUOTE_FIELDS),
    "raw_logs": _schema(
        ("chain_id", L),
        ("contract_address", S),
        ("topics", T.ArrayType(S)),
        ("data", S),
        ("transaction_hash", S),
        ("block_number", L),
        ("log_index", L),
        ("landed_at", TS),
    ),
    "node_replies": _schema(("chain_id", L), ("kind", S), ("body", S), ("landed_at", TS)),
    "fee_replies": _schema(("request", S), ("deposit_id", L), ("status", T.IntegerType()), ("body", S), ("landed_at", TS)),
    "event_records": _schema(("chain_id", L), ("line", S), ("landed_at", TS)),
    "price_replies": _schema(("symbol", S), ("body", S), ("landed_at", TS)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


FACT_INPUTS = ("relay_fills", "relay_deposits", "chain_txs", "chain_blocks", "token_prices", "token_registry")

# Stored tables of this process, by application, input version and table name.
_STORED_FACTS: dict[tuple, str] = {}


class RelayTables:
    """The landed tables of one folder, read lazily, plus the fact table.

    Building facts is the shared first stage of nearly every report.  As in
    the collection design, the fact table is written once to the shared folder
    and the reports read it back: a report that uses facts in several branches
    (targets, totals, leaders, latency) then scans a narrow stored table
    instead of re-running the five-way join, and its lineage stays short.
    The stored table is reused while the input files are unchanged (same
    paths, sizes and modification times).
    """

    def __init__(self, spark: SparkSession, root: str):
        pin_utc(spark)
        self.spark = spark
        self.root = root
        self._facts: DataFrame | None = None
        self._targets: DataFrame | None = None
        self._leaders: DataFrame | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def build_facts(self) -> DataFrame:
        """The fact plan over the landed tables, not stored."""
        from relaylens.operators.enrich import enrich_relays

        return enrich_relays(
            self.relay_fills,
            self.relay_deposits,
            self.chain_txs,
            self.chain_blocks,
            self.token_prices,
            self.token_registry,
        )

    def _input_version(self, inputs: tuple[str, ...] = FACT_INPUTS) -> tuple:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        version = []
        for name in inputs:
            path = jvm.org.apache.hadoop.fs.Path(table_path(self.root, name))
            fs = path.getFileSystem(conf)
            summary = fs.getContentSummary(path)
            status = fs.getFileStatus(path)
            version.append((str(fs.makeQualified(path)), summary.getLength(), status.getModificationTime()))
        return tuple(version)

    def _stored(self, name: str, build, inputs: tuple[str, ...] = FACT_INPUTS) -> DataFrame:
        """``build()`` written once per application and input version, read back."""
        from relaylens.session import run_dir

        key = (self.spark.sparkContext.applicationId, self._input_version(inputs), name)
        path = _STORED_FACTS.get(key)
        if path is None:
            path = run_dir(self.spark, name)
            build().write.mode("errorifexists").parquet(path)
            _STORED_FACTS[key] = path
        return self.spark.read.parquet(path)

    def facts(self) -> DataFrame:
        if self._facts is None:
            self._facts = self._stored("facts", self.build_facts)
        return self._facts

    def targets(self) -> DataFrame:
        """The selected target combinations, stored like the facts.

        A handful of rows that many reports join against: stored, their size
        check and broadcast read a tiny file instead of re-running the
        selection over all facts.
        """
        if self._targets is None:
            from relaylens.operators.routes import select_targets

            self._targets = self._stored("targets", lambda: select_targets(self.facts()))
        return self._targets

    def leaders(self) -> DataFrame:
        """The relayer leaderboard on the targets, over stored quotes, stored like the targets."""
        if self._leaders is None:
            from relaylens.operators.quotes import ingest_relay_quotes
            from relaylens.operators.relayers import relayer_leaderboard

            def build() -> DataFrame:
                return relayer_leaderboard(self.facts(), self.targets(), ingest_relay_quotes(self.relay_quotes))

            self._leaders = self._stored("leaders", build, FACT_INPUTS + ("relay_quotes",))
        return self._leaders
