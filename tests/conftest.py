from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from relaylens.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="relaylens-tests-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("relaylens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="relaylens-case-")


UTC = dt.timezone.utc
T0 = dt.datetime(2024, 10, 20, 0, 0, 0, tzinfo=UTC)


def addr(n: int) -> str:
    """A made-up address for tests."""
    return "0x" + f"{n:040x}"


def txh(n: int) -> str:
    """A made-up transaction hash for tests."""
    return "0x" + f"{n:064x}"


DEFAULTS = {
    "relay_fills": dict(
        repayment_chain_id=1,
        fill_deadline=T0,
        exclusivity_deadline=dt.datetime(1970, 1, 1, tzinfo=UTC),
        exclusive_relayer=addr(0),
        depositor=addr(500),
        recipient=addr(501),
        message=None,
        log_index=0,
        landed_at=T0,
    ),
    "relay_deposits": dict(
        log_index=0,
        input_amount="1",
        output_amount="1",
        quote_timestamp=1729382400,
        fill_deadline=1729400000,
        exclusivity_deadline=0,
        depositor=addr(500),
        recipient=addr(502),
        exclusive_relayer=addr(0),
        message=None,
        landed_at=T0,
    ),
    "chain_txs": dict(event_type="fill", block_timestamp=T0),
    "chain_blocks": dict(gas_used=1, gas_limit=2),
    "token_registry": dict(decimals=18, allowed=True),
}


def make(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    base = DEFAULTS.get(table, {})
    full = []
    for r in rows:
        row = {**base, **r}
        full.append(tuple(row.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def dec(x) -> Decimal:
    return Decimal(str(x))
