"""Hourly runs over raw landed data leave the stores as one run over everything does."""

from __future__ import annotations

import os

import duckdb
import pytest
from relaylens.plans.runs import RELAY_LAYOUTS, relay_layout
from relaylens.sources.store import TableStore

LANDED = ("raw_logs", "node_replies", "fee_replies")


def shortened_day(source: str, target: str, until: str = "2100-01-01") -> str:
    """A copy of a sample that landed in a few hours: nine hours are pressed into one.  Rows later than ``until`` are left out."""
    os.makedirs(target)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    start = "time_bucket(INTERVAL 9 HOUR, landed_at)"
    for table in (*LANDED, "token_prices", "token_registry"):
        changed = f"SELECT * REPLACE ({start} + (landed_at - {start}) / 9 AS landed_at)" if table in LANDED else "SELECT *"
        rows = f"SELECT * FROM ({changed} FROM read_parquet('{source}/{table}.parquet'))" + (f" WHERE landed_at < '{until}'" if table in LANDED else "")
        con.execute(f"COPY ({rows}) TO '{target}/{table}.parquet' (FORMAT PARQUET)")
    return target


def test_a_batch_reads_its_own_folders_only(spark, scratch):
    layouts = {"facts": relay_layout("origin_chain_id", 10)}
    store = TableStore(spark, scratch, layouts)
    rows = spark.range(100).selectExpr("id % 2 AS origin_chain_id", "id AS deposit_id", "'old' AS state")
    store.replace("facts", rows)
    batch = rows.where("deposit_id in (3, 4, 47)").selectExpr("origin_chain_id", "deposit_id + 1000 * int(deposit_id = 4) AS deposit_id", "'new' AS state")
    near = store.near("facts", batch)
    plan = near._jdf.queryExecution().toString()
    assert "PartitionFilters: [" in plan and "part_ids" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert near.count() == 10
    assert store.append_new("facts", batch, ["origin_chain_id", "deposit_id"]) == 1
    path = store.current_path("facts")
    store.rewrite("facts", near, near.selectExpr("origin_chain_id", "deposit_id", "'changed' AS state"))
    assert store.current_path("facts") == path
    assert {r.state: r["count"] for r in store.read("facts").groupBy("state").count().collect()} == {"old": 90, "changed": 10, "new": 1}
    near = store.near("facts", batch)
    # A folder that loses its last row makes a new version.
    store.rewrite("facts", near, near.where("deposit_id > 40"))
    assert store.current_path("facts") != path and store.read("facts").count() == 101 - near.where("deposit_id < 40").count()


@pytest.mark.parametrize("table", RELAY_LAYOUTS)
def test_empty_tables_can_be_read(spark, scratch, table):
    store = TableStore(spark, scratch, RELAY_LAYOUTS)
    store.replace(table, spark.createDataFrame([], "chain_id long, origin_chain_id long, deposit_id long"))
    assert TableStore(spark, scratch, RELAY_LAYOUTS).read(table).count() == 0
