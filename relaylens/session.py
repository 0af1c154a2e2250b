"""Session helpers: UTC pinning and the shared folder for stored tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_OWN_DIR_KEY = "relaylens.work.dir"


def build_session(master: str = "local[*]", app: str = "relaylens", shuffle_partitions: int = 8) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Dates, hours and windows of the reports are UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session with neither set gets a fresh private folder, as in
    tests; a cluster session without the setting is an error, because a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    own = spark.conf.get(_OWN_DIR_KEY, None)
    if own:
        return own
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running relaylens jobs")
    own = tempfile.mkdtemp(prefix="relaylens-")
    sc.setCheckpointDir(own + "/checkpoints")
    spark.conf.set(_OWN_DIR_KEY, own)
    return own


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/relaylens-runs/{name}-{uuid.uuid4().hex[:12]}"


_THREADS = ThreadPoolExecutor(16)  # more than the steps that ever run together, as some start others


def together(*steps: Callable[[], object]) -> list:
    """The results of steps that do not need each other's; small jobs leave most of a cluster idle, so they overlap."""
    return [done.result() for done in [_THREADS.submit(step) for step in steps]]
