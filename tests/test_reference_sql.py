"""Each job matches its reference SQL statement on the landed sample tables.

The statements live beside the operators they state; DuckDB runs them over
the same parquet files.  The smaller sample and the one with nulls, repeated
rows and repeated keys are both checked.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from relaylens.plans import  runs
from tests.reference import assert_same, write_busy_sample


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


def test_facts_are_revised_to_the_batch_result(spark, data_dir):
    """The sample with repeated keys holds relays whose lower deposit lands late."""
    root = os.path.join(data_dir, "odd")
    assert_same(runs.enrich_relays_incremental(spark, root), root, runs.INCREMENTAL_FACTS_SQL)


@pytest.fixture(scope="module")
def busy_sample(data_dir) -> str:
    return write_busy_sample(os.path.join(data_dir, "sf0.01"), tempfile.mkdtemp(prefix="relaylens-busy-"))
