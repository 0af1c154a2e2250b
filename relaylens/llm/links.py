"""Count links and find groups from candidate buckets, without listing the pairs of a bucket.

Candidates of a bucket are compared in tiles: square blocks of bounded size, each one
task's work.  A tile sends one row per node: how many links it has there, and
the smallest node it hangs together with.  Rows so grow with the nodes, not with pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylens.llm.components import connected_components
from relaylens.llm.tables import written

TALLY = "node long, links long, root long"


def tally(node: np.ndarray, copies: np.ndarray, linked: np.ndarray, counted: np.ndarray) -> pa.RecordBatch:
    """The rows of one tile.

    ``linked`` says which nodes of the tile are linked, ``counted`` which of these links
    this tile has to count (each link counts in one tile only); both are symmetric.
    """
    label = np.arange(len(node))
    while True:
        low = np.where(linked, label, len(node)).min(axis=1, initial=len(node))
        new = np.minimum(label, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    links = counted @ copies
    some = linked.any(axis=1)
    return pa.RecordBatch.from_pydict({"node": node[some], "links": links[some].astype(np.int64), "root": node[label[some]]})


def groups(tallies: DataFrame) -> DataFrame:
    """``(node, links, root)`` over all tiles: a node's links to others, and its connected component."""
    tallies = written(tallies, "tallies")
    links = tallies.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(tallies.select(F.col("node").alias("a"), F.col("root").alias("b")))
    return links.join(roots, "node")
