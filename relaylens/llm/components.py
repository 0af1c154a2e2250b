"""Connected components of a graph of any size, by rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylens.llm.tables import written


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)``; the root is the smallest node reachable.

    Alternates two steps until every node points at its root: neighbours above a
    node move to its smallest neighbour, then neighbours below it do.  Each round
    is written to the shared folder; only a count and a checksum reach the driver.
    """
    links = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = written(links.where("high > low").distinct(), "links")
    before, state = None, _state(links)
    while state != before:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        up = both.where("other > node").join(lowest, "node").select(F.col("other").alias("high"), F.col("root").alias("low"))
        up = up.distinct()
        least = up.groupBy("high").agg(F.min("low").alias("root"))
        down = up.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
        links = written(down.where("high > low").distinct(), "links")
        before, state = state, _state(links)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.toDF("node", "root").union(roots)
