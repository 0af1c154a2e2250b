"""Near-duplicate embeddings: random-hyperplane hashing, exact cosine, connected components.

The signs of a vector's products with random hyperplanes form its code, one for each of
several hash tables.  Vectors with the same code in a table are candidates and are compared by
cosine in double precision.  Equal vectors are compared once, as one node.  A crowded
bucket is cut into blocks and each pair of blocks is a task of its own.  A pair
that meets in several tables counts in the first one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylens.llm.links import TALLY, groups, tally
from relaylens.llm.tables import runs, written

SIMILARITY = 0.9
RECALL = 0.99
_BUCKET = 256  # vectors a bucket holds on average, were they spread evenly
_BLOCK = 1024
_MOST_BITS = 30


def code_shape(vectors: int, similarity: float, recall: float) -> tuple[int, int]:
    """Bits of a code and number of tables: buckets stay small, and links are found with probability ``recall``."""
    bits = min(max(round(log2(max(vectors, 1) / _BUCKET)), 4), _MOST_BITS)
    same = (1 - acos(min(similarity, 1)) / pi) ** bits
    return bits, ceil(log(1 - recall) / log(1 - same)) if same < 1 else 1


def _vectors(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _coded(bits: int, tables: int):
    """The codes of each vector, one a table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths = batch.column("vector").value_lengths().to_numpy()
            codes = np.zeros((batch.num_rows, tables), np.int32)
            for width in np.unique(lengths):
                rows = np.flatnonzero(lengths == width)
                vectors = _vectors(batch.column("vector").take(pa.array(rows)))
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                planes = np.random.default_rng([7, width]).standard_normal((width, tables * bits))
                signs = (vectors @ planes > 0).reshape(len(rows), tables, bits)
                codes[rows] = signs @ (1 << np.arange(bits))
            flat = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, tables, dtype=np.int32)), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, flat], names=[*batch.schema.names, "codes"])

    return run


def _verify(similarity: float):
    """Compare the vectors of each tile by cosine."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, "tile"):
            if tile.num_rows < 2:
                continue
            vectors = _vectors(tile.column("vector"))
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
            linked = vectors @ vectors.T >= similarity
            linked |= linked.T
            np.fill_diagonal(linked, False)
            side = tile.column("side").to_numpy()
            if side.any():
                linked &= side[:, None] != side
            if not linked.any():
                continue
            codes = tile.column("codes").combine_chunks().flatten().to_numpy().reshape(tile.num_rows, -1)
            counted = linked.copy()
            for table in range(tile.column("table")[0].as_py()):
                counted &= codes[:, table, None] != codes[:, table]
            yield tally(tile.column("node").to_numpy(), tile.column("copies").to_numpy(), linked, counted)

    return run


def similar_vectors(embeddings: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per vector of ``embeddings`` (``vec_id``, ``embedding``): its links and its group.

    Vectors are linked when their cosine is ``similarity`` or more; a link at exactly that
    cosine is found with probability ``recall``, closer ones more surely, and none below is
    reported.  Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest ``vec_id`` reachable by links) and ``kept`` (the vector has that id).

    Null, empty and zero vectors and those with null or non-finite parts link with nothing, as do vectors
    of different length.  Rows that repeat a ``vec_id`` count as vectors of their own.  A row without
    a ``vec_id`` takes part in links; it is kept only where its whole group has no id.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(vector, lambda x: x != 0)
    plain = F.transform(vector, lambda x: x + F.lit(0.0))  # one zero, not two
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(sound, plain).alias("vector")).withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    nodes = rows.where("vector is not null").groupBy("node", "vector").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
    nodes = written(nodes, "distinct_vectors")
    bits, tables = code_shape(nodes.count(), similarity, recall)

    coded = nodes.select("node", "copies", "vector").mapInArrow(_coded(bits, tables), "node long, copies long, vector array<double>, codes array<int>")
    coded = written(coded, "coded_vectors")
    met = coded.select("node", F.size("vector").alias("width"), F.posexplode("codes").alias("table", "code"))
    crowds = met.groupBy("width", "table", "code").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"), F.count("*").alias("members")).where("members > 1")
    placed = met.join(crowds, ["width", "table", "code"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    other = placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    tasks = other.select(
        "node",
        "table",
        F.xxhash64("width", "table", "code", F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
        (F.col("block") > F.col("other")).cast("int").alias("side"),
    )
    tallies = tasks.join(coded, "node").repartition("tile").sortWithinPartitions("tile").mapInArrow(_verify(similarity), TALLY)

    found = nodes.select("node", "least_id", "copies").join(groups(tallies), "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = found.groupBy("root").agg(F.min("least_id").alias("component_id"))
    found = found.join(named, "root").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = rows.select("vec_id", "node").join(found, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    rows = rows.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"))
    return rows.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
