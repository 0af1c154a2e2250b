"""Similarity join of texts on their sets of word n-grams, by MinHash bands.

A text's set of n-grams gets a MinHash signature, cut into bands.  Texts that share
a band are candidates; candidates are compared on their full sets.  Texts with
equal sets form one class and are compared once.  Classes that share bands are laid
out in blocks of bounded size, and each pair of blocks that share a band is one tile
of work, so a large group of near copies spreads over many tasks and every pair
of classes is compared in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaylens.llm.links import TALLY, groups, tally
from relaylens.llm.tables import runs, slices, written
from relaylens.llm.words import Words, mixed, window_hashes

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.999
BAND_ROWS = 5
_BLOCK = 500_000  # n-grams of a block; each text counts _LEAST more
_LEAST = 500


def band_count(similarity: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` hashes needed for two sets of that similarity to share one with probability ``recall``."""
    return ceil(log(1 - recall) / log(1 - similarity**rows)) if similarity < 1 else 1


def ngram_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each text, text after text, and where each text's begin.

    A text of fewer than ``size`` words has one n-gram, all its words; one without words has none.
    """
    words = Words.of(column)
    hashes = words.hashes()
    count = np.diff(words.first)
    grams = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), grams)
    at = words.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(grams) - grams, grams)
    full = window_hashes(np.concatenate([hashes, np.zeros(size, np.uint64)]), size, 3)[at]
    for i in np.flatnonzero((count > 0) & (count < size)):
        own = np.concatenate([hashes[words.first[i] : words.first[i + 1]], np.zeros(size - count[i], np.uint64)])
        full[np.searchsorted(text, i)] = window_hashes(own, size, 4)[0]
    order = np.lexsort((full, text))
    text, full = text[order], full[order]
    new = np.ones(len(full), bool)
    new[1:] = (full[1:] != full[:-1]) | (text[1:] != text[:-1])
    text, full = text[new], full[new]
    return full, np.searchsorted(text, np.arange(len(count) + 1))


def _set_key(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(grams + np.uint64(1)), dtype=np.uint64)])
    return mixed(total[first[1:]] - total[first[:-1]]).view(np.int64)


def _signed(size: int, bands: int, rows: int):
    """Each text's set key, set size and band hashes."""
    factors = np.random.default_rng(5).integers(0, 1 << 31, (2, bands * rows), np.uint32) * np.uint32(2) + np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            grams, first = ngram_sets(batch.column("text"), size)
            some = np.flatnonzero(np.diff(first))
            short = (grams >> np.uint64(32)).astype(np.uint32)
            found = np.zeros((bands, batch.num_rows), np.uint64)
            for i, (flip, factor) in enumerate(factors.T):
                if len(some):
                    least = np.minimum.reduceat((short ^ flip) * factor, first[some])
                    band = found[i // rows]
                    band[some] = mixed(band[some] + least + np.uint64(i // rows + 1))
            flat = found.T.ravel().view(np.int64)
            offsets = np.arange(0, len(flat) + 1, bands, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("place"), pa.array(_set_key(grams, first)), pa.array(np.diff(first), pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                names=["doc_id", "place", "node", "size", "bands"],
            )

    return run


def _verify(size: int, similarity: float):
    """Compare the texts of each tile on their full sets."""

    def overlaps(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
        n = len(first) - 1
        text = np.repeat(np.arange(n), np.diff(first))
        order = np.argsort(grams, kind="stable")
        grams, text = grams[order], text[order]
        new = np.ones(len(grams), bool)
        new[1:] = grams[1:] != grams[:-1]
        ids = np.cumsum(new) - 1
        shared = np.bincount(ids)[ids] > 1
        new, text = new[shared], text[shared]
        ids = np.cumsum(new) - 1
        common = np.zeros((n, n), np.float32)
        width = 4096
        cuts = np.searchsorted(ids, np.arange(0, (ids[-1] if len(ids) else -1) + 1 + width, width))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            part = np.zeros((n, width), np.float32)
            part[text[a:b], ids[a:b] % width] = 1
            common += part @ part.T
        return common.astype(np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, "tile"):
            tile = tile.combine_chunks()
            grams, first = ngram_sets(tile.column("text").chunk(0), size)
            node = tile.column("node").to_numpy()
            use = np.flatnonzero(_set_key(grams, first) == node)  # another text found at the same place is not meant
            use = use[np.unique(node[use], return_index=True)[1]]
            if len(use) < 2:
                continue
            count = np.diff(first)[use]
            grams = np.concatenate([grams[first[i] : first[i + 1]] for i in use])
            common = overlaps(grams, np.concatenate([[0], np.cumsum(count)]))
            linked = common >= similarity * (count[:, None] + count - common) - 1e-9
            np.fill_diagonal(linked, False)
            side = tile.column("side").to_numpy()[use]
            if side.any():
                linked &= side[:, None] != side
            if linked.any():
                yield tally(node[use], tile.column("copies").to_numpy()[use], linked, linked)

    return run


def similar_documents(documents: DataFrame, size: int = NGRAM, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: its class, its links and its group of near copies.

    Two documents are linked when the Jaccard similarity of their sets of ``size``
    consecutive words is ``similarity`` or more.  Returns ``doc_id``, ``class_id`` (the smallest
    ``doc_id`` with an equal set), ``n_links`` (other documents linked directly), ``group_id``
    (the smallest ``doc_id`` reachable by links) and ``kept`` (this document stands for its group).

    Null texts and texts without words link with nothing.  Rows that repeat a ``doc_id``
    count as documents of their own and share its ids.  Rows without a ``doc_id`` are
    compared like all others; they have the smallest id of their class and group, or null where
    none has one, and are kept only where their whole group has none.  Other columns are not read.
    """
    bands = band_count(similarity, recall, BAND_ROWS)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # A text is found again by its id, or by its hash where it has none.
    texts = texts.withColumn("place", F.coalesce("doc_id", F.xxhash64("text")))
    kind = "doc_id long, place long, node long, size long, bands array<long>"
    signed = written(texts.mapInArrow(_signed(size, bands, BAND_ROWS), kind), "signed")
    sets = signed.where("size > 0")
    first = F.coalesce(F.min("doc_id"), F.min("place"))
    classes = sets.groupBy("node").agg(F.min("doc_id").alias("class_id"), first.alias("first"), F.count("*").alias("copies"))

    own = sets.join(classes.select("node", "first"), "node").where("place = first").dropDuplicates(["node"])
    banded = own.select("node", "size", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    shared = written(banded.join(buckets, "band"), "shared_bands")
    home = shared.groupBy("node").agg(F.max(F.struct("members", "band")).alias("home")).select("node", F.col("home.band").alias("home"))
    # Near copies that miss the band of most others join them through any other band, so a group fills few blocks.
    homes = home.join(home.groupBy("home").agg(F.count("*").alias("size")), "home").select("node", F.struct("size", "home").alias("home"))
    common = shared.select("node", "band").join(homes, "node").groupBy("band").agg(F.max("home").alias("home"))
    home = shared.select("node", "band", "size").join(common, "band").groupBy("node").agg(F.max("home").alias("home"), F.first("size").alias("size"))
    home = home.select("node", "size", F.col("home.home").alias("home"))
    blocks = home.groupBy("home").agg(F.ceil(F.sum(F.col("size") + _LEAST) / _BLOCK).alias("blocks"))
    placed = home.join(blocks, "home").select("node", F.xxhash64("home", F.pmod(F.xxhash64("node"), "blocks")).alias("block"))
    placed = written(placed, "blocks")
    met = shared.select("node", "band").join(placed, "node").select("band", "block").distinct()
    tiles = met.join(met.withColumnRenamed("block", "other"), "band").where("block <= other").select("block", "other").distinct()
    tiles = tiles.withColumn("tile", F.xxhash64("block", "other"))
    sides = tiles.select("tile", "block", F.lit(0).alias("side")).union(tiles.where("block < other").select("tile", "other", F.lit(1)))
    tasks = placed.join(sides, "block").join(classes, "node").select("node", "tile", "side", "copies", F.col("first").alias("place"))
    nameless = texts.where("doc_id is null and text is not null").dropDuplicates(["place"])
    found = texts.where("doc_id is not null").union(nameless).select("place", "text")
    tallies = found.join(tasks, "place").repartition("tile").sortWithinPartitions("tile").mapInArrow(_verify(size, similarity), TALLY)

    found = classes.join(groups(tallies), "node", "left")
    found = found.withColumn("root", F.coalesce("root", "node"))
    named = found.groupBy("root").agg(F.min("class_id").alias("group_id"))
    found = found.join(named, "root").select("node", "class_id", "group_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = signed.select("doc_id", F.when(F.col("size") > 0, F.col("node")).alias("node")).join(found, "node", "left")

    def own_id(name: str) -> Column:
        return F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col(name)).alias(name)

    rows = rows.select("doc_id", own_id("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), own_id("group_id"))
    return rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id")))
