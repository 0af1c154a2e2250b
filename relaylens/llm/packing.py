"""Pack tokenised documents into training windows of equal capacity.

Each text's ids, with an end token, are cut at multiples of the capacity; full pieces are
windows of their own.  The rest of each text is cut into parts, and groups of parts
are dealt into windows by multiway Karmarkar-Karp differencing: the two partial
partitions that are most out of balance are merged, the fullest windows of one with the emptiest
of the other, until one partition is left.  Should a window exceed the capacity, the group
gets one more window and is dealt again.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heapreplace
from math import ceil
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylens.llm.tables import slices, written
from relaylens.llm.tokenizer import codec_of, compiled

CAPACITY = 1024
END = 0
_PART = 256
_WINDOWS = 192  # windows a group fills on average


def difference(lengths: np.ndarray, windows: int) -> np.ndarray:
    """Deal ``lengths`` into windows of near-equal sums; returns each one's window."""
    n = len(lengths)
    if windows == 1 or n == 0:
        return np.zeros(n, np.int64)
    # A partial partition: its sums in ascending order, less the smallest.  The first n are single lengths.
    sums = np.zeros((n, windows), np.int64)
    sums[:, -1] = lengths
    heap = [(-int(x), i, i) for i, x in enumerate(lengths)]
    heapify(heap)
    merges = []
    for node in range(n, 2 * n - 1):
        _, _, a = heappop(heap)
        _, _, b = heap[0]
        row = a if a < n else merges[a - n][3]
        other = b if b < n else merges[b - n][3]
        total = sums[row] + sums[other][::-1]
        order = total.argsort(kind="stable")
        total = total[order]
        total -= total[0]
        sums[row] = total
        merges.append((a, b, order, row))
        heapreplace(heap, (-int(total[-1]), node, node))
    found = np.empty(n, np.int64)
    places = {2 * n - 2: np.arange(windows)}
    for node in range(2 * n - 2, n - 1, -1):
        a, b, order, _ = merges[node - n]
        own = np.empty(windows, np.int64)
        own[order] = places.pop(node)
        for child, at in ((a, own), (b, own[::-1])):
            if child < n:
                found[child] = at[-1]
            else:
                places[child] = at
    return found if n > 1 else np.zeros(n, np.int64)


def windows_of(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Each length's window, none of which exceeds the capacity."""
    found = np.full(len(lengths), -1, np.int64)
    full = np.flatnonzero(lengths == capacity)
    found[full] = np.arange(len(full))
    parts = np.flatnonzero(lengths < capacity)
    windows = ceil(lengths[parts].sum() / capacity)
    while len(parts):
        dealt = difference(lengths[parts], windows)
        if np.bincount(dealt, lengths[parts]).max() <= capacity:
            found[parts] = len(full) + dealt
            break
        windows += 1
    return found


def _pieces(automaton, capacity: int):
    """Cut each text's ids; only lengths and checksums go on."""

    def cuts(n: int) -> list[int]:
        whole, rest = divmod(n, capacity)
        parts = ceil(rest / _PART)
        return [*range(0, whole * capacity, capacity), *(whole * capacity + rest * i // parts for i in range(parts)), n]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(automaton)
        for batch in slices(batches, "text", 2 << 20):
            rows, (tokens, at) = [], codec.encode(batch.column("text").to_pylist())
            tokens, at = tokens.astype("<u4"), at.tolist()
            for doc, begin, end in zip(batch.column("doc_id").to_pylist(), at[:-1], at[1:], strict=True):
                ids = np.append(tokens[begin:end], np.array([END], "<u4"))
                ends = cuts(len(ids))
                rows += [(doc, a, b - a, crc32(ids[a:b]), len(ids)) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return run


def pack(documents: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document lies in the packed windows.

    A document's ids are those of the tokenizer file at ``path``, and an end token.  Returns per piece
    ``doc_id``, ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in the window).

    A null or empty text has the end token only.  Rows that repeat a ``doc_id``, or have none, are packed
    each on its own.  Other columns are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = texts.mapInArrow(_pieces(compiled(documents, path), capacity), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
    # Numbered as they are stored, so that equal rows are told apart and spread like others.
    pieces = written(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    parts = pieces.agg(F.sum(F.when(F.col("length") < capacity, F.col("length")))).first()[0] or 0
    count = max(1, round(parts / capacity / _WINDOWS))

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        window = windows_of(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = rows["batch"] * (1 << 32) + window
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.drop(columns=["batch", "row"])

    batched = pieces.withColumn("batch", F.pmod(F.xxhash64("row"), F.lit(count)))
    return batched.groupBy("batch").applyInPandas(deal, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
