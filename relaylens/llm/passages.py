"""Remove passages that an earlier document already holds.

A count-min sketch of all word windows comes first: each task sketches its texts,
the sketches are merged cell by cell, and one bit a cell tells whether two windows
or more fell into it.  Windows that hit such cells in all rows of the sketch may be
repeated; only these are grouped exactly, by 96 bits of hash.  The sketch counts too
much at worst, so no repeated window is lost.  Its width is fixed, which bounds what is
broadcast (96 MB for all rows, before compression): on very large inputs more single
windows reach the exact step, and the result stays the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaylens.llm.tables import joinable, slices, written
from relaylens.llm.words import Words, window_hashes, windows

WINDOW = 13
CELL_BITS = 28
_SLICE_BITS = 22
_ROWS = 3
_HELD = 6_000_000  # windows a task holds before it hands them on


def _cells(a: np.ndarray, b: np.ndarray, row: int) -> np.ndarray:
    """The cell of each window in a row of the sketch."""
    return ((a, b, a << np.uint64(CELL_BITS))[row] >> np.uint64(64 - CELL_BITS)).astype(np.uint32)


def _keys(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes of every window, the word it starts at, and its text."""
    at, text = windows(words.first, size)
    hashes = words.hashes()
    return window_hashes(hashes, size, 1)[at], window_hashes(hashes, size, 2)[at], at, text


def _packed(cells: np.ndarray) -> bytes:
    """Sorted cell numbers as the gaps between them, a byte each; 255 adds to the next gap."""
    gaps = np.diff(cells, prepend=np.uint32(0))
    ends = np.cumsum(gaps // 255 + 1) - 1
    out = np.full(ends[-1] + 1, 255, np.uint8)
    out[ends] = gaps % 255
    return out.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    gaps = np.frombuffer(packed, np.uint8)
    return np.cumsum(gaps, dtype=np.uint32)[gaps < 255]


def _sketch(size: int):
    """Sketch the windows of a task: the cells they fall into, at most twice each."""

    def slices_of(row: int, held: list[np.ndarray]) -> Iterator[tuple[int, bytes]]:
        cells = np.sort(np.concatenate(held))
        cells = cells[np.concatenate([[True] * min(2, len(cells)), cells[2:] != cells[:-2]])]
        cuts = np.searchsorted(cells, np.arange(0, (1 << CELL_BITS) + 1, 1 << _SLICE_BITS))
        for i, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if end > start:
                yield row << 16 | i, _packed(cells[start:end] & np.uint32((1 << _SLICE_BITS) - 1))

    def handed_on(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        found = [x for row in range(_ROWS) for x in slices_of(row, held[row])]
        return pa.RecordBatch.from_pydict({"slice": pa.array([x[0] for x in found], pa.int32()), "cells": pa.array([x[1] for x in found], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[] for _ in range(_ROWS)]
        for batch in slices(batches, "text"):
            a, b, _, _ = _keys(Words.of(batch.column("text")), size)
            for row in range(_ROWS):
                held[row].append(_cells(a, b, row))
            if sum(map(len, held[0])) > _HELD:
                yield handed_on(held)
                held = [[] for _ in range(_ROWS)]
        if held[0]:
            yield handed_on(held)

    return run


def _merge(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One bit for each cell of a slice: whether two windows or more fell into it."""
    once, twice = np.zeros((2, 1 << _SLICE_BITS), bool)
    for part in parts:
        for packed in part["cells"]:
            cells = _unpacked(packed)
            twice[cells[1:][cells[1:] == cells[:-1]]] = True
            twice[cells[once[cells]]] = True
            once[cells] = True
    if twice.any():
        yield pd.DataFrame({"slice": [key[0]], "bits": [zlib.compress(np.packbits(twice, bitorder="little"), 1)]})


def repeated_cells(texts: DataFrame, size: int = WINDOW) -> dict[int, bytes]:
    """By slice of the merged sketch, one bit a cell: whether it counts two windows or more.

    The slices stay compressed on the driver; ``_unfolded`` lays them out in a task.
    """
    parts = texts.select("text").mapInArrow(_sketch(size), "slice int, cells binary")
    merged = parts.groupBy("slice").applyInPandas(_merge, "slice int, bits binary")
    return {found["slice"]: bytes(found["bits"]) for found in merged.toLocalIterator()}


def _unfolded(repeated: dict[int, bytes]) -> np.ndarray:
    """The bits of every row of the sketch."""
    bits = np.zeros((_ROWS, 1 << CELL_BITS - 3), np.uint8)
    width = 1 << _SLICE_BITS - 3
    for place, packed in repeated.items():
        row, i = place >> 16, place & 0xFFFF
        bits[row, i * width : (i + 1) * width] = np.frombuffer(zlib.decompress(packed), np.uint8)
    return bits


def _suspects(size: int, repeated):
    """Windows that the sketch takes for repeated, with the smallest document of this task that has each.

    A window for which the task itself has a smaller document is settled: such
    windows leave as runs, so a passage that fills the corpus sends one row a task.
    """

    def settle(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        a, b, doc, text, at = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.lexsort((at, text, doc, b, a))
        a, b, doc, text, at = a[order], b[order], doc[order], text[order], at[order]
        new = np.ones(len(a), bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        least = doc[new][np.cumsum(new) - 1]
        known = least < doc
        # In the order of the texts, rows compress well.
        order = np.lexsort((at, text, doc))
        a, b, doc, text, at, least, known = (x[order] for x in (a, b, doc, text, at, least, known))
        row = [x[~known] for x in (a, b, doc, text, at)]
        doc, text, at, least = (x[known] for x in (doc, text, at, least))
        begins = np.ones(len(at), bool)
        begins[1:] = (doc[1:] != doc[:-1]) | (text[1:] != text[:-1]) | (at[1:] > at[:-1] + 1)
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(at))[: len(starts)] - 1
        run = [text[starts].astype(np.int64).view(np.uint64), at[starts].astype(np.uint64) << np.uint64(32), doc[starts], text[starts], at[starts]]
        columns = [np.concatenate(x) for x in zip(row, run, strict=True)]
        more = np.concatenate([np.zeros(len(row[4]), np.int32), at[ends] - at[starts]])
        earlier = np.concatenate([np.zeros(len(row[2]), np.int64), doc[starts] - least[starts]])
        names = ("a", "b", "doc", "text_key", "at", "more", "earlier")
        columns = [columns[0].view(np.int64), (columns[1] >> np.uint64(32)).astype(np.uint32).view(np.int32), *columns[2:], more, earlier]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names=list(names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "bits" not in repeated.value:  # once a worker
            repeated.value["bits"] = _unfolded(repeated.value.pop("slices"))
        bits, held, n = repeated.value["bits"], [], 0
        for batch in slices(batches, "text"):
            words = Words.of(batch.column("text"))
            a, b, at, text = _keys(words, size)
            for row in range(_ROWS):
                cells = _cells(a, b, row)
                maybe = np.flatnonzero(bits[row][cells >> 3] >> (cells & 7).astype(np.uint8) & 1)
                a, b, at, text = a[maybe], b[maybe], at[maybe], text[maybe]
            held.append((a, b, batch.column("doc").to_numpy()[text], batch.column("text_key").to_numpy()[text], (at - words.first[text]).astype(np.int32)))
            n += len(a)
            if n > _HELD // 3:
                yield settle(held)
                held, n = [], 0
        if held:
            yield settle(held)

    return run


def _cut(size: int):
    """Take the words covered by repeated windows out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words.of(batch.column("text"))
            spans = batch.column("spans")
            flat = spans.flatten()
            text = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            flat = flat.to_numpy(zero_copy_only=False).astype(np.int64)
            begin, end = flat >> 32, np.minimum(flat & 0xFFFFFFFF, np.diff(words.first)[text] - size)
            text, begin, end = (x[begin <= end] for x in (text, begin, end))
            change = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(change, words.first[text] + begin, 1)
            np.add.at(change, words.first[text] + end + size, -1)
            gone = np.cumsum(change)[:-1] > 0
            total = np.concatenate([[0], np.cumsum(gone)])
            removed = total[words.first[1:]] - total[words.first[:-1]]
            texts = batch.column("text").to_pylist()
            for i in np.flatnonzero(removed):
                a, b = words.first[i], words.first[i + 1]
                out = gone[a:b]
                # What follows a removed word, up to the next word, goes with it.
                ends = np.append(words.start[a + 1 : b], words.offsets[i + 1])
                edges = np.flatnonzero(np.diff(out, prepend=True, append=True))
                kept = [words.data[words.start[a + s] : ends[e - 1]].tobytes() for s, e in zip(edges[::2], edges[1::2], strict=True)]
                texts[i] = b"".join(kept).decode()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array(np.diff(words.first), pa.int64()), pa.array(removed, pa.int64())],
                names=["row", "text", "n_words", "n_removed"],
            )

    return run


def remove_repeated_passages(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """``documents`` without the words that repeat a passage of a document with a smaller ``doc_id``.

    A word goes when any window of ``size`` words over it also starts in a document
    with a smaller id, judged on the texts as given.  Kept words keep the white space
    between them.  All columns stay; ``text`` is rewritten, ``n_words`` (words before)
    and ``n_removed`` are added or replaced.  Null and empty texts have no words.
    Texts shorter than a window stay whole.  Rows that repeat a ``doc_id`` are not
    earlier than each other; rows without a ``doc_id`` stay whole and remove nothing.
    """
    key = F.hash("text").alias("text_key")  # tells texts under one doc_id apart
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc"), key, "text")
    # Copies of whole texts repeat all windows of the first one, so their windows need no search.
    first = texts.select("doc", "text_key", F.xxhash64("text").alias("wide_key")).groupBy("wide_key", "text_key")
    first = first.agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    copies = texts.select("doc", "text_key", F.xxhash64("text").alias("wide_key")).join(first, ["wide_key", "text_key"]).where("doc > first")
    copies = joinable(copies.select("doc", "text_key").distinct(), "copied_texts")
    texts = texts.join(copies, ["doc", "text_key"], "left_anti")

    repeated = documents.sparkSession.sparkContext.broadcast({"slices": repeated_cells(texts, size)})
    kind = "a long, b int, doc long, text_key int, at int, more int, earlier long"
    found = texts.select("doc", "text_key", "text").mapInArrow(_suspects(size, repeated), kind)
    found = found.withColumn("seen_in", F.min(F.col("doc") - F.col("earlier")).over(Window.partitionBy("a", "b"))).where("seen_in < doc")
    found = found.select("doc", "text_key", F.expr("shiftleft(cast(at as long), 32) + at + more").alias("span"))
    found = written(found, "repeated_windows")
    repeated.destroy()  # only the table just written needed it
    found = found.union(copies.select("doc", "text_key", F.lit((1 << 31) - 1).cast("long")))
    spans = found.groupBy(F.col("doc").alias("doc_key"), "text_key").agg(F.collect_list("span").alias("spans"))
    rest = [F.col(c) for c in documents.columns if c != "text"]
    rows = documents.select(F.struct(F.lit(0).alias("_"), *rest).alias("row"), "text", F.col("doc_id").alias("doc"), F.hash("text").alias("own_key"))
    rows = rows.join(spans, (F.col("doc") == F.col("doc_key")) & (F.col("own_key") == F.col("text_key")), "left").select("row", "text", "spans")
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    added = ("n_words", "n_removed")
    columns = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c not in added]
    return rows.mapInArrow(_cut(size), schema).select(*columns, *added)


def kept_words_digest(text: str = "text"):
    """SHA-256 (lower-case hex) of a text's words joined by one space."""
    return F.sha2(F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")), 256)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document: how many words it has, how many repeat an earlier document, and a digest of the rest."""
    return remove_repeated_passages(documents).select("doc_id", "n_words", "n_removed", kept_words_digest().alias("kept_sha256"))
