"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers first encode each whole text.  Where a token marked with a space begins in both, and
both end there, the text is cut; words are short, so the windows between these anchors recur all the time.
A window is known by the ids of both sides, and each is aligned only once: places where tokens
of both sides end cut it into groups, and every token of a group is linked with every token of the other side.

How many documents hold a link is counted over all documents.  The links that most documents share are few
and are looked up in every task; rare ones are joined, so neither a common link nor a
large number of links ends up in one place.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from relaylens.llm.tables import slices, written
from relaylens.llm.tokenizer import Automaton, Codec, Numbers, spread

LOOKED_UP = 1 << 20  # links that every task knows, at most
_KNOWN = 400_000  # windows a worker remembers
_SPACE = 0x20

_ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
_COUNTED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long, pairs array<long>, times array<int>"


@dataclass
class Vocabulary:
    """The bytes of each token, one after the other."""

    data: np.ndarray
    at: np.ndarray

    @property
    def size(self) -> np.ndarray:
        return np.diff(self.at)

    @property
    def spaced(self) -> np.ndarray:
        """Whether a token starts with a space."""
        return np.append(self.data, np.uint8(0))[self.at[:-1]] == _SPACE

    def text(self, ids: np.ndarray) -> np.ndarray:
        return self.data[spread(self.at[ids], self.at[ids + 1] - self.at[ids])]


def piece_bytes(model: SentencePieceProcessor) -> Vocabulary:
    """The pieces of a model as they stand in a text: with spaces for their marks, and bytes for byte pieces."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    found = [bytes([int(x[3:5], 16)]) if model.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]
    return Vocabulary(np.frombuffer(b"".join(found), np.uint8), np.cumsum([0, *map(len, found)]))


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its times."""
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(times, first) if len(first) else times


class Aligner:
    """Aligns whole columns of texts, and remembers the windows it has seen."""

    def __init__(self, automaton: Automaton, model: bytes) -> None:
        self.codec, self.pieces = Codec(automaton), SentencePieceProcessor(model_proto=model)
        self.a, self.b = Vocabulary(automaton.labels, automaton.label_at), piece_bytes(self.pieces)
        self.size_a, self.size_b, self.spaced_a, self.spaced_b = self.a.size, self.b.size, self.a.spaced, self.b.spaced
        # A token is written with what follows it in its group: one of its side, or else the other side or group.
        self.written = [f"{i}{x}" for end in ",|,;" for i in range(max(len(self.size_a), len(self.size_b))) for x in end]
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.texts = Numbers(), []
        self.groups = self.links = np.zeros(0, np.int64)
        self.pairs, self.times, self.at = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Ids of both sides and where each text's begin; a text that either side does not spell exactly has none."""
        texts = [f" {x}" if x else "" for x in texts]
        raw = [x.encode() for x in texts]
        length = np.fromiter(map(len, raw), np.int64, len(raw))
        a, at_a = self.codec.encode(texts)
        found = self.pieces.encode([x[1:] for x in texts], num_threads=1)
        count_a, count_b = np.diff(at_a), np.fromiter(map(len, found), np.int64, len(found))
        b = np.fromiter(chain.from_iterable(found), np.int64, count_b.sum())

        def spelled(ids: np.ndarray, count: np.ndarray, vocabulary: Vocabulary, size: np.ndarray) -> np.ndarray:
            ends = np.concatenate([[0], np.cumsum(size[ids])])[np.concatenate([[0], np.cumsum(count)])]
            same = np.diff(ends) == length
            some = np.repeat(same, count)
            wrong = vocabulary.text(ids[some]) != np.frombuffer(b"".join(x for x, ok in zip(raw, same, strict=True) if ok), np.uint8)
            if wrong.any():
                same[np.repeat(np.flatnonzero(same), length[same])[wrong]] = False
            return same

        right = spelled(a, count_a, self.a, self.size_a) & spelled(b, count_b, self.b, self.size_b)
        return a[np.repeat(right, count_a)].astype(np.int64), count_a * right, b[np.repeat(right, count_b)], count_b * right

    def _windows(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows begin among the tokens of each side: where tokens with a space begin at the same byte."""
        start_a, start_b = np.cumsum(self.size_a[a]) - self.size_a[a], np.cumsum(self.size_b[b]) - self.size_b[b]
        spaced_a, spaced_b = np.flatnonzero(self.spaced_a[a]), np.flatnonzero(self.spaced_b[b])
        both = np.intersect1d(start_a[spaced_a], start_b[spaced_b], assume_unique=True)
        return np.searchsorted(start_a, both), np.searchsorted(start_b, both)

    def _learn(self, keys: list[bytes]) -> None:
        """Align new windows, all at once."""
        flat = np.frombuffer(b"".join(keys), np.int32).astype(np.int64)
        window = np.repeat(np.arange(len(keys)), np.fromiter(map(len, keys), np.int64, len(keys)) // 4)
        side = flat < 0
        a, b = flat[~side], ~flat[side]
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ends_a, ends_b = np.zeros((2, end_a[-1] + 1), bool)
        ends_a[end_a], ends_b[end_b] = True, True
        last_a, last_b = ends_b[end_a], ends_a[end_b]
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        group_window = window[~side][last_a]
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        links = np.bincount(group_window, size_a * size_b, len(keys)).astype(np.int64)

        tokens = len(self.written) // 4
        codes = np.concatenate([a + tokens * last_a, b + tokens * (2 + last_b)])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        words = list(map(self.written.__getitem__, codes[order].tolist()))
        cuts = np.cumsum(np.bincount(window, minlength=len(keys))).tolist()
        self.texts += ["".join(words[x:y]) for x, y in zip([0, *cuts[:-1]], cuts, strict=True)]

        # A long run of one sign can fill a group with equal tokens, so these are counted before they are paired.
        (a, times_a), (b, times_b) = _summed(group_a << 32 | a, np.ones(len(a), np.int64)), _summed(group_b << 32 | b, np.ones(len(b), np.int64))
        first_b = np.searchsorted(b >> 32, np.arange(len(size_a) + 1))
        partners = np.diff(first_b)[a >> 32]
        left, right = np.repeat(np.arange(len(a)), partners), spread(first_b[a >> 32], partners)
        pairs = group_window[a[left] >> 32] * self._span + (a[left] & 0xFFFFFFFF) * len(self.size_b) + (b[right] & 0xFFFFFFFF)
        pairs, times = _summed(pairs, times_a[left] * times_b[right])
        self.pairs, self.times = np.concatenate([self.pairs, pairs % self._span]), np.concatenate([self.times, times])
        self.at = np.concatenate([self.at, self.at[-1] + np.searchsorted(pairs, np.arange(1, len(keys) + 1) * self._span)])
        self.groups = np.concatenate([self.groups, np.bincount(group_window, minlength=len(keys))])
        self.links = np.concatenate([self.links, links])

    @property
    def _span(self) -> int:
        return len(self.size_a) * len(self.size_b)

    def align(self, texts: list[str | None]) -> dict[str, list | np.ndarray | pa.Array]:
        """Per text: tokens, groups and links, a digest of the groups, and its different links with how often each occurs."""
        if len(self.numbers) > _KNOWN:
            self._forget()
        n = len(texts)
        a, count_a, b, count_b = self.encode([x or "" for x in texts])
        from_a, from_b = self._windows(a, b)
        to_a, to_b = np.append(from_a[1:], len(a))[: len(from_a)], np.append(from_b[1:], len(b))[: len(from_b)]
        # Both sides of a window, one after the other; the second side's ids are inverted.
        both = np.empty(len(a) + len(b), np.int32)
        both[np.arange(len(a)) + np.repeat(from_b, to_a - from_a)] = a
        both[np.arange(len(b)) + np.repeat(to_a, to_b - from_b)] = ~b
        raw, cuts = both.tobytes(), (4 * (to_a + to_b)).tolist()
        keys = [raw[x:y] for x, y in zip([0, *cuts[:-1]], cuts, strict=False)]
        number = np.fromiter(map(self.numbers.__getitem__, keys), np.int64, len(keys))
        if self.numbers.new:
            self._learn(self.numbers.new)
            self.numbers.new = []

        window_text = np.searchsorted(np.cumsum(count_a), from_a, "right")
        ends = np.cumsum(np.bincount(window_text, minlength=n)).tolist()
        words = list(map(self.texts.__getitem__, number.tolist()))
        digests = [sha256("".join(words[x:y])[:-1].encode()).hexdigest() if y > x else "" for x, y in zip([0, *ends[:-1]], ends, strict=True)]
        seen, times = _summed(window_text << 32 | number, np.ones(len(number), np.int64))
        seen, owner = seen & 0xFFFFFFFF, seen >> 32
        count = self.at[seen + 1] - self.at[seen]
        at = spread(self.at[seen], count)
        pairs, times = _summed(np.repeat(owner, count) * self._span + self.pairs[at], np.repeat(times, count) * self.times[at])
        offsets = pa.array(np.searchsorted(pairs, np.arange(n + 1) * self._span).astype(np.int32))
        return {
            "n_a": count_a,
            "n_b": count_b,
            "n_groups": np.bincount(window_text, self.groups[number], n).astype(np.int64),
            "n_links": np.bincount(window_text, self.links[number], n).astype(np.int64),
            "groups_sha256": digests,
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs % self._span)),
            "times": pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
        }


def _aligned(shared: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        if "aligner" not in held:  # kept by the worker from task to task
            held["aligner"] = Aligner(Automaton(**held["automaton"]), held["model"])
        for batch in slices(batches, "text", 1 << 20):
            found = held["aligner"].align(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "doc_id": batch.column("doc_id"), **found})

    return run


def _looked_up(shared: Broadcast):
    """Sum the counts of the common links of each text; the others stay listed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, best = (np.append(x, x.dtype.type(0)) for x in shared.value)
        for batch in batches:
            pairs, times = (batch.column(x).flatten().to_numpy() for x in ("pairs", "times"))
            text = np.repeat(np.arange(batch.num_rows), batch.column("pairs").value_lengths().to_numpy())
            at = np.searchsorted(known[:-1], pairs)
            found = (known[at] == pairs) & (at < len(known) - 1)
            at, own, n = at[found], text[found], times[found].astype(np.int64)
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], own, n * best[at])
            np.add.at(sums[1], own, n * docs[at])
            offsets = pa.array(np.searchsorted(text[~found], np.arange(batch.num_rows + 1)).astype(np.int32))
            rest = [pa.ListArray.from_arrays(offsets, pa.array(x[~found])) for x in (pairs, times)]
            columns = [*batch.columns[:-2], pa.array(sums[0]), pa.array(sums[1]), *rest]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-2], "n_best", "count_sum", "pairs", "times"])

    return run


def link_counts(aligned: DataFrame, pieces: int) -> DataFrame:
    """``pair``, in how many documents (``docs``) it is linked, and whether no link of the same first token is in more (``best``)."""
    counts = written(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")), "link_counts")
    first = F.expr(f"pair div {pieces}").alias("first")
    most = counts.groupBy(first).agg(F.max("docs").alias("most"))  # no more rows than the vocabulary has tokens
    counts = counts.withColumn("first", first).join(F.broadcast(most), "first")
    return counts.select("pair", "docs", (F.col("docs") == F.col("most")).cast("long").alias("best"))


def align_tokens(documents: DataFrame, byte_bpe: str, piece_model: str) -> DataFrame:
    """How the tokens of a byte-level BPE file and of a sentencepiece model fit together in each text.

    A text is read with a space before it, as the piece model adds one.  Returns ``doc_id``, the tokens of both
    (``n_a``, ``n_b``), ``n_groups`` (the shortest parts that both spell with whole tokens), ``n_links`` (pairs of
    tokens of a group), ``groups_sha256`` (of the groups as ``a1,a2|b1;a3|b2,b3``), ``count_sum`` (over the links, how many
    documents hold a link of the same two tokens) and ``n_best`` (links for which that number is the highest of their first token).

    Names of special tokens in a text are plain text.  Null and empty texts, and texts that the tokens do not
    spell exactly, have no tokens: all numbers are 0 and the digest is empty.  Rows that repeat a ``doc_id``
    count as documents of their own.  Other columns are not read.
    """
    context = documents.sparkSession.sparkContext
    with open(byte_bpe, encoding="utf-8") as file:
        automaton = Automaton.compile(json.load(file) | {"added_tokens": []})
    with open(piece_model, "rb") as file:
        model = file.read()
    pieces = SentencePieceProcessor(model_proto=model).get_piece_size()
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    aligned = written(texts.mapInArrow(_aligned(context.broadcast({"automaton": vars(automaton), "model": model})), _ALIGNED), "aligned")

    counts = written(link_counts(aligned, pieces), "best_links")
    # Links that 2^k documents or more hold, for the smallest k that leaves few enough.
    levels = counts.groupBy((F.length(F.bin("docs")) - 1).alias("level")).count().orderBy(F.desc("level")).collect()
    least, total = 1 << 62, 0
    for level in levels:
        total += level["count"]
        if total > LOOKED_UP:
            break
        least = 1 << level["level"]
    common = F.col("docs") >= least
    known = counts.where(common).orderBy("pair").toPandas()
    known = context.broadcast(tuple(known[x].to_numpy(np.int64) for x in ("pair", "docs", "best")))
    counted = written(aligned.mapInArrow(_looked_up(known), _COUNTED), "counted_links")

    rest = counted.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair").join(counts.where(~common), "pair")
    rest = rest.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("more_best"), F.sum(F.col("times") * F.col("docs")).alias("more_sum"))
    counted = counted.join(rest, "row", "left")
    return counted.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
