"""Identify the language of texts by how likely its words are in each language.

A language gives every piece of a fixed public vocabulary a probability.  A word can be put
together from pieces in many ways; its probability is the sum over all of them, which the
forward algorithm finds without listing them.  The piece probabilities are learned from labelled texts
by expectation-maximisation on their word counts: how often each piece is expected to be
used, given the probabilities so far, gives the next ones.

Pieces do not cross white space, nor every ``_LONGEST`` characters of a longer word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from relaylens.llm.tables import slices, written
from relaylens.llm.token_alignment import piece_bytes
from relaylens.llm.tokenizer import Numbers

UNKNOWN = "und"
ROUNDS = 4
_LONGEST = 32
_SMOOTHING = 0.1  # uses that each piece is credited with in every language
_WORD = re.compile(rf"[^\x20\x09-\x0D]{{1,{_LONGEST}}}")
_KNOWN = 1_000_000  # words a worker remembers
_CELLS = 1 << 22  # numbers held for one batch of words


@dataclass
class Pieces:
    """A trie over the bytes of the vocabulary's pieces; every single byte is one."""

    next: np.ndarray  # node and byte to node
    piece: np.ndarray  # of each node, or -1
    size: int

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> Pieces:
        known = piece_bytes(model)
        whole = known.data.tobytes()
        found = dict.fromkeys([whole[x:y] for x, y in zip(known.at[:-1], known.at[1:], strict=True)] + [bytes([i]) for i in range(256)])
        nodes, piece = {}, [-1]
        for i, label in enumerate(found):
            node = 0
            for byte in label:
                node = nodes.setdefault((node, byte), len(piece))
                if node == len(piece):
                    piece.append(-1)
            piece[node] = i
        table = np.zeros((len(piece), 256), np.int32)
        table[tuple(np.array(list(nodes)).T)] = list(nodes.values())
        return cls(table, np.array(piece, np.int32), len(found))

    def batches(self, words: list[str], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple]]]:
        """Words of similar length: which they are, their lengths, and the arcs ``(start, end, rows, pieces)`` in order."""
        raw = [b" " + w.encode() for w in words]
        length = np.fromiter(map(len, raw), np.int64, len(raw))
        order = np.argsort(length, kind="stable")
        while len(order):
            n = max(1, int(np.count_nonzero(np.arange(1, len(order) + 1) * (length[order] + 1) * width <= _CELLS)))
            own, order = order[:n], order[n:]
            longest = length[own[-1]]
            data = np.frombuffer(b"".join(raw[i].ljust(longest, b"\0") for i in own), np.uint8).reshape(n, longest)
            arcs = []
            for start in range(longest):
                rows = np.flatnonzero(length[own] > start)
                node = np.zeros(len(rows), np.int32)
                for end in range(start, longest):
                    node = self.next[node, data[rows, end]]
                    on = (node > 0) & (length[own[rows]] > end)
                    rows, node = rows[on], node[on]
                    if not len(rows):
                        break
                    some = self.piece[node] >= 0
                    if some.any():
                        arcs.append((start, end + 1, rows[some], self.piece[node[some]]))
            yield own, length[own], arcs


def word_likelihoods(pieces: Pieces, words: list[str], weights: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language; ``weights`` are those of each piece."""
    found = np.zeros((len(words), weights.shape[1]))
    for own, length, arcs in pieces.batches(words, weights.shape[1]):
        forward = np.full((length[-1] + 1, len(own), weights.shape[1]), -np.inf)
        forward[0] = 0
        for start, end, rows, piece in arcs:
            forward[end, rows] = np.logaddexp(forward[end, rows], forward[start, rows] + weights[piece])
        found[own] = forward[length, np.arange(len(own))]
    return found


def expected_uses(pieces: Pieces, words: list[str], language: np.ndarray, count: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often each piece is expected in ``count`` uses of each word, all its segmentations taken together."""
    found = np.zeros(weights.shape)
    for own, length, arcs in pieces.batches(words, 2):
        spoken, at = language[own], np.arange(len(own))
        forward, backward = np.full((2, length[-1] + 1, len(own)), -np.inf)
        forward[0], backward[length, at] = 0, 0
        for start, end, rows, piece in arcs:
            forward[end, rows] = np.logaddexp(forward[end, rows], forward[start, rows] + weights[piece, spoken[rows]])
        for start, end, rows, piece in reversed(arcs):
            uses = backward[end, rows] + weights[piece, spoken[rows]]
            backward[start, rows] = np.logaddexp(backward[start, rows], uses)
            share = np.exp(forward[start, rows] + uses - forward[length[rows], rows])
            np.add.at(found, (piece, spoken[rows]), share * count[own[rows]])
    return found


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        counts: dict[str, Counter] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            counts.setdefault(lang, Counter()).update(_WORD.findall(text))
        for lang, own in counts.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(own), "word": pa.array(own, pa.string()), "n": pa.array(own.values(), pa.int64())})


def _weights(uses: np.ndarray) -> np.ndarray:
    uses = uses + _SMOOTHING
    return np.log(uses / uses.sum(axis=0))


def learn(labelled: DataFrame, pieces: Pieces, rounds: int = ROUNDS) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled`` (``text``, ``lang``), and the log-probability of each piece in each of them.

    Words are counted over all texts.  Only sums by piece and language reach the driver.
    """
    context = labelled.sparkSession.sparkContext
    labelled = labelled.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
    counts = labelled.mapInArrow(_word_counts, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = written(counts, "word_counts")
    languages = sorted(x.lang for x in counts.select("lang").distinct().collect())
    weights = _weights(np.zeros((pieces.size, len(languages))))
    number = {x: i for i, x in enumerate(languages)}
    for _ in range(rounds if languages else 0):
        shared = context.broadcast((pieces, weights))

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            trie, current = shared.value
            total = np.zeros(current.shape)
            for batch in batches:
                language = np.array([number[x] for x in batch.column("lang").to_pylist()], np.int64)
                total += expected_uses(trie, batch.column("word").to_pylist(), language, batch.column("n").to_numpy(), current)
            piece, language = np.nonzero(total)
            yield pa.RecordBatch.from_pydict({"piece": piece, "language": language, "uses": total[piece, language]})

        sums = counts.mapInArrow(expect, "piece long, language long, uses double").groupBy("piece", "language").agg(F.sum("uses").alias("uses")).toPandas()
        uses = np.zeros(weights.shape)
        uses[sums["piece"], sums["language"]] = sums["uses"]
        weights = _weights(uses)
        shared.destroy()
    return languages, weights


class _Scorer:
    """Scores texts, and remembers the words it has seen."""

    def __init__(self, pieces: Pieces, weights: np.ndarray) -> None:
        self.pieces, self.weights = pieces, weights
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.known = Numbers(), np.zeros((0, self.weights.shape[1]))

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        """The log-likelihood of each text in each language."""
        if len(self.numbers) > _KNOWN:
            self._forget()
        words, ends = [], [0]
        for text in texts:
            words += _WORD.findall(text or "")
            ends.append(len(words))
        number = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if self.numbers.new:
            self.known = np.concatenate([self.known, word_likelihoods(self.pieces, self.numbers.new, self.weights)])
            self.numbers.new = []
        owner = np.repeat(np.arange(len(texts)), np.diff(ends))
        return np.stack([np.bincount(owner, x[number], len(texts)) for x in self.known.T], axis=1)


def identify_languages(documents: DataFrame, model: str, teaches: Column) -> DataFrame:
    """``documents`` with ``lang_pred``, the likeliest language of the text, and ``score``, its probability among those learned.

    Learned from ``text`` and ``lang`` of the rows for which ``teaches`` holds; a prediction sees the text alone.  ``model`` is a
    sentencepiece file, whose pieces make up the vocabulary.  Texts without a letter, null texts and all texts when there was nothing to
    learn from are ``und`` with score 0.  Of equally likely languages the first by name is taken.  Columns of the added names are replaced.
    """
    pieces = Pieces.of(SentencePieceProcessor(model_file=model))
    languages, weights = learn(documents.where(teaches).select("text", "lang"), pieces)
    rows = documents.drop("lang_pred", "score")
    if not languages:
        return rows.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = documents.sparkSession.sparkContext.broadcast({"pieces": pieces, "weights": weights})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        if "scorer" not in held:  # kept by the worker from task to task
            held["scorer"] = _Scorer(held["pieces"], held["weights"])
        for batch in slices(batches, "text", 2 << 20):
            likelihood = held["scorer"](batch.column("text").to_pylist())
            best = likelihood.argmax(axis=1)
            score = 1 / np.exp(likelihood - likelihood.max(axis=1, keepdims=True)).sum(axis=1)
            found = pa.array([languages[i] for i in best], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found, pa.array(score)], names=[*batch.schema.names, "lang_pred", "score"])

    kind = rows.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    some = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = rows.mapInArrow(run, kind)
    return found.withColumns({"lang_pred": F.when(some, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(some, F.col("score")).otherwise(0.0)})
