"""A quality classifier trained without labels.

Simple heuristics look at each text and vote good, bad or nothing.  How often each is right is not
known, but follows from how they agree over all documents: expectation-maximisation
estimates their accuracies and, from them, how likely a text with given votes is good.  These
likelihoods label a bounded sample on which a linear scorer of hashed features is trained,
which then scores every document, also those on which no heuristic votes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaylens.llm.tables import slices, written
from relaylens.llm.words import Words, mixed, window_hashes

SAMPLE = 20_000  # different texts the scorer is trained on
LEAST = 0.5  # score that a kept document needs
_HASHED = 1024

# Kinds of bytes: 0 white space, 1 lower-case letter, 2 capital, 3 digit, 4 sentence sign, 5 other sign, 6 part of a longer character.
_KIND = np.full(256, 5, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[ord("a") : ord("z") + 1], _KIND[ord("A") : ord("Z") + 1], _KIND[ord("0") : ord("9") + 1] = 1, 2, 3
_KIND[[ord(c) for c in ".,;:?'\"()-"]] = 4
_KIND[128:] = 6

#: What each heuristic measures, and the values up to which it votes good and from which it votes bad.
HEURISTICS = {
    "odd_signs": (0.005, 0.03),  # share of characters that are neither letters, digits nor sentence signs
    "capitals": (0.05, 0.25),  # share of letters that are capitals within a word
    "repeated_words": (0.03, 0.2),  # share of words equal to the one before
    "repeated_passages": (0.1, 0.3),  # share of five-word windows that occur before in the text
    "loose_signs": (0.03, 0.15),  # share of words that are signs only
    "shouts": (0.02, 0.2),  # share of words that end in a sign other than a sentence's
    "digits": (0.15, 0.6),  # share of characters that are digits
}


def _shares(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def measure(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text the heuristics' values, hashed features, and whether it has words."""
    words = Words.of(column)
    n, sizes = len(column), np.diff(words.offsets)
    kind = _KIND[words.data]
    text = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(text * 8 + kind, minlength=8 * n).reshape(n, 8)
    count = np.diff(words.first)
    owner = np.repeat(np.arange(n), count)
    hashes = words.hashes()

    def per_text(flags: np.ndarray, owners: np.ndarray = owner) -> np.ndarray:
        return np.bincount(owners, flags, minlength=n)

    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    grams = window_hashes(hashes, 5, 9)
    inside = owner[: len(grams)] == owner[len(owner) - len(grams) :]
    grams, gram_owner = grams[inside], owner[: len(grams)][inside]
    order = np.lexsort((grams, gram_owner))
    again = (grams[order][1:] == grams[order][:-1]) & (gram_owner[order][1:] == gram_owner[order][:-1])
    signs = np.concatenate([[0], np.cumsum((kind >= 4) & (kind < 6))])
    only_signs = signs[words.end] - signs[words.start] == words.end - words.start
    visible = sizes - kinds[:, 0]
    capital = kind == 2
    capital[words.start] = False
    values = np.stack(
        [
            _shares(kinds[:, 5], visible),
            _shares(per_text(capital, text), kinds[:, 1] + kinds[:, 2]),
            _shares(per_text(same), count),
            _shares(per_text(again, gram_owner[order][1:]), per_text(np.ones(len(grams)), gram_owner)),
            _shares(per_text(only_signs), count),
            _shares(per_text((kind[words.end - 1] == 5) & ~only_signs), count),
            _shares(kinds[:, 3], visible),
        ],
        axis=1,
    )
    # Hashed features: how often each sequence of four kinds of characters occurs.
    shape = kind.astype(np.uint64)
    four = shape[3:] + 8 * shape[2:-1] + 64 * shape[1:-2] + 512 * shape[:-3]
    slot = (mixed(four + np.uint64(1)) % np.uint64(_HASHED)).astype(np.int64)
    at = text[3:] * _HASHED + slot
    within = text[3:] == text[:-3]
    hashed = np.bincount(at[within], minlength=n * _HASHED).reshape(n, _HASHED)
    hashed = np.sqrt(hashed / np.maximum(hashed.sum(axis=1, keepdims=True), 1))
    features = np.concatenate([hashed, np.minimum(values / [bad for _, bad in HEURISTICS.values()], 2), np.ones((n, 1))], axis=1)
    return values, features.astype(np.float32), count > 0


def votes(values: np.ndarray) -> np.ndarray:
    """1 for good, 0 for bad, -1 for no vote."""
    good, bad = np.array(list(HEURISTICS.values())).T
    return np.where(values >= bad, 0, np.where(values <= good, 1, -1))


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """How likely a text of each vote pattern is good, and each labeller's rates of voting -1, 0, 1 on bad and good texts."""
    bad_votes, good_votes = (patterns == 0).sum(axis=1), (patterns == 1).sum(axis=1)
    # To begin with, a bad vote weighs more: each heuristic looks for one fault, and most texts lack most faults.
    good = np.where(bad_votes == 0, 0.9, 0.1 * good_votes / np.maximum(good_votes + bad_votes, 1))
    rates = np.zeros((2, patterns.shape[1], 3))
    for _ in range(rounds):
        share = np.stack([1 - good, good]) * counts
        for vote in range(3):
            rates[:, :, vote] = share @ (patterns == vote - 1) + 0.5
        rates /= rates.sum(axis=2, keepdims=True)
        prior = (share.sum(axis=1) + 1) / (share.sum() + 2)
        fit = np.log(prior)[:, None] + sum(np.log(rates[:, i, patterns[:, i] + 1]) for i in range(patterns.shape[1]))
        new = 1 / (1 + np.exp(np.clip(fit[0] - fit[1], -500, 500)))
        if np.abs(new - good).max(initial=0) < 1e-6:
            break
        good = new
    return good, rates


def _voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 2 << 20):
        values, _, some = measure(batch.column("text"))
        pattern = (votes(values) + 1) @ 3 ** np.arange(len(HEURISTICS))
        yield pa.RecordBatch.from_pydict({"pattern": pattern[some], "pick": batch.column("pick").to_numpy()[some]})


def fit(texts: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Weights of the scorer.  Votes of all texts are counted; ``sample`` different texts at most, chosen by hash, train it.

    Each weighs as much as it has copies.  Without texts to train on all weights are 0, which scores every text 0.5.
    """
    none = np.zeros(_HASHED + len(HEURISTICS) + 1, np.float32)
    texts = texts.where("text is not null").select("text", F.xxhash64("text").alias("pick"))
    voted = texts.mapInArrow(_voted, "pattern long, pick long").groupBy("pick").agg(F.first("pattern").alias("pattern"), F.count("*").alias("copies"))
    voted = written(voted, "votes")
    counted = voted.groupBy("pattern").agg(F.sum("copies").alias("count"), F.count("*").alias("different")).toPandas()  # at most 3 ** len(HEURISTICS) rows
    if counted.empty or sample < 1:
        return none
    patterns = counted["pattern"].to_numpy()[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3 - 1
    good, _ = estimate(patterns, counted["count"].to_numpy())
    known = dict(zip(counted["pattern"].tolist(), good.tolist(), strict=True))
    # Somewhat more than the sample pass by their hash, so that the limit finds enough but sorts few.
    share = (sample + 6 * sample**0.5 + 30) / int(counted["different"].sum())
    chosen = voted.select("pick", "copies")
    if share < 1:
        chosen = chosen.where(F.pmod("pick", F.lit(1 << 40)) < int(share * (1 << 40)))
    chosen = F.broadcast(written(chosen.orderBy("pick").limit(sample), "sample"))

    def train(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels, copies = [], [], []
        for batch in slices(parts, "text", 2 << 20):
            values, features, _ = measure(batch.column("text"))
            pattern = (votes(values) + 1) @ 3 ** np.arange(len(HEURISTICS))
            rows.append(features)
            labels += [known.get(p, 0.5) for p in pattern.tolist()]
            copies += batch.column("copies").to_pylist()
        if rows:
            yield pa.RecordBatch.from_pydict({"weights": [_descend(np.concatenate(rows), np.array(labels, np.float32), np.array(copies, np.float32)).tolist()]})

    once = texts.join(chosen, "pick").dropDuplicates(["pick"])
    weights = once.select("text", "copies").repartition(1).mapInArrow(train, "weights array<double>").first()
    return np.array(weights[0], np.float32) if weights else none


def _descend(features: np.ndarray, labels: np.ndarray, copies: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Logistic regression on soft labels, by gradient descent with momentum; both classes weigh alike, and a text as its copies together."""
    weights, speed = np.zeros((2, features.shape[1]), np.float32)
    share = np.average(labels, weights=copies)
    weight = copies * (labels / max(share, 1e-3) + (1 - labels) / max(1 - share, 1e-3))
    weight /= weight.sum()
    for _ in range(rounds):
        error = weight * (1 / (1 + np.exp(-np.clip(features @ weights, -30, 30))) - labels)
        speed = 0.9 * speed - 2.0 * (error @ features + 1e-5 * weights)
        weights = weights + speed
    return weights


def score_quality(documents: DataFrame, sample: int = SAMPLE, least: float = LEAST) -> DataFrame:
    """``documents`` with ``quality_score`` (0 to 1) and ``good`` (a score of ``least`` or more).

    The scorer is trained on the given documents.  Null texts and texts without words score 0.  Columns
    of the added names are replaced; rows that repeat are scored alike.
    """
    weights = fit(documents.select("text"), sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            _, features, some = measure(batch.column("text"))
            score = np.where(some, 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30))), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score.astype(np.float64))], names=[*batch.schema.names, "quality_score"])

    rows = documents.drop("quality_score", "good")
    kind = T.StructType([*rows.schema, T.StructField("quality_score", T.DoubleType())])
    return rows.mapInArrow(run, kind).withColumn("good", F.col("quality_score") >= least)
