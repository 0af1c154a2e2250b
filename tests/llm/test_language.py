"""Language identification: against sums over all segmentations, and on held-out documents."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from relaylens.llm import jobs, language


@pytest.fixture(scope="module")
def pieces():
    return language.Pieces.of(SentencePieceProcessor(model_file=jobs.piece_file()))


def segmentations(pieces: language.Pieces, word: bytes) -> list[list[int]]:
    """All ways to put a word together, one by one."""
    if not word:
        return [[]]
    found, node = [], 0
    for end, byte in enumerate(word, 1):
        node = pieces.next[node, byte]
        if not node:
            break
        if pieces.piece[node] >= 0:
            found += [[int(pieces.piece[node]), *rest] for rest in segmentations(pieces, word[end:])]
    return found


def test_forward_sums_equal_all_segmentations(pieces):
    words = ["the", "é", "straße", "日本", "x", "ingest", "\x00"]
    weights = np.log(np.random.default_rng(0).dirichlet(np.ones(pieces.size), 3).T)
    found = language.word_likelihoods(pieces, words, weights)
    spoken, count = np.array([0, 1, 2, 0, 1, 2, 0]), np.arange(1, 8)
    expected_uses = np.zeros(weights.shape)
    for word, own, k, n in zip(words, found, spoken, count, strict=True):
        ways = segmentations(pieces, b" " + word.encode())
        chance = np.exp([[weights[way, i].sum() for i in range(3)] for way in ways])
        assert np.allclose(own, np.log(chance.sum(axis=0)))
        for way, share in zip(ways, chance[:, k] / chance[:, k].sum(), strict=True):
            for piece, times in Counter(way).items():
                expected_uses[piece, k] += n * share * times
    assert np.allclose(language.expected_uses(pieces, words, spoken, count, weights), expected_uses)


def test_held_out_documents(spark, data_dir):
    found = jobs.document_languages(spark, f"{data_dir}/sf0.01")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    tested = found.join(labels, "doc_id").where("held_out and lang_pred != 'und'")
    right, total = tested.select(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 150 and right >= 0.98 * total
    assert found.where("score < 0.25 and lang_pred != 'und' or score > 1 or score is null").count() == 0


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", 1), (2, "der Hund und die Katze", "de", 2), (3, None, "en", 3), (4, "", "en", 4), (5, "12 34!", "de", 5), (6, "the dog", None, 6)]
    rows += [(7, "x" * 1000 + " the cat" * 20_000, "xx", 7), (None, "die Katze", "zz", 8), (1, "the cat and the dog", "en", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    found = {r.doc_id: r for r in language.identify_languages(docs, jobs.piece_file(), F.col("doc_id") < 6).collect()}
    assert {i: r.lang_pred for i, r in found.items()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "en", 7: "en", None: "de"}
    assert found[3].score == 0 and found[6].score > 0.5
    untaught = language.identify_languages(docs, jobs.piece_file(), F.lit(False))
    assert {(r.lang_pred, r.score) for r in untaught.collect()} == {("und", 0)} and untaught.count() == len(rows)
    assert language.identify_languages(docs.limit(0), jobs.piece_file(), F.lit(True)).count() == 0
