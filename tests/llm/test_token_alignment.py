"""Token alignment against a plain version that compares the ends of all tokens."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from relaylens.llm import jobs, token_alignment
from relaylens.llm.tokenizer import byte_names


def made_up_texts() -> list[str | None]:
    r = random.Random(6)
    words = ["the", "Tokens", "don't", "über", "日本", "½", "x1", "#", "\n\n", "  ", "<|endoftext|>", "<s>", "<0x41>", "\t", "😀", "..."]
    texts = [" ".join(r.choices(words, k=r.randrange(1, 60))) for _ in range(120)]
    texts += ["".join(r.choices(" \n\tabcdeé日�!'", k=r.randrange(1, 80))) for _ in range(200)]
    return [None, "", " ", "▁ marks are not spaces", "a▁", "x", *texts, *texts[:20], " " * 5000, "\n" * 3000, "ab" * 4000]


def plain(texts: list[str | None]) -> list[tuple]:
    """What each text should give, token by token."""
    library = Tokenizer.from_file(jobs.tokenizer_file())
    library.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    names = byte_names()
    found = []
    for text in texts:
        a, b = library.encode(" " + (text or ""), add_special_tokens=False), model.encode(text or "")
        bytes_a = [bytes(names[c] for c in x) for x in a.tokens]
        bytes_b = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups = []
        if text and b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
            left, right, size = [], [], 0
            rest = iter(zip(b, bytes_b, strict=True))
            for i, x in zip(a.ids, bytes_a, strict=True):
                left.append(i)
                size += len(x)
                while size > 0:
                    j, y = next(rest)
                    right.append(j)
                    size -= len(y)
                if size == 0:
                    groups.append((left, right))
                    left, right = [], []
        found.append((groups, Counter((i, j) for x, y in groups for i in x for j in y)))
    docs = Counter(pair for _, links in found for pair in links)
    best = Counter()
    for (i, _), n in docs.items():
        best[i] = max(best[i], n)
    rows = []
    for groups, links in found:
        digest = sha256(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups).encode()).hexdigest() if groups else ""
        n = [sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), links.total()]
        rows.append((*n, sum(k for p, k in links.items() if docs[p] == best[p[0]]), sum(k * docs[p] for p, k in links.items()), digest))
    return rows


@pytest.mark.parametrize("looked_up", [0, 100, token_alignment.LOOKED_UP])
def test_alignment_equals_a_plain_version(spark, monkeypatch, looked_up):
    monkeypatch.setattr(token_alignment, "LOOKED_UP", looked_up)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i // 2 or None, x, 1, "y") for i, x in enumerate(texts)], "doc_id long, text string, row int, pairs string").repartition(5)
    found = token_alignment.align_tokens(docs, jobs.tokenizer_file(), jobs.piece_file())
    expected = sorted(((i // 2 or None, *x) for i, x in enumerate(plain(texts))), key=repr)
    assert sorted(map(tuple, found.collect()), key=repr) == expected
    assert sum(x[1] == 0 for x in expected) == 4


def test_alignment_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(docs, jobs.tokenizer_file(), jobs.piece_file()).count() == 0
