"""The text operators against brute-force versions on small made-up rows, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from relaylens.llm import fingerprints, main_text, packing, passages, quality, sharding, similar_texts, similar_vectors, tokenizer, web_archive
from relaylens.llm.components import connected_components
from relaylens.llm.jobs import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[tuple]:
    """Random words with shared passages, copies, near copies, and odd rows."""
    r = random.Random(3)
    words = [f"w{i}é" for i in range(3000)]
    passage = r.choices(words, k=30)
    rows = []
    for i in range(60):
        text = r.choices(words, k=r.randrange(5, 120))
        if i % 3 == 0:
            text[3:3] = passage[: r.randrange(10, 30)]
        rows.append((i, " ".join(text)))
    rows += [(100 + i, rows[i][1]) for i in range(5)]
    rows += [(200 + i, rows[9][1] + f" tail{i}") for i in range(8)]
    rows += [(300, None), (301, ""), (302, " \n\t "), (303, "one"), (304, "one"), (5, rows[5][1]), (5, "another text"), (None, rows[3][1]), (305, "x" * 5000), (306, "same " * 40)]
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    """Columns that the operators do not read carry names that they use themselves."""
    rows = [(i, t, "a", 1) for i, t in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, size int").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def rows_of(frame) -> list[tuple]:
    return sorted((tuple(x) for x in frame.collect()), key=repr)


def test_repeated_passages_equal_brute_force(documents, empty):
    texts = [(i, WORD.findall(t or "")) for i, t in made_up_texts()]
    first: dict = {}
    for i, w in texts:
        for k in range(len(w) - 12 if i is not None else 0):
            key = tuple(w[k : k + 13])
            first[key] = min(first.get(key, i), i)
    expected = []
    for i, w in texts:
        gone = [False] * len(w)
        for k in range(len(w) - 12 if i is not None else 0):
            if first[tuple(w[k : k + 13])] < i:
                gone[k : k + 13] = [True] * 13
        kept = " ".join(x for x, out in zip(w, gone, strict=True) if not out)
        expected.append((i, len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert any(x[2] for x in expected)
    assert rows_of(passages.repeated_passages(documents)) == sorted(expected, key=repr)
    assert passages.repeated_passages(empty).count() == 0


def test_similar_documents_equal_brute_force(documents, empty):
    texts = [(i, WORD.findall(t or "")) for i, t in made_up_texts()]
    sets = [{tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set() for _, w in texts]
    links = [sum(1 for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)) for i, a in enumerate(sets)]
    expected = sorted(((i, n) for (i, _), n in zip(texts, links, strict=True)), key=repr)
    found = similar_texts.similar_documents(documents)
    assert rows_of(found.select("doc_id", "n_links")) == expected
    kept = {x.doc_id for x in found.where("kept").collect()}
    assert {9, 300, 301, 303} <= kept and not kept & {100, 101, 200, 207, 304}
    assert similar_texts.similar_documents(empty).count() == 0


def test_similar_documents_without_ids_are_linked(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(80)) for name in "abc")
    rows = [(None, one), (None, one), (7, one + " x"), (None, two), (None, two + " x"), (8, three), (None, None)]
    found = similar_texts.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(7, 7, 2, 7, True), (None, None, 2, 7, False), (None, None, 2, 7, False), (8, 8, 0, 8, True)]
    expected += [(None, None, 1, None, True), (None, None, 1, None, True), (None, None, 0, None, True)]
    assert rows_of(found) == sorted(expected, key=repr)


def test_one_row_of_each_group_is_kept(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(80)) for name in "abc")
    rows = [(1, one), (2, one + " x"), (2, "a text of its own"), (3, two), (3, two), (None, two), (None, three), (None, three + " x"), (None, three)]
    kept = rows_of(corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), ""))
    assert len(kept) == 4 and {(1, one), (2, "a text of its own"), (3, two)} < set(kept)


def test_similar_vectors_equal_brute_force(spark):
    r = np.random.default_rng(1)
    base = r.standard_normal((40, 16))
    vectors = [*base, *(base[:20] + 0.1 * r.standard_normal((20, 16))), base[0], base[0] * 3]
    rows = [(i, [float(np.float32(x)) for x in v], "x") for i, v in enumerate(vectors)]
    rows += [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [math.nan] * 16, "x"), (903, [None] * 16, "x"), (904, [1.0, 2.0], "x"), (905, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node string")
    x = np.array([row[1] for row in rows[:62]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    found = {row.vec_id: row for row in similar_vectors.similar_vectors(table).collect()}
    assert [found[i].n_links for i in range(62)] == (near.sum(axis=1) - 1).tolist()
    assert found[60].component_id == found[61].component_id == 0 and not found[60].kept
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 906))
    assert similar_vectors.similar_vectors(table.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)]
    roots = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert all(roots[i] == 0 for i in range(31)) and all(roots[i] == 100 for i in range(100, 140))


def test_tokenizer_equals_the_library(spark, documents):
    path = tokenizer_file()
    library, codec = Tokenizer.from_file(path), tokenizer.Codec(tokenizer.load(path))
    r = random.Random(2)
    texts = ["", "<|endoftext|> a<|endoftext|>", "a" * 700, "don't  we'll\n\n x²½ 日本語"]
    texts += ["".join(r.choices("  \n\t'!?.aeioubcdtsmrlvEST01éß½ا日", k=r.randrange(60))) for _ in range(2000)]
    ids, at = codec.encode(texts)
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == [x.ids for x in expected]
    assert codec.decode(ids, at) == texts
    back = tokenizer.decode(tokenizer.encode(documents, path), path)
    assert rows_of(back) == sorted(((i, t or "") for i, t in made_up_texts()), key=repr)


def test_packing_fills_windows_and_loses_no_token(documents, empty):
    library = Tokenizer.from_file(tokenizer_file())
    pieces = packing.pack(documents, tokenizer_file()).toPandas()
    total = sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in made_up_texts())
    assert pieces["length"].sum() == total
    windows = pieces.sort_values("offset").groupby("sequence_id")["length"]
    assert windows.sum().max() <= 1024 and (windows.cumsum() - pieces["length"] == pieces["offset"]).all()
    assert len(windows) <= total / 1024 + 2
    assert packing.pack(empty, tokenizer_file()).count() == 0


def test_packed_pieces_equal_the_library(spark):
    """Every id lies in one piece, also for a very long run of spaces and many equal rows."""
    library = Tokenizer.from_file(tokenizer_file())
    rows = [(1, " " * 300_000 + "x"), (2, "ab " * 3000), (3, None), *[(4, "The same made-up row.")] * 20_000]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), tokenizer_file()).toPandas()
    for doc, text in {i: t or "" for i, t in rows}.items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces["doc_id"] == doc]
        assert (own["doc_tokens"] == len(ids)).all() and own["length"].sum() == len(ids) * sum(i == doc for i, _ in rows)
        assert all(zlib.crc32(ids[r.start : r.start + r.length]) == r.ids_crc32 for r in own.drop_duplicates(["start", "length", "ids_crc32"]).itertuples())
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 1024


def test_fingerprints(spark, documents, empty):
    found = fingerprints.edited_fingerprints(documents).collect()
    by_text: dict = {}
    assert len(found) == len(made_up_texts())
    one = spark.createDataFrame([("a\nb b\nc",), ("c\na\nb b",), ("a\nb b",)], "text string").select(fingerprints.fingerprint(F.col("text"))).collect()
    assert one[0] == one[1] != one[2]
    for row in found:
        by_text.setdefault(row.fingerprint, row.n_chars)
        assert 0 <= row.near_edited <= 1 and by_text[row.fingerprint] == row.n_chars or row.n_chars <= 4
    ordered = sorted((i, t or "") for i, t in made_up_texts() if i is not None and i not in (5,))
    edited = {r.doc_id: r.edited_sha256 for r in found}
    last, first = ordered[-1][1], ordered[0][1]
    assert edited[306] == hashlib.sha256((last[: len(last) - len(last) // 2] + first[: len(last) // 2]).encode()).hexdigest()
    assert fingerprints.edited_fingerprints(empty).count() == 0


def test_likeness_is_near_the_share_of_common_pieces(spark):
    """Half-replaced texts lie clearly above unrelated ones, whether or not they have sentences."""
    r = random.Random(8)
    texts = [(" " if i % 2 else ". ").join("".join(r.choices("abcdefghij ", k=38)) for _ in range(r.randrange(20, 200))) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = fingerprints.edited_fingerprints(docs).collect()
    for row in found:
        pieces = [re.findall(fingerprints._PIECE, t) for t in (texts[row.doc_id], texts[row.doc_id][: (row.n_chars + 1) // 2])]
        share = len(set(pieces[0]) & set(pieces[1])) / len(pieces[0])
        assert 0.4 < share < 0.6 and abs(row.near_edited - share) < 0.25 and row.near_next < 0.3
    assert np.median([row.near_next for row in found]) < 0.1


def test_fingerprint_ranges_are_even(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "_ROWS", 10)
    ids = [*range(300), *range(10**12, 10**12 + 300)]
    docs = spark.createDataFrame([(i, f"Text {i}.") for i in ids], "doc_id long, text string")
    rows = fingerprints.with_next(docs).select("doc_id", "next_text").collect()
    assert {r[0]: r[1] for r in rows} == {i: f"Text {j}." for i, j in zip(ids, ids[1:] + ids[:1], strict=True)}
    ranges, own = fingerprints._ranges(docs)
    assert ranges == 60 and max(r["count"] for r in docs.groupBy(own).count().collect()) <= 20


def test_shards_are_even_and_stable(documents):
    table = sharding.lookup_table(("a", "b", "c"), 997)
    fewer = sharding.lookup_table(("a", "b"), 997)
    assert max(map(table.count, range(3))) - min(map(table.count, range(3))) <= 1
    assert sum(x != y for x, y in zip(table, fewer, strict=True)) < 997 * 0.55
    assert sharding.place(documents).where("shard is not null").count() == documents.count()


def test_quality_agrees_with_held_out_labels(spark, data_dir, documents, empty):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    scored = quality.score_quality(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")).join(labels, "doc_id")
    assert scored.where("good = (quality = 1)").count() >= 0.97 * scored.count()
    assert quality.score_quality(documents).where("good and (text is null or trim(text) = '')").count() == 0
    assert quality.score_quality(empty).count() == 0


def test_quality_trains_on_few_texts_with_many_copies(spark):
    for names in ("a", "ab", "abcdefghij"):
        rows = [(f"Made-up text {name} of a few words.",) for name in names for _ in range(60)]
        assert quality.fit(spark.createDataFrame(rows, "text string"), 5).any()


def test_main_text_without_site_template(spark):
    def page(i: int) -> str:
        return f"<body><div><a>Made-up shop</a> all days</div><nav>menu</nav><p>Text &amp; {i}<p>more <b>words {i}</b><script>x('<p>')</script><div class='comments'>no</div>"

    rows = [(i, "http://a.example/x", page(i), "h") for i in range(10)] + [(10, None, None, "h"), (11, "b", "<article><h1>T</h1> a\n b<br>c</article><p>d", "h")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert found[3] == "Text & 3\n\nmore words 3" and found[10] == "" and found[11].startswith("T\n\na b")


def page_texts(spark, pages: list[str]) -> list[str]:
    """The main texts of pages of one site."""
    rows = spark.createDataFrame([(i, "http://a.example/x", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in main_text.extract_main_text(rows).orderBy("page_id").collect()]


def test_copies_of_a_page_keep_their_text(spark):
    pages = [f"<body><div>Made-up shop</div><p>Text {i}</p></body>" for i in [*range(8), *[99] * 8]]
    assert page_texts(spark, pages) == [f"Text {i}" for i in [*range(8), *[99] * 8]]


def test_template_within_articles(spark):
    notice, shown = "<div class='x'><p>Made-up notice</p></div>", "<article><p>Shown on all pages</p><p>in full</p></article>"
    pages = [f"<main>{notice}<article><h2>Salt</h2><p>Text <b>not</b> {i}</p><ul><li>salt</li><li>{i}</li></ul><p>Join us</p></article>{shown}</main>" for i in range(8)]
    copies = ["<article><p>Copied</p></article>"] * 8
    assert page_texts(spark, pages + copies) == [f"Salt\n\nText not {i}\n\nsalt\n\n{i}\n\nShown on all pages\n\nin full" for i in range(8)] + ["Copied"] * 8


def test_common_sentences_are_no_template(spark):
    """A paragraph that a third of the articles share stays; a notice that all of them show goes."""
    common = "<p>A common sentence.</p>"
    pages = [f"<article><p>Text {i}</p>{common if i % 3 == 0 else ''}<p>Made-up notice</p></article>" for i in range(24)]
    assert page_texts(spark, pages) == [f"Text {i}" + "\n\nA common sentence." * (i % 3 == 0) for i in range(24)]


def test_comments_and_line_breaks():
    comments = "<article class='comment'><p>no</p></article><div class='comment odd'>no</div>"
    assert main_text.main_text(f"<main><p>a<br>b<code><span class='token comment'># c</span></code></p>{comments}</main>") == "a b# c"


def test_deep_nesting_is_read_in_linear_time():
    deep = "<div>a" * 16_000
    began = time.process_time()
    elements, _ = main_text.parse(deep + "</div>" * 16_000)
    assert len({x.subtree for x in elements}) == 16_000 and time.process_time() - began < 2
    assert len({x.subtree for x in main_text.parse("<ul><li><b>x </b><li><b>x</b></li></ul>")[0] if x.tag == "b"}) == 1


def test_words_in_attributes_keep_article_text():
    inner = "<section id='related-work'><h2 id=social-history>A</h2><p class='notice'><a title='x hidden' href=\"/hidden-gems\">b</a></p></section>"
    beside = "<p hidden>no</p><p id=x class='wide related-posts'>no</p><div role=navigation>no</div><p aria-hidden='true'>no</p>"
    assert main_text.main_text(f"<body style='overflow:hidden'><article style=\"a:hidden\">{inner}{beside}</article></body>") == "A\n\nb"
    assert main_text.main_text("<body style='overflow: hidden'><p data-class='ad'>c</p><div id='site-footer'>no</div></body>") == "c"


def test_archives_read_back(spark):
    big = "<p>é" * 400
    rows = [(1, "u", big), (2, "u", big), (3, None, big), (4, "u", "small"), (5, "u", "small"), (6, "u", None)]
    found = {r.page_id: r for r in web_archive.archived(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [(found[i].record_type, found[i].refers_to) for i in range(1, 7)] == [("revisit", 3), ("revisit", 3), *[("response", None)] * 4]
    assert all(found[i].payload_digest == hashlib.sha1((h or "").encode()).hexdigest() and found[i].payload_bytes == len((h or "").encode()) for i, _, h in rows)
