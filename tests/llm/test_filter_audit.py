"""The audit of quality filters against reference SQL and a replay of every order."""

from __future__ import annotations

import random
from itertools import permutations

import duckdb
import pytest

from relaylens.llm import filter_audit, jobs
from tests.reference import normalized


def by_sql(documents: str, labels: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM {documents}")
    con.execute(f"CREATE VIEW labels AS SELECT * FROM {labels}")
    return normalized(con.execute(filter_audit.FILTER_AUDIT_SQL).fetchall())


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_audit_equals_sql(spark, data_dir, sample):
    folder = f"{data_dir}/{sample}"
    found = jobs.filter_interactions(spark, folder)
    expected = by_sql(*(f"read_parquet('{folder}/{t}.parquet')" for t in ("documents", "labels")))
    assert normalized(found.collect()) == expected
    assert any(row[7] for row in expected)


def test_audit_equals_a_replay(spark):
    """Made-up texts: copies, ties of ids, rows without id, text or source; columns with clashing names."""
    r = random.Random(4)
    texts = [None, "", "One # of them", "a b " * 150, " ".join(f"w{i}" for i in range(250)), "Many Capitals In Here " * 60, "x y " * 9]
    texts += [" ".join(r.choices("abcdefgh$", k=r.randrange(1, 300))) for _ in range(20)]
    rows = [(r.choice([None, *range(60)]), r.choice(texts), r.choice([None, "", "s", "t"]), "x", 1) for _ in range(300)]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, 70, 2)] + [(4, 1, 1), (None, 1, 1)]

    def words(text: str) -> list[str]:
        return [w for w in text.translate({x: " " for x in range(9, 14)}).split(" ") if w]

    marks = []
    for i, text, source, _, _ in rows:
        text = text or ""
        w = words(text)
        fails = {
            "A": len(w) < 200,
            "B": 100 * len(set(w)) < 50 * len(w),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": i is not None and any(j is not None and j < i and (other or "") == text for j, other, *_ in rows),
        }
        good, toxic = (i is not None and any(x[0] == i and x[k] == 1 for x in labels) for k in (1, 2))
        marks.append((source or "", {x for x in fails if fails[x]}, good, toxic))
    expected, shapley = {}, {}
    for order in map("".join, permutations("ABCDE")):
        left = marks
        for step, x in enumerate(order, 1):
            for part in {m[0] for m in marks}:
                own = [m for m in marks if m[0] == part]
                gone = [m for m in left if m[0] == part and x in m[1]]
                shapley[part, x] = shapley.get((part, x), 0) + len(gone)
                n = [len([m for m in left if m[0] == part]) - len(gone), len(gone), sum(x in m[1] for m in own) - len(gone), sum(m[1] == {x} for m in own)]
                expected[part, order, step] = [*n, sum(m[2] for m in gone), sum(m[3] for m in gone)]
            left = [m for m in left if x not in m[1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, digest string, slice int").repartition(3)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {tuple(row[:3]): list(row[3:]) for row in filter_audit.audit_filters(docs, known).collect()}
    assert found == {k: [*v, shapley[k[0], k[1][k[2] - 1]]] for k, v in expected.items()}
    assert filter_audit.audit_filters(docs.limit(0), known.limit(0)).count() == 0


def test_only_possible_repeats_keep_their_digest(spark):
    rows = spark.range(50_000).selectExpr("id AS doc_id", "unhex(sha2(string(id div 2 * if(id < 1000, 1, 2) + id % 2 * int(id >= 1000)), 256)) AS digest")
    found = filter_audit.possible_repeats(rows).selectExpr("count_if(digest IS NOT NULL AND doc_id < 1000)", "count(digest)").first()
    assert found[0] == 1000 and found[1] < 2000
