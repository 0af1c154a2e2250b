"""Audit how quality filters interact: what each removes in every order they could run in.

A document is marked once with the filters that refuse it.  Four filters judge its text
alone; the fifth refuses texts that a document with a smaller id holds as well.  To find
those, a counting Bloom filter over all texts comes first: every partition counts the cells
its texts fall into, the counts are merged, and a text with a cell of its own is
certainly unique.  Only the rest, the possible repeats, are shuffled to find the
smallest id of each text.  The marks are then counted, and as counts add up, the
result of every order follows from at most 32 numbers a source.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaylens.llm.tables import written

SHORT, COPIES = "A", "E"
#: Each filter's letter and what it refuses.
FILTERS = {
    SHORT: "texts of fewer than 200 words",
    "B": "texts in which fewer than half of the words are different",
    "C": "texts with more than 2 % capitals A to Z",
    "D": "texts with any of the signs # $ % & * |",
    COPIES: "texts that a document with a smaller id holds as well",
}
LEAST_WORDS = 200
LEAST_DIFFERENT = 50  # percent of the words
MOST_CAPITALS = 2  # percent of the code points

_CELL_BITS = 15
_CELLS = 3  # of each text
_TEXTS = 2048  # texts of a slice of the sketch, on average


def refusals(text: Column) -> Column:
    """The filters that refuse a text by itself, as bits in the order of their letters."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    found = {
        SHORT: F.size(words) < LEAST_WORDS,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * LEAST_DIFFERENT,
        "C": (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))) * 100 > F.length(text) * MOST_CAPITALS,
        "D": text.rlike("[#$%&*|]"),
    }
    return sum((F.when(found[x], 1 << i).otherwise(0) for i, x in enumerate(FILTERS) if x in found), F.lit(0))


def _cells(i: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64("digest"), i * _CELL_BITS).bitwiseAND(F.lit((1 << _CELL_BITS) - 1)).cast("int")


def possible_repeats(rows: DataFrame) -> DataFrame:
    """``rows`` with ``digest`` set to null where it is certainly unique.

    The sketch is cut into slices, each text using the cells of one, so that it grows with the
    table; Spark broadcasts it or joins it by slice, as its size allows.
    """
    slices = max(1, rows.count() // _TEXTS)
    rows = rows.withColumn("slice", F.pmod(F.xxhash64(F.lit(slices), "digest"), F.lit(slices)))
    counted = rows.select("slice", F.explode(F.array_distinct(F.array(*map(_cells, range(_CELLS))))).alias("cell")).groupBy("slice", "cell").count()
    # 64 cells to a number, one bit each: whether two texts or more fell into it.
    bit = F.expr("shiftleft(1L, cell & 63)")
    words = counted.where("count > 1").groupBy("slice", F.shiftright("cell", 6).alias("place")).agg(F.bit_or(bit).alias("bits"))
    sketch = words.groupBy("slice").agg(F.map_from_entries(F.collect_list(F.struct("place", "bits"))).alias("bits"))
    dense = F.transform(F.sequence(F.lit(0), F.lit((1 << _CELL_BITS - 6) - 1)), lambda i: F.coalesce(F.try_element_at("bits", i), F.lit(0).cast("long")))
    sketch = written(sketch.select("slice", dense.alias("bits")), "repeat_sketch")

    def crowded(cell: Column) -> Column:
        return F.call_function("shiftright", F.get("bits", F.shiftright(cell, 6)), cell.bitwiseAND(F.lit(63))).bitwiseAND(F.lit(1)) == 1

    maybe = F.coalesce(crowded(_cells(0)) & crowded(_cells(1)) & crowded(_cells(2)), F.lit(False))
    kept = [c for c in rows.columns if c not in ("slice", "digest")]
    return rows.join(sketch, "slice", "left").select(*kept, F.when(maybe, F.col("digest")).alias("digest"))


def marked(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``refused`` (the filters that refuse the document, as bits), ``good`` and ``toxic`` of every document."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    # The digest stands for the whole text, so texts are read once and never shuffled.
    rows = written(rows.select("doc_id", "part", refusals(F.col("text")).alias("refused"), F.unhex(F.sha2("text", 256)).alias("digest")), "refused")
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.join(known, "doc_id", "left").withColumns({x: F.coalesce(x, F.lit(False)) for x in ("good", "toxic")})
    rows = written(possible_repeats(rows), "possible_repeats")

    maybe = rows.where("digest is not null and doc_id is not null")
    first = maybe.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    maybe = maybe.join(first, ["digest", "doc_id"], "left")
    copied = F.when(F.col("first").isNull(), 1 << list(FILTERS).index(COPIES)).otherwise(0)
    columns = ("part", "refused", "good", "toxic")
    return rows.where("digest is null or doc_id is null").select(*columns).union(maybe.withColumn("refused", F.col("refused") + copied).select(*columns))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, by source.

    One row per ``part`` (the source; null counts as an empty one), ``filter_order`` and ``step``, with numbers of documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (refused by its filter, but removed before),
    ``unique_fails`` (refused by its filter only), ``good_lost`` and ``toxic_lost`` (removed here and labelled so) and
    ``shapley`` (removed by its filter, summed over all orders).

    A null text counts as empty.  Rows that repeat a ``doc_id`` count each, and neither is the smaller; a row without one has no
    copies.  A document is good or toxic if any of its labels says so.  Other columns are not read.
    """
    sums = [F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")]
    masks = marked(documents, labels).groupBy("part", "refused").agg(*sums)
    masks = masks.groupBy("part").agg(F.collect_list(F.struct("refused", "n", "good", "toxic")).alias("masks"))
    orders = F.split(F.lit(",".join("".join(x) for x in permutations(FILTERS))), ",")
    steps = masks.select("part", "masks", F.explode(orders).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))

    def bits(chosen) -> Column:
        """The filters whose place in the order is as ``chosen``."""
        return sum((F.when(chosen(F.instr("filter_order", x)), 1 << i).otherwise(0) for i, x in enumerate(FILTERS)), F.lit(0))

    steps = steps.select("part", "filter_order", "step", bits(lambda at: at == F.col("step")).alias("own"), bits(lambda at: at < F.col("step")).alias("before"), F.inline("masks"))
    fails, gone = F.col("refused").bitwiseAND(F.col("own")) > 0, F.col("refused").bitwiseAND(F.col("before")) > 0
    removed = fails & ~gone

    def total(condition: Column, count: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0)).cast("long")

    # A document that several filters refuse falls to each of them in equally many orders.
    turns = F.expr(f"{factorial(len(FILTERS))} div greatest(bit_count(refused), 1)")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone, F.col("n")).alias("kept"),
        total(removed, F.col("n")).alias("removed"),
        total(fails & gone, F.col("n")).alias("redundant"),
        total(F.col("refused") == F.col("own"), F.col("n")).alias("unique_fails"),
        total(removed, F.col("good")).alias("good_lost"),
        total(removed, F.col("toxic")).alias("toxic_lost"),
        total(fails, F.col("n") * turns).alias("shapley"),
    )


FILTER_AUDIT_SQL = """
WITH docs AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
    list_filter(string_split_regex(coalesce(text, ''), '[\\x20\\x09-\\x0D]+'), lambda w: w <> '') AS words
  FROM documents
), marks AS (
  SELECT part, coalesce(l.good, false) AS good, coalesce(l.toxic, false) AS toxic, [
    len(words) < 200,
    100 * len(list_distinct(words)) < 50 * len(words),
    100 * (length(text) - length(regexp_replace(text, '[A-Z]', '', 'g'))) > 2 * length(text),
    regexp_matches(text, '[#$%&*|]'),
    coalesce(d.doc_id > min(d.doc_id) OVER (PARTITION BY text), false)] AS fails
  FROM docs d LEFT JOIN (
    SELECT doc_id, coalesce(bool_or(quality = 1), false) AS good, coalesce(bool_or(toxic = 1), false) AS toxic FROM labels GROUP BY doc_id
  ) l ON d.doc_id = l.doc_id
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), counted AS (
  SELECT part, fails, count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic FROM marks GROUP BY ALL
), steps AS (
  SELECT *, fails[position(filter_order[step] IN 'ABCDE')] AS fails_here, len(list_filter(fails, lambda f: f)) AS n_fails,
    list_bool_or([false] || [fails[position(filter_order[i] IN 'ABCDE')] FOR i IN range(1, step)]) AS gone
  FROM counted, orders, range(1, 6) AS s(step)
)
SELECT part, filter_order, CAST(step AS INTEGER) AS step,
  CAST(sum(n * CAST(NOT fails_here AND NOT gone AS INTEGER)) AS BIGINT) AS kept,
  CAST(sum(n * CAST(fails_here AND NOT gone AS INTEGER)) AS BIGINT) AS removed,
  CAST(sum(n * CAST(fails_here AND gone AS INTEGER)) AS BIGINT) AS redundant,
  CAST(sum(n * CAST(fails_here AND n_fails = 1 AS INTEGER)) AS BIGINT) AS unique_fails,
  CAST(sum(good * CAST(fails_here AND NOT gone AS INTEGER)) AS BIGINT) AS good_lost,
  CAST(sum(toxic * CAST(fails_here AND NOT gone AS INTEGER)) AS BIGINT) AS toxic_lost,
  CAST(sum(n * CAST(fails_here AS INTEGER) * 120 // greatest(n_fails, 1)) AS BIGINT) AS shapley
FROM steps GROUP BY ALL
"""
