"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Each paragraph hashes to a wide vector and a document's fingerprint is their sum, each
component modulo a power of two.  So the order of paragraphs does not matter, and inserting
or deleting one adds or subtracts its vector.  The first components hash whole
paragraphs and tell equal documents from others.  The rest count the set bits in hashes of short
pieces of the paragraphs' sentences; how two documents' counts go together estimates how many
pieces they share.  Everything is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WORDS = 4  # components of two 32-bit sums over paragraphs
_HASHES = 4  # hashes of a piece; 63 bits of each are counted
_LANE = 21  # bits of a count, three of which share a component
_LANES = (0, _LANE, 2 * _LANE)
_PIECE = r"[^.!?]{1,40}[.!?]*|[.!?]+"  # pieces are cut from the start of each sentence
_LOW = (1 << 32) - 1
_ROWS = 2000  # documents of a range, on average
_MOST_RANGES = 10_000


def _once(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often and in whatever loop ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _sum(values: Column) -> Column:
    """Sum of longs below 2^32, modulo 2^32."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: (total + x).bitwiseAND(F.lit(_LOW)))


def _paragraph_sums(paragraphs: Column) -> Column:
    def both(hashes: Column) -> Column:
        low = _sum(F.transform(hashes, lambda h: h.bitwiseAND(F.lit(_LOW))))
        return F.shiftleft(_sum(F.transform(hashes, lambda h: F.shiftrightunsigned(h, 32))), 32).bitwiseOR(low)

    def hashed(seed: int) -> Column:
        return F.transform(paragraphs, lambda p: F.xxhash64(F.lit(seed), p))

    return F.array(*[_once(hashed(seed), both) for seed in range(_WORDS)])


def _bit_counts(hashes: Column) -> Column:
    """The number of hashes, then how many of them (of each of their own hashes) have each bit set."""
    every_third = F.lit(sum(1 << lane for lane in _LANES))

    def counted(hashes: Column) -> Column:
        def count(i: Column) -> Column:
            return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + F.call_function("shiftrightunsigned", h, i).bitwiseAND(every_third))

        return F.transform(F.sequence(F.lit(0), F.lit(_LANE - 1)), count)

    def again(seed: int) -> Column:
        return F.transform(hashes, lambda h: F.xxhash64(F.lit(seed), h))

    return F.concat(F.array(F.size(hashes).cast("long")), *[_once(again(seed), counted) for seed in range(_HASHES)])


def fingerprint(text: Column) -> Column:
    """``array<long>``: the number of pieces, the bit counts, the paragraph sums.  A null text counts as empty."""
    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), r"\n"), lambda p: p != "")

    def combined(paragraphs: Column) -> Column:
        pieces = F.flatten(F.transform(paragraphs, lambda p: F.regexp_extract_all(p, F.lit(_PIECE), F.lit(0))))
        return F.concat(_once(F.transform(pieces, lambda s: F.xxhash64(s)), _bit_counts), _paragraph_sums(paragraphs))

    return _once(paragraphs, combined)


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of pieces that two fingerprints have in common: 1 for equal texts, about 0 for unrelated ones.

    A bit is set in half of all hashes, give or take; two documents stray from that half
    in the same direction as far as they have the same pieces.
    """

    def strays(print_: Column) -> Column:
        def of(x: Column) -> Column:
            return F.array(*[(F.shiftrightunsigned(x, lane).bitwiseAND(F.lit((1 << _LANE) - 1)) * 2 - F.get(print_, F.lit(0))).cast("double") for lane in _LANES])

        return F.flatten(F.transform(F.slice(print_, 2, _HASHES * _LANE), of))

    def compared(pair: Column) -> Column:
        def total(values: Column) -> Column:
            return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)

        a, b = pair["a"], pair["b"]
        return 2 * total(F.zip_with(a, b, lambda x, y: x * y)) / total(F.zip_with(a, b, lambda x, y: x * x + y * y))

    both = F.get(one, F.lit(0)) * F.get(other, F.lit(0))
    estimate = _once(F.struct(strays(one).alias("a"), strays(other).alias("b")), compared)
    return F.when(one == other, 1.0).when(both == 0, 0.0).otherwise(F.greatest(F.lit(0.0), estimate))


def as_text(print_: Column) -> Column:
    """A fingerprint in lower-case hex digits."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def _ranges(ids: DataFrame) -> tuple[int, Column]:
    """How many ranges the ids are cut into, and the range of ``doc_id``.  Bounds are quantiles, so ranges hold about equally many rows."""
    n = ids.agg(F.count("doc_id")).first()[0]
    ranges = min(max(n // _ROWS, 1), _MOST_RANGES)
    if ranges == 1:
        return 1, F.when(F.col("doc_id").isNotNull(), 0)
    bounds = ids.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 2 * _MOST_RANGES)).first()[0]
    known = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<long>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(ranges.bit_length()))])
    # A binary search for the number of bounds up to the id; beyond the last bound F.get is null.
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))
    return ranges, F.when(F.col("doc_id").isNotNull(), found)


def with_next(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``print`` of each document and of the next by ascending ``doc_id``; the first follows the last.

    Documents are sorted within ranges of ids.  Each range also gets the first document of the next one, so
    no task sees more than a range.  Equal ids are ordered by their text; a row without an id follows itself.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    ranges, own = _ranges(docs)
    docs = docs.withColumn("range", F.coalesce(own, -1 - F.pmod("tie", F.lit(ranges))))

    firsts = docs.where("doc_id is not null").groupBy("range").agg(F.min(F.struct("doc_id", "tie")).alias("first"))
    order = Window.orderBy("range")  # one row a range, of which there are few
    last = F.max("range").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.select("first.*", F.coalesce(F.lag("range").over(order), last).alias("before"))
    guests = docs.drop("range").join(F.broadcast(firsts), ["doc_id", "tie"]).select("doc_id", "text", "tie", F.col("before").alias("range"))
    rows = docs.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    rows = rows.withColumn("print", fingerprint(F.col("text")))
    along = Window.partitionBy("range").orderBy("guest", "doc_id", "tie")
    alone = F.col("doc_id").isNull()
    rows = rows.select(
        "doc_id", "text", "print", "guest",
        F.when(alone, F.col("text")).otherwise(F.lead("text").over(along)).alias("next_text"),
        F.when(alone, F.col("print")).otherwise(F.lead("print").over(along)).alias("next_print"),
    )
    return rows.where("not guest").drop("guest")


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edit of it, and tell how alike they are.

    The edit replaces the last half of the code points by as many from the start of the next document.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (likeness to the edited text and to the next document).  Null texts count as empty; equal texts
    have equal fingerprints; other columns are not read.
    """
    rows = with_next(documents).withColumn("n_chars", F.length("text").cast("long"))
    edited = F.expr("concat(substring(text, 1, cast(n_chars - n_chars div 2 as int)), substring(next_text, 1, cast(n_chars div 2 as int)))")
    rows = rows.withColumn("edited", edited).withColumn("edited_print", fingerprint(F.col("edited")))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
