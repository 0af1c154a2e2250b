"""Ordered computations that stay parallel when one group is very large.

A running sum over ``Window.partitionBy(key)`` puts a whole group in one task.
``running_sum`` instead cuts the order column into value slices (bounds from
``approxQuantile`` over all rows), takes running sums inside each
(key, slice) in parallel, and adds the totals of the earlier slices of the
same key.  Slices depend only on values, so the plan is deterministic and can
be recomputed after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relaylens.operators.canonical import BROADCAST_MAX_ROWS, small_side
from relaylens.session import run_dir


def value_slices(df: DataFrame, column: str, slices: int, rel_error: float = 0.001) -> list[float]:
    """Up to ``slices - 1`` distinct cut points of ``column``: a bounded list."""
    if slices <= 1:
        return []
    probs = [i / slices for i in range(1, slices)]
    cuts = df.approxQuantile(column, probs, rel_error)
    return sorted(set(float(c) for c in cuts if c is not None))


def running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    out: str,
    slices: int = 64,
    groups: int | None = None,
) -> DataFrame:
    """Running sum of ``value`` per ``keys`` in ``order``, current row included.

    ``order[0]`` must be numeric; the remaining order columns break ties.
    ``groups``, when the caller has counted the groups, bounds the offsets
    table (at most groups x slices rows) without another size check.
    """
    cuts = value_slices(df, order[0], slices)
    arr = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    sliced = df.withColumn("_slice", F.size(F.filter(arr, lambda b: b <= F.col(order[0]))))
    local_w = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = sliced.withColumn("_local", F.sum(value).over(local_w))
    totals = sliced.groupBy(*keys, "_slice").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0.0))).drop("_total")
    side = F.broadcast(offsets) if groups is not None and groups * slices <= BROADCAST_MAX_ROWS else small_side(offsets)
    return (
        local.join(side, keys + ["_slice"])
        .withColumn(out, F.col("_local") + F.col("_offset"))
        .drop("_local", "_offset", "_slice")
    )


def _magnitude_range(v: Column) -> Column:
    """A number that grows with ``v``: 64 ranges of values for each doubling of their size."""
    size = F.floor(F.log2(F.abs(v)) * 64) + 70_000  # the smallest double has a logarithm of -1074
    return F.when(v == 0, 0).otherwise(F.signum(v).cast("long") * size)


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: list[float], few: int = 1_000_000) -> DataFrame:
    """Exact percentiles of ``value`` per group, interpolated linearly between
    the two nearest ranks at position p (n - 1), as ``percentile`` does.

    ``percentile`` keeps a group's values in one aggregation buffer.  Here the ranks are
    found by narrowing.  Values are counted by range, before any shuffle; only the
    ranges that hold a wanted rank are looked at again, and cut finer until none has more
    than ``few`` values, unless these are all equal.  Only the distinct values of
    these last ranges are shuffled and ranked.  NULLs are left out; values are finite.
    Returns one row per group and percentile index ``i`` (position in ``probs``) with the value ``q``.
    """
    spark = df.sparkSession
    v = F.col("_v")
    inner = [*keys, "_start"]  # a range is named by the rank, from 0, of its first value in the group
    values = df.select(*keys, F.lit(0).cast("long").alias("_start"), F.col(value).cast("double").alias("_v")).where(v.isNotNull())
    values = values.withColumn("_part", _magnitude_range(v))
    shares = F.split(F.lit(",".join(map(repr, map(float, probs)))), ",").cast("array<double>")
    wanted = None
    while True:
        parts = values.groupBy(*inner, "_part").agg(F.count(F.lit(1)).alias("_size"), F.min(v).alias("_low"), F.max(v).alias("_high"))
        whole = Window.partitionBy(*inner)
        if wanted is None:
            places = F.transform(shares, lambda p: p * (F.col("_n") - 1))
            ranks = F.array_union(F.transform(places, lambda p: F.floor(p)), F.transform(places, lambda p: F.ceil(p)))
            parts = parts.withColumn("_n", F.sum("_size").over(whole)).withColumn("_ranks", ranks)
        else:
            parts = parts.join(wanted, inner)
        before = F.sum("_size").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        parts = parts.withColumn("_first", F.col("_start") + F.coalesce(before, F.lit(0)))
        inside = F.filter("_ranks", lambda r: (r >= F.col("_first")) & (r < F.col("_first") + F.col("_size")))
        path = run_dir(spark, "percentile_ranges")
        parts.withColumn("_ranks", inside).where(F.size("_ranks") > 0).write.parquet(path)
        parts = spark.read.parquet(path)

        mixed = F.when(F.col("_low") < F.col("_high"), F.col("_size"))
        n_parts, largest = parts.agg(F.count(F.lit(1)), F.max(mixed)).first()
        side = F.broadcast if n_parts <= BROADCAST_MAX_ROWS else (lambda frame: frame)
        found = side(parts.select(*inner, "_part", "_first", "_low", "_high"))
        values = values.select(*inner, "_part", "_v").join(found, [*inner, "_part"])
        values = values.select(*keys, F.col("_first").alias("_start"), "_v", "_low", "_high")
        wanted = side(parts.select(*keys, F.col("_first").alias("_start"), "_n", "_ranks"))
        if (largest or 0) <= few:
            break
        share = (v - F.col("_low")) / (F.col("_high") - F.col("_low"))
        values = values.withColumn("_part", F.when(F.col("_low") < F.col("_high"), F.floor(share * 1024)).otherwise(0))

    counts = values.groupBy(*inner, "_v").agg(F.count(F.lit(1)).alias("_size"))
    upto = Window.partitionBy(*inner).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_end", F.col("_start") + F.sum("_size").over(upto)).join(wanted, inner)
    held = F.filter("_ranks", lambda r: (r >= F.col("_end") - F.col("_size")) & (r < F.col("_end")))
    found = counts.select(*keys, "_n", "_v", F.explode(held).alias("_rank")).groupBy(*keys, "_n")
    found = found.agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at"))  # two ranks a percentile at most
    found = found.select(*keys, "_n", "_at", F.posexplode(shares).alias("i", "_p"))
    place = F.col("_p") * (F.col("_n") - 1)
    low, high = F.floor(place).cast("long"), F.ceil(place).cast("long")
    between = (high - place) * F.col("_at")[low] + (place - low) * F.col("_at")[high]
    return found.select(*keys, "i", F.when(low == high, F.col("_at")[low]).otherwise(between).alias("q"))


def last_before(df: DataFrame, keys: list[str], part: str, order: list[str], value: str, out: str) -> DataFrame:
    """``out``: the last ``value`` that is not NULL in earlier rows of the same ``keys``, by ``order``.

    ``part`` cuts each group into slices that follow each other in that order.  Slices are
    searched in parallel; where one has no earlier value, that of the slices before it is carried in.
    """
    inside = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    ends = df.groupBy(*keys, part).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_end"))
    ends = ends.select(*keys, part, F.last("_end", ignorenulls=True).over(across).alias("_carried"))
    near = df.withColumn("_near", F.last(value, ignorenulls=True).over(inside))
    return near.join(ends, [*keys, part]).withColumn(out, F.coalesce("_near", "_carried")).drop("_near", "_carried")
