"""Comparing the distribution of a value in several groups with that in a baseline, from counts of distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64


def value_ranges(counts: DataFrame, by: str, value: str, ranges: int = RANGES) -> DataFrame:
    """Adds ``_range``, which grows with ``value``, so that each range can be sorted on its own; equal values share one."""
    cuts = counts.groupBy(by).agg(F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 1000).alias("_cuts"))
    placed = counts.join(F.broadcast(cuts), by)  # one row for each kind of value
    return placed.withColumn("_range", F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))).drop("_cuts")


def running_count(counts: DataFrame, group: Sequence[str], value: str, amount: Column, name: str) -> DataFrame:
    """Adds the sum of ``amount`` over all rows of the group with the same or a smaller ``value``.

    The rows have ranges (see :func:`value_ranges`); only the sums of ranges meet.
    """
    inside = Window.partitionBy(*group, "_range").orderBy(value)
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.groupBy(*group, "_range").agg(F.sum(amount).alias("_sum"))
    starts = sums.select(*group, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    return counts.withColumn(name, F.sum(amount).over(inside)).join(starts, [*group, "_range"]).withColumn(name, F.col(name) + F.col("_start")).drop("_start")


def counted_quantile(value: str, upto: str, rows: str, q: float = 0.5) -> Column:
    """The interpolated ``q``-quantile of a group whose distinct values know how many of its ``rows`` go ``upto`` them."""
    at = lambda place: F.min(F.when(F.col(upto) > place, F.col(value)))
    rank = F.lit(float(q)) * (F.col(rows) - 1)
    low, high = at(F.floor(rank)), at(F.ceil(rank))
    return low + (rank - F.floor(rank)) * (high - low)


def sized(counts: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Adds the rows of each group, of which there are few."""
    return counts.join(F.broadcast(counts.groupBy(*keys).agg(F.sum("n").alias(name))), list(keys))


def column_quantiles(df: DataFrame, columns: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """(column_name, quantiles): exact interpolated quantiles of the non-NULL values of numeric columns, NULL without any.

    Equal values are counted before they are shuffled, and distinct ones are sorted range by range, so no task holds a column.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    counts = df.select(F.inline(pairs)).filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = running_count(value_ranges(counts, "column_name", "value"), ["column_name"], "value", F.col("n"), "_upto")
    found = sized(placed, ["column_name"], "_rows").groupBy("column_name", "_rows").agg(F.array(*[counted_quantile("value", "_upto", "_rows", q) for q in qs]).alias("quantiles"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found.drop("_rows"), "column_name", "left")


def number_shifts(counts: DataFrame, kind: str, group: str, value: str) -> tuple[DataFrame, DataFrame]:
    """Medians and shifts of numbers, from distinct values and their counts ``n``; a NULL group is the baseline.

    Returns (kind, group, median_value, shift) and (kind, baseline_median). ``shift`` is the largest difference between the
    shares of group and baseline at or below any number. It shows at a number of the group, or just below one: in between, only
    the baseline's share grows.
    """
    base, own = F.when(F.col(group).isNull(), F.col("n")).otherwise(F.lit(0)), F.col("n")
    counts = running_count(value_ranges(counts, kind, value), [kind], value, base, "_base_upto")
    counts = counts.withColumn("_base_below", F.col("_base_upto") - F.sum(base).over(Window.partitionBy(kind, value)))
    baseline = sized(counts.filter(F.col(group).isNull()), [kind], "_base_n").groupBy(kind, "_base_n").agg(counted_quantile(value, "_base_upto", "_base_n").alias("baseline_median"))
    groups = sized(running_count(counts.filter(F.col(group).isNotNull()), [kind, group], value, own, "_upto"), [kind, group], "_n")
    groups = groups.withColumn("_below", F.col("_upto") - own).join(F.broadcast(baseline), kind, "left")
    apart = lambda mine, theirs: F.max(F.abs(F.col(mine) / F.col("_n") - F.col(theirs) / F.col("_base_n")))
    shifts = groups.groupBy(kind, group, "_n").agg(
        counted_quantile(value, "_upto", "_n").alias("median_value"),
        F.greatest(apart("_upto", "_base_upto"), apart("_below", "_base_below")).alias("shift"))
    return shifts.drop("_n"), baseline.drop("_base_n")


def text_shifts(counts: DataFrame, kind: str, group: str, value: str) -> DataFrame:
    """(kind, group, shift) from distinct texts and their counts ``n``; a NULL group is the baseline.

    ``shift`` is half the sum of the differences between each text's two shares, which is what the smaller shares leave of 1.
    """
    shares = lambda rows, keys, name: sized(rows, keys, "_all").withColumn(name, F.col("n") / F.col("_all")).drop("n", "_all")
    base = shares(counts.filter(F.col(group).isNull()).drop(group), [kind], "_base_share")
    own = shares(counts.filter(F.col(group).isNotNull()), [kind, group], "_share")
    shared = own.join(base, [kind, value], "left").groupBy(kind, group).agg(F.sum(F.least("_share", F.coalesce("_base_share", F.lit(0.0)))).alias("_shared"))
    known = base.select(kind).distinct()
    return shared.join(F.broadcast(known), kind).select(kind, group, (1 - F.col("_shared")).alias("shift"))
