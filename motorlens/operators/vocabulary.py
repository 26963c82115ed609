"""Learned vocabularies: the most frequent values of several columns, found in one pass.

The statistic is one aggregation over (column, value) pairs, combined map-side, so a hot value
is pre-counted in every task before the shuffle. The ranking then runs over distinct values only,
split by hash buckets of values. Results are bounded by the requested counts and may be collected.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlens.functions.columns import tag_slug


def value_counts_long(df: DataFrame, columns: Mapping[str, str | None] | list[str], array_columns: tuple[str, ...] = ()) -> DataFrame:
    """Rows per (column_name, value) for scalar columns and occurrences for array columns.

    NULL values are not counted.
    """
    parts = []
    if isinstance(columns, Mapping):
        columns = list(columns)
    if columns:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        parts.append(df.select(F.inline(pairs)))
    for c in array_columns:
        parts.append(df.select(F.lit(c).alias("column_name"), F.explode(F.col(c)).alias("value")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (
        stacked.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def top_values(counts: DataFrame, limits: Mapping[str, int], buckets: int = 64) -> DataFrame:
    """Per column, the ``limits[column]`` values with most rows, ties by value in code-point order.

    Exact in two phases, so no task sorts every distinct value of a column: first the top n inside
    each of ``buckets`` hash buckets of values, then the top n of those, at most buckets x n rows
    per column. A value in a column's top n is in its bucket's top n, since the order is total.
    """
    limit_map = F.create_map(*[x for c, n in limits.items() for x in (F.lit(c), F.lit(int(n)))])
    n = F.element_at(limit_map, F.col("column_name"))
    order = (F.desc("rows"), F.asc("value"))
    in_bucket = Window.partitionBy("column_name", "_bucket").orderBy(*order)
    candidates = (
        counts.filter(F.col("column_name").isin(list(limits)))
        .withColumn("_bucket", F.pmod(F.xxhash64("value"), F.lit(int(buckets))))
        .withColumn("_r", F.row_number().over(in_bucket))
        .filter(F.col("_r") <= n)
        .drop("_bucket", "_r")
    )
    w = Window.partitionBy("column_name").orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def tag_flag_names(top_tags: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``flag_column``: 'feat_' plus the tag's slug, with '_2', '_3' for repeated slugs in rank order.

    ``within`` names columns that split the table into independent vocabularies.
    """
    w = Window.partitionBy(*within, "_slug").orderBy("rank")
    return (
        top_tags.withColumn("_slug", tag_slug("tag"))
        .withColumn("_n", F.row_number().over(w))
        .withColumn(
            "flag_column",
            F.concat(F.lit("feat_"), F.col("_slug"), F.when(F.col("_n") > 1, F.concat(F.lit("_"), F.col("_n").cast("string"))).otherwise(F.lit(""))),
        )
        .drop("_slug", "_n")
    )
