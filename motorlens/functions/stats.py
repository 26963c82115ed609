"""Aggregate helpers: exact or sketched quantiles, top-N, box-plot statistics, correlations.

Exact quantiles use Spark's ``percentile``, which interpolates linearly between neighbours
(the p-quantile of x_0..x_(m-1) is x_f + (r - f)(x_(f+1) - x_f), r = p(m - 1)). Its buffer holds
one entry per distinct value of a group and is combined map-side before the shuffle, so a hot
group costs memory in proportion to its distinct values, not its rows. Passing an ``accuracy``
switches to ``percentile_approx`` for columns with unbounded distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.functions.columns import col_of
from motorlens.session import scratch_path
from motorlens.sources.sinks import write_parquet


def quantile(c: str | Column, q: float | Sequence[float], accuracy: int | None = None) -> Column:
    qs = F.array(*[F.lit(float(x)) for x in q]) if isinstance(q, (list, tuple)) else F.lit(float(q))
    if accuracy is None:
        return F.percentile(col_of(c), qs)
    return F.percentile_approx(col_of(c), qs, int(accuracy))


def median(c: str | Column, accuracy: int | None = None) -> Column:
    """Median interpolated between the two middle values (exact unless ``accuracy`` is given)."""
    return quantile(c, 0.5, accuracy)


def rank_top(df: DataFrame, order: Sequence[Column], n: int | None, partition: Sequence[str] = (),
             rank_col: str = "rank") -> DataFrame:
    """Number rows 1.. by ``order`` (within ``partition``) and keep the first ``n``.

    Without a partition this is planned as a top-k (TakeOrderedAndProject), which keeps only
    ``n`` rows per task before the final merge.
    """
    if not partition:
        ordered = df.orderBy(*order)
        if n is not None:
            ordered = ordered.limit(int(n))
        # The ranked frame is bounded by n; numbering it in one partition is cheap.
        w = Window.orderBy(*order)
        return ordered.withColumn(rank_col, F.row_number().over(w))
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked if n is None else ranked.filter(F.col(rank_col) <= F.lit(int(n)))


def box_stats(df: DataFrame, key: str, value: str, accuracy: int | None = None) -> DataFrame:
    """Box-plot statistics of ``value`` per ``key``.

    Quartiles interpolate linearly; whiskers are the outermost values within 1.5 IQR of the
    quartiles; outliers counts values beyond them. Two aggregations: quartiles per group, which are
    stored, then a pass over the rows joined to their group's fences.
    """
    rows = df.select(key, value).filter(F.col(value).isNotNull())
    quart = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("listings"),
        quantile(value, [0.25, 0.5, 0.75], accuracy).alias("_qs"),
    ).select(
        key,
        "listings",
        F.col("_qs")[0].alias("q1"),
        F.col("_qs")[1].alias("median"),
        F.col("_qs")[2].alias("q3"),
    )
    quart = write_parquet(quart, scratch_path(df.sparkSession, "quartiles"))
    fences = quart.select(
        key,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    v = F.col(value)
    whiskers = rows.join(fences, key, "inner").groupBy(key).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.lit(1))).alias("outliers"),
    )
    return quart.join(whiskers, key, "inner").select(
        key, "listings", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.col("outliers").cast("bigint").alias("outliers"),
    )
