"""Reducing the raw feed to the current copy of each ad."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_copies(raw: DataFrame, key: str = "listing_id", order: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the copy with the greatest ``order`` value.

    Planned as a sort aggregate of ``max(struct(order, other columns))``, so no group of copies is ever held whole. The
    rows are dealt by key first: otherwise each task would also sort its whole part of the input, which is too large for
    memory and goes to disk, only to drop the few copies that lie in the same part. Among copies that share the
    greatest ``order`` value the greatest remaining tuple wins, so reruns and recomputed
    partitions always pick the same row.
    """
    others = [c for c in raw.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in others])).alias("_best")
    return raw.repartition(F.col(key)).groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in [order, *others]])
