"""Drawing an exact number of rows at random, by a reproducible hash of their key.

The rows with the smallest hashes are drawn. Hashes are counted in buckets first, and only the bucket that holds
the last drawn row is sorted, so the rows themselves are neither sorted nor moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.functions.columns import seeded_unit
from motorlens.session import scratch_path
from motorlens.sources.sinks import write_parquet

BUCKETS = 512


def mark_drawn(df: DataFrame, group: Column, wanted: Column, seed: int, salt: str, key: str = "listing_id",
               buckets: int = BUCKETS) -> DataFrame:
    """Adds ``drawn``: whether a row is among the ``wanted`` ones of its ``group``.

    ``wanted`` is a whole number that may depend on the group's size, ``_rows``. NULL is a group of its own.
    A row's hash depends on ``seed``, ``salt`` and its ``key`` alone; rows with equal keys are drawn together.
    """
    hashed = df.withColumns({"_group": F.struct(group.alias("value")), "_hash": seeded_unit(seed, salt, key)})
    bucket = F.floor(F.col("_hash") * buckets).alias("_bucket")
    so_far = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    counts = hashed.groupBy("_group", bucket).agg(F.count(F.lit(1)).alias("_n")).withColumns({
        "_upto": F.sum("_n").over(so_far), "_rows": F.sum("_n").over(Window.partitionBy("_group")),
    }).withColumn("_left", F.least(wanted, F.col("_rows")) - F.col("_upto") + F.col("_n"))
    last = write_parquet(counts.filter(F.col("_left").between(1, F.col("_n"))).select("_group", "_bucket", "_left"), scratch_path(df.sparkSession, "last-buckets"))
    in_order = Window.partitionBy("_group").orderBy("_hash", key)
    cuts = hashed.select("_group", "_hash", key, bucket).join(last, ["_group", "_bucket"]).withColumn("_rank", F.row_number().over(in_order))
    cuts = cuts.filter(F.col("_rank") == F.col("_left")).select("_group", F.struct("_hash", key).alias("_last"))
    cuts = write_parquet(cuts, scratch_path(df.sparkSession, "last-drawn"))
    drawn = F.coalesce(F.struct("_hash", key) <= F.col("_last"), F.lit(False))
    return hashed.join(cuts, "_group", "left").withColumn("drawn", drawn).drop("_group", "_hash", "_last")
