"""Numbering the rows of a large table in a given order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.session import scratch_path
from motorlens.sources.sinks import write_parquet

#: A row's id is its partition, shifted by this many bits, plus its place in the partition.
PLACE_BITS = 33


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Adds ``number``, which counts the rows from 0 in the given order.

    The rows are cut into ranges that tasks sort on their own; only the sizes of the ranges meet. The table is
    written to the shared folder, so numbers hold when tasks run again.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = write_parquet(placed, scratch_path(rows.sparkSession, "numbered"))
    part = F.shiftright("place", PLACE_BITS).alias("part")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part).agg(F.count("*").alias("rows")).select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inside = F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)
    numbers = placed.select("*", part).join(F.broadcast(starts), "part")  # one row for each range
    return numbers.withColumn("number", F.col("start") + inside).drop("part", "place", "start")
