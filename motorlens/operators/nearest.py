"""The rows that are most like a given one, found without comparing it with every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlens.session import scratch_path
from motorlens.sources.sinks import write_parquet


def _around(asked: DataFrame, held: DataFrame, cell: Sequence[str], value: str, k: int) -> DataFrame:
    """(cell, value, near): for each asked value, the ``k`` held values of its cell at or below it and the ``k`` above it.

    Only distinct values are sorted, so a cell costs what its values cost, not its rows.
    """
    marks = held.select(*cell, value, F.lit(1).alias("_held")).distinct().unionByName(asked.select(*cell, value, F.lit(0).alias("_held")).distinct())
    placed = marks.withColumn("_place", F.sum("_held").over(Window.partitionBy(*cell).orderBy(value, F.desc("_held"))))
    wanted = placed.filter(F.col("_held") == 0).withColumn("_place", F.explode(F.sequence(F.col("_place") - (k - 1), F.col("_place") + k)))
    return wanted.drop("_held").join(placed.filter(F.col("_held") == 1).select(*cell, "_place", F.col(value).alias("near")), [*cell, "_place"]).drop("_place")


def nearest_rows(requests: DataFrame, rows: DataFrame, request_id: str, row_id: str, keys: Sequence[str], values: Sequence[str], k: int) -> DataFrame:
    """Up to ``k`` of ``rows`` for each request: (request_id, rank, row_id, *values), the values being the row's.

    A row must have the request's ``keys``. The nearest differ least from the request in the first of ``values``, then in
    the next and so on, then by the smaller ``row_id``; a NULL of a row differs more than any number. Requests with a
    NULL key or value have no rows. ``request_id`` and ``row_id`` are unique.

    One value is looked up after the other. A row that is among the nearest has one of the ``k`` values next to the asked
    one on either side, since each of the values between belongs to a nearer row; so each step keeps a few values per request.
    """
    nan = F.lit(float("nan"))
    held = rows.select(row_id, *keys, *[F.coalesce(F.col(v).cast("double"), nan).alias(v) for v in values])
    front = requests.select(request_id, *keys, *[F.col(v).cast("double").alias(f"_asked_{v}") for v in values]).dropna()
    cell, gaps = list(keys), []
    for v in values:
        around = _around(front.withColumnRenamed(f"_asked_{v}", v), held, cell, v, k).withColumnRenamed(v, f"_asked_{v}").withColumnRenamed("near", v)
        gaps.append(F.abs(F.col(v) - F.col(f"_asked_{v}")))
        nearer = F.rank().over(Window.partitionBy(request_id).orderBy(*gaps))
        front = front.join(around, [*cell, f"_asked_{v}"]).withColumn("_nearer", nearer).filter(F.col("_nearer") <= k).drop("_nearer")
        front = write_parquet(front, scratch_path(rows.sparkSession, f"near-{v}"))
        cell.append(v)
    first = F.row_number().over(Window.partitionBy(*cell).orderBy(row_id))  # rows alike in all values: the first k will do
    alike = held.withColumn("_first", first).filter(F.col("_first") <= k).drop("_first")
    ranked = front.join(alike, cell).withColumn("rank", F.row_number().over(Window.partitionBy(request_id).orderBy(*gaps, row_id)))
    return ranked.filter(F.col("rank") <= k).select(request_id, F.col("rank").cast("int"), row_id, *[F.nanvl(v, F.lit(None).cast("double")).alias(v) for v in values])
