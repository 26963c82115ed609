"""The raw feed as one stored snapshot per ingestion date, unchanged, for audit and replay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.config import RAW_SCHEMA
from motorlens.session import scratch_path
from motorlens.sources.tables import MissingColumnsError, read_table, require_columns

MICROS_PER_DAY = 86_400_000_000


def require_raw_schema(ads: DataFrame) -> None:
    """Fails at once when a column of the raw feed is missing or has another type."""
    require_columns(ads, [name for name, _ in RAW_SCHEMA], "car_ads")
    types = {f.name: f.dataType.simpleString() for f in ads.schema}
    wrong = [f"{name} is {types[name]}, not {dtype}" for name, dtype in RAW_SCHEMA if types[name] != dtype]
    if wrong:
        raise MissingColumnsError(f"car_ads has columns of other types: {', '.join(wrong)}")


def utc_date(time: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / MICROS_PER_DAY).cast("int"))


def missing(name: str, dtype: str) -> Column:
    """Whether the value is NULL; for floating-point columns, NaN too."""
    return F.col(name).isNull() | F.isnan(name) if dtype in ("double", "float") else F.col(name).isNull()


def load_snapshots(ads: DataFrame, path: str) -> DataFrame:
    """Writes the rows of each UTC date of ``ingested_at`` as one partition under ``path``; returns the whole table.

    Only the dates in ``ads`` are replaced, so a date can be loaded again. A large date is written by several tasks.
    """
    require_raw_schema(ads)
    dated = ads.withColumn("snapshot_date", utc_date("ingested_at")).hint("rebalance", "snapshot_date")
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(path)
    return ads.sparkSession.read.parquet(path)


def snapshot_report(snapshots: DataFrame) -> DataFrame:
    """Rows, ads, first-seen ads and missing values of every snapshot, and its growth over the one before."""
    counts = snapshots.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.create_map(*[x for name, dtype in RAW_SCHEMA for x in (F.lit(name), F.count_if(missing(name, dtype)))]).alias("missing"))
    seen = snapshots.groupBy("listing_id", "snapshot_date").agg(F.count(F.lit(1)).alias("_copies"))
    first = F.min("snapshot_date").over(Window.partitionBy("listing_id"))
    listings = seen.withColumn("_new", F.col("snapshot_date") == first).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if("_new").alias("new_listings"))
    before = F.lag("snapshot_rows").over(Window.orderBy("snapshot_date"))  # one row for each date
    return counts.join(listings, "snapshot_date").select(
        "snapshot_date", "snapshot_rows", "listings", "new_listings", (F.col("snapshot_rows") - before).alias("row_change"), "missing")


def load_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the whole feed as daily snapshots in the shared folder and reports on them."""
    return snapshot_report(load_snapshots(read_table(spark, data_dir, "car_ads"), scratch_path(spark, "snapshots")))


# ---- Reference SQL (DuckDB) over a view named car_ads ----------------------------------------------

LOAD_DAILY_SNAPSHOTS_SQL = f"""
WITH d AS (SELECT *, (ingested_at AT TIME ZONE 'UTC')::DATE AS day FROM car_ads),
firsts AS (SELECT listing_id, min(day) AS day FROM d GROUP BY 1),
news AS (SELECT day, count(*) AS n FROM firsts GROUP BY 1)
SELECT day AS snapshot_date, count(*) AS snapshot_rows, count(DISTINCT listing_id) AS listings, coalesce(any_value(n), 0) AS new_listings,
       count(*) - lag(count(*)) OVER (ORDER BY day) AS row_change,
       MAP {{{', '.join(f"'{c}': count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if t == 'double' else ''})" for c, t in RAW_SCHEMA)}}} AS missing
FROM d LEFT JOIN news USING (day) GROUP BY day"""
