"""Profiles of the raw feed and the clean table: missing values, distinct values, value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.config import MODEL_CATEGORICAL_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from motorlens.operators.vocabulary import value_counts_long
from motorlens.plans.cleaning import CLEAN_LISTINGS_SQL as _CLEAN
from motorlens.plans.cleaning import LATEST_ADS_SQL as _LATEST
from motorlens.plans.cleaning import clean_listings_frame, latest_ads_frame
from motorlens.sources.tables import read_car_ads


def missing_profile(df: DataFrame) -> DataFrame:
    """Type, NULL (or NaN) rows and share per column, worst first; one aggregation pass."""
    def missing(c: str):
        col = F.col(c)
        dtype = df.schema[c].dataType.simpleString()
        return F.count_if(col.isNull() | F.isnan(col)) if dtype in ("double", "float") else F.count_if(col.isNull())

    counts = df.agg(F.count(F.lit(1)).alias("_n"), *[missing(c).alias(c) for c in df.columns])
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col(f"`{c}`").cast("bigint").alias("missing_rows"))
        for c in df.columns
    ])
    long = counts.select(F.col("_n"), F.inline(pairs)).withColumn(
        "missing_share", F.try_divide(F.col("missing_rows").cast("double"), F.col("_n").cast("double"))
    )
    # One row per column: a tiny table, ranked in a single window.
    w = Window.orderBy(F.desc("missing_share"), F.asc("column_name"))
    return long.select("column_name", "data_type", "missing_rows", "missing_share",
                       F.row_number().over(w).cast("int").alias("rank"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of every raw feed column, repeats included."""
    return missing_profile(read_car_ads(spark, data_dir).select(*RAW_COLUMNS))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per value of every categorical model input, in long form."""
    clean = clean_listings_frame(spark, data_dir)
    counts = value_counts_long(clean, list(MODEL_CATEGORICAL_COLUMNS))
    return counts.select("column_name", "value", F.col("rows").cast("bigint").alias("listings"))


def distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL values and NULL rows of each text column of the latest ads.

    Counted as one aggregation over (column, value) pairs, so the distinct step is a single
    shuffle for all columns rather than one per column.
    """
    latest = latest_ads_frame(spark, data_dir)
    text_cols = [c for c in RAW_COLUMNS if latest.schema[c].dataType.simpleString() == "string"]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text_cols])
    long = latest.select(F.inline(pairs))
    values = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_rows"))
    null_rows = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_rows"))), F.lit(0))
    return values.groupBy("column_name").agg(F.count("value").alias("distinct_values"), null_rows.alias("null_rows"))


def approx_distinct_listings_by_brand(spark: SparkSession, data_dir: str, relative_sd: float = 0.02) -> DataFrame:
    """Feed rows and a HyperLogLog++ estimate of distinct ads per raw brand (NULL is one group)."""
    raw = read_car_ads(spark, data_dir)
    return raw.groupBy("brand").agg(
        F.count(F.lit(1)).cast("bigint").alias("feed_rows"),
        F.approx_count_distinct("listing_id", relative_sd).cast("double").alias("approx_listings"),
    )


# ---- Reference SQL (DuckDB) over a view named car_ads ----------------------------------------------

_TEXT_COLUMNS = [n for n, t in RAW_SCHEMA if t == "string"]


def _missing_sql() -> str:
    parts = []
    for name, dtype in RAW_SCHEMA:
        cond = f"{name} IS NULL OR isnan({name})" if dtype == "double" else f"{name} IS NULL"
        parts.append(f"SELECT '{name}' AS column_name, '{dtype}' AS data_type, count(*) FILTER (WHERE {cond}) AS missing_rows, "
                     f"count(*) FILTER (WHERE {cond}) / count(*) AS missing_share FROM car_ads")
    return ("WITH m AS (" + "\nUNION ALL\n".join(parts) + ")\n"
            "SELECT column_name, data_type, missing_rows, missing_share, "
            "row_number() OVER (ORDER BY missing_share DESC, column_name)::INT AS rank FROM m")


MISSING_VALUE_PROFILE_SQL = _missing_sql()

CATEGORY_VALUE_COUNTS_SQL = _CLEAN + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS listings FROM clean WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in MODEL_CATEGORICAL_COLUMNS
)

DISTINCT_VALUE_COUNTS_SQL = "WITH " + _LATEST + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, count(*) FILTER (WHERE {c} IS NULL) AS null_rows "
    f"FROM latest"
    for c in _TEXT_COLUMNS
)
