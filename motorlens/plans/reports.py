"""The exploratory report job: the six chart tables from one load of the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.functions.stats import box_stats
from motorlens.plans import pricing
from motorlens.plans.cleaning import clean_listings_frame
from motorlens.session import scratch_path
from motorlens.sources.sinks import write_parquet


def eda_tables(clean: DataFrame, sample_rows: int = 8000, seed: int = 42) -> dict[str, DataFrame]:
    """The six chart tables of the report, each as its own analysis defines it."""
    top = pricing.top_keys(clean, "brand", 15)
    return {
        "price_log_histogram": pricing.log_histogram(clean, "price_pln", 60),
        "top_brands": top.select(F.col("rank").cast("int"), "brand", F.col("listings").cast("bigint")),
        "box_stats_by_fuel": box_stats(clean, "fuel_type", "price_pln"),
        "price_mileage_sample": pricing.sample_listings(
            clean.select("listing_id", "mileage_km", "price_pln", "vehicle_type"), sample_rows, seed),
        "median_price_by_year": pricing.group_medians(clean, "production_year").select(
            "production_year", F.col("listings").cast("bigint"), "median_price_pln"),
        "correlation_matrix": pricing.correlation_table(clean),
    }


def run_eda_report(clean: DataFrame, output_path: str) -> DataFrame:
    """Writes the six tables under ``output_path`` (each replaced whole) and returns their row counts.

    ``clean`` should be a written table (as :func:`clean_listings_frame` returns), so the six
    analyses read the same files rather than recomputing the cleaning.
    """
    counts = []
    for name, table in eda_tables(clean).items():
        written = write_parquet(table, f"{output_path}/{name}")
        counts.append(written.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_eda_report(clean_listings_frame(spark, data_dir), scratch_path(spark, "eda-report"))
