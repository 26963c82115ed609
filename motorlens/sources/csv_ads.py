"""Ingest of the portal's headed CSV export into the typed raw ads table.

Columns are bound by header name, never by position, so any column order works. Every field is
read as text and then converted by name: NA tokens become NULL, numbers go through ``try_cast``
(integers through double, so '2015.0' still reads), and text keeps its exact content; a quoted
empty field stays empty text while an unquoted empty field is NULL. Files are split by size, so
large exports are read in parallel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.config import RAW_SCHEMA
from motorlens.sources.sinks import write_parquet
from motorlens.sources.tables import require_columns

# Export header name -> raw table name.
CSV_HEADER_NAMES: dict[str, str] = {
    "Index": "listing_id",
    "ingested_at": "ingested_at",
    "Price": "price",
    "Currency": "currency",
    "Condition": "condition",
    "Vehicle_brand": "brand",
    "Vehicle_model": "model",
    "Vehicle_version": "version",
    "Vehicle_generation": "generation",
    "Production_year": "production_year",
    "Mileage_km": "mileage_km",
    "Power_HP": "power_hp",
    "Displacement_cm3": "displacement_cm3",
    "Fuel_type": "fuel_type",
    "CO2_emissions": "co2_emissions",
    "Drive": "drive",
    "Transmission": "transmission",
    "Type": "vehicle_type",
    "Doors_number": "doors_number",
    "Colour": "colour",
    "Origin_country": "origin_country",
    "First_owner": "first_owner",
    "First_registration_date": "first_registration_date",
    "Offer_publication_date": "offer_publication_date",
    "Offer_location": "offer_location",
    "Features": "features_raw",
}

# Text read as missing, as pandas' CSV reader does by default.
NA_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


# A quoted empty field is read as this marker, so it can be told apart from an unquoted (missing) one.
QUOTED_EMPTY = "\u0000quoted-empty\u0000"


def read_csv_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """All fields as text; a quote inside a quoted field is doubled.

    A field holds no line break, so that tasks can share a large file; a row cut by one stops the read.
    """
    return spark.read.csv(path, header=True, inferSchema=False, quote='"', escape='"', encoding="UTF-8",
                          mode="FAILFAST", enforceSchema=False, emptyValue=QUOTED_EMPTY, ignoreLeadingWhiteSpace=False,
                          ignoreTrailingWhiteSpace=False)


def _typed(c: str, dtype: str):
    raw = F.col(c)
    tokens = [t for t in NA_TOKENS if t != ""]
    missing = raw.isNull() | raw.isin(tokens)
    if dtype == "string":
        return F.when(missing, F.lit(None).cast("string")).when(raw == F.lit(QUOTED_EMPTY), F.lit("")).otherwise(raw)
    missing = missing | (raw == F.lit(QUOTED_EMPTY)) | (F.trim(raw) == F.lit(""))
    if dtype in ("int", "bigint"):
        exact = raw.try_cast(dtype)
        via_double = raw.try_cast("double").cast(dtype)
        return F.when(missing, F.lit(None).cast(dtype)).otherwise(F.coalesce(exact, via_double))
    if dtype == "timestamp":
        return F.when(missing, F.lit(None).cast("timestamp")).otherwise(raw.try_cast("timestamp"))
    value = raw.try_cast(dtype)
    return F.when(missing, F.lit(None).cast(dtype)).otherwise(F.nanvl(value, F.lit(None).cast(dtype)))


def typed_ads_from_csv_text(text: DataFrame) -> DataFrame:
    """Checks the header, renames to raw names and converts every column to its raw type."""
    require_columns(text, CSV_HEADER_NAMES, "CSV export")
    types = dict(RAW_SCHEMA)
    renamed = text.select(*[F.col(f"`{src}`").alias(dst) for src, dst in CSV_HEADER_NAMES.items()])
    return renamed.select(*[_typed(name, types[name]).alias(name) for name, _ in RAW_SCHEMA])


def read_ads_csv(spark: SparkSession, path: str) -> DataFrame:
    """The typed ads of one file or a folder of files, each bound by its own header."""
    is_header = reduce(lambda a, b: a & b, (F.contains("value", F.lit(name)) for name in CSV_HEADER_NAMES))
    headers = spark.read.text(path).where(is_header).select("value", F.col("_metadata.file_path").alias("file")).distinct()
    files = headers.groupBy("value").agg(F.collect_list("file").alias("files")).collect()
    if len(files) < 2:
        return typed_ads_from_csv_text(read_csv_text(spark, path))
    return reduce(DataFrame.unionByName, (typed_ads_from_csv_text(read_csv_text(spark, r["files"])) for r in files))


def ingest_ads_csv(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Reads the export, writes the typed raw table as Parquet (replaced whole) and returns it."""
    return write_parquet(read_ads_csv(spark, csv_path), output_path)
