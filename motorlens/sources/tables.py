"""Reading the input tables and checking that required columns are present."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.config import RAW_COLUMNS, RAW_SCHEMA

REQUEST_COLUMNS = (
    "request_id",
    "requested_at",
    "brand",
    "model_capped",
    "fuel_type",
    "mileage_km",
    "power_hp",
    "vehicle_age",
)


PAST_COLUMNS = (
    "listing_id", "offer_publication_date", "price", "currency", "brand", "model", "production_year", "mileage_km", "power_hp",
    "fuel_type", "vehicle_type",
)
PAST_NUMBERS = ("price", "mileage_km", "power_hp")


@dataclass(frozen=True)
class HeaderRule:
    """Which header is meant: one that holds one of ``parts`` or, without parts, equals ``name``; case does not matter."""

    name: str
    parts: tuple[str, ...] = ()

    def matches(self, header: str) -> bool:
        header = header.lower()
        return any(part in header for part in self.parts) if self.parts else header == self.name


#: The columns of a listings table that reports look up by header.
ATTRIBUTE_HEADERS = (HeaderRule("listing_id"), HeaderRule("colour", ("color", "colour")), HeaderRule("drive"), HeaderRule("transmission"))


class MissingColumnsError(ValueError):
    """Raised at once when an input lacks a column a job needs."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def require_types(df: DataFrame, schema: Iterable[tuple[str, str]], table: str) -> None:
    """Raises an error that names every column of ``schema`` that is missing or has another type."""
    schema = list(schema)
    require_columns(df, [name for name, _ in schema], table)
    wrong = [f"{name} is {found}, not {kind}" for name, kind in schema if (found := df.schema[name].dataType.simpleString()) != kind]
    if wrong:
        raise TypeError(f"{table}: {'; '.join(wrong)}")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def conform_raw_ads(df: DataFrame) -> DataFrame:
    """Select the raw feed's columns by name with their declared types; NaN becomes NULL."""
    require_columns(df, RAW_COLUMNS, "car_ads")
    cols = []
    for name, dtype in RAW_SCHEMA:
        c = F.col(name)
        if dtype == "double":
            c = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
        elif df.schema[name].dataType.simpleString() != dtype:
            c = c.cast(dtype)
        cols.append(c.alias(name))
    return df.select(*cols)


def read_car_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ads feed, repeats and re-scrapes included."""
    return conform_raw_ads(read_table(spark, data_dir, "car_ads"))


def read_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "price_requests")
    require_columns(df, REQUEST_COLUMNS, "price_requests")
    return df.select(*REQUEST_COLUMNS)


def read_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "price_predictions")
    require_columns(df, ("model_name", "listing_id", "price_pln", "predicted_pln"), "price_predictions")
    return df


def read_class_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "class_predictions")
    require_columns(df, ("model_name", "listing_id", "label", "predicted", "score"), "class_predictions")
    return df


def read_past_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ads of earlier years; NaN becomes NULL."""
    df = read_table(spark, data_dir, "past_ads")
    require_columns(df, PAST_COLUMNS, "past_ads")
    return df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) if c in PAST_NUMBERS else c for c in PAST_COLUMNS])


def resolve_columns(df: DataFrame, rules: Iterable[HeaderRule] = ATTRIBUTE_HEADERS) -> DataFrame:
    """One column for each rule, under the rule's name: the first header in table order that matches.

    Headers may hold any characters, and may differ from each other by case alone. A rule without a match is an error that
    names it, raised before any data is read.
    """
    found = {rule.name: next((i for i, header in enumerate(df.columns) if rule.matches(header)), None) for rule in rules}
    missing = [name for name, i in found.items() if i is None]
    if missing:
        raise MissingColumnsError(f"no column found for: {', '.join(missing)}")
    by_place = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    return by_place.select(*(F.col(f"column_{i}").alias(name) for name, i in found.items()))
