"""Default parameters of the cleaning, analysis and model jobs.

Every job takes these as arguments; the dataclasses only hold the defaults in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

# Raw ads feed: column name and Spark SQL type, in the feed's order.
RAW_SCHEMA: tuple[tuple[str, str], ...] = (
    ("listing_id", "bigint"),
    ("ingested_at", "timestamp"),
    ("price", "double"),
    ("currency", "string"),
    ("condition", "string"),
    ("brand", "string"),
    ("model", "string"),
    ("version", "string"),
    ("generation", "string"),
    ("production_year", "int"),
    ("mileage_km", "double"),
    ("power_hp", "double"),
    ("displacement_cm3", "double"),
    ("fuel_type", "string"),
    ("co2_emissions", "double"),
    ("drive", "string"),
    ("transmission", "string"),
    ("vehicle_type", "string"),
    ("doors_number", "double"),
    ("colour", "string"),
    ("origin_country", "string"),
    ("first_owner", "string"),
    ("first_registration_date", "string"),
    ("offer_publication_date", "string"),
    ("offer_location", "string"),
    ("features_raw", "string"),
)
RAW_COLUMNS: tuple[str, ...] = tuple(name for name, _ in RAW_SCHEMA)

# Categorical columns whose missing values become the 'Unknown' sentinel.
CATEGORICAL_COLUMNS: tuple[str, ...] = (
    "condition",
    "brand",
    "model",
    "version",
    "generation",
    "fuel_type",
    "drive",
    "transmission",
    "vehicle_type",
    "colour",
    "origin_country",
    "offer_location",
    "first_owner",
)

UNKNOWN = "Unknown"
OTHER = "Other"

# High-cardinality columns: (source column, capped column, number of values kept).
CATEGORY_CAPS: tuple[tuple[str, str, int], ...] = (
    ("model", "model_capped", 80),
    ("version", "version_capped", 50),
    ("generation", "generation_capped", 50),
    ("offer_location", "location_capped", 60),
)

# Numeric inputs of the full model, in feature-vector order (flag columns follow them).
MODEL_NUMERIC_COLUMNS: tuple[str, ...] = (
    "production_year",
    "mileage_km",
    "power_hp",
    "displacement_cm3",
    "co2_emissions",
    "doors_number",
    "offer_year",
    "offer_month",
    "vehicle_age",
    "mileage_per_year",
    "feature_count",
    "brand_popularity",
    "model_popularity",
    "is_first_owner",
    "registration_year",
)

# Categorical inputs of the full model, in feature-vector order.
MODEL_CATEGORICAL_COLUMNS: tuple[str, ...] = (
    "condition",
    "brand",
    "model_capped",
    "version_capped",
    "generation_capped",
    "fuel_type",
    "drive",
    "transmission",
    "vehicle_type",
    "colour",
    "origin_country",
    "location_capped",
)

# The compact input set used by the small models and the price form.
COMPACT_NUMERIC_COLUMNS: tuple[str, ...] = ("mileage_km", "power_hp", "vehicle_age")
COMPACT_CATEGORICAL_COLUMNS: tuple[str, ...] = ("brand", "model_capped", "fuel_type")


@dataclass(frozen=True)
class CleaningParams:
    """Parameters of the raw-to-clean job."""

    eur_to_pln: float = 4.5
    top_tags: int = 20
    price_quantile: float = 0.995
    mileage_ceiling: float = 1_000_000.0
    power_ceiling: float = 1_000.0
    displacement_ceiling: float = 8_000.0
    fallback_offer_year: int = 2021
    fallback_offer_month: int = 1
    min_vehicle_age: float = 0.5
    category_caps: tuple[tuple[str, str, int], ...] = CATEGORY_CAPS
    # None gives exact quantiles; a number switches to percentile_approx with that accuracy.
    quantile_accuracy: int | None = None

    @property
    def ceilings(self) -> dict[str, float]:
        return {
            "mileage_km": self.mileage_ceiling,
            "power_hp": self.power_ceiling,
            "displacement_cm3": self.displacement_ceiling,
        }


@dataclass(frozen=True)
class RequestLimits:
    """Allowed ranges of the price form's numeric inputs (inclusive)."""

    mileage_min: float = 0.0
    mileage_max: float = 1_200_000.0
    power_min: float = 30.0
    power_max: float = 1_200.0
    age_min: float = 0.0
    age_max: float = 40.0


DEFAULT_CLEANING = CleaningParams()
DEFAULT_LIMITS = RequestLimits()
SEED = 42
TEST_SHARE = 0.2
