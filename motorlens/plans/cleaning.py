"""The raw-to-clean jobs.

``clean_listings`` is the canonical job: deduplicate the feed to the latest copy of each ad, then
currency, dates, categories, equipment tags, category caps and tag flags (statistics over all
latest ads); then the price cap, ceilings, imputation, engineered features and popularity shares
(statistics over surviving rows). The order matters because it decides which rows each statistic
sees.

The tag vocabulary and the kept category values are the only results brought to the driver: they
are bounded by their parameters (at most 20 + 80 + 50 + 50 + 60 values) and the tag flags decide
the output schema. Every other statistic stays a lazy aggregate joined back into the plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlens.config import DEFAULT_CLEANING, RAW_COLUMNS, CleaningParams
from motorlens.operators import cleaning as ops
from motorlens.operators.dedup import latest_copies
from motorlens.operators.vocabulary import tag_flag_names, top_values, value_counts_long
from motorlens.session import scratch_path
from motorlens.sources.sinks import input_fingerprint, stored_output, stored_table, write_json_report, write_parquet
from motorlens.sources.tables import read_car_ads, require_columns, table_path

CLEAN_BASE_COLUMNS = (
    "listing_id", "ingested_at", "price", "currency", "condition", "brand", "model", "version", "generation",
    "production_year", "mileage_km", "power_hp", "displacement_cm3", "fuel_type", "co2_emissions", "drive",
    "transmission", "vehicle_type", "doors_number", "colour", "origin_country", "first_owner",
    "first_registration_date", "offer_publication_date", "offer_location", "price_pln", "offer_year",
    "offer_month", "registration_year", "features_list", "feature_count", "model_capped", "version_capped",
    "generation_capped", "location_capped", "is_first_owner", "vehicle_age", "mileage_per_year",
    "brand_popularity", "model_popularity",
)

STRICT_BASE_COLUMNS = (
    "listing_id", "ingested_at", "price", "currency", "condition", "brand", "model", "version", "generation",
    "production_year", "mileage_km", "power_hp", "displacement_cm3", "fuel_type", "co2_emissions", "drive",
    "transmission", "vehicle_type", "doors_number", "colour", "origin_country", "first_owner",
    "first_registration_date", "offer_publication_date", "offer_location", "features_raw", "price_pln",
    "offer_year", "offer_month", "registration_year", "features_list", "feature_count", "is_first_owner",
    "vehicle_age", "mileage_per_year", "brand_popularity",
)


@dataclass
class Vocabulary:
    """What the cleaning job learns over all latest ads and fixes before the row filters."""

    kept: dict[str, list[str]] = field(default_factory=dict)
    tags: list[tuple[str, str]] = field(default_factory=list)  # (tag, flag column) in rank order

    @property
    def tag_names(self) -> list[str]:
        return [t for t, _ in self.tags]

    @property
    def flag_columns(self) -> list[str]:
        return [f for _, f in self.tags]


def latest_ads(raw: DataFrame) -> DataFrame:
    """The current copy of every ad (see :func:`latest_copies`), columns unchanged."""
    require_columns(raw, RAW_COLUMNS, "car_ads")
    return latest_copies(raw.select(*RAW_COLUMNS))


def prepare_rows(latest: DataFrame, params: CleaningParams = DEFAULT_CLEANING) -> DataFrame:
    """Row-level cleaning of latest ads: price in PLN, dates, 'Unknown' fill and parsed tags."""
    df = ops.add_price_pln(latest, params.eur_to_pln)
    df = ops.add_date_parts(df, params.fallback_offer_year, params.fallback_offer_month)
    df = ops.fill_categorical(df)
    return ops.add_tag_list(df)


def top_tags_table(prepared: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent tags (occurrences, repeats counted), ties by tag, with flag column names."""
    counts = value_counts_long(prepared, [], array_columns=("features_list",))
    top = top_values(counts, {"features_list": k})
    return tag_flag_names(top.select("rank", F.col("value").alias("tag"), F.col("rows").alias("occurrences")))


def learn_vocabulary(prepared: DataFrame, params: CleaningParams = DEFAULT_CLEANING) -> Vocabulary:
    """Kept category values and top tags, computed in one aggregation job and collected (bounded)."""
    caps = {src: n for src, _, n in params.category_caps}
    counts = value_counts_long(prepared, list(caps), array_columns=("features_list",))
    ranked = top_values(counts, {**caps, "features_list": params.top_tags})
    # One ranked table, one collect: flag names are numbered within each column's vocabulary and
    # only the tags' names are used.
    named = tag_flag_names(
        ranked.select("column_name", "rank", F.col("value").alias("tag"), F.col("rows").alias("occurrences")),
        within=("column_name",),
    )
    vocab = Vocabulary(kept={src: [] for src in caps})
    for r in sorted(named.collect(), key=lambda r: (r["column_name"], r["rank"])):
        if r["column_name"] == "features_list":
            vocab.tags.append((r["tag"], r["flag_column"]))
        else:
            vocab.kept[r["column_name"]].append(r["tag"])
    return vocab


def apply_vocabulary(prepared: DataFrame, vocab: Vocabulary, params: CleaningParams = DEFAULT_CLEANING) -> DataFrame:
    df = ops.cap_categories(prepared, vocab.kept, params.category_caps)
    return ops.add_tag_flags(df, vocab.tags)


def survivors_from_prepared(prepared: DataFrame, vocab: Vocabulary, params: CleaningParams = DEFAULT_CLEANING) -> DataFrame:
    """Caps and flags, then the price filter (cap over all latest ads) and the ceilings."""
    df = apply_vocabulary(prepared, vocab, params)
    cap = ops.price_cap_stats(prepared, params.price_quantile, params.quantile_accuracy)
    df = ops.keep_priced_under_cap(df, cap)
    return ops.null_above_ceilings(df, params.ceilings)


def clean_from_survivors(survivors: DataFrame, vocab: Vocabulary, params: CleaningParams = DEFAULT_CLEANING) -> DataFrame:
    """Imputation, engineered features and popularity shares over the surviving rows."""
    df = ops.impute_numeric(survivors, params.quantile_accuracy)
    df = ops.add_owner_and_age(df, params.min_vehicle_age)
    df = ops.add_popularity(df, {"brand": "brand_popularity", "model_capped": "model_popularity"})
    return df.select(*CLEAN_BASE_COLUMNS, *vocab.flag_columns)


def build_clean_listings(raw: DataFrame, params: CleaningParams = DEFAULT_CLEANING,
                         work_path: str | None = None) -> tuple[DataFrame, Vocabulary, DataFrame]:
    """Clean table from a raw feed, with its vocabulary and the prepared latest ads.

    With ``work_path`` the prepared latest ads and the surviving rows are written there and read
    back: each statistic then scans only its own columns of a written table instead of
    repeating the deduplication shuffle, and the plan stays small.
    """
    prepared = prepare_rows(latest_ads(raw), params)
    if work_path:
        prepared = write_parquet(prepared, f"{work_path}/prepared")
    vocab = learn_vocabulary(prepared, params)
    survivors = survivors_from_prepared(prepared, vocab, params)
    if work_path:
        survivors = write_parquet(survivors, f"{work_path}/survivors")
    return clean_from_survivors(survivors, vocab, params), vocab, prepared


def clean_run_folder(spark: SparkSession, data_dir: str, params: CleaningParams = DEFAULT_CLEANING) -> str:
    """Output folder of one run of the clean job over the ads feed in ``data_dir``.

    The run (clean table and its processing summary, see :func:`run_clean_listings`) happens once
    per input and session under the shared folder; later calls with unchanged input files return
    the same folder, like jobs that start from a written clean table.
    """
    key = (input_fingerprint(spark, table_path(data_dir, "car_ads")), params)
    return stored_output(
        spark, "clean-run", key, lambda out: run_clean_listings(spark, read_car_ads(spark, data_dir), out, params)
    )


def clean_listings_frame(spark: SparkSession, data_dir: str, params: CleaningParams = DEFAULT_CLEANING) -> DataFrame:
    """The clean listings of the ads feed in ``data_dir``, read from the written table."""
    return spark.read.parquet(f"{clean_run_folder(spark, data_dir, params)}/clean_listings")


def strict_clean_from_raw(raw: DataFrame, params: CleaningParams = DEFAULT_CLEANING, work_path: str | None = None) -> DataFrame:
    """Drop policy: rows with a bad or missing price, mileage, power or displacement are dropped.

    No imputation, category caps or model popularity; the raw tag text is kept.
    """
    prepared = prepare_rows(latest_ads(raw).withColumn("features_raw_kept", F.col("features_raw")), params)
    if work_path:
        prepared = write_parquet(prepared, f"{work_path}/prepared")
    vocab = learn_vocabulary(prepared, params)
    df = ops.add_tag_flags(prepared, vocab.tags)
    cap = ops.price_cap_stats(prepared, params.price_quantile, params.quantile_accuracy)
    df = ops.keep_priced_under_cap(df, cap)
    df = ops.keep_within_ceilings(df, params.ceilings)
    df = ops.add_owner_and_age(df, params.min_vehicle_age)
    df = ops.add_popularity(df, {"brand": "brand_popularity"})
    df = df.withColumn("features_raw", F.col("features_raw_kept"))
    return df.select(*STRICT_BASE_COLUMNS, *vocab.flag_columns)


# Schema of the processing summary, so the JSON report reads back with its written types.
PROCESSING_SUMMARY_SCHEMA = T.StructType([
    T.StructField("input_rows", T.LongType()),
    T.StructField("deduplicated_rows", T.LongType()),
    T.StructField("output_rows", T.LongType()),
    T.StructField("currency_rate_eur_to_pln", T.DoubleType()),
    T.StructField("top_features", T.ArrayType(T.StringType())),
    T.StructField("outlier_rules", T.StructType([T.StructField("price_cap", T.DoubleType())])),
    T.StructField("missing_after_processing", T.MapType(T.StringType(), T.LongType())),
])


def processing_summary_frame(raw: DataFrame, latest: DataFrame, clean: DataFrame, vocab: Vocabulary,
                             prepared: DataFrame, params: CleaningParams = DEFAULT_CLEANING) -> DataFrame:
    """One-row run report: rows in and out, rate, tags, price cap and NULLs per output column."""
    raw_n = raw.agg(F.count(F.lit(1)).alias("input_rows"))
    latest_n = latest.agg(F.count(F.lit(1)).alias("deduplicated_rows"))
    cap = ops.price_cap_stats(prepared, params.price_quantile, params.quantile_accuracy).select("price_cap")
    missing = clean.agg(
        F.create_map(*[x for c in clean.columns for x in (F.lit(c), F.count_if(F.col(c).isNull()).cast("bigint"))])
        .alias("missing_after_processing"),
        F.count(F.lit(1)).alias("output_rows"),
    )
    tags = F.array(*[F.lit(t) for t in vocab.tag_names]).cast("array<string>")
    return (
        raw_n.crossJoin(latest_n).crossJoin(missing).crossJoin(cap)
        .select(
            F.col("input_rows").cast("bigint"),
            F.col("deduplicated_rows").cast("bigint"),
            F.col("output_rows").cast("bigint"),
            F.lit(float(params.eur_to_pln)).alias("currency_rate_eur_to_pln"),
            tags.alias("top_features"),
            F.struct(F.col("price_cap").alias("price_cap")).alias("outlier_rules"),
            "missing_after_processing",
        )
    )


def run_clean_listings(spark: SparkSession, raw: DataFrame, output_path: str,
                       params: CleaningParams = DEFAULT_CLEANING) -> tuple[DataFrame, DataFrame]:
    """Writes the clean table (Parquet, replaced whole) and its summary (JSON, next to it).

    Returns both read back from storage, so later steps start from the written files.
    """
    clean, vocab, prepared = build_clean_listings(raw, params, work_path=f"{output_path}/_work")
    written = write_parquet(clean, f"{output_path}/clean_listings")
    summary = processing_summary_frame(raw, prepared, written, vocab, prepared, params)
    return written, write_json_report(summary, f"{output_path}/processing_summary")


def run_clean_listings_strict(spark: SparkSession, raw: DataFrame, output_path: str,
                              params: CleaningParams = DEFAULT_CLEANING) -> DataFrame:
    return write_parquet(strict_clean_from_raw(raw, params, f"{output_path}/_work"), f"{output_path}/clean_listings_strict")


# ---- Jobs over a data folder, one per published table ------------------------------------------


def latest_ads_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated (bronze) table of the ads feed in ``data_dir``.

    Written once per input and session under the shared folder and read back, so the single-step
    jobs below start from it instead of each repeating the deduplication shuffle.
    """
    key = input_fingerprint(spark, table_path(data_dir, "car_ads"))
    return stored_table(spark, "latest-ads", key, lambda: latest_ads(read_car_ads(spark, data_dir)))


def latest_ads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_ads_frame(spark, data_dir)


def clean_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table written by this session's clean run over ``data_dir``."""
    return clean_listings_frame(spark, data_dir)


def processing_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run report written next to the clean table by the same run."""
    folder = clean_run_folder(spark, data_dir)
    return spark.read.schema(PROCESSING_SUMMARY_SCHEMA).json(f"{folder}/processing_summary")


def clean_listings_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_clean_listings_strict(spark, read_car_ads(spark, data_dir), scratch_path(spark, "strict"))


# ---- Reference SQL (DuckDB) ---------------------------------------------------------------------
# The clean-listings chain written independently in DuckDB SQL over a view named car_ads. It is
# used to check the Spark jobs; queries over the clean table append their SELECT to it.

_TAG_LIST_RE = r"""^\[\s*(?:(?:'[^']*'|"[^"]*")(?:\s*,\s*(?:'[^']*'|"[^"]*"))*)?\s*\]"""
_TAG_ITEM_RE = r"""'[^']*'|"[^"]*\""""
_OUTER_SPACE_RE = r"^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$"
_DMY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

LATEST_ADS_SQL = """
latest AS (
  SELECT * FROM car_ads
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY ingested_at DESC,
    price DESC NULLS LAST, currency DESC NULLS LAST, condition DESC NULLS LAST, brand DESC NULLS LAST,
    model DESC NULLS LAST, version DESC NULLS LAST, generation DESC NULLS LAST, production_year DESC NULLS LAST,
    mileage_km DESC NULLS LAST, power_hp DESC NULLS LAST, displacement_cm3 DESC NULLS LAST,
    fuel_type DESC NULLS LAST, co2_emissions DESC NULLS LAST, drive DESC NULLS LAST, transmission DESC NULLS LAST,
    vehicle_type DESC NULLS LAST, doors_number DESC NULLS LAST, colour DESC NULLS LAST,
    origin_country DESC NULLS LAST, first_owner DESC NULLS LAST, first_registration_date DESC NULLS LAST,
    offer_publication_date DESC NULLS LAST, offer_location DESC NULLS LAST, features_raw DESC NULLS LAST) = 1
)"""

PREPARED_ADS_SQL = LATEST_ADS_SQL + f""",
dated AS (
  SELECT * REPLACE (
      CASE WHEN regexp_matches(first_registration_date, '{_DMY}')
           THEN try_strptime(first_registration_date, '%d/%m/%Y')::DATE END AS first_registration_date,
      CASE WHEN regexp_matches(offer_publication_date, '{_DMY}')
           THEN try_strptime(offer_publication_date, '%d/%m/%Y')::DATE END AS offer_publication_date),
    price * CASE WHEN currency = 'EUR' THEN 4.5 ELSE 1.0 END AS price_pln
  FROM latest
),
prepared AS (
  SELECT * REPLACE (
      coalesce(condition, 'Unknown') AS condition, coalesce(brand, 'Unknown') AS brand,
      coalesce(model, 'Unknown') AS model, coalesce(version, 'Unknown') AS version,
      coalesce(generation, 'Unknown') AS generation, coalesce(fuel_type, 'Unknown') AS fuel_type,
      coalesce(drive, 'Unknown') AS drive, coalesce(transmission, 'Unknown') AS transmission,
      coalesce(vehicle_type, 'Unknown') AS vehicle_type, coalesce(colour, 'Unknown') AS colour,
      coalesce(origin_country, 'Unknown') AS origin_country, coalesce(offer_location, 'Unknown') AS offer_location,
      coalesce(first_owner, 'Unknown') AS first_owner),
    coalesce(year(offer_publication_date), 2021)::INT AS offer_year,
    coalesce(month(offer_publication_date), 1)::INT AS offer_month,
    coalesce(year(first_registration_date), production_year)::INT AS registration_year,
    list_filter(list_transform(
      regexp_extract_all(coalesce(regexp_extract(features_raw, '{_TAG_LIST_RE.replace("'", "''")}', 0), ''),
                         '{_TAG_ITEM_RE.replace("'", "''")}'),
      lambda x: regexp_replace(x[2:-2], '{_OUTER_SPACE_RE}', '', 'g')), lambda x: x <> '') AS features_list
  FROM dated
)"""

CLEAN_LISTINGS_SQL = "WITH " + PREPARED_ADS_SQL + """,
kept_model AS (SELECT model AS v FROM prepared GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 80),
kept_version AS (SELECT version AS v FROM prepared GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 50),
kept_generation AS (SELECT generation AS v FROM prepared GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 50),
kept_location AS (SELECT offer_location AS v FROM prepared GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 60),
cap AS (SELECT quantile_cont(price_pln, 0.995) AS price_cap FROM prepared),
survivors AS (
  SELECT p.* REPLACE (
      CASE WHEN mileage_km <= 1000000 THEN mileage_km END AS mileage_km,
      CASE WHEN power_hp <= 1000 THEN power_hp END AS power_hp,
      CASE WHEN displacement_cm3 <= 8000 THEN displacement_cm3 END AS displacement_cm3),
    len(features_list)::INT AS feature_count,
    CASE WHEN model IN (SELECT v FROM kept_model) THEN model ELSE 'Other' END AS model_capped,
    CASE WHEN version IN (SELECT v FROM kept_version) THEN version ELSE 'Other' END AS version_capped,
    CASE WHEN generation IN (SELECT v FROM kept_generation) THEN generation ELSE 'Other' END AS generation_capped,
    CASE WHEN offer_location IN (SELECT v FROM kept_location) THEN offer_location ELSE 'Other' END AS location_capped
  FROM prepared p, cap
  WHERE p.price_pln > 0 AND p.price_pln <= cap.price_cap
),
brand_med AS (SELECT brand, median(mileage_km) AS bm, median(power_hp) AS bp FROM survivors GROUP BY 1),
fuel_med AS (SELECT fuel_type, median(displacement_cm3) AS fd, median(co2_emissions) AS fc FROM survivors GROUP BY 1),
group_filled AS (
  SELECT s.* REPLACE (coalesce(s.mileage_km, b.bm) AS mileage_km, coalesce(s.power_hp, b.bp) AS power_hp,
                      coalesce(s.displacement_cm3, f.fd) AS displacement_cm3, coalesce(s.co2_emissions, f.fc) AS co2_emissions)
  FROM survivors s LEFT JOIN brand_med b USING (brand) LEFT JOIN fuel_med f USING (fuel_type)
),
global_med AS (
  SELECT median(mileage_km) AS gm, median(power_hp) AS gp, median(displacement_cm3) AS gd, median(co2_emissions) AS gc,
         (SELECT doors_number FROM survivors WHERE doors_number IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS gdoors
  FROM group_filled
),
imputed AS (
  SELECT g.* REPLACE (coalesce(mileage_km, gm) AS mileage_km, coalesce(power_hp, gp) AS power_hp,
                      coalesce(displacement_cm3, gd) AS displacement_cm3, coalesce(co2_emissions, gc) AS co2_emissions,
                      trunc(coalesce(doors_number, gdoors))::INT AS doors_number)
  FROM group_filled g, global_med
),
featured AS (
  SELECT *,
    CASE WHEN lower(first_owner) = 'yes' THEN 1 ELSE 0 END AS is_first_owner,
    CASE WHEN offer_year - production_year <= 0 THEN 0.5 ELSE (offer_year - production_year)::DOUBLE END AS vehicle_age
  FROM imputed
),
clean AS (
  SELECT listing_id, ingested_at, price, currency, condition, brand, model, version, generation, production_year,
    mileage_km, power_hp, displacement_cm3, fuel_type, co2_emissions, drive, transmission, vehicle_type, doors_number,
    colour, origin_country, first_owner, first_registration_date, offer_publication_date, offer_location, price_pln,
    offer_year, offer_month, registration_year, features_list, feature_count, model_capped, version_capped,
    generation_capped, location_capped, is_first_owner, vehicle_age, mileage_km / vehicle_age AS mileage_per_year,
    count(*) OVER (PARTITION BY brand) / count(*) OVER () AS brand_popularity,
    count(*) OVER (PARTITION BY model_capped) / count(*) OVER () AS model_popularity
  FROM featured
)
"""

LATEST_ADS_QUERY_SQL = "WITH " + LATEST_ADS_SQL + "\nSELECT * FROM latest"
CLEAN_LISTINGS_QUERY_SQL = CLEAN_LISTINGS_SQL + "SELECT * FROM clean"
