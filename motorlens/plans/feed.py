"""Watching the raw feed: ads with values that cleaning would drop, blank or guess, and days that look unlike the weeks before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.config import DEFAULT_CLEANING, RAW_COLUMNS, RAW_SCHEMA, CleaningParams
from motorlens.functions.columns import TAG_LIST_PATTERN, parse_day_month_year
from motorlens.operators.dedup import latest_copies
from motorlens.plans.cleaning import _DMY, _TAG_LIST_RE
from motorlens.plans.cleaning import LATEST_ADS_SQL as _LATEST
from motorlens.session import scratch_path
from motorlens.sources.sinks import write_parquet
from motorlens.sources.snapshots import utc_date
from motorlens.sources.tables import read_car_ads, read_table, require_types

DATES = ("first_registration_date", "offer_publication_date")


# ---- Ads set aside ----------------------------------------------------------------------------------


def broken_rules(params: CleaningParams = DEFAULT_CLEANING) -> Column:
    """The names of the columns whose values cleaning cannot use, in ascending order.

    A price must be above zero and in PLN or EUR. Elsewhere a missing value is fine; text must parse, and numbers must not
    exceed their ceilings. NaN counts as missing.
    """
    missing = lambda c: F.isnull(c) | F.isnan(c)
    rules = {
        "price": missing("price") | (F.col("price") <= 0),
        "currency": F.coalesce(~F.col("currency").isin("PLN", "EUR"), F.lit(True)),
        "features_raw": ~F.col("features_raw").rlike(TAG_LIST_PATTERN),
    }
    rules |= {c: ~missing(c) & (F.col(c) > ceiling) for c, ceiling in params.ceilings.items()}
    rules |= {c: F.col(c).isNotNull() & parse_day_month_year(c).isNull() for c in DATES}
    return F.array_compact(F.array(*[F.when(rules[c], F.lit(c)) for c in sorted(rules)]))


def run_quarantine(ads: DataFrame, output_path: str, params: CleaningParams = DEFAULT_CLEANING) -> tuple[DataFrame, DataFrame]:
    """Splits the latest ads into two written tables: ``set_aside``, with the ``reasons``, and ``passed_on``, columns unchanged.

    A missing column or one of another type is an error, raised before any data is read.
    """
    require_types(ads, RAW_SCHEMA, "car_ads")
    judged = latest_copies(ads.select(*RAW_COLUMNS)).withColumn("reasons", broken_rules(params))
    judged = write_parquet(judged, scratch_path(ads.sparkSession, "judged-ads"))
    return (write_parquet(judged.filter(F.size("reasons") > 0), f"{output_path}/set_aside"),
            write_parquet(judged.filter(F.size("reasons") == 0).drop("reasons"), f"{output_path}/passed_on"))


def quarantine_bad_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ads set aside, with the columns that are the reason."""
    set_aside, _ = run_quarantine(read_table(spark, data_dir, "car_ads"), scratch_path(spark, "quarantine"))
    return set_aside.select("listing_id", "ingested_at", "reasons")


# ---- Unusual days -----------------------------------------------------------------------------------


def _quartile(values: str, q: float) -> Column:
    """The interpolated ``q``-quantile of a sorted array; NULL if it is empty."""
    place = F.lit(q) * (F.size(values) - 1)
    at = lambda i: F.try_element_at(values, i.cast("int") + 1)
    return F.when(F.size(values) > 0, at(F.floor(place)) + (place - F.floor(place)) * (at(F.ceil(place)) - at(F.floor(place))))


def daily_measures(ads: DataFrame) -> DataFrame:
    """(day, measure, value) for every calendar day from first to last: its ``rows``, and each column's share of missing values."""
    missing = lambda c, kind: F.isnull(c) | F.isnan(c) if kind == "double" else F.isnull(c)
    shares = {c: F.count_if(missing(c, ads.schema[c].dataType.simpleString())) for c in ads.columns}
    days = ads.groupBy(utc_date("ingested_at").alias("day")).agg(F.count(F.lit(1)).alias("_rows"), *[n.alias(c) for c, n in shares.items()])
    calendar = days.agg(F.sequence(F.min("day"), F.max("day")).alias("_days")).select(F.explode("_days").alias("day"))
    measures = [F.struct(F.lit("rows").alias("measure"), F.coalesce("_rows", F.lit(0)).cast("double").alias("value"))]
    measures += [F.struct(F.lit(c).alias("measure"), (F.col(f"`{c}`") / F.col("_rows")).alias("value")) for c in shares]
    return calendar.join(days, "day", "left").select("day", F.inline(F.array(*measures)))


def alarms(measured: DataFrame, days: int = 21) -> DataFrame:
    """Adds the box-plot fences ``low`` and ``high`` of the ``days`` days before, and ``alarm``: whether ``value`` is beyond them.

    Without that many days before, or without a value on any of them, there are no fences and no alarm.
    """
    in_order = Window.partitionBy("measure").orderBy("day")
    before = F.array_sort(F.collect_list("value").over(in_order.rowsBetween(-days, -1)))
    rows = measured.withColumns({"_before": before, "_place": F.row_number().over(in_order)})
    rows = rows.withColumns({"_q1": _quartile("_before", 0.25), "_q3": _quartile("_before", 0.75)})
    fence = lambda end, sign: F.when(F.col("_place") > days, F.col(end) + sign * 1.5 * (F.col("_q3") - F.col("_q1")))
    rows = rows.withColumns({"low": fence("_q1", -1), "high": fence("_q3", 1)})
    beyond = (F.col("value") < F.col("low") - 1e-9) | (F.col("value") > F.col("high") + 1e-9)
    return rows.select("day", "measure", "value", "low", "high", F.coalesce(beyond, F.lit(False)).alias("alarm"))


def feed_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's size and completeness against the three weeks before it."""
    return alarms(daily_measures(read_car_ads(spark, data_dir)))


# ---- Reference SQL (DuckDB) over a view named car_ads -----------------------------------------------

_BROKEN = {c: f"{c} IS NOT NULL AND (NOT regexp_matches({c}, '{_DMY}') OR try_strptime({c}, '%d/%m/%Y') IS NULL)" for c in DATES} | {
    "currency": "currency IS NULL OR currency NOT IN ('PLN', 'EUR')",
    "displacement_cm3": "displacement_cm3 > 8000 AND NOT isnan(displacement_cm3)",
    "features_raw": f"features_raw IS NOT NULL AND NOT regexp_matches(features_raw, '{_TAG_LIST_RE.replace(chr(39), chr(39) * 2)}')",
    "mileage_km": "mileage_km > 1000000 AND NOT isnan(mileage_km)",
    "power_hp": "power_hp > 1000 AND NOT isnan(power_hp)",
    "price": "price IS NULL OR isnan(price) OR price <= 0",
}
QUARANTINE_BAD_ADS_SQL = "WITH " + _LATEST + "\nSELECT * FROM (SELECT listing_id, ingested_at, list_filter([" + ", ".join(
    f"CASE WHEN {rule} THEN '{c}' END" for c, rule in sorted(_BROKEN.items())) + "], lambda x: x IS NOT NULL) AS reasons FROM latest) WHERE len(reasons) > 0"

_EMPTY = {c: f"{c} IS NULL OR isnan({c})" if kind == "double" else f"{c} IS NULL" for c, kind in RAW_SCHEMA}
FEED_ALARMS_SQL = "WITH dated AS (SELECT *, (ingested_at AT TIME ZONE 'UTC')::DATE AS day FROM (SELECT * REPLACE (ingested_at::TIMESTAMPTZ AS ingested_at) FROM car_ads)),\n" + """
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated),
measured AS (
""" + "\nUNION ALL\n".join(
    ["SELECT c.day, 'rows' AS measure, count(d.day)::DOUBLE AS value FROM calendar c LEFT JOIN dated d USING (day) GROUP BY 1"]
    + [f"SELECT c.day, '{c}', (count(*) FILTER (WHERE d.day IS NOT NULL AND ({rule.replace(c, 'd.' + c)}))) / nullif(count(d.day), 0) FROM calendar c LEFT JOIN dated d USING (day) GROUP BY 1"
       for c, rule in _EMPTY.items()]) + """),
fenced AS (
  SELECT *, row_number() OVER (PARTITION BY measure ORDER BY day) AS place,
    quantile_cont(value, 0.25) OVER w AS q1, quantile_cont(value, 0.75) OVER w AS q3
  FROM measured WINDOW w AS (PARTITION BY measure ORDER BY day ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING)),
ends AS (
  SELECT day, measure, value, CASE WHEN place > 21 THEN q1 - 1.5 * (q3 - q1) END AS low, CASE WHEN place > 21 THEN q3 + 1.5 * (q3 - q1) END AS high FROM fenced)
SELECT *, coalesce(value < low - 1e-9 OR value > high + 1e-9, false) AS alarm FROM ends"""
