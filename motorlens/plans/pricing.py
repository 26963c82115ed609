"""Price analyses over the clean listings: the tables behind the exploratory charts.

Each analysis is a function of the clean DataFrame; the functions named after the published
tables take (spark, data_dir) and start from the clean listings of that folder. Medians are
exact and interpolated (see :mod:`motorlens.functions.stats`). Grouped results are small (one
row per brand, type or year), so the windows that rank them run over a handful of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.functions.columns import transmission_label
from motorlens.functions.stats import box_stats, median, rank_top
from motorlens.operators.drawing import mark_drawn
from motorlens.plans.cleaning import CLEAN_LISTINGS_SQL as _CLEAN
from motorlens.plans.cleaning import clean_listings_frame

CORRELATION_COLUMNS = (
    "price_pln", "production_year", "mileage_km", "power_hp", "displacement_cm3", "co2_emissions",
    "feature_count", "vehicle_age", "mileage_per_year",
)
SEGMENT_COLUMNS = ("condition", "fuel_type", "drive", "transmission", "vehicle_type", "colour", "origin_country", "brand")
TIER_NAMES = ("cheap", "medium", "premium")


# ---- Building blocks -------------------------------------------------------------------------


def group_medians(clean: DataFrame, key: str, value: str = "price_pln", min_rows: int = 0) -> DataFrame:
    """(key, listings, median_<value>) per group with at least ``min_rows`` rows."""
    out = clean.groupBy(key).agg(F.count(F.lit(1)).alias("listings"), median(value).alias(f"median_{value}"))
    return out.filter(F.col("listings") >= F.lit(int(min_rows))) if min_rows else out


def top_keys(clean: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` keys with most rows, ties by key ascending (a bounded top-k)."""
    counts = clean.groupBy(key).agg(F.count(F.lit(1)).alias("listings"))
    return rank_top(counts, [F.desc("listings"), F.asc(key)], n)


def depreciation_curve(clean: DataFrame, key: str, top_n: int, max_age: float = 15.0, pick_after_filter: bool = False) -> DataFrame:
    """Median price by age per group as a percentage of the group's youngest-age median."""
    in_range = clean.filter((F.col("vehicle_age") >= 0) & (F.col("vehicle_age") <= F.lit(float(max_age))))
    top = top_keys(in_range if pick_after_filter else clean, key, top_n).select(key)
    rows = in_range.join(F.broadcast(top), key, "left_semi")
    curve = rows.groupBy(key, "vehicle_age").agg(median("price_pln").alias("median_price_pln"))
    w = Window.partitionBy(key).orderBy("vehicle_age")
    curve = curve.withColumn("baseline_price", F.first("median_price_pln").over(w))
    return curve.filter(F.col("baseline_price") > 0).select(
        key, "vehicle_age", "median_price_pln", "baseline_price",
        (F.lit(100.0) * F.col("median_price_pln") / F.col("baseline_price")).alias("price_pct_of_new"),
    )


def price_index_by_month(clean: DataFrame, key: str, top_n: int, min_rows: int = 30) -> DataFrame:
    """Median price per group and offer month as a percentage of the group's first kept month.

    Only ads with a parsed offer date count: undated ads take the fallback offer year, which
    would otherwise form a month of its own. Groups are the ``top_n`` keys by clean listings;
    a month is kept when its group has at least ``min_rows`` listings in it.
    """
    top = top_keys(clean, key, top_n).select(key)
    rows = (clean.filter(F.col("offer_publication_date").isNotNull())
            .join(F.broadcast(top), key, "left_semi")
            .withColumn("offer_month_start", F.trunc("offer_publication_date", "month")))
    monthly = rows.groupBy(key, "offer_month_start").agg(
        F.count(F.lit(1)).alias("listings"), median("price_pln").alias("median_price_pln")
    ).filter(F.col("listings") >= F.lit(int(min_rows)))
    w = Window.partitionBy(key).orderBy("offer_month_start")
    monthly = monthly.withColumn("baseline_price", F.first("median_price_pln").over(w))
    return monthly.filter(F.col("baseline_price") > 0).select(
        key, "offer_month_start", F.col("listings").cast("bigint"), "median_price_pln", "baseline_price",
        (F.lit(100.0) * F.col("median_price_pln") / F.col("baseline_price")).alias("price_index"),
    )


def premium_vs_most_common(clean: DataFrame, key: str, min_rows: int = 40) -> DataFrame:
    """Median per kept group against the kept group with most rows (ties by key)."""
    groups = group_medians(clean, key, min_rows=min_rows)
    base = rank_top(groups, [F.desc("listings"), F.asc(key)], 1).select(F.col("median_price_pln").alias("_base"))
    return (
        groups.crossJoin(F.broadcast(base))
        .filter(F.col("_base") > 0)
        .select(
            key, F.col("listings").cast("bigint"), "median_price_pln",
            (F.lit(100.0) * (F.col("median_price_pln") / F.col("_base") - 1)).alias("premium_pct_vs_baseline"),
        )
    )


def brand_medians(clean: DataFrame, min_rows: int = 50) -> DataFrame:
    return group_medians(clean, "brand", min_rows=min_rows)


def quantile_tiers(medians: DataFrame, value: str = "median_price_pln") -> DataFrame:
    """Cheap/medium/premium at the tertile edges of the sorted values (right-closed).

    e1 and e2 are the sorted values at zero-based ranks floor((n-1)/3) and floor(2(n-1)/3).
    No rows when a tier would be empty. The per-brand table is small; its ranking window runs
    over one row per brand.
    """
    w = Window.orderBy(value)
    ranked = medians.withColumn("_r", F.row_number().over(w) - 1)
    n = medians.agg(F.count(F.lit(1)).alias("_n"))
    edges = ranked.crossJoin(F.broadcast(n)).agg(
        F.max(F.when(F.col("_r") == F.floor((F.col("_n") - 1) / 3), F.col(value))).alias("_e1"),
        F.max(F.when(F.col("_r") == F.floor(2 * (F.col("_n") - 1) / 3), F.col(value))).alias("_e2"),
    )
    tiered = medians.crossJoin(F.broadcast(edges)).withColumn(
        "price_cluster",
        F.when(F.col(value) <= F.col("_e1"), F.lit("cheap")).when(F.col(value) <= F.col("_e2"), F.lit("medium")).otherwise(F.lit("premium")),
    )
    tiers_present = tiered.agg(F.count_distinct("price_cluster").alias("_k"))
    return tiered.crossJoin(F.broadcast(tiers_present)).filter(F.col("_k") == 3).drop("_e1", "_e2", "_k")


# ---- Published analyses ----------------------------------------------------------------------


def depreciation_by_brand(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Top brands (picked before the age filter): median price by age as % of the youngest age."""
    return depreciation_curve(clean_listings_frame(spark, data_dir), "brand", top_n, pick_after_filter=False)


def depreciation_by_type(spark: SparkSession, data_dir: str, top_n: int = 6) -> DataFrame:
    """Top vehicle types (picked after the age filter): the same depreciation curve."""
    return depreciation_curve(clean_listings_frame(spark, data_dir), "vehicle_type", top_n, pick_after_filter=True)


def brand_price_index(spark: SparkSession, data_dir: str, top_n: int = 10, min_rows: int = 30) -> DataFrame:
    """Monthly price index of the major brands: each offer month's median against the brand's first month."""
    return price_index_by_month(clean_listings_frame(spark, data_dir), "brand", top_n, min_rows)


def first_owner_premium(spark: SparkSession, data_dir: str, year: int = 2018, min_rows: int = 30, top_n: int = 15) -> DataFrame:
    """For one production year: first-owner median against other cars' median, per brand."""
    clean = clean_listings_frame(spark, data_dir).filter(F.col("production_year") == F.lit(int(year)))
    per_brand = clean.groupBy("brand").agg(
        F.count(F.lit(1)).alias("listings"),
        median(F.when(F.col("is_first_owner") == 1, F.col("price_pln"))).alias("median_first_owner"),
        median(F.when(F.col("is_first_owner") == 0, F.col("price_pln"))).alias("median_other"),
    )
    kept = per_brand.filter(
        (F.col("listings") >= F.lit(int(min_rows))) & F.col("median_first_owner").isNotNull() & F.col("median_other").isNotNull()
    ).withColumn("premium_pct", F.lit(100.0) * (F.try_divide(F.col("median_first_owner"), F.col("median_other")) - 1))
    ranked = rank_top(kept, [F.desc("listings"), F.desc_nulls_last("premium_pct"), F.asc("brand")], top_n)
    return ranked.select(F.col("rank").cast("int"), "brand", F.col("listings").cast("bigint"), "median_first_owner", "median_other", "premium_pct")


def colour_premium(spark: SparkSession, data_dir: str, brand: str | None = None, year: int = 2020, min_rows: int = 20) -> DataFrame:
    """Within one brand (any case; by default the most listed one) and year: each colour's median against the segment median."""
    clean = clean_listings_frame(spark, data_dir)
    asked = top_keys(clean, "brand", 1).select("brand") if brand is None else spark.createDataFrame([(brand,)], "brand string")
    seg = clean.filter(F.col("production_year") == F.lit(int(year))).join(
        F.broadcast(asked.select(F.lower("brand").alias("_asked"))), F.lower("brand") == F.col("_asked"), "left_semi"
    )
    seg_median = seg.agg(median("price_pln").alias("segment_median"))
    colours = group_medians(seg, "colour", min_rows=min_rows)
    return (
        colours.crossJoin(F.broadcast(seg_median))
        .filter(F.col("segment_median") > 0)
        .select(
            "colour", F.col("listings").cast("bigint"), "median_price_pln", "segment_median",
            (F.lit(100.0) * (F.col("median_price_pln") / F.col("segment_median") - 1)).alias("premium_pct_vs_brand"),
        )
    )


def drive_premium(spark: SparkSession, data_dir: str, min_rows: int = 40) -> DataFrame:
    """Median price per drive type against the most common drive type."""
    return premium_vs_most_common(clean_listings_frame(spark, data_dir), "drive", min_rows)


def transmission_premium(spark: SparkSession, data_dir: str, min_rows: int = 40) -> DataFrame:
    """Median price per raw transmission label against the most common label."""
    return premium_vs_most_common(clean_listings_frame(spark, data_dir), "transmission", min_rows)


def mean_price_by_transmission_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price of manual against automatic cars, labelled by keyword."""
    clean = clean_listings_frame(spark, data_dir).withColumn("transmission_label", transmission_label("transmission"))
    return (
        clean.filter(F.col("transmission_label").isin("manual", "automatic"))
        .groupBy("transmission_label")
        .agg(F.count(F.lit(1)).cast("bigint").alias("listings"), F.avg("price_pln").alias("mean_price_pln"))
    )


def owner_median_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price per brand for other and first-owner cars side by side (brands with both)."""
    clean = clean_listings_frame(spark, data_dir)
    pivot = clean.groupBy("brand").pivot("is_first_owner", [0, 1]).agg(median("price_pln"))
    return pivot.select(
        "brand", F.col("0").alias("median_not_first_owner"), F.col("1").alias("median_first_owner")
    ).dropna(subset=["median_not_first_owner", "median_first_owner"])


def median_price_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median clean price per production year (the age-effect curve)."""
    clean = clean_listings_frame(spark, data_dir)
    return group_medians(clean, "production_year").select(
        "production_year", F.col("listings").cast("bigint"), "median_price_pln"
    )


def median_price_by_segment(spark: SparkSession, data_dir: str, min_rows: int = 50) -> DataFrame:
    """Median price and rows of every sizeable value of the main categoricals, in long form.

    One aggregation over (column, value) pairs instead of one per column.
    """
    clean = clean_listings_frame(spark, data_dir)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.col("price_pln").alias("p")) for c in SEGMENT_COLUMNS])
    long = clean.select(F.inline(pairs))
    return (
        long.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("listings"), median("p").alias("median_price_pln"))
        .filter(F.col("listings") >= F.lit(int(min_rows)))
    )


def price_log_histogram(spark: SparkSession, data_dir: str, bins: int = 60) -> DataFrame:
    return log_histogram(clean_listings_frame(spark, data_dir), "price_pln", bins)


def log_histogram(clean: DataFrame, value: str = "price_pln", bins: int = 60) -> DataFrame:
    """Equal-width bins of log10(value) between the smallest and largest value, empty bins as 0."""
    logs = clean.select(F.log10(F.col(value)).alias("_lx")).filter(F.col("_lx").isNotNull())
    bounds = logs.agg(F.min("_lx").alias("_lo"), F.max("_lx").alias("_hi"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    binned = logs.crossJoin(F.broadcast(bounds)).select(
        F.when(F.col("_hi") == F.col("_lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col("_lx") - F.col("_lo")) / w) + 1, F.lit(bins)))
        .cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("listings"))
    all_bins = clean.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = all_bins.crossJoin(F.broadcast(bounds)).filter(F.col("_lo").isNotNull())
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("_lo") + (F.col("bin") - 1) * w).alias("lower_log10"),
            (F.col("_lo") + F.col("bin") * w).alias("upper_log10"),
            F.coalesce(F.col("listings"), F.lit(0)).cast("bigint").alias("listings"),
        )
    )


def box_stats_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of raw clean prices per fuel type."""
    return box_stats(clean_listings_frame(spark, data_dir), "fuel_type", "price_pln")


def box_stats_top_brands(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Box-plot statistics of raw clean prices for the n most listed brands."""
    clean = clean_listings_frame(spark, data_dir)
    top = top_keys(clean, "brand", n).select("brand")
    return box_stats(clean.join(F.broadcast(top), "brand", "left_semi"), "brand", "price_pln")


def correlation_table(clean: DataFrame, columns=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r for every ordered pair of ``columns`` over pairwise-complete rows, in one pass.

    Each row becomes one (pair, x, y) row per unordered pair, and an aggregate keyed by pair
    takes the co-moments: it combines map-side to one row per pair and task, and stays small
    enough for whole-stage code generation (one wide aggregate of every pair's moments does not).
    r is NULL for a constant column or fewer than two complete rows.
    """
    cols = list(columns)
    pairs = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for i, a in enumerate(cols) for b in cols[i:]
    ]
    complete = F.col("x").isNotNull() & F.col("y").isNotNull()
    moments = clean.select(F.inline(F.array(*pairs))).groupBy("col_a", "col_b").agg(
        F.regr_count("y", "x").alias("_n"), F.regr_sxx("y", "x").alias("_sxx"),
        F.regr_syy("y", "x").alias("_syy"), F.regr_sxy("y", "x").alias("_sxy"),
        F.min(F.when(complete, F.col("x"))).alias("_x0"), F.max(F.when(complete, F.col("x"))).alias("_x1"),
        F.min(F.when(complete, F.col("y"))).alias("_y0"), F.max(F.when(complete, F.col("y"))).alias("_y1"),
    )
    # A constant side is told by its exact min = max, not by a centred sum of squares that merged
    # partial moments can leave a rounding error above zero.
    varies = (F.col("_x0") < F.col("_x1")) & (F.col("_y0") < F.col("_y1"))
    den = F.sqrt(F.col("_sxx") * F.col("_syy"))
    # The clamp stays inside the condition: greatest/least skip NULLs and would turn "no r" into -1.
    r = F.when(
        (F.col("_n") >= 2) & varies & (den > 0),
        F.least(F.greatest(F.col("_sxy") / den, F.lit(-1.0)), F.lit(1.0)),
    )
    per_pair = moments.select("col_a", "col_b", r.alias("r"))
    same = F.col("col_a") == F.col("col_b")
    both = F.when(same, F.array(F.struct("col_a", "col_b", "r"))).otherwise(
        F.array(F.struct("col_a", "col_b", "r"), F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r"))
    )
    return per_pair.select(F.inline(both))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_table(clean_listings_frame(spark, data_dir))


def approx_median_price_by_brand(spark: SparkSession, data_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Sketched median price per brand (rank error within ``relative_error``), exact counts."""
    clean = clean_listings_frame(spark, data_dir)
    accuracy = int(math.ceil(1.0 / relative_error))
    return clean.groupBy("brand").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.percentile_approx("price_pln", 0.5, accuracy).alias("approx_median_price_pln"),
    )


def top_brands(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The n brands with most clean listings, ties by brand."""
    top = top_keys(clean_listings_frame(spark, data_dir), "brand", n)
    return top.select(F.col("rank").cast("int"), "brand", F.col("listings").cast("bigint"))


def priciest_listings(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n most expensive clean listings, ties by listing_id (planned as a top-k)."""
    clean = clean_listings_frame(spark, data_dir).select("listing_id", "brand", "model", "production_year", "price_pln")
    ranked = rank_top(clean, [F.desc("price_pln"), F.asc("listing_id")], n)
    return ranked.select(F.col("rank").cast("int"), "listing_id", "brand", "model", "production_year", "price_pln")


def sample_listings(clean: DataFrame, n: int, seed: int = 42, salt: str = "sample") -> DataFrame:
    """Exactly min(n, rows) rows drawn without replacement, each equally likely; the draw does not depend on partitioning."""
    return mark_drawn(clean, F.lit(0), F.lit(int(n)), seed, salt).filter("drawn").drop("drawn")


def price_mileage_sample(spark: SparkSession, data_dir: str, n: int = 8000, seed: int = 42) -> DataFrame:
    clean = clean_listings_frame(spark, data_dir).select("listing_id", "mileage_km", "price_pln", "vehicle_type")
    return sample_listings(clean, n, seed)


def brand_tiers_quantile(spark: SparkSession, data_dir: str, min_rows: int = 50) -> DataFrame:
    """Sizeable brands cut into cheap/medium/premium at the tertiles of their median prices."""
    tiers = quantile_tiers(brand_medians(clean_listings_frame(spark, data_dir), min_rows))
    return tiers.select("brand", F.col("listings").cast("bigint"), "median_price_pln", "price_cluster")


def brand_market_summary(spark: SparkSession, data_dir: str, min_rows: int = 50) -> DataFrame:
    """One scorecard row per sizeable brand: volume, share, medians, first-owner share and tier."""
    clean = clean_listings_frame(spark, data_dir)
    total = clean.agg(F.count(F.lit(1)).alias("_total"))
    per_brand = clean.groupBy("brand").agg(
        F.count(F.lit(1)).alias("listings"),
        median("price_pln").alias("median_price_pln"),
        median("vehicle_age").alias("median_vehicle_age"),
        F.avg("is_first_owner").alias("first_owner_share"),
    ).filter(F.col("listings") >= F.lit(int(min_rows)))
    tiers = quantile_tiers(per_brand.select("brand", "listings", "median_price_pln")).select("brand", F.col("price_cluster").alias("price_tier"))
    return (
        per_brand.crossJoin(F.broadcast(total))
        .join(tiers, "brand", "left")
        .select(
            "brand", F.col("listings").cast("bigint"), (F.col("listings") / F.col("_total")).alias("share"),
            "median_price_pln", "median_vehicle_age", "first_owner_share", "price_tier",
        )
    )


def segment_listings(spark: SparkSession, data_dir: str, brand: str | None = None, model: str | None = None,
                     min_age: float | None = None, max_age: float | None = None) -> DataFrame:
    """Clean listings of one segment: brand in any case, exact capped model, inclusive age range."""
    return select_segment(clean_listings_frame(spark, data_dir), brand, model, min_age, max_age).select(
        "listing_id", "brand", "model_capped", "vehicle_age", "price_pln"
    )


def select_segment(clean: DataFrame, brand: str | None = None, model: str | None = None,
                   min_age: float | None = None, max_age: float | None = None) -> DataFrame:
    cond = F.lit(True)
    if brand is not None:
        cond = cond & (F.lower(F.col("brand")) == F.lower(F.lit(brand)))
    if model is not None:
        cond = cond & (F.col("model_capped") == F.lit(model))
    if min_age is not None:
        cond = cond & (F.col("vehicle_age") >= F.lit(float(min_age)))
    if max_age is not None:
        cond = cond & (F.col("vehicle_age") <= F.lit(float(max_age)))
    return clean.filter(cond)


# ---- Reference SQL (DuckDB) over a view named car_ads ----------------------------------------------


def _box_sql(key: str, source: str) -> str:
    return f"""
q AS (SELECT {key}, count(*) AS listings, quantile_cont(price_pln, 0.25) AS q1, quantile_cont(price_pln, 0.5) AS median,
             quantile_cont(price_pln, 0.75) AS q3 FROM {source} GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.{key}, listings, q1, median, q3,
       min(price_pln) FILTER (WHERE price_pln >= lo) AS lower_whisker,
       max(price_pln) FILTER (WHERE price_pln <= hi) AS upper_whisker,
       count(*) FILTER (WHERE price_pln < lo OR price_pln > hi) AS outliers
FROM f JOIN {source} s ON s.{key} = f.{key}
GROUP BY f.{key}, listings, q1, median, q3"""


def _depreciation_sql(key: str, n: int, after_filter: bool) -> str:
    pick_from = "ranged" if after_filter else "clean"
    return _CLEAN + f""",
ranged AS (SELECT * FROM clean WHERE vehicle_age BETWEEN 0 AND 15),
top AS (SELECT {key} FROM {pick_from} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT {n}),
curve AS (SELECT {key}, vehicle_age, median(price_pln) AS median_price_pln FROM ranged
          WHERE {key} IN (SELECT {key} FROM top) GROUP BY 1, 2),
based AS (SELECT *, first_value(median_price_pln) OVER (PARTITION BY {key} ORDER BY vehicle_age) AS baseline_price FROM curve)
SELECT {key}, vehicle_age, median_price_pln, baseline_price, 100 * median_price_pln / baseline_price AS price_pct_of_new
FROM based WHERE baseline_price > 0"""


def _premium_sql(key: str, min_rows: int) -> str:
    return _CLEAN + f""",
g AS (SELECT {key}, count(*) AS listings, median(price_pln) AS median_price_pln FROM clean GROUP BY 1
      HAVING count(*) >= {min_rows}),
base AS (SELECT median_price_pln AS b FROM g ORDER BY listings DESC, {key} LIMIT 1)
SELECT {key}, listings, median_price_pln, 100 * (median_price_pln / b - 1) AS premium_pct_vs_baseline
FROM g, base WHERE b > 0"""


MEDIAN_PRICE_BY_YEAR_SQL = _CLEAN + """
SELECT production_year, count(*) AS listings, median(price_pln) AS median_price_pln FROM clean GROUP BY 1"""

PRICE_LOG_HISTOGRAM_SQL = _CLEAN + """,
l AS (SELECT log10(price_pln) AS lx FROM clean),
b AS (SELECT min(lx) AS lo, max(lx) AS hi, (max(lx) - min(lx)) / 60 AS w FROM l),
binned AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((lx - lo) / w) + 1, 60) END::INT AS bin FROM l, b),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY 1)
SELECT r.bin::INT AS bin, lo + (r.bin - 1) * w AS lower_log10, lo + r.bin * w AS upper_log10, coalesce(n, 0) AS listings
FROM (SELECT range AS bin FROM range(1, 61)) r CROSS JOIN b LEFT JOIN counts c ON c.bin = r.bin WHERE lo IS NOT NULL"""

BOX_STATS_BY_FUEL_SQL = _CLEAN + "," + _box_sql("fuel_type", "clean")

BOX_STATS_TOP_BRANDS_SQL = _CLEAN + """,
top AS (SELECT brand FROM clean GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 15),
tb AS (SELECT * FROM clean WHERE brand IN (SELECT brand FROM top)),""" + _box_sql("brand", "tb")


def _corr_sql() -> str:
    cols = list(CORRELATION_COLUMNS)
    parts = []
    for a in cols:
        for b in cols:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 "
                f"AND regr_syy({b}, {a}) > 0 THEN greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / "
                f"sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END AS r FROM clean"
            )
    return _CLEAN + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()

DEPRECIATION_BY_BRAND_SQL = _depreciation_sql("brand", 10, False)
DEPRECIATION_BY_TYPE_SQL = _depreciation_sql("vehicle_type", 6, True)

BRAND_PRICE_INDEX_SQL = _CLEAN + """,
top AS (SELECT brand FROM clean GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10),
m AS (SELECT brand, date_trunc('month', offer_publication_date)::DATE AS offer_month_start, count(*) AS listings,
             median(price_pln) AS median_price_pln
      FROM clean WHERE offer_publication_date IS NOT NULL AND brand IN (SELECT brand FROM top)
      GROUP BY 1, 2 HAVING count(*) >= 30),
b AS (SELECT *, first_value(median_price_pln) OVER (PARTITION BY brand ORDER BY offer_month_start) AS baseline_price FROM m)
SELECT brand, offer_month_start, listings, median_price_pln, baseline_price, 100 * median_price_pln / baseline_price AS price_index
FROM b WHERE baseline_price > 0"""

FIRST_OWNER_PREMIUM_SQL = _CLEAN + """,
y AS (SELECT brand, count(*) AS listings,
             median(price_pln) FILTER (WHERE is_first_owner = 1) AS median_first_owner,
             median(price_pln) FILTER (WHERE is_first_owner = 0) AS median_other
      FROM clean WHERE production_year = 2018 GROUP BY 1),
k AS (SELECT *, 100 * (median_first_owner / median_other - 1) AS premium_pct FROM y
      WHERE listings >= 30 AND median_first_owner IS NOT NULL AND median_other IS NOT NULL)
SELECT row_number() OVER (ORDER BY listings DESC, premium_pct DESC, brand)::INT AS rank, brand, listings,
       median_first_owner, median_other, premium_pct
FROM k ORDER BY listings DESC, premium_pct DESC, brand LIMIT 15"""

def colour_premium_sql(brand: str | None, year: int, min_rows: int) -> str:
    """Reference SQL of :func:`colour_premium` for one brand (None: the most listed), year and minimum colour size."""
    asked = "(SELECT lower(brand) FROM clean GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 1)"
    if brand is not None:
        asked = "'" + brand.lower().replace("'", "''") + "'"
    return _CLEAN + f""",
seg AS (SELECT * FROM clean WHERE lower(brand) = {asked} AND production_year = {int(year)}),
sm AS (SELECT median(price_pln) AS segment_median FROM seg),
c AS (SELECT colour, count(*) AS listings, median(price_pln) AS median_price_pln FROM seg GROUP BY 1
      HAVING count(*) >= {int(min_rows)})
SELECT colour, listings, median_price_pln, segment_median, 100 * (median_price_pln / segment_median - 1) AS premium_pct_vs_brand
FROM c, sm WHERE segment_median > 0"""


COLOUR_PREMIUM_SQL = colour_premium_sql(None, 2020, 20)

DRIVE_PREMIUM_SQL = _premium_sql("drive", 40)
TRANSMISSION_PREMIUM_SQL = _premium_sql("transmission", 40)

MEAN_PRICE_BY_TRANSMISSION_LABEL_SQL = _CLEAN + r""",
lab AS (SELECT CASE WHEN contains(t, 'man') THEN 'manual' WHEN contains(t, 'auto') THEN 'automatic' ELSE 'other' END AS
               transmission_label, price_pln
        FROM (SELECT lower(regexp_replace(transmission, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS t, price_pln FROM clean))
SELECT transmission_label, count(*) AS listings, avg(price_pln) AS mean_price_pln FROM lab
WHERE transmission_label IN ('manual', 'automatic') GROUP BY 1"""

OWNER_MEDIAN_PIVOT_SQL = _CLEAN + """
SELECT brand, median(price_pln) FILTER (WHERE is_first_owner = 0) AS median_not_first_owner,
       median(price_pln) FILTER (WHERE is_first_owner = 1) AS median_first_owner
FROM clean GROUP BY 1
HAVING count(*) FILTER (WHERE is_first_owner = 0) > 0 AND count(*) FILTER (WHERE is_first_owner = 1) > 0"""

MEDIAN_PRICE_BY_SEGMENT_SQL = _CLEAN + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS listings, median(price_pln) AS median_price_pln "
    f"FROM clean GROUP BY {c} HAVING count(*) >= 50"
    for c in SEGMENT_COLUMNS
)

_TIERS_SQL = """
bm AS (SELECT brand, count(*) AS listings, median(price_pln) AS median_price_pln FROM clean GROUP BY 1 HAVING count(*) >= 50),
r AS (SELECT *, row_number() OVER (ORDER BY median_price_pln) - 1 AS rk, count(*) OVER () AS n FROM bm),
e AS (SELECT max(median_price_pln) FILTER (WHERE rk = floor((n - 1) / 3)) AS e1,
             max(median_price_pln) FILTER (WHERE rk = floor(2 * (n - 1) / 3)) AS e2 FROM r),
t AS (SELECT bm.*, CASE WHEN median_price_pln <= e1 THEN 'cheap' WHEN median_price_pln <= e2 THEN 'medium'
                        ELSE 'premium' END AS price_cluster FROM bm, e),
tiers AS (SELECT * FROM t WHERE (SELECT count(DISTINCT price_cluster) FROM t) = 3)"""

BRAND_TIERS_QUANTILE_SQL = _CLEAN + "," + _TIERS_SQL + """
SELECT brand, listings, median_price_pln, price_cluster FROM tiers"""

BRAND_MARKET_SUMMARY_SQL = _CLEAN + "," + _TIERS_SQL + """
SELECT s.brand, s.listings, s.listings / (SELECT count(*) FROM clean) AS share, s.median_price_pln,
       s.median_vehicle_age, s.first_owner_share, tiers.price_cluster AS price_tier
FROM (SELECT brand, count(*) AS listings, median(price_pln) AS median_price_pln, median(vehicle_age) AS median_vehicle_age,
             avg(is_first_owner) AS first_owner_share FROM clean GROUP BY 1 HAVING count(*) >= 50) s
LEFT JOIN tiers USING (brand)"""

SEGMENT_LISTINGS_SQL = _CLEAN + """
SELECT listing_id, brand, model_capped, vehicle_age, price_pln FROM clean"""

TOP_BRANDS_SQL = _CLEAN + """
SELECT row_number() OVER (ORDER BY count(*) DESC, brand)::INT AS rank, brand, count(*) AS listings
FROM clean GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 15"""

PRICIEST_LISTINGS_SQL = _CLEAN + """
SELECT row_number() OVER (ORDER BY price_pln DESC, listing_id)::INT AS rank, listing_id, brand, model, production_year, price_pln
FROM clean ORDER BY price_pln DESC, listing_id LIMIT 100"""
