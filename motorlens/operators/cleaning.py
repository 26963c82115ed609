"""Cleaning steps of the raw ads feed, each a DataFrame-to-DataFrame transform.

Row-level steps are single projections. Steps that need a statistic compute it as a small
aggregate and join it back: a one-row statistic as a broadcast cross join, a per-group one as
a stored table. Spark knows the size of a stored table before it plans the join, so it
broadcasts a small one and never moves the wide rows for it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.config import CATEGORICAL_COLUMNS, OTHER, UNKNOWN, CleaningParams
from motorlens.functions.columns import (
    first_owner_flag,
    null_above,
    parse_day_month_year,
    parse_tag_list,
    price_in_pln,
    vehicle_age,
)
from motorlens.functions.stats import median, quantile
from motorlens.operators.distributions import column_quantiles
from motorlens.session import scratch_path
from motorlens.sources.sinks import write_parquet


def add_price_pln(df: DataFrame, eur_to_pln: float = 4.5) -> DataFrame:
    return df.withColumn("price_pln", price_in_pln("price", "currency", eur_to_pln))


def add_date_parts(df: DataFrame, fallback_year: int = 2021, fallback_month: int = 1) -> DataFrame:
    """Parses both date texts to dates and derives offer year and month and registration year."""
    df = df.withColumns({
        "first_registration_date": parse_day_month_year("first_registration_date"),
        "offer_publication_date": parse_day_month_year("offer_publication_date"),
    })
    return df.withColumns({
        "offer_year": F.coalesce(F.year("offer_publication_date"), F.lit(int(fallback_year))),
        "offer_month": F.coalesce(F.month("offer_publication_date"), F.lit(int(fallback_month))),
        "registration_year": F.coalesce(F.year("first_registration_date"), F.col("production_year")),
    })


def fill_categorical(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS, sentinel: str = UNKNOWN) -> DataFrame:
    """NULL becomes the sentinel; every other value, blank text included, is kept exactly."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(sentinel)) for c in columns})


def add_tag_list(df: DataFrame, source: str = "features_raw") -> DataFrame:
    df = df.withColumn("features_list", parse_tag_list(source))
    return df.withColumn("feature_count", F.size("features_list").cast("int"))


def cap_categories(df: DataFrame, kept: Mapping[str, Sequence[str]], caps: Sequence[tuple[str, str, int]]) -> DataFrame:
    """Writes each capped column: the value when among the kept ones, else 'Other'."""
    return df.withColumns({
        capped: F.when(F.col(src).isin(list(kept.get(src, []))), F.col(src)).otherwise(F.lit(OTHER))
        for src, capped, _ in caps
    })


def add_tag_flags(df: DataFrame, flags: Sequence[tuple[str, str]]) -> DataFrame:
    """One 0/1 column per (tag, flag column): 1 when the tag list holds the tag exactly."""
    if not flags:
        return df
    # One expression looks up all tags: a copy of the search for each makes generated code that Java is slow to compile.
    held = F.transform(F.array(*[F.lit(tag) for tag, _ in flags]), lambda tag: F.array_contains("features_list", tag))
    looked_up = df.withColumn("_held", held)
    return looked_up.withColumns({
        name: F.coalesce(F.col("_held")[i], F.lit(False)).cast("int") for i, (_, name) in enumerate(flags)
    }).drop("_held")


def price_cap_stats(df: DataFrame, q: float = 0.995, accuracy: int | None = None) -> DataFrame:
    """One row: the q-quantile of the non-NULL prices (zero and negative ones included) and their count."""
    priced = F.count("price_pln").alias("priced_rows")
    if accuracy is not None:
        return df.agg(quantile("price_pln", q, accuracy).alias("price_cap"), priced)
    cap = column_quantiles(df, ["price_pln"], [q]).select(F.col("quantiles")[0].alias("price_cap"))
    return cap.crossJoin(F.broadcast(df.agg(priced)))


def keep_priced_under_cap(df: DataFrame, cap: DataFrame) -> DataFrame:
    """Keeps rows with 0 < price_pln <= price_cap; NULL prices never pass."""
    return (
        df.crossJoin(F.broadcast(cap.select("price_cap")))
        .filter((F.col("price_pln") > 0) & (F.col("price_pln") <= F.col("price_cap")))
        .drop("price_cap")
    )


def null_above_ceilings(df: DataFrame, ceilings: Mapping[str, float]) -> DataFrame:
    return df.withColumns({c: null_above(c, v) for c, v in ceilings.items()})


def keep_within_ceilings(df: DataFrame, ceilings: Mapping[str, float]) -> DataFrame:
    """Keeps rows whose columns are all non-NULL and at most their ceilings."""
    cond = F.lit(True)
    for c, v in ceilings.items():
        cond = cond & F.col(c).isNotNull() & (F.col(c) <= F.lit(float(v)))
    return df.filter(cond)


def impute_numeric(df: DataFrame, accuracy: int | None = None,
                   by_group: Sequence[tuple[str, Sequence[str]]] = (("brand", ("mileage_km", "power_hp")),
                                                                       ("fuel_type", ("displacement_cm3", "co2_emissions"))),
                   mode_column: str = "doors_number") -> DataFrame:
    """Group-median fill, then the global median of the group-filled column, then the mode of doors.

    Group statistics are stored per-group rows joined back; global ones are one row cross-joined.
    """
    out = df
    for key, cols in by_group:
        stats = df.groupBy(key).agg(*[median(c, accuracy).alias(f"_gm_{c}") for c in cols])
        out = out.join(write_parquet(stats, scratch_path(df.sparkSession, "group-medians")), key, "left").withColumns({c: F.coalesce(F.col(c), F.col(f"_gm_{c}")) for c in cols})
        out = out.drop(*[f"_gm_{c}" for c in cols])
    filled = [c for _, cols in by_group for c in cols]
    mode = F.mode(F.col(mode_column), True).alias("_g_mode")
    if accuracy is not None:
        glob = out.agg(*[median(c, accuracy).alias(f"_g_{c}") for c in filled], mode)
    else:
        of = lambda c: F.max(F.when(F.col("column_name") == c, F.col("quantiles")[0]))
        glob = column_quantiles(out, filled, [0.5]).agg(*[of(c).alias(f"_g_{c}") for c in filled]).crossJoin(F.broadcast(out.agg(mode)))
    glob = write_parquet(glob, scratch_path(df.sparkSession, "global-medians"))
    out = out.crossJoin(F.broadcast(glob))
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_g_{c}")) for c in filled})
    out = out.withColumn(mode_column, F.coalesce(F.col(mode_column), F.col("_g_mode")).cast("int"))
    return out.drop(*[f"_g_{c}" for c in filled], "_g_mode")


def add_owner_and_age(df: DataFrame, min_age: float = 0.5) -> DataFrame:
    df = df.withColumns({
        "is_first_owner": first_owner_flag("first_owner"),
        "vehicle_age": vehicle_age("offer_year", "production_year", min_age),
    })
    return df.withColumn("mileage_per_year", F.col("mileage_km") / F.col("vehicle_age"))


def share_table(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column`` and their share of all rows."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("listings"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        column, "listings", (F.col("listings") / F.col("_total")).alias("share")
    )


def add_popularity(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """For each (column, output name), the row's share of rows with the same value."""
    out = df
    for column, name in columns.items():
        shares = share_table(df, column).select(column, F.col("share").alias(name))
        out = out.join(write_parquet(shares, scratch_path(df.sparkSession, "shares")), column, "left")
    return out
