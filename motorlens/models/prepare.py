"""Model inputs: labels, reproducible splits, feature tables and the statistics fitted on training rows.

Splits and samples use a seeded hash of ``listing_id`` salted per purpose, so they do not depend
on partitioning. The stratified split draws an exact count from each stratum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.config import (
    COMPACT_CATEGORICAL_COLUMNS,
    COMPACT_NUMERIC_COLUMNS,
    MODEL_CATEGORICAL_COLUMNS,
    MODEL_NUMERIC_COLUMNS,
    SEED,
    TEST_SHARE,
)
from motorlens.functions.columns import seeded_unit
from motorlens.operators.distributions import column_quantiles
from motorlens.operators.drawing import BUCKETS, mark_drawn
from motorlens.operators.vocabulary import top_values, value_counts_long


def flag_columns(clean: DataFrame) -> list[str]:
    """The equipment flag columns of a clean table, in tag rank order (their column order)."""
    return [c for c in clean.columns if c.startswith("feat_")]


def above_median_label(clean: DataFrame, value: str = "price_pln") -> DataFrame:
    """1 when the value is strictly above the median of all rows, else 0."""
    med = column_quantiles(clean, [value], [0.5]).select(F.col("quantiles")[0].alias("_med"))
    return clean.crossJoin(F.broadcast(med)).withColumn(
        "above_median", F.when(F.col(value) > F.col("_med"), F.lit(1)).otherwise(F.lit(0))
    ).drop("_med")


def split_random(df: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Adds ``split``: 'test' when the row's seeded hash falls below the test share."""
    u = seeded_unit(seed, "split_random", "listing_id")
    return df.withColumn("split", F.when(u < F.lit(float(test_share)), F.lit("test")).otherwise(F.lit("train")))


def split_stratified(df: DataFrame, stratum: str = "fuel_type", test_share: float = TEST_SHARE, seed: int = SEED,
                     buckets: int = BUCKETS) -> DataFrame:
    """Adds ``stratum`` and ``split``: in a stratum of m rows exactly floor(share·m + 0.5) are test.

    The test rows of a stratum are those with the smallest seeded hashes.
    """
    n_test = F.floor(F.lit(float(test_share)) * F.col("_rows") + F.lit(0.5))
    marked = mark_drawn(df.withColumn("stratum", F.col(stratum).cast("string")), F.col("stratum"), n_test, seed, "split_stratified", buckets=buckets)
    return marked.withColumn("split", F.when(F.col("drawn"), F.lit("test")).otherwise(F.lit("train"))).drop("drawn")


def model_feature_table(clean: DataFrame, *others: str | Column) -> DataFrame:
    """Log-price target, numeric inputs as double, flag columns, the categorical inputs, then ``others``."""
    return clean.select(
        "listing_id",
        F.log1p("price_pln").alias("log_price"),
        *[F.col(c).cast("double").alias(c) for c in MODEL_NUMERIC_COLUMNS],
        *flag_columns(clean),
        *MODEL_CATEGORICAL_COLUMNS,
        *others,
    )


def model_numeric_inputs(features: DataFrame) -> list[str]:
    return [*MODEL_NUMERIC_COLUMNS, *[c for c in features.columns if c.startswith("feat_")]]


def compact_feature_table(clean: DataFrame) -> DataFrame:
    return clean.select("listing_id", "price_pln", *COMPACT_NUMERIC_COLUMNS, *COMPACT_CATEGORICAL_COLUMNS)


def fit_medians(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, median) of the non-NULL training values, one aggregation for all columns."""
    return column_quantiles(train, columns, [0.5]).select("column_name", F.col("quantiles")[0].alias("median"))


def fit_modes(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, mode, mode_rows): most frequent non-NULL value, ties by smallest value."""
    counts = value_counts_long(train, list(columns))
    top = top_values(counts, {c: 1 for c in columns})
    return top.select("column_name", F.col("value").alias("mode"), F.col("rows").cast("bigint").alias("mode_rows"))


def fill_with(df: DataFrame, medians: dict[str, float | None], modes: dict[str, str | None]) -> DataFrame:
    """NULLs replaced by fitted medians (numerics) and modes (categoricals)."""
    fills = {c: F.coalesce(F.col(c).cast("double"), F.lit(v).cast("double")) for c, v in medians.items() if v is not None}
    fills.update({c: F.coalesce(F.col(c), F.lit(v)) for c, v in modes.items() if v is not None})
    return df.withColumns(fills) if fills else df


def scale_stats(train_filled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, mean, std_pop, scale): scale is std_pop, or 1 when std_pop is 0."""
    wide = train_filled.agg(
        *[F.avg(c).alias(f"m|{c}") for c in columns], *[F.stddev_pop(c).alias(f"s|{c}") for c in columns]
    )
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`m|{c}`").alias("mean"), F.col(f"`s|{c}`").alias("std_pop"))
        for c in columns
    ])
    return wide.select(F.inline(pairs)).withColumn(
        "scale", F.when(F.col("std_pop") == 0, F.lit(1.0)).otherwise(F.col("std_pop"))
    )


def one_hot_vocabulary(train_filled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, category, slot): distinct training values per column in code-point order."""
    counts = value_counts_long(train_filled, list(columns))
    w = Window.partitionBy("column_name").orderBy("value")
    return counts.select(
        "column_name", F.col("value").alias("category"), (F.row_number().over(w) - 1).cast("int").alias("slot")
    )


def slot_names(numeric: Sequence[str], vocabulary: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Names of every slot of the assembled vector: numerics first, then one-hot blocks in input order."""
    spark = vocabulary.sparkSession
    order = F.create_map(*[x for i, c in enumerate(categorical) for x in (F.lit(c), F.lit(i))])
    sized = vocabulary.groupBy("column_name").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_pos", F.element_at(order, F.col("column_name"))
    )
    w = Window.orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    starts = sized.select("column_name", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    cat_slots = vocabulary.join(F.broadcast(starts), "column_name", "inner").select(
        (F.lit(len(numeric)) + F.col("_start") + F.col("slot")).cast("int").alias("slot"),
        F.concat(F.lit("cat__"), F.col("column_name"), F.lit("_"), F.col("category")).alias("feature_name"),
    )
    num_slots = spark.createDataFrame([(i, f"num__{c}") for i, c in enumerate(numeric)], "slot int, feature_name string")
    return num_slots.unionByName(cat_slots)


def full_model_inputs(features: DataFrame) -> tuple[list[str], list[str]]:
    return model_numeric_inputs(features), list(MODEL_CATEGORICAL_COLUMNS)


def compact_model_inputs() -> tuple[list[str], list[str]]:
    return list(COMPACT_NUMERIC_COLUMNS), list(COMPACT_CATEGORICAL_COLUMNS)
