"""What each piece of equipment adds to the asking price of otherwise like cars, by least squares.

Prices are explained by the equipment, mileage and power, with a level of its own for every brand and year. The levels
are not solved for: taking each group's means out of the sums of products has the same effect. So tasks only add up one
small matrix, whose size depends on the number of items, and the driver solves it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.plans.cleaning import clean_listings_frame
from motorlens.session import scratch_path
from motorlens.sources.sinks import write_parquet

#: Shares of a column's variation below this are rounding errors.
ROUNDING = 1e-9


def frequent_items(clean: DataFrame, share: float = 0.01) -> list[str]:
    """The distinct tags that at least ``share`` of all rows hold; their number is at most that of a row's tags by ``share``."""
    held = clean.select(F.explode(F.array_distinct("features_list")).alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    return sorted(r["item"] for r in held.filter(F.col("n") >= F.lit(share) * clean.count()).select("item").collect())


def sum_products(rows: DataFrame, width: int) -> np.ndarray:
    """The sums over all rows of the products of any two columns; a row lists its columns that are not 0 and their values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                columns, values = (batch.column(name).slice(at, 10_000) for name in ("columns", "values"))
                dense = np.zeros((len(columns), width))
                dense[np.repeat(np.arange(len(columns)), columns.value_lengths()), columns.flatten()] = values.flatten()
                total += dense.T @ dense
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "value"])

    out = np.zeros(width * width)
    for cell, value in rows.select("columns", "values").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        out[cell] = value
    return out.reshape(width, width)


def _solve(within: np.ndarray, total: np.ndarray, free: int) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and standard errors, NaN where they are not unique or not known; the last column is explained by the others.

    ``free`` is the number of rows less that of the groups.
    """
    count, scale = len(within) - 1, np.sqrt(np.maximum(np.diag(within)[:-1], 0))
    varies = np.flatnonzero(scale**2 > ROUNDING * np.diag(total)[:-1])
    scale, coefficients, errors = scale[varies], np.full(count, np.nan), np.full(count, np.nan)
    size, directions = np.linalg.eigh(within[np.ix_(varies, varies)] / np.outer(scale, scale))
    clear = size > ROUNDING * max(1, len(varies))
    inverse = (directions[:, clear] / size[clear]) @ directions[:, clear].T
    unique = np.abs(directions[:, ~clear]).max(axis=1, initial=0) < 1e-5
    solution = inverse @ (within[varies, -1] / scale)
    coefficients[varies[unique]] = (solution / scale)[unique]
    left, free = max(0.0, within[-1, -1] - solution @ (within[varies, -1] / scale)), free - clear.sum()
    if free > 0:
        errors[varies[unique]] = (np.sqrt(left / free * np.diag(inverse)) / scale)[unique]
    return coefficients, errors


def value_items(clean: DataFrame, items: Sequence[str]) -> DataFrame:
    """(item, listings, value_pct, low_pct, high_pct): by how many percent a car with the item is dearer, with its 95% range.

    The values are NULL for an item whose effect cannot be told apart, such as one that comes only together with another.
    """
    spark, k = clean.sparkSession, len(items)
    numbers = {"mileage_km": F.col("mileage_km"), "power_hp": F.col("power_hp"), "log_price": F.log("price_pln")}
    means = clean.agg(*[F.avg(x).alias(name) for name, x in numbers.items()], *[F.stddev_pop(x).alias(f"{name}_spread") for name, x in numbers.items()]).first()
    scaled = [F.coalesce((x - F.lit(means[name])) / F.lit(means[f"{name}_spread"] or 1.0), F.lit(0.0)) for name, x in numbers.items()]
    places = F.create_map(*[x for i, item in enumerate(items) for x in (F.lit(item), F.lit(i))]) if k else F.create_map().cast("map<string,int>")
    held = F.array_compact(F.transform(F.array_distinct("features_list"), lambda item: F.try_element_at(places, item)))
    rows = clean.select("brand", "production_year", held.alias("held"), F.array(F.lit(1.0), *scaled).alias("own"))
    rows = rows.select("brand", "production_year", F.concat("held", F.array(*[F.lit(k + i) for i in range(4)])).alias("columns"),
                       F.concat(F.array_repeat(F.lit(1.0), F.size("held")), "own").alias("values"))
    sums = rows.select("brand", "production_year", F.explode(F.arrays_zip("columns", "values")).alias("x"))
    sums = sums.groupBy("brand", "production_year", F.col("x.columns").alias("column")).agg(F.sum("x.values").alias("value"))
    groups = sums.groupBy("brand", "production_year").agg(F.collect_list("column").alias("columns"), F.collect_list("value").alias("values"), F.max(F.when(F.col("column") == k, F.col("value"))).alias("rows"))
    groups = groups.select("columns", F.transform("values", lambda v: v / F.sqrt("rows")).alias("values"))
    groups = write_parquet(groups, scratch_path(spark, "group-sums"))

    total = sum_products(rows, k + 4)
    use = [*range(k), k + 1, k + 2, k + 3]
    within = (total - sum_products(groups, k + 4))[np.ix_(use, use)]
    b, s = _solve(within, total[np.ix_(use, use)], int(round(total[k, k])) - groups.count())
    b, s = b * (means["log_price_spread"] or 1.0), s * (means["log_price_spread"] or 1.0)
    percent = lambda x: None if np.isnan(x) else float(100 * np.expm1(x))
    found = [(item, int(round(total[i, k])), percent(b[i]), percent(b[i] - 1.96 * s[i]), percent(b[i] + 1.96 * s[i])) for i, item in enumerate(items)]
    return spark.createDataFrame(found, "item string, listings long, value_pct double, low_pct double, high_pct double")


def equipment_value(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """What every common piece of equipment adds to the price, and how sure that is."""
    clean = clean_listings_frame(spark, data_dir)
    return value_items(clean, frequent_items(clean, share))
