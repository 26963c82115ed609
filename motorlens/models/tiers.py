"""Brand price tiers by one-dimensional k-means on the brands' median prices."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.functions.stats import median
from motorlens.plans.cleaning import clean_listings_frame
from motorlens.plans.pricing import TIER_NAMES, brand_medians

TIERS_SCHEMA = "brand string, listings bigint, median_price_pln double, cluster_tier string"


def kmeans_tiers(medians: DataFrame, value: str = "median_price_pln", k: int = 3, restarts: int = 10,
                 seed: int = 42) -> DataFrame:
    """Unweighted k-means on ``value`` with ``restarts`` seeded runs; the lowest within-cluster
    sum of squares wins. Clusters are named in ascending order of their members' median value.

    The input has one row per brand, so the fits are small; no rows when fewer than ``k``
    distinct values exist.
    """
    spark = medians.sparkSession
    distinct = medians.agg(F.count_distinct(value)).first()[0]
    if distinct < k:
        return spark.createDataFrame([], TIERS_SCHEMA)
    feats = VectorAssembler(inputCols=[value], outputCol="features").transform(medians).cache()
    feats.count()  # fill the cache once, before the concurrent fits read it

    def fit(i: int):
        model = KMeans(k=k, seed=seed + i, maxIter=100, tol=0.0, featuresCol="features").fit(feats)
        return model.summary.trainingCost, i, model

    # The restarts are independent small fits; they run as concurrent Spark jobs. The lowest
    # cost wins, ties to the earliest restart, so the choice does not depend on finishing order.
    with ThreadPoolExecutor(max_workers=max(1, min(restarts, 8))) as pool:
        fits = list(pool.map(fit, range(restarts)))
    best = min(fits, key=lambda f: (f[0], f[1]))[2]
    assigned = best.transform(feats).select("brand", "listings", value, F.col("prediction").alias("_cluster"))
    feats.unpersist()
    order = assigned.groupBy("_cluster").agg(median(value).alias("_m"))
    names = F.array(*[F.lit(n) for n in TIER_NAMES])
    # One row per cluster: numbering k rows in a single window is cheap.
    ranked = order.withColumn("_tier", F.element_at(names, F.row_number().over(Window.orderBy("_m", "_cluster")).cast("int")))
    return assigned.join(F.broadcast(ranked.select("_cluster", "_tier")), "_cluster").select(
        "brand", F.col("listings").cast("bigint"), value, F.col("_tier").alias("cluster_tier")
    )


def brand_tiers_kmeans(spark: SparkSession, data_dir: str, min_rows: int = 50) -> DataFrame:
    """Sizeable brands grouped into cheap, medium and premium by k-means on their median prices."""
    return kmeans_tiers(brand_medians(clean_listings_frame(spark, data_dir), min_rows))
