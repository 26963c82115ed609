"""Scheduled scoring: a fair price for each newly arrived ad, from a saved model, for dashboards.

The output folder holds two tables. ``by_date`` has the predictions of every scored date and thereby tells which dates are
done; ``current`` has one row per ad, partitioned by offer year. A stopped run leaves whole dates, and the next one goes on from there.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.config import DEFAULT_CLEANING, RAW_COLUMNS, CleaningParams
from motorlens.models import train as mt
from motorlens.models.jobs import load_model, save_model
from motorlens.operators import cleaning as ops
from motorlens.operators.dedup import latest_copies
from motorlens.plans.cleaning import prepare_rows, run_clean_listings
from motorlens.session import scratch_path
from motorlens.sources.sinks import path_exists
from motorlens.sources.snapshots import utc_date
from motorlens.sources.tables import read_car_ads

HISTORY_END = "2024-10-01T00:00:00Z"
NUMERIC = ("production_year", "mileage_km", "power_hp", "displacement_cm3", "vehicle_age", "feature_count", "is_first_owner")
CATEGORICAL = ("brand", "model_capped", "fuel_type", "drive", "transmission", "vehicle_type")
ESTIMATES = "listing_id bigint, ingested_at timestamp, offer_year int, price_pln double, predicted_pln double"
COLUMNS = [column.split()[0] for column in ESTIMATES.split(", ")]


def fit_ad_pricer(clean: DataFrame, **settings) -> PipelineModel:
    """A price model for single ads. What its inputs need, such as medians and the kept car models, is part of it."""
    train = clean.withColumn("log_price", F.log1p("price_pln"))
    fitted = mt.fit_pipeline(train, mt.fit_preprocessing(train, NUMERIC, CATEGORICAL), mt.log_forest(**settings), [mt.inverse_log_stage()])
    kept = [r["model_capped"] for r in clean.select("model_capped").distinct().collect()]  # bounded by the cap
    return PipelineModel(stages=[mt.cap_stage("model", "model_capped", kept), *fitted.stages])


def price_ads(ads: DataFrame, model: PipelineModel, params: CleaningParams = DEFAULT_CLEANING) -> DataFrame:
    """Adds ``offer_year``, ``price_pln`` and ``predicted_pln`` to raw ads. An estimate rests on the ad's own row, without its price."""
    rows = ops.null_above_ceilings(prepare_rows(ads, params), params.ceilings)
    return model.transform(ops.add_owner_and_age(rows, params.min_vehicle_age))


def score_new_dates(ads: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Scores the UTC dates of ``ingested_at`` that ``output_path`` does not hold yet, and returns the latest estimate of each ad.

    A date counts as done once it is stored, so run this after its last ad has arrived. An absent model is an error.
    """
    spark, by_date, current = ads.sparkSession, f"{output_path}/by_date", f"{output_path}/current"
    model = load_model(model_path)
    stored = lambda: spark.read.schema(f"{ESTIMATES}, scored_date date").parquet(by_date)  # may be without rows
    new = ads.select(utc_date("ingested_at").alias("scored_date"), *RAW_COLUMNS)
    if path_exists(spark, by_date):
        new = new.join(F.broadcast(stored().select("scored_date").distinct()), "scored_date", "left_anti")
    of_a_day = latest_copies(new.select(F.struct("scored_date", "listing_id").alias("ad"), *RAW_COLUMNS), key="ad")
    scored = price_ads(of_a_day.withColumn("scored_date", F.col("ad.scored_date")), model).select(*COLUMNS, "scored_date")
    scored.hint("rebalance", "scored_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("scored_date").parquet(by_date)
    latest = latest_copies(stored().drop("scored_date")).hint("rebalance", "offer_year")
    latest.write.mode("overwrite").partitionBy("offer_year").parquet(current)
    return spark.read.schema(ESTIMATES).parquet(current).select(*COLUMNS)


def run_score_new_ads(spark: SparkSession, data_dir: str, output_path: str, history_end: str = HISTORY_END, **settings) -> DataFrame:
    """Learns from the ads that arrived before ``history_end``, saves the model, and scores all later ones with it."""
    ads, end = read_car_ads(spark, data_dir), F.lit(history_end).cast("timestamp")
    clean, _ = run_clean_listings(spark, ads.filter(F.col("ingested_at") < end), f"{output_path}/history")
    save_model(fit_ad_pricer(clean, **settings), f"{output_path}/model")
    return score_new_dates(ads.filter(F.col("ingested_at") >= end), f"{output_path}/model", f"{output_path}/scores")


def score_new_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fair price for every ad that arrived since October 2024, from a model of the ads before."""
    return run_score_new_ads(spark, data_dir, scratch_path(spark, "new-ads"))
