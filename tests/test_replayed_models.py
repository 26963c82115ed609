"""Scoring of newly arrived ads and the monthly replay, by their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from motorlens.models import new_ads
from motorlens.session import scratch_path
from motorlens.sources.tables import read_car_ads
from tests.compare import data_dir

SMALL = {"num_trees": 5, "max_depth": 8}


def test_new_ads_are_scored_once_each(spark):
    out = scratch_path(spark, "new-ads")
    got = new_ads.run_score_new_ads(spark, data_dir("sf0.01"), out, **SMALL).toPandas().set_index("listing_id").sort_index()
    ads, end = read_car_ads(spark, data_dir("sf0.01")), F.lit(new_ads.HISTORY_END).cast("timestamp")
    new = ads.filter(F.col("ingested_at") >= end)
    assert got.index.is_unique and set(got.index) == {r[0] for r in new.select("listing_id").distinct().collect()}
    newest = new.groupBy("listing_id").agg(F.max("ingested_at").alias("t")).toPandas().set_index("listing_id").t.sort_index()
    assert (got.ingested_at == newest).all() and (got.predicted_pln >= 0).all()

    clean = spark.read.parquet(f"{out}/history/clean_listings").select("price_pln").toPandas().price_pln
    fair = got[(got.price_pln > 0) & (got.price_pln <= clean.max())]
    assert (fair.predicted_pln - fair.price_pln).abs().mean() < 0.7 * (clean.median() - fair.price_pln).abs().mean()

    # Date by date, with one date sent twice and other prices, the estimates are the same.
    days, parts = scratch_path(spark, "by-day"), [new.filter(F.col("ingested_at") < "2024-12-01"), new]
    for part in (*parts, parts[0]):
        again = new_ads.score_new_dates(part.withColumn("price", F.lit(1.0)), f"{out}/model", days)
    again = again.toPandas().set_index("listing_id").sort_index()
    assert again.offer_year.equals(got.offer_year) and again.predicted_pln.to_numpy() == pytest.approx(got.predicted_pln.to_numpy())


def test_odd_ads_get_a_price_and_a_missing_model_is_an_error(spark):
    ads = read_car_ads(spark, data_dir("sf0.001"))
    clean = new_ads.run_clean_listings(spark, ads, scratch_path(spark, "history"))[0]
    path = scratch_path(spark, "pricer")
    new_ads.save_model(new_ads.fit_ad_pricer(clean, **SMALL), path)
    keep = ("listing_id", "ingested_at", "production_year")
    bare = ads.limit(3).select(*[F.col(c) if c in keep else F.lit(None).cast(t).alias(c) for c, t in ads.dtypes])
    odd = bare.unionByName(bare.withColumns({"listing_id": F.col("listing_id") + 10**9, "brand": F.lit("it's new"), "mileage_km": F.lit(1e12)}))
    rows = new_ads.score_new_dates(odd, path, scratch_path(spark, "odd")).toPandas()
    assert len(rows) == odd.select("listing_id").distinct().count() and (rows.predicted_pln > 0).all() and rows.price_pln.isna().all()
    assert new_ads.score_new_dates(ads.limit(0), path, scratch_path(spark, "none")).count() == 0
    with pytest.raises(Exception, match="(?i)not exist"):
        new_ads.score_new_dates(ads, scratch_path(spark, "absent"), scratch_path(spark, "unused"))
