"""Queries without reference SQL, checked by their laws on the given tables."""

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from motorlens.models import jobs as models
from motorlens.models import tiers
from motorlens.plans import cleaning, pricing, profiling, reports
from motorlens.sources.sinks import read_json_report
from motorlens.sources.tables import read_car_ads
from tests.compare import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_approx_median_by_brand_within_rank_error(spark, folder):
    clean = cleaning.clean_listings_frame(spark, folder)
    by_brand = {}
    for b, p in clean.select("brand", "price_pln").collect():
        by_brand.setdefault(b, []).append(p)
    for r in pricing.approx_median_price_by_brand(spark, folder).collect():
        xs, v = by_brand[r["brand"]], r["approx_median_price_pln"]
        m = len(xs)
        assert r["listings"] == m and v in xs
        assert sum(x < v for x in xs) <= 0.51 * m and sum(x <= v for x in xs) >= 0.49 * m


def test_approx_distinct_within_ten_percent(spark, folder):
    raw = read_car_ads(spark, folder)
    exact = {r[0]: (r[1], r[2]) for r in raw.groupBy("brand").agg(F.count(F.lit(1)), F.count_distinct("listing_id")).collect()}
    for r in profiling.approx_distinct_listings_by_brand(spark, folder).collect():
        rows, distinct = exact[r["brand"]]
        assert r["feed_rows"] == rows and distinct <= rows
        assert abs(r["approx_listings"] - distinct) <= 0.1 * distinct


def test_processing_summary_and_written_tables(spark, folder):
    out = tempfile.mkdtemp(prefix="motorlens-test-clean-")
    clean, summary = cleaning.run_clean_listings(spark, read_car_ads(spark, folder), out)
    row = read_json_report(f"{out}/processing_summary")[0]
    assert row["input_rows"] == read_car_ads(spark, folder).count()
    assert row["deduplicated_rows"] == read_car_ads(spark, folder).select("listing_id").distinct().count()
    assert row["output_rows"] == clean.count()
    assert row["currency_rate_eur_to_pln"] == 4.5 and len(row["top_features"]) == 20
    assert set(row["missing_after_processing"]) == set(clean.columns)
    assert row["missing_after_processing"]["price_pln"] == 0
    first = sorted(map(tuple, clean.select("listing_id", "price_pln").collect()))
    again, _ = cleaning.run_clean_listings(spark, read_car_ads(spark, folder), out)
    assert sorted(map(tuple, again.select("listing_id", "price_pln").collect())) == first


def test_strict_clean_drops_instead_of_imputing(spark, folder):
    strict = cleaning.clean_listings_strict_job(spark, folder)
    assert strict.filter(F.col("mileage_km").isNull() | F.col("power_hp").isNull() | F.col("displacement_cm3").isNull()).count() == 0
    assert "features_raw" in strict.columns and "model_popularity" not in strict.columns
    shares = strict.groupBy("brand").agg(F.first("brand_popularity").alias("s")).agg(F.sum("s")).first()[0]
    assert math.isclose(shares, 1.0, rel_tol=1e-9)


def test_eda_report_tables(spark, folder):
    counts = {r["table_name"]: r["row_count"] for r in reports.eda_report(spark, folder).collect()}
    assert counts["price_log_histogram"] == 60 and counts["correlation_matrix"] == 81
    assert counts["top_brands"] == 15 and counts["price_mileage_sample"] == 8000 and len(counts) == 6


def test_kmeans_tiers_laws(spark, folder):
    rows = tiers.brand_tiers_kmeans(spark, folder).collect()
    assert {r["cluster_tier"] for r in rows} == {"cheap", "medium", "premium"}
    by_tier = {}
    for r in rows:
        by_tier.setdefault(r["cluster_tier"], []).append(r["median_price_pln"])
    assert max(by_tier["cheap"]) < min(by_tier["medium"]) and max(by_tier["medium"]) < min(by_tier["premium"])
    means = {t: sum(v) / len(v) for t, v in by_tier.items()}
    for t, vals in by_tier.items():
        for v in vals:
            assert all(abs(v - means[t]) <= abs(v - means[o]) + 1e-9 for o in means)


def test_splits_are_complete_and_reproducible(spark, folder):
    a = models.split_random(spark, folder)
    n = a.count()
    test_share = a.filter("split = 'test'").count() / n
    assert abs(test_share - 0.2) < 0.03
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, models.split_random(spark, folder).collect()))


def test_saved_artifact_predicts_the_same(spark):
    from motorlens.models import train as mt

    df = spark.createDataFrame([(i, float(i % 7) * 1000 + 500, float(i), "a" if i % 2 else "b") for i in range(200)],
                               "listing_id bigint, price_pln double, x double, brand string")
    prep = mt.fit_preprocessing(df, ["x"], ["brand"])
    model = mt.fit_pipeline(df, prep, mt.forest_regressor(num_trees=3), [mt.identity_price_stage()])
    path = tempfile.mkdtemp(prefix="motorlens-test-model-") + "/m"
    models.save_model(model, path)
    models.save_model(model, path)
    again = models.load_model(path)
    a = [r[0] for r in model.transform(df).orderBy("listing_id").select("predicted_pln").collect()]
    b = [r[0] for r in again.transform(df).orderBy("listing_id").select("predicted_pln").collect()]
    assert a == b
    with pytest.raises(Exception):
        models.load_model(path + "-absent")
