"""Boosted trees against MLlib's on made-up rows, and what they keep of each row."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from motorlens.models import boosting, jobs
from motorlens.models import train as mt


@pytest.fixture(scope="module")
def cars(spark):
    rnd = np.random.default_rng(5)
    rows = [(i, float(rnd.normal()), float(rnd.integers(0, 2)), f"m{rnd.integers(0, 40):02d}") for i in range(3000)]
    rows = [(i, None if i % 50 == 0 else x, flag, None if i % 70 == 0 else model, x * 2 + flag + (int(model[1:]) % 7) / 3 + float(rnd.normal()) / 5) for i, x, flag, model in rows]
    return spark.createDataFrame(rows, "listing_id long, x double, flag double, model string, log_price double").repartition(3).persist()


def test_trees_are_those_of_mllib(spark, cars, tmp_path):
    prep = mt.fit_preprocessing(cars, ["x", "flag"], ["model"])
    model = mt.fit_pipeline(cars, prep, mt.log_gbt(prep, max_iter=6), [mt.inverse_log_stage()])
    theirs = GBTRegressor(labelCol="log_price", featuresCol="features", maxIter=6, stepSize=0.1, maxDepth=5, minInstancesPerNode=20, maxBins=255, seed=42)
    unseen = cars.withColumn("model", F.when(F.col("listing_id") % 9 == 0, "new").otherwise(F.col("model")))
    predicted = lambda m: np.array([r[0] for r in m.transform(unseen).orderBy("listing_id").select("prediction").collect()])
    other = mt.fit_pipeline(cars, prep, theirs, [])
    assert np.isclose(predicted(model), predicted(other)).mean() > 0.99  # equally good splits may be told apart by rounding
    assert mt.estimator_stage(model).featureImportances.toArray() == pytest.approx(mt.estimator_stage(other).featureImportances.toArray(), abs=0.01)
    jobs.save_model(model, str(tmp_path / "m"))
    assert (predicted(jobs.load_model(str(tmp_path / "m"))) == predicted(model)).all()


def test_a_category_takes_one_code_whatever_its_slots(spark, cars):
    prep = mt.fit_preprocessing(cars, ["x", "flag"], ["model"])
    ready = mt.Pipeline(stages=prep.stages()).fit(cars).transform(cars)
    coding, blocks = mt.log_gbt(prep).blocks(ready, F.col("listing_id") < 0)
    assert coding.slots == 42 and sum(len(r["codes"]) for r in blocks.collect()) == 3 * 3000


def test_few_rows_take_few_jobs_and_give_the_same_trees(spark, cars, monkeypatch):
    prep = mt.fit_preprocessing(cars, ["x", "flag"], ["model"])

    def fitted(group):
        spark.sparkContext.setJobGroup(group, "a fit")
        try:
            model = mt.fit_pipeline(cars, prep, mt.log_gbt(prep, max_iter=10), [])
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        predictions = [r[0] for r in model.transform(cars).orderBy("listing_id").select("prediction").collect()]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)), predictions

    jobs_alone, alone = fitted("alone")
    monkeypatch.setattr(boosting, "ALONE_ROWS", 0)
    jobs_spread, spread = fitted("spread")
    assert jobs_alone < 20 < 10 * 5 <= jobs_spread
    assert alone == pytest.approx(spread)
