"""Random forests over made-up rows: grown in branches as in one piece, down to the last difference, and saved whole."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlens.models import jobs
from motorlens.models import train as mt
from motorlens.models.forests import Forest


@pytest.fixture(scope="module")
def cars(spark):
    rnd = np.random.default_rng(7)
    rows = [(i, float(rnd.integers(0, 60)), float(rnd.integers(0, 2)), f"m{rnd.integers(0, 30):02d}") for i in range(4000)]
    rows = [(i, x, flag, model, 1000.0 * round(x * (1 + flag) + int(model[1:]) % 7)) for i, x, flag, model in rows]
    return spark.createDataFrame(rows, "listing_id long, x double, flag double, model string, price_pln double").repartition(3, "listing_id").persist()


def predicted(model, rows):
    return np.array([r[0] for r in model.transform(rows).orderBy("listing_id").select("prediction").collect()])


def test_branches_of_a_tree_are_those_of_the_whole_tree(cars, tmp_path):
    prep = mt.fit_preprocessing(cars, ["x", "flag"], ["model"])
    fit = lambda **size: mt.fit_pipeline(cars, prep, Forest("price_pln", trees=3, depth=30, min_rows=1, seed=1, **size), [])
    whole, parts = fit(), fit(branch_rows=300)
    assert np.isclose(predicted(whole, cars), predicted(parts, cars)).mean() > 0.99  # equally good splits may be told apart by rounding
    shares = [mt.estimator_stage(m).featureImportances.toArray() for m in (whole, parts)]
    assert shares[0] == pytest.approx(shares[1], abs=1e-3) and shares[0].sum() == pytest.approx(1)
    jobs.save_model(parts, str(tmp_path / "m"))
    assert (predicted(jobs.load_model(str(tmp_path / "m")), cars) == predicted(parts, cars)).all()


def test_a_tree_tells_all_its_rows_apart(cars):
    """Every row four times, so that nearly all are among a tree's draws."""
    many = cars.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(4))))
    prep = mt.fit_preprocessing(many, ["x", "flag"], ["model"])
    model = mt.fit_pipeline(many, prep, Forest("price_pln", trees=1, depth=30, min_rows=1, seed=1, branch_rows=2000), [])
    prices = np.array([r[0] for r in cars.orderBy("listing_id").select("price_pln").collect()])
    assert np.isclose(predicted(model, cars), prices).mean() > 0.97
