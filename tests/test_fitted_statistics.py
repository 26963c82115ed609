"""Fitted modes, scaling and vocabularies by brute force, and the compact models against plain guesses."""

import numpy as np
import pytest

from motorlens.config import COMPACT_NUMERIC_COLUMNS, MODEL_CATEGORICAL_COLUMNS
from motorlens.models import jobs
from tests.compare import data_dir


@pytest.fixture(scope="module")
def inputs(spark):
    return jobs.model_inputs(spark, data_dir("sf0.001")).toPandas()


def test_modes_scales_and_slots(spark, inputs):
    folder, train = data_dir("sf0.001"), inputs[inputs.split_fuel == "train"]
    modes = {r["column_name"]: (r["mode"], r["mode_rows"]) for r in jobs.fit_mode_imputer(spark, folder).collect()}
    for c in MODEL_CATEGORICAL_COLUMNS:
        counts = train[c].value_counts()
        assert modes[c] == (min(counts[counts == counts.max()].index), counts.max())
    known = inputs[inputs.split_random == "train"]
    for r in jobs.standard_scale_stats(spark, folder).collect():
        values = known[r["column_name"]].fillna(known[r["column_name"]].median())
        assert r["column_name"] in COMPACT_NUMERIC_COLUMNS and (r["mean"], r["scale"]) == pytest.approx((values.mean(), values.std(ddof=0)))
    slots = {(r["column_name"], r["slot"]): r["category"] for r in jobs.one_hot_vocabulary(spark, folder).collect()}
    assert slots == {(c, i): v for c in MODEL_CATEGORICAL_COLUMNS for i, v in enumerate(sorted(train[c].unique()))}


def test_forest_beats_the_median(spark, inputs):
    rows = jobs.train_forest_regressor(spark, data_dir("sf0.001")).toPandas()
    assert sorted(rows.listing_id) == sorted(inputs[inputs.split_random == "test"].listing_id)
    guess = inputs[inputs.split_random == "train"].price_pln.median()
    assert np.abs(rows.predicted_pln - rows.price_pln).mean() < np.abs(guess - rows.price_pln).mean()


@pytest.mark.parametrize("train", [jobs.train_logistic, lambda s, d: jobs.train_forest_classifier(s, d, 20), lambda s, d: jobs.train_boosted_classifier(s, d, 10)],
                         ids=["logistic", "forest", "boosted"])
def test_classifiers_beat_a_guess(spark, inputs, train):
    rows = train(spark, data_dir("sf0.001")).toPandas()
    held = inputs[inputs.split_label == "test"].set_index("listing_id").label
    assert sorted(rows.listing_id) == sorted(held.index) and (rows.label.to_numpy() == held[rows.listing_id].to_numpy()).all()
    assert rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.5)).all()
    assert (rows.predicted == rows.label).mean() > 0.7
