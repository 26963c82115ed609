"""Ads set aside, equipment values, explained estimates and scored requests, by brute force on rows built here and by their laws."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlens.config import RAW_SCHEMA
from motorlens.models import jobs
from motorlens.models.equipment import value_items
from motorlens.plans.cleaning import clean_listings_frame, latest_ads_frame
from motorlens.plans.feed import alarms, run_quarantine
from motorlens.session import scratch_path
from motorlens.sources.tables import MissingColumnsError, read_price_requests
from tests.compare import data_dir


def test_bad_ads_are_set_aside(spark):
    good = {"listing_id": 0, "ingested_at": dt.datetime(2024, 5, 1), "price": 10.0, "currency": "PLN", "production_year": 2010}
    changes = [({}, []), ({"price": float("nan"), "currency": None}, ["currency", "price"]), ({"price": 0.0}, ["price"]), ({"mileage_km": float("nan"), "features_raw": "[]"}, []),
               ({"mileage_km": 1e6, "power_hp": 1000.5}, ["power_hp"]), ({"features_raw": "['a'", "offer_publication_date": ""}, ["features_raw", "offer_publication_date"]),
               ({"first_registration_date": "31/02/2020"}, ["first_registration_date"]), ({"currency": "eur"}, ["currency"])]
    rows = [tuple((good | change | {"listing_id": i}).get(name) for name, _ in RAW_SCHEMA) for i, (change, _) in enumerate(changes)]
    ads = spark.createDataFrame(rows + rows[:3], ", ".join(f"{name} {kind}" for name, kind in RAW_SCHEMA))
    aside, passed = run_quarantine(ads, scratch_path(spark, "quarantine"))
    assert {r["listing_id"]: r["reasons"] for r in aside.collect()} == {i: want for i, (_, want) in enumerate(changes) if want}
    assert passed.columns == ads.columns and sorted(r["listing_id"] for r in passed.collect()) == [i for i, (_, want) in enumerate(changes) if not want]
    with pytest.raises(MissingColumnsError, match="price"):
        run_quarantine(ads.drop("price"), scratch_path(spark, "quarantine"))
    with pytest.raises(TypeError, match="price is string"):
        run_quarantine(ads.withColumn("price", F.col("price").cast("string")), scratch_path(spark, "quarantine"))


def test_alarms_look_back_only(spark):
    rnd = random.Random(1)
    values = [rnd.choice([None, rnd.gauss(10, 1), 10.0]) for _ in range(80)]
    values[50] = 1000.0
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(i), "rows", v) for i, v in enumerate(values)]
    got = alarms(spark.createDataFrame(rows, "day date, measure string, value double")).orderBy("day").collect()
    for i, r in enumerate(got):
        before = [v for v in values[max(0, i - 21) : i] if v is not None]
        if i < 21 or not before:
            assert (r["low"], r["high"], r["alarm"]) == (None, None, False)
            continue
        q1, q3 = np.quantile(before, [0.25, 0.75])
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert (r["low"], r["high"]) == (pytest.approx(low), pytest.approx(high))
        assert r["alarm"] == (values[i] is not None and not low - 1e-9 <= values[i] <= high + 1e-9)
    assert got[50]["alarm"]


def test_equipment_values_equal_least_squares(spark):
    rnd = np.random.default_rng(4)
    items = ["ABS", "abs", "Hook", "Twin A", "Twin B", "Everywhere", "Rare"]
    rows, design = [], []
    for i in range(400):
        held = [x for x in items[:3] if rnd.random() < 0.4] + (["Twin A", "Twin B"] if i % 3 == 0 else []) + ["Everywhere"] + (["Rare"] if i < 4 else [])
        group, km, hp = i % 7, float(rnd.integers(0, 300_000)), float(rnd.integers(50, 300))
        price = float(np.exp(10 + group + 0.2 * ("ABS" in held) - 2e-6 * km + 1e-3 * hp + rnd.normal(0, 0.1)))
        rows.append((f"b{group % 2}", 2000 + group, km, hp, price, held + held[:1]))
        design.append([*(x in held for x in items[:3]), "Twin A" in held, "Rare" in held, km, hp, *(group == g for g in range(7))])
    clean = spark.createDataFrame(rows, "brand string, production_year int, mileage_km double, power_hp double, price_pln double, features_list array<string>").repartition(5)
    got = {r["item"]: r for r in value_items(clean, items).collect()}
    x, y = np.array(design, float), np.log([r[4] for r in rows])
    scale = np.abs(x).max(axis=0)
    b, left, rank, _ = np.linalg.lstsq(x / scale, y, rcond=None)
    s = np.sqrt(left[0] / (len(y) - rank) * np.diag(np.linalg.inv((x / scale).T @ (x / scale))))
    for item, i in {"ABS": 0, "abs": 1, "Hook": 2, "Rare": 4}.items():
        assert tuple(got[item])[2:] == pytest.approx([100 * np.expm1(b[i] + z * s[i]) for z in (0, -1.96, 1.96)], rel=1e-6)
        assert got[item]["listings"] == sum(item in r[5] for r in rows)
    for item in ("Twin A", "Twin B", "Everywhere"):
        assert tuple(got[item])[2:] == (None, None, None)
    assert value_items(clean, []).count() == 0


@pytest.fixture(scope="module")
def saved_model(spark):
    path = scratch_path(spark, "form-model")
    jobs.train_compact_price_model(spark, data_dir("sf0.001"), path)
    return path


def test_scored_requests(spark, saved_model):
    folder = data_dir("sf0.001")
    scores = jobs.run_batch_score(spark, folder, saved_model, scratch_path(spark, "scores")).toPandas()
    assert sorted(scores.request_id) == sorted(r[0] for r in read_price_requests(spark, folder).select("request_id").collect())
    assert (scores.predicted_price_pln.notna() == scores.is_valid).all() and (scores.predicted_price_pln.dropna() > 0).all()
    assert 0 < scores.is_valid.mean() < 1
    with pytest.raises(Exception):
        jobs.run_batch_score(spark, folder, saved_model + "-absent", scratch_path(spark, "scores"))


def test_latest_ads_are_split_whole(spark):
    latest = latest_ads_frame(spark, data_dir("odd"))
    aside, passed = run_quarantine(latest, scratch_path(spark, "quarantine"))
    both = aside.drop("reasons").unionByName(passed)
    assert both.count() == latest.count() and both.exceptAll(latest).count() == 0
