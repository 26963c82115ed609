"""Encoding, exact least squares, long tag lists, CSV files in differing column orders, and replayed stream batches."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from motorlens.functions.columns import parse_tag_list
from motorlens.models import jobs, train
from motorlens.session import scratch_path
from motorlens.sources.csv_ads import CSV_HEADER_NAMES, read_ads_csv
from motorlens.sources.tables import read_car_ads


def test_long_tag_list_parses(spark):
    text = "[" + ", ".join(f"'tag {i}'" for i in range(10_000)) + "]"
    df = spark.createDataFrame([(text,), (text[:-1],)], "t string")
    assert [r[0] for r in df.select(F.size(parse_tag_list("t"))).collect()] == [10_000, 0]


def test_slots_are_named_and_unseen_values_are_zeros(spark):
    rows = [(float(i % 7), "ab"[i % 2], "xyz"[i % 3], 100.0 * (i % 3 == 2)) for i in range(60)]
    df = spark.createDataFrame(rows, "n double, c1 string, c2 string, price_pln double")
    prep = train.fit_preprocessing(df, ["n"], ["c1", "c2"])
    ready = Pipeline(stages=prep.stages()).fit(df)
    new = spark.createDataFrame([(3.0, "new", "new", 0.0)], df.schema)
    assert ready.transform(new).first()["features"].toArray().tolist() == [3.0, 0, 0, 0, 0, 0]
    model = train.fit_pipeline(df, prep, train.forest_regressor(num_trees=3), [])
    assert jobs.importance_table(model, prep, "forest").first()["feature_name"] == "cat__c2_z"


def test_linear_model_equals_exact_solution(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows, test, numeric, categorical = jobs._compact_split(spark, folder, "split_random")
    got = {r["listing_id"]: r["predicted_pln"] for r in jobs.train_linear(spark, folder).collect()}
    prep = train.fit_preprocessing(rows, numeric, categorical)
    ready = Pipeline(stages=prep.stages()).fit(rows)
    table = lambda df: ready.transform(df).select("listing_id", "price_pln", "features").collect()
    learned, held = table(rows), table(test)
    x = lambda t: np.column_stack([np.ones(len(t)), np.stack([r["features"].toArray() for r in t])])
    a = x(learned)
    scale = np.abs(a).max(axis=0) + (np.abs(a).max(axis=0) == 0)
    solution = np.linalg.lstsq(a / scale, np.array([r["price_pln"] for r in learned]), rcond=None)[0]
    _, size, directions = np.linalg.svd(a / scale, full_matrices=True)
    free = directions[(size > 1e-9 * size[0]).sum():]  # what the training rows leave open
    settled = np.abs(x(held) / scale @ free.T).max(axis=1, initial=0) < 1e-9
    assert settled.mean() > 0.5
    for r, want, sure in zip(held, x(held) / scale @ solution, settled, strict=True):
        if sure:
            assert abs(got[r["listing_id"]] - want) <= 1e-6 * max(1.0, abs(want))


def test_csv_files_bind_columns_by_their_own_header(spark, data_root):
    raw = read_car_ads(spark, f"{data_root}/sf0.001").limit(200).cache()
    path, names = scratch_path(spark, "csv"), list(CSV_HEADER_NAMES.items())
    for part, order in enumerate((names, names[::-1])):
        own = raw.where(F.pmod(F.xxhash64("listing_id"), F.lit(2)) == part)
        own.select(*[F.col(b).cast("string").alias(a) for a, b in order]).coalesce(1).write.mode("append").csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    back = read_ads_csv(spark, path)
    assert back.exceptAll(raw).count() == 0 and back.count() == raw.count()
