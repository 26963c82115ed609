"""Snapshots, header lookup, price histories, drift and nearest rows on rows built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from motorlens.operators.nearest import nearest_rows
from motorlens.session import scratch_path
from motorlens.sources.snapshots import LOAD_DAILY_SNAPSHOTS_SQL, load_snapshots, snapshot_report, utc_date
from motorlens.sources.tables import HeaderRule, MissingColumnsError, read_table, resolve_columns
from tests.compare import assert_same, data_dir


def same_rows(a, b):
    return a.count() == b.count() and not a.exceptAll(b).count()


def test_headers_in_any_case_and_spelling(spark):
    df = spark.createDataFrame([(1, "red", "x", "AWD", "auto", "blue")], ["LISTING_ID", "Exterior Color", "drive.train", "DRIVE", "`Transmission`", "colour"])
    rules = [HeaderRule("listing_id"), HeaderRule("colour", ("color", "colour")), HeaderRule("drive"), HeaderRule("transmission", ("transmission",))]
    assert [r.asDict() for r in resolve_columns(df, rules).collect()] == [{"listing_id": 1, "colour": "red", "drive": "AWD", "transmission": "auto"}]
    with pytest.raises(MissingColumnsError, match="drive"):
        resolve_columns(df.drop("DRIVE"), rules)
    twins = spark.createDataFrame([(1, 2)], "a int, b int").toDF("drive", "DRIVE")
    assert resolve_columns(twins, [HeaderRule("drive")]).first()["drive"] == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshots(spark, scale):
    ads, path = read_table(spark, data_dir(scale), "car_ads"), scratch_path(spark, "snapshots")
    stored = load_snapshots(ads, path)
    assert same_rows(stored.drop("snapshot_date").select(*ads.columns), ads)
    report = snapshot_report(stored)
    got = {r["snapshot_date"]: r["missing"] for r in report.collect()}
    assert_same(report.drop("missing"), f"SELECT * EXCLUDE missing FROM ({LOAD_DAILY_SNAPSHOTS_SQL})", data_dir(scale), ["snapshot_date"])
    day = max(got)
    assert got[day]["price"] == ads.filter((utc_date("ingested_at") == F.lit(day)) & (F.isnull("price") | F.isnan("price"))).count()

    files = lambda: {r[0] for r in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()}
    before = files()
    again = load_snapshots(ads.filter(utc_date("ingested_at") == F.lit(day)), path)
    assert same_rows(again.select(*ads.columns), ads)
    assert {f.split("snapshot_date=")[1][:10] for f in before - files()} == {str(day)}


def test_snapshots_need_the_feed_as_declared(spark):
    ads = read_table(spark, data_dir("odd"), "car_ads")
    for wrong in (ads.drop("colour"), ads.withColumn("price", F.col("price").cast("string"))):
        with pytest.raises(MissingColumnsError, match="colour|price"):
            load_snapshots(wrong, scratch_path(spark, "never-written"))


@pytest.mark.parametrize("k", [1, 4])
def test_nearest_rows_by_definition(spark, k):
    rnd = random.Random(k)
    number = lambda: rnd.choice([None, *map(float, range(7))])
    rows = [(i, rnd.choice("aab"), number(), number(), number()) for i in range(300)]
    asked = [(i, rnd.choice("abc"), *(float(rnd.randint(-1, 8)) for _ in range(3))) for i in range(60)] + [(60, "a", None, 1.0, 1.0), (61, None, 1.0, 1.0, 1.0)]
    frame = lambda data, name: spark.createDataFrame(data, f"{name} long, key string, x double, y double, z double")
    got = nearest_rows(frame(asked, "request"), frame(rows, "row"), "request", "row", ["key"], ["x", "y", "z"], k).collect()
    want = []
    for i, key, *values in asked:
        if key is None or None in values:
            continue
        gap = lambda r: [(v is None, abs((v or 0) - a) if v is not None else 0) for v, a in zip(r[2:], values)]
        near = sorted((r for r in rows if r[1] == key), key=lambda r: (gap(r), r[0]))[:k]
        want += [(i, rank + 1, r[0], *r[2:]) for rank, r in enumerate(near)]
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == want
