"""Operators on small hand-built inputs, checked against brute force or worked values."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlens.functions.columns import parse_day_month_year, parse_tag_list, transmission_label
from motorlens.functions.stats import box_stats
from motorlens.models.prepare import split_stratified
from motorlens.operators.cleaning import add_tag_flags
from motorlens.operators.dedup import latest_copies
from motorlens.operators.vocabulary import tag_flag_names, top_values, value_counts_long
from motorlens.plans.pricing import correlation_table, quantile_tiers, sample_listings


def test_tag_list_literals(spark):
    cases = [
        (None, []),
        ("", []),
        ("[]", []),
        ("['ABS', \"Driver's airbag\", '  Wireless charging ', '', 'ABS']", ["ABS", "Driver's airbag", "Wireless charging", "ABS"]),
        ("['ABS', 'Central locking'", []),
        ("('ABS', 'Central locking')", []),
        ("['ABS',]", []),
        ("not a list", []),
        ("[ 'a' ,\"b, c\" ]", ["a", "b, c"]),
        ("['360° camera', 'Łódź ']", ["360° camera", "Łódź"]),
        ("['  ', 'x']", ["x"]),
    ]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "i int, f string")
    got = {r["i"]: r["t"] for r in df.select("i", parse_tag_list("f").alias("t")).collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want, cases[i]


def test_strict_day_month_year(spark):
    cases = [("12/03/2024", dt.date(2024, 3, 12)), ("1/2/2021", dt.date(2021, 2, 1)), ("31/02/2024", None),
             ("04/05/24", None), (" 12/03/2024", None), ("2024-05-04", None), ("not a date", None), ("", None),
             (None, None), ("29/02/2024", dt.date(2024, 2, 29)), ("12/03/2024 ", None)]
    df = spark.createDataFrame(cases, "s string, want date")
    for r in df.select("s", "want", parse_day_month_year("s").alias("got")).collect():
        assert r["got"] == r["want"], r["s"]


def test_flag_names_get_suffixes_for_equal_slugs(spark):
    df = spark.createDataFrame([(1, "A/C"), (2, "A-C"), (3, "ABS"), (4, "!!"), (5, "a c")], "rank int, tag string")
    got = {r["rank"]: r["flag_column"] for r in tag_flag_names(df).collect()}
    assert got == {1: "feat_a_c", 2: "feat_a_c_2", 3: "feat_abs", 4: "feat_feature", 5: "feat_a_c_3"}


def test_transmission_keyword_labels(spark):
    df = spark.createDataFrame([(" Manual ",), ("AUTOMATIC",), ("Unknown",), ("semi-auto",), (None,)], "t string")
    assert [r[0] for r in df.select(transmission_label("t")).collect()] == ["manual", "automatic", "other", "automatic", "other"]


def test_latest_copy_wins_and_repeats_count_once(spark):
    t = dt.datetime
    rows = [
        (1, t(2024, 1, 1), 100.0), (1, t(2024, 2, 1), 90.0), (1, t(2024, 2, 1), 90.0),  # re-scrape and exact repeat
        (2, t(2024, 1, 5), 50.0), (2, t(2024, 1, 5), 55.0),  # a tie on ingested_at: one of them, always the same
        (3, t(2024, 3, 1), None),
    ]
    df = spark.createDataFrame(rows, "listing_id bigint, ingested_at timestamp, price double")
    a = {r["listing_id"]: r["price"] for r in latest_copies(df).collect()}
    b = {r["listing_id"]: r["price"] for r in latest_copies(df.repartition(3)).collect()}
    assert a == b
    assert a[1] == 90.0 and a[2] in (50.0, 55.0) and a[3] is None and len(a) == 3


def test_latest_copies_sort_only_rows_dealt_by_key(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 100.0)], "listing_id bigint, ingested_at timestamp, price double")
    plan = latest_copies(df)._jdf.queryExecution().executedPlan().toString()
    _, before_the_shuffle = plan.split("Exchange hashpartitioning(listing_id")
    assert "Aggregate" not in before_the_shuffle and "Sort" not in before_the_shuffle


def test_tag_flags_share_one_search(spark):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, ["b", None]), (3, []), (4, None)], "id int, features_list array<string>")
    flagged = add_tag_flags(df, [("a", "feat_a"), ("b", "feat_b"), ("c", "feat_c")])
    assert [tuple(r)[2:] for r in flagged.orderBy("id").collect()] == [(1, 1, 0), (0, 1, 0), (0, 0, 0), (0, 0, 0)]
    assert flagged._jdf.queryExecution().optimizedPlan().toString().count("array_contains") == 1


def _quantile(xs, p):
    xs = sorted(xs)
    r = p * (len(xs) - 1)
    f = math.floor(r)
    return xs[f] if f + 1 >= len(xs) else xs[f] + (r - f) * (xs[f + 1] - xs[f])


def test_box_stats_against_brute_force(spark):
    rng = random.Random(7)
    rows = [("a" if i % 3 else "b", float(rng.choice([1, 2, 3, 5, 8, 13, 100, 1000]))) for i in range(200)]
    rows += [("c", 5.0)]
    got = {r["k"]: r for r in box_stats(spark.createDataFrame(rows, "k string, v double"), "k", "v").collect()}
    for k in ("a", "b", "c"):
        xs = [v for kk, v in rows if kk == k]
        q1, q2, q3 = (_quantile(xs, p) for p in (0.25, 0.5, 0.75))
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[k]
        assert (r["listings"], r["q1"], r["median"], r["q3"]) == (len(xs), q1, q2, q3)
        assert r["lower_whisker"] == min(x for x in xs if x >= lo)
        assert r["upper_whisker"] == max(x for x in xs if x <= hi)
        assert r["outliers"] == sum(1 for x in xs if x < lo or x > hi)


@pytest.mark.parametrize("n,want", [(5, ["cheap", "cheap", "medium", "premium", "premium"]),
                                    (7, ["cheap", "cheap", "cheap", "medium", "medium", "premium", "premium"])])
def test_quantile_tiers_are_right_closed_at_rank_edges(spark, n, want):
    df = spark.createDataFrame([(f"b{i}", 100, float(i)) for i in range(1, n + 1)], "brand string, listings int, median_price_pln double")
    got = [r["price_cluster"] for r in quantile_tiers(df).orderBy("median_price_pln").collect()]
    assert got == want


def test_quantile_tiers_need_three_tiers(spark):
    df = spark.createDataFrame([("a", 100, 1.0), ("b", 100, 1.0), ("c", 100, 1.0)], "brand string, listings int, median_price_pln double")
    assert quantile_tiers(df).count() == 0


def test_stratified_split_counts_and_partitioning(spark):
    rows = [(i, "Diesel" if i % 10 < 7 else ("EV" if i % 10 < 9 else "LPG")) for i in range(1, 5001)] + [(99999, "solo")]
    df = spark.createDataFrame(rows, "listing_id bigint, fuel_type string")
    a = split_stratified(df, "fuel_type", buckets=16)
    b = split_stratified(df.repartition(7), "fuel_type", buckets=16)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = {(r["stratum"], r["split"]): r["count"] for r in a.groupBy("stratum", "split").count().collect()}
    for s, m in {"Diesel": 3500, "EV": 1000, "LPG": 500, "solo": 1}.items():
        assert counts.get((s, "test"), 0) == math.floor(0.2 * m + 0.5)


def test_sample_is_exact_and_partition_independent(spark):
    df = spark.range(1, 2001).withColumnRenamed("id", "listing_id")
    a = {r[0] for r in sample_listings(df, 300, 42).collect()}
    b = {r[0] for r in sample_listings(df.repartition(5), 300, 42).collect()}
    assert a == b and len(a) == 300
    assert sample_listings(df, 5000, 42).count() == 2000


def test_least_squares_matches_numpy(spark):
    from motorlens.models import train as mt

    rng = np.random.default_rng(0)
    brands = ["a", "b", "c"]
    rows = []
    for i in range(300):
        b = brands[i % 3]
        x1, x2 = float(rng.normal()), float(rng.normal()) if i % 17 else None
        y = 3.0 + 2.0 * x1 + (x2 or 0.0) + {"a": 0.0, "b": 5.0, "c": -2.0}[b] + float(rng.normal(scale=0.1))
        rows.append((i, y, x1, x2, b))
    df = spark.createDataFrame(rows, "listing_id bigint, price_pln double, x1 double, x2 double, brand string")
    prep = mt.fit_preprocessing(df, ["x1", "x2"], ["brand"])
    model = mt.fit_least_squares(df, prep, [mt.identity_price_stage()])
    got = np.array([r["predicted_pln"] for r in model.transform(df).orderBy("listing_id").collect()])
    med = float(np.median([r[3] for r in rows if r[3] is not None]))
    X = np.array([[1.0, r[2], r[3] if r[3] is not None else med] + [1.0 if r[4] == b else 0.0 for b in brands] for r in rows])
    y = np.array([r[1] for r in rows])
    coef, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert np.allclose(got, X @ coef, rtol=1e-6, atol=1e-6)


def test_plans_hold_no_python_udf(spark):
    df = spark.createDataFrame([(1, "['a']", "1/2/2020", "Manual")], "listing_id bigint, f string, d string, t string")
    plan = df.select(parse_tag_list("f"), parse_day_month_year("d"), transmission_label("t"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_correlation_table_pairwise_complete(spark):
    """Every ordered pair over rows where both are set; NULL for a constant column or one complete row."""
    rng = random.Random(7)
    rows = []
    for i in range(40):
        a = rng.uniform(-5, 5) if i % 7 else None
        b = (2 * a + rng.uniform(-1, 1)) if a is not None and i % 5 else rng.uniform(0, 3)
        c = 4.0
        d = float(i) if i == 3 or i == 11 else None
        rows.append((a, b, c, d))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in correlation_table(df, ("a", "b", "c", "d")).collect()}
    assert len(got) == 16
    cols = "abcd"
    for (i, x), (j, y) in itertools.product(enumerate(cols), repeat=2):
        pts = [(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None]
        want = None
        if len(pts) >= 2:
            xs, ys = np.array(pts).T
            sx, sy = xs - xs.mean(), ys - ys.mean()
            den = math.sqrt((sx * sx).sum() * (sy * sy).sum())
            want = float((sx * sy).sum() / den) if den > 0 else None
        if want is None:
            assert got[(x, y)] is None, (x, y)
        else:
            assert got[(x, y)] == pytest.approx(want, rel=1e-9, abs=1e-12), (x, y)
            assert got[(x, y)] == got[(y, x)]
    # c is constant; d has exactly two complete rows, so its pairs are +-1.
    assert got[("c", "c")] is None and got[("c", "d")] is None
    assert got[("d", "d")] == pytest.approx(1.0) and abs(got[("a", "d")]) == pytest.approx(1.0)


def test_top_values_match_brute_force(spark):
    """Most frequent values per column, ties by code-point order, across few hash buckets."""
    rng = random.Random(11)
    pool = ["", "a", "b", "B", "é", "Ł", "z", "aa", "ab", "10", "9"] + [f"v{i}" for i in range(40)]
    rows = []
    for i in range(600):
        hot = "hot" if i % 3 == 0 else rng.choice(pool)
        rows.append((hot, rng.choice(pool) if i % 11 else None, [rng.choice(pool[:6]) for _ in range(i % 4)]))
    df = spark.createDataFrame(rows, "x string, y string, tags array<string>")
    limits = {"x": 7, "y": 12, "tags": 3}
    counts = value_counts_long(df, ["x", "y"], array_columns=("tags",))
    got = {}
    for r in top_values(counts, limits, buckets=3).collect():
        got.setdefault(r["column_name"], []).append((r["rank"], r["value"], r["rows"]))
    for col, n in limits.items():
        idx = {"x": 0, "y": 1}.get(col)
        values = [v for row in rows for v in (row[2] if idx is None else [row[idx]]) if v is not None]
        tally = {}
        for v in values:
            tally[v] = tally.get(v, 0) + 1
        # Python compares str by code point, the order the ties are broken in.
        want = sorted(tally.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
        assert sorted(got[col]) == [(i + 1, v, c) for i, (v, c) in enumerate(want)], col

