"""Model jobs over a data folder: input tables, fitted statistics, training, comparison, tuning,
explanation, persistence and batch scoring.

The model input table (features plus both splits) is derived from the clean listings once per
input and stored in the shared folder; each job then reads only the columns it needs.
"""

from __future__ import annotations

import itertools
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.config import SEED
from motorlens.models import prepare as mp
from motorlens.models import train as mt
from motorlens.models.boosting import held_out_errors
from motorlens.plans.cleaning import CLEAN_LISTINGS_SQL as _CLEAN
from motorlens.plans.cleaning import clean_listings_frame
from motorlens.plans.evaluation import classification_metrics_table, regression_metrics_table, roc_auc_table
from motorlens.plans.pricing import sample_listings
from motorlens.plans.requests import complete_requests_table, validate_requests_table
from motorlens.session import scratch_path
from motorlens.sources.sinks import input_fingerprint, stored_table, write_json_report, write_parquet
from motorlens.sources.tables import read_price_requests, table_path

PARALLEL_FITS = 2


def run_concurrently(tasks: list, workers: int = PARALLEL_FITS) -> list:
    """Runs independent fits from driver threads; Spark schedules their jobs side by side."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        return list(pool.map(lambda t: t(), tasks))


# ---- Input tables ------------------------------------------------------------------------------


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full and compact feature columns, the above-median label and three split columns per listing."""
    key = (input_fingerprint(spark, table_path(data_dir, "car_ads")),)

    def build() -> DataFrame:
        labelled = mp.above_median_label(clean_listings_frame(spark, data_dir))
        feats = mp.model_feature_table(labelled, "price_pln", F.col("above_median").alias("label"))
        feats = mp.split_random(feats).withColumnRenamed("split", "split_random")
        feats = mp.split_stratified(feats, "fuel_type").drop("stratum").withColumnRenamed("split", "split_fuel")
        feats = mp.split_stratified(feats, "label").drop("stratum").withColumnRenamed("split", "split_label")
        return feats

    return stored_table(spark, "model-inputs", key, build)


def above_median_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the listing priced strictly above the median clean price?"""
    clean = clean_listings_frame(spark, data_dir)
    return mp.above_median_label(clean).select("listing_id", "price_pln", F.col("above_median").cast("int"))


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    return mp.split_random(clean_listings_frame(spark, data_dir).select("listing_id")).select("listing_id", "split")


def split_stratified(spark: SparkSession, data_dir: str, stratum: str = "fuel_type") -> DataFrame:
    clean = clean_listings_frame(spark, data_dir).select("listing_id", stratum)
    return mp.split_stratified(clean, stratum).select("listing_id", "stratum", "split")


def model_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return mp.model_feature_table(clean_listings_frame(spark, data_dir))


def compact_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return mp.compact_feature_table(clean_listings_frame(spark, data_dir))


def _full_train(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], list[str]]:
    inputs = model_inputs(spark, data_dir)
    numeric, categorical = mp.full_model_inputs(inputs)
    return inputs.filter(F.col("split_fuel") == "train"), numeric, categorical


def fit_median_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training medians of every numeric input of the full model (flags included)."""
    train, numeric, _ = _full_train(spark, data_dir)
    return mp.fit_medians(train, numeric)


def fit_mode_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _, categorical = _full_train(spark, data_dir)
    return mp.fit_modes(train, categorical)


def standard_scale_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = model_inputs(spark, data_dir)
    numeric, _ = mp.compact_model_inputs()
    train = inputs.filter(F.col("split_random") == "train")
    meds = {r["column_name"]: r["median"] for r in mp.fit_medians(train, numeric).collect()}
    return mp.scale_stats(mp.fill_with(train, meds, {}), numeric)


def _filled_full_train(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], list[str]]:
    train, numeric, categorical = _full_train(spark, data_dir)
    modes = {r["column_name"]: r["mode"] for r in mp.fit_modes(train, categorical).collect()}
    return mp.fill_with(train, {}, modes), numeric, categorical


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _, categorical = _filled_full_train(spark, data_dir)
    return mp.one_hot_vocabulary(train, categorical)


def feature_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    train, numeric, categorical = _filled_full_train(spark, data_dir)
    return mp.slot_names(numeric, mp.one_hot_vocabulary(train, categorical), categorical)


# ---- Training ----------------------------------------------------------------------------------


def fit_log_gbt(train: DataFrame, numeric: list[str], categorical: list[str], **settings) -> tuple[PipelineModel, mt.Preprocessing]:
    prep = mt.fit_preprocessing(train, numeric, categorical)
    return mt.fit_pipeline(train, prep, mt.log_gbt(prep, **settings), [mt.inverse_log_stage()]), prep


def train_log_gbt_model(spark: SparkSession, data_dir: str, **settings):
    inputs = model_inputs(spark, data_dir)
    numeric, categorical = mp.full_model_inputs(inputs)
    train = inputs.filter(F.col("split_fuel") == "train")
    test = inputs.filter(F.col("split_fuel") == "test")
    model, prep = fit_log_gbt(train, numeric, categorical, **settings)
    return model, prep, train, test, numeric, categorical


def train_log_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main price model: boosted trees on log price, full inputs, scored on the stratified hold-out."""
    model, _, _, test, _, _ = train_log_gbt_model(spark, data_dir)
    return model.transform(test).select("listing_id", "price_pln", "predicted_pln")


def _compact_split(spark: SparkSession, data_dir: str, split_col: str):
    inputs = model_inputs(spark, data_dir)
    numeric, categorical = mp.compact_model_inputs()
    cols = ["listing_id", "price_pln", "label", *numeric, *categorical]
    return (inputs.filter(F.col(split_col) == "train").select(*cols),
            inputs.filter(F.col(split_col) == "test").select(*cols), numeric, categorical)


def _fit_compact_regressor(train, numeric, categorical, estimator):
    """``estimator`` makes the estimator from the preprocessing."""
    prep = mt.fit_preprocessing(train, numeric, categorical)
    return mt.fit_pipeline(train, prep, estimator(prep), [mt.identity_price_stage()]), prep


def train_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on raw price, compact inputs, random hold-out."""
    train, test, numeric, categorical = _compact_split(spark, data_dir, "split_random")
    model = mt.fit_least_squares(train, mt.fit_preprocessing(train, numeric, categorical), [mt.identity_price_stage()])
    return model.transform(test).select("listing_id", "price_pln", "predicted_pln")


def train_forest_regressor(spark: SparkSession, data_dir: str, num_trees: int = 7) -> DataFrame:
    train, test, numeric, categorical = _compact_split(spark, data_dir, "split_random")
    model, _ = _fit_compact_regressor(train, numeric, categorical, lambda _: mt.forest_regressor(num_trees=num_trees))
    return model.transform(test).select("listing_id", "price_pln", "predicted_pln")


BOOSTED_PRESETS = {"trees500": {"num_trees": 500, "max_depth": 6}, "trees700_depth14": {"num_trees": 700, "max_depth": 14}}


def train_boosted_regressor(spark: SparkSession, data_dir: str, presets: dict | None = None) -> DataFrame:
    train, test, numeric, categorical = _compact_split(spark, data_dir, "split_random")
    items = list((presets or BOOSTED_PRESETS).items())
    models = run_concurrently([
        (lambda st=st: _fit_compact_regressor(train, numeric, categorical, lambda prep: mt.boosted_regressor(prep, **st))[0]) for _, st in items
    ])
    parts = [m.transform(test).select(F.lit(name).alias("preset"), "listing_id", "price_pln", "predicted_pln")
             for (name, _), m in zip(items, models)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _classifier_outputs(model: PipelineModel, test: DataFrame) -> DataFrame:
    scored = model.transform(test).withColumn("score", mt.probability_column())
    return scored.select(
        "listing_id", F.col("label").cast("int"),
        F.when(F.col("score") >= 0.5, F.lit(1)).otherwise(F.lit(0)).alias("predicted"), "score",
    )


def _fit_classifier(spark: SparkSession, data_dir: str, kind: str, **settings):
    train, test, numeric, categorical = _compact_split(spark, data_dir, "split_label")
    if kind == "logistic":
        prep = mt.fit_preprocessing(train, numeric, categorical, standardize=True)
        est = mt.logistic(train.count(), **settings)
    else:
        prep = mt.fit_preprocessing(train, numeric, categorical)
        est = mt.forest_classifier(**settings) if kind == "forest" else mt.boosted_classifier(prep, **settings)
    return mt.fit_pipeline(train, prep, est, []), prep, test


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, test = _fit_classifier(spark, data_dir, "logistic")
    return _classifier_outputs(model, test)


def train_forest_classifier(spark: SparkSession, data_dir: str, num_trees: int = 400) -> DataFrame:
    model, _, test = _fit_classifier(spark, data_dir, "forest", num_trees=num_trees)
    return _classifier_outputs(model, test)


def train_boosted_classifier(spark: SparkSession, data_dir: str, num_trees: int = 500) -> DataFrame:
    model, _, test = _fit_classifier(spark, data_dir, "boosted", num_trees=num_trees)
    return _classifier_outputs(model, test)


def regression_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact regressors on one random hold-out, ranked by MAE."""
    preds = run_concurrently([
        lambda: train_linear(spark, data_dir).withColumn("model_name", F.lit("linear")),
        lambda: train_forest_regressor(spark, data_dir).withColumn("model_name", F.lit("forest")),
        lambda: train_boosted_regressor(spark, data_dir).withColumnRenamed("preset", "model_name"),
    ])
    allp = preds[0].unionByName(preds[1]).unionByName(preds[2].select(*preds[0].columns))
    allp = write_parquet(allp, scratch_path(spark, "regressor-outputs"))
    metrics = regression_metrics_table(allp)
    w = Window.orderBy(F.asc("mae"), F.asc("model_name"))
    return metrics.select("model_name", F.row_number().over(w).cast("int").alias("rank"), "mae", "mse", "rmse", "r2", "mape")


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three classifiers on one label-stratified hold-out, ranked by F1."""
    preds = run_concurrently([
        lambda: train_logistic(spark, data_dir).withColumn("model_name", F.lit("logistic")),
        lambda: train_forest_classifier(spark, data_dir).withColumn("model_name", F.lit("forest")),
        lambda: train_boosted_classifier(spark, data_dir).withColumn("model_name", F.lit("boosted")),
    ])
    allp = preds[0].unionByName(preds[1]).unionByName(preds[2])
    allp = write_parquet(allp, scratch_path(spark, "classifier-outputs"))
    metrics = classification_metrics_table(allp).join(roc_auc_table(allp), "model_name")
    w = Window.orderBy(F.desc("f1"), F.asc("model_name"))
    return metrics.select("model_name", F.row_number().over(w).cast("int").alias("rank"),
                          "accuracy", "precision", "recall", "f1", "auc")


# ---- Explanation -------------------------------------------------------------------------------


def importance_table(model: PipelineModel, prep: mt.Preprocessing, name: str, top_n: int = 20) -> DataFrame:
    """The model's own split-gain importance per slot (normalised to sum 1), top ``top_n``."""
    spark = SparkSession.getActiveSession()
    names = mt.slot_feature_names(model, prep)
    est = mt.estimator_stage(model)
    imp = est.featureImportances.toArray().tolist()
    rows = [(name, slot, float(v)) for slot, v in zip(names, imp, strict=True)]
    df = spark.createDataFrame(rows, "model_name string, feature_name string, importance double")
    w = Window.partitionBy("model_name").orderBy(F.desc("importance"), F.asc("feature_name"))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top_n).select(
        "model_name", "rank", "feature_name", "importance"
    )


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own importances of the compact forest regressor, the 500-tree booster and the boosted classifier."""
    train, _, numeric, categorical = _compact_split(spark, data_dir, "split_random")
    (forest, prep_f), (boosted, prep_b), (clf, prep_c, _) = run_concurrently([
        lambda: _fit_compact_regressor(train, numeric, categorical, lambda _: mt.forest_regressor()),
        lambda: _fit_compact_regressor(train, numeric, categorical, lambda prep: mt.boosted_regressor(prep, **BOOSTED_PRESETS["trees500"])),
        lambda: _fit_classifier(spark, data_dir, "boosted"),
    ])
    return (importance_table(forest, prep_f, "forest")
            .unionByName(importance_table(boosted, prep_b, "trees500"))
            .unionByName(importance_table(clf, prep_c, "boosted_classifier")))


def permutation_importance_table(model: PipelineModel, rows: DataFrame, inputs: list[str], numeric: set[str],
                                 repeats: int = 3, seed: int = SEED, target: str = "log_price", top_n: int = 20) -> DataFrame:
    """Mean rise in MSE on ``target`` when one input is permuted among ``rows``.

    Every (input, repeat) variant is one copy of the rows in which that input takes the value of
    the row at a seeded random rank; all variants and the unpermuted rows are scored by a single
    ``transform`` and grouped per variant. ``rows`` is a bounded sample.
    """
    base = rows.withColumn("_i", F.row_number().over(Window.orderBy("listing_id")) - 1)
    variants = F.array(*[F.struct(F.lit(c).alias("_col"), F.lit(r).alias("_rep")) for c in inputs for r in range(repeats)])
    rec = base.select("*", F.inline(variants))
    key = F.xxhash64(F.lit(seed), F.col("_col"), F.col("_rep"), F.col("listing_id"))
    rec = rec.withColumn("_j", F.row_number().over(Window.partitionBy("_col", "_rep").orderBy(key, "listing_id")) - 1)
    num_cases = [F.when(F.col("_col") == c, F.col(c).cast("double")) for c in inputs if c in numeric]
    str_cases = [F.when(F.col("_col") == c, F.col(c).cast("string")) for c in inputs if c not in numeric]
    donors = rec.select(
        "_col", "_rep", F.col("_j").alias("_i"),
        F.coalesce(*num_cases, F.lit(None).cast("double")).alias("_dnum"),
        F.coalesce(*str_cases, F.lit(None).cast("string")).alias("_dstr"),
    )
    permuted = rec.drop("_j").join(donors, ["_col", "_rep", "_i"], "inner").withColumns({
        c: (F.when(F.col("_col") == c, F.col("_dnum" if c in numeric else "_dstr")).otherwise(F.col(c))).cast(rows.schema[c].dataType)
        for c in inputs
    })
    unpermuted = base.withColumn("_col", F.lit(None).cast("string")).withColumn("_rep", F.lit(-1)).withColumn(
        "_dnum", F.lit(None).cast("double")).withColumn("_dstr", F.lit(None).cast("string"))
    scored = model.transform(permuted.unionByName(unpermuted))
    err = (F.col("prediction") - F.col(target)) ** 2
    mse = scored.groupBy("_col", "_rep").agg(F.avg(err).alias("_mse"))
    baseline = mse.filter(F.col("_col").isNull()).select(F.col("_mse").alias("_base"))
    imp = (mse.filter(F.col("_col").isNotNull()).crossJoin(F.broadcast(baseline))
           .groupBy("_col").agg(F.avg(F.col("_mse") - F.col("_base")).alias("importance")))
    w = Window.orderBy(F.desc("importance"), F.asc("_col"))
    return imp.select(F.row_number().over(w).cast("int").alias("rank"), F.col("_col").alias("feature"), "importance").filter(
        F.col("rank") <= top_n
    )


def permutation_importance(spark: SparkSession, data_dir: str, sample_rows: int = 1200, repeats: int = 3) -> DataFrame:
    """Explains the main model by input column on up to 1,200 seeded test rows."""
    model, _, _, test, numeric, categorical = train_log_gbt_model(spark, data_dir)
    sample = sample_listings(test.select("listing_id", "log_price", *numeric, *categorical), sample_rows, SEED, "importance")
    sample = write_parquet(sample, scratch_path(spark, "importance-sample"))
    return permutation_importance_table(model, sample, [*numeric, *categorical], set(numeric), repeats)


# ---- Tuning -------------------------------------------------------------------------------------

GRID_AXES = {"max_depth": [6, 8, 10], "step_size": [0.05, 0.08, 0.1], "min_rows_per_leaf": [20, 50, 100]}


def grid_candidates(n: int = 6, seed: int = SEED) -> list[dict]:
    """``n`` distinct points of the grid, drawn with the seed (axes MLlib lacks are dropped)."""
    names = list(GRID_AXES)
    points = [dict(zip(names, vals)) for vals in itertools.product(*GRID_AXES.values())]
    return random.Random(seed).sample(points, min(n, len(points)))


def distribution_candidates(n: int = 30, seed: int = SEED) -> list[dict]:
    """``n`` seeded draws of boosted-tree settings from the published ranges."""
    rng = random.Random(seed)
    return [
        {
            "num_trees": rng.randint(200, 799), "max_depth": rng.randint(4, 15),
            "step_size": rng.uniform(0.01, 0.21), "row_share": rng.uniform(0.6, 1.0),
            "input_share": rng.uniform(0.6, 1.0), "min_child_rows": rng.randint(1, 7),
        }
        for _ in range(n)
    ]


def fold_column(df: DataFrame, folds: int, seed: int) -> DataFrame:
    return df.withColumn("_fold", F.pmod(F.xxhash64(F.lit(seed), F.lit("fold"), F.col("listing_id")), F.lit(folds)).cast("int"))


def cross_validate(train: DataFrame, fit_predict, candidates: list[dict], folds: int, metric: str, label: str,
                   prediction: str) -> list[float]:
    """Mean held-out ``metric`` per candidate over hash folds (fit on the other folds each time)."""
    evaluator = RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName=metric)

    def one(cand, k):
        return evaluator.evaluate(fit_predict(train.filter(F.col("_fold") != k), train.filter(F.col("_fold") == k), cand))

    vals = run_concurrently([(lambda c=c, k=k: one(c, k)) for c in candidates for k in range(folds)])
    return [sum(vals[i * folds:(i + 1) * folds]) / folds for i in range(len(candidates))]


def _ranked_candidates(spark: SparkSession, candidates: list[dict], scores: list[float], score_name: str,
                       extra: dict[int, float] | None = None) -> DataFrame:
    rows = [(i + 1, {k: str(v) for k, v in c.items()}, float(s), (extra or {}).get(i + 1)) for i, (c, s) in enumerate(zip(candidates, scores))]
    df = spark.createDataFrame(rows, f"candidate int, params map<string,string>, {score_name} double, test_mae double")
    w = Window.orderBy(F.asc(score_name), F.asc("candidate"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def search_grid_sample(spark: SparkSession, data_dir: str, n_candidates: int = 6, folds: int = 3,
                       sample_size: int = 80_000) -> DataFrame:
    """Cross-validates sampled grid points of the main model on a training sample (RMSE of log price)."""
    inputs = model_inputs(spark, data_dir)
    numeric, categorical = mp.full_model_inputs(inputs)
    train = sample_listings(inputs.filter(F.col("split_fuel") == "train"), sample_size, SEED, "tuning")
    train = write_parquet(fold_column(train, folds, SEED), scratch_path(spark, "tuning-sample"))
    candidates = grid_candidates(n_candidates)
    ready = []
    for k in range(folds):  # preprocessing is learned once per fold
        fit_rows = train.filter(F.col("_fold") != k)
        prep = mt.fit_preprocessing(fit_rows, numeric, categorical)
        prepared = Pipeline(stages=prep.stages()).fit(fit_rows).transform(train)
        ready.append(mt.log_gbt(prep).blocks(prepared, F.col("_fold") == k))
    scores = held_out_errors(ready, [mt.log_gbt(prep, **c).settings for c in candidates])
    return _ranked_candidates(spark, candidates, scores, "mean_rmse").select("candidate", "params", "mean_rmse", "rank")


def search_distributions(spark: SparkSession, data_dir: str, n_draws: int = 30, folds: int = 3) -> DataFrame:
    """Randomised search of boosted-tree settings on the compact inputs by cross-validated MAE."""
    train, test, numeric, categorical = _compact_split(spark, data_dir, "split_random")
    train = write_parquet(fold_column(train, folds, SEED), scratch_path(spark, "search-train"))
    candidates = distribution_candidates(n_draws)

    def estimator(c):
        return lambda prep: mt.boosted_regressor(prep, **c)

    def fit_predict(fit_rows, held, cand):
        model, _ = _fit_compact_regressor(fit_rows, numeric, categorical, estimator(cand))
        return model.transform(held)

    scores = cross_validate(train, fit_predict, candidates, folds, "mae", "price_pln", "predicted_pln")
    best = min(range(len(scores)), key=lambda i: (scores[i], i))
    best_model, _ = _fit_compact_regressor(train, numeric, categorical, estimator(candidates[best]))
    test_mae = RegressionEvaluator(labelCol="price_pln", predictionCol="predicted_pln", metricName="mae").evaluate(best_model.transform(test))
    return _ranked_candidates(spark, candidates, scores, "mean_mae", {best + 1: test_mae}).select(
        "candidate", "params", "mean_mae", "rank", "test_mae"
    )


# ---- Persistence, the model job and scoring --------------------------------------------------------


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Loads a saved artifact; a missing path is an error."""
    return PipelineModel.load(path)


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the main model (twice, overwriting), reloads it in a new session and compares predictions."""
    model, _, _, test, _, _ = train_log_gbt_model(spark, data_dir)
    path = scratch_path(spark, "log-gbt-model")
    save_model(model, path)
    save_model(model, path)
    fresh = spark.newSession()
    reloaded = load_model(path)
    test_fresh = fresh.read.parquet(*test.inputFiles()).filter(F.col("split_fuel") == "test")
    before = model.transform(test).select("listing_id", F.col("predicted_pln").alias("prediction_before"))
    after = reloaded.transform(test_fresh).select("listing_id", F.col("predicted_pln").alias("prediction_after"))
    return before.join(after, "listing_id", "inner")


def run_train_price_model(spark: SparkSession, data_dir: str, output_path: str, skip_tuning: bool = False,
                          sample_size: int = 80_000, n_candidates: int = 6) -> DataFrame:
    """Split, optional tuning, refit, hold-out metrics, permutation importance, saved model and JSON report."""
    inputs = model_inputs(spark, data_dir)
    numeric, categorical = mp.full_model_inputs(inputs)
    best: dict = {}
    if not skip_tuning:
        ranked = search_grid_sample(spark, data_dir, n_candidates=n_candidates, sample_size=sample_size)
        top = ranked.filter(F.col("rank") == 1).first()
        best = dict(top["params"]) if top else {}
    settings = {"max_depth": int(best["max_depth"]), "step_size": float(best["step_size"]),
                "min_rows_per_leaf": int(best["min_rows_per_leaf"])} if best else {}
    train = inputs.filter(F.col("split_fuel") == "train")
    test = inputs.filter(F.col("split_fuel") == "test")
    model, _ = fit_log_gbt(train, numeric, categorical, **settings)
    save_model(model, f"{output_path}/model")
    preds = write_parquet(
        load_model(f"{output_path}/model").transform(test).select("listing_id", "price_pln", "predicted_pln"),
        f"{output_path}/test_predictions",
    )
    metrics = regression_metrics_table(preds.withColumn("model_name", F.lit("log_gbt")))
    sample = sample_listings(test.select("listing_id", "log_price", *numeric, *categorical), 1200, SEED, "importance")
    sample = write_parquet(sample, f"{output_path}/importance_sample")
    imp = permutation_importance_table(model, sample, [*numeric, *categorical], set(numeric))
    imp_list = imp.agg(F.sort_array(F.collect_list(F.struct("rank", "feature", "importance"))).alias("_l")).select(
        F.transform("_l", lambda s: F.struct(s["feature"].alias("feature"), s["importance"].alias("importance"))).alias("feature_importances")
    )
    rows_used = inputs.agg(F.count(F.lit(1)).cast("bigint").alias("rows_used"))
    params_map = F.create_map(*[x for k, v in best.items() for x in (F.lit(k), F.lit(str(v)))]) if best else F.create_map().cast("map<string,string>")
    report = rows_used.crossJoin(metrics).crossJoin(imp_list).select(
        "rows_used", params_map.alias("best_params"),
        F.struct("rmse", "mae", "r2").alias("metrics"), "feature_importances",
        F.lit(int(sample_size)).cast("bigint").alias("sample_size_for_tuning"), F.lit(bool(skip_tuning)).alias("skip_tuning"),
    )
    return write_json_report(report, f"{output_path}/report")


def train_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_train_price_model(spark, data_dir, scratch_path(spark, "price-model"))


def train_compact_price_model(spark: SparkSession, data_dir: str, path: str) -> PipelineModel:
    """Fits the form's model (compact inputs, raw PLN target, the random forest) and saves it at ``path``.

    A forest predicts within the range of training prices, so a form never shows a negative price.
    """
    inputs = model_inputs(spark, data_dir)
    numeric, categorical = mp.compact_model_inputs()
    model, _ = _fit_compact_regressor(inputs, numeric, categorical, lambda _: mt.forest_regressor())
    save_model(model, path)
    return model


def score_requests(requests: DataFrame, clean: DataFrame, model: PipelineModel) -> DataFrame:
    """Completes, validates and scores requests; invalid requests get a NULL price."""
    checked = validate_requests_table(complete_requests_table(requests, clean))
    scored = model.transform(checked)
    return scored.select(
        "request_id", "is_valid",
        F.when(F.col("is_valid"), F.col("predicted_pln")).cast("double").alias("predicted_price_pln"),
    )


def run_batch_score(spark: SparkSession, data_dir: str, model_path: str, output_path: str) -> DataFrame:
    model = load_model(model_path)
    scores = score_requests(read_price_requests(spark, data_dir), clean_listings_frame(spark, data_dir), model)
    return write_parquet(scores, output_path)


def batch_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains and saves the form's model, then scores the request table with the reloaded artifact."""
    path = scratch_path(spark, "compact-model")
    train_compact_price_model(spark, data_dir, path)
    return run_batch_score(spark, data_dir, path, scratch_path(spark, "request-scores"))



# ---- Reference SQL (DuckDB) over a view named car_ads ----------------------------------------------

ABOVE_MEDIAN_LABEL_SQL = _CLEAN + """
SELECT listing_id, price_pln, CASE WHEN price_pln > (SELECT median(price_pln) FROM clean) THEN 1 ELSE 0 END AS above_median
FROM clean"""

COMPACT_FEATURE_TABLE_SQL = _CLEAN + """
SELECT listing_id, price_pln, mileage_km, power_hp, vehicle_age, brand, model_capped, fuel_type FROM clean"""

MODEL_FEATURE_TABLE_SQL = _CLEAN + """
SELECT listing_id, ln(1 + price_pln) AS log_price, production_year::DOUBLE AS production_year, mileage_km, power_hp,
       displacement_cm3, co2_emissions, doors_number::DOUBLE AS doors_number, offer_year::DOUBLE AS offer_year,
       offer_month::DOUBLE AS offer_month, vehicle_age, mileage_per_year, feature_count::DOUBLE AS feature_count,
       brand_popularity, model_popularity, is_first_owner::DOUBLE AS is_first_owner,
       registration_year::DOUBLE AS registration_year, condition, brand, model_capped, version_capped, generation_capped,
       fuel_type, drive, transmission, vehicle_type, colour, origin_country, location_capped
FROM clean"""
