"""Price models and above-median classifiers as MLlib pipelines.

Every fitted artifact is one ``PipelineModel``: a fill stage holding the training medians and
modes (a ``SQLTransformer`` of ``coalesce``), string indexers and one-hot encoders with full
blocks (an unseen category encodes as all zeros), a vector assembler, the estimator and, for
log-target models, the inverse transform. Scoring a request table is a single ``transform``.

Fitted statistics (one median or mode per input column) are collected to the driver: they are
bounded by the number of inputs and become literals of the fill stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.config import OTHER
from motorlens.models.boosting import BoostedTrees
from motorlens.models.forests import Forest
from motorlens.models.prepare import fit_medians, fit_modes, scale_stats

MAX_TREE_DEPTH = 30  # that of MLlib's deepest trees


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(v)) + "D"


@dataclass
class Preprocessing:
    """Fitted statistics of the preprocessing stages, learned on training rows only."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    scale: dict[str, tuple[float, float]] | None = None  # column -> (mean, scale)

    def fill_stage(self) -> SQLTransformer:
        parts = [f"coalesce(CAST({_quote(c)} AS DOUBLE), {_sql_literal(self.medians.get(c))}) AS {_quote('_in_' + c)}"
                 for c in self.numeric]
        parts += [f"coalesce({_quote(c)}, {_sql_literal(self.modes.get(c))}) AS {_quote('_in_' + c)}"
                  for c in self.categorical]
        return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")

    def scale_stage(self) -> SQLTransformer | None:
        if not self.scale:
            return None
        parts = [f"({_quote('_in_' + c)} - {_sql_literal(m)}) / {_sql_literal(s)} AS {_quote('_sc_' + c)}"
                 for c, (m, s) in self.scale.items()]
        return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")

    def tree_inputs(self) -> tuple[list[str], list[str]]:
        """The filled numbers and the category indices, from which trees make the one-hot slots themselves."""
        return [f"_in_{c}" for c in self.numeric], [f"_idx_{c}" for c in self.categorical]

    def stages(self) -> list:
        stages: list = [self.fill_stage()]
        scale = self.scale_stage()
        if scale is not None:
            stages.append(scale)
        num_in = [("_sc_" if self.scale and c in self.scale else "_in_") + c for c in self.numeric]
        if self.categorical:
            stages.append(StringIndexer(
                inputCols=[f"_in_{c}" for c in self.categorical], outputCols=[f"_idx_{c}" for c in self.categorical],
                handleInvalid="keep", stringOrderType="alphabetAsc",
            ))
            stages.append(OneHotEncoder(
                inputCols=[f"_idx_{c}" for c in self.categorical], outputCols=[f"_oh_{c}" for c in self.categorical],
                dropLast=True,  # the last slot is that of values unseen in training
            ))
        stages.append(VectorAssembler(
            inputCols=[*num_in, *[f"_oh_{c}" for c in self.categorical]], outputCol="features", handleInvalid="keep",
        ))
        return stages


def fit_preprocessing(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                      standardize: bool = False) -> Preprocessing:
    """Training medians, modes and (optionally) mean and population sd of the median-filled numerics."""
    medians = {r["column_name"]: r["median"] for r in fit_medians(train, numeric).collect()} if numeric else {}
    modes = {c: None for c in categorical}
    if categorical:
        modes.update({r["column_name"]: r["mode"] for r in fit_modes(train, categorical).collect()})
    prep = Preprocessing(list(numeric), list(categorical), medians, modes)
    if standardize and numeric:
        filled = train.select(*[F.coalesce(F.col(c).cast("double"), F.lit(medians[c])).alias(c) for c in numeric])
        prep.scale = {r["column_name"]: (r["mean"], r["scale"]) for r in scale_stats(filled, numeric).collect()}
    return prep


def inverse_log_stage(output: str = "predicted_pln") -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, expm1(prediction) AS {output} FROM __THIS__")


def identity_price_stage(output: str = "predicted_pln") -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, prediction AS {output} FROM __THIS__")


def cap_stage(column: str, capped: str, kept: Sequence[str]) -> SQLTransformer:
    """Adds ``capped``: the value of ``column`` when among the kept ones, else 'Other'."""
    values = ", ".join(_sql_literal(v) for v in sorted({OTHER, *kept}))
    return SQLTransformer(statement=f"SELECT *, CASE WHEN {_quote(column)} IN ({values}) THEN {_quote(column)} ELSE {_sql_literal(OTHER)} END AS {_quote(capped)} FROM __THIS__")


def fit_pipeline(train: DataFrame, prep: Preprocessing, estimator, tail: Sequence) -> PipelineModel:
    """Fits preprocessing (already learned), the estimator and the output stages as one PipelineModel."""
    if isinstance(estimator, Forest):
        estimator = estimator.reading(*prep.tree_inputs())
    return Pipeline(stages=[*prep.stages(), estimator, *tail]).fit(train)


# ---- Estimators with the published settings ----------------------------------------------------


def log_gbt(prep: Preprocessing, seed: int = 42, max_iter: int = 100, step_size: float = 0.1, max_depth: int = 5,
            min_rows_per_leaf: int = 20, max_bins: int = 255) -> BoostedTrees:
    """Gradient-boosted regression trees on log price."""
    return BoostedTrees(*prep.tree_inputs(), "log_price", max_bins, rounds=max_iter, step=step_size, depth=max_depth,
                        min_rows=min_rows_per_leaf, seed=seed)


def fit_least_squares(train: DataFrame, prep: Preprocessing, tail: Sequence) -> PipelineModel:
    """Ordinary least squares on linearly independent slots, which predict the same as all slots do.

    One-hot slots depend on each other, within a block and where one attribute follows from another, as the brand from the
    model. The distinct combinations of categories, at most the product of their vocabularies, tell which to leave out.
    """
    ready = Pipeline(stages=prep.stages()).fit(train)
    rows = ready.transform(train)
    seen = np.array(rows.select(*(f"_idx_{c}" for c in prep.categorical)).distinct().collect(), int).reshape(-1, len(prep.categorical))
    blocks = [len(labels) for s in ready.stages if isinstance(s, StringIndexerModel) for labels in s.labelsArray]
    columns = np.concatenate([np.ones((len(seen), 1)), *(x[:, None] == np.arange(n) for x, n in zip(seen.T, blocks))], axis=1).T
    basis, kept = np.empty((0, len(seen))), list(range(len(prep.numeric)))
    for slot, column in enumerate(columns, len(prep.numeric) - 1):  # the first column is the intercept
        size = np.linalg.norm(column)
        for _ in range(2):
            column = column - basis.T @ (basis @ column)
        if np.linalg.norm(column) > 1e-8 * max(size, 1):
            basis = np.vstack([basis, column / np.linalg.norm(column)])
            kept += [slot] if len(basis) > 1 else []
    slots = VectorSlicer(inputCol="features", outputCol="independent", indices=kept)
    linear = LinearRegression(labelCol="price_pln", featuresCol="independent", regParam=0.0, solver="normal", fitIntercept=True)
    fitted = linear.fit(slots.transform(rows))
    return PipelineModel(stages=[*ready.stages, slots, fitted, *tail])


def forest_regressor(seed: int = 42, num_trees: int = 7) -> Forest:
    return Forest("price_pln", trees=num_trees, depth=MAX_TREE_DEPTH, min_rows=1, seed=seed)


def boosted_regressor(prep: Preprocessing, seed: int = 42, num_trees: int = 500, max_depth: int = 6, step_size: float = 0.1,
                      row_share: float = 1.0, input_share: float = 1.0, min_child_rows: int = 1) -> BoostedTrees:
    return BoostedTrees(*prep.tree_inputs(), "price_pln", 64, rounds=num_trees, step=step_size, depth=max_depth,
                        min_rows=min_child_rows, seed=seed, row_share=row_share, input_share=input_share)


def log_forest(seed: int = 42, num_trees: int = 20, max_depth: int = 12) -> Forest:
    """A random forest on log price. All trees grow together, so a fit takes few passes over its rows."""
    return Forest("log_price", share=1 / 3, trees=num_trees, depth=max_depth, min_rows=2, seed=seed)


def logistic(n_train: int, c: float = 1.0, max_iter: int = 1000) -> LogisticRegression:
    """L2-penalised logistic regression: ½‖w‖² + C·Σ log-loss, as MLlib's mean loss + (1/(C·n))/2 ‖w‖²."""
    return LogisticRegression(labelCol="label", featuresCol="features", maxIter=max_iter,
                              regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0, standardization=False,
                              fitIntercept=True, tol=1e-10, family="binomial")


def forest_classifier(seed: int = 42, num_trees: int = 400) -> Forest:
    return Forest("label", classes=True, share="sqrt", trees=num_trees, depth=MAX_TREE_DEPTH, min_rows=1, seed=seed)


def boosted_classifier(prep: Preprocessing, seed: int = 42, num_trees: int = 500, max_depth: int = 6, step_size: float = 0.05,
                       row_share: float = 0.8, input_share: float = 0.8) -> BoostedTrees:
    return BoostedTrees(*prep.tree_inputs(), "label", 64, logistic=True, rounds=num_trees, step=step_size, depth=max_depth,
                        min_rows=1, seed=seed, row_share=row_share, input_share=input_share)


# ---- Reading fitted models -------------------------------------------------------------------


def estimator_stage(model: PipelineModel):
    from pyspark.ml.base import Model

    preds = [s for s in model.stages if hasattr(s, "featureImportances") or hasattr(s, "coefficients")]
    return preds[-1] if preds else [s for s in model.stages if isinstance(s, Model)][-1]


def slot_feature_names(model: PipelineModel, prep: Preprocessing) -> list[str]:
    """Names of the assembled slots from the fitted indexer's labels: 'num__c', then 'cat__c_value'."""
    names = [f"num__{c}" for c in prep.numeric]
    indexers = [s for s in model.stages if s.__class__.__name__ == "StringIndexerModel"]
    if indexers:
        for c, labels in zip(prep.categorical, indexers[0].labelsArray):
            names.extend(f"cat__{c}_{v}" for v in labels)
    return names


def probability_column() -> F.Column:
    return vector_to_array(F.col("probability"))[1]
