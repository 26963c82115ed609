"""Price ranges, held-out prices and exact quantiles by their laws."""

import numpy as np
import pytest
from motorlens.models.jobs import load_model, model_inputs
from motorlens.models.prepare import fit_medians
from motorlens.operators.distributions import column_quantiles


def test_exact_quantiles_of_columns(spark):
    rnd = np.random.default_rng(2)
    columns = {"many": rnd.normal(size=5000).tolist(), "few": rnd.integers(0, 3, 5000).astype(float).tolist(), "hot": [7.0] * 4000 + list(map(float, range(1000))),
               "gaps": [None] * 4997 + [1.0, 2.0, 4.0], "empty": [None] * 5000}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)).repartition(7)
    qs = [0.0, 0.05, 0.25, 0.5, 0.995, 1.0]
    got = {r["column_name"]: r["quantiles"] for r in column_quantiles(df, list(columns), qs).collect()}
    for name, values in columns.items():
        known = [v for v in values if v is not None]
        assert got[name] == (pytest.approx(np.quantile(known, qs)) if known else None)
    assert {r["column_name"]: r["median"] for r in fit_medians(df, ["gaps", "empty"]).collect()} == {"gaps": 2, "empty": None}
