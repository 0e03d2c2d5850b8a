"""Tests that random forests trained on packed rows (the large-table path) learn the same tasks as MLlib forests."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tablewright.operators.learning import forests, models
from tablewright.operators.learning.features import FeatureSpace
from tablewright.operators.learning.models import ForestModel, Trainer
from tablewright.operators.learning.table_models import fit_table_models
from tablewright.operators.learning.targets import Task

STYPES = {"size": "numerical", "kind": "categorical", "tags": "multicategorical"}
TASKS = [
    Task("clash", "binary"),
    Task("tier", "categorical", hidden=("kind",)),
    Task("worth", "regression"),
]


def test_large_table_forest_fits_all_task_types_without_sparse_vectors(
    spark, monkeypatch
):
    features_df = spark.range(0, 3000, 1, 2).selectExpr(
        "id % 64 AS size",
        "cast(nullif(id % 5, 4) AS string) AS kind",
        "slice(array('red', 'blue'), 1, cast(id % 3 AS int)) AS tags",
        "if(id < 2560, 'train', 'val') AS subset",
    )
    df = features_df.selectExpr(
        "*",
        "(kind <=> '1') != (size >= 48) AS clash",
        "concat('tier ', size(tags)) AS tier",
        "abs(size - 32) + if(kind <=> '2', 20, 0) AS worth",
    )
    monkeypatch.setattr(models, "MAX_CACHED_CELLS", 0)
    monkeypatch.delattr(FeatureSpace, "with_sparse_input")
    fitted_models = fit_table_models(df, STYPES, TASKS, Trainer("forest"))
    binary, multiclass, regression = [
        fitted.predict(df.where(col("subset") == "val")).toPandas()
        for fitted in fitted_models
    ]
    assert all(isinstance(fitted.model, ForestModel) for fitted in fitted_models)
    assert (binary.predicted == binary.clash).mean() > 0.97 and (
        multiclass.predicted == multiclass.tier
    ).all()
    assert (
        (regression.predicted - regression.worth) ** 2
    ).mean() < 0.1 * regression.worth.var()
    assert fitted_models[1].model.column_importances()["tags:value"] > 0.9


def test_forest_applies_sample_weights_and_supports_multiple_passes_per_level(
    spark, monkeypatch
):
    df = spark.range(0, 4000, 1, 2).selectExpr(
        "id % 4 AS x", "id % 4 + int(id % 8 < 4) AS y", "1 + 2 * (y - x) AS w"
    )
    space = FeatureSpace.fit(df, ["x"], [])
    monkeypatch.setattr(forests, "MAX_DEPTH", 2)
    single_pass_forest = forests.Forest.fit(df, space, "y", 0, "w")
    monkeypatch.setattr(forests, "_PASS_CELLS", 1500)
    inputs = (np.arange(4.0)[:, None] - space.numeric[0].mean) * (
        1 / space.numeric[0].deviation
    )
    assert single_pass_forest.predict(inputs).ravel() == pytest.approx(
        np.arange(4) + 0.75, abs=0.03
    )
    assert (
        forests.Forest.fit(df, space, "y", 0, "w").leaves.tolist()
        == single_pass_forest.leaves.tolist()
    )
