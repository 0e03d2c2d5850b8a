"""Tests that encodings, PCA and models retain every category of a high-cardinality column."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, size

from tablewright.operators.relational import joins
from tablewright.plans.components import jobs as components
from tablewright.plans.features import jobs as features
from tablewright.plans.training import jobs as training
from tests.tables import add_file, read_rows
from tests.test_components import brute_force_pca, collect_sorted_by_person


def write_high_cardinality_census(
    source_dir, output_dir, num_places: int, rows: int = 10_000
) -> str:
    """Write census data with `num_places` synthetic birthplaces, skewed to low IDs, and a label derived from them."""
    people = read_rows(source_dir, "census_people")[:rows]
    rng = np.random.default_rng(0)
    place_ids = rng.permutation(
        np.append(
            np.arange(num_places), num_places * rng.random(rows - num_places) ** 1.5
        ).astype(int)
    )
    columns = {name: people[name] for name in people.column_names}
    columns |= {
        "c_feature_7": [f"place {i}" for i in place_ids],
        "target_col": (place_ids % 2).astype(np.int32),
    }
    add_file(output_dir, "census_people", pa.table(columns))
    add_file(output_dir, "column_catalog", read_rows(source_dir, "column_catalog"))
    return str(output_dir)


@pytest.fixture(scope="module")
def widest_dir(medium_dir, tmp_path_factory):
    return write_high_cardinality_census(
        medium_dir, tmp_path_factory.mktemp("widest"), 6000
    )


def test_models_learn_from_high_cardinality_feature_without_broadcast(
    spark, medium_dir, tmp_path, monkeypatch
):
    data_dir = write_high_cardinality_census(medium_dir, tmp_path, 300)
    multitask = (
        training.multitask_four_target_run(spark, data_dir)
        .where("task_name = 'income_category'")
        .toPandas()
    )
    assert (multitask.label_class == multitask.predicted_class).mean() > 0.98
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 5000)
    single_task = training.annotated_model_run(spark, data_dir).toPandas()
    assert (single_task.label == single_task.predicted).mean() > 0.98


def test_iterative_pca_matches_dense_pca(spark, medium_dir, tmp_path):
    data_dir = write_high_cardinality_census(medium_dir, tmp_path, 700, rows=2000)
    actual = collect_sorted_by_person(components.pca_anomalies(spark, data_dir))
    expected = brute_force_pca(data_dir)
    assert np.allclose(actual.distance, np.square(expected.scores).sum(axis=1))


def test_dense_encodings_include_all_one_hot_features(spark, widest_dir):
    nonzeros = size(array_remove(F.slice("features", 7, 9000), 0.0))
    one_hot = features.onehot_feature_matrix(spark, widest_dir).where(
        "person_id % 50 = 0"
    )
    ((width, counts_match),) = (
        one_hot.select(size("features"), nonzeros == col("active_count"))
        .distinct()
        .collect()
    )
    assert counts_match and 6000 < width == len(
        features.standardized_features(spark, widest_dir).first().features
    )


def test_pca_and_multitask_training_handle_thousands_of_one_hot_features(
    spark, widest_dir
):
    variances = components.pca_explained_variance(
        spark, widest_dir, components=5
    ).toPandas()
    assert (
        variances.variance.is_monotonic_decreasing
        and (variances.variance / variances.variance_ratio > 6000).all()
    )
    history = (
        training.multitask_loss_history(spark, widest_dir)
        .where("task_name = 'is_senior'")
        .toPandas()
    )
    assert (
        history.total_train_loss.is_monotonic_decreasing
        and history.val_loss.min() < 0.2
    )
