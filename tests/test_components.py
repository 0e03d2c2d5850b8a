"""Tests for PCA, clustering, silhouette scores and anomaly detection, using NumPy on the full table as the reference."""

import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tablewright.operators.learning import separability
from tablewright.operators.learning.clustering import with_clusters
from tablewright.operators.learning.pca import PrincipalComponents
from tablewright.operators.learning.targets import Task, fit_targets
from tablewright.plans import census, load_equivalent_sql
from tablewright.plans.components import jobs
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import CENSUS_CATEGORICAL, CENSUS_NUMERIC
from tests.comparison import assert_same_rows, records, run_sql
from tests.tables import add_file, read_rows


def brute_force_pca(data_dir):
    people = read_rows(data_dir, "census_people").to_pandas().sort_values("person_id")
    numeric_features = people[list(CENSUS_NUMERIC)].astype(float)
    one_hot_features = pd.get_dummies(people[list(CENSUS_CATEGORICAL)], dtype=float)
    features = pd.concat(
        [numeric_features.fillna(numeric_features.mean()), one_hot_features], axis=1
    )
    standardized = (
        ((features - features.mean()) / features.std(ddof=0)).fillna(0).to_numpy()
    )
    _, singular_values, components = np.linalg.svd(standardized, full_matrices=False)
    components *= np.sign(
        components[np.arange(len(components)), np.abs(components).argmax(axis=1)]
    )[:, None]
    return SimpleNamespace(
        standardized=standardized,
        variances=singular_values**2 / len(people),
        loadings=pd.DataFrame(components[:50].T, index=features.columns),
        scores=standardized @ components[:50].T,
    )


def brute_force_silhouettes(data_dir, power):
    scores = brute_force_pca(data_dir).scores
    targets = (
        run_sql(load_equivalent_sql("derived_targets"), data_dir)
        .to_pandas()
        .sort_values("person_id")
    )
    squared_distances = np.subtract.outer(scores[:, 0], scores[:, 0]) ** 2
    silhouettes = {}
    for num_components in range(2, 11):
        squared_distances += (
            np.subtract.outer(
                scores[:, num_components - 1], scores[:, num_components - 1]
            )
            ** 2
        )
        distances = squared_distances ** (power / 2)
        for task in census.CLASSIFICATION_TASKS:
            membership = pd.get_dummies(targets[task.name]).to_numpy()
            has_label = membership.any(axis=1)
            class_sizes = membership.sum(axis=0)
            distance_sums = (distances @ membership)[has_label]
            class_mask = membership[has_label]
            intra_dist = distance_sums[class_mask] / np.maximum(
                class_mask @ class_sizes - 1, 1
            )
            inter_dist = np.where(class_mask, np.inf, distance_sums / class_sizes).min(
                axis=1
            )
            silhouettes[task.name, num_components] = np.mean(
                (class_mask @ class_sizes > 1)
                * (inter_dist - intra_dist)
                / np.maximum(intra_dist, inter_dist)
            )
    return silhouettes


@pytest.fixture(scope="module")
def expected(awkward_dir):
    return brute_force_pca(awkward_dir)


def collect_sorted_by_person(df):
    return df.toPandas().sort_values("person_id", ignore_index=True)


def test_explained_variance(spark, awkward_dir, expected):
    actual = jobs.pca_explained_variance(spark, awkward_dir).toPandas()
    assert actual.variance.to_numpy() == pytest.approx(expected.variances[:50])
    cumulative_ratios = expected.variances.cumsum() / expected.variances.sum()
    assert actual.cumulative_ratio.to_numpy() == pytest.approx(cumulative_ratios[:50])
    components_needed = jobs.pca_components_needed(spark, awkward_dir).toPandas()
    assert list(components_needed.component_count) == list(
        np.searchsorted(cumulative_ratios, components_needed.variance_percent / 100) + 1
    )


def test_scatter_density_counts_all_rows(spark, awkward_dir, expected):
    actual = jobs.pca_scatter_density(spark, awkward_dir, cell_size=1.0).collect()
    cell_counts = Counter(map(tuple, np.floor(expected.scores[:, :2])))
    assert {
        (row.component_1, row.component_2): row.people for row in actual
    } == cell_counts
    targets = collect_sorted_by_person(
        census.with_targets(census.read_people(spark, awkward_dir))
    )[jobs.PLOTTED_TARGETS]
    cell_means = targets.groupby(list(np.floor(expected.scores[:, :2]).T)).mean()
    assert np.allclose(
        np.array(sorted(actual), float)[:, 3:], cell_means, equal_nan=True
    )


def test_top_loadings(spark, awkward_dir, expected):
    actual = jobs.pca_top_loadings(spark, awkward_dir).toPandas()
    for component in range(10):
        expected_top = expected.loadings[component].abs().nlargest(10)
        actual_top = actual[actual.component_no == component + 1]
        assert list(actual_top.loading_rank) == list(range(1, 11))
        assert actual_top.abs_loading.to_numpy() == pytest.approx(
            expected_top.to_numpy()
        )
        assert expected.loadings[component][
            actual_top.feature_name
        ].abs().to_numpy() == pytest.approx(expected_top.to_numpy())


def test_scores_per_target(spark, awkward_dir, expected):
    actual = collect_sorted_by_person(jobs.pca_features_per_target(spark, awkward_dir))
    for name, num_components in jobs.COMPONENTS_PER_TARGET.items():
        assert np.allclose(
            np.stack(actual.scores[actual.target_name == name]),
            expected.scores[:, :num_components],
        )


def test_anomalies(spark, awkward_dir, expected):
    actual = collect_sorted_by_person(jobs.pca_anomalies(spark, awkward_dir))
    distances = np.square(expected.scores).sum(axis=1)
    errors = np.square(
        expected.standardized - expected.scores @ expected.loadings.to_numpy().T
    ).sum(axis=1)
    assert np.allclose(actual.distance, distances) and np.allclose(
        actual.reconstruction_error, errors
    )
    assert np.allclose(
        actual[["distance_threshold", "error_threshold"]],
        np.percentile([distances, errors], 95, axis=1),
    )
    assert (
        actual.is_distance_anomaly == (distances > np.percentile(distances, 95))
    ).all()
    assert (actual.is_error_anomaly == (errors > np.percentile(errors, 95))).all()


def nearest_centroid_fraction(assignments, points):
    assert set(assignments.cluster_no) == {1, 2, 3, 4, 5}
    centroids = np.stack(
        [
            points[assignments.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(1, 6)
        ]
    )
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.allclose(assignments.squared_length, np.square(points).sum(axis=1))
    assert np.allclose(
        assignments.squared_distance,
        distances[np.arange(len(points)), assignments.cluster_no - 1],
    )
    return (assignments.squared_distance <= distances.min(axis=1) + 1e-9).mean()


def test_row_clusters_have_converged(spark, awkward_dir, expected):
    assert (
        nearest_centroid_fraction(
            collect_sorted_by_person(jobs.pca_row_clusters(spark, awkward_dir)),
            expected.scores[:, :10],
        )
        > 0.99
    )


def test_feature_clusters_have_converged(spark, awkward_dir, expected):
    assignments = jobs.pca_feature_clusters(spark, awkward_dir).toPandas()
    assert (
        nearest_centroid_fraction(
            assignments,
            expected.loadings.loc[assignments.feature_name].to_numpy()[:, :10],
        )
        == 1
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_low_cardinality_input_yields_one_cluster_per_distinct_point(spark, distinct):
    points_df = spark.range(200 * distinct, numPartitions=2).selectExpr(
        f"array(pow(100, id % {distinct or 1})) AS point"
    )
    assert {
        row.cluster_no for row in with_clusters(points_df, "point").collect()
    } == set(range(1, distinct + 1))


def assert_silhouettes(result_df, expected_scores, tolerance):
    actual = result_df.toPandas()
    actual_scores = actual.set_index(
        ["target_name", "component_count"]
    ).silhouette.to_dict()
    assert actual_scores == pytest.approx(expected_scores, abs=tolerance)
    assert list(actual.index[actual.is_best]) == sorted(
        actual.groupby("target_name").silhouette.idxmax()
    )


def test_squared_silhouettes_are_exact(spark, awkward_dir):
    expected_scores = brute_force_silhouettes(awkward_dir, 2)
    assert_silhouettes(
        jobs.target_separability_squared(spark, awkward_dir), expected_scores, 1e-9
    )


@pytest.mark.parametrize(
    ("rows", "shared_by_a_third", "error"),
    [
        (40, (), 1e-4),
        (2500, (), 0.005),
        (2500, CENSUS_CATEGORICAL, 0.005),
        (2500, (*CENSUS_CATEGORICAL, *CENSUS_NUMERIC, "target_col"), 0.005),
    ],
)
def test_euclidean_silhouettes_are_within_tolerance(
    spark, medium_dir, tmp_path, rows, shared_by_a_third, error
):
    people = read_rows(medium_dir, "census_people")[:rows]
    skewed_people = people.take([5 if i % 3 == 0 else i for i in range(rows)])
    columns = {
        name: (skewed_people if name in shared_by_a_third else people)[name]
        for name in people.column_names
    }
    add_file(tmp_path, "census_people", pa.table(columns))
    assert_silhouettes(
        jobs.target_separability(spark, str(tmp_path)),
        brute_force_silhouettes(tmp_path, 1),
        error,
    )


def test_pca_report_summary_and_saved_outputs(spark, awkward_dir, expected, tmp_path):
    (report,) = jobs.pca_analysis_report(spark, awkward_dir, tmp_path).collect()
    cumulative_ratios = expected.variances.cumsum() / expected.variances.sum()
    assert (report.row_count, report.feature_count) == expected.standardized.shape
    assert (report.components_80, report.components_99) == (
        np.searchsorted(cumulative_ratios, 0.8) + 1,
        None,
    )
    assert report.anomaly_threshold == pytest.approx(
        np.percentile(np.square(expected.scores).sum(axis=1), 95)
    )
    outputs = OutputFolder(spark, tmp_path)
    row_counts = {
        "scatter": report.row_count,
        "anomalies": report.anomaly_count,
        "feature_clusters": report.feature_count,
    }
    for name, row_count in (
        row_counts | {"top_loadings": 100, "separability": 54}
    ).items():
        assert outputs.read_table(name).count() == row_count
    loaded_model = PrincipalComponents.load(spark, outputs.latest("components"))
    rescored_df = loaded_model.with_scores(
        census.read_people(spark, awkward_dir)
    ).select("person_id", "scores")
    assert_same_rows(outputs.read_table("scores"), records(rescored_df))


def test_silhouette_approximation_meets_tighter_tolerance(spark, small_dir):
    result_df = jobs.target_separability(spark, small_dir, tolerance=5e-5)
    assert_silhouettes(result_df, brute_force_silhouettes(small_dir, 1), 5e-5)


def test_catalog_feature_correlations_include_array_columns(spark, small_dir):
    actual = jobs.catalog_feature_correlations(
        spark, small_dir, "legacy_customers"
    ).toPandas()
    customers = read_rows(small_dir, "legacy_customers").to_pandas()
    tags = (
        pd.get_dummies(customers.tags.explode(), prefix="tags:value")
        .groupby(level=0)
        .max()
    )
    reference = (
        customers[["debt", "var_2"]]
        .astype(float)
        .add_suffix(":value")
        .join(tags.astype(float))
    )
    reference = reference.fillna(reference.mean()).corr().stack()
    joined = actual.join(
        reference.rename("wanted"), on=["feature_a", "feature_b"], how="inner"
    )
    assert 2 * len(joined) > len(reference) > 100 and np.allclose(
        joined.correlation, joined.wanted
    )


def test_pca_report_scans_stored_scores_once(spark, small_dir, monkeypatch):
    df_class, query_plans = type(spark.range(0)), []

    def capture_plan(action):
        def wrapper(df):
            query_plans.append(
                spark._jvm.PythonSQLUtils.explainString(
                    df._jdf.queryExecution(), "formatted"
                )
            )
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    monkeypatch.setattr(df_class, "collect", capture_plan(df_class.collect))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    jobs.pca_analysis_report(spark, small_dir)
    assert len(re.findall(r"ReadSchema: .*scores:array", "\n".join(query_plans))) == 1


@pytest.fixture
def odd_points(spark):
    """Return points that each appear twice, some with a null key or label, along with their fitted targets."""
    points_df = (
        spark.range(0, 3000, 1, 2)
        .selectExpr("id div 2 AS n")
        .selectExpr(
            "nullif(n, 7) AS key",
            "array(n % 3 + sin(n), cos(3 * n), sin(7 * n)) AS place",
            "if(n % 5 = 0, NULL, n % 3) AS kind",
            "cast(NULL AS string) AS unknown",
        )
    )
    return points_df, fit_targets(
        points_df, [Task("kind", "categorical"), Task("unknown", "categorical")]
    )


def test_silhouette_computation_scans_input_three_times(spark, odd_points):
    (points_df, targets), rows_read = odd_points, spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    result_df = separability.compute_silhouette_scores(
        points_df.mapInArrow(count_rows, points_df.schema), "key", "place", 3, targets
    )
    assert rows_read.value == 3 * 3000
    assert {(row.target_name, row.row_count) for row in result_df.collect()} == {
        ("kind", 2400),
        ("unknown", 0),
    }


def test_presampling_landmarks_does_not_change_silhouettes(
    odd_points, monkeypatch, caplog
):
    points_df, targets = odd_points
    with caplog.at_level("INFO", separability.logger.name):
        presampled_scores = records(
            separability.compute_silhouette_scores(
                points_df, "key", "place", 3, targets, tolerance=5e-5
            )
        )
    assert caplog.text.count("the silhouettes are within") > 1
    monkeypatch.setattr(separability, "_DRAWN_AHEAD", 1)
    assert presampled_scores == records(
        separability.compute_silhouette_scores(
            points_df, "key", "place", 3, targets, tolerance=5e-5
        )
    )
