"""Feature correlations, and PCA of the standardised numeric and one-hot census features, fitted on all rows."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, get, lit

from tablewright.functions.core import column, safe_divide, unpivot_values
from tablewright.operators.catalog.entries import TableAnnotations
from tablewright.operators.learning.clustering import with_clusters
from tablewright.operators.learning.correlations import Correlations
from tablewright.operators.learning.features import FeatureSpace
from tablewright.operators.learning.pca import (
    MAX_COMPONENTS,
    PrincipalComponents,
    compute_anomaly_thresholds,
    count_components_needed,
)
from tablewright.operators.learning.semantic import SemanticEncoding
from tablewright.operators.learning.separability import (
    SILHOUETTE_TOLERANCE,
    compute_silhouette_scores,
)
from tablewright.operators.learning.targets import fit_targets
from tablewright.plans import census
from tablewright.session import (
    run_concurrently,
    create_local_df,
    materialize,
    repartition_small_scan,
)
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import read_with_inferred_schema, read_table

NUM_TOP_COMPONENTS = 10
VARIANCE_PERCENTAGES = (80, 90, 95, 99)
PLOTTED_TARGETS = [
    task.name for task in census.TASKS.values() if task.task_type != "categorical"
]
COMPONENTS_PER_TARGET = MappingProxyType(
    {"is_senior": 2, "high_earner": 10, "work_sector": 5}
)

_ANOMALY_SCORE_COLS = ["distance", "reconstruction_error"]


def _fit_pca(
    people_df: DataFrame, num_components: int = MAX_COMPONENTS
) -> PrincipalComponents:
    return PrincipalComponents.fit(
        people_df, census.fit_feature_space(people_df), num_components
    )


def _plot_axis_columns() -> dict[str, Column]:
    return {f"component_{axis + 1}": get("scores", axis) for axis in range(2)}


def _cluster_features(
    spark: SparkSession, components: PrincipalComponents, num_clusters: int
) -> DataFrame:
    return with_clusters(
        components.leading(NUM_TOP_COMPONENTS).feature_points(spark),
        "loadings",
        num_clusters,
    ).drop("loadings")


def _compute_target_silhouettes(
    points_df: DataFrame, components: PrincipalComponents, **accuracy
) -> DataFrame:
    num_dimensions = min(
        NUM_TOP_COMPONENTS, components.count, components.space.width - 1
    )
    return compute_silhouette_scores(
        points_df,
        census.KEY_COL,
        "scores",
        num_dimensions,
        fit_targets(points_df, census.CLASSIFICATION_TASKS),
        **accuracy,
    )


def _compute_separability(people_df: DataFrame, **accuracy) -> DataFrame:
    components = _fit_pca(people_df, NUM_TOP_COMPONENTS)
    scored_df = components.with_scores(
        census.with_targets(repartition_small_scan(people_df))
    )
    points_df = materialize(
        scored_df.select(
            census.KEY_COL,
            "scores",
            *[task.name for task in census.CLASSIFICATION_TASKS],
        )
    )
    return _compute_target_silhouettes(points_df, components, **accuracy)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise covariance and correlation of all numeric and one-hot features."""
    people_df = census.read_people(spark, data_dir)
    return Correlations.measure(people_df, census.fit_feature_space(people_df)).pairs()


def catalog_feature_correlations(
    spark: SparkSession, data_dir: str, table_name: str = "customer_transactions"
) -> DataFrame:
    """Compute the pairwise covariance and correlation of the features and targets the catalog lists for a table.

    Columns of every semantic type are included, encoded as they are for model training. Rows are deduplicated first.
    """
    df = read_with_inferred_schema(spark, data_dir, table_name)
    annotations = TableAnnotations.load(
        read_table(spark, data_dir, "column_catalog"), table_name, df.columns
    )
    selected_cols = [
        *annotations.columns(purpose="feature"),
        *annotations.columns(purpose="target"),
    ]
    stypes = {
        name: stype
        for name in selected_cols
        if (stype := annotations.entries[name]["stype"])
    }
    deduplicated_df = materialize(df.distinct().select(*map(column, stypes)))
    encoded_df, numeric_cols, categorical_cols = SemanticEncoding.fit(
        deduplicated_df, stypes
    ).expand(deduplicated_df)
    return Correlations.measure(
        encoded_df, FeatureSpace.fit(encoded_df, numeric_cols, categorical_cols)
    ).pairs()


def pca_explained_variance(
    spark: SparkSession, data_dir: str, components: int = MAX_COMPONENTS
) -> DataFrame:
    """Compute the individual and cumulative explained variance of each principal component."""
    return _fit_pca(census.read_people(spark, data_dir), components).explained_variance(
        spark
    )


def pca_components_needed(
    spark: SparkSession,
    data_dir: str,
    percentages: tuple[int, ...] = VARIANCE_PERCENTAGES,
) -> DataFrame:
    """Find the minimum number of components needed to explain each variance percentage, using the full spectrum."""
    people_df = census.read_people(spark, data_dir)
    feature_space = census.fit_feature_space(people_df)
    variances = Correlations.measure(people_df, feature_space).spectrum()
    rows = [
        (
            percent,
            count_components_needed(feature_space, variances, percent / 100),
            feature_space.width,
        )
        for percent in percentages
    ]
    return create_local_df(
        spark, rows, "variance_percent int, component_count int, feature_count int"
    )


def pca_scatter_density(
    spark: SparkSession, data_dir: str, cell_size: float = 0.25
) -> DataFrame:
    """Bin the first two component scores into a grid for plotting, with the row count and six target means per cell."""
    people_df = census.read_people(spark, data_dir)
    scored_df = _fit_pca(people_df, 2).with_scores(census.with_targets(people_df))
    bin_exprs = [
        (floor(score / cell_size) * cell_size).alias(name)
        for name, score in _plot_axis_columns().items()
    ]
    mean_exprs = [avg(name).alias(f"mean_{name}") for name in PLOTTED_TARGETS]
    return scored_df.groupBy(*bin_exprs).agg(F.count("*").alias("people"), *mean_exprs)


def pca_top_loadings(
    spark: SparkSession,
    data_dir: str,
    components: int = NUM_TOP_COMPONENTS,
    num_features: int = 10,
) -> DataFrame:
    """Return the features that contribute most to each of the leading components."""
    return _fit_pca(census.read_people(spark, data_dir), components).top_loadings(
        spark, num_features
    )


def pca_features_per_target(
    spark: SparkSession,
    data_dir: str,
    components: Mapping[str, int] = COMPONENTS_PER_TARGET,
) -> DataFrame:
    """Fit PCA once and return each person's scores, truncated to the component count configured for each target."""
    people_df = census.read_people(spark, data_dir)
    scored_df = _fit_pca(people_df, max(components.values())).with_scores(people_df)
    scores_by_target = {
        name: F.slice("scores", 1, num_components)
        for name, num_components in components.items()
    }
    return scored_df.select(
        census.KEY_COL,
        unpivot_values(scores_by_target, "target_name", "scores", "array<double>"),
    )


def pca_feature_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster the features by their loadings on the first ten components."""
    return _cluster_features(
        spark,
        _fit_pca(census.read_people(spark, data_dir), NUM_TOP_COMPONENTS),
        num_clusters,
    )


def pca_row_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster all census rows with k-means on the first ten component scores."""
    people_df = census.read_people(spark, data_dir)
    components = _fit_pca(people_df, NUM_TOP_COMPONENTS)
    scored_df = components.with_scores(
        repartition_small_scan(people_df, components.space.row_count)
    )
    points_df = materialize(scored_df.select(census.KEY_COL, "scores"))
    return with_clusters(points_df, "scores", num_clusters, tolerance=0.01).drop(
        "scores"
    )


def target_separability(
    spark: SparkSession, data_dir: str, tolerance: float = SILHOUETTE_TOLERANCE
) -> DataFrame:
    """Estimate each classification target's Euclidean silhouette score for 2 to 10 components.

    Checks the estimates against ``tolerance`` and reports the best component count.
    """
    return _compute_separability(
        census.read_people(spark, data_dir), tolerance=tolerance
    )


def target_separability_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classification target's exact squared Euclidean silhouette score for 2 to 10 components.

    Also reports the best component count.
    """
    return _compute_separability(census.read_people(spark, data_dir), squared=True)


def pca_anomalies(
    spark: SparkSession, data_dir: str, quantile: float = 0.95
) -> DataFrame:
    """Flag rows whose distance from the centroid in PCA space or reconstruction error exceeds the given quantile."""
    people_df = census.read_people(spark, data_dir)
    anomaly_scores_df = materialize(
        _fit_pca(people_df)
        .with_distances(people_df)
        .select(census.KEY_COL, *_ANOMALY_SCORE_COLS)
    )
    distance_threshold, error_threshold = compute_anomaly_thresholds(
        anomaly_scores_df, _ANOMALY_SCORE_COLS, quantile
    )
    return anomaly_scores_df.select(
        census.KEY_COL,
        "distance",
        distance_threshold.alias("distance_threshold"),
        (col("distance") > distance_threshold).alias("is_distance_anomaly"),
        "reconstruction_error",
        error_threshold.alias("error_threshold"),
        (col("reconstruction_error") > error_threshold).alias("is_error_anomaly"),
    )


def pca_analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anomaly_quantile: float = 0.95,
    num_clusters: int = 5,
) -> DataFrame:
    """Run the full analysis from a single PCA fit and projection, and return summary statistics.

    Writes the fitted components, per-person scores, top loadings, target separability,
    scatter plot data, feature clusters and anomalies.
    """
    people_df = census.read_people(spark, data_dir)
    components = _fit_pca(people_df)
    outputs = OutputFolder.for_job(spark, "pca_analysis_report", output_dir)

    def write_anomalies(anomaly_scores_df: DataFrame) -> DataFrame:
        (threshold,) = compute_anomaly_thresholds(
            anomaly_scores_df, ["distance"], anomaly_quantile
        )
        anomalies_df = outputs.write_table(
            "anomalies", anomaly_scores_df.filter(col("distance") > threshold)
        )
        return anomalies_df.agg(
            threshold.alias("anomaly_threshold"), F.count("*").alias("anomaly_count")
        )

    def write_scatter_and_separability(scored_df: DataFrame) -> None:
        # Slice and materialize once: Parquet can't read part of an array, so every scan would decode all the scores.
        leading_scores = F.slice("scores", 1, NUM_TOP_COMPONENTS).alias("scores")
        points_df = materialize(
            scored_df.select(census.KEY_COL, leading_scores, *census.TASKS)
        )
        scatter_df = points_df.withColumns(_plot_axis_columns()).select(
            census.KEY_COL, *PLOTTED_TARGETS, *_plot_axis_columns()
        )
        run_concurrently(
            spark,
            lambda: outputs.write_table("scatter", scatter_df),
            lambda: outputs.write_table(
                "separability", _compute_target_silhouettes(points_df, components)
            ),
        )

    def project_and_analyse() -> DataFrame:
        projected_df = components.with_distances(
            census.with_targets(repartition_small_scan(people_df))
        )
        scored_df = outputs.write_table(
            "scores",
            projected_df.select(
                census.KEY_COL, "scores", *_ANOMALY_SCORE_COLS, *census.TASKS
            ),
        )
        return run_concurrently(
            spark,
            lambda: write_anomalies(
                scored_df.select(census.KEY_COL, *_ANOMALY_SCORE_COLS)
            ),
            lambda: write_scatter_and_separability(scored_df),
        )[0]

    anomaly_stats_df, *_ = run_concurrently(
        spark,
        project_and_analyse,
        lambda: components.save(spark, outputs.new_version("components")),
        lambda: outputs.write_table(
            "top_loadings", components.leading(NUM_TOP_COMPONENTS).top_loadings(spark)
        ),
        lambda: outputs.write_table(
            "feature_clusters", _cluster_features(spark, components, num_clusters)
        ),
    )
    feature_space = components.space
    counts = {
        "feature_count": feature_space.width,
        "indicator_count": feature_space.width - len(feature_space.numeric),
        "component_count": components.count,
    }
    for percent in VARIANCE_PERCENTAGES:
        counts[f"components_{percent}"] = count_components_needed(
            feature_space, components.variances, percent / 100
        )
    return anomaly_stats_df.select(
        lit(feature_space.row_count).cast("bigint").alias("row_count"),
        *[lit(count).cast("int").alias(name) for name, count in counts.items()],
        "*",
        safe_divide(100 * col("anomaly_count"), lit(feature_space.row_count)).alias(
            "anomaly_percent"
        ),
    )
