"""K-means clustering on a numeric array column."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.functions.draws import DEFAULT_SEED
from tablewright.operators.learning.kernels import map_rows, sum_over_rows

# Initialization samples candidate centroids. With few distinct points it can miss some, so retry with more steps.
_KMEANS_INIT_STEPS = (2, 25)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids]
    ).argmin(axis=1)


def _compute_cluster_means(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of non-empty clusters and the exact mean of each cluster's points."""

    def compute_partial_sums(batch: np.ndarray) -> np.ndarray:
        return np.eye(len(centroids))[
            _find_nearest_centroids(batch, centroids)
        ].T @ np.column_stack([np.ones(len(batch)), batch])

    sums = sum_over_rows(
        points, compute_partial_sums, (len(centroids), 1 + centroids.shape[1])
    )
    non_empty = sums[:, 0] > 0
    return centroids[non_empty], sums[non_empty, 1:] / sums[non_empty, :1]


def _fit_kmeans(
    points: DataFrame, num_clusters: int, tolerance: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    vectors = points.select(array_to_vector(points[0]).alias("features"))
    for init_steps in _KMEANS_INIT_STEPS:
        model = KMeans(
            k=num_clusters, initSteps=init_steps, tol=tolerance, maxIter=300, seed=seed
        ).fit(vectors)
        centroids, means = _compute_cluster_means(
            points, np.array(model.clusterCenters())
        )
        if len(centroids) == num_clusters:
            break
    return centroids, means


def with_clusters(
    df: DataFrame,
    features_col: str,
    num_clusters: int = 5,
    tolerance: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each point's ``squared_length``, 1-based ``cluster_no`` and ``squared_distance`` to its cluster's mean.

    Fitting stops once no centroid moves farther than ``tolerance``. ``df`` is scanned several times.
    """
    centroids, means = (
        (None, None)
        if df.isEmpty()
        else _fit_kmeans(df.select(features_col), num_clusters, tolerance, seed)
    )

    def assign_clusters(points: np.ndarray) -> np.ndarray:
        labels = _find_nearest_centroids(points, centroids)
        return np.column_stack(
            [
                np.square(points).sum(axis=1),
                labels + 1,
                np.square(points - means[labels]).sum(axis=1),
            ]
        )

    assignment = col("_placed")
    output_cols = {
        "squared_length": assignment[0],
        "cluster_no": assignment[1].cast("int"),
        "squared_distance": assignment[2],
    }
    return (
        df.withColumn("_placed", map_rows(assign_clusters, col(features_col)))
        .withColumns(output_cols)
        .drop("_placed")
    )
