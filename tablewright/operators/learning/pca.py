"""Principal component analysis (PCA) of standardised features.

A single scan computes the feature correlations as a sparse table. The top components are then derived by
multiplying that table with small blocks of vectors, using the same algorithm for any number of features.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablewright.operators.learning.correlations import Correlations
from tablewright.operators.learning.features import (
    PACKED_COL,
    FeatureSpace,
    sparse_product,
)
from tablewright.operators.learning.kernels import map_rows
from tablewright.operators.relational.quantiles import compute_exact_quantiles
from tablewright.session import run_concurrently, create_local_df
from tablewright.sources.outputs import read_record, write_record

MAX_COMPONENTS = 50

# Variances and errors below this threshold are floating-point noise and are reported as 0.
_EPSILON = 1e-9
_MIN_BLOCK_WIDTH = 128
_MAX_MATRIX_PRODUCTS = 500


def compute_top_eigenvectors(
    matmul: Callable[[np.ndarray], np.ndarray], dimension: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues and their eigenvectors for the symmetric matrix applied by ``matmul``.

    Uses block Lanczos with thick restarts: each iteration keeps the top Ritz vectors and extends the subspace with
    their residuals, until the residuals are negligible. Only a few blocks of vectors are in memory at a time.
    """
    block_width = max(2 * k, _MIN_BLOCK_WIDTH)
    basis = basis_product = np.empty((dimension, 0))
    residuals = np.random.default_rng(0).standard_normal((dimension, block_width))
    for _ in range(_MAX_MATRIX_PRODUCTS):
        new_basis = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis, basis_product = np.hstack([basis, new_basis]), np.hstack(
            [basis_product, matmul(new_basis)]
        )
        eigvals, eigvecs = (
            part[..., ::-1][..., : 3 * block_width]
            for part in np.linalg.eigh(basis.T @ basis_product)
        )
        basis, basis_product = basis @ eigvecs.copy(), basis_product @ eigvecs.copy()
        residuals = (basis_product - basis * eigvals)[:, :block_width]
        if np.abs(residuals[:, :k]).max(initial=0) < _EPSILON / 100:
            return eigvals[:k], basis[:, :k]
    raise RuntimeError(
        f"The leading {k} components have not converged after {_MAX_MATRIX_PRODUCTS} products"
    )


def explained_variance_ratios(
    space: FeatureSpace, variances: np.ndarray
) -> list[float | None]:
    """Return each variance as a fraction of the total, to which every non-constant feature contributes 1."""
    total_variance = np.count_nonzero(space.deviations)
    return (
        np.minimum(variances / total_variance, 1.0).tolist()
        if total_variance
        else [None] * len(variances)
    )


def count_components_needed(
    space: FeatureSpace, variances: np.ndarray, min_ratio: float
) -> int | None:
    """Return how many top components are needed to explain ``min_ratio`` of the variance, or None if unreachable."""
    cumulative_ratios = explained_variance_ratios(space, variances.cumsum())
    return next(
        (
            k
            for k, ratio in enumerate(cumulative_ratios, 1)
            if ratio and ratio >= min_ratio - 1e-12
        ),
        None,
    )


def _argsort_loadings(loadings: np.ndarray, names: Sequence[str]) -> list[int]:
    magnitudes = np.abs(loadings).round(9).tolist()
    return sorted(range(len(names)), key=lambda i: (-magnitudes[i], names[i]))


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model. ``loadings`` has one row per feature and one unit-length column per component."""

    space: FeatureSpace
    variances: np.ndarray
    loadings: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, space: FeatureSpace, k: int = MAX_COMPONENTS
    ) -> "PrincipalComponents":
        """Fit the top ``k`` components by variance, each signed so that its largest-magnitude loading is positive."""
        compute_correlations = partial(Correlations.measure, df, space)
        correlations, names = run_concurrently(
            df.sparkSession, compute_correlations, lambda: space.names
        )
        variances, vectors = compute_top_eigenvectors(
            correlations.times, space.width, k
        )
        signs = [
            np.sign(vector[_argsort_loadings(vector, names)[0]]) for vector in vectors.T
        ]
        return cls(
            space, np.where(variances < _EPSILON, 0.0, variances), vectors * signs
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PrincipalComponents":
        record = read_record(spark, folder)
        space = FeatureSpace.load(spark, f"{folder}/space")
        return cls(space, np.array(record["variances"]), np.array(record["loadings"]))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the components, feature names and scaling parameters to a new folder."""
        self.space.save(f"{folder}/space")
        write_record(
            spark,
            folder,
            {"variances": self.variances.tolist(), "loadings": self.loadings.tolist()},
        )

    @property
    def count(self) -> int:
        return len(self.variances)

    def leading(self, k: int) -> "PrincipalComponents":
        return PrincipalComponents(self.space, self.variances[:k], self.loadings[:, :k])

    def explained_variance(self, spark: SparkSession) -> DataFrame:
        ratios = [
            explained_variance_ratios(self.space, values)
            for values in (self.variances, self.variances.cumsum())
        ]
        ddl = "component_no int, variance double, variance_ratio double, cumulative_ratio double"
        return create_local_df(
            spark,
            zip(range(1, self.count + 1), self.variances, *ratios, strict=True),
            ddl,
        )

    def top_loadings(self, spark: SparkSession, top_n: int = 10) -> DataFrame:
        """Return the ``top_n`` features of each component, ranked by absolute loading."""
        names = self.space.names
        ratios = explained_variance_ratios(self.space, self.variances)
        rows = [
            (component_no, rank, names[i], abs(vector[i]), ratios[component_no - 1])
            for component_no, vector in enumerate(self.loadings.T, 1)
            for rank, i in enumerate(_argsort_loadings(vector, names)[:top_n], 1)
        ]
        ddl = "component_no int, loading_rank int, feature_name string, abs_loading double, variance_ratio double"
        return create_local_df(spark, rows, ddl)

    def feature_points(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its ``loadings`` on all components."""
        rows = zip(self.space.names, self.loadings.round(12).tolist(), strict=True)
        return create_local_df(
            spark, rows, "feature_name string, loadings array<double>"
        ).coalesce(1)

    def _projection(self) -> tuple[np.ndarray, np.ndarray]:
        centre, scale = self.space.standardizer()
        weights = np.multiply(self.loadings, scale[:, None], order="C")
        return weights, -(centre @ weights)

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add a ``scores`` column with each row's projection onto the components."""
        return self.space.with_linear_scores(df, "scores", *self._projection())

    def with_distances(self, df: DataFrame) -> DataFrame:
        """Add ``scores``, ``distance`` (the squared norm of the scores) and ``reconstruction_error`` columns."""
        (centre, scale), (weights, offsets) = (
            self.space.standardizer(),
            self._projection(),
        )
        # An indicator equals its own square, so the squared norm is linear in the indicators.
        norm_weights = ((1 - 2 * centre) * scale**2)[:, None]
        n_numeric = len(self.space.numeric)

        def compute_metrics(packed: np.ndarray) -> np.ndarray:
            squares = packed.copy()
            scores = sparse_product(packed, n_numeric, weights) + offsets
            squares[:, :n_numeric] **= 2
            distance = np.square(scores).sum(axis=1)
            error = (
                sparse_product(squares, n_numeric, norm_weights)[:, 0]
                + np.square(centre * scale).sum()
                - distance
            )
            return np.column_stack(
                [distance, np.where(error < _EPSILON, 0.0, error), scores]
            )

        metrics = col("_measures")
        metrics_df = self.space.with_packed(df).withColumn(
            "_measures", map_rows(compute_metrics, col(PACKED_COL))
        )
        cols = {
            "scores": F.slice(metrics, 3, self.count),
            "distance": metrics[0],
            "reconstruction_error": metrics[1],
        }
        return metrics_df.withColumns(cols).drop(PACKED_COL, "_measures")


def compute_anomaly_thresholds(
    df: DataFrame, metric_cols: Sequence[str], quantile: float = 0.95
) -> list[Column]:
    """Return the exact quantile of each metric column as a literal, or null if there are no rows."""
    quantiles = compute_exact_quantiles(df, metric_cols, [quantile])
    return [
        lit(float(quantiles[name][0]) if name in quantiles else None).cast("double")
        for name in metric_cols
    ]
