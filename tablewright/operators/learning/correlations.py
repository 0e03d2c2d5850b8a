"""Feature correlations stored as a sparse table, supporting any number of features.

A single scan sums the products of co-occurring features. The correlation matrix differs from those sums only by
scaling and a rank-one term, so matrix products can be computed without materializing it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tablewright.operators.learning.features import (
    PACKED_COL,
    FeatureSpace,
    unpack_features,
)
from tablewright.operators.learning.kernels import iter_matrix_blocks, sum_over_rows
from tablewright.session import repartition_by_keys, materialize

# Correlations below this magnitude are floating-point noise and are reported as 0.
_EPSILON = 1e-12
_MAX_DENSE_INDICATORS = 128


def _compute_block_products(
    packed: np.ndarray, count: int, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flat cell indices (``a * width + b``) and their partial products. Indices may repeat.

    Numeric features and the block's most frequent indicators are multiplied as one dense matrix. Each remaining
    indicator is paired only with the features of the rows it appears in.
    """
    numeric_values, positions = unpack_features(packed, count)
    rows, slots = np.nonzero(positions >= 0)
    unique_positions, inverse, frequencies = np.unique(
        positions[rows, slots], return_inverse=True, return_counts=True
    )
    frequent = np.sort(np.argsort(-frequencies, kind="stable")[:_MAX_DENSE_INDICATORS])
    is_frequent = np.isin(inverse, frequent)
    dense_positions = np.append(np.arange(count), unique_positions[frequent])
    dense = np.hstack([numeric_values, np.zeros((len(packed), len(frequent)))])
    dense[
        rows[is_frequent], count + np.searchsorted(frequent, inverse[is_frequent])
    ] = 1
    gram = np.triu(dense.T @ dense)
    yield np.add.outer(dense_positions * width, dense_positions)[gram != 0], gram[
        gram != 0
    ]

    rows = rows[~is_frequent]
    slots = slots[~is_frequent]
    rare = positions[rows, slots, None]
    cooccurring = np.hstack(
        [np.tile(np.arange(count), (len(rows), 1)), positions[rows]]
    )
    mask = (cooccurring >= 0) & (
        (cooccurring <= rare) | np.isin(cooccurring, dense_positions)
    )
    values = np.hstack([numeric_values[rows], np.ones_like(positions[rows])])
    yield (np.minimum(rare, cooccurring) * width + np.maximum(rare, cooccurring))[
        mask
    ], values[mask]


def _compute_partial_products(
    count: int, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (packed,) in iter_matrix_blocks(batches):
        yield from (
            pa.record_batch(list(part), ["cell", "product"])
            for part in _compute_block_products(packed, count, width)
        )


@dataclass(frozen=True)
class Correlations:
    """Sparse correlations. ``products`` holds the ``mean`` product of co-occurring features at positions ``a`` <= ``b``."""

    space: FeatureSpace
    products: DataFrame

    @classmethod
    def measure(cls, df: DataFrame, space: FeatureSpace) -> "Correlations":
        """Compute correlations over the rows ``space`` was fitted on. Constant features have correlation 0."""
        kernel = partial(_compute_partial_products, len(space.numeric), space.width)
        cell = col("cell")
        products = (
            space.with_packed(df)
            .select(PACKED_COL)
            .mapInArrow(kernel, "cell long, product double")
            .groupBy(
                floor(cell / space.width).alias("a"), (cell % space.width).alias("b")
            )
            .agg((F.sum("product") / max(space.row_count, 1)).alias("mean"))
        )
        return cls(space, materialize(products))

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the correlation matrix by a few column vectors using a distributed sum over ``products``."""
        centre, factor = self.space.standardizer()
        scaled = factor[:, None] * vectors

        def multiply(cells: np.ndarray) -> np.ndarray:
            (a, b), means, product = (
                cells[:, :2].T.astype(np.intp),
                cells[:, 2:],
                np.zeros_like(scaled),
            )
            np.add.at(product, a, means * scaled[b])
            np.add.at(product, b, means * scaled[a] * (a != b)[:, None])
            return product

        uncentred = sum_over_rows(
            self.products.select(array("a", "b", "mean").alias("cell")),
            multiply,
            scaled.shape,
        )
        return factor[:, None] * (uncentred - np.outer(centre, centre @ scaled))

    def spectrum(self) -> np.ndarray:
        """Return all eigenvalues in descending order.

        Unlike computing only the leading eigenvalues, this requires the dense matrix (8 bytes per feature pair).
        """
        centre, factor = self.space.standardizer()
        a, b, means = (values.to_numpy() for values in self.products.toArrow().columns)
        lower = np.outer(centre * factor, -centre * factor)
        lower[b, a] += means * factor[a] * factor[b]
        return np.linalg.eigvalsh(lower)[::-1]

    def pairs(self) -> DataFrame:
        """Return the population covariance (in original units) and correlation of each unordered feature pair."""
        is_numeric = col("position") < len(self.space.numeric)
        centre = when(is_numeric, 0.0).otherwise(col("mean")).alias("centre")
        unit = when(is_numeric, 1.0).otherwise(col("deviation")).alias("unit")
        features = self.space.features().select(
            "position", struct("feature_name", "deviation", centre, unit)
        )
        first, second = col("first"), col("second")
        scale = first["deviation"] * second["deviation"]
        raw_corr = try_divide(
            zeroifnull("mean") - first["centre"] * second["centre"],
            first["unit"] * second["unit"],
        )
        correlation = (
            when(scale == 0, None)
            .when(col("a") == col("b"), 1.0)
            .when(F.abs(raw_corr) < _EPSILON, 0.0)
            .otherwise(greatest(least(raw_corr, lit(1.0)), lit(-1.0)))
        )
        return (
            repartition_by_keys(features.toDF("a", "first"), "a")
            .withColumn("b", explode(sequence("a", lit(self.space.width - 1))))
            .join(features.toDF("b", "second"), "b")
            .join(self.products, ["a", "b"], "left")
            .select(
                least(first["feature_name"], second["feature_name"]).alias("feature_a"),
                greatest(first["feature_name"], second["feature_name"]).alias(
                    "feature_b"
                ),
                zeroifnull(correlation * scale).alias("covariance"),
                correlation.alias("correlation"),
            )
        )
