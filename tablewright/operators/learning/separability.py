"""Silhouette scores for classification targets over the leading coordinates, in time linear in the row count.

A silhouette requires each point's mean distance to every class. Squared distance can be written as a dot product,
``|x - y|^2 = (|x|^2, -2x, 1) . (1, y, |y|^2)``, so the second and fourth moments of the distance to
any set of points can be computed exactly from that set's moments. The first scan aggregates the moments,
and the second scores every row against them.

This is exact for squared distances. For Euclidean distances, each class is partitioned into compact cells, and
the mean distance to a cell is estimated from the two exact moments using a gamma approximation. The estimate
is validated on a fixed number of probe rows, whose exact silhouettes are computed against all rows. The cells
are refined until the probes' mean error, plus four standard errors, is within the tolerance.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from tablewright.operators.learning.kernels import sum_over_rows
from tablewright.operators.learning.splits import sample_rows
from tablewright.operators.learning.targets import Target
from tablewright.session import create_local_df

logger = logging.getLogger(__name__)

SILHOUETTE_TOLERANCE = 0.005

_INITIAL_CELLS = 40
_MAX_REFINEMENTS = 8
_LANDMARKS_PER_CELL = 12
# Oversample landmarks so that the next two refinements can reuse the same sample.
_DRAWN_AHEAD = 4
_PROBE_ROWS = 128
_SCORING_BLOCK_ROWS = 48
_EPSILON = 1e-12

# A kernel for ``sum_over_rows`` and its output shape.
_Summand = tuple[Callable[..., np.ndarray], tuple[int, ...]]


def _sum_in_single_scan(rows: DataFrame, *summands: _Summand) -> list[np.ndarray]:
    kernels, shapes = zip(*summands, strict=True)
    *offsets, length = accumulate(map(math.prod, shapes))
    sums = sum_over_rows(
        rows,
        lambda *block: np.concatenate([kernel(*block).ravel() for kernel in kernels]),
        (length,),
    )
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(sums, offsets), shapes, strict=True)
    ]


def _weight_coordinates(points: np.ndarray) -> np.ndarray:
    """Scale points so that cells are narrower along the leading coordinates, which contribute to more silhouettes."""
    return points / np.maximum(np.arange(1, points.shape[1] + 1), 2)


@dataclass(frozen=True)
class _Cells:
    """Voronoi cells around ``centres``. Exact duplicates of the first ``repeated`` centres get dedicated cells."""

    centres: np.ndarray
    repeated: int = 0

    @classmethod
    def around(cls, landmarks: np.ndarray, count: int) -> "_Cells":
        """Use the duplicated landmarks as centres, then add up to ``count`` more by farthest-point sampling."""
        candidates, frequencies = np.unique(
            _weight_coordinates(landmarks), axis=0, return_counts=True
        )
        duplicates = np.flatnonzero(frequencies > 1).tolist()
        selected = []
        min_distances = np.full(len(candidates), np.inf)
        while len(selected) < min(len(duplicates) + count, len(candidates)):
            selected.append(
                duplicates[len(selected)]
                if len(selected) < len(duplicates)
                else min_distances.argmax()
            )
            min_distances = np.minimum(
                min_distances,
                np.square(candidates - candidates[selected[-1]]).sum(axis=1),
            )
        return cls(candidates[selected], len(duplicates))

    @property
    def count(self) -> int:
        return len(self.centres) + self.repeated

    def of(self, points: np.ndarray) -> np.ndarray:
        points = _weight_coordinates(points)
        nearest = (
            np.square(self.centres).sum(axis=1) - 2 * points @ self.centres.T
        ).argmin(axis=1)
        is_duplicate = (nearest < self.repeated) & (
            points == self.centres[nearest]
        ).all(axis=1)
        return nearest + is_duplicate * len(self.centres)


@dataclass(frozen=True)
class _ClassCells:
    """Summary statistics for the non-empty cells of every target's classes, ordered by class.

    ``class_starts`` holds the index of each class's first cell, ``sizes`` the row count per cell, and
    ``products`` the mean outer product of each cell's lifted points.
    """

    class_starts: np.ndarray
    sizes: np.ndarray
    products: np.ndarray

    @staticmethod
    def lift(points: np.ndarray) -> np.ndarray:
        """Map each point to a vector of 1, its coordinates, and the squared norm of each coordinate prefix."""
        return np.hstack(
            [np.ones((len(points), 1)), points, np.square(points).cumsum(axis=1)]
        )

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        cells: _Cells,
        class_count: int,
        dimensions: int,
        *extras: _Summand,
    ) -> tuple["_ClassCells", list[np.ndarray]]:
        """Compute the per-cell statistics and the sums of ``extras`` in a single scan."""
        left, right = np.triu_indices(1 + 2 * dimensions)
        shape = (class_count * cells.count, len(left))

        def sum_moments(points: np.ndarray, classes: np.ndarray) -> np.ndarray:
            lifted = cls.lift(points)
            cell_ids = cells.of(points)
            sums = np.zeros(shape)
            products = np.ascontiguousarray(lifted[:, left] * lifted[:, right])
            for labels in classes.T:
                group_ids = labels * cells.count + cell_ids
                order = np.argsort(group_ids)[: np.count_nonzero(~np.isnan(group_ids))]
                nonempty, starts = np.unique(
                    group_ids[order].astype(np.intp), return_index=True
                )
                sums[nonempty] = np.add.reduceat(products[order], starts)
            return sums

        sums, *extra_sums = _sum_in_single_scan(rows, (sum_moments, shape), *extras)
        nonempty = np.flatnonzero(sums[:, 0])
        moments = np.zeros((len(nonempty), 1 + 2 * dimensions, 1 + 2 * dimensions))
        moments[:, left, right] = moments[:, right, left] = (
            sums[nonempty] / sums[nonempty, :1]
        )
        return (
            cls(
                np.searchsorted(nonempty // cells.count, range(class_count)),
                sums[nonempty, 0],
                moments,
            ),
            extra_sums,
        )

    @property
    def class_sizes(self) -> np.ndarray:
        return np.add.reduceat(self.sizes, self.class_starts)

    def total_distances(self, points: np.ndarray, squared: bool) -> np.ndarray:
        """Sum each point's distances to the members of each class, using only the coordinates in ``points``."""
        width = points.shape[1]
        dimensions = self.products.shape[1] // 2
        indices = [*range(width + 1), dimensions + width]
        products = self.products[:, indices][:, :, indices]
        queries = np.column_stack(
            [np.square(points).sum(axis=1), -2 * points, np.ones(len(points))]
        )
        means = np.ascontiguousarray(products[:, 0].T)
        if squared:
            return np.add.reduceat(
                np.abs(queries @ means) * self.sizes, self.class_starts, axis=1
            )

        left, right = np.triu_indices(len(indices))
        pair_queries = np.ascontiguousarray(queries[:, left] * queries[:, right])
        pair_means = np.ascontiguousarray(
            (products[:, left, right] * np.where(left == right, 1, 2)).T
        )
        sizes = self.sizes.astype(np.float32)
        totals = np.empty((len(points), len(self.class_starts)))
        # Use blocks small enough to fit in the CPU cache.
        for start in range(0, len(points), _SCORING_BLOCK_ROWS):
            block = slice(start, start + _SCORING_BLOCK_ROWS)
            second_moment = (
                np.abs((queries[block] @ means).astype(np.float32)) + _EPSILON**1.5
            )
            second_moment_sq = second_moment * second_moment
            fourth_moment = np.maximum(
                (pair_queries[block] @ pair_means).astype(np.float32), second_moment_sq
            )
            distances = second_moment * np.sqrt(
                second_moment / (0.75 * second_moment_sq + 0.25 * fourth_moment)
            )
            totals[block] = np.add.reduceat(
                distances * sizes, self.class_starts, axis=1
            )
        return totals


def _compute_point_silhouettes(
    totals: np.ndarray, sizes: np.ndarray, labels: np.ndarray, eps: float
) -> np.ndarray:
    """Return each point's silhouette, or 0 for singleton classes, single-class targets and near-zero distances."""
    if len(sizes) < 2:
        return np.zeros(len(labels))
    row_indices = np.arange(len(labels))
    intra = totals[row_indices, labels] / np.maximum(sizes[labels] - 1, 1)
    means = totals / sizes
    means[row_indices, labels] = np.inf
    inter = means.min(axis=1)
    max_dist = np.maximum(intra, inter)
    return np.divide(
        inter - intra,
        max_dist,
        out=np.zeros(len(labels)),
        where=(sizes[labels] > 1) & (max_dist > eps),
    )


@dataclass(frozen=True)
class _ScoringSpec:
    """Scoring settings: ``spans`` holds each target's range of class indices, ``counts`` the coordinate counts."""

    spans: Sequence[slice]
    counts: range
    squared: bool

    def from_totals(
        self, totals: Sequence[np.ndarray], sizes: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Convert distance sums (count, row, class) to silhouettes (target, count, row). Unlabelled rows get NaN."""
        scores = np.full((len(self.spans), len(self.counts), len(classes)), np.nan)
        eps = _EPSILON if self.squared else _EPSILON**0.5
        for i, (labels, span) in enumerate(zip(classes.T, self.spans, strict=True)):
            mask = ~np.isnan(labels)
            codes = labels[mask].astype(np.intp) - span.start
            scores[i][:, mask] = [
                _compute_point_silhouettes(sums[mask, span], sizes[span], codes, eps)
                for sums in totals
            ]
        return scores

    def estimate(
        self, summary: _ClassCells, points: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        totals = [
            summary.total_distances(points[:, :count], self.squared)
            for count in self.counts
        ]
        return self.from_totals(totals, summary.class_sizes, classes)

    def exact_totals(self, probes: np.ndarray) -> _Summand:
        """Return a kernel summing the probes' Euclidean distances to all rows, and its (count, probe, class) shape."""

        def sum_distances(points: np.ndarray, classes: np.ndarray) -> np.ndarray:
            membership = (
                (classes[:, :, None] == np.arange(self.spans[-1].stop))
                .any(axis=1)
                .astype(np.float32)
            )
            sq_distances = np.zeros((len(probes), len(points)), np.float32)
            totals = []
            for probe_vals, row_vals in zip(
                probes.T.astype(np.float32),
                points.T.astype(np.float32, "C"),
                strict=True,
            ):
                sq_distances += np.square(probe_vals[:, None] - row_vals)
                totals.append(np.sqrt(sq_distances) @ membership)
            return np.stack(totals[self.counts.start - 1 :])

        return sum_distances, (len(self.counts), len(probes), self.spans[-1].stop)

    def sums(self, rows: DataFrame, summary: _ClassCells) -> np.ndarray:
        """Sum the silhouettes of all rows for each target and coordinate count."""
        shape = (len(self.spans), len(self.counts))
        return sum_over_rows(
            rows,
            lambda *block: np.nansum(self.estimate(summary, *block), axis=2),
            shape,
        )


def _build_validated_summary(
    df: DataFrame, least_rows: int, spec: _ScoringSpec, tolerance: float
) -> _ClassCells:
    """Return the coarsest cell summary within tolerance. It covers all rows; sampling only picks centres and probes."""

    def sample_landmarks(n_cells: int) -> list[np.ndarray]:
        # A smaller sample is a prefix of a larger one, so the cached sample can be reused.
        nonlocal sample, sample_size
        size = n_cells * _LANDMARKS_PER_CELL
        if size > sample_size:
            sample_size = size * _DRAWN_AHEAD
            sample = (
                sample_rows(df, "key", sample_size, least_rows=least_rows)
                .sort("draw_no")
                .collect()
            )
        return [
            np.array([row[name] for row in sample[:size]], float)
            for name in points_df.columns
        ]

    def summarize(
        points: np.ndarray, n_cells: int, *extras: _Summand
    ) -> tuple[_ClassCells, list[np.ndarray]]:
        class_count = spec.spans[-1].stop
        dimensions = spec.counts[-1]
        return _ClassCells.measure(
            points_df, _Cells.around(points, n_cells), class_count, dimensions, *extras
        )

    points_df, n_cells, sample, sample_size = df.drop("key"), _INITIAL_CELLS, [], 0
    points, classes = sample_landmarks(n_cells)
    probes, classes = points[:_PROBE_ROWS], classes[:_PROBE_ROWS]
    summary, (totals,) = summarize(points, n_cells, spec.exact_totals(probes))
    exact_scores = spec.from_totals(totals, summary.class_sizes, classes)
    for _ in range(_MAX_REFINEMENTS):
        errors = np.ma.masked_invalid(
            spec.estimate(summary, probes, classes) - exact_scores
        )
        bound = (
            (
                np.abs(errors.mean(axis=2))
                + 4 * errors.std(axis=2) / np.sqrt(errors.count(axis=2))
            )
            .filled(0)
            .max()
        )
        logger.info("With %d cells, the silhouettes are within %.5f", n_cells, bound)
        if bound <= tolerance:
            return summary
        n_cells *= 2
        summary, _ = summarize(sample_landmarks(n_cells)[0], n_cells)
    raise RuntimeError(
        f"The silhouettes are only within {bound:.2g} of the truth, not within {tolerance}"
    )


def compute_silhouette_scores(
    df: DataFrame,
    key: str,
    coordinates_col: str,
    dimensions: int,
    targets: Sequence[Target],
    squared: bool = False,
    tolerance: float = SILHOUETTE_TOLERANCE,
) -> DataFrame:
    """Compute each target's silhouette over the first 2 to ``dimensions`` coordinates and flag the best count.

    ``targets`` must be fitted on ``df``, which is scanned several times. Rows with no label for a target
    are excluded from that target only.
    """
    counts = range(2, dimensions + 1)
    # Treat targets as categorical so that only observed classes are included. All classes share one index range.
    targets = [
        replace(target, task=replace(target.task, task_type="categorical"))
        for target in targets
    ]
    spans = [
        slice(*bounds)
        for bounds in pairwise(
            accumulate([len(target.classes) for target in targets], initial=0)
        )
    ]
    sums = np.zeros((len(targets), len(counts)))
    if counts and spans[-1].stop:
        classes = array(
            *[
                target.encoded() + span.start
                for target, span in zip(targets, spans, strict=True)
            ]
        )
        keyed_df = df.select(
            key, F.slice(coordinates_col, 1, dimensions), classes
        ).toDF("key", "point", "classes")
        spec = _ScoringSpec(spans, counts, squared)
        points_df = keyed_df.drop("key")
        if squared:
            summary, _ = _ClassCells.measure(
                points_df, _Cells(np.zeros((1, dimensions))), spans[-1].stop, dimensions
            )
        else:
            summary = _build_validated_summary(
                keyed_df, max(target.rows() for target in targets), spec, tolerance
            )
        sums = spec.sums(points_df, summary)

    results = []
    for target, totals in zip(targets, sums, strict=True):
        means = totals / max(target.rows(), 1)
        rounded = means.round(9)
        for i, score in enumerate(means if squared else rounded):
            results.append(
                (
                    target.name,
                    counts[i],
                    target.rows(),
                    score,
                    bool(i == rounded.argmax()),
                )
            )
    ddl = "target_name string, component_count int, row_count bigint, silhouette double, is_best boolean"
    return create_local_df(df.sparkSession, results, ddl)
