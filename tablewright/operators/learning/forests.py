"""Random forests for tables whose dense representation is too large to cache.

MLlib stores a bin for every indicator in every row and reads them all at each level. Here, rows store bins only for
the values they contain. Trees grow level by level: tasks accumulate a histogram per active node, the histograms
are shuffled by node, and only each node's best split is collected to the driver. The input is not downsampled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, percentile_approx

from tablewright.functions.draws import DEFAULT_SEED
from tablewright.operators.learning.features import (
    PACKED_COL,
    FeatureSpace,
    unpack_features,
)
from tablewright.operators.learning.kernels import iter_matrix_blocks
from tablewright.session import materialize, repartition_small_scan

NUM_TREES = 20
MAX_DEPTH = 8
MAX_BINS = 32
FEATURE_SUBSET_FRACTION = 0.5

_BLOCK_CELLS = 1 << 18
_PASS_CELLS = 1 << 22
_CHUNK_CELLS = 1 << 16
_BLOCK_SCHEMA = "seed long, bins binary, labels binary, weights binary"
_SPLIT_SCHEMA = (
    "tree long, node long, split long, gain double, means array<array<double>>"
)

# Poisson(1) quantiles, used to draw how many times a row appears in a bootstrap sample.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


@dataclass(frozen=True)
class Binning:
    """Bin layout: ``MAX_BINS`` per numeric feature (cut at ``edges``), one per indicator, then one for missing values.

    ``widths`` holds the cardinality of each scalar categorical column; ``listed`` is the total for all array columns.
    """

    edges: list[list[float]]
    widths: list[int]
    listed: int

    @classmethod
    def fit(cls, rows: DataFrame, space: FeatureSpace) -> "Binning":
        probabilities = [i / MAX_BINS for i in range(1, MAX_BINS)]
        quantiles = [
            percentile_approx(feature.standardized(), probabilities, MAX_BINS**2)
            for feature in space.numeric
        ]
        return cls(
            (
                [sorted(set(edges)) for edges in rows.agg(*quantiles).first()]
                if quantiles
                else []
            ),
            [feature.width for feature in space.categorical if not feature.is_list],
            sum(feature.width for feature in space.categorical if feature.is_list),
        )

    @cached_property
    def features(self) -> np.ndarray:
        """The feature index of each bin."""
        bin_counts = [MAX_BINS] * len(self.edges) + [1] * (
            sum(self.widths) + self.listed
        )
        return np.repeat(np.arange(len(bin_counts)), bin_counts)

    @property
    def absent(self) -> int:
        return len(self.features)

    @property
    def whole(self) -> int:
        """A sentinel bin assigned to no row. As a split it marks a leaf; in a histogram it holds the node's total."""
        return self.absent + 1

    def bins(self, packed: np.ndarray) -> np.ndarray:
        """Convert ``PACKED_COL`` rows to a matrix of bin indices, with one column per input row."""
        numeric_count = len(self.edges)
        numeric_values, positions = unpack_features(packed, numeric_count)
        numeric_bins = [
            i * MAX_BINS + np.searchsorted(edges, numeric_values[:, i])
            for i, edges in enumerate(self.edges)
        ]
        indicator_bins = np.where(
            positions < 0, self.absent, positions + numeric_count * (MAX_BINS - 1)
        )
        return np.vstack([*numeric_bins, indicator_bins.T]).astype(
            np.min_scalar_type(self.whole), order="C"
        )

    def descend(self, bins: np.ndarray, splits: np.ndarray, depth: int) -> np.ndarray:
        """Return the node each row reaches at ``depth``.

        From node n, a row goes to 2n+1 if it has a bin of the split feature at or below the split, otherwise to 2n.
        """
        column_ends = np.cumsum([MAX_BINS] * len(self.edges) + self.widths)
        lower_bounds = np.where(
            splits < MAX_BINS * len(self.edges), splits - splits % MAX_BINS, splits
        ).astype(bins.dtype)
        offsets = np.searchsorted(column_ends[:-1], splits, "right") * bins.shape[1]
        spans = splits.astype(bins.dtype) - lower_bounds
        row_indices = np.arange(bins.shape[1])
        nodes = np.ones_like(row_indices)
        for _ in range(depth):
            lower_bound = lower_bounds.take(nodes)
            span = spans.take(nodes)
            goes_right = False
            # Bins are unsigned, so values below the lower bound wrap around and fail the range check.
            if len(column_ends):
                goes_right = (
                    bins.take(offsets.take(nodes) + row_indices) - lower_bound <= span
                )
            if self.listed:
                goes_right |= (bins[len(column_ends) :] == lower_bound).any(axis=0)
            nodes += nodes
            nodes += goes_right
        return nodes


def _iter_binned_blocks(
    binning: Binning, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of binned rows, each with its own bootstrap sampling seed."""

    def serialize_block() -> pa.RecordBatch:
        padded = [
            np.pad(
                bins, [(0, height - len(bins)), (0, 0)], constant_values=binning.absent
            )
            for bins, _ in buffer
        ]
        labels, *weights = np.vstack(
            [labels_and_weights for _, labels_and_weights in buffer]
        ).T
        arrays = {
            "bins": np.hstack(padded),
            "labels": labels,
            "weights": np.array(weights),
        }
        return pa.record_batch(
            {"seed": [seed]}
            | {name: [values.tobytes()] for name, values in arrays.items()}
        )

    buffer, height, row_count, seed = [], 1, 0, TaskContext.get().partitionId() << 32
    for packed, labels_and_weights in iter_matrix_blocks(batches):
        if (
            buffer
            and max(height, packed.shape[1]) * (row_count + len(packed)) > _BLOCK_CELLS
        ):
            yield serialize_block()
            buffer, height, row_count, seed = [], 1, 0, seed + 1
        buffer.append((binning.bins(packed), labels_and_weights))
        height, row_count = max(height, packed.shape[1]), row_count + len(packed)
    if buffer:
        yield serialize_block()


@dataclass(frozen=True)
class _SplitPass:
    """A single scan that finds splits for ``nodes``, (tree, node) pairs at one depth. ``classes`` is 0 for regression."""

    binning: Binning
    classes: int
    splits: np.ndarray
    depth: int
    nodes: np.ndarray

    @property
    def shape(self) -> tuple[int, int]:
        """The node histogram shape. Bins hold per-class weights, or the weight and weighted label sum for regression."""
        return self.classes or 2, self.binning.whole + 1

    def histograms(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram_size = math.prod(self.shape)
        bin_count = self.shape[1]
        # Rows in nodes outside this pass go to an extra trailing histogram, which is discarded.
        node_offsets = np.full(self.splits.shape, len(self.nodes) * histogram_size)
        sums = np.zeros((len(self.nodes) + 1) * histogram_size)
        node_offsets[*self.nodes.T] = np.arange(len(self.nodes)) * histogram_size
        trees = np.unique(self.nodes[:, 0])
        for block in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            labels = np.frombuffer(block["labels"])
            sample_weights = np.frombuffer(block["weights"])
            all_bins = np.frombuffer(
                block["bins"], np.min_scalar_type(self.binning.whole)
            ).reshape(-1, len(labels))
            class_offsets = labels.astype(np.intp) * bin_count if self.classes else None
            for tree in trees:
                rng = np.random.default_rng([DEFAULT_SEED, tree, block["seed"]])
                bootstrap_counts = _POISSON_LOOKUP.take(
                    rng.integers(0, len(_POISSON_LOOKUP), len(labels), np.uint16)
                )
                in_bag = np.flatnonzero(bootstrap_counts > 0)
                bins = all_bins.take(in_bag, axis=1)
                weights = bootstrap_counts.take(in_bag) * (
                    sample_weights.take(in_bag) if len(sample_weights) else 1.0
                )
                offsets = node_offsets[tree].take(
                    self.binning.descend(bins, self.splits[tree], self.depth)
                )
                updates = [(sums, weights)]
                if self.classes:
                    offsets += class_offsets.take(in_bag)
                else:
                    updates.append((sums[bin_count:], weights * labels.take(in_bag)))
                for indices in (
                    offsets + bin_indices for bin_indices in (*bins, self.binning.whole)
                ):
                    for totals, increments in updates:
                        np.add.at(totals, indices, increments)
        node_histograms = sums.reshape(-1, histogram_size)[:-1]
        chunk_size = math.ceil(_CHUNK_CELLS / histogram_size)
        for start in range(0, len(node_histograms), chunk_size):
            yield pa.record_batch(
                {
                    "first": [start],
                    "sums": [node_histograms[start : start + chunk_size].tobytes()],
                }
            )

    def _best_split(self, tree: int, node: int, histogram: np.ndarray) -> dict:
        """Return the split that most reduces Gini impurity or variance within a random feature subset."""
        numeric_count = len(self.binning.edges)
        total = histogram[:, -1:]
        features = self.binning.features
        *numeric_hists, indicator_hist = np.hsplit(
            histogram[:, : self.binning.absent],
            MAX_BINS * np.arange(1, numeric_count + 1),
        )
        right_stats = np.hstack(
            [*[hist.cumsum(axis=1) for hist in numeric_hists], indicator_hist]
        )
        stats = np.stack(
            [
                total - right_stats,
                right_stats,
                np.broadcast_to(total, right_stats.shape),
            ]
        )
        weights, sums = (
            (stats.sum(axis=1), stats) if self.classes else (stats[:, 0], stats[:, 1:])
        )
        # With fractional weights, subtraction can leave floating-point noise in an empty child.
        is_nonempty = weights > 1e-10 * weights[2]
        means = sums / np.where(is_nonempty, weights, np.inf)[:, None]
        permutation = np.random.default_rng(
            [DEFAULT_SEED, NUM_TREES + tree, node]
        ).permutation(features[-1] + 1)
        is_candidate = (permutation < FEATURE_SUBSET_FRACTION * len(permutation))[
            features
        ] & is_nonempty.all(axis=0)
        gains = (
            weights[0]
            * weights[1]
            * ((means[0] - means[1]) ** 2).sum(axis=0)
            / np.where(is_candidate, weights[2], np.inf)
        )
        best = int(gains.argmax())
        return {
            "tree": tree,
            "node": node,
            "split": best,
            "gain": gains[best],
            "means": means[:, :, best].tolist(),
        }

    def best_splits(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            (start.as_py(), sums)
            for batch in batches
            for start, sums in zip(*batch.columns, strict=True)
        )
        for start, group in groupby(partials, itemgetter(0)):
            histograms = sum(np.frombuffer(sums.as_py()) for _, sums in group).reshape(
                -1, *self.shape
            )
            splits = [
                self._best_split(*self.nodes[i].tolist(), histogram)
                for i, histogram in enumerate(histograms, start)
            ]
            yield pa.RecordBatch.from_pylist(splits)


@dataclass(frozen=True)
class Forest:
    """A fitted random forest: each tree's ``splits`` and ``gains`` by node (root at 1), and leaf means in ``leaves``."""

    binning: Binning
    splits: np.ndarray
    gains: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        space: FeatureSpace,
        label: str,
        num_classes: int,
        weight_col: str | None = None,
    ) -> "Forest":
        """Fit a forest to the non-null ``label``: a class index below ``num_classes``, or any number if that is 0."""
        binning = Binning.fit(rows, space)
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        label_and_weight = (
            array(label, *[weight_col] if weight_col else [])
            .cast("array<double>")
            .alias("known")
        )
        packed = repartition_small_scan(
            space.with_packed(rows).select(PACKED_COL, label_and_weight),
            space.row_count,
        )
        blocks = materialize(
            packed.mapInArrow(partial(_iter_binned_blocks, binning), _BLOCK_SCHEMA)
        ).coalesce(parallelism)

        splits = np.full((NUM_TREES, 1 << MAX_DEPTH), binning.whole)
        gains = np.zeros((NUM_TREES, 1 << MAX_DEPTH))
        means = np.zeros((NUM_TREES, 1, num_classes or 1))
        frontier = [(tree, 1) for tree in range(NUM_TREES)]
        nodes_per_pass = math.ceil(
            _PASS_CELLS / ((num_classes or 2) * (binning.whole + 1))
        )
        for depth in range(MAX_DEPTH):
            nodes = np.array(frontier)
            frontier = []
            means = means.repeat(2, axis=1)
            for start in range(0, len(nodes), nodes_per_pass):
                split_pass = _SplitPass(
                    binning,
                    num_classes,
                    splits,
                    depth,
                    nodes[start : start + nodes_per_pass],
                )
                best_splits = (
                    blocks.mapInArrow(split_pass.histograms, "first long, sums binary")
                    .repartition(parallelism, "first")
                    .sortWithinPartitions("first")
                    .mapInArrow(split_pass.best_splits, _SPLIT_SCHEMA)
                )
                for tree, node, split, gain, (*child_means, parent_mean) in sorted(
                    best_splits.collect()
                ):
                    left = 2 * (node - (1 << depth))
                    means[tree, left : left + 2] = (
                        child_means if gain > 0 else parent_mean
                    )
                    if gain > 0:
                        splits[tree, node], gains[tree, node] = split, gain
                        frontier += [(tree, 2 * node), (tree, 2 * node + 1)]
        return cls(binning, splits, gains, means)

    def predict(self, packed: np.ndarray) -> np.ndarray:
        """Return regression predictions or class probabilities for ``PACKED_COL`` rows, averaged over all trees."""
        bins = self.binning.bins(packed)
        leaf_count = self.leaves.shape[1]
        leaf_indices = (
            self.binning.descend(bins, splits, leaf_count.bit_length() - 1) - leaf_count
            for splits in self.splits
        )
        return sum(
            means.take(indices, axis=0)
            for means, indices in zip(self.leaves, leaf_indices, strict=True)
        ) / len(self.leaves)

    def importances(self) -> np.ndarray:
        """Return each feature's impurity reduction, normalized within each tree and summed across trees."""
        (trees, nodes), features = np.nonzero(self.gains), self.binning.features
        normalized_gains = self.gains[trees, nodes] / self.gains.sum(axis=1)[trees]
        return np.bincount(
            features[self.splits[trees, nodes]], normalized_gains, features[-1] + 1
        )
