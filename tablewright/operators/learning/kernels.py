"""Apply NumPy kernels to numeric array columns, one Arrow batch at a time."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tablewright.session import get_parallelism, coalesce_splits

_BLOCK_ROWS = 2048
_BLOCK_CELLS = 1 << 18
_MERGE_FAN_IN = 64
_MAX_COLLECT_BYTES = 16 << 20


def _to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a list array to a matrix with one row per list. Nulls become NaN, and short lists are NaN-padded."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    lengths = lists.value_lengths().to_numpy()
    if lengths.min() == lengths.max():
        return values.reshape(len(lists), -1)
    matrix = np.full((len(lists), lengths.max()), np.nan)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix


def iter_matrix_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield row blocks small enough to fit in the CPU cache, as one matrix per column."""
    for batch in batches:
        max_length = max(
            lists.value_lengths().to_numpy().max(initial=1) for lists in batch.columns
        )
        block_rows = min(_BLOCK_ROWS, math.ceil(_BLOCK_CELLS / max_length))
        yield from (
            list(map(_to_matrix, batch.slice(offset, block_rows).columns))
            for offset in range(0, len(batch), block_rows)
        )


def map_rows(kernel: Callable[[np.ndarray], np.ndarray], lists: Column) -> Column:
    """Apply a matrix-to-matrix kernel to an array column and return the resulting array column."""

    @arrow_udf("array<double>")
    def apply_kernel(batch: pa.Array) -> pa.Array:
        result = np.vstack(
            [
                kernel(*block)
                for block in iter_matrix_blocks([pa.record_batch({"lists": batch})])
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(result) + 1, dtype=np.int32) * result.shape[1], result.ravel()
        )

    return apply_kernel(lists)


def _emit_partial_sum(parts: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for part in parts:
        total = (
            part.astype(np.float64) if total is None else np.add(total, part, out=total)
        )
    if total is not None:
        yield pa.record_batch({"total": [total.tobytes()]})


def sum_over_rows(
    df: DataFrame, kernel: Callable[..., np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the output of ``kernel`` over all row blocks. The kernel takes one matrix per column of ``df``.

    Each task emits one partial sum. If these are numerous or large, they are tree-aggregated before being collected.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _emit_partial_sum(
            kernel(*block) for block in iter_matrix_blocks(batches)
        )

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _emit_partial_sum(
            np.frombuffer(part.as_py()) for batch in batches for part in batch["total"]
        )

    num_partitions = min(
        df.rdd.getNumPartitions(), 4 * get_parallelism(df.sparkSession)
    )
    partial_sums_df = coalesce_splits(df).mapInArrow(sum_partition, "total binary")
    while (
        num_partitions > _MERGE_FAN_IN
        or num_partitions > 1
        and 8 * math.prod(shape) * num_partitions > _MAX_COLLECT_BYTES
    ):
        num_partitions = math.ceil(num_partitions / _MERGE_FAN_IN)
        partial_sums_df = partial_sums_df.repartition(num_partitions).mapInArrow(
            merge_partial_sums, "total binary"
        )
    return sum(
        (np.frombuffer(row.total).reshape(shape) for row in partial_sums_df.collect()),
        np.zeros(shape),
    )
