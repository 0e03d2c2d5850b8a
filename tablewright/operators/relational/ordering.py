"""Skew-resistant running totals, row numbers and ranks.

A window partitioned by group sorts each group in a single task. This module first range-partitions the
rows into slices of roughly equal size, using sampled keys as boundaries. Running totals are computed per
slice, and a group that spans a boundary is offset by the totals of its preceding slices. Sampling only
affects load balancing: results are exact for any choice of boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tablewright.functions.core import evaluate_once
from tablewright.operators.relational.joins import join_per_key
from tablewright.session import get_parallelism, materialize

MIN_SLICE_ROWS = 2048
TARGET_SLICE_ROWS = 4_000_000
MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 16
_SLICE_COL = "_slice"


@dataclass(frozen=True)
class _Cuts:
    """Range boundaries that split the sort order into slices.

    ``points`` is a sorted constant array of ``count`` boundary keys. A row's slice ID is the number of
    boundaries below its key. ``in_cut_group`` is true for rows in the same group as a boundary key;
    no other group can span slices.
    """

    key: Column
    points: Column
    count: int
    in_cut_group: Column

    @classmethod
    def sampled(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> "_Cuts | None":
        """Sample slice boundaries from ``df``, or return None if it is small enough for a single slice."""
        row_count = df.count()
        target_slices = max(
            4 * get_parallelism(df.sparkSession), row_count // TARGET_SLICE_ROWS
        )
        num_slices = min(row_count // MIN_SLICE_ROWS, target_slices, MAX_SLICES)
        if num_slices < 2:
            return None
        # Leading with the group hash keeps each group contiguous and short-circuits most comparisons.
        group_hash = xxhash64(lit(0), *group_cols)
        sort_key = struct(group_hash.alias("_group"), *group_cols, *order_cols)
        sample = df.select(sort_key.alias("key")).sample(
            num_slices * _SAMPLES_PER_SLICE / row_count, seed=0
        )
        bounds = F.filter(
            sort_array(collect_list("key")),
            lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0,
        )
        bounds_json, hashes = sample.agg(to_json(bounds), bounds["_group"]).first()
        key_type = sample.schema["key"].dataType.toNullable()
        points = sort_array(from_json(lit(bounds_json), ArrayType(key_type)))
        return cls(
            sort_key.cast(key_type),
            points,
            len(hashes),
            group_hash.isin(list(set(hashes))),
        )

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID by binary search, unrolled into one projection per step to allow codegen."""
        slice_id = col(_SLICE_COL)
        result = df.withColumns({"_sort_key": self.key, _SLICE_COL: lit(0)})
        for bit in reversed(range(self.count.bit_length())):
            is_above_boundary = get(self.points, slice_id + ((1 << bit) - 1)) < col(
                "_sort_key"
            )
            result = result.withColumn(
                _SLICE_COL, slice_id + when(is_above_boundary, 1 << bit).otherwise(0)
            )
        return result.withColumn(_SLICE_COL, evaluate_once(slice_id)).drop("_sort_key")


def _compute_slice_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    bounds: _Cuts,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Compute each group's totals over its preceding slices. Returns at most two rows per slice."""
    preceding = (
        Window.partitionBy(*group_cols)
        .orderBy(_SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = struct(*[F.sum(name).over(preceding).alias(name) for name in totals])
    return (
        bounds.with_slice(df.filter(bounds.in_cut_group))
        .groupBy(*group_cols, _SLICE_COL)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(*group_cols, _SLICE_COL, offsets.alias("_carried"))
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    totals: Mapping[str, Column],
    basis: DataFrame | None = None,
) -> DataFrame:
    """Add an inclusive running sum per group for each entry in ``totals``, ordered by ascending ``order_cols``.

    ``order_cols`` should be unique within a group, and the summed values must not be null. The input is
    scanned several times: materialize it if it is expensive to compute, or pass a cheaper DataFrame with
    the same rows as ``basis``.
    """
    basis = df if basis is None else basis
    bounds = _Cuts.sampled(basis, group_cols, order_cols)

    def add_totals(rows: DataFrame, *keys: str) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return rows.withColumns(
            {name: F.sum(value).over(window) for name, value in totals.items()}
        )

    if bounds is None:
        return add_totals(df, *group_cols)
    slice_totals = add_totals(bounds.with_slice(df), *group_cols, _SLICE_COL)
    offsets = _compute_slice_offsets(basis, group_cols, bounds, totals)
    return (
        join_per_key(slice_totals, broadcast(offsets), [*group_cols, _SLICE_COL])
        .withColumns(
            {
                name: col(name) + coalesce(col("_carried")[name], lit(0))
                for name in totals
            }
        )
        .drop(_SLICE_COL, "_carried")
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str = "position",
    start: int = 0,
    basis: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers per group, beginning at ``start``. Empty ``group_cols`` numbers the whole table."""
    numbered = with_running_totals(
        df, group_cols, order_cols, {output_col: lit(1)}, basis
    )
    return numbered.withColumn(output_col, col(output_col) + (start - 1))


def compute_percentile_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """For each distinct non-null value, compute the percentage of its group's other non-null rows that are smaller."""
    value_counts = materialize(
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_tied"))
    )
    ranked = with_running_totals(
        value_counts, group_cols, [value_col], {"_up_to": col("_tied")}
    )
    sizes = value_counts.groupBy(*group_cols).agg(F.sum("_tied").alias("_size"))
    ranked = (
        join_per_key(ranked, sizes, group_cols)
        if group_cols
        else ranked.withColumn("_size", sizes.scalar())
    )
    percentile = (
        100 * (col("_up_to") - col("_tied")) / greatest(col("_size") - 1, lit(1))
    )
    return ranked.select(*group_cols, value_col, percentile.alias(output_col))


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark pushes the limit down to each map task, so even a very large group shuffles only a few rows.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_cols`` values."""
    return get_top_n_per_group(
        df, keys, [desc(name) for name in order_cols], 1, "_place"
    ).drop("_place")
