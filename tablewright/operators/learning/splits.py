"""Deterministic sampling, splitting and mini-batching, based on a unique key rather than physical row order."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lit, row_number, when

from tablewright.functions.core import column
from tablewright.functions.draws import DEFAULT_SEED, random_bits, uniform
from tablewright.operators.relational.ordering import with_row_number
from tablewright.operators.relational.quantiles import compute_order_statistics

SUBSETS = ("train", "val", "test")


def sample_rows(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED, least_rows: int = 0
) -> DataFrame:
    """Sample the ``size`` rows with the smallest random values (all rows if fewer), numbered by ``draw_no``.

    Rows above a cutoff are filtered out before the sort. The cutoff has a margin of ten standard
    deviations, so the probability of an undersized sample is below 1e-20. Pass a known lower bound
    on the row count as ``least_rows`` to skip counting ``df``.
    """
    cutoff = (size + 10 * math.sqrt(size) + 50) / max(least_rows or df.count(), 1)
    sort_cols = ["_draw", column(key)]
    candidates_df = df.withColumn("_draw", uniform(column(key), "sample", seed)).filter(
        col("_draw") < cutoff
    )
    sample_df = candidates_df.orderBy(*sort_cols).limit(size)
    return sample_df.withColumn(
        "draw_no", row_number().over(Window.orderBy(*sort_cols))
    ).drop("_draw")


def _compute_split_boundaries(row_count: int, fractions: Sequence[float]) -> list[int]:
    return list(
        accumulate(
            math.floor(Fraction(str(fraction)) * row_count) for fraction in fractions
        )
    )


def _assign_subset_by_boundaries(value: Column, boundaries: Sequence) -> Column:
    """Assign a subset using exclusive upper boundaries, where None means unbounded."""
    cases = [
        when(lit(True) if end is None else value < end, name)
        for name, end in zip(SUBSETS, boundaries)
    ]
    return coalesce(*cases, lit(SUBSETS[len(boundaries)]))


def assign_subset_by_position(
    position: Column, row_count: int, fractions: Sequence[float]
) -> Column:
    """Assign a subset by zero-based position: floor(fraction * row_count) rows per fraction, then the remainder."""
    return _assign_subset_by_boundaries(
        position, _compute_split_boundaries(row_count, fractions)
    )


def with_ordered_subset(
    df: DataFrame, key: str, fractions: Sequence[float]
) -> DataFrame:
    """Add ``subset``, splitting on a unique integer key into the same exact sizes as ``assign_subset_by_position``.

    Only the boundary keys are looked up, which avoids numbering or shuffling the rows.
    """
    row_count, keys = compute_order_statistics(
        df, [key], lambda n: _compute_split_boundaries(n, fractions)
    )[key]
    boundary_keys = [
        int(keys[end]) if end in keys else None
        for end in _compute_split_boundaries(row_count, fractions)
    ]
    return df.withColumn(
        "subset", _assign_subset_by_boundaries(column(key), boundary_keys)
    )


def assign_subset_by_key(
    key: Column | str, fractions: Sequence[float] = (0.8,), seed: int = DEFAULT_SEED
) -> Column:
    """Assign a pseudorandom subset by key. Sizes are approximate, but an assignment never depends on other rows."""
    return _assign_subset_by_boundaries(
        uniform(key, "split", seed), list(accumulate(fractions))
    )


def with_minibatches(
    df: DataFrame, group: Sequence[str], key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each row's position and batch index within its group, in key order and in a deterministic shuffled order."""
    random_df = df.withColumn("_draw", random_bits(column(key), "shuffle", seed))
    ordered_df = with_row_number(random_df, group, [key], "ordered_position")
    shuffled_df = with_row_number(
        ordered_df, group, ["_draw", key], "shuffled_position", basis=random_df
    )
    batch_cols = {
        f"{order}_batch": expr(f"{order}_position div {size:d}")
        for order in ("ordered", "shuffled")
    }
    return shuffled_df.withColumns(batch_cols).drop("_draw")
