"""Exact order statistics without sorting or shuffling the data.

Spark's exact ``percentile`` collects all distinct values in one task. This module uses a quantile sketch only
to bracket each requested rank. Each additional scan narrows the bracket by a factor of several hundred, until
the remaining values can be counted exactly: two scans for ten million rows, four for a trillion.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from tablewright.functions.core import (
    INFINITY,
    column,
    finite_or_null,
    typed_literal,
    unpivot_values,
)
from tablewright.session import coalesce_splits

MAX_BRACKET_ROWS = 50_000
_GRID_STEPS = 1000
_SKETCH_ACCURACY = 4 * _GRID_STEPS


@dataclass(frozen=True)
class _Bracket:
    """An interval [low, high] containing the value at ``rank``, with at most ``inside`` rows strictly within it."""

    name: str
    rank: int
    low: float = -INFINITY
    high: float = INFINITY
    inside: int = 0

    @property
    def span(self) -> tuple[str, float, float]:
        return self.name, self.low, self.high

    def narrowed(self, rows_below: int, inside: int, grid: list[float]) -> "_Bracket":
        if self.rank < rows_below:
            return replace(self, high=self.low, inside=0)
        if self.rank >= rows_below + inside:
            return replace(self, low=self.high, inside=0)
        # Pad by one grid step on each side to cover the sketch's rank error.
        step = (self.rank - rows_below + 1) * _GRID_STEPS // inside
        low = grid[max(step - 1, 0)]
        high = grid[min(step + 2, _GRID_STEPS)]
        return replace(
            self,
            low=low,
            high=high,
            inside=0 if low == high else 4 * inside // _GRID_STEPS,
        )


def _sketch_quantiles(
    df: DataFrame, spans: Sequence[tuple[str, float, float]]
) -> dict[tuple, tuple]:
    """Return row counts and approximate quantiles for each span.

    Each result holds the row count at or below the lower bound, the row count strictly between the bounds,
    and a quantile grid over the latter rows.
    """
    probabilities = typed_literal(
        [step / _GRID_STEPS for step in range(_GRID_STEPS + 1)], "array<double>"
    )
    agg_exprs = []
    for name, low, high in spans:
        value = finite_or_null(column(name).cast("double"))
        span_value = when((value > low) & (value < high), value)
        grid = percentile_approx(span_value, probabilities, _SKETCH_ACCURACY)
        agg_exprs.append(
            struct(count_if(value <= low), F.count(span_value), grid).alias(
                f"span_{len(agg_exprs)}"
            )
        )
    return dict(zip(spans, coalesce_splits(df).agg(*agg_exprs).first(), strict=True))


def _assign_bucket(name: str, brackets: Sequence[_Bracket]) -> Column:
    """Assign bucket IDs in value order: odd for the column's brackets, even for the gaps around them."""
    value = finite_or_null(column(name).cast("double"))
    bucket = when(lit(False), 0)
    spans = sorted(
        {(bracket.low, bracket.high) for bracket in brackets if bracket.name == name}
    )
    for index, (low, high) in enumerate(spans):
        bucket = bucket.when(value < low, 2 * index).when(value <= high, 2 * index + 1)
    return bucket


def _resolve_ranks(
    df: DataFrame, brackets: Sequence[_Bracket]
) -> dict[_Bracket, Fraction]:
    """Find the exact value at each requested rank from cumulative row counts of gaps and bracketed values.

    Values are collected as strings to preserve the full precision of longs and decimals.
    """
    buckets = {
        name: _assign_bucket(name, brackets)
        for name in {bracket.name for bracket in brackets}
    }
    cells = {
        name: struct(bucket, when(bucket % 2 == 1, column(name)))
        for name, bucket in buckets.items()
    }
    bucketed = df.select(
        unpivot_values(cells, "name", "cell", "struct<zone:int,text:string>")
    ).select("name", "cell.*")
    histograms = {name: Counter() for name in buckets}
    for name, bucket, text, count in (
        bucketed.filter(isnotnull("zone")).groupBy(*bucketed.columns).count().collect()
    ):
        histograms[name][bucket, Fraction(text or 0)] += count

    sorted_keys = {name: sorted(histogram) for name, histogram in histograms.items()}
    cum_counts = {
        name: list(accumulate(histograms[name][key] for key in keys))
        for name, keys in sorted_keys.items()
    }
    resolved = {
        b: sorted_keys[b.name][bisect_right(cum_counts[b.name], b.rank)]
        for b in brackets
    }
    if any(bucket % 2 == 0 for bucket, _ in resolved.values()):
        raise RuntimeError(
            "A rank fell outside its bracket: the rows changed between two scans"
        )
    return {bracket: value for bracket, (_, value) in resolved.items()}


def compute_order_statistics(
    df: DataFrame, columns: Sequence[str], get_ranks: Callable[[int], Sequence[int]]
) -> dict[str, tuple[int, dict[int, Fraction]]]:
    """Return each numeric column's count n of finite values and its values at the zero-based ranks ``get_ranks(n)``.

    Ranks outside 0..n-1 are omitted. ``df`` must be deterministic, returning the same rows on every scan.
    """
    counts, brackets = {}, []
    for (name, *_), (rows_below, count, grid) in _sketch_quantiles(
        df, [_Bracket(name, 0).span for name in columns]
    ).items():
        counts[name] = count
        brackets += [
            _Bracket(name, rank).narrowed(rows_below, count, grid)
            for rank in get_ranks(count)
            if 0 <= rank < count
        ]
    while oversized_spans := list(
        {bracket.span for bracket in brackets if bracket.inside > MAX_BRACKET_ROWS}
    ):
        sketches = _sketch_quantiles(df, oversized_spans)
        brackets = [
            b.narrowed(*sketches[b.span]) if b.span in sketches else b for b in brackets
        ]
    resolved = _resolve_ranks(df, brackets) if brackets else {}
    return {
        name: (
            count,
            {
                bracket.rank: value
                for bracket, value in resolved.items()
                if bracket.name == name
            },
        )
        for name, count in counts.items()
    }


def compute_exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[Fraction]]:
    """Compute quantiles as exact fractions, interpolating linearly at position probability * (n - 1).

    Columns with no finite values are omitted.
    """

    def get_positions(count: int) -> list[Fraction]:
        return [
            Fraction(str(probability)) * (count - 1) for probability in probabilities
        ]

    def get_adjacent_ranks(count: int) -> list[int]:
        return [
            round_fn(position)
            for position in get_positions(count)
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(values: dict[int, Fraction], position: Fraction) -> Fraction:
        low = values[math.floor(position)]
        high = values[math.ceil(position)]
        return low + (high - low) * (position % 1)

    return {
        name: [interpolate(values, position) for position in get_positions(count)]
        for name, (count, values) in compute_order_statistics(
            df, columns, get_adjacent_ranks
        ).items()
        if count
    }
