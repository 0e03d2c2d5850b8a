"""Column expressions for deriving targets and cleaning values."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, when

from tablewright.functions.core import finite_or_null

_NUMBER_PATTERN = (
    r"\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def map_values(
    value: Column, classes: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Map the value to the first class that lists it, or to ``default`` if it is unlisted or null."""
    return coalesce(
        *[when(value.isin(*members), name) for name, members in classes.items()],
        lit(default)
    )


def bin_right_closed(
    value: Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the (low, high] bin containing the value, or null if it is out of range."""
    intervals = zip(pairwise(edges), labels, strict=True)
    return coalesce(
        *[
            when((value > low) & (value <= high), label)
            for (low, high), label in intervals
        ]
    )


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale to [0, 1]. The epsilon avoids division by zero, so a constant column maps to 0."""
    return (value - low) / (high - low + 1e-8)


def cap(value: Column, limit: float) -> Column:
    """Clip values to an upper limit. Unlike ``least``, this preserves nulls."""
    return when(value > limit, limit).otherwise(value)


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal number as a double, returning null for any other text.

    A plain cast would also accept ``NaN``, ``41d`` and hexadecimal floats.
    """
    return finite_or_null(regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double"))
