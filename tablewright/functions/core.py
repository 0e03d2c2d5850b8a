"""Helpers for column references, literals and numeric expressions."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    explode,
    from_json,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, NumericType

UNKNOWN = "Unknown"
INFINITY = float("inf")


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, NumericType)


def typed_literal(value: Any, ddl: str) -> Column:
    """Build a typed array or map literal. Catalyst constant-folds it once, regardless of its size."""
    return from_json(lit(json.dumps(value)), ddl)


def string_array_literal(values: Iterable[str] = ()) -> Column:
    return typed_literal(list(values), "array<string>")


def evaluate_once(value: Column) -> Column:
    """Prevent an expensive expression from being re-evaluated. Use the result as a top-level column.

    Catalyst inlines a column's expression into the filters and lambdas that reference it, evaluating it
    once per use. It never inlines a generator, so this explodes a single-element array.
    """
    return explode(array(value))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, in input order; an empty array, not null, if there are none."""
    names = array(*[when(condition, name) for name, condition in conditions.items()])
    return array_compact(names.cast("array<string>"))


def unpivot_values(
    values: Mapping[str, Column], name: str, value: str, ddl: str = "string"
) -> Column:
    """Return a generator expression that unpivots ``values`` into one (``name``, ``value``) row per entry."""
    pairs = array(*[struct(lit(key), expr.cast(ddl)) for key, expr in values.items()])
    return inline(pairs.cast(f"array<struct<{name}:string,{value}:{ddl}>>"))


def coalesce_unknown(name: str) -> Column:
    """Cast the column to string and replace nulls with the ``UNKNOWN`` category."""
    return coalesce(column(name).cast("string"), lit(UNKNOWN)).alias(name)


def is_finite(value: Column) -> Column:
    """Check whether the value is finite. False for NaN, which Spark orders above infinity; null for null."""
    return F.abs(value) < INFINITY


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def all_finite(values: Column) -> Column:
    """Return true only for a non-empty array of non-null, finite numbers."""
    # array_contains returns null, not false, when there is no match and the array has a null element.
    no_nulls = ~array_contains(values, INFINITY)
    return coalesce(
        no_nulls & is_finite(array_min(values)) & is_finite(array_max(values)),
        lit(False),
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision to avoid decimal rounding; return null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean(value: Column | str) -> Column:
    """Compute the mean as the exact sum over the count. ``avg`` would round a decimal mean to a few places."""
    return safe_divide(F.sum(value), count(value))


def sum_or_zero(value: Column | str) -> Column:
    """Compute the exact sum of the column, or 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))
