"""Column profiling. Each profile processes all its columns together and returns one row per column."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    sort_array,
    stddev_pop,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tablewright.functions.core import (
    column,
    finite_or_null,
    numeric_columns,
    unpivot_values,
    string_array_literal,
)
from tablewright.operators.relational.ordering import get_top_n_per_group
from tablewright.operators.relational.quantiles import compute_exact_quantiles
from tablewright.session import coalesce_splits, create_local_df, materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_DISTINCT_SKETCH_BITS = 14


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    ddl: str,
    build_aggs: Callable[[str], list[Column]],
) -> DataFrame:
    """Compute the ``build_aggs`` aggregates for all columns in one scan, then unpivot to one row per column."""
    struct_type = f"struct<column_name string, {ddl}>"
    structs = array(
        *[struct(lit(name), *build_aggs(name)).cast(struct_type) for name in columns]
    )
    return df.agg(structs.cast(f"array<{struct_type}>").alias("cells")).select(
        inline("cells")
    )


def unpivot_as_strings(
    df: DataFrame, columns: Sequence[str], *passthrough_cols: Column
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``value``, keeping ``passthrough_cols``."""
    return df.select(
        *passthrough_cols,
        unpivot_values(
            {name: column(name) for name in columns}, "column_name", "value"
        ),
    )


def basic_profile(df: DataFrame) -> DataFrame:
    """Compute row and null counts, plus the min and max of numeric columns as both doubles and strings."""
    numeric_cols = numeric_columns(df)

    def build_aggs(name: str) -> list[Column]:
        min_max = (
            [F.min(column(name)), F.max(column(name))]
            if name in numeric_cols
            else [lit(None)] * 2
        )
        return [count("*"), count_if(column(name).isNull()), *min_max, *min_max]

    ddl = "row_count bigint, null_count bigint, min_value double, max_value double, min_text string, max_text string"
    return _aggregate_per_column(df, df.columns, ddl, build_aggs)


def exact_profile(df: DataFrame, distinct_cols: Sequence[str]) -> DataFrame:
    """Extend ``basic_profile`` with an exact ``distinct_count`` for ``distinct_cols``."""
    distinct_values = unpivot_as_strings(df, distinct_cols).dropna().distinct()
    distinct_counts = distinct_values.groupBy("column_name").agg(
        count("*").alias("distinct_count")
    )
    default_count = when(col("column_name").isin(list(distinct_cols)), 0)
    profile_df = basic_profile(df).join(distinct_counts, "column_name", "left")
    return profile_df.withColumn(
        "distinct_count", coalesce("distinct_count", default_count)
    )


def compute_numeric_means(df: DataFrame) -> DataFrame:
    """Compute the ``mean_value`` of each numeric column."""
    return _aggregate_per_column(
        df,
        numeric_columns(df),
        "mean_value double",
        lambda name: [avg(column(name).cast("double"))],
    )


def approximate_profile(df: DataFrame) -> DataFrame:
    """Compute exact counts, min and max, plus approximate distinct counts and quartiles.

    Runs in a single scan without shuffling input rows.
    """
    numeric_cols = numeric_columns(df)

    def build_aggs(name: str) -> list[Column]:
        value = column(name)
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), _DISTINCT_SKETCH_BITS
        )
        counts = [count("*"), count("*") - count(value), hll_sketch_estimate(sketch)]
        if name not in numeric_cols:
            return counts + [lit(None)] * 3
        quartiles = percentile_approx(
            value.cast("double"), list(QUARTILES.values()), 1000
        )
        return [*counts, F.min(value), quartiles, F.max(value)]

    ddl = (
        "row_count bigint, null_count bigint, distinct_estimate bigint, "
        "min_value double, quartiles array<double>, max_value double"
    )
    quartiles = [
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    profile_df = _aggregate_per_column(coalesce_splits(df), df.columns, ddl, build_aggs)
    return profile_df.select(*profile_df.columns[:-2], *quartiles, "max_value")


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and exact quartiles for numeric columns."""
    quantiles = compute_exact_quantiles(df, columns, list(QUARTILES.values()))

    def build_aggs(name: str) -> list[Column]:
        value = column(name)
        quartiles = (
            [lit(float(quantile)) for quantile in quantiles[name]]
            if name in quantiles
            else [lit(None)] * 3
        )
        counts = [count(value), count_if(value.isNull())]
        return [
            *counts,
            avg(value),
            stddev_pop(value),
            F.min(value),
            *quartiles,
            F.max(value),
        ]

    stat_names = ["mean_value", "std_value", "min_value", *QUARTILES, "max_value"]
    ddl = "value_count bigint, null_count bigint, " + ", ".join(
        f"{name} double" for name in stat_names
    )
    return _aggregate_per_column(df, columns, ddl, build_aggs)


def array_profile(df: DataFrame, array_col: str, stype: str) -> DataFrame:
    """Return a one-row profile of an array column's lengths and elements.

    Numeric elements get a mean and standard deviation; other types get a distinct count.
    A null or empty array explodes to exactly one row, so one scan counts both the arrays and their elements.
    """
    values = column(array_col)
    length = col("length")
    element = col("element")
    elements_df = df.select(
        array_size(values).alias("length"), explode_outer(values).alias("element")
    )
    distinct_count = mean = stddev = lit(None)
    if isinstance(elements_df.schema["element"].dataType, NumericType):
        element = finite_or_null(element.cast("double"))
        mean = avg(element)
        stddev = stddev_pop(element)
    else:
        distinct_count = count_distinct(element)
    return elements_df.agg(
        lit(array_col).alias("column_name"),
        lit(stype).alias("stype"),
        count_if(length.isNull()).alias("null_rows"),
        count_if(length == 0).alias("empty_rows"),
        F.max(length).alias("max_length"),
        count(element).alias("element_count"),
        distinct_count.cast("bigint").alias("distinct_count"),
        mean.cast("double").alias("mean_value"),
        stddev.cast("double").alias("std_value"),
    )


def inspect_values(
    df: DataFrame, order_col: str, max_distinct: int = 10, sample_size: int = 5
) -> DataFrame:
    """Return each column's type, counts and sample of distinct values, in order of first appearance by ``order_col``.

    Columns with at most ``max_distinct`` distinct values list all of them; others list the first ``sample_size``.
    """
    value_counts = materialize(
        unpivot_as_strings(df, df.columns, column(order_col).alias("seen_at"))
        .groupBy("column_name", "value")
        .agg(F.min("seen_at").alias("seen_at"), count("*").alias("rows"))
    )
    column_counts = value_counts.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(col("value").isNull(), col("rows"))).alias("null_count"),
        count("value").alias("distinct_count"),
    )
    first_values = (
        get_top_n_per_group(
            value_counts.dropna(subset="value"),
            ["column_name"],
            ["seen_at", "value"],
            max_distinct,
        )
        .groupBy("column_name")
        .agg(
            sort_array(collect_list(struct("place", "value")))["value"].alias(
                "earliest"
            )
        )
    )
    schema_df = create_local_df(
        df.sparkSession,
        [
            (field.name, ordinal, field.dataType.simpleString())
            for ordinal, field in enumerate(df.schema, 1)
        ],
        "column_name string, ordinal int, data_type string",
    )
    sample_limit = when(col("distinct_count") <= max_distinct, max_distinct).otherwise(
        sample_size
    )
    return (
        schema_df.join(
            column_counts.join(first_values, "column_name", "left"),
            "column_name",
            "left",
        )
        .fillna(0)
        .withColumn(
            "sample_values",
            coalesce(F.slice("earliest", 1, sample_limit), string_array_literal()),
        )
        .drop("earliest")
    )
