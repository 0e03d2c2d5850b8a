"""Bias metrics that compare the outcome rates of sensitive groups with the overall rate."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tablewright.functions.core import coalesce_unknown, unpivot_values


def compute_positive_rates(
    df: DataFrame,
    attributes: Sequence[str],
    is_positive: Column,
    partition_cols: Sequence[str] = (),
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the positive rate for each attribute value and its difference from the overall rate.

    Rates are compared within each combination of ``partition_cols``. ``extra_aggs`` adds further aggregates.
    """
    attribute_window = Window.partitionBy(*partition_cols, "attribute_name")
    return (
        df.select(
            "*",
            unpivot_values(
                {name: coalesce_unknown(name) for name in attributes},
                "attribute_name",
                "group_value",
            ),
        )
        .groupBy(*partition_cols, "attribute_name", "group_value")
        .agg(
            count("*").alias("row_count"),
            count_if(is_positive).alias("positives"),
            *[expr.alias(name) for name, expr in (extra_aggs or {}).items()],
        )
        .withColumns(
            {
                "positive_rate": col("positives") / col("row_count"),
                "overall_rate": F.sum("positives").over(attribute_window)
                / F.sum("row_count").over(attribute_window),
            }
        )
        .withColumn("rate_gap", col("positive_rate") - col("overall_rate"))
    )
