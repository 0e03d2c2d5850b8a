"""Outlier detection for numeric values and vectors."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    inline,
    isnan,
    least,
    lit,
    percentile_approx,
    posexplode,
    size,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tablewright.functions.core import all_finite, column, typed_literal
from tablewright.functions.scoring import squared_distance
from tablewright.operators.relational.joins import join_per_key
from tablewright.operators.relational.quantiles import compute_exact_quantiles
from tablewright.session import coalesce_splits, materialize


def find_iqr_outliers(
    df: DataFrame, key_col: str, columns: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return one row per value more than ``iqr_multiplier`` interquartile ranges outside its column's exact quartiles.

    The fences are computed with exact fractions, so a value equal to a fence is not an outlier.
    """
    structs = []
    for name, (q1, q3) in compute_exact_quantiles(df, columns, (0.25, 0.75)).items():
        margin = Fraction(str(iqr_multiplier)) * (q3 - q1)
        fences = [lit(float(q1 - margin)), lit(float(q3 + margin))]
        structs.append(struct(lit(name), column(name).cast("double"), *fences))
    array_type = "array<struct<column_name:string,observed:double,lower_fence:double,upper_fence:double>>"
    observed = col("observed")
    return (
        df.select(key_col, inline(array(*structs).cast(array_type)))
        .filter(
            ~observed.between(col("lower_fence"), col("upper_fence")) & ~isnan(observed)
        )
        .withColumn("capped", least(greatest(observed, "lower_fence"), "upper_fence"))
    )


def with_z_scores(
    df: DataFrame, group_col: str, value_col: str, threshold: float = 3.0
) -> DataFrame:
    """Add ``group_mean``, ``group_std``, ``z_score`` and ``is_unusual``. Zero-variance groups get null z-scores."""
    group_stats = df.groupBy(group_col).agg(
        avg(value_col).alias("group_mean"),
        when(F.min(value_col) == F.max(value_col), 0.0)
        .otherwise(stddev_pop(value_col))
        .alias("group_std"),
    )
    return (
        join_per_key(df, group_stats, [group_col])
        .withColumn(
            "z_score", try_divide(col(value_col) - col("group_mean"), "group_std")
        )
        .withColumn(
            "is_unusual", coalesce(F.round(F.abs("z_score"), 9) > threshold, lit(False))
        )
    )


def flag_distance_outliers(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    dimensions: int,
    quantile: float = 0.95,
) -> DataFrame:
    """Compute each vector's squared distance from the centroid and flag those above the approximate ``quantile``.

    Vectors with the wrong length or non-finite elements are skipped. The quantile has a relative
    rank error of at most 1/10,000.
    """
    vector = column(vector_col).cast("array<double>")
    valid_df = df.filter((size(vector) == dimensions) & all_finite(vector)).select(
        key_col, vector.alias("vector")
    )
    means = dict(
        valid_df.select(posexplode("vector")).groupBy("pos").avg("col").collect()
    )
    centroid = typed_literal(
        [means[position] for position in sorted(means)], "array<double>"
    )
    distances = materialize(
        valid_df.select(
            key_col, squared_distance(col("vector"), centroid).alias("distance")
        )
    )
    threshold = lit(
        coalesce_splits(distances)
        .agg(percentile_approx("distance", quantile, 10_000))
        .first()[0]
    ).cast("double")
    return distances.withColumns(
        {"threshold": threshold, "is_anomaly": col("distance") > threshold}
    )
