"""Pairwise association measures between columns, chosen by column type.

Rows are exploded into column pairs only just before a partial aggregation. Ranks and categories stay in DataFrames,
so high-cardinality and heavily skewed columns are supported.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    greatest,
    inline,
    isnotnull,
    lit,
    sqrt,
    stddev_pop,
    struct,
    var_pop,
    when,
)
from pyspark.sql.types import BooleanType, IntegralType, StringType

from tablewright.functions.core import (
    column,
    columns_of_type,
    typed_literal,
    numeric_columns,
    safe_divide,
    unpivot_values,
)
from tablewright.operators.catalog.entries import TableAnnotations
from tablewright.operators.relational.joins import (
    join_per_key,
    estimate_row_bytes,
    hint_join_strategy,
)
from tablewright.operators.relational.ordering import with_running_totals
from tablewright.session import (
    run_concurrently,
    create_local_df,
    materialize,
    union_all,
)

ASSOCIATION_MEASURES = ("pearson", "spearman", "cramers_v", "correlation_ratio")

# Magnitudes below this threshold are floating-point noise and are reported as 0.
_EPSILON = 1e-6

ColumnPairs = Mapping[int, tuple[str, str]]


def _explode_pairs(
    df: DataFrame, pair_columns: Mapping[int, Sequence[Column | str]], ddl: str
) -> DataFrame:
    """Explode each row into one row per ``pair`` ID, dropping those where ``x`` or ``y`` is null."""
    structs = [
        struct(lit(pair_id), *values).cast(f"struct<pair int, {ddl}>")
        for pair_id, values in pair_columns.items()
    ]
    return df.select(inline(array(*structs))).filter(isnotnull("x") & isnotnull("y"))


def _with_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``<name>_ranks`` struct for each column.

    The struct has a field for each of ``columns``: the value's average rank among rows where that column is not null.
    """
    tie_counts = {other: col(f"{other}_tied") for other in columns}
    value_counts = materialize(
        df.select(
            *columns,
            unpivot_values(
                {name: col(name) for name in columns}, "source", "level", "double"
            ),
        )
        .filter(isnotnull("level"))
        .groupBy("source", "level")
        .agg(*[F.count(other).alias(f"{other}_tied") for other in columns])
    )
    mean_ranks = struct(
        *[
            (col(other) - (count - 1) / 2).alias(other)
            for other, count in tie_counts.items()
        ]
    )
    cumulative_counts = with_running_totals(
        value_counts, ["source"], ["level"], tie_counts
    )
    ranks = materialize(
        cumulative_counts.select("source", "level", mean_ranks.alias("ranks"))
    )
    estimated_bytes = dict(
        ranks.groupBy("source").agg(F.sum(estimate_row_bytes(ranks))).collect()
    )
    # Join the largest rank tables first, so rows are still narrow if a shuffle is needed.
    for name in sorted(columns, key=lambda col_name: -estimated_bytes.get(col_name, 0)):
        column_ranks = (
            ranks.filter(col("source") == name)
            .select("level", "ranks")
            .toDF(name, f"{name}_ranks")
        )
        df = df.join(
            hint_join_strategy(column_ranks, estimated_bytes.get(name, 0)), name, "left"
        )
    return df


def _safe_correlation(x: str, y: str) -> Column:
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, safe_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def _compute_numeric_correlations(df: DataFrame, pairs: ColumnPairs) -> DataFrame:
    columns = sorted({name for pair in pairs.values() for name in pair})
    pair_columns = {
        pair_id: [x, y, col(f"{x}_ranks")[y], col(f"{y}_ranks")[x]]
        for pair_id, (x, y) in pairs.items()
    }
    pairs_df = _explode_pairs(
        _with_ranks(df.select(*columns), columns),
        pair_columns,
        "x double, y double, x_rank double, y_rank double",
    )
    return pairs_df.groupBy("pair").agg(
        F.count("*").alias("pair_count"),
        _safe_correlation("x", "y").alias("pearson"),
        _safe_correlation("x_rank", "y_rank").alias("spearman"),
    )


def _compute_cramers_v(df: DataFrame, pairs: ColumnPairs) -> DataFrame:
    """Compute Cramer's V from the non-zero cells of the contingency table.

    Uses the identity ``chi^2 / n = sum(count^2 / (row_total * column_total)) - 1``.
    """
    contingency_df = materialize(
        _explode_pairs(df, pairs, "x string, y string")
        .groupBy("pair", "x", "y")
        .count()
    )
    marginals = {
        axis: contingency_df.groupBy("pair", axis).agg(
            F.sum("count").alias(f"{axis}_total")
        )
        for axis in "xy"
    }
    cardinalities = union_all(
        marginal.groupBy("pair").count() for marginal in marginals.values()
    )
    for axis, marginal in marginals.items():
        contingency_df = join_per_key(contingency_df, marginal, ["pair", axis])
    cell_term = col("count") / col("x_total") * col("count") / col("y_total")
    v_squared = safe_divide(greatest(col("shares") - 1, lit(0.0)), col("narrower") - 1)
    return (
        contingency_df.groupBy("pair")
        .agg(F.sum("count").alias("pair_count"), F.sum(cell_term).alias("shares"))
        .join(
            cardinalities.groupBy("pair").agg(F.min("count").alias("narrower")), "pair"
        )
        .select("pair", "pair_count", sqrt(v_squared).alias("cramers_v"))
    )


def _compute_correlation_ratio(df: DataFrame, pairs: ColumnPairs) -> DataFrame:
    agg_funcs = {
        "rows": F.count,
        "mean": avg,
        "variance": var_pop,
        "low": F.min,
        "high": F.max,
    }
    by_category = _explode_pairs(df, pairs, "x double, y string").groupBy("pair", "y")
    category_stats = materialize(
        by_category.agg(
            *[agg_func("x").alias(name) for name, agg_func in agg_funcs.items()]
        )
    )
    row_count, mean = col("rows"), col("mean")
    overall_means = category_stats.groupBy("pair").agg(
        (F.sum(row_count * mean) / F.sum(row_count)).alias("overall_mean")
    )
    ss_between = F.sum(row_count * (mean - col("overall_mean")) ** 2)
    ss_within = F.sum(row_count * col("variance"))
    both_vary = (F.count("*") > 1) & (F.min("low") < F.max("high"))
    correlation_ratio = when(
        both_vary, sqrt(safe_divide(ss_between, ss_between + ss_within))
    )
    by_pair = join_per_key(category_stats, overall_means, ["pair"]).groupBy("pair")
    return by_pair.agg(
        F.sum(row_count).alias("pair_count"),
        correlation_ratio.alias("correlation_ratio"),
    )


def compute_associations(
    df: DataFrame, numerical_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Return one row of association measures per column pair, with ``column_a`` sorting before ``column_b``.

    Numerical pairs get ``pearson`` and ``spearman``, categorical pairs ``cramers_v``, and mixed pairs
    ``correlation_ratio``; the other measures are null. Each pair uses the ``pair_count`` rows where both
    values are non-null. All measures are null unless both columns vary across those rows.
    """
    cast_types = dict.fromkeys(numerical_cols, "double") | dict.fromkeys(
        categorical_cols, "string"
    )
    aliases = {name: f"c{index}" for index, name in enumerate(cast_types)}
    values_df = df.select(
        *[
            column(name).cast(data_type).alias(aliases[name])
            for name, data_type in cast_types.items()
        ]
    )
    pair_ids = {
        pair: pair_id
        for pair_id, pair in enumerate(combinations(sorted(cast_types), 2))
    }
    pairs_by_measure = {
        _compute_numeric_correlations: combinations(numerical_cols, 2),
        _compute_cramers_v: combinations(categorical_cols, 2),
        _compute_correlation_ratio: product(numerical_cols, categorical_cols),
    }
    tasks = [
        partial(compute_measure, values_df, pairs_by_id)
        for compute_measure, pairs in pairs_by_measure.items()
        if (
            pairs_by_id := {
                pair_ids[min(x, y), max(x, y)]: (aliases[x], aliases[y])
                for x, y in pairs
            }
        )
    ]
    spark = df.sparkSession
    empty_df = create_local_df(
        spark,
        [],
        "pair int, pair_count bigint, "
        + ", ".join(f"{name} double" for name in ASSOCIATION_MEASURES),
    )
    pair_rows = [(pair_id, *pair) for pair, pair_id in pair_ids.items()]
    return (
        create_local_df(spark, pair_rows, "pair int, column_a string, column_b string")
        .join(union_all([empty_df, *run_concurrently(spark, *tasks)]), "pair", "left")
        .withColumns(
            {
                name: when(F.abs(name) < _EPSILON, 0.0).otherwise(col(name))
                for name in ASSOCIATION_MEASURES
            }
        )
        .fillna({"pair_count": 0})
        .drop("pair")
    )


def compute_annotated_associations(
    df: DataFrame, annotations: TableAnnotations
) -> DataFrame:
    """Run ``compute_associations`` on columns annotated as numerical or categorical and add their business meanings.

    Excludes identifiers and columns whose data type doesn't match their annotation.
    """
    identifier_cols = annotations.columns(purpose="identifier")
    discrete_cols = columns_of_type(df, StringType, IntegralType, BooleanType)
    numerical_cols, categorical_cols = [
        [
            name
            for name in annotations.columns(candidate_cols, stype=stype)
            if name not in identifier_cols
        ]
        for stype, candidate_cols in (
            ("numerical", numeric_columns(df)),
            ("categorical", discrete_cols),
        )
    ]
    meanings = {
        name: entry.get("business_meaning")
        for name, entry in annotations.entries.items()
    }
    meaning_cols = {
        f"meaning_{side}": typed_literal(meanings, "map<string,string>")[
            col(f"column_{side}")
        ]
        for side in "ab"
    }
    return compute_associations(df, numerical_cols, categorical_cols).withColumns(
        meaning_cols
    )
