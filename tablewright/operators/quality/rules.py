"""Data quality rules derived from column metadata, and the checks that evaluate them.

A table's rules compile to plain column expressions, so all violations are counted in one scan and
the same rules work on streaming DataFrames.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnan,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from tablewright.functions.core import (
    column,
    columns_of_type,
    names_where,
    numeric_columns,
    safe_divide,
    unpivot_values,
    string_array_literal,
)
from tablewright.operators.catalog.entries import (
    ENTRY_KEY,
    TableAnnotations,
    is_required,
)

MAX_MISSING_RATIO = 0.05

_RULE_SCHEMA = "struct<rule_name:string,valid_min:double,valid_max:double,allowed_values:array<string>>"
_REPORT_SCHEMA = (
    "struct<column_name:string,type_mismatch:boolean,range_violations:bigint,invalid_rows:bigint,"
    "null_violations:bigint,missing_share:double>"
)


def derive_rules() -> Column:
    """Derive an array of rules from a catalog entry, each with its bounds or allowed values."""
    null, data_type = lit(None), col("data_type")
    has_range = (data_type == "numerical") & coalesce(
        "valid_min", "valid_max"
    ).isNotNull()
    has_categories = (data_type == "categorical") & (size("categories") > 0)
    return array_compact(
        array(
            when(
                has_range,
                struct(lit("range"), "valid_min", "valid_max", null).cast(_RULE_SCHEMA),
            ),
            when(
                has_categories,
                struct(lit("category"), null, null, "categories").cast(_RULE_SCHEMA),
            ),
            when(
                is_required(),
                struct(lit("not_null"), null, null, null).cast(_RULE_SCHEMA),
            ),
        )
    )


def build_rule_table(catalog_df: DataFrame) -> DataFrame:
    """Return one row per catalog entry and rule."""
    return catalog_df.select(*ENTRY_KEY, inline(derive_rules()))


@dataclass(frozen=True)
class Rule:
    column_name: str
    name: str
    is_broken: Column


def _is_out_of_range(
    value: Column, lower_bound: float | None, upper_bound: float | None
) -> Column:
    """Check whether a value is out of bounds. Null and NaN values pass; a null or NaN bound is ignored."""
    lower_bound = (
        -math.inf if lower_bound is None or math.isnan(lower_bound) else lower_bound
    )
    upper_bound = (
        math.inf if upper_bound is None or math.isnan(upper_bound) else upper_bound
    )
    return ~value.between(lower_bound, upper_bound) & ~isnan(value)


def compile_rules(df: DataFrame, annotations: TableAnnotations) -> list[Rule]:
    """Compile annotations into rules, skipping any that are incompatible with the column's data type."""
    rules = []
    for name in annotations.columns(numeric_columns(df), data_type="numerical"):
        bounds = [
            annotations.entries[name].get(bound) for bound in ("valid_min", "valid_max")
        ]
        if bounds != [None, None]:
            rules.append(
                Rule(
                    name,
                    "range",
                    _is_out_of_range(column(name).cast("double"), *bounds),
                )
            )
    for name in annotations.columns(
        columns_of_type(df, StringType, IntegralType), data_type="categorical"
    ):
        if categories := annotations.entries[name].get("categories"):
            is_allowed = (
                column(name)
                .cast("string")
                .isin([value for value in categories if value is not None])
            )
            rules.append(Rule(name, "category", ~is_allowed.eqNullSafe(True)))
    for name in annotations.columns(df.columns, missing_allowed=False):
        rules.append(Rule(name, "not_null", column(name).isNull()))
    return rules


def with_rule_violations(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``broken_rules``, a sorted array of ``COLUMN:RULE`` labels, and an ``is_clean`` flag to each row."""
    conditions = {f"{rule.column_name}:{rule.name}": rule.is_broken for rule in rules}
    labels = names_where({label: conditions[label] for label in sorted(conditions)})
    return df.withColumn("broken_rules", labels).withColumn(
        "is_clean", size("broken_rules") == 0
    )


def count_violations(df: DataFrame, rules: list[Rule], period_col: str) -> DataFrame:
    """Count checked rows and violations per period and rule, including rules with no violations."""
    counts = [
        struct(
            lit(rule.column_name), lit(rule.name), count("*"), count_if(rule.is_broken)
        )
        for rule in rules
    ]
    array_type = "array<struct<column_name:string,rule_name:string,checked_rows:bigint,violations:bigint>>"
    return (
        df.groupBy(period_col)
        .agg(array(*counts).cast(array_type).alias("counts"))
        .select(period_col, inline("counts"))
    )


def unlisted_values(df: DataFrame, annotations: TableAnnotations) -> DataFrame:
    """Return each non-null ``value`` that is not among its column's allowed categories, with its ``row_count``."""
    rules = [rule for rule in compile_rules(df, annotations) if rule.name == "category"]
    invalid_exprs = {
        rule.column_name: when(rule.is_broken, column(rule.column_name))
        for rule in rules
    }
    invalid_df = df.select(
        unpivot_values(invalid_exprs, "column_name", "value")
    ).dropna()
    return invalid_df.groupBy("column_name", "value").agg(count("*").alias("row_count"))


def with_invalid_values(
    report_df: DataFrame,
    invalid_df: DataFrame,
    join_keys: Sequence[str] = ("column_name",),
) -> DataFrame:
    """Add the output of ``unlisted_values`` to a ``check_table`` report as a sorted ``invalid_values`` array."""
    value_lists = invalid_df.groupBy(*join_keys).agg(
        sort_array(collect_list("value")).alias("listed")
    )
    invalid_values = when(
        isnotnull("invalid_rows"), coalesce("listed", string_array_literal())
    ).alias("invalid_values")
    index = report_df.columns.index("invalid_rows")
    return report_df.join(value_lists, list(join_keys), "left").select(
        *report_df.columns[:index], invalid_values, *report_df.columns[index:]
    )


def check_table(
    df: DataFrame,
    annotations: TableAnnotations,
    max_missing_share: float = MAX_MISSING_RATIO,
) -> DataFrame:
    """Run all checks and return one row per annotated column, with nulls for checks that don't apply."""
    rules = compile_rules(df, annotations)
    numeric_cols = numeric_columns(df)
    declared_numerical = annotations.columns(data_type="numerical")
    violation_counts = {
        (name, "range"): lit(0) for name in declared_numerical if name in numeric_cols
    }
    violation_counts |= {
        (rule.column_name, rule.name): count_if(rule.is_broken) for rule in rules
    }
    result_structs = [
        struct(
            lit(name),
            lit(name in declared_numerical and name not in numeric_cols),
            *[
                violation_counts.get((name, rule_name), lit(None))
                for rule_name in ("range", "category", "not_null")
            ],
            coalesce(
                safe_divide(count_if(column(name).isNull()), count("*")), lit(0.0)
            ),
        ).cast(_REPORT_SCHEMA)
        for name in annotations.columns(df.columns)
    ]
    report_df = df.agg(
        array(*result_structs).cast(f"array<{_REPORT_SCHEMA}>").alias("outcomes")
    ).select(inline("outcomes"))
    return report_df.select(
        "column_name",
        "type_mismatch",
        "range_violations",
        "invalid_rows",
        "null_violations",
        "missing_share",
        (col("missing_share") > max_missing_share).alias("too_many_missing"),
    )
