"""Categorical encoding backed by lookup tables, supporting columns of any cardinality."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from tablewright.functions.core import (
    column,
    columns_of_type,
    typed_literal,
    numeric_columns,
    coalesce_unknown,
    unpivot_values,
)
from tablewright.functions.derive import flag
from tablewright.operators.catalog.entries import TableAnnotations, restore_metadata
from tablewright.operators.relational import joins
from tablewright.operators.relational.joins import (
    materialize_lookup,
    join_per_key,
    estimate_row_bytes,
    hint_join_strategy,
)
from tablewright.operators.relational.ordering import (
    with_row_number,
    with_running_totals,
)
from tablewright.session import materialize, estimate_task_count, union_all

logger = logging.getLogger(__name__)

_MAX_INLINE_CATEGORIES = 64
_FREQUENT_FEATURES = 1 << 16
_ROWS_PER_TASK = 500_000


def fill_unknown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls in ``columns`` with the unknown category, preserving column metadata."""
    return restore_metadata(
        df, df.withColumns({name: coalesce_unknown(name) for name in columns})
    )


def _categories(columns: Sequence[str]) -> Column:
    return unpivot_values(
        {name: column(name) for name in columns}, "column_name", "category"
    )


def _distinct_elements(name: str) -> Column:
    return array_distinct(column(name).cast("array<string>"))


def fit_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values or array elements, with ``row_count`` and an ascending ``code``."""
    array_cols = [name for name in columns_of_type(df, ArrayType) if name in columns]
    long_dfs = [
        df.select(_categories([name for name in columns if name not in array_cols]))
    ]
    long_dfs += [
        df.select(lit(name), explode(_distinct_elements(name))).toDF(
            "column_name", "category"
        )
        for name in array_cols
    ]
    counts = (
        union_all(long_dfs)
        .dropna()
        .groupBy("column_name", "category")
        .agg(count("*").alias("row_count"))
    )
    indexed = with_row_number(
        materialize(counts), ["column_name"], ["category"], "code"
    )
    return indexed.withColumn("code", col("code").cast("int"))


@dataclass(frozen=True)
class EncodedColumn:
    """A column's cardinality (``width``), lookup size (``mapping_bytes``) and first few categories (``leading``)."""

    name: str
    is_list: bool
    width: int = 0
    mapping_bytes: int = 0
    leading: Sequence[str] = ()

    @property
    def is_narrow(self) -> bool:
        """Whether this is a scalar column whose categories all fit in ``leading``, so a map literal beats a join."""
        return len(self.leading) == self.width and not self.is_list


def describe_encoded_columns(
    df: DataFrame, columns: Sequence[str], codes: DataFrame
) -> list[EncodedColumn]:
    """Collect per-column statistics from a materialized ``fit_category_codes`` result."""
    leading = sort_array(
        collect_list(when(col("code") < _MAX_INLINE_CATEGORIES, col("category")))
    )
    stats_rows = (
        codes.groupBy("column_name")
        .agg(count("*"), F.sum(estimate_row_bytes(codes)), leading)
        .collect()
    )
    stats_by_column = {name: stats for name, *stats in stats_rows}
    array_cols = columns_of_type(df, ArrayType)
    return [
        EncodedColumn(name, name in array_cols, *stats_by_column.get(name, ()))
        for name in columns
    ]


def join_category_codes(
    df: DataFrame, columns: Sequence[EncodedColumn], codes: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Add a code column for each input column, and return the DataFrame and the new column names.

    Array columns get a sorted array of codes. The result is null if nothing matches. Low-cardinality scalar columns
    need no join; the others join a lookup table, which is broadcast if its measured size is small.
    """
    joined = df
    inline_lookups = {}
    code_cols = [f"_code_{index}" for index in range(len(columns))]
    for feature, code_col in zip(columns, code_cols, strict=True):
        value = (
            _distinct_elements(feature.name)
            if feature.is_list
            else column(feature.name).cast("string")
        )
        if feature.is_narrow:
            inline_lookups[code_col] = typed_literal(
                {category: i for i, category in enumerate(feature.leading)},
                "map<string,int>",
            )[value]
            continue
        column_codes = (
            codes.filter(col("column_name") == feature.name)
            .select("category", "code")
            .toDF("_value", code_col)
        )
        mapping = hint_join_strategy(column_codes, feature.mapping_bytes)
        if feature.is_list:
            elements = (
                df.select(value.alias("_list"))
                .distinct()
                .withColumn("_value", explode("_list"))
            )
            array_codes = (
                elements.join(mapping, "_value")
                .groupBy("_list")
                .agg(sort_array(collect_list(code_col)))
            )
            mapping = materialize_lookup(array_codes.toDF("_value", code_col))
        joined = joined.join(mapping, value == col("_value"), "left").drop("_value")
    return joined.withColumns(inline_lookups), code_cols


def with_category_codes(
    df: DataFrame, columns: Sequence[str], codes: DataFrame
) -> DataFrame:
    """Add ``codes`` (in column order) and ``unseen_count`` using a materialized ``fit_category_codes`` result.

    Unseen values get the first unused code.
    """
    features = describe_encoded_columns(df, columns, codes)
    joined, code_cols = join_category_codes(df, features, codes)
    filled = [
        coalesce(code_col, lit(feature.width))
        for feature, code_col in zip(features, code_cols, strict=True)
    ]
    unseen_count = sum([flag(isnull(code_col)) for code_col in code_cols], lit(0))
    return joined.withColumns(
        {"codes": array(*filled).cast("array<int>"), "unseen_count": unseen_count}
    ).drop(*code_cols)


def count_categories(df: DataFrame, columns: Sequence[str], split: str) -> DataFrame:
    """Return each column's category counts and codes, for both the full table and the train split.

    Numeric columns are ordered by value, others by code point.
    """
    numeric_sort_key = when(
        col("column_name").isin(numeric_columns(df)), col("category").cast("double")
    )
    counts = materialize(
        df.select((column(split) == "train").alias("is_train"), _categories(columns))
        .dropna(subset="category")
        .groupBy("column_name", "category")
        .agg(count("*").alias("row_count"), count_if("is_train").alias("train_rows"))
        .withColumn("_number", numeric_sort_key)
    )
    in_train = col("train_rows") > 0
    indexed = with_running_totals(
        counts,
        ["column_name"],
        ["_number", "category"],
        {"_all": lit(1), "_trained": flag(in_train)},
    )
    class_counts = counts.groupBy("column_name").agg(
        count_if(in_train).cast("int").alias("train_classes")
    )
    return join_per_key(indexed, class_counts, ["column_name"]).select(
        "column_name",
        "category",
        "row_count",
        "train_rows",
        (col("_all") - 1).cast("int").alias("full_code"),
        when(in_train, col("_trained") - 1).cast("int").alias("train_code"),
        "train_classes",
    )


def warn_unless_binary(counts: DataFrame, target: str) -> None:
    """Warn if the target is not binary in the train split, and for each class missing from that split.

    ``counts`` is the output of ``count_categories``.
    """
    classes = counts.filter(col("column_name") == target)
    if (train_class_count := classes.filter(col("train_rows") > 0).count()) != 2:
        logger.warning(
            "%s should have 2 classes in training, but has %d",
            target,
            train_class_count,
        )
    for name, row_count in (
        classes.filter(col("train_rows") == 0)
        .select("category", "row_count")
        .toLocalIterator()
    ):
        logger.warning(
            "Class %r of %s has %d rows, but none in training", name, target, row_count
        )


def one_hot_encode_long(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the non-zero one-hot entries of the deduplicated rows. Features are indexed by ascending name.

    If the feature index is too large to broadcast, only the frequent features are broadcast. The rest use a
    sort-merge join, where no key has enough rows to cause skew.
    """
    features = {
        name: concat(lit(f"{name}_"), column(name).cast("string")) for name in columns
    }

    def unpivot_features(wide_df: DataFrame) -> DataFrame:
        return wide_df.select(
            key, unpivot_values(features, "source_column", "feature_name")
        ).filter(isnotnull("feature_name"))

    def repartition_for_size(
        input_df: DataFrame, row_count: int, *keys: str
    ) -> DataFrame:
        return input_df.repartition(
            estimate_task_count(df.sparkSession, row_count, _ROWS_PER_TASK),
            *map(column, keys),
        )

    feature_counts = materialize(
        unpivot_features(df).groupBy("feature_name").agg(count("*").alias("_cells"))
    )
    index = materialize(
        with_row_number(feature_counts, [], ["feature_name"], "feature_index")
    )
    entry_count, index_bytes = index.agg(
        F.sum("_cells"), F.sum(estimate_row_bytes(index))
    ).first()
    entries = unpivot_features(
        repartition_for_size(
            df.select(key, *map(column, columns)), df.count(), key, *columns
        ).distinct()
    )
    if not entry_count or index_bytes <= joins.BROADCAST_BYTES:
        indexed = entries.join(broadcast(index), "feature_name")
    else:
        is_frequent = col("_cells") > entry_count / _FREQUENT_FEATURES
        frequent = broadcast(index.filter(is_frequent))
        rare = index.filter(~is_frequent)
        rare_entries = entries.join(frequent, "feature_name", "left_anti")
        rare_entries = repartition_for_size(
            rare_entries, rare.agg(F.sum("_cells")).first()[0] or 0, "feature_name"
        )
        indexed = entries.join(frequent, "feature_name").unionByName(
            rare_entries.join(rare.hint("merge"), "feature_name")
        )
    return indexed.select(
        key, "source_column", "feature_name", "feature_index", lit(1).alias("indicator")
    )


def build_feature_table(
    df: DataFrame,
    key: str,
    annotations: TableAnnotations,
    keep_stypes: Sequence[str] = (),
) -> DataFrame:
    """Assemble arrays of numerical features, category codes and targets according to the column annotations.

    Rows are deduplicated. Each array's metadata holds the names and catalog entries of its source columns.
    Features with a type in ``keep_stypes``, such as timestamps, label sets and embeddings, are appended unchanged.
    """
    numeric_cols = numeric_columns(df)
    string_cols = columns_of_type(df, StringType)
    groups = {
        "numerical": annotations.columns(
            numeric_cols, purpose="feature", stype="numerical"
        ),
        "categorical": annotations.columns(
            string_cols, purpose="feature", stype="categorical"
        ),
        "targets": annotations.columns(numeric_cols, purpose="target"),
    }
    passthrough_cols = [
        name
        for name, stype in annotations.feature_stypes().items()
        if stype in keep_stypes
    ]
    selected_cols = dict.fromkeys(
        [key, *passthrough_cols, *[name for names in groups.values() for name in names]]
    )
    filled = fill_unknown(df.select(*map(column, selected_cols)), groups["categorical"])
    encoded = with_category_codes(
        filled.distinct(),
        groups["categorical"],
        materialize(fit_category_codes(filled, groups["categorical"])),
    )

    def assemble_group(group: str) -> Column:
        names = groups[group]
        metadata = {
            "columns": names,
            "entries": [annotations.metadata(name) for name in names],
        }
        values = array(*[column(name).cast("double") for name in names]).cast(
            "array<double>"
        )
        return (col("codes") if group == "categorical" else values).alias(
            group, metadata=metadata
        )

    return annotations.attach(encoded).select(
        column(key), *map(assemble_group, groups), *map(column, passthrough_cols)
    )
