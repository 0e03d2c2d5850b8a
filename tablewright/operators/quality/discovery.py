"""Column metadata inference for unannotated tables."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    isnotnull,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.functions import naming
from tablewright.functions.core import (
    column,
    columns_of_type,
    safe_divide,
    string_array_literal,
)
from tablewright.operators.catalog.entries import sanitize_metadata
from tablewright.operators.quality.profiles import unpivot_as_strings, basic_profile
from tablewright.session import run_concurrently, create_local_df, materialize

MAX_CATEGORICAL_RATIO = 0.1
EXAMPLE_COUNT = 3
_HEAD_ROWS = 200


def _classify_data_type(data_type: DataType, detect_datetimes: bool) -> str:
    if isinstance(data_type, StringType):
        return "text"
    if isinstance(data_type, NumericType):
        return "numerical"
    if isinstance(data_type, BooleanType):
        return "binary"
    if detect_datetimes and isinstance(
        data_type, DateType | TimestampType | TimestampNTZType
    ):
        return "datetime"
    return "unknown"


def collect_first_values(
    df: DataFrame, columns: list[str], order_col: str, count: int = EXAMPLE_COUNT
) -> dict[str, list[str]]:
    """Collect the first ``count`` non-null values of each column as strings, ordered by ``order_col``.

    A single top-k scan covers all dense columns. Only sparse columns need a separate scan.
    """

    def take_first_rows(source_df: DataFrame, names: list[str], limit: int) -> list:
        return (
            source_df.orderBy(column(order_col))
            .select(*[column(name).cast("string") for name in names])
            .take(limit)
        )

    def scan_column(name: str) -> list[str]:
        return [
            row[0]
            for row in take_first_rows(
                df.filter(column(name).isNotNull()), [name], count
            )
        ]

    head_rows = take_first_rows(df, columns, _HEAD_ROWS)
    first_values = {
        name: [row[index] for row in head_rows if row[index] is not None][:count]
        for index, name in enumerate(columns)
    }
    sparse_cols = [
        name
        for name in columns
        if len(first_values[name]) < count and len(head_rows) == _HEAD_ROWS
    ]
    sparse_values = run_concurrently(
        df.sparkSession, *[partial(scan_column, name) for name in sparse_cols]
    )
    return first_values | dict(zip(sparse_cols, sparse_values, strict=True))


class InferredSchema(NamedTuple):
    """The result of schema inference.

    ``columns`` has one row per column. ``categories`` has one (``column_name``, ``value``) row per
    category of each categorical column.
    """

    columns: DataFrame
    categories: DataFrame

    def with_lists(self) -> DataFrame:
        """Return ``columns`` with ``category_count`` replaced by a sorted ``categories`` array."""
        category_lists = self.categories.groupBy("column_name").agg(
            sort_array(collect_list("value")).alias("listed")
        )
        categories_col = when(
            isnotnull("category_count"), coalesce("listed", string_array_literal())
        ).alias("categories")
        output_cols = [
            categories_col if name == "category_count" else name
            for name in self.columns.columns
        ]
        return self.columns.join(category_lists, "column_name", "left").select(
            *output_cols
        )


def infer_schema(
    df: DataFrame, detect_datetimes: bool = False, whole_words: bool = False
) -> InferredSchema:
    """Infer each column's semantic type, purpose, range, categories, examples and description.

    Examples come from rows ordered by the first column. A string column is categorical if its distinct count
    is below 10% of the row count. Dates are ``unknown`` unless ``detect_datetimes`` is set, and ``whole_words``
    prevents names like ``paid`` from being classified as identifiers.
    """
    base_types = {
        field.name: _classify_data_type(field.dataType, detect_datetimes)
        for field in df.schema
    }
    distinct_strings, examples = run_concurrently(
        df.sparkSession,
        lambda: materialize(
            unpivot_as_strings(df, columns_of_type(df, StringType)).dropna().distinct()
        ),
        lambda: collect_first_values(
            df,
            [name for name, base_type in base_types.items() if base_type != "unknown"],
            df.columns[0],
        ),
    )
    schema_rows = [
        (
            field.name,
            ordinal,
            field.dataType.simpleString(),
            base_types[field.name],
            examples.get(field.name),
        )
        for ordinal, field in enumerate(df.schema, 1)
    ]
    ddl = "column_name string, ordinal int, data_type string, kind string, examples array<string>"
    schema_df = create_local_df(df.sparkSession, schema_rows, ddl)
    distinct_count = coalesce("count", lit(0))
    is_categorical = (col("kind") == "text") & (
        safe_divide(distinct_count, col("row_count")) < MAX_CATEGORICAL_RATIO
    )
    profile_df = materialize(
        schema_df.join(basic_profile(df), "column_name")
        .join(distinct_strings.groupBy("column_name").count(), "column_name", "left")
        .withColumn(
            "semantic_type", when(is_categorical, "categorical").otherwise(col("kind"))
        )
    )
    # The broadcast side has at most one row per column.
    categories_df = distinct_strings.join(
        broadcast(profile_df.filter(is_categorical).select("column_name")),
        "column_name",
    )
    name = col("column_name")
    purpose = naming.column_role(
        naming.name_contains_hint(name, ("target", "label"), whole_words),
        naming.name_contains_hint(name, ("id",), whole_words),
    )
    description = concat_ws(
        " ",
        format_string("Auto-detected %s column", "semantic_type"),
        when(
            is_categorical & (distinct_count > 0),
            format_string("with %d categories", distinct_count),
        ),
        concat(lit("ranging from "), "min_text", lit(" to "), "max_text"),
    )
    columns_df = profile_df.select(
        "column_name",
        "ordinal",
        "data_type",
        "semantic_type",
        purpose.alias("purpose"),
        "null_count",
        "min_value",
        "max_value",
        when(is_categorical, distinct_count).alias("category_count"),
        "examples",
        description.alias("description"),
    )
    return InferredSchema(columns_df, categories_df)


def build_column_metadata(
    inferred_schema: InferredSchema, categories_path: str
) -> dict[str, dict]:
    """Build a metadata dict for each column.

    The number of categories is unbounded, so only their count and table path are included.
    """
    metadata_df = inferred_schema.columns.withColumn(
        "categories_path", when(isnotnull("category_count"), categories_path)
    )
    entries = sorted(metadata_df.collect(), key=lambda entry: entry["ordinal"])
    return {
        entry["column_name"]: sanitize_metadata(entry.asDict()) for entry in entries
    }
