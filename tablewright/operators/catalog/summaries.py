"""Short text summaries of schemas and tables, for people and language models to read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    struct,
    upper,
    when,
)

from tablewright.functions.core import is_finite, string_array_literal
from tablewright.functions.text import (
    filled,
    labelled,
    null_if_empty,
    format_quoted_list,
    format_two_decimals,
)
from tablewright.operators.catalog.entries import (
    CATALOG_ORDER,
    ENTRY_KEY,
    collect_ordered,
    field_or_default,
)
from tablewright.operators.relational.joins import join_per_key
from tablewright.operators.relational.ordering import with_row_number
from tablewright.session import materialize


def _format_range(template: str, low: Column, high: Column) -> Column:
    return when(
        is_finite(low) & is_finite(high),
        format_string(template, format_two_decimals(low), format_two_decimals(high)),
    )


def build_schema_summaries(catalog: DataFrame, datasets: DataFrame) -> DataFrame:
    """Build a text summary for each dataset in ``datasets``, with one paragraph per column."""
    paragraph = concat_ws(
        "\n  ",
        filled("\n- %s: %s", "column_name", "description"),
        filled("Type: %s (%s)", "data_type", "stype"),
        filled("Purpose: %s", "purpose"),
        labelled("Unit: ", null_if_empty("unit")),
        _format_range("Range: (%s, %s)", col("valid_min"), col("valid_max")),
        labelled("Categories: ", format_quoted_list("categories")),
        labelled("Examples: ", format_quoted_list("examples")),
    )
    summary_bodies = (
        catalog.select(
            "dataset_name",
            *CATALOG_ORDER,
            concat(paragraph, lit("\n")).alias("paragraph"),
        )
        .groupBy("dataset_name")
        .agg(
            count("*").alias("column_count"),
            array_join(collect_ordered("paragraph"), "").alias("body"),
        )
    )
    return datasets.join(summary_bodies, "dataset_name", "left").select(
        "dataset_name",
        coalesce("column_count", lit(0)).alias("column_count"),
        filled(
            "Dataset: %s\n%s\n\nColumns:\n%s", "dataset_name", "description", "body"
        ).alias("summary"),
    )


def with_table_stats(summaries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Append the table shape and null counts to each profiled dataset's ``summary``."""
    null_count_text = when(
        col("null_count") > 0, format_string("%s: %d", "column_name", "null_count")
    )
    table_stats = profiles.groupBy("dataset_name").agg(
        F.max("row_count").alias("row_count"),
        count("*").alias("stored_columns"),
        array_join(collect_ordered(null_count_text, ["column_name"]), ", ").alias(
            "missing"
        ),
    )
    summary_text = concat_ws(
        "\n",
        "summary",
        format_string("Shape: %d rows, %d columns", "row_count", "stored_columns"),
        labelled("Missing values: ", coalesce(null_if_empty("missing"), lit("none"))),
    )
    joined = table_stats.join(summaries, "dataset_name", "left")
    return joined.select(
        "dataset_name", "row_count", "stored_columns", summary_text.alias("summary")
    )


def build_lookup_descriptions(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a one-line description, or a not-found message, for each distinct requested column."""
    descriptions = catalog.select(
        *ENTRY_KEY,
        filled(
            "%s: %s (%s, %s)", "column_name", "description", "stype", "purpose"
        ).alias("line"),
    )
    not_found_message = filled("Column '%s' not found in schema", "column_name")
    return (
        requests.select(*ENTRY_KEY)
        .distinct()
        .join(descriptions, ENTRY_KEY, "left")
        .select(
            *ENTRY_KEY,
            col("line").isNotNull().alias("is_found"),
            coalesce("line", not_found_message).alias("description_line"),
        )
    )


def build_schema_info(catalog: DataFrame, datasets: DataFrame) -> DataFrame:
    """Summarize columns by role, semantic type and feature level for each dataset in either input."""
    purpose = field_or_default("purpose")
    stype = col("stype")
    level = col("feature_level")
    count_filters = {
        "column_count": lit(True),
        "feature_count": purpose == "feature",
        "target_count": purpose == "target",
    }
    list_filters = {
        "categorical_features": (purpose == "feature") & (stype == "categorical"),
        "numerical_features": (purpose == "feature") & (stype == "numerical"),
        "target_columns": purpose == "target",
        "identifier_columns": purpose == "identifier",
        "base_columns": level == "raw_data",
        "enriched_columns": level == "enriched",
        "engineered_columns": level == "engineered",
    }
    schema_info = catalog.groupBy("dataset_name").agg(
        *[count_if(condition).alias(name) for name, condition in count_filters.items()],
        *[
            collect_ordered(when(condition, col("column_name"))).alias(name)
            for name, condition in list_filters.items()
        ],
    )
    return schema_info.join(
        datasets.select("dataset_name"), "dataset_name", "full"
    ).select(
        "dataset_name",
        *[coalesce(name, lit(0)).alias(name) for name in count_filters],
        *[coalesce(name, string_array_literal()).alias(name) for name in list_filters],
    )


def describe_entries(entries: DataFrame, statistics: DataFrame) -> DataFrame:
    """Build a text block for each entry, with the statistics relevant to its semantic type.

    ``position`` numbers a dataset's entries grouped by purpose, with purposes ordered by first appearance.
    """
    is_numerical = col("stype") == "numerical"
    is_categorical = col("stype") == "categorical"
    entries = entries.withColumn("purpose", field_or_default("purpose"))
    purpose_sort_keys = entries.groupBy("dataset_name", "purpose").agg(
        F.min(struct(*CATALOG_ORDER)).alias("_opener")
    )
    entries_with_stats = materialize(
        join_per_key(entries, purpose_sort_keys, ["dataset_name", "purpose"])
        .join(statistics, ENTRY_KEY, "left")
        .withColumns(
            {
                "min_value": when(is_numerical, col("min_value")),
                "max_value": when(is_numerical, col("max_value")),
                "unique_count": when(is_categorical, col("distinct_count")),
            }
        )
    )
    stats_text = concat_ws(
        ", ",
        format_string("%d rows, %d missing", "row_count", "null_count"),
        _format_range("range [%s, %s]", col("min_value"), col("max_value")),
        concat(col("unique_count").cast("string"), lit(" unique values")),
    )
    text_block = concat_ws(
        "\n  ",
        filled("- %s:", "column_name"),
        labelled("Description: ", null_if_empty("description")),
        labelled("Semantic type: ", null_if_empty("stype")),
        labelled("Business meaning: ", null_if_empty("business_meaning")),
        labelled("Categories: ", format_quoted_list("categories")),
        labelled("Preprocessing: ", null_if_empty("preprocessing_notes")),
        labelled("Statistics: ", when(col("row_count").isNotNull(), stats_text)),
    )
    return with_row_number(
        entries_with_stats, ["dataset_name"], ["_opener", *CATALOG_ORDER], start=1
    ).select(
        *ENTRY_KEY,
        "purpose",
        col("position").cast("int"),
        "row_count",
        col("null_count").alias("missing_count"),
        "min_value",
        "max_value",
        "unique_count",
        text_block.alias("text_block"),
    )


def build_description_sections(descriptions: DataFrame) -> DataFrame:
    """Arrange the text blocks from ``describe_entries`` into document sections, with one heading per purpose."""
    headings = descriptions.groupBy("dataset_name", "purpose").agg(
        (2 * F.min("position") - 1).alias("position")
    )
    return headings.select(
        "dataset_name",
        "position",
        filled("=== %s COLUMNS ===\n", upper("purpose")).alias("text"),
    ).union(
        descriptions.select(
            "dataset_name", 2 * col("position"), concat("text_block", lit("\n"))
        )
    )
