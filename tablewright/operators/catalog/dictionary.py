"""Data dictionaries, glossaries and technical specifications."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tablewright.functions.core import (
    finite_or_null,
    unpivot_values,
    string_array_literal,
)
from tablewright.functions.text import (
    escape_html,
    filled,
    labelled,
    null_if_empty,
    non_null_elements,
    or_empty,
    format_quoted_list,
)
from tablewright.operators.catalog.entries import (
    CATALOG_ORDER,
    ENTRY_KEY,
    is_required,
    field_or_default,
)
from tablewright.operators.quality.rules import derive_rules
from tablewright.operators.relational.joins import join_per_key
from tablewright.operators.relational.ordering import with_row_number


def _column_fields() -> dict[str, Column]:
    """Return the fields shown in a column's section, keyed by label. Null values are omitted when rendered."""
    low, high = [
        coalesce(col(bound).cast("string"), lit("no limit"))
        for bound in ("valid_min", "valid_max")
    ]
    return {
        "Description": or_empty("description"),
        "Business purpose": or_empty("business_purpose"),
        "Data type": or_empty("data_type"),
        "Role": or_empty("ml_role"),
        "Required": col("is_required").cast("string"),
        "Privacy level": col("privacy_level"),
        "Owner": col("business_owner"),
        "Valid range": when(
            coalesce("valid_min", "valid_max").isNotNull(), concat_ws(" to ", low, high)
        ),
        "Valid values": format_quoted_list("valid_values"),
    }


def _dataset_fields(exported_at: datetime) -> dict[str, Column]:
    return {
        "Description": or_empty("dataset_description"),
        "Columns": col("total_columns").cast("string"),
        "Exported": lit(exported_at.isoformat(timespec="seconds")),
    }


def markdown_section(level: int, title: Column, facts: dict[str, Column]) -> Column:
    lines = [labelled(f"- **{label}**: ", value) for label, value in facts.items()]
    return concat_ws("\n", labelled("#" * level + " ", title), lit(""), *lines, lit(""))


def html_section(level: int, title: Column, facts: dict[str, Column]) -> Column:
    items = [
        concat(lit(f"<dt>{label}</dt><dd>"), escape_html(value), lit("</dd>"))
        for label, value in facts.items()
    ]
    preamble = '<!DOCTYPE html>\n<meta charset="utf-8">\n' if level == 1 else ""
    heading = filled(f"{preamble}<h{level}>%s</h{level}>\n<dl>", escape_html(title))
    return concat_ws("\n", heading, *items, lit("</dl>"))


def build_dictionary_headings(catalog: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return each dataset in ``datasets`` with its description and catalog entry count, which may be 0."""
    return datasets.join(
        catalog.groupBy("dataset_name").count(), "dataset_name", "left"
    ).select(
        "dataset_name",
        col("description").alias("dataset_description"),
        zeroifnull("count").alias("total_columns"),
    )


def build_data_dictionary(catalog: DataFrame, headings: DataFrame) -> DataFrame:
    """Return the catalog entries of the datasets in ``headings``, with constraint, quality and governance fields."""
    numbered = with_row_number(catalog, ["dataset_name"], CATALOG_ORDER, start=1)
    entries = join_per_key(numbered, headings, ["dataset_name"], "inner").select(
        *ENTRY_KEY,
        "dataset_description",
        "total_columns",
        col("position").cast("int"),
        "description",
        col("business_meaning").alias("business_purpose"),
        col("stype").alias("data_type"),
        col("purpose").alias("ml_role"),
        is_required().alias("is_required"),
        "valid_min",
        "valid_max",
        col("categories").alias("valid_values"),
        "preprocessing_notes",
        coalesce("quality_checks", string_array_literal()).alias("quality_checks"),
        field_or_default("privacy_level").alias("privacy_level"),
        field_or_default("business_owner").alias("business_owner"),
        field_or_default("last_validation_date").alias("last_validated"),
    )
    return entries.withColumn(
        "markdown", markdown_section(3, col("column_name"), _column_fields())
    )


def dictionary_sections(
    headings: DataFrame,
    dictionary: DataFrame,
    exported_at: datetime,
    render: Callable[[int, Column, dict], Column],
) -> DataFrame:
    """Render each dataset's data dictionary as document sections: a heading, then one section per column."""
    heading = render(
        1, labelled("Data dictionary: ", "dataset_name"), _dataset_fields(exported_at)
    )
    section = render(3, col("column_name"), _column_fields())
    sections = dictionary.select("dataset_name", "position", section.alias("text"))
    return sections.union(headings.select("dataset_name", lit(0), heading))


def json_sections(
    headings: DataFrame, dictionary: DataFrame, exported_at: datetime
) -> DataFrame:
    """Render each dataset's data dictionary as the lines of a single JSON document, with one line per column."""
    valid_range = array(
        finite_or_null(col("valid_min")), finite_or_null(col("valid_max"))
    )
    entry = struct(
        col("column_name").alias("name"),
        "description",
        "business_purpose",
        "data_type",
        "ml_role",
        struct(
            col("is_required").alias("required"),
            valid_range.alias("valid_range"),
            "valid_values",
        ).alias("constraints"),
        struct("preprocessing_notes", "quality_checks").alias("quality"),
        struct("privacy_level", "business_owner", "last_validated").alias("governance"),
    )
    heading = struct(
        col("dataset_name").alias("name"),
        col("dataset_description").alias("description"),
        "total_columns",
        lit(exported_at.isoformat(timespec="seconds")).alias("last_updated"),
    )
    as_json = partial(to_json, options={"ignoreNullFields": "false"})
    entry_line = concat(
        as_json(entry), when(col("position") < col("total_columns"), ",").otherwise("")
    )
    header_line = format_string('{"dataset_info": %s, "columns": [', as_json(heading))
    return (
        dictionary.select("dataset_name", "position", entry_line.alias("text"))
        .union(headings.select("dataset_name", lit(0), header_line))
        .union(headings.select("dataset_name", col("total_columns") + 1, lit("]}")))
    )


def team_documentation(catalog: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return each entry's technical specification and, if it has a business meaning, its glossary term."""
    in_glossary = or_empty("business_meaning") != ""
    return catalog.join(
        datasets.select("dataset_name", "schema_version"), "dataset_name", "left"
    ).select(
        *ENTRY_KEY,
        "schema_version",
        in_glossary.alias("in_glossary"),
        null_if_empty("business_meaning").alias("definition"),
        when(in_glossary, field_or_default("business_owner")).alias("owner_name"),
        when(in_glossary, coalesce("feature_importance", lit("unknown"))).alias(
            "impact"
        ),
        col("stype").alias("semantic_type"),
        null_if_empty("preprocessing_notes").alias("preprocessing"),
        derive_rules()["rule_name"].alias("quality_rules"),
        derive_rules().alias("rule_details"),
    )


def documentation_coverage(catalog: DataFrame) -> DataFrame:
    """Compute coverage per dataset and metadata field: how many entries require the field and how many populate it."""

    def has_text(field: str) -> Column:
        return or_empty(field) != ""

    is_numerical = col("data_type") == "numerical"
    is_categorical = col("data_type") == "categorical"
    required_fields = (
        "description",
        "business_meaning",
        "business_owner",
        "privacy_level",
    )
    presence_checks = {field: has_text(field) for field in required_fields}
    presence_checks |= {
        "unit": when(is_numerical, has_text("unit")),
        "valid_range": when(
            is_numerical, coalesce("valid_min", "valid_max").isNotNull()
        ),
        "categories": when(is_categorical, non_null_elements("categories").isNotNull()),
        "examples": non_null_elements("examples").isNotNull(),
    }
    return (
        catalog.select(
            "dataset_name",
            unpivot_values(presence_checks, "field_name", "is_provided", "boolean"),
        )
        .filter(isnotnull("is_provided"))
        .groupBy("dataset_name", "field_name")
        .agg(count("*").alias("needed"), count_if("is_provided").alias("provided"))
        .withColumn("coverage", col("provided") / col("needed"))
    )
