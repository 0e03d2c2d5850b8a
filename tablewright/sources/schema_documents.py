"""Convert a catalog to and from one JSON document per dataset: ``{name, description, columns: {name: fields}}``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_entries, posexplode, struct
from pyspark.sql.types import DoubleType

from tablewright.functions.core import columns_of_type, finite_or_null
from tablewright.operators.catalog.entries import (
    CATALOG_ORDER,
    ENTRY_KEY,
    collect_ordered,
)

# The catalog fields stored in a saved schema, with their types.
SAVED_FIELDS = {
    "description": "string",
    "data_type": "string",
    "stype": "string",
    "purpose": "string",
    "unit": "string",
    "valid_min": "double",
    "valid_max": "double",
    "categories": "array<string>",
    "missing_allowed": "boolean",
    "examples": "array<string>",
    "preprocessing_notes": "string",
    "business_meaning": "string",
}
DOCUMENT_SCHEMA = (
    "name string, description string, columns map<string, struct<{}>>".format(
        ", ".join(f"{name} {ddl}" for name, ddl in SAVED_FIELDS.items())
    )
)


def to_documents(
    entries_df: DataFrame, datasets_df: DataFrame | None = None
) -> DataFrame:
    """Build one document per dataset, with columns in catalog order. NaN and infinity, invalid in JSON, become null."""
    fields = [
        name for name in entries_df.columns if name not in (*ENTRY_KEY, *CATALOG_ORDER)
    ]
    double_columns = columns_of_type(entries_df, DoubleType)
    entry_struct = struct(
        *[
            finite_or_null(col(name)).alias(name) if name in double_columns else name
            for name in fields
        ]
    )
    columns_map = map_from_entries(collect_ordered(struct("column_name", entry_struct)))
    documents_df = entries_df.groupBy("dataset_name").agg(columns_map.alias("columns"))
    if datasets_df is None:
        documents_df = documents_df.withColumn("description", lit(None).cast("string"))
    else:
        documents_df = documents_df.join(
            datasets_df.select("dataset_name", "description"), "dataset_name", "left"
        )
    return documents_df.select(
        col("dataset_name").alias("name"), "description", "columns"
    )


def from_documents(documents_df: DataFrame) -> DataFrame:
    """Explode each document into one row per column, with its 1-based ``position``."""
    exploded_df = documents_df.select("name", "description", posexplode("columns"))
    return exploded_df.select(
        col("name").alias("dataset_name"),
        col("key").alias("column_name"),
        col("description").alias("dataset_description"),
        (col("pos") + 1).alias("position"),
        "value.*",
    )
