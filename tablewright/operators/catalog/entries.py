"""Catalog constants and helpers for attaching a table's catalog entries as column metadata."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from tablewright.functions.core import column

SEMANTIC_TYPES = (
    "categorical",
    "numerical",
    "text_embedded",
    "text_tokenized",
    "multicategorical",
    "timestamp",
    "sequence_numerical",
)
DATA_TYPES = ("numerical", "categorical", "text", "datetime", "boolean")

ENTRY_KEY = ["dataset_name", "column_name"]
CATALOG_ORDER = ["ordinal", "column_name"]

# Default values for null catalog fields.
FIELD_DEFAULTS = {
    "purpose": "feature",
    "business_owner": "unknown",
    "privacy_level": "internal",
    "last_validation_date": "never",
}


def field_or_default(field: str) -> Column:
    return coalesce(field, lit(FIELD_DEFAULTS[field]))


def has_known_stype() -> Column:
    return coalesce(col("stype").isin(*SEMANTIC_TYPES), lit(False))


def is_required() -> Column:
    return col("missing_allowed").eqNullSafe(False)


def collect_ordered(
    value: Column | str, order_by: Sequence[str] = tuple(CATALOG_ORDER)
) -> Column:
    """Aggregate non-null values into an ordered array. Intended for outputs with one document per dataset."""
    value = col(value) if isinstance(value, str) else value
    sort_struct = when(value.isNotNull(), struct(*order_by, value.alias("_value")))
    return sort_array(collect_list(sort_struct))["_value"]


def sanitize_metadata(fields: Mapping[str, Any]) -> dict[str, Any]:
    """Drop nulls and NaN or infinite fields, which column metadata cannot store."""
    return {
        name: (
            [item for item in value if item is not None]
            if isinstance(value, list | tuple)
            else value
        )
        for name, value in fields.items()
        if value is not None
        and not (isinstance(value, float) and not math.isfinite(value))
    }


def attach_metadata(
    df: DataFrame, metadata: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Add metadata to the named columns. It is preserved across selects, joins and Parquet round trips."""
    return df.select(
        *[
            (
                column(field.name).alias(
                    field.name,
                    metadata=field.metadata | sanitize_metadata(metadata[field.name]),
                )
                if field.name in metadata
                else column(field.name)
            )
            for field in df.schema
        ]
    )


def restore_metadata(source_df: DataFrame, transformed_df: DataFrame) -> DataFrame:
    """Restore the metadata that Spark drops from a column whenever an expression replaces it."""
    return attach_metadata(
        transformed_df,
        {field.name: field.metadata for field in source_df.schema if field.metadata},
    )


def get_dataset_entries(catalog: DataFrame, dataset_name: str) -> DataFrame:
    return catalog.filter(col("dataset_name") == dataset_name)


def find_orphaned_entries(
    catalog: DataFrame, dataset_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return the keys of the dataset's catalog entries that have no matching column in the table."""
    return (
        get_dataset_entries(catalog, dataset_name)
        .filter(~col("column_name").isin(*columns))
        .select(*ENTRY_KEY)
    )


@dataclass(frozen=True)
class TableAnnotations:
    """Catalog entries for the columns present in a table, in catalog order."""

    entries: dict[str, dict[str, Any]]

    @classmethod
    def load(
        cls, catalog: DataFrame, dataset_name: str, columns: Sequence[str]
    ) -> "TableAnnotations":
        """Load the entries for ``columns``, collecting at most one row per column regardless of catalog size."""
        rows = (
            get_dataset_entries(catalog, dataset_name)
            .filter(col("column_name").isin(*columns))
            .collect()
        )
        rows.sort(key=lambda row: [row[name] for name in CATALOG_ORDER])
        return cls({row["column_name"]: row.asDict() for row in rows})

    @classmethod
    def attached_to(cls, df: DataFrame) -> "TableAnnotations":
        """Read annotations from a DataFrame's column metadata."""
        return cls(
            {field.name: field.metadata for field in df.schema if field.metadata}
        )

    def columns(self, subset: Sequence[str] | None = None, **filters: Any) -> list[str]:
        """Return the columns whose entries match the given field values, e.g. ``columns(purpose="target")``."""
        return [
            name
            for name, entry in self.entries.items()
            if (subset is None or name in subset)
            and all(entry.get(field) == value for field, value in filters.items())
        ]

    def feature_stypes(self) -> dict[str, str | None]:
        return {
            name: self.entries[name].get("stype")
            for name in self.columns(purpose="feature")
        }

    def metadata(self, name: str) -> dict[str, Any]:
        return sanitize_metadata(self.entries[name])

    def explain(self, features: Sequence[str]) -> dict[str, Any]:
        """Return feature and target counts, business meanings and preprocessing notes for a model of ``features``."""

        def get_field_values(field: str, names: Sequence[str]) -> dict[str, str]:
            return {
                name: self.entries[name][field]
                for name in names
                if self.entries[name].get(field)
            }

        return {
            "feature_count": len(features),
            "target_count": len(self.columns(purpose="target")),
            "business_meanings": get_field_values("business_meaning", features),
            "preprocessing_notes": get_field_values(
                "preprocessing_notes", self.columns()
            ),
        }

    def attach(self, df: DataFrame) -> DataFrame:
        return attach_metadata(df, self.entries)

    def select(
        self, df: DataFrame, purposes: Sequence[str] = ("feature", "target")
    ) -> DataFrame:
        """Select the columns with the given purposes, in that order, and attach their metadata."""
        return self.attach(
            df.select(
                *[
                    column(name)
                    for purpose in purposes
                    for name in self.columns(purpose=purpose)
                ]
            )
        )
