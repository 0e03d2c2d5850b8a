"""Catalog governance: entry validation, name classification, domain templates and catalog export."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    least,
    length,
    lit,
    size,
)

from tablewright.functions import naming
from tablewright.functions.core import typed_literal, names_where
from tablewright.functions.text import or_empty
from tablewright.operators.catalog.entries import (
    DATA_TYPES,
    ENTRY_KEY,
    attach_metadata,
    is_required,
    field_or_default,
)
from tablewright.session import create_local_df

MIN_TEXT_LENGTH = 20
REQUIRED_FIELDS = ("column_name", "description", "business_purpose", "data_type")

# Additional column metadata fields and their defaults, by business domain.
DOMAIN_TEMPLATES = {
    "financial": {
        "regulatory_classification": "",
        "audit_trail_required": False,
        "stress_test_variable": False,
        "risk_weight": 0.0,
    },
    "healthcare": {
        "hipaa_category": "",
        "clinical_significance": "",
        "measurement_method": "",
        "normal_range": None,
        "icd_code": None,
    },
    "retail": {
        "seasonality_pattern": "",
        "customer_segment_relevance": [],
        "personalization_use": False,
        "inventory_impact": False,
    },
}

# The schema.org term for each well-known column name.
VOCABULARY_TERMS = {
    "customer_age_years": "age",
    "customer_location_zip_code": "PostalCode",
    "annual_income_usd": "MonetaryAmount",
}


class InvalidMetadataError(ValueError):
    """Raised when a column's metadata fails validation. ``faults`` lists the error codes."""

    def __init__(self, name: str | None, faults: list[str]):
        super().__init__(f"Invalid metadata for column {name!r}: {', '.join(faults)}")
        self.faults = faults


def is_descriptive(field: str) -> Column:
    return length(or_empty(field)) >= MIN_TEXT_LENGTH


def metadata_errors() -> Column:
    """Return an array of an entry's validation error codes."""
    return names_where(
        {
            "missing_field": concat(*REQUIRED_FIELDS).isNull(),
            "bad_name": ~naming.is_snake_case(col("column_name")),
            "short_purpose": length("business_purpose") < MIN_TEXT_LENGTH,
            "bad_data_type": ~col("data_type").isin(*DATA_TYPES),
        }
    )


def review_entries(catalog: DataFrame) -> DataFrame:
    """Return the checklist results and validation errors for each entry."""
    return catalog.select(
        *ENTRY_KEY,
        naming.is_snake_case(col("column_name")).alias("naming_convention"),
        is_descriptive("description").alias("adequate_description"),
        is_descriptive("business_purpose").alias("business_purpose_provided"),
        (least(*map(or_empty, REQUIRED_FIELDS)) != "").alias("all_required_fields"),
        metadata_errors().alias("errors"),
    ).withColumn("is_valid", size("errors") == 0)


def add_column(df: DataFrame, value: Column, metadata: Mapping[str, Any]) -> DataFrame:
    """Add a column named ``metadata["name"]`` with its metadata. Raise ``InvalidMetadataError`` if validation fails."""
    name = metadata.get("name")
    entry = [name, *[metadata.get(field) for field in REQUIRED_FIELDS[1:]]]
    entry_df = create_local_df(
        df.sparkSession,
        [entry],
        ", ".join(f"{field} string" for field in REQUIRED_FIELDS),
    )
    if errors := entry_df.select(metadata_errors()).first()[0]:
        raise InvalidMetadataError(name, errors)
    return attach_metadata(df.withColumn(name, value), {name: metadata})


def classify_names(catalog: DataFrame) -> DataFrame:
    """Classify each entry by the type or business domain prefix of its column name."""
    name = col("column_name")
    return catalog.select(
        *ENTRY_KEY,
        naming.match_prefix(name, naming.TYPE_PREFIXES).alias("type_class"),
        naming.match_prefix(name, naming.DOMAIN_PREFIXES).alias("domain_class"),
    ).withColumn(
        "follows_convention",
        (col("type_class") != "none") | (col("domain_class") != "none"),
    )


def expand_domain_fields(
    catalog: DataFrame,
    datasets: DataFrame,
    templates: Mapping[str, Mapping[str, Any]] = DOMAIN_TEMPLATES,
) -> DataFrame:
    """Explode each entry into one row per field of its dataset's domain template, with the default as a JSON string."""
    fields = {
        domain: [
            {"field_name": name, "default_json": json.dumps(default)}
            for name, default in template.items()
        ]
        for domain, template in templates.items()
    }
    fields_by_domain = typed_literal(
        fields, "map<string,array<struct<field_name:string,default_json:string>>>"
    )
    domains = datasets.filter(col("business_domain").isin(*templates)).select(
        "dataset_name", "business_domain"
    )
    return (
        catalog.join(domains, "dataset_name")
        .select(
            *ENTRY_KEY,
            "business_domain",
            inline(fields_by_domain[col("business_domain")]),
        )
        .select(*ENTRY_KEY, "field_name", "business_domain", "default_json")
    )


def to_standard_records(
    catalog: DataFrame,
    datasets: DataFrame,
    cluster: str = "cluster",
    vocabulary: Mapping[str, str] = VOCABULARY_TERMS,
) -> DataFrame:
    """Convert entries to the record format that shared data catalogs ingest."""
    path = concat_ws(".", coalesce("business_domain", lit("unknown")), *ENTRY_KEY)
    return catalog.join(
        datasets.select("dataset_name", "business_domain"), "dataset_name", "left"
    ).select(
        *ENTRY_KEY,
        concat(path, lit(f"@{cluster}")).alias("qualified_name"),
        naming.display_name(col("column_name")).alias("display_name"),
        "description",
        "data_type",
        (~is_required()).alias("is_nullable"),
        field_or_default("business_owner").alias("steward"),
        field_or_default("privacy_level").alias("classification"),
        typed_literal(vocabulary, "map<string,string>")[col("column_name")].alias(
            "vocabulary_term"
        ),
    )
