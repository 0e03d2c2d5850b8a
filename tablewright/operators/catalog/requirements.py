"""Schema-first design: convert business requirements into named, validated catalog entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, lower, when

from tablewright.functions import naming
from tablewright.functions.core import typed_literal
from tablewright.functions.derive import map_values
from tablewright.functions.text import null_if_empty, title_case
from tablewright.operators.catalog.entries import ENTRY_KEY, field_or_default
from tablewright.operators.catalog.governance import is_descriptive
from tablewright.operators.relational.joins import join_per_key

# Keywords for inferring a data type from the value type, or from the concept if that is unset. Defaults to text.
DATA_TYPE_HINTS = {
    "numerical": (
        "usd",
        "percent",
        "points",
        "units",
        "years",
        "days",
        "cm",
        "mg",
        "id",
        "age",
        "amount",
        "count",
    ),
    "categorical": ("category", "segment", "tier", "status", "region"),
    "datetime": ("date", "time", "timestamp"),
    "boolean": ("flag",),
}

# Valid (min, max) range for each unit.
UNIT_RANGES = {
    "percent": (0, 100),
    "years": (0, None),
    "days": (0, None),
    "cm": (0, None),
    "mg": (0, None),
}


def plan_required_columns(requirements: DataFrame) -> DataFrame:
    """Derive each required column's name, description and status (``accepted`` or the rejection reason).

    If a column has several valid requirements, the latest (highest ``requirement_id``) replaces the others.
    """
    name = col("column_name")
    validation_error = (
        when(name.isNull(), "missing_field")
        .when(~naming.is_snake_case(name), "bad_name")
        .when(~is_descriptive("business_purpose"), "short_purpose")
    )
    name_parts = [
        col(part) for part in ("subject_area", "concept", "granularity", "value_type")
    ]
    validated = requirements.withColumn(
        "column_name", naming.build_column_name(*name_parts)
    ).withColumn("_fault", validation_error)
    latest_valid_ids = (
        validated.filter(col("_fault").isNull())
        .groupBy(*ENTRY_KEY)
        .agg(F.max("requirement_id").alias("_winner"))
    )
    role = naming.column_role(
        name.contains("target") | col("is_target"),
        name.contains("id") | col("is_identifier"),
    )
    dedup_status = when(col("requirement_id") == col("_winner"), "accepted").otherwise(
        "replaced"
    )
    return (
        join_per_key(validated, latest_valid_ids, ENTRY_KEY)
        .withColumnRenamed("owner_team", "business_owner")
        .withColumns(
            {
                "description": concat(
                    title_case("concept"), lit(" for "), "subject_area"
                ),
                "data_type": map_values(
                    lower(coalesce(null_if_empty("value_type"), "concept")),
                    DATA_TYPE_HINTS,
                    "text",
                ),
                "ml_role": when(name.isNotNull(), role),
                "business_owner": field_or_default("business_owner"),
                "privacy_level": field_or_default("privacy_level"),
                "feature_importance": coalesce("business_importance", lit("medium")),
                "status": coalesce("_fault", dedup_status),
            }
        )
        .drop("_fault", "_winner")
    )


def build_accepted_entries(planned_columns: DataFrame) -> DataFrame:
    """Convert accepted columns to catalog entries. Identifiers are non-nullable, and units determine valid ranges."""
    unit = when(col("data_type") == "numerical", null_if_empty("value_type"))
    bounds = typed_literal(UNIT_RANGES, "map<string,array<double>>")[lower(unit)]
    return planned_columns.filter(col("status") == "accepted").select(
        *ENTRY_KEY,
        col("requirement_id").alias("ordinal"),
        "description",
        "business_purpose",
        "data_type",
        col("ml_role").alias("purpose"),
        unit.alias("unit"),
        bounds[0].alias("valid_min"),
        bounds[1].alias("valid_max"),
        lit(None).cast("array<string>").alias("categories"),
        (col("ml_role") != "identifier").alias("missing_allowed"),
        "business_owner",
        "privacy_level",
        "feature_importance",
        "regulatory_impact",
    )
