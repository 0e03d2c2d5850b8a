"""Apply an annotation log to the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from tablewright.functions.text import labelled
from tablewright.operators.catalog.entries import (
    ENTRY_KEY,
    has_known_stype,
    field_or_default,
)
from tablewright.operators.relational.joins import join_per_key
from tablewright.operators.relational.ordering import with_row_number
from tablewright.session import materialize

ANNOTATED_FIELDS = [
    "description",
    "stype",
    "purpose",
    "categories",
    "preprocessing_notes",
    "business_meaning",
]
ANNOTATION_ORDER = ["annotated_at", "annotation_id"]


def filter_valid_annotations(annotations: DataFrame) -> DataFrame:
    return annotations.filter(has_known_stype()).withColumn(
        "purpose", field_or_default("purpose")
    )


def rejected_annotations(annotations: DataFrame) -> DataFrame:
    """Return the distinct annotations whose semantic type is missing or unknown, with a rejection ``reason``."""
    reason = coalesce(
        labelled("unknown semantic type: ", "stype"), lit("no semantic type")
    )
    return (
        annotations.filter(~has_known_stype()).distinct().withColumn("reason", reason)
    )


def merge_annotations(catalog: DataFrame, annotations: DataFrame) -> DataFrame:
    """Upsert valid annotations into the catalog, adding ``annotation_id`` and ``outcome`` to each entry.

    The latest annotation for a column overwrites the annotated fields and leaves the others unchanged. New columns
    are appended after their dataset's highest ordinal, ordered by their first annotation. The merge is idempotent:
    reapplying the same annotations changes no entry.
    """
    sort_key = struct(*ANNOTATION_ORDER)
    changes = materialize(
        filter_valid_annotations(annotations)
        .groupBy(*ENTRY_KEY)
        .agg(
            max_by(struct("annotation_id", *ANNOTATED_FIELDS), sort_key).alias("_last"),
            F.min(sort_key).alias("_first"),
        )
    )
    latest = col("_last")
    existing = catalog.join(changes, ENTRY_KEY, "left").withColumns(
        {
            field: when(latest.isNotNull(), latest[field]).otherwise(col(field))
            for field in ANNOTATED_FIELDS
        }
        | {
            "annotation_id": latest["annotation_id"],
            "outcome": when(latest.isNull(), "kept").otherwise("updated"),
        }
    )

    new_entries = materialize(changes.join(catalog, ENTRY_KEY, "left_anti"))
    max_ordinals = catalog.groupBy("dataset_name").agg(
        F.max("ordinal").alias("_last_ordinal")
    )
    numbered = with_row_number(
        new_entries, ["dataset_name"], ["_first"], "_step", start=1
    )
    inserted = join_per_key(numbered, max_ordinals, ["dataset_name"]).select(
        *ENTRY_KEY,
        (coalesce("_last_ordinal", lit(0)) + col("_step")).alias("ordinal"),
        "_last.*",
        lit("inserted").alias("outcome"),
    )
    return existing.drop("_last", "_first").unionByName(
        inserted, allowMissingColumns=True
    )
