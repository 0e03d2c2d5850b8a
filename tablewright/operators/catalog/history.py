"""Change detection between saved versions of a schema file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    size,
    struct,
    when,
)

from tablewright.functions.core import names_where
from tablewright.operators.relational.ordering import with_row_number
from tablewright.session import materialize

COMPARED_FIELDS = (
    "description",
    "data_type",
    "semantic_type",
    "purpose",
    "unit",
    "valid_min",
    "valid_max",
    "categories",
    "missing_allowed",
    "examples",
)


def _with_previous_version(versions: DataFrame) -> DataFrame:
    """Return each version's path, file ID and previous file ID. The number of versions per path is unbounded."""
    ids = versions.select("file_path", "saved_at", "file_id")
    numbered = materialize(
        with_row_number(ids, ["file_path"], ["saved_at", "file_id"]).drop("saved_at")
    )
    previous = numbered.withColumn("position", col("position") + 1).withColumnRenamed(
        "file_id", "previous_file_id"
    )
    return numbered.join(previous, ["file_path", "position"], "left").drop("position")


def detect_column_changes(parsed_files: DataFrame) -> DataFrame:
    """Return the added, removed and changed columns of each schema version, along with the changed fields.

    Takes the output of ``parse_files``. Each readable version is compared with the previous readable one, so all
    columns in a path's first version are reported as added. Column names are matched exactly, so a rename appears
    as a removal and an addition.
    """
    versions = parsed_files.filter(isnull("problem"))
    version_pairs = _with_previous_version(versions)
    schemas = versions.select(col("file_id").alias("version"), "columns")

    def explode_entries(side: str, version_col: str) -> DataFrame:
        entries = version_pairs.join(
            schemas, col(version_col) == col("version")
        ).select(*version_pairs.columns, inline("columns"))
        fields = struct("file_path", "previous_file_id", *COMPARED_FIELDS)
        return entries.select("file_id", "column_name", fields.alias(side))

    old, new = col("old"), col("new")
    latest_entry = coalesce(new, old)
    in_both = old.isNotNull() & new.isNotNull()
    changed_fields = names_where(
        {name: in_both & ~old[name].eqNullSafe(new[name]) for name in COMPARED_FIELDS}
    )
    change_kind = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(size(changed_fields) > 0, "changed")
    )
    return (
        explode_entries("new", "file_id")
        .join(
            explode_entries("old", "previous_file_id"),
            ["file_id", "column_name"],
            "full",
        )
        .select(
            latest_entry["file_path"].alias("file_path"),
            "file_id",
            latest_entry["previous_file_id"].alias("previous_file_id"),
            "column_name",
            change_kind.alias("change_kind"),
            changed_fields.alias("changed_fields"),
        )
        .filter(isnotnull("change_kind"))
    )
