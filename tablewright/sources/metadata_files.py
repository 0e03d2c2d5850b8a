"""Parse versioned, hand-edited metadata files: saved annotations and JSON or YAML schemas.

Spark parses JSON natively. It has no YAML parser, so YAML is first converted to JSON in a Python UDF.
"""

import json
import math
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    inline,
    isnull,
    lit,
    map_entries,
    md5,
    reverse,
    schema_of_variant,
    struct,
    transform,
    when,
    xxhash64,
)

from tablewright.functions.core import evaluate_once
from tablewright.operators.catalog.entries import has_known_stype
from tablewright.operators.relational.ordering import get_latest_per_key

try:
    import yaml
except ImportError:
    yaml = None

ANNOTATION_KINDS = ("annotations_json",)
SCHEMA_KINDS = ("schema_json", "schema_yaml")

_TEXT_FIELDS = (
    "description",
    "data_type",
    "semantic_type",
    "stype",
    "purpose",
    "unit",
    "preprocessing_notes",
    "business_meaning",
)

# Read every field as a string first, so that a single type mismatch doesn't invalidate the whole file.
_FIELDS = (*_TEXT_FIELDS, "valid_range", "categories", "missing_allowed", "examples")
_COLUMNS_SCHEMA = (
    f"map<string, struct<{', '.join(f'{name}: string' for name in _FIELDS)}>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MAX_DOCUMENT_DEPTH = 4


def _build_yaml_loader() -> type:
    if yaml is None:
        raise ImportError("Reading YAML schema files needs PyYAML")

    class TextKeyLoader(getattr(yaml, "CSafeLoader", yaml.SafeLoader)):
        """YAML loader that preserves dates, and column names such as ``no`` and ``010``, as strings."""

        def construct_mapping(self, node, deep=False):
            self.flatten_mapping(node)
            return {
                self.construct_scalar(key): self.construct_object(value, deep)
                for key, value in node.value
            }

    TextKeyLoader.add_constructor(
        "tag:yaml.org,2002:timestamp", TextKeyLoader.construct_scalar
    )
    return TextKeyLoader


def _to_json_compatible(value: Any, depth: int) -> Any:
    """Convert a value to JSON-compatible types, truncating at ``depth`` because YAML aliases can be recursive."""
    if isinstance(value, dict):
        return (
            {key: _to_json_compatible(item, depth - 1) for key, item in value.items()}
            if depth
            else None
        )
    if isinstance(value, list):
        return (
            [_to_json_compatible(item, depth - 1) for item in value] if depth else None
        )
    if isinstance(value, float) and not math.isfinite(value):
        return str(value)
    return value if isinstance(value, str | int | float) else None


def _yaml_to_json(body: Column) -> Column:
    """Convert a YAML schema to the ``schema_json`` format, returning null if it is malformed."""

    def convert_document(text: str | None, loader: type) -> str | None:
        try:
            document = yaml.load(text or "", loader)
            if isinstance(document, dict):
                dataset_fields = (
                    document["dataset"]
                    if isinstance(document.get("dataset"), dict)
                    else {}
                )
                document = dataset_fields | {"columns": document.get("columns")}
            return json.dumps(_to_json_compatible(document, _MAX_DOCUMENT_DEPTH))
        except (
            yaml.YAMLError,
            ValueError,
            LookupError,
            TypeError,
            AttributeError,
            RecursionError,
        ):
            return None

    @arrow_udf("string")
    def yaml_to_json_udf(bodies: pa.Array) -> pa.Array:
        loader = _build_yaml_loader()
        return pa.array(
            [convert_document(text, loader) for text in bodies.to_pylist()], pa.string()
        )

    return yaml_to_json_udf(body)


def _is_single_json_value(text: Column) -> Column:
    """Check that the text is exactly one JSON value.

    Spark's parser ignores trailing content, so the text is wrapped in an array, followed by a sentinel
    that it cannot contain (its own hash).
    """
    sentinel = md5(text)
    values = from_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return coalesce(get(values, 1) == sentinel, lit(False))


def _build_column_entry(member: Column) -> Column:
    def parse_array_field(field: str) -> Column:
        return from_json(member["value"][field], "array<string>").alias(field)

    bounds = parse_array_field("valid_range").try_cast("array<double>")
    return struct(
        member["key"].alias("column_name"),
        *[member["value"][field].alias(field) for field in _TEXT_FIELDS],
        get(bounds, 0).alias("valid_min"),
        get(bounds, 1).alias("valid_max"),
        parse_array_field("categories"),
        (~member["value"]["missing_allowed"].eqNullSafe("false")).alias(
            "missing_allowed"
        ),
        parse_array_field("examples"),
    )


def read_files(spark: SparkSession, pattern: str, kind: str) -> DataFrame:
    """Read standalone files of one kind for ``parse_files``, treating each as the only version of its path."""
    return spark.read.text(pattern, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_modification_time").alias("saved_at"),
        "_metadata.file_path",
        lit(kind).alias("file_kind"),
        col("value").alias("body"),
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each file version, recording any parse or validation error in the ``problem`` column."""
    body, kind, document, entries = map(
        col, ("body", "file_kind", "_document", "_members")
    )
    is_yaml = kind == "schema_yaml"
    is_schema = kind.isin(*SCHEMA_KINDS)
    document_json = when(is_schema, body).otherwise(
        concat(lit('{"columns":'), body, lit("}"))
    )
    document_schema = f"name variant, description string, columns {_COLUMNS_SCHEMA}"
    parse_error = (
        when(~_is_single_json_value(body), "malformed")
        .when(~body.rlike(r"^\s*\{"), "the body is not a mapping")
        .when(
            is_schema & ~schema_of_variant(document["name"]).eqNullSafe("STRING"),
            "the dataset has no name",
        )
        .when(
            entries.isNull() | exists(entries["value"], isnull),
            "the columns are not mappings",
        )
    )
    deduplicated_entries = F.filter(
        entries, lambda entry, i: array_position("_names", entry["key"]) == i + 1
    )
    return (
        files_df.filter(~is_yaml)
        .union(files_df.filter(is_yaml).withColumn("body", _yaml_to_json(body)))
        .withColumn(
            "_document",
            evaluate_once(
                from_json(document_json, document_schema, _STRICT_JSON_OPTIONS)
            ),
        )
        .withColumn(
            "_members", evaluate_once(reverse(map_entries(document["columns"])))
        )
        .withColumn("_names", evaluate_once(entries["key"]))
        .select(
            *[name for name in files_df.columns if name != "body"],
            parse_error.alias("problem"),
            document["name"].try_cast("string").alias("dataset_name"),
            document["description"].alias("dataset_description"),
            transform(reverse(deduplicated_entries), _build_column_entry).alias(
                "columns"
            ),
        )
    )


def unreadable_files(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("problem").isNotNull()).select(
        "file_id", "saved_at", "file_path", "file_kind", "problem"
    )


def _get_latest_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the column entries of each path's latest valid version, which fully replaces older versions."""
    latest_df = get_latest_per_key(
        parsed_df.filter(col("problem").isNull()),
        ["file_path"],
        ["saved_at", "file_id"],
    )
    return latest_df.select(
        "file_path", "file_id", "dataset_name", "dataset_description", inline("columns")
    )


def get_annotation_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the current annotations. Unknown semantic types are retained, with ``stype_known`` set to false."""
    return _get_latest_entries(parsed_df).select(
        "file_path",
        "column_name",
        "file_id",
        "description",
        "stype",
        has_known_stype().alias("stype_known"),
        "purpose",
        "categories",
        "preprocessing_notes",
        "business_meaning",
    )


def get_schema_entries(parsed_df: DataFrame) -> DataFrame:
    """Return one row per column of the current schemas."""
    entries_df = _get_latest_entries(parsed_df).drop(
        "stype", "preprocessing_notes", "business_meaning"
    )
    key_columns = ["file_path", "column_name"]
    return entries_df.select(
        *key_columns, *[name for name in entries_df.columns if name not in key_columns]
    )
