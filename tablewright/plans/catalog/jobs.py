"""Jobs that operate on a column catalog covering any number of datasets."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.core import column
from tablewright.operators.catalog import (
    annotations,
    dictionary,
    governance,
    relationships,
    requirements,
    summaries,
)
from tablewright.operators.catalog.entries import ENTRY_KEY, TableAnnotations
from tablewright.operators.catalog.history import detect_column_changes
from tablewright.operators.quality.rules import (
    check_table,
    build_rule_table,
    unlisted_values,
)
from tablewright.session import run_concurrently, materialize, repartition_small_scan
from tablewright.sources import metadata_files, schema_documents
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import read_with_inferred_schema, read_table


def _read_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "column_catalog")


def _read_dataset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dataset_catalog")


def _parse_metadata_files(
    spark: SparkSession, data_dir: str, file_kinds: tuple[str, ...]
) -> DataFrame:
    files_df = read_table(spark, data_dir, "schema_files").filter(
        col("file_kind").isin(*file_kinds)
    )
    return materialize(metadata_files.parse_files(repartition_small_scan(files_df)))


def schema_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each dataset's schema as text for human readers or language models."""
    return summaries.build_schema_summaries(
        _read_column_catalog(spark, data_dir), _read_dataset_catalog(spark, data_dir)
    )


def dataset_schema_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's features by type, targets, identifiers and feature levels for experiment tracking."""
    return summaries.build_schema_info(
        _read_column_catalog(spark, data_dir), _read_dataset_catalog(spark, data_dir)
    )


def column_lookup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-line description or a not-found message for each column in the annotation log."""
    return summaries.build_lookup_descriptions(
        read_table(spark, data_dir, "column_annotations"),
        _read_column_catalog(spark, data_dir),
    )


def annotation_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the annotation log into the catalog, and write the merged catalog and rejected annotations."""
    catalog_df = _read_column_catalog(spark, data_dir)
    annotations_df = read_table(spark, data_dir, "column_annotations")
    merged_df = materialize(annotations.merge_annotations(catalog_df, annotations_df))
    OutputFolder.for_job(spark, "annotation_upsert", output_dir).write_tables(
        column_catalog=merged_df.select(*catalog_df.columns),
        rejected_annotations=annotations.rejected_annotations(annotations_df),
    )
    return merged_df.select(
        *ENTRY_KEY, "ordinal", *annotations.ANNOTATED_FIELDS, "annotation_id", "outcome"
    )


def metadata_json_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each dataset's schema as one JSON document, and return the entries read back from the files."""
    entries_df = _read_column_catalog(spark, data_dir).select(
        *ENTRY_KEY, "ordinal", *schema_documents.SAVED_FIELDS
    )
    outputs = OutputFolder.for_job(spark, "metadata_json_round_trip", output_dir)
    outputs.write_json(
        "schemas",
        schema_documents.to_documents(
            entries_df, _read_dataset_catalog(spark, data_dir)
        ),
    )
    return schema_documents.from_documents(
        outputs.read_json("schemas", schema_documents.DOCUMENT_SCHEMA)
    )


def saved_annotations_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load catalog entries from each annotation file's latest readable version, and write a list of unreadable files."""
    parsed_df = _parse_metadata_files(spark, data_dir, metadata_files.ANNOTATION_KINDS)
    outputs = OutputFolder.for_job(spark, "saved_annotations_load", output_dir)
    outputs.write_table("unreadable_files", metadata_files.unreadable_files(parsed_df))
    return metadata_files.get_annotation_entries(parsed_df)


def schema_file_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import each JSON or YAML schema file's latest readable version into a table, and list unreadable files."""
    parsed_df = _parse_metadata_files(spark, data_dir, metadata_files.SCHEMA_KINDS)
    imported_df, _ = OutputFolder.for_job(
        spark, "schema_file_import", output_dir
    ).write_tables(
        imported_catalog=metadata_files.get_schema_entries(parsed_df),
        unreadable_files=metadata_files.unreadable_files(parsed_df),
    )
    return imported_df


def schema_version_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the columns added, removed or changed in each schema file version, and list unreadable versions."""
    parsed_df = _parse_metadata_files(spark, data_dir, metadata_files.SCHEMA_KINDS)
    history_df, _ = OutputFolder.for_job(
        spark, "schema_version_changes", output_dir
    ).write_tables(
        schema_history=detect_column_changes(parsed_df),
        unreadable_files=metadata_files.unreadable_files(parsed_df),
    )
    return history_df


def dataset_from_requirements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_name: str = "customer_transactions",
) -> DataFrame:
    """Derive named, validated column definitions from business requirements.

    Writes each planned dataset's schema and validation rules. The existing table ``table_name`` is also projected
    to its accepted columns, written with column metadata, and validated against its rules.
    """
    planned_df = materialize(
        requirements.plan_required_columns(
            read_table(spark, data_dir, "feature_requirements")
        )
    )
    accepted_df = requirements.build_accepted_entries(planned_df)
    outputs = OutputFolder.for_job(spark, "dataset_from_requirements", output_dir)

    def build_and_validate_table() -> None:
        df = read_with_inferred_schema(spark, data_dir, table_name)
        table_annotations = TableAnnotations.load(accepted_df, table_name, df.columns)
        if table_annotations.entries:
            df = outputs.write_table(
                table_name,
                table_annotations.attach(
                    df.select(*map(column, table_annotations.columns()))
                ),
            )
        outputs.write_tables(
            quality_report=check_table(df, table_annotations),
            invalid_values=unlisted_values(df, table_annotations),
        )

    run_concurrently(
        spark,
        build_and_validate_table,
        lambda: outputs.write_json(
            "schemas", schema_documents.to_documents(accepted_df)
        ),
        lambda: outputs.write_table("validation_rules", build_rule_table(accepted_df)),
    )
    output_cols = [
        "description",
        "data_type",
        "ml_role",
        "business_owner",
        "privacy_level",
        "feature_importance",
        "status",
    ]
    return planned_df.select("requirement_id", *ENTRY_KEY, *output_cols)


def data_dictionary_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formats: tuple[str, ...] = ("json", "markdown"),
) -> DataFrame:
    """Build each dataset's data dictionary and export it in the requested formats (json, markdown or html).

    Writes one file per format for each listed dataset, including datasets with no columns.
    """
    renderers = {
        "json": dictionary.json_sections,
        "markdown": partial(
            dictionary.dictionary_sections, render=dictionary.markdown_section
        ),
        "html": partial(dictionary.dictionary_sections, render=dictionary.html_section),
    }
    if unknown_formats := set(formats) - set(renderers):
        raise ValueError(f"Unknown formats: {sorted(unknown_formats)}")
    outputs = OutputFolder.for_job(spark, "data_dictionary_export", output_dir)
    exported_at = datetime.now(UTC)
    headings_df = materialize(
        dictionary.build_dictionary_headings(
            _read_column_catalog(spark, data_dir),
            _read_dataset_catalog(spark, data_dir),
        )
    )
    entries_df = materialize(
        dictionary.build_data_dictionary(
            _read_column_catalog(spark, data_dir), headings_df
        )
    )

    def export_dictionary(file_format: str) -> None:
        outputs.write_documents(
            file_format,
            renderers[file_format](headings_df, entries_df, exported_at),
            "dataset_name",
        )

    run_concurrently(
        spark,
        *[partial(export_dictionary, file_format) for file_format in set(formats)],
    )
    return entries_df


def team_documentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the business glossary, and the technical specification with each rule's bounds or allowed values."""
    docs_df = dictionary.team_documentation(
        _read_column_catalog(spark, data_dir), _read_dataset_catalog(spark, data_dir)
    )
    common_cols = [*ENTRY_KEY, "schema_version"]
    OutputFolder.for_job(spark, "team_documentation", output_dir).write_tables(
        glossary=docs_df.filter("in_glossary").select(
            *common_cols, "definition", "owner_name", "impact"
        ),
        technical_specification=docs_df.select(
            *common_cols, "semantic_type", "preprocessing", "rule_details"
        ),
    )
    return docs_df.drop("rule_details")


def catalog_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive range, category and not-null rules from the catalog, with their bounds or allowed values."""
    return build_rule_table(_read_column_catalog(spark, data_dir))


def documentation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dataset's coverage of column descriptions, owners, units, ranges and examples."""
    return dictionary.documentation_coverage(_read_column_catalog(spark, data_dir))


def metadata_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the naming, completeness and data type of every catalog entry."""
    return governance.review_entries(_read_column_catalog(spark, data_dir))


def column_naming_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every column name by its type or business domain prefix."""
    return governance.classify_names(_read_column_catalog(spark, data_dir))


def domain_template_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the additional metadata fields required for each column by its dataset's business domain."""
    return governance.expand_domain_fields(
        _read_column_catalog(spark, data_dir), _read_dataset_catalog(spark, data_dir)
    )


def catalog_standard_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export catalog entries as JSON records with qualified names, stewards and vocabulary terms."""
    records_df = governance.to_standard_records(
        _read_column_catalog(spark, data_dir), _read_dataset_catalog(spark, data_dir)
    )
    OutputFolder.for_job(spark, "catalog_standard_export", output_dir).write_json(
        "records", records_df
    )
    return records_df


def joinable_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each dataset's join candidates by shared identifier columns."""
    return relationships.find_join_candidates(_read_column_catalog(spark, data_dir))


def dataset_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's join keys and how many other datasets share them, for catalogs too large to list all pairs."""
    return relationships.shared_keys(_read_column_catalog(spark, data_dir))


def related_column_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of the declared column relationships."""
    return relationships.find_reachable_columns(_read_column_catalog(spark, data_dir))


def related_columns_by_meaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link columns in the same dataset whose business meanings share a word, ignoring short words."""
    return relationships.find_related_by_meaning(_read_column_catalog(spark, data_dir))
