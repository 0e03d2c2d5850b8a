"""Tests for catalog job outputs and for the catalog operators on hand-written entries."""

import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tablewright.operators.catalog.annotations import merge_annotations
from tablewright.operators.catalog.entries import SEMANTIC_TYPES, TableAnnotations
from tablewright.operators.catalog.governance import InvalidMetadataError, add_column
from tablewright.operators.catalog.migration import MigrationRule, migrate
from tablewright.operators.learning.dictionaries import fill_unknown
from tablewright.plans.catalog import jobs
from tablewright.plans.customers.jobs import (
    DEBT_RATIO_METADATA,
    legacy_schema_migration,
)
from tablewright.session import create_local_df
from tablewright.sources import metadata_files
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import SCHEMAS, read_table
from tests.comparison import assert_same_rows, read_json_lines, records
from tests.tables import read_rows


def test_annotations_select_columns_and_propagate_as_metadata(spark, small_dir):
    people_df = read_table(spark, small_dir, "census_people")
    annotations = TableAnnotations.load(
        read_table(spark, small_dir, "column_catalog"),
        "census_people",
        people_df.columns,
    )
    selected_df = fill_unknown(annotations.select(people_df), ["c_feature_0"])
    assert selected_df.columns == people_df.columns[2:]
    propagated = TableAnnotations.attached_to(selected_df)
    assert propagated.columns(purpose="target") == ["target_col"]
    assert propagated.feature_stypes() == annotations.feature_stypes()
    assert propagated.feature_stypes()["c_feature_0"] == "categorical"


def test_annotation_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    jobs.annotation_upsert(spark, awkward_dir, tmp_path)
    outputs = OutputFolder(spark, tmp_path)
    annotations_df = read_table(spark, awkward_dir, "column_annotations")
    catalog_df = outputs.read_table("column_catalog")
    assert catalog_df.columns == read_rows(awkward_dir, "column_catalog").column_names
    assert_same_rows(merge_annotations(catalog_df, annotations_df), records(catalog_df))
    invalid_ids = {
        row["annotation_id"]
        for row in records(annotations_df)
        if row["stype"] not in SEMANTIC_TYPES
    }
    rejected_rows = records(outputs.read_table("rejected_annotations"))
    assert sorted(
        row["annotation_id"] for row in rejected_rows if row["reason"]
    ) == sorted(invalid_ids)


@pytest.mark.parametrize(
    ("changes", "faults"),
    [
        ({"name": "DebtRatio"}, ["bad_name"]),
        (
            {"description": None, "business_purpose": "Too short"},
            ["missing_field", "short_purpose"],
        ),
        ({"data_type": "float"}, ["bad_data_type"]),
    ],
)
def test_add_column_rejects_invalid_metadata(spark, changes, faults):
    with pytest.raises(InvalidMetadataError) as exc_info:
        add_column(spark.range(1), lit(1), DEBT_RATIO_METADATA | changes)
    assert exc_info.value.faults == faults


def test_migration_writes_new_column_names_and_exposes_legacy_names_in_view(
    spark, small_dir, tmp_path
):
    legacy_schema_migration(spark, small_dir, tmp_path, view="old_and_new")
    outputs = OutputFolder(spark, tmp_path)
    customers_df = outputs.read_table("customers")
    assert (
        not {"f1", "var_2"} & set(customers_df.columns)
        and "tags" in customers_df.columns
    )
    assert customers_df.schema["customer_income_annual_usd"].metadata["unit"] == "USD"
    assert (
        spark.table("old_and_new").schema["f1"].metadata["replaced_by"]
        == "customer_age_years"
    )
    log = {
        row["old_name"]: row["transformations_applied"]
        for row in records(outputs.read_table("migration_log"))
    }
    assert log == {"f1": [], "var_2": ["convert_to_usd", "round_to_nearest_dollar"]}


def test_migration_rules_apply_in_order_and_skip_missing_columns(spark):
    def make_rule(old_name, new_name, *steps):
        return MigrationRule(
            old_name, new_name, "text", "purpose", "numerical", transformations=steps
        )

    df = create_local_df(
        spark, [(Decimal("2.5"), Decimal("1.5"))], "v decimal(3,1), fx decimal(3,1)"
    )
    rules = [
        make_rule("fx", "rate"),
        make_rule("v", "value", "round_to_nearest_dollar", "convert_to_usd"),
        make_rule("gone", "x"),
    ]
    migrated_df, log_df = migrate(df, rules)
    assert records(migrated_df) == [{"value": Decimal("4.5"), "rate": Decimal("1.5")}]
    assert log_df.count() == 2
    for invalid_rule in (make_rule("v", "fx"), make_rule("v", "value", "guess")):
        with pytest.raises(ValueError):
            migrate(df, [invalid_rule])


def read_exported_files(output_dir, file_format):
    return [
        path.read_bytes().decode()
        for path in output_dir.glob(f"{file_format}/*/*/part-*")
    ]


def test_data_dictionaries_are_exported_in_column_order(spark, medium_dir, tmp_path):
    entries = records(jobs.data_dictionary_export(spark, medium_dir, tmp_path))
    census_entries = sorted(
        (row for row in entries if row["dataset_name"] == "census_people"),
        key=lambda row: row["position"],
    )
    documents = {
        doc["dataset_info"]["name"]: doc
        for doc in map(json.loads, read_exported_files(tmp_path, "json"))
    }
    pages = {
        text.split("\n")[0].removeprefix("# Data dictionary: "): text
        for text in read_exported_files(tmp_path, "markdown")
    }
    dataset_names = set(
        read_rows(medium_dir, "dataset_catalog")["dataset_name"].to_pylist()
    )
    assert (
        set(documents)
        == set(pages)
        == dataset_names
        > {row["dataset_name"] for row in entries}
    )
    columns = documents["census_people"]["columns"]
    assert [column["name"] for column in columns] == [
        row["column_name"] for row in census_entries
    ]
    assert {"constraints", "quality", "governance"} < set(
        columns[0]
    ) and "**Exported**" in pages["census_people"]
    assert pages["census_people"].endswith(
        "".join(row["markdown"] + "\n" for row in census_entries)
    )


def test_json_and_html_exports_preserve_special_characters(
    spark, awkward_dir, tmp_path
):
    jobs.data_dictionary_export(spark, awkward_dir, tmp_path, ("json", "html"))
    names = read_rows(awkward_dir, "dataset_catalog")["dataset_name"].to_pylist()
    pages = read_exported_files(tmp_path, "html")
    assert sorted(
        json.loads(text)["dataset_info"]["name"]
        for text in read_exported_files(tmp_path, "json")
    ) == sorted(names)
    assert len(pages) == len(names) and any(
        "100% &lt;odd&gt;" in page for page in pages
    )


def test_standard_export_output_matches_returned_records(spark, small_dir, tmp_path):
    assert_same_rows(
        jobs.catalog_standard_export(spark, small_dir, tmp_path),
        read_json_lines(tmp_path / "records"),
    )


def test_dataset_from_requirements_writes_schemas_table_and_quality_report(
    spark, small_dir, tmp_path
):
    planned_columns = records(
        jobs.dataset_from_requirements(spark, small_dir, tmp_path)
    )
    accepted_columns = {
        (row["dataset_name"], row["column_name"])
        for row in planned_columns
        if row["status"] == "accepted"
    }
    assert {
        (schema["name"], name)
        for schema in read_json_lines(tmp_path / "schemas")
        for name in schema["columns"]
    } == accepted_columns
    outputs = OutputFolder(spark, tmp_path)
    transactions_df = outputs.read_table("customer_transactions")
    assert set(transactions_df.columns) == {
        name for dataset, name in accepted_columns if dataset == "customer_transactions"
    }
    assert (
        transactions_df.schema["transaction_date"].metadata["data_type"] == "datetime"
    )
    report = {
        row["column_name"]: row for row in records(outputs.read_table("quality_report"))
    }
    assert (
        report["customer_id"]["null_violations"]
        == transactions_df.filter("customer_id IS NULL").count()
        > 0
    )
    assert (
        report["customer_age_years"]["range_violations"]
        == transactions_df.filter("customer_age_years < 0").count()
    )


def test_technical_specification_includes_rule_bounds(spark, small_dir, tmp_path):
    jobs.team_documentation(spark, small_dir, tmp_path)
    spec_df = OutputFolder(spark, tmp_path).read_table("technical_specification")
    (age_spec,) = spec_df.filter(
        "dataset_name = 'census_people' AND column_name = 'n_feature_0'"
    ).collect()
    assert [tuple(rule) for rule in age_spec.rule_details] == [
        ("range", 16, 100, None),
        ("not_null", None, None, None),
    ]


def parse_versions(spark, file_kind, *versions):
    rows = [
        (file_id, datetime(2024, 1, day, tzinfo=UTC), path, file_kind, body)
        for file_id, (path, day, body) in enumerate(versions)
    ]
    return metadata_files.parse_files(
        create_local_df(spark, rows, SCHEMAS["schema_files"])
    )


def test_annotation_entries_use_latest_valid_file_version(spark):
    # The malformed file contents are synthetic test data.
    malformed_bodies = [
        '{"a": {}} extra',
        '{"a": {}',
        '{"a": null}',
        "{'a': {}}",
        '{"a": {"x": NaN}}',
        "[]",
        "",
        None,
    ]
    malformed_bodies += [
        '{"a": {}}, {}',
        '{"a": {}}]',
        '"{}"',
        '{"a": "{}"}',
        '{"b": {}, "a": [{}], "c": {}}',
        '{"a": 5}',
    ]
    latest_valid_body = """{
        "a.b": {"stype": "old"}, "a.b": {"stype": "nope", "categories": ["\\u00e9", null, "\\u00e9"]}, "A.b": {}
    }"""
    parsed_df = parse_versions(
        spark,
        "annotations_json",
        ("kept", 2, '{"same_second": {}}'),
        ("kept", 2, latest_valid_body),
        ("kept", 1, '{"older": {}}'),
        ("emptied", 1, '{"a": {}}'),
        ("emptied", 2, "{}"),
        *[("kept", 3, body) for body in malformed_bodies],
    )
    assert metadata_files.unreadable_files(parsed_df).count() == len(malformed_bodies)
    expected = [
        {
            "column_name": "a.b",
            "file_id": 1,
            "stype": "nope",
            "stype_known": False,
            "categories": ["é", None, "é"],
        },
        {
            "column_name": "A.b",
            "file_id": 1,
            "stype": None,
            "stype_known": False,
            "categories": None,
        },
    ]
    assert_same_rows(metadata_files.get_annotation_entries(parsed_df), expected)


def test_yaml_schema_keys_are_not_type_coerced(spark):
    body = """
        dataset: {name: plots}  # no description
        columns:
          no: {valid_range: [1e3, null], missing_allowed: false, examples: [2024-13-45, 7]}
          010:
            description: "tab\\there # kept"
            categories:
              - 'it''s'
              - ~
    """
    # The malformed file contents are synthetic test data.
    malformed_bodies = [
        "dataset: {name: 5}\ncolumns: {}",
        "dataset: {name: a}\ncolumns:",
        'a: "cut',
        "a: !!python/name:os.sep",
    ]
    parsed_df = parse_versions(
        spark,
        "schema_yaml",
        ("file", 1, body),
        *[("file", 2, text) for text in malformed_bodies],
    )
    assert metadata_files.unreadable_files(parsed_df).count() == len(malformed_bodies)
    entries = {
        row["column_name"]: row
        for row in records(metadata_files.get_schema_entries(parsed_df))
    }
    assert [
        entries["no"][field] for field in ("valid_min", "valid_max", "missing_allowed")
    ] == [1000, None, False]
    assert entries["no"]["examples"] == ["2024-13-45", "7"]
    assert (entries["010"]["description"], entries["010"]["categories"]) == (
        "tab\there # kept",
        ["it's", None],
    )
    assert (
        entries["010"]["missing_allowed"] and entries["010"]["dataset_name"] == "plots"
    )


def test_imports_schema_files_from_glob_pattern(spark, tmp_path):
    (tmp_path / "plots.json").write_text(
        '{\n "name": "plots",\n "columns": {"area": {"valid_range": [0, 9]}}\n}'
    )
    parsed_df = metadata_files.parse_files(
        metadata_files.read_files(spark, f"{tmp_path}/*.json", "schema_json")
    )
    assert_same_rows(
        metadata_files.get_schema_entries(parsed_df),
        [{"column_name": "area", "valid_max": 9.0}],
    )


def get_latest_valid_documents(data_dir, file_kinds, extract_columns):
    """Return the latest valid version of each path, parsing files sequentially with json or PyYAML."""
    yaml = pytest.importorskip("yaml")
    latest_by_path = {}
    for row in sorted(
        records(read_rows(data_dir, "schema_files")),
        key=lambda row: (row["saved_at"], row["file_id"]),
    ):
        try:
            columns = extract_columns(
                (yaml.safe_load if row["file_kind"] == "schema_yaml" else json.loads)(
                    row["body"]
                )
            )
            if row["file_kind"] in file_kinds and all(
                isinstance(metadata, dict) for metadata in columns.values()
            ):
                latest_by_path[row["file_path"]] = row["file_id"], columns
        except (ValueError, TypeError, KeyError, AttributeError, yaml.YAMLError):
            continue
    return latest_by_path.values()


@pytest.mark.parametrize(
    ("job", "kinds", "columns_of", "fields"),
    [
        (
            jobs.saved_annotations_load,
            ["annotations_json"],
            lambda body: body,
            ["stype", "business_meaning"],
        ),
        (
            jobs.schema_file_import,
            ["schema_json", "schema_yaml"],
            lambda body: body["columns"],
            ["unit", "examples"],
        ),
    ],
)
def test_file_imports_match_sequential_parsing(
    spark, medium_dir, job, kinds, columns_of, fields
):
    expected = [
        {"file_id": file_id, "column_name": name}
        | {
            field: metadata.get(field)
            for field in ["description", "categories", *fields]
        }
        for file_id, columns in get_latest_valid_documents(
            medium_dir, kinds, columns_of
        )
        for name, metadata in columns.items()
    ]
    assert_same_rows(job(spark, medium_dir), expected)
