"""Tests for schema file change history. All input files, including the truncated one, are synthetic."""

import json
from datetime import UTC, datetime

import pyarrow as pa

from tablewright.plans.catalog.jobs import schema_version_changes
from tablewright.sources.outputs import OutputFolder
from tests.tables import add_file


def version(
    file_id: int, day: int, body: dict | str, path: str = "a", kind: str = "schema_json"
) -> dict:
    text = (
        body
        if isinstance(body, str)
        else json.dumps({"name": "sales", "columns": body})
    )
    saved_at = datetime(2024, 1, day, tzinfo=UTC)
    return {
        "file_id": file_id,
        "saved_at": saved_at,
        "file_path": path,
        "file_kind": kind,
        "body": text,
    }


def test_diffs_each_schema_against_previous_readable_version(spark, tmp_path):
    equivalent_yaml = "dataset: {name: sales}\ncolumns:\n  y: {missing_allowed: true}\n  x: {valid_range: [0.0, 9]}  # same\n"
    versions = [
        version(9, 1, {"x": {"valid_range": [0, 9], "extra": 1}, "y": {}}),
        version(2, 2, equivalent_yaml, kind="schema_yaml"),
        version(3, 3, '{"name": "sales", "colu'),
        version(
            4,
            4,
            {
                "x": {"valid_range": [0, 8], "unit": "m"},
                "Y": {"categories": ["a", None]},
            },
        ),
        version(
            5,
            4,
            {
                "x": {"valid_range": [0, 8], "unit": "m"},
                "Y": {"categories": [None, "a"]},
            },
        ),
        version(6, 5, {}),
        version(7, 3, {"x": {}}, path="A"),
    ]
    add_file(tmp_path, "schema_files", pa.Table.from_pylist(versions))
    assert sorted(
        map(
            tuple,
            schema_version_changes(spark, str(tmp_path), tmp_path / "out").collect(),
        )
    ) == [
        ("A", 7, None, "x", "added", []),
        ("a", 4, 2, "Y", "added", []),
        ("a", 4, 2, "x", "changed", ["unit", "valid_max"]),
        ("a", 4, 2, "y", "removed", []),
        ("a", 5, 4, "Y", "changed", ["categories"]),
        ("a", 6, 5, "Y", "removed", []),
        ("a", 6, 5, "x", "removed", []),
        ("a", 9, None, "x", "added", []),
        ("a", 9, None, "y", "added", []),
    ]
    unreadable_df = OutputFolder(spark, tmp_path / "out").read_table("unreadable_files")
    assert [row.file_id for row in unreadable_df.collect()] == [3]
