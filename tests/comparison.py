"""Helpers for comparing results row by row, with a floating-point tolerance."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _mask_floats(value):
    if isinstance(value, list):
        return [_mask_floats(item) for item in value]
    return "float" if isinstance(value, float) else value


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table | list[dict],
    expected: pa.Table | list[dict],
    tolerance=1e-9,
):
    """Assert that both inputs have the same rows in any order, comparing only the columns in ``expected``."""
    actual, expected = [
        side if isinstance(side, list) else records(side) for side in (actual, expected)
    ]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    columns = list(expected[0]) if expected else []
    rows = [
        [[_normalize_value(row[name]) for name in columns] for row in side]
        for side in (actual, expected)
    ]
    sorted_rows = [
        sorted(side, key=lambda row: repr((_mask_floats(row), row))) for side in rows
    ]
    for actual_row, expected_row in zip(*sorted_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"in {columns}:\n{actual_row}\nexpected\n{expected_row}"


def read_json_lines(output_dir: Path) -> list[dict]:
    """Read the records of a JSON Lines output, assuming it has a single version."""
    return [
        json.loads(line)
        for path in output_dir.glob("*/part-*")
        for line in path.read_bytes().splitlines()
    ]


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )
