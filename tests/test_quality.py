"""Tests for profiling, schema inference and data quality rules: saved outputs, error bounds and empty inputs."""

import numpy as np
import pyarrow.compute as pc
import pytest

from tablewright.operators.catalog.entries import TableAnnotations
from tablewright.operators.quality import profiles, rules
from tablewright.operators.quality.discovery import infer_schema
from tablewright.plans.profiling import jobs as profiling
from tablewright.plans.quality import jobs
from tablewright.session import create_local_df
from tablewright.sources.outputs import OutputFolder
from tests.comparison import records
from tests.tables import NAN, add_file, read_rows


def test_csv_ingest_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        jobs.census_csv_ingest(spark, awkward_dir, tmp_path)
    outputs = OutputFolder(spark, tmp_path)
    people = records(outputs.read_table("people"))
    rejected = records(outputs.read_table("rejected"))
    line_ids = set(read_rows(awkward_dir, "census_lines")["line_id"].to_pylist())
    assert sorted(row["line_id"] for row in people + rejected) == sorted(line_ids)
    assert {"file_name", "line_no", "line_text", "reason"} < set(rejected[0])


def test_each_transaction_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    jobs.quality_row_quarantine(spark, awkward_dir, tmp_path)
    path = OutputFolder(spark, tmp_path).latest("transactions")
    source = read_rows(awkward_dir, "customer_transactions")
    clean, quarantined = [
        records(spark.read.parquet(f"{path}/destination={name}"))
        for name in ("clean", "quarantine")
    ]
    assert sorted(row["transaction_id"] for row in clean + quarantined) == sorted(
        set(source["transaction_id"].to_pylist())
    )
    assert all(row["broken_rules"] for row in quarantined) and not any(
        row["broken_rules"] for row in clean
    )
    assert set(source.column_names) < set(clean[0])


def test_incomes_are_capped_and_nulls_preserved(spark, small_dir, tmp_path):
    jobs.numeric_outliers(spark, small_dir, tmp_path)
    capped = records(OutputFolder(spark, tmp_path).read_table("capped_transactions"))
    source = records(read_rows(small_dir, "customer_transactions"))
    incomes = {row["transaction_id"]: row["income_annual_usd"] for row in source}
    expected = {key: income and min(income, 500_000) for key, income in incomes.items()}
    assert {
        row["transaction_id"]: row["income_annual_usd"] for row in capped
    } == expected


def test_rules_handle_special_column_names_nan_bounds_and_null_categories(spark):
    annotations = TableAnnotations(
        {
            "a.b": {"data_type": "numerical", "valid_min": NAN, "valid_max": 1.0},
            "it`s": {
                "data_type": "categorical",
                "categories": [None],
                "missing_allowed": False,
            },
        }
    )
    df = create_local_df(
        spark, [(2.0, "x"), (NAN, None), (-9.0, "x")], "`a.b` double, `it``s` string"
    )
    checked_df = rules.with_rule_violations(df, rules.compile_rules(df, annotations))
    expected = [
        ["a.b:range", "it`s:category"],
        ["it`s:category", "it`s:not_null"],
        ["it`s:category"],
    ]
    assert [row["broken_rules"] for row in records(checked_df)] == expected
    check_results = [
        check(df.limit(0), annotations)
        for check in (rules.check_table, rules.unlisted_values)
    ]
    empty_table_report = {
        row["column_name"]: row
        for row in records(rules.with_invalid_values(*check_results))
    }
    assert empty_table_report["it`s"]["invalid_values"] == []
    assert (
        empty_table_report["a.b"]["range_violations"]
        == empty_table_report["a.b"]["missing_share"]
        == 0
    )


def test_all_rows_pass_when_there_are_no_rules(spark):
    df = spark.range(2)
    assert all(row["is_clean"] for row in records(rules.with_rule_violations(df, [])))
    assert rules.check_table(df, TableAnnotations({})).count() == 0
    assert rules.count_violations(df, [], "id").count() == 0


def test_approximate_profile_is_within_error_bounds(spark, medium_dir):
    table = read_rows(medium_dir, "customer_transactions")
    profile = records(profiling.approximate_column_profile(spark, medium_dir))
    assert [row["column_name"] for row in profile] == table.column_names
    for row in profile:
        values = table[row["column_name"]]
        assert (row["row_count"], row["null_count"]) == (len(values), values.null_count)
        assert row["distinct_estimate"] == pytest.approx(
            pc.count_distinct(values).as_py(), rel=0.05, abs=2
        )
        if row["min_value"] is not None:
            numbers = np.array(
                [float(value) for value in values.drop_null().to_pylist()]
            )
            assert (row["min_value"], row["max_value"]) == (
                numbers.min(),
                numbers.max(),
            )
            for name, prob in profiles.QUARTILES.items():
                assert (numbers <= row[name]).mean() >= prob - 0.01 and (
                    numbers < row[name]
                ).mean() <= prob + 0.01


def test_embedding_distances_match_numpy(spark, awkward_dir):
    rows = records(read_rows(awkward_dir, "embeddings"))
    vectors = {
        row["vec_id"]: np.array(row["embedding"] or [], dtype=float) for row in rows
    }
    vectors = {
        key: vector
        for key, vector in vectors.items()
        if len(vector) == 64 and np.isfinite(vector).all()
    }
    centroid = np.mean(list(vectors.values()), axis=0)
    actual = jobs.embedding_anomalies_approx(spark, awkward_dir).toPandas()
    expected_distances = {
        key: np.square(vector - centroid).sum() for key, vector in vectors.items()
    }
    assert dict(zip(actual.vec_id, actual.distance)) == pytest.approx(
        expected_distances
    )
    assert actual.is_anomaly.equals(actual.distance > actual.threshold)
    assert actual.is_anomaly.sum() == pytest.approx(0.05 * len(actual), abs=1)


def test_inspection_saves_report_and_handles_missing_split(spark, small_dir, tmp_path):
    profiling.dataset_inspection(spark, small_dir, tmp_path)
    people = read_rows(small_dir, "census_people").sort_by("person_id")
    train_rows = [row for row in records(people) if row["split_name"] == "train"]
    report = OutputFolder(spark, tmp_path).read_record("inspection")
    assert (report["shape"], report["first_rows"]) == (
        [len(train_rows), 17],
        train_rows[:5],
    )
    empty_stats = records(
        profiling.dataset_inspection(spark, small_dir, split="absent")
    )
    assert [
        (row["row_count"], row["distinct_count"], row["sample_values"])
        for row in empty_stats
    ] == [(0, 0, [])] * 17


def test_high_cardinality_categories_are_recoverable_from_column_metadata(
    spark, tmp_path
):
    add_file(
        tmp_path,
        "visits",
        spark.range(90_000)
        .selectExpr("id", "concat('page ', id % 8000) AS page")
        .toArrow(),
    )
    profiling.auto_schema_discovery(
        spark, str(tmp_path), tmp_path / "out", tables=("visits",)
    )
    metadata = spark.table("visits_discovered").schema["page"].metadata
    rows = (
        spark.read.parquet(metadata["categories_path"])
        .where("column_name = 'page'")
        .collect()
    )
    assert metadata["category_count"] == 8000 and {row.value for row in rows} == {
        f"page {n}" for n in range(8000)
    }
    saved_columns = OutputFolder(spark, tmp_path / "out").read_record("visits_schema")[
        "columns"
    ]
    assert list(saved_columns) == ["id", "page"] and saved_columns["page"] == metadata


def test_invalid_values_are_written_one_per_row(spark, small_dir, tmp_path):
    report = records(
        jobs.quality_report(spark, small_dir, tmp_path, tables=("census_people",))
    )
    expected = {
        ("census_people", row["column_name"], value)
        for row in report
        for value in row["invalid_values"] or ()
    }
    outputs = OutputFolder(spark, tmp_path)
    assert (
        expected
        and set(outputs.read_table("invalid_values").drop("row_count").collect())
        == expected
    )
    assert "invalid_values" not in outputs.read_table("quality_report").columns


def test_infer_schema_handles_edge_case_columns_and_empty_table(spark):
    df = spark.range(1000).selectExpr(
        "id AS `row.no`",
        "if(id > 996, string(id), NULL) AS late",
        "string(NULL) AS blank",
        "current_date() AS paid",
    )
    inferred = infer_schema(df, detect_datetimes=True, whole_words=True)
    columns = {row["column_name"]: row for row in records(inferred.with_lists())}
    assert (
        columns["row.no"]["description"]
        == "Auto-detected numerical column ranging from 0 to 999"
    )
    assert (
        columns["late"]["examples"]
        == columns["late"]["categories"]
        == ["997", "998", "999"]
    )
    assert (columns["blank"]["categories"], columns["blank"]["description"]) == (
        [],
        "Auto-detected categorical column",
    )
    assert (columns["paid"]["semantic_type"], columns["paid"]["purpose"]) == (
        "datetime",
        "feature",
    )
    assert infer_schema(df.limit(0)).with_lists().count() == 4


def test_table_descriptions_group_columns_by_purpose(spark, small_dir, tmp_path):
    blocks = records(
        profiling.annotated_table_description(
            spark, small_dir, tmp_path, tables=("census_people",)
        )
    )
    (text,) = [
        path.read_text()
        for path in tmp_path.glob("descriptions/*/document=census_people/part-*")
    ]
    block_offsets = [
        text.index(row["text_block"])
        for row in sorted(blocks, key=lambda row: row["position"])
    ]
    assert block_offsets == sorted(block_offsets)
    label_offsets = [
        text.index(label)
        for label in ("=== IDENTIFIER", "=== FEATURE", "- c_feature_0:", "=== TARGET")
    ]
    assert label_offsets == sorted(label_offsets)
    assert "1000 rows" in text
