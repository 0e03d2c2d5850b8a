"""Tests that streaming jobs match batch results despite restarts, late files, duplicates and replayed batches."""

from datetime import date
from pathlib import Path

import pytest

from tablewright.plans import load_equivalent_sql
from tablewright.plans.streams import jobs
from tablewright.session import create_local_df
from tablewright.sources.outputs import OutputFolder
from tablewright.streaming.prediction_log import PredictionLog
from tablewright.streaming.sinks import UpsertTable
from tests.comparison import assert_same_rows, auc, records, run_sql
from tests.tables import add_file, read_rows


def run_with_crash_recovery(spark, job, source_dir, stream_table, work_dir):
    """Run the job on the later rows, delete its checkpoint commits, then restart with earlier, overlapping rows."""
    data_dir = work_dir / "in"
    output_dir = work_dir / "out"
    rows = read_rows(source_dir, stream_table)
    add_file(data_dir, stream_table, rows[len(rows) // 3 :])
    for path in Path(source_dir).iterdir():
        if path.stem != stream_table:
            (data_dir / path.name).symlink_to(path)
    job(spark, str(data_dir), output_dir)
    for commit in (output_dir / "checkpoint" / "commits").iterdir():
        commit.unlink()
    add_file(data_dir, stream_table, rows[: len(rows) // 2])
    return job(spark, str(data_dir), output_dir, files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (jobs.stream_quality_monitor, "customer_transactions"),
        (jobs.stream_customer_features, "customer_transactions"),
        (jobs.stream_annotation_upsert, "column_annotations"),
    ],
)
def test_restarted_stream_matches_equivalent_sql(
    spark, awkward_dir, tmp_path, job, streamed
):
    result = run_with_crash_recovery(spark, job, awkward_dir, streamed, tmp_path)
    assert_same_rows(result, run_sql(load_equivalent_sql(job.__name__), awkward_dir))


def test_prediction_log_recovers_and_reads_by_date_range(spark, awkward_dir, tmp_path):
    expected = records(
        run_sql(load_equivalent_sql("stream_prediction_log"), awkward_dir)
    )
    result = run_with_crash_recovery(
        spark, jobs.stream_prediction_log, awkward_dir, "question_log", tmp_path
    )
    assert_same_rows(result, expected)
    log = PredictionLog(OutputFolder(spark, tmp_path / "out"))
    start, end = date(2023, 12, 10), date(2024, 2, 20)
    assert_same_rows(
        log.read_days(start, end),
        [row for row in expected if start <= row["log_date"] <= end],
    )
    assert log.read_days(date(1990, 1, 1), date(1990, 1, 1)).count() == 0
    assert len(list(tmp_path.glob("out/staged_questions/batch-*"))) == len(
        log.table.versions()
    )


def test_scoring_reuses_model_after_restart(spark, medium_dir, tmp_path):
    scores = run_with_crash_recovery(
        spark, jobs.stream_census_scoring, medium_dir, "census_lines", tmp_path
    ).toPandas()
    lines = records(run_sql(load_equivalent_sql("census_csv_ingest"), medium_dir))
    assert sorted(scores.line_id) == sorted(
        row["line_id"] for row in lines if row["status"] == "ok"
    )
    assert auc(scores.label, scores.probability) > 0.85
    assert len(list(tmp_path.glob("out/model/*"))) == 1


def test_upsert_keeps_latest_versions_across_snapshots_and_replays(spark, tmp_path):
    ddl = "key string, version int"
    table = UpsertTable(
        OutputFolder(spark, tmp_path),
        "table",
        ddl,
        ["key"],
        ["version"],
        snapshot_every=2,
    )
    assert table.read().count() == 0
    batches = [[("a", 5), ("b", 1)], [("a", 2)], [("b", 3)], [("c", 1)]]
    for batch_id in (0, 1, 2, 2, 3, 3):
        table.upsert(create_local_df(spark, batches[batch_id], ddl), batch_id)
    assert sorted(map(tuple, table.read().collect())) == [("a", 5), ("b", 3), ("c", 1)]
    assert {Path(path).parts[-3][-1] for path in table.read().inputFiles()} == {
        "2",
        "3",
    }
