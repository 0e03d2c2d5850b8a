"""Tests for versioned outputs, session helpers and the CLI."""

from pathlib import Path

import pytest

from tablewright import cli
from tablewright.plans import get_all_jobs
from tablewright.session import (
    collect_at_most,
    create_local_df,
    materialize,
    get_checkpoint_dir,
)
from tablewright.sources.outputs import OutputFolder


def test_read_table_returns_latest_committed_version(spark, tmp_path):
    outputs = OutputFolder(spark, tmp_path / "odd [name]")
    with pytest.raises(FileNotFoundError):
        outputs.read_table("numbers")
    first_version_df = outputs.write_table("numbers", spark.range(3))
    outputs.write_table("numbers", spark.range(5))
    Path(outputs.new_version("numbers")).mkdir()
    assert (first_version_df.count(), outputs.read_table("numbers").count()) == (3, 5)
    outputs.write_table("numbers", spark.range(7))
    assert outputs.read_table("numbers").count() == 7


def test_writes_empty_partitioned_table(spark, tmp_path):
    df = OutputFolder(spark, tmp_path).write_table(
        "none", create_local_df(spark, [], "part string, n int"), ["part"]
    )
    assert (df.columns, df.count()) == (["part", "n"], 0)


def test_records_round_trip(spark, tmp_path):
    outputs = OutputFolder(spark, tmp_path)
    record = {"name": "Île \U0001f600", "values": [0.1, None]}
    outputs.write_record("facts", record)
    assert outputs.read_record("facts") == record


def test_write_documents_creates_one_file_per_title(spark, tmp_path):
    titles = ["plain", "Plain", "../up", "", "x" * 300]
    sections = [
        (title, position, f"{title}:{position}")
        for position in (2, 10, 1)
        for title in titles
    ]
    df = create_local_df(spark, sections, "title string, position int, text string")
    OutputFolder(spark, tmp_path).write_documents("docs", df, "title")
    contents = {path.read_text() for path in tmp_path.glob("docs/*/document=*/part-*")}
    assert contents == {f"{title}:1\n{title}:2\n{title}:10\n" for title in titles}


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_path = (
        materialized_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    assert get_checkpoint_dir(spark).removeprefix("file:") in checkpoint_path


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_at_most(spark.range(3), 2, "rows")


def test_cli_passes_options_and_writes_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = [
        "--data-dir",
        small_dir,
        "--output-dir",
        str(tmp_path),
        "--count",
        "2",
        "--as-of",
        "2024-03-01",
    ]
    cli.main(["top_customers_last_year", *options])
    assert OutputFolder(spark, tmp_path).read_table("result").count() == 8


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_all_jobs())


def test_writes_one_plain_file_per_document_on_local_filesystem(spark, tmp_path):
    sections = [
        ("a", 2, None),
        ("a", 1, "Île\r\n\U0001f600"),
        ("b", 1, "b"),
        (None, 1, "untitled"),
    ]
    df = create_local_df(spark, sections, "title string, position int, text string")
    outputs = OutputFolder(spark, tmp_path / "odd [name] 100%")
    outputs.write_documents("docs", df, "title")
    outputs.write_documents("none", df.limit(0), "title")
    files = sorted(Path(outputs.root).glob("docs/*/document=*/*"))
    assert [path.read_bytes().decode() for path in files] == [
        "untitled\n",
        "Île\r\n\U0001f600\n\n",
        "b\n",
    ]
    assert list(outputs.finished("*")) == ["docs", "none"]
