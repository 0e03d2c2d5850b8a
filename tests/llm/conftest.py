import pyarrow as pa
import pytest

from tests.tables import add_file, read_rows

TABLES = ("documents", "benchmark", "labels", "embeddings")


@pytest.fixture(scope="session")
def corpus_dir(small_dir, tmp_path_factory) -> str:
    """Write the small corpus tables, each with a second file of duplicate rows and a null case for every column."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        table = read_rows(small_dir, name)
        key, rows = table.column_names[0], table[:12].to_pylist()
        rows_with_nulls = [
            row | {key: 10_000 + row[key], column: None}
            for row, column in zip(rows[3:], table.column_names)
        ]
        add_file(data_dir, name, table)
        add_file(
            data_dir,
            name,
            pa.Table.from_pylist(rows[:3] + rows_with_nulls, table.schema),
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        add_file(data_dir, name, read_rows(small_dir, name)[:0])
    return str(data_dir)
