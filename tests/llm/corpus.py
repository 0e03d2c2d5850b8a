"""Small test corpora. All texts are synthetic, with nonsense words and no real personal data."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewright.llm import load_reference_sql
from tablewright.session import create_local_df
from tests.comparison import run_sql

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "tie",
    "id",
    "fingerprint",
    "_fingerprint",
    "_facts",
    "_class",
    "_clean",
    "_ids",
    "count",
)


def prose(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tu sha vor il"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def create_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(2)


def create_edge_case_df(spark: SparkSession, text: str) -> DataFrame:
    """Create a DataFrame of edge cases that includes all ``CONFLICTING_COLUMNS``.

    ``text`` appears in a duplicated row and with a null ID, followed by null, empty, blank and very long texts.
    """
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "x" * 200_000 + " " + text),
    ]
    df = create_local_df(spark, rows, "doc_id long, text string").coalesce(2)
    return df.selectExpr("*", *[f"'mine' AS {name}" for name in CONFLICTING_COLUMNS])


def collect_edge_case_results(result_df: DataFrame, column: str) -> list:
    """Collect a column in ``create_edge_case_df`` row order, asserting that IDs and conflicting columns are preserved."""
    rows = sorted(result_df.collect(), key=lambda row: row.doc_id or 1.5)
    assert [row.doc_id for row in rows] == [1, 1, None, 2, 3, 4, 5]
    assert (
        all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
        and result_df.columns.count(column) == 1
    )
    return [row[column] for row in rows]


def collect_sorted_by_id(
    result_df: DataFrame, column: str, key: str = "doc_id"
) -> list:
    return [
        value
        for _, value in sorted(
            result_df.select(key, column).collect(), key=lambda row: row[0]
        )
    ]


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named DuckDB reference query packaged with the corpus jobs."""
    return run_sql(load_reference_sql(name), data_dir)
