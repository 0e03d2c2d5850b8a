"""Tests for tiled question-to-catalog joins: results are independent of tile size and candidates are not shuffled."""

import re
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.operators.questions import matching
from tablewright.operators.questions.terms import compute_tfidf
from tablewright.operators.questions.translation import translate
from tablewright.operators.relational import tiles
from tablewright.plans import get_all_jobs, load_equivalent_sql
from tablewright.session import session_settings
from tablewright.sources.tables import SCHEMAS, read_table
from tests.comparison import assert_same_rows, records, run_sql
from tests.tables import add_file

# The datasets, columns and questions are synthetic test data.
COLUMNS = {
    "shop_id": ("categorical", "Outlet number", "Links outlets"),
    "revenue": ("numerical", "Gross takings", "Drives bonus plans"),
    "bonus_amount": ("numerical", "Yearly premium", "Follows bonus plans"),
    "region": ("categorical", "Territory", "Demographic reach of outlets"),
    "booked_date": ("timestamp", "Instant", None),
}
DATASETS = {
    "sales": list(COLUMNS),
    "shops": ["shop_id", "region"],
    "wages": ["shop_id", "bonus_amount", "region"],
}
TEXTS = [
    "total revenue by region",
    "compare north vs south",
    "bonus plans over time",
    "top 3 takings last year",
    None,
]
JOBS = [
    "question_log_summary",
    "question_sql_clauses",
    "question_to_sql",
    "stream_prediction_log",
    "question_column_relevance",
    "question_to_refined_sql",
    "question_join_tables",
]
EXPLODED_SHUFFLE_PATTERN = re.compile(
    r"Exchange hashpartitioning\((?:_anchor|word|wording_id)#\d+L?, \D"
)
EXCHANGE_INPUT_PATTERN = re.compile(r"\) Exchange\nInput \[\d+\]: (.*)")


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("log")
    asked_at = datetime(2024, 5, 1, tzinfo=UTC)
    questions = [
        (dataset, text) for dataset in (*DATASETS, "unlisted") for text in TEXTS * 2
    ]
    tables = {
        "column_catalog": [
            dict(
                zip(
                    ("stype", "description", "business_meaning"),
                    COLUMNS[name],
                    strict=True,
                )
            )
            | {"dataset_name": dataset, "column_name": name, "ordinal": ordinal}
            | {"purpose": "identifier" if name == "shop_id" else "feature"}
            | {"categories": ["North", "South"] if name == "region" else None}
            for dataset, column_names in DATASETS.items()
            for ordinal, name in enumerate(column_names)
        ],
        "question_log": [
            {
                "question_id": question_id,
                "asked_at": asked_at,
                "dataset_name": dataset,
                "question_text": text,
            }
            for question_id, (dataset, text) in enumerate(questions)
        ],
        "stop_words": [{"word": "by"}, {"word": "of"}],
    }
    for name, rows in tables.items():
        add_file(
            data_dir,
            name,
            pa.Table.from_pylist(
                rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            ),
        )
    return str(data_dir)


def test_tiled_join_spreads_skewed_group_across_partitions_without_losing_rows(spark):
    df = spark.range(2000).selectExpr(
        "if(id < 1900, 0, id) AS shelf", "id", "id % 7 AS key"
    )
    index_df = df.select("shelf", "key").distinct()
    tiling = tiles.Tiling.of(df, "shelf", "id", tile_rows=4)
    joined = (
        tiling.join(tiling.place(df), index_df, ["key"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (
        sorted(joined.id) == list(range(2000))
        and joined.task.value_counts().max() < 200
    )


def test_tfidf_does_not_shuffle_terms_for_small_datasets(spark, log_dir, monkeypatch):
    catalog_df = read_table(spark, log_dir, "column_catalog")
    baseline_df = compute_tfidf(catalog_df, ["of"])
    post_explode_plan, _ = (
        baseline_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Generate inline")
    )
    assert "Exchange" not in post_explode_plan
    monkeypatch.setattr(tiles, "TILE_ROWS", 2)
    assert_same_rows(compute_tfidf(catalog_df, ["of"]), records(baseline_df))


@pytest.mark.parametrize("name", JOBS)
def test_small_tiles_preserve_results_without_shuffling_candidates(
    spark, log_dir, monkeypatch, name
):
    job = get_all_jobs()[name]
    df_class = type(spark.range(0))
    plans = []
    reference_sql = load_equivalent_sql(name)
    expected = (
        run_sql(reference_sql, log_dir)
        if reference_sql
        else records(job(spark, log_dir))
    )

    def capture_plan(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    monkeypatch.setattr(df_class, "toArrow", capture_plan(df_class.toArrow))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(tiles, "TILE_ROWS", 2)
    monkeypatch.setattr(tiles, "_JOIN_TILE_ROWS", 8)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(job(spark, log_dir).toArrow(), expected)
    assert len(expected) and not EXPLODED_SHUFFLE_PATTERN.findall("\n".join(plans))


@pytest.fixture
def moved_columns(spark, log_dir, monkeypatch):
    """Return a function that runs a job and returns the column names in each of its shuffles and checkpoints."""
    df_class, column_sets = type(spark.range(0)), []

    def capture_columns(action, is_checkpoint=False):
        def wrapper(df):
            plan = spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
            column_sets.extend(
                set(re.findall(r"(\w+)#", cols))
                for cols in EXCHANGE_INPUT_PATTERN.findall(plan)
            )
            if is_checkpoint:
                column_sets.append(set(df.columns))
            return action(df)

        return wrapper

    def run_job(name: str) -> list[set[str]]:
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            assert len(get_all_jobs()[name](spark, log_dir).toArrow())
        assert any("question_id" in cols for cols in column_sets)
        return column_sets

    monkeypatch.setattr(
        df_class, "checkpoint", capture_columns(df_class.checkpoint, is_checkpoint=True)
    )
    monkeypatch.setattr(df_class, "toArrow", capture_columns(df_class.toArrow))
    monkeypatch.setattr(
        df_class, "write", property(capture_columns(df_class.write.fget))
    )
    return run_job


def test_clause_selection_does_not_shuffle_terms_or_candidates(moved_columns):
    column_sets = moved_columns("question_sql_clauses")
    assert not [
        cols
        for cols in column_sets
        if "term" in cols or {"wording_id", "column_name"} <= cols
    ]


def test_generated_sql_is_not_shuffled(moved_columns):
    assert not [
        cols
        for cols in moved_columns("question_to_sql")
        if cols & {"term", "explanations", "sql_text"}
    ]


def test_generated_sql_is_shuffled_for_high_frequency_questions(
    spark, log_dir, monkeypatch, moved_columns
):
    job = get_all_jobs()["question_to_sql"]
    expected = records(job(spark, log_dir))
    monkeypatch.setattr(matching, "MAX_ASKERS_IN_TILE", 1)
    assert any("sql_text" in cols for cols in moved_columns("question_to_sql"))
    assert_same_rows(job(spark, log_dir), expected)


def test_micro_batch_shuffles_no_terms_and_repartitions_predictions_only_by_month(
    moved_columns,
):
    column_sets = moved_columns("stream_prediction_log")
    prediction_cols = [cols for cols in column_sets if "predicted_columns" in cols]
    assert prediction_cols and all("log_month" in cols for cols in prediction_cols)
    assert not [cols for cols in column_sets if "term" in cols]


def test_micro_batch_shuffles_questions_once_by_tile_without_shuffling_index(
    moved_columns,
):
    column_sets = moved_columns("stream_prediction_log")
    assert not [
        cols
        for cols in column_sets
        if "column_name" in cols and cols & {"needle", "word", "rule_score"}
    ]
    question_cols = [
        cols
        for cols in column_sets
        if "question_id" in cols and "log_month" not in cols
    ]
    assert (
        len(question_cols) == 1
        and tiles.TILE_COL in question_cols[0]
        and "received_at" not in question_cols[0]
    )


def test_all_searches_reuse_wording_and_catalog_entry_shuffles(spark, log_dir):
    wordings = matching.Wordings.of(read_table(spark, log_dir, "question_log"))
    translations_df = translate(
        wordings, matching.CatalogIndex(read_table(spark, log_dir, "column_catalog"))
    )
    assert len(translations_df.collect()) == wordings.questions.count()
    plan = (
        translations_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    expected_shuffles = [
        "questions",
        "wordings",
        "entries",
        "time columns",
        "similar entries",
        "linked entries",
    ]
    assert plan.count("- Exchange shufflepartitionidpassthrough") == len(
        expected_shuffles
    )


def test_ranked_columns_are_joined_to_questions_without_shuffle(moved_columns):
    assert not [
        cols
        for cols in moved_columns("question_column_relevance")
        if cols & {"term", "relevance_rank"}
    ]


def test_sql_refinement_does_not_shuffle_conditions_or_statements(moved_columns):
    column_sets = moved_columns("question_to_refined_sql")
    assert not [
        cols for cols in column_sets if cols & {"term", "conditions", "sql_text"}
    ]
    assert not [cols for cols in column_sets if {"wording_id", "column_name"} <= cols]


def test_sql_refinement_avoids_category_shuffles_and_extra_word_lookups(moved_columns):
    column_sets = moved_columns("question_to_refined_sql")
    assert not [cols for cols in column_sets if cols & {"category", "categories"}]
    # The only word lookup is for business meanings, which also use substring matching.
    assert column_sets.count({"_word", "_pieces"}) == 1
