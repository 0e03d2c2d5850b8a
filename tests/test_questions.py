"""Tests that questions translate to valid Spark SQL and that stored answers match the query results."""

from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, regexp_replace

from tablewright.operators.questions import answers, phrases
from tablewright.operators.questions.matching import CatalogIndex, Wordings
from tablewright.operators.questions.statements import validate_statements
from tablewright.operators.questions.translation import translate
from tablewright.operators.relational import joins
from tablewright.plans import load_equivalent_sql
from tablewright.plans.questions import jobs
from tablewright.session import create_local_df, materialize, session_settings
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import DATASET_PRIMARY_KEYS, read_table
from tests.comparison import assert_same_rows, records, run_sql
from tests.tables import add_file, read_rows

# Columns of a synthetic table: (name, semantic type, description, business meaning, categories).
CATALOG_ENTRIES = [
    ("serial", "categorical", "Receipt", None, None),
    (
        "shop.kind",
        "categorical",
        "Outlet",
        "Demographic reach",
        ["Mall", "Corner shop", "Jo's \\"],
    ),
    ("net`; --", "numerical", "Revenue", "Drives bonus plans", None),
    ("booked", "timestamp", "Instant", None, None),
    ("clerk", "text_tokenized", "Seller", "Earns the bonus", None),
    ("fax", "text_tokenized", "Telefax", None, None),
]
QUESTIONS = [
    "Average revenue by outlet",
    "Which outlet had the highest revenue last year?",
    "Mall versus corner shop on revenue this year",
    "Total revenue last year",
    "Sum for each receipt and outlet this year",
    "Count every receipt",
    "Growth'; DROP TABLE shops",
    "Show the telefax",
    "Total revenue",
    None,
]


@pytest.fixture(scope="module")
def catalog(spark):
    return create_local_df(
        spark,
        [("shops", ordinal, *entry) for ordinal, entry in enumerate(CATALOG_ENTRIES)],
        "dataset_name string, ordinal int, column_name string, stype string, description string, "
        "business_meaning string, categories array<string>",
    )


def create_wordings(spark, texts):
    questions = [(question_id, "shops", text) for question_id, text in enumerate(texts)]
    return Wordings.of(
        create_local_df(
            spark,
            questions,
            "question_id bigint, dataset_name string, question_text string",
        )
    )


@pytest.fixture(scope="module")
def translator(spark, catalog):
    wordings = create_wordings(spark, QUESTIONS)
    index = CatalogIndex(catalog, ["the", "and"])
    return lambda **limits: materialize(translate(wordings, index, **limits))


@pytest.fixture(scope="module")
def translations(translator):
    return translator()


def test_sql_clauses_match_question_intent(translations):
    rows = translations.sort("question_id").collect()
    assert rows[0].sql_text == (
        "SELECT `shop.kind`, AVG(`net``; --`) AS `avg_net``; --`, SUM(`net``; --`) AS `total_net``; --`\n"
        "FROM `shops`\nGROUP BY `shop.kind`"
    )
    assert rows[1].sql_text == (
        "SELECT `shop.kind`, `net``; --`, `clerk`\nFROM `shops`\n"
        "WHERE YEAR(`booked`) = YEAR(CURRENT_DATE) - 1\nORDER BY `net``; --` DESC"
    )
    assert rows[1].confidence == pytest.approx((0.8 + 0.8 + 0.2 * 0.5) / 1.8)
    assert (rows[6].intent, rows[6].sql_text) == (
        "trend",
        "SELECT `booked`\nFROM `shops`",
    )
    assert (rows[9].confidence, rows[9].sql_text) == (0, "SELECT *\nFROM `shops`")
    assert all(
        len(row.explanations) == len(row.explicit_columns + row.predicted_columns)
        for row in rows
    )


@pytest.mark.parametrize(
    ("limits", "kept"),
    [({"max_predicted": 0}, set()), ({"min_score": 0.85}, {"booked"})],
)
def test_predicted_columns_respect_limits(translator, limits, kept):
    assert {
        name for row in translator(**limits).collect() for name in row.predicted_columns
    } == kept


def test_refined_sql_adds_category_filters_and_ordering(spark, catalog):
    texts = [
        "Lowest takings of a small seller by shop kind",
        "Revenues trend",
        "Seller in mall or jo's",
        "Top net",
    ]
    index = CatalogIndex(catalog, ["of", "a"], whole_words=True)
    refined_df = materialize(
        translate(create_wordings(spark, texts), index, refine=True)
    )
    ranking, trend, filtered, numeric_ranking = refined_df.sort("question_id").collect()
    assert validate_statements(refined_df)
    assert (
        ranking.explicit_columns == ["shop.kind", "clerk"]
        and "WHERE" not in ranking.sql_text
    )
    assert (trend.explicit_columns, trend.sql_text) == (
        [],
        "SELECT `booked`\nFROM `shops`\nORDER BY `booked` ASC",
    )
    assert numeric_ranking.sql_text.endswith("ORDER BY `net``; --` DESC")
    rows = [(kind, 1, "x") for kind in CATALOG_ENTRIES[1][-1]]
    create_local_df(
        spark, rows, "`shop.kind` string, `net``; --` int, clerk string"
    ).createOrReplaceTempView("shops")
    assert {row["shop.kind"] for row in spark.sql(filtered.sql_text).collect()} == {
        "Mall",
        "Jo's \\",
    }


def test_refined_sql_answers_common_questions(spark, small_dir, tmp_path):
    expected_suffixes = {
        "Show me the average income by customer segment": "GROUP BY `customer_segment`",
        "Revenue analysis by product category": "GROUP BY `product_category`",
        "mean age": "COUNT(*) AS `row_count`\nFROM `customer_transactions`",
        "Top 10 customers by income": "ORDER BY `income_annual_usd` DESC\nLIMIT 10",
        "Order By Income_Annual_Usd In March": "ORDER BY `income_annual_usd` DESC",
        "The 3 worst by revenue, for each channel": "ORDER BY SUM(`transaction_amount_usd`) ASC\nLIMIT 3",
        "rank by memo": "ORDER BY `memo` DESC",
    }
    questions = [
        {"question_id": -i, "question_text": text}
        for i, text in enumerate(expected_suffixes, 1)
    ]
    log = read_rows(small_dir, "question_log")
    questions = pa.Table.from_pylist(
        [row | {"dataset_name": "customer_transactions"} for row in questions],
        log.schema,
    )
    add_file(tmp_path, "question_log", pa.concat_tables([log, questions]))
    for name in ("column_catalog", "stop_words"):
        add_file(tmp_path, name, read_rows(small_dir, name))
    result = (
        jobs.question_to_refined_sql(spark, str(tmp_path))
        .toPandas()
        .set_index("question_id")
    )
    for i, suffix in enumerate(expected_suffixes.values(), 1):
        assert result.sql_text[-i].endswith(suffix)
    has_column = (
        result.explicit_columns.map(len) + result.predicted_columns.map(len) > 0
    )
    assert (
        result.sql_text[has_column & (result.intent == "ranking")]
        .str.contains("ORDER BY")
        .all()
    )
    transactions = read_table(spark, small_dir, "customer_transactions")
    transactions.createOrReplaceTempView("customer_transactions")
    assert (
        spark.sql(result.sql_text[-1]).count()
        == transactions.select("customer_segment").distinct().count()
    )
    assert spark.sql(result.sql_text[-6]).count() == 3


def test_validation_rejects_malformed_sql(translations):
    assert validate_statements(translations) > 5
    with pytest.raises(ValueError, match="Malformed"):
        validate_statements(
            translations.withColumn("sql_text", regexp_replace("sql_text", "``", "`"))
        )


def test_classifies_intent_of_common_questions(spark):
    expected = {
        "Show me the average income by customer segment": "aggregation",
        "Which customers had the highest income last year?": "ranking",
        "Compare Q1 vs Q2 performance metrics": "comparison",
        "What's the trend in income over time?": "trend",
        "Revenue analysis by product category": "segmentation",
        "Customer analysis by region": "filtering",
    }
    actual = {
        row.text: row.intent
        for row in create_wordings(spark, expected).distinct.collect()
    }
    assert actual == {text.lower(): intent for text, intent in expected.items()}


def test_extended_keywords_distinguish_anomaly_from_trend(spark):
    text = lit("find customers with unusual income patterns")
    keyword_sets = phrases.INTENT_KEYWORDS, phrases.EXTENDED_INTENT_KEYWORDS
    intents = [
        phrases.classify_intent(text, keywords)["intent"] for keywords in keyword_sets
    ]
    assert tuple(spark.range(1).select(*intents).first()) == ("trend", "anomaly")


def test_shared_answer_sets_match_individual_query_results(spark, translations):
    this_year, past_year = [
        datetime(datetime.now(UTC).year - years_ago, 6, 1, tzinfo=UTC)
        for years_ago in (0, 5)
    ]
    rows = [(1, "Mall", 5, this_year, "a")] * 2 + [
        (2, None, None, this_year, "b"),
        (3, "Mall", 2, past_year, None),
    ]
    df = create_local_df(
        spark,
        rows,
        "serial int, `shop.kind` string, `net``; --` int, booked timestamp, clerk string",
    )
    df.distinct().createOrReplaceTempView("shops")
    answer_plan = answers.plan_answers(translations, df, "serial")
    answer_sets = materialize(answers.build_answer_sets(answer_plan, df, "serial"))
    for question in answers.with_answer_row_counts(answer_plan, answer_sets).collect():
        if "fax" in question.select_columns:
            assert (question.status, question.answer_rows) == (
                "column_not_stored",
                None,
            )
            continue
        expected = records(spark.sql(question.sql_text))
        assert question.answer_rows == len(expected)
        assert_same_rows(answers.select_answer(question, answer_sets), expected)


def test_stores_complete_answers_for_logged_questions(spark, small_dir, tmp_path):
    log = jobs.answer_logged_questions(spark, small_dir, tmp_path).toPandas()
    questions = read_table(spark, small_dir, "question_log").where(
        col("dataset_name").isin(*DATASET_PRIMARY_KEYS)
    )
    assert sorted(log.question_id) == sorted(
        {row.question_id for row in questions.collect()}
    )
    for name in DATASET_PRIMARY_KEYS:
        read_table(spark, small_dir, name).distinct().createOrReplaceTempView(name)
    first_per_answer_set = log[log.status == "answered"].drop_duplicates(
        ["dataset_name", "answer_set"]
    )
    for question in first_per_answer_set.itertuples():
        query_df = spark.sql(question.sql_text)
        avg_casts = {
            name: col(name).cast("double")
            for name in query_df.columns
            if name.startswith("avg_")
        }
        expected = records(query_df.withColumns(avg_casts))
        assert question.answer_rows == len(expected)
        assert_same_rows(
            answers.read_answer(OutputFolder(spark, tmp_path), question.question_id),
            expected,
            1e-6,
        )


def test_matching_works_with_broadcast_disabled(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = records(jobs.question_sql_clauses(spark, awkward_dir))
    assert_same_rows(
        actual, run_sql(load_equivalent_sql("question_sql_clauses"), awkward_dir)
    )


def test_saved_indexes_are_reused_until_catalog_changes(spark, small_dir, tmp_path):
    for name in ("column_catalog", "stop_words", "question_log"):
        add_file(tmp_path, name, read_rows(small_dir, name)[:60])

    def run_job():
        return records(jobs.question_to_sql(spark, str(tmp_path), tmp_path / "out"))

    assert_same_rows(run_job(), run_job())
    assert len(list(tmp_path.glob("out/*_index/*/mentions/*"))) == 1
    add_file(tmp_path, "column_catalog", read_rows(small_dir, "column_catalog")[60:])
    run_job()
    assert len(list(tmp_path.glob("out/*_index/*/mentions/*"))) == 2
