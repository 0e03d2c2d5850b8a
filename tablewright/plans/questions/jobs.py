"""Jobs that process the natural-language question log. Duplicate question records are counted once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from tablewright.functions.core import string_array_literal
from tablewright.functions.text import lower_or_empty
from tablewright.operators.catalog.entries import ENTRY_KEY
from tablewright.operators.questions import (
    answers,
    matching,
    partners,
    phrases,
    terms,
    translation,
)
from tablewright.operators.questions.matching import CatalogIndex, Wordings
from tablewright.operators.questions.statements import validate_statements
from tablewright.session import run_concurrently, materialize, union_all
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import (
    DATASET_PRIMARY_KEYS,
    fingerprint,
    read_with_inferred_schema,
    read_table,
)


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "question_log").select(
        "question_id", "dataset_name", "question_text"
    )


def _read_question_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_questions(spark, data_dir)
        .select("question_id", lower_or_empty("question_text").alias("text"))
        .distinct()
    )


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "column_catalog")


def _read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return terms.load_stop_words(read_table(spark, data_dir, "stop_words"))


def _load_wordings(spark: SparkSession, data_dir: str) -> Wordings:
    return Wordings.of(_read_questions(spark, data_dir))


def _load_catalog_index(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    whole_words: bool = False,
) -> CatalogIndex:
    """Load the catalog index, reusing indexes cached in ``index_dir`` until the catalog or stop word files change."""
    cache_folder = None
    if index_dir:
        version = fingerprint(spark, data_dir, "column_catalog", "stop_words").replace(
            ":", "_"
        )
        cache_folder = OutputFolder(
            spark,
            f"{index_dir}/{'word' if whole_words else 'substring'}_index/{version}",
        )
    return CatalogIndex(
        _read_catalog(spark, data_dir),
        _read_stop_words(spark, data_dir),
        whole_words=whole_words,
        folder=cache_folder,
    )


def _translate_questions(
    spark: SparkSession, data_dir: str, index_dir: str | None = None, **limits
) -> DataFrame:
    return translation.translate(
        _load_wordings(spark, data_dir),
        _load_catalog_index(spark, data_dir, index_dir),
        **limits,
    )


def _validate_and_store(translations: DataFrame, outputs: OutputFolder) -> DataFrame:
    stored_df = outputs.write_table(
        "translations", translations.drop("question_text", *translation.CLAUSE_COLS)
    )
    validate_statements(stored_df)
    return stored_df


def question_intent(
    spark: SparkSession, data_dir: str, extended: bool = False
) -> DataFrame:
    """Classify each question's intent by keyword count. ``extended`` adds the anomaly and correlation intents."""
    keywords = phrases.EXTENDED_INTENT_KEYWORDS if extended else phrases.INTENT_KEYWORDS
    classified_df = _read_question_texts(spark, data_dir).withColumn(
        "best", phrases.classify_intent(col("text"), keywords)
    )
    return classified_df.select("question_id", "best.intent", "best.hits")


def question_time_and_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the time phrases and comparison groups from each question."""
    return _read_question_texts(spark, data_dir).select(
        "question_id",
        phrases.find_phrases(col("text"), phrases.TIME_PHRASES).alias("time_phrases"),
        phrases.compared_groups(col("text")).alias("compared_groups"),
    )


def question_explicit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns mentioned in each question, flagged as entities, metrics or dimensions."""
    wordings = _load_wordings(spark, data_dir)
    index = CatalogIndex(_read_catalog(spark, data_dir))
    mentions = wordings.for_each_question(matching.explicit_columns(wordings, index))
    return mentions.select(
        "question_id", "column_name", "is_entity", "is_metric", "is_dimension"
    )


def question_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per question with its intent, entities, metrics, dimensions, time phrases and groups."""
    wordings = _load_wordings(spark, data_dir)
    index = CatalogIndex(_read_catalog(spark, data_dir))
    return wordings.for_each_question(
        matching.extract_question_contexts(wordings, index)
    ).drop("question_text")


def question_category_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the category values mentioned in each question, such as two segments being compared."""
    wordings = _load_wordings(spark, data_dir)
    mentions = wordings.for_each_question(
        matching.find_mentioned_categories(wordings, _read_catalog(spark, data_dir))
    )
    return mentions.select("question_id", "column_name", "category")


def column_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the TF-IDF index of each dataset's column metadata, used for semantic matching."""
    weights = terms.compute_tfidf(
        _read_catalog(spark, data_dir), _read_stop_words(spark, data_dir)
    )
    return weights.select(*ENTRY_KEY, "term", "term_count", "idf", "weight")


def question_semantic_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns whose metadata matches each question by TF-IDF cosine similarity."""
    wordings = _load_wordings(spark, data_dir)
    matches = matching.find_similar_columns(
        wordings, _load_catalog_index(spark, data_dir)
    )
    return wordings.for_each_question(matches).select(
        "question_id", "column_name", "similarity"
    )


def question_column_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank columns by relevance to each question, using mentions, similarity, rules and relationships."""
    wordings = _load_wordings(spark, data_dir)
    index = _load_catalog_index(spark, data_dir)
    ranked_df = wordings.for_each_question(
        matching.rank_relevant_columns(wordings, index), placed=True
    )
    return ranked_df.select(
        "question_id", "column_name", "source", "score", "relevance_rank"
    )


def question_join_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a matching dataset and join key for each question word missing from its own dataset's column names."""
    wordings = _load_wordings(spark, data_dir)
    suggestions = partners.suggest_joins(
        wordings, _read_catalog(spark, data_dir), _read_stop_words(spark, data_dir)
    )
    return wordings.for_each_question(suggestions).select(
        "question_id", "word", "other_dataset", "column_name", "join_key"
    )


def question_join_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate datasets to join for each question, with their join keys and the columns they would add."""
    wordings = _load_wordings(spark, data_dir)
    ranked_df = wordings.for_each_question(
        partners.rank_join_tables(wordings, _load_catalog_index(spark, data_dir))
    )
    candidate_cols = [
        "other_dataset",
        "shared_keys",
        "matched_columns",
        "score",
        "fills_need",
        "join_rank",
    ]
    return ranked_df.select("question_id", "dataset_name", *candidate_cols)


def question_to_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_predicted: int = 5,
    min_score: float | None = None,
) -> DataFrame:
    """Translate each question into SQL with explanations and a confidence score, then write and validate the results.

    Later runs with the same ``output_dir`` reuse the catalog indexes unless the catalog has changed.
    """
    translations = _translate_questions(
        spark, data_dir, output_dir, max_predicted=max_predicted, min_score=min_score
    )
    return _validate_and_store(
        translations, OutputFolder.for_job(spark, "question_to_sql", output_dir)
    )


def question_to_refined_sql(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Translate each question into SQL using stricter rules, then write and validate the results.

    Columns are matched on whole words only, and mentioned categories become ``IN`` filters. Totals, comparisons,
    breakdowns and rankings are grouped only by the columns they mention. Trends are ordered by time and rankings
    by their measure, falling back to the most relevant column. A phrase such as "top 10" adds a ``LIMIT``.
    """
    index = _load_catalog_index(spark, data_dir, output_dir, whole_words=True)
    translations = translation.translate(
        _load_wordings(spark, data_dir), index, refine=True
    )
    return _validate_and_store(
        translations, OutputFolder.for_job(spark, "question_to_refined_sql", output_dir)
    )


def question_sql_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the select list, grouping, year filter and ordering of each question's generated SQL."""
    is_select_empty = size("select_columns") + size("measure_columns") == 0
    clauses = _translate_questions(spark, data_dir).select(
        "question_id", *translation.CLAUSE_COLS
    )
    select_list = when(is_select_empty, string_array_literal(["*"])).otherwise(
        col("select_columns")
    )
    return clauses.withColumn("select_columns", select_list)


def question_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each dataset's intent distribution, with mean confidence and the most frequently predicted columns."""
    required_cols = [
        "dataset_name",
        "intent",
        "explicit_columns",
        "predicted_columns",
        "confidence",
    ]
    return translation.summarize_log(
        materialize(_translate_questions(spark, data_dir).select(*required_cols))
    )


def answer_logged_questions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write the full result set for every question about a stored table.

    Returns each question's SQL statement, whether the table could answer it, and the result's row count.
    Use ``answers.read_answer`` to read the result rows. Duplicate source rows are counted once.
    """
    is_stored_dataset = col("dataset_name").isin(*DATASET_PRIMARY_KEYS)
    index = CatalogIndex(
        _read_catalog(spark, data_dir).filter(is_stored_dataset),
        _read_stop_words(spark, data_dir),
    )
    translations = materialize(
        translation.translate(
            Wordings.of(_read_questions(spark, data_dir).filter(is_stored_dataset)),
            index,
        )
    )
    outputs = OutputFolder.for_job(spark, "answer_logged_questions", output_dir)

    def answer_dataset_questions(name: str, primary_key: str) -> DataFrame:
        df = read_with_inferred_schema(spark, data_dir, name)
        answer_plans = answers.plan_answers(
            translations.filter(col("dataset_name") == name), df, primary_key
        )
        answer_sets = answers.write_answer_sets(
            outputs, name, answers.build_answer_sets(answer_plans, df, primary_key)
        )
        return answers.with_answer_row_counts(answer_plans, answer_sets)

    answered_df = union_all(
        run_concurrently(
            spark,
            *[
                partial(answer_dataset_questions, *dataset)
                for dataset in DATASET_PRIMARY_KEYS.items()
            ],
        )
    )
    stored_df = outputs.write_table(answers.QUESTIONS_TABLE, answered_df)
    return stored_df.select(
        "question_id", "dataset_name", "sql_text", "status", "answer_set", "answer_rows"
    )
