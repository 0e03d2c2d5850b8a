"""Translate each question's relevant columns into SQL clauses, a SQL statement and a confidence score."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    format_string,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tablewright.functions.core import string_array_literal
from tablewright.functions.text import non_null_elements
from tablewright.operators.catalog.entries import CATALOG_ORDER, collect_ordered
from tablewright.operators.questions import phrases
from tablewright.operators.questions.matching import (
    WORDING_KEY,
    CatalogIndex,
    Wordings,
    find_mentioned_categories,
    rank_relevant_columns,
)
from tablewright.operators.questions.statements import build_in_predicate, statement
from tablewright.operators.relational.ordering import get_top_n_per_group

EXPLICIT_WEIGHT = 0.8
PREDICTED_WEIGHT = 0.2

CLAUSE_COLS = [
    "select_columns",
    "measure_columns",
    "group_by",
    "year_column",
    "year_offset",
    "order_column",
    "order_direction",
]


def _is_explicit(entry: Column) -> Column:
    return entry["source"] == "explicit"


def _names(predicate: Callable[[Column], Column]) -> Column:
    """Return the names of the question's chosen columns that satisfy ``predicate``."""
    return F.filter("chosen", predicate)["column_name"]


def _build_explanation(entry: Column) -> Column:
    source = entry["source"]
    return (
        when(source == "explicit", "The question mentions it")
        .when(
            source == "semantic_similarity",
            format_string("Its metadata is similar (%.3f)", entry["score"]),
        )
        .when(
            source == "business_rules",
            concat(lit("Usually needed for "), "intent", lit(" questions")),
        )
        .otherwise("Its business meaning is close to that of a mentioned column")
    )


def _with_clauses(df: DataFrame) -> DataFrame:
    intent, text = col("intent"), col("text")
    group_by = (
        when(
            intent == "aggregation",
            _names(lambda entry: entry["stype"] == "categorical"),
        )
        .when(intent == "comparison", _names(lambda entry: entry["is_dimension"]))
        .otherwise(string_array_literal())
    )
    first_metric = when(
        intent == "ranking", get(_names(lambda entry: entry["is_metric"]), 0)
    )
    is_aggregate = (intent == "aggregation") | (size("group_by") > 0)
    offset = phrases.year_offset(text)
    direction = phrases.order_direction(text)
    with_group_by = df.withColumns(
        {
            "group_by": group_by,
            "order_column": when(direction.isNotNull(), first_metric),
        }
    )
    return with_group_by.withColumns(
        {
            "select_columns": when(is_aggregate, col("group_by")).otherwise(
                col("chosen.column_name")
            ),
            "measure_columns": _names(
                lambda entry: is_aggregate & (entry["stype"] == "numerical")
            ),
            "year_column": when(offset.isNotNull(), col("time_column")),
            "year_offset": when(col("time_column").isNotNull(), offset),
            "order_direction": when(col("order_column").isNotNull(), direction),
        }
    )


def _with_refined_clauses(plans: DataFrame) -> DataFrame:
    """Group only by mentioned categorical columns, prefer mentioned measures, and sort trends and rankings."""
    intent, text = col("intent"), col("text")
    is_ranking = intent == "ranking"
    is_trend = intent == "trend"

    def get_explicit(stype: str) -> Column:
        return _names(lambda entry: _is_explicit(entry) & (entry["stype"] == stype))

    measures = coalesce(
        non_null_elements(get_explicit("numerical")),
        _names(lambda entry: entry["stype"] == "numerical"),
    )
    needs_grouping = intent.isin(
        "aggregation", "comparison", "segmentation"
    ) | is_ranking & (size(measures) > 0)
    with_group_by = plans.withColumn(
        "group_by",
        when(needs_grouping, get_explicit("categorical")).otherwise(
            string_array_literal()
        ),
    )
    is_aggregate = (intent == "aggregation") | (size("group_by") > 0)
    ranking_column = get(concat(measures, col("chosen.column_name")), 0)
    order_column = when(is_trend, col("time_column")).when(is_ranking, ranking_column)
    direction = when(is_trend, "ASC").otherwise(phrases.detect_sort_direction(text))
    return with_group_by.withColumns(
        {
            "select_columns": when(is_aggregate, col("group_by")).otherwise(
                col("chosen.column_name")
            ),
            "measure_columns": when(is_aggregate, measures).otherwise(
                string_array_literal()
            ),
            "counts_rows": is_aggregate,
            "order_column": order_column,
            "order_direction": when(order_column.isNotNull(), direction),
            "row_limit": when(is_ranking, phrases.row_limit(text)),
        }
    )


def _build_category_filters(wordings: Wordings, catalog: DataFrame) -> DataFrame:
    """Build each wording's ``conditions``: IN predicates on the category values it mentions.

    A value listed by several columns is assigned to the first one in catalog order.
    """
    mentions = get_top_n_per_group(
        find_mentioned_categories(wordings, catalog),
        [*WORDING_KEY, "category"],
        CATALOG_ORDER,
        1,
    )
    return (
        mentions.groupBy(*WORDING_KEY, *CATALOG_ORDER)
        .agg(
            build_in_predicate(
                "column_name", sort_array(collect_list("category"))
            ).alias("condition")
        )
        .groupBy(*WORDING_KEY)
        .agg(collect_ordered("condition").alias("conditions"))
    )


def _get_timestamp_columns(catalog: DataFrame) -> DataFrame:
    """Return each dataset's first timestamp column, which is used for year filters."""
    first_column = F.min(struct("ordinal", "column_name"))["column_name"]
    return (
        catalog.filter(col("stype") == "timestamp")
        .groupBy("dataset_name")
        .agg(first_column.alias("time_column"))
    )


def _choose_columns(
    wordings: Wordings, index: CatalogIndex, max_predicted: int, min_score: float
) -> DataFrame:
    entry = struct(
        "relevance_rank",
        "column_name",
        "stype",
        "source",
        "score",
        "is_metric",
        "is_dimension",
    )
    is_explicit = col("source") == "explicit"
    score = col("score")
    is_chosen = is_explicit | (
        (col("predicted_rank") <= max_predicted) & (score >= min_score)
    )
    weight = when(is_explicit, EXPLICIT_WEIGHT).otherwise(PREDICTED_WEIGHT)
    chosen_columns = (
        rank_relevant_columns(wordings, index)
        .groupBy(*WORDING_KEY)
        .agg(
            sort_array(collect_list(when(is_chosen, entry))).alias("chosen"),
            (F.sum(weight * score) / F.sum(weight)).alias("confidence"),
        )
    )
    return (
        wordings.tiling.attach(
            wordings.placed(),
            wordings.tiling.share(_get_timestamp_columns(index.catalog)),
            [],
        )
        .join(chosen_columns.hint("merge"), WORDING_KEY, "left")
        .withColumns(
            {
                "chosen": coalesce("chosen", array()),
                "confidence": coalesce("confidence", lit(0.0)),
            }
        )
    )


def translate(
    wordings: Wordings,
    index: CatalogIndex,
    max_predicted: int = 5,
    min_score: float | None = None,
    refine: bool = False,
) -> DataFrame:
    """Return one row per question with its intent, columns, confidence, explanations, ``CLAUSE_COLS`` and ``sql_text``.

    Uses all mentioned columns, plus the top ``max_predicted`` predicted columns that score at least ``min_score``.
    If ``select_columns`` and ``measure_columns`` are both empty, the statement selects ``*``. With ``refine``, it
    filters and groups by only the mentioned categories, adds a row count to aggregations, and sorts every trend
    and ranking that has a sort column. The number of rows a ranking asks for becomes its ``row_limit``.
    """
    chosen = _choose_columns(wordings, index, max_predicted, min_score or 0.0)
    # Repartitioning forces a stage boundary, so no task runs both column ranking and category matching.
    plans = _with_clauses(wordings.tiling.place(chosen) if refine else chosen)
    refinements = {}
    if refine:
        conditions = _build_category_filters(
            wordings, index.entries_for(wordings)
        ).hint("merge")
        plans = _with_refined_clauses(plans).join(conditions, WORDING_KEY, "left")
        refinements = {
            name: col(name) for name in ("conditions", "counts_rows", "row_limit")
        }
    return wordings.for_each_question(
        plans.select(
            *WORDING_KEY,
            "intent",
            _names(_is_explicit).alias("explicit_columns"),
            _names(lambda entry: ~_is_explicit(entry)).alias("predicted_columns"),
            "confidence",
            transform("chosen", _build_explanation).alias("explanations"),
            *CLAUSE_COLS,
            *(["row_limit"] if refine else []),
            statement(**refinements).alias("sql_text"),
        ),
        placed=True,
    )


def summarize_log(translations: DataFrame, top_n: int = 5) -> DataFrame:
    """Summarize question share, mean confidence and the most frequently predicted columns per dataset and intent."""
    group_cols = ["dataset_name", "intent"]
    stats = translations.groupBy(*group_cols).agg(
        count("*").alias("question_count"),
        avg("confidence").alias("mean_confidence"),
        count_if(size("explicit_columns") + size("predicted_columns") == 0).alias(
            "unmatched_count"
        ),
    )
    counts = (
        translations.select(*group_cols, explode("predicted_columns").alias("name"))
        .groupBy(*group_cols, "name")
        .count()
    )
    top_predicted = (
        get_top_n_per_group(counts, group_cols, [desc("count"), "name"], top_n)
        .groupBy(*group_cols)
        .agg(
            sort_array(collect_list(struct("place", "name")))["name"].alias(
                "top_predicted"
            )
        )
    )
    intent_share = col("question_count") / F.sum("question_count").over(
        Window.partitionBy("dataset_name")
    )
    return stats.join(top_predicted, group_cols, "left").select(
        *group_cols,
        "question_count",
        intent_share.alias("intent_share"),
        "mean_confidence",
        "unmatched_count",
        coalesce("top_predicted", string_array_literal()).alias("top_predicted"),
    )
