"""Batch evaluation of all translated questions about a stored table.

Running a log's queries individually would scan the table once per question. Queries that group by
the same columns differ only in their measures, year filter and sort order, so they share one
*answer set*, and all sets for a table are computed together. Each answer is then a projection of
its stored set. The number of sets depends on the table's columns, not on the size of the log.
"""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    count,
    current_date,
    explode,
    first,
    flatten,
    isnotnull,
    lit,
    size,
    sort_array,
    to_json,
    transform,
    when,
    year,
)
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tablewright.functions.core import (
    column,
    columns_of_type,
    names_where,
    numeric_columns,
    safe_divide,
    unpivot_values,
    string_array_literal,
)
from tablewright.functions.text import labelled
from tablewright.operators.relational.joins import materialize_lookup
from tablewright.session import materialize, union_all
from tablewright.sources.outputs import OutputFolder

QUESTIONS_TABLE = "answered_questions"

_SET = "answer_set"
_YEAR = "answer_year"
_FOLDER = "answer_grain"
_UNGROUPED = "rows"
_BY_KEY = "by key"
_ANY_YEAR = "any"
_SETS_PER_SCAN = 32


def _grouping_name(columns: Column) -> Column:
    return labelled("by ", to_json(sort_array(columns)))


def plan_answers(
    translations_df: DataFrame, source_df: DataFrame, key_col: str
) -> DataFrame:
    """Add each query's ``status`` and, if it is answerable, the answer set, year filter and columns to read.

    Rows with the same ``key_col`` are duplicates, so every grouping that includes the key yields the same groups.
    """

    def has_invalid_columns(names: Column, allowed_cols: Sequence[str]) -> Column:
        return (
            size(array_except(array_compact(names), string_array_literal(allowed_cols)))
            > 0
        )

    referenced_cols = concat(
        "select_columns", "measure_columns", array("year_column", "order_column")
    )
    datetime_cols = columns_of_type(
        source_df, DateType, TimestampType, TimestampNTZType
    )
    status = (
        when(
            has_invalid_columns(referenced_cols, source_df.columns), "column_not_stored"
        )
        .when(
            has_invalid_columns(col("measure_columns"), numeric_columns(source_df)),
            "measure_not_numeric",
        )
        .when(
            has_invalid_columns(array("year_column"), datetime_cols),
            "year_column_not_time",
        )
        .otherwise("answered")
    )
    answer_set = (
        when(size("group_by") + size("measure_columns") == 0, _UNGROUPED)
        .when(array_contains("group_by", key_col), _BY_KEY)
        .otherwise(_grouping_name(col("group_by")))
    )
    agg_cols = transform(
        "measure_columns",
        lambda name: array(labelled("avg_", name), labelled("total_", name)),
    )
    output_cols = concat("select_columns", flatten(agg_cols))
    return translations_df.withColumn("status", status).withColumns(
        {
            _SET: when(col("status") == "answered", answer_set),
            _YEAR: coalesce(
                labelled("offset", col("year_offset").cast("string")), lit(_ANY_YEAR)
            ),
            "answer_columns": when(size(output_cols) > 0, output_cols).otherwise(
                string_array_literal(source_df.columns)
            ),
        }
    )


def _explode_year_filters(
    df: DataFrame, year_col: str | None, year_filters: list[str]
) -> DataFrame:
    """Emit each row once per requested year filter it matches. ``_ANY_YEAR`` matches every row."""
    offset = (
        lit(None) if year_col is None else year(column(year_col)) - year(current_date())
    )
    matching_filter = explode(
        array(lit(_ANY_YEAR), labelled("offset", offset.cast("string")))
    )
    return df.withColumn(_YEAR, matching_filter).filter(col(_YEAR).isin(year_filters))


def _build_rollup(
    df: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Pre-aggregate the sums and counts needed to derive totals and means at any coarser grain."""
    sums = [F.sum(column(name)).alias(f"total_{name}") for name in measures]
    counts = [count(column(name)).alias(f"count_{name}") for name in measures]
    return (
        df.groupBy(_YEAR, *map(column, group_cols))
        .agg(count("*").alias("_rows"), *sums, *counts)
        .drop("_rows")
    )


def _aggregate_grouping_sets(
    rollup_df: DataFrame, groupings: Sequence[Sequence[str]], measures: Sequence[str]
) -> DataFrame:
    """Aggregate multiple grouping sets in one scan of a finer-grained rollup."""
    group_cols = sorted(set().union(*groupings))
    set_name = _grouping_name(
        names_where({name: F.grouping(column(name)) == 0 for name in group_cols})
    )
    partial_agg_cols = [
        f"{prefix}_{measure}" for prefix in ("total", "count") for measure in measures
    ]
    grouped = rollup_df.groupingSets(
        [[_YEAR, *map(column, grouping)] for grouping in groupings],
        _YEAR,
        *map(column, group_cols),
    )
    return grouped.agg(
        set_name.alias(_SET),
        *[F.sum(column(agg_col)).alias(agg_col) for agg_col in partial_agg_cols],
    )


def _means(measures: Sequence[str]) -> Mapping[str, Column]:
    return {
        f"avg_{name}": safe_divide(column(f"total_{name}"), column(f"count_{name}"))
        for name in measures
    }


def build_answer_sets(
    plan_df: DataFrame, source_df: DataFrame, key_col: str
) -> DataFrame:
    """Build all answer sets required by the planned queries for one table, deduplicating source rows first.

    The table is scanned once, reading only the key and the columns that the queries reference.
    """
    answerable_df = plan_df.filter(isnotnull(_SET))
    answer_set = col(_SET)
    is_coarse_grained = ~answer_set.isin(_UNGROUPED, _BY_KEY)
    usage_exprs = {
        "listed": when(
            answer_set == _UNGROUPED,
            array_append("answer_columns", col("order_column")),
        ),
        "measured": col("measure_columns"),
        "grouped": when(is_coarse_grained, col("group_by")),
        "beside_key": when(answer_set == _BY_KEY, col("group_by")),
        "dated": array("year_column"),
        "years": array(_YEAR),
    }
    usage_df = answerable_df.select(
        unpivot_values(usage_exprs, "use", "names", "array<string>")
    ).select("use", explode("names"))
    # Safe to collect: at most one row per usage and table column, plus one for each of the three year filters.
    usage_rows = sorted(usage_df.dropna().distinct().collect())
    detail_cols, measures, group_cols, key_group_cols, year_cols, year_filters = [
        [name for row_usage, name in usage_rows if row_usage == usage]
        for usage in usage_exprs
    ]
    required_cols = dict.fromkeys(
        [key_col, *detail_cols, *measures, *group_cols, *key_group_cols, *year_cols]
    )
    base_df = _explode_year_filters(
        materialize(source_df.select(*map(column, required_cols)).distinct()),
        next(iter(year_cols), None),
        year_filters,
    )

    rollup_df = materialize(_build_rollup(base_df, group_cols, measures))
    groupings = (
        answerable_df.filter(is_coarse_grained)
        .select(sort_array("group_by"))
        .distinct()
        .toLocalIterator()
    )
    grouped_dfs = [
        _aggregate_grouping_sets(rollup_df, [row[0] for row in batch], measures)
        for batch in batched(groupings, _SETS_PER_SCAN)
    ]
    if key_group_cols:
        grouped_dfs.append(
            _build_rollup(base_df, key_group_cols, measures).withColumn(
                _SET, lit(_BY_KEY)
            )
        )
    ungrouped_df = base_df.filter(lit(bool(detail_cols))).select(
        *map(column, detail_cols), _YEAR, lit(_UNGROUPED).alias(_SET)
    )
    return union_all(
        [
            ungrouped_df,
            *[grouped_df.withColumns(_means(measures)) for grouped_df in grouped_dfs],
        ]
    )


def _partition_folder(answer_set: Column) -> Column:
    return (
        when(answer_set == _UNGROUPED, "rows")
        .when(answer_set == _BY_KEY, "keys")
        .otherwise("groups")
    )


def write_answer_sets(
    outputs: OutputFolder, dataset_name: str, answer_sets_df: DataFrame
) -> DataFrame:
    """Write the answer sets partitioned by grain and year filter.

    The ungrouped and by-key sets have as many rows as the source table, so each gets its own partition.
    """
    sorted_df = answer_sets_df.withColumn(
        _FOLDER, _partition_folder(col(_SET))
    ).sortWithinPartitions(_FOLDER, _YEAR, _SET)
    return outputs.write_table(
        _answer_table_name(dataset_name), sorted_df, partition_by=[_FOLDER, _YEAR]
    )


def with_answer_row_counts(plan_df: DataFrame, answer_sets_df: DataFrame) -> DataFrame:
    """Add ``answer_rows``, the number of rows that each answered query returns."""
    counts_df = materialize_lookup(answer_sets_df.groupBy(_SET, _YEAR).count())
    is_grand_total = (size("group_by") == 0) & (size("measure_columns") > 0)
    row_count = when(is_grand_total, 1).otherwise(coalesce("count", lit(0)))
    joined_df = plan_df.join(counts_df, [_SET, _YEAR], "left")
    return joined_df.select(
        *plan_df.columns, when(isnotnull(_SET), row_count).alias("answer_rows")
    )


def select_answer(question: Row, answer_sets_df: DataFrame) -> DataFrame:
    """Select the answer for one ``plan_answers`` row from its table's ``build_answer_sets`` output."""
    if question["status"] != "answered":
        raise ValueError(
            f"Question {question['question_id']} has no answer: {question['status']}"
        )
    answer_df = answer_sets_df.filter(
        (col(_SET) == question[_SET]) & (col(_YEAR) == question[_YEAR])
    )
    if question["measure_columns"] and not question["group_by"]:
        # A grand total returns one row even if no source rows match its filter.
        return answer_df.agg(
            *[first(column(name)).alias(name) for name in question["answer_columns"]]
        )
    if question["order_column"] is not None:
        answer_df = answer_df.orderBy(
            column(question["order_column"]),
            ascending=question["order_direction"] == "ASC",
        )
    return answer_df.select(*map(column, question["answer_columns"]))


def _answer_table_name(dataset_name: str) -> str:
    return f"answers_{dataset_name}"


def read_answer(outputs: OutputFolder, question_id: int) -> DataFrame:
    """Read a question's query result from the stored answer sets."""
    question = (
        outputs.read_table(QUESTIONS_TABLE)
        .filter(col("question_id") == question_id)
        .first()
    )
    if question is None:
        raise KeyError(f"Question {question_id} is not about a stored table")
    answer_sets_df = outputs.read_table(_answer_table_name(question["dataset_name"]))
    return select_answer(
        question,
        answer_sets_df.filter(col(_FOLDER) == _partition_folder(lit(question[_SET]))),
    )
