"""Render query clauses as Spark SQL and validate the generated statements."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    replace,
    transform,
    when,
)

from tablewright.functions.text import labelled, null_if_empty
from tablewright.session import collect_at_most

_MAX_STATEMENT_SHAPES = 1000

# Normalize a statement to its shape: replace quoted identifiers and literals with a placeholder and collapse repeats.
_SHAPE_REWRITES = (
    (r"(?s)(?:`[^`]*+`)++|'(?:[^'\\]++|\\.)*+'", "c"),
    (r"(, AVG\(c\) AS c, SUM\(c\) AS c)++", "$1"),
    (r"(, c)++", "$1"),
    (r" AS c", " AS a"),
    (r"LIMIT [0-9]+", "LIMIT 1"),
    (r"( AND c IN \(c(?:, c)?\))++", "$1"),
)


def identifier(name: Column | str) -> Column:
    """Quote a name as a SQL identifier, escaping any embedded backticks."""
    return concat(lit("`"), replace(name, lit("`"), lit("``")), lit("`"))


def build_in_predicate(name: Column | str, values: Column) -> Column:
    """Build a SQL ``IN`` predicate for the named column, escaping ``values`` as string literals."""
    literals = transform(
        values,
        lambda value: format_string("'%s'", regexp_replace(value, r"['\\]", r"\\$0")),
    )
    return format_string("%s IN (%s)", identifier(name), array_join(literals, ", "))


def statement(
    conditions: Column | None = None,
    counts_rows: Column | bool = False,
    row_limit: Column | None = None,
) -> Column:
    """Render a row's clauses as SQL. Only quoted catalog values and a numeric limit are interpolated, never question text."""

    def render_aggregates(name: Column) -> Column:
        quoted_name, avg_alias, total_alias = [
            identifier(labelled(prefix, name)) for prefix in ("", "avg_", "total_")
        ]
        return concat(
            lit("AVG("),
            quoted_name,
            lit(") AS "),
            avg_alias,
            lit(", SUM("),
            quoted_name,
            lit(") AS "),
            total_alias,
        )

    count_expr = when(lit(counts_rows), "COUNT(*) AS `row_count`")
    sort_key = identifier("order_column")
    aggregates = transform("measure_columns", render_aggregates)
    select_list = concat_ws(
        ", ", transform("select_columns", identifier), aggregates, count_expr
    )
    sorts_by_measure = array_contains("measure_columns", col("order_column"))
    sort_key = when(
        sorts_by_measure, concat(lit("SUM("), sort_key, lit(")"))
    ).otherwise(sort_key)
    year_predicate = concat(
        labelled("YEAR(", identifier("year_column")),
        when(col("year_offset") == 0, ") = YEAR(CURRENT_DATE)").otherwise(
            ") = YEAR(CURRENT_DATE) - 1"
        ),
    )
    return concat_ws(
        "\n",
        labelled("SELECT ", coalesce(null_if_empty(select_list), lit("*"))),
        labelled("FROM ", identifier("dataset_name")),
        labelled(
            "WHERE ", null_if_empty(concat_ws(" AND ", year_predicate, lit(conditions)))
        ),
        labelled(
            "GROUP BY ",
            null_if_empty(concat_ws(", ", transform("group_by", identifier))),
        ),
        concat(labelled("ORDER BY ", sort_key), lit(" "), "order_direction"),
        labelled("LIMIT ", lit(row_limit).cast("string")),
    )


def validate_statements(translations: DataFrame) -> int:
    """Return the number of distinct statement shapes, raising if Spark rejects any ``sql_text``.

    A question log produces only a few dozen shapes, so each is analyzed once against a stub table.
    """
    shape = col("sql_text")
    for pattern, replacement in _SHAPE_REWRITES:
        shape = regexp_replace(shape, pattern, replacement)
    shapes = collect_at_most(
        translations.select(shape).distinct(), _MAX_STATEMENT_SHAPES, "statement shapes"
    )
    for (shape_sql,) in shapes:
        try:
            translations.sparkSession.sql(
                f"WITH c AS (SELECT NULL AS c) SELECT 1 FROM ({shape_sql})"
            )
        except AnalysisException as error:
            raise ValueError(
                f"Malformed statement of the shape {shape_sql!r}"
            ) from error
    return len(shapes)
