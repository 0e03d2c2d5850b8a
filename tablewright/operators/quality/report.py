"""HTML profile report covering a table's column statistics, business context and associations."""

import html
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from tablewright.functions.core import string_array_literal
from tablewright.functions.text import escape_html, filled
from tablewright.session import create_local_df, union_all

_HTML_HEADER = '<!DOCTYPE html>\n<html><head><meta charset="utf-8"><title>{0}</title></head><body>\n<h1>{0}</h1>'


def _render_table_header(title: str, cells: Mapping[str, Column]) -> str:
    return f"<h2>{title}</h2>\n<table>\n<tr>{''.join(f'<th>{heading}</th>' for heading in cells)}</tr>"


def _render_table_rows(
    df: DataFrame,
    cells: Mapping[str, Column],
    section_index: int,
    order_cols: Sequence[str],
) -> DataFrame:
    escaped_cells = [escape_html(cell.cast("string")) for cell in cells.values()]
    row_html = filled(f"<tr>{'<td>%s</td>' * len(cells)}</tr>", *escaped_cells)
    return df.select(
        lit(section_index).alias("part"),
        array(*order_cols).alias("order"),
        row_html.alias("text"),
    )


def build_report_sections(
    title: str, profile_df: DataFrame, associations_df: DataFrame
) -> DataFrame:
    """Build the report as rows of HTML ``text`` with a ``position`` sort key.

    ``profile_df`` holds column profiles with their catalog entries. ``associations_df`` comes from ``compute_associations``.
    """
    column_cells = {
        "Column": col("column_name"),
        "Rows": col("row_count"),
        "Missing": col("null_count"),
        "Distinct": col("distinct_count"),
        "Minimum": col("min_text"),
        "Maximum": col("max_text"),
        "Mean": F.round("mean_value", 4),
        "Description": col("description"),
        "Business meaning": col("business_meaning"),
        "Preprocessing notes": col("preprocessing_notes"),
    }
    pair_cells = {
        "Column": col("column_a"),
        "Other column": col("column_b"),
        "Rows with both": col("pair_count"),
        "Pearson": F.round("pearson", 4),
        "Spearman": F.round("spearman", 4),
        "Cramér's V": F.round("cramers_v", 4),
        "Correlation ratio": F.round("correlation_ratio", 4),
    }
    static_sections = [
        (
            0,
            f"{_HTML_HEADER.format(html.escape(title))}\n{_render_table_header('Columns', column_cells)}",
        ),
        (2, f"</table>\n{_render_table_header('How the columns relate', pair_cells)}"),
        (4, "</table>\n</body></html>"),
    ]
    sections = [
        create_local_df(
            profile_df.sparkSession, static_sections, "part int, text string"
        ).withColumn("order", string_array_literal()),
        _render_table_rows(profile_df, column_cells, 1, ["column_name"]),
        _render_table_rows(associations_df, pair_cells, 3, ["column_a", "column_b"]),
    ]
    return union_all(sections).select(struct("part", "order").alias("position"), "text")
