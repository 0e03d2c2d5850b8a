"""Column expressions for tokenizing, matching and formatting text."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    concat,
    format_string,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substr,
    transform,
    upper,
    when,
)

# Unicode-aware character classes for Java regular expressions.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
NON_SPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"
WORD_CHARACTER = r"[\p{L}\p{N}_]"


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def lower_or_empty(text: Column | str) -> Column:
    """Lowercase the text, treating null as an empty string."""
    return lower(or_empty(text))


def extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def words(text: Column | str) -> Column:
    """Split on whitespace into non-empty tokens, keeping punctuation."""
    return extract_matches(text, NON_SPACE + "+")


def fenced(text: Column) -> Column:
    """Pad with spaces and collapse runs of non-word characters to one space, for whole-word substring matching."""
    return regexp_replace(
        concat(lit(" "), text, lit(" ")), f"[^{WORD_CHARACTER}]+", " "
    )


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(
        or_, [text.contains(substring) for substring in substrings], lit(False)
    )


def non_null_elements(values: Column | str) -> Column:
    """Remove null elements from the array; return null if the result is empty."""
    compacted = array_compact(values)
    return when(size(compacted) > 0, compacted)


def format_quoted_list(values: Column | str) -> Column:
    """Format an array as ``['a', 'b']``; return null if it has no non-null elements."""
    return concat(lit("['"), array_join(non_null_elements(values), "', '"), lit("']"))


def labelled(label: str, value: Column | str) -> Column:
    """Prefix the value with ``label``. Nulls propagate so that ``concat_ws`` skips the line."""
    return concat(lit(label), value)


def filled(template: str, *fields: Column | str) -> Column:
    """Format a ``%s`` template with the fields, treating nulls as empty strings."""
    return format_string(template, *map(or_empty, fields))


def format_two_decimals(number: Column) -> Column:
    """Format in fixed-point notation with two decimal places, rounding half away from zero."""
    return format_string("%.2f", F.round(number, 2))


def title_case(text: Column | str) -> Column:
    """Uppercase the first letter in each run of letters and lowercase the rest."""
    runs = extract_matches(text, r"\p{L}+|\P{L}+")
    titled = transform(
        runs, lambda run: concat(upper(run.substr(1, 1)), lower(substr(run, lit(2))))
    )
    return array_join(titled, "")


def escape_html(text: Column | str) -> Column:
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = replace(text, lit(character), lit(entity))
    return text
