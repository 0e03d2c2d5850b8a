"""Helpers for the column naming convention: ``domain_concept_granularity_unit`` in snake case."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from tablewright.functions.text import contains_any, null_if_empty, title_case

TYPE_PREFIXES = (
    "amount",
    "count",
    "rate",
    "flag",
    "score",
    "category",
    "date",
    "duration",
)
DOMAIN_PREFIXES = ("customer", "product", "transaction", "risk")


def is_snake_case(name: Column) -> Column:
    return name.rlike(r"\A[a-z][a-z0-9_]*[a-z0-9]\z")


def build_column_name(
    domain: Column, concept: Column, granularity: Column, unit: Column
) -> Column:
    """Join the parts into a column name; null if ``domain`` or ``concept`` is null. The other parts are optional."""
    joined = concat_ws(
        "_", domain, concept, null_if_empty(granularity), null_if_empty(unit)
    )
    return when(domain.isNotNull() & concept.isNotNull(), lower(joined))


def match_prefix(name: Column, prefixes: Sequence[str]) -> Column:
    """Return the matching prefix, which must be followed by an underscore, or the string ``none``."""
    return coalesce(
        null_if_empty(regexp_extract(name, rf"\A({'|'.join(prefixes)})_", 1)),
        lit("none"),
    )


def name_contains_hint(
    name: Column, hints: Sequence[str], whole_words: bool = False
) -> Column:
    """Check whether the name contains any hint. With ``whole_words``, ``id`` does not match ``paid``."""
    if whole_words:
        return contains_any(
            concat(lit("_"), lower(name), lit("_")), [f"_{hint}_" for hint in hints]
        )
    return contains_any(lower(name), hints)


def column_role(is_target: Column, is_identifier: Column) -> Column:
    return (
        when(is_target, "target").when(is_identifier, "identifier").otherwise("feature")
    )


def display_name(name: Column) -> Column:
    """Convert a snake, kebab or camel case name to a title-cased display name."""
    spaced = trim(regexp_replace(name, r"[\s_.\-]+|(?<=\p{Ll})(?=\p{Lu})", " "))
    return coalesce(null_if_empty(title_case(spaced)), name)
