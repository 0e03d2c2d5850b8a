"""Extract intent, time phrases and compared groups from question text.

All expressions expect lowercased text. Unless noted otherwise, they match substrings, including within words.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    concat,
    flatten,
    lit,
    regexp_extract,
    size,
    struct,
    when,
    zip_with,
)

from tablewright.functions.core import string_array_literal
from tablewright.functions.text import (
    SPACE,
    WORD_CHARACTER,
    contains_any,
    fenced,
    extract_matches,
)

# Keywords for each intent. Ties go to the intent listed first.
INTENT_KEYWORDS = {
    "aggregation": (
        "total",
        "sum",
        "count",
        "average",
        "mean",
        "aggregate",
        "how many",
        "how much",
        "total number",
    ),
    "comparison": (
        "compare",
        "versus",
        "vs",
        "difference between",
        "higher than",
        "lower than",
        "better than",
        "worse than",
    ),
    "trend": (
        "trend",
        "over time",
        "monthly",
        "yearly",
        "growth",
        "change",
        "increase",
        "decrease",
        "pattern",
    ),
    "ranking": (
        "top",
        "bottom",
        "highest",
        "lowest",
        "best",
        "worst",
        "rank",
        "ranking",
        "order by",
    ),
    "segmentation": ("group by", "segment", "category", "type", "breakdown"),
}
DEFAULT_INTENT = "filtering"

# Opt-in extension of INTENT_KEYWORDS that also detects anomaly and correlation intents.
EXTENDED_INTENT_KEYWORDS = {
    "anomaly": ("unusual", "anomal", "outlier", "abnormal"),
    "correlation": ("correlat", "relationship", "relate to", "together with"),
} | INTENT_KEYWORDS

# Keywords that indicate a metric.
METRIC_KEYWORDS = (
    "revenue",
    "sales",
    "profit",
    "cost",
    "price",
    "amount",
    "count",
    "quantity",
    "rate",
    "percentage",
    "score",
    "performance",
    "efficiency",
    "productivity",
)

# Phrases that indicate a time period or granularity.
TIME_PHRASES = (
    "today",
    "yesterday",
    "last week",
    "this month",
    "this year",
    "daily",
    "weekly",
    "monthly",
    "yearly",
    "over time",
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
    "q1",
    "q2",
    "q3",
    "q4",
    "quarter",
)

# Keywords that indicate a sort direction.
DESCENDING_WORDS = ("top", "highest", "best", "largest", "descending")
ASCENDING_WORDS = ("bottom", "lowest", "worst", "smallest", "ascending")

# Phrase templates for comparing two groups.
COMPARISON_TEMPLATES = (
    "{} vs {}",
    "{} versus {}",
    "compare {} and {}",
    "{} compared to {}",
)


def find_phrases(text: Column, phrases: Sequence[str]) -> Column:
    return F.filter(string_array_literal(phrases), lambda phrase: text.contains(phrase))


def classify_intent(
    text: Column, keywords: Mapping[str, Sequence[str]] = INTENT_KEYWORDS
) -> Column:
    """Return a struct of the ``intent`` with the most keyword matches and its match count, ``hits``."""
    hits = {DEFAULT_INTENT: lit(0)} | {
        intent: size(find_phrases(text, phrases))
        for intent, phrases in keywords.items()
    }
    candidates = [
        struct(
            count.alias("hits"),
            lit(-pos).alias("priority"),
            lit(intent).alias("intent"),
        )
        for pos, (intent, count) in enumerate(hits.items())
    ]
    return array_max(array(*candidates))


def compared_groups(text: Column) -> Column:
    """Extract both words of every comparison into a flat array, in template order."""
    # The word-boundary lookbehind and possessive quantifier prevent backtracking, keeping matching linear on long words.
    word_pattern = f"(?<!{WORD_CHARACTER})({WORD_CHARACTER}++)"
    patterns = [
        template.replace(" ", SPACE + "++").replace("{}", word_pattern)
        for template in COMPARISON_TEMPLATES
    ]
    pairs = [
        zip_with(
            extract_matches(text, pattern, 1),
            extract_matches(text, pattern, 2),
            lambda left, right: array(left, right),
        )
        for pattern in patterns
    ]
    return flatten(concat(*pairs))


def year_offset(text: Column) -> Column:
    """Return the referenced year as an offset from the current year, or null if there is none."""
    return when(text.contains("last year"), -1).when(text.contains("this year"), 0)


def order_direction(text: Column) -> Column:
    return when(contains_any(text, ("highest", "top")), "DESC").when(
        contains_any(text, ("lowest", "bottom")), "ASC"
    )


def detect_sort_direction(text: Column) -> Column:
    """Return the direction of the first whole-word sort keyword in the text, defaulting to descending."""
    first_keyword = regexp_extract(
        fenced(text), f" ({'|'.join(DESCENDING_WORDS + ASCENDING_WORDS)}) ", 1
    )
    return when(first_keyword.isin(*ASCENDING_WORDS), "ASC").otherwise("DESC")


def row_limit(text: Column) -> Column:
    """Extract the row limit from phrases like "top 10" or "the 3 worst", or null if there is none."""
    rank_pattern = f"(?:{'|'.join(DESCENDING_WORDS + ASCENDING_WORDS)})"
    number_pattern = "([0-9]+)"
    patterns = (
        f" {rank_pattern} {number_pattern} ",
        f" the {number_pattern} {rank_pattern} ",
    )
    return coalesce(
        *[
            regexp_extract(fenced(text), pattern, 1).try_cast("int")
            for pattern in patterns
        ]
    )
