"""Suggest datasets to join when a question needs columns that its own dataset lacks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    lower,
    row_number,
    sort_array,
    zeroifnull,
)

from tablewright.functions.core import typed_literal, string_array_literal
from tablewright.functions.text import extract_matches
from tablewright.operators.catalog.entries import collect_ordered
from tablewright.operators.catalog.relationships import dataset_keys, collect_key_sets
from tablewright.operators.questions.matching import (
    WORDING_KEY,
    CatalogIndex,
    Wordings,
    count_query_terms,
    compute_cosine_matches,
)
from tablewright.operators.relational.joins import materialize_lookup
from tablewright.operators.relational.ordering import get_top_n_per_group
from tablewright.operators.relational.tiles import TILE_COL, join_in_tiles
from tablewright.session import run_concurrently, union_all

# The semantic type required to answer questions of each intent.
REQUIRED_STYPES = {
    "aggregation": "numerical",
    "comparison": "categorical",
    "trend": "timestamp",
}

_CANDIDATE_KEY = [*WORDING_KEY, "other_dataset"]


def _words(text: Column, stop_words: Sequence[str]) -> Column:
    return explode(
        array_except(
            extract_matches(text, r"\p{L}{3,}"), string_array_literal(stop_words)
        )
    ).alias("word")


def suggest_joins(
    wordings: Wordings, catalog: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Suggest one column to join for each ``word`` of a wording that is missing from its dataset's column names.

    The column comes from an ``other_dataset`` sharing ``join_key``, preferring the shortest ``column_name``, then by
    name. The best column per key and word is selected before joining to questions, which avoids enumerating dataset pairs.
    """
    column_words = materialize_lookup(
        catalog.select(
            "dataset_name", "column_name", _words(lower("column_name"), stop_words)
        )
    )
    join_keys = materialize_lookup(dataset_keys(catalog))
    order_by = [length("column_name"), "column_name", "other_dataset"]
    joinable_columns = column_words.join(join_keys, "dataset_name").withColumnRenamed(
        "dataset_name", "other_dataset"
    )
    candidates = (
        wordings.distinct.select(*WORDING_KEY, _words(col("text"), stop_words))
        .join(column_words, ["dataset_name", "word"], "left_anti")
        .join(join_keys, "dataset_name")
        .join(
            materialize_lookup(
                get_top_n_per_group(joinable_columns, ["join_key", "word"], order_by, 1)
            ),
            ["join_key", "word"],
        )
    )
    top_candidates = get_top_n_per_group(
        candidates, [*WORDING_KEY, "word"], [*order_by, "join_key"], 1
    )
    return top_candidates.select(
        *WORDING_KEY, "word", "other_dataset", "column_name", "join_key"
    )


def _rename_to_other_dataset(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("dataset_name", "other_dataset")


def _find_join_candidates(
    required: DataFrame, available: DataFrame, join_keys: DataFrame, match_col: str
) -> DataFrame:
    """For each dataset and required ``match_col`` value, find every ``other_dataset`` that has it and shares a join key.

    Joining on both the key and ``match_col`` avoids generating dataset pairs with no matching value.
    """
    left, right = [
        df.select("dataset_name", match_col).join(join_keys, "dataset_name")
        for df in (required, available)
    ]
    joined = join_in_tiles(
        left, _rename_to_other_dataset(right), "join_key", match_col, distinct=True
    )
    return (
        joined.filter(col("dataset_name") != col("other_dataset"))
        .drop("join_key")
        .distinct()
    )


def _find_candidates_by_similarity(
    wordings: Wordings, index: CatalogIndex, join_keys: DataFrame
) -> DataFrame:
    """Find columns similar to each wording in joinable datasets, excluding column names its own dataset already has."""
    tiling = wordings.tiling
    query_terms = count_query_terms(wordings, index.stop_words)
    candidates = _find_join_candidates(
        query_terms.select(TILE_COL, "dataset_name", "term").distinct(),
        index.terms,
        join_keys,
        "term",
    )
    term_matches = tiling.join(
        query_terms,
        join_in_tiles(
            candidates, _rename_to_other_dataset(index.terms), "other_dataset", "term"
        ),
        ["term"],
    )
    name = lower("column_name").alias("name")
    existing_names = index.catalog.select("dataset_name", name)
    return tiling.join(
        compute_cosine_matches(term_matches, _CANDIDATE_KEY).select("*", name),
        existing_names,
        ["name"],
        "left_anti",
    )


def _find_candidates_by_stype(
    wordings: Wordings, catalog: DataFrame, join_keys: DataFrame
) -> DataFrame:
    """Find joinable datasets with the semantic type that a wording's intent requires and its own dataset lacks."""
    required_stype = typed_literal(REQUIRED_STYPES, "map<string,string>")[col("intent")]
    required = wordings.distinct.select(*WORDING_KEY, required_stype.alias("stype"))
    available = catalog.select("dataset_name", "stype")
    missing = (
        required.select("dataset_name", "stype")
        .dropna()
        .distinct()
        .subtract(available.distinct())
    )
    candidates = materialize_lookup(
        _find_join_candidates(missing, available.distinct(), join_keys, "stype")
    )
    return required.join(candidates, ["dataset_name", "stype"]).select(
        *_CANDIDATE_KEY, lit(True).alias("fills_need")
    )


def rank_join_tables(wordings: Wordings, index: CatalogIndex) -> DataFrame:
    """Assign a ``join_rank`` to the candidate datasets that share a join key with each wording's dataset.

    A candidate either has ``matched_columns`` similar to the wording under its own TF-IDF weights, or supplies a missing
    semantic type (``fills_need``). Those with ``fills_need`` rank first, then by descending similarity ``score``.
    """
    join_keys = materialize_lookup(dataset_keys(index.catalog))
    similarity_candidates, stype_candidates, key_sets = run_concurrently(
        join_keys.sparkSession,
        lambda: _find_candidates_by_similarity(wordings, index, join_keys),
        lambda: _find_candidates_by_stype(wordings, index.catalog, join_keys),
        lambda: materialize_lookup(collect_key_sets(index.catalog)),
    )
    order_by = [desc("fills_need"), F.round("score", 9).desc(), "other_dataset"]
    return (
        wordings.tiling.place(union_all([similarity_candidates, stype_candidates]))
        .groupBy(*_CANDIDATE_KEY)
        .agg(
            collect_ordered("column_name").alias("matched_columns"),
            zeroifnull(F.max("similarity")).alias("score"),
            (count("fills_need") > 0).alias("fills_need"),
        )
        .withColumn(
            "join_rank",
            row_number().over(Window.partitionBy(*WORDING_KEY).orderBy(*order_by)),
        )
        .join(key_sets, "dataset_name")
        .join(key_sets.toDF("other_dataset", "other_keys"), "other_dataset")
        .withColumn("shared_keys", sort_array(array_intersect("keys", "other_keys")))
        .drop("keys", "other_keys")
    )
