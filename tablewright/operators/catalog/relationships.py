"""Relationships between columns and datasets, based on business meaning, declared links and shared join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from tablewright.functions.core import column, safe_divide, sum_or_zero
from tablewright.functions.text import lower_or_empty, words
from tablewright.operators.catalog.entries import ENTRY_KEY
from tablewright.operators.relational.joins import (
    materialize_lookup,
    join_per_key,
    self_join_by_key,
)
from tablewright.operators.relational.ordering import with_row_number
from tablewright.operators.relational.reachability import find_shortest_paths
from tablewright.operators.relational.substrings import (
    precompute_common_word_anchors,
    build_substring_index,
    substring_join,
    get_distinct_anchors,
    with_anchors,
)
from tablewright.operators.relational.tiles import Tiling, tile_key
from tablewright.session import repartition_by_keys, materialize

MIN_KEYWORD_LENGTH = 5


def extract_meaning_keywords() -> Column:
    """Return the distinct words in an entry's business meaning with at least ``MIN_KEYWORD_LENGTH`` characters."""
    keywords = F.filter(
        words(lower_or_empty("business_meaning")),
        lambda word: length(word) >= MIN_KEYWORD_LENGTH,
    )
    return array_distinct(keywords)


def explode_entry_keywords(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        *tile_key(catalog),
        *ENTRY_KEY,
        explode(extract_meaning_keywords()).alias("word")
    )


def _select_business_meanings(catalog: DataFrame) -> DataFrame:
    text = lower_or_empty("business_meaning").alias("text")
    return catalog.select(*tile_key(catalog), *ENTRY_KEY, text).filter(
        col("text") != ""
    )


def meaning_word_anchors(catalog: DataFrame) -> DataFrame:
    """Precompute the common-word anchors that let ``index_meanings_by_word`` search any subset of this catalog."""
    keywords = (
        explode_entry_keywords(catalog).select(col("word").alias("needle")).distinct()
    )
    return precompute_common_word_anchors(
        _select_business_meanings(catalog), get_distinct_anchors(with_anchors(keywords))
    )


def index_meanings_by_word(
    catalog: DataFrame,
    tiling: Tiling | None = None,
    common_anchors: DataFrame | None = None,
) -> DataFrame:
    """Build a per-dataset inverted index from each keyword (``word``) to entries whose meaning has it as a substring.

    If ``common_anchors`` is the result of ``meaning_word_anchors``, entries already distributed by ``tiling`` are
    searched within their existing partitions.
    """
    keywords = (
        explode_entry_keywords(catalog)
        .select(*tile_key(catalog), "dataset_name", col("word").alias("needle"))
        .distinct()
    )
    index = (
        build_substring_index(keywords)
        if common_anchors is None
        else with_anchors(keywords)
    )
    matches = substring_join(
        _select_business_meanings(catalog),
        index,
        "dataset_name",
        "column_name",
        tiling,
        common_anchors,
    )
    return matches.withColumnRenamed("needle", "word")


def find_related_by_meaning(catalog: DataFrame) -> DataFrame:
    """Pair each entry with the other entries in its dataset whose business meaning contains one of its keywords."""
    keyword_index = materialize_lookup(
        index_meanings_by_word(catalog).withColumnRenamed(
            "column_name", "related_column"
        )
    )
    return (
        explode_entry_keywords(repartition_by_keys(catalog, *ENTRY_KEY))
        .join(keyword_index, ["dataset_name", "word"])
        .filter(col("column_name") != col("related_column"))
        .groupBy(*ENTRY_KEY, "related_column")
        .agg(sort_array(collect_list("word")).alias("shared_words"))
    )


def find_reachable_columns(catalog: DataFrame) -> DataFrame:
    """Pair each entry with every entry reachable through ``related_columns``, with the shortest path length."""
    declared_edges = catalog.select(
        "dataset_name",
        col("column_name").alias("source"),
        explode("related_columns").alias("column_name"),
    )
    edges = declared_edges.join(catalog, ENTRY_KEY, "left_semi").withColumnRenamed(
        "column_name", "target"
    )
    paths = find_shortest_paths(edges, "dataset_name")
    return paths.withColumnsRenamed(
        {"source": "column_name", "target": "reached_column"}
    )


def dataset_keys(catalog: DataFrame) -> DataFrame:
    """Return each dataset's distinct, lowercased identifier column names as ``join_key``."""
    identifiers = catalog.filter(col("purpose") == "identifier")
    return identifiers.select(
        "dataset_name", lower("column_name").alias("join_key")
    ).distinct()


def shared_keys(catalog: DataFrame) -> DataFrame:
    """Count the other datasets that share each dataset's join keys. Unlike listing the pairs, this scales linearly."""
    keys = dataset_keys(catalog)
    partner_counts = keys.groupBy("join_key").agg(
        (count("*") - 1).alias("partner_count")
    )
    return join_per_key(keys, partner_counts, ["join_key"])


def collect_key_sets(catalog: DataFrame) -> DataFrame:
    """Collect each dataset's join keys into the sorted array ``keys``. Datasets without identifiers are omitted."""
    return (
        dataset_keys(catalog)
        .groupBy("dataset_name")
        .agg(sort_array(collect_list("join_key")).alias("keys"))
    )


def find_join_candidates(catalog: DataFrame) -> DataFrame:
    """Pair each dataset with the datasets that share a join key with it, ranked by the number of shared keys."""
    candidates = materialize(
        self_join_by_key(
            dataset_keys(catalog), "join_key", "dataset_name", "other_dataset"
        )
        .groupBy("dataset_name", "other_dataset")
        .agg(
            sort_array(collect_list("join_key")).alias("shared_keys"),
            (-count("*")).alias("_most_first"),
        )
    )
    ranked = with_row_number(
        candidates,
        ["dataset_name"],
        ["_most_first", "other_dataset"],
        "join_rank",
        start=1,
    )
    return ranked.select(
        "dataset_name", "other_dataset", "shared_keys", col("join_rank").cast("int")
    )


def key_containment(left: DataFrame, right: DataFrame) -> DataFrame:
    """Measure key containment in both directions. Each DataFrame has one column, whose name is used in the report.

    Rows are aggregated by key before the join, so duplicate keys on both sides do not cause a row explosion.
    """

    def count_by_key(keys: DataFrame, count_col: str) -> DataFrame:
        return keys.groupBy(column(keys.columns[0]).alias("key")).agg(
            count("*").alias(count_col)
        )

    def build_match_stats(
        source: DataFrame,
        target: DataFrame,
        source_count_col: str,
        target_count_col: str,
    ) -> Column:
        has_key = col("key").isNotNull()
        matched_rows = when(col(target_count_col).isNotNull(), col(source_count_col))
        return struct(
            lit(source.columns[0]).alias("from_column"),
            lit(target.columns[0]).alias("to_column"),
            sum_or_zero(source_count_col).alias("row_count"),
            sum_or_zero(when(~has_key, col(source_count_col))).alias("null_rows"),
            sum_or_zero(matched_rows).alias("matched_rows"),
            count(when(has_key, col(source_count_col))).alias("key_count"),
            count(matched_rows).alias("matched_keys"),
        )

    match_stats = array(
        build_match_stats(left, right, "left", "right"),
        build_match_stats(right, left, "right", "left"),
    )
    return (
        count_by_key(left, "left")
        .join(count_by_key(right, "right"), "key", "full")
        .agg(match_stats.alias("directions"))
        .select(inline("directions"))
        .withColumn("containment", safe_divide(col("matched_keys"), col("key_count")))
    )
