"""TF-IDF over column metadata. Each dataset is a separate corpus, with one document per catalog entry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from tablewright.functions.text import WORD_CHARACTER, extract_matches
from tablewright.operators.catalog.entries import ENTRY_KEY
from tablewright.operators.relational.joins import join_per_key
from tablewright.operators.relational.tiles import TILE_COL, Tiling, tile_window
from tablewright.session import collect_at_most

MAX_STOP_WORDS = 100_000


def load_stop_words(stop_words: DataFrame) -> list[str]:
    return [
        row[0]
        for row in collect_at_most(
            stop_words.select("word"), MAX_STOP_WORDS, "stop words"
        )
    ]


def count_terms(
    df: DataFrame, keep_cols: Sequence[str], text: Column, stop_words: Sequence[str]
) -> DataFrame:
    """Count the unigrams and bigrams in each row after removing stop words.

    ``text`` must be lowercased. Terms are counted within each row by run-length encoding its sorted term array.
    """
    tokens = col("_tokens")
    terms = col("_terms")
    run_ends = col("_run_ends")
    filtered_tokens = F.filter(
        extract_matches(text, WORD_CHARACTER + "{2,}"),
        lambda token: ~token.isin(list(stop_words)),
    )
    bigrams = transform(
        F.slice(tokens, 2, size(tokens)),
        lambda token, pos: concat_ws(" ", tokens[pos], token),
    )
    run_end_markers = transform(
        terms, lambda term, pos: when(term == get(terms, pos + 1), -1).otherwise(pos)
    )

    def encode_run(end: Column, pos: Column) -> Column:
        previous_end = coalesce(get(run_ends, pos - 1), lit(-1))
        return struct(
            terms[end].alias("term"), (end - previous_end).alias("term_count")
        )

    return (
        df.select(*keep_cols, filtered_tokens.alias("_tokens"))
        .select(*keep_cols, sort_array(concat(tokens, bigrams)).alias("_terms"))
        .withColumn("_run_ends", array_remove(run_end_markers, -1))
        .select(*keep_cols, inline(transform(run_ends, encode_run)))
    )


def _entry_text() -> Column:
    return lower(
        concat_ws(
            " ", "column_name", "description", "business_meaning", "stype", "categories"
        )
    )


def _with_tfidf(term_stats: DataFrame) -> DataFrame:
    """Add ``idf`` and ``weight`` to tile-partitioned terms, given document frequency (``holders``) and corpus size (``entries``)."""
    raw_weight = col("term_count") * col("idf")
    entry_window = tile_window("column_name", "dataset_name")
    return (
        term_stats.withColumn(
            "idf", log((1 + col("entries")) / (1 + col("holders"))) + 1
        )
        .withColumn(
            "weight",
            raw_weight / sqrt(F.sum(raw_weight * raw_weight).over(entry_window)),
        )
        .drop("entries")
    )


def compute_tfidf(catalog: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return each entry's terms with per-dataset document frequency (``holders``), smoothed ``idf`` and L2-normalized ``weight``."""
    corpus_sizes = catalog.groupBy("dataset_name").agg(count("*").alias("entries"))
    tiling = Tiling.of(catalog, "dataset_name", "column_name")
    term_key = ["term", TILE_COL, "dataset_name"]

    def count_entry_terms(entries: DataFrame, *keep_cols: str) -> DataFrame:
        return count_terms(
            tiling.place(entries),
            [TILE_COL, *ENTRY_KEY, *keep_cols],
            _entry_text(),
            stop_words,
        )

    term_counts = count_entry_terms(
        join_per_key(catalog, corpus_sizes, ["dataset_name"]),
        "ordinal",
        "stype",
        "entries",
    )
    # Entries with a null dataset don't share a corpus, so their terms have a document frequency of 1.
    term_stats = term_counts.withColumn(
        "holders",
        greatest(count("dataset_name").over(Window.partitionBy(*term_key)), lit(1)),
    )
    if tiling.cut is not None:
        tile_counts = (
            count_entry_terms(catalog.join(tiling.cut, "dataset_name", "left_semi"))
            .groupBy(*term_key)
            .count()
        )
        totals = tile_counts.select(
            *term_key,
            F.sum("count")
            .over(Window.partitionBy("term", "dataset_name"))
            .alias("_all"),
        )
        term_stats = term_stats.join(
            tiling.place(totals).hint("merge"), term_key, "left"
        )
        term_stats = term_stats.withColumn("holders", coalesce("_all", "holders")).drop(
            "_all"
        )
    return _with_tfidf(term_stats).drop(TILE_COL)


def compute_tfidf_in_tiles(entries: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Like ``compute_tfidf``, but without shuffling terms. Each tile (``TILE_COL``) must hold all entries of its datasets."""
    dataset_window = Window.partitionBy(TILE_COL, "dataset_name")
    term_window = tile_window("term", "dataset_name")
    with_corpus_size = entries.withColumn("entries", count("*").over(dataset_window))
    term_counts = count_terms(
        with_corpus_size,
        [TILE_COL, *ENTRY_KEY, "ordinal", "stype", "entries"],
        _entry_text(),
        stop_words,
    )
    return _with_tfidf(term_counts.withColumn("holders", count("*").over(term_window)))
