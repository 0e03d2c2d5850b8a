"""Substring joins implemented with equi-joins instead of a cross join.

Each search string (``needle``) is indexed by a blocking key, its anchor, which is a prefix of its longest word.
A text can only contain the needle if one of its words contains the anchor. Anchors are precomputed for common
words and computed on the fly for rare ones. Candidates are then verified against the full text, so the result
is exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    isnotnull,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from tablewright.functions.text import extract_matches, words
from tablewright.operators.relational.joins import materialize_lookup
from tablewright.operators.relational.tiles import TILE_COL, Tiling
from tablewright.session import repartition_by_keys, materialize

COMMON_WORDS = 1 << 15
_COMMON_WORD_LENGTH = 64
_ANCHOR_LENGTHS = (32, 16, 8, 4, 3, 2, 1)


def _anchor(word: Column) -> Column:
    """Return the longest prefix of ``word`` whose length is in ``_ANCHOR_LENGTHS``.

    A whitespace-only needle gets an empty anchor, making it a candidate for every text.
    """
    prefixes = [
        when(F.length(word) >= length, word.substr(1, length))
        for length in _ANCHOR_LENGTHS
    ]
    return coalesce(*prefixes, lit(""))


def _candidate_anchors(word: Column) -> Column:
    ngrams = concat(
        *[
            extract_matches(word, f"(?=(.{{{length}}})).", 1)
            for length in _ANCHOR_LENGTHS
        ]
    )
    return when(word == "", array(word)).otherwise(array_distinct(ngrams))


def with_anchors(needles: DataFrame) -> DataFrame:
    """Add each ``needle``'s anchor hash for ``substring_join``. Null and empty needles are dropped and never match."""
    words_with_length = transform(
        words("needle"), lambda word: struct(F.length(word), word.alias("word"))
    )
    return (
        needles.filter(col("needle") != "")
        .withColumn("_anchor", array_max(words_with_length)["word"])
        .withColumn("_anchor", xxhash64(_anchor(col("_anchor"))))
    )


def build_substring_index(needles: DataFrame) -> DataFrame:
    return materialize(with_anchors(needles))


def _explode_words() -> Column:
    return explode(array_union(words("text"), array(lit("")))).alias("_word")


def get_distinct_anchors(index: DataFrame) -> DataFrame:
    return materialize_lookup(index.select("_anchor").distinct())


def precompute_common_word_anchors(texts: DataFrame, used: DataFrame) -> DataFrame:
    """Map the most frequent words in ``texts`` to their n-grams that match an anchor in ``used``.

    ``used`` is the output of ``get_distinct_anchors``. This lookup is only an optimization and does not affect
    matches, so it is capped to stay small enough to broadcast regardless of vocabulary size.
    """
    counts = (
        texts.select(_explode_words())
        .filter(F.length("_word") <= _COMMON_WORD_LENGTH)
        .groupBy("_word")
        .count()
    )
    return materialize_lookup(
        repartition_by_keys(
            counts.orderBy(desc("count"), "_word").limit(COMMON_WORDS), "_word"
        )
        .select("_word", explode(_candidate_anchors(col("_word"))).alias("_piece"))
        .join(used, xxhash64("_piece") == col("_anchor"), "left")
        .groupBy("_word")
        .agg(collect_list(when(isnotnull("_anchor"), col("_piece"))).alias("_pieces"))
    )


def substring_join(
    texts: DataFrame,
    index: DataFrame,
    group_col: str,
    id_col: str,
    tiling: Tiling | None = None,
    common_anchors: DataFrame | None = None,
    whole_words: bool = False,
) -> DataFrame:
    """Join each text to the needles it contains within its group, returning ``id_col`` and the needle's columns.

    ``texts`` must have a ``text`` column and one row per ``group_col`` and ``id_col``. If its ``tiling`` is given,
    the result keeps ``TILE_COL`` and stays partitioned by it. An input that has ``TILE_COL`` is assumed to be
    partitioned already. Pass the output of ``precompute_common_word_anchors`` for the two inputs as
    ``common_anchors`` to avoid recomputing it.

    Set ``whole_words`` only if every needle begins and ends with whitespace. Its anchor must then equal the anchor
    of a whole word in the text, so n-gram generation and the common-word lookup are skipped.
    """
    if tiling is None:
        tiling = Tiling.of(texts, group_col, id_col)
        return substring_join(
            texts, index, group_col, id_col, tiling, common_anchors, whole_words
        ).drop(TILE_COL)
    tiled_texts = (texts if TILE_COL in texts.columns else tiling.place(texts)).select(
        TILE_COL, group_col, id_col, "text"
    )
    tokens = tiled_texts.select(TILE_COL, group_col, id_col, _explode_words())
    if whole_words:
        ngrams = tokens.withColumn("_piece", _anchor(col("_word")))
    else:
        if common_anchors is None:
            common_anchors = precompute_common_word_anchors(
                texts, get_distinct_anchors(index)
            )
        joined = tokens.join(common_anchors, "_word", "left")
        ngrams = joined.withColumn(
            "_piece", explode(coalesce("_pieces", _candidate_anchors(col("_word"))))
        )
    anchors = ngrams.select(
        TILE_COL, group_col, id_col, xxhash64("_piece").alias("_anchor")
    ).distinct()
    return (
        tiling.join(anchors, index, ["_anchor"])
        .join(tiled_texts.hint("merge"), [id_col, TILE_COL, group_col])
        .filter(col("text").contains(col("needle")))
        .drop("_anchor", "text")
    )
