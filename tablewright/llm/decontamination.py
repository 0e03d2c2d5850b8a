"""Benchmark decontamination using spaced-seed hashing (based on Ma, Tromp and Li, 2002).

A text overlaps a benchmark item if at least ``MIN_MATCHING_WORDS`` of ``WINDOW_WORDS`` consecutive words match
position by position. This catches both a verbatim copy of 13 words and a passage with every fifth word replaced.
Shorter items require the same fraction of their words, rounded up. Items with fewer than ``MIN_FUZZY_MATCH_WORDS``
words must match in full and have at least ``MIN_CHARACTERS`` alphanumeric characters. Words are alphanumeric runs,
except that each Chinese or Japanese character counts as one word; case, punctuation and whitespace are ignored.

A seed is a hash of the words at the 1 positions of a mask. Training seeds are prefiltered with a fixed-size Bloom
filter of the benchmark seeds and then joined with those seeds, and the words around each hit are compared.
Only passages containing a candidate seed are shuffled, and the benchmark may be of any size.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tablewright.functions.core import column, evaluate_once
from tablewright.llm.support.arrays import (
    GOLDEN_RATIO_64,
    hash_slices,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_sums,
)
from tablewright.llm.support.frames import (
    fingerprint,
    unique_column_name,
    text_of,
    join_by_fingerprint,
    with_kernel_columns,
)
from tablewright.llm.support.texts import TextBlock, Words, is_alphanumeric
from tablewright.operators.relational.joins import materialize_lookup
from tablewright.session import materialize

WINDOW_WORDS = 16
MIN_MATCHING_WORDS = 13
MIN_FUZZY_MATCH_WORDS = 8
MIN_CHARACTERS = 16

# For any three substitutions in a window, at least one of these masks fits at an offset that avoids all three.
SEED_MASKS = ("1111111", "1110100111", "111001010011", "11010001000111")

# Masks for shorter items, keyed by the number of substitutions allowed: one for 8+ words, two for 11+ words.
_SHORT_SEED_MASKS = {1: ("11111", "111011"), 2: ("111101", "110010011")}

# Alternating start and end code points of the kana and ideograph ranges, which are written without spaces.
_UNSPACED_SCRIPT_BOUNDS = np.array(
    [0x3040, 0x3100, 0x3400, 0xA000, 0xF900, 0xFB00, 0xFF66, 0xFFA0, 0x20000, 0x40000]
)

_PASSAGE_WORDS = 64
_PASSAGES_SCHEMA = "stretches array<struct<first: int, words: array<long>, seeds: array<struct<at: int, seed: long>>>>"


class _SeedBloomFilter:
    """A Bloom filter that sets three bits of one 64-bit word per seed. Uses at most 16 MB."""

    _BIT_SHIFTS = (40, 46, 52)
    _MOST_WORDS = 1 << 21

    def __init__(self, seeds: DataFrame):
        size = min(1 << seeds.count().bit_length() + 2, self._MOST_WORDS)
        bits = " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in self._BIT_SHIFTS
        )
        slots, words = (
            seeds.groupBy(col("seed").bitwiseAND(size - 1))
            .agg(bit_or(expr(bits)))
            .toArrow()
            .columns
        )
        self._words = np.zeros(size, np.int64)
        self._words[slots.to_numpy()] = words.to_numpy()

    def __call__(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may occur in the benchmark."""
        words = self._words[seeds & (len(self._words) - 1)]
        candidates = np.flatnonzero(words)
        for shift in self._BIT_SHIFTS:
            candidates = candidates[
                words[candidates] >> (seeds[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates


def _compute_seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed at every word position where the full mask fits."""
    count = max(len(hashes) - len(mask) + 1, 0)
    seeds = np.full(count, int(mask, 2), np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            seeds *= GOLDEN_RATIO_64
            seeds += hashes[offset : offset + count]
    return mix64(seeds).view(np.int64)


def _required_matches(n_words: int) -> int:
    """Return the number of matching words required to overlap an item of this length."""
    return (
        n_words
        if n_words < MIN_FUZZY_MATCH_WORDS
        else -(-min(n_words, WINDOW_WORDS) * MIN_MATCHING_WORDS // WINDOW_WORDS)
    )


def get_seed_masks(n_words: int) -> tuple[str, ...]:
    """Return masks that together detect every overlap with an item of this length."""
    if n_words < MIN_FUZZY_MATCH_WORDS:
        return ("1" * n_words,)
    return (
        SEED_MASKS
        if n_words >= WINDOW_WORDS
        else _SHORT_SEED_MASKS[n_words - _required_matches(n_words)]
    )


def _words(block: TextBlock) -> Words:
    words = block.words(is_alphanumeric)
    char_starts = np.flatnonzero(block.data >= 0xE3)
    if not len(char_starts):
        return words
    is_unspaced = block.classify(
        lambda code_points: is_alphanumeric(code_points)
        & (np.digitize(code_points, _UNSPACED_SCRIPT_BOUNDS) % 2 == 1)
    )
    char_starts = char_starts[is_unspaced[char_starts]]
    splits = np.union1d(
        char_starts, char_starts + 3 + (block.data[char_starts] >= 0xF0)
    )
    splits = splits[
        np.searchsorted(words.starts, splits)
        > np.searchsorted(words.ends, splits, "right")
    ]
    starts = np.sort(np.append(words.starts, splits))
    ends = np.sort(np.append(words.ends, splits))
    return Words(
        starts,
        ends,
        hash_slices(block.data, starts, ends),
        np.searchsorted(starts, block.offsets),
    )


def _extract_item_passages(texts: pa.Array) -> list[pa.Array]:
    """Extract each benchmark item's passages, with all seeds from the masks for its length."""
    block = TextBlock.lower_cased(texts)
    words = _words(block)
    char_offsets = lengths_to_offsets(block.data & 0xC0 != 0x80)
    char_counts = run_sums(
        char_offsets[words.ends] - char_offsets[words.starts], words.offsets
    )
    sizes = np.minimum(words.counts, WINDOW_WORDS) * (
        (words.counts >= MIN_FUZZY_MATCH_WORDS) | (char_counts >= MIN_CHARACTERS)
    )
    item_size_by_word = np.repeat(sizes, words.counts)

    def select_seeds(mask: str, seeds: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            np.take(
                [mask in get_seed_masks(size) for size in range(WINDOW_WORDS + 1)],
                item_size_by_word[: len(seeds)],
            )
        )

    return _extract_seeded_passages(
        words, np.unique(sizes[sizes > 0]).tolist(), select_seeds
    )


def _extract_text_passages(
    sizes: Sequence[int], passing: _SeedBloomFilter, texts: pa.Array
) -> list[pa.Array]:
    return _extract_seeded_passages(
        _words(TextBlock.lower_cased(texts)), sizes, lambda _, seeds: passing(seeds)
    )


def _extract_seeded_passages(
    words: Words, sizes: Sequence[int], select_seeds: Callable
) -> list[pa.Array]:
    """Extract each text's passages with a selected seed for these item sizes, padded by one window on each side."""
    text_ids = lengths_to_run_ids(words.counts)
    hits_by_mask = [np.zeros((2, 0), np.int64)]
    for mask in sorted({mask for size in sizes for mask in get_seed_masks(size)}):
        seeds = _compute_seeds(words.hashes, mask)
        positions = select_seeds(mask, seeds)
        positions = positions[
            text_ids[positions] == text_ids[positions + len(mask) - 1]
        ]
        hits_by_mask.append(np.stack([positions, seeds[positions]]))
    hits = np.concatenate(hits_by_mask, axis=1)
    positions, seeds = hits[:, np.argsort(hits[0], kind="stable")]
    positions_in_text = positions - words.offsets[text_ids[positions]]
    chunk_starts, seed_counts = np.unique(
        positions - positions_in_text % _PASSAGE_WORDS, return_counts=True
    )
    text_starts = words.offsets[text_ids[chunk_starts]]
    text_ends = words.offsets[text_ids[chunk_starts] + 1]
    starts = np.maximum(chunk_starts - WINDOW_WORDS, text_starts)
    lengths = (
        np.minimum(chunk_starts + _PASSAGE_WORDS + WINDOW_WORDS, text_ends) - starts
    )
    seed_structs = pa.StructArray.from_arrays(
        [positions_in_text, seeds], ["at", "seed"]
    )
    fields = {
        "first": starts - text_starts,
        "words": pa.ListArray.from_arrays(
            lengths_to_offsets(lengths),
            words.hashes[concat_ranges(starts, lengths)].view(np.int64),
        ),
        "seeds": pa.ListArray.from_arrays(
            lengths_to_offsets(seed_counts), seed_structs
        ),
    }
    passages = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return [
        pa.ListArray.from_arrays(np.searchsorted(chunk_starts, words.offsets), passages)
    ]


def _build_passages(
    df: DataFrame, key: Column, text_col: str, kernel: Callable
) -> DataFrame:
    keyed_df = df.select(key.alias("key"), text_of(text_col).alias("text"))
    passages_df = with_kernel_columns(keyed_df, col("text"), kernel, _PASSAGES_SCHEMA)
    return materialize(passages_df.select("key", inline("stretches")).distinct())


def _verify_alignments(candidates_df: DataFrame) -> DataFrame:
    """Compare passage pairs at their alignment offset and return the span of the windows with enough matching words."""
    shift = col("first") - col("diagonal") - col("item_first")
    match_positions = transform(
        "words",
        lambda word, i: when(word == get("item_words", i + shift), col("first") + i),
    )
    lookahead = lit([_required_matches(size) - 1 for size in range(WINDOW_WORDS + 1)])[
        least(lit(WINDOW_WORDS), F.size("item_words"))
    ]
    spans = transform(
        "equal", lambda start, i: array(start, get("equal", i + lookahead) + 1)
    )
    return (
        candidates_df.withColumn("equal", evaluate_once(array_compact(match_positions)))
        .select(
            "key",
            "item_id",
            explode(
                F.filter(spans, lambda span: span[1] - span[0] <= WINDOW_WORDS)
            ).alias("span"),
        )
        .groupBy(col("key").alias("fingerprint"), "item_id")
        .agg(F.min(col("span")[0]).alias("start"), F.max(col("span")[1]).alias("end"))
    )


def _find_overlaps_by_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str,
    item_id_col: str,
    item_text_col: str,
) -> DataFrame:
    item_passages_df = _build_passages(
        benchmark,
        struct(column(item_id_col).alias("id")),
        item_text_col,
        _extract_item_passages,
    )
    items_df = item_passages_df.toDF("item_id", "item_first", "item_words", "seeds")
    sizes = [
        size
        for (size,) in items_df.select(least(lit(WINDOW_WORDS), F.size("item_words")))
        .distinct()
        .collect()
    ]
    item_seeds_df = materialize_lookup(
        items_df.select(
            "item_id", "item_first", inline("seeds").alias("item_at", "seed")
        )
    )
    kernel = partial(_extract_text_passages, sizes, _SeedBloomFilter(item_seeds_df))
    doc_passages_df = _build_passages(
        docs, fingerprint(text_of(text_col)), text_col, kernel
    )
    candidates_df = (
        doc_passages_df.select("key", "first", inline("seeds"))
        .join(item_seeds_df, "seed")
        .select(
            "key",
            "first",
            "item_id",
            "item_first",
            (col("at") - col("item_at")).alias("diagonal"),
        )
        .distinct()
        .join(doc_passages_df.drop("seeds").hint("merge"), ["key", "first"])
        .join(materialize_lookup(items_df.drop("seeds")), ["item_id", "item_first"])
    )
    overlap = struct(col("item_id.id").alias("item_id"), "start", "end")
    return (
        _verify_alignments(candidates_df)
        .groupBy("fingerprint")
        .agg(sort_array(collect_list(overlap)).alias("overlaps"))
    )


def with_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add an ``overlaps`` column with each matched item's id and the word range from its first to last overlap.

    The array is empty for uncontaminated, empty or null text, and for all rows if the benchmark is empty. Items with
    fewer than ``MIN_FUZZY_MATCH_WORDS`` words and fewer than ``MIN_CHARACTERS`` alphanumeric characters are ignored,
    because they could match by chance. Item ids may be null.
    """
    overlaps_df = _find_overlaps_by_text(
        docs, benchmark, text_col, item_id_col, item_text_col
    )
    empty_array = array().cast(overlaps_df.schema["overlaps"].dataType)
    return join_by_fingerprint(
        docs,
        text_of(text_col),
        overlaps_df,
        lambda match: {"overlaps": coalesce(match["overlaps"], empty_array)},
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Drop rows that overlap the benchmark, as defined by ``with_overlaps``. Other rows are returned unchanged."""
    overlaps_df = _find_overlaps_by_text(
        docs, benchmark, text_col, item_id_col, item_text_col
    )
    is_clean_col = unique_column_name(docs, "_clean")
    counts_df = overlaps_df.select("fingerprint", F.size("overlaps").alias("items"))
    return (
        join_by_fingerprint(
            docs,
            text_of(text_col),
            counts_df,
            lambda match: {is_clean_col: match.isNull()},
        )
        .filter(is_clean_col)
        .drop(is_clean_col)
    )
