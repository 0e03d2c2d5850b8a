"""A Jaccard self-join on word shingles with Bayesian candidate pruning (Satuluri and Parthasarathy, 2012).

MinHash banding generates candidate pairs. Their MinHash values are then compared incrementally, and a pair is
pruned as soon as the posterior probability that it reaches the threshold falls below a tolerance. The remaining
pairs are verified on their full shingle sets. As a result, no link is below the threshold, and the false negative
rate is approximately the tolerance.

Texts are lowercased and split on whitespace. A text shorter than the shingle size yields a single shingle. A text
without words, such as a null or empty one, is linked only to its exact duplicates.
"""

import math
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tablewright.functions.core import column
from tablewright.llm.similarity.linking import BLOCK_SIZE, link_contents
from tablewright.llm.support.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from tablewright.llm.support.frames import (
    BLOCK_BYTES,
    fingerprint,
    unique_column_name,
    text_of,
    join_by_fingerprint,
)
from tablewright.llm.support.texts import TextBlock, is_not_space
from tablewright.operators.relational.ordering import get_top_n_per_group

# Each band packs four 16-bit MinHash values into one 64-bit key.
_BAND_VALUES = 4
_STEP_VALUES = 32
_MAX_STEPS = 16
_BITSET_SHINGLES = 4096
_BITSET_PAIRS = 2048


def min_required_matches(n_compared: int, threshold: float, tolerance: float) -> int:
    """Return how many of the compared values must match for P(similarity >= threshold) to reach the tolerance.

    Under a uniform prior, m matches give a Beta(m + 1, n_compared - m + 1) posterior, whose tail is a binomial sum.
    """
    trials = n_compared + 1
    terms = (
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(n_compared)
    )
    return sum(probability < tolerance for probability in accumulate(terms))


def _jaccard(
    shingles: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of text pairs, using bitsets over the shingles found in multiple texts."""
    packed_ids = np.sort(
        np.unique(shingles, return_inverse=True)[1] * len(counts)
        + lengths_to_run_ids(counts)
    )
    shingle_ids, text_ids = np.divmod(
        packed_ids[np.diff(packed_ids, prepend=-1) > 0], len(counts)
    )
    sizes = np.bincount(text_ids, minlength=len(counts))
    is_shared = np.bincount(shingle_ids) > 1
    text_ids = text_ids[is_shared[shingle_ids]]
    bit_idx = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    overlap = np.zeros(len(left), np.int64)
    shared_count = is_shared.sum()
    for start in range(0, shared_count, _BITSET_SHINGLES):
        span = slice(*np.searchsorted(bit_idx, [start, start + _BITSET_SHINGLES]))
        has_shingle = np.zeros(
            (
                len(counts),
                min(_BITSET_SHINGLES, (shared_count - start + 63) // 64 * 64),
            ),
            bool,
        )
        has_shingle[text_ids[span], bit_idx[span] - start] = True
        bitsets = np.packbits(has_shingle, axis=1).view(np.uint64)
        for chunk in (
            slice(i, i + _BITSET_PAIRS) for i in range(0, len(left), _BITSET_PAIRS)
        ):
            overlap[chunk] += np.bitwise_count(
                bitsets[left[chunk]] & bitsets[right[chunk]]
            ).sum(axis=1, dtype=np.int32)
    return overlap / (sizes[left] + sizes[right] - overlap)


class ShingleSimilarity:
    """Matches texts with Jaccard similarity >= ``threshold`` on 64-bit hashes of their ``words``-word shingles."""

    key_type = np.dtype(np.uint64)
    block_bytes = BLOCK_BYTES

    def __init__(self, words: int = 5, threshold: float = 0.8, tolerance: float = 1e-9):
        if words < 1 or not 0 < threshold <= 1 or not 0 < tolerance < 1:
            raise ValueError(
                "Expected at least one word, a threshold in (0, 1] and a tolerance in (0, 1)"
            )
        self.words, self.threshold = words, threshold
        bands = math.log(tolerance) / math.log(
            max(1 - threshold**_BAND_VALUES, tolerance)
        )
        steps = math.ceil(bands * _BAND_VALUES / _STEP_VALUES)
        self.tables = steps * _STEP_VALUES // _BAND_VALUES
        comparison_counts = range(
            _STEP_VALUES, min(steps, _MAX_STEPS) * _STEP_VALUES + 1, _STEP_VALUES
        )
        self._fewest = [
            min_required_matches(count, threshold, tolerance)
            for count in comparison_counts
        ]

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle hashes of all texts and the shingle count per text."""
        words = TextBlock.lower_cased(texts).words(is_not_space)
        starts = words.offsets + np.arange(len(texts) + 1) * self.words
        padded = np.zeros(starts[-1] + self.words, np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes
        shingle_hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(self.words):
            shingle_hashes *= GOLDEN_RATIO_64
            shingle_hashes += padded[offset : offset + len(shingle_hashes)]
        counts = np.maximum(words.counts - self.words + 1, words.counts > 0)
        return shingle_hashes[concat_ranges(starts[:-1], counts)], counts

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles, counts = self.shingles(texts)
        hashes = mix64(shingles).astype(np.uint32)
        starts = lengths_to_offsets(counts[counts > 0])[:-1]
        multipliers = mix64(np.arange(self.tables * _BAND_VALUES)).astype(np.uint32) | 1
        minhashes = np.zeros((len(texts), len(multipliers)), np.uint32)
        minhashes[counts > 0] = np.column_stack(
            [np.minimum.reduceat(hashes * factor, starts) for factor in multipliers]
        )
        return mix64(minhashes).astype(np.uint16).view(self.key_type), counts

    def screen(self, left_keys: np.ndarray, right_keys: np.ndarray) -> np.ndarray:
        left = left_keys.view(np.uint16)
        right = right_keys.view(np.uint16)
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for step, min_matches in enumerate(self._fewest):
            span = slice(step * _STEP_VALUES, (step + 1) * _STEP_VALUES)
            matches += np.count_nonzero(
                left[candidates, span] == right[candidates, span], axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def verify(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        shingles, counts = self.shingles(texts)
        offsets = lengths_to_offsets(counts)
        max_right = np.maximum.accumulate(right)
        similar = np.zeros(len(left), bool)
        # Process ranges of texts that no pair connects separately, to keep the bitsets narrow.
        for start, stop in pairwise(
            [*np.flatnonzero(left > np.append(-1, max_right)[:-1]), len(left)]
        ):
            first, end = left[start], max_right[stop - 1] + 1
            group = shingles[offsets[first] : offsets[end]], counts[first:end]
            similar[start:stop] = (
                _jaccard(*group, left[start:stop] - first, right[start:stop] - first)
                >= self.threshold
            )
        return similar


def _link_texts(
    docs: DataFrame,
    similarity: ShingleSimilarity | None,
    key: str,
    text: str,
    block_members: int,
) -> DataFrame:
    content_df = docs.select(column(key).alias("id"), text_of(text).alias("content"))
    return link_contents(content_df, similarity or ShingleSimilarity(), block_members)


def with_similarity_clusters(
    docs: DataFrame,
    similarity: ShingleSimilarity | None = None,
    key: str = "doc_id",
    text: str = "text",
    block_members: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``class_id`` (smallest key in the connected component) and ``n_links`` (count of directly linked rows).

    Duplicate rows are linked to each other. A null key is used as the cluster ID only if the cluster has no other key.
    """

    def derive_columns(link_info: Column) -> dict[str, Column]:
        return {
            "class_id": coalesce(link_info["class_id"], column(key)),
            "n_links": coalesce(link_info["n_links"], lit(0)),
        }

    return join_by_fingerprint(
        docs,
        text_of(text),
        _link_texts(docs, similarity, key, text, block_members),
        derive_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per cluster: the one with the smallest key, breaking ties by row hash."""
    link_col = unique_column_name(docs, "_class")
    rank_col = unique_column_name(docs, "_place")
    links_df = _link_texts(docs, similarity, key, text, BLOCK_SIZE).drop(
        "class_id", "n_links"
    )
    joined = join_by_fingerprint(
        docs, text_of(text), links_df, lambda info: {link_col: info}
    )
    link_info = col(link_col)
    canonical = joined.filter(
        link_info.isNull()
        | link_info["leads"] & link_info["first_id"].eqNullSafe(column(key))
    )
    has_duplicates = coalesce(link_info["copies"] > 1, lit(False))
    tie_breaker = xxhash64(struct(*map(column, docs.columns)).cast("string"))
    deduplicated = get_top_n_per_group(
        canonical.filter(has_duplicates),
        [fingerprint(text_of(text))],
        [tie_breaker],
        1,
        rank_col,
    )
    return (
        canonical.filter(~has_duplicates)
        .union(deduplicated.drop(rank_col))
        .drop(link_col)
    )
