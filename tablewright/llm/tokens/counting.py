"""Map-side token counting with a two-tier lookup. Pre-tokens are never shuffled.

The first tier is a broadcast hash table with the token counts of frequent pre-tokens. Misses fall through to a
cache in each Python worker, and only cache misses are encoded. Both tiers have a fixed size and are keyed by a
64-bit hash of the pre-token.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tablewright.llm.support.arrays import (
    HashTable,
    hash_slices,
    run_sums,
    chunk_by_cost,
)
from tablewright.llm.support.frames import BLOCK_BYTES, text_of, with_kernel_columns
from tablewright.llm.support.texts import TextBlock
from tablewright.llm.support.training import sample_balanced_excerpts
from tablewright.llm.tokens.pretokens import pretoken_bounds
from tablewright.llm.tokens.vocabulary import Vocabulary


def _pretokenize(block: TextBlock, vocabulary: Vocabulary) -> TextBlock:
    return TextBlock(block.data, pretoken_bounds(block, vocabulary.classes))


def _hash_pretokens(pretokens: TextBlock) -> np.ndarray:
    return hash_slices(pretokens.data, pretokens.offsets[:-1], pretokens.offsets[1:])


def build_token_count_table(
    texts: pa.Array, vocabulary: Vocabulary, max_entries: int
) -> HashTable:
    """Build a lookup table of token counts for the most frequent pre-tokens in ``texts``."""
    blocks = (
        TextBlock.of(texts[chunk])
        for chunk in chunk_by_cost(TextBlock.of(texts).lengths, BLOCK_BYTES)
    )
    pretokens = pa.chunked_array(
        [_pretokenize(block, vocabulary).to_arrow() for block in blocks],
        pa.large_binary(),
    )
    distinct, frequencies = pretokens.value_counts().flatten()
    most_frequent = distinct.take(
        np.argsort(-frequencies.to_numpy(), kind="stable")[:max_entries]
    )
    return HashTable(
        _hash_pretokens(TextBlock.of(most_frequent)),
        vocabulary.encode(most_frequent)[1].astype(np.int32),
    )


class _TwoTierCounter:
    """Token counting kernel. Each worker's copy has its own direct-mapped cache, where collisions evict old entries."""

    def __init__(
        self, vocabulary: Vocabulary, count_table: HashTable, cache_entries: int
    ):
        self._vocabulary = vocabulary
        self._frequent = count_table
        self._cache_entries = cache_entries
        self._cache = None

    def _through_cache(self, pretokens: pa.Array, hashes: np.ndarray) -> np.ndarray:
        if self._cache is None:
            self._cache = np.zeros((self._cache_entries, 2), np.uint64)
        slots = hashes % self._cache_entries
        cached_hashes, token_counts = self._cache[slots].T
        misses = np.flatnonzero(cached_hashes != hashes)
        token_counts[misses] = self._vocabulary.encode(pretokens.take(misses))[1]
        self._cache[slots[misses]] = np.column_stack(
            [hashes[misses], token_counts[misses]]
        )
        return token_counts

    def _count_ordinary(self, block: TextBlock) -> np.ndarray:
        pretokens = _pretokenize(block, self._vocabulary)
        hashes = _hash_pretokens(pretokens)
        token_counts = self._frequent.get(hashes)
        misses = np.flatnonzero(token_counts == 0)
        token_counts[misses] = self._through_cache(
            pretokens.to_arrow().take(misses), hashes[misses]
        )
        return run_sums(token_counts, np.searchsorted(pretokens.offsets, block.offsets))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        block = TextBlock.of(texts)
        special_tokens = sorted(self._vocabulary.specials, key=len, reverse=True)
        if not special_tokens:
            return block.lengths, self._count_ordinary(block)
        segments = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, special_tokens))
        )
        counts_with_special = self._count_ordinary(TextBlock.of(segments.flatten())) + 1
        return (
            block.lengths,
            run_sums(counts_with_special, segments.offsets.to_numpy()) - 1,
        )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    table_entries: int = 1 << 16,
    cache_entries: int = 1 << 20,
    sample_rows: int = 2000,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text. Both are 0 for null or empty text.

    No BOS or EOS token is added, and a special token inside a text counts as one token. The broadcast table is built
    from excerpts of at most ``sample_rows`` texts. The sample, table and cache sizes affect only performance, never
    the counts.
    """
    sample, _ = sample_balanced_excerpts(
        docs, text_of(text), lit(0), sample_rows, chars=4000
    )
    counter = _TwoTierCounter(
        vocabulary,
        build_token_count_table(sample, vocabulary, table_entries),
        cache_entries,
    )
    return with_kernel_columns(
        docs, text_of(text), counter, "n_bytes long, n_tokens long"
    )
