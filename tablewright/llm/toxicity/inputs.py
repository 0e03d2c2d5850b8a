"""Input features. Each word is represented by a word embedding and the sum of its byte n-gram embeddings."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.support.arrays import (
    HashTable,
    hash_slices,
    lengths_to_run_ids,
    concat_ranges,
    chunk_by_cost,
)
from tablewright.llm.support.frames import BLOCK_BYTES
from tablewright.llm.support.texts import TextBlock, is_alphanumeric

NGRAM_BYTES = 6

# Rate differences with a smaller G statistic are treated as noise. About 1 in 2,000 features reaches it by chance.
_SIGNIFICANCE_THRESHOLD = 12.0


@dataclass(frozen=True)
class Wording:
    """Word and n-gram features for a batch of lower-cased texts. ``tokens`` indexes into the distinct ``words``.

    ``grams`` holds the hashed byte n-grams of the distinct words, and ``gram_counts`` the number per word. A word's
    first and last n-grams are one byte shorter, which marks the word boundaries.
    """

    tokens: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    gram_counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Wording":
        block = TextBlock.lower_cased(texts)
        words = block.words(is_alphanumeric)
        encoded = pc.dictionary_encode(pa.array(words.hashes))
        tokens = encoded.indices.to_numpy()
        occurrence_indices = np.empty(len(encoded.dictionary), np.intp)
        occurrence_indices[tokens] = np.arange(len(tokens))
        starts = words.starts[occurrence_indices]
        ends = words.ends[occurrence_indices]
        counts = np.maximum(ends - starts + 3 - NGRAM_BYTES, 1)
        word_ids = lengths_to_run_ids(counts)
        pos = concat_ranges(starts - 1, counts)
        ngrams = hash_slices(
            block.data,
            np.maximum(pos, starts[word_ids]),
            np.minimum(pos + NGRAM_BYTES, ends[word_ids]),
        )
        return cls(
            tokens,
            words.offsets,
            encoded.dictionary.to_numpy(),
            ngrams + (pos < starts[word_ids]),
            counts,
        )

    def texts_by_class(self, labels: np.ndarray) -> np.ndarray:
        """Return each distinct word's document frequency in clean and in toxic texts."""
        pairs = np.sort(
            self.tokens.astype(np.int64) * len(labels)
            + lengths_to_run_ids(np.diff(self.offsets))
        )
        word_ids, text_ids = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], len(labels)
        )
        return np.bincount(
            2 * word_ids + labels[text_ids], minlength=2 * len(self.words)
        ).reshape(-1, 2)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, inverse = np.unique(keys, return_inverse=True)
    return distinct, np.column_stack(
        [np.bincount(inverse, col, len(distinct)) for col in counts.T]
    ).astype(np.int32)


def _select_top_features(
    keys: np.ndarray, counts: np.ndarray, max_features: int
) -> tuple[HashTable, np.ndarray]:
    """Select the top features by G statistic and by frequency.

    Return a lookup from feature to embedding row, and each row's shrunk log ratio. Unselected features map to row 0.
    """
    priors = (counts.sum(axis=0) + 1) / (counts.sum() + 2)
    totals = counts.sum(axis=1)
    g_stats = 2 * (
        counts * np.log(np.maximum(counts, 1) / np.outer(totals, priors))
    ).sum(axis=1)
    top = np.union1d(
        *[
            np.argsort(-metric, kind="stable")[: max_features // 2]
            for metric in (g_stats, totals)
        ]
    )
    clean, toxic = (counts[top] / priors + 1).T
    log_ratios = np.log(toxic / clean) * (
        1 - _SIGNIFICANCE_THRESHOLD / np.maximum(g_stats[top], _SIGNIFICANCE_THRESHOLD)
    )
    return HashTable(keys[top], np.arange(1, len(top) + 1)), np.append(0, log_ratios)


def select_features(
    texts: pa.Array, labels: np.ndarray, max_features: int
) -> list[tuple[HashTable, np.ndarray]]:
    """Select up to ``max_features`` words and as many n-grams, with the log ratios that initialise their embeddings.

    Each log ratio compares a feature's rate in toxic and clean texts, and is shrunk towards 0 the less significant
    it is. This initialisation lets the network learn from few labelled texts, where a random one would overfit.
    """
    words, ngrams = [], []
    for block in chunk_by_cost(TextBlock.of(texts).lengths, BLOCK_BYTES):
        wording = Wording.of(texts[block])
        doc_freqs = wording.texts_by_class(labels[block])
        words.append((wording.words, doc_freqs))
        ngrams.append(
            _sum_by_key(
                wording.grams, np.repeat(doc_freqs, wording.gram_counts, axis=0)
            )
        )
    return [
        _select_top_features(
            *_sum_by_key(*map(np.concatenate, zip(*parts, strict=True))), max_features
        )
        for parts in (words, ngrams)
    ]
