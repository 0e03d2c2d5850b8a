"""Language identification with a byte-level convolutional neural network.

Filters two, three and four bytes wide slide over a fixed-length window of the lower-cased text. Their activations
are max-pooled, and a softmax layer converts them to language probabilities. A text's probabilities are the
mean over all its windows, weighted by letter count.

A softmax can only choose among the training languages. A window is therefore rejected as out-of-distribution if its
fraction of known n-grams is far below the typical fraction for held-out excerpts of its language.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablewright.functions.core import column
from tablewright.llm.support.arrays import (
    HashTable,
    mix64,
    lengths_to_run_ids,
    run_sums,
)
from tablewright.llm.support.frames import (
    unique_column_name,
    text_of,
    with_kernel_columns,
)
from tablewright.llm.support.texts import TextBlock, Windows
from tablewright.llm.support.training import Adam, sample_balanced_excerpts, softmax

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_CONV_POSITIONS = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
_PADDING = ord(" ")
_CHUNK_WINDOWS = 512
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.03
_NGRAM_BYTES = 4

# A window may span two languages or contain names and code, so require only this fraction of the typical known rate.
_MIN_KNOWN_FRACTION = 0.75


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data - np.uint8(ord("a")) < 26) | (data >= 0x80)


def _hash_ngrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the end position and hash of each byte 4-gram within a word, counting each word boundary as a byte."""
    letters = block.data * _is_letter(block.data)
    padded = np.insert(letters, np.repeat(block.offsets, _NGRAM_BYTES - 1), 0)
    ngrams = np.ndarray(len(padded) - _NGRAM_BYTES + 1, "<u4", padded, strides=(1,))
    ngrams = ngrams[
        np.arange(len(letters)) + (_NGRAM_BYTES - 1) * lengths_to_run_ids(block.lengths)
    ]
    positions = np.flatnonzero((ngrams & 0xFF00 != 0) & (ngrams & 0xFF0000 != 0))
    return positions, mix64(ngrams[positions])


@dataclass(frozen=True)
class _Spellings:
    """Vocabulary of n-grams seen in at least two training excerpts, with its median coverage for each language."""

    familiar: HashTable
    usual: np.ndarray

    @classmethod
    def fit(
        cls, block: TextBlock, targets: np.ndarray, num_languages: int
    ) -> "_Spellings":
        """Build the vocabulary. Coverage is leave-one-out: an n-gram is known if two other excerpts contain it."""
        positions, hashes = _hash_ngrams(block)
        text_ids, (distinct, ngram_ids) = lengths_to_run_ids(block.lengths)[
            positions
        ], np.unique(hashes, return_inverse=True)
        pairs = np.sort(ngram_ids << 32 | text_ids)
        doc_freqs = np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] >> 32)
        ngram_counts = np.bincount(text_ids, minlength=len(block))
        coverage = np.bincount(
            text_ids, doc_freqs[ngram_ids] > 2, len(block)
        ) / np.maximum(ngram_counts, 1)
        by_language = [
            coverage[(targets == lang_id) & (ngram_counts > 0)]
            for lang_id in range(num_languages)
        ]
        medians = [np.median(values) if len(values) else 0 for values in by_language]
        vocab = distinct[doc_freqs > 1]
        return cls(HashTable(vocab, np.ones(len(vocab), np.uint8)), np.array(medians))

    def marks(self, block: TextBlock) -> np.ndarray:
        """Return a flag for each byte: 2 if a known n-gram ends there, 1 if an unknown one does, otherwise 0."""
        (positions, hashes), flags = _hash_ngrams(block), np.zeros(
            len(block.data), np.uint8
        )
        flags[positions] = 1 + self.familiar.get(hashes)
        return flags

    def recognises(self, flags: np.ndarray, probs: np.ndarray) -> np.ndarray:
        """Return whether each window has enough known n-grams, with a tolerance of two standard errors."""
        count = (flags > 0).sum(axis=0)
        min_rate = _MIN_KNOWN_FRACTION * (probs @ self.usual)
        return (flags == 2).sum(axis=0) >= np.floor(
            count * min_rate - 2 * np.sqrt(count * min_rate * (1 - min_rate))
        )


def _sample_windows(
    block: TextBlock, rows: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample one window from each selected text. Many are truncated so the model also learns short texts."""
    target_lengths = np.minimum(
        np.exp2(rng.uniform(3, 8, len(rows))).astype(int), WINDOW_BYTES
    )
    lengths = np.minimum(target_lengths, block.lengths[rows])
    starts = block.offsets[rows] + rng.integers(block.lengths[rows] - lengths + 1)
    return Windows(starts, lengths, np.arange(len(rows) + 1)).read(
        block.data, slice(None), WINDOW_BYTES, _PADDING
    )


def gradients(
    weights: dict[str, np.ndarray], windows: np.ndarray, targets: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute gradients of the mean cross-entropy loss. ``windows`` is a byte matrix with one column per window."""
    activations = sum(
        weights["taps"][tap].take(windows[tap : tap + _CONV_POSITIONS], axis=0)
        for tap in range(_MAX_FILTER_WIDTH)
    )
    examples = np.arange(len(targets))
    max_pos = activations.argmax(axis=0)
    pooled = np.maximum(activations.max(axis=0) + weights["bias"], 0)
    d_logits = softmax(pooled @ weights["output"] + weights["intercept"])
    d_logits[examples, targets] -= 1
    d_logits /= len(targets)
    d_pool = d_logits @ weights["output"].T * (pooled > 0)
    d_taps = np.zeros_like(weights["taps"])
    for tap in range(_MAX_FILTER_WIDTH):
        np.add.at(
            d_taps[tap],
            (windows[max_pos + tap, examples[:, None]], np.arange(pooled.shape[1])),
            d_pool,
        )
    return {
        "taps": d_taps,
        "bias": d_pool.sum(axis=0),
        "output": pooled.T @ d_logits,
        "intercept": d_logits.sum(axis=0),
    }


@dataclass(frozen=True)
class LanguageIdentifier:
    """Byte-level CNN classifier. ``weights["taps"][k, b, f]`` is the weight of byte b at offset k of filter f."""

    languages: list[str]
    weights: dict[str, np.ndarray]
    spellings: _Spellings | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        label_col: str = "lang",
        sample_rows: int = 8000,
        filters_per_width: int = 16,
        steps: int = 400,
    ) -> "LanguageIdentifier":
        """Train on excerpts of at most ``sample_rows`` texts, balanced across the non-null labels."""
        texts, labels = sample_balanced_excerpts(
            docs,
            text_of(text_col),
            column(label_col).cast("string"),
            sample_rows,
            chars=512,
        )
        languages, targets = np.unique(labels, return_inverse=True)
        rng = np.random.default_rng(0)
        widths = np.repeat(FILTER_WIDTHS, filters_per_width)
        tap_mask = np.arange(_MAX_FILTER_WIDTH)[:, None, None] < widths
        weights = {
            "taps": 0.05
            * rng.standard_normal((_MAX_FILTER_WIDTH, 256, len(widths)), np.float32)
            * tap_mask,
            "bias": np.zeros(len(widths), np.float32),
            "output": 0.1
            * rng.standard_normal((len(widths), len(languages)), np.float32),
            "intercept": np.zeros(len(languages), np.float32),
        }
        block = TextBlock.lower_cased(texts)
        optimiser = Adam(weights)
        for step in range(steps if len(languages) > 1 else 0):
            rows = rng.integers(len(block), size=_BATCH_WINDOWS)
            grads = gradients(weights, _sample_windows(block, rows, rng), targets[rows])
            grads["taps"] *= tap_mask
            optimiser.step(grads, _LEARNING_RATE * (1 - step / steps))
        return cls(
            languages.tolist(),
            weights,
            _Spellings.fit(block, targets, len(languages)) if labels else None,
        )

    @cached_property
    def _pair_tables(self) -> list[np.ndarray]:
        """Summed weights of adjacent taps for every byte pair, which reduce a convolution to two table lookups."""
        taps = self.weights["taps"]
        return [
            (taps[tap, :, None] + taps[tap + 1]).reshape(1 << 16, -1) for tap in (0, 2)
        ]

    def window_probabilities(self, windows: np.ndarray) -> np.ndarray:
        (left_table, right_table), pairs = (
            self._pair_tables,
            windows[:-1].astype(np.intp) << 8 | windows[1:],
        )
        max_activations = np.full(
            (windows.shape[1], left_table.shape[1]), -np.inf, left_table.dtype
        )
        for pos in range(_CONV_POSITIONS):
            activations = left_table.take(pairs[pos], axis=0)
            activations += right_table.take(pairs[pos + 2], axis=0)
            np.maximum(max_activations, activations, out=max_activations)
        pooled = np.maximum(max_activations + self.weights["bias"], 0, dtype=float)
        return softmax(pooled @ self.weights["output"] + self.weights["intercept"])

    def _means(
        self, texts: pa.Array, vocab: _Spellings | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language probabilities and confidence, averaged over its windows.

        A window's confidence is its highest probability, or 0 if ``vocab`` rejects the window.
        """
        block = TextBlock.lower_cased(texts)
        windows = Windows.over(block.offsets, WINDOW_BYTES, stride=_CONV_POSITIONS)
        weighted_scores = []
        flags = vocab.marks(block) if vocab else None
        for start in range(0, len(windows.starts), _CHUNK_WINDOWS):
            chunk = windows.read(
                block.data, slice(start, start + _CHUNK_WINDOWS), WINDOW_BYTES, _PADDING
            )
            letter_counts = _is_letter(chunk).sum(axis=0, dtype=np.int16)
            probs = self.window_probabilities(chunk)
            confidence = probs.max(axis=1)
            if vocab:
                chunk_flags = windows.read(
                    flags, slice(start, start + _CHUNK_WINDOWS), WINDOW_BYTES, 0
                )
                confidence *= vocab.recognises(chunk_flags, probs)
            weighted_scores.append(
                np.column_stack([probs, confidence]) * (letter_counts[:, None] + 1e-9)
            )
        totals = run_sums(np.concatenate(weighted_scores), windows.offsets)
        means = (totals / totals[:, :-1].sum(axis=1, keepdims=True)).round(9)
        return means[:, :-1], means[:, -1]

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        (probs, _), has_letter = self._means(texts), _has_letter(texts)
        predictions = np.array(self.languages)[probs.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), has_letter * probs.max(
            axis=1
        )

    def accepts(
        self,
        texts: pa.Array,
        allowed_languages: Sequence[str] | None,
        min_confidence: float,
    ) -> np.ndarray:
        if not self.languages:
            return _has_letter(texts)
        probs, confidence = self._means(texts, self.spellings)
        is_allowed = np.isin(
            self.languages,
            self.languages if allowed_languages is None else allowed_languages,
        )
        return (
            _has_letter(texts)
            & is_allowed[probs.argmax(axis=1)]
            & (confidence >= min_confidence)
        )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def with_language(
    docs: DataFrame, model: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``. Ties go to the first in sort order.

    Texts that are null or contain no letters get "und" and 0, as do all texts if the model was trained without labels.
    """
    return with_kernel_columns(
        docs, text_of(text_col), model.identify, "lang_pred string, score double"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    text_col: str = "text",
    allowed_languages: Sequence[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Keep rows whose text contains a letter and is mainly in an allowed language (default: any training language).

    Mean window confidence must reach ``min_confidence``. Windows need not agree, so bilingual texts are kept.
    Windows of gibberish or an unseen language have zero confidence, however few languages the model was trained on.
    A model trained without labels cannot reject any language, so it only drops texts that contain no letters.
    """

    def predict_accepted(texts: pa.Array) -> list[np.ndarray]:
        return [model.accepts(texts, allowed_languages, min_confidence)]

    flag_col = unique_column_name(docs, "_accepted")
    return (
        with_kernel_columns(
            docs, text_of(text_col), predict_accepted, f"{flag_col} boolean"
        )
        .filter(flag_col)
        .drop(flag_col)
    )
