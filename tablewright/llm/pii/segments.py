"""Candidate segment generation and segment-level feature hashing.

A token is an alphanumeric run or any other single non-whitespace character. A candidate is a token sequence on one
line that contains a cue or follows a prefix. The cues and the maximum length come from the model's training spans.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tablewright.llm.pii.cues import Cues
from tablewright.llm.pii.rules import LUHN_DOUBLED
from tablewright.llm.support.arrays import (
    GOLDEN_RATIO_64,
    hash_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from tablewright.llm.support.texts import is_alphanumeric, is_not_space

FEATURE_BITS = 18

_CONTEXT_TOKENS = 4
_MARK, _LETTERS, _DIGITS, _MIXED = range(4)
_GLUED, _SPACED, _NEW_LINE = range(3)

# Padding between and around texts, so that features never read context from another text.
_TEXT_SEPARATOR = "\n" + "\0\n" * _CONTEXT_TOKENS


def _combine_hashes(*parts: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        hashes = hashes * GOLDEN_RATIO_64 + part.astype(np.uint64) + np.uint64(1)
    return hashes


def _word_hashes(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each word, ignoring the case of Latin letters."""
    return hash_slices(code_points.astype(np.uint8) | 0x20, starts, ends)


class Tokens:
    """A tokenised batch of texts, restricted to tokens near a cue and the context needed for their features."""

    def __init__(self, texts: Sequence[str], cues: Cues, max_length: int):
        self._longest = max_length
        joined = _TEXT_SEPARATOR.join(["", *texts, ""])
        self.text_starts = lengths_to_offsets(
            [len(text) + len(_TEXT_SEPARATOR) for text in texts]
        ) + len(_TEXT_SEPARATOR)
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        is_alnum = is_alphanumeric(code_points)
        is_visible = is_not_space(code_points)
        continues_token = np.concatenate(
            [[False], is_alnum[1:] & is_alnum[:-1], [False]]
        )
        starts = np.flatnonzero(is_visible & ~continues_token[:-1])
        ends = np.flatnonzero(is_visible & ~continues_token[1:]) + 1
        has_inner_cue, has_prefix = np.zeros((2, len(starts)), bool)
        for flags, positions in zip(
            (has_inner_cue, has_prefix), cues.ends(joined), strict=True
        ):
            flags[np.searchsorted(ends, positions)] = True
        is_cue = has_inner_cue | has_prefix
        lines = np.searchsorted(np.flatnonzero(code_points == ord("\n")), starts)
        gaps = np.where(
            np.diff(lines, prepend=-1) > 0, _NEW_LINE, starts != np.append(0, ends[:-1])
        )

        cue_cumsum = lengths_to_offsets(is_cue)
        positions = np.arange(len(starts))
        radius = max_length + _CONTEXT_TOKENS
        near_cue = cue_cumsum.take(positions + radius, mode="clip") > cue_cumsum.take(
            positions - radius, mode="clip"
        )
        self.starts = starts[near_cue]
        self.ends = ends[near_cue]
        self._gaps = gaps[near_cue]
        self._lines = lines[near_cue]
        self._cues = lengths_to_offsets(has_inner_cue[near_cue])
        self._is_led = has_prefix[near_cue]
        self._describe(
            code_points[concat_ranges(self.starts, self.ends - self.starts)],
            lengths_to_offsets(self.ends - self.starts),
        )

    def _describe(self, code_points: np.ndarray, offsets: np.ndarray) -> None:
        """Precompute each token's coarse and fine shape, and the cumulative sums used for segment-level features."""
        is_digit = code_points - ord("0") < 10
        first_char = code_points[offsets[:-1]]
        last_char = code_points[offsets[1:] - 1]
        self._digits = lengths_to_offsets(is_digit)[offsets]
        lengths = np.diff(offsets)
        num_digits = np.diff(self._digits)
        token_types = np.select(
            [~is_alphanumeric(first_char), num_digits == 0, num_digits == lengths],
            [_MARK, _LETTERS, _DIGITS],
            _MIXED,
        )
        self._words = _word_hashes(code_points, offsets[:-1], offsets[1:])
        at_hash, dot_hash = _word_hashes(
            np.frombuffer(b"atdot", np.uint8), np.array([0, 2]), np.array([2, 5])
        )
        is_obfuscated = np.isin(self._words, [at_hash, dot_hash]) & np.isin(
            np.roll(first_char, 1), [ord("["), ord("(")]
        )
        self._coarse = mix64(
            np.where(
                is_obfuscated,
                self._words,
                _combine_hashes(token_types, first_char * (token_types == _MARK)),
            )
        )
        case = np.strings.isupper(first_char.view("U1")).astype(
            int
        ) + np.strings.isupper(last_char.view("U1"))
        detail = np.choose(
            token_types,
            [
                0,
                case,
                np.minimum(lengths, 20),
                np.digitize(lengths, [4, 5, 12, 20, 32]),
            ],
        )
        self._fine = mix64(_combine_hashes(self._coarse, detail))
        is_word = (token_types == _LETTERS) & ~is_obfuscated
        self._last_word = np.maximum.accumulate(
            np.where(is_word, np.arange(len(token_types)), -2 * _CONTEXT_TOKENS)
        )
        self._letters, self._spaces = lengths_to_offsets(is_word), lengths_to_offsets(
            self._gaps != _GLUED
        )
        self._at_signs = lengths_to_offsets(
            (first_char == ord("@")) + 2 * (is_obfuscated & (self._words == at_hash))
        )
        digits = code_points[is_digit] - ord("0")
        is_even = np.arange(len(digits)) % 2 == 0
        doubled = np.take(LUHN_DOUBLED, digits)
        self._luhn = np.stack(
            [
                lengths_to_offsets(np.where(is_even == even, doubled, digits))
                for even in (True, False)
            ]
        )

    def text_of(self, token_indices: np.ndarray | int) -> np.ndarray | int:
        return (
            np.searchsorted(self.text_starts, self.starts[token_indices], "right") - 1
        )

    def candidates(self, start_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end token of every candidate beginning at ``start_tokens``, in input order."""
        start, end = np.broadcast_arrays(
            start_tokens[:, None], start_tokens[:, None] + 1 + np.arange(self._longest)
        )
        start = start[end <= len(self.starts)]
        end = end[end <= len(self.starts)]
        is_candidate = (self._cues[end] > self._cues[start]) | self._is_led[start]
        is_candidate &= self._lines[end - 1] == self._lines[start]
        return start[is_candidate], end[is_candidate]

    def _sequence(
        self, shapes: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Hash each segment's sequence of token shapes and the gaps between them."""
        hashes = shapes[start]
        for offset in range(1, self._longest):
            active = np.flatnonzero(start + offset < end)
            pos = start[active] + offset
            hashes[active] = (
                hashes[active] * GOLDEN_RATIO_64
                + shapes[pos]
                + self._gaps[pos].astype(np.uint64)
            )
        return hashes

    def _features(
        self, start: np.ndarray, end: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        last, no_gap = end - 1, self._gaps == _GLUED
        digit_start = self._digits[start]
        digit_end = self._digits[end]
        num_digits = np.minimum(digit_end - digit_start, 34)
        num_words = self._letters[end] - self._letters[start]
        is_luhn_valid = (
            self._luhn[digit_end % 2, digit_end]
            - self._luhn[digit_end % 2, digit_start]
        ) % 10 == 0
        num_spaces = self._spaces[end] - self._spaces[start + 1]
        at_signs = self._at_signs[end] - self._at_signs[start]
        prev_word_pos = self._last_word[start - 1]
        yield (np.zeros(len(start)),)
        yield (self._sequence(self._coarse, start, end),)
        yield (self._sequence(self._fine, start, end),)
        yield num_digits, num_words > 0
        yield (num_digits >= 13) & (num_digits <= 19), is_luhn_valid, num_words > 0
        yield num_spaces, np.minimum(at_signs, 3)
        yield np.minimum(num_words, 4), at_signs > 0
        yield end - start, np.minimum(self.ends[last] - self.starts[start], 48) // 4
        yield (self._fine[start],)
        yield (self._fine[last],)
        yield self._fine[last], self._coarse[last - 1] * (last > start), no_gap[
            last
        ] & (last > start)
        yield self._coarse[start - 1] * no_gap[start], no_gap[start] & no_gap[start - 1]
        yield self._coarse[end] * no_gap[end], self._coarse[end + 1] * (
            no_gap[end] & no_gap[end + 1]
        )
        yield (
            self._words.take(prev_word_pos, mode="clip")
            * (start - prev_word_pos <= _CONTEXT_TOKENS),
        )

    def features(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return hashed weight indices, with one row per feature and one column per segment."""
        keys = [
            _combine_hashes(*parts, np.full(len(start), feature_id))
            for feature_id, parts in enumerate(self._features(start, end))
        ]
        return (mix64(np.stack(keys)) >> 64 - FEATURE_BITS).astype(np.intp)
