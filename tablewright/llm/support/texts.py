"""Blocks of texts stored as one contiguous byte array for vectorised kernels."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.support.arrays import (
    hash_slices,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)

# Maps an array of Unicode code points to their character classes.
Classifier = Callable[[np.ndarray], np.ndarray]


def is_alphanumeric(points: np.ndarray) -> np.ndarray:
    return np.strings.isalnum(points.view("U1"))


def is_not_space(points: np.ndarray) -> np.ndarray:
    return ~np.strings.isspace(points.view("U1"))


@dataclass(frozen=True)
class Words:
    """The words of a block with their byte ranges. Text i has the words ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class TextBlock:
    """Concatenated UTF-8 texts, where text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """Create a view of an Arrow string or binary array. The array must not contain nulls."""
        values = texts.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def lower_cased(cls, texts: pa.Array) -> "TextBlock":
        return cls.of(pc.utf8_lower(texts))

    @classmethod
    def ascii_lower_cased(cls, texts: pa.Array) -> "TextBlock":
        block = cls.of(texts)
        return cls(
            block.data | (block.data - ord("A") < 26) * np.uint8(0x20), block.offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def classify(self, classifier: Classifier) -> np.ndarray:
        """Label each byte with the class of the character it belongs to."""
        classes = classifier(np.arange(256, dtype=np.uint32)).take(self.data)
        non_ascii = np.flatnonzero(self.data >= 0x80)
        points = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        classes[non_ascii] = np.repeat(
            classifier(points), 2 + (points >= 0x800) + (points >= 0x10000)
        )
        return classes

    def words(self, is_word_char: Classifier) -> Words:
        """Split the texts into words: maximal runs of characters that satisfy ``is_word_char``."""
        in_word = self.classify(is_word_char)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(
            starts,
            ends,
            hash_slices(self.data, starts, ends),
            np.searchsorted(starts, self.offsets),
        )


@dataclass(frozen=True)
class Windows:
    """Sliding windows over runs of items. Run i has the windows ``offsets[i]`` to ``offsets[i + 1]`` (at least one)."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def over(cls, run_offsets: np.ndarray, width: int, stride: int) -> "Windows":
        """Build the sliding windows for each run.

        The last window is aligned to the end of its run, so only runs shorter than ``width`` have a short window.
        """
        sizes = np.diff(run_offsets)
        max_starts = np.maximum(sizes - width, 0)
        counts = -(-max_starts // stride) + 1
        run_ids = lengths_to_run_ids(counts)
        starts = run_offsets[run_ids] + np.minimum(
            concat_ranges(0, counts) * stride, max_starts[run_ids]
        )
        return cls(
            starts, np.minimum(sizes, width)[run_ids], lengths_to_offsets(counts)
        )

    def read(
        self, items: np.ndarray, selection: slice | np.ndarray, width: int, padding: int
    ) -> np.ndarray:
        """Return the selected windows of ``items`` as the columns of a matrix padded to ``width`` rows."""
        positions = np.arange(width)[:, None]
        indices = self.starts[selection] + positions
        matrix = (
            items.take(indices, mode="clip")
            if len(items)
            else np.zeros(indices.shape, items.dtype)
        )
        matrix[positions >= self.lengths[selection]] = padding
        return matrix
