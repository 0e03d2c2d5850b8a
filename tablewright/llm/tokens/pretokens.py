r"""Pre-tokenisation: split texts into the pieces that BPE encodes independently.

The boundaries match the standard byte-level split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each boundary depends only on a few surrounding characters. All boundaries in a block can therefore be found with
vectorised operations, and a chunk from the middle of a text splits the same way as the full text except at its edges.
"""

import sys

import numpy as np
import tiktoken

from tablewright.llm.support.texts import TextBlock

# A pre-token boundary depends on at most this many characters on either side.
CONTEXT_CHARS = 4

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def character_classes() -> np.ndarray:
    """Classify every code point using tiktoken's regex engine, which has a newer Unicode version than Python."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        matcher = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(matcher.encode_ordinary(all_chars)).decode()
        classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes


def pretoken_bounds(block: TextBlock, classes: np.ndarray) -> np.ndarray:
    """Return the byte offset of each pre-token, followed by the block's end offset. Pre-tokens never span texts."""
    data = block.data
    byte_classes = block.classify(classes.take)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[block.offsets] = True
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is an ASCII space.
    is_last_space = (
        (byte_classes[:-1] == _SPACE)
        & (byte_classes[1:] != _SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_boundary[:-2] |= is_last_space & (data[:-1] < 0x80)
    is_boundary[1:-1] &= ~(is_last_space & (data[:-1] == ord(" ")))
    multibyte_ends = np.flatnonzero(is_last_space & (data[:-1] >= 0x80))
    is_boundary[
        np.where(
            data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
        )
    ] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_boundary)
