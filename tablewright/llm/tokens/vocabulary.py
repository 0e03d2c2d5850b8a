"""Byte-level BPE vocabulary: load it from a file, encode pre-tokens to ids and decode ids to bytes."""

import base64
import heapq
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.support.arrays import HashTable, mix64, concat_ranges
from tablewright.llm.support.texts import TextBlock
from tablewright.llm.tokens.pretokens import character_classes

_NO_MERGE = np.iinfo(np.int32).max
_MAX_MATRIX_WIDTH = 96

# Tokenizer files map these bytes to the same code point. All other bytes map, in order, to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: the TOKENIZER_DIR environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64((left.astype(np.int64) << 32 | right).ravel())


class Vocabulary:
    """Token ids and merge rules for byte-level BPE.

    ``merges`` maps a pair of ids to its rank and merged id; the leftmost pair with the lowest rank merges first.
    With ``whole_pieces``, pre-tokens already in the vocabulary skip merging. ``specials`` lists the special tokens:
    strings that represent a single token wherever they occur.
    """

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: dict[tuple[int, int], tuple[int, int]],
        whole_pieces: bool,
        specials: tuple[str, ...] = (),
    ):
        self.classes = character_classes()
        self.specials = specials
        self._whole_pieces = whole_pieces
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self._tokens = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [ids[bytes([value])] for value in range(256)], np.int32
        )
        rules = np.array(
            [(*pair, *rank_and_id) for pair, rank_and_id in merges.items()], np.int32
        ).reshape(-1, 4)
        left, right, ranks, merged_ids = rules.T
        self._rank_table = HashTable(_pair_keys(left, right), ranks, _NO_MERGE)
        self._rank_of = {
            first << 32 | second: rank for (first, second), (rank, _) in merges.items()
        }
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._merged[ranks] = merged_ids

    @classmethod
    def from_ranks(cls, path: str | Path) -> "Vocabulary":
        """Load a ``.tiktoken`` file, where two tokens can merge if their concatenation is also a token."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ids = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        merges = {
            (ids[token[:split_pos]], ids[token[split_pos:]]): (rank, rank)
            for token, rank in ids.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ids and token[split_pos:] in ids
        }
        return cls(ids, merges, whole_pieces=True)

    @classmethod
    def from_json(cls, path: str | Path) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file. Only plain byte-level BPE with the standard split pattern is accepted."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pretokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            config["normalizer"],
            pretokenizer.get("add_prefix_space"),
            not pretokenizer.get("use_regex", True),
        ]
        unsupported += [
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ]
        unsupported += [
            token[key]
            for token in added_tokens
            for key in ("single_word", "lstrip", "rstrip")
        ]
        if (model.get("type"), pretokenizer.get("type")) != ("BPE", "ByteLevel") or any(
            unsupported
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        unprintable = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
        )
        specials = tuple(token["content"] for token in added_tokens)
        vocab = model["vocab"]
        ids = {
            token.translate(unprintable).encode("latin-1"): vocab[token]
            for token in vocab
            if token not in specials
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        return cls(ids, merges, model.get("ignore_merges", False), specials)

    def encode(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the id count per pre-token. Duplicate pre-tokens are encoded once."""
        dict_encoded = pc.dictionary_encode(pretokens)
        distinct = TextBlock.of(dict_encoded.dictionary)
        inverse = dict_encoded.indices.to_numpy()
        symbols = self._byte_ids[distinct.data]
        starts = distinct.offsets[:-1]
        counts = distinct.lengths
        if self._whole_pieces:
            vocab_ids = (
                pc.index_in(distinct.to_arrow(), self._tokens).fill_null(-1).to_numpy()
            )
            in_vocab = np.flatnonzero((vocab_ids >= 0) & (counts > 0))
            symbols[starts[in_vocab]], counts[in_vocab] = vocab_ids[in_vocab], 1
        self._merge_short(symbols, starts, counts)
        for idx in np.flatnonzero(counts > _MAX_MATRIX_WIDTH):
            pretoken_symbols = symbols[starts[idx] : starts[idx] + counts[idx]]
            merged = self._merge_long(pretoken_symbols.tolist())
            pretoken_symbols[: len(merged)], counts[idx] = merged, len(merged)
        return symbols[concat_ranges(starts[inverse], counts[inverse])], counts[inverse]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> TextBlock:
        """Decode each sequence of ids to its concatenated raw bytes. Out-of-range ids raise an error."""
        tokens = TextBlock.of(self._tokens.take(ids))
        return TextBlock(tokens.data, tokens.offsets[offsets])

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Apply BPE merges to short pre-tokens in place.

        Pre-tokens of equal length are batched into a matrix. After each merge they move to the next narrower matrix.
        """
        max_width = counts[counts <= _MAX_MATRIX_WIDTH].max(initial=1)
        rows = np.empty((0, max_width), np.int32)
        active_indices = np.empty(0, np.intp)
        for width in range(max_width, 1, -1):
            positions = np.arange(width)
            new_indices = np.flatnonzero(counts == width)
            rows = np.concatenate(
                [rows, symbols[starts[new_indices, None] + positions]]
            )
            active_indices = np.concatenate([active_indices, new_indices])
            ranks = self._rank_table.get(_pair_keys(rows[:, :-1], rows[:, 1:])).reshape(
                -1, width - 1
            )
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            done = min_ranks == _NO_MERGE
            (
                symbols[starts[active_indices[done], None] + positions],
                counts[active_indices[done]],
            ) = (rows[done], width)
            rows = rows[~done]
            active_indices = active_indices[~done]
            merge_pos = merge_pos[~done]
            rows[np.arange(len(merge_pos)), merge_pos] = self._merged[min_ranks[~done]]
            rows = rows[positions != merge_pos[:, None] + 1].reshape(-1, width - 1)
        symbols[starts[active_indices]], counts[active_indices] = rows[:, 0], 1

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one pre-token in O(n log n), using a heap of pairs over a linked list.

        The sentinel -1 marks removed symbols and the end of the list.
        """
        size = len(symbols)
        symbols.append(-1)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def get_pair_rank(pos: int) -> int | None:
            return self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        heap = [
            rank * size + pos
            for pos in range(size)
            if (rank := get_pair_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if get_pair_rank(pos) == rank:
                removed_pos = next_pos[pos]
                symbols[pos], symbols[removed_pos] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_pair_rank(changed_pos)) is not None:
                        heapq.heappush(heap, rank * size + changed_pos)
        return [symbol for symbol in symbols if symbol >= 0]
