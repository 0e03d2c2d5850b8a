"""Exact counts of the bytes that follow each context, and the bit predictions derived from them.

Each byte has three contexts: the previous two bytes, the previous four, and up to seven bytes of the current word
prefix including its leading whitespace. A context stores those bytes unhashed in 56 bits, so contexts never
collide. An event is a context followed by its byte, packed into 64 bits. A-Z are lowercased, and an end-of-text
byte is appended to each text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.support.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    chunk_by_cost,
    unique_counts,
)
from tablewright.llm.support.texts import TextBlock

NUM_CONTEXT_TYPES = 3
PRIOR_COUNT = 0.2
LOGIT_STEPS = 12

_HISTORY_BYTES = 7
_END_BYTE = 0xFF
_BUFFER_GRAMS = 1 << 20
_BLOCKS_PER_SORT = 16
_SLAB_EVENTS = 1 << 16
_SLOT_BITS = 20
_NO_CONTEXT = np.uint64(1 << 56)

# Bit masks for events with a context of 0 to 7 bytes.
_EVENT_MASKS = np.array([(1 << 8 * count) - 1 for count in range(1, 9)], np.uint64)

# Fixed-length contexts are tagged with a leading byte that never occurs in UTF-8.
_CONTEXT_TAGS = {2: np.uint64(0xFD << 56), 4: np.uint64(0xFE << 56)}
_NO_NGRAM = np.uint64(0xFC << 56)

# Bit masks for word-context events, indexed by a bitmap of which of the last eight bytes are not whitespace.
_WORD_MASKS = _EVENT_MASKS[
    [
        next(
            (lag for lag in range(1, _HISTORY_BYTES) if not flags >> lag & 1),
            _HISTORY_BYTES,
        )
        for flags in range(256)
    ]
]


def _get_word_masks(grams: np.ndarray) -> np.ndarray:
    return _WORD_MASKS.take(
        np.packbits(grams.view(np.uint8) > ord(" "), bitorder="little")
    )


def _iter_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield blocks of n-grams: each byte with its longest context, from which the other two can be derived."""
    padding = pa.scalar(bytes([_END_BYTE] * _HISTORY_BYTES), pa.large_binary())
    sep = pa.scalar(b"", pa.large_binary())
    for chunk in chunk_by_cost(pc.binary_length(texts).to_numpy(), _SLAB_EVENTS):
        terminated = pc.binary_join_element_wise(
            texts[chunk].cast(pa.large_binary()), padding, sep
        )
        block = TextBlock.ascii_lower_cased(terminated)
        padded = np.concatenate([block.data[-_HISTORY_BYTES:], block.data])
        windows = np.ndarray(len(block.data), ">u8", padded, strides=(1,)).astype(
            np.uint64
        )
        windows &= _get_word_masks(windows) | _EVENT_MASKS[max(_CONTEXT_TAGS)]
        yield np.delete(
            windows, (block.offsets[1:, None] - np.arange(1, _HISTORY_BYTES)).ravel()
        )


def _iter_events(grams: np.ndarray) -> Iterator[np.ndarray]:
    for length, tag in _CONTEXT_TAGS.items():
        yield grams & _EVENT_MASKS[length] | tag
    yield grams & _get_word_masks(grams)


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys * GOLDEN_RATIO_64 >> 64 - _SLOT_BITS).view(np.int64)


def distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams (a byte with its longest context) and the n-gram index of each byte in the texts."""
    gram_ids = np.empty(pc.sum(pc.binary_length(texts)).as_py() + len(texts), np.int32)
    table = np.full(1 << _SLOT_BITS, _NO_NGRAM)
    blocks = []
    overflow = []
    offset = 0
    # Most n-grams fit in their hash slot, so only those that collide are buffered once per occurrence.
    for grams in _iter_ngrams(texts):
        slots = _hash_to_slots(grams)
        block_gram_ids = gram_ids[offset : offset + len(grams)]
        misses = np.flatnonzero(table.take(slots) != grams)
        insertable = misses[table[slots[misses]] == _NO_NGRAM]
        table[slots[insertable]] = grams[insertable]
        collisions = misses[table[slots[misses]] != grams[misses]]
        block_gram_ids[:], offset = slots, offset + len(grams)
        blocks.append((block_gram_ids, collisions))
        overflow.append(grams[collisions])
    table_grams = np.sort(table[table != _NO_NGRAM])
    id_by_slot = table.view(np.int32)
    id_by_slot[_hash_to_slots(table_grams)] = np.arange(len(table_grams))
    overflow_grams, inverse = np.unique(np.concatenate(overflow), return_inverse=True)
    overflow_ids = np.split(
        inverse + len(table_grams),
        lengths_to_offsets([len(chunk) for chunk in overflow])[1:-1],
    )
    for (block_gram_ids, collisions), block_overflow_ids in zip(
        blocks, overflow_ids, strict=True
    ):
        block_gram_ids[:] = id_by_slot.take(block_gram_ids)
        block_gram_ids[collisions] = block_overflow_ids
    return np.concatenate([table_grams, overflow_grams]), gram_ids


def sum_by_key(keys: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[group_starts], np.add.reduceat(uses[order], group_starts)


def count_partition_events(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the events in one partition, flushing partial counts when too many distinct n-grams are buffered."""

    def drain_buffer() -> tuple[np.ndarray, np.ndarray]:
        grams, counts = map(np.concatenate, zip(*buffered, strict=True))
        buffered.clear()
        return sum_by_key(grams, counts)

    def to_event_batches(
        grams: np.ndarray, uses: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for events, totals in (
            sum_by_key(event_keys, uses) for event_keys in _iter_events(grams)
        ):
            yield from pa.table(
                {"event": events.view(np.int64), "uses": totals}
            ).to_batches(_SLAB_EVENTS)

    buffered = []
    for blocks in batched(
        (grams for batch in batches for grams in _iter_ngrams(batch["text"])),
        _BLOCKS_PER_SORT,
    ):
        buffered.append(unique_counts(np.concatenate(blocks)))
        if sum(len(counts) for _, counts in buffered) >= 2 * _BUFFER_GRAMS:
            buffered.append(drain_buffer())
            if len(buffered[0][0]) >= _BUFFER_GRAMS:
                yield from to_event_batches(*buffered.pop())
    if buffered:
        yield from to_event_batches(*drain_buffer())


def _search_ranges(
    events: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position of each inclusive range in the sorted ``events``, and whether it contains any."""
    positions = np.searchsorted(events, lower)
    found = positions < len(events)
    found[found] = events[positions[found]] <= upper[found]
    return positions, found


@dataclass(frozen=True)
class EventCounts:
    """All ``events`` for a set of contexts in ascending order, with their cumulative counts in ``totals``."""

    events: np.ndarray
    totals: np.ndarray

    def _derive(self, events: np.ndarray) -> np.ndarray:
        logits = np.empty((len(events), 8), np.int8)
        low = self.totals[np.searchsorted(self.events, events >> 8 << 8)]
        high = self.totals[np.searchsorted(self.events, events | 0xFF, "right")]
        for bit_index, shift in enumerate(range(7, -1, -1)):
            middle = self.totals[
                np.searchsorted(self.events, (events >> shift | 1) << shift)
            ]
            is_one = events >> shift & 1 == 1
            odds = (high - middle + PRIOR_COUNT) / (middle - low + PRIOR_COUNT)
            logits[:, bit_index] = np.round(np.log(odds) * LOGIT_STEPS).clip(
                -127, 127
            ) * np.where(is_one, 1, -1)
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return logits.view(np.uint64).ravel()

    def derive(self, events: np.ndarray) -> np.ndarray:
        """Return the logits of each event's eight observed bits, packed into a uint64. Unknown contexts give 0."""
        return np.concatenate(
            [
                self._derive(part)
                for part in np.array_split(events, len(events) // _SLAB_EVENTS + 1)
            ]
        )

    @cached_property
    def _own_evidence(self) -> np.ndarray:
        return self.derive(self.events)

    def evidence(
        self, grams: np.ndarray, rare_events: np.ndarray, rare_logits: np.ndarray
    ) -> np.ndarray:
        """Return packed logits per n-gram and context type.

        ``rare_logits`` holds the logits of the sorted ``rare_events``, which are missing from these counts.
        """
        logits = np.empty((len(grams), NUM_CONTEXT_TYPES), np.uint64)
        for kind, (events, inverse) in enumerate(
            np.unique(keys, return_inverse=True) for keys in _iter_events(grams)
        ):
            (positions, found), packed = _search_ranges(
                self.events, events, events
            ), np.empty(len(events), np.uint64)
            packed[found], rest = self._own_evidence[positions[found]], np.flatnonzero(
                ~found
            )
            positions, found = _search_ranges(rare_events, events[rest], events[rest])
            packed[rest[found]], packed[rest[~found]] = rare_logits[
                positions[found]
            ], self.derive(events[rest[~found]])
            logits[:, kind] = packed[inverse]
        return logits

    @cached_property
    def _sieve(self) -> np.ndarray:
        """A lossy hash table of the stored contexts. On a collision, the most frequent context is kept."""
        is_first = np.ones(len(self.events), bool)
        is_first[1:] = self.events[1:] ^ self.events[:-1] > 0xFF
        order = np.argsort(np.diff(self.totals[:-1][is_first], append=self.totals[-1]))
        contexts = self.events[is_first][order] >> 8
        table = np.full(1 << _SLOT_BITS, _NO_CONTEXT)
        table[_hash_to_slots(contexts)] = contexts
        return table

    def lacking(self, texts: pa.Array) -> np.ndarray:
        """Return the sorted events in ``texts`` whose contexts are missing from these counts.

        Assumes that only the most frequent contexts are stored. A byte's shorter contexts occur at least as often as
        its longest, so if the longest is present, all three are.
        """
        candidates, max_order = [], max(_CONTEXT_TAGS)
        for grams in _iter_ngrams(texts):
            longest = (
                grams | (grams <= _EVENT_MASKS[max_order]) * _CONTEXT_TAGS[max_order]
            ) >> 8
            candidates.append(
                grams[self._sieve.take(_hash_to_slots(longest)) != longest]
            )
        events = np.concatenate(list(_iter_events(np.concatenate(candidates))))
        events = unique_counts(events)[0] if len(events) else events
        return events[~_search_ranges(self.events, events >> 8 << 8, events | 0xFF)[1]]
