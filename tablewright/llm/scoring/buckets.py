"""Event counts bucketed by context hash, and event lookups against those buckets.

Each row packs many events from one bucket, so Spark shuffles a few large rows instead of one row per event.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tablewright.llm.scoring.contexts import (
    EventCounts,
    count_partition_events,
    sum_by_key,
)
from tablewright.llm.support.arrays import mix64, lengths_to_offsets

COUNTS_SCHEMA = "bucket long, size long, counts binary"
REQUESTS_SCHEMA = "bucket long, block long, events array<long>"
RESPONSES_SCHEMA = "block long, events array<long>, evidence array<long>"

_BUFFER_EVENTS = 1 << 20

Batches = Iterable[pa.RecordBatch]


def _group_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    return np.flatnonzero(
        np.concatenate([[True], keys[1:] != keys[:-1], [len(keys) > 0]])
    )


def group_sorted_batches(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Yield each value of the ``key`` column with its batch slices. The input must be sorted by ``key``."""
    slices = (
        (batch[key][start].as_py(), batch[start:end])
        for batch in batches
        for start, end in pairwise(_group_offsets(batch[key].to_numpy()).tolist())
    )
    return (
        (value, map(itemgetter(1), group))
        for value, group in groupby(slices, itemgetter(0))
    )


def _assign_buckets(events: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(events >> 8) % buckets).astype(np.min_scalar_type(buckets))


def _packed(
    key_name: str, keys: np.ndarray, events: np.ndarray, counts: np.ndarray
) -> dict[str, list]:
    """Build one row of compressed counts per key. Bytes are grouped by significance to improve compression."""
    order = np.argsort(keys, kind="stable")
    groups = [order[start:end] for start, end in pairwise(_group_offsets(keys[order]))]
    buffers = (
        np.concatenate([events[group], counts[group].view(np.uint64)]).view(np.uint8)
        for group in groups
    )
    compressed = [
        pa.compress(buffer.reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)
        for buffer in buffers
    ]
    return {
        key_name: [int(keys[group[0]]) for group in groups],
        "size": list(map(len, groups)),
        "counts": compressed,
    }


def _unpack_counts(batches: Batches) -> tuple[np.ndarray, np.ndarray]:
    """Decompress ``COUNTS_SCHEMA`` rows into sorted distinct events and their total counts."""

    def merge_buffered() -> tuple[np.ndarray, np.ndarray]:
        events, counts = np.hstack(buffered)
        return sum_by_key(events, counts) if len(events) else (events, counts)

    buffered, num_unmerged = [np.empty((2, 0), np.uint64)], 0
    for row in (
        row for batch in batches for row in batch.select(["size", "counts"]).to_pylist()
    ):
        byte_planes = np.frombuffer(
            pa.decompress(row["counts"], 16 * row["size"], "zstd", asbytes=True),
            np.uint8,
        )
        buffered.append(
            byte_planes.reshape(8, -1).T.copy().view(np.uint64).reshape(2, -1)
        )
        if (num_unmerged := num_unmerged + row["size"]) > max(
            _BUFFER_EVENTS, buffered[0].shape[1]
        ):
            buffered, num_unmerged = [np.stack(merge_buffered())], 0
    events, counts = merge_buffered()
    return events, counts.view(np.int64)


def load_event_counts(batches: Batches) -> EventCounts:
    events, counts = _unpack_counts(batches)
    return EventCounts(events, lengths_to_offsets(counts))


def bucketed_counts(buckets: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count the events in one partition's texts and yield them as ``COUNTS_SCHEMA`` rows."""

    def flush() -> pa.RecordBatch:
        events, counts = (
            np.concatenate([part[name].to_numpy() for part in buffered])
            for name in ("event", "uses")
        )
        events = events.view(np.uint64)
        buffered.clear()
        return pa.record_batch(
            _packed("bucket", _assign_buckets(events, buckets), events, counts)
        )

    buffered = []
    for partial_counts in count_partition_events(batches):
        buffered.append(partial_counts)
        if sum(map(len, buffered)) >= _BUFFER_EVENTS:
            yield flush()
    if buffered:
        yield flush()


def total_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Sum ``COUNTS_SCHEMA`` rows sorted by bucket and split them by ``level``, the log-scaled context frequency."""
    for bucket, group in group_sorted_batches(batches, "bucket"):
        events, counts = _unpack_counts(group)
        offsets = _group_offsets(events >> 8)
        levels = (
            (4 * np.log2(np.add.reduceat(counts, offsets[:-1])))
            .astype(np.uint8)
            .repeat(np.diff(offsets))
        )
        packed = _packed("level", levels, events, counts)
        yield pa.record_batch(
            {"level": packed["level"], "bucket": [bucket] * len(packed["level"])}
            | packed
        )


def requests(buckets: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split each ``block``'s ``wanted`` events by bucket into ``REQUESTS_SCHEMA`` rows."""
    for block, wanted in (
        row
        for batch in batches
        for row in zip(batch["block"], batch["wanted"], strict=True)
    ):
        events = wanted.values.to_numpy()
        keys = _assign_buckets(events.view(np.uint64), buckets)
        order = np.argsort(keys, kind="stable")
        offsets = _group_offsets(keys[order])
        bucket_ids = keys[order[offsets[:-1]]].astype(np.int64)
        lists = pa.ListArray.from_arrays(offsets, events[order])
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "block": np.full_like(bucket_ids, block.as_py()),
                "events": lists,
            }
        )


def answers(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield one ``RESPONSES_SCHEMA`` row per request. The input must be sorted by bucket, counts before requests."""
    for _, group in group_sorted_batches(batches, "bucket"):
        count_batches, counts = [], None
        for batch in group:
            num_count_rows = batch["block"].null_count
            count_batches += [batch[:num_count_rows]] if num_count_rows else []
            if len(request_rows := batch[num_count_rows:]):
                counts = counts or load_event_counts(count_batches)
                events = request_rows["events"].flatten().to_numpy()
                distinct, inverse = np.unique(
                    events.view(np.uint64), return_inverse=True
                )
                results = {
                    "events": events,
                    "evidence": counts.derive(distinct).view(np.int64)[inverse],
                }
                offsets = lengths_to_offsets(
                    request_rows["events"].value_lengths().to_numpy()
                )
                lists = {
                    name: pa.ListArray.from_arrays(offsets, values)
                    for name, values in results.items()
                }
                yield pa.record_batch({"block": request_rows["block"]} | lists)
