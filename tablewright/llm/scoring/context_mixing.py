"""A bitwise language model using online logistic context mixing (based on Mahoney, 2005).

Each bit of a text is predicted from several contexts: the preceding bytes and the current word prefix. These
predictions come from counts over the whole training corpus. A mixer sums their logits with weights selected by
the bit's position in its byte, and an adaptive probability map (APM) refines the result with a bias and a tanh
correction around even odds. Weights and APM parameters are learned online, with one gradient step after each bit
is scored.

The counts are stored in a table of arbitrary size. Counts for the most frequent contexts are broadcast, and each
block of texts looks up the remaining predictions it needs in the table.

The adaptive state is reset for each text and carried to its end, so a score does not depend on other rows. Many
texts are processed in lockstep, each as one lane of a vectorized array.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, octet_length

from tablewright.llm.scoring import buckets
from tablewright.llm.scoring.contexts import (
    NUM_CONTEXT_TYPES,
    LOGIT_STEPS,
    EventCounts,
    distinct_ngrams,
)
from tablewright.llm.support.arrays import lengths_to_offsets, chunk_by_cost
from tablewright.llm.support.frames import (
    limit_arrow_batch_size,
    fingerprint,
    share,
    text_of,
    join_by_fingerprint,
    with_kernel_columns,
)
from tablewright.session import coalesce_splits, materialize, union_all

MIXING_BLOCK_BYTES = 1 << 22
MIXING_SCORE_COLUMNS = ("score", "bits_per_byte")

_SCORES_SCHEMA = ", ".join(f"{name} double" for name in MIXING_SCORE_COLUMNS)
_MIXER_LEARNING_RATE = 0.006
_REFINER_LEARNING_RATE = 0.02
_CHUNK_BYTES = 1 << 15
_LONG_TEXT_BYTES = 1 << 14

# The bits of each byte value, encoded as +1 or -1.
_BIT_SIGNS = (2 * (np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1) - 1).astype(
    np.float32
)


def _mix_logits(
    weights: np.ndarray, apm: np.ndarray, evidence: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Return the refined logits of the observed bits, one row per step. Updates ``weights`` and ``apm`` in place."""
    logits, (biases, gains) = np.empty_like(signs), apm
    constants = np.float32(
        [1, 30, _MIXER_LEARNING_RATE / LOGIT_STEPS**2, _REFINER_LEARNING_RATE]
    )
    one, max_logit, mixer_rate, refiner_rate = map(np.array, constants)
    # Once the three products are summed, their rows are reused as scratch buffers.
    activation, error, scratch = products = np.empty_like(weights)
    for inputs, step_signs, refined in zip(evidence, signs, logits, strict=True):
        np.multiply(weights, inputs, products)
        np.add(activation, error, refined)
        refined += scratch
        np.tanh(refined, activation)
        refined += np.multiply(biases, step_signs, scratch)
        refined += np.multiply(gains, activation, scratch)
        np.exp(np.minimum(refined, max_logit, out=scratch), error)
        np.divide(one, np.add(one, error, scratch), error)
        inputs *= np.multiply(error, mixer_rate, scratch)
        weights += inputs
        error *= refiner_rate
        biases += np.multiply(error, step_signs, scratch)
        gains += np.multiply(error, activation, scratch)
    return logits


def _bit_log_losses(logits: np.ndarray) -> np.ndarray:
    """Return the log loss of each bit in nats. Overwrites ``logits``."""
    np.exp(np.negative(logits.clip(-30, 30, logits), logits), logits)
    logits += 1
    return np.log(logits, logits).astype(float)


def _code_lengths(
    grams: np.ndarray, evidence: np.ndarray, gram_ids: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each text's code length in nats. ``gram_ids`` maps each byte of the concatenated texts to its n-gram."""
    order = np.argsort(-lengths, kind="stable")
    byte_values = grams.astype(np.uint8)
    starts = lengths_to_offsets(lengths)[order]
    lengths = lengths[order]
    weights = np.full(
        (NUM_CONTEXT_TYPES, 8 * len(order)),
        1 / NUM_CONTEXT_TYPES / LOGIT_STEPS,
        np.float32,
    )
    apm = np.zeros((2, 8 * len(order)), np.float32)
    nats = np.zeros((len(order), 8))
    offset = 0
    while num_active := np.count_nonzero(lengths > offset):
        steps = np.arange(
            offset, min(offset + _CHUNK_BYTES // num_active + 1, lengths[0])
        )[:, None]
        chunk_gram_ids = gram_ids.take(starts[:num_active] + steps, mode="clip")
        inputs = (
            evidence.take(chunk_gram_ids, axis=0)
            .transpose(0, 2, 1)
            .copy()
            .view(np.int8)
            .astype(np.float32)
        )
        signs = _BIT_SIGNS.take(byte_values.take(chunk_gram_ids), axis=0).reshape(
            len(steps), -1
        )
        weights = weights[:, : 8 * num_active].copy()
        apm = apm[:, : 8 * num_active]
        losses = _bit_log_losses(_mix_logits(weights, apm, inputs, signs)).reshape(
            len(steps), num_active, 8
        )
        del inputs, signs
        losses[steps >= lengths[:num_active]] = 0
        # Start the sum from the running total so that rounding does not depend on chunk boundaries.
        losses[0] += nats[:num_active]
        nats[:num_active], offset = losses.sum(axis=0), offset + len(steps)
    return nats.sum(axis=1)[np.argsort(order)]


def _score_texts(
    common: EventCounts, texts: pa.Array, answers: Sequence[pa.RecordBatch] = ()
) -> tuple:
    events, evidence = (
        pa.chunked_array([batch[name].flatten() for batch in answers], pa.int64())
        .to_numpy()
        .view(np.uint64)
        for name in ("events", "evidence")
    )
    (grams, gram_ids), lengths, order = (
        distinct_ngrams(texts),
        pc.binary_length(texts).to_numpy() + 1,
        np.argsort(events),
    )
    nats = _code_lengths(
        grams, common.evidence(grams, events[order], evidence[order]), gram_ids, lengths
    )
    return -nats / np.log(10), nats / np.log(2) / lengths


def _batch_by_length(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group rows into blocks of similar text length, since a block takes one step per byte of its longest text."""
    pending = defaultdict(list)
    sizes = defaultdict(int)
    target_bytes = 2 * MIXING_BLOCK_BYTES
    for batch in batches:
        levels = np.log2(pc.binary_length(batch["text"]).to_numpy() + 1).astype(int)
        for level in set(levels.tolist()):
            pending[level].append(batch.filter(levels == level))
            sizes[level] += pending[level][-1].nbytes
            if sizes[level] >= target_bytes * (
                2 if 1 << level >= _LONG_TEXT_BYTES else 1
            ):
                del sizes[level]
                yield pa.concat_batches(pending.pop(level))
    if pending:
        rest = pa.concat_batches(
            [
                part
                for level in sorted(pending, reverse=True)
                for part in pending.pop(level)
            ]
        )
        yield from (
            rest[chunk]
            for chunk in chunk_by_cost(
                pc.binary_length(rest["text"]).to_numpy(), target_bytes
            )
        )


def _serialize_blocks(
    common: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per ``block`` with its deduplicated ``rows`` and the ``wanted`` events missing from ``common``."""
    for block_id, rows in enumerate(
        _batch_by_length(batches), TaskContext.get().partitionId() << 32
    ):
        fingerprints = np.column_stack(
            [field.to_numpy() for field in rows["fingerprint"].flatten()]
        )
        rows = rows.take(np.unique(fingerprints, axis=0, return_index=True)[1])
        stream = pa.BufferOutputStream()
        missing = common.value.lacking(rows["text"]).view(np.int64)
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(stream, rows.schema, options=options) as writer:
            writer.write_batch(rows)
        yield pa.record_batch(
            {
                "block": [block_id],
                "rows": [stream.getvalue().to_pybytes()],
                "wanted": [missing],
            }
        )
        pa.default_memory_pool().release_unused()


def _score_blocks(
    common: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield fingerprints and scores for each block. A block's lookup responses must precede its serialized rows."""
    for _, group in buckets.group_sorted_batches(batches, "block"):
        pa.default_memory_pool().release_unused()
        block_batches = list(group)
        options = pa.ipc.IpcReadOptions(use_threads=False)
        rows = pa.ipc.open_stream(
            block_batches[-1]["rows"][-1].as_py(), options=options
        ).read_next_batch()
        scores = _score_texts(common.value, rows["text"], block_batches)
        yield pa.record_batch(
            [rows["fingerprint"], *scores], ["fingerprint", *MIXING_SCORE_COLUMNS]
        )


@dataclass(frozen=True)
class ContextMixer:
    """A context-mixing model. Each context's counts are in either ``common`` or ``rare`` (None if all are common)."""

    common: EventCounts
    rare: DataFrame | None
    bucket_count: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        broadcast_counts: int = 1 << 21,
        bucket_count: int = 1 << 10,
    ) -> "ContextMixer":
        """Count the events of every byte. At most ``broadcast_counts`` counts are broadcast.

        A task loads one bucket at a time, so increase ``bucket_count`` for billions of distinct counts. Neither
        setting affects the scores.
        """
        limit_arrow_batch_size(docs.sparkSession)
        counts = materialize(
            coalesce_splits(docs.select(text_of(text).alias("text")))
            .mapInArrow(
                partial(buckets.bucketed_counts, bucket_count), buckets.COUNTS_SCHEMA
            )
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(buckets.total_counts, f"level long, {buckets.COUNTS_SCHEMA}")
        )
        levels, sizes = zip(
            *sorted(counts.groupBy("level").sum("size").collect(), reverse=True),
            (0, 0),
            strict=True,
        )
        rare_levels = [
            level
            for level, total in zip(levels, accumulate(sizes), strict=True)
            if total > broadcast_counts
        ]
        is_common = col("level") > max(rare_levels, default=-1)
        common = buckets.load_event_counts(
            counts.filter(is_common).toArrow().to_batches()
        )
        return cls(
            common,
            counts.filter(~is_common).drop("level") if rare_levels else None,
            bucket_count,
        )

    def _answers(self, blocks: DataFrame) -> DataFrame:
        """Look up the packed logits for each ``block``'s ``wanted`` events in the rare counts."""
        build_requests = partial(buckets.requests, self.bucket_count)
        return (
            union_all(
                [
                    self.rare,
                    blocks.select("block", "wanted").mapInArrow(
                        build_requests, buckets.REQUESTS_SCHEMA
                    ),
                ]
            )
            .repartition("bucket")
            .sortWithinPartitions("bucket", isnotnull("block"))
            .mapInArrow(buckets.answers, buckets.RESPONSES_SCHEMA)
        )

    def by_content(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return the ``fingerprint`` and ``MIXING_SCORE_COLUMNS`` of each distinct text."""
        spark, content = docs.sparkSession, text_of(text)
        keyed = docs.select(
            fingerprint(content).alias("fingerprint"), content.alias("text")
        )
        if self.rare is None:
            return (
                with_mixing_scores(keyed, self)
                .drop("text")
                .dropDuplicates(["fingerprint"])
            )
        common = share(spark, self.common)
        texts = keyed.coalesce(spark.sparkContext.defaultParallelism)
        serialize = partial(_serialize_blocks, common)
        score = partial(_score_blocks, common)
        blocks = materialize(
            texts.mapInArrow(serialize, "block long, rows binary, wanted array<long>")
        )
        return (
            union_all([self._answers(blocks), blocks.drop("wanted")])
            .repartition("block")
            .sortWithinPartitions("block", isnotnull("rows"))
            .mapInArrow(
                score,
                f"fingerprint {keyed.schema['fingerprint'].dataType.simpleString()}, {_SCORES_SCHEMA}",
            )
            .dropDuplicates(["fingerprint"])
        )

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log10 probability and bits per byte. Both include the end-of-text byte."""
        if self.rare is None:
            return _score_texts(self.common, texts)
        block = pa.table(
            {"block": [0], "wanted": [self.common.lacking(texts).view(np.int64)]}
        )
        responses = self._answers(self.rare.sparkSession.createDataFrame(block))
        return _score_texts(self.common, texts, responses.toArrow().to_batches())


def with_mixing_scores(
    docs: DataFrame, model: ContextMixer, text: str = "text"
) -> DataFrame:
    """Add ``score``, the log10 probability of the whole text, and ``bits_per_byte``.

    A null or empty text is scored on its end-of-text byte only. A model fitted on no rows still adapts within each
    text.
    """
    content = text_of(text)
    if model.rare is None:
        ordered = docs.sortWithinPartitions(octet_length(content))
        return with_kernel_columns(
            ordered,
            content,
            partial(_score_texts, model.common),
            _SCORES_SCHEMA,
            MIXING_BLOCK_BYTES,
        )
    scores = model.by_content(docs, text)
    return join_by_fingerprint(
        docs,
        content,
        scores,
        lambda match: {name: match[name] for name in MIXING_SCORE_COLUMNS},
    )
