"""A unigram model with add-k smoothing over a corpus's full vocabulary, used as a baseline for other language models.

A-Z are lowercased, words are split on ASCII whitespace and identified by a 64-bit hash, and one end token is
appended to each text. The counts are stored in a table of arbitrary size. A bounded number of the most frequent
words is broadcast, which keeps hot keys out of the join used to look up the rest.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from tablewright.functions.core import column
from tablewright.llm.scoring.context_mixing import MIXING_SCORE_COLUMNS, ContextMixer
from tablewright.llm.support.arrays import (
    GOLDEN_RATIO_64,
    HashTable,
    lengths_to_offsets,
    run_sums,
    chunk_by_cost,
    unique_counts,
)
from tablewright.llm.support.frames import (
    BLOCK_BYTES,
    limit_arrow_batch_size,
    fingerprint,
    text_of,
    with_kernel_columns,
)
from tablewright.llm.support.texts import TextBlock
from tablewright.operators.relational.joins import join_per_key
from tablewright.session import materialize

SMOOTHING = 0.1

_END_TOKEN = GOLDEN_RATIO_64
_BUFFER_TOKENS = 1 << 22
_RESULT_COLUMNS = ("n_tokens", "n_known", "base_score")


def _is_word_character(points: np.ndarray) -> np.ndarray:
    return (points != 0x20) & ((points < 0x09) | (points > 0x0D))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts, returning a flat array of token hashes and each text's offset into it."""
    words = TextBlock.ascii_lower_cased(texts).words(_is_word_character)
    return np.insert(words.hashes, words.offsets[1:], _END_TOKEN), lengths_to_offsets(
        words.counts + 1
    )


def _count_partition_tokens(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def flush() -> pa.RecordBatch:
        tokens, counts = unique_counts(np.concatenate(buffered))
        buffered.clear()
        return pa.record_batch({"token": tokens.view(np.int64), "uses": counts})

    buffered = []
    for texts in (batch["text"] for batch in batches):
        buffered += [
            _tokens(texts[block])[0]
            for block in chunk_by_cost(pc.binary_length(texts).to_numpy(), BLOCK_BYTES)
        ]
        if sum(map(len, buffered)) >= _BUFFER_TOKENS:
            yield flush()
    if buffered:
        yield flush()


def _score_common_tokens(common: HashTable, texts: pa.Array) -> tuple:
    """Score each text against the broadcast counts.

    Returns the token count, the number of common tokens, their log10 probability gain over unknown tokens, and the
    list of unmatched tokens.
    """
    tokens, offsets = _tokens(texts)
    counts = common.get(tokens)
    misses = np.flatnonzero(counts == 0)
    unmatched = pa.ListArray.from_arrays(
        np.searchsorted(misses, offsets), tokens[misses].view(np.int64)
    )
    return (
        np.diff(offsets),
        run_sums(counts > 0, offsets),
        run_sums(np.log10(counts / SMOOTHING + 1), offsets),
        unmatched,
    )


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model of ``total`` tokens (``distinct`` unique), with counts split between ``common`` and ``rare``."""

    total: int
    distinct: int
    common: HashTable
    rare: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, text: str = "text", broadcast_words: int = 1 << 19
    ) -> "UnigramModel":
        """Count all tokens. At most ``broadcast_words`` are broadcast; this limit does not affect the scores."""
        limit_arrow_batch_size(docs.sparkSession)
        partials = docs.select(text_of(text).alias("text")).mapInArrow(
            _count_partition_tokens, "token long, uses long"
        )
        counts = materialize(partials.groupBy("token").agg(F.sum("uses").alias("uses")))
        by_level = counts.groupBy(floor(4 * log2("uses"))).agg(
            F.max("uses"), F.count("*"), F.sum("uses")
        )
        _, maxima, sizes, totals = zip(
            *sorted(by_level.collect(), reverse=True), (0, 0, 0, 0), strict=True
        )
        rare_maxima = [
            count
            for count, total in zip(maxima, accumulate(sizes), strict=True)
            if total > broadcast_words
        ]
        is_common = col("uses") > max(rare_maxima, default=0)
        tokens, common_counts = (
            values.to_numpy() for values in counts.filter(is_common).toArrow().columns
        )
        return cls(
            sum(totals),
            sum(sizes),
            HashTable(tokens.view(np.uint64), common_counts),
            counts.filter(~is_common),
        )

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[str],
        text: str = "text",
        rival: ContextMixer | None = None,
    ) -> DataFrame:
        """Return each row's ``keep`` columns with ``n_tokens``, ``n_known`` and the log10 probability ``base_score``.

        A null or empty text has only the end token. If the model was fitted on no rows, every score is 0. Passing a
        comparison model as ``rival`` adds its ``score`` and ``bits_per_byte``, joined after the texts are dropped.
        """
        mixing_columns, keys = (
            (MIXING_SCORE_COLUMNS, {"fingerprint": fingerprint(col("text"))})
            if rival
            else ((), {})
        )
        row = struct(
            *[
                column(name)
                for name in keep
                if name.lower() not in _RESULT_COLUMNS + mixing_columns
            ]
        )
        rows = docs.select(row.alias("row"), text_of(text).alias("text")).withColumns(
            keys
        )
        schema = "n_tokens long, known long, gain double, others array<long>"
        scored = with_kernel_columns(
            rows, col("text"), partial(_score_common_tokens, self.common), schema
        ).drop("text")
        materialized = materialize(
            scored.withColumn("number", monotonically_increasing_id())
        )
        rare_scores = (
            materialized.select("number", explode("others").alias("token"))
            .join(self.rare.hint("merge"), "token")
            .groupBy("number")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(log10(col("uses") / SMOOTHING + 1)).alias("rare_gain"),
            )
        )
        oov_log_prob = np.log10(
            SMOOTHING / (self.total + SMOOTHING * (self.distinct + 1))
        ).item()
        joined = materialized.join(rare_scores.hint("merge"), "number", "left")
        if rival:
            joined = join_per_key(
                joined, rival.by_content(docs, text).hint("merge"), ["fingerprint"]
            )
        return joined.select(
            "row.*",
            "n_tokens",
            (col("known") + zeroifnull("rare_known")).alias("n_known"),
            (
                col("n_tokens") * oov_log_prob + col("gain") + zeroifnull("rare_gain")
            ).alias("base_score"),
            *mixing_columns,
        )
