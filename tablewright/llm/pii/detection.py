"""PII detection and redaction that combines fixed rules with a semi-Markov CRF.

The model detects what fixed patterns miss: obfuscated addresses, national phone formats, adjacent numbers that
a greedy pattern would merge, and secrets and names, which can only be identified from context.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tablewright.functions.core import column
from tablewright.llm.pii.crf import SegmentModel
from tablewright.llm.pii.examples import ENTITY_TYPES, generate_synthetic_examples
from tablewright.llm.pii.rules import RULE_CUE, RULE_ENTITY_TYPES, Span, rule_spans
from tablewright.llm.support.frames import (
    unique_column_name,
    text_of,
    with_kernel_columns,
)

_BLOCK_BYTES = 1 << 20


def fit_default_model(num_examples: int = 4000) -> SegmentModel:
    """Train a model on synthetic sentences. If annotated text is available, use ``SegmentModel.fit`` instead."""
    return SegmentModel.fit(generate_synthetic_examples(num_examples), ENTITY_TYPES)


def _detect_spans(
    model: SegmentModel, texts: pa.Array
) -> Iterator[tuple[int, str, list[Span], list[Span]]]:
    """Yield (index, text, rule spans, additional model spans). Texts without a cue have no spans and are skipped."""
    cue_pattern = "|".join([RULE_CUE, *model.cues.inside, *model.cues.lead_ins])
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, cue_pattern))
    candidate_texts = texts.take(indices).to_pylist()
    for index, text, model_spans in zip(
        indices.to_pylist(), candidate_texts, model.find(candidate_texts), strict=True
    ):
        rule_matches, is_uncovered = rule_spans(text), np.ones(len(text), bool)
        for span in rule_matches:
            is_uncovered[span.start : span.end] = False
        yield index, text, rule_matches, [
            span for span in model_spans if is_uncovered[span.start : span.end].any()
        ]


def _list_spans(model: SegmentModel, texts: pa.Array) -> list[list]:
    type_order = [*RULE_ENTITY_TYPES, *model.kinds]
    spans_by_text = [[] for _ in range(len(texts))]
    for index, _, rule_matches, model_spans in _detect_spans(model, texts):
        spans = [(*span, True) for span in rule_matches] + [
            (*span, False) for span in model_spans
        ]
        spans_by_text[index] = sorted(
            spans, key=lambda span: (type_order.index(span[0]), span[1:])
        )
    return [spans_by_text]


def _redact(model: SegmentModel, texts: pa.Array) -> list[list]:
    """Return a column of redacted texts, with None where no PII was detected."""
    redacted = [None] * len(texts)
    for index, text, rule_matches, model_spans in _detect_spans(model, texts):
        parts, cursor = [], 0
        for span in sorted(
            rule_matches + model_spans, key=lambda span: (span.start, -span.end)
        ):
            if span.start >= cursor:
                parts += text[cursor : span.start], f"[{span.kind.upper()}]"
            cursor = max(cursor, span.end)
        if parts:
            redacted[index] = "".join(parts) + text[cursor:]
    return [redacted]


def with_pii_spans(
    docs: DataFrame, model: SegmentModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of (kind, start, end, by_rule) structs, ordered by entity type and then start.

    Offsets are in code points and ``end`` is exclusive. Null or empty texts get an empty list. Spans of different
    types may overlap. Model spans are included only if they cover characters that no rule span covers.
    """
    ddl = "spans array<struct<kind: string, start: int, end: int, by_rule: boolean>>"
    return with_kernel_columns(
        docs, text_of(text_col), partial(_list_spans, model), ddl, _BLOCK_BYTES
    )


def redact(docs: DataFrame, model: SegmentModel, text_col: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder for its entity type, such as [EMAIL].

    Overlapping spans are merged and take the first span's type. Texts without spans, including nulls, are unchanged.
    """
    redacted_col = unique_column_name(docs, "_redacted")
    redacted_df = with_kernel_columns(
        docs,
        text_of(text_col),
        partial(_redact, model),
        f"{redacted_col} string",
        _BLOCK_BYTES,
    )
    return redacted_df.withColumn(
        text_col, coalesce(redacted_col, column(text_col))
    ).drop(redacted_col)
