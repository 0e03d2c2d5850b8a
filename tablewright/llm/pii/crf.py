"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A labelling segments a text into entities of bounded length and single outside (non-entity) tokens. Its score is the
sum of its entities' feature weights, minus a penalty for each pair of adjacent entities; outside tokens score 0.
Training maximises the likelihood of labelled examples using the forward-backward algorithm, and decoding selects
boundaries and entity types jointly by dynamic programming.
"""

import heapq
import re
import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from tablewright.llm.pii.cues import Cues
from tablewright.llm.pii.rules import Span
from tablewright.llm.pii.segments import FEATURE_BITS, Tokens

Example = tuple[str, list[Span]]

_BATCH_EXAMPLES = 32
_LEARNING_RATE = 0.8
_CHUNK_TOKENS = 2048
_TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")

# Segments of up to this many tokens are candidates even if all training spans are shorter.
_TYPICAL_TOKENS = 16


def compute_marginals(
    potentials: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's marginal probability and the expected transition counts summed over all sequences.

    ``potentials`` holds exponentiated scores indexed by (start token, length - 1, sequence, label), and
    ``transitions`` by (previous label, next label). The last label is the outside label and also the initial state.
    """
    num_tokens, max_length, num_sequences, num_labels = potentials.shape
    alpha, beta = np.zeros((2, num_tokens + max_length, num_sequences, num_labels))
    incoming, outgoing = np.zeros((2, num_tokens, num_sequences, num_labels))
    alpha[0, :, -1], beta[num_tokens] = 1, 1
    for pos in range(num_tokens):
        incoming[pos] = alpha[pos] @ transitions
        alpha[pos + 1 : pos + 1 + max_length] += incoming[pos] * potentials[pos]
    segment_beta = np.empty_like(potentials)
    for pos in reversed(range(num_tokens)):
        segment_beta[pos] = potentials[pos] * beta[pos + 1 : pos + 1 + max_length]
        outgoing[pos] = segment_beta[pos].sum(axis=0)
        beta[pos] = outgoing[pos] @ transitions.T
    normaliser = beta[0, :, -1:]
    expected_counts = transitions * np.einsum(
        "tsa,tsb->ab", alpha[:num_tokens], outgoing / normaliser
    )
    return segment_beta * (incoming / normaliser)[:, None], expected_counts


def select_best_segments(
    segments: Sequence[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[int]:
    """Return indices of the best-scoring non-overlapping subset of (start, end, label, score), sorted by start."""
    best_closed = (0.0, -1)
    open_paths = []
    backpointers = []
    for index, (start, end, label, score) in enumerate(segments):
        while open_paths and open_paths[0][0] < start:
            best_closed = max(best_closed, heapq.heappop(open_paths)[1:])
        adjacent = [
            (total + transitions[segments[i][2], label], i)
            for stop, total, i in open_paths
            if stop == start
        ]
        total, last = max([best_closed, *adjacent])
        backpointers.append(last)
        heapq.heappush(open_paths, (end, total + score, index))
    selected, (_, last) = [], max([best_closed, *[path[1:] for path in open_paths]])
    while last >= 0:
        selected.append(last)
        last = backpointers[last]
    return selected[::-1]


@dataclass(frozen=True)
class SegmentModel:
    """Semi-Markov CRF. ``weights`` has one row per hashed feature and one column per entity type in ``kinds``."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    touching: np.ndarray
    cues: Cues
    longest: int

    @classmethod
    def fit(
        cls, examples: Iterable[Example], entity_types: Sequence[str]
    ) -> "SegmentModel":
        """Train for one AdaGrad epoch on short labelled texts, whose spans also determine the candidate segments.

        Warns about each span that matches no candidate, such as one that crosses a line break or splits a token.
        """
        examples = list(examples)
        lengths = [
            len(_TOKEN_PATTERN.findall(text[span.start : span.end]))
            for text, spans in examples
            for span in spans
        ]
        weights = np.zeros((1 << FEATURE_BITS, len(entity_types)), np.float32)
        transitions = np.zeros([len(entity_types)] * 2)
        model = cls(
            tuple(entity_types),
            weights,
            transitions,
            Cues.fit(examples),
            max([_TYPICAL_TOKENS, *lengths]),
        )
        weight_accum = np.full_like(model.weights, 0.1)
        transition_accum = np.ones_like(model.touching)
        for batch_index, batch in enumerate(batched(examples, _BATCH_EXAMPLES)):
            rows, d_weights, d_transitions = model._gradients(
                batch, batch_index * _BATCH_EXAMPLES
            )
            weight_accum[rows] += d_weights**2
            model.weights[rows] -= (
                _LEARNING_RATE * d_weights / np.sqrt(weight_accum[rows])
            )
            transition_accum += d_transitions**2
            np.minimum(
                model.touching
                - _LEARNING_RATE * d_transitions / np.sqrt(transition_accum),
                0,
                out=model.touching,
            )
        return model

    def _scores(self, features: np.ndarray) -> np.ndarray:
        """Score each candidate per entity type, with a fixed negative bias because few candidates are entities."""
        return sum(self.weights.take(rows, axis=0) for rows in features) - 6.0

    def _gradients(
        self, batch: Sequence[Example], batch_offset: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active weight rows and the negative log-likelihood gradients for them and for ``touching``."""
        tokens = Tokens([text for text, _ in batch], self.cues, self.longest)
        start, end = tokens.candidates(np.arange(len(tokens.starts)))
        features = tokens.features(start, end)
        text_ids = tokens.text_of(start)
        pos = start - np.searchsorted(tokens.starts, tokens.text_starts)[text_ids]
        candidate_index = pos, end - start - 1, text_ids, slice(-1)
        potentials = np.zeros(
            (
                (pos + end - start).max(initial=1),
                self.longest,
                len(batch),
                len(self.kinds) + 1,
            )
        )
        potentials[:, 0, :, -1], potentials[candidate_index] = 1, np.exp(
            self._scores(features), dtype=float
        )
        marginals, expected_counts = compute_marginals(
            potentials, np.exp(np.pad(self.touching, (0, 1)))
        )
        d_scores = marginals[candidate_index]
        d_transitions = expected_counts[:-1, :-1]

        span_keys = tokens.starts[start] << 32 | tokens.ends[end - 1]
        label_by_end = {}
        for example_id, (offset, (_, spans)) in enumerate(
            zip(tokens.text_starts, batch, strict=False), batch_offset
        ):
            for span in sorted(spans, key=lambda span: span.start):
                indices = np.flatnonzero(
                    span_keys == (offset + span.start << 32 | offset + span.end)
                )
                if not len(indices):
                    warnings.warn(
                        f"{span} of example {example_id} can be no segment and is not learned",
                        stacklevel=3,
                    )
                for index in indices:
                    label_by_end[end[index]] = label = self.kinds.index(span.kind)
                    d_scores[index, label] -= 1
                    if start[index] in label_by_end:
                        d_transitions[label_by_end[start[index]], label] -= 1
        is_active = np.abs(d_scores).max(axis=1) > 1e-4
        rows, inverse = np.unique(features[:, is_active], return_inverse=True)
        d_weights = [
            np.bincount(inverse.ravel(), np.tile(grad, len(features)))
            for grad in d_scores[is_active].T
        ]
        return rows, np.column_stack(d_weights), d_transitions

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Decode each text's spans. Transition weights are never positive, so only positive-score segments qualify."""
        tokens = Tokens(texts, self.cues, self.longest)
        segments = []
        for offset in range(0, len(tokens.starts), _CHUNK_TOKENS):
            start, end = tokens.candidates(
                np.arange(offset, min(offset + _CHUNK_TOKENS, len(tokens.starts)))
            )
            scores = self._scores(tokens.features(start, end))
            index, label = np.nonzero(scores > 0)
            columns = start[index], end[index], label, scores[index, label]
            segments += zip(*[values.tolist() for values in columns], strict=True)
        spans_by_text = [[] for _ in texts]
        for start, end, label, _ in map(
            segments.__getitem__, select_best_segments(segments, self.touching)
        ):
            text_id = tokens.text_of(start)
            bounds = (
                np.array([tokens.starts[start], tokens.ends[end - 1]])
                - tokens.text_starts[text_id]
            )
            spans_by_text[text_id].append(Span(self.kinds[label], *bounds.tolist()))
        return spans_by_text
