"""Document-level toxicity scoring using a bidirectional GRU with attention over word and character inputs.

The network scores overlapping windows and each text takes its maximum window score, so a toxic passage counts
regardless of its position. Training uses only document-level labels and applies the same max pooling.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from tablewright.functions.core import column
from tablewright.llm.similarity.jaccard import ShingleSimilarity
from tablewright.llm.support.arrays import HashTable, lengths_to_run_ids, chunk_by_cost
from tablewright.llm.support.frames import BLOCK_BYTES, text_of, with_kernel_columns
from tablewright.llm.support.texts import TextBlock, Windows
from tablewright.llm.support.training import Adam, sample_balanced_excerpts, sigmoid
from tablewright.llm.toxicity.inputs import Wording, select_features
from tablewright.llm.toxicity.network import Pass, Weights, init_weights

WINDOW_WORDS = 96
STRIDE_WORDS = 64

_EMBEDDING_WIDTH = 4
_EMBEDDED_FEATURES = 8192
_LOG_RATIO_SCALES = {"words": 0.25, "grams": 0.1}
_CHUNK_WINDOWS = 512
_BATCH_TEXTS = (32, 16)
_NETWORK_LEARNING_RATE = 0.05
_EMBEDDING_LEARNING_RATE = 0.002


def _deduplicated_indices(texts: pa.Array) -> np.ndarray:
    """Return the indices of texts that share no MinHash band with an earlier text.

    Near-duplicates would otherwise be counted as independent observations.
    """
    blocks = chunk_by_cost(TextBlock.of(texts).lengths, BLOCK_BYTES)
    band_keys = np.concatenate(
        [ShingleSimilarity().sketch(texts[block])[0] for block in blocks]
    )
    first_indices = np.concatenate(
        [np.unique(band, return_index=True)[1] for band in band_keys.T]
    )
    return np.flatnonzero(np.bincount(first_indices) == band_keys.shape[1])


class _EncodedTexts:
    """Model inputs for a batch of texts: sliding windows, one vector per distinct word and a padding vector."""

    def __init__(self, model: "ToxicityModel", texts: pa.Array):
        self.model = model
        self.wording = Wording.of(texts)
        self.windows = Windows.over(self.wording.offsets, WINDOW_WORDS, STRIDE_WORDS)
        feature_to_word = {
            "words": np.arange(len(self.wording.words)),
            "grams": lengths_to_run_ids(self.wording.gram_counts),
        }
        self.embedded, cols = {}, []
        for kind, features in (
            ("words", self.wording.words),
            ("grams", self.wording.grams),
        ):
            rows = model.rows[kind].get(features)
            self.embedded[kind] = word_ids, rows = (
                feature_to_word[kind][rows > 0],
                rows[rows > 0],
            )
            cols += [
                np.bincount(word_ids, col, len(self.wording.words) + 1)
                for col in model.embeddings[kind][rows].T
            ]
        self.vectors = np.column_stack(cols).astype(np.float32)

    def _apply(
        self, window_indices: slice | np.ndarray, remember: bool = False
    ) -> tuple[np.ndarray, Pass]:
        tokens = self.windows.read(
            self.wording.tokens,
            window_indices,
            WINDOW_WORDS,
            padding=len(self.vectors) - 1,
        )
        vectors = self.vectors.take(tokens, axis=0)
        return tokens, Pass.forward(
            self.model.weights, vectors, self.windows.lengths[window_indices], remember
        )

    def worst_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and logit of each text's highest-scoring window."""
        batches = (
            slice(start, start + _CHUNK_WINDOWS)
            for start in range(0, len(self.windows.starts), _CHUNK_WINDOWS)
        )
        logits = np.concatenate([self._apply(batch)[1].logits for batch in batches])
        top_idx = np.lexsort(
            (-logits, lengths_to_run_ids(np.diff(self.windows.offsets)))
        )[self.windows.offsets[:-1]]
        return top_idx, logits[top_idx]

    def gradients(self, labels: np.ndarray) -> tuple[Weights, Weights]:
        """Return the gradients of the mean cross-entropy loss with respect to the weights and the embeddings."""
        tokens, output = self._apply(self.worst_windows()[0], remember=True)
        grad_weights, grad_inputs = output.backward(
            (sigmoid(output.logits) - labels.astype(np.float32)) / len(labels)
        )
        grad_by_dim = grad_inputs.reshape(tokens.size, -1).T
        grad_vectors = np.column_stack(
            [
                np.bincount(tokens.ravel(), grad, len(self.vectors))
                for grad in grad_by_dim
            ]
        )
        grad_embeddings = {
            kind: np.zeros_like(table) for kind, table in self.model.embeddings.items()
        }
        for (kind, (word_ids, rows)), grad in zip(
            self.embedded.items(), np.hsplit(grad_vectors, 2), strict=True
        ):
            np.add.at(grad_embeddings[kind], rows, grad[word_ids])
        return grad_weights, grad_embeddings


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier.

    ``rows`` maps words and n-grams to rows of ``embeddings``. ``constant`` is the fallback score of an untrained model.
    """

    rows: dict[str, HashTable]
    embeddings: Weights
    weights: Weights
    constant: float | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        label: str = "toxic",
        sample_rows: int = 6000,
        sample_chars: int = 6000,
        **train_kwargs: int,
    ) -> "ToxicityModel":
        """Train on a class-balanced sample of at most ``sample_rows`` excerpts of ``sample_chars`` characters.

        Rows with a label other than 0 or 1, including null, are ignored. Extra options are passed to ``train``.
        """
        valid_label = when(column(label).isin(0, 1), column(label).cast("int"))
        texts, labels = sample_balanced_excerpts(
            docs, text_of(text), valid_label, sample_rows, sample_chars
        )
        return cls.train(texts, np.array(labels, int), **train_kwargs)

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, hidden: int = 8, steps: int = 80
    ) -> "ToxicityModel":
        """Train on in-memory texts. If a class is missing, the model predicts the only label seen, or 0 if none."""
        if len(set(labels)) < 2:
            return cls({}, {}, {}, constant=float(labels.max(initial=0)))
        indices_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
        indices_by_class = [
            rows[_deduplicated_indices(texts.take(rows))] for rows in indices_by_class
        ]
        train_indices = np.concatenate(indices_by_class)
        rng = np.random.default_rng(0)
        model = cls({}, {}, init_weights(2 * _EMBEDDING_WIDTH, hidden, rng))
        features = select_features(
            texts.take(train_indices), labels[train_indices], _EMBEDDED_FEATURES
        )
        for (kind, scale), (rows, log_ratios) in zip(
            _LOG_RATIO_SCALES.items(), features, strict=True
        ):
            model.rows[kind], model.embeddings[kind] = rows, np.zeros(
                (len(log_ratios), _EMBEDDING_WIDTH), np.float32
            )
            model.embeddings[kind][:, 0] = scale * log_ratios

        network_optimizer = Adam(model.weights)
        embedding_optimizer = Adam(model.embeddings)
        for step in range(steps):
            batch = np.concatenate(
                list(map(rng.choice, indices_by_class, _BATCH_TEXTS))
            )
            grad_weights, grad_embeddings = _EncodedTexts(
                model, texts.take(batch)
            ).gradients(labels[batch])
            network_optimizer.step(
                grad_weights, _NETWORK_LEARNING_RATE * (1 - step / steps)
            )
            embedding_optimizer.step(
                grad_embeddings, _EMBEDDING_LEARNING_RATE * (1 - step / steps)
            )
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of being toxic, or 0 if it has no words."""
        if self.constant is not None:
            return self.constant * (np.diff(Wording.of(texts).offsets) > 0)
        encoded = _EncodedTexts(self, texts)
        return sigmoid(encoded.worst_windows()[1].astype(float)) * (
            np.diff(encoded.wording.offsets) > 0
        )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1. Texts with no letters or digits, including null and empty ones, score 0."""
    return with_kernel_columns(
        docs,
        text_of(text),
        lambda texts: [model.score(texts)],
        "score double",
        2 * BLOCK_BYTES,
    )
